"""Streaming line sources: a landing folder that receives files of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def line_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet",
                with_received_at: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded table of ``line`` (and ``received_at``) rows from the
    files landing in ``source_dir``.  Text files give one row per line;
    Parquet files are line tables.  ``max_files_per_trigger`` bounds the
    size of a micro-batch."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "text":
        return reader.text(source_dir).withColumnRenamed("value", "line")
    schema = "received_at TIMESTAMP_NTZ, line STRING" if with_received_at else "line STRING"
    return reader.schema(schema).format(fmt).load(source_dir)
