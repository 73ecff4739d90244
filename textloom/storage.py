"""Keeping tables in shared folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textloom.session import new_work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared work folder and read back.

    Later steps then read finished files: nothing is computed twice, a lost
    executor costs no earlier stage, and a join on the result shuffles both
    of its sides, which lets adaptive execution split a hot key."""
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def replaced(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder and put it at ``path``.  A folder that is
    there already is kept beside it, as ``<path>.replaced-<id>``."""
    path, run = path.rstrip("/"), uuid.uuid4().hex[:12]
    write(f"{path}.new-{run}")
    store, place = file_system(spark, path)
    moves = [(f"{path}.new-{run}", path)]
    if store.exists(place):
        moves.insert(0, (path, f"{path}.replaced-{run}"))
    for source, target in moves:
        if not store.rename(file_system(spark, source)[1], file_system(spark, target)[1]):
            raise OSError(f"cannot rename {source} to {target}")
