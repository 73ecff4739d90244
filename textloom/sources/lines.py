"""Line-oriented sources: every input is read as one row per text line.

An input path may be a plain text file or folder (one row per line) or a
Parquet table that stores the lines in a string column, as landing tables
often do.  Either way the result has a ``line`` column; a Parquet table's
``received_at`` column is kept when present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from textloom.storage import file_system


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Whether the first data file at ``path`` (a file, folder or pattern)
    starts like a Parquet file, whatever its name."""
    store, place = file_system(spark, path)
    for found in store.globStatus(place) or ():
        files = store.listFiles(found.getPath(), True)
        while files.hasNext():
            file = files.next()
            if file.getLen() and not file.getPath().getName().startswith(("_", ".")):
                stream = store.open(file.getPath())
                try:
                    return bytes(max(stream.read(), 0) for _ in range(4)) == b"PAR1"
                finally:
                    stream.close()
    return False


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """One row per line of ``path``, as column ``line``.  Without ``fmt`` the
    files themselves tell whether they are Parquet or text."""
    fmt = fmt or ("parquet" if is_parquet(spark, path) else "text")
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    df = spark.read.format(fmt).load(path)
    return as_lines(df)


def as_lines(df: DataFrame) -> DataFrame:
    """Rename the text column of a landing table to ``line``."""
    names = [f.name for f in df.schema.fields]
    if "line" in names:
        text_col = "line"
    else:
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not strings:
            raise ValueError(f"no string column to read lines from in {names}")
        text_col = strings[0]
    cols = [F.col(text_col).alias("line")]
    if "received_at" in names:
        cols = [F.col("received_at")] + cols
    return df.select(*cols)


def read_lookup(spark: SparkSession, path: str, dtype: str = "string") -> DataFrame:
    """A stop-word or league list as a one-column table ``value``.

    Entries are kept exactly as written (no trimming or case folding) and
    repeated entries count once.  With ``dtype='bigint'`` a line that is not
    an integer fails the job."""
    lines = read_lines(spark, path)
    return lookup_values(lines, dtype)


def lookup_values(lines: DataFrame, dtype: str = "string") -> DataFrame:
    """Distinct list entries of a line table, typed as ``dtype``."""
    if dtype == "string":
        value = F.col("line")
    else:
        # Fails the job on a line that is not of ``dtype``, with ANSI mode on or off.
        value = F.coalesce(F.col("line").try_cast(dtype), F.raise_error(
            F.concat(F.lit("list entry is not of type " + dtype + ": "), F.col("line"))).cast(dtype))
    return lines.select(value.alias("value")).distinct()


def read_delimiters(spark: SparkSession, path: str) -> str:
    """The delimiter file as a string: every character in it is a delimiter,
    and the line breaks between its lines are delimiters too."""
    return delimiter_string(read_lines(spark, path))


def delimiter_string(lines: DataFrame) -> str:
    """The distinct characters of a delimiter table, whose number the alphabet
    bounds, however long the table is."""
    characters = lines.select(F.explode(F.split("line", "")).alias("c")).where("c <> ''").distinct()
    return "".join(sorted(row["c"] for row in characters.collect()))


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """A saved tab-separated report as ``key, value``: each line is split at
    its first tab; a line without a tab has a NULL value."""
    return key_values(read_lines(spark, path, fmt="text"))


def key_values(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", 2)
    return lines.select(parts.getItem(0).alias("key"),
                        F.get(parts, 1).alias("value"))
