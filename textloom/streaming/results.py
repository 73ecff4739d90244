"""The updatable result table shared by the streaming jobs.

Layout: ``<table>/stream=<id>/batch=<n>/copy=<kind>-<uuid>/``.  A copy of kind
``changes`` holds the rows that micro-batch ``n`` changed; now and then one of
kind ``full`` holds the whole table after it, so readers need only the last
full copy and the batches since.  A replayed batch writes new copies next to
the old ones instead of deleting them; readers take one complete copy (with a
``_SUCCESS`` marker) of each kind, and replays write the same rows, so the table
reads the same either way.  A table belongs to the stream that began it: batch
numbers of another one start anew and would mix with its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.storage import file_system

# Batches from one full copy to the next.
FULL_EVERY = 50
# Brings the rows of several batches (column ``batch``) together to those of the table.
Merge = Callable[[DataFrame], DataFrame]


def newest_row(*keys: str) -> Merge:
    """For every key, the row of the newest batch."""
    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, "batch")]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
        return latest.select(*keys, *(F.col("row")[v].alias(v) for v in values))
    return merge


def _children(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Value -> path of the folders ``column=<value>`` in ``folder``."""
    store, path = file_system(spark, folder)
    found = (status.getPath() for status in (store.listStatus(path) if store.exists(path) else ()))
    return {p.getName().split("=", 1)[1]: p.toString() for p in found if p.getName().startswith(f"{column}=")}


def _stream_folder(spark: SparkSession, table_dir: str) -> tuple[str | None, str | None]:
    """The id and folder of the stream that a table belongs to, if it has begun."""
    streams = _children(spark, table_dir, "stream")
    if len(streams) > 1:
        raise ValueError(f"{table_dir} holds the results of several streams")
    return next(iter(streams.items()), (None, None))


def _complete(spark: SparkSession, batch_dir: str) -> dict[str, str]:
    """Kind -> path of a batch's first complete copy of that kind."""
    found = {}
    for name, path in sorted(_children(spark, batch_dir, "copy").items()):
        store, marker = file_system(spark, f"{path}/_SUCCESS")
        if store.exists(marker):
            found.setdefault(name.split("-")[0], path)
    return found


def write_batch(changed: DataFrame, table_dir: str, batch_id: int, stream: str, merge: Merge | None = None,
                full_every: int = FULL_EVERY) -> None:
    """Store the rows a micro-batch of ``stream`` changed and, with ``merge``,
    the whole table after every ``full_every`` batches.  A table of another
    stream is refused."""
    spark = changed.sparkSession
    owner, _ = _stream_folder(spark, table_dir)
    if owner not in (None, stream):
        raise ValueError(f"{table_dir} holds the results of another stream; a new progress folder needs a new result folder")
    folder = f"{table_dir.rstrip('/')}/stream={stream}"
    changed.write.parquet(f"{folder}/batch={batch_id}/copy=changes-{uuid.uuid4().hex}")
    if merge and (batch_id + 1) % full_every == 0:
        whole = merge(_rows(spark, folder, whole_table=True))
        whole.write.parquet(f"{folder}/batch={batch_id}/copy=full-{uuid.uuid4().hex}")


def _rows(spark: SparkSession, folder: str, whole_table: bool, before: int | None = None) -> DataFrame | None:
    """The rows of all batches (``before`` a number), or of the last full copy and the batches since."""
    batches, paths = _children(spark, folder, "batch"), []
    for number in sorted((n for n in batches if before is None or int(n) < before), key=int, reverse=True):
        copies = _complete(spark, batches[number])
        if whole_table and "full" in copies:
            paths.append(copies["full"])
            break
        if "changes" in copies:
            paths.append(copies["changes"])
    return spark.read.option("basePath", folder).parquet(*paths).drop("copy") if paths else None


def read_table(spark: SparkSession, table_dir: str, schema: str, merge: Merge | None = None,
               before: int | None = None) -> DataFrame:
    """The current table, or that ``before`` a batch: all batches brought
    together by ``merge``, or every row of theirs without it.  ``schema`` (DDL)
    gives the columns when no batch has been written."""
    _, folder = _stream_folder(spark, table_dir)
    rows = _rows(spark, folder, whole_table=merge is not None, before=before) if folder else None
    if rows is None:
        return spark.createDataFrame([], schema)
    return merge(rows) if merge else rows.drop("batch")


def read_batch(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The rows of the newest batch, or of the newest one ``before`` a number."""
    _, folder = _stream_folder(spark, table_dir)
    if folder is None:
        return None
    # Batches are numbered without gaps, so the first look nearly always succeeds.
    last = before if before is not None else max(map(int, _children(spark, folder, "batch")), default=-1) + 1
    for number in range(last - 1, -1, -1):
        copies = _complete(spark, f"{folder}/batch={number}")
        if "changes" in copies:
            return spark.read.parquet(copies["changes"])
    return None
