"""Ordering operators: top-k, total order and ranks by counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.session import shared_work_dir


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], position: str | None = "position") -> DataFrame:
    """The first ``k`` rows in the order ``order_by``; ties at the cut are
    not extended, so ``order_by`` should be a total order.

    Spark plans ``orderBy().limit()`` as a two-phase top-k
    (``TakeOrderedAndProject``): every task keeps its own ``k`` best rows
    and only those reach the final merge.  ``position`` numbers the kept
    rows from 1; it is computed on at most ``k`` rows."""
    kept = df.orderBy(*order_by).limit(k)
    if position is None:
        return kept
    return kept.withColumn(position, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def total_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """All rows in a global order, duplicates kept (range-partitioned sort)."""
    return df.orderBy(*order_by)


def weight_below(values: DataFrame, value: str, weight: str | None = None, out: str = "below") -> DataFrame:
    """For every distinct ``value``: ``out`` = total ``weight`` (or number)
    of rows whose value is strictly smaller.

    The work stays distributed: a histogram of distinct values is range
    partitioned, each range computes its local running sum, and the
    per-range totals (one row per partition) give each range its offset.
    The range-partitioned histogram is checkpointed so that both uses of it
    see the same range assignment."""
    spark = values.sparkSession
    shared_work_dir(spark)
    w = F.col(weight) if weight else F.lit(1)
    hist = values.groupBy(value).agg(F.sum(w).cast("bigint").alias("_n"))
    # No fixed count: adaptive execution may merge neighbouring ranges of a
    # small histogram, which keeps the ranges in order.
    ranged = (hist.repartitionByRange(F.col(value))
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    before = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    # One row per range partition: bounded by the shuffle partition count.
    return (local.join(F.broadcast(offsets), "_range")
            .select(value, (F.col("_offset") + F.col("_before")).cast("bigint").alias(out)))


def count_strictly_below(df: DataFrame, value: str, out: str = "below") -> DataFrame:
    """Add ``out`` = number of rows of ``df`` whose ``value`` is strictly
    smaller.  Equal values share a count and gaps follow (1, 2, 2, 4 give 0,
    1, 1, 3).  See ``weight_below`` for how it is distributed.  ``df`` is
    computed once, into the checkpoint folder, for the counts and the join."""
    shared_work_dir(df.sparkSession)
    df = df.checkpoint()
    return df.join(weight_below(df.select(value), value, out=out), value)


def count_clearly_below(df: DataFrame, value: str, rel: float, out: str = "below") -> DataFrame:
    """Add ``out`` = number of rows whose positive ``value`` is below this
    row's by more than ``rel`` of this row's value, so values equal within
    ``rel`` relative count as equal.  Each row adds a probe at
    ``value * (1 - rel)`` with weight 0, and its count is the weight below
    the probe."""
    probe = F.col(value) * F.lit(1.0 - rel)
    marks = (df.select(F.col(value).alias("_v"), F.lit(1).alias("_w"))
             .unionByName(df.select(probe.alias("_v"), F.lit(0).alias("_w"))))
    below = weight_below(marks, "_v", "_w", out)
    return df.withColumn("_v", probe).join(below, "_v").drop("_v")
