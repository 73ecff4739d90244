"""Small daily summaries of the visitor log that answer questions about any range
of days without the log itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.labels import visitor_label

# 2 ** 14 registers: a standard error of 0.8%, in 16 KB a day at most.
REGISTERS = 14
SUMMARIES = "day DATE, visitors BINARY"


def add_daily_visitors(visits: DataFrame, path: str) -> None:
    """Add a sketch of each appointment day's visitors to the summaries at
    ``path``, which may have some already.  A sketch doesn't change when a visitor
    comes again, so adding rows twice does no harm."""
    (visits.where(F.col("scheduled_at").isNotNull()).groupBy(F.to_date("scheduled_at").alias("day"))
     .agg(F.hll_sketch_agg(visitor_label(), REGISTERS).alias("visitors")).write.mode("append").parquet(path))


def visitors_in(spark: SparkSession, path: str, ranges: DataFrame, month: bool = False) -> DataFrame:
    """``ranges`` (``from_day``, ``to_day``, both inside) with the ``estimate`` of
    the distinct visitors with an appointment in them, 0 if there is none.  With
    ``month``, ranges are whole months, and days are brought together to these first."""
    def unit(day: Column) -> Column:
        return F.trunc(day, "month") if month else day

    step = F.expr("INTERVAL '1' MONTH" if month else "INTERVAL '1' DAY")
    merged = (spark.read.schema(SUMMARIES).parquet(path).groupBy(unit(F.col("day")).alias("day"))
              .agg(F.hll_union_agg("visitors").alias("visitors")))
    days = ranges.distinct().withColumn("day", F.explode(F.sequence(unit(F.col("from_day")), F.col("to_day"), step)))
    return (days.join(merged, "day", "left").groupBy("from_day", "to_day")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0)).alias("estimate")))


def month_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Every range of whole months whose first and last one have summaries."""
    months = spark.read.schema(SUMMARIES).parquet(path).select(F.trunc("day", "month").alias("month")).distinct()
    # The calendar bounds the number of months.
    return (months.select(F.col("month").alias("from_day"))
            .join(months.select(F.last_day("month").alias("to_day")), F.col("from_day") <= F.col("to_day")))
