"""Loading raw logs and dumps into typed tables, with a table of bad lines
beside each and an account of where every line went."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.plans import tables
from textloom.plans.posts import _ANY
from textloom.plans.visits import VISIT_LINE_QUARANTINE_SQL
from textloom.session import new_work_path
from textloom.sources.posts import parse_posts, post_quarantine
from textloom.sources.visits import VISIT_COLUMNS, parse_visits, visit_quarantine
from textloom.storage import file_system

VISIT_LOG_LOAD_SQL = f"""SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS received,
  count(*) FILTER (WHERE len(string_split(line, ',')) >= 11) AS loaded, any_value(short) AS short,
  any_value(no_visitee) AS no_visitee, any_value(bad_time) AS bad_time
FROM visit_lines v LEFT JOIN (
  SELECT date_trunc('month', received_at) AS m, count(*) FILTER (WHERE reason = 'short') AS short,
         count(*) FILTER (WHERE reason = 'no_visitee') AS no_visitee, count(*) FILTER (WHERE reason = 'bad_time') AS bad_time
  FROM ({VISIT_LINE_QUARANTINE_SQL}) GROUP BY ALL
  UNION ALL
  SELECT m, 0, 0, 0 FROM (SELECT DISTINCT date_trunc('month', received_at) AS m FROM visit_lines)
  WHERE m NOT IN (SELECT date_trunc('month', received_at) FROM ({VISIT_LINE_QUARANTINE_SQL}))
) q ON q.m = date_trunc('month', v.received_at) GROUP BY 1"""
POST_DUMP_LOAD_SQL = f"""WITH {_ANY}
SELECT outcome, count(*) AS lines FROM (
  SELECT CASE WHEN NOT regexp_matches(f[1], '^[+-]?[0-9]+$') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'bad_type'
              WHEN len(f) < 4 THEN 'short' ELSE CAST(CAST(f[1] AS INTEGER) AS VARCHAR) END AS outcome
  FROM sp) GROUP BY outcome"""


def load_visits(lines: DataFrame, output: str) -> DataFrame:
    """Write ``visits`` and ``bad_lines`` below ``output`` and return, per month
    of release, the lines received and loaded and the bad ones by reason.
    Lines without visitee or with a bad time are in both tables."""
    spark = lines.sparkSession
    parse_visits(lines).select(*VISIT_COLUMNS).write.parquet(f"{output}/visits")
    visit_quarantine(lines).write.parquet(f"{output}/bad_lines")
    loaded = spark.read.parquet(f"{output}/visits").select("received_at", F.lit("loaded").alias("reason"))
    bad = spark.read.parquet(f"{output}/bad_lines").select("received_at", "reason")
    month = F.trunc("received_at", "month").alias("month")
    return loaded.unionByName(bad).groupBy(month).agg(
        F.count_if(F.col("reason").isin("loaded", "short")).alias("received"),
        *(F.count_if(F.col("reason") == reason).alias(reason) for reason in ("loaded", "short", "no_visitee", "bad_time")))


def load_posts(lines: DataFrame, output: str) -> DataFrame:
    """Write ``posts`` and ``bad_lines`` below ``output`` and return the number
    of lines by outcome: their post type, or why they are bad."""
    spark = lines.sparkSession
    parse_posts(lines).write.parquet(f"{output}/posts")
    post_quarantine(lines).write.parquet(f"{output}/bad_lines")
    loaded = spark.read.parquet(f"{output}/posts").select(F.col("post_type").cast("string").alias("outcome"))
    bad = spark.read.parquet(f"{output}/bad_lines").select(F.col("reason").alias("outcome"))
    return loaded.unionByName(bad).groupBy("outcome").agg(F.count("*").alias("lines"))


# -- the visitor log by release month ----------------------------------------

MONTHLY = ("month DATE, received_at TIMESTAMP_NTZ, line STRING, visitor_last STRING, visitor_first STRING, visitor_mid STRING, "
           "arrived_raw STRING, scheduled_raw STRING, visitee_last STRING, visitee_first STRING, arrived_at TIMESTAMP_NTZ, "
           "made_at TIMESTAMP_NTZ, scheduled_at TIMESTAMP_NTZ")
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without one


def _loads(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """The finished loads of a table by month, with the months that each holds."""
    store, place = file_system(spark, table)
    loads = {}
    for load in store.listStatus(place) if store.exists(place) else ():
        names = [x.getPath().getName() for x in store.listStatus(load.getPath())]
        if "_SUCCESS" in names:
            loads[load.getPath().toString()] = [x.split("=", 1)[1] for x in names if x.startswith("month=")]
    return loads


def add_months(lines: DataFrame, table: str) -> list[str]:
    """Add to ``table`` the visits of every release month that it doesn't hold,
    and return its months.  Stored months stay as they are, so lines that are
    released for them later are not added.  Lines without release time are a
    month of their own.

    A run writes one folder with a folder per month in it, and counts once it
    has ended: after a failure the next run adds the same months again."""
    spark = lines.sparkSession
    if "received_at" not in lines.columns:
        lines = lines.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    held = [month for months in _loads(spark, table).values() for month in months]
    month = F.trunc("received_at", "month")
    new = lines.where(~F.coalesce(month.cast("string"), F.lit(NO_MONTH)).isin(held))
    (parse_visits(new).select(month.alias("month"), *VISIT_COLUMNS)
     .write.partitionBy("month").parquet(f"{table.rstrip('/')}/load={uuid.uuid4().hex}"))
    return sorted({month for months in _loads(spark, table).values() for month in months})


def read_months(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``add_months`` fills.  A filter on ``month`` reads only the
    folders of those months."""
    loads = [path for path, months in _loads(spark, table).items() if months]
    if not loads:
        return spark.createDataFrame([], MONTHLY)
    columns = [x.split()[0] for x in MONTHLY.split(", ")]
    return spark.read.schema(MONTHLY).option("basePath", table).parquet(*loads).select(*columns)


def visit_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole visitor log loaded into two tables, accounted for by month."""
    return load_visits(tables.lines(spark, tables_dir, "visit_lines"), new_work_path(spark, "visit-log"))


def post_dump_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole post dump loaded into two tables, accounted for by outcome."""
    return load_posts(tables.lines(spark, tables_dir, "post_lines"), new_work_path(spark, "post-dump"))
