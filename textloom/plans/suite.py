"""Run every report job over one folder of line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.plans import jobs
from textloom.plans.tables import table_path
from textloom.session import new_work_path

# Which line table feeds each job input.
INPUT_TABLES = {
    "titles": "title_lines",
    "stop_words": "stop_words",
    "delimiters": "delimiter_set",
    "links": "link_lines",
    "league": "league_lines",
    "visits": "visit_lines",
    "posts": "post_lines",
}


def run_report_suite(spark: SparkSession, tables_dir: str, output_root: str) -> DataFrame:
    """Run all fourteen report jobs over the line tables of ``tables_dir``,
    each into ``output_root/<job>``; see ``run_jobs``."""
    paths = {opt: table_path(tables_dir, table) for opt, table in INPUT_TABLES.items()}
    return run_jobs(spark, paths, output_root)


def run_jobs(spark: SparkSession, inputs: dict[str, str], output_root: str) -> DataFrame:
    """Run all fourteen report jobs with the input paths in ``inputs``
    (keys as in ``INPUT_TABLES``), each into ``output_root/<job>``, and
    return ``job, output, lines`` counted from the written folders."""
    root = output_root.rstrip("/")
    written = []
    for name, (fn, needs) in jobs.JOBS.items():
        kwargs = {opt: inputs[opt] for opt in needs}
        out = f"{root}/{name}"
        fn(spark, output=out, **kwargs)
        written.append((name, out))
    counted = [spark.read.text(out).select(F.lit(name).alias("job")) for name, out in written]
    lines = reduce(DataFrame.unionByName, counted).groupBy("job").agg(F.count(F.lit(1)).alias("lines"))
    # One row per job, so a job that wrote no line still shows with 0.
    listing = spark.createDataFrame(written, "job string, output string")
    return (listing.join(lines, "job", "left")
            .select("job", "output", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report jobs over ``tables_dir``, written below a fresh folder in
    the session's shared work folder."""
    return run_report_suite(spark, tables_dir, new_work_path(spark, "reports"))
