"""Access to the raw line tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.sources.lines import as_lines, delimiter_string, lookup_values


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw input table as ``line`` (plus ``received_at`` where stored)."""
    return as_lines(spark.read.parquet(table_path(tables_dir, name)))


def delimiters(spark: SparkSession, tables_dir: str) -> str:
    return delimiter_string(lines(spark, tables_dir, "delimiter_set"))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_values(lines(spark, tables_dir, "stop_words"))


def league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct league members as ``node``."""
    return (lookup_values(lines(spark, tables_dir, "league_lines"), "bigint")
            .withColumnRenamed("value", "node"))
