"""The visitor log: comma-separated records with no quoting rules.

Only eight of the 28 positions are used.  Quotes are ordinary characters, so
a quoted name holding a comma shifts every later field, exactly as a plain
split would; such a line is read by its shifted fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.functions.times import time_parts, timestamp_from_parts
from textloom.sources.lines import read_lines

# A record needs the appointment-made time (position 10) to be usable and
# the visitee's first name (position 20) to take part in pair counts.
MIN_FIELDS = 11
MIN_FIELDS_WITH_VISITEE = 21

VISIT_COLUMNS = ["received_at", "line", "visitor_last", "visitor_first", "visitor_mid",
                 "arrived_raw", "scheduled_raw", "visitee_last", "visitee_first",
                 "arrived_at", "made_at", "scheduled_at"]


def _fields() -> Column:
    return F.split(F.col("line"), ",", -1)


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _with_fields(lines: DataFrame) -> DataFrame:
    if "received_at" not in lines.columns:
        lines = lines.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    return lines.select("received_at", "line", _fields().alias("f"))


def parse_visits(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Typed visit rows from a line table (``line`` and optional
    ``received_at``).

    Rows with fewer than 11 fields are left out (``on_bad='drop'``) or fail
    the job (``on_bad='error'``); see ``visit_quarantine`` for the rows left
    out.  Name fields stay as given, ``''`` included; empty or missing raw
    times and visitee fields are NULL; times that do not start with
    ``M/D/Y H:MM`` are NULL.  ``fields`` is the line's field count; the
    columns of ``VISIT_COLUMNS`` are the parsed record itself."""
    rows = _with_fields(lines)
    n = F.size("f")
    if on_bad == "error":
        rows = rows.withColumn("f", F.when(n >= MIN_FIELDS, F.col("f")).otherwise(
            F.raise_error(F.concat(F.lit("visit line has too few fields: "), F.col("line")))
            .cast("array<string>")))
    elif on_bad != "drop":
        raise ValueError("on_bad must be 'drop' or 'error'")
    rows = rows.where(n >= MIN_FIELDS)
    # Two projections: the time fields are matched once each, and the
    # timestamps are built from the extracted parts.
    split = rows.select(
        "received_at", "line",
        _field(0).alias("visitor_last"),
        _field(1).alias("visitor_first"),
        _field(2).alias("visitor_mid"),
        _nonempty(_field(6)).alias("arrived_raw"),
        _nonempty(_field(11)).alias("scheduled_raw"),
        _nonempty(_field(19)).alias("visitee_last"),
        _nonempty(_field(20)).alias("visitee_first"),
        time_parts(_field(6)).alias("_arrived"),
        time_parts(_field(10)).alias("_made"),
        time_parts(_field(11)).alias("_scheduled"),
        F.size("f").alias("fields"),
    )
    # The parsed times come out of a one-row generator: filters on them then
    # stay above it instead of being inlined, with the whole parse, into the
    # scan's filter once per use.
    times = F.array(F.struct(
        timestamp_from_parts(F.col("_arrived")).alias("arrived_at"),
        timestamp_from_parts(F.col("_made")).alias("made_at"),
        timestamp_from_parts(F.col("_scheduled")).alias("scheduled_at")))
    return split.select(
        "received_at", "line", "visitor_last", "visitor_first", "visitor_mid", "arrived_raw",
        "scheduled_raw", "visitee_last", "visitee_first", F.inline(times), "fields")


def with_exit_times(visits: DataFrame) -> DataFrame:
    """Parsed visits with ``left_at``, the time the visitor left the building."""
    times = F.array(F.struct(timestamp_from_parts(F.col("_left")).alias("left_at")))  # see parse_visits
    parts = visits.select("*", time_parts(F.get(_fields(), F.lit(8))).alias("_left"))
    return parts.select(*visits.columns, F.inline(times))


def visit_quarantine(lines: DataFrame) -> DataFrame:
    """Bad log rows with the first reason that applies: ``short`` (fewer than
    11 fields), ``no_visitee`` (11 to 20 fields) or ``bad_time`` (the
    appointment-made field is non-empty but does not parse)."""
    rows = _with_fields(lines).withColumn("_made", time_parts(_field(10)))
    n = F.size("f")
    made = _field(10)
    reason = (F.when(n < MIN_FIELDS, "short")
              .when(n < MIN_FIELDS_WITH_VISITEE, "no_visitee")
              .when((made != "") & timestamp_from_parts(F.col("_made")).isNull(), "bad_time"))
    return (rows.select("received_at", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def read_visits(spark: SparkSession, path: str, on_bad: str = "drop") -> DataFrame:
    """Read and parse a visitor log file, folder or line table."""
    return parse_visits(read_lines(spark, path), on_bad)
