"""Visitor-log statistics over parsed visits (see ``sources.visits``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.labels import pair_label, visitee_label, visitor_label
from textloom.operators.relational import top_k
from textloom.sources.visits import MIN_FIELDS_WITH_VISITEE, with_exit_times
from textloom.storage import stored

# Arrivals this many minutes late or more are taken as a different visit.
MAX_LATE_MINUTES = 1440


def visit_pair_counts(visits: DataFrame) -> DataFrame:
    """Rows per visitor/visitee pair label, over lines with all 21 name
    fields present."""
    return (visits.where(F.col("fields") >= MIN_FIELDS_WITH_VISITEE)
            .groupBy(pair_label().alias("pair")).agg(F.count(F.lit(1)).alias("visits")))


def top_visit_pairs(pair_counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest pairs by ``(visits, pair)`` -- of two tied pairs the
    greater label survives -- listed ascending: position 1 is the smallest
    kept pair."""
    kept = top_k(pair_counts, n, [F.col("visits").desc(), F.col("pair").desc()], position=None)
    # Numbered on the at most ``n`` kept rows.
    ascending = Window.orderBy(F.col("visits").asc(), F.col("pair").asc())
    return kept.select(F.row_number().over(ascending).cast("int").alias("position"), "pair", "visits")


def visitor_span(visits: DataFrame) -> DataFrame:
    """Per visitor label: earliest and latest appointment-made time and the
    row count, over rows whose made time parsed."""
    return (visits.where(F.col("made_at").isNotNull())
            .groupBy(visitor_label().alias("visitor"))
            .agg(F.min("made_at").alias("first_at"), F.max("made_at").alias("last_at"),
                 F.count(F.lit(1)).alias("visits")))


def incomplete_visits(visits: DataFrame, required_cols: Sequence[str] = ("arrived_raw", "scheduled_raw")) -> DataFrame:
    """Rows missing any required raw field (empty or absent).  A non-empty
    but unparseable time is not missing."""
    return visits.where(_missing(required_cols))


def _missing(required_cols: Sequence[str]) -> Column:
    missing = F.lit(False)
    for c in required_cols:
        missing = missing | F.col(c).isNull()
    return missing


def sample_keep_incomplete(visits: DataFrame, required_cols: Sequence[str] = ("arrived_raw", "scheduled_raw"),
                           fraction: float = 0.1, seed: int | None = None,
                           key_cols: Sequence[str] | None = None) -> DataFrame:
    """Every incomplete row plus a sample of the others.

    Without ``key_cols`` each complete row is kept independently with
    probability ``fraction`` (``rand``; unseeded unless ``seed`` is given).
    With ``key_cols`` the choice is a hash of the key, repeatable and
    independent of partitioning: keep when the first 8 hex digits of
    ``md5('<seed>:<key>')``, as an integer modulo 10000, are below
    ``fraction * 10000``."""
    if key_cols:
        key = F.concat_ws(",", *[F.col(c).cast("string") for c in key_cols])
        digest = F.md5(F.concat(F.lit(f"{seed if seed is not None else 0}:"), key))
        bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10000
        keep = bucket < int(round(fraction * 10000))
    else:
        keep = (F.rand(seed) if seed is not None else F.rand()) < fraction
    return visits.where(_missing(required_cols) | keep)


def arrival_delays(visits: DataFrame, max_late_minutes: int = MAX_LATE_MINUTES) -> DataFrame:
    """Rows with both times, with ``hour`` (of the appointment),
    ``delay_minutes`` (arrival minus appointment) and ``status``.  The cut is
    one-sided: rows ``max_late_minutes`` late or more are dropped, early rows
    stay however early."""
    delay = F.timestamp_diff("MINUTE", F.col("scheduled_at"), F.col("arrived_at"))
    rows = (visits.where(F.col("arrived_at").isNotNull() & F.col("scheduled_at").isNotNull())
            .withColumn("delay_minutes", delay.cast("bigint"))
            .where(F.col("delay_minutes") < max_late_minutes))
    status = (F.when(F.col("delay_minutes") > 0, "late")
              .when(F.col("delay_minutes") < 0, "early").otherwise("on_time"))
    return rows.withColumn("hour", F.hour("scheduled_at").cast("int")).withColumn("status", status)


def punctuality_stats(delays: DataFrame, by: Column | str) -> DataFrame:
    """Per group: appointments, mean absolute delay (on-time rows in the
    denominator), late count and mean lateness, early count and mean
    earliness in positive minutes; an empty late or early group gives 0.0."""
    d = F.col("delay_minutes")
    return delays.groupBy(by).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.avg(F.abs(d)).cast("double").alias("mean_abs_delay"),
        F.count_if(d > 0).alias("late"),
        F.coalesce(F.avg(F.when(d > 0, d)), F.lit(0.0)).cast("double").alias("mean_late"),
        F.count_if(d < 0).alias("early"),
        F.coalesce(F.avg(F.when(d < 0, -d)), F.lit(0.0)).cast("double").alias("mean_early"))


def hourly_punctuality(delays: DataFrame) -> DataFrame:
    """``punctuality_stats`` per appointment hour (at most 24 groups)."""
    return punctuality_stats(delays, "hour")


def visitee_punctuality(delays: DataFrame) -> DataFrame:
    """``punctuality_stats`` per visitee label, over rows naming the visitee."""
    return punctuality_stats(delays.where(F.col("visitee_first").isNotNull()),
                             visitee_label().alias("visitee"))


def top_visitees(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts with most rows, with their distinct visitors.  The
    distinct count aggregates ``(visitee, visitor)`` pairs first, so the one
    dominant host is spread over many tasks."""
    per_host = (visits.where(F.col("visitee_first").isNotNull())
                .groupBy(visitee_label().alias("visitee"))
                .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct(visitor_label()).alias("visitors")))
    return top_k(per_host, n, [F.col("visits").desc(), F.col("visitee").asc()]) \
        .select("position", "visitee", "visits", "visitors")


def top_visitors(span: DataFrame, n: int = 10) -> DataFrame:
    return top_k(span, n, [F.col("visits").desc(), F.col("visitor").asc()]) \
        .select("position", "visitor", "first_at", "last_at", "visits")


def daily_appointments(visits: DataFrame) -> DataFrame:
    """Per appointment day: rows, distinct visitors, rows with an arrival."""
    return (visits.where(F.col("scheduled_at").isNotNull())
            .groupBy(F.to_date("scheduled_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct(visitor_label()).alias("visitors"),
                 F.count_if(F.col("arrived_at").isNotNull()).alias("arrived")))


def approx_distinct_visitors(visits: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of visitor labels (rows with a
    made time); ``rsd`` is the relative standard deviation of the sketch."""
    return (visits.where(F.col("made_at").isNotNull())
            .agg(F.approx_count_distinct(visitor_label(), rsd).cast("bigint").alias("estimate")))


def approx_delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per hour: exact row count and approximate median and 90th percentile
    of the delay, values that occur in the data (rank error about
    1/accuracy)."""
    q = F.percentile_approx("delay_minutes", [0.5, 0.9], accuracy)
    return (delays.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("hour", "rows", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def visitor_name_variants(visits: DataFrame) -> DataFrame:
    """Visitors written in more than one way: ``name`` (last, first and middle
    name, trimmed and upper-cased), the number of its raw ``labels`` and of
    ``visits``.

    A missing middle initial counts as the one initial that the name has
    elsewhere.  If it has several, they are different people, and rows without
    initial belong to none of them.  Rows are reduced to one per label first."""
    last, first, initial = (F.upper(F.trim(F.coalesce(c, F.lit("")))) for c in ("visitor_last", "visitor_first", "visitor_mid"))
    labels = (visits.groupBy(last.alias("last"), first.alias("first"), initial.alias("initial"), visitor_label().alias("label"))
              .agg(F.count(F.lit(1)).alias("visits")))
    same = Window.partitionBy("last", "first")
    known = F.nullif("initial", F.lit(""))
    labels = labels.withColumn("lowest", F.min(known).over(same)).withColumn("highest", F.max(known).over(same))
    person = F.when(F.col("lowest") == F.col("highest"), F.col("lowest")).otherwise(F.col("initial"))
    return (labels.groupBy(F.rtrim(F.concat_ws(" ", "last", "first", person)).alias("name"))
            .agg(F.count(F.lit(1)).alias("labels"), F.sum("visits").alias("visits")).where("labels >= 2"))


def building_occupancy(visits: DataFrame) -> DataFrame:
    """``day, stays, peak, peak_at`` for every day on which a stay begins: how
    many do, the most visitors inside at one moment of that day, and the first
    such moment.  A stay lasts from its arrival up to, not including, its exit;
    repeated lines are one stay.

    Arrivals and exits are summed per minute and then per day, so the running
    totals go over one row per day of the calendar and over a day's minutes."""
    stays = with_exit_times(visits.where("arrived_at is not null").select("line", "arrived_at").distinct()).where("left_at > arrived_at")

    def change(at: Column, visitors: int, begun: int) -> Column:
        return F.struct(at.alias("at"), F.lit(visitors).alias("visitors"), F.lit(begun).alias("begun"))

    midnight = F.to_date("arrived_at").cast("timestamp_ntz")  # a moment of the day that needs no arrival
    changes = F.array(change(F.col("arrived_at"), 1, 1), change(F.col("left_at"), -1, 0), change(midnight, 0, 0))
    moments = (stays.select(F.inline(changes)).groupBy("at")
               .agg(F.sum("visitors").alias("visitors"), F.sum("begun").alias("begun")).withColumn("day", F.to_date("at")))
    days = moments.groupBy("day").agg(F.sum("visitors").alias("visitors"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("day", F.coalesce(F.sum("visitors").over(before), F.lit(0)).alias("carried"))
    inside = F.sum("visitors").over(Window.partitionBy("day").orderBy("at")) + F.col("carried")
    best = F.min(F.struct((-F.col("inside")).alias("less"), "at"))
    return (moments.join(carried, "day").withColumn("inside", inside)
            .groupBy("day").agg(F.sum("begun").alias("stays"), best.alias("best")).where("stays > 0")
            .select("day", "stays", (-F.col("best.less")).alias("peak"), F.col("best.at").alias("peak_at")))


def return_cohorts(visits: DataFrame) -> DataFrame:
    """``cohort, months_later, visitors``: of the visitors whose first
    appointment is in the month ``cohort``, how many have one so many months
    later.  Rows are reduced to one per visitor and month first, so a visitor's
    window is as long as the log has months."""
    month = F.trunc("scheduled_at", "month")
    months = (visits.where(F.col("scheduled_at").isNotNull())
              .select(visitor_label().alias("visitor"), month.alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("visitor"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return (months.withColumn("cohort", cohort).groupBy("cohort", later.alias("months_later"))
            .agg(F.count("*").alias("visitors")))


def companions(visits: DataFrame) -> DataFrame:
    """``visitor_a, visitor_b, meetings, hosts, first_at, last_at`` for every two
    visitors who come to the same meetings: how many these are, with how many
    hosts, and when the first and the last begin.  A meeting is a host at one
    appointment time, whoever arrives; repeated rows are one."""
    guests = (visits.where(F.col("scheduled_at").isNotNull() & F.col("visitee_first").isNotNull())
              .select(visitee_label().alias("visitee"), "scheduled_at", visitor_label().alias("visitor")).distinct())
    guests = stored(guests, "guests")  # so that a join can split a large meeting
    a, b = (guests.withColumnRenamed("visitor", f"visitor_{x}") for x in "ab")
    return (a.join(b, ["visitee", "scheduled_at"]).where("visitor_a < visitor_b").groupBy("visitor_a", "visitor_b")
            .agg(F.count("*").alias("meetings"), F.count_distinct("visitee").alias("hosts"),
                 F.min("scheduled_at").alias("first_at"), F.max("scheduled_at").alias("last_at")))
