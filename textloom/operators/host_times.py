"""What the visitor log tells about hosts over time (see ``sources.visits``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.labels import visitee_label, visitor_label
from textloom.operators.periods import latest_event, merge_periods
from textloom.sources.visits import with_exit_times
from textloom.storage import stored

WINDOW_DAYS = 28


def _host_stays(visits: DataFrame) -> DataFrame:
    """Distinct lines that name a host, with their exit time."""
    named = visits.where(F.col("visitee_first").isNotNull()).select(
        "line", visitee_label().alias("visitee"), visitor_label().alias("visitor"), "arrived_at", "scheduled_at").distinct()
    return with_exit_times(named)


def host_busy_periods(visits: DataFrame) -> DataFrame:
    """For each line whose visitor came before the appointment: ``busy_from`` and
    ``busy_until`` of the meetings that kept the host busy at that moment, or
    nulls.  A meeting lasts from the later of arrival and appointment up to, not
    including, the exit."""
    rows = stored(_host_stays(visits.where("arrived_at is not null and scheduled_at is not null")), "host-stays")
    meetings = (rows.select("visitee", F.greatest("arrived_at", "scheduled_at").alias("busy_from"), F.col("left_at").alias("busy_until"))
                .where("busy_until > busy_from"))
    early = rows.where("arrived_at < scheduled_at").select("line", "visitee", "arrived_at")
    found = latest_event(early, merge_periods(meetings, "visitee", "busy_from", "busy_until"), "visitee", "arrived_at", "busy_from")
    busy = F.col("arrived_at") < F.col("event.busy_until")
    return found.select("line", "visitee", "arrived_at", *(F.when(busy, F.col("event")[x]).alias(x) for x in ("busy_from", "busy_until")))


def last_exit_before_arrival(visits: DataFrame) -> DataFrame:
    """For each line with an arrival: when the last of the host's visitors to have
    left by then did so (``last_exit``), and who that was; the first label of several."""
    rows = stored(_host_stays(visits.where("arrived_at is not null")), "host-stays")
    exits = (rows.where("left_at > arrived_at").groupBy("visitee", F.col("left_at").alias("last_exit"))
             .agg(F.min("visitor").alias("last_visitor")))
    arrivals = rows.select("line", "visitee", "arrived_at")
    return (latest_event(arrivals, exits, "visitee", "arrived_at", "last_exit", strictly=True)
            .select("line", "visitee", "arrived_at", "event.last_exit", "event.last_visitor"))


def unusual_host_days(visits: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each host's ``visits`` on a day beside the ``days`` calendar days before
    it: their mean (``usual``), and by how many of their standard deviations the
    day differs from it (``score``; null if they are all equal).

    Days without visits count as 0 and have no row, so sums over a frame of dates
    give both."""
    daily = (visits.where(F.col("scheduled_at").isNotNull() & F.col("visitee_first").isNotNull())
             .groupBy(visitee_label().alias("visitee"), F.to_date("scheduled_at").alias("day")).agg(F.count("*").alias("visits")))
    before = Window.partitionBy("visitee").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    total = F.coalesce(F.sum("visits").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("visits") * F.col("visits")).over(before), F.lit(0))
    spread = days * F.col("squares") - F.col("total") * F.col("total")  # whole numbers, so 0 is exact
    return (daily.withColumn("total", total).withColumn("squares", squares)
            .select("visitee", "day", "visits", (F.col("total") / days).alias("usual"),
                    F.when(spread > 0, (days * F.col("visits") - F.col("total")) / F.sqrt(spread)).alias("score")))


def visit_subtotals(visits: DataFrame) -> DataFrame:
    """Visits and distinct visitors of each year, month and host (``level`` 3), of
    each month (2), of each year (1) and of the whole log (0).  Rows without
    appointment or host are groups of their own, with nulls; ``level`` tells them
    from subtotals.  Rows are reduced to one per group and visitor first."""
    host = F.when(F.col("visitee_first").isNotNull(), visitee_label())
    reduced = (visits.groupBy(F.year("scheduled_at").alias("year"), F.month("scheduled_at").alias("month"),
                              host.alias("visitee"), visitor_label().alias("visitor")).agg(F.count("*").alias("visits")))
    level = 3 - F.bit_count(F.grouping_id())
    return (reduced.rollup("year", "month", "visitee")
            .agg(level.cast("int").alias("level"), F.sum("visits").alias("visits"), F.count_distinct("visitor").alias("visitors"))
            .select("level", "year", "month", "visitee", "visits", "visitors"))


def top_hosts_per_month(visits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hosts with the most appointments in each month, the first label of
    equal ones first, and their ``previous_position`` in the list of the month
    before.  Every task keeps its ``n`` best hosts of a month before the shuffle."""
    counts = (visits.where(F.col("scheduled_at").isNotNull() & F.col("visitee_first").isNotNull())
              .groupBy(F.trunc("scheduled_at", "month").alias("month"), visitee_label().alias("visitee")).agg(F.count("*").alias("visits")))
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("visits"), "visitee"))
    listed = counts.withColumn("position", place).where(F.col("position") <= n)
    earlier = Window.partitionBy("visitee").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return listed.select("month", "position", "visitee", "visits", F.when(follows, F.lag("position").over(earlier)).alias("previous_position"))


def release_changes(lines: DataFrame) -> DataFrame:
    """Lines whose number of copies differs between a release month (of
    ``received_at``) and the one before it that has any: ``before`` and ``after``.
    Lines without release time are in no release.

    A month's counts also stand for what the next one is compared with, so one
    aggregation gives both sides."""
    counts = stored(lines.where("received_at is not null").groupBy(F.trunc("received_at", "month").alias("month"), "line")
                    .agg(F.count("*").alias("n")), "release-lines")
    # One row per month of the calendar.
    months = counts.select("month").distinct().withColumn("next", F.lead("month").over(Window.orderBy("month")))
    sides = F.array(F.struct(F.col("month"), F.lit(0).cast("bigint").alias("before"), F.col("n").alias("after")),
                    F.struct(F.col("next").alias("month"), F.col("n").alias("before"), F.lit(0).cast("bigint").alias("after")))
    return (counts.join(months, "month").select("line", F.inline(sides)).where("month is not null")
            .groupBy("month", "line").agg(F.sum("before").alias("before"), F.sum("after").alias("after")).where("before <> after"))
