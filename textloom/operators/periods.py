"""Periods and moments of time: merging overlapping periods, and the latest event
before a moment.

Both work within a key, say one host.  A key may hold a large part of all rows,
so its days are worked on apart.  What passes from one day to the next is one row
per day, or the periods that are left after merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_periods(periods: DataFrame, key: str, first: str, last: str, gap_minutes: int = 0,
                  totals: Sequence[str] = ()) -> DataFrame:
    """The periods of each ``key``, from ``first`` to ``last``, after bringing
    together those that overlap, touch, or follow within ``gap_minutes``.
    ``totals`` are columns to add up."""
    sums = [F.sum(x).alias(x) for x in totals]
    gap = F.expr(f"INTERVAL '{int(gap_minutes)}' MINUTE")

    def merged(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(first)
        reach = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("_apart", F.coalesce(F.col(first) > reach + gap, F.lit(True)))
        rows = rows.withColumn("_number", F.count_if("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return rows.groupBy(*group, "_number").agg(F.min(first).alias(first), F.max(last).alias(last), *sums)

    # Periods that begin together are one, which tasks find out before any shuffle.
    begun = periods.groupBy(key, first).agg(F.max(last).alias(last), *sums)
    daily = merged(begun.withColumn("_day", F.to_date(first)), key, "_day")
    return merged(daily.drop("_day", "_number"), key).select(key, first, last, *totals)


def latest_event(rows: DataFrame, events: DataFrame, key: str, at: str, event_at: str, strictly: bool = False) -> DataFrame:
    """``rows`` with ``event``: of the events of the same ``key`` up to the time
    ``at`` (before it, if ``strictly``) the latest one, as a struct of the other
    columns of ``events``; null if there is none.  Of several events at one time
    it is the greatest.

    Rows and events are sorted together, and the last event is carried on: within
    a day from row to row, and from day to day by one row each.  No row meets
    more than one event."""
    day = Window.partitionBy("_key", "_day").orderBy("_at", F.lit(1 if strictly else -1) * F.col("_is_event"), "_event")
    both = (rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(0).alias("_is_event"), F.struct("*").alias("_row"))
            .unionByName(events.select(F.col(key).alias("_key"), F.col(event_at).alias("_at"), F.lit(1).alias("_is_event"),
                                       F.struct(event_at, *(x for x in events.columns if x not in (key, event_at))).alias("_event")),
                         allowMissingColumns=True)
            .withColumn("_day", F.to_date("_at")))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("_key", "_day").agg(F.max("_event").alias("_latest"))
               .withColumn("_carried", F.last("_latest", ignorenulls=True).over(earlier)).drop("_latest"))
    today = F.last("_event", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0))
    return (both.withColumn("_today", today).where("_is_event = 0").join(carried, ["_key", "_day"], "left")
            .select("_row.*", F.coalesce("_today", "_carried").alias("event")))
