"""Queries on hosts over time, and on releases, over ``visit_lines``.

SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.operators import host_times as ops
from textloom.operators.summaries import add_daily_visitors, month_ranges, visitors_in
from textloom.plans import tables
from textloom.plans.visits import _VISITS_CTE, _ts_sql, visits
from textloom.session import new_work_path

_STAYS_CTE = f"""{_VISITS_CTE},
lines AS (SELECT DISTINCT line, visitee, visitor, arrived_at, scheduled_at, string_split(line, ',')[9] AS left_raw
          FROM labelled WHERE visitee_first IS NOT NULL AND arrived_at IS NOT NULL),
stays AS (SELECT *, {_ts_sql('left_raw')} AS left_at FROM lines)"""

HOST_BUSY_PERIODS_SQL = f"""WITH {_STAYS_CTE},
meetings AS (SELECT visitee, greatest(arrived_at, scheduled_at) AS begun, left_at FROM stays
             WHERE scheduled_at IS NOT NULL AND left_at > greatest(arrived_at, scheduled_at)),
reached AS (SELECT *, max(left_at) OVER (PARTITION BY visitee ORDER BY begun, left_at
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM meetings),
numbered AS (SELECT *, sum(CASE WHEN begun <= reach THEN 0 ELSE 1 END) OVER (PARTITION BY visitee ORDER BY begun, left_at
                                                                            ROWS UNBOUNDED PRECEDING) AS number FROM reached),
busy AS (SELECT visitee, min(begun) AS busy_from, max(left_at) AS busy_until FROM numbered GROUP BY visitee, number)
SELECT line, s.visitee, arrived_at, busy_from, busy_until FROM stays s
LEFT JOIN busy b ON s.visitee = b.visitee AND busy_from <= arrived_at AND arrived_at < busy_until
WHERE arrived_at < scheduled_at"""
LAST_EXIT_BEFORE_ARRIVAL_SQL = f"""WITH {_STAYS_CTE},
exits AS (SELECT visitee, left_at AS last_exit, min(visitor) AS last_visitor FROM stays WHERE left_at > arrived_at GROUP BY ALL)
SELECT line, s.visitee, arrived_at, last_exit, last_visitor FROM stays s
ASOF LEFT JOIN exits e ON s.visitee = e.visitee AND s.arrived_at > e.last_exit"""
UNUSUAL_HOST_DAYS_SQL = f"""WITH {_VISITS_CTE},
daily AS (SELECT visitee, CAST(scheduled_at AS DATE) AS day, count(*) AS visits FROM labelled
          WHERE scheduled_at IS NOT NULL AND visitee_first IS NOT NULL GROUP BY ALL),
spans AS (SELECT visitee, day, visits, unnest(generate_series(1, 28)) AS back FROM daily),
filled AS (SELECT s.visitee, s.day, s.visits, coalesce(d.visits, 0) AS earlier FROM spans s
           LEFT JOIN daily d ON d.visitee = s.visitee AND d.day = s.day - CAST(s.back AS INTEGER))
SELECT visitee, day, visits, avg(earlier) AS usual,
       CASE WHEN min(earlier) < max(earlier) THEN (visits - avg(earlier)) / stddev_pop(earlier) END AS score
FROM filled GROUP BY visitee, day, visits"""
VISIT_SUBTOTALS_SQL = f"""WITH {_VISITS_CTE},
dated AS (SELECT CAST(year(scheduled_at) AS INTEGER) AS year, CAST(month(scheduled_at) AS INTEGER) AS month,
                 CASE WHEN visitee_first IS NOT NULL THEN visitee END AS host, visitor FROM labelled)
SELECT 3, year, month, host, count(*), count(DISTINCT visitor) FROM dated GROUP BY year, month, host
UNION ALL SELECT 2, year, month, NULL, count(*), count(DISTINCT visitor) FROM dated GROUP BY year, month
UNION ALL SELECT 1, year, NULL, NULL, count(*), count(DISTINCT visitor) FROM dated GROUP BY year
UNION ALL SELECT 0, NULL, NULL, NULL, count(*), count(DISTINCT visitor) FROM dated HAVING count(*) > 0"""
TOP_HOSTS_PER_MONTH_SQL = f"""WITH {_VISITS_CTE},
counts AS (SELECT CAST(date_trunc('month', scheduled_at) AS DATE) AS month, visitee, count(*) AS visits FROM labelled
           WHERE scheduled_at IS NOT NULL AND visitee_first IS NOT NULL GROUP BY ALL),
listed AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY visits DESC, visitee) AS INTEGER) AS position
           FROM counts QUALIFY position <= 10)
SELECT a.month, a.position, a.visitee, a.visits, b.position FROM listed a
LEFT JOIN listed b ON a.visitee = b.visitee AND b.month = a.month - INTERVAL 1 MONTH"""
LOG_RELEASE_CHANGES_SQL = """WITH copies AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, line, count(*) AS n FROM visit_lines
  WHERE received_at IS NOT NULL GROUP BY ALL),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM copies)),
either AS (SELECT m.month, m.previous, c.line FROM months m JOIN copies c ON c.month IN (m.month, m.previous) GROUP BY ALL)
SELECT e.month, e.line, coalesce(p.n, 0) AS before, coalesce(c.n, 0) AS after FROM either e
LEFT JOIN copies c ON c.month = e.month AND c.line = e.line LEFT JOIN copies p ON p.month = e.previous AND p.line = e.line
WHERE coalesce(p.n, 0) <> coalesce(c.n, 0)"""


def host_busy_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each early visitor, the time span in which the host was still busy with others."""
    return ops.host_busy_periods(visits(spark, tables_dir))


def last_exit_before_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each arrival, when the host's previous visitor had left, and who that was."""
    return ops.last_exit_before_arrival(visits(spark, tables_dir))


def unusual_host_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's visits on a day against the 28 days before it."""
    return ops.unusual_host_days(visits(spark, tables_dir))


def visit_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and visitors by year, month and host, with subtotals."""
    return ops.visit_subtotals(visits(spark, tables_dir))


def top_hosts_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest hosts of each month and their place in the month before."""
    return ops.top_hosts_per_month(visits(spark, tables_dir))


def log_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added, dropped or repeated differently from one release month to the next."""
    return ops.release_changes(tables.lines(spark, tables_dir, "visit_lines"))


def distinct_visitors_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors of every range of months, from daily summaries."""
    path = new_work_path(spark, "daily-visitors")
    add_daily_visitors(visits(spark, tables_dir), path)
    return visitors_in(spark, path, month_ranges(spark, path), month=True)
