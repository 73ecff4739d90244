"""Visitor-log queries over ``visit_lines``.

SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.operators import visits as ops
from textloom.operators.reports import punctuality_lines, span_lines
from textloom.plans import tables
from textloom.sources.visits import VISIT_COLUMNS, parse_visits, visit_quarantine

# Sampling parameters of the filtering job.
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

_PAT = r"'^(\d+)/(\d+)/(\d+) (\d+):(\d+)'"


def _ts_sql(x: str) -> str:
    p = [f"TRY_CAST(regexp_extract({x}, {_PAT}, {i}) AS BIGINT)" for i in range(1, 6)]
    return (f"(CASE WHEN regexp_matches({x}, {_PAT}) "
            f"THEN make_timestamp({p[2]}, 1, 1, 0, 0, 0) + to_months(CAST({p[0]} - 1 AS INTEGER)) "
            f"+ to_minutes(({p[1]} - 1) * 1440 + {p[3]} * 60 + {p[4]}) END)")


_VISITS_CTE = f"""
sv AS (SELECT received_at, line, string_split(line, ',') AS f FROM visit_lines),
visits AS (
  SELECT received_at, line, f[1] AS visitor_last, f[2] AS visitor_first, f[3] AS visitor_mid,
         nullif(f[7], '') AS arrived_raw, nullif(f[12], '') AS scheduled_raw,
         nullif(f[20], '') AS visitee_last, nullif(f[21], '') AS visitee_first,
         {_ts_sql('f[7]')} AS arrived_at, {_ts_sql('f[11]')} AS made_at, {_ts_sql('f[12]')} AS scheduled_at,
         len(f) AS fields
  FROM sv WHERE len(f) >= 11),
labelled AS (
  SELECT *, coalesce(visitor_last, '') || ' ' || coalesce(visitor_first, '') || ' ' || coalesce(visitor_mid, '')
              AS visitor,
            coalesce(visitee_last, '') || ' ' || coalesce(visitee_first, '') AS visitee,
            coalesce(visitor_last, '') || ' ' || coalesce(visitor_first, '') || ', ' ||
            coalesce(visitee_last, '') || ' ' || coalesce(visitee_first, '') AS pair
  FROM visits),
delays AS (
  SELECT * FROM (SELECT *, date_diff('minute', scheduled_at, arrived_at) AS delay_minutes,
                        CAST(hour(scheduled_at) AS INTEGER) AS hour
                 FROM labelled WHERE arrived_at IS NOT NULL AND scheduled_at IS NOT NULL)
  WHERE delay_minutes < 1440),
pairs AS (SELECT pair, count(*) AS visits FROM labelled WHERE fields >= 21 GROUP BY pair),
span AS (SELECT visitor, min(made_at) AS first_at, max(made_at) AS last_at, count(*) AS visits
         FROM labelled WHERE made_at IS NOT NULL GROUP BY visitor)
"""


def _punct_sql(key: str) -> str:
    return f"""SELECT {key}, count(*) AS appointments, avg(abs(delay_minutes)) AS mean_abs_delay,
  count(*) FILTER (WHERE delay_minutes > 0) AS late,
  coalesce(avg(delay_minutes) FILTER (WHERE delay_minutes > 0), 0.0) AS mean_late,
  count(*) FILTER (WHERE delay_minutes < 0) AS early,
  coalesce(avg(-delay_minutes) FILTER (WHERE delay_minutes < 0), 0.0) AS mean_early"""


PARSED_VISITS_SQL = f"WITH {_VISITS_CTE} SELECT {', '.join(VISIT_COLUMNS)} FROM visits"
VISIT_LINE_QUARANTINE_SQL = f"""WITH {_VISITS_CTE}
SELECT received_at, line, reason FROM (
  SELECT received_at, line, CASE WHEN len(f) < 11 THEN 'short' WHEN len(f) < 21 THEN 'no_visitee'
                                 WHEN f[11] <> '' AND {_ts_sql('f[11]')} IS NULL THEN 'bad_time' END AS reason
  FROM sv) WHERE reason IS NOT NULL"""
VISIT_PAIR_COUNTS_SQL = f"WITH {_VISITS_CTE} SELECT pair, visits FROM pairs"
TOP_VISIT_PAIRS_SQL = f"""WITH {_VISITS_CTE},
kept AS (SELECT * FROM pairs ORDER BY visits DESC, pair DESC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY visits, pair) AS INTEGER) AS position, pair, visits FROM kept"""
VISITOR_SPAN_SQL = f"WITH {_VISITS_CTE} SELECT visitor, first_at, last_at, visits FROM span"
INCOMPLETE_VISITS_SQL = f"""WITH {_VISITS_CTE}
SELECT received_at, line FROM visits WHERE arrived_raw IS NULL OR scheduled_raw IS NULL"""
KEYED_VISIT_SAMPLE_SQL = f"""WITH {_VISITS_CTE}
SELECT received_at, line FROM visits
WHERE arrived_raw IS NULL OR scheduled_raw IS NULL
   OR CAST(('0x' || substr(md5('{SAMPLE_SEED}:' || line), 1, 8)) AS BIGINT) % 10000 < 1000"""
ARRIVAL_DELAYS_SQL = f"""WITH {_VISITS_CTE}
SELECT received_at, line, hour, delay_minutes,
       CASE WHEN delay_minutes > 0 THEN 'late' WHEN delay_minutes < 0 THEN 'early' ELSE 'on_time' END AS status
FROM delays"""
HOURLY_PUNCTUALITY_SQL = f"WITH {_VISITS_CTE} {_punct_sql('hour')} FROM delays GROUP BY hour"
VISITEE_PUNCTUALITY_SQL = f"""WITH {_VISITS_CTE} {_punct_sql('visitee')} FROM delays
WHERE visitee_first IS NOT NULL GROUP BY visitee"""
TOP_VISITEES_SQL = f"""WITH {_VISITS_CTE},
hosts AS (SELECT visitee, count(*) AS visits, count(DISTINCT visitor) AS visitors FROM labelled
          WHERE visitee_first IS NOT NULL GROUP BY visitee)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitee) AS INTEGER) AS position, visitee, visits, visitors
FROM hosts ORDER BY visits DESC, visitee LIMIT 10"""
TOP_VISITORS_SQL = f"""WITH {_VISITS_CTE}
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visitor) AS INTEGER) AS position, visitor, first_at, last_at,
       visits FROM span ORDER BY visits DESC, visitor LIMIT 10"""
DAILY_APPOINTMENTS_SQL = f"""WITH {_VISITS_CTE}
SELECT CAST(scheduled_at AS DATE) AS day, count(*) AS visits, count(DISTINCT visitor) AS visitors,
       count(arrived_at) AS arrived
FROM labelled WHERE scheduled_at IS NOT NULL GROUP BY CAST(scheduled_at AS DATE)"""
VISITOR_NAME_VARIANTS_SQL = f"""WITH {_VISITS_CTE},
named AS (SELECT visitor, upper(trim(coalesce(visitor_last, ''))) AS last, upper(trim(coalesce(visitor_first, ''))) AS first,
                 upper(trim(coalesce(visitor_mid, ''))) AS initial FROM labelled),
initials AS (SELECT last, first, count(DISTINCT initial) AS n, min(initial) AS one FROM named
             WHERE initial <> '' GROUP BY ALL)
SELECT rtrim(last || ' ' || first || ' ' || CASE WHEN n = 1 THEN one ELSE initial END) AS name,
       count(DISTINCT visitor) AS labels, count(*) AS visits
FROM named LEFT JOIN initials USING (last, first) GROUP BY 1 HAVING count(DISTINCT visitor) >= 2"""
BUILDING_OCCUPANCY_SQL = f"""WITH {_VISITS_CTE},
exits AS (SELECT DISTINCT line, arrived_at, string_split(line, ',')[9] AS left_raw FROM visits),
timed AS (SELECT line, arrived_at, {_ts_sql('left_raw')} AS left_at FROM exits),
stays AS (SELECT * FROM timed WHERE left_at > arrived_at),
moments AS (SELECT arrived_at AS moment FROM stays UNION
            SELECT CAST(CAST(arrived_at AS DATE) AS TIMESTAMP) FROM stays),
inside AS (SELECT moment, count(*) FILTER (WHERE left_at IS NOT NULL) AS n FROM moments
           LEFT JOIN stays ON arrived_at <= moment AND left_at > moment GROUP BY moment),
days AS (SELECT CAST(arrived_at AS DATE) AS day, count(*) AS stays FROM stays GROUP BY 1),
peaks AS (SELECT CAST(moment AS DATE) AS day, moment, n,
                 row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) AS place FROM inside)
SELECT day, stays, n AS peak, moment AS peak_at FROM days JOIN peaks USING (day) WHERE place = 1"""
VISITOR_RETURN_COHORTS_SQL = f"""WITH {_VISITS_CTE},
m AS (SELECT DISTINCT visitor, date_trunc('month', scheduled_at) AS month FROM labelled WHERE scheduled_at IS NOT NULL),
c AS (SELECT visitor, min(month) AS cohort FROM m GROUP BY visitor)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       count(*) AS visitors FROM m JOIN c USING (visitor) GROUP BY ALL"""
VISITOR_COMPANIONS_SQL = f"""WITH {_VISITS_CTE},
guests AS (SELECT DISTINCT visitee, scheduled_at, visitor FROM labelled WHERE scheduled_at IS NOT NULL AND visitee_first IS NOT NULL)
SELECT a.visitor, b.visitor, count(*) AS meetings, count(DISTINCT visitee) AS hosts, min(scheduled_at), max(scheduled_at)
FROM guests a JOIN guests b USING (visitee, scheduled_at) WHERE a.visitor < b.visitor GROUP BY ALL"""
VISITOR_SPAN_REPORT_LINES_SQL = f"""WITH {_VISITS_CTE}
SELECT visitor || chr(9) || strftime(first_at, '%a %b %d %H:%M:%S') || ' UTC ' || strftime(first_at, '%Y')
       || ' ' || strftime(last_at, '%a %b %d %H:%M:%S') || ' UTC ' || strftime(last_at, '%Y') || ' ' || visits AS line
FROM span"""


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor log of ``tables_dir`` as parsed rows (with the field count)."""
    return parse_visits(tables.lines(spark, tables_dir, "visit_lines"))


def delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delays of the parsed log (all parsed columns kept)."""
    return ops.arrival_delays(visits(spark, tables_dir))


def parsed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor log split into fields, with its three times parsed."""
    return visits(spark, tables_dir).select(*VISIT_COLUMNS)


def visit_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines set aside, with the first reason that applies."""
    return visit_quarantine(tables.lines(spark, tables_dir, "visit_lines"))


def visit_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per visitor/visitee name pair."""
    return ops.visit_pair_counts(visits(spark, tables_dir))


def top_visit_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent visitor/visitee pairs, listed in ascending order."""
    return ops.top_visit_pairs(visit_pair_counts(spark, tables_dir), 10)


def visitor_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor: first and last appointment-made time and the number of rows."""
    return ops.visitor_span(visits(spark, tables_dir))


def incomplete_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row missing an arrival or appointment time."""
    return ops.incomplete_visits(visits(spark, tables_dir)).select("received_at", "line")


def incomplete_visits_with_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incomplete row plus an unseeded random tenth of the others,
    sorted by line."""
    kept = ops.sample_keep_incomplete(visits(spark, tables_dir), fraction=SAMPLE_FRACTION)
    return kept.select("received_at", "line").orderBy("line")


def keyed_visit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incomplete rows plus a tenth of the others chosen by a hash of the
    line, so repeated lines are kept or dropped together."""
    kept = ops.sample_keep_incomplete(visits(spark, tables_dir), fraction=SAMPLE_FRACTION,
                                      seed=SAMPLE_SEED, key_cols=["line"])
    return kept.select("received_at", "line")


def arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from appointment to arrival per row with both times, labelled late, early or on time."""
    return delays(spark, tables_dir).select("received_at", "line", "hour", "delay_minutes", "status")


def hourly_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per appointment hour: counts and mean delays of the kept rows."""
    return ops.hourly_punctuality(delays(spark, tables_dir))


def visitee_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality of each host's visitors: counts and mean delays per visitee."""
    return ops.visitee_punctuality(delays(spark, tables_dir))


def top_visitees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hosts with the most rows, with their distinct visitors."""
    return ops.top_visitees(visits(spark, tables_dir), 10)


def top_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten visitors with the most rows, with their first and last made times."""
    return ops.top_visitors(visitor_span(spark, tables_dir), 10)


def daily_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per appointment day: rows, distinct visitors and rows with a recorded arrival."""
    return ops.daily_appointments(visits(spark, tables_dir))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct visitors (HyperLogLog++)."""
    return ops.approx_distinct_visitors(visits(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per appointment hour: rows and approximate median and 90th percentile delay."""
    return ops.approx_delay_quantiles(delays(spark, tables_dir))


def visitor_span_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor-span job's text lines, dates in the classic long format."""
    return span_lines(visitor_span(spark, tables_dir))


def punctuality_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The punctuality job's text lines: named values per hour."""
    return punctuality_lines(hourly_punctuality(spark, tables_dir))


def visitor_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors whose name is written in several ways (case, spacing, a
    missing middle initial), for clean-up before per-visitor reports."""
    return ops.visitor_name_variants(visits(spark, tables_dir))


def visitor_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By month of their first appointment, how many visitors come again in later months."""
    return ops.return_cohorts(visits(spark, tables_dir))


def building_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: the most visitors inside the building at one moment, and when."""
    return ops.building_occupancy(visits(spark, tables_dir))


def visitor_companions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two visitors who come to the same meetings, and how often."""
    return ops.companions(visits(spark, tables_dir))
