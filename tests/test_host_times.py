"""Hosts over time: periods, latest events, frames of days, releases and summaries."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from textloom.operators import host_times as ops
from textloom.operators.periods import latest_event, merge_periods
from textloom.operators.summaries import add_daily_visitors, visitors_in
from textloom.plans import loads
from textloom.sources.visits import parse_visits

DAY = dt.datetime(2021, 3, 1)


def at(hour, minute=0, day=0):
    return DAY + dt.timedelta(days=day, hours=hour, minutes=minute)


def stay(visitor, arrived, scheduled, left, host="HOST"):
    """A made-up log line."""
    f = [""] * 21
    times = {6: arrived, 8: left, 11: scheduled}
    f[0], f[10], f[19], f[20] = visitor, "1/1/2021 8:00", host, "ONE"
    for i, t in times.items():
        f[i] = f"{t.month}/{t.day}/{t.year} {t.hour}:{t.minute:02}" if t else ""
    return ",".join(f)


def parsed(spark, lines, received=None):
    return parse_visits(lines_df(spark, [(received, x) for x in lines], with_received_at=True))


def test_busy_periods(spark):
    lines = [stay("A", at(9), at(9), at(10)), stay("B", at(9), at(9, 30), at(10, 30)), stay("C", at(10, 10), at(11), None),
             stay("D", at(10, 30), at(11), None), stay("E", at(10, 10), at(11), None, host="OTHER")]
    got = {r["line"]: (r["busy_from"], r["busy_until"]) for r in ops.host_busy_periods(parsed(spark, lines * 2)).collect()}
    free = (None, None)
    assert got == {lines[1]: (at(9), at(10, 30)), lines[2]: (at(9), at(10, 30)), lines[3]: free, lines[4]: free}


def test_last_exit(spark):
    lines = [stay("B", at(9), at(9), at(10)), stay("A", at(9), at(9), at(10)), stay("C", at(9, 30), at(9), at(11)),
             stay("D", at(10, 15), at(11), None), stay("E", at(10), at(10), None), stay("F", at(8, day=40), at(8), None)]
    got = {r["line"]: (r["last_exit"], r["last_visitor"]) for r in ops.last_exit_before_arrival(parsed(spark, lines)).collect()}
    assert got == {**{x: (None, None) for x in (*lines[:3], lines[4])}, lines[3]: (at(10), "A  "), lines[5]: (at(11), "C  ")}


@pytest.mark.parametrize("gap", [0, 45])
def test_merged_periods_over_midnight(spark, gap):
    choose = random.Random(gap)
    rows = []
    for _ in range(400):
        first = DAY + dt.timedelta(minutes=choose.randint(0, 20_000))
        rows.append((choose.choice("ab"), first, first + dt.timedelta(minutes=choose.choice([0, 5, 30, 2000 if choose.random() < .05 else 10])), 1))
    expected = []
    for key in "ab":
        for _, first, last, n in sorted(r for r in rows if r[0] == key):
            if expected and expected[-1][0] == key and first <= expected[-1][2] + dt.timedelta(minutes=gap):
                expected[-1] = (key, expected[-1][1], max(last, expected[-1][2]), expected[-1][3] + n)
            else:
                expected.append((key, first, last, n))
    df = spark.createDataFrame(rows, "k string, first timestamp_ntz, last timestamp_ntz, n long")
    assert sorted(map(tuple, merge_periods(df, "k", "first", "last", gap, ["n"]).collect())) == expected


@pytest.mark.parametrize("strictly", [False, True])
def test_latest_event(spark, strictly):
    choose = random.Random(5)
    rows = [(i, choose.choice("abc"), DAY + dt.timedelta(hours=choose.randint(0, 400))) for i in range(200)] + [(999, "a", None)]
    events = [(choose.choice("ab"), DAY + dt.timedelta(hours=choose.randint(0, 400)), i) for i in range(60)]
    got = latest_event(spark.createDataFrame(rows, "id long, k string, t timestamp_ntz"),
                       spark.createDataFrame(events, "k string, t timestamp_ntz, e long"), "k", "t", "t", strictly).collect()
    assert len(got) == len(rows)
    for row in got:
        before = [(t, e) for k, t, e in events if row["t"] and k == row["k"] and (t < row["t"] or t == row["t"] and not strictly)]
        assert (tuple(row["event"]) if row["event"] else None) == max(before, default=None)


def test_unusual_days(spark):
    lines = [stay("A", None, at(9, day=d), None) for d in range(0, 28, 2) for _ in range(2)] + [stay("A", None, at(9, day=28), None)] * 5
    got = {r["day"]: r for r in ops.unusual_host_days(parsed(spark, lines)).collect()}
    last = got[at(0, day=28).date()]
    assert (last["visits"], last["usual"], last["score"]) == (5, 1.0, 4.0)
    assert (got[DAY.date()]["usual"], got[DAY.date()]["score"]) == (0.0, None)


def test_subtotals_tell_missing_values_from_sums(spark):
    lines = [stay("A", None, at(9), None), stay("B", None, at(9), None), stay("A", None, None, None)]
    got = {tuple(r) for r in ops.visit_subtotals(parsed(spark, lines)).collect()}
    host = "HOST ONE"
    assert got == {(3, 2021, 3, host, 2, 2), (3, None, None, host, 1, 1), (2, 2021, 3, None, 2, 2), (2, None, None, None, 1, 1),
                   (1, 2021, None, None, 2, 2), (1, None, None, None, 1, 1), (0, None, None, None, 3, 2)}


def test_changes_add_up_to_the_last_release(spark):
    lines = [(dt.datetime(2021, m, 3), x) for m, xs in ((1, "aab"), (2, "ab"), (5, "bbc")) for x in xs]
    got = sorted((r["month"].month, r["line"], r["before"], r["after"])
                 for r in ops.release_changes(lines_df(spark, lines, with_received_at=True)).collect())
    assert got == [(1, "a", 0, 2), (1, "b", 0, 1), (2, "a", 2, 1), (5, "a", 1, 0), (5, "b", 1, 2), (5, "c", 0, 1)]


def test_estimates_from_daily_summaries(spark, tmp_path):
    path = str(tmp_path / "summaries")
    days = [[f"V{i}" for i in range(3000 * d, 3000 * d + 6000)] for d in range(3)]  # half come again the next day
    for d, visitors in enumerate([*days, days[0]]):  # the first day is added twice
        add_daily_visitors(parsed(spark, [stay(v, None, at(9, day=d % 3), None) for v in visitors]), path)
    asked = [(a, b) for a in range(3) for b in range(a, 5)] + [(8, 9)]
    ranges = spark.createDataFrame([(at(0, day=a).date(), at(0, day=b).date()) for a, b in asked], "from_day date, to_day date")
    got = {(r["from_day"], r["to_day"]): r["estimate"] for r in visitors_in(spark, path, ranges).collect()}
    for a, b in asked:
        exact = len(set().union(*days[a:b + 1]))
        assert abs(got[at(0, day=a).date(), at(0, day=b).date()] - exact) <= 0.05 * exact


def test_estimated_ranges_of_months(spark, tables_dir):
    from textloom.plans import host_times, visits
    months = {}
    for r in (visits.visits(spark, tables_dir).where("scheduled_at is not null")
              .select(F.trunc("scheduled_at", "month").alias("m"), F.concat_ws("|", "visitor_last", "visitor_first", "visitor_mid").alias("v"))
              .distinct().collect()):
        months.setdefault(r["m"], set()).add(r["v"])
    got = {(r["from_day"], r["to_day"].replace(day=1)): r["estimate"] for r in host_times.distinct_visitors_by_range(spark, tables_dir).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in got.items():
        exact = len(set().union(*(v for m, v in months.items() if a <= m <= b)))
        assert abs(estimate - exact) <= 0.05 * exact + 1


def test_months_are_added_once_and_read_alone(spark, tmp_path):
    table = str(tmp_path / "table")
    lines = [(dt.datetime(2021, m, 3), stay(f"M{m}", None, at(9), None)) for m in (1, 2, 2, 3)] + [(None, stay("NONE", None, at(9), None))]
    assert loads.read_months(spark, table).count() == 0
    assert loads.add_months(lines_df(spark, lines[:3], with_received_at=True), table) == ["2021-01-01", "2021-02-01"]
    late = (dt.datetime(2021, 1, 9), stay("LATE", None, at(9), None))  # its month is closed
    for _ in range(2):
        assert len(loads.add_months(lines_df(spark, [*lines, late], with_received_at=True), table)) == 4
        rows = loads.read_months(spark, table)
        assert sorted(r["line"] for r in rows.collect()) == sorted(x for _, x in lines)
    (tmp_path / "table" / "load=unfinished" / "month=2021-07-01").mkdir(parents=True)
    one = loads.read_months(spark, table).where("month = DATE'2021-02-01'")
    assert [r["visitor_last"] for r in one.collect()] == ["M2", "M2"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
