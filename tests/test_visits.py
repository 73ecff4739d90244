import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from textloom.functions.times import lenient_timestamp
from textloom.operators import visits as ops
from textloom.sources.visits import parse_visits, visit_quarantine

# Made-up log rows: 21 fields each, only the used positions filled.
ROWS = {
    "r1": ("DOE", "JAN", "A", "1/5/2010 9:10", "1/1/2010 8:00", "1/5/2010 9:00", "HOST", "ONE"),
    "r2": ("DOE", "JAN", "A", "1/6/2010 9:10", "1/3/2010 12:30", "1/6/2010 9:30", "HOST", "ONE"),
    "r3": ("DOE", "JAN", "", "1/7/2010 9:00", "1/2/2010 8:00", "1/7/2010 9:00", "HOST", "ONE"),
    "r4": ("ROE", "SAM", "B", "1/6/2010 14:00", "1/2/2010 9:00", "1/5/2010 14:00", "HOST", "TWO"),
    "r5": ("ROE", "SAM", "B", "1/3/2010 14:00", "1/2/2010 10:00", "1/5/2010 14:00", "HOST", "TWO"),
    "r6": ("POE", "KIM", "C", "", "1/4/2010 7:00", "1/5/2010 10:00", "HOST", "TWO"),
    "r7": ("POE", "KIM", "C", "n/a", "1/4/2010 7:30", "1/5/2010 10:00", "HOST", "TWO"),
}


def make_line(last, first, mid, arrived, made, scheduled, host_last, host_first):
    f = [""] * 21
    f[0], f[1], f[2], f[6], f[10], f[11], f[19], f[20] = last, first, mid, arrived, made, scheduled, host_last, host_first
    return ",".join(f)


@pytest.fixture()
def visits(spark):
    lines = [(dt.datetime(2010, 2, 1), make_line(*v)) for v in ROWS.values()]
    return parse_visits(lines_df(spark, lines, with_received_at=True))


def test_pair_counts_and_top(visits):
    counts = {r["pair"]: r["visits"] for r in ops.visit_pair_counts(visits).collect()}
    assert counts == {"DOE JAN, HOST ONE": 3, "POE KIM, HOST TWO": 2, "ROE SAM, HOST TWO": 2}
    top = ops.top_visit_pairs(ops.visit_pair_counts(visits), 2).orderBy("position").collect()
    assert [r["pair"] for r in top] == ["ROE SAM, HOST TWO", "DOE JAN, HOST ONE"]


def test_visitor_span(visits):
    span = {r["visitor"]: (r["first_at"], r["last_at"], r["visits"]) for r in ops.visitor_span(visits).collect()}
    assert len(span) == 4
    assert span["DOE JAN A"] == (dt.datetime(2010, 1, 1, 8, 0), dt.datetime(2010, 1, 3, 12, 30), 2)
    assert span["DOE JAN "][2] == 1


def test_sampling_keeps_every_incomplete_row(visits):
    none = ops.sample_keep_incomplete(visits, fraction=0.0).collect()
    assert [r["line"] for r in none] == [make_line(*ROWS["r6"])]
    assert ops.sample_keep_incomplete(visits, fraction=1.0).count() == 7
    keyed = ops.sample_keep_incomplete(visits, fraction=0.5, seed=42, key_cols=["line"])
    assert sorted(r["line"] for r in keyed.collect()) == sorted(
        r["line"] for r in ops.sample_keep_incomplete(visits.repartition(3), fraction=0.5, seed=42,
                                                      key_cols=["line"]).collect())


def test_delays_cut_is_one_sided(visits):
    got = {r["line"]: r["delay_minutes"] for r in ops.arrival_delays(visits).collect()}
    by_row = {name: got.get(make_line(*v)) for name, v in ROWS.items()}
    assert by_row == {"r1": 10, "r2": -20, "r3": 0, "r4": None, "r5": -2880, "r6": None, "r7": None}


def test_hourly_punctuality(visits):
    got = sorted(tuple(r) for r in ops.hourly_punctuality(ops.arrival_delays(visits)).collect())
    assert got == [(9, 3, 10.0, 1, 10.0, 1, 20.0), (14, 1, 2880.0, 0, 0.0, 1, 2880.0)]


def test_1439_and_1440_minutes(spark):
    lines = [(None, make_line("A", "B", "", "1/6/2010 8:59", "1/1/2010 8:00", "1/5/2010 9:00", "H", "X")),
             (None, make_line("A", "B", "", "1/6/2010 9:00", "1/1/2010 8:00", "1/5/2010 9:00", "H", "X")),
             (None, make_line("A", "B", "", "1/1/2010 9:00", "1/1/2010 8:00", "1/5/2010 9:00", "H", "X"))]
    got = sorted(r["delay_minutes"] for r in ops.arrival_delays(parse_visits(lines_df(spark, lines, True))).collect())
    assert got == [-5760, 1439]


@pytest.mark.parametrize("raw,expected", [
    ("1/5/2010 9:05", dt.datetime(2010, 1, 5, 9, 5)),
    ("1/5/2010 9:05:33", dt.datetime(2010, 1, 5, 9, 5)),
    ("1/5/2010 1:05:00 PM", dt.datetime(2010, 1, 5, 1, 5)),
    ("13/45/2010 9:05", dt.datetime(2011, 2, 14, 9, 5)),
    ("01/05/2010 09:05", dt.datetime(2010, 1, 5, 9, 5)),
    ("1/5/2010", None),
    ("", None),
    ("n/a", None),
    (None, None),
])
def test_lenient_times(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(lenient_timestamp(F.col("raw"))).first()[0] == expected


def test_quarantine_reasons(spark):
    # Made-up malformed log lines.
    good = make_line("A", "B", "", "", "1/1/2010 8:00", "", "H", "X")
    lines = [(None, "X,Y,Z"), (None, ",".join(["a"] * 15)), (None, make_line("A", "B", "", "", "TOA", "", "H", "X")),
             (None, good), (None, make_line("A", "B", "", "", "", "", "H", "X"))]
    got = sorted((r["line"][:5], r["reason"]) for r in visit_quarantine(lines_df(spark, lines, True)).collect())
    assert got == [("A,B,,", "bad_time"), ("X,Y,Z", "short"), ("a,a,a", "no_visitee")]
    parsed = parse_visits(lines_df(spark, lines, True))
    assert parsed.count() == 4
    with pytest.raises(Exception):
        parse_visits(lines_df(spark, lines, True), on_bad="error").collect()


def test_quoted_comma_shifts_fields(spark):
    line = make_line('"DOE', ' JR"', "A", "1/5/2010 9:10", "1/1/2010 8:00", "1/5/2010 9:00", "HOST", "ONE")
    row = parse_visits(lines_df(spark, [(None, line)], True)).first()
    assert row["visitor_last"] == '"DOE' and row["visitor_first"] == ' JR"'


def test_sample_job_keeps_incomplete_rows_and_a_tenth(spark, tables_dir):
    from collections import Counter

    from textloom.plans import visits as plans
    kept = Counter(r["line"] for r in plans.incomplete_visits_with_sample(spark, tables_dir).collect())
    incomplete = Counter(r["line"] for r in plans.incomplete_visits(spark, tables_dir).collect())
    parsed = Counter(r["line"] for r in plans.parsed_visits(spark, tables_dir).collect())
    complete = parsed - incomplete
    sampled = kept - incomplete
    assert all(kept[line] >= n for line, n in incomplete.items())
    assert all(complete[line] >= n for line, n in sampled.items())
    size, total = sum(sampled.values()), sum(complete.values())
    assert abs(size - 0.1 * total) <= 5 * (0.09 * total) ** 0.5 + 1
    ordered = [r["line"] for r in plans.incomplete_visits_with_sample(spark, tables_dir).collect()]
    assert ordered == sorted(ordered)


def test_times_roll_over_as_far_as_the_type_reaches(spark):
    from textloom.functions.times import lenient_timestamp
    raw = ["1/1000001/2021 9:05", "13/45/2021 9:05", "1/1/12021 0:00", "0/1/2021 0:00", "1/1/2021 1000000:00",
           "1/1/999999999 0:00", "1/99999999999999999999/2021 0:00", "1/9999999999999/2021 0:00", "2/1/2021"]
    df = spark.createDataFrame([(x,) for x in raw], "raw string")
    got = [r[0] for r in df.select(lenient_timestamp(df["raw"]).cast("string")).collect()]
    assert got[:5] == ["4758-11-29 09:05:00", "2022-02-14 09:05:00", "+12021-01-01 00:00:00", "2020-12-01 00:00:00",
                       "2135-01-30 16:00:00"]
    assert got[5:] == [None] * 4
