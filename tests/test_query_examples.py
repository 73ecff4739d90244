"""Whole queries over small made-up tables, and estimates against exact results."""

import datetime as dt
from collections import Counter

import pytest

from textloom.plans import loads, posts, titles, visits


@pytest.fixture()
def folder(spark, tmp_path):
    def write(**named):
        for name, lines in named.items():
            rows = [x if isinstance(x, tuple) else (None, x) for x in lines]
            column = "chars" if name == "delimiter_set" else "line"
            df = spark.createDataFrame(rows, f"received_at timestamp_ntz, {column} string")
            (df if name == "visit_lines" else df.drop("received_at")).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def found(df):
    return sorted(tuple(r) for r in df.collect())


def visit(name, scheduled="", arrived="", left="", made="1/1/2021 8:00"):
    f = [""] * 21
    f[0], f[6], f[8], f[10], f[11], f[20] = name, arrived, left, made, scheduled, "HOST"
    return ",".join(f)


def test_occupancy(spark, folder):
    stays = [("A", "9:00", "10:00"), ("B", "9:30", "11:00"), ("C", "10:00", "12:00")]
    lines = [visit(n, arrived=f"3/1/2021 {a}", left=f"3/1/2021 {b}") for n, a, b in stays]
    overnight = [visit(n, arrived="3/4/2021 23:00", left="3/5/2021 1:00") for n in "DE"] + [visit("F", arrived="3/5/2021 9:00", left="3/5/2021 9:01")]
    got = found(visits.building_occupancy(spark, folder(visit_lines=lines * 2 + overnight)))
    assert got == [(dt.date(2021, 3, 1), 3, 2, dt.datetime(2021, 3, 1, 9, 30)), (dt.date(2021, 3, 4), 2, 2, dt.datetime(2021, 3, 4, 23)),
                   (dt.date(2021, 3, 5), 1, 2, dt.datetime(2021, 3, 5))]


def test_companions(spark, folder):
    monday, tuesday = dt.datetime(2021, 3, 1, 9), dt.datetime(2021, 3, 2, 9)

    def meeting(name, host, time, arrived=""):
        return visit(name, time, arrived).rsplit(",", 2)[0] + f",{host},X"

    lines = [meeting("A", "X", "3/1/2021 9:00", "3/1/2021 9:05"), meeting("B", "X", "3/1/2021 9:00"), meeting("C", "X", "3/1/2021 9:00"),
             meeting("A", "Y", "3/2/2021 9:00"), meeting("B", "Y", "3/2/2021 9:00"), meeting("D", "Y", "3/1/2021 9:00")]
    assert found(visits.visitor_companions(spark, folder(visit_lines=lines + lines[:2]))) == [
        ("A  ", "B  ", 2, 2, monday, tuesday), ("A  ", "C  ", 1, 1, monday, monday), ("B  ", "C  ", 1, 1, monday, monday)]


def test_cohorts(spark, folder):
    lines = [visit("A", "1/5/2021 9:00"), visit("A", "1/9/2021 9:00"), visit("A", "3/5/2021 9:00"), visit("B", "1/5/2021 9:00"),
             visit("B", "1/5/2022 9:00"), visit("C", "2/5/2021 9:00"), visit("D")]
    january, february = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    assert found(visits.visitor_return_cohorts(spark, folder(visit_lines=lines + lines))) == [
        (january, 0, 2), (january, 2, 1), (january, 12, 1), (february, 0, 1)]


def test_word_pairs(spark, folder):
    lines = ["red_fox fox", "Fox_red", "red_the dog", ""]
    named = folder(title_lines=lines, stop_words=["the"], delimiter_set=[" _"])
    expected = [("dog", "red", 1, pytest.approx(4 / 3)), ("fox", "red", 2, pytest.approx(2 * 4 / 6))]
    assert found(titles.word_associations(spark, named)) == expected


def test_accepted_answers(spark, folder):
    # type, id, accepted answer, parent, score, tag
    lines = ["1,1,11,,0,x", "2,11,,1,5,", "2,12,,1,5,",  # found, best with a tie
             "1,2,21,,0,x", "2,21,,2,1,", "2,22,,2,3,",  # found, another is better
             "1,3,99,,0,x", "2,31,,3,1,",  # accepted answer doesn't exist
             "1,4,,,0,y", "2,41,,4,1,"]  # nothing accepted
    assert found(posts.accepted_answer_check(spark, folder(post_lines=lines))) == [("x", 3, 2, 1)]


def test_accounts_of_loads(spark, folder):
    may, june = dt.datetime(2021, 5, 30), dt.datetime(2021, 6, 1)
    good, bad_time, no_host = visit("A"), visit("A", made="soon"), ",".join(["1/1/2021 8:00"] * 15)
    named = folder(visit_lines=[(may, good), (may, good), (may, "x,y"), (june, bad_time), (june, no_host)],
                   post_lines=["1,1,,,0,x", "7,2,,,0,", "7,2,,,0,", "?,3,,,0,", "2,4"])
    assert found(loads.visit_log_load(spark, named)) == [(dt.date(2021, 5, 1), 3, 2, 1, 0, 0), (dt.date(2021, 6, 1), 2, 2, 0, 1, 1)]
    assert found(loads.post_dump_load(spark, named)) == [("1", 1), ("7", 2), ("bad_type", 1), ("short", 1)]


def test_estimated_visitors(spark, tables_dir):
    exact = visits.visitor_span(spark, tables_dir).count()
    assert abs(visits.approx_distinct_visitors(spark, tables_dir).first()["estimate"] - exact) <= 0.02 * exact


def test_estimated_delays(spark, tables_dir):
    delays = {}
    for row in visits.arrival_delays(spark, tables_dir).collect():
        delays.setdefault(row["hour"], []).append(row["delay_minutes"])
    got = visits.approx_delay_quantiles(spark, tables_dir).collect()
    assert {r["hour"] for r in got} == set(delays)
    for r in got:
        values = delays[r["hour"]]
        assert r["rows"] == len(values)
        for share, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert value in values
            assert sum(x < value for x in values) <= (share + 0.01) * len(values)
            assert sum(x <= value for x in values) >= (share - 0.01) * len(values)


def plain_ranks(links, beta, k=15):
    """PageRank of a small graph without repeated lines: dead ends lose their rank."""
    pages = sorted({*links, *(x for targets in links.values() for x in targets)})
    rank = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(k):
        new = Counter(dict.fromkeys(pages, (1 - beta) / len(pages)))
        for page, targets in links.items():
            for target in targets:
                new[target] += beta * rank[page] / len(targets)
        rank = new
    return rank
