import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import lines_df
from textloom.functions.formatting import shortest_double_string, two_decimals_half_up
from textloom.operators.reports import punctuality_lines, span_lines, stats_lines, tsv_lines
from textloom.sources.lines import key_values, read_key_values, read_lines
from textloom.sources.reports import write_lines, write_report


def test_stats_layout(spark):
    stats = spark.createDataFrame([(3, 11, 2, 6, 3)], "mean bigint, sum bigint, min bigint, max bigint, var bigint")
    got = [tuple(r) for r in stats_lines(stats).orderBy("seq").collect()]
    assert got == [(1, "Mean\t3"), (2, "Sum\t11"), (3, "Min\t2"), (4, "Max\t6"), (5, "Var\t3")]
    empty = spark.createDataFrame([(None,) * 5], "mean bigint, sum bigint, min bigint, max bigint, var bigint")
    assert [r["line"] for r in stats_lines(empty).orderBy("seq").collect()][0] == "Mean\tnull"


def test_span_layout(spark):
    span = spark.createDataFrame([("DOE JAN A", dt.datetime(2021, 1, 5, 9, 0), dt.datetime(2021, 2, 1, 17, 3, 4), 2)],
                                 "visitor string, first_at timestamp_ntz, last_at timestamp_ntz, visits bigint")
    assert span_lines(span).first()[0] == "DOE JAN A\tTue Jan 05 09:00:00 UTC 2021 Mon Feb 01 17:03:04 UTC 2021 2"


def test_punctuality_layout(spark):
    stats = spark.createDataFrame([(9, 3, 10.0, 1, 37.0 / 3, 1, 20.0), (14, 1, 2880.0, 0, 0.0, 1, 1.0e7)],
                                  "hour int, appointments bigint, mean_abs_delay double, late bigint, "
                                  "mean_late double, early bigint, mean_early double")
    got = sorted(r[0] for r in punctuality_lines(stats).collect())
    assert got == [
        "14\tappointmentsCount=1, meanTimesDifference=2880.0, lateArrivalsCount=0, meanArrivalLatency=0.0, "
        "precipitationsCount=1, meanPrecipitation=1.0E7",
        "9\tappointmentsCount=3, meanTimesDifference=10.0, lateArrivalsCount=1, "
        "meanArrivalLatency=12.333333333333334, precipitationsCount=1, meanPrecipitation=20.0",
    ]


@pytest.mark.parametrize("value,text", [(0.125, "0.13"), (2.5, "2.50"), (1.005, "1.01"), (None, "NaN"),
                                        (2.0 / 3, "0.67"), (12.0, "12.00")])
def test_two_decimals(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(two_decimals_half_up(F.col("v"))).first()[0] == text


def test_shortest_doubles(spark):
    df = spark.createDataFrame([(1e-4,), (0.001,), (1e7,), (9999999.0,), (0.1 + 0.2,)], "v double")
    assert [r[0] for r in df.select(shortest_double_string(F.col("v"))).collect()] == [
        "1.0E-4", "0.001", "1.0E7", "9999999.0", "0.30000000000000004"]


def test_text_round_trip(spark, tmp_path):
    counts = spark.createDataFrame([("quick", 6), ("fox", 3)], "word string, count bigint")
    out = str(tmp_path / "counts")
    write_lines(tsv_lines(counts, ["word", "count"]), out)
    assert sorted(tuple(r) for r in read_key_values(spark, out).collect()) == [("fox", "3"), ("quick", "6")]
    with pytest.raises(Exception):
        write_lines(tsv_lines(counts, ["word", "count"]), out)
    assert read_lines(spark, out).count() == 2


def test_key_values_split_at_first_tab(spark):
    got = sorted(tuple(r) for r in key_values(lines_df(spark, ["a\tb\tc", "plain", "\tx"])).collect())
    assert got == [("", "x"), ("a", "b\tc"), ("plain", None)]


def test_ordered_single_file(spark, tmp_path):
    df = spark.createDataFrame([(i, f"line {i:03d}") for i in range(50)], "position int, line string")
    out = str(tmp_path / "ordered")
    write_lines(df.repartition(5), out, order_by=[F.col("position").desc()], single_file=True)
    parts = sorted(p for p in (tmp_path / "ordered").iterdir() if p.name.startswith("part-"))
    assert len(parts) == 1
    assert parts[0].read_text().splitlines() == [f"line {i:03d}" for i in reversed(range(50))]


def test_write_report_layouts(spark, tmp_path):
    from textloom.sources.reports import write_report
    counts = spark.createDataFrame([("quick", 6), ("fox", 3), ("dog", 2)], "word string, count bigint")
    write_report(counts, str(tmp_path / "tsv"), order_by=[F.col("count").asc()], columns=["word", "count"])
    parts = [p for p in (tmp_path / "tsv").iterdir() if p.name.startswith("part-")]
    assert parts[0].read_text().splitlines() == ["dog\t2", "fox\t3", "quick\t6"]
    stats = spark.createDataFrame([(3, 11, 2, 6, 3)], "mean bigint, sum bigint, min bigint, max bigint, var bigint")
    write_report(stats, str(tmp_path / "stats"), layout="stats")
    parts = [p for p in (tmp_path / "stats").iterdir() if p.name.startswith("part-")]
    assert parts[0].read_text().splitlines()[0] == "Mean\t3"
    with pytest.raises(ValueError):
        write_report(stats, str(tmp_path / "x"), layout="nope")


def test_an_output_is_replaced_only_on_request(spark, tmp_path):
    path = str(tmp_path / "report")
    for text in ("old", "new"):
        write_report(spark.createDataFrame([(text,)], "word string"), path, mode="replace")
    with pytest.raises(AnalysisException):
        write_report(spark.createDataFrame([("third",)], "word string"), path)
    kept = [p for p in tmp_path.iterdir() if p.name.startswith("report.replaced-")]
    assert len(kept) == 1 and len(list(tmp_path.iterdir())) == 2
    assert [spark.read.text(str(p)).first()[0] for p in (path, kept[0])] == ["new", "old"]
