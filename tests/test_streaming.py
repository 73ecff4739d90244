import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import lines_df
from textloom.streaming import jobs
from textloom.streaming.results import newest_row, read_table, write_batch

DELIMS = " _"


def land(spark, folder, name, rows, schema):
    """Write one file into the landing folder, complete before it appears."""
    tmp = os.path.join(folder, "_tmp_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.startswith("part-")][0]
    os.makedirs(os.path.join(folder, "landing"), exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, "landing", name + ".parquet"))


def test_title_counts_resume_without_loss_or_repeat(spark, tmp_path):
    folder = str(tmp_path)
    stops = spark.createDataFrame([("the",)], "value string")
    state, result = f"{folder}/state", f"{folder}/result"
    land(spark, folder, "a", [("The_fox",), ("fox dog",)], "line string")
    jobs.run_title_count(spark, f"{folder}/landing", DELIMS, stops, state, result)
    land(spark, folder, "b", [("fox dog",), ("the cat",)], "line string")
    jobs.run_title_count(spark, f"{folder}/landing", DELIMS, stops, state, result)
    # A third run with nothing new changes nothing.
    jobs.run_title_count(spark, f"{folder}/landing", DELIMS, stops, state, result)
    got = {r["word"]: r["count"] for r in jobs.title_count_result(spark, result).collect()}
    assert got == {"fox": 3, "dog": 2, "cat": 1}


def test_tag_report_answers_before_question(spark, tmp_path):
    folder = str(tmp_path)
    state, result = f"{folder}/state", f"{folder}/result"
    land(spark, folder, "a", [("2,11,,10,1,",), ("2,12,,10,1,",), ("2,13,,99,1,",)], "line string")
    jobs.run_tag_report(spark, f"{folder}/landing", state, result, max_files_per_trigger=1)
    assert jobs.tag_report_result(spark, result).count() == 0
    land(spark, folder, "b", [("1,10,11,,3,java",), ("1,20,,,3,java",)], "line string")
    jobs.run_tag_report(spark, f"{folder}/landing", state, result, max_files_per_trigger=1)
    got = [tuple(r) for r in jobs.tag_report_result(spark, result).collect()]
    assert got == [("java", 1, 2.0, 1, 0.0)]


def visit(arrive, scheduled, last="A"):
    f = [""] * 21
    f[0], f[1], f[6], f[10], f[11], f[19], f[20] = last, "B", arrive, "1/1/2021 8:00", scheduled, "H", "X"
    return ",".join(f)


def test_daily_lateness_and_late_rows(spark, tmp_path):
    folder = str(tmp_path)
    state, result = f"{folder}/state", f"{folder}/result"
    schema = "received_at timestamp_ntz, line string"
    land(spark, folder, "a", [(dt.datetime(2021, 2, 1), visit("", "1/5/2021 9:00")),
                              (dt.datetime(2021, 2, 2), visit("", "1/6/2021 9:00"))], schema)
    jobs.run_daily_visits_with_lateness(spark, f"{folder}/landing", state, result, max_files_per_trigger=1)
    # 2021-01-05 closes at 2021-04-06 00:00: the first row is on time, the second late.
    land(spark, folder, "b", [(dt.datetime(2021, 4, 5, 23, 59), visit("", "1/5/2021 10:00")),
                              (dt.datetime(2021, 4, 6), visit("", "1/5/2021 11:00", "L"))], schema)
    jobs.run_daily_visits_with_lateness(spark, f"{folder}/landing", state, result, max_files_per_trigger=1)
    daily = {r["day"]: (r["visits"], r["late_rows"]) for r in jobs.daily_visits_with_lateness_result(spark, result).collect()}
    assert daily == {dt.date(2021, 1, 5): (2, 1), dt.date(2021, 1, 6): (1, 0)}
    late = [(r["day"], r["days_late"]) for r in jobs.late_visit_rows_result(spark, result).collect()]
    assert late == [(dt.date(2021, 1, 5), 90)]


def test_upsert_is_idempotent(spark, tmp_path):
    folder = str(tmp_path)
    state, result = f"{folder}/state", f"{folder}/result"
    schema = "received_at timestamp_ntz, line string"
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 1)
    land(spark, folder, "a", [(t1, "x"), (t1, "x"), (t1, "y")], schema)
    jobs.run_visit_log_upsert(spark, f"{folder}/landing", state, result)
    jobs.run_visit_log_upsert(spark, f"{folder}/landing", state, result)
    land(spark, folder, "b", [(t2, "x")], schema)
    jobs.run_visit_log_upsert(spark, f"{folder}/landing", state, result)
    got = {r["line"]: (r["first_received_at"], r["last_received_at"], r["copies"])
           for r in jobs.visit_log_upsert_result(spark, result).collect()}
    assert got == {"x": (t1, t2, 3), "y": (t1, t1, 1)}


@pytest.mark.parametrize("order", ["abc", "cab", "bca"])
def test_daily_counts_for_files_in_any_order(spark, tmp_path, order):
    folder = str(tmp_path)
    files = {"a": dt.datetime(2021, 2, 1), "b": dt.datetime(2021, 4, 5, 23), "c": dt.datetime(2021, 6, 1)}
    for i, name in enumerate(order):
        land(spark, folder, f"{i}{name}", [(files[name], visit("", "1/5/2021 9:00", name))], "received_at timestamp_ntz, line string")
        jobs.run_daily_visits_with_lateness(spark, f"{folder}/landing", f"{folder}/state", f"{folder}/result")
    for closed_only in (False, True):
        got = jobs.daily_visits_with_lateness_result(spark, f"{folder}/result", closed_only).collect()
        assert [tuple(r) for r in got] == [(dt.date(2021, 1, 5), 2, 1)]
    assert jobs.late_visit_rows_result(spark, f"{folder}/result").count() == 1


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_top_pairs_stream_equals_batch(spark, tmp_path, files_per_batch):
    from textloom.operators import visits as ops
    from textloom.sources.visits import parse_visits
    folder = str(tmp_path)
    schema = "received_at timestamp_ntz, line string"
    rows = [(dt.datetime(2021, 2, 1) + dt.timedelta(hours=i), visit("", "1/5/2021 9:00", f"P{i % 13}")) for i in range(60)]
    for i in range(0, 60, 10):
        land(spark, folder, f"f{i:03d}", rows[i:i + 10], schema)
    jobs.run_top_visit_pairs(spark, f"{folder}/landing", f"{folder}/state", f"{folder}/result", n=5,
                             max_files_per_trigger=files_per_batch)
    got = [tuple(r) for r in jobs.top_visit_pairs_result(spark, f"{folder}/result").orderBy("position").collect()]
    batch = ops.top_visit_pairs(ops.visit_pair_counts(parse_visits(lines_df(spark, rows, True))), 5)
    assert got == [tuple(r) for r in batch.orderBy("position").collect()]


def test_replayed_batch_reads_once(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    write_batch(rows, table, 0, "s")
    write_batch(rows, table, 0, "s")
    write_batch(spark.createDataFrame([("a", 5)], "k string, v bigint"), table, 1, "s")
    assert sorted(tuple(r) for r in read_table(spark, table, "k string, v bigint").collect()) == [
        ("a", 1), ("a", 5), ("b", 2)]
    assert sorted(tuple(r) for r in read_table(spark, table, "k string, v bigint", newest_row("k")).collect()) == [
        ("a", 5), ("b", 2)]


def test_full_copies_stand_for_all_batches_before(spark, tmp_path):
    def total(rows):
        return rows.groupBy("k").agg(F.sum("v").alias("v"))

    table = str(tmp_path / "table")
    for batch, again in [(0, 1), (1, 2), (2, 1), (3, 1), (4, 1)]:
        rows = spark.createDataFrame([("all", 1), (f"k{batch}", batch)], "k string, v bigint")
        for _ in range(again):  # a repeated batch counts once, its full copy too
            write_batch(rows, table, batch, "s", total, full_every=2)
    got = read_table(spark, table, "k string, v bigint", total)
    assert sorted(tuple(r) for r in got.collect()) == [("all", 5), *((f"k{i}", i) for i in range(5))]
    read = {file.split("batch=")[1][:1] for file in got.inputFiles()}
    assert read == {"3", "4"}


def test_new_progress_folder_needs_new_result_folder(spark, tmp_path):
    folder = str(tmp_path)
    stops = spark.createDataFrame([("the",)], "value string")
    land(spark, folder, "a", [("cat",)], "line string")
    jobs.run_title_count(spark, f"{folder}/landing", DELIMS, stops, f"{folder}/state", f"{folder}/result")
    with pytest.raises(StreamingQueryException, match="another stream"):
        jobs.run_title_count(spark, f"{folder}/landing", DELIMS, stops, f"{folder}/state2", f"{folder}/result")
    assert [tuple(r) for r in jobs.title_count_result(spark, f"{folder}/result").collect()] == [("cat", 1)]


def test_title_counts_from_text_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    stops = spark.createDataFrame([("a",)], "value string")
    (landing / "one.txt").write_text("A_cat\ncat dog\n")
    state, result = str(tmp_path / "state"), str(tmp_path / "result")
    jobs.run_title_count(spark, str(landing), DELIMS, stops, state, result, fmt="text")
    (landing / "two.txt").write_text("dog\n\n")
    jobs.run_title_count(spark, str(landing), DELIMS, stops, state, result, fmt="text")
    got = {r["word"]: r["count"] for r in jobs.title_count_result(spark, result).collect()}
    assert got == {"cat": 2, "dog": 2}


def test_visitor_span_from_text_files_in_any_order(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    made = {"late.txt": "3/1/2021 8:00", "early.txt": "1/1/2020 8:00"}
    for name, time in made.items():
        fields = visit("", "").split(",")
        fields[10] = time
        (landing / name).write_text(",".join(fields) + "\n\nshort,line\n")
        jobs.run_visitor_span(spark, str(landing), str(tmp_path / "state"), str(tmp_path / "result"))
    got = [tuple(r) for r in jobs.visitor_span_result(spark, str(tmp_path / "result")).collect()]
    assert got == [("A B ", dt.datetime(2020, 1, 1, 8), dt.datetime(2021, 3, 1, 8), 2)]


def test_returns_within_and_across_batches(spark, tmp_path):
    start = dt.datetime(2021, 1, 1)
    days = {"a": [0, 0, 200], "b": [100, 380], "c": [559, 560, 900]}
    for name, seen in days.items():
        land(spark, str(tmp_path), name, [(start + dt.timedelta(days=d), visit("", "1/5/2021 9:00", "P")) for d in seen],
             "received_at timestamp_ntz, line string")
        jobs.run_returning_visitors(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/result")
    got = sorted(((r["last_seen"] - start).days, (r["returned_at"] - start).days)
                 for r in jobs.returning_visitors_result(spark, f"{tmp_path}/result").collect())
    assert got == [(0, 200), (200, 380), (560, 900)]
    assert not (tmp_path / "state" / "state").exists()  # no Python call for each visitor's state
