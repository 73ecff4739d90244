"""The report jobs end to end: text inputs in, text folders out."""

import os

import pytest
from pyspark.errors import AnalysisException

from textloom.plans import jobs
from textloom.plans.suite import run_report_suite


def write(path, lines):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return str(path)


def read_folder(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    out = []
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def visit(last, first, mid, arrived, made, scheduled, host_last, host_first):
    f = [""] * 21
    f[0], f[1], f[2], f[6], f[10], f[11], f[19], f[20] = last, first, mid, arrived, made, scheduled, host_last, host_first
    return ",".join(f)


@pytest.fixture()
def inputs(tmp_path):
    # Made-up inputs in the plain-text formats the jobs read.
    return {
        "titles": write(tmp_path / "titles.txt", ["The_Quick_fox", "quick-Fox,quick", "A fox (red)", "dog_dog red",
                                                  "QUICK quick,,quick"]),
        "stop_words": write(tmp_path / "stop.txt", ["the", "a"]),
        "delimiters": write(tmp_path / "delims.txt", [" _-,()"]),
        "links": write(tmp_path / "links.txt", ["1: 2 3 3", "2: 3 9", "3: 3", "4: 2 8 8", "5:"]),
        "league": write(tmp_path / "league.txt", ["1", "2", "3", "8", "9"]),
        "visits": write(tmp_path / "visits.txt", [
            visit("DOE", "JAN", "A", "1/5/2010 9:10", "1/1/2010 8:00", "1/5/2010 9:00", "HOST", "ONE"),
            visit("DOE", "JAN", "A", "1/6/2010 9:10", "1/3/2010 12:30", "1/6/2010 9:30", "HOST", "ONE"),
            visit("ROE", "SAM", "B", "", "1/2/2010 9:00", "1/5/2010 14:00", "HOST", "TWO")]),
        "posts": write(tmp_path / "posts.txt", ["1,100,102,,2,Python", "2,101,,100,5,", "2,102,,100,1,",
                                                "1,200,,,1,C#", "3,300,,200,0,"]),
    }


def run(name, inputs, out, *extra):
    fn, needs = (jobs.JOBS | jobs.SINGLE)[name]
    args = [name] + [a for opt in needs for a in ("--" + opt.replace("_", "-"), inputs[opt])]
    return jobs.main(args + ["--output", out] + list(extra))


def test_word_jobs(inputs, tmp_path):
    out = str(tmp_path / "out")
    run("title_count", inputs, f"{out}/count")
    assert sorted(read_folder(f"{out}/count")) == ["dog\t2", "fox\t3", "quick\t6", "red\t2"]
    run("top_titles", inputs, f"{out}/top", "--n", "3")
    assert read_folder(f"{out}/top") == ["quick\t6", "fox\t3", "dog\t2"]
    run("top_title_statistics", inputs, f"{out}/stats", "--n", "3")
    assert read_folder(f"{out}/stats") == ["Mean\t3", "Sum\t11", "Min\t2", "Max\t6", "Var\t3"]
    with pytest.raises(AnalysisException, match="already exists"):
        run("title_count", inputs, f"{out}/count")
    assert len(read_folder(f"{out}/count")) == 4


def test_jobs_run_by_name(inputs, tmp_path):
    out = str(tmp_path / "out")
    run("page_click_depth", inputs | {"league": write(tmp_path / "start.txt", ["1"])}, f"{out}/clicks")
    assert sorted(read_folder(f"{out}/clicks")) == ["1\t0\t1", "2\t1\t1", "3\t1\t1", "9\t2\t1"]
    run("hubs_and_authorities", inputs | {"links": write(tmp_path / "two.txt", ["1: 2"])}, f"{out}/hubs", "--k", "2")
    assert sorted(read_folder(f"{out}/hubs")) == ["1\t0.0\t1.0", "2\t1.0\t0.0"]
    run("visitor_companions", inputs, f"{out}/companions")
    assert read_folder(f"{out}/companions") == []


def test_visit_and_post_jobs(inputs, tmp_path):
    out = str(tmp_path / "out")
    run("top_visit_pairs", inputs, f"{out}/pairs")
    assert read_folder(f"{out}/pairs") == ["ROE SAM, HOST TWO\t1", "DOE JAN, HOST ONE\t2"]
    run("visitor_span", inputs, f"{out}/span")
    assert "DOE JAN A\tFri Jan 01 08:00:00 UTC 2010 Sun Jan 03 12:30:00 UTC 2010 2" in read_folder(f"{out}/span")
    run("incomplete_visits_with_sample", inputs, f"{out}/sample", "--fraction", "0")
    assert len(read_folder(f"{out}/sample")) == 1
    run("hourly_punctuality", inputs, f"{out}/hours")
    assert read_folder(f"{out}/hours") == [
        "9\tappointmentsCount=2, meanTimesDifference=15.0, lateArrivalsCount=1, meanArrivalLatency=10.0, "
        "precipitationsCount=1, meanPrecipitation=20.0"]
    run("tag_report", inputs, f"{out}/tags")
    assert read_folder(f"{out}/tags") == ["Python\t1\t2.00\t|\t0\tNaN", "C#\t0\tNaN\t|\t1\t1.00"]
    run("tag_report_type2", inputs, f"{out}/tags2")
    assert read_folder(f"{out}/tags2") == ["Python\t1\t2.00\t|\t0\tNaN", "C#\t0\tNaN\t|\t1\t0.00"]


def test_suite_over_tables(spark, data_root, tmp_path):
    result = run_report_suite(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "suite"))
    got = {r["job"]: r["lines"] for r in result.collect()}
    assert set(got) == set(jobs.JOBS)
    assert got["top_titles"] == 10 and got["top_title_statistics"] == 5 and got["hourly_punctuality"] <= 24


def test_suite_command_over_text_inputs(inputs, tmp_path, capsys):
    args = ["suite"] + [a for opt, path in inputs.items() for a in ("--" + opt.replace("_", "-"), path)]
    assert jobs.main(args + ["--output", str(tmp_path / "all")]) == 0
    printed = dict(line.split("\t")[:2] for line in capsys.readouterr().out.splitlines())
    assert set(printed) == set(jobs.JOBS)
    assert printed["title_count"] == "4" and printed["orphan_pages"] == "4"


def test_replace_option_keeps_the_old_output(inputs, tmp_path):
    out = str(tmp_path / "count")
    for extra in ((), ("--replace",)):
        run("title_count", inputs, out, *extra)
    assert len(read_folder(out)) > 0
    assert sorted(p.split("-")[0] for p in os.listdir(tmp_path) if p.startswith("count")) == ["count", "count.replaced"]


def test_monthly_table_job(inputs, tmp_path, capsys):
    for _ in range(2):
        jobs.main(["visit_log_by_month", "--visits", inputs["visits"], "--output", str(tmp_path / "table")])
        assert capsys.readouterr().out.split() == ["__HIVE_DEFAULT_PARTITION__"]  # text files have no release time


def test_accounts_are_printed_whole(tmp_path, capsys):
    # Made-up posts of more types than a shortened listing would show.
    posts = write(tmp_path / "posts.txt", [f"{i},{i},,,0," for i in range(1, 1501)])
    jobs.main(["post_dump_load", "--posts", posts, "--output", str(tmp_path / "posts-table")])
    assert len(capsys.readouterr().out.splitlines()) == 1501
