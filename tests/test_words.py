import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from textloom.functions.text import delimiter_class
from textloom.operators import words
from textloom.plans import titles
from textloom.sources.lines import delimiter_string, read_lines

TITLES = ["The_Quick_fox", "quick-Fox,quick", "A fox (red)", "dog_dog red", "QUICK quick,,quick"]
DELIMS = " _-,()"


def stops(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_count_small(spark):
    counts = words.word_count(lines_df(spark, TITLES), DELIMS, stops(spark, ["the", "a"]))
    assert {r["word"]: r["count"] for r in counts.collect()} == {"quick": 6, "fox": 3, "dog": 2, "red": 2}


def test_top_words_breaks_ties_by_word(spark):
    counts = words.word_count(lines_df(spark, TITLES), DELIMS, stops(spark, ["the", "a"]))
    top = words.top_words(counts, 3).orderBy("position").collect()
    assert [(r["position"], r["word"], r["count"]) for r in top] == [(1, "quick", 6), (2, "fox", 3), (3, "dog", 2)]


def test_top_word_stats_integer_arithmetic(spark):
    counts = spark.createDataFrame([("a", 6), ("b", 3), ("c", 2)], "word string, count bigint")
    row = words.top_word_stats(counts, 10).first().asDict()
    assert row == {"mean": 3, "sum": 11, "min": 2, "max": 6, "var": 3}
    counts = words.word_count(lines_df(spark, TITLES), DELIMS, stops(spark, ["the", "a"]))
    assert words.top_word_stats(counts, 3).first().asDict() == {"mean": 3, "sum": 11, "min": 2, "max": 6, "var": 3}


def test_top_word_stats_no_words(spark):
    counts = spark.createDataFrame([], "word string, count bigint")
    assert words.top_word_stats(counts, 10).first().asDict() == dict.fromkeys(["mean", "sum", "min", "max", "var"])


def test_stop_words_compared_as_stored(spark):
    # 'The' and 'for ' never match a lower-cased, stripped token; repeats act once.
    counts = words.word_count(lines_df(spark, ["The for the", "for\tthe"]), " ", stops(spark, ["The", "for ", "the", "the"]))
    assert {r["word"]: r["count"] for r in counts.collect()} == {"for": 1, "for\tthe": 1}


def test_blank_runs_and_control_characters(spark):
    # Without space among the delimiters a run of spaces strips to the empty word.
    got = words.tokenize(lines_df(spark, ["a_ _\tB\t", "", "x\u0001"]), "_", "line")
    assert sorted(r["word"] for r in got.collect()) == ["", "a", "b", "x"]


def test_regex_metacharacters_are_literal(spark):
    got = words.tokenize(lines_df(spark, ["a]b^c\\d[e-f"]), "]^\\[-", "line")
    assert sorted(r["word"] for r in got.collect()) == ["a", "b", "c", "d", "e", "f"]
    assert delimiter_class("-").startswith("[^")


def test_accents_and_case(spark):
    # Composed and decomposed accents stay different words; case folds.
    got = words.tokenize(lines_df(spark, ["Café CAFÉ École"]), " ", "line")
    assert sorted(r["word"] for r in got.collect()) == sorted(["café", "café", "école"])


def test_ascii_case_does_not_change_tokens(spark):
    a = words.tokenize(lines_df(spark, ["Hello_World-THE end"]), DELIMS, "line")
    b = words.tokenize(lines_df(spark, ["hELLO_wORLD-the END"]), DELIMS, "line")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_counts_add_up_to_tokens(spark, tables_dir):
    from textloom.plans import titles
    total = titles.title_count(spark, tables_dir).agg(F.sum("count")).first()[0]
    assert total == titles.title_tokens_filtered(spark, tables_dir).count()


@pytest.mark.parametrize("repartition", [1, 7])
def test_repartitioning_changes_nothing(spark, repartition):
    df = lines_df(spark, TITLES * 5).repartition(repartition)
    counts = words.word_count(df, DELIMS, stops(spark, ["the", "a"]))
    assert {r["word"]: r["count"] for r in counts.collect()} == {"quick": 30, "fox": 15, "dog": 10, "red": 10}


def test_frequent_words_of_all_titles(spark, tables_dir):
    exact = {r["word"]: r["count"] for r in titles.title_count(spark, tables_dir).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est"] for r in titles.approx_top_words(spark, tables_dir).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= got.keys()
    assert all(exact[w] >= 0.0005 * total and abs(exact[w] - est) <= 0.0005 * total for w, est in got.items())


def test_distinct_words_estimate(spark, tables_dir):
    exact = titles.title_count(spark, tables_dir).count()
    assert abs(titles.approx_distinct_words(spark, tables_dir).first()[0] - exact) <= 0.05 * exact


def test_inputs_tell_their_format(spark, tmp_path):
    rows = lines_df(spark, ["a b", "c"])
    rows.write.parquet(str(tmp_path / "titles"))
    (tmp_path / "plain").write_text("a b\nc\n")
    for name in ("titles", "plain"):
        assert sorted(r["line"] for r in read_lines(spark, str(tmp_path / name)).collect()) == ["a b", "c"]


def test_long_delimiter_file(spark):
    lines = spark.range(30_000).selectExpr("if(id % 2 = 0, '_-', '. ') AS line")
    assert delimiter_string(lines) == " -._"
