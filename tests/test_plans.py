"""Plan checks: built-in expressions only, two-phase top-k, pruned scans."""

import pytest

from textloom.plans import links, posts, titles, visits


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [titles.title_count, links.orphan_pages, links.page_out_degree,
                                posts.question_answer_counts, visits.hourly_punctuality,
                                visits.visitor_span, links.link_quality_summary])
def test_no_python_evaluation(spark, tables_dir, fn):
    text = plan_text(fn(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("fn", [titles.top_titles, links.top_popular_links, visits.top_visitors,
                                posts.top_answered_questions])
def test_top_k_is_two_phase(spark, tables_dir, fn):
    assert "TakeOrderedAndProject" in plan_text(fn(spark, tables_dir))


def test_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan_text(visits.visit_pair_counts(spark, tables_dir))
    assert "ReadSchema: struct<line:string>" in text


def test_word_count_aggregates_before_shuffle(spark, tables_dir):
    text = plan_text(titles.title_count(spark, tables_dir))
    assert text.count("HashAggregate") >= 2
