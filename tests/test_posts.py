import pytest

from tests.conftest import lines_df
from textloom.operators import posts as ops
from textloom.operators.reports import tag_lines
from textloom.sources.posts import parse_posts, post_quarantine

# A dump made up for these tests: tag -> [(question id, solved, answers)].
SAMPLE = {
    "gardening": [(11, True, 4), (12, True, 1), (13, False, 1)],
    "chess": [(21, True, 6)],
    "sailing": [(31, False, 0), (32, False, 0), (33, False, 3)],
    "knots": [(41, True, 2), (42, True, 3), (43, True, 2), (44, True, 1), (45, False, 7)],
}


def sample_lines():
    lines, next_id = [], 1000
    for tag, questions in SAMPLE.items():
        for qid, solved, answers in questions:
            answer_ids = list(range(next_id, next_id + answers))
            next_id += answers
            accepted = str(answer_ids[0]) if solved and answer_ids else ""
            lines.append(f"1,{qid},{accepted},,2,{tag}")
            lines += [f"2,{a},,{qid},5," for a in answer_ids]
    return lines


@pytest.fixture()
def posts(spark):
    return parse_posts(lines_df(spark, sample_lines()))


def test_every_line_is_a_post(posts):
    assert posts.count() == 12 + 30


def test_question_answer_counts(posts):
    got = {r["id"]: (r["tag"], r["solved"], r["answers"]) for r in ops.question_answer_counts(posts).collect()}
    want = {str(q): (tag, s, a) for tag, qs in SAMPLE.items() for q, s, a in qs}
    assert got == want


def test_tag_report_order_and_means(posts):
    report = ops.tag_report(ops.question_answer_counts(posts)).orderBy("position").collect()
    assert [tuple(r) for r in report] == [
        (1, "knots", 4, 2.0, 1, 7.0),
        (2, "gardening", 2, 2.5, 1, 1.0),
        (3, "chess", 1, 6.0, 0, None),
        (4, "sailing", 0, None, 3, 1.0),
    ]
    lines = [r["line"] for r in tag_lines(ops.tag_report(ops.question_answer_counts(posts))).orderBy("position").collect()]
    assert lines[2] == "chess\t1\t6.00\t|\t0\tNaN"
    assert lines[3] == "sailing\t0\tNaN\t|\t3\t1.00"


def test_odd_posts(spark):
    # Made-up malformed and irregular post lines.
    lines = ["post_type,id,accepted_answer_id,parent_id,score,tag", "2,77", "?,1,2,3,4,x", "1,5,,,1,",
             "1,5,9,,1,", "1,6,,,1,b", "1,6,,,1,a", "2,8,,5,1,", "3,9,,5,1,", "4,10,,,1,", "2,11,,999,1,",
             "2,12,,5,1,", "2,12,,5,1,", "1,13,,,x"]
    posts = parse_posts(lines_df(spark, lines))
    quarantined = sorted(tuple(r) for r in post_quarantine(lines_df(spark, lines)).collect())
    assert quarantined == [("2,77", "short"), ("?,1,2,3,4,x", "bad_type"),
                           ("post_type,id,accepted_answer_id,parent_id,score,tag", "bad_type")]
    counts = {r["id"]: (r["tag"], r["solved"], r["answers"]) for r in ops.question_answer_counts(posts).collect()}
    # Question 5 appears twice, both with a NULL tag; the solved row wins.
    assert counts == {"5": (None, True, 4), "6": ("b", False, 0), "13": (None, False, 0)}
    type2 = {r["id"]: r["answers"] for r in ops.question_answer_counts(posts, answer_types=[2]).collect()}
    assert type2 == {"5": 3, "6": 0, "13": 0}
    orphans = sorted(tuple(r) for r in ops.orphan_answers(posts).collect())
    assert orphans == [(2, "11", "999"), (4, "10", None)]
    repeated = {r["id"]: (r["rows"], r["tags"], r["solved_rows"]) for r in ops.repeated_question_ids(posts).collect()}
    assert repeated == {"5": (2, 0, 1), "6": (2, 2, 0)}
    with pytest.raises(Exception):
        ops.question_answer_counts(posts, on_orphan="error")


def test_null_tag_sorts_last(spark):
    posts = parse_posts(lines_df(spark, ["1,1,,,0,", "1,2,,,0,z", "1,3,7,,0,"]))
    report = ops.tag_report(ops.question_answer_counts(posts)).orderBy("position").collect()
    assert [(r["position"], r["tag"]) for r in report] == [(1, None), (2, "z")]
