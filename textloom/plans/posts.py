"""Question/answer queries over ``post_lines``.

SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.operators import posts as ops
from textloom.operators.reports import tag_lines
from textloom.plans import tables
from textloom.sources.posts import parse_posts, post_quarantine


def _posts_cte(answer_filter: str) -> str:
    return f"""
sp AS (SELECT line, string_split(line, ',') AS f FROM post_lines),
posts AS (
  SELECT CAST(f[1] AS INTEGER) AS post_type, f[2] AS id, nullif(f[3], '') AS accepted_answer_id,
         nullif(f[4], '') AS parent_id, TRY_CAST(f[5] AS INTEGER) AS score, nullif(f[6], '') AS tag
  FROM sp
  WHERE regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND len(f) >= 4),
qrows AS (SELECT id, tag, accepted_answer_id IS NOT NULL AS solved FROM posts WHERE post_type = 1),
qtag AS (SELECT id, max(tag) AS tag FROM qrows GROUP BY id),
q AS (SELECT t.id, t.tag, bool_or(r.solved) AS solved FROM qtag t JOIN qrows r
      ON r.id = t.id AND (r.tag = t.tag OR (t.tag IS NULL AND r.tag IS NULL)) GROUP BY t.id, t.tag),
a AS (SELECT parent_id AS id, count(*) AS answers FROM posts
      WHERE {answer_filter} AND parent_id IS NOT NULL GROUP BY parent_id),
qac AS (SELECT q.id, q.tag, q.solved, CAST(coalesce(a.answers, 0) AS BIGINT) AS answers
        FROM q LEFT JOIN a ON a.id = q.id),
stats AS (SELECT tag, count(*) FILTER (WHERE solved) AS solved,
                 avg(answers) FILTER (WHERE solved) AS mean_answers_solved,
                 count(*) FILTER (WHERE NOT solved) AS unsolved,
                 avg(answers) FILTER (WHERE NOT solved) AS mean_answers_unsolved
          FROM qac GROUP BY tag),
report AS (SELECT CAST(row_number() OVER (ORDER BY solved DESC, tag ASC NULLS LAST) AS INTEGER) AS position, *
           FROM stats)
"""


_ANY = _posts_cte("post_type <> 1")
_TYPE2 = _posts_cte("post_type = 2")

PARSED_POSTS_SQL = f"WITH {_ANY} SELECT post_type, id, accepted_answer_id, parent_id, score, tag FROM posts"
POST_LINE_QUARANTINE_SQL = f"""WITH {_ANY}
SELECT line, CASE WHEN NOT (regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
                  THEN 'bad_type' ELSE 'short' END AS reason
FROM sp WHERE NOT (regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL)
           OR len(f) < 4"""
QUESTION_ANSWER_COUNTS_SQL = f"WITH {_ANY} SELECT id, tag, solved, answers FROM qac"
QUESTION_ANSWER_COUNTS_TYPE2_SQL = f"WITH {_TYPE2} SELECT id, tag, solved, answers FROM qac"
TAG_REPORT_SQL = f"""WITH {_ANY} SELECT position, tag, solved, mean_answers_solved, unsolved,
mean_answers_unsolved FROM report"""
TAG_REPORT_TYPE2_SQL = f"""WITH {_TYPE2} SELECT position, tag, solved, mean_answers_solved, unsolved,
mean_answers_unsolved FROM report"""
UNANSWERED_QUESTIONS_SQL = f"WITH {_ANY} SELECT id, tag, solved FROM qac WHERE answers = 0"
TOP_ANSWERED_QUESTIONS_SQL = f"""WITH {_ANY}
SELECT CAST(row_number() OVER (ORDER BY answers DESC, id) AS INTEGER) AS position, id, tag, solved, answers
FROM qac ORDER BY answers DESC, id LIMIT 10"""
ORPHAN_ANSWERS_SQL = f"""WITH {_ANY}
SELECT post_type, id, parent_id FROM posts
WHERE post_type <> 1 AND (parent_id IS NULL OR parent_id NOT IN (SELECT id FROM posts WHERE post_type = 1))"""
REPEATED_QUESTION_IDS_SQL = f"""WITH {_ANY}
SELECT id, count(*) AS rows, count(DISTINCT tag) AS tags,
       count(*) FILTER (WHERE accepted_answer_id IS NOT NULL) AS solved_rows
FROM posts WHERE post_type = 1 GROUP BY id HAVING count(*) >= 2"""
TAG_CASE_VARIANTS_SQL = f"""WITH {_ANY}
SELECT lower(tag) AS tag_key, count(DISTINCT tag) AS variants, list_sort(list(DISTINCT tag)) AS spellings,
       count(*) AS questions
FROM posts WHERE post_type = 1 AND tag IS NOT NULL GROUP BY lower(tag) HAVING count(DISTINCT tag) >= 2"""
ACCEPTED_ANSWER_CHECK_SQL = f"""WITH {_ANY},
qs AS (SELECT * FROM posts WHERE post_type = 1
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY tag DESC NULLS LAST, accepted_answer_id DESC NULLS LAST) = 1),
own AS (SELECT parent_id, id, max(score) AS score FROM posts WHERE post_type <> 1 AND parent_id IS NOT NULL GROUP BY ALL),
chk AS (SELECT qs.tag, own.id IS NOT NULL AS found, coalesce(own.score, -1e18) >= ALL (
          SELECT coalesce(o.score, -1e18) FROM own o WHERE o.parent_id = qs.id) AS best
        FROM qs LEFT JOIN own ON own.parent_id = qs.id AND own.id = qs.accepted_answer_id
        WHERE qs.accepted_answer_id IS NOT NULL)
SELECT tag, count(*) AS solved, count(*) FILTER (WHERE found) AS found,
       count(*) FILTER (WHERE found AND best) AS best_scored FROM chk GROUP BY tag"""
TAG_REPORT_LINES_SQL = f"""WITH {_ANY}
SELECT position, coalesce(tag, '') || chr(9) || solved || chr(9) ||
       coalesce(CAST(CAST(round(CAST(CAST(mean_answers_solved AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'NaN')
       || chr(9) || '|' || chr(9) || unsolved || chr(9) ||
       coalesce(CAST(CAST(round(CAST(CAST(mean_answers_unsolved AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR), 'NaN') AS line
FROM report"""


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post dump of ``tables_dir`` as typed rows."""
    return parse_posts(tables.lines(spark, tables_dir, "post_lines"))


def parsed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The post dump as typed rows; malformed lines left out."""
    return posts(spark, tables_dir)


def post_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed post lines with the reason they were set aside."""
    return post_quarantine(tables.lines(spark, tables_dir, "post_lines"))


def question_answer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question: tag, solved and answer count (any non-question type)."""
    return ops.question_answer_counts(posts(spark, tables_dir))


def question_answer_counts_type2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per question answer counts where only type-2 posts are answers."""
    return ops.question_answer_counts(posts(spark, tables_dir), answer_types=[2])


def tag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag solved/unsolved counts and mean answers, most solved first."""
    return ops.tag_report(question_answer_counts(spark, tables_dir))


def tag_report_type2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-tag report counting only type-2 posts as answers."""
    return ops.tag_report(question_answer_counts_type2(spark, tables_dir))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions without any answer, with tag and solved flag, for follow-up."""
    return ops.unanswered_questions(question_answer_counts(spark, tables_dir))


def top_answered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten questions with the most answers."""
    return ops.top_answered_questions(question_answer_counts(spark, tables_dir), 10)


def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-question posts whose parent is missing or no question; the report drops them."""
    return ops.orphan_answers(posts(spark, tables_dir))


def repeated_question_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question ids on several lines: rows, distinct tags and rows with an accepted answer."""
    return ops.repeated_question_ids(posts(spark, tables_dir))


def tag_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-tag report as text lines, in report order."""
    return tag_lines(tag_report(spark, tables_dir))


def tag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags whose spellings differ only by letter case, for clean-up."""
    return ops.tag_case_variants(posts(spark, tables_dir))


def accepted_answer_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, whether accepted answers exist and are the best scored ones."""
    return ops.accepted_answer_check(posts(spark, tables_dir))
