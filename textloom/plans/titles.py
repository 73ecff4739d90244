"""Title word-frequency queries over ``title_lines``, ``delimiter_set`` and
``stop_words``.

Each SQL constant states the same result for DuckDB over the raw tables
(registered as views under their table names); the tests compare the Spark
query with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.operators import title_groups, words
from textloom.plans import tables

# The token multiset, stated in SQL: delimiters become one negated character
# class, runs are stripped of U+0000..U+0020 and lower-cased.
_TOKENS_CTE = r"""
pattern AS (
  SELECT '[^' || list_aggregate(list_transform(string_split(chars, ''),
             lambda x: '\x{' || printf('%X', unicode(x)) || '}'), 'string_agg', '')
         || '\x{D}\x{A}]+' AS p
  FROM delimiter_set
),
runs AS (
  SELECT unnest(regexp_extract_all(line, (SELECT p FROM pattern))) AS run FROM title_lines
),
tokens AS (
  SELECT lower(regexp_replace(run, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM runs
),
filtered AS (
  SELECT word FROM tokens WHERE word NOT IN (SELECT word FROM stop_words)
),
counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS count FROM filtered GROUP BY word
)
"""

TITLE_TOKENS_SQL = f"WITH {_TOKENS_CTE} SELECT word FROM tokens"
TITLE_TOKENS_FILTERED_SQL = f"WITH {_TOKENS_CTE} SELECT word FROM filtered"
TITLE_COUNT_SQL = f"WITH {_TOKENS_CTE} SELECT word, count FROM counts"
TOP_TITLES_SQL = f"""WITH {_TOKENS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS position, word, count
FROM counts ORDER BY count DESC, word ASC LIMIT 10"""
TOP_TITLE_STATISTICS_SQL = f"""WITH {_TOKENS_CTE},
top AS (SELECT count FROM counts ORDER BY count DESC, word ASC LIMIT 10),
agg AS (SELECT CAST(sum(count) AS BIGINT) AS s, min(count) AS mn, max(count) AS mx,
               count(*) AS m FROM top),
withmean AS (SELECT *, CASE WHEN m > 0 THEN s // m END AS mean FROM agg)
SELECT mean, s AS sum, mn AS min, mx AS max,
       CAST((SELECT sum((count - mean) * (count - mean)) FROM top) // m AS BIGINT) AS var
FROM withmean"""
DISTINCT_WORD_COUNT_SQL = f"""WITH {_TOKENS_CTE}
SELECT (SELECT count(*) FROM counts) AS distinct_words,
       (SELECT count(*) FROM filtered) AS tokens,
       (SELECT count(*) FROM title_lines) AS titles"""
WORD_ASSOCIATIONS_SQL = f"""WITH {_TOKENS_CTE},
numbered AS (SELECT row_number() OVER () AS id, line FROM title_lines),
parts AS (SELECT id, unnest(regexp_extract_all(line, (SELECT p FROM pattern))) AS run FROM numbered),
words AS (SELECT DISTINCT id, lower(regexp_replace(run, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS word FROM parts),
used AS (SELECT id, word FROM words WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)),
per_word AS (SELECT word, count(*) AS n FROM used GROUP BY word),
pairs AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS titles FROM used a JOIN used b USING (id)
          WHERE a.word < b.word GROUP BY ALL)
SELECT word_a, word_b, titles, titles * (SELECT count(*) FROM title_lines) / (a.n * b.n) AS lift
FROM pairs JOIN per_word a ON a.word = word_a JOIN per_word b ON b.word = word_b
WHERE titles * 1000 >= (SELECT count(*) FROM title_lines)"""
WORD_COUNT_REPORT_LINES_SQL = f"WITH {_TOKENS_CTE} SELECT word || chr(9) || count AS line FROM counts"
WORD_STATS_REPORT_LINES_SQL = f"""WITH {_TOKENS_CTE},
top AS (SELECT count FROM counts ORDER BY count DESC, word ASC LIMIT 10),
agg AS (SELECT CAST(sum(count) AS BIGINT) AS s, min(count) AS mn, max(count) AS mx,
               count(*) AS m FROM top),
st AS (SELECT *, CASE WHEN m > 0 THEN s // m END AS mean FROM agg),
st2 AS (SELECT *, CAST((SELECT sum((count - mean) * (count - mean)) FROM top) // m AS BIGINT) AS var FROM st)
SELECT seq, name || chr(9) || coalesce(CAST(v AS VARCHAR), 'null') AS line FROM (
  SELECT 1 AS seq, 'Mean' AS name, mean AS v FROM st2 UNION ALL
  SELECT 2, 'Sum', s FROM st2 UNION ALL
  SELECT 3, 'Min', mn FROM st2 UNION ALL
  SELECT 4, 'Max', mx FROM st2 UNION ALL
  SELECT 5, 'Var', var FROM st2)"""


def _inputs(spark: SparkSession, tables_dir: str):
    return (tables.lines(spark, tables_dir, "title_lines"),
            tables.delimiters(spark, tables_dir),
            tables.stop_words(spark, tables_dir))


def title_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every title line, lower-cased, as a multiset."""
    lines, delims, _ = _inputs(spark, tables_dir)
    return words.tokenize(lines, delims)


def title_tokens_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title tokens with stop words removed, as the word counts see them."""
    lines, delims, stops = _inputs(spark, tables_dir)
    return words.remove_stop_words(words.tokenize(lines, delims), stops)


def title_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every remaining title word."""
    lines, delims, stops = _inputs(spark, tables_dir)
    return words.word_count(lines, delims, stops)


def top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent title words, highest count first."""
    return words.top_words(title_count(spark, tables_dir), 10)


def top_title_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer mean, sum, min, max and variance of the ten largest counts."""
    return words.top_word_stats(title_count(spark, tables_dir), 10)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words, word occurrences and title lines, in one row."""
    lines, delims, stops = _inputs(spark, tables_dir)
    counts = words.word_count(lines, delims, stops)
    # One global aggregate over the union of the two inputs, so no join of
    # single-row results is needed.
    per_word = counts.select(F.lit(1).alias("w"), F.col("count").alias("t"), F.lit(0).alias("l"))
    per_line = lines.select(F.lit(0).alias("w"), F.lit(0).cast("bigint").alias("t"), F.lit(1).alias("l"))
    both = per_word.unionByName(per_line)
    return both.agg(F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("distinct_words"),
                    F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("tokens"),
                    F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("titles"))


def word_count_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job's text output: ``word TAB count`` per word."""
    from textloom.operators.reports import tsv_lines
    return tsv_lines(title_count(spark, tables_dir), ["word", "count"])


def word_stats_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics job's five named lines."""
    from textloom.operators.reports import stats_lines
    return stats_lines(top_title_statistics(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct title words after stop-word removal."""
    return words.approx_distinct_words(title_tokens_filtered(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title words making up at least 0.1% of all tokens, with estimated
    counts, from one bounded-memory pass."""
    return words.approx_top_words(title_tokens_filtered(spark, tables_dir), 0.001, 0.0005)


def duplicate_title_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that are the same but for spelling, word order or a few words, in groups."""
    return title_groups.duplicate_titles(*_inputs(spark, tables_dir))


def word_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that often stand in one title, and how much more often than by chance."""
    return title_groups.word_associations(*_inputs(spark, tables_dir))
