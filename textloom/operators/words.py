"""Word frequency over title lines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.functions.text import token_array
from textloom.operators.relational import top_k


def tokenize(lines: DataFrame, delimiters: str, text_col: str = "line") -> DataFrame:
    """One row per token (``word``): each maximal run of non-delimiter
    characters, stripped of U+0000..U+0020 at both ends and lower-cased.
    A run that strips to nothing is the empty word ``''``."""
    return lines.select(F.explode(token_array(F.col(text_col), delimiters)).alias("word"))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, stop_col: str = "value") -> DataFrame:
    """Drop tokens equal, character for character, to a stop-word entry.

    Entries are compared as stored (not trimmed or lower-cased).  The list
    is de-duplicated first; the planner broadcasts it when its measured size
    is under the broadcast threshold, otherwise it is a shuffled anti join."""
    stops = stop_words.select(F.col(stop_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    return tokens.join(stops, "word", "left_anti")


def word_count(lines: DataFrame, delimiters: str, stop_words: DataFrame | None,
               text_col: str = "line") -> DataFrame:
    """``word, count`` over all lines after stop-word removal.  Partial
    aggregation before the shuffle absorbs very frequent words."""
    tokens = tokenize(lines, delimiters, text_col)
    if stop_words is not None:
        tokens = remove_stop_words(tokens, stop_words)
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """``position, word, count`` of the ``n`` most frequent words, by count
    descending then word ascending in code-point order."""
    kept = top_k(counts, n, [F.col("count").desc(), F.col("word").asc()])
    return kept.select("position", "word", "count")


def top_word_stats(counts: DataFrame, n: int = 10) -> DataFrame:
    """One row of 64-bit integer statistics over the ``n`` largest counts:
    ``mean`` = sum div m, ``var`` = sum((count - mean)^2) div m with the
    truncated mean, plus ``sum``, ``min`` and ``max``.  No words give five
    NULLs.

    The statistics are taken over the at most ``n`` kept counts, gathered
    into one array (bounded by ``n``)."""
    kept = top_words(counts, n).agg(F.collect_list(F.col("count").cast("bigint")).alias("c"))
    m = F.size("c").cast("bigint")
    total = F.aggregate("c", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    stats = kept.select("c", m.alias("m"), total.alias("sum"))
    stats = stats.withColumn("mean", F.when(F.col("m") > 0, F.expr("sum div m")))
    return stats.select(
        F.col("mean").cast("bigint").alias("mean"),
        F.when(F.col("m") > 0, F.col("sum")).cast("bigint").alias("sum"),
        F.array_min("c").cast("bigint").alias("min"),
        F.array_max("c").cast("bigint").alias("max"),
        F.when(F.col("m") > 0, F.expr("aggregate(c, 0L, (acc, x) -> acc + (x - mean) * (x - mean)) div m"))
        .cast("bigint").alias("var"),
    )


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (one row,
    ``estimate``); ``rsd`` is the sketch's relative standard deviation."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("estimate"))


def approx_top_words(tokens: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Frequent words (``word, est``) from one bounded-memory pass: every
    word with at least ``support`` of all tokens, none below
    ``support - error``, estimates within ``error`` of all tokens.

    At most ``1 / (support - error)`` words can qualify; the sketch tracks
    enough items for its error to stay below half of ``error``."""
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    top = F.expr(f"approx_top_k(word, {math.ceil(1 / (support - error))}, {math.ceil(6 / error)})")
    found = tokens.agg(top.alias("top"), F.count("word").alias("total"))
    return (found.select("total", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.lit(support - error / 2) * F.col("total"))
            .select(F.col("top.item").alias("word"), F.col("top.count").cast("bigint").alias("est")))
