"""Titles that share most of their words, and words that share titles."""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.functions.text import token_array
from textloom.operators.components import components
from textloom.operators.words import remove_stop_words
from textloom.storage import stored


# Sets of up to this many words are matched by what is left of them without a quarter of their words.
SHORT = 15


def _word_hashes(batch):
    """The nodes of a batch, where the words of each begin, their number, and
    two independent hashes of every word."""
    lists = [batch.column(x) for x in ("h", "g")]
    ends = lists[0].offsets.to_numpy()
    return (batch.column("node").to_numpy(zero_copy_only=False), ends[:-1] - ends[0], np.diff(ends),
            np.stack([x.flatten().to_numpy() for x in lists]))


def _remainders(batches):
    """Every set as it is and without each choice of up to a quarter of its words."""
    import pyarrow as pa

    for batch in batches:
        node, start, size, hashes = _word_hashes(batch)
        for n in np.unique(size).tolist():
            rows = np.flatnonzero(size == n)
            words = hashes[:, start[rows][:, None] + np.arange(n)]
            whole = np.bitwise_xor.reduce(words, axis=2)
            for without in range(n // 4 + 1):
                choices = np.array(list(combinations(range(n), without)), np.int64).reshape(comb(n, without), without)
                step = max(1, 200_000 // len(rows))
                for i in range(0, len(choices), step):
                    gone = choices[i:i + step]
                    h, g = (whole[:, :, None] ^ np.bitwise_xor.reduce(words[:, :, gone], axis=3)).reshape(2, -1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(node[rows], len(gone))), pa.array(np.full(len(h), n, np.int32)),
                         pa.array(np.full(len(h), n - without, np.int32)), pa.array(h), pa.array(g)],
                        names=["node", "size", "kept", "h", "g"])


def _part_numbers(size: int) -> list[int]:
    """Into how many parts a set is cut to be compared with longer and shorter
    ones.  Alike sets of a and b words differ in at most (a + b) / 7 words, which
    is less than two for each part."""
    others = range(-(-3 * size // 4), 4 * size // 3 + 1)
    needed = {(size + other) // 14 + 1 for other in others if max(size, other) > SHORT}
    return sorted({n + -n % max(1, n // 8) for n in needed})  # rounded up, so that there are few


def _parts(batches):
    """The parts of every set, whole and without each one of their words."""
    import pyarrow as pa

    names = ["node", "size", "parts", "part", "g", "whole"]
    for batch in batches:
        node, start, size, hashes = _word_hashes(batch)
        found, rows = [], 0
        for k, n in enumerate(size.tolist()):
            h, g = hashes[:, start[k]:start[k] + n]
            for parts in _part_numbers(n):
                part = h % parts
                whole = np.zeros(parts, np.int64)
                np.bitwise_xor.at(whole, part, g)
                every = np.full((3, parts + n), [[node[k]], [n], [parts]])
                found.append((*every, np.concatenate([np.arange(parts), part]), np.concatenate([whole, whole[part] ^ g]),
                              np.arange(parts + n) < parts))
                rows += parts + n
            if found and (rows > 200_000 or k == len(size) - 1):
                columns = [np.concatenate(x) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(np.int32) if name in ("size", "parts", "part") else x) for name, x in zip(names, columns)], names=names)
                found, rows = [], 0


def alike_sets(sets: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between different word sets (``node``, ``words``)
    that share at least three quarters of all their words.  Not every such pair
    is linked, but a chain of links connects the two.

    Two sets of a and b words are alike if they share k words with 3 (a + b) <=
    7 k.  Of all sets that hold the same k words, each that is alike to any other
    is so to the smallest, and one link to that is enough.  The links thus grow
    with the number of sets, however many of them share a word.  Long sets have
    too many choices of k words.  They are cut into so many parts that alike ones
    agree in a part but for one word, and those that do are compared."""
    hashes = (F.transform("words", lambda w: F.xxhash64(w)).alias("h"), F.transform("words", lambda w: F.xxhash64(F.lit(1), w)).alias("g"))
    size = F.size("words")
    # Sets of one or two words are alike to none.
    short = (sets.where((size > 2) & (size <= SHORT)).select("node", *hashes)
             .mapInArrow(_remainders, "node bigint, size int, kept int, h bigint, g bigint"))
    smallest = F.first(F.struct("node", "size")).over(Window.partitionBy("kept", "h", "g").orderBy("size", "node"))
    linked = (short.withColumn("least", smallest)
              .where((F.col("node") != F.col("least.node")) & ((F.col("size") + F.col("least.size")) * 3 <= F.col("kept") * 7))
              .select(F.col("node").alias("a"), F.col("least.node").alias("b")))
    long = sets.where(size * 4 > SHORT * 3)
    parts = stored(long.select("node", *hashes).mapInArrow(
        _parts, "node bigint, size int, parts int, part int, g bigint, whole boolean"), "set-parts")
    left = parts.where("whole").select("parts", "part", "g", F.col("node").alias("a"), F.col("size").alias("size_a"))
    right = parts.select("parts", "part", "g", F.col("node").alias("b"), F.col("size").alias("size_b"))
    sizes = (F.greatest("size_a", "size_b") > SHORT) & (F.least("size_a", "size_b") * 4 >= F.greatest("size_a", "size_b") * 3)
    pairs = (left.join(right, ["parts", "part", "g"]).where((F.col("a") != F.col("b")) & sizes)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    a, b = (long.select(F.col("node").alias(x), F.col("words").alias(f"words_{x}")) for x in "ab")
    common = F.size(F.array_intersect("words_a", "words_b"))
    either = F.size("words_a") + F.size("words_b") - common
    return linked.unionByName(pairs.join(a, "a").join(b, "b").where(common * 4 >= either * 3).select("a", "b"))


def duplicate_titles(lines: DataFrame, delimiters: str, stop_words: DataFrame) -> DataFrame:
    """``line, group_line, copies`` of every distinct line that a chain of alike
    lines connects with another one.  Lines are alike if they share at least
    three quarters of the distinct words that occur in either; ``group_line`` is
    the group's first line in binary order.  Lines without words are left out.

    Repeated lines, and then lines with the same words, are reduced to one
    before anything is compared."""
    titles = stored(lines.where("line is not null").groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
                    .withColumn("id", F.monotonically_increasing_id()), "distinct-titles")
    tokens = titles.select("id", F.explode(F.array_distinct(token_array(F.col("line"), delimiters))).alias("word"))
    title_sets = stored(remove_stop_words(tokens, stop_words).groupBy("id").agg(F.array_sort(F.collect_list("word")).alias("words")),
                        "title-sets")
    sets = stored(title_sets.groupBy("words").agg(F.min("id").alias("node")), "distinct-sets")
    grouped = stored(sets.join(components(alike_sets(sets)), "node", "left")
                     .select("words", F.coalesce("component", "node").alias("group")), "set-groups")
    members = stored(title_sets.join(grouped, "words").select("id", "group").join(titles, "id"), "title-groups")
    groups = stored(members.groupBy("group").agg(F.min("line").alias("group_line"), F.count(F.lit(1)).alias("lines"))
                    .where("lines > 1"), "group-lines")
    return members.join(groups, "group").select("line", "group_line", "copies")


def word_associations(lines: DataFrame, delimiters: str, stop_words: DataFrame, one_in: int = 1000) -> DataFrame:
    """``word_a, word_b, titles, lift`` of the pairs of words that stand
    together in at least one of ``one_in`` titles.  ``lift`` is their number of
    common titles over that expected by chance.

    Both words of such a pair are that frequent themselves.  At most ``one_in``
    times the mean number of words in a title are, so their list is small at any
    number of titles and filters every title where it is read."""
    words = F.array_distinct(token_array(F.col("line"), delimiters))
    total = lines.count()
    frequent = (remove_stop_words(lines.select(F.explode(words).alias("word")), stop_words)
                .groupBy("word").agg(F.count(F.lit(1)).alias("titles")).where(F.col("titles") * one_in >= total).collect())
    known = [row["word"] for row in frequent]
    kept = lines.select(F.array_sort(F.filter(words, lambda w: w.isin(known))).alias("words")).where(F.size("words") > 1)
    pairs = (kept.select("words", F.posexplode("words").alias("at", "word_a"))
             .select("word_a", F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("word_b"))
             .groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("titles")).where(F.col("titles") * one_in >= total))
    counts = lines.sparkSession.createDataFrame(frequent, "word string, titles bigint")
    a, b = (counts.select(F.col("word").alias(f"word_{x}"), F.col("titles").cast("double").alias(f"n_{x}")) for x in "ab")
    lift = F.col("titles") * F.lit(float(total)) / (F.col("n_a") * F.col("n_b"))
    return pairs.join(a, "word_a").join(b, "word_b").select("word_a", "word_b", "titles", lift.alias("lift"))
