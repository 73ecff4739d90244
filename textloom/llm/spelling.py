"""Grouping words that are spelled almost alike.

Words within one edit of each other are found by pivotal bigrams.  Bigrams are
ordered from rare to common, and a word's prefix is its three rarest.  Its pivots
are two bigrams of the prefix that don't overlap, so an edit either comes after
the first one or before the second one, and leaves that pivot and all letters on
its other side as they are.  Dynamic programming chooses the pivots for which
these letters are expected in the fewest words.

Of two near words, the pivot of the one whose prefix ends with the rarer bigram
is in the prefix of the other, at a position that the change in length fixes.
An equality join finds these candidates, which are then compared letter by
letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.storage import stored

LATIN = "A-Za-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX = 3  # an edit changes two bigrams at most


def word_runs(text: Column, least: int) -> Column:
    """All maximal runs of at least ``least`` Latin letters, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(f"[{LATIN}]{{{least},}}"), F.lit(0))


def word_counts(words: DataFrame, least_count: int = 3, least_length: int = 5) -> DataFrame:
    """``word`` and its number ``n`` for every word (null: none) that is long
    and frequent enough.  No word is shorter than five letters."""
    return (words.where(F.length("word") >= max(least_length, 5)).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def signature(word: str, shares: dict[str, tuple[int, float]]) -> tuple[int, list[int], tuple[int, int]]:
    """The rank of the bigram that ends the prefix of ``word``, the positions of
    the prefix, and those of its two pivots.  ``shares`` has the rank of every
    bigram and its share of all.  Bigrams of the last rank all belong to the prefix."""
    grams = [shares[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(grams)[:PREFIX][-1][0]
    prefix = [i for i, (rank, _) in enumerate(grams) if rank <= last]
    # How likely words begin, or end, like this one up to each bigram, from every second one.
    begins, ends = [1.0, 1.0], [1.0, 1.0]
    for (_, share), (_, back) in zip(grams, reversed(grams)):
        begins.append(begins[-2] * share)
        ends.append(ends[-2] * back)
    best, first, free = (2.0, 0, 0), (2.0, 0), 0
    for second in prefix:
        while prefix[free] <= second - 2:
            first, free = min(first, (begins[prefix[free] + 2], prefix[free])), free + 1
        if free:
            best = min(best, (first[0] + ends[len(grams) - second + 1], first[1], second))
    return last, prefix, best[1:]


def parities(word: str) -> int:
    """Whether each letter occurs an odd number of times, in 60 bits."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 60
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """The pairs ``a`` < ``b`` of distinct words (``word``, five letters or more)
    that differ by one inserted, deleted or replaced letter."""
    bigrams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    # At most the square of the alphabet.
    counts = words.select(F.explode(bigrams).alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    total = sum(row["count"] for row in counts)
    shares = {row["gram"]: (rank, row["count"] / total) for rank, row in enumerate(counts)}

    def signed(batches):
        import pyarrow as pa
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = []
                for word in batch.column(0)[start:start + 1000].to_pylist():
                    last, prefix, (first, second) = signature(word, shares)
                    places = [(False, left, at) for at in prefix for left in (True, False)]
                    rows += [(word, last, parities(word), *x) for x in (*places, (True, True, first), (True, False, second))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)],
                                                 names=["word", "last", "odd", "pivot", "left", "at"])

    signatures = stored(words.select("word").mapInArrow(
        signed, "word string, last bigint, odd bigint, pivot boolean, left boolean, at bigint"), "word-signatures")
    at = F.col("at").cast("int")
    kept = F.when(F.col("left"), F.substring("word", F.lit(1), at + 2)).otherwise(F.substring("word", at + 1, F.length("word")))
    index = (signatures.where("not pivot")
             .select(F.xxhash64("left", kept, F.length("word")).alias("key"), F.col("word").alias("b"),
                     F.col("last").alias("b_last"), F.col("odd").alias("b_odd")))
    probes = (signatures.where("pivot").withColumn("kept", kept)
              .select("left", "kept", F.explode(F.array(*(F.length("word") + x for x in (-1, 0, 1)))).alias("length"),
                      F.col("word").alias("a"), "last", "odd")
              .select(F.xxhash64("left", "kept", "length").alias("key"), "a", "last", "odd"))
    # An edit changes the parities of two letters at most, which is quicker to tell.
    alike = F.bit_count(F.col("odd").bitwiseXOR(F.col("b_odd"))) <= 2
    near = probes.join(index, "key").where((F.col("last") <= F.col("b_last")) & alike & F.expr("levenshtein(a, b, 1) = 1"))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spelling_forms(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """``counts`` (``word``, ``n``) with each word's usual spelling.

    ``form`` is the near word (see ``near_words``) with the largest ``n``, the
    first in code-point order of several, if it is at least ``ratio`` times as
    frequent as the word, and else null; ``form_n`` is its number.  ``root`` is
    where the forms lead, and the word itself if it has none.  ``n_near`` counts
    the near words."""
    counts = stored(counts, "word-counts")
    pairs = near_words(counts)
    both = stored(pairs.union(pairs.select("b", "a")).toDF("word", "near"), "near-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = (both.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    found = F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.near").alias("word"), (-F.col("best.less")).alias("n")))
    forms = stored(counts.join(near, "word", "left").withColumn("found", found)
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                           F.col("found.word").alias("form"), F.col("found.n").alias("form_n")), "word-forms")
    # Numbers at least double from form to form, so ways are short; each round halves them.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.toDF("root", "further")
        moved = stored(roots.join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
