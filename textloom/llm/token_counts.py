"""Exact token counts of a corpus for every context limit.

Documents are counted by their encoded length once.  The histogram is as long
as there are different lengths, and sums over the longer documents answer how
many fit a limit, how many tokens there are, and how many remain when longer
documents are truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.storage import stored
from textloom.llm.tokens import library_words, text_encoder

# Lengths that one running sum covers; sums of whole blocks give the rest.
BLOCK = 4096


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``length`` in tokens and the number ``docs`` of documents that have it.
    A null or empty text has length 0."""
    encode = text_encoder(docs.sparkSession, library_words(tokenizer))

    def count(batches):
        from collections import Counter

        import pyarrow as pa

        seen = Counter()
        for batch in batches:
            seen.update(len(ids) // 4 for ids in encode(batch.column(0).to_pylist()))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())],
                                         names=["length", "docs"])

    return (docs.select(text).mapInArrow(count, "length bigint, docs bigint")
            .groupBy("length").agg(F.sum("docs").alias("docs")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length in ``histogram`` taken as a context limit:
    ``docs_within`` it and ``docs_longer``, ``share_within`` (so the first row
    with at least q is the q-quantile), the corpus's ``total_tokens`` and
    ``truncated_tokens``, what remains with longer documents cut at the limit.

    Between two lengths the truncated total grows by ``docs_longer`` of the
    lower one a token, so the rows answer every other limit exactly too."""
    kept = stored(histogram.withColumn("block", F.floor(F.col("length") / BLOCK)), "lengths")
    tokens = F.col("docs") * F.col("length")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (kept.groupBy("block").agg(F.sum("docs").alias("d"), F.sum(tokens).alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(everything).alias("all_docs"), F.sum("t").over(everything).alias("total_tokens")))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    sums = (kept.join(blocks, "block")
            .withColumn("docs_longer", F.col("later_docs") + F.coalesce(F.sum("docs").over(longer), F.lit(0)))
            .withColumn("tokens_longer", F.col("later_tokens") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))))
    within = F.col("all_docs") - F.col("docs_longer")
    return sums.select(F.col("length").alias("context_limit"), "docs", within.alias("docs_within"), "docs_longer",
                       (within / F.col("all_docs")).alias("share_within"), "total_tokens",
                       (F.col("total_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("length"))
                       .alias("truncated_tokens"))
