"""Exact search for the largest inner products by a uniform threshold.

Vectors are cut into parts, and a query's score is the sum of its products with
them.  Each part gives a list of scores per query, spread over many tasks.  Three
phases find the best sums without ever gathering a list:

1. Every list sends its best entries.  Their whole scores show what the best
   sums are sure to reach.
2. A sum that reaches it does so by an equal share or more in at least one list.
   This cutoff goes back to the lists, which send all entries above it.
3. Nothing else can be among the best, and what was sent gets its exact scores
   from the whole vectors.

Equal vectors are one entry, with as many of their ids as a result can hold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.storage import stored

# Vectors and queries that meet in a task at most, on average.
VECTORS, QUERIES = 16_384, 2048
PARTS = 2
EXACT = 1 << 53  # integers that doubles hold
LEAST = -(1 << 63)


def scaled(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` for every component, or null if one is null or not finite."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * scale).cast("bigint")))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, exactly.  Those that could pass 64 bits are refused."""
    most = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, vectors)]
    bound = most[0] * most[1] * max(queries.shape[1], 1)
    if bound < EXACT:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    if bound >= 1 << 62:
        raise OverflowError("scores of these vectors don't fit in 64 bits")
    return queries @ vectors.T


def _matrix(column) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def part_scores(table, best: int | None):
    """Entries of the lists of one part: the ``best`` scores of each query in
    ``table``, or without that all from its ``cutoff`` on."""
    import pyarrow as pa

    asks = table.column("asks").to_numpy()
    node, cutoff = table.column("node").to_numpy(), table.column("cutoff").to_numpy()
    numbers, part = _matrix(table.column("numbers")), table.column("part")[0].as_py()
    queries, vectors = np.flatnonzero(asks), np.flatnonzero(~asks)
    found = [[np.empty(0, np.int64)] * 3]
    for at in range(0, len(queries) if len(vectors) else 0, 256):
        rows = queries[at:at + 256]
        scores = products(numbers[rows], numbers[vectors])
        if best is None:
            i, j = np.nonzero(scores >= cutoff[rows][:, None])
        else:
            j = np.argpartition(-scores, min(best, len(vectors)) - 1, axis=1)[:, :best]
            i, j = np.repeat(np.arange(len(rows)), j.shape[1]), j.ravel()
        found.append([node[rows[i]], node[vectors[j]], scores[i, j]])
    query, other, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query": query, "part": pa.array([part] * len(query), pa.int32()), "node": other, "score": score})


def _lists(entries: DataFrame, parts: int, best: int | None) -> DataFrame:
    """What the lists of all parts send (see ``part_scores``).  Blocks of
    queries meet blocks of vectors, one part at a time."""
    asking, total = entries.agg(F.count_if("asks"), F.count("*")).first()
    blocks, others = max(1, -(-asking // QUERIES)), max(1, -(-total // VECTORS))

    def spread(rows: DataFrame, asks: bool, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        part, size = F.col("part"), F.size("vector")
        begin, end = (F.floor(size * p / parts).cast("int") for p in (part, part + 1))
        return (rows.withColumn(names[0], F.pmod(F.xxhash64("node"), F.lit(own)))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other - 1).cast("bigint"))))
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
                .select(size.alias("size"), "queries", "vectors", "part", F.lit(asks).alias("asks"), "node",
                        "cutoff", F.slice("vector", begin + 1, end - begin).alias("numbers")))

    met = (spread(entries.where("asks"), True, blocks, others, ("queries", "vectors"))
           .union(spread(entries, False, others, blocks, ("vectors", "queries"))))
    return stored(met.groupBy("size", "queries", "vectors", "part").applyInArrow(
        lambda table: part_scores(table, best), "query bigint, part int, node bigint, score bigint"), "list-scores")


def _exact(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """``pairs`` (``query``, ``node``) with the ``score`` of their whole vectors."""
    score = F.aggregate(F.zip_with("vector", "other", lambda x, y: x * y), F.lit(0).cast("bigint"), lambda x, y: x + y)
    return (pairs.join(entries.where("asks").select(F.col("node").alias("query"), "vector"), "query")
            .join(entries.select("node", F.col("vector").alias("other")), "node").select("query", "node", score.alias("score")))


def top_products(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024, vec_id: str = "vec_id",
                 embedding: str = "embedding", parts: int = PARTS) -> DataFrame:
    """For every row that ``queries`` is true for, the ``k`` other rows with the
    highest ``score``: the inner product of the vectors, whose components are first
    scaled and rounded down.  ``rank`` counts from 1, and the smaller ``vec_id``
    goes first of equal scores.

    Rows whose vector or id is null, or whose vector is empty or holds null or
    non-finite components, take no part.  Repeated rows count once; of an id with
    several vectors the least counts.  Only vectors of one length are compared."""
    wanted = k + 1  # a query is among its own best
    rows = stored(vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), scaled(F.col(embedding), scale).alias("vector"),
                                 F.coalesce(queries, F.lit(False)).alias("asks"))
                  .where("vec_id is not null and size(vector) > 0").groupBy("vec_id")
                  .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")), "scaled-vectors")
    same = Window.partitionBy("vector").orderBy("vec_id")
    first = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= wanted)
    nodes = first.groupBy("vector").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where("asks").select("vector", F.col("vec_id").alias("query_id"))
    entries = stored(nodes.join(asked.select("vector", F.lit(True).alias("asks")).distinct(), "vector", "left")
                     .withColumn("asks", F.coalesce("asks", F.lit(False))), "distinct-vectors")
    asked = asked.join(entries.select("vector", F.col("node").alias("query")), "vector").select("query_id", "query")

    sent = _lists(entries.withColumn("cutoff", F.lit(None).cast("bigint")), parts, wanted)
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    reached = (_exact(sent.select("query", "node").distinct(), entries).withColumn("place", F.row_number().over(order))
               .where(F.col("place") <= wanted).where(F.col("place") == wanted)
               .select(F.col("query").alias("node"), F.ceil(F.col("score") / parts).alias("cutoff")))
    # A query with fewer entries than wanted takes them all.
    asking = stored(entries.join(reached, "node", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(LEAST))), "cutoffs")
    sent = _lists(asking, parts, None)
    exact = _exact(sent.select("query", "node").distinct(), entries)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (exact.join(entries.select("node", F.explode("ids").alias("vec_id")), "node").join(asked, "query")
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
