"""Near duplicates among embeddings by cosine similarity.

Vectors of one label are compared in tiles.  Dimensions are ordered by a
principal component analysis, so the first ones hold most of every product:
a tile accumulates them in steps, bounds what the rest can add by the norms of
the remaining dimensions, and stops comparing pairs that can't reach the
threshold.  Pairs that are left are compared by their original components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.operators.components import components, stars
from textloom.storage import stored

# Distinct vectors of one label that meet in a task are at most twice this.
TILE = 8192
# The rotation only orders the work, so a fixed number of vectors fits it.
FITTED = 4096
STEPS = (8, 24)
# Vectors of a tile that are compared with the others at once, and pairs that are checked at once.
ROWS, PAIRS = 256, 65_536
ROUNDING = 1e-9


def comparable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` at length 1, whatever their scale."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal axes as columns, that of the largest variation first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def rest(vectors: np.ndarray, done: int) -> np.ndarray:
    """The norms of ``vectors`` without their first ``done`` dimensions."""
    return np.sqrt((vectors[:, done:] ** 2).sum(axis=1))


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the unit vectors ``a`` and ``b`` whose cosine is at least ``threshold``."""
    ra, rb = a @ axes, b @ axes
    steps = [s for s in STEPS if s < ra.shape[1]] or [ra.shape[1]]
    first = steps[0]
    reach = ra[:, :first] @ rb[:, :first].T
    rows, others = np.nonzero(reach + np.outer(rest(ra, first), rest(rb, first)) >= threshold - ROUNDING)
    left = {step: (rest(ra, step), rest(rb, step)) for step in steps[1:]}
    found = [(rows[:0], others[:0])]
    for at in range(0, len(rows), PAIRS):
        i, j = rows[at:at + PAIRS], others[at:at + PAIRS]
        product = reach[i, j]
        for done, step in zip(steps, steps[1:]):
            product = product + np.einsum("nd,nd->n", ra[i, done:step], rb[j, done:step])
            open_ = product + left[step][0][i] * left[step][1][j] >= threshold - ROUNDING
            i, j, product = i[open_], j[open_], product[open_]
        linked = np.einsum("nd,nd->n", a[i], b[j]) >= threshold
        found.append((i[linked], j[linked]))
    return tuple(np.concatenate(x) for x in zip(*found))


def tile_links(tile, axes: np.ndarray, threshold: float):
    """Of the vectors in two tiles (or one, against itself): how many vectors
    each links with, and links that connect what is linked."""
    import pyarrow as pa

    node, copies, low = (tile.column(x).to_numpy() for x in ("node", "copies", "low"))
    vectors = tile.column("vector").combine_chunks()
    vectors = units(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1))
    rows = np.flatnonzero(low)
    others = np.flatnonzero(~low) if not low.all() else rows
    links, a, b = np.zeros(len(node), np.int64), [], []
    for at in range(0, len(rows), ROWS):
        i, j = close_pairs(vectors[rows[at:at + ROWS]], vectors[others], axes, threshold)
        i, j = rows[at:at + ROWS][i], others[j]
        if others is rows:
            i, j = i[i < j], j[i < j]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        x, y = stars(node[i], node[j])
        a.append(x)
        b.append(y)
    a, b = stars(np.concatenate(a), np.concatenate(b)) if a else (node[:0], node[:0])
    root = dict(zip(a.tolist(), b.tolist()))
    found = np.flatnonzero(links)
    return pa.table({"node": node[found], "links": links[found],
                     "root": pa.array([root.get(x, x) for x in node[found].tolist()], pa.int64())})


def near_vectors(vectors: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding",
                 label: str = "label", tile: int = TILE) -> DataFrame:
    """One row per vector: ``n_links``, the number of other vectors of its
    label with a cosine of at least ``threshold``; ``component_id``, the
    smallest id that links lead to, its own included; and ``kept``, whether
    that is its own.

    Vectors that are null, zero or hold null or non-finite components, and
    those without label or id, link with nothing.  Only vectors of one length are
    compared.  Equal vectors are compared once for all their rows; a repeated row is
    another vector, so it counts in ``n_links``."""
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    valid = comparable(F.col("vector")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = stored(rows.withColumn("vector", F.when(valid, F.col("vector"))), "vectors")
    distinct = stored(rows.where("vector is not null").groupBy("label", "vector")
                      .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                      .withColumn("size", F.size("vector")), "distinct-vectors")

    sample = distinct.select("size", "vector").orderBy(F.xxhash64("node")).limit(FITTED).collect()
    axes = {size: principal_axes(units(np.array([x["vector"] for x in sample if x["size"] == size])))
            for size in {x["size"] for x in sample}}

    groups = stored(distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / tile).alias("tiles")), "tile-counts")
    own = F.pmod(F.xxhash64("node"), F.col("tiles"))
    tiled = (distinct.join(groups, ["label", "size"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
             .select("label", "size", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     (F.col("own") <= F.col("other")).alias("low"), "node", "copies", "vector"))

    def compare(table):
        size = table.column("size")[0].as_py()
        return tile_links(table, axes.get(size, np.eye(size)), threshold)

    found = stored(tiled.groupBy("label", "size", "i", "j")
                   .applyInArrow(compare, "node bigint, links bigint, root bigint"), "vector-links")
    linked = components(found.where("node <> root").select("node", "root"))
    nodes = stored(distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                   .join(linked, "node", "left")
                   .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "node").alias("component_id")), "vector-components")
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(nodes, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")))
