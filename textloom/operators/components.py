"""Connected components of a graph given by its links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.storage import stored


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links between ``a`` and ``b`` as links of every node to the
    smallest node of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _stars_of_task(batches):
    """One pass over a task's links that holds a link per node at most."""
    import pyarrow as pa

    node = root = np.empty(0, np.int64)
    for batch in batches:
        a, b = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        node, root = stars(np.concatenate([node, a]), np.concatenate([root, b]))
    for i in range(0, len(node), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(node[i:i + 100_000]), pa.array(root[i:i + 100_000])],
                                         names=["node", "root"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for
    every node of ``links`` (two columns of non-null integers) that isn't the
    smallest itself.  Repeated links and links of a node to itself are harmless.

    Every task first reduces its links to stars.  A round then brings a node's
    links together, which joins the stars it belongs to, and moves each node on
    to the root of its root.  A small graph ends after one round, a chain of n
    tasks' stars after about log n."""
    shape = "node bigint, root bigint"
    found = links.select(*(F.col(c).cast("bigint") for c in links.columns)).mapInArrow(_stars_of_task, shape)
    while True:
        found = stored(found.repartition("node").mapInArrow(_stars_of_task, shape), "stars")
        higher = stored(found.groupBy(F.col("node").alias("root"))
                        .agg(F.min("root").alias("higher"), (F.count("*") > 1).alias("several")), "roots")
        moves = found.join(higher, "root")
        if moves.isEmpty() and higher.where("several").isEmpty():
            return found.select("node", F.col("root").alias("component"))
        found = found.join(higher, "root", "left").select("node", F.coalesce("higher", "root").alias("root"))
