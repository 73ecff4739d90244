"""A Merkle tree over a table, and proofs of its rows.

Rows are hashed to leaves.  The leaves of each group, in the order of their ids,
are hashed in runs of 16 until one digest is left, and the groups' digests
likewise give the digest of the table.  Every built node is stored as a row that
holds the digests under it and links to the node above it.  To prove rows, a
recursive query climbs from each leaf to the top: it appends the leaf's siblings
and folds the leaf's digest, which a changed row can't bring to the same top.

Leaves of one run share all siblings above it, so they climb together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.storage import stored

RUN = 16
DIGEST = 64  # hexadecimal digits
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = -1  # the tree over the groups' digests; the others are numbered from 0
LEAVES = "doc_id bigint, leaf string, claim string, up string, slot int"
NODES = "tree bigint, level int, place bigint, size bigint, node string, hashes string, digest string, up string, slot int"

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT up, members, CAST('' AS STRING) AS nearest, CAST('' AS STRING) AS higher,
         CAST(NULL AS STRING) AS subroot, CAST(NULL AS STRING) AS root
  FROM {{runs}}
  UNION ALL
  SELECT n.up,
         transform(c.members, m -> named_struct(
           'doc_id', m.doc_id, 'leaf', m.leaf, 'place', m.place, 'slot', n.slot,
           'folded', sha2(concat(left(n.hashes, {DIGEST} * m.slot), m.folded,
                                 substr(n.hashes, {DIGEST} * m.slot + {DIGEST + 1})), 256))),
         if(c.nearest = '', n.hashes, c.nearest),
         if(c.nearest = '', '', concat(c.higher, left(n.hashes, {DIGEST} * c.members[0].slot),
                                       substr(n.hashes, {DIGEST} * c.members[0].slot + {DIGEST + 1}))),
         coalesce(c.subroot, if(n.tree <> {TOP} AND n.size = 1, n.digest, NULL)),
         n.digest
  FROM climb c JOIN {{nodes}} n ON c.up = n.node)
SELECT * FROM climb LIMIT ALL
"""


def leaf_digest(fields: Sequence[str]) -> Column:
    """The SHA-256 of the columns ``fields``, each as its length in bytes, a
    colon and its value, or as ``-`` if null."""
    texts = [F.col(field).cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def leaves(docs: DataFrame, fields: Sequence[str] = FIELDS, received: Mapping[str, str] | None = None) -> DataFrame:
    """The ``leaf`` of each document and, if ``received`` names columns that
    hold what has arrived in place of some fields, the ``claim`` of what has: its
    digest, or null if it is the same."""
    received = received or {}
    claim = F.lit(None).cast("string")
    if received:
        same = F.lit(True)
        for field, other in received.items():
            same = same & F.col(field).eqNullSafe(F.col(other))
        claim = F.when(~same, leaf_digest([received.get(field, field) for field in fields]))
    return docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), leaf_digest(fields).alias("leaf"),
                       claim.alias("claim"))


def _node(tree: Column, level: Column | int, place: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level) if isinstance(level, int) else level, place)


def _above(groups: int) -> tuple[Column, Column]:
    """The node above one of ``tree``, ``level`` and ``place`` with ``size``
    nodes at its level, and its slot there."""
    inside, last = F.col("size") > 1, F.lit(groups > 1) & (F.col("tree") != TOP)
    up = F.when(inside, _node(F.col("tree"), F.col("level") + 1, F.floor(F.col("place") / RUN))) \
        .when(last, _node(F.lit(TOP), 1, F.floor(F.col("tree") / RUN)))
    return up.alias("up"), F.when(inside, F.col("place") % RUN).when(last, F.col("tree") % RUN).cast("int").alias("slot")


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of their group (``tree``), the group's ``size``
    and their ``place`` in it.  Rows are sorted over the whole table; a group
    that spreads over tasks is counted from what each task holds of it."""
    order = ["source", "doc_id", "leaf"]
    # Stored first, as sorting by ranges reads its input twice.
    ranged = stored(stored(rows, "leaves").repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")),
                    "sorted-leaves")
    shares = ranged.groupBy("part", "source").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    group, earlier = Window.partitionBy("source"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = (shares.withColumn("size", F.sum("n").over(group))
              .withColumn("before", F.sum("n").over(group.orderBy("part")) - F.col("n"))
              .withColumn("begins", F.when(F.col("before") == 0, 1).otherwise(0)))
    # One row per task.
    begun = (shares.groupBy("part").agg(F.sum("begins").alias("begins"))
             .select("part", F.coalesce(F.sum("begins").over(earlier), F.lit(0)).alias("earlier")))
    here = F.sum("begins").over(Window.partitionBy("part").orderBy("source"))
    shares = (shares.join(begun, "part")
              .select(F.col("part").alias("_part"), F.col("source").alias("_source"), "size",
                      (F.col("earlier") + here - 1).alias("tree"), (F.col("before") - F.col("first")).alias("shift")))
    return (ranged.join(shares, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("place", F.col("row") + F.col("shift")).drop("part", "_part", "_source", "row", "shift"))


def _build(below: DataFrame, most: int, groups: int, path: str, step: int) -> tuple[list[DataFrame], int]:
    """Store the nodes over ``below`` (``tree``, ``level``, ``place``, ``size``,
    ``digest``), level by level, until each tree has one; ``most`` is the size of
    the largest.  Returns the trees' last nodes and the next free step."""
    digests = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
    columns = [x.split()[0] for x in NODES.split(", ")]
    last = [below.where("size = 1")]
    while most > 1:
        nodes = (below.where("size > 1").groupBy("tree", "level", F.floor(F.col("place") / RUN).alias("place"))
                 .agg(F.array_join(digests, "").alias("hashes"), F.ceil(F.first("size") / RUN).alias("size"))
                 .withColumn("level", F.col("level") + 1).withColumn("digest", F.sha2("hashes", 256))
                 .withColumn("node", _node(F.col("tree"), F.col("level"), F.col("place"))))
        nodes.select("*", *_above(groups)).select(*columns).write.parquet(f"{path}/nodes/step={step}")
        below = below.sparkSession.read.schema(NODES).parquet(f"{path}/nodes/step={step}")
        last.append(below.where("size = 1"))
        most, step = -(-most // RUN), step + 1
    return last, step


def write_manifest(rows: DataFrame, path: str) -> None:
    """Build the tree over ``rows`` and store its leaves and nodes below
    ``path``.  ``rows`` are those of ``leaves``; ``source`` is the group.

    Groups are in binary order, a null one first; so are rows without id, and
    rows of one id go by their digests.  Repeated rows are leaves of their own,
    and a table without rows has no nodes."""
    spark = rows.sparkSession
    leaves = stored(_placed(rows).withColumn("level", F.lit(0)), "placed-leaves")
    groups, most = leaves.agg(F.coalesce(F.max("tree") + 1, F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves.select("doc_id", "leaf", "claim", *_above(groups)).write.parquet(f"{path}/leaves")
    spark.createDataFrame([], NODES).write.parquet(f"{path}/nodes/step=0")
    last, step = _build(leaves.withColumnRenamed("leaf", "digest"), most, groups, path, 1)
    ends = reduce(DataFrame.union, (x.select("tree", "digest") for x in last))
    _build(ends.select(F.lit(TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
                       F.lit(groups).cast("bigint").alias("size"), "digest"), groups, groups, path, step)


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """For each leaf of the manifest at ``path``: the digests of its group
    (``subroot``) and of the table (``root``), the digest of its siblings up to
    there (``proof_sha256``), and where its claim leads with these siblings
    (``folded_root``), which is ``verified`` if that is the root."""
    leaves = spark.read.schema(LEAVES).parquet(f"{path}/leaves")
    member = F.struct("doc_id", "leaf", F.col("slot").alias("place"), "slot", F.coalesce("claim", "leaf").alias("folded"))
    runs = leaves.groupBy("up").agg(F.collect_list(member).alias("members"))  # 16 at most
    climbed = spark.sql(CLIMB, runs=runs, nodes=spark.read.schema(NODES).parquet(f"{path}/nodes")).where("up is null")
    siblings = F.concat(F.expr(f"left(nearest, {DIGEST} * place)"),
                        F.expr(f"substr(nearest, {DIGEST} * place + {DIGEST + 1})"), F.col("higher"))
    return (climbed.select(F.inline("members"), "nearest", "higher", "subroot", "root")
            .select("doc_id", "leaf", F.coalesce("subroot", "leaf").alias("subroot"), F.coalesce("root", "leaf").alias("root"),
                    F.sha2(F.coalesce(siblings, F.lit("")), 256).alias("proof_sha256"), F.col("folded").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
