"""Incremental secret scans over a content-addressed history.

Every version of every file is addressed by the SHA-256 of its content.  A
ledger remembers which rules have scanned which blob, and what they found, so
a run scans each unseen pair of blob and rule version once, however many
paths or versions share the blob.  Findings then join back to all paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.storage import stored


class Rule(NamedTuple):
    """Matches of ``pattern``, leftmost and non-overlapping, whose ``group``
    has at least ``least`` characters.  Raise ``version`` when a rule changes:
    all blobs are then scanned again for it."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
CHUNK = 1000  # characters
# Addresses of new blobs that are sent to all tasks; with more of them, texts are shuffled.
SENT = 100_000
LEDGER = "blob string, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger at ``path``, or None before the first scan."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _lengths(parts: Column) -> Column:
    return F.transform(parts, lambda part: F.length(part).cast("bigint"))


def _pieces(text: Column, rule: Rule) -> Column:
    """The text between matches as ``gap`` (its length), each with the length
    of the match after it and of the match's tested group; null after the last."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        _lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        _lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        _lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("value"))
    none = F.array(F.struct(F.lit(0).cast("bigint").alias("gap"), F.lit(None).cast("bigint").alias("size"),
                            F.lit(None).cast("bigint").alias("value")))
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan(blobs: DataFrame, rules: Sequence[Rule], done: Column | None = None) -> DataFrame:
    """Ledger rows for ``blobs`` (``blob``, ``text``): one per blob and rule,
    leaving out the rules that ``done`` (an array of kind:version) lists.
    Only lengths leave the scan; running sums turn them into positions."""
    scans = F.array(*(F.when(F.lit(True) if done is None else ~F.array_contains(done, f"{r.kind}:{r.version}"),
                             F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                                      F.lit(r.least).alias("least"), _pieces(F.col("text"), r).alias("pieces")))
                      for r in rules))
    order = Window.partitionBy("blob", "kind", "version").orderBy("pos")
    end = F.sum(F.col("piece.gap") + F.coalesce("piece.size", F.lit(0))).over(order)
    hit = F.when(F.col("piece.value") >= F.col("least"),
                 F.struct((F.col("end") - F.col("piece.size")).alias("start"), "end"))
    return (blobs.select("blob", F.explode(scans).alias("scan")).where("scan is not null")
            .select("blob", "scan.kind", "scan.version", "scan.least", F.posexplode("scan.pieces").alias("pos", "piece"))
            .withColumn("end", end)
            .groupBy("blob", "kind", "version").agg(F.sort_array(F.collect_list(hit)).alias("spans")))


def unseen(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule], text: str = "text") -> DataFrame:
    """``blob, done, text`` of the texts that ``ledger`` lacks a scan of by any of
    ``rules``, once each; ``done`` lists the scans it has.  Only addresses are
    compared with the ledger, and only the texts found new are moved."""
    blob = blob_id(F.col(text)).alias("blob")
    current = F.array(*(F.lit(f"{r.kind}:{r.version}") for r in rules))
    known = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("done"))
    new = stored(versions.select(blob).distinct().join(known, "blob", "left")
                 .select("blob", F.coalesce("done", F.array().cast("array<string>")).alias("done"))
                 .where(F.size(F.array_except(current, F.col("done"))) > 0), "new-blobs")
    texts = versions.select(blob, F.coalesce(text, F.lit("")).alias("text"))
    return texts.join(F.broadcast(new) if new.count() <= SENT else new, "blob").dropDuplicates(["blob"])


def update_ledger(versions: DataFrame, path: str, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Scan what the ledger at ``path`` has not seen of ``versions``, append
    it and return the whole ledger.  An empty table adds nothing."""
    spark = versions.sparkSession
    ledger = read_ledger(spark, path)
    if ledger is None:
        new = scan(versions.select(blob_id(F.col(text)).alias("blob"),
                                   F.coalesce(text, F.lit("")).alias("text")).dropDuplicates(["blob"]), rules)
    else:
        new = scan(unseen(versions, ledger, rules, text), rules, F.col("done"))
    new.write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``versions`` with ``found``, which replaces a column of that name: what
    the given rules have found in the text, as an array of (start, rank of the
    kind, end, kind) in that order; empty where there is nothing.  A null text
    is an empty one.  Positions are code points, the end exclusive."""
    current = F.array(*(F.lit(f"{r.kind}:{r.version}") for r in rules))
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.col("rank"), s["end"].alias("end"),
                                                    F.col("kind")))
    by_blob = stored(ledger.where(F.size("spans") > 0)
                     .withColumn("rank", F.array_position(current, F.concat_ws(":", "kind", "version"))).where("rank > 0")
                     .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_set(spans))).alias("found")), "findings")
    none = F.array().cast(by_blob.schema["found"].dataType)
    names = {f"_{i}": name for i, name in enumerate(versions.columns)}  # numbers can't clash
    kept = [F.col(number).alias(name) for number, name in names.items() if name != "found"]
    return (versions.toDF(*names).withColumn("blob", blob_id(F.col(f"_{versions.columns.index(text)}")))
            .join(by_blob, "blob", "left").select(*kept, F.coalesce("found", none).alias("found")))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("bigint")


def summary(found: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id") -> DataFrame:
    """The ids in ``found`` (see ``findings``) with the number of findings of
    each kind, their list as text (kind:start:end by start, then kind) and its
    SHA-256."""
    spans = F.array_join(F.transform("found", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(F.col(doc_id).alias("doc_id"), *(_count(r.kind).alias(f"n_{r.kind}") for r in rules),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def _running_maximum(values: Column, number: Column) -> Column:
    """The greatest of each of ``number`` whole numbers and those before it.
    Each step looks back twice as far as the one before."""
    def step(reach: Column, k: Column) -> Column:
        back = F.array_repeat(F.lit(0).cast("bigint"), F.pow(F.lit(2), k).cast("int"))
        return F.slice(F.zip_with(reach, F.concat(back, reach), lambda a, b: F.greatest(a, b)), F.lit(1), number)

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(number)).cast("int")), values, step)


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text that is cut into ``chunks``."""
    first = F.floor(start / CHUNK).cast("int")
    number = (F.floor((end - 1) / CHUNK) + 1 - first).cast("int")
    return F.substring(F.array_join(F.slice(chunks, first + 1, number), ""), (start - first * CHUNK + 1).cast("int"), (end - start).cast("int"))


def redacted(text: Column, found: Column, mask: str = "[secret]") -> Column:
    """``text`` with every finding replaced by ``mask``; overlapping findings
    are replaced as one.  The text is cut once, so time grows in proportion to it."""
    ends, number, zero = F.transform(found, lambda f: f["end"]), F.size(found), F.lit(0).cast("bigint")
    # Each finding starts where the furthest end before it leaves off.
    reach = _running_maximum(F.slice(F.concat(F.array(zero), ends), F.lit(1), number), number)
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def masked(once: Column) -> Column:
        parts = F.zip_with(found, once["reach"], lambda f, past: F.when(
            f["start"] >= past, F.concat(_cut(once["chunks"], past, f["start"]), F.lit(mask))).otherwise(F.lit("")))
        return F.concat(F.array_join(parts, ""), _cut(once["chunks"], F.array_max(ends), F.length(text).cast("bigint")))

    # An array of one binds what all findings use.
    once = F.array(F.struct(reach.alias("reach"), chunks.alias("chunks")))
    return F.when(number > 0, F.get(F.transform(once, masked), F.lit(0))).otherwise(text)
