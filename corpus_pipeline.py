"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it has kept and applies its
decisions to them: low quality goes, of equal and of nearly equal documents one
stays, secrets are masked, and the rest is packed.  Every stage's result is
written to the shared work folder, which is also where the next one reads it.
Stages keep the columns of their input, whatever they are; no documents give no
sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import exact_dedup, packing, quality, secrets, simhash
from textloom.llm.queries import document_grades, vocabulary
from textloom.llm.storage import table
from textloom.session import new_work_path
from textloom.storage import stored


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are most likely neither toxic nor of low quality."""
    return quality.selected(docs, quality.train(docs, document_grades(spark, tables_dir)))


def one_of_each(docs: DataFrame, grouped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The row with the smallest id of each group, a row without id only if no
    other has one.  ``grouped`` takes ``doc_id`` and ``text``, and gives each
    ``doc_id`` its ``group``.

    As ids may repeat or be missing, it gets row numbers for them.  These are
    written with the rows, since a second read could number them differently."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = grouped(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = (groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("group")
             .agg(F.min_by("row", order).alias("row")))
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return one_of_each(docs, lambda rows: exact_dedup.exact_duplicates(rows)
                       .select("doc_id", F.col("keep_id").alias("group")))


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs, lambda rows: simhash.near_duplicates(rows, shingle=4, distance=4)
                       .select("doc_id", F.col("component_id").alias("group")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and counted anew."""
    numbered = docs.toDF(*(f"_{i}" for i in range(len(docs.columns))))  # no name can clash with the findings'
    place = {name: f"_{i}" for i, name in enumerate(docs.columns)}
    text = place["text"]
    found = secrets.findings(numbered, secrets.update_ledger(docs, new_work_path(spark, "secret-ledger")), text=text)
    masked = secrets.redacted(F.col(text), F.col("found"))
    changed = {"text": masked}
    if "n_chars" in place:
        changed["n_chars"] = F.when(F.size("found") > 0, F.length(masked)).otherwise(F.col(place["n_chars"]))
    return found.select(*(changed.get(name, F.col(column)).cast(docs.schema[name].dataType).alias(name)
                          for name, column in place.items()))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences."""
    return packing.packed(docs, vocabulary())


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", drop_equal),
    ("near dedup", drop_similar),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
