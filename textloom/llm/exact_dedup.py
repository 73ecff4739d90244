"""Exact duplicates found by comparing lists of chunk identifiers.

A text is cut where its own content says so (at the first sentence end past a
minimum length).  Each cut depends on the one before it, so equal passages give
equal chunks from where their cuts first coincide, and equal texts throughout.
Chunks are reduced to distinct contents once, which verifies that an
identifier stands for one content only.  From then on a document is its
recipe, the ordered list of its chunk identifiers: grouping and joining move
32 bytes for each chunk instead of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textloom.storage import stored

# At least 1,024 characters up to a sentence end, 8,192 without one.
CHUNK = r"(?s).{1024,8192}?[.!?] |.{1,8192}"


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def chunks(text: Column) -> Column:
    """The content-defined chunks of ``text`` in order; joined they give it back."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def verify_identifiers(texts: DataFrame, text: str, identify: Callable[[Column], Column]) -> None:
    """Fail if two different chunks of ``texts`` have one identifier."""
    contents = (texts.select(F.explode(chunks(F.col(text))).alias("chunk"))
                .select(identify(F.col("chunk")).alias("id"), "chunk").distinct())
    clash = contents.groupBy("id").count().where("count > 1").limit(1).collect()
    if clash:
        raise ValueError("two different chunks have one identifier; use a stronger digest")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     identify: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (smallest id with
    an equal text), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after ``normalised``.  A null
    text equals an empty one.  Rows that repeat an id and its text count
    separately in ``group_size`` and are kept or dropped alike.  A row
    without id never gives its group's ``keep_id``; it is kept only if all
    rows of the group lack one.  Other columns are ignored."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text"))
    verify_identifiers(texts, "text", identify)
    recipes = stored(texts.select("doc_id", F.transform(chunks(F.col("text")), identify).alias("recipe"),
                                  F.sha2("text", 256).alias("text_sha256")), "recipes")
    groups = stored(recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"),
                                                  F.count("*").alias("group_size")), "recipe-groups")
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
