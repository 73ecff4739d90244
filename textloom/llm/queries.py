"""The operators of this package applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm import bpe, chat, exact_dedup, near_vectors, packing, quality, secrets, simhash, token_counts, top_products, warc
from textloom.llm.storage import table
from textloom.session import new_work_path


def vocabulary() -> str:
    """The vocabulary file of all token queries, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings of documents: 0 for toxic ones, 1 for low quality, 2 for the rest."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return table(spark, tables_dir, "labels").select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its expected grade and whether it is worth keeping."""
    docs = table(spark, tables_dir, "documents")
    return quality.scored(docs, quality.train(docs, document_grades(spark, tables_dir)))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of all conversations, repaired and in chat markup."""
    return chat.formatted(table(spark, tables_dir, "conversations"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by a first scan into a new ledger."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = secrets.update_ledger(docs, new_work_path(spark, "secret-ledger"))
    return secrets.summary(secrets.findings(docs, ledger))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 2,048 tokens."""
    return packing.packed(table(spark, tables_dir, "documents"), vocabulary())


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near duplicates."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, distance=4)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links and group of near duplicates."""
    return near_vectors.near_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def closest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    return top_products.top_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each context limit keeps of the corpus."""
    return token_counts.context_limits(token_counts.length_histogram(table(spark, tables_dir, "documents"), vocabulary()))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of what they decode to."""
    return bpe.encoded(table(spark, tables_dir, "documents"), vocabulary())


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it comes back from an archive written of all pages."""
    path = new_work_path(spark, "archive")
    warc.write_archive(table(spark, tables_dir, "pages"), path)
    return warc.record_summary(warc.read_archive(spark, path))
