"""Selecting documents by an ordinal regression on graded ratings.

The model is a cumulative link: one score from weights on hashed text features,
and ordered thresholds that cut it into grades, so that the probability of
grade k or better is the logistic function of the score less threshold k.  All
grades share the weights.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 22
# Ratings that training uses at most; all documents are scored.
SAMPLE = 20_000
# Features whose documents reach a grade less or more often than all do, by
# fewer standard errors than this, say more about single documents than grades.
LEAST_ERRORS = 5.0
# Words count by their first letters too, which covers inflected forms.
STEM = 5
TOKEN = re.compile(r"\w+|[^\w\s]+")


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(text: str) -> np.ndarray:
    """The hashed features of ``text``: its words and punctuation in lower case,
    the beginnings of words, what makes up a twentieth of the text, and whether
    words repeat in a row."""
    tokens = TOKEN.findall(text.lower())
    counts: dict[str, int] = {}
    for token in tokens:
        counts[token] = counts.get(token, 0) + 1
    found = [*counts, *{f"{x[:STEM]}-" for x in counts if len(x) >= STEM},
             *(f"{x} often" for x, n in counts.items() if n > 1 and 20 * n >= len(tokens))]
    again = sum(map(str.__eq__, tokens, tokens[1:]))
    if 10 * again > len(tokens):
        found.append("repeats in a row")
    return np.unique(np.fromiter((crc32(x.encode()) % BUCKETS for x in found), np.int32, len(found)))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling(row: np.ndarray, column: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """For each feature, whether it goes with some grade or better, or with a worse one."""
    docs = np.bincount(column)
    errors = np.zeros(len(docs))
    for k in range(1, int(grades.max()) + 1):
        share = (grades >= k).mean()
        reached = np.bincount(column, (grades >= k)[row], len(docs))
        errors = np.maximum(errors, np.abs(reached - docs * share) / np.sqrt(np.maximum(docs * share * (1 - share), 1e-9)))
    return errors >= LEAST_ERRORS


def fit(documents: list[np.ndarray], grades: np.ndarray, steps: int = 300, rate: float = 0.05,
        decay: float = 1e-4) -> Model:
    """Maximum likelihood with a quadratic penalty, by Adam on all documents."""
    row = np.repeat(np.arange(len(documents), dtype=np.int32), [len(x) for x in documents])
    column = np.concatenate(documents)
    # Number the features that occur more than once, then keep those that tell.
    used = np.bincount(column, minlength=BUCKETS) > 1
    number, found = np.cumsum(used, dtype=np.int32) - 1, used[column]
    row, column, used = row[found], number[column[found]], np.flatnonzero(used)
    told = telling(row, column, grades)
    number, found = np.cumsum(told) - 1, told[column]
    row, column, used = row[found], number[column[found]], used[told]

    top = int(grades.max())
    reached = np.array([(grades >= k).mean() for k in range(1, top + 1)])
    reached = np.clip(reached, 1e-3, 1 - 1e-3)
    values = np.concatenate([np.zeros(len(used)), np.log(1 / reached - 1)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, thresholds = values[:len(used)], values[len(used):]
        score = np.bincount(row, weights[column], len(documents))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        above, beyond = logistic(score - edges[grades]), logistic(score - edges[grades + 1])
        chance = np.maximum(above - beyond, 1e-9)
        pull = above + beyond - 1  # of the score on the loss
        slope = np.bincount(column, pull[row], len(used)) / len(documents) + decay * weights
        slope = np.concatenate([slope, np.zeros(top)])
        for k in range(1, top + 1):
            at, below = grades == k, grades == k - 1
            slope[len(used) + k - 1] = ((above * (1 - above) / chance)[at].sum()
                                        - (beyond * (1 - beyond) / chance)[below].sum()) / len(documents)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values = values - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        values[len(used):] = np.maximum.accumulate(values[len(used):])
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = values[:len(used)]
    return Model(weights, values[len(used):])


def train(docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text",
          sample: int = SAMPLE) -> Model | None:
    """Fit on the documents that ``ratings`` (``doc_id``, ``grade`` from 0) has
    a grade for, or on ``sample`` of these chosen by a hash of the id if there are
    more.  An id counts once, with its lowest grade and first text, however often
    it is rated or repeated.  None if no grade above 0 is found."""
    ids = docs.select(F.col(doc_id).alias("doc_id")).distinct()
    rated = (ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
             .join(ids, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id")).limit(sample))

    def hashed(batches):
        import pyarrow as pa
        for batch in batches:
            found = [features(x or "").tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["grade", "features"])

    # The ratings are at most ``sample`` rows of two numbers.
    rows = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(rated), "doc_id")
            .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"), F.min("text").alias("text"))
            .select("grade", "text").mapInArrow(hashed, "grade int, features binary").collect())
    grades = np.array([row["grade"] for row in rows], np.int64)
    if not grades.any():
        return None
    return fit([np.frombuffer(row["features"], np.int32) for row in rows], grades)


def scored(docs: DataFrame, model: Model | None, least: float = 0.5, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per document: ``expected_grade``, ``top_probability`` (of the
    best grade) and ``kept``, whether that is at least ``least``.

    A null text is an empty one.  Without a model nothing is known against a
    document: both numbers are null and it is kept."""
    if model is None:
        unknown = F.lit(None).cast("double")
        return docs.select(F.col(doc_id).alias("doc_id"), unknown.alias("expected_grade"),
                           unknown.alias("top_probability"), F.lit(True).alias("kept"))
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches):
        import pyarrow as pa
        weights, thresholds = held.value
        for batch in batches:
            scores = np.array([weights[features(x or "")].sum() for x in batch.column(1).to_pylist()])
            reached = logistic(scores[:, None] - thresholds)
            top = reached[:, -1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(reached.sum(axis=1)), pa.array(top),
                                              pa.array(top >= least)],
                                             names=["doc_id", "expected_grade", "top_probability", "kept"])

    return (docs.select(F.col(doc_id).cast("bigint"), text)
            .mapInArrow(score, "doc_id bigint, expected_grade double, top_probability double, kept boolean"))


def selected(docs: DataFrame, model: Model | None, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``scored`` would keep, with all their columns.
    They are filtered where they are read, so no text is shuffled."""
    if model is None:
        return docs
    held = docs.sparkSession.sparkContext.broadcast(tuple(model))
    place = docs.columns.index(text)

    def choose(batches):
        import pyarrow as pa
        weights, thresholds = held.value
        for batch in batches:
            scores = np.array([weights[features(x or "")].sum() for x in batch.column(place).to_pylist()])
            yield batch.filter(pa.array(logistic(scores - thresholds[-1]) >= least))

    return docs.mapInArrow(choose, docs.schema)
