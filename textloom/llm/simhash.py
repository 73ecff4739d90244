"""Near duplicates by SimHash fingerprints.

Two fingerprints that differ in at most d bits, split into parts with
thresholds that add up to d - parts + 1, agree within the threshold in at
least one part.  Parts need not be equal: correlated bits go into one part, and
dynamic programming gives each part the threshold for which the expected
numbers of probes and candidates are least.  Candidates come from an equality
join on a part's bits with up to that many of them flipped, and the join checks
the distance of the whole fingerprints.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, exp, lgamma, log, log1p
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.components import components
from textloom.storage import stored

BITS = 64
# A probe is shuffled and sorted; a candidate is compared where it stands.
PROBE_COST = 10


class Part(NamedTuple):
    bits: list[int]
    threshold: int


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer: a bit is set if it is
    set in over half of the XXH64 (seed 42) of all shingles.  A-Z count as a-z,
    words end at ASCII white space; a text of fewer words is one shingle, and
    one without words gives 0."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    number = max(1, len(words) - shingle + 1)
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, number, 65_536):
        spans = zip(starts[i:min(number, i + 65_536)].tolist(), ends[i:i + 65_536].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > number).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    def hashed(batches):
        import pyarrow as pa
        for batch in batches:
            prints = [fingerprint(x or b"", shingle) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("binary"))
            .mapInArrow(hashed, "doc_id bigint, fingerprint bigint"))


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both of two bits set."""
    def count(batches):
        import pyarrow as pa
        total, both = 0, np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            total += len(values)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS + 1), pa.int32()),
                                          pa.array([*both.ravel().tolist(), total], pa.int64())], names=["cell", "n"])

    sums = np.zeros(BITS * BITS + 1, np.int64)
    for row in prints.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        sums[row["cell"]] = row["n"]
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, number: int) -> list[list[int]]:
    """All bits in ``number`` parts of about equal size.  A part starts with
    the bit that correlates most with the free ones and takes those that
    correlate most with it."""
    spread = np.sqrt(np.maximum(np.diag(both) * (1 - np.diag(both)), 1e-12))
    tie = np.abs(both - np.outer(np.diag(both), np.diag(both))) / np.outer(spread, spread)
    free, parts = list(range(BITS)), []
    for k in range(number):
        part = [free.pop(int(tie[np.ix_(free, free)].sum(axis=1).argmax()))]
        while len(part) < BITS // number + (k < BITS % number):
            part.append(free.pop(int(tie[np.ix_(free, part)].sum(axis=1).argmax())))
        parts.append(part)
    return parts


def share_within(both: np.ndarray, part: list[int], threshold: int) -> float:
    """The expected share of pairs that differ in at most ``threshold`` bits of
    ``part``: that of a binomial with the mean and variance that the bits'
    joint frequencies give.  Correlated bits act as fewer ones."""
    one = np.diag(both)[part]
    b11 = both[np.ix_(part, part)]
    b10, b01 = one[:, None] - b11, one[None, :] - b11
    mean = float((2 * one * (1 - one)).sum())
    if mean < 1e-9:
        return 1.0
    variance = float((2 * b11 * (1 - b11 - b10 - b01) + 2 * b10 * b01).sum()) - mean ** 2
    p = min(max(1 - variance / mean, 0.05), 0.95)
    n = mean / p
    return min(1.0, sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * log(p) + (n - k) * log1p(-p))
                        for k in range(threshold + 1) if k <= n))


def allocate(total: int, both: np.ndarray, distance: int) -> list[Part]:
    """Parts and thresholds of the least expected cost that find every pair of
    ``total`` fingerprints within ``distance``.  A threshold of -1 (no probes)
    is left out."""
    both = both / max(total, 1)
    best = (float("inf"), [])
    for number in range(1, distance + 2):
        plans = {0: (0.0, [])}  # by the sum of threshold + 1
        for part in correlated_parts(both, number):
            longer = {}
            for spent, (cost, parts) in plans.items():
                for threshold in range(-1, distance - spent + 1):
                    probes = sum(comb(len(part), k) for k in range(threshold + 1))
                    if probes > 1000:
                        break
                    more = total * PROBE_COST * (probes + (threshold >= 0))
                    more += total ** 2 / 2 * share_within(both, part, threshold) if threshold >= 0 else 0
                    new = (cost + more, [*parts, Part(part, threshold)] if threshold >= 0 else parts)
                    key = spent + threshold + 1
                    longer[key] = min(longer.get(key, new), new, key=lambda x: x[0])
            plans = longer
        if distance + 1 in plans:
            best = min(best, plans[distance + 1], key=lambda x: x[0])
    return best[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, parts: list[Part], distance: int) -> DataFrame:
    """The nodes ``a`` and ``b`` of all pairs of different fingerprints
    (``fingerprint``, ``node``) within ``distance``."""
    masks = F.array(*(F.lit(_signed(p.bits)) for p in parts))
    flips = F.array(*(F.lit([_signed(c) for k in range(p.threshold + 1) for c in combinations(p.bits, k)])
                      for p in parts))
    members = (prints.select(F.col("fingerprint").alias("first"), F.col("node").alias("a"),
                             F.posexplode(masks).alias("part", "mask"))
               .select("part", F.col("first").bitwiseAND(F.col("mask")).alias("key"), "first", "a"))
    probes = (prints.select(F.col("fingerprint").alias("second"), F.col("node").alias("b"),
                            F.posexplode(F.arrays_zip(masks.alias("mask"), flips.alias("flips"))).alias("part", "of"))
              .select("part", "second", "b", "of.mask", F.explode("of.flips").alias("flip"))
              .select("part", F.col("second").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key"),
                      "second", "b"))
    near = F.bit_count(F.col("first").bitwiseXOR(F.col("second"))) <= distance
    return members.join(probes, ["part", "key"]).where((F.col("first") < F.col("second")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that links of at most ``distance`` bits
    lead to, its own included.

    A null or empty text has fingerprint 0 and links like any other.  Rows that
    repeat an id are treated alike.  A fingerprint that only rows without id
    have links with nothing, and its ``component_id`` is null."""
    hashed = stored(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    prints = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    named = prints.where("node is not null")
    parts = allocate(*bit_counts(named.select("fingerprint")), distance)
    groups = components(close_pairs(named, parts, distance))
    by_print = stored(prints.join(groups, "node", "left")
                      .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "print-components")
    return (hashed.join(by_print, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
