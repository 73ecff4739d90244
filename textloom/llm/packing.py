"""Packing documents into training sequences of one length.

Documents are cut at multiples of the window; what remains of each is shorter
than the window.  Up to three such remainders whose lengths add up to the
window fill a sequence without padding.  How often to use each combination is
a non-negative least squares problem against the histogram of lengths, which
has at most as many bins as the window has tokens, whatever the corpus.  The
solution is rounded down, the remainders it leaves over are combined greedily,
and those that fit nowhere are cut at the binary digits of their length: such
pieces fill windows exactly, and the last window splits into sequences of a
power of two, which need no padding either.

Pieces of one length are interchangeable, so a piece needs only its rank among
them to find its place.  Tasks rank pieces locally, and sums over tasks give
the offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.storage import stored
from textloom.llm.tokens import library_words, text_encoder

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part bigint, "
          "local_rank bigint, cut_crc32 array<bigint>")
PLACED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


class Plan(NamedTuple):
    """Where pieces go.  ``slots`` has a row (length, first rank, number,
    first sequence, offset) for each run of pieces of one length that take the
    same place in consecutive sequences; ``left`` counts the pieces of each
    length beyond its slots, which are cut, and ``sequences`` the filled ones."""

    window: int
    slots: np.ndarray
    left: np.ndarray
    sequences: int


def digits(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


def _partners(rest: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """All (b, c) with b + c = ``rest`` and ``largest`` >= b >= c >= 0."""
    b = np.arange((rest + 1) // 2, min(rest, largest) + 1)
    return b, rest - b


def repeat_counts(histogram: np.ndarray, sweeps: int = 30) -> dict[tuple[int, int, int], float]:
    """Non-negative least squares by coordinate descent: how often to use each
    combination of three lengths (0: none) that fills the window, so that
    together they use each length as often as ``histogram`` has it.

    A sweep first mends the counts of the combinations in use, then adds for
    each length the combination with the steepest gradient."""
    window = len(histogram) - 1
    missing = histogram.astype(float)
    missing[0] = 0
    used: dict[tuple[int, int, int], float] = {}

    def move(combination: tuple[int, int, int]) -> None:
        lengths = [x for x in combination if x]
        norm = sum(lengths.count(x) for x in lengths)
        before = used.get(combination, 0.0)
        after = max(0.0, before + sum(missing[x] for x in lengths) / norm)
        for x in lengths:
            missing[x] -= after - before
        used[combination] = after

    for _ in range(sweeps):
        for combination in list(used):
            move(combination)
        for a in range(window - 1, (window - 1) // 3, -1):
            if histogram[a]:
                b, c = _partners(window - a, a)
                fits = (histogram[b] > 0) & ((histogram[c] > 0) | (c == 0))
                if fits.any():
                    steep = np.where(fits, (missing[a] + missing[b] + missing[c]) / np.sqrt(2 + (c > 0)), -np.inf)
                    best = int(steep.argmax())
                    if steep[best] > 0.5:
                        move((a, int(b[best]), int(c[best])))
    return used


def plan(histogram: np.ndarray) -> Plan:
    """Place ``histogram[n]`` pieces of each length n up to the window."""
    window = len(histogram) - 1
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    left = histogram.astype(np.int64)
    left[0] = 0
    counts: dict[tuple[int, int, int], int] = {}

    def take(combination: tuple[int, int, int], wanted: int) -> int:
        lengths = [x for x in combination if x]
        number = min(wanted, *(int(left[x]) // lengths.count(x) for x in lengths))
        for x in lengths:
            left[x] -= number
        if number:
            counts[combination] = counts.get(combination, 0) + number
        return number

    take((window, 0, 0), int(left[window]))
    short = left.copy()
    for combination, number in sorted(repeat_counts(short).items(), key=lambda x: -x[1]):
        take(combination, int(number))
    for a in range(window - 1, 0, -1):
        while left[a]:
            b, c = _partners(window - a, window)
            most = np.minimum(left[b], np.where(c > 0, left[c], left[b]))
            most[(b == c) | (b == a) | (c == a)] //= 2
            best = int(most.argmax())
            if not most[best] or not take((a, int(b[best]), int(c[best])), int(left[a])):
                break

    slots, first, sequence = [], np.zeros(window + 1, np.int64), 0
    for combination, number in counts.items():
        offset = 0
        for x in combination:
            if x:
                slots.append((x, first[x], number, sequence, offset))
                first[x] += number
                offset += x
        sequence += number
    return Plan(window, np.array(sorted(slots), np.int64).reshape(-1, 5), left, sequence)


def _cut_places(plan: Plan) -> tuple[np.ndarray, np.ndarray]:
    """Where cut pieces lie when all are laid end to end, largest first: by
    size (its power of two), and by length and size the number before it."""
    bits = plan.window.bit_length() - 1
    has = np.arange(plan.window + 1)[:, None] >> np.arange(bits) & 1
    number = has * plan.left[:, None]
    before = np.cumsum(number, axis=0) - number
    total = number.sum(axis=0) << np.arange(bits)
    return total[::-1].cumsum()[::-1] - total, before


def place(batches, plan: Plan):
    """Give the pieces in ``batches`` of Arrow rows their sequences."""
    import pyarrow as pa

    window, slots = plan.window, plan.slots
    keys = slots[:, 0] << 44 | slots[:, 1]
    in_slots = np.bincount(slots[:, 0], slots[:, 2], window + 1).astype(np.int64)
    base, before = _cut_places(plan)
    cut_total = int((plan.left * np.arange(window + 1)).sum())
    last = cut_total // window * window
    ends = np.cumsum([0, *digits(cut_total - last)])  # the last window's sequences

    names = [x.split()[0] for x in PLACED.split(", ")]
    for batch in batches:
        length, rank, start = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("length", "rank", "start"))
        whole = rank < in_slots[length]
        slot = slots[np.searchsorted(keys, length[whole] << 44 | rank[whole], "right") - 1]
        rows = batch.select(names[:5])
        yield pa.RecordBatch.from_arrays(
            [*rows.filter(pa.array(whole)).columns, pa.array(slot[:, 3] + rank[whole] - slot[:, 1]), pa.array(slot[:, 4])],
            names=names)

        out = []
        cut = np.flatnonzero(~whole)
        crcs = batch.column("cut_crc32").take(pa.array(cut)).to_pylist()
        ids = batch.column("doc_id").take(pa.array(cut)).to_pylist()
        tokens = batch.column("doc_tokens").take(pa.array(cut)).to_pylist()
        for i, doc_id, doc_tokens, pieces in zip(cut, ids, tokens, crcs):
            n, at = int(length[i]), int(start[i])
            for size, crc in zip(digits(n), pieces):
                bit = size.bit_length() - 1
                place = int(base[bit] + (before[n, bit] + rank[i] - in_slots[n]) * size)
                sequence, offset = divmod(place, window)
                if place >= last:
                    part = int(np.searchsorted(ends, offset, "right")) - 1
                    sequence, offset = sequence + part, offset - int(ends[part])
                out.append((doc_id, at, size, crc, doc_tokens, plan.sequences + sequence, offset))
                at += size
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=names)


def packed(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per piece of a document: ``start`` and ``length`` in its ids,
    their CRC-32, the document's number of tokens, the sequence and the offset
    there.  ``end_id`` closes every document, so a null or empty text is one
    token.  Rows without or with a repeated id are packed like all others.  An
    empty table gives no rows.  ``window`` is a power of two."""
    encode = text_encoder(docs.sparkSession, library_words(tokenizer))
    end = end_id.to_bytes(4, "little")

    def cut(batches):
        from zlib import crc32

        import pyarrow as pa
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        names = [x.split()[0] for x in PIECES.split(", ")]
        types = [pa.int64()] * 7 + [pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = memoryview(ids)[4 * start:4 * (start + window)]
                    length, cuts, at = len(piece) // 4, [], 0
                    for size in digits(length) if length < window else ():
                        cuts.append(crc32(piece[4 * at:4 * (at + size)]))
                        at += size
                    rows.append((key, start, length, crc32(piece), total, part, seen[length], cuts))
                    seen[length] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    pieces = stored(docs.select(F.col(doc_id).cast("bigint"), text).mapInArrow(cut, PIECES), "pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("number"))
                   .withColumn("before", F.coalesce(F.sum("number").over(earlier), F.lit(0))), "ranks")
    histogram = np.zeros(window + 1, np.int64)
    for row in ranks.groupBy("length").agg(F.sum("number").alias("number")).collect():
        histogram[row["length"]] = row["number"]
    where = plan(histogram)
    return (pieces.join(ranks, ["length", "part"]).withColumn("rank", F.col("before") + F.col("local_rank"))
            .mapInArrow(lambda batches: place(batches, where), PLACED))
