"""Byte-pair encoding and decoding of whole texts.

A word is a doubly linked list of symbols.  A heap holds the adjacent pairs by
the rank of their merge; the best pair is merged, its new neighbours enter the
heap, and entries whose symbols have changed meanwhile are skipped.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.llm.tokens import Encoders, packed_ids, text_encoder

ENCODED = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def merge(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """``symbols`` after all merges, lowest rank first, leftmost on a tie."""
    symbols = list(symbols)
    left, right = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(heap)
    while heap:
        _, i, pair = heappop(heap)
        j = right[i]
        if j < 0 or (symbols[i], symbols[j]) != pair:
            continue
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        right[i], right[j] = right[j], -1
        if right[i] >= 0:
            left[right[i]] = i
        for a, b in ((left[i], i), (i, right[i])):
            if a >= 0 and b >= 0 and (new := (symbols[a], symbols[b])) in ranks:
                heappush(heap, (ranks[new], a, new))
    return [x for x in symbols if x]


def read_vocabulary(path: str) -> dict:
    """The tokenizers file at ``path``, if it is of the kind handled here: BPE
    without unknown token, added tokens as they stand, and no decoder."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], content["added_tokens"]
    if (model["type"] != "BPE" or model["unk_token"] or model["continuing_subword_prefix"] or content["decoder"]
            or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))):
        raise ValueError(f"{path} isn't a plain BPE vocabulary")
    return content


def token_strings(content: dict) -> dict[int, str]:
    return {i: s for s, i in content["model"]["vocab"].items()} | {t["id"]: t["content"] for t in content["added_tokens"]}


def merging_encoders(path: str) -> Encoders:
    """Encodes words by ``merge``.  The file's own rules for normalising and
    splitting apply; its added tokens are found in the text as it stands."""
    from tokenizers import Tokenizer

    content, rules = read_vocabulary(path), Tokenizer.from_file(path)
    model, added = content["model"], {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
    ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
    apart = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None

    def piece_ids(piece: str) -> list[int]:
        symbols = merge([*piece[:-1], piece[-1] + suffix], ranks) if piece else []
        return [vocabulary[x] for x in symbols if x in vocabulary]

    def word_ids(word: str) -> list[int]:
        ids = []
        for part in apart.split(word) if apart else [word]:
            if part in added:
                ids.append(added[part])
            elif part:
                text = rules.normalizer.normalize_str(part) if rules.normalizer else part
                for piece, _ in rules.pre_tokenizer.pre_tokenize_str(text):
                    ids += piece_ids(piece)
        return ids

    return Encoders(lambda words: [packed_ids(word_ids(word)) for word in words],
                    lambda pieces: [packed_ids(piece_ids(piece)) for piece in pieces])


def encoded(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of tokens and the SHA-256 of its ids
    and of the text they decode to.

    Decoding joins the tokens' vocabulary strings by single spaces, as is the
    rule for files without a decoder.  A null text is an empty one, which has
    no tokens.  Repeated rows and ids are encoded like all others."""
    encode = text_encoder(docs.sparkSession, lambda: merging_encoders(vocabulary))
    held = docs.sparkSession.sparkContext.broadcast({})

    def digest(batches):
        from hashlib import sha256

        import numpy as np
        import pyarrow as pa

        strings = held.value
        if not strings:
            strings.update(token_strings(read_vocabulary(vocabulary)))
        for batch in batches:
            rows = []
            for ids in encode(batch.column(1).to_pylist()):
                decoded = " ".join(map(strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))],
                                                 names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).cast("bigint"), text).mapInArrow(digest, ENCODED)
