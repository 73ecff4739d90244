"""Encoding whole texts with a vocabulary file, inside tasks."""

from __future__ import annotations

import string
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# A worker forgets its words when they hold this many characters together.
REMEMBERED_CHARACTERS = 9_000_000
# So much text is split into words at a time.
STRETCH = 1_000_000
# Apostrophes are left out: some vocabularies split words at them.
PUNCTUATION = string.punctuation.replace("'", "")


class Encoders(NamedTuple):
    """Encode lists of strings, each into ids as unsigned 32-bit integers:
    ``words`` by all rules of the vocabulary, ``pieces`` what is in lower case
    and stays in one piece."""

    words: Callable[[list[str]], list[bytes]]
    pieces: Callable[[list[str]], list[bytes]]


def packed_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _stretches(text: str) -> Iterator[str]:
    """``text`` in parts between spaces that have about ``STRETCH`` characters."""
    start = 0
    while len(text) - start > STRETCH:
        end = text.find(" ", start + STRETCH)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


def _remember(ids: dict[str, bytes], new: list[str], encoders: Encoders) -> None:
    """Add ``new`` words to ``ids``.  Most are ASCII letters with punctuation
    after them, whose two pieces need none of the slower rules."""
    plain, others, pieces = [], [], set()
    for word in new:
        letters = word.rstrip(PUNCTUATION)
        if letters.isascii() and letters.isalpha():
            plain.append((word, letters.lower(), word[len(letters):]))
            pieces.update(plain[-1][1:])
        else:
            others.append(word)
    pieces = [piece for piece in pieces if piece not in ids]
    ids.update(zip(pieces, encoders.pieces(pieces)))
    ids.update(zip(others, encoders.words(others)))
    ids.update((word, ids[letters] + ids[rest]) for word, letters, rest in plain)


def text_encoder(spark: SparkSession, load: Callable[[], Encoders]) -> Callable[[list[str | None]], Iterator[bytes]]:
    """A function for tasks that encodes texts into ids, each as a
    little-endian unsigned 32-bit integer.  Null encodes like an empty text.

    ``load`` runs once in each Python worker.  The vocabulary must drop white
    space, so that a text's ids are those of its words in a row, and keep
    letters together, in lower case and apart from punctuation.  Words repeat,
    so each worker remembers what it has encoded: the broadcast dictionary
    starts empty and every worker fills its own copy, which lives as long as
    the worker."""
    memory = spark.sparkContext.broadcast({})

    def encode(texts: list[str | None]) -> Iterator[bytes]:
        held = memory.value
        if not held:
            encoders = load()
            letters, marks = string.ascii_letters, ".,"
            whole, *parts = encoders.words([f"{letters}{marks} b", letters + marks, "b"])
            if not whole == b"".join(parts) == b"".join(encoders.pieces([letters.lower(), marks, "b"])):
                raise ValueError("the vocabulary doesn't split texts into lower-case words and punctuation")
            held.update(encoders=encoders, ids={"": b""}, size=0)
        for text in texts:
            encoded = []
            for stretch in _stretches((text or "").replace("\n", " ")):
                words = stretch.split(" ")
                ids = held["ids"]
                new = [word for word in set(words) if word not in ids]
                if new:
                    held["size"] += sum(map(len, new))
                    if held["size"] > REMEMBERED_CHARACTERS:
                        ids.clear()
                        ids[""] = b""
                        new = list(set(words) - {""})
                        held["size"] = sum(map(len, new))
                    _remember(ids, new, held["encoders"])
                encoded.append(b"".join(map(ids.__getitem__, words)))
            yield b"".join(encoded)

    return encode


def library_words(path: str) -> Callable[[], Encoders]:
    """Loads the tokenizers file at ``path``."""
    def load() -> Encoders:
        import os

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        tokenizer = Tokenizer.from_file(path)
        model = tokenizer.model
        return Encoders(
            lambda words: [packed_ids(x.ids) for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)],
            lambda pieces: [packed_ids([token.id for token in model.tokenize(piece)]) for piece in pieces])

    return load
