"""Tokenizing title lines at a set of delimiter characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks always separate words, whatever the delimiter file holds.
ALWAYS_DELIMITERS = "\r\n"


def delimiter_class(delimiters: str) -> str:
    """A Java regex matching one maximal run of non-delimiter characters.

    Every character of ``delimiters`` is escaped as ``\\x{hex}`` so that
    regex metacharacters such as ``]``, ``-`` or ``^`` are taken literally.
    """
    chars = sorted(set(delimiters) | set(ALWAYS_DELIMITERS))
    escaped = "".join(f"\\x{{{ord(c):X}}}" for c in chars)
    return f"[^{escaped}]+"


# Characters stripped from both ends of a token: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_controls(col: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020 (``trim``
    alone would leave tabs and other control characters)."""
    return F.btrim(col, F.lit(CONTROL_AND_SPACE))


def token_array(line: Column, delimiters: str) -> Column:
    """Array of lower-cased, stripped tokens of ``line``."""
    runs = F.regexp_extract_all(line, F.lit(delimiter_class(delimiters)), 0)
    return F.transform(runs, lambda t: F.lower(strip_controls(t)))
