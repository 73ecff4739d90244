"""Name labels of the visitor log: parts joined with fixed separators.

A label is the grouping key, with no trimming or case folding, so ``'DOE '``
and ``'DOE'`` are different visitors and an empty middle initial leaves a
trailing space.  A NULL part counts as empty text (``concat`` alone would
make the whole label NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def visitor_label() -> Column:
    """``last first mid``."""
    return F.concat(_text("visitor_last"), F.lit(" "), _text("visitor_first"), F.lit(" "),
                    _text("visitor_mid"))


def visitee_label() -> Column:
    """``last first`` of the visited host."""
    return F.concat(_text("visitee_last"), F.lit(" "), _text("visitee_first"))


def pair_label() -> Column:
    """``visitor_last visitor_first, visitee_last visitee_first``."""
    return F.concat(_text("visitor_last"), F.lit(" "), _text("visitor_first"), F.lit(", "),
                    _text("visitee_last"), F.lit(" "), _text("visitee_first"))
