"""Number formats of the plain-text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_double_string(value: Column) -> Column:
    """The shortest decimal that reads back as the same double, with at
    least one digit after the point and E notation below 1e-3 or from 1e7
    (``10.0``, ``2880.0``, ``1.0E-4``).  Spark's double-to-string cast writes
    exactly this form."""
    return value.cast("double").cast("string")


def two_decimals_half_up(value: Column) -> Column:
    """A double written with exactly two decimals, rounded half up from its
    shortest decimal form (0.125 gives 0.13), or ``NaN`` when NULL.

    Going through DECIMAL keeps the rounding on the decimal digits rather
    than on the binary value."""
    as_decimal = shortest_double_string(value).cast("decimal(38,10)")
    rounded = F.round(as_decimal, 2).cast("decimal(38,2)")
    return F.coalesce(rounded.cast("string"), F.lit("NaN"))
