"""Plain-text report layouts: each turns a result into a ``line`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from textloom.functions.formatting import shortest_double_string, two_decimals_half_up
from textloom.functions.times import classic_date_string

TAB = "\t"

# Names of the five statistics lines, in report order.
STATS_NAMES = ["Mean", "Sum", "Min", "Max", "Var"]


def _text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return shortest_double_string(F.col(name))
    return F.col(name).cast("string")


def tsv_lines(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Columns joined by tabs (doubles in their shortest form)."""
    return df.select(*keep, F.concat_ws(TAB, *[F.coalesce(_text(df, c), F.lit("")) for c in cols]).alias("line"))


def stats_lines(stats: DataFrame) -> DataFrame:
    """Five rows ``seq, line`` = ``Name TAB value`` in the order Mean, Sum,
    Min, Max, Var; a NULL value is written ``null``."""
    entries = F.array(*[F.struct(F.lit(i + 1).alias("seq"),
                                 F.concat(F.lit(name + TAB),
                                          F.coalesce(F.col(name.lower()).cast("string"), F.lit("null"))).alias("line"))
                        for i, name in enumerate(STATS_NAMES)])
    return stats.select(F.inline(entries)).select(F.col("seq").cast("int"), "line")


def span_lines(span: DataFrame) -> DataFrame:
    """``visitor TAB first last count`` with classic long dates."""
    return span.select(F.concat(F.col("visitor"), F.lit(TAB), classic_date_string(F.col("first_at")), F.lit(" "),
                                classic_date_string(F.col("last_at")), F.lit(" "),
                                F.col("visits").cast("string")).alias("line"))


def punctuality_lines(stats: DataFrame, key: str = "hour") -> DataFrame:
    """``hour TAB appointmentsCount=..., meanTimesDifference=..., ...``;
    ``precipitation`` names an early arrival."""
    def d(c):
        return shortest_double_string(F.col(c))
    return stats.select(F.concat(
        F.col(key).cast("string"), F.lit(TAB),
        F.lit("appointmentsCount="), F.col("appointments").cast("string"),
        F.lit(", meanTimesDifference="), d("mean_abs_delay"),
        F.lit(", lateArrivalsCount="), F.col("late").cast("string"),
        F.lit(", meanArrivalLatency="), d("mean_late"),
        F.lit(", precipitationsCount="), F.col("early").cast("string"),
        F.lit(", meanPrecipitation="), d("mean_early")).alias("line"))


def tag_lines(report: DataFrame) -> DataFrame:
    """``position, line`` with ``tag TAB solved TAB m1 TAB | TAB unsolved TAB
    m2``: means with two decimals, ``NaN`` for NULL, NULL tag as empty."""
    return report.select("position", F.concat_ws(
        TAB, F.coalesce(F.col("tag"), F.lit("")), F.col("solved").cast("string"),
        two_decimals_half_up(F.col("mean_answers_solved")), F.lit("|"),
        F.col("unsolved").cast("string"), two_decimals_half_up(F.col("mean_answers_unsolved"))).alias("line"))
