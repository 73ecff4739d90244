"""The post dump: ``post_type,id,accepted_answer_id,parent_id,score,tag``.

Questions (type 1) and answers (type 2, parent id = question id) share one
file; types 3 to 5 are other posts.  Ids are compared as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.sources.lines import read_lines

MIN_POST_FIELDS = 4
_INTEGER = r"^[+-]?[0-9]+$"


def _field(i: int) -> Column:
    return F.get(F.col("f"), i)


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.select("line", F.split(F.col("line"), ",", -1).alias("f"))


def _post_type() -> Column:
    first = _field(0)
    return F.when(F.regexp_like(first, F.lit(_INTEGER)), first.try_cast("int"))


def parse_posts(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """Typed posts from a line table.

    Lines whose first field is not an integer, or with fewer than four
    fields, are left out (``on_bad='drop'``, see ``post_quarantine``) or fail
    the job (``on_bad='error'``).  Empty trailing fields are kept, so a
    question without a tag has a NULL tag."""
    rows = _with_fields(lines).withColumn("post_type", _post_type())
    good = F.col("post_type").isNotNull() & (F.size("f") >= MIN_POST_FIELDS)
    if on_bad == "error":
        rows = rows.withColumn("post_type", F.when(good, F.col("post_type")).otherwise(
            F.raise_error(F.concat(F.lit("malformed post line: "), F.col("line"))).cast("int")))
    elif on_bad != "drop":
        raise ValueError("on_bad must be 'drop' or 'error'")
    return rows.where(good).select(
        "post_type",
        _field(1).alias("id"),
        _nonempty(_field(2)).alias("accepted_answer_id"),
        _nonempty(_field(3)).alias("parent_id"),
        _field(4).try_cast("int").alias("score"),
        _nonempty(_field(5)).alias("tag"),
    )


def post_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed post lines with a reason: ``bad_type`` when the first field
    is not an integer (this catches a header line), else ``short``."""
    rows = _with_fields(lines)
    reason = (F.when(_post_type().isNull(), "bad_type")
              .when(F.size("f") < MIN_POST_FIELDS, "short"))
    return rows.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def read_posts(spark: SparkSession, path: str, on_bad: str = "drop") -> DataFrame:
    """Read and parse a post dump file, folder or line table."""
    return parse_posts(read_lines(spark, path), on_bad)
