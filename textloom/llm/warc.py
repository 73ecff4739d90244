"""A content-addressed web archive.

Payload bytes are stored once under their SHA-256, which is verified to stand
for one content only.  The exact header of every WARC record is kept in a
table of its own with the address of its payload, and the original records
come back through a join of the two.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.storage import stored

# Smaller payloads cost less than the bookkeeping of a revisit.
LEAST_REVISIT = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    """One header line; nothing where ``value`` is null.  Line breaks inside
    a value are percent-encoded, so that a value can't add lines."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _field(header: Column, name: str) -> Column:
    return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_revisit: int = LEAST_REVISIT, captured: datetime | None = None) -> None:
    """Write a record per row of ``pages`` into the new folder ``path``.

    The payload is the page in UTF-8, a null page an empty one.  Of the pages
    with one payload of at least ``least_revisit`` bytes, that with the largest id is
    a response and the others revisit it, with an empty block; all smaller ones are responses.  Rows
    that repeat the largest id are all responses.  A page without id is a
    response only if no page of its payload has one.  A null address is left
    out of the header.  ``captured`` dates all records; the default is now."""
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    all_pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                             F.unhex(F.sha2(payload, 256)).alias("address"))
    all_pages.select("address", "payload").distinct().write.parquet(f"{path}/payloads")
    clash = (pages.sparkSession.read.parquet(f"{path}/payloads").groupBy("address").count()
             .where("count > 1").limit(1).collect())
    if clash:
        raise ValueError("two different payloads have one SHA-256")

    records = stored(all_pages.select("page_id", "url", "address", F.length("payload").alias("size"),
                                      F.sha1("payload").alias("sha1")), "records")
    holders = stored(records.where(F.col("size") >= least_revisit).groupBy("address")
                     .agg(F.max("page_id").alias("holder")), "holders")
    revisit = ~F.col("page_id").eqNullSafe(F.coalesce("holder", "page_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        _line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("holder"), F.lit(">")))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))), F.lit("\r\n"))
    (records.join(holders, "address", "left").select(header.alias("header"), "address")
     .write.parquet(f"{path}/headers"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive at ``path``: ``header`` as written and
    ``payload`` in full, for revisits too."""
    headers = spark.read.parquet(f"{path}/headers")
    payloads = spark.read.parquet(f"{path}/payloads")
    return headers.join(payloads, "address").select("header", "payload")


def write_files(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``records`` (see ``read_archive``) as WARC files into the new folder
    ``path``, one per task.  Revisits have no block, since their payload stands
    in the record that they refer to."""
    block = F.when(_field(F.col("header"), "WARC-Type") == "revisit", "").otherwise(F.col("payload").cast("string"))
    # A record ends in two line breaks, which the text format puts after each row.
    (records.select(F.concat("header", block)).write.option("lineSep", "\r\n\r\n")
     .option("compression", compression).text(path))


def record_summary(records: DataFrame) -> DataFrame:
    """Id, payload size and SHA-1, type and referred page of ``records``.
    Fails on a payload that doesn't match the digest in its header."""
    header, number = F.col("header"), r"<urn:page:(-?\d+)>"
    digest = F.sha1("payload")
    checked = F.when(_field(header, "WARC-Payload-Digest") == F.concat(F.lit("sha1:"), digest), digest).otherwise(
        F.raise_error(F.lit("a payload doesn't match its digest")))
    page_id, refers_to = (F.nullif(F.regexp_extract(_field(header, name), number, 1), F.lit("")).cast("bigint")
                          for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return records.select(page_id.alias("page_id"),
                          F.length("payload").cast("bigint").alias("payload_bytes"), checked.alias("payload_digest"),
                          _field(header, "WARC-Type").alias("record_type"), refers_to.alias("refers_to"))
