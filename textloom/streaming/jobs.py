"""Streaming jobs over landing folders of line files.

Each ``run_*`` function starts one stream (or two, for the lateness job)
with its state in ``state_dir`` and its result table in ``result_dir``.
With ``available_now=True`` (the default) it processes every file present
and returns once they are consumed; with ``False`` it returns the running
queries.  The matching ``*_result`` function reads the current result.
Calling ``run_*`` again with the same folders resumes from saved progress.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textloom.operators import posts as post_ops
from textloom.operators import visits as visit_ops
from textloom.operators import words
from textloom.operators.periods import merge_periods
from textloom.functions.labels import visitee_label, visitor_label
from textloom.sources.posts import parse_posts
from textloom.sources.visits import parse_visits
from textloom.streaming.results import Merge, newest_row, read_batch, read_table, write_batch
from textloom.streaming.sources import line_stream

# A day's appointment count closes this many days after the day ends.
CLOSE_AFTER_DAYS = 90


def _start(df: DataFrame, state_dir: str, output_mode: str, sink, available_now: bool,
           interval: str = "10 seconds") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", state_dir).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _stream_id(batch: DataFrame) -> str:
    """The id that the stream of a micro-batch keeps in its progress folder."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _to_table(result_dir: str, merge: Merge | None = None):
    def sink(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, result_dir, batch_id, _stream_id(changed), merge)
    return sink


# -- title word counts -------------------------------------------------------

def run_title_count(spark: SparkSession, source_dir: str, delimiters: str, stop_words: DataFrame,
                    state_dir: str, result_dir: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running word counts of title lines landing in ``source_dir``; stop
    words (column ``value``) are a static table joined to every batch."""
    lines = line_stream(spark, source_dir, fmt, max_files_per_trigger=max_files_per_trigger)
    counts = words.word_count(lines, delimiters, stop_words)
    return _start(counts, state_dir, "update", _to_table(result_dir, newest_row("word")), available_now)


def title_count_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_table(spark, result_dir, "word STRING, count BIGINT", newest_row("word"))


# -- visitor log -------------------------------------------------------------

def _visits(spark, source_dir, max_files_per_trigger, fmt="parquet"):
    return parse_visits(line_stream(spark, source_dir, fmt, with_received_at=True,
                                    max_files_per_trigger=max_files_per_trigger))


def run_visit_pair_counts(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          fmt: str = "parquet") -> StreamingQuery:
    """Running row counts per visitor/visitee pair label."""
    counts = visit_ops.visit_pair_counts(_visits(spark, source_dir, max_files_per_trigger, fmt))
    return _start(counts, state_dir, "update", _to_table(result_dir, newest_row("pair")), available_now)


def visit_pair_counts_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_table(spark, result_dir, "pair STRING, visits BIGINT", newest_row("pair"))


def run_visitor_span(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str, fmt: str = "text",
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """First and last appointment-made time and rows of each visitor, over log
    files that arrive in any order."""
    span = visit_ops.visitor_span(_visits(spark, source_dir, max_files_per_trigger, fmt))
    return _start(span, state_dir, "update", _to_table(result_dir, newest_row("visitor")), available_now)


def visitor_span_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_table(spark, result_dir, "visitor STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, visits BIGINT",
                      newest_row("visitor"))


def run_hourly_punctuality(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           fmt: str = "parquet") -> StreamingQuery:
    """Running punctuality statistics per appointment hour.  No row is
    dropped for arriving late: the state holds the 24 hourly groups."""
    stats = visit_ops.hourly_punctuality(visit_ops.arrival_delays(_visits(spark, source_dir, max_files_per_trigger, fmt)))
    return _start(stats, state_dir, "update", _to_table(result_dir, newest_row("hour")), available_now)


def hourly_punctuality_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_table(spark, result_dir, "hour INT, appointments BIGINT, mean_abs_delay DOUBLE, late BIGINT, "
                                         "mean_late DOUBLE, early BIGINT, mean_early DOUBLE", newest_row("hour"))


def run_top_visit_pairs(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str,
                        n: int = 10, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """The ``n`` most frequent pairs, kept current.

    Pair counts only grow, so a pair outside the current top list can only
    enter it in a batch that changed its count: each batch merges the
    previous list with the pairs it changed, and no full table is read."""
    counts = visit_ops.visit_pair_counts(_visits(spark, source_dir, max_files_per_trigger))

    def sink(changed: DataFrame, batch_id: int) -> None:
        previous = read_batch(spark, result_dir, before=batch_id)
        candidates = changed.select("pair", "visits")
        if previous is not None:
            candidates = candidates.unionByName(previous.select("pair", "visits"))
        best = candidates.groupBy("pair").agg(F.max("visits").alias("visits"))
        write_batch(visit_ops.top_visit_pairs(best, n), result_dir, batch_id, _stream_id(changed))

    return _start(counts, state_dir, "update", sink, available_now)


def top_visit_pairs_result(spark: SparkSession, result_dir: str) -> DataFrame:
    latest = read_batch(spark, result_dir)
    if latest is None:
        return spark.createDataFrame([], "position INT, pair STRING, visits BIGINT")
    return latest.select("position", "pair", "visits")


def _merged_lines(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line").agg(F.min("first_received_at").alias("first_received_at"),
                                    F.max("last_received_at").alias("last_received_at"), F.sum("copies").alias("copies"))


def run_visit_log_upsert(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge released log batches into one row per distinct line: first and
    last release time and the number of copies.  Every batch is reduced on its
    own and readers merge the batches, so no state is kept; a batch that Spark
    repeats after a stop counts once."""
    to_table = _to_table(result_dir, _merged_lines)

    def sink(rows: DataFrame, batch_id: int) -> None:
        once = rows.select("line", F.col("received_at").alias("first_received_at"),
                           F.col("received_at").alias("last_received_at"), F.lit(1).alias("copies"))
        to_table(_merged_lines(once), batch_id)

    rows = line_stream(spark, source_dir, "parquet", with_received_at=True,
                       max_files_per_trigger=max_files_per_trigger)
    return _start(rows, state_dir, "append", sink, available_now)


def visit_log_upsert_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_table(spark, result_dir, "line STRING, first_received_at TIMESTAMP_NTZ, "
                                         "last_received_at TIMESTAMP_NTZ, copies BIGINT", _merged_lines)


# -- daily counts with a lateness limit --------------------------------------

_DAILY = "day DATE, visits BIGINT, late_rows BIGINT, last_received_at TIMESTAMP_NTZ"


def _classified(spark, source_dir, max_files_per_trigger):
    rows = _visits(spark, source_dir, max_files_per_trigger).where(F.col("scheduled_at").isNotNull())
    day = F.to_date("scheduled_at")
    close_at = F.date_add(day, CLOSE_AFTER_DAYS + 1).cast("timestamp_ntz")
    return (rows.withColumn("day", day)
            .withColumn("close_at", close_at)
            .withColumn("late", F.col("received_at") >= F.col("close_at")))


def run_daily_visits_with_lateness(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str,
                                   max_files_per_trigger: int | None = None,
                                   available_now: bool = True) -> list[StreamingQuery]:
    """Daily appointment counts with a lateness limit.  A row released before
    ``day + 91 days`` counts for its day, that is up to ``CLOSE_AFTER_DAYS``
    after the day ends; a later one counts apart and goes to the late-rows
    table too.  The row's own release time decides, so files may land in any
    order, and the state is one row of counts per day."""
    base = state_dir.rstrip("/")
    out = result_dir.rstrip("/")
    rows = _classified(spark, source_dir, max_files_per_trigger)
    daily = rows.groupBy("day").agg(F.count_if(~F.col("late")).alias("visits"), F.count_if("late").alias("late_rows"),
                                    F.max("received_at").alias("last_received_at"))
    late = rows.where(F.col("late")).select(
        "received_at", "line", "day",
        F.datediff(F.to_date("received_at"), F.date_add("day", 1)).cast("int").alias("days_late"))
    q1 = _start(daily, f"{base}/daily", "update", _to_table(f"{out}/daily", newest_row("day")), available_now)
    q2 = _start(late, f"{base}/late", "append", _to_table(f"{out}/late"), available_now)
    return [q1, q2]


def late_visit_rows_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_table(spark, f"{result_dir.rstrip('/')}/late",
                      "received_at TIMESTAMP_NTZ, line STRING, day DATE, days_late INT")


def daily_visits_with_lateness_result(spark: SparkSession, result_dir: str, closed_only: bool = False) -> DataFrame:
    """On-time and late rows per day; with ``closed_only`` just the days whose
    limit the newest row seen on any day has passed, which are final."""
    days = read_table(spark, f"{result_dir.rstrip('/')}/daily", _DAILY, newest_row("day"))
    if closed_only:
        newest = days.agg(F.max("last_received_at")).first()[0]
        days = days.where(F.date_add("day", CLOSE_AFTER_DAYS + 1).cast("timestamp_ntz") <= F.lit(newest).cast("timestamp_ntz"))
    return days.select("day", "visits", "late_rows")


# -- bursts of appointments --------------------------------------------------

_BURSTS = "visitee STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, appointments BIGINT, closed BOOLEAN, clock TIMESTAMP_NTZ"


def _current_bursts(rows: DataFrame) -> DataFrame:
    """The closed bursts of all batches and the open ones of the last."""
    last = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("closed") | (F.col("batch") == last)).drop("batch")


def run_appointment_bursts(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str, gap_minutes: int = 60,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Runs of appointments that a host has without a gap of over ``gap_minutes``.

    Rows too late for their day (see ``run_daily_visits_with_lateness``) don't
    count.  A micro-batch joins its appointments to the bursts that are still
    open.  Once the log's release time has passed the limit of the last day on
    which a burst could go on, it is written as closed and never read again, so
    what a batch carries on covers about ``CLOSE_AFTER_DAYS`` days.  Files must
    land in the order of release; an appointment released after its burst was
    closed begins another."""
    rows = _classified(spark, source_dir, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        named = F.when(~F.col("late") & F.col("visitee_first").isNotNull(), visitee_label())
        moments = batch.groupBy(named.alias("visitee"), F.col("scheduled_at").alias("first_at")).agg(
            F.count("*").alias("appointments"), F.max("received_at").alias("clock")).persist()
        previous = read_batch(spark, result_dir, before=batch_id)
        open_ = spark.createDataFrame([], _BURSTS) if previous is None else previous.where("not closed")
        clock = moments.select("clock").union(open_.select("clock")).agg(F.max("clock")).first()[0]
        new = moments.where("visitee is not null").withColumn("last_at", F.col("first_at"))
        parts = new.select("visitee", "first_at", "last_at", "appointments").union(
            open_.where("visitee is not null").select("visitee", "first_at", "last_at", "appointments"))
        bursts = merge_periods(parts, "visitee", "first_at", "last_at", gap_minutes, ["appointments"])
        now = F.lit(clock).cast("timestamp_ntz")
        final = F.date_add(F.to_date(F.col("last_at") + F.expr(f"INTERVAL '{int(gap_minutes)}' MINUTE")), CLOSE_AFTER_DAYS + 1)
        # A row without host keeps the clock when no burst is open.
        kept = spark.createDataFrame([(None, None, None, 0, False, clock)], _BURSTS)
        bursts = bursts.withColumn("closed", F.coalesce(final.cast("timestamp_ntz") <= now, F.lit(False))).withColumn("clock", now)
        write_batch(bursts.union(kept), result_dir, batch_id, _stream_id(batch), _current_bursts)
        moments.unpersist()

    return _start(rows, state_dir, "append", sink, available_now)


def appointment_bursts_result(spark: SparkSession, result_dir: str, closed_only: bool = False) -> DataFrame:
    """All bursts so far; with ``closed_only`` just those that can't change."""
    bursts = read_table(spark, result_dir, _BURSTS, _current_bursts).where("visitee is not null")
    return (bursts.where("closed") if closed_only else bursts).select("visitee", "first_at", "last_at", "appointments")


# -- visitors who come back --------------------------------------------------

_RETURNS = "visitor STRING, last_seen TIMESTAMP_NTZ, returned_at TIMESTAMP_NTZ"


def _latest_sightings(rows: DataFrame) -> DataFrame:
    """The returns, and the last of each visitor's latest sightings (no ``returned_at``)."""
    latest = rows.where("returned_at is null").groupBy("visitor").agg(F.max("last_seen").alias("last_seen"))
    return (latest.withColumn("returned_at", F.lit(None).cast("timestamp_ntz"))
            .unionByName(rows.where("returned_at is not null").select("visitor", "last_seen", "returned_at")))


def run_returning_visitors(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str, pause_days: int = 180,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Visitors who appear in the released log again after ``pause_days`` or more
    without a line, reported with the line that shows it.

    The result table also keeps each visitor's last release time, which a
    micro-batch joins to its own lines.  Files must land in the order of release:
    a line older than a visitor's last one changes nothing."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        known = (read_table(spark, result_dir, _RETURNS, _latest_sightings, before=batch_id).where("returned_at is null")
                 .select("visitor", F.col("last_seen").alias("known")))
        seen = batch.distinct().join(known, "visitor", "left").where("known is null or seen > known")
        order = Window.partitionBy("visitor").orderBy("seen")
        last = F.coalesce(F.lag("seen").over(order), "known")
        moments = seen.select("visitor", "seen", last.alias("last"), F.lead("seen").over(order).alias("next"))
        back = F.col("seen") >= F.col("last") + F.expr(f"INTERVAL '{int(pause_days)}' DAY")
        never = F.lit(None).cast("timestamp_ntz")
        found = F.array(F.when(back, F.struct(F.col("last").alias("last_seen"), F.col("seen").alias("returned_at"))),
                        F.when(F.col("next").isNull(), F.struct(F.col("seen").alias("last_seen"), never.alias("returned_at"))))
        write_batch(moments.select("visitor", F.explode(F.array_compact(found)).alias("row")).select("visitor", "row.*"),
                    result_dir, batch_id, _stream_id(batch), _latest_sightings)

    sightings = (_visits(spark, source_dir, max_files_per_trigger).where("received_at is not null")
                 .select(visitor_label().alias("visitor"), F.col("received_at").alias("seen")))
    return _start(sightings, state_dir, "append", sink, available_now)


def returning_visitors_result(spark: SparkSession, result_dir: str) -> DataFrame:
    return read_table(spark, result_dir, _RETURNS).where("returned_at is not null")


# -- per-tag report ----------------------------------------------------------

def run_tag_report(spark: SparkSession, source_dir: str, state_dir: str, result_dir: str,
                   answer_types: Sequence[int] | None = None, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per-question state kept while posts arrive in any order: a question
    and its answers share the question id as key, so an answer that comes
    first waits in the state until its question arrives."""
    posts = parse_posts(line_stream(spark, source_dir, fmt, max_files_per_trigger=max_files_per_trigger))
    flat = post_ops.question_threads(posts, answer_types)
    return _start(flat, state_dir, "update", _to_table(result_dir, newest_row("qid")), available_now)


def tag_report_result(spark: SparkSession, result_dir: str) -> DataFrame:
    threads = read_table(spark, result_dir, "qid STRING, has_question INT, tag STRING, solved BOOLEAN, answers BIGINT",
                         newest_row("qid"))
    counts = threads.where(F.col("has_question") == 1).select(
        F.col("qid").alias("id"), "tag", "solved", "answers")
    return post_ops.tag_stats(counts)
