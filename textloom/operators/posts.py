"""Question and answer statistics over parsed posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.operators.relational import count_strictly_below, top_k


def question_threads(posts: DataFrame, answer_types: Sequence[int] | None = None) -> DataFrame:
    """One row per question id seen as a question or as an answer's parent:
    ``qid, has_question, tag, solved, answers``.

    Questions and answers are keyed by the question id and meet in one
    aggregation -- one scan and one shuffle, no join, and a question with a
    very large number of answers is counted map-side first.  A repeated
    question id keeps its greatest ``(tag, solved)``."""
    is_q = F.col("post_type") == 1
    answer = (F.col("post_type") != 1) if answer_types is None else F.col("post_type").isin(list(answer_types))
    keyed = (posts.where(is_q | (answer & F.col("parent_id").isNotNull()))
             .select(F.when(is_q, F.col("id")).otherwise(F.col("parent_id")).alias("qid"),
                     is_q.alias("is_q"),
                     F.when(is_q, F.struct(F.col("tag"), F.col("accepted_answer_id").isNotNull().alias("solved")))
                     .alias("q")))
    threads = keyed.groupBy("qid").agg(F.max(F.col("is_q").cast("int")).alias("has_question"),
                                       F.max("q").alias("q"),
                                       F.count_if(~F.col("is_q")).alias("answers"))
    return threads.select("qid", "has_question", F.col("q.tag").alias("tag"),
                          F.col("q.solved").alias("solved"), "answers")


def question_answer_counts(posts: DataFrame, answer_types: Sequence[int] | None = None,
                           on_orphan: str = "drop") -> DataFrame:
    """``id, tag, solved, answers`` per question, zero answers included.

    Answers whose parent is no question are dropped, or fail the job with
    ``on_orphan='error'``."""
    threads = question_threads(posts, answer_types)
    if on_orphan == "error":
        orphans = threads.where(F.col("has_question") == 0).limit(1).collect()
        if orphans:
            raise ValueError(f"answer without a question: parent id {orphans[0]['qid']}")
    elif on_orphan != "drop":
        raise ValueError("on_orphan must be 'drop' or 'error'")
    return (threads.where(F.col("has_question") == 1)
            .select(F.col("qid").alias("id"), "tag", "solved", F.col("answers").cast("bigint").alias("answers")))


def tag_stats(counts: DataFrame) -> DataFrame:
    """Per tag (NULL is a group): solved and unsolved question counts and
    their mean answers; a mean over no questions is NULL."""
    solved = F.col("solved")
    return counts.groupBy("tag").agg(
        F.count_if(solved).alias("solved"),
        F.avg(F.when(solved, F.col("answers"))).alias("mean_answers_solved"),
        F.count_if(~solved).alias("unsolved"),
        F.avg(F.when(~solved, F.col("answers"))).alias("mean_answers_unsolved"))


def tag_report(counts: DataFrame) -> DataFrame:
    """``tag_stats`` with ``position``: solved descending, then tag ascending
    in binary order with NULL last.  Positions come from a distributed count
    of the tags ordered before each one, not from a single-task window."""
    stats = tag_stats(counts)
    key = F.struct((-F.col("solved")).alias("a"), F.col("tag").isNull().alias("b"),
                   F.col("tag").alias("c"))
    ranked = count_strictly_below(stats.withColumn("_key", key), "_key", "_below")
    return ranked.select((F.col("_below") + 1).cast("int").alias("position"), "tag", "solved",
                         "mean_answers_solved", "unsolved", "mean_answers_unsolved")


def unanswered_questions(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("answers") == 0).select("id", "tag", "solved")


def top_answered_questions(counts: DataFrame, n: int = 10) -> DataFrame:
    kept = top_k(counts, n, [F.col("answers").desc(), F.col("id").asc()])
    return kept.select("position", "id", "tag", "solved", "answers")


def orphan_answers(posts: DataFrame) -> DataFrame:
    """Non-question posts whose parent is NULL or no question id."""
    qids = posts.where(F.col("post_type") == 1).select(F.col("id").alias("parent_id")).distinct()
    return (posts.where(F.col("post_type") != 1)
            .join(qids, "parent_id", "left_anti")
            .select("post_type", "id", "parent_id"))


def repeated_question_ids(posts: DataFrame) -> DataFrame:
    """Question ids on two or more rows: row count, distinct non-NULL tags
    and rows with an accepted answer."""
    q = posts.where(F.col("post_type") == 1)
    return (q.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                F.count_distinct("tag").alias("tags"),
                                F.count_if(F.col("accepted_answer_id").isNotNull()).alias("solved_rows"))
            .where(F.col("rows") >= 2))


def tag_case_variants(posts: DataFrame) -> DataFrame:
    """Tags written in more than one letter case: per lower-cased tag, its
    distinct spellings (sorted), their number and the question rows that
    carry any of them.  The spellings of one tag are a handful, so the sets
    merged per key stay small."""
    q = posts.where((F.col("post_type") == 1) & F.col("tag").isNotNull())
    return (q.groupBy(F.lower("tag").alias("tag_key"))
            .agg(F.array_sort(F.collect_set("tag")).alias("spellings"), F.count(F.lit(1)).alias("questions"))
            .withColumn("variants", F.size("spellings").cast("bigint"))
            .where(F.col("variants") >= 2)
            .select("tag_key", "variants", "spellings", "questions"))


def accepted_answer_check(posts: DataFrame) -> DataFrame:
    """Per tag with solved questions: how many there are, for how many the
    accepted answer is ``found`` among the question's own, and how many of those
    are ``best_scored``, ties included.

    A repeated question id keeps its greatest (tag, accepted answer), a repeated
    answer its greatest score.  Scores are reduced per question before the join,
    so a question with very many answers is one row there."""
    questions = (posts.where(F.col("post_type") == 1).groupBy(F.col("id").alias("qid"))
                 .agg(F.max(F.struct("tag", "accepted_answer_id")).alias("q"))
                 .select("qid", "q.*").where("accepted_answer_id is not null"))
    answers = posts.where((F.col("post_type") != 1) & F.col("parent_id").isNotNull())
    scores = answers.groupBy(F.col("parent_id").alias("qid"), F.col("id").alias("accepted_answer_id")).agg(
        F.max("score").alias("score"), F.lit(True).alias("found"))
    best = answers.groupBy(F.col("parent_id").alias("qid")).agg(F.max("score").alias("best"))
    checked = questions.join(scores, ["qid", "accepted_answer_id"], "left").join(best, "qid", "left")
    found = F.coalesce("found", F.lit(False))
    return checked.groupBy("tag").agg(
        F.count("*").alias("solved"), F.count_if(found).alias("found"),
        F.count_if(found & F.coalesce(F.col("score") >= F.col("best"), F.col("best").isNull())).alias("best_scored"))
