"""Building blocks shared by the reports: latest versions, answers, open
answers and the consultation match, each a DataFrame step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consultflow.functions import columns as C
from consultflow.functions import text as X
from consultflow.operators.joins import join_dimension
from consultflow.operators.versions import latest_versions

KEY = "public_consultation_id"


def latest(responses: DataFrame) -> DataFrame:
    """Latest version of every submission, with its ``feedbackId``."""
    return latest_versions(responses, keep_id_column=True)


def answers(submissions: DataFrame, *extra: Column | str) -> DataFrame:
    """One row per answer element with its 1-based ``position``.

    Columns: ``consultationKey``, ``feedbackId``, ``submitted_at``, the extra
    submission-level columns, ``position`` and the element as ``answer``.
    """
    keep = [F.col(KEY).alias("consultationKey"), F.col("feedbackId"), F.col("submitted_at"), *extra]
    return submissions.select(*keep, F.posexplode("questions_answers_list").alias("_pos", "answer")).select(
        "*", (F.col("_pos") + 1).cast("int").alias("position")
    ).drop("_pos")


def question_flags(questions: DataFrame) -> DataFrame:
    """One row per distinct (key, number) of questions with a non-null key.

    ``isOpen`` is true when any of its rows has the flag exactly ``true``;
    ``questionText`` is the smallest text among its rows.
    """
    return (
        questions.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("consultationKey"), F.col("question_number").alias("questionId"))
        .agg(
            F.bool_or(C.is_open(F.col("is_open"))).alias("isOpen"),
            F.min("question_text").alias("questionText"),
        )
    )


def open_answers(responses: DataFrame, questions: DataFrame, *extra: Column | str) -> DataFrame:
    """Answer elements of latest versions whose question is open.

    The open questions are a dimension of distinct (key, number) pairs,
    joined with a semi join (broadcast when small), so each answer appears
    at most once.
    """
    rows = answers(latest(responses), *extra).withColumn("questionId", F.col("answer.question_number"))
    open_keys = question_flags(questions).filter("isOpen").select("consultationKey", "questionId")
    return join_dimension(rows, open_keys, {"consultationKey": "consultationKey", "questionId": "questionId"}, "left_semi")


def with_normal_text(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """Add the comparison form ``text`` of the answer; drop rows where it is empty."""
    source = F.col("answer.answer_text") if text is None else text
    # A filter on the text would be moved below the join that picks the open answers and so
    # normalise every answer, and each chosen one again. Unnesting computes it once, after the join.
    return rows.withColumn("text", F.explode(F.filter(F.array(X.normal_text(source)), lambda value: value.isNotNull())))


def consultation_dimension(cores: DataFrame, *extra: Column | str) -> DataFrame:
    """Cores rows with a key, as the join dimension of submissions."""
    return cores.filter(F.col("displayName").isNotNull()).select(
        F.col("displayName").alias("_joinKey"), F.col("name").alias("consultationId"), *extra
    )


def match_consultations(submissions: DataFrame, cores: DataFrame, *extra: Column | str) -> DataFrame:
    """Pair submissions with every cores row whose displayName equals their key."""
    dim = consultation_dimension(cores, *extra)
    return join_dimension(submissions, dim, {KEY: "_joinKey"}).drop("_joinKey")


def ranked(df: DataFrame, partition: list[str], value: str, rank_name: str = "rank") -> DataFrame:
    """``rank`` = 1 + number of rows of the same partition with a greater value."""
    window = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(rank_name, F.rank().over(window).cast("int"))


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` (descending, ties share) is at most ``k``.

    No global sort or single-partition window: the k-th greatest value is
    found with a distributed top-k, rows at or above it are kept, and ranks
    come from the at most k distinct values above the threshold.
    """
    head = df.select(value).orderBy(F.col(value).desc()).limit(k).collect()
    if not head:
        return df.withColumn(rank_name, F.lit(None).cast("int")).limit(0)
    threshold = head[-1][0]
    kept = df.filter(F.col(value) >= F.lit(threshold))
    distinct_values = kept.groupBy(value).agg(F.count("*").alias("_ties"))
    cumulative = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = distinct_values.select(
        value, (F.coalesce(F.sum("_ties").over(cumulative), F.lit(0)) + 1).cast("int").alias(rank_name)
    )
    return kept.join(F.broadcast(ranks), value)


def with_share(df: DataFrame, count: str, partition: list[str], name: str = "share") -> DataFrame:
    """Add ``count`` divided by its sum over ``partition``.

    The sums come from a grouped aggregation joined back, not from a window,
    so a group with very many rows is never gathered into one task. The
    totals are derived from the same data, so instead of counting them first
    the join is left to adaptive execution, which broadcasts the totals when
    their materialised size is small and sort-merges them otherwise.
    """
    totals = df.groupBy(*partition).agg(F.sum(count).alias("_total"))
    return df.join(totals, partition).withColumn(name, F.col(count) / F.col("_total")).drop("_total")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_after_utc(date_text: Column) -> Column:
    """00:00 UTC of the day after a ``YYYY-MM-DD`` date (null if unparsable)."""
    start = F.try_to_timestamp(F.concat(date_text, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.timestamp_micros(F.unix_micros(start) + F.lit(86_400_000_000))
