"""Streaming jobs that wait for what may still come: bursts, missing submissions, closing reports.

How late a row arrives is not known beforehand, so none of these jobs sets a time
after which it forgets. The stream fills small tables in buckets, from which a
second step, run whenever results are wanted, issues each result once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from consultflow.functions import columns as C
from consultflow.functions import text as X
from consultflow.operators.joins import join_dimension
from consultflow.plans import activity
from consultflow.plans.common import KEY, day_after_utc
from consultflow.sources import drops as DR
from consultflow.streaming.sources import BatchTable
from consultflow.streaming.upserts import UpsertTable


def _started(stream: DataFrame, checkpoint: str, apply) -> StreamingQuery:
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(apply).start()


def _fields(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


def _issued_once(new: DataFrame, root: str, schema: T.StructType, key: str) -> None:
    """Append the rows of ``new`` to the sink ``root`` whose ``key`` has none there yet."""
    sink = BatchTable(new.sparkSession, root)
    number = sink.next_batch()
    sink.write(new.join(sink.read(schema, before=number).select(key), key, "left_anti").select(schema.names), number)


# --- bursts -----------------------------------------------------------------------


def _events(spark: SparkSession, root: str) -> UpsertTable:
    schema = _fields(consultationKey=T.StringType(), feedbackId=T.StringType(), submitted_at=T.TimestampType())
    return UpsertTable(spark, root, schema, F.struct(*schema.names), lambda held, rows: held.unionByName(rows).distinct())


def stream_submission_bursts(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep the times of all submissions as they arrive, in any order."""
    table = _events(stream.sparkSession, root)
    return _started(activity.submission_events(stream), checkpoint, table.upsert)


def current_bursts(spark: SparkSession, root: str, gap: dt.timedelta = activity.HOUR) -> DataFrame:
    """Bursts of the submissions that have arrived so far."""
    return activity.submission_bursts(_events(spark, root).read(), gap)


# --- landed but never stored ------------------------------------------------------

MISSING = _fields(feedbackId=T.StringType(), consultationKey=T.StringType(), path=T.StringType(), line_no=T.LongType())


def _landed(spark: SparkSession, root: str) -> UpsertTable:
    def first_seen(held: DataFrame, rows: DataFrame) -> DataFrame:
        line = F.struct("path", "line_no", "consultationKey")
        return held.unionByName(rows.select(held.columns)).groupBy("feedbackId").agg(F.min(line).alias("line")).select("feedbackId", "line.*")

    return UpsertTable(spark, f"{root}/landed", MISSING, F.col("feedbackId"), first_seen)


def _stored(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{root}/stored", _fields(feedbackId=T.StringType()), F.col("feedbackId"), lambda held, rows: held.unionByName(rows).distinct()
    )


def stream_submission_ids(responses: DataFrame, drops: DataFrame, root: str, checkpoint: str) -> list[StreamingQuery]:
    """Keep the ids of stored submissions and of valid drop lines, from a stream of each."""
    landed, stored = _landed(drops.sparkSession, root), _stored(responses.sparkSession, root)

    def valid(batch: DataFrame, batch_id: int) -> None:
        lines = DR.ingest(batch).select(C.object_id(F.col("_id")).alias("feedbackId"), F.col(KEY).alias("consultationKey"), "path", "line_no")
        landed.upsert(lines, batch_id)

    ids = responses.select(C.object_id(F.col("_id")).alias("feedbackId"))
    return [_started(ids, f"{checkpoint}/stored", stored.upsert), _started(drops, f"{checkpoint}/landed", valid)]


def raise_missing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Append an alert for every landed submission that is not stored and has none yet; return all alerts.

    Run it once the stored responses have had their time to arrive.
    """
    missing = _landed(spark, root).read().join(_stored(spark, root).read(), "feedbackId", "left_anti")
    _issued_once(missing, f"{root}/alerts", MISSING, "feedbackId")
    return BatchTable(spark, f"{root}/alerts").read(MISSING)


# --- closing reports --------------------------------------------------------------

REPORT = _fields(
    consultationId=T.StringType(), endDate=T.StringType(), submissions=T.LongType(), answers=T.LongType(),
    respondents=T.LongType(), lastSubmission=T.TimestampType(),
)


def _in_time(spark: SparkSession, root: str) -> UpsertTable:
    """The last version that each submission had when its consultation closed, without its texts."""
    schema = _fields(
        consultationId=T.StringType(), feedbackId=T.StringType(), modified_at=T.TimestampType(), submitted_at=T.TimestampType(),
        answers=T.LongType(), email=T.StringType(),
    )
    key = ["consultationId", "feedbackId"]
    version = F.struct(*[name for name in schema.names if name not in key])

    def newest(held: DataFrame, rows: DataFrame) -> DataFrame:
        return held.unionByName(rows).groupBy(*key).agg(F.max(version).alias("version")).select(*key, "version.*")

    return UpsertTable(spark, f"{root}/submissions", schema, F.struct(*key), newest)


def _closings(cores: DataFrame) -> DataFrame:
    closing = cores.select("displayName", F.col("name").alias("consultationId"), "endDate", day_after_utc(F.col("endDate")).alias("closing"))
    return closing.filter("closing IS NOT NULL")


def stream_submissions_in_time(stream: DataFrame, cores: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Keep what counts for the closing reports: versions sent in before their consultation closed."""
    table, closings = _in_time(stream.sparkSession, root), _closings(cores)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = join_dimension(batch, closings.drop("endDate"), {KEY: "displayName"})
        table.upsert(rows.filter("submitted_at < closing AND modified_at < closing").select(
            "consultationId", "feedbackId", "modified_at", "submitted_at", "answers", "email"
        ), batch_id)

    slim = stream.select(
        KEY, C.object_id(F.col("_id")).alias("feedbackId"), "modified_at", "submitted_at",
        F.coalesce(F.array_size("questions_answers_list"), F.lit(0)).cast("bigint").alias("answers"),
        X.email_key(X.trim_white_space(F.col("user_info.email"))).alias("email"),
    )
    return _started(slim, checkpoint, apply)


def issue_closing_reports(spark: SparkSession, cores: DataFrame, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Append the report of every consultation closed by ``now`` that has none yet; return all reports.

    Without ``now`` every consultation with an end date is taken to have closed.
    """
    closed = _closings(cores)
    if now is not None:
        closed = closed.filter(F.col("closing") <= F.lit(now))
    counts = _in_time(spark, root).read().groupBy("consultationId").agg(
        F.count("*").alias("submissions"), F.sum("answers").alias("answers"), F.count_distinct("email").alias("respondents"),
        F.max("submitted_at").alias("lastSubmission"),
    )
    numbers = [F.coalesce(name, F.lit(0)).alias(name) for name in ("submissions", "answers", "respondents")]
    reports = closed.join(counts, "consultationId", "left").select("consultationId", "endDate", *numbers, "lastSubmission")
    _issued_once(reports, f"{root}/reports", REPORT, "consultationId")
    return BatchTable(spark, f"{root}/reports").read(REPORT)
