"""Structured Streaming jobs over the submissions and drop streams.

Each job is a streaming query with a checkpoint folder (progress and state)
and a fault-tolerant sink: Spark's file sink (exactly-once through its
metadata log) for append-only outputs, or ``foreachBatch`` into a
``BatchTable`` where each micro-batch is written once under its batch id.
Stopping and restarting a job with the same folders neither loses nor
repeats input rows. ``run`` drives a query to the end of the available input
(``availableNow``), which is how scheduled incremental runs use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from consultflow.functions import columns as C
from consultflow.functions import text as X
from consultflow.operators.joins import bounded_broadcast, join_dimension
from consultflow.operators.versions import latest_versions
from consultflow.plans import documents
from consultflow.plans.common import KEY, day_after_utc, question_flags
from consultflow.sources import drops as DR
from consultflow.sources import schemas
from consultflow.streaming.sources import BatchTable
from consultflow.streaming.upserts import UpsertTable, replaced

RESPONSE_COLUMNS = [f.name for f in schemas.RESPONSES.fields]


def run(query: StreamingQuery) -> None:
    """Block until the query has processed all available input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def _start(df: DataFrame, checkpoint: str):
    """A writer that processes everything available, then stops; progress in ``checkpoint``."""
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)


# --- users over a submissions stream -------------------------------------------


def stream_users(stream: DataFrame, cores: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append respondent rows (the users job) as submissions arrive, as JSON lines."""
    rows = documents.users(cores, stream)
    return _start(rows, checkpoint).format("json").option("path", sink).outputMode("append").start()


# --- running counts ----------------------------------------------------------------


def stream_response_counts(stream: DataFrame, root: str, checkpoint: str) -> list[StreamingQuery]:
    """Running rows and distinct submissions per consultation key.

    Two queries share the stream: one counts rows, the other first drops
    repeated (key, id) pairs with Spark's streaming deduplication state and
    counts what remains. Each writes its complete per-key table once per
    micro-batch.
    """
    keyed = stream.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("consultationKey"), C.object_id(F.col("_id")).alias("feedbackId")
    )
    rows = keyed.groupBy("consultationKey").agg(F.count(F.lit(1)).alias("rows"))
    submissions = (
        keyed.dropDuplicates(["consultationKey", "feedbackId"])
        .groupBy("consultationKey")
        .agg(F.count(F.lit(1)).alias("submissions"))
    )
    spark = stream.sparkSession
    row_table = BatchTable(spark, f"{root}/rows")
    submission_table = BatchTable(spark, f"{root}/submissions")
    return [
        _start(rows, f"{checkpoint}/rows").outputMode("complete").foreachBatch(row_table.write).start(),
        _start(submissions, f"{checkpoint}/submissions")
        .outputMode("complete")
        .foreachBatch(submission_table.write)
        .start(),
    ]


def response_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """The current per-key counts: the latest complete table of each query."""

    def latest(name: str, schema: str) -> DataFrame:
        table = BatchTable(spark, f"{root}/{name}")
        paths = table.committed_paths()
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.parquet(paths[-1])

    rows = latest("rows", "consultationKey string, rows bigint")
    submissions = latest("submissions", "consultationKey string, submissions bigint")
    return rows.join(submissions, "consultationKey", "full").select(
        "consultationKey",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
    )


# --- latest versions ---------------------------------------------------------------


def _latest_table(spark: SparkSession, root: str) -> UpsertTable:
    def newest(held: DataFrame, rows: DataFrame) -> DataFrame:
        return latest_versions(held.unionByName(rows))

    return UpsertTable(spark, root, schemas.RESPONSES, C.object_id(F.col("_id")), newest)


def stream_latest_responses(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Maintain the latest version of every submission id.

    Each batch is merged into the buckets of its ids, so it costs as much as those
    hold and no streaming state is kept. A late older version never replaces a
    newer one, and copies change nothing.
    """
    table = _latest_table(stream.sparkSession, root)
    return _start(stream.select(*RESPONSE_COLUMNS), checkpoint).outputMode("append").foreachBatch(table.upsert).start()


def latest_responses_table(spark: SparkSession, root: str) -> DataFrame:
    """The maintained table: one row per submission id."""
    return _latest_table(spark, root).read()


# --- alerts ------------------------------------------------------------------------------


def stream_late_submission_alerts(stream: DataFrame, cores: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """One alert per (submission, consultation) the first time a late row arrives."""
    closed = cores.filter(F.col("displayName").isNotNull()).select(
        F.col("displayName").alias("_key"), F.col("name").alias("consultationId"), day_after_utc(F.col("endDate")).alias("_closed")
    ).filter(F.col("_closed").isNotNull())
    rows = stream.join(bounded_broadcast(closed), stream[KEY] == F.col("_key"))
    alerts = (
        rows.filter(F.col("submitted_at") >= F.col("_closed"))
        .select(C.object_id(F.col("_id")).alias("feedbackId"), "consultationId")
        .dropDuplicates(["feedbackId", "consultationId"])
    )
    return _start(alerts, checkpoint).format("parquet").option("path", sink).outputMode("append").start()


def stream_campaign_alerts(
    stream: DataFrame, questions: DataFrame, root: str, checkpoint: str, m: int = 10
) -> StreamingQuery:
    """One alert when an open-answer text reaches ``m`` distinct submissions of a consultation."""
    open_keys = question_flags(questions).filter("isOpen").select(
        F.col("consultationKey").alias(KEY), "questionId", F.lit(True).alias("_open")
    )
    answers = stream.filter(F.col(KEY).isNotNull()).select(
        KEY, C.object_id(F.col("_id")).alias("feedbackId"), F.explode("questions_answers_list").alias("answer")
    ).withColumn("questionId", F.col("answer.question_number"))
    open_answers = answers.join(bounded_broadcast(open_keys), [KEY, "questionId"])
    texts = (
        open_answers.select(F.col(KEY).alias("consultationKey"), X.normal_text(F.col("answer.answer_text")).alias("text"), "feedbackId")
        .filter(F.col("text").isNotNull())
        .dropDuplicates(["consultationKey", "text", "feedbackId"])
    )
    counts = texts.groupBy("consultationKey", "text").agg(F.count(F.lit(1)).alias("submissions"))
    spark = stream.sparkSession
    alerts = BatchTable(spark, root)

    def raise_new(batch: DataFrame, batch_id: int) -> None:
        if alerts.committed_path(batch_id) is not None:
            return
        reached = batch.filter(F.col("submissions") >= m).select("consultationKey", "text")
        earlier = alerts.read("consultationKey string, text string", before=batch_id)
        alerts.write(reached.join(earlier, ["consultationKey", "text"], "left_anti"), batch_id)

    return _start(counts, checkpoint).outputMode("update").foreachBatch(raise_new).start()


# --- windows -----------------------------------------------------------------------------


def stream_windowed_submissions(
    stream: DataFrame, sink: str, checkpoint: str, window: str = "1 hour", lateness: str = "1 day"
) -> StreamingQuery:
    """Distinct submissions per consultation in event-time windows of ``submitted_at``.

    Rows later than the watermark (``lateness`` behind the latest event time
    seen) are dropped; repeated ids within the watermark count once. Each
    window is emitted once, when the watermark passes its end.
    """
    rows = (
        stream.filter(F.col(KEY).isNotNull())
        .select(F.col(KEY).alias("consultationKey"), C.object_id(F.col("_id")).alias("feedbackId"), "submitted_at")
        .withWatermark("submitted_at", lateness)
        .dropDuplicatesWithinWatermark(["consultationKey", "feedbackId"])
    )
    counts = rows.groupBy("consultationKey", F.window("submitted_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("submissions")
    )
    out = counts.select(
        "consultationKey", F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), "submissions"
    )
    return _start(out, checkpoint).format("parquet").option("path", sink).outputMode("append").start()


# --- drops -------------------------------------------------------------------------------


def stream_ingest_drops(stream: DataFrame, valid_root: str, quarantine_root: str, checkpoint: str) -> StreamingQuery:
    """Validate drop lines as they arrive: append valid rows, quarantine the rest."""
    spark = stream.sparkSession
    valid = BatchTable(spark, valid_root)
    quarantined = BatchTable(spark, quarantine_root)

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = DR.classify(batch).persist()
        try:
            valid.write(DR.valid_rows(classified), batch_id)
            quarantined.write(DR.quarantined_rows(classified), batch_id)
        finally:
            classified.unpersist()

    return _start(stream, checkpoint).foreachBatch(route).start()


VALID_DROP_SCHEMA = T.StructType(
    list(schemas.RESPONSES.fields) + [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType())]
)
QUARANTINE_SCHEMA = "path string, line_no bigint, line string, reason string"


# --- incremental summary refresh -------------------------------------------------------


_SUMMARY = T.StructType([
    T.StructField("consultationId", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in ("submissions", "answers", "openQuestions", "closedQuestions", "respondents", "attachments")],
    *[T.StructField(name, T.TimestampType()) for name in ("firstSubmission", "lastSubmission")],
])
# Number of the batch that a table starts with, before those of the stream.
FIRST_LOAD = -1


def _summary_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, f"{root}/summary", _SUMMARY, F.col("consultationId"), replaced("consultationId"), buckets=16)


def stream_consultation_refresh(
    stream: DataFrame, cores: DataFrame, questions: DataFrame, responses: DataFrame, root: str, checkpoint: str
) -> StreamingQuery:
    """Keep the consultation summary current as drop batches land.

    Per micro-batch: the valid drop lines are merged into the submissions
    table (latest version per id), and only the summary rows of
    consultations whose key occurs in the batch, or that a submission of the
    batch belonged to before, are recomputed from their own submissions. Both
    tables rewrite only the buckets of changed rows, once per batch id and from the
    state before that batch, so a replayed batch reproduces the same tables and is
    never applied twice.
    """
    from consultflow.plans import ingest, reports

    spark = stream.sparkSession
    submissions = ingest.submissions_table(spark, f"{root}/submissions")
    summary = _summary_table(spark, root)
    submissions.upsert(responses, FIRST_LOAD)
    if not summary.applied(FIRST_LOAD):
        summary.upsert(reports.consultation_summary(cores, questions, responses).checkpoint(), FIRST_LOAD)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if summary.applied(batch_id):
            return
        valid = DR.ingest(batch).select(*RESPONSE_COLUMNS).checkpoint()
        moved = submissions.near(valid, before=batch_id).join(valid.select("_id"), "_id", "left_semi")
        submissions.upsert(valid, batch_id)
        keys = valid.select(KEY).unionByName(moved.select(KEY)).filter(F.col(KEY).isNotNull())
        touched = keys.select(F.col(KEY).alias("displayName")).distinct().checkpoint()
        touched_cores = cores.join(touched, "displayName", "left_semi")
        merged = submissions.read(before=batch_id + 1)
        own = join_dimension(merged, touched, {KEY: "displayName"}, "left_semi")
        summary.upsert(reports.consultation_summary(touched_cores, questions, own).checkpoint(), batch_id)

    return _start(stream, checkpoint).foreachBatch(apply).start()


def current_summary(spark: SparkSession, root: str) -> DataFrame:
    """The maintained summary, one row per consultation."""
    return _summary_table(spark, root).read()
