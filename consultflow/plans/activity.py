"""When people take part: bursts of submissions, and distinct respondents over any range of days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.functions import columns as C
from consultflow.functions import text as X
from consultflow.operators.joins import join_dimension
from consultflow.plans.common import KEY, utc_day
from consultflow.sources import collections as load
from consultflow.streaming.upserts import UpsertTable

HOUR = dt.timedelta(hours=1)
# Size of a sketch (2 to this power registers): the standard error is 1.04 / 256, a fifth of the 2% that reports allow.
SKETCH_SIZE = 16


def submission_events(responses: DataFrame) -> DataFrame:
    """Consultation key, submission id and time of every row with a key."""
    return responses.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("consultationKey"), C.object_id(F.col("_id")).alias("feedbackId"), "submitted_at"
    )


def submission_bursts(events: DataFrame, gap: dt.timedelta = HOUR) -> DataFrame:
    """Bursts of each consultation: submissions that follow one another by at most ``gap``.

    Submissions within one slot as long as the gap always belong together, so the
    slots are summed up first, and only their first and last times are put in order.
    A consultation with very many submissions has no more slots than others.
    """
    micros = gap // dt.timedelta(microseconds=1)
    slotted = events.withColumn("_slot", F.floor(F.unix_micros("submitted_at") / micros))
    slots = slotted.groupBy("consultationKey", "_slot").agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"))
    order = Window.partitionBy("consultationKey").orderBy("_slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    # A slot that begins a burst gives its first time to all slots up to the next such one.
    begins = F.when(pause.isNull() | (pause > micros), F.col("first"))
    starts = slots.withColumn("_begins", begins).select(
        "consultationKey", "_slot", F.last("_begins", ignorenulls=True).over(order).alias("firstSubmission")
    )
    dated = join_dimension(slotted, starts.checkpoint(), {"consultationKey": "consultationKey", "_slot": "_slot"})
    return dated.groupBy("consultationKey", "firstSubmission").agg(
        F.max("submitted_at").alias("lastSubmission"), F.count_distinct("feedbackId").alias("submissions")
    )


# --- distinct respondents ---------------------------------------------------------


def daily_respondents(responses: DataFrame) -> DataFrame:
    """One row per UTC day of submission: ``day`` and a ``people`` sketch of its respondents' addresses.

    Sketches of several days can be united without looking at a response again.
    """
    address = X.email_key(X.trim_white_space(F.col("user_info.email")))
    return responses.groupBy(utc_day(F.col("submitted_at")).alias("day")).agg(F.hll_sketch_agg(address, SKETCH_SIZE).alias("people"))


def distinct_respondents(summaries: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated number of people with a submission from ``first`` to ``last``."""
    united = summaries.filter(F.col("day").between(first, last)).agg(F.hll_union_agg("people").alias("people"))
    return united.select(F.coalesce(F.hll_sketch_estimate("people"), F.lit(0))).first()[0]


def _united(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_respondents(summaries: DataFrame, ranges: dict[str, int] | None = None) -> DataFrame:
    """Distinct people per day of ``summaries`` and over ranges of days that end with it.

    ``ranges`` maps a column name to its number of days. Sketches over 2, 4, 8 and
    more days are made by doubling. As a union counts nobody twice, any range is that
    of two such sketches that overlap.
    """
    ranges = ranges or {"lastDay": 1, "last30Days": 30, "last365Days": 365}
    given = summaries.select("day", F.lit(True).alias("_given"))
    bounds = summaries.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a IS NOT NULL")
    # Days without submissions have rows, too, as ranges begin on them.
    spans = bounds.select(F.explode(F.sequence("a", "b")).alias("day")).join(summaries, "day", "left").select("day", "people")

    def earlier(days: int) -> DataFrame:
        return spans.select(F.date_add("day", days).alias("day"), F.col("people").alias("_before"))

    length, result = 1, given
    while True:
        spans = spans.checkpoint()
        for name, days in ranges.items():
            if length <= days < 2 * length:
                both = spans.join(earlier(days - length), "day", "left")
                found = both.select("day", F.coalesce(F.hll_sketch_estimate(_united(F.col("people"), F.col("_before"))), F.lit(0)).alias(name))
                result = result.join(found, "day")
        if 2 * length > max(ranges.values()):
            return result.select("day", *ranges)
        spans = spans.join(earlier(length), "day", "left").select("day", _united(F.col("people"), F.col("_before")).alias("people"))
        length *= 2


def activity_table(spark: SparkSession, root: str) -> UpsertTable:
    """The stored summaries of days; a new batch of responses is united with the days it falls on."""
    def united(held: DataFrame, rows: DataFrame) -> DataFrame:
        return held.unionByName(rows).groupBy("day").agg(F.hll_union_agg("people").alias("people"))

    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("people", T.BinaryType())])
    return UpsertTable(spark, root, schema, F.col("day"), united, buckets=16)


def run_activity_job(spark: SparkSession, input_dir: str, target: str) -> str:
    """Add the responses of ``input_dir`` to the summaries at ``target``; the same ones again change nothing."""
    table = activity_table(spark, target)
    table.upsert(daily_respondents(load.responses(spark, input_dir)).checkpoint(), table.next_batch())
    return target
