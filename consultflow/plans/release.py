"""Open data: closed answers published so that no submission stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consultflow.functions import columns as C
from consultflow.functions import text as X
from consultflow.operators.joins import join_dimension
from consultflow.plans.common import KEY, latest, match_consultations
from consultflow.sources import collections as load
from consultflow.sources import storage

# Submissions of a consultation that must share what is shown of each of them.
SHARED_BY = 5
TRAITS = ["country", "userType", "companySize"]
# Which trait is withheld first, second and last.
WITHHELD = ["companySize", "country", "userType"]

RELEASE_SCHEMA = (
    "consultationId string, country string, userType string, companySize string, "
    "answers array<struct<questionId: bigint, answer: string>>"
)


def _trait(value: Column) -> Column:
    cleaned = F.lower(X.trim_white_space(value))
    return F.when(cleaned != "", cleaned).otherwise(F.lit("unknown"))


def _closed_numbers(questions: DataFrame) -> DataFrame:
    """Per consultation key, the questions all of whose rows are marked as not open."""
    closed = F.coalesce(F.lower(X.trim_white_space(F.col("is_open"))) == "false", F.lit(False))
    return (
        questions.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("displayName"), "question_number").agg(F.bool_and(closed).alias("closed"))
        .filter("closed").groupBy("displayName").agg(F.collect_list("question_number").alias("closedNumbers"))
    )


def shown_traits(people: DataFrame, k: int) -> DataFrame:
    """What may be shown of each combination of traits in a consultation.

    A combination of at least ``k`` submissions is shown whole. The rest is pooled
    without company size, then without country, then without respondent type, and
    each pool of ``k`` or more is shown as far as it is known. What remains has no row.
    Only counts per combination are compared here, never submissions.
    """
    groups = people.groupBy("consultationId", *TRAITS).agg(F.count("*").alias("_n")).withColumn(
        "_hidden", F.when(F.col("_n") >= k, 0)
    )
    for hidden in range(1, len(WITHHELD) + 1):
        kept = [t for t in TRAITS if t not in WITHHELD[:hidden]]
        pool = Window.partitionBy("consultationId", *kept)
        left = F.sum(F.when(F.col("_hidden").isNull(), F.col("_n"))).over(pool)
        groups = groups.withColumn("_left", left).withColumn(
            "_hidden", F.when(F.col("_hidden").isNull() & (F.col("_left") >= k), hidden).otherwise(F.col("_hidden"))
        )
    shown = [F.when(F.col("_hidden") <= WITHHELD.index(t), F.col(t)).alias(f"_{t}") for t in TRAITS]
    return groups.filter(F.col("_hidden").isNotNull()).select("consultationId", *TRAITS, *shown)


def open_data_release(cores: DataFrame, responses: DataFrame, questions: DataFrame, k: int = SHARED_BY) -> DataFrame:
    """Closed answers of every latest submission, with as many traits as ``k`` submissions share.

    Open answers and the answer that identifies the respondent are never shown.
    Fewer than ``k`` submissions that are left over in a consultation are left out.
    """
    described = cores.join(_closed_numbers(questions), "displayName", "left")
    user = F.col("user_info")
    told = F.filter(
        "questions_answers_list",
        lambda a: F.array_contains("closedNumbers", a["question_number"]) & ~a["question_number"].eqNullSafe(F.col("caseId")),
    )
    answers = F.transform(told, lambda a: F.struct(a["question_number"].alias("questionId"), a["answer_text"].alias("answer")))
    matched = match_consultations(
        latest(responses), described, F.col("questions_metadata.caseId").alias("caseId"), "closedNumbers"
    )
    people = matched.select(
        "consultationId",
        _trait(C.parse_country(user["countries"])).alias("country"),
        _trait(user["ind_type"]).alias("userType"),
        _trait(user["companySize"]).alias("companySize"),
        F.coalesce(answers, F.array().cast("array<struct<questionId: bigint, answer: string>>")).alias("answers"),
    )
    shown = shown_traits(people, k)
    joined = join_dimension(people, shown, {c: c for c in ("consultationId", *TRAITS)})
    return joined.select("consultationId", *[F.col(f"_{t}").alias(t) for t in TRAITS], "answers")


def run_open_data_job(spark: SparkSession, input_dir: str, target: str) -> str:
    """Replace the published release, as JSON lines."""
    release = open_data_release(load.cores(spark, input_dir), load.responses(spark, input_dir), load.questions(spark, input_dir))
    return storage.replace_output(release, target, fmt="json")
