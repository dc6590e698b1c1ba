"""Reports over the consultation collections.

Every report is a function of DataFrames returning a DataFrame. Aggregations
run with map-side partial aggregation, so a hot consultation key is combined
within each task before the shuffle; windows are only used over
already-aggregated rows (bounded by consultation or question vocabularies).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consultflow.functions import columns as C
from consultflow.functions import text as X
from consultflow.operators.graph import connected_components
from consultflow.operators.joins import bounded_broadcast, join_dimension
from consultflow.operators.unnest import link_groups
from consultflow.sources import collections as load
from consultflow.sources import storage
from consultflow.plans.common import (
    KEY,
    answers,
    consultation_dimension,
    latest,
    match_consultations,
    open_answers,
    question_flags,
    ranked,
    with_share,
    top_k_with_ties,
    utc_day,
    day_after_utc,
    with_normal_text,
)

SENTIMENT_CLASSES = ("positive", "negative", "neutral")


def _elements(array) -> "F.Column":
    """Number of elements, 0 for a null array, whatever the session's ANSI setting."""
    return F.when(array.isNull(), F.lit(0)).otherwise(F.size(array))


# --- counts and groups of the document jobs ----------------------------------


def count_consultations(cores: DataFrame) -> DataFrame:
    """Number of consultation documents, all rows included."""
    return cores.agg(F.count(F.lit(1)).cast("bigint").alias("consultations"))


def consultation_link_groups(cores: DataFrame) -> DataFrame:
    """Consultations unnested by question set and linked question."""
    return link_groups(cores).select("joinId", "consultationId", "type", "questions_metadata", "order", "linkedQuestionId")


def linked_groups_preview(cores: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` groups with a linked question, in a fixed order."""
    return (
        consultation_link_groups(cores)
        .filter(F.col("linkedQuestionId").isNotNull())
        .orderBy(
            F.col("consultationId").asc_nulls_first(),
            F.col("order").asc_nulls_first(),
            F.col("linkedQuestionId").asc_nulls_first(),
            F.col("joinId").asc_nulls_first(),
            F.col("type").asc_nulls_first(),
            F.col("questions_metadata.caseId").asc_nulls_first(),
        )
        .limit(n)
    )


def count_unlinked(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Joined response rows without a linked question, before unnesting.

    Computed as a sum over keys of (responses with the key) x (unlinked groups
    with the key): both sides are aggregated per key first, so the hot key is
    never materialised as a join product.
    """
    unlinked = (
        link_groups(cores)
        .filter(F.col("linkedQuestionId").isNull() & F.col("joinId").isNotNull())
        .groupBy("joinId")
        .agg(F.count(F.lit(1)).alias("groups"))
    )
    per_key = responses.filter(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("joinId")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        per_key.join(bounded_broadcast(unlinked), "joinId")
        .agg(F.sum(F.col("rows") * F.col("groups")).alias("unlinked"))
        .select(F.coalesce(F.col("unlinked"), F.lit(0)).cast("bigint").alias("unlinked"))
    )


# --- submissions: versions, copies, orphans -----------------------------------


def latest_responses(responses: DataFrame) -> DataFrame:
    """Latest version of every submission id; columns as in responses."""
    return latest(responses).drop("feedbackId")


def duplicate_responses(responses: DataFrame) -> DataFrame:
    """(id, modified_at) pairs delivered as more than one identical row."""
    return (
        responses.groupBy(C.object_id(F.col("_id")).alias("feedbackId"), "modified_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def response_versions(responses: DataFrame) -> DataFrame:
    """Version history per submission id and whether its answers changed."""
    versions = responses.select(
        C.object_id(F.col("_id")).alias("feedbackId"), "submitted_at", "modified_at", "questions_answers_list"
    )
    stamped = F.struct(F.col("modified_at"), F.col("questions_answers_list"))
    return (
        versions.groupBy("feedbackId")
        .agg(
            F.count_distinct("modified_at").alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.min("submitted_at").alias("first_submitted"),
            F.max("modified_at").alias("last_modified"),
            F.max(stamped).alias("_last"),
            F.min(stamped).alias("_first"),
        )
        .select(
            "feedbackId",
            "versions",
            "rows",
            "first_submitted",
            "last_modified",
            (~F.col("_last.questions_answers_list").eqNullSafe(F.col("_first.questions_answers_list"))).alias(
                "answers_changed"
            ),
        )
    )


def orphan_responses(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Submissions whose latest version points to no known consultation."""
    keys = cores.filter(F.col("displayName").isNotNull()).select(F.col("displayName").alias(KEY)).distinct()
    latest_rows = latest(responses).select("feedbackId", KEY)
    orphans = join_dimension(latest_rows, keys, {KEY: KEY}, "left_anti")
    copies = responses.groupBy(C.object_id(F.col("_id")).alias("feedbackId")).agg(F.count(F.lit(1)).alias("rows"))
    return orphans.join(copies, "feedbackId").select(
        "feedbackId",
        F.col(KEY).alias("consultationKey"),
        F.when(F.col(KEY).isNull(), F.lit("null_key")).otherwise(F.lit("unknown_key")).alias("reason"),
        "rows",
    )


def consultations_without_responses(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Consultations no submission points to."""
    keys = responses.filter(F.col(KEY).isNotNull()).select(F.col(KEY).alias("displayName")).distinct()
    return cores.join(keys, "displayName", "left_anti").select(
        F.col("name").alias("consultationId"),
        F.col("displayName").alias("alias"),
        F.when(F.col("displayName").isNull(), F.lit("null_key")).otherwise(F.lit("no_responses")).alias("reason"),
    )


def feedback_count_reconciliation(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Stated feedback totals against distinct submissions present."""
    counted = (
        responses.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("displayName"))
        .agg(F.count_distinct(C.object_id(F.col("_id"))).alias("counted"))
    )
    return cores.join(counted, "displayName", "left").select(
        F.col("name").alias("consultationId"),
        F.col("totalFeedbacks").alias("stated"),
        F.coalesce(F.col("counted"), F.lit(0)).cast("bigint").alias("counted"),
        (F.coalesce(F.col("counted"), F.lit(0)) - F.col("totalFeedbacks")).cast("bigint").alias("difference"),
    )


# --- respondents -------------------------------------------------------------


def respondents(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """One respondent record per latest submission and matching consultation.

    The identifying answer (the first answer to the case-id question) is
    lifted onto the record instead of staying on one answer row.
    """
    matched = match_consultations(latest(responses), cores, F.col("questions_metadata.caseId").alias("caseId"))
    user = F.col("user_info")
    first_case_answer = F.get(
        F.filter("questions_answers_list", lambda a: a["question_number"] == F.col("caseId")), 0
    )
    return matched.select(
        "feedbackId",
        "consultationId",
        first_case_answer.getField("answer_text").alias("userId"),
        C.full_name(user.getField("name"), user.getField("surname")).alias("fullName"),
        user.getField("email").alias("email"),
        user.getField("ind_type").alias("userType"),
        user.getField("companySize").alias("companySize"),
        C.parse_country(user.getField("countries")).alias("country"),
        F.col("open_answers_language").alias("language"),
        "submitted_at",
    )


def country_parse_failures(responses: DataFrame) -> DataFrame:
    """Latest submissions whose embedded location yields no country, and why."""
    countries = F.col("user_info.countries")
    return (
        latest(responses)
        .select("feedbackId", countries.alias("countries"), C.country_failure(countries).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _mix(cores: DataFrame, responses: DataFrame, label_name: str, label) -> DataFrame:
    matched = match_consultations(latest(responses), cores)
    counts = matched.groupBy("consultationId", label.alias(label_name)).agg(
        F.count_distinct("feedbackId").alias("submissions")
    )
    return with_share(counts, "submissions", ["consultationId"]).select(
        "consultationId", label_name, "submissions", "share"
    )


def user_type_label():
    return X.label(F.col("user_info.ind_type"))


def country_label():
    return X.label(C.parse_country(F.col("user_info.countries")))


def respondent_type_mix(cores: DataFrame, responses: DataFrame) -> DataFrame:
    return _mix(cores, responses, "userType", user_type_label())


def country_mix(cores: DataFrame, responses: DataFrame) -> DataFrame:
    return _mix(cores, responses, "country", country_label())


def language_mix(cores: DataFrame, responses: DataFrame) -> DataFrame:
    return _mix(cores, responses, "language", X.label(F.col("open_answers_language")))


def respondent_cube(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Submissions for every combination of consultation, type and country.

    ``level`` is Spark's grouping id: a rolled-up dimension adds 4
    (consultation), 2 (type) or 1 (country).
    """
    matched = match_consultations(latest(responses), cores).select(
        "consultationId", user_type_label().alias("userType"), country_label().alias("country"), "feedbackId"
    )
    return matched.cube("consultationId", "userType", "country").agg(
        F.grouping_id().cast("int").alias("level"), F.count_distinct("feedbackId").alias("submissions")
    ).select("consultationId", "userType", "country", "level", "submissions")


def cross_consultation_respondents(responses: DataFrame) -> DataFrame:
    """E-mail addresses that submitted to more than one consultation."""
    rows = latest(responses).select(X.email_key(F.col("user_info.email")).alias("email"), KEY, "feedbackId")
    return (
        rows.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count_distinct(KEY).alias("consultations"), F.count_distinct("feedbackId").alias("submissions"))
        .filter(F.col("consultations") >= 2)
    )


def repeat_respondents(responses: DataFrame) -> DataFrame:
    """E-mail addresses with several submissions to one consultation."""
    rows = latest(responses).select(
        F.col(KEY).alias("consultationKey"),
        X.email_key(F.col("user_info.email")).alias("email"),
        "feedbackId",
        "submitted_at",
    )
    return (
        rows.filter(F.col("consultationKey").isNotNull() & F.col("email").isNotNull())
        .groupBy("consultationKey", "email")
        .agg(
            F.count_distinct("feedbackId").alias("submissions"),
            F.min("submitted_at").alias("firstSubmitted"),
            F.max("submitted_at").alias("lastSubmitted"),
        )
        .filter(F.col("submissions") >= 2)
    )


def approx_distinct_respondents(responses: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct respondent addresses per key.

    Every row and version counts; a key whose rows carry no address gets 0.
    """
    return (
        responses.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("consultationKey"))
        .agg(F.approx_count_distinct(X.email_key(F.col("user_info.email")), relative_sd).alias("respondents"))
    )


def owner_workload(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Consultations owned and distinct submissions received, per owner."""
    owned = (
        cores.select("name", "displayName", F.explode("owners").alias("owner"))
        .withColumn("owner", F.trim("owner"))
        .filter(F.col("owner").isNotNull() & (F.col("owner") != ""))
    )
    consultations = owned.groupBy("owner").agg(F.count_distinct("name").alias("consultations"))
    owner_keys = owned.filter(F.col("displayName").isNotNull()).select("owner", "displayName").distinct()
    submissions_by_key = (
        responses.filter(F.col(KEY).isNotNull())
        .select(F.col(KEY).alias("displayName"), C.object_id(F.col("_id")).alias("feedbackId"))
        .distinct()
    )
    received = (
        join_dimension(submissions_by_key, owner_keys, {"displayName": "displayName"})
        .groupBy("owner")
        .agg(F.count_distinct("feedbackId").alias("submissions"))
    )
    return consultations.join(received, "owner", "left").select(
        "owner", "consultations", F.coalesce(F.col("submissions"), F.lit(0)).cast("bigint").alias("submissions")
    )


def top_consultations(cores: DataFrame, responses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` consultations with most distinct submissions, ties kept."""
    counted = (
        responses.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("displayName"))
        .agg(F.count_distinct(C.object_id(F.col("_id"))).alias("submissions"))
    )
    per_core = cores.join(counted, "displayName", "left").select(
        F.col("name").alias("consultationId"),
        F.col("displayName").alias("alias"),
        F.coalesce(F.col("submissions"), F.lit(0)).cast("bigint").alias("submissions"),
    )
    return top_k_with_ties(per_core, "submissions", k).select("consultationId", "alias", "submissions", "rank")


def daily_submissions(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Daily first submissions per consultation with a running total.

    A submission counts once, on the UTC day of its earliest ``submitted_at``
    and for the key of that earliest row.
    """
    first = (
        responses.groupBy(C.object_id(F.col("_id")).alias("feedbackId"))
        .agg(F.min(F.struct("submitted_at", KEY)).alias("_first"))
        .select("feedbackId", F.col("_first.submitted_at").alias("submitted_at"), F.col(f"_first.{KEY}").alias(KEY))
    )
    matched = match_consultations(first, cores)
    daily = matched.groupBy("consultationId", utc_day(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("submissions")
    )
    running = Window.partitionBy("consultationId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("submissions").over(running).cast("bigint"))


def late_submissions(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Latest submissions received on or after the day after their consultation closed."""
    matched = match_consultations(
        latest(responses), cores, F.col("endDate"), day_after_utc(F.col("endDate")).alias("_closed")
    )
    return matched.filter(F.col("_closed").isNotNull() & (F.col("submitted_at") >= F.col("_closed"))).select(
        "feedbackId",
        "consultationId",
        "endDate",
        "submitted_at",
        ((F.unix_micros("submitted_at") - F.unix_micros("_closed")) / F.lit(3_600_000_000.0)).alias("hours_late"),
    )


def stratified_response_sample(responses: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``n`` latest submissions per consultation, uniformly at random.

    Each submission gets a seeded hash as its random draw and the ``n``
    smallest draws per key are kept, so every subset is equally likely and the
    same seed gives the same sample. The per-key limit is applied before the
    shuffle too, so a hot consultation sends at most ``n`` rows per task.
    """
    rows = latest(responses).filter(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("consultationKey"), "feedbackId", "submitted_at"
    )
    draw = F.xxhash64(F.lit(seed), F.col("feedbackId"))
    order = Window.partitionBy("consultationKey").orderBy(draw, F.col("feedbackId"))
    return rows.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= n).drop("_n")


# --- questions and answers -----------------------------------------------------


def consultation_summary(cores: DataFrame, questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Per consultation: submissions, answers, question mix, respondents, attachments, period."""
    # Answer lists are reduced to counts before versions are compared, so they are not shuffled.
    counted = responses.select(
        "_id", "modified_at", KEY, "submitted_at",
        X.email_key(F.col("user_info.email")).alias("_email"),
        _elements(F.col("questions_answers_list")).alias("_answers"),
        _elements(F.filter("questions_answers_list", lambda a: a["nameAttachment"].isNotNull())).alias("_attachments"),
    )
    submissions = latest(counted).filter(F.col(KEY).isNotNull())
    per_key = submissions.groupBy(F.col(KEY).alias("displayName")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.sum("_answers").alias("answers"),
        F.count_distinct("_email").alias("respondents"),
        F.sum("_attachments").alias("attachments"),
        F.min("submitted_at").alias("firstSubmission"),
        F.max("submitted_at").alias("lastSubmission"),
    )
    mix = (
        question_flags(questions)
        .groupBy(F.col("consultationKey").alias("displayName"))
        .agg(
            F.count_if(F.col("isOpen")).alias("openQuestions"),
            F.count_if(~F.col("isOpen")).alias("closedQuestions"),
        )
    )
    zero = F.lit(0)
    return (
        cores.select("name", "displayName")
        .join(per_key, "displayName", "left")
        .join(mix, "displayName", "left")
        .select(
            F.col("name").alias("consultationId"),
            F.coalesce("submissions", zero).cast("bigint").alias("submissions"),
            F.coalesce("answers", zero).cast("bigint").alias("answers"),
            F.coalesce("openQuestions", zero).cast("bigint").alias("openQuestions"),
            F.coalesce("closedQuestions", zero).cast("bigint").alias("closedQuestions"),
            F.coalesce("respondents", zero).cast("bigint").alias("respondents"),
            F.coalesce("attachments", zero).cast("bigint").alias("attachments"),
            "firstSubmission",
            "lastSubmission",
        )
    )


def question_catalog(cores: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions of each consultation with key, type, set and case-id role."""
    flags = question_flags(questions)
    dim = consultation_dimension(cores, "sets", F.col("questions_metadata.caseId").alias("caseId"))
    joined = join_dimension(flags, dim, {"consultationKey": "_joinKey"})
    number = F.col("questionId")
    containing_sets = F.filter("sets", lambda s: F.array_contains(s["questions"], number))
    return joined.select(
        "consultationId",
        C.question_key(F.col("consultationKey"), number).alias("questionKey"),
        "questionText",
        F.when(F.col("isOpen"), F.lit("open")).otherwise(F.lit("closed")).alias("questionType"),
        F.array_min(F.transform(containing_sets, lambda s: s["order"])).alias("groupId"),
        F.coalesce(number == F.col("caseId"), F.lit(False)).alias("isCaseId"),
    )


def set_coverage_check(cores: DataFrame, questions: DataFrame) -> DataFrame:
    """Consultations whose sets do not list exactly their questions once each."""
    numbers = (
        questions.filter(F.col(KEY).isNotNull())
        .groupBy(F.col(KEY).alias("displayName"))
        .agg(F.collect_set("question_number").alias("_defined"))
    )
    # A set without a question list lists nothing; it must not hide the other sets.
    none = F.array().cast("array<bigint>")
    listed = F.flatten(F.transform("sets", lambda s: F.coalesce(s["questions"], none)))
    checked = (
        cores.filter(F.col("sets").isNotNull())
        .join(numbers, "displayName", "left")
        .select(
            F.col("name").alias("consultationId"),
            F.coalesce(F.col("_defined"), F.array().cast("array<bigint>")).alias("_defined"),
            F.coalesce(listed, F.array().cast("array<bigint>")).alias("_listed"),
        )
    )
    listed_col = F.col("_listed")
    repeated = F.filter(F.array_distinct(listed_col), lambda x: F.size(F.filter(listed_col, lambda y: y == x)) > 1)
    return checked.select(
        "consultationId",
        F.array_sort(F.array_except("_defined", "_listed")).alias("missing"),
        F.array_sort(F.array_except("_listed", "_defined")).alias("unknown"),
        F.array_sort(repeated).alias("repeated"),
    ).filter((F.size("missing") > 0) | (F.size("unknown") > 0) | (F.size("repeated") > 0))


def flag_value_audit(questions: DataFrame) -> DataFrame:
    """Raw open-question flags and how the exact comparison treats them."""
    return questions.groupBy(F.col("is_open").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
        "value",
        "rows",
        C.question_type(F.col("value"), "closed").alias("treatedAs"),
        F.coalesce(F.col("value").isin("true", "false"), F.lit(False)).alias("canonical"),
    )


def _closed_answer_counts(questions: DataFrame, responses: DataFrame) -> DataFrame:
    closed = question_flags(questions).filter(~F.col("isOpen")).select("consultationKey", "questionId")
    rows = answers(latest(responses)).select(
        "consultationKey", F.col("answer.question_number").alias("questionId"), F.col("answer.answer_text").alias("answer")
    )
    picked = join_dimension(rows, closed, {"consultationKey": "consultationKey", "questionId": "questionId"}, "left_semi")
    return picked.groupBy("consultationKey", "questionId", "answer").agg(F.count(F.lit(1)).alias("answers"))


def closed_answer_distribution(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Count and share of every answer option of every closed question."""
    counts = _closed_answer_counts(questions, responses)
    return with_share(counts, "answers", ["consultationKey", "questionId"]).select(
        "consultationKey", "questionId", "answer", "answers", "share"
    )


def top_answers_per_question(questions: DataFrame, responses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent options of every closed question, ties kept."""
    counts = _closed_answer_counts(questions, responses)
    return ranked(counts, ["consultationKey", "questionId"], "answers").filter(F.col("rank") <= k)


def respondent_id_coverage(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Latest submissions per consultation that carry the case-id answer."""
    with_case = cores.filter(F.col("questions_metadata.caseId").isNotNull())
    matched = match_consultations(latest(responses), with_case, F.col("questions_metadata.caseId").alias("caseId"))
    has_case = F.exists(
        "questions_answers_list",
        lambda a: (a["question_number"] == F.col("caseId")) & ~X.is_blank(a["answer_text"]),
    )
    per_core = matched.groupBy("consultationId").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if(F.coalesce(has_case, F.lit(False))).alias("withCaseId")
    )
    return with_case.select(F.col("name").alias("consultationId")).join(per_core, "consultationId", "left").select(
        "consultationId",
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce("withCaseId", F.lit(0)).cast("bigint").alias("withCaseId"),
        F.when(F.coalesce("submissions", F.lit(0)) > 0, F.col("withCaseId") / F.col("submissions")).alias("share"),
    )


def question_answer_rate(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Share of each consultation's latest submissions that answered each question."""
    # Only the numbers of answered questions are shuffled, each once per submission.
    told = F.filter("questions_answers_list", lambda a: ~X.is_blank(a["answer_text"]))
    numbers = F.array_distinct(F.transform(told, lambda a: a["question_number"]))
    reduced = responses.select("_id", "modified_at", F.col(KEY).alias("consultationKey"), numbers.alias("_answered"))
    submissions = latest(reduced).filter(F.col("consultationKey").isNotNull())
    per_key = submissions.groupBy("consultationKey").agg(F.count(F.lit(1)).alias("submissions"))
    answered = (
        submissions.select("consultationKey", F.explode("_answered").alias("questionId"))
        .groupBy("consultationKey", "questionId")
        .agg(F.count(F.lit(1)).alias("answered"))
    )
    keys = question_flags(questions).select("consultationKey", "questionId")
    zero = F.lit(0)
    return (
        keys.join(per_key, "consultationKey", "left")
        .join(answered, ["consultationKey", "questionId"], "left")
        .select(
            "consultationKey",
            "questionId",
            F.coalesce("submissions", zero).cast("bigint").alias("submissions"),
            F.coalesce("answered", zero).cast("bigint").alias("answered"),
            F.when(F.coalesce("submissions", zero) > 0, F.coalesce("answered", zero) / F.col("submissions")).alias(
                "rate"
            ),
        )
    )


def unanswered_questions(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Questions no latest submission of their consultation answered."""
    answered = (
        answers(latest(responses))
        .select("consultationKey", F.col("answer.question_number").alias("questionId"))
        .distinct()
    )
    return question_flags(questions).join(answered, ["consultationKey", "questionId"], "left_anti").select(
        "consultationKey", "questionId", "isOpen"
    )


def answers_without_question(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Answers to question numbers their consultation does not define."""
    defined = question_flags(questions).select("consultationKey", "questionId")
    keys = defined.select("consultationKey").distinct()
    rows = answers(latest(responses)).select(
        "consultationKey", F.col("answer.question_number").alias("questionId"), "feedbackId"
    )
    in_known = join_dimension(rows, keys, {"consultationKey": "consultationKey"}, "left_semi")
    undefined = in_known.join(defined, ["consultationKey", "questionId"], "left_anti")
    return undefined.groupBy("consultationKey", "questionId").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("feedbackId").alias("submissions")
    )


def attachment_manifest(responses: DataFrame) -> DataFrame:
    """Every attached file of the latest submissions with its storage paths."""
    rows = answers(latest(responses)).filter(F.col("answer.nameAttachment").isNotNull())
    files = rows.select(
        "feedbackId",
        F.col("answer.question_number").alias("questionId"),
        F.col("answer.nameAttachment").alias("fileName"),
        "consultationKey",
    ).dropDuplicates(["feedbackId", "questionId", "fileName"])
    key, name = F.col("consultationKey"), F.col("fileName")
    return files.select(
        "feedbackId",
        "questionId",
        "fileName",
        "consultationKey",
        C.attachment_path(key, C.UPLOADED_FILES, name).alias("originalFilePath"),
        C.attachment_path(key, C.EXTRACTED_FILES, name).alias("extractedFilePath"),
        C.attachment_path(key, C.TRANSLATED_FILES, name).alias("englishTextFilePath"),
    )


def answer_facts(responses: DataFrame) -> DataFrame:
    """Flat fact table: one row per answer of each latest submission."""
    rows = answers(latest(responses), F.lower(F.trim(F.col("open_answers_language"))).alias("language"))
    a = F.col("answer")
    return rows.select(
        "feedbackId",
        "position",
        "consultationKey",
        a.getField("question_number").alias("questionId"),
        a.getField("answer_text").alias("answer_text"),
        a.getField("translated_answer").alias("translated_answer"),
        a.getField("source_language").alias("source_language"),
        a.getField("nameAttachment").alias("nameAttachment"),
        a.getField("group").alias("poolId"),
        F.lower(a.getField("main_sentiment_en").getField("type")).alias("sentimentType"),
        a.getField("main_sentiment_en").getField("score").alias("sentimentScore"),
        "language",
        "submitted_at",
    )


def feedbacks_by_question(cores: DataFrame, responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer documents matched to their own question and set.

    Unlike the feedbacks job, an answer is not paired with every question,
    set and link of its consultation: it gets its question's type, the first
    set that lists it and the list of linked questions.
    """
    user = F.col("user_info")
    submissions = responses.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY),
        C.object_id(F.col("_id")).alias("feedbackId"),
        F.col("open_answers_language").alias("language"),
        C.parse_country(user.getField("countries")).alias("country"),
        C.full_name(user.getField("name"), user.getField("surname")).alias("fullName"),
        user.getField("ind_type").alias("userType"),
        user.getField("companySize").alias("companySize"),
        "questions_answers_list",
    )
    matched = match_consultations(
        submissions,
        cores,
        C.consultation_kind(F.col("type")).alias("kind"),
        F.col("questions_metadata.caseId").alias("caseId"),
        "sets",
        F.coalesce(F.transform("links", lambda l: l["parentId"]), F.array().cast("array<bigint>")).alias(
            "linkedQuestionIds"
        ),
    )
    rows = matched.select("*", F.explode("questions_answers_list").alias("answer")).drop("questions_answers_list")
    open_keys = (
        question_flags(questions)
        .filter("isOpen")
        .select(F.col("consultationKey").alias(KEY), "questionId", F.lit(True).alias("_open"))
    )
    rows = rows.withColumn("questionId", F.col("answer.question_number"))
    typed = join_dimension(rows, open_keys, {KEY: KEY, "questionId": "questionId"}, "left")
    number = F.col("questionId")
    containing_sets = F.filter("sets", lambda s: F.array_contains(s["questions"], number))
    a = F.col("answer")
    user_id = C.respondent_id(F.col("caseId"), number, a.getField("answer_text"))
    return typed.select(
        "consultationId",
        "feedbackId",
        "questionId",
        F.array_min(F.transform(containing_sets, lambda s: s["order"])).alias("groupId"),
        F.when(F.col("_open"), F.lit("open")).otherwise(F.lit("closed")).alias("questionType"),
        a.getField("answer_text").alias("answer_text"),
        "language",
        a.getField("translated_answer").alias("englishText"),
        "country",
        a.getField("group").alias("poolId"),
        "kind",
        "linkedQuestionIds",
        F.struct(
            user_id.alias("id"),
            F.col("fullName").alias("name"),
            F.col("userType").alias("type"),
            F.col("companySize").alias("companySize"),
        ).alias("user"),
        C.attachments_struct(F.col(KEY), a).alias("attachments"),
    )


def consultation_documents(cores: DataFrame, questions: DataFrame, responses: DataFrame) -> DataFrame:
    """One nested document per consultation: sets, their questions and answer counts.

    Question texts, types and answer counts are gathered per consultation
    into small maps (bounded by the questionnaire, not by the submissions),
    so the documents are built row by row with higher-order functions.
    """
    info = question_flags(questions).groupBy(F.col("consultationKey").alias("displayName")).agg(
        F.map_from_entries(
            F.collect_list(F.struct("questionId", F.struct("questionText", "isOpen")))
        ).alias("_info")
    )
    counts = (
        answers(latest(responses))
        .filter(F.col("consultationKey").isNotNull() & F.col("answer.question_number").isNotNull())
        .groupBy(F.col("consultationKey").alias("displayName"), F.col("answer.question_number").alias("n"))
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("displayName")
        .agg(F.map_from_entries(F.collect_list(F.struct("n", "c"))).alias("_counts"))
    )
    joined = cores.join(info, "displayName", "left").join(counts, "displayName", "left")
    key = F.col("displayName")

    def question(number):
        found = F.try_element_at(F.col("_info"), number)
        return F.struct(
            C.question_key(key, number).alias("id"),
            found.getField("questionText").alias("text"),
            F.when(F.coalesce(found.getField("isOpen"), F.lit(False)), F.lit("open")).otherwise(F.lit("close")).alias(
                "type"
            ),
            F.coalesce(F.try_element_at(F.col("_counts"), number), F.lit(0)).cast("bigint").alias("answers"),
        )

    ordered_sets = F.array_sort(
        F.coalesce(F.col("sets"), F.array().cast("array<struct<order:bigint,questions:array<bigint>>>")),
        lambda x, y: F.when(x["order"] < y["order"], -1).when(x["order"] > y["order"], 1).otherwise(0),
    )
    groups = F.transform(
        ordered_sets,
        lambda s: F.struct(
            s["order"].alias("id"),
            F.transform(F.coalesce(s["questions"], F.array().cast("array<bigint>")), question).alias("questions"),
        ),
    )
    return joined.select(
        F.col("name").alias("consultationId"),
        F.col("displayName").alias("alias"),
        "title",
        C.consultation_kind(F.col("type")).alias("kind"),
        F.coalesce(F.col("owners"), F.array().cast("array<string>")).alias("authors"),
        groups.alias("groups"),
    )


# --- sentiment, translation, lengths ------------------------------------------


def _sentiment_profile(rows: DataFrame, keys: list) -> DataFrame:
    sentiment = F.col("answer.main_sentiment_en")
    kind = F.lower(F.trim(sentiment.getField("type")))
    labelled = sentiment.getField("type").isNotNull()
    counts = [F.count_if(labelled & (kind == c)).alias(c) for c in SENTIMENT_CLASSES]
    profile = rows.groupBy(*keys).agg(
        F.count_if(labelled).alias("labelled"),
        *counts,
        F.avg(F.when(labelled, sentiment.getField("score"))).alias("meanScore"),
    )
    other = F.col("labelled") - F.col("positive") - F.col("negative") - F.col("neutral")
    return profile.filter(F.col("labelled") > 0).select(
        *keys, "labelled", "positive", "negative", "neutral", other.alias("other"), "meanScore"
    )


def sentiment_by_question(responses: DataFrame) -> DataFrame:
    """Labelled answers per sentiment class and mean score, per question."""
    rows = answers(latest(responses)).filter(F.col("consultationKey").isNotNull())
    rows = rows.withColumn("questionId", F.col("answer.question_number"))
    return _sentiment_profile(rows, ["consultationKey", "questionId"])


def sentiment_by_respondent_type(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Labelled answers per sentiment class and mean score, per consultation and respondent type."""
    matched = match_consultations(latest(responses), cores)
    rows = matched.select(
        "consultationId", user_type_label().alias("userType"), F.explode("questions_answers_list").alias("answer")
    )
    return _sentiment_profile(rows, ["consultationId", "userType"])


def translation_coverage(questions: DataFrame, responses: DataFrame) -> DataFrame:
    """Share of open answers with an English translation, per key and source language."""
    rows = open_answers(responses, questions)
    return (
        rows.groupBy("consultationKey", X.label(F.col("answer.source_language")).alias("sourceLanguage"))
        .agg(
            F.count(F.lit(1)).alias("openAnswers"),
            F.count_if(~X.is_blank(F.col("answer.translated_answer"))).alias("translated"),
        )
        .withColumn("share", F.col("translated") / F.col("openAnswers"))
    )


def answer_length_quantiles(questions: DataFrame, responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of open-answer length per question.

    Lengths are code points of the trimmed NFC text. ``percentile_approx``
    keeps a mergeable sketch per question, so a hot question is summarised in
    parallel; the rank error is at most 1 / ``accuracy`` of the answers.
    """
    rows = open_answers(responses, questions).filter(F.col("consultationKey").isNotNull())
    length = F.coalesce(F.char_length(X.trim_white_space(X.nfc(F.col("answer.answer_text")))), F.lit(0))
    q = rows.groupBy("consultationKey", "questionId").agg(
        F.count(F.lit(1)).alias("answers"),
        F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "consultationKey",
        "questionId",
        "answers",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# --- precomputed analytics ----------------------------------------------------


def keyword_rollup(totals: DataFrame) -> DataFrame:
    """Precomputed keywords rolled up per consultation, with weight and rank."""
    rows = totals.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("consultationKey"),
        "question_number",
        F.explode("total_answers.main_keywords_en").alias("kw"),
    )
    rows = rows.withColumn("lemma", F.lower(F.trim(F.col("kw.lemmatized")))).filter(
        F.col("lemma").isNotNull() & (F.col("lemma") != "")
    )
    rolled = rows.groupBy("consultationKey", "lemma").agg(
        F.sum(F.coalesce(F.col("kw.lemma_count"), F.lit(0))).cast("bigint").alias("total"),
        F.count_distinct("question_number").alias("questions"),
    )
    return ranked(rolled, ["consultationKey"], "total")


def top_keywords(totals: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most weighted keywords over all consultations, ties kept."""
    rows = totals.select(F.col(KEY).alias("consultationKey"), F.explode("total_answers.main_keywords_en").alias("kw"))
    rows = rows.withColumn("lemma", F.lower(F.trim(F.col("kw.lemmatized")))).filter(
        F.col("lemma").isNotNull() & (F.col("lemma") != "")
    )
    rolled = rows.groupBy("lemma").agg(
        F.sum(F.coalesce(F.col("kw.lemma_count"), F.lit(0))).cast("bigint").alias("total"),
        F.count_distinct("consultationKey").alias("consultations"),
    )
    return top_k_with_ties(rolled, "total", k).select("lemma", "total", "consultations", "rank")


def related_consultations(totals: DataFrame, k: int = 5, block: int = 2000) -> DataFrame:
    """The ``k`` consultations closest to each one, by the cosine of their TF-IDF keyword weights.

    Nearly all consultations share some keyword, so their pairs are never
    written out. The consultations are dealt into blocks of about ``block``;
    a task compares two blocks and passes on only the ``k`` closest partners.
    """
    rolled = keyword_rollup(totals).select("consultationKey", "lemma", "total").checkpoint()
    n = rolled.agg(F.count_distinct("consultationKey")).first()[0]
    spread = rolled.groupBy("lemma").agg(F.count("*").alias("df"))
    weighted = rolled.join(spread, "lemma").withColumn("w", F.col("total") * F.log(F.lit(n) / F.col("df"))).filter("w > 0")
    length = weighted.groupBy("consultationKey").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    blocks = -(-n // block) or 1
    vectors = weighted.join(length, "consultationKey").select(
        "consultationKey", "lemma", (F.col("w") / F.col("length")).alias("w"),
        F.pmod(F.xxhash64("consultationKey"), F.lit(blocks)).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"),
    ).checkpoint()

    def closest(ours: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        (row, a), (column, b) = (pd.factorize(side["consultationKey"], sort=True) for side in (ours, theirs))
        similarity = np.zeros((len(a), len(b)))
        w, v, places = ours["w"].to_numpy(), theirs["w"].to_numpy(), theirs.groupby("lemma").indices
        for lemma, mine in ours.groupby("lemma").indices.items():
            at = places.get(lemma)
            if at is not None:
                similarity[np.ix_(row[mine], column[at])] += np.outer(w[mine], v[at])
        similarity[np.asarray(a)[:, None] == np.asarray(b)[None, :]] = 0
        best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({
            "consultationKey": np.repeat(np.asarray(a), best.shape[1]), "relatedKey": np.asarray(b)[best.ravel()],
            "similarity": np.take_along_axis(similarity, best, 1).ravel(),
        })
        return found[found["similarity"] > 0]

    # The vectors are small for the work they give, so the number of tasks is set, not left to their size.
    tasks = min(blocks * blocks, 8 * totals.sparkSession.sparkContext.defaultParallelism)
    partners = vectors.select("consultationKey", "lemma", "w", F.col("other").alias("own"), F.col("own").alias("other"))
    ours, theirs = (side.repartition(tasks, "own", "other").groupBy("own", "other") for side in (vectors, partners))
    pairs = ours.cogroup(theirs).applyInPandas(closest, "consultationKey string, relatedKey string, similarity double")
    order = Window.partitionBy("consultationKey").orderBy(F.col("similarity").desc(), "relatedKey")
    return pairs.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)


def entity_rollup(totals: DataFrame) -> DataFrame:
    """Precomputed named entities per consultation: mentions and scores."""
    rows = totals.filter(F.col(KEY).isNotNull()).select(
        F.col(KEY).alias("consultationKey"), F.explode("total_answers.main_entities_en").alias("e")
    )
    rows = rows.withColumn("entity", X.trim_white_space(X.nfc(F.col("e.text")))).filter(
        F.col("entity").isNotNull() & (F.col("entity") != "")
    )
    return rows.groupBy("consultationKey", "entity", F.col("e.type").alias("type")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.max("e.score").alias("maxScore"),
        F.avg("e.score").alias("meanScore"),
    )


# --- campaigns -----------------------------------------------------------------


def campaign_answers(questions: DataFrame, responses: DataFrame, m: int = 10) -> DataFrame:
    """Open-answer texts sent by at least ``m`` submissions of one consultation."""
    rows = with_normal_text(open_answers(responses, questions).filter(F.col("consultationKey").isNotNull()))
    return (
        rows.groupBy("consultationKey", "text")
        .agg(
            F.count_distinct("feedbackId").alias("submissions"),
            F.count(F.lit(1)).alias("answers"),
            F.min("submitted_at").alias("firstSeen"),
        )
        .filter(F.col("submissions") >= m)
    )


def approx_top_answers(questions: DataFrame, responses: DataFrame, support: float = 0.001) -> DataFrame:
    """Open-answer texts repeated most often over all consultations.

    Reports every text carried by at least ``support`` of all open answers,
    with its count. Counting is exact, with map-side partial aggregation,
    which satisfies any heavy-hitter error bound.
    """
    rows = with_normal_text(open_answers(responses, questions))
    # Checkpointed so the total and the filter both read the aggregated counts
    # instead of recomputing the dedup and normalisation pipeline twice.
    counts = rows.groupBy("text").agg(F.count(F.lit(1)).alias("approxCount")).checkpoint()
    total = counts.agg(F.sum("approxCount")).collect()[0][0] or 0
    return counts.filter(F.col("approxCount") >= F.lit(total * support)).select("text", "approxCount")


# --- consultation families --------------------------------------------------------


def linked_consultation_components(cores: DataFrame) -> DataFrame:
    """Families of consultations connected through shared linked parent questions.

    The graph is bipartite (consultation - parent question), so a parent
    shared by many consultations adds one edge per consultation rather than
    an edge per pair. Parents carry no label; a family is named by its
    smallest consultation id.
    """
    links = cores.select("name", F.explode(F.col("links").getField("parentId")).alias("parent")).filter(
        F.col("parent").isNotNull()
    )
    consultation = F.concat(F.lit("c:"), F.col("name"))
    parent = F.concat(F.lit("p:"), F.col("parent").cast("string"))
    edges = links.select(consultation.alias("src"), parent.alias("dst"))
    labels = cores.select(consultation.alias("node"), F.col("name").alias("label")).unionByName(
        links.select(parent.alias("node"), F.lit(None).cast("string").alias("label")).distinct()
    )
    components = connected_components(edges, labels).filter(F.col("node").startswith("c:"))
    members = components.select(F.expr("substring(node, 3)").alias("consultationId"), F.col("label").alias("component"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").filter(F.col("size") >= 2).select("consultationId", "component", "size")


def data_quality_summary(cores: DataFrame, responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Row counts of every known defect of the collections, 0 when absent."""
    keys = cores.filter(F.col("displayName").isNotNull()).select(F.col("displayName").alias("_known")).distinct()
    key = F.col(KEY)
    countries = F.col("user_info.countries")
    marked = responses.join(bounded_broadcast(keys), key == F.col("_known"), "left")
    per_row = marked.agg(
        F.count_if(key.isNull()).alias("responses_null_key"),
        F.count_if(key.isNotNull() & F.col("_known").isNull()).alias("responses_unknown_key"),
        F.count_if(F.col("questions_answers_list").isNull()).alias("responses_null_answers"),
        F.count_if(F.array_size("questions_answers_list") == 0).alias("responses_empty_answers"),
        F.count_if(countries.isNotNull() & C.parse_country(countries).isNull()).alias("responses_bad_countries"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # A version is told apart by its id, its instant and a hash of its contents, so documents are not shuffled.
    content = F.struct("_id", "modified_at", F.xxhash64(*responses.columns).alias("content"))
    exact_repeats = responses.agg((F.count(F.lit(1)) - F.count_distinct(content)).alias("responses_exact_repeats"))
    superseded = responses.groupBy(C.object_id(F.col("_id")).alias("_oid"), "modified_at").agg(
        F.lit(1).alias("_v")
    ).agg((F.count(F.lit(1)) - F.count_distinct("_oid")).alias("responses_superseded"))
    question_counts = questions.agg(
        F.count_if(F.col(KEY).isNull()).alias("questions_null_key"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*questions.columns))).alias("questions_exact_repeats"),
        F.count_if(~F.coalesce(F.col("is_open").isin("true", "false"), F.lit(False))).alias(
            "questions_noncanonical_flag"
        ),
    )
    core_counts = cores.agg(
        F.count_if(F.col("displayName").isNull()).alias("cores_null_key"),
        F.count_if(F.col("links").isNull()).alias("cores_null_links"),
    )
    parts = [per_row.drop("_rows"), exact_repeats, superseded, question_counts, core_counts]
    result = None
    for part in parts:
        rows = part.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in part.columns])
            ).alias("c")
        ).select("c.check", "c.rows")
        result = rows if result is None else result.unionByName(rows)
    order = [
        "responses_null_key", "responses_unknown_key", "responses_null_answers", "responses_empty_answers",
        "responses_exact_repeats", "responses_superseded", "responses_bad_countries", "questions_null_key",
        "questions_exact_repeats", "questions_noncanonical_flag", "cores_null_key", "cores_null_links",
    ]
    return result.select("check", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")).filter(
        F.col("check").isin(*order)
    )


# --- written tables -------------------------------------------------------------------


def run_latest_responses_job(spark, input_dir: str, target: str) -> str:
    """Replace the deduplicated submissions table, in Parquet.

    Reports over many loads can read this table instead of deduplicating the
    raw submissions again; running the job on its own output changes nothing.
    """
    return storage.replace_output(latest_responses(load.responses(spark, input_dir)), target)


def run_answer_facts_job(spark, input_dir: str, target: str) -> str:
    """Replace the answer fact table, in Parquet."""
    return storage.replace_output(answer_facts(load.responses(spark, input_dir)), target)
