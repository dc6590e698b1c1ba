"""One run per building block of the document jobs, over whole collections.

Each function takes a session and the folder of collection tables and
returns a DataFrame that exercises a single operator (a scan, sink,
projection, generator, join, expression or struct builder) on all rows, so
every operator can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultflow.functions import columns as C
from consultflow.operators import unnest
from consultflow.operators.joins import join_dimension
from consultflow.plans import reports
from consultflow.sources import collections as load
from consultflow.sources import schemas, storage

KEY = "public_consultation_id"


def _scratch(spark: SparkSession, base_dir: str, name: str, tables: tuple[str, ...]) -> str:
    """Working folder that a later run over the same tables finds again."""
    inputs = [load.table_path(base_dir, t) for t in tables]
    return storage.work_dir(spark, "operators", name, storage.fingerprint(spark, inputs))


def _fresh(spark: SparkSession, name: str) -> str:
    return storage.work_dir(spark, "operators", name)


# --- scans and sinks ---------------------------------------------------------------


def json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions written as JSON lines and scanned back with the declared schema."""
    path = storage.write_snapshot(load.responses(spark, base_dir), _fresh(spark, "json_scan"), fmt="json")
    return load.read_json_lines(spark, path, schemas.RESPONSES)


def json_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consultations written as JSON lines (null fields omitted) and read back."""
    path = storage.write_snapshot(load.cores(spark, base_dir), _fresh(spark, "json_sink"), fmt="json")
    return load.read_json_lines(spark, path, schemas.CORES)


def json_sink_single_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions written as JSON lines in place of what an earlier run left, and read back.

    All tasks write; a single file is an option of ``storage.replace_output``.
    """
    target = _scratch(spark, base_dir, "json_sink_replacing", ("questions",))
    return load.read_json_lines(spark, storage.replace_output(load.questions(spark, base_dir), target, fmt="json"), schemas.QUESTIONS)


def parquet_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Question summaries written as Parquet and read back."""
    return spark.read.parquet(storage.write_snapshot(load.question_totals(spark, base_dir), _fresh(spark, "parquet_sink")))


def stage_and_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions joined to consultation groups, staged once and resumed from the stage."""
    from consultflow.plans import staged

    root = _scratch(spark, base_dir, "stage_and_resume_nested", ("cores", "responses"))
    stage = staged.ensure_stage(
        spark, lambda: staged.groups_join(load.cores(spark, base_dir), load.responses(spark, base_dir)), root
    )
    return unnest.explode_product(stage, {"order": F.col("orders"), "linkedQuestionId": F.col("parents")}).drop("orders", "parents")


# --- projections and filters -----------------------------------------------------------


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).select(
        F.col("displayName").alias("joinId"), F.col("name").alias("consultationId"), "questions_metadata"
    )


def nested_field(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.responses(spark, base_dir).select(
        F.col("user_info.name").alias("name"), F.col("user_info.email").alias("email"),
        F.col("user_info.ind_type").alias("userType"),
    )


def object_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.responses(spark, base_dir).select(C.object_id(F.col("_id")).alias("feedbackId"))


def array_field(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).select(
        "name", F.col("sets.order").alias("orders"), F.col("sets.questions").alias("questions")
    )


def derive_column(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).select("name", "type").withColumns(
        {"consultationId": F.col("name"), "kind": C.consultation_kind(F.col("type"))}
    )


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).drop("sets", "links", "no_such_column")


def filter_empty_array(spark: SparkSession, base_dir: str) -> DataFrame:
    return unnest.filter_empty_array(load.cores(spark, base_dir), "links").select("name", "displayName", "links")


def filter_linked(spark: SparkSession, base_dir: str) -> DataFrame:
    return unnest.filter_not_null(reports.consultation_link_groups(load.cores(spark, base_dir)), "linkedQuestionId")


def filter_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions of the first consultation by name."""
    cores = load.cores(spark, base_dir)
    first = cores.filter(F.col("displayName").isNotNull()).orderBy("name").select("displayName").first()
    key = first[0] if first else ""
    return unnest.filter_by_key(load.responses(spark, base_dir), KEY, key)


# --- generators -----------------------------------------------------------------------


def explode_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = unnest.explode_answers(load.responses(spark, base_dir))
    return rows.select(C.object_id(F.col("_id")).alias("feedbackId"), "answer.*")


def explode_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    return unnest.explode_owners(load.cores(spark, base_dir)).select("name", "owner")


def explode_set_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return unnest.explode_set_order(load.cores(spark, base_dir)).select("name", "order", "sets")


def explode_product(spark: SparkSession, base_dir: str) -> DataFrame:
    cores = load.cores(spark, base_dir)
    rows = unnest.explode_product(
        cores, {"owner": F.col("owners"), "order": F.col("sets").getField("order"), "link": F.col("links")}
    )
    return rows.select("name", "owner", "order", F.col("link.parentId").alias("linkedQuestionId"))


def explode_keep_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.consultation_link_groups(load.cores(spark, base_dir))


# --- joins ------------------------------------------------------------------------------


def _consultation_dim(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).filter(F.col("displayName").isNotNull()).select(
        F.col("displayName").alias("joinId"), F.col("name").alias("consultationId")
    )


def join_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = load.responses(spark, base_dir).select(KEY, C.object_id(F.col("_id")).alias("feedbackId"))
    dim = _consultation_dim(spark, base_dir)
    return responses.join(dim, responses[KEY] == dim["joinId"], "inner").drop("joinId")


def join_broadcast(spark: SparkSession, base_dir: str) -> DataFrame:
    responses = load.responses(spark, base_dir).select(KEY, C.object_id(F.col("_id")).alias("feedbackId"))
    dim = _consultation_dim(spark, base_dir)
    return join_dimension(responses, dim, {KEY: "joinId"}).drop("joinId")


def join_many_to_many(spark: SparkSession, base_dir: str) -> DataFrame:
    totals = load.question_totals(spark, base_dir).select(F.col(KEY).alias("summaryKey"), "question_number")
    questions = load.questions(spark, base_dir).select(
        F.col(KEY).alias("questionKey"), F.col("question_number").alias("number"), "is_open"
    )
    return totals.join(questions, totals["summaryKey"] == questions["questionKey"]).drop("questionKey")


def join_three_way(spark: SparkSession, base_dir: str) -> DataFrame:
    dim = _consultation_dim(spark, base_dir)
    responses = load.responses(spark, base_dir).select(KEY, C.object_id(F.col("_id")).alias("feedbackId"))
    questions = load.questions(spark, base_dir).select(F.col(KEY).alias("questionKey"), "question_number")
    first = join_dimension(responses, dim, {KEY: "joinId"})
    return join_dimension(first, questions, {"joinId": "questionKey"}).drop("questionKey")


def join_four_way(spark: SparkSession, base_dir: str) -> DataFrame:
    left = join_broadcast(spark, base_dir)
    right = join_many_to_many(spark, base_dir)
    return join_dimension(left, right, {KEY: "summaryKey"}).drop("summaryKey")


# --- counts, previews, partitioning, union -------------------------------------------------


def count_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.count_consultations(load.cores(spark, base_dir))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.linked_groups_preview(load.cores(spark, base_dir))


def repartition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consultation groups with all rows of a consultation in one partition; contents unchanged."""
    return reports.consultation_link_groups(load.cores(spark, base_dir)).repartition("consultationId")


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return unnest.link_groups_by_union(load.cores(spark, base_dir))


# --- scalar expressions ----------------------------------------------------------------------


def consultation_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).select("name", "type", C.consultation_kind(F.col("type")).alias("kind"))


def question_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.questions(spark, base_dir).select(
        KEY, "question_number", "is_open",
        C.question_type(F.col("is_open"), "closed").alias("questionType"),
        C.question_type(F.col("is_open"), "close").alias("groupQuestionType"),
    )


def group_type(spark: SparkSession, base_dir: str) -> DataFrame:
    cores = load.cores(spark, base_dir).select(F.col("displayName").alias("k"), "name", "sets")
    questions = load.questions(spark, base_dir).select(F.col(KEY).alias("k"), "question_number", "is_open")
    return cores.join(questions, "k").select(
        "name", "question_number", C.group_type(F.col("sets"), F.col("is_open")).alias("groupType")
    )


def respondent_id(spark: SparkSession, base_dir: str) -> DataFrame:
    from consultflow.plans import documents

    return documents.users_from(spark, base_dir).select("feedbackId", "consultationId", "userId")


def full_name(spark: SparkSession, base_dir: str) -> DataFrame:
    user = F.col("user_info")
    return load.responses(spark, base_dir).select(
        C.object_id(F.col("_id")).alias("feedbackId"),
        C.full_name(user.getField("name"), user.getField("surname")).alias("name"),
    )


def question_key(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = unnest.explode_answers(load.responses(spark, base_dir))
    return rows.select(KEY, C.question_key(F.col(KEY), F.col("answer.question_number")).alias("questionId"))


def attachment_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.attachment_manifest(load.responses(spark, base_dir))


def parse_country(spark: SparkSession, base_dir: str) -> DataFrame:
    countries = F.col("user_info.countries")
    return load.responses(spark, base_dir).select(
        C.object_id(F.col("_id")).alias("feedbackId"), countries.alias("countries"),
        C.parse_country(countries).alias("country"),
    )


def array_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).select(
        "name", F.array_size("links").alias("links"), F.array_size("sets").alias("sets"),
        F.array_size("owners").alias("owners"),
    )


def literals(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).select(
        "name", F.lit("question_number").alias("order"), C.lit_null("bigint").alias("linkedQuestionId")
    )


# --- struct builders ----------------------------------------------------------------------------


def author_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    return unnest.explode_owners(load.cores(spark, base_dir)).select(
        "name", C.author_struct(F.col("owner")).alias("author")
    )


def audit_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    return load.cores(spark, base_dir).select("name", C.audit_struct().alias("audit"))


def user_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    """User document of every answer; its id is set on the answer that identifies the respondent."""
    dim = load.cores(spark, base_dir).filter(F.col("displayName").isNotNull()).select(
        F.col("displayName").alias("joinId"), F.col("questions_metadata.caseId").alias("caseId")
    )
    rows = join_dimension(unnest.explode_answers(load.responses(spark, base_dir)), dim, {KEY: "joinId"})
    user_id = C.respondent_id(F.col("caseId"), F.col("answer.question_number"), F.col("answer.answer_text"))
    return rows.select(
        C.object_id(F.col("_id")).alias("feedbackId"), F.col("answer.question_number").alias("questionId"),
        C.user_struct(user_id, F.col("user_info")).alias("user"),
    )


def attachments_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = unnest.explode_answers(load.responses(spark, base_dir))
    return rows.select(
        C.object_id(F.col("_id")).alias("feedbackId"), C.attachments_struct(F.col(KEY), F.col("answer")).alias("attachments")
    )


def groups_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    from consultflow.plans import documents

    return documents.consultations_from(spark, base_dir).select("consultationId", "groups")


def open_question_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    from consultflow.plans import documents

    return documents.analytics_from(spark, base_dir).select("consultationId", "questionId", "openQueStats")
