"""The four document jobs: users, feedbacks, consultations and analytics.

Each pairs submissions with the per-consultation dimensions on the
consultation key and unnests the arrays, so the documents are
per-consultation products of answers, sets, links, owners, questions and
question summaries (bag semantics: repeated input rows repeat outputs).

Plan shape, chosen for scale: the dimension has one row per consultation, with
its sets, links, owners, questions and summaries still in arrays, and so grows
with their sum instead of their product. It is joined to whole submissions, and
only then are all arrays unnested, right before the documents are written: the
product is never shuffled, sorted or broadcast. The submissions are dealt to the
tasks by the number of documents they give, so no consultation keeps one task busy
after all others have ended.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consultflow.functions import columns as C
from consultflow.operators.joins import fits_broadcast, join_dimension
from consultflow.operators.unnest import explode_product
from consultflow.sources import collections, storage


# Tasks for each core that build documents, and the documents of one task where
# that makes more tasks: many small tasks keep all cores busy to the end.
TASKS_PER_CORE = 8
DOCUMENTS_PER_TASK = 2_000_000
# Parts that a task takes. More parts even out the tasks; fewer keep neighbours together.
PARTS_PER_TASK = 4


def _submissions(responses: DataFrame, members: dict[str, str], *extra: Column) -> DataFrame:
    """Submissions keyed by consultation, with ``members`` (name: field) of their ``answers``."""
    def chosen(answer: Column) -> Column:
        return F.struct(*[answer.getField(field).alias(name) for name, field in members.items()])

    return responses.filter(F.col("public_consultation_id").isNotNull()).select(
        F.col("public_consultation_id").alias("key"),
        C.object_id(F.col("_id")).alias("feedbackId"),
        *extra,
        F.transform("questions_answers_list", chosen).alias("answers"),
    )


def _combinations(rows: DataFrame, arrays: list[str]) -> Column:
    """Number of combinations of the elements of those ``arrays`` that ``rows`` has."""
    sizes = [F.coalesce(F.array_size(name), F.lit(0)).cast("double") for name in arrays if name in rows.columns]
    return reduce(Column.__mul__, sizes, F.lit(1.0))


def with_consultation(submissions: DataFrame, dimension: DataFrame, of: str, arrays: list[str]) -> DataFrame:
    """Submissions with the row of their consultation, in tasks that give about equally many documents.

    ``of`` is the consultation key of ``dimension``. A submission gives one document
    for each combination of the elements of ``arrays``, which are columns of either
    side. One consultation can give a thousand times the documents of another from as
    many submissions, so each is cut into parts by its documents. The submissions of
    a part stay in one task: neighbouring documents repeat most of their values,
    which keeps the written files small. Submissions without documents are left out.
    """
    own = submissions.groupBy(F.col("key").alias("_counted")).agg(F.sum(_combinations(submissions, arrays)).alias("_own"))
    shared = dimension.groupBy(F.col(of).alias("_with")).agg(F.sum(_combinations(dimension, arrays)).alias("_shared"))
    documents = own.join(shared, F.col("_counted") == F.col("_with")).select("_counted", (F.col("_own") * F.col("_shared")).alias("_n"))
    documents = documents.filter("_n > 0").checkpoint()
    total = documents.agg(F.sum("_n")).first()[0] or 1.0
    tasks = max(TASKS_PER_CORE * submissions.sparkSession.sparkContext.defaultParallelism, ceil(total / DOCUMENTS_PER_TASK))
    parts = documents.select("_counted", F.ceil(F.col("_n") * (PARTS_PER_TASK * tasks / total)).cast("int").alias("_parts"))

    part = F.pmod(F.xxhash64("feedbackId"), F.col("_parts")).cast("int")
    dealt = join_dimension(submissions, parts, {"key": "_counted"}).withColumn("_part", part).drop("_counted", "_parts")
    dealt = dealt.repartition(tasks, "key", "_part")
    if fits_broadcast(dimension):
        return dealt.join(F.broadcast(dimension), F.col("key") == F.col(of)).drop("_part")
    repeated = dimension.join(parts, F.col(of) == F.col("_counted")).withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    repeated = repeated.drop("_counted", "_parts").repartition(tasks, of, "_copy")
    return dealt.join(repeated, (F.col("key") == F.col(of)) & (F.col("_part") == F.col("_copy"))).drop("_part", "_copy")


def _listed(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """One row per consultation key ``_of`` with the ``value`` of all its rows."""
    keyed = rows.filter(F.col("public_consultation_id").isNotNull())
    return keyed.groupBy(F.col("public_consultation_id").alias("_of")).agg(F.collect_list(value).alias(name))


# --- users -------------------------------------------------------------------

USERS_SCHEMA = (
    "userId string, name string, email string, country string, "
    "consultationId string, feedbackId string, userType string"
)


def users(cores: DataFrame, responses: DataFrame) -> DataFrame:
    """Respondent details, one row per answer of every matched submission.

    ``userId`` is set only on the answer whose question number is the
    consultation's case id; the respondent's other answer rows keep a null id.
    """
    dim = cores.filter(F.col("displayName").isNotNull()).select(
        F.col("displayName").alias("joinId"),
        F.col("name").alias("consultationId"),
        F.col("questions_metadata").getField("caseId").alias("caseId"),
    )
    facts = responses.filter(F.col("public_consultation_id").isNotNull()).select(
        F.col("public_consultation_id").alias("key"),
        C.object_id(F.col("_id")).alias("feedbackId"),
        F.col("user_info").getField("name").alias("name"),
        F.col("user_info").getField("email").alias("email"),
        C.parse_country(F.col("user_info").getField("countries")).alias("country"),
        F.col("user_info").getField("ind_type").alias("userType"),
        F.col("questions_answers_list"),
    )
    joined = join_dimension(facts, dim, {"key": "joinId"})
    return joined.select(
        "consultationId", "caseId", "feedbackId", "name", "email", "country", "userType",
        F.explode("questions_answers_list").alias("answer"),
    ).select(
        C.respondent_id(F.col("caseId"), F.col("answer.question_number"), F.col("answer.answer_text")).alias(
            "userId"
        ),
        "name",
        "email",
        "country",
        "consultationId",
        "feedbackId",
        "userType",
    )


# --- feedbacks ---------------------------------------------------------------


# The arrays whose combinations are the feedback documents of a submission.
FEEDBACK_ARRAYS = ["questions_answers_list", "orders", "parents", "questionTypes"]


def feedback_groups(cores: DataFrame) -> DataFrame:
    """Per consultation: its sets (``orders``) and linked questions (``parents``, one null without links)."""
    parents = F.col("links").getField("parentId")
    return cores.filter(F.col("displayName").isNotNull() & F.col("links").isNotNull()).select(
        F.col("displayName").alias("joinId"),
        F.col("name").alias("consultationId"),
        C.consultation_kind(F.col("type")).alias("kind"),
        F.col("questions_metadata").getField("caseId").alias("caseId"),
        F.col("sets").getField("order").alias("orders"),
        F.when(F.size("links") == 0, F.array(C.lit_null("bigint"))).otherwise(parents).alias("parents"),
    )


def question_labels(questions: DataFrame) -> DataFrame:
    """Per consultation key ``_of``: the type of every question row (``questionTypes``)."""
    return _listed(questions, C.question_type(F.col("is_open"), "closed"), "questionTypes")


def feedback_submissions(responses: DataFrame) -> DataFrame:
    """Submissions with every value that depends on the submission alone."""
    user = F.col("user_info")
    return responses.filter(F.col("public_consultation_id").isNotNull()).select(
        F.col("public_consultation_id").alias("key"),
        C.object_id(F.col("_id")).alias("feedbackId"),
        F.col("open_answers_language").alias("language"),
        C.parse_country(user.getField("countries")).alias("country"),
        C.full_name(user.getField("name"), user.getField("surname")).alias("fullName"),
        user.getField("ind_type").alias("userType"),
        user.getField("companySize").alias("companySize"),
        "questions_answers_list",
    )


def feedbacks(cores: DataFrame, responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Answer documents with user, attachment, group and linked-question data.

    Every answer is paired with every group (set and link) and every question
    row of its consultation, as the published documents are defined.
    """
    dim = feedback_groups(cores).join(question_labels(questions), F.col("joinId") == F.col("_of")).drop("_of")
    return feedback_documents(with_consultation(feedback_submissions(responses), dim, "joinId", FEEDBACK_ARRAYS))


def feedback_documents(joined: DataFrame) -> DataFrame:
    """The documents of submissions that are paired with the groups and question labels of their consultation."""
    def built(answer: Column) -> Column:
        return F.struct(answer.alias("given"), C.attachments_struct(F.col("key"), answer).alias("attachments"))

    # The attachments are built inside the array: once for each answer, not for each document.
    rows = explode_product(joined.withColumn("answer", F.explode(F.transform("questions_answers_list", built))), {
        "order": F.col("orders"), "linkedQuestionId": F.col("parents"), "questionType": F.col("questionTypes"),
    })
    answer = F.col("answer.given")
    number, text = answer.getField("question_number"), answer.getField("answer_text")
    return rows.select(
        "consultationId",
        "feedbackId",
        number.alias("questionId"),
        "linkedQuestionId",
        F.col("order").alias("groupId"),
        number.alias("answerIds"),
        "questionType",
        text.alias("answer_text"),
        "language",
        answer.getField("translated_answer").alias("englishText"),
        "country",
        answer.getField("group").alias("poolId"),
        "kind",
        F.struct(
            C.respondent_id(F.col("caseId"), number, text).alias("id"),
            F.col("fullName").alias("name"),
            F.col("userType").alias("type"),
            F.col("companySize").alias("companySize"),
        ).alias("user"),
        F.col("answer.attachments").alias("attachments"),
    )


# --- consultations -----------------------------------------------------------


def consultations(cores: DataFrame, responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Consultation documents: one per answer, owner, set and question row."""
    described = cores.filter(F.col("displayName").isNotNull()).select(
        F.col("name").alias("consultationId"),
        F.col("displayName").alias("alias"),
        "title",
        "shortName",
        "type",
        "startDate",
        "endDate",
        "modifiedDate",
        C.consultation_kind(F.col("type")).alias("kind"),
        "units",
        "totalFeedbacks",
        F.col("feedbackStatus").alias("status"),
        (F.array_size(F.col("sets").getField("questions")) == 1).alias("singleSet"),
        "owners",
        F.col("sets").getField("order").alias("orders"),
    )
    question = F.struct("question_text", C.question_type(F.col("is_open"), "close").alias("questionType"))
    dim = described.join(_listed(questions, question, "questions"), F.col("alias") == F.col("_of")).drop("_of")
    facts = _submissions(responses, {"number": "question_number", "text": "answer_text"})

    def keyed(answer: Column) -> Column:
        return F.struct(
            C.question_key(F.col("key"), answer.getField("number")).alias("questionId"), answer.getField("text").alias("answerText")
        )

    joined = explode_product(with_consultation(facts, dim, "alias", ["answers", "owners", "orders", "questions"]), {
        "answer": F.transform("answers", keyed), "owner": F.col("owners"), "order": F.col("orders"), "question": F.col("questions"),
    }).select("*", "answer.*", "question.*")
    group_type = F.when(F.col("singleSet"), F.lit("section")).otherwise(F.col("questionType"))
    return joined.select(
        "consultationId",
        "alias",
        "title",
        "shortName",
        "type",
        "startDate",
        "endDate",
        "modifiedDate",
        "kind",
        "units",
        "totalFeedbacks",
        "status",
        C.author_struct(F.col("owner")).alias("author"),
        C.groups_struct(
            F.col("order"), group_type, F.col("questionId"), F.col("question_text"), F.col("questionType"),
            F.col("answerText"),
        ).alias("groups"),
        C.audit_struct().alias("audit"),
    )


# --- analytics ---------------------------------------------------------------


def analytics(cores: DataFrame, responses: DataFrame, questions: DataFrame, totals: DataFrame) -> DataFrame:
    """Answers with the precomputed text analytics of their consultation.

    Each answer is paired with every (link, owner) of its consultation and
    every (question summary, question row) of it. Links only multiply rows:
    their ids are not part of the documents. The summary structs become
    structs of parallel arrays.
    """
    described = cores.filter(F.col("displayName").isNotNull()).select(
        F.col("name").alias("consultationId"),
        "displayName",
        "type",
        "title",
        "shortName",
        "startDate",
        "endDate",
        "units",
        C.consultation_kind(F.col("type")).alias("kind"),
        F.transform("links", lambda link: F.lit(True)).alias("links"),
        "owners",
    )
    summaries = _listed(totals, C.summary_stats(F.col("total_answers")), "summaries")
    dim = described.join(summaries, F.col("displayName") == F.col("_of")).drop("_of")
    dim = dim.join(question_labels(questions), F.col("displayName") == F.col("_of")).drop("_of")
    user = F.col("user_info")
    facts = _submissions(
        responses,
        {"questionId": "question_number", "sentiment": "main_sentiment_en"},
        F.col("open_answers_language").alias("language"),
        user.getField("ind_type").alias("userType"),
        user.getField("companySize").alias("companySize"),
    )
    arrays = ["answers", "links", "owners", "summaries", "questionTypes"]
    joined = explode_product(with_consultation(facts, dim, "displayName", arrays), {
        "answer": F.col("answers"), "link": F.col("links"), "owner": F.col("owners"), "summaryStats": F.col("summaries"),
        "questionType": F.col("questionTypes"),
    }).select("*", "answer.*")
    return joined.select(
        "consultationId",
        "questionId",
        "questionType",
        F.col("displayName").alias("alias"),
        "title",
        "shortName",
        "displayName",
        "type",
        "language",
        "userType",
        "companySize",
        "startDate",
        "endDate",
        "kind",
        "units",
        C.open_question_stats(F.col("sentiment"), F.col("summaryStats")).alias("openQueStats"),
        C.author_struct(F.col("owner")).alias("author"),
    )


# --- runs over a folder of collections ----------------------------------------


def users_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return users(collections.cores(spark, base_dir), collections.responses(spark, base_dir))


def feedbacks_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return feedbacks(
        collections.cores(spark, base_dir),
        collections.responses(spark, base_dir),
        collections.questions(spark, base_dir),
    )


def consultations_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return consultations(
        collections.cores(spark, base_dir),
        collections.responses(spark, base_dir),
        collections.questions(spark, base_dir),
    )


def analytics_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics(
        collections.cores(spark, base_dir),
        collections.responses(spark, base_dir),
        collections.questions(spark, base_dir),
        collections.question_totals(spark, base_dir),
    )


# Rows per output file of the fan-out jobs. A task can emit many times its input
# rows; splitting its output into files of bounded size keeps files readable in
# parallel downstream. Every row is written; only the file boundaries change.
ROWS_PER_FILE = 5_000_000


def run_users_job(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write the users documents as JSON lines (fails if the target exists)."""
    users_from(spark, input_dir).write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).json(
        output_dir
    )
    return output_dir


def run_feedbacks_job(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write the feedback documents as Parquet (fails if the target exists)."""
    feedbacks_from(spark, input_dir).write.mode("errorifexists").option(
        "maxRecordsPerFile", ROWS_PER_FILE
    ).parquet(output_dir)
    return output_dir


def run_consultations_job(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Replace the consultation documents with one new JSON-lines file.

    The earlier file goes to the archive beside ``output_dir``. One task writes
    the file, as its readers take a single one; ``single_file=False`` of
    ``storage.replace_output`` writes in parallel.
    """
    return storage.replace_output(consultations_from(spark, input_dir), output_dir, fmt="json", single_file=True)


def run_analytics_job(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Write the analytics documents as JSON lines (fails if the target exists)."""
    analytics_from(spark, input_dir).write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).json(
        output_dir
    )
    return output_dir
