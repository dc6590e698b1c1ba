"""Column expressions and document struct builders shared by the jobs.

All are plain Spark expressions, so they stay inside whole-stage code
generation. Conditions follow SQL three-valued logic: a null input takes the
``otherwise`` branch (or gives null where there is none).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Consultation kinds and the source type that marks an online survey.
SURVEY_TYPE = "OPC_LAUNCHED"
SURVEY_KIND = "EUSurvey"
OTHER_KIND = "BRP"

# Flag text that marks an open question; any other value (null included) is not open.
OPEN_FLAG = "true"

# Attachment storage layout: placeholders for the unknown feedback folder, and the
# three folders that hold the uploaded, extracted and translated file.
ATTACHMENT_ROOT = "attachments"
ATTACHMENT_PLACEHOLDER_ID = "999999"
ATTACHMENT_NO_FEEDBACK = "no-feedback-id"
UPLOADED_FILES = "UploadedFiles"
EXTRACTED_FILES = "ExtractedFiles"
TRANSLATED_FILES = "TranslatedFiles"

# Uploader recorded on every migrated consultation document.
BATCH_UPLOADER = "BATCH"


def object_id(oid: Column) -> Column:
    """The text id inside an extended-JSON object id ``{"$oid": ...}``."""
    return oid.getField("$oid")


def consultation_kind(source_type: Column) -> Column:
    """``EUSurvey`` for online surveys, ``BRP`` for everything else (null too)."""
    return F.when(source_type == SURVEY_TYPE, F.lit(SURVEY_KIND)).otherwise(F.lit(OTHER_KIND))


def is_open(flag: Column) -> Column:
    """True only when the flag text is exactly ``true``; null counts as false."""
    return F.coalesce(flag.cast("string") == OPEN_FLAG, F.lit(False))


def question_type(flag: Column, closed_label: str = "closed") -> Column:
    """``open`` when the flag is exactly ``true``; otherwise ``closed_label``."""
    return F.when(flag.cast("string") == OPEN_FLAG, F.lit("open")).otherwise(F.lit(closed_label))


def group_type(sets: Column, flag: Column) -> Column:
    """``section`` when the consultation has exactly one set, else open/close.

    The count is of set entries, not of questions within a set.
    """
    return F.when(F.array_size(sets.getField("questions")) == 1, F.lit("section")).otherwise(
        question_type(flag, "close")
    )


def respondent_id(case_id: Column, number: Column, text: Column) -> Column:
    """The answer text when this answer is the one that identifies the respondent."""
    return F.when(case_id == number, text)


def full_name(name: Column, surname: Column) -> Column:
    """``name surname``; null when either part is null."""
    return F.concat(name, F.lit(" "), surname)


def question_key(consultation_key: Column, number: Column) -> Column:
    """Stable question id ``<consultation key>_<question number>``."""
    return F.concat(consultation_key, F.lit("_"), number.cast("string"))


def attachment_path(consultation_key: Column, folder: str, file_name: Column) -> Column:
    """Storage path of an attached file; null without a file name or key."""
    return F.concat(
        F.lit(f"{ATTACHMENT_ROOT}/"),
        consultation_key,
        F.lit(f"/{ATTACHMENT_PLACEHOLDER_ID}/{folder}/{ATTACHMENT_NO_FEEDBACK}/"),
        file_name,
    )


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Spark computes an expression again at each mention inside a condition or a
    pushed-down filter, which is costly if it parses text.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def json_object(text: Column) -> Column:
    """The text as a VARIANT if it is exactly one complete JSON object, else null.

    Spark's JSON parser stops after the first value. The text is therefore parsed
    as a member of an object that has one more member behind it: both are there,
    and no third one, only if nothing precedes or follows the text's own object.
    """
    members = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"~end":0}'))), "$", "map<string,variant>"
    )

    def whole_object(found: Column) -> Column:
        value = F.try_element_at(found, F.lit("value"))
        whole = (F.size(found) == 2) & F.map_contains_key(found, "~end") & F.schema_of_variant(value).startswith("OBJECT")
        return F.when(whole, value)

    return bound(members, whole_object)


def parse_country(countries: Column) -> Column:
    """Country named in the embedded location JSON of a respondent.

    The text must be one JSON object whose ``country`` member is a string;
    escapes are decoded and the value is not trimmed. Null, empty, malformed,
    truncated or array-shaped text, and a missing, null or non-string country,
    all give null.
    """
    member = F.try_variant_get(json_object(countries), "$.country", "variant")
    return bound(member, lambda m: F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string")))


def country_failure(countries: Column) -> Column:
    """Why a non-null embedded location yields no country, or null if it does.

    ``empty`` for blank text, ``malformed`` for anything but one valid JSON
    object, ``no_country`` for an object without a string country.
    """
    def failure(parsed: Column) -> Column:
        member = F.try_variant_get(parsed, "$.country", "variant")
        return (
            F.when(countries.isNull(), F.lit(None))
            .when(F.trim(F.regexp_replace(countries, r"(?U)\s+", "")) == "", F.lit("empty"))
            .when(parsed.isNull(), F.lit("malformed"))
            .when(F.coalesce(F.schema_of_variant(member) != "STRING", F.lit(True)), F.lit("no_country"))
        )

    return bound(json_object(countries), failure)


def lit_null(data_type: str) -> Column:
    """A typed null, for columns that exist on one branch only."""
    return F.lit(None).cast(data_type)


# --- document structs -------------------------------------------------------


def author_struct(owner: Column) -> Column:
    return F.struct(owner.alias("name"))


def audit_struct() -> Column:
    return F.struct(F.lit(BATCH_UPLOADER).alias("uploadedBy"))


def user_struct(user_id: Column, user_info: Column) -> Column:
    return F.struct(
        user_id.alias("id"),
        full_name(user_info.getField("name"), user_info.getField("surname")).alias("name"),
        user_info.getField("ind_type").alias("type"),
        user_info.getField("companySize").alias("companySize"),
    )


def attachments_struct(consultation_key: Column, answer: Column) -> Column:
    file_name = answer.getField("nameAttachment")
    return F.struct(
        file_name.alias("name"),
        answer.getField("translated_answer").alias("englishText"),
        answer.getField("source_language").alias("language"),
        answer.getField("answer_text").alias("originalText"),
        attachment_path(consultation_key, UPLOADED_FILES, file_name).alias("originalFilePath"),
        attachment_path(consultation_key, EXTRACTED_FILES, file_name).alias("extractedFilePath"),
        attachment_path(consultation_key, TRANSLATED_FILES, file_name).alias("englishTextFilePath"),
    )


def groups_struct(
    order: Column, group_kind: Column, question_id: Column, question_text: Column, question_kind: Column,
    answer_text: Column,
) -> Column:
    """Group document: the set, and under it the answered question and answer.

    ``order`` of a question is the constant text ``question_number``, as the
    published documents carry it.
    """
    return F.struct(
        order.alias("id"),
        group_kind.alias("type"),
        F.struct(
            question_id.alias("id"),
            question_text.alias("text"),
            F.lit("question_number").alias("order"),
            question_kind.alias("type"),
            F.struct(answer_text.alias("text")).alias("answers"),
        ).alias("questions"),
    )


def summary_stats(total_answers: Column) -> Column:
    """Question-level part of the text analytics: main sentences, key phrases, entities.

    Keywords and entities become structs of parallel arrays.
    """
    keywords = total_answers.getField("main_keywords_en")
    entities = total_answers.getField("main_entities_en")
    return F.struct(
        total_answers.getField("main_sentences_edmundson_classical").alias("mainSentences"),
        F.struct(
            keywords.getField("lemma_count").alias("rank"),
            keywords.getField("lemmatized").alias("text"),
        ).alias("keyPhrase"),
        F.struct(
            entities.getField("score").alias("score"),
            entities.getField("type").alias("type"),
            entities.getField("text").alias("text"),
        ).alias("mainEntities"),
    )


def open_question_stats(sentiment: Column, summary: Column) -> Column:
    """Text analytics of an answer: its own sentiment plus its question's summary.

    ``summary`` is a struct built by ``summary_stats``.
    """
    return F.struct(
        F.struct(
            sentiment.getField("type").alias("finalSentiment"),
            sentiment.getField("score").alias("sentimentScore"),
        ).alias("sentiment"),
        summary.getField("mainSentences").alias("mainSentences"),
        summary.getField("keyPhrase").alias("keyPhrase"),
        summary.getField("mainEntities").alias("mainEntities"),
    )
