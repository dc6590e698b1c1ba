"""Declared schemas of the consultation collections.

Nested documents arrive either as real nested columns (JSON lines read with a
schema) or as JSON text inside string columns (the Parquet landing tables).
Either way they are typed with these declarations; nothing is inferred unless a
caller asks for it explicitly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Embedded respondent location: JSON text with two members.
COUNTRIES = T.StructType(
    [
        T.StructField("geometry", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

OBJECT_ID = T.StructType([T.StructField("$oid", T.StringType())])

USER_INFO = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("ind_type", T.StringType()),
        T.StructField("companySize", T.StringType()),
        T.StructField("countries", T.StringType()),
    ]
)

SENTIMENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)

ANSWER = T.StructType(
    [
        T.StructField("question_number", T.LongType()),
        T.StructField("answer_text", T.StringType()),
        T.StructField("translated_answer", T.StringType()),
        T.StructField("source_language", T.StringType()),
        T.StructField("nameAttachment", T.StringType()),
        T.StructField("group", T.LongType()),
        T.StructField("main_sentiment_en", SENTIMENT),
    ]
)

ANSWERS = T.ArrayType(ANSWER)

LINKS = T.ArrayType(T.StructType([T.StructField("parentId", T.LongType())]))

SETS = T.ArrayType(
    T.StructType(
        [
            T.StructField("order", T.LongType()),
            T.StructField("questions", T.ArrayType(T.LongType())),
        ]
    )
)

QUESTIONS_METADATA = T.StructType([T.StructField("caseId", T.LongType())])

TOTAL_ANSWERS = T.StructType(
    [
        T.StructField("main_sentences_edmundson_classical", T.ArrayType(T.StringType())),
        T.StructField(
            "main_keywords_en",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("lemma_count", T.LongType()),
                        T.StructField("lemmatized", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "main_entities_en",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("score", T.DoubleType()),
                        T.StructField("type", T.StringType()),
                        T.StructField("text", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

CORES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("displayName", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("startDate", T.StringType()),
        T.StructField("endDate", T.StringType()),
        T.StructField("modifiedDate", T.StringType()),
        T.StructField("units", T.ArrayType(T.StringType())),
        T.StructField("totalFeedbacks", T.LongType()),
        T.StructField("feedbackStatus", T.StringType()),
        T.StructField("owners", T.ArrayType(T.StringType())),
        T.StructField("links", LINKS),
        T.StructField("sets", SETS),
        T.StructField("questions_metadata", QUESTIONS_METADATA),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("_id", OBJECT_ID),
        T.StructField("public_consultation_id", T.StringType()),
        T.StructField("open_answers_language", T.StringType()),
        T.StructField("user_info", USER_INFO),
        T.StructField("questions_answers_list", ANSWERS),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("public_consultation_id", T.StringType()),
        T.StructField("question_number", T.LongType()),
        T.StructField("question_text", T.StringType()),
        T.StructField("is_open", T.StringType()),
    ]
)

QUESTION_TOTALS = T.StructType(
    [
        T.StructField("public_consultation_id", T.StringType()),
        T.StructField("question_number", T.LongType()),
        T.StructField("total_answers", TOTAL_ANSWERS),
    ]
)

RESPONSE_DROPS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

COLLECTIONS = {
    "cores": CORES,
    "responses": RESPONSES,
    "questions": QUESTIONS,
    "question_totals": QUESTION_TOTALS,
    "response_drops": RESPONSE_DROPS,
}


def ddl(data_type: T.DataType) -> str:
    """Type text with every field name quoted, for functions taking a type string."""
    if isinstance(data_type, T.StructType):
        inner = ", ".join(f"`{f.name}`: {ddl(f.dataType)}" for f in data_type.fields)
        return f"STRUCT<{inner}>"
    if isinstance(data_type, T.ArrayType):
        return f"ARRAY<{ddl(data_type.elementType)}>"
    if isinstance(data_type, T.MapType):
        return f"MAP<{ddl(data_type.keyType)}, {ddl(data_type.valueType)}>"
    return data_type.simpleString()
