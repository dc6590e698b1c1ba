"""Unnesting of the array fields of the collections.

Inner explodes drop rows whose array is null or empty; the outer variant keeps
them with a null element. The product of several arrays is a chain of
explodes (every combination), not a positional zip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultflow.functions.columns import lit_null


def explode_answers(responses: DataFrame, alias: str = "answer") -> DataFrame:
    """One row per answer element; null or empty lists give no row."""
    return responses.withColumn(alias, F.explode("questions_answers_list"))


def explode_owners(cores: DataFrame, alias: str = "owner") -> DataFrame:
    return cores.withColumn(alias, F.explode("owners"))


def explode_set_order(cores: DataFrame, alias: str = "order") -> DataFrame:
    """One row per set, carrying only that set's ``order``."""
    return cores.withColumn(alias, F.explode(F.col("sets").getField("order")))


def explode_product(df: DataFrame, arrays: dict[str, Column]) -> DataFrame:
    """Every combination of the elements of several arrays of one row."""
    for alias, array in arrays.items():
        df = df.withColumn(alias, F.explode(array))
    return df


def link_groups(cores: DataFrame) -> DataFrame:
    """Consultation groups: one row per set and linked parent question.

    Consultations with a null ``links`` array are left out; an empty array
    gives one row per set with a null ``linkedQuestionId``. Null or empty
    ``sets`` give no row. Equal to the union of the linked branch (both arrays
    unnested) and the unlinked branch (empty links), with one scan.
    """
    return (
        cores.filter(F.col("links").isNotNull())
        .select(
            F.col("displayName").alias("joinId"),
            F.col("name").alias("consultationId"),
            F.col("type"),
            F.col("questions_metadata"),
            F.explode(F.col("sets").getField("order")).alias("order"),
            F.col("links"),
        )
        .select(
            "joinId",
            "consultationId",
            "type",
            "questions_metadata",
            "order",
            F.explode_outer("links").alias("link"),
        )
        .select(
            "joinId",
            "consultationId",
            "type",
            "questions_metadata",
            "order",
            F.col("link").getField("parentId").alias("linkedQuestionId"),
        )
    )


def link_groups_by_union(cores: DataFrame) -> DataFrame:
    """The same groups built as two branches and a union (for comparison)."""
    linked = (
        cores.withColumn("order", F.explode(F.col("sets").getField("order")))
        .select(
            F.col("displayName").alias("joinId"),
            F.col("name").alias("consultationId"),
            "type",
            "questions_metadata",
            "order",
            F.explode("links").alias("link"),
        )
        .withColumn("linkedQuestionId", F.col("link").getField("parentId"))
        .drop("link")
    )
    unlinked = (
        cores.filter(F.array_size("links") == 0)
        .withColumn("order", F.explode(F.col("sets").getField("order")))
        .select(
            F.col("displayName").alias("joinId"),
            F.col("name").alias("consultationId"),
            "type",
            "questions_metadata",
            "order",
        )
        .withColumn("linkedQuestionId", lit_null("bigint"))
    )
    return linked.unionByName(unlinked)


def filter_empty_array(df: DataFrame, array: str) -> DataFrame:
    """Rows whose array is empty; null arrays do not pass."""
    return df.filter(F.array_size(array) == 0)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull())


def filter_by_key(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose key equals ``value`` exactly."""
    return df.filter(F.col(column) == F.lit(value))
