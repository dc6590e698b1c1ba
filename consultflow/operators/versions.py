"""Submission versions: collapse copies and superseded versions.

A submission id can arrive several times: identical copies, and later
versions with a greater ``modified_at``. Ids are high-cardinality, so the
shuffle on the id is evenly spread; Spark's window group limit applies the
``row_number() = 1`` filter before the shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consultflow.functions.columns import object_id

FEEDBACK_ID = "feedbackId"


def with_feedback_id(responses: DataFrame) -> DataFrame:
    return responses.withColumn(FEEDBACK_ID, object_id(F.col("_id")))


def latest_versions(responses: DataFrame, keep_id_column: bool = False) -> DataFrame:
    """One row per submission id: the version with the greatest ``modified_at``.

    Rows equal in id and ``modified_at`` are copies, so which one survives does
    not matter. Only the columns later steps read are shuffled, because
    Catalyst prunes the rest before the window.
    """
    rank = Window.partitionBy(FEEDBACK_ID).orderBy(F.col("modified_at").desc())
    latest = (
        with_feedback_id(responses)
        .withColumn("_version_rank", F.row_number().over(rank))
        .filter(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )
    return latest if keep_id_column else latest.drop(FEEDBACK_ID)
