"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str = "number") -> DataFrame:
    """``rows`` with their place (from 0) in the ``order`` of their group.

    A window over a group would hold all of it in one task. The rows are dealt
    into ranges of about equal size instead, numbered within each range, and
    moved up by what the group has in earlier ranges. The ranges are kept in a
    checkpoint, because they come from a sample that a second run would draw anew.
    """
    placed = rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(*keys, "_range").agg(F.count("*").alias("_n"))
        .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    )
    inside = Window.partitionBy(*keys, "_range").orderBy(*order)
    return (
        placed.join(offsets, [*keys, "_range"])
        .withColumn(name, F.col("_offset") + F.row_number().over(inside) - 1)
        .drop("_range", "_offset")
    )
