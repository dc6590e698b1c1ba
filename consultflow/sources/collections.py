"""Readers for the consultation collections.

A collection lives at ``<base>/<name>.parquet`` (a file or a folder of parts).
Nested documents stored as JSON text are typed with the declared schemas via
``from_json``; Catalyst prunes unread members out of the parse, and Parquet
scans read only the referenced columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.sources import schemas, storage

_NESTED = (T.StructType, T.ArrayType, T.MapType)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a raw frame onto ``schema``.

    JSON text is parsed where the declaration is nested, other columns are cast,
    and declared columns the input lacks become typed nulls.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        source = present.get(field.name)
        ref = F.col(f"`{field.name}`")
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source == field.dataType:
            columns.append(ref)
        elif isinstance(source, T.StringType) and isinstance(field.dataType, _NESTED):
            columns.append(F.from_json(ref, field.dataType).alias(field.name))
        else:
            columns.append(ref.cast(field.dataType).alias(field.name))
    return df.select(columns)


# Collections whose rows fan out into many output rows (answers, documents).
FACT_COLLECTIONS = ("responses", "response_drops")


# A scan is spread if fewer than this part of the cores would get rows.
BUSY = 0.5
# Scans with this many splits for each core are taken to be spread already.
MANY = 4


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan would leave most cores idle.

    A fact table landed as one or a few files would otherwise parse JSON and
    build every fanned-out document row in a handful of tasks. Splits say little:
    a Parquet file of several splits gives all its rows to one of them if it has a
    single row group, so splits with rows are counted, from the file footers alone.
    Inputs with many splits for each core keep their scan partitioning, so nothing
    that is large for the cluster is ever moved.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= MANY * parallelism:
        return df
    if splits >= BUSY * parallelism:
        splits = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(parallelism) if splits < BUSY * parallelism else df


def read_collection(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one collection with its declared schema, from Parquet or else from ``<name>.json`` lines."""
    lines = f"{base_dir.rstrip('/')}/{name}.json"
    if not storage.exists(spark, table_path(base_dir, name)) and storage.exists(spark, lines):
        raw = read_json_lines(spark, lines, schemas.COLLECTIONS[name])
    else:
        raw = spark.read.parquet(table_path(base_dir, name))
    if name in FACT_COLLECTIONS:
        raw = spread(raw)
    return conform(raw, schemas.COLLECTIONS[name])


def cores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_collection(spark, base_dir, "cores")


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_collection(spark, base_dir, "responses")


def questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_collection(spark, base_dir, "questions")


def question_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_collection(spark, base_dir, "question_totals")


def response_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_collection(spark, base_dir, "response_drops")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan JSON lines; with ``schema`` nothing is inferred (the default for jobs).

    Without a schema Spark samples the files and infers a nested one, which is
    what an exploratory read of unknown landed data needs.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
