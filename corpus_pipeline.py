"""From crawled documents to an ordered training corpus, in five stages.

Each stage is a function of (spark, docs, folder) over everything its predecessor
kept. ``run`` writes every stage as Parquet below the session's shared checkpoint
folder and reads it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultflow.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from consultflow.sources.collections import table_path
from consultflow.sources.storage import work_dir


def _measured(docs: DataFrame, before: DataFrame) -> DataFrame:
    """Columns of ``before``, with the length of the text brought up to date, without texts that are used up."""
    held = docs.filter(F.col("text").rlike(r"\S"))
    if "n_chars" in before.columns:
        held = held.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType))
    return held.select(before.columns)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that does."""
    return quality_rules.with_verdict(docs).filter("verdict.kept").select(docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur before; copies of whole documents go."""
    return _measured(line_dedup.without_repeats(docs, min_words=50), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, width=4, distance=4)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    return _measured(decontamination.without_hits(docs, spark.read.parquet(table_path(folder, "benchmark"))), docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, placed and sorted so that the sources follow their target shares."""
    return mixing.in_order(mixing.mixed(docs, mixing.tempered_shares(docs)))


STAGES = [
    ("quality rules", quality),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered corpus made from the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    base = work_dir(spark, "corpus", uuid.uuid4().hex)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{base}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
