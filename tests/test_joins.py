"""Shuffle joins beyond the broadcast bound: equal rows, and hot keys spread over tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from consultflow.operators.joins import hot_keys, join_dimension
from consultflow.plans import documents
from tests.fixture import frames


@pytest.fixture()
def no_broadcast(spark):
    settings = {"consultflow.broadcast.maxRows": "0", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def tables(spark):
    fact = spark.range(4000).select(
        F.when(F.col("id") < 2000, "hot").when(F.col("id") < 3900, F.concat(F.lit("k"), F.col("id") % 50)).alias("key"), "id"
    )
    rows = [("hot", 1), ("hot", 2), (None, 3), ("unused", 4), *[(f"k{i}", i) for i in range(0, 50, 2)]]
    return fact, spark.createDataFrame(rows, "key string, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, no_broadcast, how):
    fact, dimension = tables(spark)
    got = join_dimension(fact, dimension, {"key": "key"}, how)
    expected = fact.join(dimension, "key", how)
    assert sorted(got.columns) == sorted(expected.columns)
    columns = expected.columns
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, expected.collect()))


def test_hot_key_is_spread_over_tasks(spark, no_broadcast):
    fact, dimension = tables(spark)
    assert [r["_hot0"] for r in hot_keys(fact, ["key"]).collect()] == ["hot"]
    joined = join_dimension(fact, dimension, {"key": "key"}).filter("key = 'hot'")
    assert joined.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("job", [documents.feedbacks_from, documents.consultations_from, documents.analytics_from])
def test_document_jobs_give_equal_rows_without_broadcast(spark, small_dir, no_broadcast, job):
    def digest():
        rows = job(spark, small_dir)
        return rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()

    shuffled = digest()
    spark.conf.unset("consultflow.broadcast.maxRows")
    assert digest() == shuffled


@pytest.mark.parametrize("job, tables", [
    (documents.feedbacks, ["cores", "responses", "questions"]),
    (documents.consultations, ["cores", "responses", "questions"]),
    (documents.analytics, ["cores", "responses", "questions", "question_totals"]),
])
def test_combinations_of_a_consultation_do_not_count_for_the_broadcast_bound(spark, no_broadcast, job, tables):
    # Four consultations, one of which has eight or more combinations of sets, links, owners and questions.
    data = frames(spark)
    expected = job(*[data[t] for t in tables]).count()
    spark.conf.set("consultflow.broadcast.maxRows", "4")
    documents_of_all = job(*[data[t] for t in tables])
    assert "_salt" not in documents_of_all._jdf.queryExecution().toString()
    assert documents_of_all.count() == expected
