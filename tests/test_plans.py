"""Physical plan shape of the document jobs."""

from __future__ import annotations

import pathlib

import pytest
from pyspark.sql import functions as F

from consultflow import runs
from consultflow.sources import collections as load


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["users", "feedbacks", "consultations", "analytics"])
def test_document_jobs_stay_in_the_jvm_and_broadcast(spark, small_dir, job):
    plan = plan_text(getattr(runs, job)(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_scans_read_only_referenced_columns(spark, small_dir):
    plan = plan_text(runs.users(spark, small_dir))
    assert "open_answers_language" not in plan and "modified_at" not in plan


@pytest.mark.parametrize("job", ["users", "feedbacks", "respondents"])
def test_shuffle_join_fallback_gives_the_same_rows(spark, small_dir, job):
    broadcast_rows = sorted(str(tuple(r)) for r in getattr(runs, job)(spark, small_dir).collect())
    settings = {
        "consultflow.broadcast.maxRows": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        shuffled = getattr(runs, job)(spark, small_dir)
        plan = plan_text(shuffled)
        # Only the bounded list of hot keys may be broadcast, never the dimension.
        broadcasts = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
        assert all("[_hot0#" in line for line in broadcasts) and "SortMergeJoin" in plan
        assert sorted(str(tuple(r)) for r in shuffled.collect()) == broadcast_rows
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.mark.parametrize(
    "job",
    ["users", "consultation_summary", "data_quality_summary", "consultation_documents", "country_parse_failures",
     "set_coverage_check", "count_unlinked", "ingest_response_drops"],
)
def test_results_do_not_depend_on_ansi_mode(spark, small_dir, job):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            results.append(sorted(str(tuple(r)) for r in getattr(runs, job)(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert results[0] == results[1]


@pytest.mark.parametrize("job", ["daily_submissions", "late_submissions", "ingest_response_drops"])
def test_results_do_not_depend_on_session_time_zone(spark, medium_dir, job):
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(str(tuple(r)) for r in getattr(runs, job)(spark, medium_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]


def test_broadcast_needs_both_bounds(spark):
    from consultflow.operators.joins import bounded_broadcast

    dim = spark.range(100).selectExpr("id", "repeat('x', 1000) AS wide")
    small = bounded_broadcast(dim, max_rows=1000, max_bytes=10_000_000)
    too_wide = bounded_broadcast(dim, max_rows=1000, max_bytes=50_000)
    too_long = bounded_broadcast(dim, max_rows=50, max_bytes=10_000_000)
    fact = spark.range(1000)
    assert "BroadcastHashJoin" in plan_text(fact.join(small, "id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert "BroadcastHashJoin" not in plan_text(fact.join(too_wide, "id"))
        assert "BroadcastHashJoin" not in plan_text(fact.join(too_long, "id"))
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.mark.parametrize("job", [runs.consultation_summary, runs.question_answer_rate])
def test_answer_lists_are_reduced_before_versions_are_compared(spark, small_dir, job, capsys):
    job(spark, small_dir).explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    shuffled = [node for node in nodes if "hashpartitioning(feedbackId" in node]
    assert shuffled and not any("questions_answers_list" in node or "user_info" in node for node in shuffled)


def test_a_file_of_one_row_group_is_dealt_to_every_core(spark, small_dir, scratch):
    load.responses(spark, small_dir).coalesce(1).write.parquet(f"{scratch}/responses.parquet")
    # The file then has about ten splits, but all rows start in the same one.
    size = max(f.stat().st_size for f in pathlib.Path(f"{scratch}/responses.parquet").glob("*.parquet"))
    settings = {"spark.sql.files.maxPartitionBytes": size // 10 + 1, "spark.sql.files.openCostInBytes": 0}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        scan = spark.read.parquet(f"{scratch}/responses.parquet")
        assert scan.rdd.getNumPartitions() >= 8 and scan.select(F.spark_partition_id()).distinct().count() == 1
        dealt = load.responses(spark, scratch).groupBy(F.spark_partition_id()).count().collect()
        assert len(dealt) == 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
