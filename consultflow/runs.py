"""Entry points that run each job over a folder of collections.

Every function takes a session and the folder holding the collection tables
(``<folder>/<name>.parquet``) and returns the job's result as a DataFrame.
Jobs that stage, stream or replace outputs keep their files under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from consultflow.plans import (
    activity, documents, ingest, losses, opinions, refresh, release, reports, staged, store, text_mining,
)
from consultflow.sources import drops, storage
from consultflow.streaming import jobs as streams
from consultflow.streaming import sources as stream_sources
from consultflow.streaming import watch
from consultflow.sources import collections as load


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.users_from(spark, base_dir)


def feedbacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.feedbacks_from(spark, base_dir)


def consultations(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.consultations_from(spark, base_dir)


def analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.analytics_from(spark, base_dir)


def count_consultations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.count_consultations(load.cores(spark, base_dir))


def count_unlinked(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.count_unlinked(load.cores(spark, base_dir), load.responses(spark, base_dir))


def consultation_link_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.consultation_link_groups(load.cores(spark, base_dir))


def linked_groups_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.linked_groups_preview(load.cores(spark, base_dir))


def latest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_responses(load.responses(spark, base_dir))


def duplicate_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_responses(load.responses(spark, base_dir))


def response_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.response_versions(load.responses(spark, base_dir))


def orphan_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.orphan_responses(load.cores(spark, base_dir), load.responses(spark, base_dir))


def consultations_without_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.consultations_without_responses(load.cores(spark, base_dir), load.responses(spark, base_dir))


def feedback_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.feedback_count_reconciliation(load.cores(spark, base_dir), load.responses(spark, base_dir))


def respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.respondents(load.cores(spark, base_dir), load.responses(spark, base_dir))


def country_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_parse_failures(load.responses(spark, base_dir))


def respondent_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.respondent_type_mix(load.cores(spark, base_dir), load.responses(spark, base_dir))


def country_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.country_mix(load.cores(spark, base_dir), load.responses(spark, base_dir))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.language_mix(load.cores(spark, base_dir), load.responses(spark, base_dir))


def respondent_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.respondent_cube(load.cores(spark, base_dir), load.responses(spark, base_dir))


def cross_consultation_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.cross_consultation_respondents(load.responses(spark, base_dir))


def repeat_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.repeat_respondents(load.responses(spark, base_dir))


def approx_distinct_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_distinct_respondents(load.responses(spark, base_dir))


def owner_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.owner_workload(load.cores(spark, base_dir), load.responses(spark, base_dir))


def top_consultations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_consultations(load.cores(spark, base_dir), load.responses(spark, base_dir))


def daily_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_submissions(load.cores(spark, base_dir), load.responses(spark, base_dir))


def late_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_submissions(load.cores(spark, base_dir), load.responses(spark, base_dir))


def stratified_response_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.stratified_response_sample(load.responses(spark, base_dir))


def consultation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.consultation_summary(
        load.cores(spark, base_dir), load.questions(spark, base_dir), load.responses(spark, base_dir)
    )


def question_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.question_catalog(load.cores(spark, base_dir), load.questions(spark, base_dir))


def set_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.set_coverage_check(load.cores(spark, base_dir), load.questions(spark, base_dir))


def flag_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.flag_value_audit(load.questions(spark, base_dir))


def closed_answer_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.closed_answer_distribution(load.questions(spark, base_dir), load.responses(spark, base_dir))


def top_answers_per_question(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_answers_per_question(load.questions(spark, base_dir), load.responses(spark, base_dir))


def respondent_id_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.respondent_id_coverage(load.cores(spark, base_dir), load.responses(spark, base_dir))


def question_answer_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.question_answer_rate(load.questions(spark, base_dir), load.responses(spark, base_dir))


def unanswered_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unanswered_questions(load.questions(spark, base_dir), load.responses(spark, base_dir))


def answers_without_question(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.answers_without_question(load.questions(spark, base_dir), load.responses(spark, base_dir))


def attachment_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.attachment_manifest(load.responses(spark, base_dir))


def answer_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.answer_facts(load.responses(spark, base_dir))


def feedbacks_by_question(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.feedbacks_by_question(
        load.cores(spark, base_dir), load.responses(spark, base_dir), load.questions(spark, base_dir)
    )


def consultation_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.consultation_documents(
        load.cores(spark, base_dir), load.questions(spark, base_dir), load.responses(spark, base_dir)
    )


def consultation_documents_by_question(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.consultation_documents_by_question(
        load.cores(spark, base_dir), load.responses(spark, base_dir), load.questions(spark, base_dir)
    )


def question_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.question_analytics(
        load.cores(spark, base_dir), load.responses(spark, base_dir), load.questions(spark, base_dir),
        load.question_totals(spark, base_dir),
    )


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.user_profiles(load.cores(spark, base_dir), load.responses(spark, base_dir))


def sentiment_by_question(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_by_question(load.responses(spark, base_dir))


def sentiment_by_respondent_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sentiment_by_respondent_type(load.cores(spark, base_dir), load.responses(spark, base_dir))


def translation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.translation_coverage(load.questions(spark, base_dir), load.responses(spark, base_dir))


def answer_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.answer_length_quantiles(load.questions(spark, base_dir), load.responses(spark, base_dir))


def keyword_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.keyword_rollup(load.question_totals(spark, base_dir))


def top_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_keywords(load.question_totals(spark, base_dir))


def related_consultations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.related_consultations(load.question_totals(spark, base_dir))


def entity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.entity_rollup(load.question_totals(spark, base_dir))


def campaign_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.campaign_answers(load.questions(spark, base_dir), load.responses(spark, base_dir))


def approx_top_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.approx_top_answers(load.questions(spark, base_dir), load.responses(spark, base_dir))


def ingest_response_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    return drops.ingest(load.response_drops(spark, base_dir))


def drop_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return drops.quarantine(load.response_drops(spark, base_dir))


def upsert_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.upsert_responses(load.responses(spark, base_dir), load.response_drops(spark, base_dir))


def answer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest.answer_changes(load.responses(spark, base_dir), load.response_drops(spark, base_dir))


def infer_drop_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    drop_table = load.table_path(base_dir, "response_drops")
    stage = storage.work_dir(spark, "infer_drop_schema", storage.fingerprint(spark, [drop_table]))
    return ingest.infer_drop_schema(spark, load.response_drops(spark, base_dir), stage)


def consultation_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    key = ingest.slice_key(load.cores(spark, base_dir))
    target = storage.work_dir(spark, "consultation_slice")
    return ingest.consultation_slice(spark, base_dir, key, target)


def feedbacks_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    return staged.feedbacks_restartable(spark, base_dir)


# --- streaming jobs: run to the end of the available input, then read the sink ---


def _stream_folder(spark: SparkSession, job: str) -> str:
    """A new working folder for each run, so that it reads the whole input."""
    return storage.work_dir(spark, "streams", job, storage.new_snapshot_name())


def stream_users(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "users")
    query = streams.stream_users(
        stream_sources.stream_table(spark, base_dir, "responses"), load.cores(spark, base_dir),
        f"{folder}/sink", f"{folder}/checkpoint",
    )
    streams.run(query)
    return spark.read.schema(documents.USERS_SCHEMA).json(f"{folder}/sink")


def stream_response_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "response_counts")
    for query in streams.stream_response_counts(
        stream_sources.stream_table(spark, base_dir, "responses"), f"{folder}/tables", f"{folder}/checkpoint"
    ):
        streams.run(query)
    return streams.response_counts_table(spark, f"{folder}/tables")


def stream_latest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "latest_responses")
    streams.run(
        streams.stream_latest_responses(
            stream_sources.stream_table(spark, base_dir, "responses"), f"{folder}/table", f"{folder}/checkpoint"
        )
    )
    return streams.latest_responses_table(spark, f"{folder}/table")


def stream_late_submission_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "late_submission_alerts")
    streams.run(
        streams.stream_late_submission_alerts(
            stream_sources.stream_table(spark, base_dir, "responses"), load.cores(spark, base_dir),
            f"{folder}/sink", f"{folder}/checkpoint",
        )
    )
    return spark.read.schema("feedbackId string, consultationId string").parquet(f"{folder}/sink")


def stream_campaign_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "campaign_alerts")
    streams.run(
        streams.stream_campaign_alerts(
            stream_sources.stream_table(spark, base_dir, "responses"), load.questions(spark, base_dir),
            f"{folder}/alerts", f"{folder}/checkpoint",
        )
    )
    return stream_sources.BatchTable(spark, f"{folder}/alerts").read("consultationKey string, text string")


def stream_windowed_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "windowed_submissions")
    streams.run(
        streams.stream_windowed_submissions(
            stream_sources.stream_table(spark, base_dir, "responses"), f"{folder}/sink", f"{folder}/checkpoint"
        )
    )
    return spark.read.schema(
        "consultationKey string, windowStart timestamp, windowEnd timestamp, submissions bigint"
    ).parquet(f"{folder}/sink")


def stream_ingest_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "ingest_drops")
    streams.run(
        streams.stream_ingest_drops(
            stream_sources.stream_table(spark, base_dir, "response_drops"),
            f"{folder}/valid", f"{folder}/quarantine", f"{folder}/checkpoint",
        )
    )
    return stream_sources.BatchTable(spark, f"{folder}/valid").read(streams.VALID_DROP_SCHEMA)


def linked_consultation_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.linked_consultation_components(load.cores(spark, base_dir))


def data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.data_quality_summary(
        load.cores(spark, base_dir), load.responses(spark, base_dir), load.questions(spark, base_dir)
    )


def near_duplicate_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.near_duplicate_answers(load.questions(spark, base_dir), load.responses(spark, base_dir))


def campaign_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.campaign_clusters(load.questions(spark, base_dir), load.responses(spark, base_dir))


def question_keywords_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.question_keywords_tfidf(load.questions(spark, base_dir), load.responses(spark, base_dir))


def extractive_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.extractive_summaries(load.questions(spark, base_dir), load.responses(spark, base_dir))


def answer_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.answer_topics(load.questions(spark, base_dir), load.responses(spark, base_dir))


def sentiment_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.sentiment_classifier(load.questions(spark, base_dir), load.responses(spark, base_dir))


def answer_language_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_mining.answer_language_classifier(load.questions(spark, base_dir), load.responses(spark, base_dir))


def incremental_consultation_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "consultation_refresh")
    cores, questions, responses = load.cores(spark, base_dir), load.questions(spark, base_dir), load.responses(spark, base_dir)
    streams.run(
        streams.stream_consultation_refresh(
            stream_sources.stream_table(spark, base_dir, "response_drops"), cores, questions, responses,
            f"{folder}/tables", f"{folder}/checkpoint",
        )
    )
    return streams.current_summary(spark, f"{folder}/tables")


def submission_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    bursts = activity.submission_bursts(activity.submission_events(load.responses(spark, base_dir)))
    return bursts.select("consultationKey", "firstSubmission", "lastSubmission", "submissions")


def active_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = storage.work_dir(spark, "activity", storage.new_snapshot_name())
    return activity.active_respondents(activity.activity_table(spark, activity.run_activity_job(spark, base_dir, folder)).read())


def stream_missing_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = _stream_folder(spark, "missing_submissions")
    responses, landed = (stream_sources.stream_table(spark, base_dir, name) for name in ("responses", "response_drops"))
    for query in watch.stream_submission_ids(responses, landed, folder, f"{folder}/checkpoint"):
        streams.run(query)
    return watch.raise_missing_alerts(spark, folder)


def stream_closing_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    folder, cores = _stream_folder(spark, "closing_reports"), load.cores(spark, base_dir)
    responses = stream_sources.stream_table(spark, base_dir, "responses")
    streams.run(watch.stream_submissions_in_time(responses, cores, folder, f"{folder}/checkpoint"))
    return watch.issue_closing_reports(spark, cores, folder)


def migration_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    return losses.migration_losses(
        load.cores(spark, base_dir), load.responses(spark, base_dir), load.questions(spark, base_dir),
        load.question_totals(spark, base_dir),
    )


def open_data_release(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = storage.work_dir(spark, "open_data", storage.new_snapshot_name())
    return spark.read.schema(release.RELEASE_SCHEMA).json(release.run_open_data_job(spark, base_dir, f"{folder}/release"))


def opinion_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return opinions.opinion_groups(load.cores(spark, base_dir), load.responses(spark, base_dir), load.questions(spark, base_dir))


def refresh_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    return refresh.refresh_from(spark, base_dir, storage.work_dir(spark, "document_store", storage.new_snapshot_name()))
