"""Jobs compared with independent DuckDB statements over the raw tables."""

from __future__ import annotations

import pytest

from consultflow import runs
from consultflow.plans import oracle_sql
from tests.compare import assert_same

CASES = [
    ("users", runs.users, oracle_sql.USERS),
    ("count_consultations", runs.count_consultations, oracle_sql.COUNT_CONSULTATIONS),
    ("count_unlinked", runs.count_unlinked, oracle_sql.COUNT_UNLINKED),
    ("consultation_link_groups", runs.consultation_link_groups, oracle_sql.CONSULTATION_LINK_GROUPS),
    ("flag_value_audit", runs.flag_value_audit, oracle_sql.FLAG_VALUE_AUDIT),
    ("duplicate_responses", runs.duplicate_responses, oracle_sql.DUPLICATE_RESPONSES),
    ("feedback_count_reconciliation", runs.feedback_count_reconciliation, oracle_sql.FEEDBACK_COUNT_RECONCILIATION),
    ("consultations_without_responses", runs.consultations_without_responses, oracle_sql.CONSULTATIONS_WITHOUT_RESPONSES),
    ("language_mix", runs.language_mix, oracle_sql.LANGUAGE_MIX),
    ("repeat_respondents", runs.repeat_respondents, oracle_sql.REPEAT_RESPONDENTS),
    ("orphan_responses", runs.orphan_responses, oracle_sql.ORPHAN_RESPONSES),
    ("unanswered_questions", runs.unanswered_questions, oracle_sql.UNANSWERED_QUESTIONS),
    ("answers_without_question", runs.answers_without_question, oracle_sql.ANSWERS_WITHOUT_QUESTION),
    ("cross_consultation_respondents", runs.cross_consultation_respondents, oracle_sql.CROSS_CONSULTATION_RESPONDENTS),
    ("attachment_manifest", runs.attachment_manifest, oracle_sql.ATTACHMENT_MANIFEST),
    ("sentiment_by_question", runs.sentiment_by_question, oracle_sql.SENTIMENT_BY_QUESTION),
    ("keyword_rollup", runs.keyword_rollup, oracle_sql.KEYWORD_ROLLUP),
    ("top_keywords", runs.top_keywords, oracle_sql.TOP_KEYWORDS),
    ("consultation_summary", runs.consultation_summary, oracle_sql.CONSULTATION_SUMMARY),
    ("closed_answer_distribution", runs.closed_answer_distribution, oracle_sql.CLOSED_ANSWER_DISTRIBUTION),
    ("top_answers_per_question", runs.top_answers_per_question, oracle_sql.TOP_ANSWERS_PER_QUESTION),
    ("respondent_type_mix", runs.respondent_type_mix, oracle_sql.RESPONDENT_TYPE_MIX),
    ("top_consultations", runs.top_consultations, oracle_sql.TOP_CONSULTATIONS),
    ("owner_workload", runs.owner_workload, oracle_sql.OWNER_WORKLOAD),
    ("question_answer_rate", runs.question_answer_rate, oracle_sql.QUESTION_ANSWER_RATE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, job, sql, folder):
    path = f"{data_root}/{folder}" if folder != "odd" else f"{data_root.rstrip('/')}/odd"
    assert_same(job(spark, path), sql, path)
