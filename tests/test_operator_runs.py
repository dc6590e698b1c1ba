"""Every building block and document job against the exact rows the hand-built collections must give."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from consultflow import operator_runs as ops
from consultflow.plans import documents
from tests.compare import normalise, spark_rows
from tests.fixture import CORES, QUESTIONS, RESPONSES, TOTALS, frames

CORE_FIELDS = (
    "name key type title shortName startDate endDate modifiedDate units totalFeedbacks feedbackStatus owners links sets meta"
).split()
CONSULTATIONS = [dict(zip(CORE_FIELDS, row)) for row in CORES]


def parents(c):
    return [link[0] for link in c["links"] or []]


def orders(c):
    return [s[0] for s in c["sets"]]


def sets_of(c):
    return [{"order": order, "questions": numbers} for order, numbers in c["sets"]]


def case_id(c):
    return c["meta"] and {"caseId": c["meta"][0]}


def kind(c):
    return "EUSurvey" if c["type"] == "OPC_LAUNCHED" else "BRP"


def matched():
    """Every submission with the consultation of its key."""
    return [(r, c) for r in RESPONSES for c in CONSULTATIONS if r[1] is not None and r[1] == c["key"]]


def questions_of(key):
    return [q for q in QUESTIONS if q[0] == key]


def answers_of(r):
    return r[4] or []


def group_rows():
    """(consultation, set order, linked question) of every consultation whose links are known."""
    return [(c, o, p) for c in CONSULTATIONS if c["links"] is not None for o in orders(c) for p in parents(c) or [None]]


def user_of(r, c, answer):
    name, surname, _, user_type, size, _ = r[3] or (None,) * 6
    return {
        "id": answer[1] if c["meta"] and c["meta"][0] == answer[0] else None,
        "name": f"{name} {surname}" if name is not None and surname is not None else None,
        "type": user_type, "companySize": size,
    }


def files_of(key, answer):
    number, text, translated, language, file, _, _ = answer
    paths = {
        name: file and f"attachments/{key}/999999/{folder}/no-feedback-id/{file}"
        for name, folder in (("originalFilePath", "UploadedFiles"), ("extractedFilePath", "ExtractedFiles"), ("englishTextFilePath", "TranslatedFiles"))
    }
    return {"name": file, "englishText": translated, "language": language, "originalText": text, **paths}


def opened(flag, closed):
    return "open" if flag == "true" else closed


SUMMARIES = [(t, q) for t in TOTALS for q in questions_of(t[0])]

EXPECTED = {
    "project_rename": [(c["key"], c["name"], case_id(c)) for c in CONSULTATIONS],
    "nested_field": [(u[0], u[2], u[3]) for u in (r[3] or (None,) * 6 for r in RESPONSES)],
    "object_id": [(r[0][0],) for r in RESPONSES],
    "array_field": [(c["name"], orders(c), [s[1] for s in c["sets"]]) for c in CONSULTATIONS],
    "derive_column": [(c["name"], c["type"], c["name"], kind(c)) for c in CONSULTATIONS],
    "filter_empty_array": [("c2", "PC-B", [])],
    "filter_linked": [(c["key"], c["name"], c["type"], case_id(c), o, p) for c, o, p in group_rows() if p is not None],
    "repartition": [(c["key"], c["name"], c["type"], case_id(c), o, p) for c, o, p in group_rows()],
    "explode_owners": [("c1", "o1"), ("c1", "o2"), ("c1", "o3"), ("c2", "o4"), ("c4", "o5")],
    "explode_set_order": [(c["name"], o, sets_of(c)) for c in CONSULTATIONS for o in orders(c)],
    "explode_product": [(c["name"], w, o, p) for c in CONSULTATIONS for w, o, p in product(c["owners"], orders(c), parents(c))],
    "array_length": [("c1", 2, 2, 3), ("c2", 0, 1, 1), ("c3", None, 1, 0), ("c4", 1, 1, 1)],
    "literals": [(c["name"], "question_number", None) for c in CONSULTATIONS],
    "question_type": [(*q[:2], q[3], opened(q[3], "closed"), opened(q[3], "close")) for q in QUESTIONS],
    "group_type": [("c1", 1, "close"), ("c1", 2, "open"), ("c2", 1, "section"), ("c3", 1, "section"), ("c3", 1, "section")],
    "join_inner": [(c["key"], r[0][0], c["name"]) for r, c in matched()],
    "join_broadcast": [(c["key"], r[0][0], c["name"]) for r, c in matched()],
    "join_many_to_many": [(t[0], t[1], q[1], q[3]) for t, q in SUMMARIES],
    "author_struct": [(c["name"], {"name": w}) for c in CONSULTATIONS for w in c["owners"]],
    "audit_struct": [(c["name"], {"uploadedBy": "BATCH"}) for c in CONSULTATIONS],
    "user_struct": [(r[0][0], a[0], user_of(r, c, a)) for r, c in matched() for a in answers_of(r)],
    "attachments_struct": [(r[0][0], files_of(r[1], a)) for r in RESPONSES for a in answers_of(r)],
    "explode_answers": [
        (r[0][0], *a[:6], a[6] and {"type": a[6][0], "score": a[6][1]}) for r in RESPONSES for a in answers_of(r)
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("collections"))
    for name, frame in frames(spark).items():
        frame.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def counted(rows):
    return Counter(normalise(tuple(row)) for row in rows)


@pytest.mark.parametrize("name", EXPECTED)
def test_operator_rows(spark, folder, name):
    assert spark_rows(getattr(ops, name)(spark, folder)) == counted(EXPECTED[name])


@pytest.mark.parametrize("name, table", [
    ("json_scan", "responses"), ("json_sink", "cores"), ("json_sink_single_file", "questions"), ("parquet_sink", "question_totals"),
])
def test_written_collections_read_back_unchanged(spark, folder, name, table):
    assert spark_rows(getattr(ops, name)(spark, folder)) == spark_rows(frames(spark)[table])


def test_columns_and_rows_are_dropped(spark, folder):
    left = ops.drop_columns(spark, folder)
    assert not {"sets", "links"} & set(left.columns) and len(left.columns) == len(CORE_FIELDS) - 2
    assert Counter(r["_id"]["$oid"] for r in ops.filter_by_key(spark, folder).collect()) == {"r1": 2, "r2": 1}
    places = ops.repartition(spark, folder).select("consultationId", F.spark_partition_id()).distinct()
    assert places.count() == places.select("consultationId").distinct().count()


def test_joins_over_several_tables(spark, folder):
    three = Counter((r.consultationId, r.feedbackId, r.question_number) for r in ops.join_three_way(spark, folder).collect())
    assert three == Counter((c["name"], r[0][0], q[1]) for r, c in matched() for q in questions_of(c["key"]))
    four = Counter(
        (r.consultationId, r.feedbackId, r.question_number, r.number) for r in ops.join_four_way(spark, folder).collect()
    )
    assert four == Counter((c["name"], r[0][0], t[1], q[1]) for r, c in matched() for t, q in SUMMARIES if t[0] == c["key"])


def test_feedback_documents(spark, folder):
    expected = []
    for (r, c), (g, order, parent) in product(matched(), group_rows()):
        if g is not c:
            continue
        country = {"PC-A": "Belgium" if r[3] else None}.get(r[1])
        for a, q in product(answers_of(r), questions_of(c["key"])):
            expected.append((
                c["name"], r[0][0], a[0], parent, order, a[0], opened(q[3], "closed"), a[1], r[2], a[2], country, a[5], kind(c),
                user_of(r, c, a), files_of(r[1], a),
            ))
    assert spark_rows(documents.feedbacks_from(spark, folder)) == counted(expected)


def test_consultation_documents(spark, folder):
    expected = []
    for r, c in matched():
        for a, q, owner, order in product(answers_of(r), questions_of(c["key"]), c["owners"], orders(c)):
            label = opened(q[3], "close")
            groups = {"id": order, "type": "section" if len(c["sets"]) == 1 else label, "questions": {
                "id": f"{r[1]}_{a[0]}", "text": q[2], "order": "question_number", "type": label, "answers": {"text": a[1]},
            }}
            plain = [c[f] for f in ("title", "shortName", "type", "startDate", "endDate", "modifiedDate")]
            expected.append((
                c["name"], c["key"], *plain, kind(c), c["units"], c["totalFeedbacks"], c["feedbackStatus"], {"name": owner}, groups,
                {"uploadedBy": "BATCH"},
            ))
    assert spark_rows(documents.consultations_from(spark, folder)) == counted(expected)


def test_analytics_documents(spark, folder):
    def columns(rows, *names):
        return {name: None if rows is None else [row[i] for row in rows] for i, name in enumerate(names)}

    expected = []
    for r, c in matched():
        pairs = [(t, q) for t, q in SUMMARIES if t[0] == c["key"]]
        for a, _, owner, (t, q) in product(answers_of(r), parents(c), c["owners"], pairs):
            mood, (sentences, words, entities) = a[6] or (None, None), t[2]
            stats = {
                "sentiment": {"finalSentiment": mood[0], "sentimentScore": mood[1]}, "mainSentences": sentences,
                "keyPhrase": columns(words, "rank", "text"), "mainEntities": columns(entities, "score", "type", "text"),
            }
            user = user_of(r, c, a)
            expected.append((
                c["name"], a[0], opened(q[3], "closed"), c["key"], c["title"], c["shortName"], c["key"], c["type"], r[2], user["type"],
                user["companySize"], c["startDate"], c["endDate"], kind(c), c["units"], stats, {"name": owner},
            ))
    assert expected and spark_rows(documents.analytics_from(spark, folder)) == counted(expected)
