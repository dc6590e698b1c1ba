"""Documents per question and person, related consultations, answer changes and the migration, against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from consultflow import runs
from consultflow.operators.numbering import numbered
from consultflow.plans import documents, reports
from consultflow.sources import collections as load
from consultflow.sources import schemas
from tests.test_reports import Tables, parse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Tables(folder)


def test_numbers_continue_across_ranges(spark):
    rows = spark.createDataFrame([("hot" if i % 3 else "cold", i * 7919 % 3000) for i in range(3000)], "k string, v int")
    got = defaultdict(list)
    for r in numbered(rows.repartition(5), ["k"], ["v"]).collect():
        got[r.k].append((r.number, r.v))
    for pairs in got.values():
        assert [n for n, _ in sorted(pairs)] == list(range(len(pairs)))
        assert [v for _, v in sorted(pairs)] == sorted(v for _, v in pairs)


def test_gathered_answers_are_not_joined_again(spark, data_root):
    """The documents hold all answer texts, so a join after they are built would move every text once more."""
    documents = runs.consultation_documents_by_question(spark, f"{data_root}/sf0.001")
    above = documents._jdf.queryExecution().optimizedPlan().toString().split("collect_list(answer")
    assert len(above) > 1 and "Join" not in above[0]


def by_question(t, size):
    given = defaultdict(list)
    for r in sorted(t.latest, key=lambda r: r["oid"]):
        for a in r["answers"] or []:
            given[r["key"], a.get("question_number")].append((r["oid"], a.get("answer_text")))
    texts = defaultdict(list)
    for q in t.questions.itertuples():
        texts[q.public_consultation_id, q.question_number].append(q.question_text)
    for c in t.cores.itertuples():
        sets = parse(c.sets)
        for key, number in t.question_keys:
            if key != c.displayName:
                continue
            opened = "open" if (key, number) in t.open else "close"
            answers = given[key, number]
            for part in range(max(1, math.ceil(len(answers) / size))):
                yield (
                    c.name, f"{key}_{number}", part + 1,
                    min((s["order"] for s in sets or [] if number in (s["questions"] or [])), default=None),
                    "section" if sets is not None and len(sets) == 1 else opened,
                    min((x for x in texts[key, number] if x is not None), default=None), opened,
                    tuple(c.owners) if c.owners is not None else (), tuple(answers[part * size:(part + 1) * size]),
                )


def test_user_profiles(spark, case):
    folder, _ = case
    people = defaultdict(list)
    for r in runs.respondents(spark, folder).collect():
        email = (r.email or "").strip().lower()
        if email:
            people[email].append(r)
    expected = {}
    for email, rows in people.items():
        last = max(rows, key=lambda r: (r.submitted_at, r.feedbackId))
        listed = sorted(((r.consultationId, r.feedbackId, r.userId) for r in rows), key=lambda x: x[:2])
        expected[email] = (last.fullName, last.userType, last.companySize, last.country, last.language, listed)
    got = {r.email: (*r[1:6], [tuple(x) for x in r.feedbacks]) for r in runs.user_profiles(spark, folder).collect()}
    assert got == expected


def closest(rows, k=5):
    """Similarities of all pairs, and the k greatest of each consultation."""
    vectors, df = defaultdict(dict), Counter(r.lemma for r in rows)
    n = len({r.consultationKey for r in rows})
    for r in rows:
        vectors[r.consultationKey][r.lemma] = r.total * math.log(n / df[r.lemma])
    size = {a: math.sqrt(sum(w * w for w in v.values())) for a, v in vectors.items()}
    similar = {
        (a, b): sum(w * v.get(lemma, 0) for lemma, w in u.items()) / (size[a] * size[b])
        for a, u in vectors.items() for b, v in vectors.items() if a != b and size[a] and size[b]
    }
    best = {a: sorted((s for (x, _), s in similar.items() if x == a and s > 0), reverse=True)[:k] for a in vectors}
    return similar, {a: s for a, s in best.items() if s}


@pytest.mark.parametrize("crowded", [False, True])
def test_related_consultations(spark, medium_dir, crowded):
    totals = load.question_totals(spark, medium_dir)
    if crowded:
        # Sixty consultations that share common words to different degrees, and some rare ones.
        words = [(f"k{i:02}", 1, ([], [(1 + i * j % 7, f"w{j}") for j in range(1, 30) if i % j < 3] + [(9, f"r{i // 4}")], None))
                 for i in range(60)]
        totals = spark.createDataFrame(words, schemas.QUESTION_TOTALS)
    similar, best = closest(reports.keyword_rollup(totals).collect())
    got = defaultdict(list)
    for r in reports.related_consultations(totals).orderBy("consultationKey", "rank").collect():
        assert r.similarity == pytest.approx(similar[r.consultationKey, r.relatedKey])
        got[r.consultationKey].append(r.similarity)
        assert r.rank == len(got[r.consultationKey])
    assert got.keys() == best.keys()
    assert all(got[a] == pytest.approx(best[a]) for a in best)


def test_related_consultations_are_found_across_blocks(spark):
    # Made-up keywords: thirty consultations that share words to different degrees.
    words = [(f"k{i:02}", 1, ([], [(1 + i * j % 7, f"w{j}") for j in range(1, 20) if i % j < 3], None)) for i in range(30)]
    totals = spark.createDataFrame(words, schemas.QUESTION_TOTALS)
    similar, best = closest(reports.keyword_rollup(totals).collect())
    got = defaultdict(list)
    for r in reports.related_consultations(totals, block=8).orderBy("consultationKey", "rank").collect():
        assert r.similarity == pytest.approx(similar[r.consultationKey, r.relatedKey])
        got[r.consultationKey].append(r.similarity)
    assert got.keys() == best.keys() and all(got[a] == pytest.approx(best[a]) for a in best)
