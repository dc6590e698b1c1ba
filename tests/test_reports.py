"""Reports against plain-Python computations over the same Parquet tables."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from consultflow import runs


def parse(text):
    try:
        return json.loads(text) if text is not None else None
    except ValueError:
        return None


class Tables:
    def __init__(self, folder):
        self.cores = pd.read_parquet(f"{folder}/cores.parquet")
        self.questions = pd.read_parquet(f"{folder}/questions.parquet")
        raw = pd.read_parquet(f"{folder}/responses.parquet")
        self.responses = [
            {
                "oid": json.loads(r["_id"])["$oid"],
                "key": r["public_consultation_id"],
                "lang": r["open_answers_language"],
                "user": parse(r["user_info"]) or {},
                "answers": parse(r["questions_answers_list"]),
                "submitted": r["submitted_at"],
                "modified": r["modified_at"],
            }
            for r in raw.to_dict("records")
        ]
        latest = {}
        for r in self.responses:
            if r["oid"] not in latest or r["modified"] > latest[r["oid"]]["modified"]:
                latest[r["oid"]] = r
        self.latest = list(latest.values())
        self.open = {
            (k, n) for k, n, f in zip(self.questions.public_consultation_id, self.questions.question_number, self.questions.is_open)
            if k is not None and f == "true"
        }
        self.question_keys = {
            (k, n) for k, n in zip(self.questions.public_consultation_id, self.questions.question_number) if k is not None
        }


def normal(text):
    if text is None:
        return None
    folded = " ".join(unicodedata.normalize("NFC", text).lower().split())
    return folded or None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, Tables(folder)


def test_latest_responses(spark, case):
    folder, t = case
    got = {r["_id"]["$oid"]: r["modified_at"] for r in runs.latest_responses(spark, folder).collect()}
    assert got == {r["oid"]: r["modified"].to_pydatetime().replace(tzinfo=None) for r in t.latest}


def test_campaign_answers(spark, case):
    folder, t = case
    carriers = defaultdict(set)
    for r in t.latest:
        for a in r["answers"] or []:
            text = normal(a.get("answer_text"))
            if r["key"] is not None and (r["key"], a.get("question_number")) in t.open and text:
                carriers[(r["key"], text)].add(r["oid"])
    expected = {k: len(v) for k, v in carriers.items() if len(v) >= 10}
    got = {(r.consultationKey, r.text): r.submissions for r in runs.campaign_answers(spark, folder).collect()}
    assert got == expected


def test_closed_answer_distribution(spark, case):
    folder, t = case
    closed = t.question_keys - t.open
    counts = Counter()
    for r in t.latest:
        for a in r["answers"] or []:
            if (r["key"], a.get("question_number")) in closed:
                counts[(r["key"], a.get("question_number"), a.get("answer_text"))] += 1
    got = {(r.consultationKey, r.questionId, r.answer): r.answers for r in runs.closed_answer_distribution(spark, folder).collect()}
    assert got == dict(counts)


def test_consultation_summary(spark, case):
    folder, t = case
    expected = {}
    for c in t.cores.itertuples():
        subs = [r for r in t.latest if c.displayName is not None and r["key"] == c.displayName]
        emails = {(r["user"].get("email") or "").strip().lower() for r in subs} - {""}
        expected[c.name] = (
            len(subs),
            sum(len(r["answers"] or []) for r in subs),
            len(emails),
            sum(1 for r in subs for a in (r["answers"] or []) if a.get("nameAttachment") is not None),
        )
    got = {
        r.consultationId: (r.submissions, r.answers, r.respondents, r.attachments)
        for r in runs.consultation_summary(spark, folder).collect()
    }
    assert got == expected


def test_top_consultations_keeps_ties(spark, case):
    folder, t = case
    counted = Counter()
    seen = set()
    for r in t.responses:
        if r["key"] is not None and (r["key"], r["oid"]) not in seen:
            seen.add((r["key"], r["oid"]))
            counted[r["key"]] += 1
    per_core = {c.name: counted.get(c.displayName, 0) if c.displayName is not None else 0 for c in t.cores.itertuples()}
    expected = {n: 1 + sum(1 for v in per_core.values() if v > s) for n, s in per_core.items()}
    expected = {n: rank for n, rank in expected.items() if rank <= 20}
    got = {r.consultationId: r.rank for r in runs.top_consultations(spark, folder).collect()}
    assert got == expected


def test_respondent_cube_subtotals(spark, case):
    folder, _ = case
    cube = runs.respondent_cube(spark, folder)
    by_level = {r.level: r.submissions for r in cube.filter("level = 7").collect()}
    mix = runs.respondent_type_mix(spark, folder).groupBy().sum("submissions").first()[0]
    assert by_level[7] <= mix
    assert {r.level for r in cube.select("level").distinct().collect()} == set(range(8))


def test_data_quality_summary_lists_every_check(spark, case):
    folder, t = case
    got = {r.check: r.rows for r in runs.data_quality_summary(spark, folder).collect()}
    assert len(got) == 12
    assert got["responses_null_key"] == sum(1 for r in t.responses if r["key"] is None)
    assert got["cores_null_key"] == int(t.cores.displayName.isna().sum())
    assert got["questions_noncanonical_flag"] == int((~t.questions.is_open.isin(["true", "false"])).sum())
    assert got["responses_superseded"] == len({(r["oid"], r["modified"]) for r in t.responses}) - len(t.latest)


def test_answer_length_quantiles_within_rank_tolerance(spark, case):
    folder, t = case
    lengths = defaultdict(list)
    for r in t.latest:
        for a in r["answers"] or []:
            if (r["key"], a.get("question_number")) in t.open:
                text = a.get("answer_text")
                lengths[(r["key"], a.get("question_number"))].append(
                    len(unicodedata.normalize("NFC", text).strip()) if text is not None else 0
                )
    got = {(r.consultationKey, r.questionId): r for r in runs.answer_length_quantiles(spark, folder).collect()}
    assert set(got) == set(lengths)
    for key, values in lengths.items():
        ordered = sorted(values)
        n = len(ordered)
        row = got[key]
        assert row.answers == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n, (key, q, value)


def test_written_tables_round_trip(spark, medium_dir, scratch):
    from consultflow.plans import reports
    from consultflow.sources import schemas

    path = reports.run_latest_responses_job(spark, medium_dir, f"{scratch}/latest")
    written = spark.read.schema(schemas.RESPONSES).parquet(path)
    fresh = runs.latest_responses(spark, medium_dir)
    assert written.exceptAll(fresh).count() == 0 and fresh.exceptAll(written).count() == 0
    again = reports.latest_responses(written)
    assert again.exceptAll(written).count() == 0 and written.exceptAll(again).count() == 0
    facts = spark.read.parquet(reports.run_answer_facts_job(spark, medium_dir, f"{scratch}/facts"))
    assert facts.count() == runs.answer_facts(spark, medium_dir).count()


def test_consultation_documents_match_plain_python(spark, case):
    folder, t = case
    answer_counts = Counter()
    for r in t.latest:
        for a in r["answers"] or []:
            answer_counts[(r["key"], a.get("question_number"))] += 1
    texts = defaultdict(list)
    for k, n, text in zip(t.questions.public_consultation_id, t.questions.question_number, t.questions.question_text):
        texts[(k, n)].append(text)
    got = {r.consultationId: r for r in runs.consultation_documents(spark, folder).collect()}
    assert set(got) == set(t.cores.name)
    for c in t.cores.to_dict("records"):
        doc = got[c["name"]]
        sets = sorted(parse(c["sets"]) or [], key=lambda s: s["order"])
        assert [g.id for g in doc.groups] == [s["order"] for s in sets]
        for group, s in zip(doc.groups, sets):
            key = c["displayName"]
            assert [q.id for q in group.questions] == [
                None if key is None else f"{key}_{n}" for n in (s["questions"] or [])
            ]
            for q, n in zip(group.questions, s["questions"] or []):
                assert q.answers == (answer_counts[(key, n)] if key is not None else 0)
                candidates = [x for x in texts.get((key, n), []) if x is not None]
                assert q.text == (min(candidates) if candidates else None)
                assert q.type == ("open" if (key, n) in t.open else "close")


def test_feedbacks_by_question_row_law(spark, case):
    folder, t = case
    matches = Counter(k for k in t.cores.displayName if k is not None)
    expected = sum(len(r["answers"] or []) * matches[r["key"]] for r in t.responses if r["key"] is not None)
    assert runs.feedbacks_by_question(spark, folder).count() == expected


def test_infer_drop_schema_reads_every_line(spark, case):
    folder, _ = case
    raw = pd.read_parquet(f"{folder}/response_drops.parquet")
    inferred = runs.infer_drop_schema(spark, folder)
    assert "questions_answers_list" in inferred.columns
    assert inferred.count() == sum(1 for line in raw.line if line.strip())


def _label(value):
    cleaned = (value or "").strip().lower()
    return cleaned or "unknown"


def _country(text):
    if text is None or not text.strip().startswith("{") or not text.strip().endswith("}"):
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    value = doc.get("country")
    return value if isinstance(value, str) else None


def _matched(t):
    keys = defaultdict(list)
    for c in t.cores.to_dict("records"):
        if c["displayName"] is not None:
            keys[c["displayName"]].append(c)
    return keys


def test_type_and_country_mix(spark, case):
    folder, t = case
    keys = _matched(t)
    types, countries = Counter(), Counter()
    for r in t.latest:
        for c in keys.get(r["key"], []):
            types[(c["name"], _label(r["user"].get("ind_type")))] += 1
            countries[(c["name"], _label(_country(r["user"].get("countries"))))] += 1
    got_types = {(r.consultationId, r.userType): r.submissions for r in runs.respondent_type_mix(spark, folder).collect()}
    got_countries = {(r.consultationId, r.country): r.submissions for r in runs.country_mix(spark, folder).collect()}
    assert got_types == dict(types) and got_countries == dict(countries)
    shares = defaultdict(float)
    for r in runs.country_mix(spark, folder).collect():
        shares[r.consultationId] += r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())


def test_respondent_id_coverage_and_answer_rate(spark, case):
    folder, t = case
    got = {r.consultationId: (r.submissions, r.withCaseId) for r in runs.respondent_id_coverage(spark, folder).collect()}
    expected = {}
    for c in t.cores.to_dict("records"):
        case_id = (parse(c["questions_metadata"]) or {}).get("caseId")
        if case_id is None:
            continue
        subs = [r for r in t.latest if c["displayName"] is not None and r["key"] == c["displayName"]]
        with_case = sum(
            1 for r in subs
            if any(a.get("question_number") == case_id and (a.get("answer_text") or "").strip() for a in r["answers"] or [])
        )
        expected[c["name"]] = (len(subs), with_case)
    assert got == expected
    per_key = Counter(r["key"] for r in t.latest)
    answered = Counter()
    for r in t.latest:
        for n in {a.get("question_number") for a in r["answers"] or [] if (a.get("answer_text") or "").strip()}:
            answered[(r["key"], n)] += 1
    rates = {(r.consultationKey, r.questionId): (r.submissions, r.answered) for r in runs.question_answer_rate(spark, folder).collect()}
    assert rates == {(k, n): (per_key[k], answered[(k, n)]) for k, n in t.question_keys}


def test_country_parse_failures(spark, case):
    folder, t = case
    expected = {}
    for r in t.latest:
        text = r["user"].get("countries")
        if text is None or _country(text) is not None:
            continue
        if not text.strip():
            reason = "empty"
        elif _country_object(text) is None:
            reason = "malformed"
        else:
            reason = "no_country"
        expected[r["oid"]] = reason
    got = {r.feedbackId: r.reason for r in runs.country_parse_failures(spark, folder).collect()}
    assert got == expected


def _country_object(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) and text.strip().endswith("}") else None


def test_response_versions(spark, case):
    folder, t = case
    by_id = defaultdict(list)
    for r in t.responses:
        by_id[r["oid"]].append(r)
    got = {r.feedbackId: (r.versions, r.rows, r.answers_changed) for r in runs.response_versions(spark, folder).collect()}
    expected = {}
    for oid, rows in by_id.items():
        first = min(rows, key=lambda r: r["modified"])
        last = max(rows, key=lambda r: r["modified"])
        expected[oid] = (len({r["modified"] for r in rows}), len(rows), first["answers"] != last["answers"])
    assert got == expected


def test_set_coverage_and_catalog(spark, case):
    folder, t = case
    defined = defaultdict(set)
    for k, n in t.question_keys:
        defined[k].add(n)
    expected = {}
    for c in t.cores.to_dict("records"):
        sets = parse(c["sets"])
        if sets is None:
            continue
        listed = [n for s in sets for n in (s.get("questions") or [])]
        numbers = defined.get(c["displayName"], set()) if c["displayName"] is not None else set()
        missing = sorted(numbers - set(listed))
        unknown = sorted(set(listed) - numbers)
        repeated = sorted(n for n, k in Counter(listed).items() if k > 1)
        if missing or unknown or repeated:
            expected[c["name"]] = (missing, unknown, repeated)
    got = {r.consultationId: (r.missing, r.unknown, r.repeated) for r in runs.set_coverage_check(spark, folder).collect()}
    assert got == expected
    catalog = {(r.consultationId, r.questionKey): (r.groupId, r.isCaseId, r.questionType) for r in runs.question_catalog(spark, folder).collect()}
    for c in t.cores.to_dict("records"):
        key = c["displayName"]
        if key is None:
            continue
        case_id = (parse(c["questions_metadata"]) or {}).get("caseId")
        for n in defined.get(key, set()):
            orders = [s["order"] for s in parse(c["sets"]) or [] if n in (s.get("questions") or [])]
            row = catalog[(c["name"], f"{key}_{n}")]
            assert row == (min(orders) if orders else None, case_id == n, "open" if (key, n) in t.open else "closed")


def test_daily_and_late_submissions(spark, case):
    folder, t = case
    import datetime as dt

    keys = _matched(t)
    earliest = {}
    for r in t.responses:
        if r["oid"] not in earliest or r["submitted"] < earliest[r["oid"]]["submitted"]:
            earliest[r["oid"]] = r
    daily = Counter()
    for r in earliest.values():
        for c in keys.get(r["key"], []):
            daily[(c["name"], r["submitted"].tz_convert("UTC").date())] += 1
    got = {(r.consultationId, r.day): r.submissions for r in runs.daily_submissions(spark, folder).collect()}
    assert got == dict(daily)
    late = {}
    for r in t.latest:
        for c in keys.get(r["key"], []):
            if c["endDate"] is None:
                continue
            closed = dt.datetime.fromisoformat(c["endDate"]).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
            submitted = r["submitted"].to_pydatetime()
            if submitted >= closed:
                late[(r["oid"], c["name"])] = round((submitted - closed).total_seconds() / 3600, 6)
    got_late = {(r.feedbackId, r.consultationId): round(r.hours_late, 6) for r in runs.late_submissions(spark, folder).collect()}
    assert got_late == late


def test_approximate_and_sampled_reports_keep_their_bounds(spark, case):
    folder, t = case
    emails = defaultdict(set)
    for r in t.responses:
        if r["key"] is not None:
            e = (r["user"].get("email") or "").strip().lower()
            emails[r["key"]]
            if e:
                emails[r["key"]].add(e)
    got = {r.consultationKey: r.respondents for r in runs.approx_distinct_respondents(spark, folder).collect()}
    assert set(got) == set(emails)
    for k, v in emails.items():
        assert abs(got[k] - len(v)) <= max(0.02 * len(v), 1)
    sample = runs.stratified_response_sample(spark, folder).collect()
    per_key = Counter(r["key"] for r in t.latest if r["key"] is not None)
    drawn = Counter(r.consultationKey for r in sample)
    assert drawn == Counter({k: min(100, n) for k, n in per_key.items()})
    assert len({r.feedbackId for r in sample}) == len(sample)


def test_owner_workload_and_top_answers(spark, case):
    folder, t = case
    owned = defaultdict(set)
    for c in t.cores.to_dict("records"):
        for owner in c["owners"] if c["owners"] is not None else []:
            if owner is not None and owner.strip():
                owned[owner.strip()].add((c["name"], c["displayName"]))
    ids_by_key = defaultdict(set)
    for r in t.responses:
        ids_by_key[r["key"]].add(r["oid"])
    expected = {
        o: (len({n for n, _ in cs}), len(set().union(*[ids_by_key.get(k, set()) for _, k in cs if k is not None])))
        for o, cs in owned.items()
    }
    got = {r.owner: (r.consultations, r.submissions) for r in runs.owner_workload(spark, folder).collect()}
    assert got == expected
    closed = t.question_keys - t.open
    counts = defaultdict(Counter)
    for r in t.latest:
        for a in r["answers"] or []:
            if (r["key"], a.get("question_number")) in closed:
                counts[(r["key"], a.get("question_number"))][a.get("answer_text")] += 1
    top = {}
    for q, c in counts.items():
        for answer, n in c.items():
            rank = 1 + sum(1 for m in c.values() if m > n)
            if rank <= 3:
                top[(q[0], q[1], answer)] = (n, rank)
    got_top = {(r.consultationKey, r.questionId, r.answer): (r.answers, r.rank) for r in runs.top_answers_per_question(spark, folder).collect()}
    assert got_top == top


def test_translation_and_sentiment_by_type(spark, case):
    folder, t = case
    coverage = defaultdict(lambda: [0, 0])
    for r in t.latest:
        for a in r["answers"] or []:
            if r["key"] is not None and (r["key"], a.get("question_number")) in t.open:
                cell = coverage[(r["key"], _label(a.get("source_language")))]
                cell[0] += 1
                cell[1] += 1 if (a.get("translated_answer") or "").strip() else 0
    got = {(r.consultationKey, r.sourceLanguage): [r.openAnswers, r.translated] for r in runs.translation_coverage(spark, folder).collect()}
    assert got == dict(coverage)
    keys = _matched(t)
    profile = defaultdict(Counter)
    for r in t.latest:
        for c in keys.get(r["key"], []):
            for a in r["answers"] or []:
                s = a.get("main_sentiment_en") or {}
                if s.get("type") is not None:
                    kind = s["type"].strip().lower()
                    cell = profile[(c["name"], _label(r["user"].get("ind_type")))]
                    cell["labelled"] += 1
                    cell[kind if kind in ("positive", "negative", "neutral") else "other"] += 1
    got_profile = {
        (r.consultationId, r.userType): (r.labelled, r.positive, r.negative, r.neutral, r.other)
        for r in runs.sentiment_by_respondent_type(spark, folder).collect()
    }
    assert got_profile == {
        k: (v["labelled"], v["positive"], v["negative"], v["neutral"], v["other"]) for k, v in profile.items()
    }


def test_respondents_lift_the_case_answer(spark, case):
    folder, t = case
    keys = _matched(t)
    expected = {}
    for r in t.latest:
        for c in keys.get(r["key"], []):
            case_id = (parse(c["questions_metadata"]) or {}).get("caseId")
            hits = [a.get("answer_text") for a in r["answers"] or [] if case_id is not None and a.get("question_number") == case_id]
            expected[(r["oid"], c["name"])] = (hits[0] if hits else None, _country(r["user"].get("countries")))
    got = {(r.feedbackId, r.consultationId): (r.userId, r.country) for r in runs.respondents(spark, folder).collect()}
    assert got == expected


def test_approx_top_answers_bounds(spark, case):
    folder, t = case
    counts = Counter()
    for r in t.latest:
        for a in r["answers"] or []:
            text = normal(a.get("answer_text"))
            if (r["key"], a.get("question_number")) in t.open and r["key"] is not None and text:
                counts[text] += 1
    n = sum(counts.values())
    got = {r.text: r.approxCount for r in runs.approx_top_answers(spark, folder).collect()}
    for text, c in counts.items():
        if c >= 0.001 * n:
            assert text in got
        if c < 0.0005 * n:
            assert text not in got
    for text, approx in got.items():
        assert abs(approx - counts[text]) <= 0.0005 * n


def test_question_keywords_tfidf(spark, case):
    import math

    import regex

    folder, t = case
    tf = defaultdict(Counter)
    documents = set()
    for r in t.latest:
        for a in r["answers"] or []:
            key = (r["key"], a.get("question_number"))
            if r["key"] is None or key not in t.open:
                continue
            documents.add(key)
            translated = a.get("translated_answer")
            text = translated if translated is not None and translated.strip() else a.get("answer_text")
            for term in regex.findall(r"\p{L}+", text or ""):
                tf[key][term.lower()] += 1
    df = Counter(term for counts in tf.values() for term in counts)
    n = len(documents)
    expected = {}
    for key, counts in tf.items():
        scored = sorted(((-c * math.log(n / df[term]), term) for term, c in counts.items()))[:10]
        for rank, (score, term) in enumerate(scored, start=1):
            expected[(key[0], key[1], term)] = (round(-score, 6), rank)
    got = {
        (r.consultationKey, r.questionId, r.term): (round(r.score, 6), r.rank)
        for r in runs.question_keywords_tfidf(spark, folder).collect()
    }
    assert got == expected


def test_entity_rollup(spark, case):
    folder, _ = case
    totals = pd.read_parquet(f"{folder}/question_totals.parquet")
    mentions, scores = Counter(), defaultdict(list)
    for key, doc in zip(totals.public_consultation_id, totals.total_answers):
        if key is None:
            continue
        for e in (parse(doc) or {}).get("main_entities_en") or []:
            text = e.get("text")
            entity = unicodedata.normalize("NFC", text).strip() if text is not None else None
            if not entity:
                continue
            cell = (key, entity, e.get("type"))
            mentions[cell] += 1
            if e.get("score") is not None:
                scores[cell].append(e["score"])
    got = {(r.consultationKey, r.entity, r.type): (r.mentions, r.maxScore) for r in runs.entity_rollup(spark, folder).collect()}
    assert got == {c: (m, max(scores[c]) if scores[c] else None) for c, m in mentions.items()}


def test_linked_groups_preview_order(spark, case):
    folder, _ = case
    groups = [r for r in runs.consultation_link_groups(spark, folder).collect() if r.linkedQuestionId is not None]

    def order(r):
        case_id = r.questions_metadata.caseId if r.questions_metadata is not None else None
        return tuple((v is not None, v) for v in (r.consultationId, r.order, r.linkedQuestionId, r.joinId, r.type, case_id))

    expected = sorted(groups, key=order)[:20]
    got = runs.linked_groups_preview(spark, folder).collect()
    assert [order(r) for r in got] == [order(r) for r in expected]


def test_respondent_cube_exact(spark, case):
    folder, t = case
    keys = _matched(t)
    cells = defaultdict(set)
    for r in t.latest:
        for c in keys.get(r["key"], []):
            dims = (c["name"], _label(r["user"].get("ind_type")), _label(_country(r["user"].get("countries"))))
            for level in range(8):
                cell = tuple(None if level & bit else value for bit, value in zip((4, 2, 1), dims))
                cells[cell + (level,)].add(r["oid"])
    got = {(r.consultationId, r.userType, r.country, r.level): r.submissions for r in runs.respondent_cube(spark, folder).collect()}
    assert got == {k: len(v) for k, v in cells.items()}


def test_classifiers_label_exactly_the_unlabelled_answers(spark, case):
    folder, t = case
    sentiments = {"positive", "negative", "neutral"}
    languages = {"en", "fr", "de", "es", "it", "pl", "nl", "pt"}
    no_sentiment, no_language = set(), set()
    for r in t.latest:
        for position, a in enumerate(r["answers"] or [], start=1):
            if r["key"] is None or (r["key"], a.get("question_number")) not in t.open:
                continue
            kind = ((a.get("main_sentiment_en") or {}).get("type") or "").strip().lower()
            if kind not in sentiments:
                no_sentiment.add((r["oid"], position))
            if (a.get("source_language") or "").strip().lower() not in languages:
                no_language.add((r["oid"], position))
    predicted = runs.sentiment_classifier(spark, folder).collect()
    assert {(r.feedbackId, r.position) for r in predicted} == no_sentiment
    assert {r.predicted for r in predicted} <= sentiments
    filled = runs.answer_language_classifier(spark, folder).collect()
    assert {(r.feedbackId, r.position) for r in filled} == no_language
    assert {r.language for r in filled} <= languages


def test_answer_facts_values(spark, case):
    folder, t = case
    expected = {}
    for r in t.latest:
        language = r["lang"].strip().lower() if r["lang"] is not None else None
        for position, a in enumerate(r["answers"] or [], start=1):
            kind = (a.get("main_sentiment_en") or {}).get("type")
            expected[(r["oid"], position)] = (
                r["key"], a.get("question_number"), a.get("answer_text"), a.get("group"),
                kind.lower() if kind is not None else None, language,
            )
    got = {
        (r.feedbackId, r.position): (r.consultationKey, r.questionId, r.answer_text, r.poolId, r.sentimentType, r.language)
        for r in runs.answer_facts(spark, folder).collect()
    }
    assert got == expected


def test_feedbacks_by_question_values(spark, case):
    folder, t = case
    keys = _matched(t)
    expected = Counter()
    for r in t.responses:
        for c in keys.get(r["key"], []):
            sets = parse(c["sets"]) or []
            links = [l.get("parentId") for l in parse(c["links"]) or []]
            for a in r["answers"] or []:
                n = a.get("question_number")
                orders = [s["order"] for s in sets if n in (s.get("questions") or [])]
                expected[(c["name"], r["oid"], n, min(orders) if orders else None,
                          "open" if (r["key"], n) in t.open else "closed", tuple(links))] += 1
    got = Counter(
        (r.consultationId, r.feedbackId, r.questionId, r.groupId, r.questionType, tuple(r.linkedQuestionIds))
        for r in runs.feedbacks_by_question(spark, folder).collect()
    )
    assert got == expected


def test_data_quality_summary_exact(spark, case):
    folder, t = case
    raw = pd.read_parquet(f"{folder}/responses.parquet")
    questions = t.questions
    known = set(t.cores.displayName.dropna())
    rows = raw.to_dict("records")
    expected = {
        "responses_null_key": sum(1 for r in t.responses if r["key"] is None),
        "responses_unknown_key": sum(1 for r in t.responses if r["key"] is not None and r["key"] not in known),
        "responses_null_answers": sum(1 for r in rows if parse(r["questions_answers_list"]) is None),
        "responses_empty_answers": sum(1 for r in rows if parse(r["questions_answers_list"]) == []),
        "responses_exact_repeats": len(rows) - len({tuple(str(v) for v in r.values()) for r in rows}),
        "responses_superseded": len({(r["oid"], r["modified"]) for r in t.responses}) - len(t.latest),
        "responses_bad_countries": sum(
            1 for r in t.responses if r["user"].get("countries") is not None and _country(r["user"]["countries"]) is None
        ),
        "questions_null_key": int(questions.public_consultation_id.isna().sum()),
        "questions_exact_repeats": len(questions) - len(questions.drop_duplicates()),
        "questions_noncanonical_flag": int((~questions.is_open.isin(["true", "false"])).sum()),
        "cores_null_key": int(t.cores.displayName.isna().sum()),
        "cores_null_links": int(t.cores.links.isna().sum()),
    }
    got = {r.check: r.rows for r in runs.data_quality_summary(spark, folder).collect()}
    assert got == expected


def test_stratified_sample_is_seeded(spark, data_root):
    from consultflow.plans import reports
    from consultflow.sources import collections as load

    responses = load.responses(spark, f"{data_root}/sf0.01")
    first = {r.feedbackId for r in reports.stratified_response_sample(responses, n=10, seed=1).collect()}
    again = {r.feedbackId for r in reports.stratified_response_sample(responses, n=10, seed=1).collect()}
    other = {r.feedbackId for r in reports.stratified_response_sample(responses, n=10, seed=2).collect()}
    assert first == again and first != other and len(first) == len(other)
