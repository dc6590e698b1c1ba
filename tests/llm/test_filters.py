"""Quality rules, URL filter, classifiers and decontamination on small made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from consultflow.llm import decontamination, language_id, quality_classifier, quality_rules, url_filter
from consultflow.llm.samples import held_out, labelled_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = " ".join(f"word{i}" for i in range(60))


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside)


def test_rule_counts_match_plain_python(spark):
    texts = [
        None, "", " \n\t", GOOD, GOOD + "\n" + GOOD, "a b c d e f g h i " * 5, "é ü # | <b>\n\nx\nx\nx", "a " * 9, " x y",
        "x y z\n" * 20_000,
    ]
    docs = spark.createDataFrame([(i, t, "s", "old") for i, t in enumerate(texts)], "doc_id long, text string, source string, verdict string")
    got = {r.doc_id: r.verdict for r in quality_rules.with_verdict(docs).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {i: tuple(v[n] for n in names) for i, v in got.items()} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert got[3].kept is False  # nearly all pages of its host fail
    assert got[0].base_failed and got[4].base_failed


def test_host_rates_are_shrunk_to_the_common_rate(spark):
    rows = [("good", False)] * 200 + [("good", True)] * 10 + [("bad", True)] * 190 + [("bad", False)] * 10 + [("tiny", True)]
    rows += [(None, True)] * 50
    rates = {r.host: r.host_rate for r in quality_rules.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert set(rates) == {"good", "bad", "tiny"}
    assert rates["good"] < 0.1 and rates["bad"] > 0.9
    assert 0.45 < rates["tiny"] < 0.9
    assert quality_rules.host_rates(spark.createDataFrame([], "host string, failed boolean")).count() == 0


def test_good_pages_of_good_hosts_stay(spark):
    rows = [(i, f"{GOOD} {i}", "good") for i in range(30)] + [(100 + i, "BUY!! " * 3 + str(i), "bad") for i in range(30)]
    rows += [(200, GOOD + " bad host", "bad"), (201, GOOD + " no host", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality_rules.with_verdict(docs).filter("verdict.kept").collect()}
    assert kept == {*range(30), 201}


def test_urls_follow_the_longest_rule(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = [
        "http://a.example.net/en/1", "https://A.EXAMPLE.NET/en", "http://net/x?y", "http://example.network/", "http://b.org/fr/?q#z",
        "http://b.org/fr", "no scheme", "", None, "http://example.net?x=/en/",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: r for r in url_filter.judged(pages, rules).collect()}
    assert [got[i].rule for i in range(10)] == [
        "example.net/en/", "net/", "net/", None, "org/fr/", None, None, None, None, None
    ]
    assert (got[1].host, got[1].path, got[4].path, got[6].host, got[8].host, got[9].path) == ("a.example.net", "/en", "/fr/", "", "", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_trees_learn_from_labelled_urls(spark):
    # Invented addresses: shops with long numbers in the path, and short readable ones.
    rows = [(f"http://shop{i % 7}.example/{i * 7919 % 10**6:06d}-{i:05d}?a=1&b={i}", True) for i in range(300)]
    rows += [(f"http://news{i % 7}.example/{'abcdefgh'[i % 8] * 3}/story-{'xyz'[i % 3]}", False) for i in range(300)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    model = url_filter.fit(labelled, trees=5)
    fresh = [("http://shop9.example/482913-99999?a=1&b=7", 1), ("http://news9.example/kkk/story-w", 0)]
    scored = model.with_score(spark.createDataFrame(fresh, "url string, y int")).collect()
    assert all((r.score >= 0.5) == bool(r.y) for r in scored)
    assert url_filter.fit(labelled.limit(0)).trees is None


def test_block_rates_count_urls_outside_the_training_sample(spark):
    # Invented addresses that differ in nothing but their domain; most domains have no URL among the 150 that trees learn from.
    blocked = np.random.default_rng(3).permutation(300) < 150
    rows = [(f"http://www.site{d + 100}.example/page{n + 10}", bool(blocked[d])) for d in range(300) for n in range(20)]
    labelled = spark.createDataFrame(rows + rows[:20] * 50, "url string, blocked boolean")
    model = url_filter.fit(labelled, rows=150, trees=3)
    scored = model.with_score(labelled.distinct()).collect()
    assert len(scored) == 6000 and np.mean([(r.score >= 0.5) == r.blocked for r in scored]) > 0.99


def test_quality_network_separates_and_reads_whole_texts(spark):
    rng = np.random.default_rng(1)
    good = [" ".join(rng.choice(["the", "river", "is", "long", "and", "cold"], 80)) + "." for _ in range(120)]
    bad = [" ".join(rng.choice(["WIN", "$$$", "NOW", "!!!"], 80)) for _ in range(120)]
    net = quality_classifier.train([(t, 1) for t in good[:100]] + [(t, 0) for t in bad[:100]])
    held = [(quality_classifier.score(net, t.encode()) >= 0.5) == y for y, ts in ((True, good[100:]), (False, bad[100:])) for t in ts]
    assert np.mean(held) > 0.95
    late = (good[0] * 40).encode()
    assert quality_classifier.score(net, late) != quality_classifier.score(net, late + b" WIN $$$ NOW")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, good[0]), (3, good[0])], "doc_id long, text string")
    scores = [r.score for r in quality_classifier.with_score(docs, net).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)
    assert 0 <= quality_classifier.score(quality_classifier.train([]), b"x") <= 1


def test_codewords_differ_in_half_of_their_bits():
    for count in (1, 4, 7, 20):
        words = language_id.codewords(count)
        assert len(words) == count
        for a in range(count):
            for b in range(a):
                assert 2 * (words[a] != words[b]).sum() >= words.shape[1]


def test_languages_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    codes = language_id.fit(docs)
    found = docs.filter(held_out(docs.doc_id)).withColumn("found", language_id.language(codes, docs.text)).collect()
    assert np.mean([r.found.lang == r.lang for r in found]) > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 3",)], "text string")
    assert {r.lang for r in odd.select(language_id.language(codes, odd.text).alias("x")).select("x.lang").collect()} == {"und"}
    assert language_id.identify(language_id.train([]), b"some text")[0] == "und"


def test_rare_languages_are_learned(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "IF(id < 10, 'salve munde', 'hello world') AS text", "IF(id < 10, 'la', 'en') AS lang")
    assert language_id.fit(docs, rows=40).languages == ["en", "la"]


def test_sample_leaves_out_held_out_rows(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(100)] + [(None, "x"), (200, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (200, 1), (3, None)], "doc_id long, label int")
    taken = {t for t, _ in labelled_sample(docs, labels, 1000, 100)}
    out = {r.text for r in docs.filter(held_out(docs.doc_id)).collect()}
    assert 10 < len(out) < 30 and not taken & out and taken | out >= {f"t{i}" for i in range(100)}
    assert len(labelled_sample(docs, labels, 10, 100)) == 10


TOKEN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up benchmark: a long item, a short one, one without words, repeats and missing values.
ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today."), (2, "Short ÉTÉ item"), (3, "?!"), (4, None),
    (5, "short été item"), (None, "unseen words"), (1, "the quick brown fox jumps over the lazy dog near the old river bank today"),
]
PAGES = [
    "x " * 50 + ITEMS[0][1] + " y" * 50, "fox jumps over the lazy dog near the old river, bank", "a short Été-item; SHORT été item", None, "",
    "the quick brown fox jumps over the lazy dog near the quick brown fox jumps over the lazy dog near", "unseen words", "Short ÉTÉ item",
]


def plain_hits(text: str | None) -> tuple[int, int, list[str]]:
    lowered = {c: c + 32 for c in range(65, 91)}
    words = TOKEN.findall((text or "").translate(lowered))
    hit, items = set(), set()
    for item, passage in ITEMS:
        wanted = TOKEN.findall((passage or "").translate(lowered)) if item else []
        for i in range(max(1, len(wanted) - 9) if wanted else 0):
            window = wanted[i:i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    items.add(str(item))
    return len(words), len(hit), sorted(items)


@pytest.mark.parametrize("block, shard", [(50_000, 1 << 20), (2, 1 << 20), (50_000, 7)])
def test_benchmark_hits_match_plain_search(spark, block, shard, monkeypatch):
    matcher = decontamination.Matcher([(" ".join(TOKEN.findall(ITEMS[0][1].lower())[:10]), ["1"])])
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    assert [len(s) for _, s, _ in matcher.search([p and p.encode() for p in PAGES])] == [1, 0, 0, 0, 0, 1, 0, 0]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(PAGES)], "doc_id long, text string, hits string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.with_hits(docs, bench, block=block)
    got = {r.doc_id: (r.hits.n_words, sum(s.last - s.first for s in r.hits.spans), r["hits"]["items"]) for r in found.collect()}
    assert got == {i: plain_hits(t) for i, t in enumerate(PAGES)}


def test_hits_are_cut_out(spark):
    docs = spark.createDataFrame(list(enumerate(PAGES)), "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    clean = {r.doc_id: r.text for r in decontamination.without_hits(docs, bench).collect()}
    assert clean[0] == "x " * 50 + "." + " y" * 50
    assert clean[2] == "a short Été-item; " and clean[3] is None and clean[4] == "" and clean[6] == "unseen words" and clean[7] == ""
    assert {r.text for r in decontamination.without_hits(docs, bench.limit(0)).collect()} == set(PAGES)


def test_index_counts_and_locates_every_word_pair():
    rng = np.random.default_rng(0)
    for size in (1, 2, 30, 400):
        symbols = np.concatenate([[0], rng.integers(0, 4, size), [0]]).astype(np.int32)
        index = decontamination.FMIndex(symbols, 3)
        pairs = np.array([[a, b] for a in (1, 2, 3) for b in (1, 2, 3)])
        low, high = index.search(pairs, np.full(9, 2))
        for (a, b), first, last in zip(pairs, low, high):
            expected = np.flatnonzero((symbols[:-1] == a) & (symbols[1:] == b)).tolist()
            assert sorted(index.locate(np.arange(first, max(first, last))).tolist()) == expected


def test_number_signs_are_no_letters_and_long_texts_are_scored_whole(monkeypatch):
    codes = language_id.train([("the cat and the dog " * 3, "en"), ("die Katze und der Hund " * 3, "de")] * 10)
    for text in ("½", "12 ² ½", "Ⅷ", "_ 1"):
        assert language_id.identify(codes, text.encode()) == ("und", 0.0, True)
    assert language_id.identify(codes, "½ the".encode())[0] == "en"
    text = ("the cat und der dog " * 50).encode()
    whole = language_id.identify(codes, text)
    monkeypatch.setattr(language_id, "STRETCH", 7)
    pieces = language_id.identify(codes, text)
    # Weights have single precision, so the order in which they are added up shows.
    assert pieces[0] == whole[0] and abs(pieces[1] - whole[1]) < 1e-5
