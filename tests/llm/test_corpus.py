"""Source mixing, pseudonyms, web archives and the whole pipeline."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from consultflow.llm import mixing, pseudonyms, warc


@pytest.mark.parametrize("shares", [{"a": 5, "b": 3, "c": 1}, {"a": 1}, {"a": 7, "b": 7, None: 2}, {c: 1 + i % 4 for i, c in enumerate("abcdefghij")}])
def test_every_source_stays_within_one_block_of_its_target(spark, shares):
    plan = mixing.frame_schedule(spark.createDataFrame(list(shares.items()), "pool string, share int")).collect()
    frame = sum(shares.values())
    order = {r.slot: r.pool for r in plan}
    assert len(plan) == frame and sorted(order) == list(range(frame))
    done = Counter()
    for slot in range(frame):
        done[order[slot]] += 1
        assert all(abs(done[p] - (slot + 1) * s / frame) < 1 for p, s in shares.items())


def test_mixing_places_every_row_once(spark, monkeypatch):
    monkeypatch.setattr(mixing, "NUMBERED_TOGETHER", 7)
    rows = [(i, "big", "x") for i in range(90)] + [(i, "small", "x") for i in range(90, 110)] + [(200, None, "x"), (201, "new", "x"), (90, "small", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_slot string")
    shares = spark.createDataFrame([("big", 2), ("small", 1)], "pool string, share int")
    placed = mixing.mixed(docs, shares, block=5).collect()
    assert Counter((r.doc_id, r.source) for r in placed) == Counter((i, s) for i, s, _ in rows)
    assert max(Counter((r.mix_slot, r.mix_place) for r in placed).values()) == 1
    pools = defaultdict(set)
    for r in placed:
        pools[r.mix_slot].add(r.source if r.source in ("big", "small") else None)
    assert all(len(p) == 1 for p in pools.values())
    assert mixing.mixed(docs.limit(0), mixing.tempered_shares(docs.limit(0))).count() == 0


def test_unequal_sources_never_drift_from_their_shares(spark):
    # Documents for thousands of slots; the target is the square root of a source's size.
    sizes = {"a": 700, "b": 2_100, "c": 9_000, "d": 31_000, "e": 100_000}
    rows = spark.createDataFrame(list(sizes.items()), "source string, n int").selectExpr("source", "explode(sequence(1, n)) AS i")
    docs = rows.selectExpr("source", "xxhash64(source, i) AS doc_id")
    placed = mixing.mixed(docs, mixing.tempered_shares(docs), block=4).select("source", "mix_slot").distinct().collect()
    total = sum(n**0.5 for n in sizes.values())
    slots = defaultdict(list)
    for r in placed:
        slots[r.source].append(r.mix_slot)
    assert max(map(max, slots.values())) > 20_000
    for source, found in slots.items():
        share = sizes[source] ** 0.5 / total
        for done, slot in enumerate(sorted(found)):
            # Before and after its slot; a share is rounded by half a slot of the frame at most.
            slack = 1 + slot / mixing.FRAME
            assert abs(done - slot * share) < slack and abs(done + 1 - (slot + 1) * share) < slack


def test_each_of_many_small_sources_keeps_its_share(spark):
    # Small sources of 4 and 36 documents beside a hot one; far more of them than a frame has slots.
    docs = spark.range(3000).selectExpr("concat('s', id) AS source", "explode(sequence(1, IF(id % 2 = 0, 4, 36))) AS n")
    docs = docs.union(spark.range(40_000).selectExpr("'hot'", "int(id)")).selectExpr("source", "monotonically_increasing_id() AS doc_id")
    placed = mixing.mixed(docs, mixing.tempered_shares(docs), block=1).collect()
    assert len(placed) == 100_000 == len({r.mix_slot for r in placed})
    slots = defaultdict(list)
    for r in placed:
        slots[r.source].append(r.mix_slot)
    # The square roots of the sizes add up to 1500 * 2 + 1500 * 6 + 200.
    for name, found in slots.items():
        share = len(found) ** 0.5 / 12_200
        assert all(abs(i - slot * share) < 2.5 for i, slot in enumerate(sorted(found)))


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Invented personal data.
    rows = [
        (1, "card 4041894974608795, again 4041-8949-7460-8795.", "x"), (2, "4041894974608795", "x"), (3, "tel +1 (988) 555-2485 4524132264652876", "x"),
        (4, "from 42.144.35.254.", "x"), (5, "ask bosbt.42@mail8.example.com", "x"), (6, "born 1987-02-28", "x"),
        (7, "no 4041894974608796, 999.1.1.1, 2023-02-30 or v 4.0.", "x"), (8, None, "x"), (9, "", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced string")
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(1, 10)] == [2, 1, 2, 1, 1, 1, 0, 0, 0]
    card = got[2].text
    assert card != rows[1][1] and len(card) == 16 and luhn(card)
    dashed = "-".join(card[i:i + 4] for i in range(0, 16, 4))
    assert got[1].text == f"card {card}, again {dashed}."
    assert got[5].text.endswith("@mail8.example.com") and "bosbt" not in got[5].text
    assert all(int(x) < 256 for x in got[4].text.removeprefix("from ").removesuffix(".").split("."))
    assert [got[i].text for i in (7, 8, 9)] == [rows[6][1], None, ""]
    other = pseudonyms.with_pseudonyms(docs, "another key").filter("doc_id = 2").first().text
    assert other != card


def test_pseudonyms_of_endless_look_alikes(spark):
    # Invented texts of a million characters and more that look like values to their end.
    units = ["a@" + "b." * 600_000 + "com", "x" * 10**6 + "@y.org", "a@" + "b" * 10**6, "1" * 10**6, "1-" * 500_000, "1.2." * 250_000, "2020-01-01-" * 90_000, "+1 23 " * 170_000, "a@b.c" * 200_000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*units, "ask j.doe@mail.example.org."])], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.with_pseudonyms(docs, "key").collect()}
    assert all(len(got[i].text) == len(t) for i, t in enumerate(units))
    assert got[len(units)].n_replaced == 1 and got[len(units)].text.endswith("@mail.example.org.")
    assert pseudonyms.with_pseudonyms(docs.limit(0), "key").count() == 0


def test_permutation_reaches_every_value_once(spark):
    days = spark.range(36524).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("v"))
    r = days.select(pseudonyms.pseudonym(F.col("v"), "k").alias("p")).agg(F.count_distinct("p").alias("n"), F.min("p").alias("a"), F.max("p").alias("b")).first()
    assert (r.n, r.a, r.b) == (36524, "1900-01-01", "1999-12-31")
    two = spark.range(100).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("v"))
    assert two.select(pseudonyms.permuted_characters(F.col("v"), "k").alias("p")).distinct().count() == 100


def test_archives_round_trip(spark, scratch):
    rng = random.Random(2)
    html = [
        "é" * 40_000, "é" * 40_000, None, "", "WARC/1.1\r\n\r\n0\r\n\r\nabc", "a" * 999, "a" * 999, "b" * 1000, "b" * 1000, "b" * 1000,
        "".join(chr(rng.randint(32, 0x2FFF)) for _ in range(9000)),
    ]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}\r\n", t, "x") for i, t in enumerate(html)], "page_id long, url string, html string, digest string")
    warc.write_pages(pages, f"{scratch}/a", segment=700, records_per_file=3)
    got = {r.page_id: r for r in warc.read_pages(spark, f"{scratch}/a").collect()}
    facts = [(len(b := (t or "").encode()), hashlib.sha1(b).hexdigest()) for t in html]
    assert [(got[i].payload_bytes, got[i].payload_digest) for i in range(len(html))] == facts
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {0: 1, 7: 9, 8: 9}


def test_archives_hold_repeated_pages_and_pages_without_a_key(spark, scratch):
    long, other = "x" * 3000, "y" * 2500
    rows = [(1, long), (2, long), (2, long), (2, other), (2, "short"), (3, other), (None, long), (None, None), (None, None)]
    pages = spark.createDataFrame([(i, "http://x/", t) for i, t in rows], "page_id long, url string, html string")
    for count in (0, len(rows)):
        warc.write_pages(pages.limit(count), f"{scratch}/{count}", segment=700)
    assert warc.read_pages(spark, f"{scratch}/0").count() == 0
    got = Counter((r.page_id, r.payload_bytes, r.refers_to) for r in warc.read_pages(spark, f"{scratch}/{len(rows)}").collect())
    assert got == Counter([
        (1, 3000, 2), (2, 3000, None), (2, 3000, None), (2, 2500, 3), (2, 5, None), (3, 2500, None), (None, 3000, None), (None, 0, None), (None, 0, None),
    ])


def test_missing_segments_are_noticed(spark):
    page = next(iter([b"".join([b"HTTP/1.1 200 OK\r\n\r\n", b"x" * 50])]))
    rows = [("response", "p", "p", 1, None, page[:30]), ("continuation", "p:3", "p", 3, len(page), page[40:])]
    records = spark.createDataFrame(rows, "type string, id string, origin string, segment int, total bigint, block binary").selectExpr(
        "*", "cast(null as string) refers_to", "cast(null as string) uri", "cast(null as string) digest"
    )
    assert [r.block for r in warc.reassembled(records).collect()] == [None]
    middle = spark.createDataFrame([("continuation", "p:2", "p", 2, None, page[30:40], None, None, None)], records.select(
        "type", "id", "origin", "segment", "total", "block", "refers_to", "uri", "digest").schema)
    assert [bytes(r.block) for r in warc.reassembled(records.unionByName(middle)).collect()] == [page]


def test_framing_and_gzip_members():
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n3;x=1\r\nabc\r\nA\r\n0123456789\r\n0\r\n\r\n"
    assert warc.payload_of(chunked) == b"abc0123456789"
    assert warc.payload_of(chunked[:-12]) is None
    assert warc.payload_of(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"
    import gzip
    assert b"".join(warc.inflated(gzip.compress(b"one") + gzip.compress(b"two"), step=2)) == b"onetwo"


@pytest.mark.parametrize("step", [1, 7, 1 << 20])
def test_reading_goes_on_after_a_damaged_record(step):
    def record(name: str, length: object, block: bytes) -> bytes:
        return f"WARC/1.1\r\nWARC-Record-ID: {name}\r\nContent-Length: {length}\r\n\r\n".encode() + block + b"\r\n\r\n"

    # Lengths damaged on purpose: missing, too short, and beyond the end of the archive.
    archive = b"".join([
        record("a", 3, b"one"), record("b", "", b"two"), record("c", 4, b"four"), record("d", 2, b"three"),
        record("e", 10**6, b"six"), record("f", 0, b""), record("g", 5, b"WARC/"),
    ])
    pieces = [archive[i:i + step] for i in range(0, len(archive), step)]
    got = [(f["warc-record-id"], b) for f, b in warc.parsed_records(pieces)]
    assert got == [("a", b"one"), ("b", None), ("c", b"four"), ("d", None), ("e", None), ("f", b""), ("g", b"WARC/")]


def test_pipeline_stages_on_odd_rows(spark, small_dir):
    text = " ".join(f"word{i} is here" for i in range(40))
    rows = [(1, text, "en", "s", 9, "x"), (2, text, "en", "s", 9, "x"), (3, None, None, None, None, None), (4, "", "en", "s", 0, "x"), (5, text[::-1], None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, verdict string"
    for data in (rows, []):
        docs = spark.createDataFrame(data, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, small_dir).checkpoint()
            assert docs.columns == schema.replace("long", "").replace("string", "").replace(",", "").split(), name
        last = corpus_pipeline.source_mix(spark, docs, small_dir).collect()
        assert [r.doc_id for r in sorted(last, key=lambda r: r.doc_id)] == ([1, 5] if data else [])


def test_pipeline_keeps_clean_documents_once(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    ids = [r.doc_id for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.5 * docs.count() < len(ids) < docs.count()
