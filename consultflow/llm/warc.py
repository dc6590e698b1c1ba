"""WARC archives of web pages: writing, and reading with segment reassembly.

Pages are written as HTTP responses in chunked transfer coding. A page whose
payload was seen before becomes a revisit record that refers to the response. A
block longer than a segment is cut into a first record and continuation records.

The reader takes archives apart by the lengths they state, groups continuation
records by the record they continue, orders them by segment number, checks the
total length and undoes the chunked framing.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.operators.graph import dealt_anew

SEGMENT_BYTES = 1 << 20
TRANSFER_CHUNK = 1 << 14
FILE_BYTES = 1 << 24
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"
_ID = "urn:page:"


def _header(fields: list[tuple[str, object]]) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields if value is not None)]
    return ("\r\n".join(lines) + _END).encode()


def page_records(
    page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object | None, date: str, segment: int
) -> Iterator[bytes]:
    """The records of one page, without the two line breaks that end each.

    A record is named for its page and payload, so pages that share a key stay apart.
    """
    name, original = (f"{_ID}{'' if key is None else key}:{digest}" for key in (page_id, refers_to))
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    common = [
        ("WARC-Record-ID", f"<{name}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else re.sub(r"[\r\n]+", "", url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if refers_to is not None:
        block = (head + f"Content-Length: {len(payload)}" + _END).encode()
        kind = [("WARC-Type", "revisit"), ("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{original}>")]
        yield _header(kind + common + [("Content-Length", len(block))]) + block
        return
    cuts = [payload[i:i + TRANSFER_CHUNK] for i in range(0, len(payload), TRANSFER_CHUNK)]
    framed = b"".join(b"%x\r\n%b\r\n" % (len(cut), cut) for cut in [*cuts, b""])
    block = (head + "Transfer-Encoding: chunked" + _END).encode() + framed
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    for number, part in enumerate(parts, 1):
        fields = [("WARC-Type", "response"), *common]
        if number > 1:
            fields = [
                ("WARC-Type", "continuation"), ("WARC-Record-ID", f"<{name}:{number}>"), ("WARC-Date", date),
                ("WARC-Segment-Origin-ID", f"<{name}>"),
                ("WARC-Segment-Total-Length", len(block) if number == len(parts) else None),
            ]
        if len(parts) > 1:
            fields.append(("WARC-Segment-Number", number))
        yield _header(fields + [("Content-Length", len(part))]) + part


def write_pages(
    pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", min_revisit: int = 1000,
    segment: int = SEGMENT_BYTES, records_per_file: int | None = None, key: str = "page_id", url: str = "url", html: str = "html",
) -> None:
    """Write one archive entry per page to gzipped files in a new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit`` bytes, the one with
    the largest key is a response and the others revisit it. A null page has an
    empty payload. Pages with a null key are responses. Repeated rows are written
    as often as they occur; other columns are ignored. An empty table gives an archive
    without records. Unless ``records_per_file`` is given, a file takes about ``FILE_BYTES``
    of pages, so that a reader can hold it.
    """
    if records_per_file is None:
        mean = pages.agg(F.avg(F.octet_length(F.col(html)))).first()[0] or 0
        records_per_file = max(1, int(FILE_BYTES / (mean + 1000)))
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    marked = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), body.alias("body")).withColumn("digest", F.sha1("body"))
    shared = (
        marked.filter(F.length("body") >= min_revisit).groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").select("digest", "original")
    )
    joined = marked.join(dealt_anew(shared), "digest", "left")
    refers = F.when(F.col("id") != F.col("original"), F.col("original"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list(page_records(row["id"], row["url"], row["body"], row["digest"], row["refers"], date, segment))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    lines = joined.select("id", "url", "body", "digest", refers.alias("refers")).mapInArrow(records, "record binary")
    # A record ends with two line breaks, which the text writer adds to every row.
    lines.select(F.col("record").cast("string")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


def inflated(content: bytes, step: int = 1 << 20) -> Iterator[bytes]:
    """The bytes of an archive in pieces: those of all members of a gzip file, or the content as it is.

    What follows damage inside a gzip file can't be told; the pieces end there.
    """
    if not content.startswith(b"\x1f\x8b"):
        yield from (content[i:i + step] for i in range(0, len(content), step))
        return
    while content:
        member = zlib.decompressobj(31)
        while not member.eof and content:
            try:
                yield member.decompress(content, step)
            except zlib.error:
                return
            content = member.unconsumed_tail
        content = member.unused_data.lstrip(b"\0")


def parsed_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Header fields (names in lower case) and block of every record of an archive.

    A record whose length is missing, wrong or beyond the end has no block; reading
    goes on at the next header. One record is held at a time; only a length beyond the end
    has the rest of the archive held, too.
    """
    held, pieces = bytearray(), iter(pieces)

    def reaches(length: int) -> bool:
        while len(held) < length and (piece := next(pieces, None)) is not None:
            held.extend(piece)
        return len(held) >= length

    def found(mark: bytes, start: int) -> int:
        while (at := held.find(mark, start)) < 0:
            start = max(start, len(held) - len(mark) + 1)
            if not reaches(len(held) + 1):
                return -1
        return at

    while (start := found(b"WARC/", 0)) >= 0:
        del held[:start]
        if (end := found(b"\r\n\r\n", 0)) < 0:
            return
        lines = held[:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = fields.get("content-length", "")
        last = end + 4 + int(size) if re.fullmatch("[0-9]{1,18}", size) else 0
        # Two line breaks end a record; at the end of an archive they may be missing.
        whole = last and reaches(last) and (not reaches(last + 2) or held[last:last + 2] == b"\r\n")
        yield fields, bytes(held[end + 4:last]) if whole else None
        del held[:last if whole else end]


def payload_of(block: bytes) -> bytes | None:
    """Body of an HTTP message, out of its chunked framing if it has one; null if the framing is broken."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        return None
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = body[at:end].partition(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9A-Fa-f]+", size):
            return None
        length = int(size, 16)
        if length == 0:
            return b"".join(parts)
        at = end + 2 + length
        if body[at:at + 2] != b"\r\n":
            return None
        parts.append(body[end + 2:at])
        at += 2


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,9}", text) else None


_RECORD = "type string, id string, refers_to string, uri string, digest string, origin string, segment int, total bigint, block binary"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path`` as one row; a damaged record has a null block."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(f: dict[str, str], block: bytes | None) -> dict:
            name = f.get("warc-record-id", "").strip("<>")
            origin = f.get("warc-segment-origin-id", "").strip("<>")
            return {
                "type": f.get("warc-type"), "id": name, "refers_to": f.get("warc-refers-to", "").strip("<>") or None,
                "uri": f.get("warc-target-uri"), "digest": f.get("warc-payload-digest", "").rpartition(":")[2] or None,
                "origin": origin or name, "segment": _number(f.get("warc-segment-number")), "total": _number(f.get("warc-segment-total-length")), "block": block,
            }

        schema = pa.schema([
            *((n, pa.string()) for n in ("type", "id", "refers_to", "uri", "digest", "origin")),
            ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary()),
        ])
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for fields, block in parsed_records(inflated(content.as_py())):
                    held.append(row(fields, block))
                    size += len(block or b"")
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, _RECORD)


def reassembled(records: DataFrame) -> DataFrame:
    """Response and revisit records with whole blocks; the block is null if segments are missing.

    Segments are grouped by the record they continue. They are whole if their
    numbers run from 1 without a gap and their lengths add up to the stated total.
    A record that was archived several times has equal segments, which are held
    once, and gives as many rows.
    """
    whole = records.filter("segment IS NULL").drop("origin", "segment", "total")
    cut = records.filter("segment IS NOT NULL")
    # As strings, blocks are compared by their bytes.
    part = F.struct("segment", F.col("block").cast("string").alias("block"))
    parts = cut.groupBy("origin").agg(
        F.array_sort(F.array_distinct(F.collect_set(part))).alias("parts"),
        F.greatest(F.count_if(F.col("segment") == 1), F.lit(1)).cast("int").alias("copies"),
        F.max("total").alias("total"),
        *[F.first(name, ignorenulls=True).alias(name) for name in ("refers_to", "uri", "digest")],
        F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"),
    )
    numbers = F.transform("parts", lambda p: p["segment"])
    length = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + F.octet_length(p["block"]))
    complete = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (length == F.col("total"))
    joined = F.array_join(F.transform("parts", lambda p: p["block"]), "").cast("binary")
    repeated = parts.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return whole.unionByName(repeated.select(
        "type", F.col("origin").alias("id"), "refers_to", "uri", "digest", F.when(complete, joined).alias("block")
    )).filter("type != 'continuation'")


@F.arrow_udf(T.StructType([T.StructField("bytes", T.LongType()), T.StructField("sha1", T.StringType())]))
def payload_facts(block: pa.Array) -> pa.Array:
    """Length and SHA-1 of the payload of an HTTP block; null if it cannot be read."""
    payloads = [None if b is None else payload_of(b) for b in block.to_pylist()]
    return pa.array(
        [None if p is None else {"bytes": len(p), "sha1": hashlib.sha1(p).hexdigest()} for p in payloads],
        pa.struct([("bytes", pa.int64()), ("sha1", pa.string())]),
    )


def page_number(name: Column) -> Column:
    """Key of the page in a record name given by ``write_pages``; null if the page had none."""
    return F.split_part(name, F.lit(":"), F.lit(3)).try_cast("bigint")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Length and digest are taken from the payload itself; a revisit has those of
    the response it refers to. They are null if that payload is damaged or missing.
    """
    records = reassembled(read_records(spark, path))
    facts = records.select(
        "type", "id", "refers_to",
        F.when(F.col("type") == "response", payload_facts("block")).alias("own"),
    ).checkpoint()
    originals = facts.filter("type = 'response'").select(F.col("id").alias("refers_to"), F.col("own").alias("other"))
    revisits = facts.filter("type = 'revisit'").join(dealt_anew(originals.dropDuplicates(["refers_to"])), "refers_to", "left")
    columns = [page_number(F.col("id")), "facts.bytes", "facts.sha1", "type", page_number(F.col("refers_to"))]
    responses = facts.filter("type = 'response'").withColumn("facts", F.col("own")).select(*columns)
    return responses.unionByName(revisits.withColumn("facts", F.col("other")).select(*columns)).toDF(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
