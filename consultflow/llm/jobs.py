"""The corpus operators applied to the tables of one folder, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultflow.llm import (
    clustering, decontamination, language_id, line_dedup, mixing, neighbours, periodic_runs, pseudonyms, quality_classifier,
    quality_rules, simhash, url_filter, warc,
)
from consultflow.llm.samples import held_out
from consultflow.sources.collections import table_path
from consultflow.sources.storage import work_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of documents within 4 bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), width=4, distance=4)
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", text.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document; at 0.3 or more it counts as good."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    net = quality_classifier.fit(docs, labels)
    return quality_classifier.with_score(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the stated languages of others."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    codes = language_id.fit(docs)
    found = docs.withColumn("found", language_id.language(codes, F.col("text")))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.ambiguous").alias("ambiguous"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document and whether it is kept, given its own text and its source."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    return quality_rules.with_verdict(docs).select(
        "doc_id",
        *[f"verdict.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "verdict.base_failed",
        "verdict.kept",
        "verdict.host_rate",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed: by rule, or by trees trained on the URLs that rules cover."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lose lines because a run of at least 50 words occurs before, with what is left."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = line_dedup.without_repeats(docs.withColumn("n_before", F.length("text")), min_words=50)
    return cut.select("doc_id", "text", (F.col("n_before") - F.length("text")).alias("n_chars_cut"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in an order that mixes the sources to tempered shares."""
    docs = _table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mixed(docs, mixing.tempered_shares(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives and read back, with length and digest of each payload."""
    path = work_dir(spark, "warc", uuid.uuid4().hex)
    warc.write_pages(_table(spark, folder, "pages"), path, segment=1 << 15)
    return warc.read_pages(spark, path)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced by pseudonyms of the same format.

    The key is the setting ``consultflow.pseudonyms.secret``. Without one, each run draws its own
    random key, so that nobody can undo the pseudonyms, but those of two runs don't match.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(docs, spark.conf.get("consultflow.pseudonyms.secret", None) or secrets.token_hex(32))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items of every document that lie in a shared passage of ten words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_hits(docs, _table(spark, folder, "benchmark"))
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        decontamination.n_hit(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (F.size(hits["spans"]) > 0).alias("contaminated"),
    )


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Number, digest and strongest of the periodic word runs of every document, and a digest of the text without them."""
    runs = F.col("runs.runs")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.with_runs(docs.select("doc_id", "text")).withColumn("best", periodic_runs.strongest(runs))
    return found.select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("runs.collapsed", 256).alias("collapsed_sha256"),
    )


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding after three rounds over 16 centroids, with the inertia and a digest of the centroid."""
    found = clustering.with_inertia(*clustering.clustered(_table(spark, folder, "embeddings")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
