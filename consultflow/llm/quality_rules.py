"""Quality rules for documents, with a verdict on the host they come from.

Every document is counted once, over its whole text, and held against the rules
below. Failures are then added up per host. The failure rate of a host is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves,
so one bad page does not condemn a small host. Documents of a host whose shrunk
rate is above the allowed one are rejected along with those that fail a rule.

The texts are read twice, once for the host rates and once for the verdicts:
that needs no shuffle of texts and no unique document key.
"""

from __future__ import annotations

from collections import Counter
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.llm.text import WHITE_SPACE, raw_texts
from consultflow.operators.graph import dealt_anew
from consultflow.operators.joins import bounded_broadcast

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stutter"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Number of words inside windows of ``window`` words that the text has more than once."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    rolled = np.zeros(len(ids) - window + 1, np.uint64)
    for i in range(window):
        rolled = (rolled + ids[i:i + len(rolled)] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only name the candidates; the words themselves decide.
    starts = np.flatnonzero(np.isin(rolled, twice)).tolist()
    grams = [tuple(words[i:i + window]) for i in starts]
    found = Counter(grams)
    inside = np.zeros(len(words) + 1, np.int64)
    for i, gram in zip(starts, grams):
        if found[gram] > 1:
            inside[i] += 1
            inside[i + window] -= 1
    return int((np.cumsum(inside) > 0).sum())


def _count(raw: bytes) -> tuple[int, ...]:
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (
        len(words),
        len(raw.translate(None, WHITE_SPACE)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        capitals,
        sum(map(eq, words, islice(words, 1, None))),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(column: pa.Array) -> pa.Array:
    """Counts over each whole text; null counts as an empty text."""
    table = np.array([_count(raw or b"") for raw in raw_texts(column)], np.int64).reshape(len(column), len(COUNTS))
    # Code points instead of bytes: every byte that continues a character is taken off.
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    points = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False)
    table[:, 1] -= size - points
    return pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(COUNTS))], COUNTS)


def base_failure(c: Column) -> Column:
    """Too short, or mostly repeating itself."""
    return (c["n_words"] < 20) | (100 * c["n_repeat_words"] > 30 * c["n_words"])


def rule_failure(c: Column) -> Column:
    """Signs of pages that are not prose: markup, repeated lines and words, odd word lengths, shouting."""
    return (
        (10 * c["n_symbols"] > c["n_words"])
        | (100 * c["n_dup_lines"] > 50 * c["n_lines"])
        | (c["word_chars"] < 3 * c["n_words"])
        | (c["word_chars"] > 12 * c["n_words"])
        | (2 * c["n_capitals"] > c["word_chars"])
        | (100 * c["n_stutter"] > 30 * c["n_words"])
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Shrunk failure rate per host from ``host`` and ``failed``: ``host``, ``host_rate``.

    The prior is the beta distribution whose mean and variance match the hosts'
    own rates (method of moments, hosts weighted by their documents). If the
    hosts differ no more than chance would have it, the prior outweighs any host.
    """
    hosts = (
        judged.filter("host IS NOT NULL").groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("failed").alias("bad")).checkpoint()
    )
    totals = hosts.agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("hosts"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"),
    ).first()
    n, k = totals["n"] or 0, totals["hosts"]
    mean = (totals["bad"] or 0) / n if n else 0.0
    # Variance between hosts: what is left of the observed one after sampling noise.
    between = (totals["squares"] - n * mean**2 - (k - 1) * mean * (1 - mean)) / n if n else 0.0
    strength = mean * (1 - mean) / between - 1 if between > 0 else float(n)
    strength = min(max(strength, 1.0), float(max(n, 1)))
    rate = (F.col("bad") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength))
    return hosts.select("host", rate.alias("host_rate"))


def with_verdict(docs: DataFrame, host: str = "source", text: str = "text", max_host_rate: float = 0.6) -> DataFrame:
    """``docs`` with a struct ``verdict``: the counts, ``base_failed``, ``failed``, ``host_rate``, ``kept``.

    A document is kept if it fails no rule and its host's shrunk failure rate is
    at most ``max_host_rate``. Null and empty texts fail. Documents without a
    host are judged by their own text alone. Repeated rows are judged alike; an
    earlier column called ``verdict`` is replaced.
    """
    counted = docs.drop("verdict").withColumn("verdict", text_counts(F.col(text)))
    c = F.col("verdict")
    base = base_failure(c)
    failed = base | rule_failure(c)
    rates = host_rates(counted.select(F.col(host).alias("host"), failed.alias("failed"))).checkpoint()
    rates = rates.toDF("_host", "_host_rate")
    joined = counted.join(bounded_broadcast(dealt_anew(rates)), F.col(host) == F.col("_host"), "left")
    kept = ~failed & (F.coalesce("_host_rate", F.lit(0.0)) <= max_host_rate)
    fields = [c[name].alias(name) for name in COUNTS]
    fields += [base.alias("base_failed"), failed.alias("failed"), F.col("_host_rate").alias("host_rate"), kept.alias("kept")]
    return joined.withColumn("verdict", F.struct(*fields)).drop("_host", "_host_rate")
