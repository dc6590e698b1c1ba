"""Language identification by error-correcting output codes.

Every language gets a codeword of bits in which it differs from any other
language in half of the positions (rows of a Hadamard matrix). One binary
classifier per position predicts its bit from the byte trigrams of a text. The
language whose codeword costs the least loss over all bits, each weighted by how
well its classifier did on texts it had not seen, is the answer, so a few wrong
bits are corrected. A text is ambiguous if the runner-up costs nearly as little.

The classifiers are linear and share one table of trigram weights with a column
per bit. They are trained with numpy on a bounded sample.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultflow.llm.samples import labelled_sample
from consultflow.llm.text import raw_texts

SLOTS = 1 << 14
UNKNOWN = "und"
# Letters, and number signs such as one half, which are sorted out one by one.
_LETTER_LIKE = re.compile(r"[^\W\d_]")
# Bytes looked up at once; bounds memory for very long texts.
STRETCH = 1 << 18


@dataclass
class Codes:
    """``languages`` in order, their ``words`` (+1 / -1 per bit), trigram ``weights`` and the trust in each bit."""

    languages: list[str]
    words: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(count: int) -> np.ndarray:
    """``count`` codewords of +1 and -1 that differ pairwise in half of their bits or more."""
    matrix = np.ones((1, 1), np.int8)
    while len(matrix) < max(8, count + 1):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[1:count + 1, 1:]


def _framed(raw: bytes) -> bytes:
    """The lower-cased text with a space at either end."""
    return b" " + raw.lower() + b" "


def _slots(framed: bytes) -> np.ndarray:
    """Table slots of all byte trigrams."""
    b = np.frombuffer(framed, np.uint8).astype(np.uint32)
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def _margins(weights: np.ndarray, raw: bytes) -> np.ndarray:
    """Mean trigram weight per bit over the whole text, plus the offsets in the last row."""
    total, count, framed = np.zeros(weights.shape[1]), 0, _framed(raw)
    # Pieces share two bytes, so that every trigram is in exactly one of them.
    for start in range(0, max(1, len(framed) - 2), STRETCH):
        slots = _slots(framed[start:start + STRETCH + 2])
        total += weights.take(slots, axis=0).sum(axis=0)
        count += len(slots)
    return total / max(1, count) + weights[-1]


def _losses(codes: Codes, margins: np.ndarray) -> np.ndarray:
    """Logistic loss of every language's codeword, weighted by the trust in each bit."""
    return np.logaddexp(0, -codes.words * margins) @ codes.trust


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER_LIKE.finditer(text))


def identify(codes: Codes, raw: bytes | None) -> tuple[str, float, bool]:
    """Language, its probability among the known ones, and whether the text is ambiguous."""
    if not raw or not codes.languages or not _has_letter(raw.decode("utf-8", "replace")):
        return UNKNOWN, 0.0, True
    losses = _losses(codes, _margins(codes.weights, raw))
    share = np.exp(losses.min() - losses)
    share /= share.sum()
    order = np.argsort(-share, kind="stable")
    close = len(order) > 1 and share[order[1]] > 0.5 * share[order[0]]
    return codes.languages[order[0]], float(share[order[0]]), bool(close)


def train(sample: list[tuple[str, str]], epochs: int = 8, rate: float = 1.0, seed: int = 7) -> Codes:
    """Fit one logistic classifier per codeword bit to (text, language) pairs.

    A fifth of the sample is kept aside to weigh the bits. An empty sample gives
    codes that answer ``und`` to every text.
    """
    languages = sorted({language for _, language in sample})
    words = codewords(len(languages)).astype(np.float64)
    bits = words.shape[1]
    weights = np.zeros((SLOTS + 1, bits), np.float32)
    squares = np.full(weights.shape, 1e-8, np.float32)
    rng = np.random.default_rng(seed)
    texts = [(*np.unique(_slots(_framed(text.encode())), return_counts=True), words[languages.index(name)]) for text, name in sample]
    aside = [k for k in range(len(texts)) if k % 5 == 4]
    learn = np.array([k for k in range(len(texts)) if k % 5 != 4], int)

    def margins(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (counts / counts.sum()) @ weights[slots] + weights[-1]

    for _ in range(epochs):
        for k in rng.permutation(learn):
            slots, counts, word = texts[k]
            push = word / (1 + np.exp(np.clip(word * margins(slots, counts), -30, 30)))
            gradient = np.outer(np.append(counts / counts.sum(), 0.1), push)
            rows = np.append(slots, SLOTS)
            squares[rows] += gradient**2
            weights[rows] += rate * gradient / np.sqrt(squares[rows])
    right = np.ones(bits)
    for k in aside:
        slots, counts, word = texts[k]
        right += margins(slots, counts) * word > 0
    return Codes(languages, words, weights, right / (len(aside) + 1))


def fit(
    docs: DataFrame, rows: int = 4000, max_chars: int = 20_000, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> Codes:
    """Train on a sample of at most ``rows`` texts with a known language and at most ``max_chars`` characters.

    Every language has an equal part in it, as far as it has texts. Held-out documents are never used.
    """
    labels = docs.filter(F.length(text) <= max_chars).select(key, F.col(lang).alias("label"))
    return train(labelled_sample(docs.select(key, text), labels, rows, max_chars, key, text, even=True))


def language(codes: Codes, text: Column) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each whole text.

    Null texts and texts without a letter are ``und`` with score 0. Every row is judged by
    itself, so repeated rows get equal results and an empty table stays empty.
    """

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def decode(column: pa.Array) -> pa.Array:
        found = [identify(codes, raw) for raw in raw_texts(column)]
        names, shares, close = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(close, pa.bool_())],
            ["lang", "score", "ambiguous"],
        )

    return decode(text)
