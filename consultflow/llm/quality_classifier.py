"""Document quality by a small convolutional network over the bytes of a text.

The text is cut into chunks that overlap by one filter width, so that every
window of bytes lies in a chunk. Each filter is slid over every byte of a chunk
and keeps its strongest response there. A document is described by the mean and
the maximum of those responses over all of its chunks, and a logistic layer
turns them into one probability.

Because the first layer sees single bytes, a filter is a table with one weight
per position and byte value: a response is a sum of table lookups. The network
is trained with numpy on a bounded sample; texts are scored in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.llm.samples import labelled_sample
from consultflow.llm.text import raw_texts

WIDTH = 5
FILTERS = 16
CHUNK = 512
# Chunks convolved at once; bounds memory for very long texts.
CHUNKS_AT_ONCE = 256


@dataclass
class Network:
    """``taps``: (WIDTH, 256, FILTERS) byte weights; ``bias`` per filter; ``out``: 2 * FILTERS weights and an offset."""

    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray


def _chunks(raw: bytes) -> np.ndarray:
    """The bytes as rows of ``CHUNK`` windows each, the last row padded with zero bytes."""
    count = max(1, -(-max(0, len(raw) - WIDTH + 1) // CHUNK))
    padded = np.zeros(count * CHUNK + WIDTH - 1, np.uint8)
    padded[:len(raw)] = np.frombuffer(raw, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


def _responses(net: Network, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of each filter in each chunk, and the byte where it starts."""
    total = net.taps[0].take(chunks[:, :CHUNK], axis=0)
    for i in range(1, WIDTH):
        total += net.taps[i].take(chunks[:, i:i + CHUNK], axis=0)
    at = total.argmax(axis=1)
    best = np.take_along_axis(total, at[:, None, :], axis=1)[:, 0, :] + net.bias
    return np.tanh(best), at


def _pooled(net: Network, raw: bytes) -> np.ndarray:
    chunks = _chunks(raw)
    total, top = np.zeros(FILTERS), np.full(FILTERS, -1.0)
    for start in range(0, len(chunks), CHUNKS_AT_ONCE):
        strongest = _strongest(net, chunks[start:start + CHUNKS_AT_ONCE])
        total += strongest.sum(axis=0)
        top = np.maximum(top, strongest.max(axis=0))
    return np.concatenate([total / len(chunks), top, [1.0]])


def _strongest(net: Network, chunks: np.ndarray) -> np.ndarray:
    """As ``_responses``, without the positions that only training needs."""
    best = np.empty((len(chunks), FILTERS), np.float32)
    for row, chunk in enumerate(chunks):
        total = net.taps[0].take(chunk[:CHUNK], axis=0)
        for i in range(1, WIDTH):
            total += net.taps[i].take(chunk[i:i + CHUNK], axis=0)
        total.max(axis=0, out=best[row])
    return np.tanh(best + net.bias)


def score(net: Network, raw: bytes) -> float:
    """Probability that the text is of good quality."""
    return float(1 / (1 + np.exp(-np.clip(_pooled(net, raw) @ net.out, -30, 30))))


def train(sample: list[tuple[str, int]], epochs: int = 6, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to (text, 0 or 1) pairs by Adam steps on one text at a time.

    An empty sample gives a network that scores every text near one half.
    """
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        np.concatenate([rng.normal(0, 0.1, 2 * FILTERS), [0.0]]),
    )
    texts = [(_chunks(text.encode()), float(label)) for text, label in sample]
    out_mean, out_square = np.zeros(len(net.out)), np.zeros(len(net.out))
    squares = np.full((WIDTH, 256, FILTERS), 1e-4, np.float32)
    lanes, step = np.arange(FILTERS), 0
    for epoch in range(epochs):
        for k in rng.permutation(len(texts)):
            chunks, label = texts[k]
            if len(chunks) > 16:  # a long text trains on a fresh draw of its chunks each time
                chunks = chunks[rng.choice(len(chunks), 16, replace=False)]
            strongest, at = _responses(net, chunks)
            top = strongest.argmax(axis=0)
            features = np.concatenate([strongest.mean(axis=0), strongest[top, lanes], [1.0]])
            error = 1 / (1 + np.exp(-np.clip(features @ net.out, -30, 30))) - label
            step += 1
            back = np.repeat(error * net.out[None, :FILTERS] / len(chunks), len(chunks), axis=0)
            back[top, lanes] += error * net.out[FILTERS:-1]
            back *= 1 - strongest**2
            gradient = error * features
            out_mean = 0.9 * out_mean + 0.1 * gradient
            out_square = 0.99 * out_square + 0.01 * gradient**2
            pace = rate * (1 - epoch / epochs)
            net.out -= pace * (out_mean / (1 - 0.9**step)) / (np.sqrt(out_square / (1 - 0.99**step)) + 1e-6)
            net.bias -= (0.1 * pace * back.sum(axis=0)).astype(np.float32)
            rows = np.arange(len(chunks))[:, None]
            for i in range(WIDTH):
                byte = chunks[rows, at + i]
                np.add.at(squares[i], (byte, lanes[None, :]), back**2)
                np.add.at(net.taps[i], (byte, lanes[None, :]), -3 * pace * back / np.sqrt(squares[i][byte, lanes[None, :]]))
    return net


def fit(
    docs: DataFrame, labels: DataFrame, rows: int = 4000, max_chars: int = 50_000, key: str = "doc_id", text: str = "text"
) -> Network:
    """Train on a sample of at most ``rows`` labelled texts of at most ``max_chars`` characters.

    ``labels`` has the columns ``key`` and ``label`` (0 or 1). Held-out documents are never used.
    """
    return train(labelled_sample(docs, labels, rows, max_chars, key, text))


def with_score(docs: DataFrame, net: Network, name: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the probability of good quality, over each whole text.

    Null and empty texts are scored like a text of zero bytes; repeated rows get equal scores.
    """

    @F.arrow_udf(T.DoubleType())
    def probability(column: pa.Array) -> pa.Array:
        return pa.array([score(net, raw or b"") for raw in raw_texts(column)], pa.float64())

    return docs.withColumn(name, probability(F.col(text)))
