"""Text quality from a small byte-level convolutional network, trained and run in numpy.

A document is cut into overlapping chunks that cover it from end to end. Learned filters run
over the bytes of each chunk, the strongest answer of each filter counts for the chunk, and
the mean and the maximum over all chunks give one probability. Beside the embedded byte, each
position tells whether its word repeats the one before, which no short filter could see.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import table
from turnstile.llm.words import hash_at, text_bytes, word_starts

CHUNK, STEP = 512, 384
WIDTH, STRIDE, EMBED, FILTERS = 8, 2, 7, 16
PLANES = EMBED + 1
_SPOTS = np.arange(0, CHUNK - WIDTH + 1, STRIDE)


@dataclass
class ByteNet:
    """Weights: byte embeddings, filters over WIDTH positions, and the output layer over mean and maximum."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> ByteNet:
        rng = np.random.default_rng(seed)
        f32 = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(f32(0.5, 256, EMBED), f32(0.2, WIDTH * PLANES, FILTERS), np.zeros(FILTERS, np.float32), f32(0.1, 2 * FILTERS), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.filters, self.bias, self.out, self.offset]

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        planes = np.empty((*chunks.shape[:2], PLANES), np.float32)
        planes[..., :EMBED] = self.embed[chunks[..., 0]]
        planes[..., EMBED] = chunks[..., 1]
        flat = planes.reshape(len(chunks), -1)
        return np.lib.stride_tricks.sliding_window_view(flat, WIDTH * PLANES, axis=1)[:, :: STRIDE * PLANES]

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest answer per chunk, and at which window it was."""
        best, spot = np.empty((len(chunks), FILTERS), np.float32), np.empty((len(chunks), FILTERS), np.int64)
        for at in range(0, len(chunks), 32):
            answers = self.windows(chunks[at : at + 32]) @ self.filters
            best[at : at + 32], spot[at : at + 32] = answers.max(axis=1), answers.argmax(axis=1)
        return np.maximum(best + self.bias, 0), spot

    def combined(self, best: np.ndarray, begins: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.concatenate([np.add.reduceat(best, begins) / n[:, None], np.maximum.reduceat(best, begins)], axis=1)
        return features, 1 / (1 + np.exp(-(features @ self.out + self.offset)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of good quality, for whole texts."""
        if not len(texts):
            return np.zeros(0)
        data, repeats, starts, ends, n = chunk_plan(texts)
        pooled = [self.pooled(cut(data, repeats, starts[at : at + 256], ends[at : at + 256]))[0] for at in range(0, len(starts), 256)]
        return self.combined(np.concatenate(pooled), np.cumsum(n) - n, n)[1].astype(float)


def chunk_plan(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Bytes, repetition marks, each chunk's start and its text's end, and the number of chunks per text (1 at least)."""
    data, bounds = text_bytes(texts)
    starts = word_starts(data, bounds)
    words = hash_at(data, starts)
    again = np.zeros(len(words), np.uint8)
    again[1:] = words[1:] == words[:-1]
    repeats = np.zeros(len(data), np.uint8)
    if len(starts):
        repeats[starts[0] :] = np.repeat(again, np.diff(np.append(starts, len(data))))
    length = np.diff(bounds)
    n = np.maximum(1, -(-(length - (CHUNK - STEP)) // STEP))
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return data, repeats, np.repeat(bounds[:-1], n) + k * STEP, np.repeat(bounds[1:], n), n


def cut(data: np.ndarray, repeats: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Chunks as (chunk, position, byte and repetition mark); zeros fill what lies behind a text."""
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < ends[:, None]
    if not len(data):
        return np.zeros((len(starts), CHUNK, 2), np.uint8)
    at = np.minimum(at, len(data) - 1)
    return np.stack([data[at] * inside, repeats[at] * inside], axis=2)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 7, epochs: int = 12, batch: int = 32, rate: float = 0.01, chunks_per_text: int = 6) -> ByteNet:
    """Fit by Adam on cross-entropy. Of a text with more chunks, ``chunks_per_text`` are drawn anew in every epoch."""
    net, rng = ByteNet.fresh(seed), np.random.default_rng(seed)
    if not len(labels):
        return net
    data, repeats, starts, ends, n = chunk_plan(texts)
    first = np.cumsum(n) - n
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    step, steps = 0, epochs * -(-len(labels) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            picked = [first[r] + (rng.choice(n[r], chunks_per_text, replace=False) if n[r] > chunks_per_text else np.arange(n[r])) for r in rows]
            m = np.array([len(p) for p in picked])
            index = np.concatenate(picked)
            chunks = cut(data, repeats, starts[index], ends[index])
            step += 1
            for w, g, (a, b) in zip(net.weights(), _gradients(net, chunks, m, labels[rows]), moments, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= rate * (1 - step / (steps + 1)) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return net


def _gradients(net: ByteNet, chunks: np.ndarray, m: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    best, spot = net.pooled(chunks)
    begins = np.cumsum(m) - m
    features, score = net.combined(best, begins, m)
    error = ((score - labels) / len(labels)).astype(np.float32)
    into = error[:, None] * net.out
    top = best == np.repeat(np.maximum.reduceat(best, begins), m, axis=0)
    top = top / np.repeat(np.add.reduceat(top.astype(np.float32), begins), m, axis=0)
    back = np.repeat(into[:, :FILTERS] / m[:, None], m, axis=0) + np.repeat(into[:, FILTERS:], m, axis=0) * top
    back = (back * (best > 0)).astype(np.float32)
    # Only the window with the strongest answer passes the error on.
    row = np.arange(len(chunks))[:, None]
    seen = net.windows(chunks)[row, spot]
    filters = np.einsum("cf,cfw->wf", back, seen)
    planes = (back[:, :, None] * net.filters.T[None]).reshape(-1, WIDTH, PLANES)[..., :EMBED]
    read = chunks[row[..., None], _SPOTS[spot][..., None] + np.arange(WIDTH), 0].reshape(-1, WIDTH)
    embed = np.zeros_like(net.embed)
    np.add.at(embed, read, planes)
    return [embed, filters, back.sum(axis=0), error @ features, error.sum(keepdims=True)]


def fit_quality(documents: DataFrame, labels: DataFrame, train_when: Column | None = None, sample_rows: int = 3000) -> ByteNet:
    """Train on the texts of at most ``sample_rows`` labelled rows, drawn by a hash of ``doc_id``.

    ``train_when`` is a condition on ``doc_id`` that training rows must meet. Rows without a
    text or a label of 0 or 1 aren't used; without any row the network stays untrained.
    """
    known = labels.select("doc_id", "quality").where("quality in (0, 1) and doc_id is not null")
    known = known if train_when is None else known.where(train_when)
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(known), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(sample_rows).select("text", "quality").toArrow()
    return train(rows["text"].combine_chunks(), rows["quality"].to_numpy().astype(np.float32))


def quality_score(net: ByteNet) -> Callable[[str], Column]:
    """A column function that scores whole texts from 0 to 1; null counts as the empty text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        size = 2048
        return pa.array(np.concatenate([net.scores(texts.slice(at, size)) for at in range(0, len(texts), size)] or [np.zeros(0)]))

    return score


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside a held-out quarter."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    score = quality_score(fit_quality(documents, labels, ~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
