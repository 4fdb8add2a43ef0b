"""Text quality by ordinal regression on graded ratings.

One set of weights over hashed text features places a document on a scale;
ordered thresholds cut the scale into grades (a cumulative-link model). The
model gives the expected grade and the probability of reaching a chosen one.
Features are byte trigrams, which see symbols, case and layout, and how often
words repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import SPACED, hash_words, in_batches, key_and_text, per_text, text_bytes

SLOTS = 2048


def features(texts: list[bytes]) -> np.ndarray:
    """Square roots of trigram shares, and the shares of repeated and of distinct words."""
    x = np.zeros((len(texts), SLOTS + 3), np.float32)
    for k, text in enumerate(texts):
        counts, total = np.zeros(SLOTS), max(1, len(text) - 2)
        for at in range(0, max(0, len(text) - 2), 1 << 20):
            raw = np.frombuffer(text[at:at + (1 << 20) + 2], np.uint8).astype(np.uint32)
            gram = (raw[:-2] * np.uint32(65536) + raw[1:-1] * np.uint32(256) + raw[2:]) * np.uint32(2654435761)
            counts += np.bincount(gram >> np.uint32(21), minlength=SLOTS)
        x[k, :SLOTS] = np.sqrt(counts / total)
    words, bounds = hash_words(texts, SPACED)
    n = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), n)
    again = np.concatenate((np.zeros(min(1, len(words)), bool), (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])))
    order = np.lexsort((words, owner))
    fresh = np.concatenate((np.ones(min(1, len(words)), bool), (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])))
    x[:, SLOTS] = np.bincount(owner, weights=again, minlength=len(texts)) / np.maximum(n, 1)
    x[:, SLOTS + 1] = np.bincount(owner[order], weights=fresh, minlength=len(texts)) / np.maximum(n, 1)
    x[:, SLOTS + 2] = np.log1p(n) / 10
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Shared weights and ordered thresholds; grade k is reached above threshold k."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reached(self, x: np.ndarray) -> np.ndarray:
        """Probability of reaching grades 1, 2, ... per row."""
        return _sigmoid((x @ self.weights)[:, None] - self.thresholds)


def fit(x: np.ndarray, grade: np.ndarray, rounds: int = 600, decay: float = 1e-5) -> QualityModel:
    """Maximum likelihood by Adam; thresholds stay ordered as a first value and positive steps."""
    top = int(grade.max(initial=0))
    if not len(x) or top == 0:
        return QualityModel(np.zeros(SLOTS + 3), np.full(max(top, 1), 30.0))
    v = np.zeros(x.shape[1] + top)
    first, second = np.zeros_like(v), np.zeros_like(v)
    for turn in range(1, rounds + 1):
        steps = np.exp(v[x.shape[1] + 1:])
        cut = v[x.shape[1]] + np.concatenate(([0], np.cumsum(steps)))
        p = _sigmoid((x @ v[:x.shape[1]].astype(np.float32))[:, None] - cut)
        edge = np.concatenate((np.ones((len(x), 1)), p, np.zeros((len(x), 1))), 1)
        slope = edge * (1 - edge)
        rows = np.arange(len(x))
        chance = np.maximum(edge[rows, grade] - edge[rows, grade + 1], 1e-9)
        low, high = slope[rows, grade] / chance, slope[rows, grade + 1] / chance
        by_cut = np.array([(np.where(grade == k + 1, low, 0) - np.where(grade == k, high, 0)).mean() for k in range(top)])
        g = np.concatenate((-x.T @ ((low - high) / len(x)).astype(np.float32) + decay * v[:x.shape[1]], [by_cut.sum()], by_cut[::-1].cumsum()[::-1][1:] * steps))
        first += 0.1 * (g - first)
        second += 0.01 * (g * g - second)
        v -= 0.1 * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
    return QualityModel(v[:x.shape[1]], v[x.shape[1]] + np.concatenate(([0], np.cumsum(np.exp(v[x.shape[1] + 1:])))))


def train(docs: DataFrame, ratings: DataFrame, most_rated: int = 8_000) -> QualityModel:
    """Fit on `docs` (doc_id, text) and `ratings` (doc_id, grade 0, 1, 2, ...).

    At most `most_rated` rated ids, in hash order, are used; of several
    ratings the lowest counts, and null or negative ones are left out. Without
    ratings above 0 no document reaches a grade.
    """
    chosen = (ratings.filter("doc_id is not null and grade >= 0").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
              .agg(F.min("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rated))

    def run(batches):
        for table in in_batches(batches, "text", 4 << 20):
            x = features(text_bytes(table["text"])).astype(np.float16)
            yield pa.record_batch({"grade": table["grade"].combine_chunks(), "x": pa.array([r.tobytes() for r in x], pa.binary())})

    rows = key_and_text(docs).join(F.broadcast(chosen), "doc_id").select("text", "grade").mapInArrow(run, "grade int, x binary").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, SLOTS + 3).astype(np.float32)
    return fit(x, rows["grade"].to_numpy().astype(np.int64))


def grade(docs: DataFrame, model: QualityModel, least: int = 1) -> DataFrame:
    """Per row: doc_id, expected_grade, and tail_probability of reaching grade `least`.

    Null texts are graded like empty ones. Rows that repeat a doc_id each keep
    a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> dict:
        p = shared.value.reached(features(texts))
        return {"expected_grade": p.sum(1), "tail_probability": np.ascontiguousarray(p[:, min(least, p.shape[1]) - 1])}

    return per_text(docs, ["doc_id"], "expected_grade double, tail_probability double", compute)
