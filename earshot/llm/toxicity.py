"""Toxicity scores from class-conditional Kneser-Ney word models.

Each class, toxic and ordinary, has a smoothed distribution of words. As in
Kneser-Ney smoothing, a word counts by the different words that it follows,
not by how often copies of one text repeat it; a fixed discount is taken off
every count, and its mass goes to a backoff that both classes share: how many
different words each word follows in the whole corpus. So an expression seen
once or twice says nothing. All words that neither class knows count as one,
which is frequent in both and needs no backoff.

A document's score compares its log-likelihoods per word under both models.
Every word's log ratio enters with its cube: a few strong expressions then
outweigh the chance differences of thousands of ordinary words.

Labels come from a bounded sample, which bounds the vocabulary. The corpus
counts are exact, cover all documents and are made in a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import ALPHANUMERIC, hash_words, in_batches, key_and_text, mix, per_text, text_bytes

DISCOUNT = 2.0
#: Contexts that a task gathers before it hands them on.
_MOST_HELD = 1 << 22


def _words_in_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash, that of the word before it (0 at the start of a text), and its text's number."""
    words, bounds = hash_words(texts, ALPHANUMERIC)
    sizes = np.diff(bounds)
    before = np.concatenate((np.zeros(1, np.uint64), words[:-1]))[:len(words)]
    before[bounds[:-1][sizes > 0]] = 0
    return words, before, np.repeat(np.arange(len(texts)), sizes)


def _labelled_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of each labelled text once, with the word before its first occurrence."""
    for table in in_batches(batches, "text", 4 << 20):
        words, before, owner = _words_in_order(text_bytes(table["text"]))
        _, first = np.unique(words ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)
        yield pa.record_batch({"word": pa.array(words[first].view(np.int64)), "before": pa.array(before[first].view(np.int64)),
                               "toxic": pa.array(table["toxic"].to_numpy()[owner[first]], pa.int32())})


def _dealt(held: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row per part; sorted words and their predecessors apart take half the space of pairs."""
    pairs = np.unique(np.concatenate(held))
    part = (pairs & 0xFFFFFFFF) % parts
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    offsets = pa.array(np.append(0, ends), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v[order].astype(np.uint32).view(np.int32))) for v in (pairs >> 32, pairs & 0xFFFFFFFF)]
    return pa.record_batch({"part": pa.array(np.arange(parts), pa.int32()), "word": lists[0], "before": lists[1]})


class ToxicityModel:
    """Class counts of the known words, their shared backoff, and the logistic curve of the scores.

    `counts` holds a row for toxic and one for ordinary texts. Its last column
    stands for all words that aren't in `vocabulary`.
    """

    def __init__(self, vocabulary: np.ndarray, counts: np.ndarray):
        order = np.argsort(vocabulary)
        self.vocabulary = np.append(vocabulary[order], np.uint64(0))
        self.counts = np.concatenate((counts[:, :-1][:, order], counts[:, -1:]), axis=1).astype(float)
        self.cubes = np.zeros((3, len(self.vocabulary)))
        self.slope = self.shift = 0.0

    def number(self, words: np.ndarray) -> np.ndarray:
        """Place of each word in the vocabulary; the last one for unknown words."""
        unknown = len(self.vocabulary) - 1
        at = np.searchsorted(self.vocabulary[:unknown], words)
        return np.where(self.vocabulary[at] == words, at, unknown)

    def contexts(self, batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
        """Distinct pairs of a known word and the word before it, mostly once per task, in `parts` by the latter."""
        held, size = [], 0
        for table in in_batches(batches, "text", 4 << 20):
            words, before, _ = _words_in_order(text_bytes(table["text"]))
            number = self.number(words)
            pairs = number << 32 | (before >> np.uint64(32)).astype(np.int64)
            held.append(np.unique(pairs[number < len(self.vocabulary) - 1]))
            size += len(held[-1])
            if size >= _MOST_HELD:
                yield _dealt(held, parts)
                held, size = [], 0
        if size:
            yield _dealt(held, parts)

    def smooth(self, follows: np.ndarray) -> None:
        """Set the log ratios, given how many different words each known word follows in the corpus."""
        shared = follows / max(1, follows.sum())

        def likelihood(counts: np.ndarray, without: int) -> np.ndarray:
            freed = max(1.0, np.minimum(counts[:-1], DISCOUNT).sum())
            known = np.maximum(counts[:-1] - without - DISCOUNT, 0) + freed * shared
            return np.log(np.append(known, max(1.0, counts[-1])) / max(1.0, counts.sum()))

        toxic, ordinary = self.counts
        # by the label of the text that is left out: ordinary, toxic, none
        self.cubes = np.stack([likelihood(toxic, y == 1) - likelihood(ordinary, y == 0) for y in (0, 1, -1)]) ** 3

    def evidence(self, texts: list[bytes], labels: np.ndarray | None = None) -> np.ndarray:
        """Length-normalised log-likelihood ratio; a labelled text is left out of its own model."""
        words, _, owner = _words_in_order(texts)
        cubes = self.cubes[-1 if labels is None else labels[owner], self.number(words)]
        return np.cbrt(np.bincount(owner, weights=cubes, minlength=len(texts)) / np.maximum(np.bincount(owner, minlength=len(texts)), 1))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -500, 500)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method, with a weak pull to zero."""
    spread = x.std() or 1.0
    design, w = np.stack([x / spread, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), design.T @ (y - p) - 1e-3 * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / spread), float(w[1])


def count_words(labelled: DataFrame) -> ToxicityModel:
    """Class counts from texts with their label `toxic`; words within the discount in both classes are unknown."""
    seen = labelled.mapInArrow(_labelled_contexts, "word long, before long, toxic int").distinct()
    counts = seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    known = F.when(F.greatest("toxic", "ordinary") > DISCOUNT, F.col("word"))
    found = counts.groupBy(known.alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    unknown = found["word"].is_null().to_numpy()
    by_class = np.stack([found[c].to_numpy() for c in ("toxic", "ordinary")])
    words = found["word"].drop_null().to_numpy().astype(np.int64).view(np.uint64)
    return ToxicityModel(words, np.concatenate((by_class[:, ~unknown], by_class[:, unknown].sum(axis=1, keepdims=True)), axis=1))


def count_contexts(docs: DataFrame, model: ToxicityModel) -> np.ndarray:
    """How many different words each known word follows in all of `docs`."""
    spark = docs.sparkSession
    shared, parts = spark.sparkContext.broadcast(model), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("text").cast("string").alias("text"))
    dealt = texts.mapInArrow(lambda batches: shared.value.contexts(batches, parts), "part int, word array<int>, before array<int>").repartition("part")
    # equal pairs share a part, so comparing them needs no further exchange
    pairs = dealt.select("part", F.inline(F.arrays_zip("word", "before"))).distinct()
    found = pairs.groupBy("word").count().toArrow()
    follows = np.zeros(len(model.vocabulary) - 1)
    follows[found["word"].to_numpy()] = found["count"].to_numpy()
    return follows


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> ToxicityModel:
    """Fit on `docs` (doc_id, text) and `labels` (doc_id, toxic 0/1).

    Corpus counts cover all documents. About `most_labelled` labelled ids at
    most, chosen by a hash, are used; an id labelled twice is toxic if either
    label says so, and null labels are left out. Without labels of both kinds
    every score is the share of toxic labels.
    """
    named = labels.filter("doc_id is not null and toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chance = int(min(1.0, most_labelled / max(1, named.count())) * (1 << 30))
    chosen = named.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < chance).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = key_and_text(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    model = count_words(labelled)
    model.smooth(count_contexts(docs, model))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, "text", 4 << 20):
            y = table["toxic"].to_numpy()
            yield pa.record_batch({"x": shared.value.evidence(text_bytes(table["text"]), y), "y": pa.array(y, pa.int32())})

    sample = np.array(labelled.mapInArrow(left_out, "x double, y int").toPandas(), float).reshape(-1, 2)
    toxic = sample[:, 1].mean() if len(sample) else 0.0
    if 0 < toxic < 1:
        model.slope, model.shift = _fit_curve(sample[:, 0], sample[:, 1])
    else:
        model.shift = 500.0 if toxic else -500.0
    return model


def score(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, column: str = "score") -> DataFrame:
    """The columns `keep` (doc_id if not given) of each row, and its score in `column`.

    The score is 0 to 1, and higher means likelier toxic. Null and empty texts
    get the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return per_text(docs, keep or ["doc_id"], f"`{column}` double", lambda texts: {column: shared.value.score(shared.value.evidence(texts))})
