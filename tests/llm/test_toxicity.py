"""Scores against a plain Python model, held-out accuracy on made-up insults, and defined scores for odd rows."""

import math
import random

import numpy as np
import pytest

from earshot.llm.toxicity import DISCOUNT, count_contexts, count_words, score, train


def corpus(seed, n=1500):
    """Made-up prose in which toxic documents use some of six made-up insults."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(2000)]
    insults = [f"grob{k}" for k in range(6)]
    rows = []
    for k in range(n):
        words, toxic = rng.choices(vocabulary, k=rng.randint(20, 200)), rng.random() < 0.15
        if toxic:
            for _ in range(max(2, len(words) // 40)):
                words[rng.randrange(len(words))] = rng.choice(insults).upper()
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    rows = corpus(3)
    docs = spark.createDataFrame([(k, t, 0.5) for k, t, _ in rows] + [(None, None, 0.0), (9000, "", 0.0), (9001, "ab " * 50_000, 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k % 5] + [(1, None), (None, 1), (77777, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    got = {r.doc_id: r.score for r in score(docs, model).collect()}
    right = [(got[k] >= 0.5) == bool(y) for k, _, y in rows if k % 5 == 0]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= s <= 1 for s in got.values()) and got[None] == got[9000] < 0.5


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score(docs, train(docs, labels)).first().score < 1e-9
    assert score(docs.limit(0), train(docs.limit(0), labels)).collect() == []


def plain_evidence(rows, text):
    """The same smoothing with dictionaries of words."""
    split = lambda t: t.lower().split()
    seen = set()
    for _, t, y in rows:
        words = split(t)
        seen |= {(w, words[k - 1] if k else "", y) for k, w in enumerate(words) if w not in words[:k]}
    raw = [{}, {}]
    for w, _, y in seen:
        raw[y][w] = raw[y].get(w, 0) + 1
    known = {w for counts in raw for w, n in counts.items() if n > DISCOUNT}
    name = lambda w: w if w in known else None
    counts = [{}, {}]
    for y in (0, 1):
        for w, n in raw[y].items():
            counts[y][name(w)] = counts[y].get(name(w), 0) + n
    pairs = {(words[k - 1] if k else "", w) for words in (split(t) for _, t, _ in rows) for k, w in enumerate(words) if w in known}
    follows = {w: sum(v == w for _, v in pairs) for w in known}

    def likelihood(y, w):
        total = sum(counts[y].values())
        if w is None:
            return math.log(counts[y][None] / total)
        freed = sum(min(counts[y].get(v, 0), DISCOUNT) for v in known)
        return math.log((max(counts[y].get(w, 0) - DISCOUNT, 0) + freed * follows[w] / len(pairs)) / total)

    ratios = [likelihood(1, name(w)) - likelihood(0, name(w)) for w in split(text)]
    return np.cbrt(sum(r ** 3 for r in ratios) / len(ratios))


def test_equals_a_plain_model(spark):
    rows = corpus(5, 120)
    rows += [(1000 + k, rows[0][1], rows[0][2]) for k in range(40)]  # copies of one text count once
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    model = count_words(docs.select("text", "toxic"))
    model.smooth(count_contexts(docs, model))
    texts = [rows[3][1], rows[0][1], "GROB1 abc neverseen"]
    assert model.evidence([t.encode() for t in texts]) == pytest.approx([plain_evidence(rows, t) for t in texts])
