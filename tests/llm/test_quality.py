"""Ordinal grades: ordered thresholds, held-out accuracy on made-up junk."""

import random

import numpy as np

from earshot.llm.quality import fit, grade, train


def test_recovers_ordered_grades():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((4000, 6)).astype(np.float32)
    scale = x @ np.array([2.0, -1, 0, 0, 1, 0]) + rng.logistic(size=4000)
    y = (scale > -1).astype(int) + (scale > 0.5) + (scale > 2)
    model = fit(x, y)
    assert np.allclose(model.thresholds, [-1, 0.5, 2], atol=0.3) and (np.diff(model.thresholds) > 0).all()
    assert np.corrcoef(model.reached(x).sum(1), y)[0, 1] > 0.75


def test_junk_gets_low_grades(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]
    rows = []
    for k in range(900):
        text = rng.choices(words, k=rng.randint(20, 80))
        g = k % 3
        rows.append((k, " ".join([w + "%%%" for w in text] if g == 0 else [w.upper() if i % 3 else w for i, w in enumerate(text)] if g == 1 else text), g))
    docs = spark.createDataFrame([(k, t, 1.0) for k, t, _ in rows] + [(5000, None, 0.0), (None, "", 0.0)], "doc_id long, text string, expected_grade double")
    ratings = spark.createDataFrame([(k, g) for k, _, g in rows if k % 4] + [(3, None)], "doc_id long, grade int")
    got = {r.doc_id: r for r in grade(docs, train(docs, ratings)).collect()}
    assert np.mean([round(got[k].expected_grade) == g for k, _, g in rows if k % 4 == 0]) > 0.95
    assert got[None].expected_grade == got[5000].expected_grade
    assert all(0 <= r.tail_probability <= 1 for r in got.values())
    none = train(docs, ratings.limit(0))
    assert all(r.tail_probability < 1e-9 for r in grade(docs.limit(5), none).collect()) and grade(docs.limit(0), none).collect() == []
