"""Near-duplicate vectors: recall against all pairs, exact copies, odd rows."""

import numpy as np
import pytest

from earshot.llm.vectors import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, item string"


def made_up(seed):
    rng = np.random.default_rng(seed)
    rows = []
    for base in range(120):
        v = rng.standard_normal(32)
        for _ in range(rng.choice([1, 1, 3, 12])):
            x = v + rng.standard_normal(32) * rng.choice([0.0, 0.1, 0.2, 0.45])
            rows.append((len(rows) * 2 + 3, x.astype(np.float32).tolist(), int(base % 3)))
    odd = [(1, None, 1), (2, [0.0] * 32, 1), (4, [float("nan")] * 32, 1), (6, rows[0][1], None), (8, [None] + [1.0] * 31, 1), (10, [], 0), (3, rows[0][1], rows[0][2]), (12, [1.0, 2.0], 0), (14, [2.0, 4.0], 0)]
    return rows, odd


def all_pairs(rows, cosine=0.93):
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    close = (x @ x.T >= cosine) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    return close


@pytest.mark.parametrize("bucket", [4096, 8])
def test_recall_and_components(spark, bucket):
    rows, odd = made_up(5)
    found = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA), bucket_rows=bucket).collect()
    assert len(found) == len(rows) + len(odd)
    got = {r.vec_id: r for r in found}
    close = all_pairs(rows + [odd[6]])
    links = close.sum(1)[:-1]
    ours = np.array([got[r[0]].n_links for r in rows])
    assert (ours <= links).all() and ours.sum() >= 0.9 * links.sum()
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in (1, 2, 4, 6, 8, 10))
    assert got[14].component_id == 12 and not got[14].kept
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
