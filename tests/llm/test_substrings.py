"""Repeated byte strings against a plain dictionary of all strings."""

import random

import numpy as np
import pytest

from earshot.llm.substrings import covered, remove_repeats, suffix_order


def brute(rows, length=50):
    first = {}
    rank = lambda k: (k is None, k or 0)
    texts = [(k, (t or "").encode()) for k, t in rows]
    for k, t in texts:
        for i in range(len(t) - length + 1):
            s = t[i:i + length]
            first[s] = min(first.get(s, rank(k)), rank(k))
    out = []
    for k, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if first[t[i:i + length]] < rank(k):
                gone[i:i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((k, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=repr)


def corpus(seed):
    """Made-up texts from a small alphabet: shared passages of every length, copies, odd rows."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choices("ab é", k=n))
    shared = [text(n) for n in (30, 49, 50, 51, 80, 300)]
    rows = [(1000, None), (1001, ""), (1002, "x" * 400), (1003, "x" * 49), (1004, "x" * 50), (1005, "ab" * 200), (1006, "ba" * 90), (None, shared[5]), (None, "y" * 60)]
    for k in range(80):
        parts = [text(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            s = rng.choice(shared)
            a = rng.randint(0, 20) * rng.randint(0, 1)
            parts += [s[a:], text(rng.choice([0, 1, 40]))]
        rows.append((rng.randint(0, 70), "".join(parts)))
    return rows + [rows[20], rows[20], (2000, rows[30][1])]


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_dictionary(spark, seed):
    rows = corpus(seed)
    found = remove_repeats(spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, kept binary").repartition(4)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=repr) == brute(rows)


def test_suffix_ranks():
    raw = np.frombuffer(b"abracadabra" * 9 + b"banana" * 5, np.uint8)
    rank = suffix_order(raw)
    text = raw.tobytes()
    assert [text[i:] for i in np.argsort(rank)] == sorted(text[i:] for i in range(len(text)))


def test_covered_strings():
    which, step = covered([b"q" * 50 + b"z", b"a" + b"q" * 50], np.array([5, 3]), np.array([2, 2]), 50)
    assert list(zip(which.tolist(), step.tolist())) == [(0, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_whole_characters_leave_valid_text(spark):
    # made-up texts: runs that begin and end inside characters, and a replacement character of the original
    shared = "\u00e9\u00e8" * 30
    rows = [(1, "x" + shared), (2, "\ufffd" + shared[1:] + "\u00e0 end"), (3, "\u6f22" * 40), (4, "\u6f22" * 40 + "\ufffd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(docs, whole_characters=True).collect()}
    # two neighbours of the run share their first byte with it
    assert found == {1: "x" + shared, 2: "\ufffd end", 3: "\u6f22" * 40, 4: "\ufffd"}
