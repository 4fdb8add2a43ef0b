"""Packing keeps every token once, in windows without padding."""

import functools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from earshot.llm.packing import LexicalIndex, pack
from earshot.llm.word_tokens import WordTokenizer

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="needs TOKENIZER_DIR")


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéß'1,", k=rng.randint(1, 8)))
    docs = [" ".join(word() for _ in range(rng.choice([0, 3, 80, 900]))) for _ in range(60)]
    return docs + [None, "", "  a b\x1cc", "x" * 3000, "It's  I'LL\ttest\n", docs[3], docs[3]]


@functools.cache
def reference():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(PATH)


@functools.cache
def whole(text):
    return reference().encode(text or "", add_special_tokens=False).ids + [2]


def test_words_encode_like_whole_texts():
    texts = made_up(1)
    got = WordTokenizer(PATH).encode([(t or "").encode() for t in texts], 2)
    assert [g.tolist() for g in got] == [whole(t) for t in texts]


def test_letters_marks_and_other_signs():
    # made-up text of letters that have upper case, marks, joined accents, digits and other alphabets
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcXYZéßÉÀÿñ×÷'1,.!? \ńİŒœΣσ—\u0301\u0331", k=rng.randint(0, 200))) for _ in range(300)]
    texts += ["é" * 12 + " " + "é" * 13, "ü. Ü! a.b a.. .. , H\u0331", " ".join(["Mississippi", "banana", "aaaaaaaa"] * 50)]
    got = WordTokenizer(PATH).encode([t.encode() for t in texts], 2, step=3000)
    assert [g.tolist() for g in got] == [whole(t) for t in texts]


def test_scores_are_bm25():
    rng = np.random.default_rng(2)
    docs = [rng.integers(0, 40, rng.integers(1, 60)) for _ in range(50)]
    using = [sum(t in d for d in docs) for t in range(40)]
    mean = sum(map(len, docs)) / len(docs)

    def bm25(seed, doc):
        found = 0
        for t in set(seed.tolist()) & set(doc.tolist()):
            times = (doc == t).sum()
            found += np.log(1 + (50 - using[t] + 0.5) / (using[t] + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return found

    index, free = LexicalIndex(docs), np.ones(50, bool)
    for seed in range(0, 50, 3):
        free[seed:seed + 3] = False  # the index drops what was used as it goes
        found, score = index.neighbours(docs[seed], free)
        want = {k: s for k in np.flatnonzero(free).tolist() if (s := bm25(docs[seed], docs[k])) > 0}
        assert dict(zip(found.tolist(), score.tolist())) == pytest.approx(want) and (np.diff(score) <= 0).all()


def test_every_token_once(spark):
    texts = made_up(2)
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    rows = pack(docs, PATH, size=256, block_bytes=20_000).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
        ids = np.array(whole(texts[r.doc_id])[r.start:r.start + r.length], "<u4")
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32 and r.doc_tokens == len(whole(texts[r.doc_id]))
    for w in windows.values():
        total = 0
        for at, n in sorted(w):
            assert at == total and n > 0
            total += n
        assert total <= 256 and total & (total - 1) == 0
    assert set(pieces) == set(range(len(texts)))
    for own in pieces.values():
        total = 0
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == total
            total += r.length
        assert total == own[0].doc_tokens


def test_neighbours_share_rare_terms():
    docs = [np.array(d) for d in ([1, 2, 3, 9], [1, 7, 8], [1, 3, 9], [1, 9, 4])]
    found, score = LexicalIndex(docs).neighbours(docs[0], np.array([False, True, True, True]))
    assert found[0] == 2 and (np.diff(score) <= 0).all()


def test_every_shared_term_counts():
    # document 1 shares the seed's thirteen rarest terms, document 2 its thirty others
    rare, others = range(13), range(13, 43)
    docs = [np.array(d) for d in ([*rare, *others], [*rare], [*others], [*others, 50], [60, 61])]
    found, score = LexicalIndex(docs).neighbours(docs[0], np.array([False, True, True, True, True]))
    assert found.tolist() == [2, 3, 1] and (np.diff(score) <= 0).all()


def test_neighbours_meet_in_any_layout(spark):
    words = [w for w in sorted(reference().get_vocab()) if w.isascii() and w.isalpha() and w.islower() and len(whole(w)) == 2][:92]
    # documents k and k + 30 alone share a word; two of 64 tokens fill a window
    docs = spark.createDataFrame([(k, " ".join([*words[30:], words[k % 30]])) for k in range(60)], "doc_id long, text string")
    scores = []
    for layout in (docs.coalesce(1), docs.repartitionByRange(6, "doc_id")):
        rows, windows = pack(layout, PATH, size=128).collect(), defaultdict(set)
        for r in rows:
            windows[r.sequence_id].add(r.doc_id)
        assert sorted(map(sorted, windows.values())) == [[k, k + 30] for k in range(30)]
        scores.append(sorted(r.neighbour_score for r in rows if r.neighbour_score is not None))
    assert len(scores[0]) == 30 and np.allclose(*scores)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
