"""Benchmark passages in documents against a plain search of word windows."""

import random
import re

import pytest

from earshot.llm.contamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item, question in items:
        w = words(question)
        for k in range(max(1, len(w) - 9) if w else 0):
            window = w[k:k + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found)


def rows(seed):
    """Made-up items and documents that quote them in other case and punctuation."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abé1", k=rng.randint(1, 5)))
    items = [(k, " ".join(word() for _ in range(rng.choice([3, 10, 14, 30])))) for k in range(12)]
    items += [(3, items[2][1]), (50, None), (51, "..."), (None, "zz yy xx"), (2, items[2][1])]
    docs = [(1, None, "x"), (2, "", "x"), (3, " - ", "x"), (3, "A zz-YY xx! zz", "x")]
    for k in range(40):
        text = [word() for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            quote = words(rng.choice(items)[1])
            a = rng.randint(0, len(quote))
            text += [w.upper() if w.isascii() else w for w in quote[a // 2:len(quote) - a // 4]] + [word()]
        docs.append((10 + k, rng.choice([" ", ", ", "\n"]).join(text), "x"))
    return docs, items


@pytest.mark.parametrize("seed,limit", [(1, 8 << 20), (2, 200)])
def test_matches_window_search(spark, seed, limit):
    docs, items = rows(seed)
    found = find_passages(spark.createDataFrame(docs, "doc_id long, text string, items string"),
                          spark.createDataFrame(items, "item_id long, text string"), automaton_bytes=limit).collect()
    texts = [t for _, t, _ in docs]
    assert len(found) == len(docs)
    want = sorted((k, *brute(t, items)) for k, t, _ in docs)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found) == want
    for r in found:
        quoted = [words(t[s.start:s.end]) for k, t, _ in docs if k == r.doc_id for s in r.spans if t]
        assert not r.spans or r.n_hit in (sum(map(len, quoted)), sum(map(len, quoted)) // texts.count(None))


def test_without_items_or_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).select("doc_id", "n_words", "n_hit").collect()] == [(1, 3, 0)]
    assert find_passages(docs.limit(0), items).collect() == []
