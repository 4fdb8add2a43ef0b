"""The exact Jaccard join against all pairs in plain Python."""

import random
import re

import pytest

from earshot.llm.shingle_join import near_duplicates

SCHEMA = "doc_id long, text string, component_id string, size int"


def brute(rows, percent=75):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    named = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            named[root(i)] = min(key, named.get(root(i), key))
    return sorted(((k, len(s), named.get(root(i))) for i, ((k, _), s) in enumerate(zip(rows, sets))), key=repr)


def corpus(seed):
    """Made-up prose: copies with edits of every strength, a passage many share, odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    shared = [word() for _ in range(30)]
    rows = [(900, None), (901, ""), (902, " \n\t "), (903, "one two"), (904, "ONE two"), (905, "one two three"), (903, "one two"), (None, "one two")]
    for base in range(25):
        words = [word() for _ in range(rng.choice([6, 20, 90, 250]))] + (shared if base % 2 else [])
        for copy in range(rng.choice([1, 1, 2, 6])):
            own = [word() if rng.random() < 0.01 * copy else w for w in words]
            rows.append((base * 10 + copy, "  ".join(own) + rng.choice(["", "\n"])))
    hot = [word() for _ in range(60)]
    rows += [(1000 + k, " ".join(word() if rng.random() < 0.02 else w for w in hot)) for k in range(60)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,cluster", [(1, 4_000_000), (2, 300)])
def test_matches_all_pairs(spark, seed, cluster):
    rows = corpus(seed)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    got = near_duplicates(docs, cluster_shingles=cluster).collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
