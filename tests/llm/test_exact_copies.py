import hashlib

import pytest
from pyspark.sql import functions as F

from earshot.llm.exact_copies import find_copies

# made-up rows: copies, a composed and a decomposed letter, nulls beside empty texts, a repeated id, missing ids
ROWS = [(5, "a b"), (3, "a b"), (9, "a b "), (4, "é"), (6, "é"), (7, None), (8, ""), (2, "A b"), (1, "x" * 300_000), (10, "x" * 300_000),
        (11, "twice"), (11, "twice"), (None, "nameless"), (12, "nameless"), (None, "lost"), (None, "lost")]


def expected(stays):
    groups = {}
    for key, text in ROWS:
        groups.setdefault(text or "", []).append(key)
    best = max if stays == "largest" else min
    found = []
    for text, ids in groups.items():
        keep = best((i for i in ids if i is not None), default=None)
        kept = sorted(ids, key=lambda i: i != keep)
        found += [(i, keep, len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()) for n, i in enumerate(kept)]
    return sorted(found, key=str)


@pytest.mark.parametrize("stays", ["smallest", "largest"])
@pytest.mark.parametrize("weak", [False, True])
def test_groups_hold_equal_texts_whatever_the_hash(spark, stays, weak):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("key", F.lit("clash")).repartition(5)
    # a hash of one bit puts different texts under one value
    hashes = {"content_hash": lambda text: F.lpad((F.length(text) % 2).cast("string"), 16, "0")} if weak else {}
    found = find_copies(docs, stays=stays, **hashes)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(stays)


def test_empty_table_and_unknown_rule(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_copies(docs).collect() == []
    with pytest.raises(ValueError):
        find_copies(docs, stays="newest")
