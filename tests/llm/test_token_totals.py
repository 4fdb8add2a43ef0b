"""Totals after inserts, revisions and deletes; repeated commits."""

import os

import pytest

from earshot.llm.token_totals import TokenTotals, count_tokens, deleted, inserted, revised

COUNTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def test_deltas(spark, tmp_path):
    table = lambda *rows: spark.createDataFrame(list(rows), COUNTS)
    rollup = TokenTotals(spark, f"{tmp_path}/totals")
    first = table((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "de", "v1", 7))
    assert rollup.commit("load/1", inserted(first))
    assert not rollup.commit("load/1", inserted(first))
    assert rollup.commit("load_2F1", inserted(table((4, "a", "en", "v1", 1)))) and rollup.commit("undo", deleted(table((4, "a", "en", "v1", 1))))
    assert rollup.commit("fix", revised(table((2, "a", "en", "v1", 5)), table((2, "b", "en", "v2", 6))))
    assert rollup.commit("gone", deleted(table((3, None, "de", "v1", 7))))
    assert rollup.commit("nothing", inserted(table()))
    assert sorted(map(tuple, rollup.totals().collect())) == [("a", "en", "v1", 1, 10), ("b", "en", "v2", 1, 6)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_counts(spark):
    docs = spark.createDataFrame([(1, "hello world", "s", "en", 5), (2, None, None, None, 1), (3, "", "s", "en", 1)], "doc_id long, text string, source string, lang string, n_tokens int")
    got = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert [(r.doc_id, r.tokenizer, r.n_tokens) for r in got] == [(1, "byte_bpe_50k", 2), (2, "byte_bpe_50k", 0), (3, "byte_bpe_50k", 0)]
