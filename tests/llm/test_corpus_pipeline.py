"""The whole pipeline over a small folder with odd rows."""

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


def test_stages_keep_columns_and_clean_documents(spark, odd_root, tmp_path):
    docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_root).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == columns
            now = docs.count()
            assert 0.7 * before < now <= before
            before = now
    assert docs.agg({"length": "sum"}).first()[0] > 0


def test_one_row_of_each_group_stays(spark, tmp_path):
    one, two, three = (" ".join(f"{w}{k}" for k in range(40)) for w in "abc")
    rows = [(5, one), (5, one), (7, one), (None, one), (None, two), (None, two), (3, three), (3, "other words"), (None, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    left = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [(5, one), (None, two), (3, three), (3, "other words"), (None, None), (None, "")]))
