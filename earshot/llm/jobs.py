"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.workspace import run_folder
from earshot.llm import (archives, blocks, contamination, exact_copies, filter_audit, packing, quality, shingle_join, substrings, token_totals,
                         toxicity, vectors)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten-word passages of benchmark items, and which items."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def held_out() -> F.Column:
    """One document in five never teaches the toxicity model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels").filter(~held_out()))
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def word_tokenizer_path() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into windows of 4096 tokens next to their lexical neighbours."""
    return packing.pack(_table(spark, folder, "documents"), word_tokenizer_path()).drop("neighbour_score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier documents."""
    found = substrings.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archives that this job writes."""
    path = run_folder(spark, "archives")
    archives.write_archives(_table(spark, folder, "pages"), path)
    read = archives.read_archives(spark, path)
    return read.select(archives.page_of("record_id").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "full_bytes").alias("payload_bytes"),
                       F.coalesce(F.sha1("payload"), F.expr("substr(payload_digest, 6)")).alias("payload_digest"), "record_type", archives.page_of("refers_to").alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    pages = _table(spark, folder, "pages")
    return blocks.extract(pages, blocks.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it is likelier than not worth keeping.

    Grades: 0 for poor text, 1 for good but toxic text, 2 for good text.
    """
    docs = _table(spark, folder, "documents")
    ratings = _table(spark, folder, "labels").selectExpr("doc_id", "if(quality = 0, 0, if(toxic = 1, 1, 2)) grade").filter("grade is not null")
    return quality.grade(docs, quality.train(docs, ratings)).withColumn("kept", F.col("tail_probability") >= 0.5)


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a rollup that later batches can update."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rollup = token_totals.TokenTotals(spark, run_folder(spark, "token-totals"))
    rollup.commit("documents", token_totals.inserted(token_totals.count_tokens(_table(spark, folder, "documents"), ranks)))
    return rollup.totals()


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, of which the one with the largest id stays."""
    return exact_copies.find_copies(_table(spark, folder, "documents"), stays="largest")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source at every step of each order they can run in."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
