"""Turns raw documents into packed training windows.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.functions.workspace import run_folder
from earshot.llm import contamination, packing, shingle_join, substrings, toxicity
from earshot.llm.jobs import held_out, word_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()))
    return toxicity.score(docs, model, docs.columns, "toxicity of row").filter(F.col("toxicity of row") < 0.5).drop("toxicity of row")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id.

    Rows without a doc_id come last, and rows that share one go by a hash of
    their place in the files, so `docs` must be read from files.
    """
    rows = docs.withColumn("place of row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    found = shingle_join.near_duplicates(rows, "place of row").select(F.col("doc_id").alias("place of row"), "component_id")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "place of row")
    first = found.join(rows.select("place of row", "doc_id"), "place of row").groupBy("component_id").agg(F.min(order).alias("first"))
    lost = found.join(first.select("first.place of row"), "place of row", "left_anti").select("place of row")
    return rows.join(lost, "place of row", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the byte strings that an earlier one holds; those left without words go."""
    cut = substrings.remove_repeats(docs, keep=docs.columns, whole_characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("rest.text")).otherwise(F.col("kept").cast("string"))
    left = cut.withColumn("left", text).filter((F.col("n_removed") == 0) | F.col("left").rlike("\\S"))
    new = {"text": F.col("left"), "n_chars": F.when(F.col("n_removed") == 0, F.col("rest.n_chars")).otherwise(F.length("left"))}
    return left.select(*(new.get(c, F.col(f"rest.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contamination.find_passages(docs, items, keep=docs.columns).filter("n_hit = 0").select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in windows of 4096 tokens."""
    return packing.pack(docs, word_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
