"""Exact copies of texts: groups by a 128-bit hash, proven equal byte by byte.

Only hashes, ids and digests of the rows are exchanged. Texts move for rows
that share their hash with another row, and copies of one text in a task
leave it as a single one. The result does not rest on the hash: texts that
differ under one hash fall into groups of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.joins import bloom_filtered_joins
from earshot.functions.workspace import run_folder


def md5_hash(text: Column) -> Column:
    """The 16 bytes of the text's MD5."""
    return F.unhex(F.md5(text))


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", stays: str = "smallest",
                content_hash: Callable[[Column], Column] = md5_hash) -> DataFrame:
    """One row per row of `docs`, with the row of equal text that stays.

    Texts are equal when all their bytes are; null counts as the empty text.
    `stays` says whether the row with the smallest or the largest id stays.
    Rows without an id stay only where no row of the group has one; of rows
    that share the id, exactly one stays. Other columns of `docs` are ignored.
    An empty table gives an empty result. `content_hash` gives equally many
    bytes for every text.

    Columns: the id column, keep_id (id of the row that stays), group_size,
    kept, text_sha256 (lower-case hex).
    """
    if stays not in ("smallest", "largest"):
        raise ValueError("stays must be 'smallest' or 'largest'")
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "exact-copies")
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("key", content_hash(F.col("text")).cast("binary"))

    def group(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The rows without their texts, and size and staying row of each key that several rows share."""
        (rows.select("id", "key", F.unhex(F.sha2("text", 256)).alias("digest"), F.monotonically_increasing_id().alias("row"))
         .write.parquet(f"{path}/{name}"))
        narrow = spark.read.parquet(f"{path}/{name}")
        order = F.struct(F.isnotnull("id").alias("named"), "id", "row") if stays == "largest" else F.struct(F.isnull("id").alias("unnamed"), "id", "row")
        first = (F.max if stays == "largest" else F.min)(order)
        (narrow.groupBy("key").agg(F.count("*").alias("group_size"), first.alias("first")).filter("group_size > 1")
         .select("key", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"))
         .write.parquet(f"{path}/{name}-shared"))
        return narrow, spark.read.parquet(f"{path}/{name}-shared")

    rows, shared = group(texts, "rows")
    # Texts with a hash of their own stay where they are, and of equal ones a task sends one.
    different = texts.groupBy("key", "text").agg(F.count("*")).join(shared.filter("group_size > 1").select("key"), "key", "left_semi")
    with bloom_filtered_joins(spark):
        different.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key").write.parquet(f"{path}/clashes")
    clashes = spark.read.parquet(f"{path}/clashes")
    if not clashes.isEmpty():
        whole = F.when(F.col("clash"), F.concat("key", F.encode("text", "UTF-8"))).otherwise(F.col("key"))
        rows, shared = group(texts.join(clashes.withColumn("clash", F.lit(True)), "key", "left").withColumn("key", whole), "whole")
    alone = F.isnull("group_size")
    return rows.join(shared, "key", "left").select(
        F.col("id").alias(id_column),
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
