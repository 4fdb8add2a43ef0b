"""Token totals by source, language and tokenizer version, kept by deltas.

Totals are additive: a new document adds its tokens, a deleted one takes them
away, and a revised count does both. Each batch of changes is summed before it
is stored as one file, which appears whole or not at all, in a folder named
for the batch. A batch that is committed again changes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.words import in_batches

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"
#: How a byte-level BPE of this family splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODERS: dict = {}


def _encoder(path: str):
    if path not in _ENCODERS:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODERS[path] = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _ENCODERS[path]


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (the rank file's name) and n_tokens per row; a null text has none."""
    version = os.path.basename(ranks_path).removesuffix(".tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks_path).encode_ordinary
        for table in in_batches(batches, "text", 4 << 20):
            n = [len(encode(t)) if t else 0 for t in table["text"].to_pylist()]
            yield pa.record_batch({k: table[k].combine_chunks() for k in ("doc_id", "source", "lang")} | {"tokenizer": pa.array([version] * len(n), pa.string()), "n_tokens": pa.array(n, pa.int64())})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, source string, lang string, tokenizer string, n_tokens long"))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of `counts`."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("n_docs"), F.col("n_tokens").cast("long").alias("n_tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take the documents of `counts` away."""
    return inserted(counts).withColumns({"n_docs": -F.col("n_docs"), "n_tokens": -F.col("n_tokens")})


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace counts; source, language and tokenizer may change too."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals in a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _applied(self, folder: str) -> bool:
        files = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/part-*")
        return bool(files.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(files))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply a batch once; False if it had been applied before."""
        folder = f"{self.path}/batch-{quote(batch, safe='').replace('_', '%5F').replace('%', '_')}"
        if self._applied(folder):
            return False
        summed = changes.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        summed.coalesce(1).write.mode("append").parquet(folder)  # a row per source, language and version
        return True

    def totals(self) -> DataFrame:
        """Current totals; groups without documents and tokens are left out. Null keys form groups of their own."""
        stored = self.spark.read.schema(TOTALS).option("recursiveFileLookup", True).parquet(self.path)
        return (stored.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).filter("n_docs != 0 or n_tokens != 0"))
