"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A bounded sample gives a rotation that turns vectors into balanced binary
codes (iterative quantisation). A code is cut into chunks, and each chunk,
together with the label, is the key of one hash table. Vectors meet in a
table if a chunk differs in at most one bit. Those whose whole codes are close
go on to the original vectors, which decide in double precision. Equal vectors are one item throughout, so groups of
copies never multiply.

Buckets beyond `bucket_rows` are cut into blocks, and tasks take pairs of
blocks, so no task holds more than two blocks and no pair is given up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.workspace import reuse
from earshot.llm.graph import components


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> np.ndarray:
    """Projection (dimensions x bits) whose signs are the code of a centred vector."""
    _, _, axes = np.linalg.svd(sample, full_matrices=False)
    basis = axes[:bits].T
    rng = np.random.default_rng(7)
    turn = np.linalg.qr(rng.standard_normal((basis.shape[1], basis.shape[1])))[0]
    flat = sample @ basis
    for _ in range(rounds):
        code = np.where(flat @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(code.T @ flat)
        turn = (left @ right).T
    return basis @ turn


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return np.asarray(rows.flatten(), np.float64).reshape(len(rows), -1) if len(rows) else np.zeros((0, 1))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)  # squares of extreme values stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _tables(mean: np.ndarray, turn: np.ndarray, chunk: int):
    """Each code under every one of its chunks and under that chunk's one-bit changes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(pa.chunked_array([batch["vector"]]))
            if not len(x):
                continue
            bits = (_unit(x) - mean) @ turn >= 0
            whole = np.packbits(np.pad(bits, ((0, 0), (0, 64 - bits.shape[1]))), axis=1).view(np.int64).ravel()
            for table, at in enumerate(range(0, bits.shape[1], chunk)):
                part = bits[:, at:at + chunk]
                code = part @ (1 << np.arange(part.shape[1]))
                near = np.concatenate([code[:, None], code[:, None] ^ (1 << np.arange(part.shape[1]))], 1)
                rows = pa.array(np.repeat(np.arange(len(x)), near.shape[1]))
                yield pa.record_batch({"item": batch["item"].take(rows), "label": batch["label"].take(rows),
                                       "code": pa.array(np.repeat(whole, near.shape[1])), "slot": pa.array(near.ravel() + (table << 32), pa.int64()),
                                       "asks": pa.array(np.tile(np.arange(near.shape[1]) > 0, len(x)))})
    return run


def _within(radius: int):
    """Pairs of one bucket whose whole codes differ in at most `radius` bits."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        item, code = table["item"].to_numpy(), table["code"].to_numpy()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        a, b = [item[:0]], [item[:0]]
        for k in range(0, len(item), 512):
            close = np.bitwise_count(code[k:k + 512, None] ^ code) <= radius
            close &= np.arange(len(item)) > np.arange(k, k + len(close))[:, None]
            close &= ~(asks[k:k + 512, None] & asks)  # two that both ask here meet where one of them is at home
            i, j = np.nonzero(close)
            a.append(item[i + k])
            b.append(item[j])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def _rerank(cosine: float):
    """Keep the pairs whose original vectors are close enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (_matrix(pa.chunked_array([batch[k]])) for k in ("x", "y"))
            if len(x):
                yield batch.select(["a", "b"]).filter(pa.array(np.einsum("ij,ij->i", _unit(x), _unit(y)) >= cosine))
    return run


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, bits: int = 64, chunk: int = 16, radius: int = 18,
                    sample_rows: int = 20_000, bucket_rows: int = 4096) -> DataFrame:
    """One row per input row: vec_id, n_links, component_id, kept.

    `vectors` has vec_id, embedding and label. Vectors link if their labels
    are equal and not null and their cosine reaches `cosine`. Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing.
    n_links counts the other rows linked directly; component_id is the
    smallest vec_id reachable. At most `sample_rows` vectors, in hash order,
    teach the rotation; every vector is indexed. Vectors of another length
    than most form tables of their own. `bits` is at most 64. Other columns
    are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
    sound = F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) \
        & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("item", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", F.transform("vector", lambda v: v + F.lit(0.0)))))
    ids = reuse(rows.select("vec_id", "item"))
    items = reuse(rows.filter("item is not null").groupBy("item").agg(F.any_value("vector").alias("vector"), F.any_value("label").alias("label"), F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    links = None
    for row in items.groupBy(F.size("vector").alias("n")).count().orderBy("n").collect():
        same = items.filter(F.size("vector") == row["n"])
        found = _links(same, cosine, min(bits, row["n"]), chunk, radius, sample_rows, bucket_rows)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = reuse(links.distinct())
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = items.select("item", "copies", "first")
    degree = both.join(copies.withColumnRenamed("item", "b"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    named = (copies.join(degree.withColumnRenamed("a", "item"), "item", "left")
             .join(components(links).withColumnRenamed("node", "item"), "item", "left")
             .select("item", "first", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "item").alias("component")))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (ids.join(named.join(lowest, "component").drop("first", "component"), "item", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _links(items: DataFrame, cosine: float, bits: int, chunk: int, radius: int, sample_rows: int, bucket_rows: int) -> DataFrame:
    """Pairs of items of equal length that reach `cosine`."""
    sample = _unit(_matrix(items.orderBy("item").limit(sample_rows).select("vector").toArrow()["vector"]))
    mean = sample.mean(0)
    turn = learn_rotation(sample - mean, bits)
    keys = items.select("item", "label", "vector").mapInArrow(
        _tables(mean, turn, chunk), f"item long, label {items.schema['label'].dataType.simpleString()}, code long, slot long, asks boolean")
    # only buckets that are home to one vector and hold another can give a pair
    busy = (keys.groupBy("label", "slot").agg(F.count("*").alias("n"), F.count_if(~F.col("asks")).alias("own"))
            .filter("n > 1 and own > 0").withColumn("blocks", F.ceil(F.col("n") / bucket_rows).cast("int")))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own)
    task = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(-1).alias("i"), F.lit(-1).alias("j")))).otherwise(
        F.transform(others, lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    pairs = (keys.join(busy, ["label", "slot"]).select("item", "code", "asks", F.explode(task).alias("task"), "label", "slot")
             .withColumn("bucket", F.xxhash64("label", "slot", "task"))
             .groupBy("bucket").applyInArrow(_within(radius), "a long, b long").distinct())
    vector = items.select("item", "vector")
    return (pairs.join(vector.toDF("a", "x"), "a").join(vector.toDF("b", "y"), "b")
            .mapInArrow(_rerank(cosine), "a long, b long"))
