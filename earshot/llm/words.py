"""Vectorised word hashing shared by the text operators.

Texts are handled as UTF-8 bytes. A fold table maps every byte either to a
space (it separates words) or to its lower-case form, so one `translate`
normalises a text and the words are the runs of non-space bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = 1 << 18
_MIX = [np.uint64(k) for k in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)]


def fold_table(separators: bytes) -> bytes:
    """256-byte table: separators become spaces, A-Z become a-z."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for b in separators:
        table[b] = 32
    return bytes(table)


#: Words between white space.
SPACED = fold_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = fold_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(33))
    h *= _MIX[0]
    h ^= h >> np.uint64(33)
    h *= _MIX[1]
    h ^= h >> np.uint64(33)
    return h


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE)], dtype=np.uint64)
            cls.down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _INVERSE)], dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


def hash_words(texts: list[bytes], fold: bytes = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and for text i its range `bounds[i]:bounds[i + 1]`.

    Works through the joined texts in short blocks cut between words, so
    memory stays near the size of the input whatever the length of a text.
    """
    joined = (b" " + b" ".join(texts) + b" ").translate(fold)
    hashes, starts, at = [], [], 0
    while at < len(joined):
        cut = joined.find(b" ", at + _STEP)
        cut = len(joined) if cut < 0 else cut + 1
        block = np.frombuffer(joined, np.uint8, cut - at, at)
        word = np.concatenate(([False], block != 32, [False]))
        edges = np.flatnonzero(word[1:] != word[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = _Powers.of(len(block))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(block * up, dtype=np.uint64)))
        hashes.append(mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64)))
        starts.append(first + at)
        at = cut
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.concatenate(([1], 1 + np.cumsum(sizes + 1)))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins)


def text_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _hand_back() -> None:
    """Return freed memory to the system: workers live on between stages."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def in_batches(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.Table]:
    """Gather Arrow batches until `column` holds about `most` bytes."""
    held, size = [], 0
    for batch in batches:
        # a slice of few rows keeps long texts from piling up
        mean = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
        for k in range(0, batch.num_rows, step := max(1, most // mean)):
            held.append(batch.slice(k, step))
            size += held[-1].column(column).nbytes
            if size >= most:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
        held = []
    _hand_back()


def key_and_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the two columns an operator reads; all others are left aside."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def per_text(docs: DataFrame, keep: list[str], added: str, compute: Callable[[list[bytes]], dict], most: int = 4 << 20) -> DataFrame:
    """The columns `keep` of every row, and those that `compute` adds for its text.

    `added` names the new columns and their types; none may be in `keep`.
    """
    new = T.StructType.fromDDL(added)
    if clash := set(keep) & set(new.names):
        raise ValueError(f"columns exist already: {sorted(clash)}")
    # texts that are kept anyway travel once
    source = "text" if "text" in keep and docs.schema["text"].dataType == T.StringType() else "text of row"
    extra = [] if source in keep else [F.col("text").cast("string").alias(source)]
    rows = docs.select(*(F.col(f"`{c}`") for c in keep), *extra)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, source, most):
            yield pa.record_batch({k: table[k].combine_chunks() for k in keep} | compute(text_bytes(table[source])))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields[:len(keep)], *new.fields]))


def share(total: int | float | None, each: int) -> int:
    """Number of parts so that each holds about `each` of `total`."""
    return max(1, -(-int(total or 0) // each))


def bucket_of(column: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")
