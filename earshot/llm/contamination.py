"""Finds passages of benchmark items inside documents.

Items and documents are normalised alike: lower-case runs of ASCII letters,
digits and characters beyond ASCII, joined by single spaces. All windows of
`width` consecutive item words form one Aho-Corasick automaton, which reads
each document once. Hits are mapped back to the characters of the original
text.

Items are few next to documents and travel to every task. Should they exceed
`automaton_bytes`, they are split, and the documents pass through one
automaton after another within the same tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.words import ALPHANUMERIC, bucket_of, in_batches, share, text_bytes

_FOUND = "doc_id long, n_words long, items array<string>, text string, hit binary"
_RESULT = "doc_id long, n_words long, items array<string>, n_hit long, spans array<struct<start:int,end:int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def normalised(text: bytes) -> str:
    """Words between single spaces, one character per byte; empty without words."""
    words = text.translate(ALPHANUMERIC).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


def automaton(items: list[tuple[str | None, bytes]], width: int) -> ahocorasick.Automaton:
    """Automaton whose matches carry (number of words, item ids)."""
    windows: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = normalised(text).split(" ")[1:-1]
        for k in range(max(1, len(words) - width + 1) if words else 0):
            part = words[k:k + width]
            windows.setdefault(f" {' '.join(part)} ", (len(part), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for window, (n, ids) in windows.items():
        found.add_word(window, (n, frozenset(x for x in ids if x is not None)))
    found.make_automaton()
    return found


def _scan(search: ahocorasick.Automaton, text: bytes, ranges: bytes | None, items: list | None):
    """Number of words, merged [first, last) word ranges hit, and item ids."""
    line = normalised(text)
    hits = list(search.iter(line)) if len(search) and line else []
    if not hits:
        return max(0, line.count(" ") - 1), ranges, items or []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in hits])
    first = last - np.array([n for _, (n, _) in hits])
    if ranges:
        old = np.frombuffer(ranges, np.int64).reshape(-1, 2)
        first, last = np.append(first, old[:, 0]), np.append(last, old[:, 1])
    edge = np.zeros(len(spaces) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last, -1)
    inside = np.concatenate(([False], np.cumsum(edge) > 0))
    cut = np.flatnonzero(inside[1:] != inside[:-1])
    return len(spaces) - 1, cut.astype(np.int64).tobytes(), sorted(set(items or []).union(*(ids for _, (_, ids) in hits)))


def _spans(text: bytes, ranges: np.ndarray) -> list[dict]:
    """Character offsets of word ranges in the original text."""
    raw = np.frombuffer(text, np.uint8)
    word = np.concatenate(([False], np.frombuffer(text.translate(ALPHANUMERIC), np.uint8) != 32, [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [{"start": int(characters[edges[2 * a]]), "end": int(characters[edges[2 * b - 1]])} for a, b in ranges.tolist()]


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, automaton_bytes: int = 8 << 20, keep: list[str] | None = None) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (sorted ids as text) and spans.

    With `keep`, its columns come along in a struct named `row`.

    `items` has item_id and text. An item shorter than `width` words is one
    window; an item without words has none. Null texts have no words. An item
    without an id still marks words but is not listed. n_hit counts words
    inside any window; spans are [start, end) in characters of the original
    text. Rows that repeat a doc_id each keep a row.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).filter("text is not null").distinct()
    blocks = share(items.agg(F.sum(F.octet_length("text"))).first()[0], automaton_bytes)
    along = [F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")] if keep else []
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.lit(None).cast("binary").alias("hit"),
                       F.lit(None).cast("array<string>").alias("items"), *along)
    carried = [f for f in rows.schema.fields if f.name == "row"]
    for block in range(blocks):
        part = items if blocks == 1 else items.filter(bucket_of(F.concat_ws(" ", "item_id", "text"), blocks) == block)
        shared = docs.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"].encode()) for r in part.collect()])

        last = block == blocks - 1

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            search = automaton(shared.value, width)
            for table in in_batches(batches, "text", 4 << 20):
                texts = text_bytes(table["text"])
                found = [_scan(search, *row) for row in zip(texts, table["hit"].to_pylist(), table["items"].to_pylist())]
                out = {"doc_id": table["doc_id"].combine_chunks(), "n_words": pa.array([x[0] for x in found], pa.int64()),
                       "items": pa.array([x[2] for x in found], pa.list_(pa.string()))}
                if last:
                    ranges = [np.frombuffer(hit or b"", np.int64).reshape(-1, 2) for _, hit, _ in found]
                    out |= {"n_hit": pa.array([int((r[:, 1] - r[:, 0]).sum()) for r in ranges], pa.int64()),
                            "spans": pa.array([_spans(t, r) if len(r) else [] for t, r in zip(texts, ranges)], _SPANS)}
                else:
                    out |= {"text": table["text"].combine_chunks(), "hit": pa.array([x[1] for x in found], pa.binary())}
                yield pa.record_batch(out | ({"row": table["row"].combine_chunks()} if carried else {}))

        rows = rows.mapInArrow(run, T.StructType([*T.StructType.fromDDL(_RESULT if last else _FOUND).fields, *carried]))
    return rows
