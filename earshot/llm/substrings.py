"""Removes byte strings that an earlier document already holds.

A suffix array over a whole corpus does not fit a machine, so the work is cut
by content. Every string of `length` bytes has an anchor: its 20-gram with the
smallest hash. Equal strings have equal anchors, and neighbouring strings
mostly share theirs.

1. Anchors are dealt by hash; those found in one document only are dropped.
2. Documents hand on the passages around their shared anchors, each distinct
   passage once per batch.
3. Each hash range is a shard. Passages equal to an earlier document's are
   covered at once. The others get a suffix array by Larsson-Sadakane
   refinement and common prefixes in the manner of Kasai; suffixes whose common prefix
   reaches `length` are the same string, and its smallest document keeps it.
   Equal strings always fall into the same shard.
4. The covered ranges go back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from earshot.llm.words import _Powers, in_batches, mix, share

GRAM = 20
#: Bytes of documents whose anchors, and whose passages, one task takes at a time.
ANCHOR_BYTES, SHARD_BYTES = 8_000_000, 2_000_000
_SEGMENT = 1 << 18
_LOW = np.uint64(0xFFFFFFFF)


def _segments(texts: list[bytes], length: int) -> Iterator[tuple[list[tuple[int, int]], bytes]]:
    """Texts joined into pieces of a quarter megabyte: [(text, offset)] and their bytes.

    Long texts are cut with an overlap of length - 1, so each string of
    `length` bytes lies in exactly one piece.
    """
    held, parts, size = [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), _SEGMENT):
            part = text[at:at + _SEGMENT + length - 1]
            if len(part) >= length:
                held.append((k, at, len(part)))
                parts.append(part)
                size += len(part)
            if size >= _SEGMENT:
                yield held, b"".join(parts)
                held, parts, size = [], [], 0
    if held:
        yield held, b"".join(parts)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: text, first start, number of starts, anchor hash."""
    out = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]]
    grams = length - GRAM + 1
    for held, joined in _segments(texts, length):
        raw = np.frombuffer(joined, np.uint8)
        up, down = _Powers.of(len(raw) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * up[:-1], dtype=np.uint64)))
        h = (sums[GRAM:] - sums[:-GRAM]) * down[:len(raw) - GRAM + 1]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xC4CEB9FE1A85EC53)
        best = (h & ~_LOW) | np.arange(len(h), dtype=np.uint64)  # of equal hashes the first
        width = 1
        while width * 2 <= grams:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        best = np.minimum(best[:len(best) - (grams - width)], best[grams - width:])
        text, offset, size = np.array(held, np.int64).T
        begin = np.cumsum(size) - size
        owner = np.repeat(np.arange(len(size)), size)[:len(best)]
        start = np.arange(len(best)) - begin[owner]
        valid = start <= size[owner] - length
        at = (best & _LOW).astype(np.int64)
        new = np.concatenate(([True], (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])))
        first = np.flatnonzero(new & valid)
        valid_before = np.concatenate(([0], np.cumsum(valid)))
        last = np.append(np.flatnonzero(new)[1:], len(best))[np.searchsorted(np.flatnonzero(new), first)]
        out[0].append(text[owner[first]])
        out[1].append(start[first] + offset[owner[first]])
        out[2].append(valid_before[last] - valid_before[first])
        out[3].append(mix(h[at[first]]))  # anchors have small hashes; spread them over the buckets
    return tuple(map(np.concatenate, out))


def _cuts(keys: np.ndarray) -> list[tuple[int, int]]:
    edge = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])).tolist() if len(keys) else [0]
    return list(zip(edge[:-1], edge[1:]))


def _bucket(h: np.ndarray, buckets: int) -> np.ndarray:
    return ((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, pa.int32() if k == 0 else pa.binary()) for k, c in enumerate(columns)], names=names)


def _deal_anchors(length: int, buckets: int):
    """Per bucket: rows, how many anchors each has, and the anchors' low 32 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, "text", 4 << 20):
            text, _, _, h = anchors(table["text"].to_pylist(), length)
            bucket = _bucket(h, buckets)
            order = np.lexsort((h, text, bucket))
            text, h, bucket = text[order], h[order], bucket[order]
            fresh = np.concatenate(([True], (h[1:] != h[:-1]) | (text[1:] != text[:-1])))[:len(h)]
            text, h, bucket = text[fresh], h[fresh], bucket[fresh]
            keys, rows = table["row"].to_numpy(), []
            for a, b in _cuts(bucket):
                who = _cuts(text[a:b])
                rows.append((int(bucket[a]), keys[[text[a + x] for x, _ in who]].tobytes(), np.array([y - x for x, y in who], np.int32).tobytes(),
                             (h[a:b] & _LOW).astype(np.uint32).tobytes()))
            yield _packed(rows, ["bucket", "rows", "counts", "anchors"])
    return run


def _joined(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


_BY_ROW = "part int, rows binary, counts binary, found binary"


def _deal_rows(row: np.ndarray, found: np.ndarray, parts: int) -> pa.Table:
    """What was found for each row, packed by groups of rows."""
    part = (row.view(np.uint64) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((row, part))
    row, found, part = row[order], found[order], part[order]
    out = []
    for a, b in _cuts(part):
        who = _cuts(row[a:b])
        out.append((int(part[a]), row[[a + x for x, _ in who]].tobytes(), np.array([y - x for x, y in who], np.int32).tobytes(), found[a:b].tobytes()))
    return pa.Table.from_batches([_packed(out, ["part", "rows", "counts", "found"])])


def _gather_rows(size: int):
    """One row for each document again; what was found takes `size` bytes each."""
    def run(table: pa.Table) -> pa.Table:
        row = np.repeat(_joined(table, "rows", np.int64), _joined(table, "counts", np.int32))
        order = np.argsort(row, kind="stable")
        row, found = row[order], _joined(table, "found", f"V{size}")[order]
        cuts = _cuts(row)
        return pa.table({"row": pa.array([row[a] for a, _ in cuts], pa.int64()), "found": pa.array([found[a:b].tobytes() for a, b in cuts], pa.binary())})
    return run


def _shared_anchors(parts: int):
    """Anchors that several rows hold."""
    def run(table: pa.Table) -> pa.Table:
        owner = np.repeat(_joined(table, "rows", np.int64), _joined(table, "counts", np.int32))
        anchor = _joined(table, "anchors", np.uint32)
        values, times = np.unique(anchor, return_counts=True)
        keep = times[np.searchsorted(values, anchor)] > 1
        return _deal_rows(owner[keep], anchor[keep], parts)
    return run


_PASSAGES = "bucket int, entries binary, passages binary"
#: A passage has length - 1 bytes more than strings; `sent` tells whether they follow.
_ENTRY = np.dtype([("rank", "<i8"), ("row", "<i8"), ("start", "<u4"), ("strings", "u1"), ("sent", "u1"), ("anchor", "<u4")])


def _deal_passages(length: int, buckets: int):
    """Passages around shared anchors. One that repeats in a batch is sent for its first document; the others are covered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, "text", 4 << 20):
            texts = table["text"].to_pylist()
            text, start, strings, h = anchors(texts, length)
            low = (h & _LOW).astype(np.uint32)
            shared = [np.frombuffer(x, np.uint32) for x in table["found"].to_pylist()]
            mine = np.concatenate([np.full(len(x), k) for k, x in enumerate(shared)] + [np.zeros(0, int)]).astype(np.uint64) << np.uint64(32)
            keep = np.isin(text.astype(np.uint64) << np.uint64(32) | low, mine | np.concatenate([*shared, low[:0]]))
            text, start, strings, h, low = text[keep], start[keep], strings[keep], h[keep], low[keep]
            rank, row = table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[text], table["row"].to_numpy()[text]
            order = np.lexsort((rank, _bucket(h, buckets)))
            rows = []
            bucket = _bucket(h, buckets)[order]
            for a, b in _cuts(bucket):
                entries, passages, seen = np.zeros(b - a, _ENTRY), [], {}
                at = order[a:b]
                for name, v in (("rank", rank), ("row", row), ("start", start), ("strings", strings), ("anchor", low)):
                    entries[name] = v[at]
                for k, (t, s, n, r) in enumerate(zip(text[at].tolist(), start[at].tolist(), strings[at].tolist(), rank[at].tolist())):
                    passage = texts[t][s:s + n + length - 1]
                    if seen.setdefault(passage, r) >= r:
                        entries["sent"][k] = 1
                        passages.append(passage)
                text_sent = b"".join(passages)
                rows.append((int(bucket[a]), entries.tobytes(), len(text_sent).to_bytes(8, "little") + pa.compress(text_sent, "zstd", asbytes=True)))
            yield _packed(rows, ["bucket", "entries", "passages"])
    return run


def suffix_order(raw: np.ndarray) -> np.ndarray:
    """Rank of every suffix.

    Starts from eight bytes; each round doubles the sorted length and touches
    only suffixes that still share their rank (Larsson and Sadakane).
    """
    padded = np.concatenate((raw, np.zeros(8, np.uint8))).astype(np.uint64)
    key = np.zeros(len(raw), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + len(raw)]
    order = np.argsort(key)
    key = key[order]
    rank = np.zeros(len(raw) + 1, np.int64)
    group = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(raw)]))
    rank[order] = np.repeat(group[:-1], np.diff(group)) + 1  # a group's rank is its first place; 0 is the end
    active = order[np.repeat(np.diff(group) > 1, np.diff(group))]
    sorted_to = 8
    while len(active):
        after = rank[np.minimum(active + sorted_to, len(raw))]
        own = rank[active]
        turn = np.argsort(own * (len(raw) + 1) + after)
        active, own, after = active[turn], own[turn], after[turn]
        outer = np.concatenate(([True], own[1:] != own[:-1]))
        inner = outer | np.concatenate(([True], after[1:] != after[:-1]))
        place = np.arange(len(active))
        offset = place - np.maximum.accumulate(np.where(outer, place, 0))
        rank[active] = own + np.maximum.accumulate(np.where(inner, place, 0)) - (place - offset)
        size = np.diff(np.append(np.flatnonzero(inner), len(active)))
        active = active[np.repeat(size > 1, size)]
        sorted_to *= 2
    return rank[:-1]


def common_prefixes(raw: np.ndarray, begin: np.ndarray, strings: np.ndarray, before: np.ndarray, most: int) -> np.ndarray:
    """For each start, the common prefix with the suffix `before` it in order, up to `most`.

    As in Kasai's algorithm, a start's prefix is at most one shorter than that
    of the start before it, as long as the suffix compared with then is
    followed by a start too. All passages advance side by side.
    """
    padded = np.concatenate((raw, np.zeros(most + 1, np.uint8)))
    starts = np.zeros(len(raw) + 1, bool)
    starts[np.repeat(begin, strings) + np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)] = True
    out, known = np.zeros(len(raw), np.int64), np.zeros(len(begin), np.int64)
    for step in range(int(strings.max(initial=0))):
        live = np.flatnonzero(strings > step)
        i = begin[live] + step
        j = before[i]
        h = np.where(j >= 0, known[live], 0)
        grow = np.flatnonzero(j >= 0)
        while len(grow):
            grow = grow[h[grow] < most]
            grow = grow[padded[i[grow] + h[grow]] == padded[j[grow] + h[grow]]]
            h[grow] += 1
        known[live] = np.where(starts[j + 1], np.maximum(h - 1, 0), 0)
        out[i] = h
    return out


def covered(passages: list[bytes], ranks: np.ndarray, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(passage, start) of each string that a passage of smaller rank holds as well."""
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    raw = np.frombuffer(b"".join(passages), np.uint8)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(passages)), strings)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = begin[owner] + step
    order = np.argsort(suffix_order(raw)[start], kind="stable")
    before = np.full(len(raw), -1, np.int64)
    before[start[order[1:]]] = start[order[:-1]]
    same = common_prefixes(raw, begin, strings, before, length)[start[order]] >= length
    heads = np.flatnonzero(~same)
    least = np.repeat(np.minimum.reduceat(ranks[owner[order]], heads), np.diff(np.append(heads, len(order)))) if len(heads) else ranks[:0]
    hit = order[least < ranks[owner[order]]]
    return owner[hit], step[hit]


def _unpacked(sent: bytes) -> bytes:
    return pa.decompress(sent[8:], int.from_bytes(sent[:8], "little"), "zstd", asbytes=True)


def _resolve(length: int, parts: int):
    """Ranges [first, last) of bytes that a smaller document holds, by row."""
    def run(table: pa.Table) -> pa.Table:
        entry = np.concatenate([np.frombuffer(x, _ENTRY) for x in table["entries"].to_pylist()])
        text = b"".join(map(_unpacked, table["passages"].to_pylist()))
        sent = entry["sent"] > 0
        rows, first, last = [entry["row"][~sent]], [entry["start"][~sent]], [(entry["start"] + entry["strings"])[~sent]]
        entry = entry[sent]
        size = entry["strings"].astype(np.int64) + length - 1
        end = np.cumsum(size)
        codes, firsts = np.zeros(len(entry), np.int64), {}
        for k, (a, b) in enumerate(zip((end - size).tolist(), end.tolist())):
            codes[k] = firsts.setdefault(text[a:b], len(firsts))
        passages = list(firsts)
        least = np.full(len(passages), np.iinfo(np.int64).max)
        np.minimum.at(least, codes, entry["rank"])
        later = entry["rank"] > least[codes]
        rows.append(entry["row"][later])
        first.append(entry["start"][later])
        last.append((entry["start"] + entry["strings"])[later])
        # passages alone with their anchor cannot share a string with another
        one = np.unique(codes, return_index=True)[1]
        anchor, strings = entry["anchor"][one], entry["strings"][one].astype(np.int64)
        values, times = np.unique(anchor, return_counts=True)
        rivals = np.flatnonzero(times[np.searchsorted(values, anchor)] > 1)
        if len(rivals):
            which, step = covered([passages[k] for k in rivals.tolist()], least[rivals], strings[rivals], length)
            by_code = np.argsort(codes, kind="stable")
            holders = by_code[~later[by_code]]
            at = np.searchsorted(codes[holders], rivals[which])
            many = np.searchsorted(codes[holders], rivals[which], "right") - at
            who = holders[np.repeat(at, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
            start = entry["start"][who] + np.repeat(step, many)
            rows.append(entry["row"][who])
            first.append(start)
            last.append(start + 1)
        row, first, last = np.concatenate(rows), np.concatenate(first).astype(np.int64), np.concatenate(last).astype(np.int64)
        order = np.lexsort((first, row))
        row, first, last = row[order], first[order], last[order]
        joined = np.concatenate(([True], (row[1:] != row[:-1]) | (first[1:] > last[:-1])))[:len(row)]  # runs of adjacent starts
        edge = np.flatnonzero(joined)
        ranges = np.stack([first[edge], last[np.append(edge[1:], len(row)) - 1] + length - 1], 1) if len(edge) else np.zeros((0, 2), np.int64)
        return _deal_rows(row[edge], ranges.astype("<u4").view("V8").ravel(), parts)
    return run


def _border(text: bytes, at: int, step: int) -> int:
    """The next place at or beyond `at` where a character starts or the text ends."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += step
    return at


def _cut(whole: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, "text", 4 << 20):
            texts, kept, removed, spans = table["text"].to_pylist(), [], [], []
            for text, ranges in zip(texts, table["found"].to_pylist()):
                parts, at, gone, runs = [], 0, 0, 0
                found = np.frombuffer(ranges or b"", "<u4").reshape(-1, 2).astype(np.int64)
                for a, b in found[np.argsort(found[:, 0])].tolist():
                    if whole:
                        a, b = _border(text, a, -1), _border(text, b, 1)
                    if a > at or not runs:
                        parts.append(text[at:a])
                        runs += 1
                        at = a
                    gone += max(0, b - at)
                    at = max(at, b)
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(gone)
                spans.append(runs)
            yield pa.record_batch({"doc_id": table["doc_id"].combine_chunks(), "rest": table["rest"].combine_chunks(), "n_bytes": pa.array(map(len, texts), pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                   "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return run


def remove_repeats(docs: DataFrame, length: int = 50, keep: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept (binary).

    With `keep`, its columns come along in a struct named `rest`.

    Removes every byte covered by a string of `length` bytes that also starts
    in a document with a smaller doc_id, judged on the texts as given; strings
    never span documents. n_spans counts maximal removed runs. Null and
    shorter texts lose nothing, and a null text counts as empty. Rows that
    share a doc_id don't remove each other's bytes; a null doc_id comes after
    all others. `kept` may split a multi-byte character, unless
    `whole_characters` has those at the ends of a run removed whole. `length` is at least
    twice the anchors' 20 bytes. Other columns are ignored.
    """
    if not 2 * GRAM <= length < 255 + GRAM:
        raise ValueError(f"length must be {2 * GRAM} to {254 + GRAM}")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
                       (F.struct(*(F.col(f"`{c}`") for c in keep)) if keep else F.lit(0)).alias("rest"))
    rows = rows.withColumn("row", F.xxhash64("doc_id", "text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    parts = share(total, 32_000_000)
    shared = (rows.select("row", "text").mapInArrow(_deal_anchors(length, share(total, ANCHOR_BYTES)), "bucket int, rows binary, counts binary, anchors binary")
              .groupBy("bucket").applyInArrow(_shared_anchors(parts), _BY_ROW).groupBy("part").applyInArrow(_gather_rows(4), "row long, found binary"))
    # both joins read the same columns by the same key, so the texts move once
    ranges = (rows.join(shared, "row").select("row", "doc_id", "text", "rest", "found")
              .mapInArrow(_deal_passages(length, share(total, SHARD_BYTES)), _PASSAGES)
              .groupBy("bucket").applyInArrow(_resolve(length, parts), _BY_ROW).groupBy("part").applyInArrow(_gather_rows(8), "row long, found binary"))
    joined = rows.join(ranges, "row", "left").select("doc_id", "rest", "text", "found")
    cut = joined.mapInArrow(_cut(whole_characters), T.StructType([*joined.schema.fields[:2], *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary").fields]))
    return cut if keep else cut.drop("rest")
