"""N-gram Jaccard join: documents whose word-shingle sets overlap enough are linked.

Exact, in four steps:

1. Every text becomes a set of 64-bit shingle hashes; texts with equal sets
   share a set id and are one item from there on.
2. Shingles are dealt into buckets, where those held by a single set are
   dropped. A set can only have a partner if enough of its shingles remain;
   in ordinary prose few sets do.
3. Any T of a set's c remaining shingles include one of its c - T + 1 rarest,
   so sets that could link share a rare shingle. Chains of such contacts form
   clusters, and no link leaves a cluster.
4. Each cluster gets inverted lists over its shingles and a T-occurrence
   search: short lists are merged, candidates that reach the required count
   are then looked up in the few long lists by binary search (DivideSkip).

The search walks a cluster from neighbour to neighbour and only looks at sets
it has not reached, so it reports a spanning tree of links rather than all
pairs. Clusters beyond `cluster_shingles` are cut into blocks, and tasks take
pairs of blocks, so no task holds more than two blocks however large a group
of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.workspace import reuse
from earshot.llm.graph import components
from earshot.llm.words import bucket_of, hash_words, in_batches, key_and_text, mix, share, text_bytes

#: Shingles that one reducer holds at a time.
BUCKET_SHINGLES = 2_000_000
_PLACE = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165], np.uint64)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its distinct shingles (flat), their number, and the set's id.

    A text of fewer than `width` words is one shingle; one without words has none.
    """
    words, bounds = hash_words(texts)
    n = np.diff(bounds)
    place = _PLACE[np.arange(width) % len(_PLACE)] + np.arange(width).astype(np.uint64) * np.uint64(2)
    full = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        full += words[k:len(words) - width + 1 + k] * place[k] if len(full) else full
    full = mix(full)
    parts = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            parts.append(np.unique(full[a:b - width + 1]))
        else:
            parts.append(mix(np.array([(words[a:b] * place[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64))
                         if b > a else full[:0])
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.concatenate([*parts, full[:0]])
    ids = np.zeros(len(n), np.uint64)
    some = sizes > 0
    if some.any():
        ids[some] = np.add.reduceat(mix(flat + np.uint64(1)), (np.cumsum(sizes) - sizes)[some])
    return flat, sizes, mix(ids + sizes.astype(np.uint64))


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, "text", 4 << 20):
            _, sizes, ids = shingle_sets(text_bytes(table["text"]), width)
            yield pa.record_batch({"doc_id": table["doc_id"].combine_chunks(), "n_shingles": sizes,
                                   "set_id": pa.array(ids.view(np.int64), mask=sizes == 0)})
    return run


def _runs(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end."""
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])) if len(keys) else np.zeros(1, int)


def _six(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _whole(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


_DEALT = "bucket int, sets binary, sizes binary, held binary, shingles binary"


def _deal(width: int, buckets: int):
    """Rows of (bucket, sets, their sizes, how many shingles each has here, shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, "text", 8 << 20):
            flat, sizes, ids = shingle_sets(text_bytes(table["text"]), width)
            owner = np.repeat(np.arange(len(ids)), sizes)
            _, first = np.unique(ids, return_index=True)
            fresh = np.zeros(len(ids), bool)
            fresh[first] = True
            flat, owner = flat[fresh[owner]], owner[fresh[owner]]
            bucket = ((flat >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets < 65536 else np.int64)
            order = np.argsort(bucket, kind="stable")
            flat, owner, bucket = flat[order], owner[order], bucket[order]
            cut = _runs(bucket)
            rows = {k: [] for k in ("bucket", "sets", "sizes", "held", "shingles")}
            for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
                at = _runs(owner[a:b])
                who = owner[a:b][at[:-1]]
                for k, v in zip(rows, (int(bucket[a]), ids[who].tobytes(), sizes[who].astype(np.int32).tobytes(),
                                       np.diff(at).astype(np.int32).tobytes(), _six(flat[a:b]))):
                    rows[k].append(v)
            yield pa.record_batch({"bucket": pa.array(rows["bucket"], pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in rows.items() if k != "bucket"})
    return run


def _joined(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)


def _shared(parts: int):
    """Keep the shingles that two sets hold, each with its number of sets, dealt by set."""
    def run(table: pa.Table) -> pa.Table:
        sets, sizes, held = _joined(table, "sets", np.uint64), _joined(table, "sizes", np.int32), _joined(table, "held", np.int32)
        # six bytes tell the shingles of a bucket apart; with its number they do so everywhere
        shingles = _whole(b"".join(table["shingles"].to_pylist())) + (np.uint64(table["bucket"][0].as_py()) << np.uint64(48))
        _, first = np.unique(sets, return_index=True)  # a set met in several tasks counts once
        fresh = np.zeros(len(sets), bool)
        fresh[first] = True
        owner = np.repeat(np.arange(len(sets)), held)
        keep = fresh[owner]
        shingles, owner = shingles[keep], owner[keep]
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        times = np.diff(_runs(shingles))
        times = np.repeat(times, times)
        keep = times > 1
        shingles, owner, times = shingles[keep], owner[keep], times[keep].astype(np.int32)
        part = (sets[owner] % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((owner, part))
        shingles, owner, times, part = shingles[order], owner[order], times[order], part[order]
        cut = _runs(part)
        rows = {k: [] for k in ("part", "sets", "sizes", "held", "shingles", "times")}
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
            at = _runs(owner[a:b])
            who = owner[a:b][at[:-1]]
            for k, v in zip(rows, (int(part[a]), sets[who].tobytes(), sizes[who].tobytes(), np.diff(at).astype(np.int32).tobytes(), shingles[a:b].tobytes(), times[a:b].tobytes())):
                rows[k].append(v)
        return pa.table({"part": pa.array(rows["part"], pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in rows.items() if k != "part"})
    return run


_SHARED = "part int, sets binary, sizes binary, held binary, shingles binary, times binary"
_LIVE = "set_id long, size int, n int, shingles binary, rare array<long>"


def _live(percent: int):
    """Sets that still hold enough shared shingles, with the rarest of them."""
    def run(table: pa.Table) -> pa.Table:
        sets, sizes, held = _joined(table, "sets", np.uint64), _joined(table, "sizes", np.int32), _joined(table, "held", np.int32)
        shingles, times = _joined(table, "shingles", np.uint64), _joined(table, "times", np.int32)
        who, inverse = np.unique(sets, return_inverse=True)
        size = np.zeros(len(who), np.int64)
        size[inverse] = sizes
        count = np.bincount(inverse, weights=held, minlength=len(who)).astype(np.int64)
        need = -(-percent * size // 100)
        owner = np.repeat(inverse, held)
        keep = (count >= need)[owner]
        shingles, times, owner = shingles[keep], times[keep], owner[keep]
        order = np.lexsort((shingles, times, owner))
        shingles, owner = shingles[order], owner[order]
        cut = _runs(owner)
        out = {k: [] for k in ("set_id", "size", "n", "shingles", "rare")}
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
            k = owner[a]
            for name, v in zip(out, (who[k].astype(np.int64), size[k], b - a, np.sort(shingles[a:b]).tobytes(), shingles[a:a + b - a - need[k] + 1].view(np.int64))):
                out[name].append(v)
        return pa.table({"set_id": pa.array(out["set_id"], pa.int64()), "size": pa.array(out["size"], pa.int32()), "n": pa.array(out["n"], pa.int32()),
                         "shingles": pa.array(out["shingles"], pa.binary()), "rare": pa.array(out["rare"], pa.list_(pa.int64()))})
    return run


class _Lists:
    """Inverted lists (shingle -> sets) over the sets still to be reached."""

    def __init__(self, rows: np.ndarray, shingles: np.ndarray, cut: np.ndarray):
        lengths = np.diff(cut)[rows]
        owner = np.repeat(rows, lengths)
        at = np.arange(lengths.sum()) + np.repeat(cut[rows] - (np.cumsum(lengths) - lengths), lengths)
        order = np.lexsort((owner, shingles[at]))
        self.owner, keys = owner[order], shingles[at][order]
        runs = _runs(keys)
        self.keys, self.first, self.last = keys[runs[:-1]], runs[:-1], runs[1:]

    def holding(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets that hold at least `least` of the query's shingles, and how many."""
        if not len(self.keys):
            return self.owner, self.owner
        at = np.searchsorted(self.keys, query)
        at[at == len(self.keys)] = 0
        at = at[self.keys[at] == query]
        length = self.last[at] - self.first[at]
        order = np.argsort(length)
        at, length = at[order], length[order]
        # long lists cost a binary search per candidate, short ones their length
        skip = min(len(at), least - 1, int(least / (1 + 0.01 * np.log2(2 + (length[-1] if len(length) else 0)) * least)) if least else 0)
        skip = max(skip, min(least - 1, int((length > 64).sum()))) if len(at) else 0
        short, long = at[:len(at) - skip], at[len(at) - skip:]
        merged = np.concatenate([self.owner[self.first[k]:self.last[k]] for k in short.tolist()] + [self.owner[:0]])
        found, count = np.unique(merged, return_counts=True)
        enough = count >= least - skip
        found, count = found[enough], count[enough]
        for k in long.tolist() if len(found) else ():
            held = self.owner[self.first[k]:self.last[k]]
            place = np.searchsorted(held, found)
            place[place == len(held)] = 0
            count = count + (held[place] == found)
        enough = count >= least
        return found[enough], count[enough]


def search(ids: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, cut: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that span every group of sets connected by 100 * overlap >= percent * union."""
    left = np.ones(len(ids), bool)
    lists, built, links = _Lists(np.arange(len(ids)), shingles, cut), len(ids), []
    remaining = len(ids)
    for start in range(len(ids)):
        if not left[start]:
            continue
        left[start] = False
        remaining -= 1
        reached = [start]
        while reached and remaining:
            q = reached.pop()
            if remaining * 2 < built:
                lists, built = _Lists(np.flatnonzero(left), shingles, cut), remaining
            # a partner has at least percent of the size, and the overlap follows from both
            least = -(-percent * int(sizes[q]) // 100)
            found, count = lists.holding(shingles[cut[q]:cut[q + 1]], max(1, least))
            linked = found[left[found] & (100 * count >= percent * (sizes[q] + sizes[found] - count))] if len(found) else found
            left[linked] = False
            remaining -= len(linked)
            reached += linked.tolist()
            links += [(int(ids[q]), int(ids[x])) for x in linked]
    return links


def _search_cluster(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_id")
        held = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        cut = np.concatenate(([0], np.cumsum([len(x) for x in held])))
        links = search(table["set_id"].to_numpy(), table["size"].to_numpy().astype(np.int64), np.concatenate(held), cut, percent)
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})
    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 75, cluster_shingles: int = 4_000_000) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    Words are runs of non-space characters with A-Z lower-cased. Documents
    link when 100 * intersection >= percent * union of their sets of `width`
    words; component_id is the smallest key reachable by links, itself
    included. A text of fewer words is one shingle. Null and empty texts have
    no shingles, no links, and their own key as component. Rows that share a
    key each keep a row; a null key takes part in links but never names a
    component unless it stands alone. Columns besides key and text are ignored.
    """
    rows = key_and_text(docs, key, text)
    profile = reuse(rows.mapInArrow(_profiles(width), "doc_id long, n_shingles long, set_id long"))
    total = profile.agg(F.sum("n_shingles")).first()[0]
    buckets = share(total, BUCKET_SHINGLES)
    live = reuse(rows.mapInArrow(_deal(width, buckets), _DEALT)
                 .groupBy("bucket").applyInArrow(_shared(buckets), _SHARED)
                 .groupBy("part").applyInArrow(_live(percent), _LIVE))

    # sets that share a rare shingle meet through the smallest of them
    rare = live.select("set_id", F.explode("rare").alias("shingle"))
    least = rare.groupBy("shingle").agg(F.min("set_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    cluster = components(rare.join(least, "shingle").select("set_id", "first").distinct(), "set_id", "first")
    members = reuse(live.drop("rare").join(cluster, live.set_id == cluster.node).drop("node"))
    weight = members.groupBy("component").agg(F.sum("n").alias("shingles"))
    small = share(members.agg(F.sum("n")).first()[0], cluster_shingles // 4)
    blocks = F.ceil(F.col("shingles") / cluster_shingles).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != own)
    task = F.when(F.col("blocks") == 1, F.array(F.struct(bucket_of(F.col("component"), small).cast("long").alias("k"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))) \
        .otherwise(F.transform(others, lambda k: F.struct(F.col("component").alias("k"), F.least(k, own).alias("i"), F.greatest(k, own).alias("j"))))
    links = (members.join(weight.select("component", blocks.alias("blocks")), "component")
             .select("set_id", "size", "shingles", F.explode(task).alias("task"))
             .groupBy("task").applyInArrow(_search_cluster(percent), "a long, b long"))
    groups = components(links).withColumnRenamed("node", "set_id")

    first = profile.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = reuse(first.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return (profile.join(named.join(lowest, "component").select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
