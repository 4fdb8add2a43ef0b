"""Fills training windows with documents that are lexically close.

Every document is encoded once. Term rarity and mean length are counted over
all documents, so scores don't depend on how the files are laid out.
Documents are then sorted by their rarest shared terms and cut into shards of
similar size: documents that share such terms meet in one shard wherever they
were stored, and a term held by very many documents spreads over several
shards by its documents' next terms.

A shard builds an inverted BM25 index over its token ids and fills one window
after another: a seed document, then its best unused neighbours. The document that
overflows a window is cut and opens the next one, so only the very last
window of a shard is short, and that one is cut at powers of two, which need
no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.workspace import reuse
from earshot.llm.word_tokens import WordTokenizer
from earshot.llm.words import in_batches, key_and_text, mix, share, text_bytes

#: Encoded documents, and one row a task with the number of documents that use each token.
ENCODED = "doc_id long, ids binary, using array<struct<token: int, n: long>>"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, neighbour_score double")


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker and file."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def _distinct(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct values in ascending order: (document, value, times)."""
    owner = np.repeat(np.arange(len(docs)) << 32, np.fromiter(map(len, docs), np.int64, len(docs)))
    pairs, times = np.unique(owner | np.concatenate(docs).astype(np.int64), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, times


@dataclass
class Corpus:
    """Number of documents, their mean length in tokens, and how many use each token id."""

    documents: int
    mean: float
    using: np.ndarray

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> Corpus:
        return cls(len(docs), sum(map(len, docs)) / len(docs), np.bincount(_distinct(docs)[1]))

    @classmethod
    def read(cls, encoded: DataFrame, kind: np.dtype) -> Corpus:
        """From encoded documents, whose tasks have each counted the documents that use a token."""
        documents, size = encoded.agg(F.count("ids"), F.sum(F.length("ids"))).first()
        counted = encoded.filter("using is not null").select(F.inline("using")).groupBy("token").agg(F.sum("n").alias("n")).toPandas()
        using = np.zeros(int(counted["token"].max()) + 1 if len(counted) else 0, np.int64)
        using[counted["token"].to_numpy(np.int64)] = counted["n"]
        return cls(documents, (size or 0) / kind.itemsize / max(1, documents), using)

    def rarity(self) -> np.ndarray:
        return np.log1p((self.documents - self.using + 0.5) / (self.using + 0.5))

    def ranks(self) -> np.ndarray:
        """Place of each token id when shared ones are sorted from rare to common; unshared ones come last."""
        order = np.argsort(np.where(self.using > 1, self.using, self.documents + 1), kind="stable")
        ranks = np.empty(len(order), np.uint32)
        ranks[order] = np.arange(len(order))
        return ranks


def _encoded(keys, ids: list, using: list | None) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.struct([("token", pa.int32()), ("n", pa.int64())]))]
    columns = [keys, ids, using or [None] * len(ids)]
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "ids", "using"])


def _ids(table: pa.Table, kind: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table["ids"].to_pylist()]


def _rarest(docs: list[np.ndarray], ranks: np.ndarray, most: int = 3) -> np.ndarray:
    """Sort key of each document: the ranks of its rarest terms, as digits of one number."""
    rank = ranks[np.concatenate(docs)].astype(np.int64)
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    first, key = np.cumsum(sizes) - sizes, np.zeros(len(docs), np.int64)
    for _ in range(most):
        least = np.minimum.reduceat(rank, first)
        key = key * (len(ranks) + 1) + least
        rank[rank == np.repeat(least, sizes)] = len(ranks)
    return key


class LexicalIndex:
    """BM25 over documents given as token ids, with the term statistics of `corpus` or else their own."""

    def __init__(self, docs: list[np.ndarray], corpus: Corpus | None = None, k1: float = 1.2, b: float = 0.75):
        corpus = corpus or Corpus.of(docs)
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        doc, token, times = _distinct(docs)
        weight = corpus.rarity()[token] * times * (k1 + 1) / (times + k1 * (1 - b + b * sizes / corpus.mean)[doc])
        # Terms that an eighth of the documents hold have a weight for every document, the others a list of those that hold them.
        held = np.bincount(token, minlength=len(corpus.using))
        common = np.flatnonzero(held > max(16, len(docs) // 8))
        self.row = np.full(len(held), -1)
        self.row[common] = np.arange(len(common))
        dense, self.dense = self.row[token] >= 0, np.zeros((len(common), len(docs)))
        self.dense[self.row[token[dense]], doc[dense]] = weight[dense]
        doc, token, weight = doc[~dense], token[~dense], weight[~dense]
        order = np.argsort(token, kind="stable")
        self.lists = np.searchsorted(token[order], np.arange(len(held) + 1))
        self.doc, self.weight, self.indexed = doc[order].astype(np.int32), weight[order], len(docs)

    def _drop_used(self, free: np.ndarray) -> None:
        held = free[self.doc]
        self.lists = np.concatenate(([0], np.cumsum(held)))[self.lists]
        self.doc, self.weight, self.indexed = self.doc[held], self.weight[held], np.count_nonzero(free)

    def neighbours(self, ids: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Free documents that share a term with the seed, best first, with their scores; every shared term counts."""
        if 4 * np.count_nonzero(free) < 3 * self.indexed:
            self._drop_used(free)
        terms = np.unique(ids)
        first, size = self.lists[terms], self.lists[terms + 1] - self.lists[terms]
        listed = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        rows = self.row[terms]
        score = np.bincount(self.doc[listed], self.weight[listed], len(free)) + self.dense[rows[rows >= 0]].sum(0)
        found = np.flatnonzero((score > 0) & free)
        found = found[np.argsort(-score[found], kind="stable")]
        return found, score[found]


class _Windows:
    """Pieces laid end to end into windows of `size` tokens."""

    def __init__(self, size: int, first: int):
        self.size, self.sequence, self.used, self.rows, self.open = size, first, 0, [], []

    def add(self, key, ids: np.ndarray, score: float) -> None:
        start = 0
        while start < len(ids):
            part = ids[start:start + self.size - self.used]
            self.open.append((key, start, part, len(ids), self.used, score))
            self.used += len(part)
            start += len(part)
            if self.used == self.size:
                self._write(self.open)
                self.open, self.used = [], 0

    def _write(self, pieces) -> None:
        self.rows += [(key, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), total, self.sequence, at, score) for key, start, part, total, at, score in pieces]
        self.sequence += 1

    def close(self) -> None:
        """The rest of the shard goes to windows of falling powers of two."""
        rest, self.open, left = self.open, [], self.used
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            now, used = [], 0
            while used < size:
                key, start, part, total, _, score = rest.pop(0)
                now.append((key, start, part[:size - used], total, used, score))
                if len(part) > size - used:
                    rest.insert(0, (key, start + size - used, part[size - used:], total, 0, score))
                used += len(now[-1][2])
            self._write(now)
        self.used = 0

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows = []
        kinds = [pa.int64()] * 7 + [pa.float64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=[x.split()[0] for x in PIECES.split(", ")])


def pack(docs: DataFrame, tokenizer_path: str, end: int = 2, size: int = 4096, block_bytes: int = 2 << 20) -> DataFrame:
    """One row per piece: where its tokens lie in the document and in a window.

    Every document gives its token ids and `end`; null and empty texts give
    only `end`. Each id lies in exactly one piece, windows hold at most `size`
    ids, and a window that isn't full has a power of two of them. Rows that
    share a doc_id are packed as documents of their own. neighbour_score is
    the BM25 score to the window's seed, null for seeds. At most about
    `block_bytes` of token ids are indexed at a time, and a shard has about
    eight such blocks. Other columns are ignored.
    """
    kind = tokenizer(tokenizer_path).kind

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        using = np.zeros(0, np.int64)
        for table in in_batches(batches, "text", 4 << 20):
            ids = tokenizer(tokenizer_path).encode(text_bytes(table["text"]), end)
            more = np.bincount(_distinct(ids)[1], minlength=len(using))
            more[:len(using)] += using
            using = more
            yield _encoded(table["doc_id"].combine_chunks(), [x.tobytes() for x in ids], None)
        token = np.flatnonzero(using)
        yield _encoded([None], [None], [[{"token": t, "n": n} for t, n in zip(token.tolist(), using[token].tolist(), strict=True)]])

    encoded = reuse(key_and_text(docs).mapInArrow(encode, ENCODED))
    corpus = Corpus.read(encoded, kind)
    encoded = encoded.filter("ids is not null").select("doc_id", "ids", F.monotonically_increasing_id().alias("row"))
    shared = docs.sparkSession.sparkContext.broadcast(corpus)
    shards = share(corpus.documents * corpus.mean * kind.itemsize, 8 * block_bytes)

    def sort_keys(borders: np.ndarray):
        """Each row's sort key, and its shard: the place of that key among the borders."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranks = shared.value.ranks()
            for table in in_batches(batches, "ids", 4 << 20):
                key = _rarest(_ids(table, kind), ranks)
                # a key that fills several shards is dealt over them by row number
                low, high = np.searchsorted(borders, key, "left"), np.searchsorted(borders, key, "right")
                shard = low + mix(table["row"].to_numpy().astype(np.uint64)) % (high - low + 1).astype(np.uint64)
                yield pa.record_batch({k: table[k].combine_chunks() for k in ("doc_id", "ids", "row")} | {"rarest": key, "shard": shard.astype(np.int32)})
        return run

    def deal(rows: DataFrame, borders: np.ndarray) -> DataFrame:
        return rows.mapInArrow(sort_keys(borders), "doc_id long, ids binary, row long, rarest long, shard int")

    # Borders come from about 200 documents a shard, a million at most, as Spark does for its own ranges.
    every = max(1, corpus.documents // min(200 * shards, 1_000_000))
    few = deal(encoded.filter(F.pmod(F.xxhash64("row"), F.lit(every)) == 0), np.zeros(0, np.int64)) if shards > 1 else None
    sample = few.select("rarest", F.length("ids").alias("size")).toPandas().sort_values("rarest") if few else None
    borders = np.zeros(0, np.int64)
    if few and len(sample):
        filled = sample["size"].cumsum().to_numpy()
        borders = sample["rarest"].to_numpy()[np.searchsorted(filled, filled[-1] * np.arange(1, shards) / shards)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(size, TaskContext.get().partitionId() << 40)
        for table in in_batches(batches, "ids", block_bytes):
            keys, ids = table["doc_id"].to_pylist(), _ids(table, kind)
            index, free, seed = LexicalIndex(ids, shared.value), np.ones(len(ids), bool), 0
            while seed < len(ids):
                if not free[seed]:
                    seed += 1
                    continue
                free[seed] = False
                windows.add(keys[seed], ids[seed], None)
                room = size - windows.used
                found, score = index.neighbours(ids[seed], free)
                for k, s in zip(found.tolist(), score.tolist()):
                    if room <= 0:
                        break
                    free[k] = False
                    windows.add(keys[k], ids[k], s)
                    room -= len(ids[k])
            yield windows.take()
        windows.close()
        yield windows.take()

    dealt = deal(encoded, borders).repartitionById(shards, "shard").sortWithinPartitions("rarest", "row")
    return dealt.select("doc_id", "ids").mapInArrow(run, PIECES)
