"""Token ids of whole texts, many words at a time.

The tokenizer cuts text at white space and between letters and punctuation,
then joins the bytes of each part by its ranked merges. Most words are plain
Latin letters with at most one mark after them. Those are taken together in
numpy: each distinct word is merged once, all new words in step. Every
other word goes to the tokenizers library, one call for all of a batch.
"""

from __future__ import annotations

import json
import os

import numpy as np

from earshot.llm.words import mix

WIDTH = 24
MARKS = b".,;:!?"
#: Words that a worker remembers: spelled by the library, and merged here.
REMEMBERED, MERGED = 50_000, 250_000
_NONE = np.iinfo(np.int32).max
_SEEDS = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class _PairTable:
    """The rank of a pair of ids, in hashed tables: each holds the pairs whose place was taken in the one before."""

    def __init__(self, pairs: np.ndarray, bits: int = 18):
        self.shift, self.tables, rank = np.uint64(64 - bits), [], np.arange(len(pairs), dtype=np.int32)
        for seed in _SEEDS:
            place = (pairs * seed) >> self.shift
            _, first = np.unique(place, return_index=True)
            keys, ranks = np.full(1 << bits, 0xFFFFFFFF, np.uint32), np.full(1 << bits, _NONE, np.int32)
            keys[place[first]], ranks[place[first]] = pairs[first], rank[first]
            self.tables.append((seed, keys, ranks))
            rest = np.setdiff1d(np.arange(len(pairs)), first)
            pairs, rank = pairs[rest], rank[rest]
            if not len(pairs):
                return
        raise ValueError("too many merges for the tables")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.uint64) << np.uint64(16) | right.astype(np.uint64)
        found = np.full(pair.shape, _NONE, np.int32)
        for seed, keys, ranks in self.tables:
            place = (pair * seed) >> self.shift
            hit = np.nonzero(keys[place] == pair)
            found[hit] = ranks[place[hit]]
        return found


class WordTokenizer:
    """Ids by a lower-casing byte-level BPE tokenizer with word ends, which never joins text across white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.known = Tokenizer.from_file(path), {}
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.fast = self.kind == np.uint16
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = _PairTable(np.array([vocabulary[a] << 16 | vocabulary[b] for a, b in merges], np.uint64))
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        # each letter's bytes as the tokenizer writes them, inside a word and at its end
        self.inner, self.last = np.full(256, 0xFFFF, np.int32), np.full(256, 0xFFFF, np.int32)
        for letter in [*map(chr, range(97, 123)), *map(chr, range(0xDF, 0x100))]:
            if letter.isalpha():
                shown = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                for byte, sign in zip(letter.encode(), shown, strict=True):
                    self.inner[byte], self.last[byte] = vocabulary[sign], vocabulary[sign + end]
        self.keys, self.tokens, self.lengths = np.zeros(0, np.uint64), np.zeros((0, WIDTH), np.uint16), np.zeros(0, np.int64)
        self.mark = np.zeros(256, np.int32)
        for byte in MARKS:
            self.mark[byte] = vocabulary[chr(byte) + end]

    def encode(self, texts: list[bytes], end: int, step: int = 4 << 20) -> list[np.ndarray]:
        """Token ids of each text, closed by `end`; about `step` bytes are worked on at a time."""
        found, first, size = [], 0, 0
        for k, text in enumerate(texts, 1):
            size += len(text)
            if size >= step or k == len(texts):
                found += self._encode(texts[first:k], end)
                first, size = k, 0
        return found

    def _encode(self, texts: list[bytes], end: int) -> list[np.ndarray]:
        joined = b" " + b" ".join(texts) + b" " * (WIDTH + 1)
        raw = np.frombuffer(joined, np.uint8)
        letters, plain = _letters(raw)
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        start, stop = edges[::2], edges[1::2]
        strange = np.concatenate(([0], np.cumsum(~plain)))
        strange = strange[stop] - strange[start]
        marked = (strange == 1) & (self.mark[raw[stop - 1]] > 0) & (stop - start > 1)
        size = stop - start - marked
        simple = ((strange == 0) | marked) & (size <= WIDTH) & self.fast
        count, tokens, which = np.zeros(len(start), np.int64), None, None
        if simple.any():
            tokens, lengths, which = self._distinct(letters, start[simple], size[simple])
            count[simple] = lengths[which] + marked[simple]
        others = np.flatnonzero(~simple)
        spelled = self._library([joined[a:b] for a, b in zip(start[others].tolist(), stop[others].tolist(), strict=True)])
        count[others] = [len(ids) for ids in spelled]
        at = np.concatenate(([0], np.cumsum(count)))
        flat = np.empty(at[-1], self.kind)
        if tokens is not None:
            place, many, word = at[:-1][simple], lengths[which], which
            rest = place + many
            flat[rest[marked[simple]]] = self.mark[raw[stop[marked & simple] - 1]]
            for k in range(int(lengths.max(initial=0))):
                more = many > k
                place, many, word = place[more], many[more], word[more]
                flat[place + k] = tokens[word, k]
        if len(others):
            inside = np.repeat(at[others] - np.concatenate(([0], np.cumsum(count[others])))[:-1], count[others]) + np.arange(count[others].sum())
            flat[inside] = np.concatenate(spelled)
        bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
        cuts = at[np.searchsorted(start, bounds)]
        return [np.append(flat[a:b], self.kind.type(end)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _library(self, words: list[bytes]) -> list[np.ndarray]:
        fresh = list(set(words) - self.known.keys())
        if fresh:
            ids = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in fresh], add_special_tokens=False)
            self.known.update((w, np.array(e.ids, self.kind)) for w, e in zip(fresh, ids, strict=True))
        found = [self.known[w] for w in words]
        if len(self.known) > REMEMBERED:
            for w in fresh:
                del self.known[w]
        return found

    def _distinct(self, letters: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of each distinct word, how many it has, and for every word which one it is."""
        windows = np.lib.stride_tricks.sliding_window_view(letters, WIDTH)[start]
        windows = np.where(np.arange(WIDTH) < size[:, None], windows, 0).astype(np.uint8)
        parts = windows.view(np.uint64)
        key = mix(parts[:, 0] * _SEEDS[0]) ^ mix(parts[:, 1] * _SEEDS[1] + _SEEDS[2]) ^ mix(parts[:, 2] * _SEEDS[2] + _SEEDS[1])
        key, first, which = np.unique(key, return_index=True, return_inverse=True)
        tokens, lengths = np.zeros((len(first), WIDTH), np.uint16), np.zeros(len(first), np.int64)
        at = np.minimum(np.searchsorted(self.keys, key), max(0, len(self.keys) - 1))
        old = self.keys[at] == key if len(self.keys) else np.zeros(len(key), bool)
        tokens[old], lengths[old] = self.tokens[at[old]], self.lengths[at[old]]
        new = np.flatnonzero(~old)
        words, size = windows[first[new]], size[first[new]]
        for low, high in ((0, 4), (4, 7), (7, 10), (10, 15), (15, WIDTH)):
            some = np.flatnonzero((size > low) & (size <= high))
            if len(some):
                tokens[new[some], :high], lengths[new[some]] = self._merge(words[some, :high], size[some])
        if len(self.keys) < MERGED:
            at = np.searchsorted(self.keys, key[new])
            self.keys, self.lengths = np.insert(self.keys, at, key[new]), np.insert(self.lengths, at, lengths[new])
            self.tokens = np.insert(self.tokens, at, tokens[new], 0)
        return tokens, lengths, which

    def _merge(self, words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the best-ranked pair of every word, the first of equals, until none has any."""
        rows, width = np.arange(len(words)), words.shape[1]
        now = self.inner[words]
        now[rows, size - 1] = self.last[words[rows, size - 1]]
        now[np.arange(width) >= size[:, None]] = 0xFFFF
        done, left = np.full((len(words), width), 0xFFFF, np.int32), rows
        # a column more on the right, so that both can be shifted
        now = np.pad(now, ((0, 0), (0, 1)), constant_values=0xFFFF)
        rank = np.pad(self.pairs.ranks(now[:, :-1], now[:, 1:]), ((0, 0), (0, 1)), constant_values=_NONE)
        column = np.arange(width + 1)
        while len(left):
            best = rank.argmin(1)
            value = rank[np.arange(len(left)), best]
            over = value == _NONE
            if over.any():
                done[left[over]] = now[over, :width]
                left, now, rank, best, value = left[~over], now[~over], rank[~over], best[~over], value[~over]
                if not len(left):
                    break
            rows = np.arange(len(left))
            shifted = np.minimum(column + (column > best[:, None]), width)
            now = np.take_along_axis(now, shifted, 1)
            now[rows, best] = self.merged[value]
            rank = np.take_along_axis(rank, shifted, 1)
            rank[rows, best] = self.pairs.ranks(now[rows, best], now[rows, np.minimum(best + 1, width)])
            before = np.flatnonzero(best)
            rank[before, best[before] - 1] = self.pairs.ranks(now[before, best[before] - 1], now[before, best[before]])
        return done, (done != 0xFFFF).sum(1)


def _letters(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes in lower case, and which of them belong to letters A-Z or to Latin letters of two bytes from U+00C0 to U+00FF."""
    lead = raw == 0xC3
    tail = np.concatenate(([False], lead[:-1])) & (raw >= 0x80) & (raw <= 0xBF) & (raw != 0x97) & (raw != 0xB7)
    lead &= np.concatenate((tail[1:], [False]))
    low = raw | 0x20
    ascii_letter = (low >= 97) & (low <= 122) & (raw < 128)
    lower = np.where(ascii_letter | (tail & (raw < 0x9F)), low, raw)
    return lower, ascii_letter | lead | tail
