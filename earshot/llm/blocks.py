"""Main text of web pages by a recurrent block labeller.

A page becomes a sequence of text blocks. Each block is described by its path
of tags and classes, its hashed words and a few proportions. A bidirectional
LSTM reads the whole sequence, so every block is judged in the context of the
entire page. It learns from pages whose own markup says what their article is
and then labels the blocks of all pages.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.words import ALPHANUMERIC, hash_words, in_batches

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|title|svg|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags that stay inside a block, and tags that have no end.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Parts of a page that hold its article, and parts that never belong to it.
ARTICLE = frozenset("article main".split())
ASIDE = re.compile(r"^(nav|header|footer|aside|form|button|menu|dialog)$|(^|[-_ ])(ad|ads|advert\w*|banner|sponsor\w*|promo|comments?|replies|sidebar|menu|cookies?|notice|related|share|social|newsletter|breadcrumbs?)([-_ ]|$)", re.I)

PATH, WORDS, HIDDEN = 24, 16, 16


def split_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters inside links) of each block that has text, in page order."""
    stack: list[tuple[str, str]] = []  # inline tags never enter the stack
    out, text, linked, link, at = [], [], 0, False, 0

    def close() -> None:
        nonlocal text, linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((tuple(x for _, x in stack), joined, linked))
        text, linked = [], 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at:token.start()])
            linked += link * (token.start() - at)
        at = token.end()
        end, tag, attributes = token[2], (token[3] or "").lower(), token[4]
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link = not end
            elif tag == "br":
                text.append(" ")
            continue
        close()
        if end:
            names = [t for t, _ in stack]
            if tag in names:
                del stack[len(names) - 1 - names[::-1].index(tag):]
        else:
            if stack and stack[-1][0] == "p" or tag == "li" and stack and stack[-1][0] == "li":
                stack.pop()  # a paragraph or list item ends where the next block starts
            if tag not in EMPTY:
                names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
                stack.append((tag, f"{tag} {names}".strip().lower()))
    text.append(page[at:])
    close()
    return out


def declared(path: tuple[str, ...]) -> bool:
    """Whether the markup itself places a block in the article."""
    inside = False
    for part in path:
        tag, *names = part.split()
        if tag in ARTICLE:
            inside = True
        elif ASIDE.search(tag) and tag != "header" or any(ASIDE.search(n) for n in names) or tag == "header" and not inside:
            return False
    return inside


def features(pages: list[list]) -> list[np.ndarray]:
    """A matrix per page with a row per block."""
    blocks = [b for page in pages for b in page]
    x = np.zeros((len(blocks), PATH + WORDS + 4), np.float32)
    known: dict[tuple, np.ndarray] = {}
    for k, (path, text, linked) in enumerate(blocks):
        if path not in known:
            v = np.zeros(PATH, np.float32)
            for word in {w for part in path for w in part.split()}:
                h = zlib.crc32(word.encode())
                for _ in range(3):
                    v[h % PATH] += 1 if h & 4096 else -1
                    h = h * 2654435761 % (1 << 32)
            known[path] = v
        x[k, :PATH] = known[path]
        x[k, -4:] = np.log1p(len(text)) / 5, min(1, linked / len(text)), text[-1] in ".!?", 1
    if blocks:
        words, bounds = hash_words([t.encode("utf-8", "replace") for _, t, _ in blocks], ALPHANUMERIC)
        n = np.diff(bounds)
        slot = np.repeat(np.arange(len(blocks)), n) * WORDS + (words % np.uint64(WORDS)).astype(np.int64)
        x[:, PATH:PATH + WORDS] = np.bincount(slot, minlength=len(blocks) * WORDS).reshape(-1, WORDS) / np.maximum(n, 1)[:, None]
    return np.split(x, np.cumsum([len(p) for p in pages])[:-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one output per block, trained by backpropagation through time."""

    def __init__(self, inputs: int = PATH + WORDS + 4, hidden: int = HIDDEN, seed: int = 3):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = [scale(inputs + hidden, 4 * hidden), scale(inputs + hidden, 4 * hidden), scale(2 * hidden + 1, 1)]
        for w in self.w[:2]:
            w[inputs - 1, hidden:2 * hidden] += 1  # the last input is constant; cells remember at first
        self.hidden = hidden

    def _run(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: bool):
        """One direction over (step, page, input); steps without a block leave the state as it is."""
        n, h = self.hidden, np.zeros((x.shape[1], self.hidden), np.float32)
        c, out, trace = h, [], []
        for xt, m in zip(x, mask):
            z = np.concatenate((xt, h), 1)
            gates = z @ w
            i, f, o, g = _sigmoid(gates[:, :n]), _sigmoid(gates[:, n:2 * n]), _sigmoid(gates[:, 2 * n:3 * n]), np.tanh(gates[:, 3 * n:])
            cell = f * c + i * g
            if keep:
                trace.append((z, i, f, o, g, c, np.tanh(cell), m))
            c = np.where(m, cell, c)
            h = np.where(m, o * np.tanh(cell), h)
            out.append(h)
        return np.array(out), trace

    def _back(self, trace: list, d_out: np.ndarray, w: np.ndarray) -> np.ndarray:
        n, grad = self.hidden, np.zeros_like(w)
        dh = dc = np.zeros_like(d_out[0])
        for (z, i, f, o, g, before, t, m), d in zip(reversed(trace), d_out[::-1]):
            dh = dh + d
            on_h, on_c = np.where(m, dh, 0), np.where(m, dc, 0)
            cell = on_c + on_h * o * (1 - t * t)
            gates = np.concatenate((cell * g * i * (1 - i), cell * before * f * (1 - f), on_h * t * o * (1 - o), cell * i * (1 - g * g)), 1)
            grad += z.T @ gates
            dh = np.where(m, (gates @ w.T)[:, -n:], dh)
            dc = np.where(m, cell * f, dc)
        return grad

    @staticmethod
    def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages))
        x, mask = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages), 1), bool)
        for k, page in enumerate(pages):
            x[:len(page), k], mask[:len(page), k] = page, True
        return x, mask

    def _read(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        ahead, trace = self._run(x, mask, self.w[0], keep)
        behind, back = self._run(x[::-1], mask[::-1], self.w[1], keep)
        both = np.concatenate((ahead, behind[::-1], np.ones((*ahead.shape[:2], 1), np.float32)), 2)
        return _sigmoid(both @ self.w[2]), both, trace, back

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 300, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on the log loss of all blocks."""
        rng = np.random.default_rng(5)
        first, second = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w]
        for turn in range(1, rounds + 1):
            chosen = rng.choice(len(pages), min(batch, len(pages)), replace=False)
            x, mask = self._batch([pages[k] for k in chosen])
            y = self._batch([labels[k][:, None].astype(np.float32) for k in chosen])[0]
            p, both, trace, back = self._read(x, mask, keep=True)
            error = np.where(mask, p - y, 0) / mask.sum()
            d = error @ self.w[2].T
            n = self.hidden
            grads = [self._back(trace, d[:, :, :n], self.w[0]), self._back(back, d[::-1, :, n:2 * n], self.w[1]), np.einsum("tbi,tbo->io", both, error)]
            for w, g, a, b in zip(self.w, grads, first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= rate * (a / (1 - 0.9 ** turn)) / (np.sqrt(b / (1 - 0.99 ** turn)) + 1e-6)

    def label(self, pages: list[np.ndarray], batch: int = 128) -> list[np.ndarray]:
        """Probability that each block belongs to the article."""
        out: list = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            # long pages go in smaller groups
            group = order[-max(1, min(batch, 40_000 // len(pages[order[-1]]))):]
            del order[-len(group):]
            p = self._read(*self._batch([pages[k] for k in group]))[0]
            for column, k in enumerate(group):
                out[k] = p[:len(pages[k]), column, 0]
        return out


def train(pages: DataFrame, most_pages: int = 400, most_bytes: int = 200_000) -> BlockLabeller:
    """Learn from at most `most_pages` pages, in hash order, that declare an article.

    Pages beyond `most_bytes` don't teach but are labelled like all others.
    """
    found = (pages.select(F.col("html").cast("string").alias("html")).filter(F.col("html").rlike("(?i)<(article|main)") & (F.octet_length("html") <= most_bytes))
             .select("html").orderBy(F.xxhash64("html")).limit(most_pages).collect())
    blocks = [b for b in (split_blocks(r["html"]) for r in found) if b]
    model = BlockLabeller()
    if blocks:
        model.fit(features(blocks), [np.array([declared(path) for path, _, _ in b]) for b in blocks])
    return model


def extract(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """page_id, url and text of each page: its article's blocks, joined by line ends.

    White space inside a block is one space and character references are
    decoded. Null and empty pages, and pages without an article, give an empty
    text. Rows that repeat a page_id each keep a row; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_batches(batches, "html", 4 << 20):
            blocks = [split_blocks(t or "") for t in table["html"].to_pylist()]
            chosen = shared.value.label(features(blocks))
            text = ["\n".join(t for (_, t, _), p in zip(b, c.tolist()) if p >= 0.5) for b, c in zip(blocks, chosen)]
            yield pa.record_batch({"page_id": table["page_id"].combine_chunks(), "url": table["url"].combine_chunks(), "text": pa.array(text, pa.string())})

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
            .mapInArrow(run, "page_id long, url string, text string"))
