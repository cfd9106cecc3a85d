"""Main text of web pages: a recurrent network labels every block with the whole page in view.

A page becomes the sequence of its text blocks.  Each block is a vector of its
hashed tag path (tags with their class and id words), its hashed words and a few
measures.  A bidirectional LSTM reads the sequence both ways and tells for every
block whether it belongs to the article.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.frames import map_rows
from dunlin.llm.hashing import span_codes, word_spans
from dunlin.llm.sample_pages import sample_page

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|head|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track".split())
PATH_SIZE, WORD_SIZE, MEASURES = 192, 16, 6
SIZE = PATH_SIZE + WORD_SIZE + MEASURES


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(tag path, text, share of text inside links) of every text block, in page order."""
    found: list[tuple[tuple[str, ...], str, float]] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split()) if text else ""
        if joined:
            found.append((tuple(label for _, label in path), joined, min(linked / len(joined), 1.0)))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            linked += len(piece) * in_link

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            in_link = not m[2] if name == "a" else in_link
        elif name == "br":
            text.append("\n")
        else:
            flush()
            if m[2]:
                if any(tag == name for tag, _ in path):
                    while path.pop()[0] != name:
                        pass
            elif name not in EMPTY:
                if path and (path[-1][0] == "p" or path[-1][0] == name and name in ("li", "td", "th", "tr", "dt", "dd", "option")):
                    path.pop()
                words = " ".join(WORD.findall(" ".join(NAMED.findall(m[4])).lower()))
                path.append((name, f"{name} {words}".strip()))
    add(page[at:])
    flush()
    return found


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for depth, label in enumerate(path):
        for word in label.split():
            out[zlib.crc32(word.encode()) % PATH_SIZE] = 1
            if depth == len(path) - 1:
                out[zlib.crc32(b"last " + word.encode()) % PATH_SIZE] = 1
    return out


def vectors(found: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row per block: tag path, shares of its hashed words and measures of its text."""
    out = np.zeros((len(found), SIZE), np.float32)
    texts = [text.encode("utf-8", "surrogatepass") for _, text, _ in found]
    raw = b"\n".join(texts)
    starts, ends = word_spans(raw)
    of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    buckets = of * WORD_SIZE + (span_codes(raw, starts, ends) % np.uint64(WORD_SIZE)).astype(np.int64)
    words = np.bincount(buckets, minlength=len(found) * WORD_SIZE).reshape(-1, WORD_SIZE)
    counts = np.maximum(words.sum(1), 1)
    out[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = words / counts[:, None]
    for row, (path, text, linked), n in zip(out, found, counts.tolist(), strict=True):
        row[:PATH_SIZE] = _path_vector(path)
        row[-MEASURES:] = (math.log1p(n) / 4, linked, text[-1] in ".!?", text.count(".") / n, "|" in text, "©" in text)
    return out


class BlockLabeller:
    """Bidirectional LSTM with one output per block."""

    def __init__(self, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = []
        for _ in range(2):  # forwards and backwards
            bias = np.zeros(4 * hidden)
            bias[hidden : 2 * hidden] = 1  # remember by default
            self.weights += [rng.normal(0, 0.1, (SIZE, 4 * hidden)), rng.normal(0, 0.2, (hidden, 4 * hidden)), bias]
        self.weights += [rng.normal(0, 0.2, 2 * hidden), np.zeros(1)]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def _read(self, x: np.ndarray, mask: np.ndarray, side: int) -> tuple[np.ndarray, list]:
        """States of one direction for x (steps, pages, SIZE); masked steps pass the state on."""
        w, u, bias = self.weights[3 * side : 3 * side + 3]
        n = self.hidden
        fed = x @ w + bias
        h = c = np.zeros((x.shape[1], n), np.float32)
        out, kept = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if side == 0 else range(len(x) - 1, -1, -1):
            gates = fed[t] + h @ u
            opened = 1 / (1 + np.exp(-np.clip(gates[:, : 3 * n], -30, 30)))
            i, f, o = opened[:, :n], opened[:, n : 2 * n], opened[:, 2 * n :]
            g = np.tanh(gates[:, 3 * n :])
            new_c = f * c + i * g
            shown = np.tanh(new_c)
            m = mask[t][:, None]
            kept.append((t, h, c, i, f, o, g, shown, m))
            h, c = m * o * shown + (1 - m) * h, m * new_c + (1 - m) * c
            out[t] = h
        return out, kept

    def _score(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        sides = [self._read(x, mask, side) for side in (0, 1)]
        states = np.concatenate([out for out, _ in sides], axis=2)
        z = states @ self.weights[6] + self.weights[7][0]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30))), states, [kept for _, kept in sides]

    def _gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        p, states, sides = self._score(x, mask)
        error = (p - y) * mask / mask.sum()
        grads = [np.zeros_like(w) for w in self.weights]
        grads[6], grads[7] = np.tensordot(error, states, 2), np.array([error.sum()])
        n = self.hidden
        for side, kept in enumerate(sides):
            u = self.weights[3 * side + 1]
            into = error[:, :, None] * self.weights[6][side * n : (side + 1) * n]
            dh = dc = np.zeros((x.shape[1], n))
            for t, h, c, i, f, o, g, shown, m in reversed(kept):
                dh = dh + into[t]
                inner = m * dh * o * (1 - shown**2) + m * dc
                d = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), m * dh * shown * o * (1 - o), inner * i * (1 - g**2)], 1)
                grads[3 * side] += x[t].T @ d
                grads[3 * side + 1] += h.T @ d
                grads[3 * side + 2] += d.sum(0)
                dh, dc = d @ u.T + (1 - m) * dh, inner * f + (1 - m) * dc
        return grads

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 12, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
        """Adam on the logistic loss of all blocks; pages are (vectors, labels)."""
        rng = np.random.default_rng(1)
        first, second = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), batch):
                chosen = [pages[i] for i in order[at : at + batch]]
                x, mask = padded([v for v, _ in chosen])
                y = np.zeros(mask.shape)
                for k, (_, labels) in enumerate(chosen):
                    y[: len(labels), k] = labels
                step += 1
                for k, g in enumerate(self._gradients(x, mask, y)):
                    g = np.clip(g, -1, 1)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = self.weights[k].astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which blocks are main text."""
        if not pages:
            return []
        x, mask = padded(pages)
        p = self._score(x, mask)[0]
        return [p[: len(page), k] >= 0.5 for k, page in enumerate(pages)]


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), SIZE), np.float32), np.zeros((longest, len(pages)), np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def trained(pages: int = 1200, seed: int = 20) -> BlockLabeller:
    """A labeller fitted on generated pages of known layout."""
    examples = []
    for i in range(pages):
        page, main = sample_page(seed * 100_000 + i)
        found = blocks(page)
        examples.append((vectors(found), np.array([text in main for _, text, _ in found], float)))
    return BlockLabeller().fit(examples)


def main_text(pages: DataFrame, labeller: BlockLabeller, html_col: str = "html", cells: int = 20_000) -> DataFrame:
    """``pages`` id, url and main text; blocks are joined by one space.

    Pages are labelled some at a time, at most ``cells`` padded blocks at once
    (a longer page alone).  NULL, empty and textless pages give an empty text.
    """

    def rows(found: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        longest = 0
        for page_id, url, page in found:
            own = blocks(page)
            if held and max(longest, len(own)) * (len(held) + 1) > cells:
                yield from labelled(held)
                held, longest = [], 0
            held.append((page_id, url, own))
            longest = max(longest, len(own))
        if held:
            yield from labelled(held)

    def labelled(held: list[tuple]) -> Iterator[tuple]:
        filled = [h for h in held if h[2]]
        marks = iter(labeller.label([vectors(own) for _, _, own in filled]))
        for page_id, url, own in held:
            yield page_id, url, " ".join(text for (_, text, _), is_main in zip(own, next(marks), strict=True) if is_main) if own else ""

    chosen = pages.select("page_id", "url", F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    return map_rows(chosen, rows, "page_id long, url string, text string")
