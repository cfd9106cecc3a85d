"""Vectorised hashes over the bytes of a text; equal in every process."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np


def text_hash(text: str | bytes) -> int:
    """Signed 64-bit hash of a whole string."""
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text
    return int.from_bytes(blake2b(raw, digest_size=8).digest(), "little", signed=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grams(raw: bytes) -> np.ndarray:
    """For every position, its eight bytes as one integer (zeros past the end)."""
    return np.ndarray((len(raw),), "<u8", raw + bytes(8), strides=(1,))


def word_spans(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space."""
    codes = np.frombuffer(raw, np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


# One random odd-spread value per byte value, so a span's hash sums well-mixed terms.
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = 0xD1342543DE82EF95
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def span_codes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of ``raw``, whatever its length."""
    n = len(raw)
    if n >= len(_FORWARD[0]):
        _FORWARD[0], _BACKWARD[0] = _powers(_STEP, 2 * n), _powers(_BACK, 2 * n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[np.frombuffer(raw, np.uint8)] * _FORWARD[0][:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _BACKWARD[0][starts])


_FORWARD, _BACKWARD = [_powers(_STEP, 1 << 16)], [_powers(_BACK, 1 << 16)]


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row, A-Z as a-z; a shorter text is one shingle, an empty one none."""
    raw = text.encode("utf-8", "surrogatepass").lower()
    codes = span_codes(raw, *word_spans(raw))
    if not len(codes):
        return codes
    n = max(len(codes) - size + 1, 1)
    found = np.full(n, min(len(codes), size), np.uint64)
    for i in range(min(size, len(codes))):
        found = mix(found + codes[i : i + n])
    return np.unique(found)
