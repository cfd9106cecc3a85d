"""Elias-Fano coding of sorted integers, with constant-time access by position.

The low bits of each value are stored as they are; the high parts become gaps
in a bitmap with one set bit per value.  Together they take about two bits more
per value than its average gap needs.  The position of every ``STEP``-th set bit
is kept in 32 bits, so reading one value looks at a few bytes only.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

STEP = 256
# Values handled at once while coding and decoding; a multiple of 8, so each block fills whole bytes.
BLOCK = 1 << 16
HEAD = struct.Struct("<QQBxxxxxxx")
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Code non-negative 64-bit integers in ascending order; repeated values are allowed."""
        values = np.asarray(values, np.uint64)
        size = len(values)
        top = int(values[-1]) if size else 0
        width = max((top // size).bit_length() - 1, 0) if size else 0
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(size)
        high = np.zeros((int(ones[-1]) >> 3) + 1 if size else 0, np.uint8)
        np.bitwise_or.at(high, ones >> 3, (128 >> (ones & 7)).astype(np.uint8))
        shifts = np.arange(width - 1, -1, -1, dtype=np.uint64)
        low = [
            np.packbits((values[i : i + BLOCK, None] >> shifts & np.uint64(1)).astype(np.uint8))
            for i in range(0, size if width else 0, BLOCK)
        ]
        return cls(size, width, np.concatenate(low) if low else np.zeros(0, np.uint8), high, ones[::STEP].astype("<u4"))

    def __len__(self) -> int:
        return self.size

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low bits of the values from ``first`` up to ``last``."""
        if not self.low_width:
            return np.zeros(last - first, np.int64)
        a, b = first * self.low_width, last * self.low_width
        bits = np.unpackbits(self.low[a >> 3 : -(-b // 8)])[a & 7 : (a & 7) + b - a].reshape(-1, self.low_width)
        return bits.astype(np.int64) @ (1 << np.arange(self.low_width - 1, -1, -1, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """The value at position ``i``: find its set bit from the sample before it."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at, left = int(self.samples[i // STEP]), i % STEP
        byte, span = at >> 3, 64
        left += int(_ONES[self.high[byte] >> (8 - (at & 7))]) if at & 7 else 0  # set bits before the sample in its byte
        while True:
            ones = np.cumsum(_ONES[self.high[byte : byte + span]])
            if ones[-1] > left:
                break
            left, byte, span = left - int(ones[-1]), byte + span, 2 * span
        k = int(np.searchsorted(ones, left, side="right"))
        left -= int(ones[k - 1]) if k else 0
        place = 8 * (byte + k) + int(np.flatnonzero(np.unpackbits(self.high[byte + k : byte + k + 1]))[left])
        return (place - i << self.low_width) + int(self._low(i, i + 1)[0])

    def __iter__(self):
        """All values in order, a block at a time."""
        done = 0
        for at in range(0, len(self.high), BLOCK // 8):
            ones = 8 * at + np.flatnonzero(np.unpackbits(self.high[at : at + BLOCK // 8]))
            last = done + len(ones)
            yield from ((ones - np.arange(done, last) << self.low_width) + self._low(done, last)).tolist()
            done = last

    def to_bytes(self) -> bytes:
        head = HEAD.pack(self.size, len(self.high), self.low_width)
        return head + self.samples.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """The sequence stored at ``at``, and where the bytes after it begin."""
        size, n_high, width = HEAD.unpack_from(raw, at)
        at += HEAD.size
        samples = np.frombuffer(raw, "<u4", -(-size // STEP), at)
        at += samples.nbytes
        high = np.frombuffer(raw, np.uint8, n_high, at)
        low = np.frombuffer(raw, np.uint8, -(-size * width // 8), at + n_high)
        return cls(size, width, low, high, samples), at + n_high + len(low)
