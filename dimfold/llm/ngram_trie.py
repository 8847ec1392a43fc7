"""N-gram counts in a compact trie: word, then the word before it, then the one before that.

Each level below the words holds the predecessors of all entries above it in one
sorted sequence in Elias-Fano coding, where a predecessor counts relative to its
entry, and one quantised probability for each.  The pointers from the entries to
it are monotone and coded alike.  Levels are memory-mapped from an unnamed temporary file, so the
system may page them out.  They are read as they are coded: a count of the bits
before each 8 bytes leads to those that a lookup needs.
"""

from __future__ import annotations

import tempfile

import numpy as np

STEP = 2.0 ** -11  # of log10, to which probabilities are rounded
CHUNK = 1 << 14  # lookups worked on at once
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_ONES = _BITS.sum(axis=1).astype(np.uint8)
# by wanted bit, byte and k: the place of the k-th such bit in the byte
_PLACE = np.stack([np.argsort(_BITS != bit, axis=1, kind="stable") for bit in (0, 1)]).astype(np.uint8)


def _mapped(values: np.ndarray) -> np.ndarray:
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as f:  # the mapping outlives the open file
        f.write(values.tobytes())
        f.flush()
        return np.memmap(f, values.dtype, "r", shape=values.shape)


class EliasFano:
    """A sorted sequence below ``universe``: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        n = len(values)
        wanted = max(0, (universe // max(n, 1)).bit_length() - 1)
        self.shift, kind = next((b, t) for b, t in ((8, np.uint8), (16, np.uint16), (32, np.uint32), (64, np.uint64)) if wanted <= b)
        self.shift = min(self.shift, wanted)
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        self.low = _mapped((values & np.uint64((1 << self.shift) - 1)).astype(kind))
        top = (universe >> self.shift) + 1
        unary = np.zeros(-(-(n + top + 1) // 64) * 64, np.uint8)
        unary[high + np.arange(n)] = 1
        self.bits = _mapped(np.packbits(unary)).reshape(-1, 8)
        self.ones = np.concatenate([[0], np.cumsum(unary.reshape(-1, 64).sum(axis=1, dtype=np.int64))]).astype(np.int32)
        self.zeros = np.arange(len(self.ones), dtype=np.int32) * 64 - self.ones
        self.n = n

    def select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the k-th (from 0) one or zero of the high parts stands."""
        before = self.ones if bit else self.zeros
        out = np.empty(len(k), np.int64)
        for i in range(0, len(k), CHUNK):
            part = k[i:i + CHUNK]
            block = np.searchsorted(before, part, "right") - 1
            data = self.bits[block]
            count = np.cumsum(_ONES[data] if bit else 8 - _ONES[data], axis=1, dtype=np.uint8)
            left = part - before[block]
            byte = (count <= left[:, None]).sum(axis=1)
            row = np.arange(len(part))
            left -= np.where(byte > 0, count[row, byte - 1], 0)
            out[i:i + CHUNK] = block * 64 + byte * 8 + _PLACE[bit, data[row, byte], left]
        return out

    def value(self, i: np.ndarray) -> np.ndarray:
        return ((self.select(i, 1) - i).astype(np.uint64) << np.uint64(self.shift)) | self.low[i].astype(np.uint64)

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the first value that is not below each one wanted (``n`` if there is none), and whether it is that value."""
        high = (wanted >> np.uint64(self.shift)).astype(np.int64)
        low = wanted & np.uint64((1 << self.shift) - 1)
        left = np.where(high > 0, self.select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = right = self.select(high, 0) - high
        while (open_ := left < right).any():
            middle = (left + right) // 2
            below = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            left, right = np.where(below, middle + 1, left), np.where(open_ & ~below, middle, right)
        return left, (left < end) & (self.low[np.minimum(left, self.n - 1)] == low)


class Level:
    """Smoothed log10 values of the predecessors seen before each entry of the level above."""

    def __init__(self, above: int, entry: np.ndarray, before: np.ndarray, log_value: np.ndarray):
        """``entry`` (index below ``above``) and ``before`` (32-bit): sorted pairs without repeats."""
        starts = np.searchsorted(entry, np.arange(above + 1)).astype(np.uint64)
        self.pointers = EliasFano(starts, len(entry) + 1)
        self.pairs = EliasFano((entry.astype(np.uint64) << np.uint64(32)) | before, (above + 1) << 32)
        self.least = float(log_value.min()) if len(log_value) else 0.0
        steps = np.rint((log_value - self.least) / STEP)
        self.value = _mapped(steps.astype(np.uint16))

    def find(self, entry: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each pair was seen, its log10 value (0 if not), and its index in this level (any if not)."""
        if not self.pairs.n:
            return np.zeros(len(entry), bool), np.zeros(len(entry)), np.zeros(len(entry), np.int64)
        wanted = (entry.astype(np.uint64) << np.uint64(32)) | before
        at, equal = self.pairs.successor(wanted)
        seen = equal & (at < self.pointers.value(entry + 1).astype(np.int64))  # still a predecessor of this entry
        at = np.minimum(at, self.pairs.n - 1)
        return seen, np.where(seen, self.least + self.value[at] * STEP, 0.0), at
