"""Vectorised word hashing over Arrow text columns.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  Texts arrive as UTF-8 bytes,
so invalid sequences cannot fail, and are worked on in blocks of a few megabytes
whatever the batch size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_HASH_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_rng.integers(1, 2**62)) * 4 + 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Bijective 64-bit finaliser: every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@functools.cache
def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; built by the tasks that hash, not on import."""
    return _powers(_BASE, _HASH_BYTES), _powers(_BASE_INVERSE, _HASH_BYTES)


@dataclass
class Block:
    """Consecutive rows of a batch: their bytes, and where each row starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per row, how many of its bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a binary column into blocks of at most ``max_bytes``, or of one longer row.  Null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + max_bytes, "right")) - 1)
        yield Block(first, data[starts[first]:starts[last]], starts[first:last + 1] - starts[first])
        first = last


def word_hashes(block: Block, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word in order, and per row where its words start (one entry more than rows)."""
    word = ~_SPACE[block.data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    cuts = block.offsets[(block.offsets < len(word))]
    begins[cuts] = word[cuts]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[cuts[cuts > 0] - 1] = word[cuts[cuts > 0] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    out = np.empty(len(start), np.uint64)
    fold = _BYTE_CODE[_LOWER if lower else _AS_IS]
    done = 0
    while done < len(start):
        to = max(done + 1, int(np.searchsorted(end, start[done] + _HASH_BYTES, "right")))
        base, size = start[done], int(end[to - 1] - start[done])
        powers, inverses = _power_tables()
        if size > _HASH_BYTES:
            powers = _powers(_BASE, size)
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(fold[block.data[base:base + size]] * powers[:size], out=total[1:])
        out[done:to] = (total[end[done:to] - base] - total[start[done:to] - base]) * inverses[start[done:to] - base]
        done = to
    return mix(out ^ (end - start).astype(np.uint64)), np.searchsorted(start, block.offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; entry i starts at word i."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total)


def word_counts(block: Block) -> np.ndarray:
    """Number of words of each row."""
    word = ~_SPACE[block.data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    cuts = block.offsets[block.offsets < len(word)]
    begins[cuts] = word[cuts]
    return block.count(begins)


def byte_flags(characters: bytes) -> np.ndarray:
    """Lookup table that is true for the given ASCII characters."""
    flags = np.zeros(256, bool)
    flags[list(characters)] = True
    return flags


# true for bytes that begin a character which is not ASCII white space
WORD_CHARACTER = ~_SPACE & ((np.arange(256) & 0xC0) != 0x80)
