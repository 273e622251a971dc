"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

The operators that look at every word of a corpus run inside Arrow batches. Instead of one Python string per
word, they see a word as a pair of byte positions and a 64-bit hash, computed for a whole block of texts by a
handful of array operations. A block holds a few megabytes of text (or one longer text), so memory stays flat
however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]

# Bytes that belong to words: all but ASCII white space, and ASCII letters and digits with everything non-ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a uint64 hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_POWERS = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The multiplier's powers 0 to n - 1, modulo 2**64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 1 << 16), _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[:n]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges, hashes, and where each text's words begin."""

    buf: np.ndarray       # bytes of the texts, one after the other
    offsets: np.ndarray   # where each text begins in buf; one more for the end
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    first: np.ndarray     # index of each text's first word; one more for the end
    hash: np.ndarray      # uint64

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(buf: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``member`` bytes in each text. With ``lower``, hashes don't tell A-Z from a-z."""
    n = len(buf)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(buf, offsets, none, none, np.zeros(len(offsets), dtype=np.int64), none.astype(np.uint64))
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = member[buf]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[edges]          # a text's first word begins anew, whatever came before
    start = np.flatnonzero(opens)
    closes = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    split = edges[inside[edges] & inside[edges - 1]]
    end = np.sort(np.concatenate([closes, np.unique(split)])) if len(split) else closes
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(buf, offsets, start, end, first, np.zeros(0, dtype=np.uint64))
    size = end - start
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)    # position within the word
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[buf[np.flatnonzero(inside[:n])]]
    values *= powers(int(size.max()) + 1)[at]
    return Words(buf, offsets, start, end, first, mix(np.add.reduceat(values, np.cumsum(size) - size)))


def rolling(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes; empty if there are fewer."""
    n = len(h) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, p = np.zeros(n, dtype=np.uint64), powers(length)
    if length <= 12:
        for i in range(length):
            out += h[i:i + n] * p[i]
        return mix(out)
    half = length // 2
    a = rolling(h, half)
    out = a[:n] * p[1] + mix(a[length - half:length - half + n])
    return mix(out) if half * 2 == length else mix(out + h[half:half + n])


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of a string column: first row, row after the last, bytes, offsets. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offs, data = column.buffers()
    offs = np.frombuffer(offs, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offs, offs[at] + BLOCK_BYTES, side="right")) - 1)
        to = min(to, n)
        yield at, to, data[offs[at]:offs[to]], offs[at:to + 1] - offs[at]
        at = to


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The integers of each range [start, start + size), one range after the other."""
    total = int(size.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    return np.arange(total) + np.repeat(start - (np.cumsum(size) - size), size)
