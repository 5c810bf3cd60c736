"""Arrow text columns as numpy arrays, and vectorised hashes of their words.

A word is hashed as a polynomial over its bytes modulo 2**64.  Prefix sums over the whole
buffer give every word's hash at once, and a second polynomial over the word hashes gives the
hash of every run of k consecutive words.  Words end at the six ASCII white-space bytes
unless other separators are given, so UTF-8 sequences are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U64 = 2**64
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_SEGMENT = 1 << 18

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Everything in ASCII but letters and digits.
NON_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, _SEGMENT), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(29))


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes each (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, first = np.cumsum(size), 0
        while first < batch.num_rows:
            before = ends[first] - size[first]
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset at which each text starts; null counts as empty."""
    flat = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """The words of a batch of texts: ``starts`` and ``ends`` in the buffer, ``hashes``, and the
    index of each text's first word in ``bounds`` (one more entry than texts)."""

    def __init__(self, column: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE):
        self.data, offsets = text_buffer(column)
        self._codes = _LOWER_CODES if lower else _CODES
        gap = separators[self.data]
        after_gap, before_gap = np.ones(len(gap) + 1, bool), np.ones(len(gap) + 1, bool)
        after_gap[1:], before_gap[:-1] = gap, gap
        after_gap[offsets] = before_gap[offsets] = True  # words end where their text ends
        self.starts = np.flatnonzero(~gap & after_gap[:-1])
        self.ends = np.flatnonzero(~gap & before_gap[1:]) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = np.zeros(len(self.starts), np.uint64)
        first = 0
        while first < len(self.starts):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + _SEGMENT, side="right")))
            self._hash(first, last)
            first = last

    def _hash(self, first: int, last: int) -> None:
        base = self.starts[first]
        data = self.data[base : self.ends[last - 1]]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._codes[data] * _power_table(_BYTE_BASE, len(data)), out=sums[1:])
        starts, ends = self.starts[first:last] - base, self.ends[first:last] - base
        shift = _power_table(pow(_BYTE_BASE, -1, _U64), len(data))[starts]
        self.hashes[first:last] = mix((sums[ends] - sums[starts]) * shift)

    def runs(self, k: int) -> np.ndarray:
        """The hash of the k words from each word on; entry i covers words i .. i+k-1, whatever text they are in."""
        n = len(self.hashes)
        if n < k:
            return np.zeros(0, np.uint64)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * _power_table(_WORD_BASE, n), out=sums[1:])
        return mix((sums[k:] - sums[:-k]) * _power_table(pow(_WORD_BASE, -1, _U64), n)[: n - k + 1])
