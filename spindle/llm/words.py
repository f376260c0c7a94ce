"""Hashing the words of whole Arrow columns of text with numpy.

A word is a run of ASCII letters and digits, underscores and non-ASCII characters; A-Z count as a-z.
Word hashes come from one running sum of bytes times powers of an odd base (modulo 2^64), so a batch
costs a few passes over its bytes however many words it has, and equal words have equal hashes in
every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text is hashed on its own. Small chunks keep a worker's memory low.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
#: What each byte adds to a hash: letters in lower case, 0 where a word ends.
_VALUE = np.zeros(256, np.uint64)
for _b in range(256):
    if chr(_b).isalnum() and _b < 128 or _b >= 128 or _b == 95:
        _VALUE[_b] = ord(chr(_b).lower()) if _b < 128 else _b
#: The same for terms of letters and digits only, which an underscore parts.
TERM_BYTES = np.where(np.arange(256) == 95, np.uint64(0), _VALUE)


def _powers_of(base: int, n: int) -> np.ndarray:
    table = np.full(n, np.uint64(base))
    table[:1] = 1
    return np.multiply.accumulate(table)


@cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers_of(_BASE, CHUNK_BYTES + 1), _powers_of(pow(_BASE, -1, 1 << 64), CHUNK_BYTES + 1)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each; those for long texts are not kept."""
    if n <= CHUNK_BYTES + 1:
        return _usual_powers()
    return _powers_of(_BASE, n), _powers_of(pow(_BASE, -1, 1 << 64), n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of rows ``first`` to ``first + rows`` of a column."""

    first: int
    rows: int
    hashes: np.ndarray  #: one per word
    offsets: np.ndarray  #: row i has the words offsets[i] to offsets[i + 1]
    starts: np.ndarray  #: first byte of each word in ``data``
    ends: np.ndarray  #: byte after each word
    data: np.ndarray
    row_bytes: np.ndarray  #: row i has the bytes row_bytes[i] to row_bytes[i + 1]

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """``(hashes, offsets)`` of the runs of ``n`` words; a row of fewer words has one run of them all."""
        counts = np.diff(self.offsets)
        sums = np.zeros(len(self.hashes), np.uint64)
        for j in range(min(n, len(sums))):
            sums[: len(sums) - j] += self.hashes[j:] * np.uint64(pow(_WORD_BASE, j, 1 << 64))
        short = np.flatnonzero((counts > 0) & (counts < n))
        for i in short:  # words of the next rows must not count
            total = 0
            for j, h in enumerate(self.hashes[self.offsets[i] : self.offsets[i + 1]].tolist()):
                total += h * pow(_WORD_BASE, j, 1 << 64)
            sums[self.offsets[i]] = total % (1 << 64)
        runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        offsets = np.concatenate([[0], np.cumsum(runs)])
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1] - offsets[:-1], runs)
        return mix(sums[at]), offsets

    def sequence_keys(self) -> np.ndarray:
        """Two hashes of each row's whole word sequence: equal for the same words in the same order."""
        out = np.zeros((2, self.rows), np.uint64)
        place = np.arange(len(self.hashes)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))
        up, _ = _power_tables(int(place.max(initial=0)) + 1)
        for k, salt in enumerate((0x51, 0xA7)):
            running = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.hashes ^ np.uint64(salt)) * up[place])])
            out[k] = mix(running[self.offsets[1:]] - running[self.offsets[:-1]])
        return out


def hashed_words(texts: pa.Array, values: np.ndarray = _VALUE) -> Iterator[Words]:
    """The words of a text column, a bounded number of bytes at a time; null counts as empty.

    ``values`` says what each byte adds to a hash, 0 where it ends a word.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
        part = data[bounds[first] : bounds[last]]
        rows = bounds[first : last + 1] - bounds[first]
        value = values[part]
        inside = np.zeros(len(part) + 1, bool)
        inside[:-1] = value != 0
        begins, stops = inside.copy(), np.zeros(len(part) + 1, bool)
        begins[1:] &= ~inside[:-1]
        stops[1:] = inside[:-1] & ~inside[1:]
        cuts = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(part))]
        cuts = cuts[inside[cuts] & inside[cuts - 1]]  # two texts that meet within a word
        begins[cuts] = stops[cuts] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        up, down = _power_tables(len(part) + 1)
        running = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(value * up[: len(part)], out=running[1:])
        hashes = mix((running[ends] - running[starts]) * down[starts])
        yield Words(first, last - first, hashes, np.searchsorted(starts, rows), starts, ends, part, rows)
        first = last
