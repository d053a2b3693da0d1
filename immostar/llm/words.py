"""Words of whole Arrow text columns as numpy arrays: boundaries, 64-bit
hashes, and hashes of runs of words, without a Python loop over words.

All separators are ASCII, so UTF-8 bytes can be classified one by one.
Hashes are polynomials modulo 2**64 over a fixed random table, finished by a
bit mixer; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective finisher: every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mixed((np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)))
_LOWER = np.arange(256)
_LOWER[65:91] += 32

#: Bytes that belong to words: all but space and the ASCII control spaces.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of ASCII digits, lower-case letters, and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 ... base**(n-1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 1024)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


@dataclass
class Block:
    """Words of some consecutive rows. ``first`` is the row number of the
    first; the words of row ``first + i`` are ``bounds[i]`` to
    ``bounds[i + 1]``; word ``j`` is ``data[starts[j]:ends[j]]``."""

    first: int
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    lower: bool

    def rows(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        out = np.empty(len(self.starts), np.uint64)
        codes = _CODES[_LOWER] if self.lower else _CODES
        lo = 0
        while lo < len(out):
            hi = max(lo + 1, int(np.searchsorted(self.ends, self.starts[lo] + BLOCK_BYTES, "right")))
            base = self.starts[lo]
            part = codes[self.data[base : self.ends[hi - 1]]]
            part *= _power(_BASE, len(part))
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part, out=total[1:])
            s, e = self.starts[lo:hi] - base, self.ends[lo:hi] - base
            out[lo:hi] = (total[e] - total[s]) * _power(_INVERSE, len(total))[s] + (e - s).astype(np.uint64)
            lo = hi
        return mixed(out)


def word_blocks(column: pa.Array, letters: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Block]:
    """The words of a text column, in blocks of about a megabyte of text. A
    null has no words. ``lower`` folds A-Z before classifying and hashing."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    is_letter = letters[_LOWER] if lower else letters
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, "right")) - 1)
        own, at = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        inside = np.zeros(len(own) + 1, bool)
        inside[:-1] = is_letter[own]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = at[:-1][at[:-1] < at[1:]]
        begins[cuts] = inside[cuts]
        stops = inside[:-1] & (~inside[1:] | begins[1:])
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        yield Block(lo, np.searchsorted(starts, at), starts, ends, own, lower)
        lo = hi


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items; runs may cross
    documents, which callers leave out."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    return span_hashes(hashes, np.arange(len(hashes) - length + 1), np.arange(length, len(hashes) + 1))


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch ``hashes[start:end]``."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _power(_INVERSE, len(total))[starts] + (ends - starts).astype(np.uint64))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` consecutive hashes, the index of its
    smallest, the leftmost of equals. Ranks use the upper 32 bits, so equal
    windows always choose the same place."""
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def signed(x: np.ndarray) -> np.ndarray:
    """Hashes as the signed longs that Spark has."""
    return x.view(np.int64)
