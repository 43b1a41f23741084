"""Vectorised words of whole texts: numpy over the byte buffer of an Arrow string column.

A batch of documents is one long run of UTF-8 bytes plus document offsets.
Finding words and hashing them then takes a few numpy passes over that run
instead of Python work for every word.  Batches are walked in slices of
bounded size; only a document longer than a slice is handled on its own, so
memory follows the longest text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, blank.
SPACES = b"\t\n\x0b\x0c\r "

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size + 1, _BASE, np.uint64), np.full(size + 1, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@functools.lru_cache(maxsize=8)
def byte_class(members: bytes, inverted: bool = False) -> np.ndarray:
    """Lookup table over byte values: True for ``members`` (or for all others)."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return ~table if inverted else table


@dataclass
class Slice:
    """Consecutive documents of one batch: rows ``first`` to ``last``, their bytes and offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of a slice in reading order: document (row within the slice), byte span and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def hash_to(self, end: np.ndarray) -> np.ndarray:
        """Hashes of the words' beginnings, each from its start to ``end``."""
        return _span_hash(self.sums, self.start, end)

    def bounds(self, documents: int) -> np.ndarray:
        """Word ranges of the documents: those of document ``i`` are ``bounds[i]`` to ``bounds[i + 1]``."""
        return np.searchsorted(self.doc, np.arange(documents + 1))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``max_bytes``; NULL texts count as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z; other letters keep their case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def _span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    down = _powers(_power_size(len(sums)))[1]
    return mix((sums[end] - sums[start]) * down[start])


def _power_size(size: int) -> int:
    return 1 << max(SLICE_BYTES.bit_length(), size.bit_length())


def word_hash(word: str) -> int:
    """Hash of one word, as :func:`words` gives it."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(words(Slice(0, 1, data, np.array([0, len(data)])), np.ones(256, bool), lower=False).hash[0])


def words(piece: Slice, inside: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of bytes of the class ``inside``; a run never spans two documents."""
    data = lower_ascii(piece.data) if lower else piece.data
    size = len(data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), np.zeros(1, np.uint64))
    member = inside[data]
    edge = np.zeros(size + 1, bool)
    edge[piece.offsets] = True
    before = np.concatenate(([False], member))[:-1] & ~edge[:-1]
    after = np.concatenate((member, [False]))[1:] & ~edge[1:]
    start, end = np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_power_size(size + 1))[0][:size], out=sums[1:])
    return Words(np.searchsorted(piece.offsets, start, "right") - 1, start, end, _span_hash(sums, start, end), sums)


def shingles(found: Words, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the run range of each document.

    A document with fewer words has one run, its whole word sequence; one
    without words has none.
    """
    weights = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(size)]
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    limits = np.concatenate(([0], np.cumsum(runs)))
    total = len(found.hash)
    rolled = np.zeros(max(total - size + 1, 0), np.uint64)
    for i, weight in enumerate(weights):
        rolled += found.hash[i:i + len(rolled)] * weight
    out = np.zeros(limits[-1], np.uint64)
    full = np.repeat(counts >= size, runs)
    at = np.arange(limits[-1]) - np.repeat(limits[:-1] - bounds[:-1], runs)
    out[full] = rolled[at[full]]
    for doc in np.flatnonzero((counts > 0) & (counts < size)):
        own = found.hash[bounds[doc]:bounds[doc + 1]]
        out[limits[doc]] = sum(int(h) * int(w) for h, w in zip(own, weights)) + len(own) & 0xFFFFFFFFFFFFFFFF
    return mix(out), limits
