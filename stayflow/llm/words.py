"""Words of many texts at once, as 64-bit hashes held in NumPy arrays.

Separators and upper-case letters are ASCII, so texts are scanned as UTF-8
bytes without building one Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are scanned in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_classes(separators: set[int]) -> bytes:
    return bytes(b not in separators for b in range(256))


#: Words end at white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_SEPARATED = _byte_classes({0x20, *range(0x09, 0x0E)})
#: Words hold letters, digits and every character beyond ASCII.
ALPHANUMERIC = _byte_classes({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)})

#: Lines end at a line feed.
LINES = _byte_classes({0x0A})

_LOWER = bytes(range(256)).lower()


def translated(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map every byte through a table of 256 entries."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


@dataclass
class TextSlice:
    """Some consecutive texts: their joined bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Word hashes of a slice; those of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the number of its text in the slice."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of bounded size; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """Powers 0 to n - 1 of an odd number modulo 2^64; the table grows by doubling."""
    table = _powers[base]
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
    if len(table) <= 64 * SLICE_BYTES:
        _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash many ranges of bytes: polynomials of the bytes, which are differences of one running sum."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=total[1:])
    hashes = (total[ends] - total[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(hashes + (ends - starts).astype(np.uint64))


def hash_words(texts: TextSlice, inside: bytes = BLANK_SEPARATED, fold_case: bool = True) -> Words:
    """Hash every word of a slice; ``inside`` tells the bytes that words hold, ``fold_case`` lower-cases A to Z."""
    data, n = translated(texts.data, _LOWER) if fold_case else texts.data, len(texts.data)
    held = np.zeros(n + 1, bool)
    held[:n] = translated(data, inside)
    opens, closes = held.copy(), held.copy()
    opens[1:] &= ~held[:-1]
    closes[:-1] &= ~held[1:]
    edge = texts.bounds[:-1]
    opens[edge] = held[edge]
    edge = texts.bounds[1:][texts.bounds[1:] > 0] - 1
    closes[edge] = held[edge]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_ranges(data, starts, ends), np.searchsorted(starts, texts.bounds), starts, ends)


class SortedHashes:
    """Finds hashes among distinct sorted ones.

    Hashes are spread evenly, so their first bits tell nearly where they stand. That takes the same few steps among
    millions as among hundreds, where bisection takes more and more.
    """

    def __init__(self, hashes: np.ndarray):
        self.size, bits = len(hashes), max(len(hashes).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.hashes = np.append(hashes.astype(np.uint64), np.uint64((1 << 64) - 1))
        self.first = np.searchsorted(self.hashes[:-1], np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each wanted hash, its place, and whether it is there at all; the place means nothing if not."""
        at = self.first[wanted >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        return at, (self.hashes[at] == wanted) & (at < self.size)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= np.uint64(_BASE)
        out += hashes[k : k + n]
    return mix(out)
