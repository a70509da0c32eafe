"""Words and byte strings of Arrow text columns as numpy arrays.

Texts are handled as UTF-8 bytes with A-Z lower-cased; a word is a run of bytes other than
space and ``\\t \\n \\v \\f \\r``.  A null text is an empty one.  Work goes through pieces of
about a quarter megabyte, so that arrays stay in the processor's cache and memory stays bounded by
the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]


class Piece(NamedTuple):
    """Neighbouring texts of a column: rows ``first`` to ``last``, their bytes and bounds."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """All words of a piece: byte spans, 64-bit hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes in one array, and the bounds of its rows in it."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(column: pa.Array | pa.ChunkedArray, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """The column in runs of whole texts of about ``size`` bytes; a longer text is a run of its own."""
    data, bounds = flat(column)
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Piece(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def is_space(data: np.ndarray) -> np.ndarray:
    """Where the bytes are a space or one of ``\\t \\n \\v \\f \\r``."""
    return (data == 32) | (data - np.uint8(9) < np.uint8(5))


def codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit number for each byte, equal for both cases of A-Z."""
    return _CODES.take(data.astype(np.intp), mode="wrap")


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of 64-bit values (the finalizer of splitmix64)."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0, 1, ...`` modulo 2**64, at least ``n`` of them."""
    if len(_powers.get(int(base), ())) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        powers = np.multiply.accumulate(steps)
        if n > PIECE_BYTES + 1:
            return powers
        _powers[int(base)] = powers
    return _powers[int(base)]


def split(piece: Piece) -> Words:
    """The words of a piece.  Equal words have equal hashes wherever they stand."""
    data, bounds = piece.data, piece.bounds
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
    solid = ~is_space(data)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.empty(n, bool)
    before[0], before[1:] = False, solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty(n, bool)
    after[-1], after[:-1] = False, solid[1:]
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes(data) * _power(_BASE, n)[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, bounds))
