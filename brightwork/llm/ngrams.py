"""Words, n-grams and their fingerprints, found in whole Arrow text columns at once.

A fingerprint is a polynomial over mixed symbols modulo 2^64, read off prefix sums,
so that every window of a text costs the same few vector operations at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from brightwork.llm.blocks import mix

BASE = 0x9E3779B97F4A7C15 | 1
#: Texts are worked on in pieces of about so many bytes, which bounds a task's arrays.
PIECE_BYTES = 1 << 20

#: Words of so many bytes are hashed one by one.
LONG_WORD = 512

#: Bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SYMBOLS = mix(np.arange(1, 257))
#: The same with A-Z read as a-z.
FOLDED_SYMBOLS = SYMBOLS.copy()
FOLDED_SYMBOLS[0x41:0x5B] = SYMBOLS[0x61:0x7B]

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, PIECE_BYTES), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def running_sums(symbols: np.ndarray) -> np.ndarray:
    """What :func:`between` reads the fingerprints of all windows of ``symbols`` from."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers_to(len(symbols))[0][:len(symbols)], out=sums[1:])
    return sums


def between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def fingerprints(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of ``symbols[start:end]`` for each pair of bounds."""
    return between(running_sums(symbols), starts, ends)


class Texts(NamedTuple):
    """Some rows' texts as one array of bytes; row ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    bounds: np.ndarray
    data: np.ndarray


def texts(column: pa.Array) -> Iterator[Texts]:
    """The UTF-8 bytes of a string column in pieces of whole rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        yield Texts(row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]])
        row = end


class Words(NamedTuple):
    """Bounds of the words of some texts; row ``i`` has words ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def words(some: Texts, is_word: np.ndarray) -> Words:
    inside = is_word[some.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = some.bounds[:-1] < some.bounds[1:]
    opening, closing = some.bounds[:-1][filled], some.bounds[1:][filled] - 1
    first[opening], last[closing] = inside[opening], inside[closing]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, np.searchsorted(starts, some.bounds))


def word_fingerprints(some: Texts, found: Words, symbols: np.ndarray = SYMBOLS) -> np.ndarray:
    mixed = symbols[some.data]
    keys = fingerprints(mixed, found.starts, found.ends)
    # Sums modulo a power of two can be equal for different words from 1,024 bytes on.
    for i in np.flatnonzero(found.ends - found.starts >= LONG_WORD):
        keys[i] = int.from_bytes(blake2b(mixed[found.starts[i]:found.ends[i]], digest_size=8).digest(), "little")
    return keys


def window_starts(rows: np.ndarray, length: int) -> np.ndarray:
    """Start of every window of ``length`` items that lies within one row."""
    fits = np.ones(int(rows[-1]), bool)
    counts = np.diff(rows)
    tail = np.minimum(counts, length - 1)
    fits[ranges(rows[1:] - tail, tail)] = False
    return np.flatnonzero(fits)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, ``count`` of them, joined."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in one of the given ranges."""
    ends = np.minimum(starts + lengths, size)
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(edge)[:size] > 0
