"""A searchable index of one shard of text, as sequences of word numbers.

The Burrows-Wheeler transform is kept as a wavelet matrix, one row of bit counts for
each binary digit of the word numbers.  Patterns are searched backwards, all at once,
and found rows are traced to their places through a sample of the suffix array.
"""

from __future__ import annotations

import numpy as np

from brightwork.llm.blocks import same_as_last

END, GAP = 0, 1
#: Word numbers start here; lower ones close the shard and separate its texts.
FIRST_WORD = 2


class ShardIndex:
    def __init__(self, symbols: np.ndarray, sample: int = 16):
        """``symbols`` are word numbers from :data:`FIRST_WORD`, with :data:`GAP` between texts."""
        text = np.append(symbols, END).astype(np.int64)
        suffixes = suffix_array(text)
        last = text[suffixes - 1]
        self.below = np.r_[0, np.cumsum(np.bincount(text))]
        self.digits = max(1, int(text.max()).bit_length())
        self.ones, self.zeros = [], []
        for digit in reversed(range(self.digits)):
            bits = (last >> digit & 1).astype(bool)
            self.ones.append(np.r_[0, np.cumsum(bits)])
            self.zeros.append(len(bits) - int(bits.sum()))
            last = np.r_[last[~bits], last[bits]]
        # Where each symbol's stretch starts after the last digit.
        self.stretch = np.zeros(len(self.below), np.int64)
        self.stretch = self.rank(np.arange(len(self.below)), self.stretch)
        sampled = suffixes % sample == 0
        self.sampled = np.r_[0, np.cumsum(sampled)]
        self.samples = suffixes[sampled]

    def rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the given row of the transform."""
        for level, digit in enumerate(reversed(range(self.digits))):
            ones = self.ones[level][rows]
            rows = np.where(symbols >> digit & 1, self.zeros[level] + ones, rows - ones)
        return rows - self.stretch[symbols]

    def symbol(self, rows: np.ndarray) -> np.ndarray:
        """The transform's symbol in each row."""
        found = np.zeros(len(rows), np.int64)
        for level in range(self.digits):
            ones = self.ones[level][rows]
            bit = self.ones[level][rows + 1] - ones
            found = found << 1 | bit
            rows = np.where(bit, self.zeros[level] + ones, rows - ones)
        return found

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end of the rows whose suffixes begin with each pattern (one a row, of equal length)."""
        known = (patterns < len(self.below) - 1).all(axis=1)
        patterns = np.where(known[:, None], patterns, END)
        low = np.zeros(len(patterns), np.int64)
        high = np.where(known, len(self.sampled) - 1, 0)
        for symbols in patterns.T[::-1]:
            low = self.below[symbols] + self.rank(symbols, low)
            high = self.below[symbols] + self.rank(symbols, high)
        return low, np.where(known, np.maximum(low, high), low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Place in the shard of the suffix in each row."""
        found = np.zeros(len(rows), np.int64)
        rows, left, steps = rows.copy(), np.arange(len(rows)), 0
        while len(left):
            hit = self.sampled[rows + 1] > self.sampled[rows]
            found[left[hit]] = self.samples[self.sampled[rows[hit]]] + steps
            rows, left, steps = rows[~hit], left[~hit], steps + 1
            symbols = self.symbol(rows)
            rows = self.below[symbols] + self.rank(symbols, rows)
        return found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by doubling the length that is compared; the last symbol must be unique and smallest."""
    order = np.argsort(text, kind="stable")
    rank = _ranks(order, text[order])
    length = 1
    while rank[order[-1]] < len(text) - 1:
        further = np.zeros(len(text), np.int64)
        further[:-length] = rank[length:] + 1
        key = rank * (len(text) + 1) + further
        order = np.argsort(key, kind="stable")
        rank = _ranks(order, key[order])
        length *= 2
    return order


def _ranks(order: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(~same_as_last(ordered)) - 1
    return rank
