"""Passages of evaluation benchmarks found in, and cut from, training documents.

Every shard of documents gets an index of its own (:mod:`brightwork.llm.fm_index`),
which all phrases of the benchmark are searched in; nothing is shuffled.  The index
holds the stretches of text whose neighbouring words are neighbours in some phrase too:
no other stretch can hold a phrase.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwork.llm.blocks import add_columns, join_arrays
from brightwork.llm.fm_index import FIRST_WORD, GAP, ShardIndex
from brightwork.llm.ngrams import (ALPHANUMERIC, FOLDED_SYMBOLS, Texts, ranges, texts, word_fingerprints,
                                   words)

#: Benchmark text that is searched for at once; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 4_000_000


class Phrases(NamedTuple):
    """Distinct phrases of a block of items, by length in words, and the items that have them."""

    names: list[str]
    vocabulary: np.ndarray
    pairs: np.ndarray
    singles: np.ndarray
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_benchmark_passages(documents: DataFrame, items: DataFrame, window: int = 10,
                            block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
    ``documents`` needs a ``text``, ``items`` ``item_id`` and ``text``.  Returns the documents
    with four more columns, in place of any of the same names: ``n_words``, ``n_hit`` (words
    inside a repeated passage), ``item_ids`` (array of string, sorted) and ``spans`` (array
    of int: start and end byte of each stretch, in turn).  A null text has no words.  Items
    without an id are searched for but not named.
    """
    items = items.select(F.col("item_id").cast("string"), "text").where(F.length("text") > 0)
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = -(-size // block_bytes) or 1, documents
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        phrases = documents.sparkSession.sparkContext.broadcast(_phrases(part.toArrow(), window))
        found = add_columns(
            found, lambda batch, own=phrases, first=not block, last=block == blocks - 1: _search(batch, own.value, first, last),
            "n_words bigint, n_hit bigint, item_ids array<string>, spans array<int>")
    return found


def cut_spans(text: str, spans: str) -> Column:
    """The text column without the bytes in the span column; a space takes the place of each stretch."""

    @F.pandas_udf("string")
    def rest(own: pd.Series, gone: pd.Series) -> pd.Series:
        return pd.Series([_without(a, b) if a and len(b) else a for a, b in zip(own, gone)], dtype=object)

    return rest(text, spans)


def _without(text: str, spans: np.ndarray) -> str:
    data = text.encode()
    edges = [0, *spans, len(data)]
    return b" ".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def _phrases(items: pa.Table, window: int) -> Phrases:
    found, names = [], []
    for batch in items.to_batches():
        for some in texts(batch.column("text")):
            own = words(some, ALPHANUMERIC)
            found.append((word_fingerprints(some, own, FOLDED_SYMBOLS), np.diff(own.rows)))
        names += batch.column("item_id").to_pylist()
    keys, counts = join_arrays(found, "u8", "i8")
    vocabulary, symbols = np.unique(keys, return_inverse=True)
    symbols = symbols + FIRST_WORD
    known = sorted({name for name in names if name is not None})
    numbers = {name: i for i, name in enumerate(known)}
    item = np.array([numbers.get(name, -1) for name in names], np.int64)
    rows = np.r_[0, np.cumsum(counts)]
    by_length = {}
    for length in np.unique(np.minimum(counts, window)):
        if length:
            fitting = np.flatnonzero(np.minimum(counts, window) == length)
            per_item = counts[fitting] - length + 1
            starts = ranges(rows[fitting], per_item)
            distinct, number = np.unique(symbols[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
            number = number.ravel()
            order = np.argsort(number, kind="stable")
            by_length[int(length)] = (distinct, np.r_[0, np.cumsum(np.bincount(number, minlength=len(distinct)))],
                                      np.repeat(item[fitting], per_item)[order])
    joined = np.ones(len(symbols) + 1, bool)
    joined[rows] = False
    pairs = np.unique((symbols[:-1] * (len(vocabulary) + FIRST_WORD) + symbols[1:])[joined[1:-1]])
    return Phrases(known, vocabulary, pairs, symbols[rows[:-1][counts == 1]], by_length)


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _candidates(some: Texts, phrases: Phrases):
    """Words of the stretches that can hold a phrase, with a gap after each, and the number of words in each text."""
    own = words(some, ALPHANUMERIC)
    keys = word_fingerprints(some, own, FOLDED_SYMBOLS)
    place = np.searchsorted(phrases.vocabulary, keys)
    place[place == len(phrases.vocabulary)] = 0
    symbols = np.where(phrases.vocabulary[place] == keys, place + FIRST_WORD, 0) if len(phrases.vocabulary) else place * 0
    linked = np.zeros(len(symbols) + 1, bool)
    both = np.flatnonzero((symbols[:-1] > 0) & (symbols[1:] > 0))
    linked[both + 1] = _member(symbols[both] * (len(phrases.vocabulary) + FIRST_WORD) + symbols[both + 1], phrases.pairs)
    linked[own.rows] = False
    # linked[i]: word i follows word i - 1 in some phrase.
    first = np.flatnonzero(~linked[:-1])
    length = np.diff(np.r_[first, len(symbols)])
    wanted = length >= max(2, min(phrases.by_length, default=2))
    wanted |= np.isin(symbols[first], phrases.singles)
    first, length = first[wanted], length[wanted]
    at = ranges(first, length + 1)
    gap = np.cumsum(length + 1) - 1
    out = symbols[np.minimum(at, max(len(symbols) - 1, 0))] if len(at) else np.empty(0, np.int64)
    out[gap] = GAP
    return out, at, own


def _search(batch: pa.RecordBatch, phrases: Phrases, first: bool, last: bool) -> list[pa.Array]:
    """Add a block's finds to those of earlier blocks; until the last, ``spans`` holds ranges of word numbers."""
    symbols, places, starts, ends, rows, total = [], [], [], [], [np.zeros(1, np.int64)], 0
    for some in texts(batch.column("text")):
        own_symbols, at, own = _candidates(some, phrases)
        origin = np.repeat(some.bounds[:-1], np.diff(own.rows))
        for all_, more in ((symbols, own_symbols), (places, at + total), (starts, own.starts - origin),
                           (ends, own.ends - origin), (rows, own.rows[1:] + total)):
            all_.append(more)
        total += len(own.starts)
    rows = np.concatenate(rows)
    edge, named = _hits(np.concatenate([*symbols, [GAP]]), np.concatenate([*places, [total]]).astype(np.int64),
                        total, rows, phrases)
    names = pa.array(phrases.names, pa.string()).take(pa.array(named[:, 1]))
    bounds = np.searchsorted(named[:, 0], np.arange(len(rows)))
    item_ids = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), names)
    if not first:
        before = batch.column("spans")
        own = np.repeat(rows[:-1], before.value_lengths().to_numpy() // 2)
        known = before.flatten().to_numpy().reshape(-1, 2) + own[:, None]
        edge += np.bincount(known[:, 0], minlength=total + 1) - np.bincount(known[:, 1], minlength=total + 1)
        item_ids = pa.array([sorted({*a, *b}) for a, b in zip(item_ids.to_pylist(), batch.column("item_ids").to_pylist())],
                            item_ids.type)
    hit = np.cumsum(edge)[:total] > 0
    opening, end = _stretches(hit, rows)
    lists = (2 * np.searchsorted(opening, rows)).astype(np.int32)
    if last:
        starts, ends = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (starts, ends))
        opening, end = starts[opening], ends[end - 1]
    else:
        own = np.repeat(rows[:-1], np.diff(lists) // 2)
        opening, end = opening - own, end - own
    spans = pa.array(np.stack([opening, end], axis=1).ravel().astype(np.int32))
    return [pa.array(np.diff(rows)), pa.array(np.diff(np.r_[0, np.cumsum(hit)][rows])), item_ids,
            pa.ListArray.from_arrays(pa.array(lists), spans)]


def _hits(symbols: np.ndarray, places: np.ndarray, total: int, rows: np.ndarray, phrases: Phrases):
    """Changes in the number of phrases over each word, and the (row, item) pairs of the phrases found."""
    index = ShardIndex(symbols)
    edge, named = np.zeros(total + 1, np.int64), [np.empty((0, 2), np.int64)]
    for length, (patterns, bounds, items) in phrases.by_length.items():
        low, high = index.search(patterns)
        count = high - low
        word = places[index.locate(ranges(low, count))]
        edge += np.bincount(word, minlength=total + 1) - np.bincount(word + length, minlength=total + 1)
        pattern = np.repeat(np.arange(len(patterns)), count)
        row = np.searchsorted(rows, word, "right") - 1
        pairs = np.unique(row * len(patterns) + pattern)
        row, pattern = pairs // len(patterns), pairs % len(patterns)
        owners = np.diff(bounds)[pattern]
        named.append(np.stack([np.repeat(row, owners), items[ranges(bounds[pattern], owners)]], axis=1))
    named = np.unique(np.concatenate(named), axis=0)
    return edge, named[named[:, 1] >= 0]


def _stretches(hit: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of hit words; a stretch ends with its text."""
    first, last = hit.copy(), hit.copy()
    first[1:] &= ~hit[:-1]
    last[:-1] &= ~hit[1:]
    filled = rows[:-1] < rows[1:]
    opening, closing = rows[:-1][filled], rows[1:][filled] - 1
    first[opening], last[closing] = hit[opening], hit[closing]
    return np.flatnonzero(first), np.flatnonzero(last) + 1
