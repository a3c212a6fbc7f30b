"""Removal of byte strings that repeat an earlier string of the corpus, by suffix order.

A suffix array of the whole corpus would need all of it in one place.  Equal strings of
``window`` bytes, however, have the same smallest k-gram (by fingerprint) at the same
distance from their starts.  So the corpus is cut into pieces, each holding the strings
that share one smallest k-gram; pieces whose k-gram occurs once are finished, and the
others meet in the partition of their k-gram, aligned on it.

There the pieces are indexed column by column: every round takes one byte of each piece,
from the right, and updates the order of the suffixes that start there, as a
Burrows-Wheeler transform of a collection is built, together with the common prefix of
each with the one before it.  Suffixes that share ``window`` bytes are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwork.llm.blocks import (PLACES, Layout, by_document, exchange, join_arrays, mix, partition_count, places,
                                   same_as_last, spread, spread_ids)
from brightwork.llm.ngrams import SYMBOLS, Texts, covered, fingerprints, texts, window_starts

GRAM = 20
#: Fills the columns outside a piece; this byte never occurs in UTF-8.
OUTSIDE = 0xFF

GRAMS = Layout(key="u4", doc="i8", pos="u4")
#: ``count`` repeated strings that start at ``pos`` and the bytes after it.
RUNS = Layout(doc="i8", pos="u4", count="u4")


def remove_repeated_bytes(documents: DataFrame, window: int = 100) -> DataFrame:
    """Drop every byte inside a string of ``window`` bytes that also starts earlier.

    Earlier is a smaller ``doc_id``, or a smaller start in the same document; strings do
    not cross documents and are judged on the texts as given.  ``documents`` needs
    ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept`` (binary: a cut can fall inside a character), where
    ``n_spans`` counts the removed stretches.  A null text is empty; rows that share a
    ``doc_id`` are judged as one document; rows without a ``doc_id`` are left out.
    """
    if not GRAM < window < 256:
        raise ValueError(f"window must be between {GRAM + 1} and 255 bytes")
    n = partition_count(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    grams = documents.mapInArrow(lambda batches: _grams(batches, window, n), GRAMS.schema)
    shared = by_document(exchange(grams, n, lambda batches: _shared(batches, n), PLACES.schema), n)
    near = documents.join(shared.hint("shuffle_hash"), "doc_id", "left")
    layout = _pieces_layout(window)
    pieces = near.mapInArrow(lambda batches: _pieces(batches, window, n), layout.schema)
    repeats = by_document(exchange(pieces, n, lambda batches: _repeats(batches, window, n), RUNS.schema), n, RUNS)
    return documents.join(repeats.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        lambda batches: _rest(batches, window),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def _pieces_layout(window: int) -> Layout:
    return Layout(doc="i8", pos="u4", before="u1", count="u4", bytes=f"V{2 * window - GRAM}")


def _cut(some: Texts, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one smallest k-gram: first start, count, the k-gram's place and its fingerprint."""
    starts = window_starts(some.bounds, window)
    if not len(starts):
        return (starts,) * 3 + (starts.astype(np.uint64),)
    at = np.arange(len(some.data) - GRAM + 1)
    keys = fingerprints(SYMBOLS[some.data], at, at + GRAM)
    # The place in the low bits makes the leftmost of equal k-grams the smallest.
    least = keys >> np.uint64(31) << np.uint64(31) | at.astype(np.uint64)
    span, width = 1, window - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    chosen = (least[starts] & np.uint64((1 << 31) - 1)).astype(np.int64)
    first = np.flatnonzero(~same_as_last(chosen))
    # Smallest fingerprints are all small: mixed again, they spread over all partitions.
    return starts[first], np.diff(np.r_[first, len(starts)]), chosen[first], mix(keys[chosen[first]])


def _grams(batches, window: int, n: int):
    for batch in batches:
        ids, found = batch.column("doc_id").to_numpy(), []
        for some in texts(batch.column("text")):
            _, _, chosen, keys = _cut(some, window)
            rows = np.searchsorted(some.bounds, chosen, "right") - 1
            found.append((keys, ids[some.first_row + rows], chosen - some.bounds[rows]))
        key, doc, pos = join_arrays(found, "u8", "i8", "i8")
        order = np.argsort(key)
        key, doc, pos = key[order], doc[order], pos[order]
        again = same_as_last(key)
        known = again.copy()
        known[:-1] |= again[1:]
        yield GRAMS.pack(spread_ids(doc[known], n), True, doc=doc[known], pos=pos[known])
        yield GRAMS.pack(spread(key[~again], n), key=key[~again], doc=doc[~again], pos=pos[~again])


def _shared(batches, n: int):
    sent = yield from GRAMS.gather(batches, lambda settled: places(settled, n))
    order = np.argsort(sent["key"])
    again = same_as_last(sent["key"][order])
    again[:-1] |= again[1:]
    yield places({name: values[order[again]] for name, values in sent.items()}, n)


def _pieces(batches, window: int, n: int):
    """The pieces around shared k-grams, each as one row of bytes with the k-gram in the same column."""
    layout, before_gram = _pieces_layout(window), window - GRAM
    width = before_gram + window
    column = np.arange(width)
    for batch in batches:
        near = batch.filter(batch.column("places").is_valid())
        ids = near.column("doc_id").to_numpy()
        for some in texts(near.column("text")):
            first, count, chosen, keys = _cut(some, window)
            shared = near.column("places").slice(some.first_row, len(some.bounds) - 1)
            at = shared.flatten().to_numpy() + np.repeat(some.bounds[:-1], shared.value_lengths().to_numpy())
            wanted = np.isin(chosen, at)
            first, count, chosen, keys = first[wanted], count[wanted], chosen[wanted], keys[wanted]
            rows = np.searchsorted(some.bounds, chosen, "right") - 1
            doc, pos, before = ids[some.first_row + rows], first - some.bounds[rows], chosen - first
            # Of pieces that are the same as a whole, only the earliest has to meet the others.
            whole = fingerprints(SYMBOLS[some.data], first, first + count + window - 1) + before.astype(np.uint64)
            order = np.lexsort((pos, doc, whole))
            later = same_as_last(whole[order])
            known, order = order[later], order[~later]
            yield layout.pack(spread_ids(doc[known], n), True, doc=doc[known], pos=pos[known], count=count[known])
            padded = np.concatenate([np.full(before_gram, OUTSIDE, np.uint8), some.data,
                                     np.full(window, OUTSIDE, np.uint8)])
            rows = np.lib.stride_tricks.sliding_window_view(padded, width)[chosen[order]]
            left = (before_gram - before[order])[:, None]
            rows[(column < left) | (column >= left + count[order][:, None] + window - 1)] = OUTSIDE
            yield layout.pack(spread(keys[order], n), doc=doc[order], pos=pos[order], before=before[order],
                              count=count[order], bytes=rows.view(f"V{width}").ravel())


def _repeats(batches, window: int, n: int):
    runs = lambda x: RUNS.pack(spread_ids(x["doc"], n), doc=x["doc"], pos=x["pos"], count=x["count"])
    sent = yield from _pieces_layout(window).gather(batches, runs)
    if not len(sent["doc"]):
        return
    before_gram = window - GRAM
    order = np.lexsort((sent["pos"] + sent["before"], sent["doc"]))
    sent = {name: values[order] for name, values in sent.items()}
    columns = np.ascontiguousarray(sent["bytes"].view(np.uint8).reshape(len(order), -1).T)
    repeated = repeated_starts(columns, window)[:before_gram + 1]
    # Neighbouring starts of one piece become one run.
    inside = np.zeros((len(order), before_gram + 3), np.int8)
    inside[:, 1:-1] = repeated.T
    step = np.diff(inside, axis=1)
    piece, first = np.nonzero(step == 1)
    _, end = np.nonzero(step == -1)
    pos = sent["pos"][piece].astype(np.int64) + first - (before_gram - sent["before"][piece].astype(np.int64))
    yield runs({"doc": sent["doc"][piece], "pos": pos, "count": end - first})


def repeated_starts(columns: np.ndarray, window: int) -> np.ndarray:
    """For each column and piece, whether an earlier piece has the same ``window`` bytes from that column on.

    ``columns[c, i]`` is byte ``c`` of piece ``i``; pieces are in the order of their places.
    """
    found = np.zeros(columns.shape, bool)
    order = np.arange(columns.shape[1])
    common = np.zeros(len(order) + 1, np.int16)
    for number in range(len(columns) - 1, -1, -1):
        symbols = columns[number][order]
        turn = np.argsort(symbols, kind="stable")
        symbols = symbols[turn]
        same = np.flatnonzero(same_as_last(symbols) & (symbols != OUTSIDE))
        # Two neighbours share their new first byte and what all suffixes between them shared before.
        bounds = np.stack([turn[same - 1] + 1, turn[same] + 1], axis=1).ravel()
        shared = np.minimum.reduceat(common, bounds)[::2] if len(same) else np.empty(0, np.int16)
        common = np.zeros(len(order) + 1, np.int16)
        common[same] = np.minimum(shared + 1, window)
        order = order[turn]
        equal = common[:-1] == window
        if equal.any():
            heads = np.flatnonzero(~equal)
            earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.r_[heads, len(order)]))
            found[number, order[order != earliest]] = True
    return found


def _rest(batches, window: int):
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, runs in zip(batch.column("text"), batch.column("places")):
            own = (text.as_py() or "").encode()
            sizes.append(len(own))
            spans.append(0)
            if runs.is_valid:
                start, count = runs.values.to_numpy().reshape(-1, 2).T
                gone = covered(start, count + window - 1, len(own))
                spans[-1] = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                own = np.frombuffer(own, np.uint8)[~gone].tobytes()
            removed.append(sizes[-1] - len(own))
            kept.append(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
