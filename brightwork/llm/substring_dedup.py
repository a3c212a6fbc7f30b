"""Removal of word passages that repeat an earlier passage of the corpus.

Comparing every window of the corpus with every other would move one fingerprint
per word.  Instead short anchors are taken only where a word's number in its
document, modulo 13, is in a difference cover: for any two words there is a step of
0 to 12 words that takes both to such positions.  Two equal windows of 20 words
therefore share an anchor of 8 words at the same distance from their starts.  Only
windows around anchors that occur twice are extended to their full length and
compared, so all repeated windows are found at under a third of the positions.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwork.llm.blocks import (PLACES, Layout, by_document, exchange, join_arrays, partition_count, places,
                                   same_as_last, spread, spread_ids)
from brightwork.llm.ngrams import (NOT_SPACE, Texts, covered, fingerprints, texts, window_starts,
                                   word_fingerprints, words)

#: Every difference modulo 13 is one between two of these.
PERIOD, COVER = 13, (0, 1, 3, 9)

#: Anchors are only told apart by their partition and 32 more bits: a false match costs a comparison, no more.
ANCHORS = Layout(key="u4", doc="i8", pos="u4")
WINDOWS = Layout(key="u8", doc="i8", pos="u4")


def repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Start of every ``window``-word passage that also starts earlier: ``doc_id, places array<int>``.

    Earlier is a smaller ``doc_id``, or a smaller start in the same document.
    ``places`` count words from 0; documents without repeats have no row.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    n = partition_count(documents.sparkSession)
    anchors = documents.mapInArrow(lambda batches: _anchors(batches, window, n), ANCHORS.schema)
    shared = by_document(exchange(anchors, n, lambda batches: _shared(batches, n), PLACES.schema), n)
    near = documents.join(shared.hint("shuffle_hash"), "doc_id", "left")
    windows = near.mapInArrow(lambda batches: _windows(batches, window, n), WINDOWS.schema)
    return by_document(exchange(windows, n, lambda batches: _later(batches, n), PLACES.schema), n)


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Drop every word inside a passage of ``window`` words that repeats an earlier one.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_words, n_removed, kept_text``, where the kept words are joined by one
    space.  Words are what lies between ASCII white space.  A null text
    has no words; rows that share a ``doc_id`` are judged as one document; rows
    without a ``doc_id`` are left out.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    repeated = repeated_passages(documents, window)

    def rest(batches):
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, places in zip(batch.column("text"), batch.column("places")):
                own = (text.as_py() or "").encode().split()
                sizes.append(len(own))
                if places.is_valid:
                    gone = covered(places.values.to_numpy(), window, len(own))
                    own = list(compress(own, ~gone))
                removed.append(sizes[-1] - len(own))
                kept.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return documents.join(repeated.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        rest, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def _anchors(batches, window: int, n: int):
    length = window - PERIOD + 1
    for batch in batches:
        key, doc, pos = join_arrays((_anchors_of(some, batch, length) for some in texts(batch.column("text"))),
                                    "u8", "i8", "i8")
        order = np.argsort(key)
        key, doc, pos = key[order], doc[order], pos[order]
        # An anchor that a batch has twice is a find already; one of its places is enough to tell the other batches.
        again = same_as_last(key)
        known = again.copy()
        known[:-1] |= again[1:]
        yield ANCHORS.pack(spread_ids(doc[known], n), True, key=key[known], doc=doc[known], pos=pos[known])
        yield ANCHORS.pack(spread(key[~again], n), key=key[~again], doc=doc[~again], pos=pos[~again])


def _anchors_of(some: Texts, batch: pa.RecordBatch, length: int):
    found = words(some, NOT_SPACE)
    starts = window_starts(found.rows, length)
    rows = np.searchsorted(found.rows, starts, "right") - 1
    number = starts - found.rows[rows]
    chosen = np.isin(number % PERIOD, COVER)
    starts, rows, number = starts[chosen], rows[chosen], number[chosen]
    keys = fingerprints(word_fingerprints(some, found), starts, starts + length)
    return keys, batch.column("doc_id").to_numpy()[some.first_row + rows], number


def _shared(batches, n: int):
    sent = yield from ANCHORS.gather(batches, lambda settled: places(settled, n))
    order = np.argsort(sent["key"])
    again = same_as_last(sent["key"][order])
    again[:-1] |= again[1:]
    yield places({name: values[order[again]] for name, values in sent.items()}, n)


def _windows(batches, window: int, n: int):
    """Fingerprints of the full windows around shared anchors."""
    for batch in batches:
        near = batch.filter(batch.column("places").is_valid())
        key, doc, pos = join_arrays((_windows_of(some, near, window) for some in texts(near.column("text"))),
                                    "u8", "i8", "i8")
        order, later = earlier_exists(key, doc, pos)
        key, doc, pos = key[order], doc[order], pos[order]
        yield WINDOWS.pack(spread_ids(doc[later], n), True, key=key[later], doc=doc[later], pos=pos[later])
        yield WINDOWS.pack(spread(key[~later], n), key=key[~later], doc=doc[~later], pos=pos[~later])


def _windows_of(some: Texts, batch: pa.RecordBatch, window: int):
    found = words(some, NOT_SPACE)
    shared = batch.column("places").slice(some.first_row, len(some.bounds) - 1)
    anchors = shared.flatten().to_numpy() + np.repeat(found.rows[:-1], shared.value_lengths().to_numpy())
    starts = window_starts(found.rows, window)
    # A repeated window has a shared anchor at one of its first PERIOD words.
    starts = starts[np.searchsorted(anchors, starts) < np.searchsorted(anchors, starts + PERIOD)]
    rows = np.searchsorted(found.rows, starts, "right") - 1
    keys = fingerprints(word_fingerprints(some, found), starts, starts + window)
    return keys, batch.column("doc_id").to_numpy()[some.first_row + rows], starts - found.rows[rows]


def earlier_exists(key: np.ndarray, doc: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key and place, and which entries, in that order, have an earlier one of the same key."""
    order = np.lexsort((pos, doc, key))
    return order, same_as_last(key[order])


def _later(batches, n: int):
    sent = yield from WINDOWS.gather(batches, lambda settled: places(settled, n))
    order, later = earlier_exists(sent["key"], sent["doc"], sent["pos"])
    yield places({name: values[order[later]] for name, values in sent.items()}, n)
