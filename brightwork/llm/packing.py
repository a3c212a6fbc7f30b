"""Packing of tokenised documents into as few training sequences as possible.

How well documents fit together depends on their lengths alone, and there are only as many
lengths as a sequence has places.  Spark counts the pieces of each length; the plan says how many
sequences hold which lengths, so it is as small for a large corpus as for a small one.

A sequence begins with the longest piece that is left.  Its gap is looked up among the lengths
left, then among the sums of two and of three of them; the longest fitting piece goes in only
where no such sum fills the gap exactly, and the rest is looked up again.  A combination is used as
often as its lengths last.  Pieces then take the places for their length in the order of a number
that is counted up in parts, so no length, however frequent, is numbered in one task.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.llm.word_tokens import word_tokenizer
from brightwork.session import work_dir

#: Pieces of one length that one task numbers.
NUMBERED_PIECES = 100_000


class Plan(NamedTuple):
    """Places for pieces; each row is a length in a combination of lengths, by length and ``first``.

    The pieces of ``length`` from number ``first`` on fill ``each`` neighbouring places a sequence,
    from ``offset`` on, in sequences from ``sequence`` on.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequence: np.ndarray

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its number among those of its length."""
        size = int(self.first.max(initial=0)) + 1
        row = np.searchsorted(self.length * size + self.first, length * size + np.minimum(number, size - 1), "right") - 1
        above = number - self.first[row]
        return self.sequence[row] + above // self.each[row], self.offset[row] + above % self.each[row] * length


class Sums:
    """How many pieces of each length are left, and which lengths fill a gap together."""

    def __init__(self, counts: np.ndarray):
        #: ``left[n]`` pieces of length n.
        self.left = np.array(counts, np.int64)
        some = (self.left > 0).astype(float)
        #: Sums of two lengths; one that cannot be made any more is taken out when it is looked up.
        self.pairs = np.convolve(some, some)[:len(some)] > 0.5

    def longest(self, most: int) -> int:
        """The longest piece of at most that length, or 0."""
        found = np.flatnonzero(self.left[1:most + 1])
        return int(found[-1]) + 1 if len(found) else 0

    def pair(self, total: int) -> tuple[int, ...]:
        if total < 2 or not self.pairs[total]:
            return ()
        longer = np.arange((total + 1) // 2, total)
        fits = (self.left[longer] > 0) & (self.left[total - longer] > (2 * longer == total))
        if not fits.any():
            self.pairs[total] = False
            return ()
        longer = int(longer[fits][-1])
        return longer, total - longer

    def filling(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths with that sum, as long ones as possible, or none."""
        if self.left[gap] > 0:
            return (gap,)
        found = self.pair(gap)
        if found:
            return found
        for longest in np.flatnonzero((self.left[1:gap] > 0) & self.pairs[gap - 1:0:-1])[::-1] + 1:
            self.left[longest] -= 1
            found = self.pair(gap - int(longest))
            self.left[longest] += 1
            if found:
                return int(longest), *found
        return ()


def plan_sequences(counts: np.ndarray) -> Plan:
    """Places for ``counts[n]`` pieces of each length n; the last length is that of a sequence."""
    capacity, sums = len(counts) - 1, Sums(counts)
    used, rows, sequence = np.zeros(len(counts), np.int64), [], 0
    while longest := sums.longest(capacity):
        chosen, gap = [], capacity
        while longest:
            chosen.append(longest)
            sums.left[longest] -= 1
            gap -= longest
            found = sums.filling(gap) if gap else ()
            for length in found:
                sums.left[length] -= 1
            chosen += found
            longest = 0 if found else sums.longest(gap)
        lengths, each = np.unique(chosen, return_counts=True)
        more = int((sums.left[lengths] // each).min())
        sums.left[lengths] -= more * each
        offset = 0
        for length, times in zip(lengths.tolist(), each.tolist()):
            rows.append((length, used[length], times, offset, sequence))
            used[length] += times * (more + 1)
            offset += length * times
        sequence += more + 1
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack_documents(documents: DataFrame, path: str, capacity: int = 4096, end: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Token ids of ``documents(doc_id, text)``, ended by the id ``end``, in sequences of at most ``capacity`` ids.

    ``path`` is a word-level tokenizer file (:mod:`brightwork.llm.word_tokens`).  Only documents
    that are longer than a sequence are cut, into full sequences and a last, shorter piece.  Returns
    a row for each piece: ``doc_id, piece`` (from 0) ``, start`` (ids of its document before it)
    ``, length, ids_crc32`` (of the ids as little-endian 32-bit numbers) ``, sequence_id`` (from 0) ``,
    offset`` (ids before it in its sequence), and the ``ids`` themselves if asked for.  Pieces fill a
    sequence without gaps.

    A null or empty text has the end id only.  Rows that share a ``doc_id``, or have none, are
    documents of their own.  Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    folder = work_dir(spark, "token-pieces")
    found = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _pieces(batches, tokenizer.value, capacity, end),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>")
    (found if with_ids else found.drop("ids")).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        counts[length] = count
    plan = spark.sparkContext.broadcast(plan_sequences(counts))

    def place(batches):
        for batch in batches:
            length, number = (batch.column(name).to_numpy() for name in ("length", "number"))
            sequence, offset = plan.value.place(length, number)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    numbered = _numbered(pieces, -(-int(counts.max()) // NUMBERED_PIECES)).select(*pieces.columns, "number")
    return numbered.mapInArrow(place, ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in pieces.schema)
                               + ", sequence_id bigint, offset bigint")


def _numbered(pieces: DataFrame, parts: int) -> DataFrame:
    """``pieces`` with a ``number`` from 0 on among those of the same length, counted up in ``parts``."""
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(parts, 1)))
    pieces = pieces.withColumn("part", part)
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("length").orderBy("part")) - F.col("size")
    starts = sizes.select("length", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    return pieces.withColumn("place", place).join(starts, ["length", "part"]).withColumn(
        "number", F.col("before") + F.col("place") - 1)


def _pieces(batches, described: str, capacity: int, end: int):
    tokenizer = word_tokenizer(described)
    for batch in batches:
        for first, ids, bounds in tokenizer.encode(batch.column("text")):
            rows = len(bounds) - 1
            ids, bounds = np.insert(ids, bounds[1:], end).astype("<i4"), bounds + np.arange(rows + 1)
            count = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(rows), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            starts = np.r_[bounds[row] + piece * capacity, len(ids)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, rows).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(piece * capacity), pa.array(np.diff(starts)),
                 pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
