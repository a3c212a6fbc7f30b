"""Hard negatives: for an anchor and a positive, the nearest vectors of other labels that are not nearer than the positive.

Vectors are dealt out in blocks, and every anchor visits all blocks.  A block lists its vectors
by dimension, strongest dimension first.  A vector's last dimensions are left out of the lists as
far as their length alone cannot reach the score that is asked for.  A search adds up what the
listed dimensions give, drops a vector as soon as the lengths of the rest cannot make up for what
is missing, and computes the scores of those that are left.  It first asks for high scores and
lowers them until the anchor's window is full, so most of a block is never looked at in full.

The first pass finds the positives, the second one the negatives just below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.llm.blocks import join_arrays, same_as_last
from brightwork.llm.vectors import matrix, packed, unpacked, usable_vectors
from brightwork.session import cut_lineage

#: Vectors of one block; with the tile below it bounds a task's memory.
BLOCK_VECTORS = 200_000
#: Scores of a block's vectors with some anchors that are held at once.
TILE_SCORES = 4_000_000
#: Dimensions that are listed, added up and bounded together.
STEP = 8
#: Vectors of a block whose scores tell where the search begins.
FIRST_LOOK = 1_000


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and each of its nearest ``positives`` of the same label.

    Both tables have ``vec_id``, ``label`` (a whole number) and ``embedding`` (whole numbers, so
    that scores are exact; a hundred times an inner product must fit in 64 bits); ``anchors`` are rows of
    ``vectors``.  An anchor's positives are the rows of its label with the largest inner product;
    a positive's negatives are the first ``negatives`` rows of other labels that score at most as
    high as it and at least ``percent`` of that.  Ties go to the smaller ``vec_id``.  Returns
    ``anchor_id, positive_id, rank`` (from 1) ``, negative_id, positive_score, negative_score``.

    A positive with a score of zero has only negatives of zero, one below zero has none.  Rows
    without an id or label, with a null vector or component, or of another length than most, take
    no part.  Rows that share a ``vec_id`` count as one, the one that sorts first by label and
    vector.  Other columns are ignored.
    """
    stored, size = usable_vectors(vectors.where(F.col("label").isNotNull()), F.col("label").cast("bigint").alias("label"))
    known = stored.agg(F.count(F.lit(1)), F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding")))).first()
    largest = known[1] or 0
    kind = next(x for x in ("i1", "i2", "i4", "i8") if x == "i8" or largest < np.iinfo(x).max)
    asked, _ = usable_vectors(anchors.where(F.col("label").isNotNull()), F.col("label").cast("bigint").alias("label"))
    asked = asked.where(F.size("embedding") == size)
    blocks = max(stored.sparkSession.sparkContext.defaultParallelism, -(-known[0] // BLOCK_VECTORS))

    pack = lambda rows: rows.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays(
        [x.column("vec_id"), x.column("label"), packed(matrix(x, size).astype(kind))], ["vec_id", "label", "vector"])
        for x in batches), "vec_id bigint, label bigint, vector binary")
    stored = pack(stored)
    asked = pack(asked).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")

    def search(queries: DataFrame, find: Callable) -> DataFrame:
        """What ``find`` returns for every query in every block: ``anchor_id, top, vec_id, score``."""
        own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        rows = stored.select(own.alias("part"), F.lit(False).alias("asks"), "*", F.lit(None).cast("array<bigint>").alias("tops"))
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        rows = rows.union(queries.select(everywhere.alias("part"), F.lit(True), "vec_id", "label", "vector", "tops"))
        # Within a task the block's vectors come first, and the queries pass by.
        rows = rows.repartitionById(blocks, "part").sortWithinPartitions("asks")
        return rows.mapInArrow(lambda batches: _visit(batches, kind, size, find), "anchor_id bigint, top bigint, vec_id bigint, score bigint")

    near = search(asked.withColumn("tops", F.array().cast("array<bigint>")), lambda *x: _positives(*x, positives))
    near = cut_lineage(_first(near, positives, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"),
                                                                  F.col("score").alias("top")))
    tops = near.where("top >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_set("top")).alias("tops"))
    windows = asked.join(tops.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = search(windows, lambda *x: _negatives(*x, negatives, percent))
    return near.join(_first(found, negatives, "anchor_id", "top"), ["anchor_id", "top"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("top").alias("positive_score"),
        F.col("score").alias("negative_score"))


def _first(found: DataFrame, count: int, *key: str) -> DataFrame:
    order = Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


class Block:
    """Some vectors, listed by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        scaled = rows.astype(np.float64)
        self.longest = float(np.sqrt((scaled ** 2).sum(axis=1)).max(initial=0)) or 1.0
        scaled /= self.longest
        self.order = np.argsort(-(scaled ** 2).sum(axis=0), kind="stable")
        scaled = scaled[:, self.order]
        #: The dimensions in steps, and each vector's length from each step on.
        self.steps = range(0, rows.shape[1], STEP)
        self.rest = np.column_stack([np.sqrt((scaled[:, at:] ** 2).sum(axis=1)) for at in self.steps] + [np.zeros(len(rows))])
        self.lists = [np.ascontiguousarray(scaled[:, at:at + STEP].T, dtype=np.float32) for at in self.steps]

    def reaching(self, queries: np.ndarray, least: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries and vectors, of those ``wanted``, whose score is ``least`` or more, with it."""
        lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
        lengths[lengths == 0] = 1
        scaled = (queries / lengths[:, None])[:, self.order]
        rest = np.column_stack([np.sqrt((scaled[:, at:] ** 2).sum(axis=1)) for at in self.steps] + [np.zeros(len(queries))])
        # Scores of unit queries with vectors of at most unit length; rounding takes no vector out.
        least_scaled = least / lengths / self.longest - 1e-5
        lowest, scores = least_scaled.min(), np.zeros((len(queries), len(self.ids)), np.float32)
        left = np.full(len(self.ids), len(self.steps))
        for number, at in enumerate(self.steps):
            listed = self.rest[:, number] >= lowest
            left[~listed] = np.minimum(left[~listed], number)
            part = scaled[:, at:at + STEP].astype(np.float32)
            if listed.all():
                scores += part @ self.lists[number]
            elif listed.any():
                scores[:, listed] += part @ self.lists[number][:, listed]
        covered = self.rest[np.arange(len(left)), left]
        query, row = np.nonzero((scores + rest[:, left] * covered >= least_scaled[:, None]) & wanted)
        found = []
        for i in range(0, len(query), 100_000):
            some = slice(i, i + 100_000)
            exact = np.einsum("ij,ij->i", queries[query[some]], self.rows[row[some]], dtype=np.int64)
            kept = exact >= least[query[some]]
            found.append((query[some][kept], row[some][kept], exact[kept]))
        return tuple(join_arrays(found, "i8", "i8", "i8"))


def _positives(block: Block, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, tops: list, count: int):
    wanted = (labels[:, None] == block.labels) & (ids[:, None] != block.ids)
    look = np.where(wanted[:, :FIRST_LOOK], queries.astype(float) @ block.rows[:FIRST_LOOK].T.astype(float), -np.inf)
    look = -np.sort(-look, axis=1)
    # First as high as the best at a glance, then as its fifth, which is sure to be enough, then anything.
    limits = [look[:, 0], look[:, count - 1] if look.shape[1] >= count else np.full(len(ids), -np.inf), np.full(len(ids), -np.inf)]
    open_ = np.arange(len(ids))
    for number, limit in enumerate(limits):
        query, row, score = block.reaching(queries[open_], limit[open_], wanted[open_])
        full = np.bincount(query, minlength=len(open_)) >= count
        done = full | (number == len(limits) - 1) | (limit[open_] == -np.inf)
        kept = done[query]
        yield _best(open_[query[kept]], np.zeros(kept.sum(), np.int64), block.ids[row[kept]], score[kept], count)
        open_ = open_[~done]
        if not len(open_):
            return


def _negatives(block: Block, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, tops: list, count: int, percent: int):
    wanted = labels[:, None] != block.labels
    # Windows of an anchor overlap, so it asks for all of them at once, down to the lowest one's end.
    lowest = np.array([x[0] for x in tops])
    ends, open_ = -(-percent * lowest // 100), np.arange(len(ids))
    for limit in (np.maximum(ends, lowest - (lowest - ends) // 4), ends):
        query, row, score = block.reaching(queries[open_], limit[open_], wanted[open_])
        order = np.argsort(query, kind="stable")
        query, row, score = query[order], row[order], score[order]
        bounds, left = np.searchsorted(query, np.arange(len(open_) + 1)), []
        found = []
        for number, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = open_[number]
            inside = [np.flatnonzero((score[a:b] <= top) & (100 * score[a:b] >= percent * top)) + a for top in tops[own]]
            if limit[own] > ends[own] and any(len(x) < count for x in inside):
                left.append(own)
                continue
            found += [(np.full(len(x), own), np.full(len(x), top), block.ids[row[x]], score[x]) for top, x in zip(tops[own], inside)]
        yield _best(*join_arrays(found, "i8", "i8", "i8", "i8"), count)
        open_ = np.array(left, np.int64)
        if not len(open_):
            return


def _best(query: np.ndarray, top: np.ndarray, ids: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The first ``count`` of each query and window."""
    order = np.lexsort((ids, -score, top, query))
    query, top, ids, score = query[order], top[order], ids[order], score[order]
    first = np.flatnonzero(~(same_as_last(query) & same_as_last(top)))
    place = np.arange(len(query)) - np.repeat(first, np.diff(np.r_[first, len(query)]))
    return tuple(x[place < count] for x in (query, top, ids, score))


def _visit(batches: Iterator[pa.RecordBatch], kind: str, size: int, find: Callable) -> Iterator[pa.RecordBatch]:
    """Build the block from the rows that come first, and let the others search it."""
    parts, block = [], None
    for batch in batches:
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        stored, queries = batch.slice(0, int(len(asks) - asks.sum())), batch.slice(int(len(asks) - asks.sum()))
        if len(stored):
            parts.append(_numbers(stored, kind, size))
        if not len(queries):
            continue
        if block is None:
            block = Block(*_once(*(np.concatenate(x) for x in zip(*parts)))) if parts else False
            parts.clear()
        if not block:
            return
        ids, labels, rows = _numbers(queries, kind, size)
        tops = queries.column("tops").to_pylist()
        tile = max(1, TILE_SCORES // len(block.ids))
        for i in range(0, len(ids), tile):
            some = slice(i, i + tile)
            for query, top, found, score in find(block, ids[some], labels[some], rows[some].astype(np.int64), tops[some]):
                yield pa.RecordBatch.from_arrays([pa.array(ids[some][query]), pa.array(top), pa.array(found), pa.array(score)],
                                                 ["anchor_id", "top", "vec_id", "score"])


def _numbers(batch: pa.RecordBatch, kind: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), unpacked(batch.column("vector"), kind, size)


def _once(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each id: the first by label and vector bytes."""
    order = np.argsort(ids, kind="stable")
    repeated = np.flatnonzero(same_as_last(ids[order]))
    if len(repeated):
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i], labels[i], rows[i].tobytes())))
    order = order[~same_as_last(ids[order])]
    return ids[order], labels[order], rows[order]
