"""Nearest neighbours by inner product, through hashing along random lines.

A hash function measures vectors along a random line and cuts it into slots; some such
functions together name a bucket.  Neighbours often fall into a slot next to the query's,
so a query also visits the buckets around its own, those first that a neighbour is most
likely to be in: the ones whose slots begin nearest to the query.  All candidates that a
query meets in its buckets are compared by their exact inner product, inside the task that
holds the bucket; only the best of each bucket leave it.

The largest inner product is the smallest distance once every vector has one more
coordinate that brings it to the length of the longest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.llm.blocks import mix
from brightwork.session import cut_lineage

#: Vectors of one bucket that are compared in one task; larger buckets are dealt out in blocks.
BLOCK_VECTORS = 10_000


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, lines: int = 3,
                       slot: float = 1.2, probes: int = 18, seed: int = 1) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, nearest first, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding`` (an array of numbers, all of one length).
    Returns ``query_id, rank`` (from 1) ``, vec_id, score``.  A vector is never its own
    neighbour.  Rows that are null, zero or not finite in any component, or have no
    ``vec_id``, take no part; rows that share a ``vec_id`` count once.

    Each of ``tables`` indexes hashes along ``lines`` random lines, in slots of ``slot``
    times the longest vector's length; a query visits ``probes`` buckets of each.  The few
    queries that meet fewer than ``k`` vectors there are compared with all of them.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    known = vectors.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"),
                        F.max(F.size("embedding")).alias("size")).first()
    longest, size = known.longest or 1.0, known.size or 1
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((tables, lines, size + 1)) / slot
    offsets = rng.random((tables, lines))

    def place(own: np.ndarray, extra: np.ndarray) -> np.ndarray:
        """Position on each line of each table, in slots."""
        return np.einsum("tld,nd->tnl", directions, np.column_stack([own, extra])) + offsets[:, None, :]

    def index(batches):
        for batch in batches:
            own = _matrix(batch, size) / longest
            at = np.floor(place(own, np.sqrt(np.maximum(0, 1 - (own * own).sum(axis=1)))))
            yield from _rows(batch, _buckets(at))

    # Steps to the buckets around a query's own; its position decides in which order they are visited.
    reach = range(-3, 4)
    steps = np.stack(np.meshgrid(*[reach] * lines, indexing="ij"), axis=-1).reshape(-1, lines)

    def visit(batches):
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                own = _matrix(part, size)
                at = place(own / np.sqrt((own * own).sum(axis=1, keepdims=True)), np.zeros(len(own)))
                inside = (at - np.floor(at))[:, :, None, :]
                away = np.where(steps > 0, steps - inside, np.where(steps < 0, inside - steps - 1, 0))
                order = np.argsort((away ** 2).sum(axis=3), axis=2, kind="stable")[:, :, :probes]
                for number in range(order.shape[2]):
                    yield from _rows(part, _buckets(np.floor(at) + steps[order[:, :, number]]))

    schema = "tbl int, bucket bigint, vec_id bigint, vector binary"
    found = cut_lineage(_compare(queries.mapInArrow(visit, schema), vectors.mapInArrow(index, schema), k))
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    # One bucket that holds everything.
    everything = lambda rows: rows.mapInArrow(lambda batches: (
        x for batch in batches for x in _rows(batch, np.zeros((1, len(batch)), np.int64))), schema)
    short = cut_lineage(queries.join(served, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    return found.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").union(
        _compare(everything(short), everything(vectors), k))


def _compare(asked: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the stored vectors that share a bucket with each query."""
    key = ["tbl", "bucket", "block"]
    blocks = stored.groupBy("tbl", "bucket").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    stored = stored.join(blocks, ["tbl", "bucket"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    asked = asked.join(blocks, ["tbl", "bucket"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    found = asked.select(*key, "vec_id", "vector").groupBy(key).cogroup(
        stored.select(*key, "vec_id", "vector").groupBy(key)).applyInArrow(
        lambda a, b: _best(a, b, k), "query_id bigint, vec_id bigint, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _usable(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("embedding").flatten().to_numpy().reshape(len(batch), size)


def _buckets(slots: np.ndarray) -> np.ndarray:
    """One number for the slots on all lines, by table and row."""
    found = np.zeros(slots.shape[:2], np.uint64)
    for line in np.moveaxis(slots.astype(np.int64), 2, 0):
        found = mix(found + line.view(np.uint64) + np.uint64(1))
    return found.view(np.int64)


def _rows(batch: pa.RecordBatch, buckets: np.ndarray):
    data = [x.values.to_numpy().tobytes() for x in batch.column("embedding")]
    for number, bucket in enumerate(buckets):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(batch), number, np.int32)), pa.array(bucket), batch.column("vec_id"),
             pa.array(data, pa.binary())], ["tbl", "bucket", "vec_id", "vector"])


def _best(asked: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The bucket's nearest vectors for each query that visits it."""
    queries, query_ids = _vectors(asked), asked.column("vec_id").to_numpy()
    ids, first = np.unique(stored.column("vec_id").to_numpy(), return_index=True)
    rows = _vectors(stored)[first]
    found = []
    for i in range(0, len(queries) if len(rows) else 0, 256):
        scores = queries[i:i + 256] @ rows.T
        scores[query_ids[i:i + 256, None] == ids] = -np.inf
        least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        # A product of matrices may round equal vectors differently, so those near the limit are computed again.
        query, row = np.nonzero((scores >= least[:, None] - 1e-9 * np.maximum(1, np.abs(least[:, None]))) & (scores > -np.inf))
        exact = (queries[i + query] * rows[row]).sum(axis=1)
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query_ids[i + query[kept]], ids[row[kept]], exact[kept]))
    query, row, score = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0))
    return pa.table({"query_id": query, "vec_id": row, "score": score})


def _vectors(rows: pa.Table) -> np.ndarray:
    data = b"".join(rows.column("vector").to_pylist())
    return np.frombuffer(data).reshape(len(rows), -1) if len(rows) else np.empty((0, 1))
