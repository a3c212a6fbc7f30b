"""Arrays of numbers exchanged between tasks as packed rows.

An operator that compares every word or byte position of a corpus has far more
positions than documents.  A row each would cost more in row headers than in
data, so a task packs the values it sends to one partition into one row, with a
binary column for each value; Spark partitions, shuffles and recovers these rows
as any others.  ``settled`` rows carry findings that need no comparison any more
and only pass through to the next exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def partition_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all 64 bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def spread(keys: np.ndarray, n: int) -> np.ndarray:
    """Partition of each well-mixed 64-bit key."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)


def spread_ids(ids: np.ndarray, n: int) -> np.ndarray:
    """Partition of each document id."""
    return spread(mix(ids.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), n)


def same_as_last(x: np.ndarray) -> np.ndarray:
    """Which values equal the one before them."""
    same = np.zeros(len(x), bool)
    same[1:] = x[1:] == x[:-1]
    return same


class Layout:
    """Names and number types of the arrays in one kind of packed row."""

    def __init__(self, **types: str):
        self.types = {name: np.dtype(kind) for name, kind in types.items()}
        self.schema = ", ".join(["part int", "settled boolean", *(f"{name} binary" for name in types)])

    def pack(self, part: np.ndarray, settled: bool = False, **arrays: np.ndarray) -> pa.RecordBatch:
        """One row for each partition that gets values; arrays that are left out stay empty."""
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(~same_as_last(part))
        bounds = np.r_[first, len(part)]
        columns = [pa.array(part[first], pa.int32()), pa.array(np.full(len(first), settled))]
        for name, kind in self.types.items():
            given = name in arrays
            values = np.ascontiguousarray(arrays[name][order], dtype=kind) if given else np.empty(0, kind)
            offsets = (bounds * kind.itemsize * given).astype(np.int32)
            columns.append(pa.BinaryArray.from_buffers(
                pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]))
        return pa.RecordBatch.from_arrays(columns, ["part", "settled", *self.types])

    def unpack(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """The arrays of all rows of ``batch``, joined."""
        return {name: _joined(batch.column(name), kind) for name, kind in self.types.items()}

    def gather(self, batches: Iterable[pa.RecordBatch],
               forward: Callable[[dict[str, np.ndarray]], pa.RecordBatch] | None = None
               ) -> Generator[pa.RecordBatch, None, dict[str, np.ndarray]]:
        """Return all unsettled values of a partition, yielding what ``forward`` makes of settled ones."""
        kept: list[dict[str, np.ndarray]] = []
        for batch in batches:
            settled = batch.column("settled")
            if forward and settled.true_count:
                yield forward(self.unpack(batch.filter(settled)))
                batch = batch.filter(pc.invert(settled))
            kept.append(self.unpack(batch))
        return {name: np.concatenate([k[name] for k in kept]) if kept else np.empty(0, kind)
                for name, kind in self.types.items()}


def _joined(column: pa.Array, kind: np.dtype) -> np.ndarray:
    if not len(column):
        return np.empty(0, kind)
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, kind)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].copy().view(kind)


def exchange(sent: DataFrame, n: int, reduce: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str) -> DataFrame:
    """Send packed rows to the partition that each names and run ``reduce`` once there."""
    return sent.repartitionById(n, "part").mapInArrow(reduce, schema)


def join_arrays(found: Iterable[tuple[np.ndarray, ...]], *kinds: str) -> list[np.ndarray]:
    """Join tuples of arrays position by position; ``kinds`` are the types where there are none."""
    joined = [np.concatenate(x) for x in zip(*found)]
    return joined or [np.empty(0, kind) for kind in kinds]


def add_columns(rows: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], schema: str) -> DataFrame:
    """``rows`` with the columns of ``schema`` that ``compute`` makes of each batch; they replace those of the same name."""
    new = StructType.fromDDL(schema)
    kept = [field for field in rows.schema if field.name not in new.names]

    def extend(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(x.name) for x in kept), *compute(batch)],
                                             [*(x.name for x in kept), *new.names])

    return rows.mapInArrow(extend, StructType([*kept, *new]))


#: Places in documents: a document id and an offset (in words or bytes).
PLACES = Layout(doc="i8", pos="u4")


def places(found: dict[str, np.ndarray], n: int) -> pa.RecordBatch:
    """Send places home, to the partition that gathers their document's."""
    return PLACES.pack(spread_ids(found["doc"], n), doc=found["doc"], pos=found["pos"])


def by_document(found: DataFrame, n: int, layout: Layout = PLACES, kind: str = "int") -> DataFrame:
    """Gather packed rows into one row per document: ``doc_id, places``.

    ``places`` is one array of the distinct values, sorted; where the layout has several
    beside ``doc``, they take turns.
    """
    names = [name for name in layout.types if name != "doc"]

    def collect(batches):
        found = yield from layout.gather(batches)
        order = np.lexsort([found[name] for name in reversed(names)] + [found["doc"]])
        doc = found["doc"][order]
        values = np.stack([found[name][order] for name in names], axis=1).astype("i4" if kind == "int" else "i8")
        new = ~same_as_last(doc)
        new[1:] |= (values[1:] != values[:-1]).any(axis=1)
        doc, values = doc[new], values[new]
        first = np.flatnonzero(~same_as_last(doc))
        bounds = np.r_[first, len(doc)] * len(names)
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.ravel()))
        whole = pa.RecordBatch.from_arrays([pa.array(doc[first]), lists], ["doc_id", "places"])
        yield from (whole.slice(i, 1000) for i in range(0, len(whole), 1000))

    return exchange(found, n, collect, f"doc_id bigint, places array<{kind}>")
