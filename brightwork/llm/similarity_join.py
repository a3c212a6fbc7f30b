"""Groups of documents with nearly the same word n-grams, found exactly.

A document is the set of its n-grams' fingerprints in ascending order, which is one
order for the whole corpus.  Two sets that are similar enough differ in few elements, so
of sufficiently many stretches of that order at least one holds the same elements in
both.  These stretches only decide which sets meet: sets that share one go to the same
group as the smallest set that shares it.  Similar sets share several, so a set that has
fewer of them in common with all others together, say from one passage that many documents
quote, goes nowhere.  Each group then stores its sets in a prefix tree and searches it
(:mod:`brightwork.llm.set_trie`).

Equal sets are one set throughout, and a group reports a link to one member for each
set at most, so neither copies nor near copies are ever paired with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwork.llm.blocks import Layout, exchange, mix, partition_count, same_as_last, spread, spread_ids
from brightwork.llm.components import connected_components
from brightwork.llm.ngrams import (FOLDED_SYMBOLS, NOT_SPACE, Texts, fingerprints, ranges, texts, window_starts,
                                   word_fingerprints, words)
from brightwork.llm.set_trie import linked_groups
from brightwork.session import work_dir

#: Sets of up to a quarter more elements are cut at the same places.
LEVELS = np.unique((1.25 ** np.arange(150)).astype(np.int64))
#: Sets compared in one task; larger groups are dealt out in pairs of blocks of this size.
GROUP_SETS = 20_000

SHARED = Layout(key="u8", doc="i8")
GROUPS = Layout(doc="i8", leader="i8", times="i4")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent`` or more, directly or through others.

    A document's set holds its distinct ``size``-word n-grams, or its whole sequence of
    words if there are fewer; words lie between ASCII white space and A-Z count as a-z.
    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns a row
    for every document: ``doc_id, n_shingles, component_id``, the last being the smallest
    ``doc_id`` of the group.  A document without words is alone.  Rows that share a
    ``doc_id`` count as linked; rows without a ``doc_id`` are left out.
    """
    spark = documents.sparkSession
    n = partition_count(spark)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    folder = work_dir(spark, "shingle-sets")
    documents.mapInArrow(lambda batches: _describe(batches, size, percent),
                         "doc_id bigint, n_shingles bigint, whole bigint, least bigint").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    first = sets.where("n_shingles > 0").groupBy("whole").agg(F.min("doc_id").alias("first"), F.min("least").alias("least"))

    shared = exchange(documents.mapInArrow(lambda batches: _parts(batches, size, percent, n), SHARED.schema), n,
                      lambda batches: _leaders(batches, n), GROUPS.schema)
    meeting = exchange(shared, n, _meeting, "whole bigint, leaders array<bigint>, shared bigint")
    meeting.join(first, "whole").where("shared >= least").select(
        F.col("first").alias("doc_id"), F.explode("leaders").alias("leader")).write.parquet(f"{folder}/members")
    links = connected_components(_links(documents, spark.read.parquet(f"{folder}/members"), size, percent))

    return (sets.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("whole")).alias("whole"))
            .join(first.select("whole", "first"), "whole", "left").withColumn("node", F.coalesce("first", "doc_id"))
            .join(links, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))


def shingle_sets(some: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in ascending order, joined, and where each text's begin."""
    own = words(some, NOT_SPACE)
    keys = word_fingerprints(some, own, FOLDED_SYMBOLS)
    starts = window_starts(own.rows, size)
    counts = np.diff(own.rows)
    short = np.flatnonzero((counts > 0) & (counts < size))
    found = fingerprints(keys, np.r_[starts, own.rows[short]], np.r_[starts + size, own.rows[short + 1]])
    rows = np.r_[np.searchsorted(own.rows, starts, "right") - 1, short]
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = ~(same_as_last(found) & same_as_last(rows))
    return found[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


def _describe(batches, size: int, percent: int):
    for batch in batches:
        for some in texts(batch.column("text")):
            elements, bounds = shingle_sets(some, size)
            whole = fingerprints(elements, bounds[:-1], bounds[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(some.first_row, len(bounds) - 1), pa.array(np.diff(bounds)),
                 pa.array(whole.view(np.int64)), pa.array(_shared_parts(elements, bounds, percent)[2])],
                ["doc_id", "n_shingles", "whole", "least"])


def _shared_parts(elements: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys that similar, unequal sets have in common, with their rows, and how many of them each set shares at least.

    For sets of x and y elements that are similar enough, at most ``(x + y) * (100 - percent)
    / (100 + percent)`` elements are in one only, and each spoils one part at most.  The range
    of fingerprints is cut into so many parts more, by the size that the larger set can have at
    most, that some equal parts are left even if all parts that a set has no element in are
    equal.  Sets with yet more such parts also share one of their first elements.
    """
    sizes = np.diff(bounds)
    level = np.searchsorted(LEVELS, sizes, "right") - 1
    above = np.searchsorted(LEVELS, sizes * 100 // percent, "right") - 1
    rows = np.flatnonzero(sizes > 0)
    wider = rows[above[rows] > level[rows]]
    # A larger partner may be cut by the next level's size, or by any up to the largest partner's.
    steps = above[wider] - level[wider]
    scheme_rows = np.r_[rows, np.repeat(wider, steps)]
    scheme = np.r_[level[rows], ranges(level[wider] + 1, steps)]
    spoiled = 2 * (LEVELS[scheme + 1] - 1) * (100 - percent) // (100 + percent)
    # Where no element may differ, only equal sets are similar.
    scheme_rows, spoiled = scheme_rows[spoiled > 0], spoiled[spoiled > 0]
    spare = spoiled // 4 + 1
    parts = spoiled + spare + 1
    count = sizes[scheme_rows]
    chosen = elements[ranges(bounds[scheme_rows], count)]
    first_part = np.cumsum(parts) - parts
    part = ((chosen >> np.uint64(32)) * np.repeat(parts, count).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    held = np.bincount(part + np.repeat(first_part, count), minlength=int(parts.sum()))
    ends = np.cumsum(held)
    row = np.repeat(scheme_rows, parts)
    filled = held > 0
    keys = fingerprints(chosen, (ends - held)[filled], ends[filled])
    left = spare + 1 - (np.add.reduceat((~filled).astype(np.int64), first_part) if len(parts) else 0)
    least = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(least, scheme_rows, np.maximum(left, 1))
    own = np.unique(scheme_rows[left < 1])
    first = sizes[own] - (percent * sizes[own] + 99) // 100 + 1
    return np.r_[row[filled], np.repeat(own, first)], np.r_[keys, mix(elements[ranges(bounds[own], first)])], least


def _parts(batches, size: int, percent: int, n: int):
    for batch in batches:
        for some in texts(batch.column("text")):
            elements, bounds = shingle_sets(some, size)
            row, key, _ = _shared_parts(elements, bounds, percent)
            whole = fingerprints(elements, bounds[:-1], bounds[1:]).view(np.int64)[row]
            # A set's keys stay together, so that its number is repeated and takes little room.
            order = np.lexsort((key, whole))
            order = order[~(same_as_last(key[order]) & same_as_last(whole[order]))]
            yield SHARED.pack(spread(key[order], n), key=key[order], doc=whole[order])


def _leaders(batches, n: int):
    """For each set that shares parts with others, the smallest set that has each, and how many parts that is."""
    sent = yield from SHARED.gather(batches)
    order = np.lexsort((sent["doc"], sent["key"]))
    key, whole = sent["key"][order], sent["doc"][order]
    new = ~(same_as_last(key) & same_as_last(whole))
    key, whole = key[new], whole[new]
    first = np.flatnonzero(~same_as_last(key))
    members = np.diff(np.r_[first, len(key)])
    shared = np.repeat(members > 1, members)
    whole, leader = whole[shared], np.repeat(whole[first], members)[shared]
    order = np.lexsort((leader, whole))
    whole, leader = whole[order], leader[order]
    first = np.flatnonzero(~(same_as_last(whole) & same_as_last(leader)))
    yield GROUPS.pack(spread_ids(whole[first], n), doc=whole[first], leader=leader[first],
                      times=np.diff(np.r_[first, len(whole)]))


def _meeting(batches):
    """All leaders of each set, and how many parts it shares with any other."""
    found = yield from GROUPS.gather(batches)
    order = np.lexsort((found["leader"], found["doc"]))
    whole, leader, times = (found[name][order] for name in ("doc", "leader", "times"))
    first = np.flatnonzero(~same_as_last(whole))
    shared = np.add.reduceat(times.astype(np.int64), first) if len(first) else np.empty(0, np.int64)
    new = ~(same_as_last(whole) & same_as_last(leader))
    bounds = np.r_[0, np.cumsum(new)][np.r_[first, len(whole)]]
    lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(leader[new]))
    rows = pa.RecordBatch.from_arrays([pa.array(whole[first]), lists, pa.array(shared)], ["whole", "leaders", "shared"])
    yield from (rows.slice(i, 1000) for i in range(0, len(rows), 1000))


def _links(documents: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links that connect the similar sets of each group, given as ``doc_id, leader``."""
    counts = members.groupBy("leader").count().where("count > 1").select(
        "leader", F.ceil(F.col("count") / GROUP_SETS).alias("blocks"))
    groups = members.join(counts, "leader").groupBy("doc_id").agg(F.collect_list(F.struct("leader", "blocks")).alias("groups"))

    def read_sets(batches):
        for batch in batches:
            for some in texts(batch.column("text")):
                elements, bounds = shingle_sets(some, size)
                rows = range(some.first_row, some.first_row + len(bounds) - 1)
                own = pa.array([elements[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).slice(rows.start, len(rows)) for name in ("doc_id", "groups")] + [own],
                    ["doc_id", "groups", "elements"])

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        found = linked_groups([np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("elements")], percent)
        linked = ids[found] != ids
        return pa.table({"a": ids[linked], "b": ids[found][linked]})

    near = documents.join(groups.hint("shuffle_hash"), "doc_id").mapInArrow(
        read_sets, "doc_id bigint, groups array<struct<leader: bigint, blocks: bigint>>, elements binary")
    return (near.select("doc_id", "elements", F.inline("groups"))
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .groupBy("leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .applyInArrow(compare, "a bigint, b bigint"))
