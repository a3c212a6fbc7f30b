"""Shards: even, complete, numbered without gaps, and with copies together."""

import random
import zlib
from collections import Counter, defaultdict

from brightwork.llm.sharding import balanced_shards


def check(rows, found, shards):
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    texts = defaultdict(list)
    for i, t in rows:
        texts[i].append((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())))
    assert all((r.size, r.text_crc32) in texts[r.doc_id] for r in found)
    counts = Counter(r.shard for r in found)
    sizes = [counts[s] for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    for shard in counts:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(counts[shard]))


def test_copies_share_a_shard(spark):
    rng = random.Random(1)
    rows = [(i, f"text {i}") for i in range(1500)]
    rows += [(2000 + i, f"copy {rng.randrange(120)}") for i in range(400)] + [(3000, None), (3001, None), (3002, ""), (None, "x"), (5, "again")]
    table = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, shard int").repartition(4)
    found = balanced_shards(table, 16).collect()
    check(rows, found, 16)
    text = dict(rows)
    places = defaultdict(set)
    for r in found:
        if r.doc_id is not None and 2000 <= r.doc_id < 3000:
            places[text[r.doc_id]].add(r.shard)
    assert all(len(x) == 1 for x in places.values())


def test_a_group_larger_than_a_shard(spark):
    rows = [(i, "same") for i in range(400)] + [(400 + i, f"text {i}") for i in range(601)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    check(rows, found, 8)
    held = Counter(r.shard for r in found if r.doc_id < 400)
    assert max(held.values()) >= 100


def test_nothing_but_pairs(spark):
    rows = [(i, f"text {i // 2}") for i in range(4000)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 16).collect()
    check(rows, found, 16)
    places = defaultdict(set)
    for r in found:
        places[r.doc_id // 2].add(r.shard)
    assert sum(len(x) > 1 for x in places.values()) <= 40


def test_few_rows(spark):
    rows = [(1, "a"), (2, "a"), (3, None)]
    check(rows, balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 16).collect(), 16)
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
