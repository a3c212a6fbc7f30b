"""Hard negatives against a search through all pairs."""

import numpy as np
import pytest

from brightwork.llm import hard_negatives
from brightwork.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<long>, score double"


def mined(vectors, anchors, **options):
    return sorted(tuple(r) for r in mine_hard_negatives(vectors, anchors, **options).collect())


def brute_force(rows, anchor_ids, percent=80):
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor_id, label, vector in rows:
        if anchor_id not in anchor_ids:
            continue
        scores = sorted((-dot(vector, v), i, own == label) for i, own, v in rows if i != anchor_id)
        for score, positive, _ in [x for x in scores if x[2]][:5]:
            window = [x for x in scores if not x[2] and -percent * score <= -100 * x[0] <= -100 * score][:5]
            found += [(anchor_id, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(window)]
    return sorted(found)


@pytest.mark.parametrize("copies, look, tile", [(1, 1_000, 4_000_000), (40, 3, 500)])
def test_equals_a_search_through_all_pairs(spark, monkeypatch, copies, look, tile):
    monkeypatch.setattr(hard_negatives, "FIRST_LOOK", look)
    monkeypatch.setattr(hard_negatives, "TILE_SCORES", tile)
    rng = np.random.default_rng(5)
    points = rng.normal(0, 40, (900, 20)).astype(int)
    # One vector that many rows have, and a label that few rows have.
    points[:copies] = points[0]
    labels = np.where(rng.random(900) < 0.01, 7, rng.integers(0, 3, 900))
    rows = [(i, int(label), [int(x) for x in v]) for i, (label, v) in enumerate(zip(labels, points))]
    vectors = spark.createDataFrame([(*r, 0.5) for r in rows], SCHEMA)
    anchors = set(range(0, 900, 30)) | {int(x) for x in np.flatnonzero(labels == 7)}
    got = mined(vectors, vectors.where(vectors.vec_id.isin(anchors)))
    assert got == brute_force(rows, anchors) and len(got) > 300


def test_odd_rows(spark):
    rows = [(1, 0, [10, 0]), (2, 0, [10, 1]), (3, 1, [9, 0]), (4, 1, [9, 5]), (5, 1, [7, 0]), (6, None, [9, 0]), (7, 1, None),
            (8, 1, [None, 1]), (None, 1, [9, 0]), (9, 1, [9, 0, 0]), (3, 1, [9, 0]), (3, 2, [8, 0]), (10, 4, [0, 0]), (11, 1, [])]
    vectors = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    usable = [(1, 0, [10, 0]), (2, 0, [10, 1]), (3, 1, [9, 0]), (4, 1, [9, 5]), (5, 1, [7, 0]), (10, 4, [0, 0])]
    assert mined(vectors, vectors) == brute_force(usable, set(range(12)))
    assert mined(vectors.limit(0), vectors) == mined(vectors, vectors.limit(0)) == []


def test_scores_beyond_double_precision(spark):
    # Scores that differ in their last digit only.
    big = 2**28
    rows = [(0, 0, [big, 1]), (1, 0, [big, 2]), (2, 1, [big, 2]), (3, 1, [big, 3]), (4, 1, [big, 1]), (5, 2, [-big, 1])]
    vectors = spark.createDataFrame([(*r, 0.0) for r in rows], SCHEMA)
    assert mined(vectors, vectors) == brute_force(rows, set(range(6)))
