"""Nearest neighbours against all inner products."""

import numpy as np
import pytest

from brightwork.llm import nearest
from brightwork.llm.nearest import nearest_neighbours
from brightwork.plans.tables import table


def exact(ids, rows, query_ids, queries, k):
    out = {}
    for query_id, query in zip(query_ids, queries):
        scores = [(-float((query * row).sum()), int(i)) for i, row in zip(ids, rows) if i != query_id]
        out[int(query_id)] = [i for _, i in sorted(scores)[:k]]
    return out


def lists(found):
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r)
    assert all([r.rank for r in rows] == list(range(1, len(rows) + 1)) for rows in out.values())
    return out


@pytest.mark.parametrize("block", [10_000, 100])
def test_recall_on_the_table(spark, large_dir, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", block)
    vectors = table(spark, large_dir, "embeddings")
    found = lists(nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect())
    data = vectors.orderBy("vec_id").toPandas()
    ids, rows = data.vec_id.to_numpy(), np.array(data.embedding.tolist(), float)
    expected = exact(ids, rows, ids[::20], rows[::20], 20)
    assert found.keys() == expected.keys() and all(len(x) == 20 for x in found.values())
    hits = sum(len({r.vec_id for r in found[q]} & set(expected[q])) for q in expected)
    assert hits / (20 * len(expected)) >= 0.9
    for q, rows_ in found.items():
        for r in rows_:
            assert abs(r.score - float(rows[np.searchsorted(ids, q)] @ rows[np.searchsorted(ids, r.vec_id)])) < 1e-12


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.9, 0.1]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [float("inf"), 1.0]), (9, [-3.0, 0.5]), (None, [1.0, 1.0]), (3, [0.9, 0.1]), (10, [5.0, 1.0])]
    vectors = spark.createDataFrame([(i, x, 1.0) for i, x in rows], "vec_id long, embedding array<float>, score double")
    found = lists(nearest_neighbours(vectors, vectors, k=2).collect())
    assert {q: [r.vec_id for r in x] for q, x in found.items()} == {
        1: [10, 2], 2: [10, 1], 3: [10, 1], 9: [3, 1], 10: [1, 2]}
    everyone = lists(nearest_neighbours(vectors, vectors.where("vec_id = 9"), k=20).collect())
    assert [r.vec_id for r in everyone[9]] == [3, 1, 2, 10]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert nearest_neighbours(vectors, vectors.limit(0)).count() == 0
