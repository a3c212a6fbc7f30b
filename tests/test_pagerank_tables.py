"""PageRank on the test dump against an exact brute-force computation."""

from __future__ import annotations

from fractions import Fraction

import pytest

from brightwork.plans import link_queries as lq


def _exact(adj: dict[str, list[str]], rounds: int) -> dict[str, float]:
    alpha = Fraction(15, 100)
    nodes = sorted(adj)
    n = len(nodes)
    ranks = {v: Fraction(1, n) for v in nodes}
    for _ in range(rounds):
        dangling = sum(ranks[v] for v in nodes if not adj[v])
        new = {v: alpha / n + (1 - alpha) * dangling / n for v in nodes}
        for u in nodes:
            for d in adj[u]:
                new[d] += (1 - alpha) * ranks[u] / len(adj[u])
        ranks = new
    return {v: float(r) for v, r in ranks.items()}


def test_ten_rounds_match_exact(spark, mid_dir):
    graph = {r.page: list(r.links) for r in lq.link_graph(spark, mid_dir).collect()}
    want = _exact(graph, 10)
    got = {r.page: r.rank for r in lq.pagerank_ten_rounds(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for page, value in want.items():
        assert got[page] == pytest.approx(value, rel=1e-12, abs=1e-15)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    assert min(got.values()) >= 0.15 / len(got) - 1e-15


def test_resume_equals_ten_rounds(spark, mid_dir):
    ten = {r.page: r.rank for r in lq.pagerank_ten_rounds(spark, mid_dir).collect()}
    resumed = {r.page: r.rank for r in lq.pagerank_resume(spark, mid_dir).collect()}
    assert set(ten) == set(resumed)
    for page in ten:
        assert resumed[page] == pytest.approx(ten[page], abs=1e-15)


def test_top_pages_order(spark, mid_dir):
    top = lq.top_pages(spark, mid_dir).orderBy("position").collect()
    ranks = lq.pagerank_ten_rounds(spark, mid_dir).collect()
    assert len(top) == min(100, len(ranks))
    keys = [(-r.rank, r.page) for r in top]
    assert keys == sorted(keys)
    assert [r.position for r in top] == list(range(1, len(top) + 1))
    from_snapshot = lq.top_pages_from_snapshot(spark, mid_dir).orderBy("position").collect()
    assert [r.page for r in from_snapshot] == [r.page for r in top]


@pytest.fixture(params=["mid_dir", "odd_dir"])
def dump_dir(request):
    return request.getfixturevalue(request.param)


def test_graph_laws(spark, dump_dir):
    mid_dir = dump_dir
    nodes = lq.graph_nodes(spark, mid_dir)
    edges = lq.graph_edges(spark, mid_dir)
    assert nodes.agg({"out_degree": "sum"}).collect()[0][0] == edges.count()
    assert edges.distinct().count() == edges.count()
    assert edges.where("src = dst").count() == 0
    assert lq.node_count(spark, mid_dir).collect()[0].n == nodes.count()
    complete = lq.complete_mass(spark, mid_dir)
    assert complete.count() == nodes.count()
    total_share = lq.rank_contributions(spark, mid_dir).agg({"share": "sum"}).collect()[0][0]
    dangling = lq.dangling_mass(spark, mid_dir).collect()[0].mass
    assert total_share == pytest.approx(1 - dangling, abs=1e-12)


def test_rejects_account_for_every_unused_line(spark, dump_dir):
    mid_dir = dump_dir
    total = spark.read.parquet(f"{mid_dir}/page_dump.parquet").count()
    used = lq.page_hrefs(spark, mid_dir).count()
    rejected = lq.dump_rejects(spark, mid_dir).count()
    assert used + rejected == total
