"""Related pages, clusters and reach against plain searches."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from brightwork.operators import related
from brightwork.plans import link_queries as lq


def graph_tables(spark, edges, alone=()):
    pages = {x for edge in edges for x in edge} | set(alone)
    return (spark.createDataFrame([(p,) for p in sorted(pages)], "page string"),
            spark.createDataFrame(sorted(edges), "src string, dst string"))


def see_also(edges, k=10):
    linkers, targets, common = {}, {}, Counter()
    for src, dst in edges:
        linkers.setdefault(dst, set()).add(src)
        targets.setdefault(src, []).append(dst)
    for own in targets.values():
        common.update(combinations(sorted(own), 2))
    found = {}
    for (a, b), n in common.items():
        score = n / (len(linkers[a]) + len(linkers[b]) - n)
        found.setdefault(a, []).append((-score, b, n))
        found.setdefault(b, []).append((-score, a, n))
    return {(page, place + 1): (other, n, -score) for page, rows in found.items()
            for place, (score, other, n) in enumerate(sorted(rows)[:k])}


def reached(edges, start):
    """Pages by the number of clicks that they take."""
    ahead = {}
    for src, dst in edges:
        ahead.setdefault(src, []).append(dst)
    far, new = {start: 0}, [start]
    while new:
        new = [b for a in new for b in ahead.get(a, []) if b not in far and far.setdefault(b, far[a] + 1)]
    return far


def related_rows(found):
    return {(r.page, r.position): (r.related_page, r.n_common, r.similarity) for r in found.collect()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_related_pages_of_the_dump(spark, folder, request):
    data = request.getfixturevalue(folder)
    edges = [tuple(r) for r in lq.graph_edges(spark, data).collect()]
    assert related_rows(lq.related_pages(spark, data)) == see_also(edges) != {}


def test_a_page_that_links_to_everything(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK_LINKS", 7)
    rng = random.Random(1)
    names = [f"p{i}" for i in range(80)] + ["É", "Z", "a", "~"]
    edges = {("hub", x) for x in names} | {(rng.choice(names), rng.choice(names)) for _ in range(250)}
    edges = {(a, b) for a, b in edges if a != b}
    _, table = graph_tables(spark, edges)
    assert related_rows(related.related_pages(table.repartition(5))) == see_also(edges)
    assert related_rows(related.related_pages(table, k=200)) == see_also(edges, 200)
    assert related.related_pages(table.limit(0)).count() == 0


def test_clusters_and_reach_of_the_dump(spark, mid_dir):
    nodes = {r.page for r in lq.graph_nodes(spark, mid_dir).collect()}
    edges = [tuple(r) for r in lq.graph_edges(spark, mid_dir).collect()]
    far = {page: reached(edges, page) for page in nodes}
    found = {r.page: (r.cluster, r.n_pages) for r in lq.page_clusters(spark, mid_dir).collect()}
    groups = {page: [x for x in far[page] if page in far[x]] for page in nodes}
    assert found == {page: (min(group), len(group)) for page, group in groups.items()}

    counts = {(r.page, r.clicks): r.n_pages for r in lq.page_reach(spark, mid_dir).collect()}
    assert counts.keys() == {(page, n) for page in nodes for n in range(1, 6)}
    for (page, clicks), estimate in counts.items():
        exact = sum(x <= clicks for x in far[page].values())
        assert abs(estimate - exact) <= 0.1 * exact
