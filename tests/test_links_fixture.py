"""Link extraction and PageRank on a hand-made page dump and small graphs."""

from __future__ import annotations

import bz2
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from brightwork.operators import links, pagerank
from brightwork.plans import link_jobs, link_queries

# Invented dump lines covering the parsing rules: case-insensitive container
# and link tags, ' & ' in text, an external DTD with &nbsp;, a malformed
# page, excluded names, links outside the container and a line with no colon.
DUMP = [
    'A:<html><a href="./Z.html"/><div id="bodyContent"><p><a href="../x/B.html">b: 1</a></p>'
    '<a href="./B.html"/><a href="./A.html"/><a href="./%43.html"/></div><a href="./Y.html"/></html>',
    'B:<html><DIV id="BODYCONTENT">x & y<div><A href="./C.html"/></div><a href="./D.html"/>'
    '<a name="top"/></DIV></html>',
    'C:<!DOCTYPE html SYSTEM "x.dtd"><html><div id="bodyContent">&nbsp;<a href="./A.html"/>'
    '<a href="./User~Q.html"/><a href="http://example.com/B.html"/><a href="./B.html#top"/></div></html>',
    'D:<html><div id="bodyContent"><a href="./A.html"/><br></div></html>',
    'E:<html><div id="bodyContent"><a href="./a~b/A.html"/></div></html>',
    'F:<html><p><a href="./A.html"/></p></html>',
    'Talk~A:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    'a line without the delimiter',
]

EXPECTED_ADJ = {"A": ["B", "C"], "B": ["C", "D"], "C": ["A"], "E": ["A"], "F": []}

# Exact ranks of the six-node graph after 1 and 10 rounds (alpha = 0.15).
AFTER_ONE = {"A": 0.355555555556, "B": 0.143055555556, "C": 0.213888888889,
             "D": 0.143055555556, "E": 0.072222222222, "F": 0.072222222222}
AFTER_TEN = {"A": 0.318629068901, "B": 0.185902093592, "C": 0.264936941620,
             "D": 0.129533863981, "E": 0.050499015953, "F": 0.050499015953}


@pytest.fixture
def dump_path(scratch):
    path = f"{scratch}/dump.txt.bz2"
    with bz2.open(path, "wt", encoding="utf-8") as fh:
        fh.write("\n".join(DUMP) + "\n")
    return path


@pytest.fixture
def graph_dir(spark, dump_path, scratch):
    link_jobs.link_graph_job(spark, dump_path, f"{scratch}/links")
    return f"{scratch}/links"


def test_adjacency_and_graph(spark, graph_dir):
    written = spark.read.parquet(f"{graph_dir}/graph")
    adj = {r.page: list(r.links) for r in written.where("parsed").collect()}
    assert adj == EXPECTED_ADJ
    graph = {r.page: list(r.links) for r in written.collect()}
    assert graph == {**EXPECTED_ADJ, "D": []}
    assert [r.page for r in written.where("NOT parsed").collect()] == ["D"]


def test_rejects(spark, graph_dir):
    rejects = {(r.page, r.reason) for r in spark.read.parquet(f"{graph_dir}/rejects").collect()}
    assert rejects == {(None, "no_colon"), ("Talk~A", "excluded_name"), ("D", "malformed")}


def test_graph_views(spark, graph_dir):
    graph = spark.read.parquet(f"{graph_dir}/graph")
    nodes, edges = links.graph_nodes(graph), links.graph_edges(graph)
    assert {r.page for r in links.unlinked_pages(nodes, edges).collect()} == {"E", "F"}
    adjacency = graph.where("parsed")
    dangling = {r.page: r.parsed for r in links.dangling_pages(nodes, adjacency).collect()}
    assert dangling == {"D": False, "F": True}
    assert {r.page: r.parsed for r in links.dangling_pages_of(graph).collect()} == dangling
    assert pagerank.dangling_mass(pagerank.initial_ranks(nodes)).collect()[0].mass == pytest.approx(1 / 3)
    shares = pagerank.contributions(edges, pagerank.initial_ranks(nodes)).agg({"share": "sum"}).collect()
    assert shares[0][0] == pytest.approx(2 / 3)


def _ranks(df):
    return {r.page: r.rank for r in df.collect()}


def test_pagerank_fixture(spark, graph_dir):
    graph = spark.read.parquet(f"{graph_dir}/graph")
    nodes, edges = links.graph_nodes(graph), links.graph_edges(graph)
    one = _ranks(pagerank.pagerank(nodes, edges, 1))
    ten = _ranks(pagerank.pagerank(nodes, edges, 10))
    for page, value in AFTER_ONE.items():
        assert one[page] == pytest.approx(value, abs=1e-12)
    for page, value in AFTER_TEN.items():
        assert ten[page] == pytest.approx(value, abs=1e-12)
    assert sum(ten.values()) == pytest.approx(1.0, abs=1e-12)


def test_top_pages_and_resume(spark, graph_dir, scratch):
    top = link_jobs.rank_job(spark, f"{graph_dir}/graph", f"{scratch}/ten")
    assert [r.page for r in top.orderBy("position").collect()] == ["A", "C", "B", "D", "E", "F"]
    link_jobs.rank_job(spark, f"{graph_dir}/graph", f"{scratch}/five", iterations=5)
    resumed = link_jobs.resume_rank_job(spark, f"{scratch}/five/snapshot", f"{scratch}/resumed")
    assert [r.page for r in resumed.orderBy("position").collect()] == ["A", "C", "B", "D", "E", "F"]
    full = _ranks(spark.read.parquet(f"{scratch}/ten/snapshot"))
    again = _ranks(spark.read.parquet(f"{scratch}/resumed/snapshot"))
    for page in full:
        assert again[page] == pytest.approx(full[page], abs=1e-15)
    lines = {r.value for r in spark.read.text(f"{scratch}/ten/top_tab").collect()}
    assert "E\t0.050499015953" not in lines
    assert any(line.startswith("A\t0.3186290689") for line in lines)


def _brute_force(adj: dict[str, list[str]], rounds: int, alpha=Fraction(15, 100)):
    nodes = set(adj) | {d for ds in adj.values() for d in ds}
    n = len(nodes)
    ranks = {v: Fraction(1, n) for v in nodes}
    for _ in range(rounds):
        dangling = sum(ranks[v] for v in nodes if not adj.get(v))
        new = {v: alpha / n + (1 - alpha) * dangling / n for v in nodes}
        for u, ds in adj.items():
            for d in ds:
                new[d] += (1 - alpha) * ranks[u] / len(ds)
        ranks = new
    return ranks


def test_odd_names_empty_and_edge_cases(spark):
    # Invented names that look like markers or separators are ordinary names.
    adj = {"dummy": ["a, b", "x[1]"], "a, b": ["dummy"], "x[1]": [], "lonely": []}
    graph = spark.createDataFrame(list(adj.items()), "page string, links array<string>")
    got = _ranks(pagerank.pagerank(links.graph_nodes(graph), links.graph_edges(graph), 10))
    want = _brute_force(adj, 10)
    assert set(got) == set(want)
    for page, value in want.items():
        assert got[page] == pytest.approx(float(value), abs=1e-14)

    empty = spark.createDataFrame([], "page string, links array<string>")
    assert pagerank.pagerank(links.graph_nodes(empty), links.graph_edges(empty), 10).count() == 0
    assert pagerank.dangling_mass(pagerank.initial_ranks(links.graph_nodes(empty))).collect()[0].mass == 0.0

    no_edges = spark.createDataFrame([("p", []), ("q", [])], "page string, links array<string>")
    ranks = _ranks(pagerank.pagerank(links.graph_nodes(no_edges), links.graph_edges(no_edges), 10))
    assert ranks == pytest.approx({"p": 0.5, "q": 0.5})

    cycle = spark.createDataFrame([("p", ["q"]), ("q", ["p"])], "page string, links array<string>")
    ranks = _ranks(pagerank.pagerank(links.graph_nodes(cycle), links.graph_edges(cycle), 10))
    assert ranks == pytest.approx({"p": 0.5, "q": 0.5})


def test_repeated_page_lines_merge(spark):
    rows = [(1, "P", ["b", "a"]), (2, "P", ["c", "a"]), (3, "Q", [])]
    page_links = spark.createDataFrame(rows, "line_id bigint, page string, links array<string>")
    merged = {r.page: list(r.links) for r in links.merged_adjacency(page_links).collect()}
    assert merged == {"P": ["a", "b", "c"], "Q": []}


@pytest.mark.parametrize("href,name", [
    ("./Km%C2%B2.html", "Km²"), ("./a+b.html", "a b"), ("./a+100%.html", "a+100%"),
    ("./a%2Fb.html", "b"), ("./a%7Eb.html", ""), ("../../x/y/Page_1.html", "Page_1"),
    ("http://example.com/B.html", ""), ("./B.html#top", ""),
])
def test_link_resolution(spark, href, name):
    df = spark.createDataFrame([(href,)], "h string")
    assert df.select(links.resolve_link(df.h)).collect()[0][0] == name


@pytest.mark.parametrize("html,hrefs", [
    ('<!DOCTYPE html PUBLIC "-//W3C//DTD XHTML 1.0 Strict//EN" "http://example.invalid/x.dtd">'
     '<html><div id="bodyContent">&nbsp;<a href="./A.html"/></div></html>', ["./A.html"]),
    ('<html><div ID="bodyContent"><a href="./A.html"/></div></html>', []),
    ('<html><div id="bodyContent">&nbsp;<a href="./A.html"/></div></html>', None),
    ('<html><div id="bodyContent"><a href="./A&amp;B.html"/><a HREF="./C.html"/></div></html>',
     ["./A&B.html"]),
    ('<html><div id="bodyContent"><div id="bodycontent"><a href="./A.html"/></div></div></html>',
     ["./A.html"]),
    ('<html><div id="bodyContent">x & y</div></html>', []),
    ('<html><div id="bodyContent">x &y</div></html>', None),
    ("", None),
])
def test_container_hrefs(html, hrefs):
    from brightwork.operators.xhtml import container_hrefs

    assert container_hrefs(html) == hrefs


def test_pages_of_a_large_batch_leave_a_few_at_a_time():
    import pyarrow as pa

    from brightwork.operators.xhtml import PAGES_AT_ONCE, parse_batches

    n = 2 * PAGES_AT_ONCE + 1
    pages = pa.RecordBatch.from_pydict({
        "line_id": list(range(n)), "page": [f"P{i}" for i in range(n)],
        "html": [f'<div id="bodyContent">t{i}<a href="{i}"/></div>' if i % 3 else "<p>" for i in range(n)]})
    found = list(parse_batches(iter([pages]), with_text=True))
    assert [len(batch) for batch in found] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    rows = [row for batch in found for row in batch.to_pylist()]
    assert [(r["line_id"], r["page"], r["hrefs"], r["html"]) for r in rows] == [
        (i, f"P{i}", [str(i)], None) if i % 3 else (i, f"P{i}", [], "<p>") for i in range(n)]


def test_adjacency_paths_agree(spark, mid_dir):
    from brightwork.plans import link_queries as lq

    out = lq._link_tables(spark, mid_dir, "adjacency_paths")
    hrefs = links.page_hrefs(spark.read.parquet(f"{out}/parsed"))
    via_lists = {r.page: list(r.links) for r in links.merged_adjacency(links.page_links(hrefs)).collect()}
    via_rows = {r.page: list(r.links) for r in links.adjacency_from_hrefs(hrefs).collect()}
    assert via_lists == via_rows
    assert any(not v for v in via_rows.values())


def test_rank_changes_match_exact(spark, graph_dir):
    graph = spark.read.parquet(f"{graph_dir}/graph")
    changes = {r["round"]: (r.l1_change, r.max_change)
               for r in pagerank.rank_changes(links.graph_nodes(graph), links.graph_edges(graph), 10).collect()}
    assert sorted(changes) == list(range(1, 11))
    adj = {**EXPECTED_ADJ, "D": []}
    for k in range(1, 11):
        before, after = _brute_force(adj, k - 1), _brute_force(adj, k)
        diffs = [abs(float(after[p] - before[p])) for p in adj]
        assert changes[k][0] == pytest.approx(sum(diffs), abs=1e-13)
        assert changes[k][1] == pytest.approx(max(diffs), abs=1e-13)
    assert changes[10][0] < changes[1][0]


def test_pagerank_with_a_hot_source_matches_exact(spark):
    # One invented page links to most of the graph, so its edges are sliced.
    adj = {"hot": [f"t{i}" for i in range(60)], "t0": ["hot"], "t1": ["t0", "hot"], "lone": []}
    graph = links.link_graph(spark.createDataFrame(list(adj.items()), "page string, links array<string>"))
    got = _ranks(pagerank.pagerank(links.graph_nodes(graph), links.graph_edges(graph), 10, partitions=8))
    want = _brute_force(adj, 10)
    assert set(got) == set(want)
    for page, value in want.items():
        assert got[page] == pytest.approx(float(value), abs=1e-14)


def test_periodic_snapshots_resume_to_the_same_ranks(spark, graph_dir, scratch):
    link_jobs.rank_job(spark, f"{graph_dir}/graph", f"{scratch}/full", snapshot_every=3)
    rounds = sorted(r.rounds for r in spark.read.parquet(f"{scratch}/full/snapshots")
                    .select("rounds").distinct().collect())
    assert rounds == [3, 6, 9]
    link_jobs.resume_rank_job(spark, f"{scratch}/full/snapshots/round=6", f"{scratch}/resumed")
    full = _ranks(spark.read.parquet(f"{scratch}/full/snapshot"))
    again = _ranks(spark.read.parquet(f"{scratch}/resumed/snapshot"))
    for page, value in full.items():
        assert again[page] == pytest.approx(value, abs=1e-15)


def test_tiny_ranks_keep_their_order(spark):
    # As in a graph of 10^15 pages; a and b differ by the order of summation only.
    rows = [("big", 1.0), ("b", 0.1 + 0.2), ("a", 0.3), ("c", 4e-16), ("e", 3e-16), ("d", 5e-16), ("f", 0.0)]
    top = pagerank.top_pages(spark.createDataFrame(rows, "page string, rank double"), 7)
    assert [r.page for r in top.orderBy("position").collect()] == ["big", "a", "b", "d", "c", "e", "f"]


def test_link_queries_on_the_fixture(spark, dump_path, scratch):
    lines = spark.read.text(dump_path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    lines.write.parquet(f"{scratch}/page_dump.parquet")
    found = {r.page: r.links for r in link_queries.page_links(spark, scratch).collect()}
    graph = {r.page: r.links for r in link_queries.merged_adjacency(spark, scratch).collect()}
    assert {page: sorted(names) for page, names in found.items()} == graph
    text = {r.tab_line.split("\t")[0]: r.position for r in link_queries.top_pages_lines(spark, scratch).collect()}
    assert text == {page: i for i, page in enumerate(["A", "C", "B", "D", "E", "F"], 1)}
