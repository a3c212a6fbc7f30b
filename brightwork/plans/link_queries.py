"""Named link-analysis queries over a folder of tables holding ``page_dump``.

Every query runs the link job on the whole dump, as far as it needs it, into a
fresh work folder and reads its rows from the written tables.  No DuckDB statement is given:
the graph comes out of strict XML parsing, which SQL cannot state; the tests
check these queries against hand-worked graphs and a brute-force PageRank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.operators import links, pagerank, reach, related
from brightwork.plans import link_jobs
from brightwork.plans.tables import table_path
from brightwork.session import work_dir
from brightwork.sources import load_graph

DUMP = "page_dump"


def _link_tables(spark: SparkSession, data_dir: str, name: str) -> str:
    out = work_dir(spark, name)
    link_jobs.link_graph_job(spark, table_path(data_dir, DUMP), out, fmt="parquet")
    return out


def _parsed_tables(spark: SparkSession, data_dir: str, name: str) -> str:
    out = work_dir(spark, name)
    link_jobs.parse_job(spark, table_path(data_dir, DUMP), out, fmt="parquet")
    return out


def _graph(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The written link graph ``(page, links)``."""
    return _flagged_graph(spark, data_dir, name).select("page", "links")


def _flagged_graph(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{_link_tables(spark, data_dir, name)}/graph")


def dump_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages of the dump; lines without a colon are set aside in the work folder."""
    lines = spark.read.parquet(table_path(data_dir, DUMP)).select("line_id", "line")
    lines.where(~F.contains("line", F.lit(":"))).write.parquet(f"{work_dir(spark, 'dump_pages')}/no_colon")
    return links.split_dump_lines(lines)


def dump_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{_parsed_tables(spark, data_dir, 'dump_rejects')}/rejects").drop("line")


def article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.article_pages(dump_pages(spark, data_dir))


def page_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _parsed_tables(spark, data_dir, "page_hrefs")
    return links.page_hrefs(spark.read.parquet(f"{out}/parsed"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _parsed_tables(spark, data_dir, "page_links")
    return links.page_links(links.page_hrefs(spark.read.parquet(f"{out}/parsed")))


def merged_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = _flagged_graph(spark, data_dir, "merged_adjacency")
    return graph.where("parsed").select("page", "links")


def link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graph(spark, data_dir, "link_graph")


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.graph_nodes(_graph(spark, data_dir, "graph_nodes"))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.graph_edges(_graph(spark, data_dir, "graph_edges"))


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank.node_count(links.graph_nodes(_graph(spark, data_dir, "node_count")))


def unlinked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = _graph(spark, data_dir, "unlinked_pages")
    return links.unlinked_pages(links.graph_nodes(graph), links.graph_edges(graph))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.dangling_pages_of(_flagged_graph(spark, data_dir, "dangling_pages"))


def _initial(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    graph = _graph(spark, data_dir, name)
    nodes = links.graph_nodes(graph)
    return nodes, links.graph_edges(graph), pagerank.initial_ranks(nodes)


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _initial(spark, data_dir, "initial_ranks")[2].select("page", "rank")


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank.dangling_mass(_initial(spark, data_dir, "dangling_mass")[2])


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges, ranks = _initial(spark, data_dir, "rank_contributions")
    return pagerank.contributions(edges, ranks)


def incoming_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    _, edges, ranks = _initial(spark, data_dir, "incoming_mass")
    return pagerank.incoming_mass(pagerank.contributions(edges, ranks))


def complete_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, edges, ranks = _initial(spark, data_dir, "complete_mass")
    return pagerank.complete_mass(nodes, pagerank.incoming_mass(pagerank.contributions(edges, ranks)))


def pagerank_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = _graph(spark, data_dir, "pagerank_one_round")
    ranks = pagerank.pagerank(links.graph_nodes(graph), links.graph_edges(graph), 1)
    return ranks.select("page", "rank")


def pagerank_ten_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    graph = _graph(spark, data_dir, "pagerank_ten_rounds")
    ranks = pagerank.pagerank(links.graph_nodes(graph), links.graph_edges(graph), 10)
    return ranks.select("page", "rank")


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rounds, snapshot, then five more from the snapshot alone."""
    out = _link_tables(spark, data_dir, "pagerank_resume")
    link_jobs.rank_job(spark, f"{out}/graph", f"{out}/first", iterations=5)
    link_jobs.resume_rank_job(spark, f"{out}/first/snapshot", f"{out}/second", total_rounds=10)
    return load_graph(spark, f"{out}/second/snapshot").select("page", "rank")


def rank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 and largest change of the ranks in each of the ten rounds."""
    graph = _graph(spark, data_dir, "rank_convergence")
    return pagerank.rank_changes(links.graph_nodes(graph), links.graph_edges(graph), 10)


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "top_pages")
    return link_jobs.top_pages_job(spark, table_path(data_dir, DUMP), out, fmt="parquet")


def top_pages_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "top_pages_lines")
    top = link_jobs.top_pages_job(spark, table_path(data_dir, DUMP), out, fmt="parquet")
    return pagerank.top_pages_lines(top)


def graph_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "graph_snapshot")
    link_jobs.top_pages_job(spark, table_path(data_dir, DUMP), out, fmt="parquet")
    return load_graph(spark, f"{out}/ranks/snapshot").select("page", "links", "out_degree", "rank")


def top_pages_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "top_pages_from_snapshot")
    link_jobs.top_pages_job(spark, table_path(data_dir, DUMP), out, fmt="parquet")
    return link_jobs.top_pages_from_snapshot(spark, f"{out}/ranks/snapshot")


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """See-also lists: the ten pages most alike each page in who links to them."""
    return related.related_pages(links.graph_edges(_graph(spark, data_dir, "related_pages")))


def page_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages that readers can move between in both directions."""
    graph = _graph(spark, data_dir, "page_clusters")
    return reach.page_clusters(links.graph_nodes(graph), links.graph_edges(graph))


def page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages lie within one to five clicks of each page, to within a few per cent."""
    graph = _graph(spark, data_dir, "page_reach")
    return reach.page_reach(links.graph_nodes(graph), links.graph_edges(graph))


def page_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages contain a word, how much it says about them, and how important each page is."""
    return link_jobs.search_index_job(spark, table_path(data_dir, DUMP), work_dir(spark, "page_search_index"), fmt="parquet")
