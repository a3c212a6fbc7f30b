"""The link analysis jobs.

``link_graph_job``: page dump -> parsed pages, rejects and the complete
link graph (with a flag telling parsed pages from link targets), all
written as Parquet.  ``rank_job``: link graph ->
PageRank -> graph snapshot with ranks and the top pages as text.
``resume_rank_job`` continues from a snapshot.  ``top_pages_job`` chains the
first two.  ``search_index_job`` does the same and indexes the pages' words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.operators import links, pagerank, search
from brightwork.sources import load_graph, read_page_dump, save_graph, write_lines, write_table
from brightwork.sources.readers import Paths


def parse_job(spark: SparkSession, dump_paths: Paths, output_dir: str,
              fmt: str = "text", mode: str = "errorifexists", with_text: bool = False) -> DataFrame:
    """Parse the dump once; write ``parsed/`` and, with line and reason, ``rejects/``."""
    lines = read_page_dump(spark, dump_paths, fmt)
    articles = links.article_pages(links.split_dump_lines(lines))
    write_table(links.parse_pages(articles, with_text=with_text), f"{output_dir}/parsed", mode)
    parsed = spark.read.parquet(f"{output_dir}/parsed")
    write_table(links.dump_rejects(lines, parsed), f"{output_dir}/rejects", mode)
    return parsed


def link_graph_job(spark: SparkSession, dump_paths: Paths, output_dir: str,
                   fmt: str = "text", mode: str = "errorifexists", with_text: bool = False) -> DataFrame:
    """:func:`parse_job`, then the link graph as ``graph/``.

    ``graph/`` holds ``(page, links, parsed)``: every node with its sorted
    links, ``parsed`` false for pages that are only link targets.
    """
    parsed = parse_job(spark, dump_paths, output_dir, fmt, mode, with_text)
    adjacency = links.adjacency_from_hrefs(links.page_hrefs(parsed))
    write_table(links.link_graph(adjacency, mark_parsed=True, known=parsed.where("well_formed")), f"{output_dir}/graph", mode)
    return spark.read.parquet(f"{output_dir}/graph")


def _snapshot(graph: DataFrame, ranks: DataFrame, rounds: int) -> DataFrame:
    return (graph.join(ranks.select("page", "out_degree", "rank"), "page", "inner")
            .select("page", "links", "out_degree", "rank", F.lit(rounds).alias("rounds")))


def _write_top(spark: SparkSession, snapshot_dir: str, output_dir: str, k: int, mode: str) -> DataFrame:
    top = pagerank.top_pages(load_graph(spark, snapshot_dir), k)
    write_table(top, f"{output_dir}/top", mode)
    top = spark.read.parquet(f"{output_dir}/top")
    text = pagerank.top_pages_lines(top)
    write_lines(text.select("tab_line"), f"{output_dir}/top_tab", mode)
    write_lines(text.select("pair_line"), f"{output_dir}/top_pairs", mode)
    return top


def rank_job(spark: SparkSession, graph_dir: str, output_dir: str,
             iterations: int = pagerank.ITERATIONS, alpha: float = pagerank.ALPHA,
             k: int = 100, mode: str = "errorifexists",
             snapshot_every: int | None = None) -> DataFrame:
    """Rank a written link graph; write ``snapshot/`` and the top ``k`` pages.

    ``snapshot_every`` also saves ``snapshots/round=<n>/`` every that many
    rounds, so a run that stops part-way can be continued with
    :func:`resume_rank_job` from the last one instead of from the start.
    """
    graph = spark.read.parquet(graph_dir).select("page", "links")
    ranks = None
    for done, ranks in pagerank.pagerank_rounds(links.graph_nodes(graph), links.graph_edges(graph),
                                                iterations, alpha):
        if snapshot_every and done and done % snapshot_every == 0 and done < iterations:
            save_graph(_snapshot(graph, ranks, done), f"{output_dir}/snapshots/round={done}", mode)
    save_graph(_snapshot(graph, ranks, iterations), f"{output_dir}/snapshot", mode)
    return _write_top(spark, f"{output_dir}/snapshot", output_dir, k, mode)


def resume_rank_job(spark: SparkSession, snapshot_dir: str, output_dir: str,
                    total_rounds: int = pagerank.ITERATIONS, alpha: float = pagerank.ALPHA,
                    k: int = 100, mode: str = "errorifexists") -> DataFrame:
    """Continue PageRank from a snapshot until ``total_rounds`` rounds are done.

    The rounds already done are read from the snapshot; the graph and the
    starting ranks come from it too, never from the dump.
    """
    snap = load_graph(spark, snapshot_dir)
    done = snap.agg(F.max("rounds")).collect()[0][0] or 0
    remaining = max(total_rounds - done, 0)
    graph = snap.select("page", "links")
    ranks = pagerank.pagerank(links.graph_nodes(graph), links.graph_edges(graph),
                              remaining, alpha, start=snap.select("page", "rank"))
    save_graph(_snapshot(graph, ranks, done + remaining), f"{output_dir}/snapshot", mode)
    return _write_top(spark, f"{output_dir}/snapshot", output_dir, k, mode)


def top_pages_job(spark: SparkSession, dump_paths: Paths, output_dir: str, fmt: str = "text",
                  k: int = 100, mode: str = "errorifexists") -> DataFrame:
    """Dump in, top ``k`` pages after ten rounds out (with every table on the way)."""
    link_graph_job(spark, dump_paths, f"{output_dir}/links", fmt, mode)
    return rank_job(spark, f"{output_dir}/links/graph", f"{output_dir}/ranks", k=k, mode=mode)


def search_index_job(spark: SparkSession, dump_paths: Paths, output_dir: str, fmt: str = "text",
                     mode: str = "errorifexists") -> DataFrame:
    """Dump in, search index out: ``index/`` has a row for each word and page, in order of the words.

    Also writes the link graph, its ranks, ``counts/`` (a word's occurrences by page) and
    ``words/`` (the number of pages that have it).  A lookup by word reads only the few parts of
    ``index/`` whose range of words holds it.
    """
    link_graph_job(spark, dump_paths, f"{output_dir}/links", fmt, mode, with_text=True)
    rank_job(spark, f"{output_dir}/links/graph", f"{output_dir}/ranks", mode=mode)
    pages = spark.read.parquet(f"{output_dir}/links/parsed").where("well_formed")
    write_table(search.word_counts(pages), f"{output_dir}/counts", mode)
    counts = spark.read.parquet(f"{output_dir}/counts")
    write_table(search.page_numbers(counts), f"{output_dir}/words", mode)
    index = search.weighted_words(counts, spark.read.parquet(f"{output_dir}/words"),
                                  load_graph(spark, f"{output_dir}/ranks/snapshot"),
                                  pages.select("page").distinct().count())
    write_table(index.orderBy("word", "page"), f"{output_dir}/index", mode)
    return spark.read.parquet(f"{output_dir}/index")


def top_pages_from_snapshot(spark: SparkSession, snapshot_dir: str, k: int = 100) -> DataFrame:
    """Top ``k`` pages of a saved snapshot, without recomputing ranks."""
    return pagerank.top_pages(load_graph(spark, snapshot_dir), k)
