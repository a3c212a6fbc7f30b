"""Page dump -> parsed pages -> clean links -> adjacency lists -> link graph.

Cheap filters run before the costly parse: lines without a colon and
non-article names never reach the XML parser.  After parsing, everything is
built-in expressions, one aggregation per page name and one distinct over
link targets, both with partial aggregation so a page linked from everywhere
arrives at its reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brightwork.functions import decode_form_or_raw
from brightwork.operators.xhtml import DEFAULT_CONTAINER_ID, PARSED_SCHEMA, TEXT_SCHEMA, parse_batches

# Relative links to local pages: a leading dot, any path, and a final
# segment without '~' ending in .html; the name is the captured group.
# The path has no line end in it, but one may follow .html.
LINK_PATTERN = r"^\..*/([^~]+)\.html$"


def split_dump_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, page, html)`` for every line with a colon, split at the first one."""
    pos = F.instr("line", ":")
    return (lines.where(pos > 0)
            .select("line_id",
                    F.substring_index("line", ":", 1).alias("page"),
                    F.expr("substr(line, instr(line, ':') + 1)").alias("html")))


def is_article_name(page: Column | str = "page") -> Column:
    c = F.col(page) if isinstance(page, str) else page
    return (F.length(c) > 0) & ~c.contains("~")


def article_pages(pages: DataFrame) -> DataFrame:
    """Pages whose name is non-empty and has no '~'; content is not examined."""
    return pages.where(is_article_name())


def parse_pages(articles: DataFrame, container_id: str = DEFAULT_CONTAINER_ID, with_text: bool = False) -> DataFrame:
    """``(line_id, page, well_formed, hrefs, html)``: strict parse of each page.

    ``html`` is kept for malformed pages only.  ``with_text`` adds ``text``, that of the content
    containers, and ``html_key``, a hash of the whole page.
    Parsing is the costliest step per byte.  A dump read as fewer partitions
    than the cluster has task slots (a few large compressed files) is spread
    over all slots first; a dump that already has enough partitions is parsed
    where it lies.
    """
    pages = articles.select("line_id", "page", "html")
    slots = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < slots:
        pages = pages.repartition(slots)
    schema = f"{PARSED_SCHEMA}, {TEXT_SCHEMA}" if with_text else PARSED_SCHEMA
    return pages.mapInArrow(lambda it: parse_batches(it, container_id, with_text), schema)


def page_hrefs(parsed: DataFrame) -> DataFrame:
    """Raw container hrefs of the well-formed pages."""
    return parsed.where("well_formed").select("line_id", "page", "hrefs")


def resolve_link(href: Column, pattern: str = LINK_PATTERN) -> Column:
    """Decoded href reduced to a page name, or '' when it is not a local page link."""
    return F.regexp_extract(decode_form_or_raw(href), pattern, 1)


def resolve_links(hrefs: DataFrame, pattern: str = LINK_PATTERN) -> DataFrame:
    """Each page's hrefs reduced to linked page names; non-local links dropped."""
    resolved = F.filter(F.transform("hrefs", lambda h: resolve_link(h, pattern)),
                        lambda name: name != F.lit(""))
    return hrefs.select("line_id", "page", resolved.alias("links"))


def clean_links(adjacency: DataFrame) -> DataFrame:
    """Drop repeated links (first-seen order kept) and links to the page itself."""
    return adjacency.withColumn("links", F.array_remove(F.array_distinct("links"), F.col("page")))


def page_links(hrefs: DataFrame, pattern: str = LINK_PATTERN) -> DataFrame:
    """Clean link list per parsed page: resolved, first-seen order, no repeats, no self-link."""
    return clean_links(resolve_links(hrefs, pattern))


def rank_pages(lines: DataFrame, k: int = 100, iterations: int = 10, alpha: float = 0.15,
               container_id: str = DEFAULT_CONTAINER_ID) -> DataFrame:
    """The whole link pipeline on dump lines ``(line_id, line)``: top ``k`` pages.

    :func:`brightwork.plans.link_jobs.top_pages_job` runs the same steps and
    also writes every intermediate table.
    """
    from brightwork.operators import pagerank

    parsed = parse_pages(article_pages(split_dump_lines(lines)), container_id)
    graph = link_graph(adjacency_from_hrefs(page_hrefs(parsed)))
    ranks = pagerank.pagerank(graph_nodes(graph), graph_edges(graph), iterations, alpha)
    return pagerank.top_pages(ranks, k)


def merged_adjacency(links: DataFrame) -> DataFrame:
    """One sorted, distinct link list per page name, merging repeated page lines."""
    return (links.groupBy("page")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("links")))).alias("links")))


def adjacency_from_hrefs(hrefs: DataFrame, pattern: str = LINK_PATTERN) -> DataFrame:
    """:func:`merged_adjacency` of :func:`page_links`, computed on exploded hrefs.

    Each href is resolved by a code-generated projection instead of a lambda
    over the array, and the per-page set is built by the aggregation that
    merges repeated page lines anyway (``collect_set`` combines map-side, so
    a page's repeated links are deduplicated before the shuffle).  Pages
    whose hrefs all fail keep an empty list.
    """
    flat = hrefs.select("page", F.explode_outer("hrefs").alias("href"))
    name = resolve_link(F.col("href"), pattern)
    link = F.when((name != F.lit("")) & (name != F.col("page")), name)
    return flat.groupBy("page").agg(F.array_sort(F.collect_set(link)).alias("links"))


def link_graph(adjacency: DataFrame, mark_parsed: bool = False, known: DataFrame | None = None) -> DataFrame:
    """Adjacency of every node: parsed pages plus target-only pages with no links.

    ``mark_parsed`` adds ``parsed``: true for pages of ``adjacency``, false
    for pages that are only link targets.  ``known`` names the pages of
    ``adjacency`` where a stored table has them already, so that they need
    not be aggregated a second time.
    """
    known = adjacency if known is None else known
    targets = adjacency.select(F.explode("links").alias("page")).distinct()
    target_only = (targets.join(known.select("page"), "page", "left_anti")
                   .select("page", F.array().cast("array<string>").alias("links")))
    if mark_parsed:
        return (adjacency.select("page", "links", F.lit(True).alias("parsed"))
                .unionByName(target_only.withColumn("parsed", F.lit(False))))
    return adjacency.unionByName(target_only)


def dump_rejects(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every dump line the link job does not use, with the reason.

    ``parsed`` is :func:`parse_pages` over the articles of ``lines``.  The
    line itself comes along: numbers of text lines hold for one run only.
    """
    no_colon = (lines.where(F.instr("line", ":") == 0)
                .select("line_id", F.lit(None).cast("string").alias("page"),
                        F.lit("no_colon").alias("reason"), "line"))
    dump_line = F.concat_ws(":", "page", "html").alias("line")
    excluded = (split_dump_lines(lines).where(~is_article_name())
                .select("line_id", "page", F.lit("excluded_name").alias("reason"), dump_line))
    malformed = (parsed.where(~F.col("well_formed"))
                 .select("line_id", "page", F.lit("malformed").alias("reason"), dump_line))
    return no_colon.unionByName(excluded).unionByName(malformed)


# ------------------------------------------------------------- graph views

def graph_nodes(graph: DataFrame) -> DataFrame:
    return graph.select("page", F.size("links").cast("bigint").alias("out_degree"))


def graph_edges(graph: DataFrame) -> DataFrame:
    return graph.select(F.col("page").alias("src"), F.explode("links").alias("dst"))


def unlinked_pages(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Nodes that are the target of no edge.

    Targets are deduplicated first (a partial aggregate per task), so a page
    linked from everywhere reaches the anti-join as one row, not one per link.
    """
    targets = edges.select(F.col("dst").alias("page")).distinct()
    return nodes.join(targets, "page", "left_anti")


def dangling_pages(nodes: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Nodes without out-links; ``parsed`` tells a parsed page from a target-only one."""
    parsed_names = adjacency.select("page", F.lit(True).alias("parsed"))
    return (nodes.where(F.col("out_degree") == 0)
            .join(parsed_names, "page", "left")
            .select("page", F.coalesce("parsed", F.lit(False)).alias("parsed")))


def dangling_pages_of(graph: DataFrame) -> DataFrame:
    """:func:`dangling_pages` of a graph written with its ``parsed`` flag."""
    return graph.where(F.size("links") == 0).select("page", "parsed")
