"""PageRank over a link graph held as DataFrames.

With N pages, teleport probability alpha and dangling mass D (rank held by
pages without out-links)::

    r0(v)     = 1/N
    rk+1(v)   = alpha/N + (1 - alpha) * (Dk/N + sum over u->v of rk(u) / out_degree(u))

Physical plan per round: the edges are laid out once and kept.  Normally
they are hash-partitioned on ``src`` with the same partition count as the
ranks (partitioned on ``page``), so the edge-rank join needs no exchange and
the only shuffle is the partial-then-final sum of shares on ``dst``, whose
output joins the previous ranks in place.  When some source has more links
than a task's share of all edges, the edges are salted instead (such a
source is cut into slices of about E / partitions edges) and each round
also shuffles the share rows, one per source and slice, to meet them.  The
dangling mass is a one-row global aggregate used as a scalar subquery.
Each round is checkpointed to the shared checkpoint folder, which cuts the
lineage (the plan would otherwise double every round) and lets a lost
executor cost one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brightwork.functions import java_double_string
from brightwork.session import cut_lineage

ALPHA = 0.15
# Significant digits of a rank that decide its place.
RANK_DIGITS = 13
ITERATIONS = 10


def node_count(nodes: DataFrame) -> DataFrame:
    return nodes.agg(F.count(F.lit(1)).alias("n"))


def initial_ranks(nodes: DataFrame, n: int | None = None) -> DataFrame:
    """Every node with rank 1/N, keeping its out-degree."""
    n = nodes.count() if n is None else n
    if n == 0:
        return nodes.select("page", "out_degree", F.lit(0.0).alias("rank")).limit(0)
    return nodes.select("page", "out_degree", F.lit(1.0 / n).alias("rank"))


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row: total rank on nodes without out-links (0.0 when none)."""
    return (ranks.where(F.col("out_degree") == 0)
            .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("mass")))


def contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each edge with the share of its source's rank it carries: rank / out_degree."""
    shares = (ranks.where(F.col("out_degree") > 0)
              .select(F.col("page").alias("src"),
                      (F.col("rank") / F.col("out_degree")).alias("share")))
    return edges.join(shares, "src", "inner").select("src", "dst", "share")


def incoming_mass(contribs: DataFrame) -> DataFrame:
    """Rank arriving at each page that has in-links."""
    return contribs.groupBy("dst").agg(F.sum("share").alias("mass")).withColumnRenamed("dst", "page")


def complete_mass(nodes: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rank for every node, 0.0 for nodes nobody links to."""
    return (nodes.select("page").join(incoming, "page", "left")
            .select("page", F.coalesce("mass", F.lit(0.0)).alias("mass")))


def _salts(out_degree: Column, edges_per_task: int) -> Column:
    """How many slices a source's edges are cut into: one per ``edges_per_task`` links."""
    return F.greatest(F.lit(1), F.ceil(out_degree / F.lit(edges_per_task))).cast("int")


def salt_edges(edges: DataFrame, nodes: DataFrame, edges_per_task: int) -> DataFrame:
    """Edges with a ``salt`` that cuts each high-out-degree source into slices.

    A source with out-degree d gets ceil(d / edges_per_task) slices and each
    of its edges goes to one slice by a hash of the target, so no source,
    however many links it has, puts more than about ``edges_per_task`` edges
    into one task.  Ordinary sources keep a single slice.
    """
    # Only sources with more than edges_per_task links get slices.  Their
    # out-degrees sum to at most E, so there are at most E / edges_per_task
    # of them (the partition count): a proven bound that makes broadcasting
    # them safe, and the edges are never shuffled for this lookup.
    hot = (nodes.where(F.col("out_degree") > edges_per_task)
           .select(F.col("page").alias("src"), F.col("out_degree").alias("hot_degree")))
    slices = _salts(F.coalesce(F.col("hot_degree"), F.lit(1)), edges_per_task)
    return (edges.join(F.broadcast(hot), "src", "left")
            .select("src", "dst", F.pmod(F.xxhash64("dst"), slices).cast("int").alias("salt")))


def salted_contributions(salted: DataFrame, ranks: DataFrame, edges_per_task: int) -> DataFrame:
    """:func:`contributions` for salted edges: each source's share row is
    repeated once per slice and joined on (source, slice)."""
    shares = (ranks.where(F.col("out_degree") > 0)
              .select(F.col("page").alias("src"),
                      (F.col("rank") / F.col("out_degree")).alias("share"),
                      F.explode(F.sequence(F.lit(0), _salts(F.col("out_degree"), edges_per_task) - 1))
                      .alias("salt")))
    return salted.join(shares, ["src", "salt"], "inner").select("src", "dst", "share")


def pagerank_step(edges: DataFrame, ranks: DataFrame, n: int, alpha: float = ALPHA,
                  edges_per_task: int | None = None) -> DataFrame:
    """One round from ``ranks`` (page, out_degree, rank) to the next ranks.

    ``edges`` are plain ``(src, dst)`` or, with ``edges_per_task``, the
    output of :func:`salt_edges`.
    """
    if edges_per_task:
        contribs = salted_contributions(edges, ranks, edges_per_task)
    else:
        contribs = contributions(edges, ranks)
    incoming = incoming_mass(contribs)
    # The dangling mass is one number: a scalar subquery evaluated once per
    # round and used as a value in the projection.
    dangling = dangling_mass(ranks).scalar()
    return (ranks.select("page", "out_degree")
            .join(incoming, "page", "left")
            .select("page", "out_degree",
                    (F.lit(alpha / n) + F.lit(1.0 - alpha) *
                     (dangling / F.lit(float(n)) + F.coalesce("mass", F.lit(0.0))))
                    .alias("rank")))


# Edges per partition when the partition count is derived from the graph:
# a few million short (source, target) rows, well within one task's memory.
EDGES_PER_PARTITION = 2_000_000


def _partitions(df: DataFrame, n_edges: int, partitions: int | None) -> int:
    """Partitions for edges and ranks: given, or one per EDGES_PER_PARTITION
    edges and never fewer than the cluster's task slots."""
    if partitions:
        return partitions
    slots = df.sparkSession.sparkContext.defaultParallelism
    return max(slots, -(-n_edges // EDGES_PER_PARTITION))


def pagerank_rounds(nodes: DataFrame, edges: DataFrame, iterations: int = ITERATIONS,
                    alpha: float = ALPHA, start: DataFrame | None = None,
                    n: int | None = None, partitions: int | None = None
                    ) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(round, ranks)`` for the start (round 0) and after every round.

    Each yielded table is checkpointed and hash-partitioned on ``page``.
    """
    # One small action over the nodes sizes everything: N, the edge count
    # (sum of out-degrees) and the largest out-degree.
    count, n_edges, max_degree = nodes.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("out_degree"), F.lit(0)),
        F.coalesce(F.max("out_degree"), F.lit(0))).collect()[0]
    n = count if n is None else n
    parts = _partitions(nodes, n_edges, partitions)
    if n == 0:
        yield 0, nodes.select("page", "out_degree", F.lit(0.0).alias("rank")).limit(0)
        return
    if start is None:
        ranks = initial_ranks(nodes, n)
    else:
        ranks = nodes.select("page", "out_degree").join(start.select("page", "rank"), "page", "left")
        ranks = ranks.select("page", "out_degree", F.coalesce("rank", F.lit(1.0 / n)).alias("rank"))
    ranks = cut_lineage(ranks.repartition(parts, "page"), keep_partitioning=True)
    yield 0, ranks
    if iterations == 0:
        return
    # If some source has more links than a task's share of all edges, the
    # edges are salted and kept partitioned on (source, slice) and each round
    # also shuffles the share rows (about N of them).  Otherwise the edges
    # are kept partitioned on the source, co-partitioned with the ranks, and
    # the only shuffle per round is the partial sums per target.
    per_task = max(1, -(-n_edges // parts))
    if max_degree > per_task:
        layout = salt_edges(edges.select("src", "dst"), ranks.select("page", "out_degree"), per_task)
        layout = cut_lineage(layout.repartition(parts, "src", "salt"), keep_partitioning=True)
    else:
        per_task = None
        layout = cut_lineage(edges.select("src", "dst").repartition(parts, "src"), keep_partitioning=True)
    for k in range(1, iterations + 1):
        ranks = cut_lineage(pagerank_step(layout, ranks, n, alpha, per_task),
                            keep_partitioning=True, shuffle_partitions=parts)
        yield k, ranks


def pagerank(nodes: DataFrame, edges: DataFrame, iterations: int = ITERATIONS,
             alpha: float = ALPHA, start: DataFrame | None = None,
             n: int | None = None, partitions: int | None = None) -> DataFrame:
    """Ranks ``(page, out_degree, rank)`` after ``iterations`` rounds.

    ``start`` optionally gives ranks ``(page, rank)`` to continue from (for
    example a saved snapshot); otherwise every node starts at 1/N.  Only
    three counts reach the driver (N, the edge count and the largest
    out-degree).  An empty graph gives an empty result.
    """
    ranks = None
    for _, ranks in pagerank_rounds(nodes, edges, iterations, alpha, start, n, partitions):
        pass
    return ranks


def rank_changes(nodes: DataFrame, edges: DataFrame, iterations: int = ITERATIONS,
                 alpha: float = ALPHA) -> DataFrame:
    """Per round, the L1 and the largest change of any page's rank.

    Consecutive rank tables share their partitioning, so each comparison is a
    join without an exchange followed by a one-row aggregate.
    """
    rows = []
    previous = None
    for k, ranks in pagerank_rounds(nodes, edges, iterations, alpha):
        if previous is not None:
            diff = F.abs(F.col("cur.rank") - F.col("prev.rank"))
            rows.append(ranks.alias("cur").join(previous.alias("prev"), "page")
                        .agg(F.lit(k).alias("round"),
                             F.coalesce(F.sum(diff), F.lit(0.0)).alias("l1_change"),
                             F.coalesce(F.max(diff), F.lit(0.0)).alias("max_change")))
        previous = ranks
    if not rows:
        spark = nodes.sparkSession
        return spark.createDataFrame([], "round int, l1_change double, max_change double")
    out = rows[0]
    for row in rows[1:]:
        out = out.unionByName(row)
    return out


def top_pages(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest ranks, ties by page name; ``position`` is 1-based.

    Planned as a per-task top-k and a merge of at most ``k`` rows per task,
    never a global sort.  Ranks are rounded to 13 significant digits
    first, so that ranks which differ only by summation order (last bits) tie
    and order by name the same way in every run, however small they are.
    """
    scale = F.pow(F.lit(10.0), RANK_DIGITS - 1 - F.floor(F.log10("rank")))
    ranks = ranks.withColumn("rank", F.when(F.col("rank") > 0, F.round(F.col("rank") * scale) / scale).otherwise(0.0))
    top = ranks.orderBy(F.col("rank").desc(), F.col("page").asc()).limit(k)
    order = Window.orderBy(F.col("rank").desc(), F.col("page").asc())
    return top.select(F.row_number().over(order).alias("position"), "page", "rank")


def top_pages_lines(top: DataFrame) -> DataFrame:
    """``page<TAB>rank`` and ``(page,rank)`` lines, ranks in Java notation."""
    rank_text = java_double_string("rank")
    return top.select(
        "position",
        F.concat(F.col("page"), F.lit("\t"), rank_text).alias("tab_line"),
        F.concat(F.lit("("), F.col("page"), F.lit(","), rank_text, F.lit(")")).alias("pair_line"))
