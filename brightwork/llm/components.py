"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightwork.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``links(a, b)`` to ``node, component``.

    Alternates two steps until nothing changes: every node links its larger, then its
    smaller neighbours to the smallest of them.  That takes a number of rounds in the
    order of the logarithm of the component size, with at most as many links as at the
    start.  Each round is written to the shared checkpoint folder, which cuts the lineage.
    """
    spark, folder = links.sparkSession, work_dir(links.sparkSession, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, number = None, 0
    while True:
        path = f"{folder}/{number}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b"))).distinct()
        state, number = now, number + 1
        links = _to_smallest(_to_smallest(links, larger=True), larger=False)


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    # Links hold the larger node first.
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        ends = ends.union(links.select("b", "a"))
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = ends.join(least, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("node", "other")).alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()
