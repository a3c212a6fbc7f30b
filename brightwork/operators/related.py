"""Pages that the same pages link to.

Two pages meet once for every page that links to both, so a linker of many pages brings the
square of their number.  The links of such a linker are dealt out in blocks, and every two blocks
are paired in a task of their own: no linker is left out, and none is the work of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.session import work_dir

#: Links of one page that are paired with each other in one task.
BLOCK_LINKS = 1_000


def related_pages(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each page, the ``k`` pages most alike in who links to them.

    ``edges`` has distinct ``(src, dst)``.  Similarity is the share of common linkers among all
    that link to either page; equal ones are in order of name.  Returns ``page, position`` (from 1)
    ``, related_page, n_common, similarity``; a page without a related one has no row.
    """
    spark, folder = edges.sparkSession, work_dir(edges.sparkSession, "related-pages")
    # Numbers in the order of the names stand for the pages from here on.
    (edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("linkers")).orderBy("page")
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/pages"))
    pages = spark.read.parquet(f"{folder}/pages")
    edges.join(pages, F.col("dst") == F.col("page")).select("src", "id", "linkers").write.parquet(f"{folder}/links")

    pairs = common_linkers(spark.read.parquet(f"{folder}/links"))
    similarity = F.col("n_common") / (F.col("a.linkers") + F.col("b.linkers") - F.col("n_common"))
    both = F.array(F.struct(F.col("a.id").alias("id"), F.col("b.id").alias("other")),
                   F.struct(F.col("b.id").alias("id"), F.col("a.id").alias("other")))
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    best = (pairs.select("n_common", similarity.alias("similarity"), F.inline(both))
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k))
    names = pages.select("id", "page")
    return (best.join(names, "id").join(names.toDF("other", "related_page"), "other")
            .select("page", "position", "related_page", "n_common", "similarity"))


def common_linkers(links: DataFrame) -> DataFrame:
    """``a, b, n_common`` for every two pages with a common linker, from ``links(src, id, linkers)``; ``a`` has the smaller id."""
    blocks = links.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / BLOCK_LINKS).alias("blocks"))
    ends = links.join(blocks, "src").select(
        "src", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("own"), F.struct("id", "linkers").alias("end"))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = ends.select("src", F.col("own").alias("x"), others.alias("y"), F.col("end").alias("a"))
    right = ends.select("src", others.alias("x"), F.col("own").alias("y"), F.col("end").alias("b"))
    return left.join(right, ["src", "x", "y"]).where("a.id < b.id").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
