"""A search index of pages: which pages contain a word, and how much it says about them.

Common words are on a large share of all pages.  Their rows are counted before they are shuffled,
and spread by word and page; the joins read written tables, so that adaptive planning can split
the partition of such a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_counts(pages: DataFrame) -> DataFrame:
    """``word, page, n``: occurrences in lower case, from ``pages(line_id, page, text, html_key)``.

    A page that comes twice with the same source counts once; different ones of one name add up.
    """
    same = Window.partitionBy("page", "html_key").orderBy("line_id")
    repeats = (pages.select("line_id", F.row_number().over(same).alias("copy")).where("copy > 1").select("line_id"))
    words = F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return (pages.join(repeats, "line_id", "left_anti").select("page", words.alias("word"))
            .groupBy(F.lower("word").alias("word"), "page").agg(F.count(F.lit(1)).alias("n")))


def page_numbers(counts: DataFrame) -> DataFrame:
    """``word, n_pages``: on how many pages each word is."""
    return counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_pages"))


def weighted_words(counts: DataFrame, words: DataFrame, ranks: DataFrame, n_pages: int) -> DataFrame:
    """``word, page, n, weight, rank``; the weight of a word that is on all ``n_pages`` pages is 0."""
    weight = F.col("n") * F.log(F.lit(n_pages) / F.col("n_pages"))
    return (counts.join(words, "word").join(ranks.select("page", "rank"), "page")
            .select("word", "page", "n", weight.alias("weight"), "rank"))
