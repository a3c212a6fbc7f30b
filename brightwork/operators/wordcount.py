"""Token frequencies over a corpus of lines.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed; case, punctuation and code points are kept.  Counting is a partial
aggregate per task followed by one exchange on the token, so a very frequent
token reaches the final aggregate as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brightwork.functions import tokenize


def tokens(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per token occurrence."""
    return lines.select(F.explode(tokenize(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, n)`` for every distinct token."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``word<TAB>n`` per token."""
    return counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("n").cast("string")).alias("line"))


def corpus_totals(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines read, tokens found and distinct tokens, as one row."""
    distinct = word_count(lines, column).agg(F.count(F.lit(1)).alias("n_words"))
    return lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     F.coalesce(F.sum(F.size(tokenize(column))), F.lit(0)).cast("bigint").alias("n_tokens"),
                     distinct.scalar().alias("n_words"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token; ``rank`` is 1-based.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so no global sort happens; the numbering then
    runs over those ``k`` rows only.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(order).alias("rank"), "word", "n")
