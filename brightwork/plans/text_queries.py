"""Named word-count queries over a folder of tables holding ``corpus_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwork.operators import wordcount
from brightwork.plans import text_jobs
from brightwork.plans.tables import table, table_path
from brightwork.session import work_dir

CORPUS = "corpus_lines"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "word_count")
    return text_jobs.word_count_job(spark, table_path(data_dir, CORPUS), out, fmt="parquet")


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "word_count_lines")
    text_jobs.word_count_job(spark, table_path(data_dir, CORPUS), out, fmt="parquet")
    # Read the report back with the line separator it was written with, so a
    # token holding a no-break space or other character stays on one line.
    return spark.read.option("lineSep", "\n").text(f"{out}/report").withColumnRenamed("value", "line")


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.corpus_totals(table(spark, data_dir, CORPUS))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.top_words(wordcount.word_count(table(spark, data_dir, CORPUS)), 100)


# ------------------------------------------------------------ DuckDB oracles

_TOKENS = """
SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+')) AS word
FROM corpus_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n FROM ({_TOKENS}) AS t WHERE word <> '' GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"""
SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNT_SQL}) AS c
"""

CORPUS_TOKEN_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM corpus_lines) AS n_lines,
       (SELECT count(*) FROM ({_TOKENS}) AS t WHERE word <> '') AS n_tokens,
       (SELECT count(*) FROM ({WORD_COUNT_SQL}) AS c) AS n_words
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) AS c
ORDER BY n DESC, word ASC
LIMIT 100
"""
