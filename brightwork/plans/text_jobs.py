"""The word count job: corpus in, ``word<TAB>count`` lines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwork.operators import wordcount
from brightwork.sources import read_lines, write_lines, write_table
from brightwork.sources.readers import Paths


def word_count_job(spark: SparkSession, input_paths: Paths, output_dir: str,
                   fmt: str = "text", mode: str = "errorifexists") -> DataFrame:
    """Count tokens; write ``counts/`` (Parquet) and ``report/`` (text lines)."""
    lines = read_lines(spark, input_paths, fmt)
    write_table(wordcount.word_count(lines), f"{output_dir}/counts", mode)
    counts = spark.read.parquet(f"{output_dir}/counts")
    write_lines(wordcount.word_count_lines(counts), f"{output_dir}/report", mode)
    return counts
