"""Readers for the four raw inputs.

Every reader accepts either the raw text form the jobs were written for
(headerless CSV or text, plain, gzip or bzip2 -- Spark picks the codec from
the file extension) or a Parquet table that already holds those columns.
Paths may be local, HDFS or object-store URIs, one path or a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Daily weather readings in the by-year CSV layout: eight fields, of which the
# jobs read the first four.  All eight are declared so that a well-formed row
# is never mistaken for a malformed one.
OBSERVATION_CSV_SCHEMA = (
    "station_id string, obs_date string, element string, value double, "
    "m_flag string, q_flag string, s_flag string, obs_time string"
)
OBSERVATION_COLUMNS = ("station_id", "obs_date", "element", "value")

Paths = str | Sequence[str]


def _as_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_observations(spark: SparkSession, paths: Paths, fmt: str = "csv",
                      mode: str = "FAILFAST") -> DataFrame:
    """Weather readings with their eight declared fields.

    ``fmt='csv'`` reads headerless CSV (a directory of yearly files works) and
    fails on a malformed row unless ``mode`` says otherwise; ``fmt='parquet'``
    reads a typed table with the same column names (extra columns such as a
    load time are kept).
    """
    if fmt == "parquet":
        return spark.read.parquet(*_as_list(paths))
    if fmt != "csv":
        raise ValueError(f"unsupported observation format {fmt!r}")
    return (spark.read.schema(OBSERVATION_CSV_SCHEMA)
            .option("mode", mode)
            .option("header", "false")
            .csv(_as_list(paths)))


def read_lines(spark: SparkSession, paths: Paths, fmt: str = "text") -> DataFrame:
    """Text lines as ``(line_id, line)``.

    For text files ``line_id`` only tells lines apart within one run; a
    Parquet table brings its own stable ``line_id``.
    """
    if fmt == "parquet":
        return spark.read.parquet(*_as_list(paths)).select("line_id", "line")
    if fmt != "text":
        raise ValueError(f"unsupported text format {fmt!r}")
    return (spark.read.text(_as_list(paths))
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("value").alias("line")))


def read_page_dump(spark: SparkSession, paths: Paths, fmt: str = "text") -> DataFrame:
    """Page-dump lines (``name:xhtml`` per line) as ``(line_id, line)``."""
    return read_lines(spark, paths, fmt)


def read_checklist_lines(spark: SparkSession, paths: Paths, fmt: str = "text") -> DataFrame:
    """Wide checklist CSV lines as ``(line_id, line)``; fields are cut later."""
    return read_lines(spark, paths, fmt)
