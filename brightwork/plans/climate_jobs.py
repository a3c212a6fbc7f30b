"""The climate jobs: observations in, typed tables and text reports out.

Each job reads the observations once per output it needs, writes the typed
result as Parquet, derives the text report from that written table (so the
aggregation runs once) and returns the typed result read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwork.operators import climate
from brightwork.sources import read_observations, write_lines, write_table
from brightwork.sources.readers import Paths


def _quarantine(obs: DataFrame, output_dir: str, mode: str) -> None:
    write_table(climate.quarantined_observations(obs), f"{output_dir}/quarantine", mode)


def typed_observations_job(spark: SparkSession, input_paths: Paths, output_dir: str,
                           fmt: str = "csv", mode: str = "errorifexists") -> DataFrame:
    """Write usable readings with their year, and the unusable ones apart."""
    obs = read_observations(spark, input_paths, fmt)
    _quarantine(obs, output_dir, mode)
    write_table(climate.typed_observations(obs), f"{output_dir}/observations", mode)
    return spark.read.parquet(f"{output_dir}/observations")


def station_means_job(spark: SparkSession, input_paths: Paths, output_dir: str,
                      fmt: str = "csv", sep: str = ", ", mode: str = "errorifexists") -> DataFrame:
    """Mean minimum and maximum temperature per station, as table and report.

    Writes ``quarantine/`` (unusable rows), ``means/`` (Parquet) and
    ``report/`` (one ``station<sep>min<sep>max`` line per station).
    """
    obs = read_observations(spark, input_paths, fmt)
    _quarantine(obs, output_dir, mode)
    write_table(climate.station_means(obs), f"{output_dir}/means", mode)
    means = spark.read.parquet(f"{output_dir}/means")
    write_lines(climate.station_report_lines(means, sep), f"{output_dir}/report", mode)
    return means


def element_vs_rest_job(spark: SparkSession, input_paths: Paths, output_dir: str,
                        element: str = climate.TMIN, fmt: str = "csv", sep: str = ", ",
                        mode: str = "errorifexists") -> DataFrame:
    """Mean of one element and of all other readings per station, with report."""
    obs = read_observations(spark, input_paths, fmt)
    _quarantine(obs, output_dir, mode)
    write_table(climate.element_vs_rest(obs, element), f"{output_dir}/means", mode)
    means = spark.read.parquet(f"{output_dir}/means")
    write_lines(climate.station_report_lines(means, sep, ("mean_element", "mean_rest")),
                f"{output_dir}/report", mode)
    return means


def station_series_job(spark: SparkSession, input_paths: Paths, output_dir: str,
                       fmt: str = "csv", mode: str = "errorifexists") -> DataFrame:
    """Per station, the year-ordered series of yearly means, as table and report.

    Writes ``yearly/`` (flat station-year means), ``series/`` and ``report/``
    (``station,[(year,min,max),...]`` lines).
    """
    obs = read_observations(spark, input_paths, fmt)
    _quarantine(obs, output_dir, mode)
    write_table(climate.yearly_means(obs), f"{output_dir}/yearly", mode)
    yearly = spark.read.parquet(f"{output_dir}/yearly")
    write_table(climate.station_series(yearly), f"{output_dir}/series", mode)
    write_lines(climate.series_report_lines(yearly), f"{output_dir}/report", mode)
    return spark.read.parquet(f"{output_dir}/series")
