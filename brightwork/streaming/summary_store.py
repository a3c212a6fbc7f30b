"""A stored per-station summary of TMIN and TMAX sums and counts.

Readings arrive in daily loads (the calendar date of ``loaded_at``).  Each
run merges the load days after the last applied one into the stored summary
and records them, so a rerun after a stop skips what is done and applying a
day twice changes nothing.  Sums and counts add, so merging several days in
one commit gives exactly the table that applying them one at a time in day
order would.

Layout below ``store_dir``::

    loads/version=<n>/      sums per load day and station that commit n merges
    versions/version=<n>/   the summary after commit n (Parquet)
    applied/version=<n>/    the load days commit n applied, and how many
                            readings without a load time it passed over

``applied/version=0`` holds no day and marks the store as begun.
A commit writes its applied-days entry last; an interrupted commit leaves
unreferenced versions that the next run rewrites.  One writer at a time is
assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.operators import climate

SUMMARY_COLUMNS = ("station_id", "sum_tmin", "n_tmin", "sum_tmax", "n_tmax")
LOG_SCHEMA = "load_day date, n_undated bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def applied_days(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """``(load_day, n_undated, version)`` of every applied load day, or None for a new store.

    A store that has summaries but no such log is damaged: applying loads to
    it would count them anew, so that is an error.
    """
    if _exists(spark, f"{store_dir}/applied"):
        return spark.read.parquet(f"{store_dir}/applied")
    if _exists(spark, f"{store_dir}/versions"):
        raise RuntimeError(f"{store_dir} has summaries but no log of the load days in them")
    return None


def current_version(spark: SparkSession, store_dir: str) -> int:
    log = applied_days(spark, store_dir)
    if log is None:
        return 0
    return log.agg(F.max("version")).collect()[0][0] or 0


def stored_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current stored table with means (sum / count, NULL for a zero count)."""
    version = current_version(spark, store_dir)
    if version == 0:
        schema = "station_id string, sum_tmin double, n_tmin bigint, sum_tmax double, n_tmax bigint"
        empty = spark.createDataFrame([], schema)
        return climate.with_means(empty)
    summary = spark.read.parquet(f"{store_dir}/versions/version={version}")
    return climate.with_means(summary.select(*SUMMARY_COLUMNS))


def due_readings(observations: DataFrame, after: dt.date | None, through: dt.date) -> DataFrame:
    """Readings loaded on the days after ``after`` up to ``through``, and those without a load time.

    A range of load times, unlike a list of days, reaches the scan.
    """
    def start_of(day: dt.date):
        return F.lit(day.isoformat()).cast(observations.schema["loaded_at"].dataType)

    due = F.col("loaded_at") < start_of(through + dt.timedelta(days=1))
    if after is not None:
        due &= F.col("loaded_at") >= start_of(after + dt.timedelta(days=1))
    return observations.where(due | F.col("loaded_at").isNull())


def apply_load_days(spark: SparkSession, observations: DataFrame, store_dir: str,
                    through_day: dt.date | None = None) -> int:
    """Merge the load days after the last applied one, up to ``through_day``, into the store.

    ``observations`` are raw readings with ``loaded_at``; validity and
    element rules are those of the station means.  Days are applied in order
    and closed once applied, so ``through_day`` must be a day whose loads are
    complete; by default it is yesterday (UTC).  Readings without a load time
    belong to no day: they are counted in the log, never applied.  Returns
    the version now current (unchanged when nothing was pending).
    """
    through_day = through_day or dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    log = applied_days(spark, store_dir)
    if log is None:
        spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{store_dir}/applied/version=0")
    version = current_version(spark, store_dir)
    last_day = log.agg(F.max("load_day")).first()[0] if log is not None else None

    path = f"{store_dir}/loads/version={version + 1}"
    loads = due_readings(observations, last_day, through_day).groupBy(
        F.to_date("loaded_at").alias("load_day"), "station_id").agg(
        F.count(F.lit(1)).alias("n_readings"), *climate.summary_measures())
    loads.write.mode("overwrite").parquet(path)
    loads = spark.read.parquet(path)
    dated = loads.where(F.col("load_day").isNotNull())
    if dated.isEmpty():
        return version

    delta = climate.add_summaries(dated)
    if version:
        base = spark.read.parquet(f"{store_dir}/versions/version={version}").select(*SUMMARY_COLUMNS)
        delta = climate.add_summaries(base.unionByName(delta))
    delta = delta.where("n_tmin + n_tmax > 0")
    delta.write.mode("overwrite").parquet(f"{store_dir}/versions/version={version + 1}")
    undated = loads.where(F.col("load_day").isNull()).agg(F.coalesce(F.sum("n_readings"), F.lit(0)))
    (dated.select("load_day").distinct().withColumn("n_undated", undated.scalar())
     .write.mode("overwrite").parquet(f"{store_dir}/applied/version={version + 1}"))
    return version + 1
