"""Named climate queries over a folder of tables holding ``weather_obs``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
write files write them below the session's shared work folder.  The SQL
constants state the same results for DuckDB over the same tables and are
used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brightwork.operators import climate
from brightwork.operators.station_breaks import largest_shifts, neighbour_differences
from brightwork.plans import climate_jobs
from brightwork.plans.tables import table, table_path
from brightwork.session import work_dir

OBS = "weather_obs"


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, OBS)


def observations_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "observations_typed")
    return climate_jobs.typed_observations_job(spark, table_path(data_dir, OBS), out, fmt="parquet")


def observation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "observation_quarantine")
    climate_jobs.typed_observations_job(spark, table_path(data_dir, OBS), out, fmt="parquet")
    return spark.read.parquet(f"{out}/quarantine")


def mean_tmax_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.mean_tmax(_obs(spark, data_dir))


def station_means_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "station_means_report")
    return climate_jobs.station_means_job(spark, table_path(data_dir, OBS), out, fmt="parquet")


def element_vs_rest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "element_vs_rest_report")
    return climate_jobs.element_vs_rest_job(spark, table_path(data_dir, OBS), out, fmt="parquet")


def station_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "station_series_report")
    return climate_jobs.station_series_job(spark, table_path(data_dir, OBS), out, fmt="parquet")


def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.yearly_means(_obs(spark, data_dir))


def station_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "station_report_lines")
    climate_jobs.station_means_job(spark, table_path(data_dir, OBS), out, fmt="parquet", sep=", ")
    return spark.read.option("lineSep", "\n").text(f"{out}/report").withColumnRenamed("value", "line")


def station_report_lines_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "station_report_lines_compact")
    climate_jobs.station_means_job(spark, table_path(data_dir, OBS), out, fmt="parquet", sep=",")
    return spark.read.option("lineSep", "\n").text(f"{out}/report").withColumnRenamed("value", "line")


def series_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "series_report_lines")
    climate_jobs.station_series_job(spark, table_path(data_dir, OBS), out, fmt="parquet")
    return spark.read.option("lineSep", "\n").text(f"{out}/report").withColumnRenamed("value", "line")


def station_element_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.station_coverage(_obs(spark, data_dir))


def station_year_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.summarize(_obs(spark, data_dir), ("station_id", "year"))


def merge_station_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's summaries are stored as their own batch folder, then merged."""
    out = work_dir(spark, "merge_station_summaries")
    summaries = climate.summarize(_obs(spark, data_dir), ("station_id", "year"))
    # One file per year: a year holds at most one summary row per station.
    summaries.repartition("year").write.partitionBy("year").parquet(out)
    # The schema is given, as a partitioned table without rows has no file to read it from.
    batches = spark.read.schema(summaries.schema).parquet(out)
    return climate.merge_summaries(batches)


def regional_climate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.regional_means(_obs(spark, data_dir), table(spark, data_dir, "stations"))


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily station table, written for other jobs and read back."""
    out = work_dir(spark, "station_days")
    climate.station_days(_obs(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot spells of each station, from the daily station table."""
    return climate.heat_waves(station_days(spark, data_dir))


def readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily readings, written so that any earlier table can be read from it."""
    out = work_dir(spark, "readings_as_of")
    climate.reading_versions(_obs(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each station's yearly maximum temperatures shift most against its ten nearest neighbours."""
    yearly = climate.yearly_means(_obs(spark, data_dir))
    return largest_shifts(neighbour_differences(yearly, table(spark, data_dir, "stations")))


# ------------------------------------------------------------ DuckDB oracles

_VALID = "value IS NOT NULL AND regexp_full_match(obs_date, '[0-9]{8}')"

MEAN_TMAX_BY_STATION_SQL = f"""
SELECT station_id, avg(value) AS mean_tmax
FROM weather_obs
WHERE {_VALID} AND element = 'TMAX'
GROUP BY station_id
"""

STATION_MEANS_SQL = f"""
SELECT station_id,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM weather_obs
WHERE {_VALID} AND element IN ('TMIN', 'TMAX')
GROUP BY station_id
"""

ELEMENT_VS_REST_SQL = f"""
SELECT station_id,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_element,
       avg(CASE WHEN element <> 'TMIN' THEN value END) AS mean_rest
FROM weather_obs
WHERE {_VALID}
GROUP BY station_id
"""

STATION_YEAR_MEANS_SQL = f"""
SELECT station_id, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
       avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM weather_obs
WHERE {_VALID} AND element IN ('TMIN', 'TMAX')
GROUP BY 1, 2
"""

STATION_SERIES_SQL = f"""
SELECT station_id,
       list({{'year': year, 'mean_tmin': mean_tmin, 'mean_tmax': mean_tmax}} ORDER BY year) AS series
FROM ({STATION_YEAR_MEANS_SQL}) AS y
GROUP BY station_id
"""

STATION_YEAR_SUMMARIES_SQL = f"""
SELECT station_id, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
       coalesce(sum(CASE WHEN element = 'TMIN' THEN value END), 0.0) AS sum_tmin,
       count(CASE WHEN element = 'TMIN' THEN value END) AS n_tmin,
       coalesce(sum(CASE WHEN element = 'TMAX' THEN value END), 0.0) AS sum_tmax,
       count(CASE WHEN element = 'TMAX' THEN value END) AS n_tmax
FROM weather_obs
WHERE {_VALID} AND element IN ('TMIN', 'TMAX')
GROUP BY 1, 2
"""

STATION_ELEMENT_COVERAGE_SQL = f"""
SELECT station_id,
       min(CASE WHEN {_VALID} THEN CAST(substr(obs_date, 1, 4) AS INTEGER) END) AS first_year,
       max(CASE WHEN {_VALID} THEN CAST(substr(obs_date, 1, 4) AS INTEGER) END) AS last_year,
       count(*) FILTER (WHERE coalesce({_VALID}, false) AND element = 'TMIN') AS n_tmin,
       count(*) FILTER (WHERE coalesce({_VALID}, false) AND element = 'TMAX') AS n_tmax,
       count(*) FILTER (WHERE coalesce({_VALID}, false) AND element NOT IN ('TMIN', 'TMAX')) AS n_other,
       count(*) FILTER (WHERE NOT coalesce({_VALID}, false)) AS n_unusable
FROM weather_obs
GROUP BY station_id
"""

OBSERVATIONS_TYPED_SQL = f"""
SELECT station_id, obs_date, element, value, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year
FROM weather_obs
WHERE {_VALID}
"""

OBSERVATION_QUARANTINE_SQL = """
SELECT station_id, obs_date, element, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'bad_date' END AS reason
FROM weather_obs
WHERE value IS NULL OR NOT coalesce(regexp_full_match(obs_date, '[0-9]{8}'), false)
"""


def station_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge load days into a stored summary: a run that stops halfway, a rerun
    that finishes, and a third run that finds nothing left to apply."""
    from pyspark.sql import functions as F

    from brightwork.streaming import summary_store

    store = work_dir(spark, "station_summary_upsert")
    obs = _obs(spark, data_dir)
    first, last = obs.agg(F.min(F.to_date("loaded_at")), F.max(F.to_date("loaded_at"))).collect()[0]
    if first is not None:
        summary_store.apply_load_days(spark, obs, store, first + (last - first) / 2)
    # The table is complete, so its last load day is too, whatever today's date.
    summary_store.apply_load_days(spark, obs, store, last)
    summary_store.apply_load_days(spark, obs, store, last)
    return summary_store.stored_summary(spark, store)


STATION_SUMMARY_UPSERT_SQL = f"""
SELECT station_id, sum_tmin, n_tmin, sum_tmax, n_tmax,
       CASE WHEN n_tmin > 0 THEN sum_tmin / n_tmin END AS mean_tmin,
       CASE WHEN n_tmax > 0 THEN sum_tmax / n_tmax END AS mean_tmax
FROM (
  SELECT station_id,
         coalesce(sum(CASE WHEN element = 'TMIN' THEN value END), 0.0) AS sum_tmin,
         count(CASE WHEN element = 'TMIN' THEN value END) AS n_tmin,
         coalesce(sum(CASE WHEN element = 'TMAX' THEN value END), 0.0) AS sum_tmax,
         count(CASE WHEN element = 'TMAX' THEN value END) AS n_tmax
  FROM weather_obs
  WHERE {_VALID} AND element IN ('TMIN', 'TMAX')
  GROUP BY station_id
) AS s
"""

REGIONAL_CLIMATE_HISTORY_SQL = f"""
SELECT region, CAST(substr(obs_date, 1, 4) AS INTEGER) AS year, count(DISTINCT station_id) AS n_stations,
       count(CASE WHEN element = 'TMIN' THEN 1 END) AS n_tmin, avg(CASE WHEN element = 'TMIN' THEN value END) AS mean_tmin,
       count(CASE WHEN element = 'TMAX' THEN 1 END) AS n_tmax, avg(CASE WHEN element = 'TMAX' THEN value END) AS mean_tmax
FROM weather_obs LEFT JOIN stations USING (station_id)
WHERE {_VALID} AND element IN ('TMIN', 'TMAX')
GROUP BY ALL
"""

STATION_DAYS_SQL = f"""
SELECT station_id, obs_date, max(CASE WHEN element = 'TMIN' THEN value END) AS tmin,
       max(CASE WHEN element = 'TMAX' THEN value END) AS tmax
FROM (SELECT *, rank() OVER (PARTITION BY station_id, obs_date, element ORDER BY loaded_at DESC) AS age
      FROM weather_obs WHERE {_VALID} AND element IN ('TMIN', 'TMAX')) AS s
WHERE age = 1
GROUP BY ALL
"""

HEAT_WAVES_SQL = f"""
WITH days AS (SELECT station_id, obs_date, tmax, CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day
              FROM ({STATION_DAYS_SQL}) AS d WHERE tmax IS NOT NULL),
limits AS (SELECT station_id, quantile_disc(tmax, 0.95) AS threshold FROM days WHERE day IS NOT NULL GROUP BY station_id),
hot AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS run
        FROM days JOIN limits USING (station_id) WHERE day IS NOT NULL AND tmax > threshold)
SELECT station_id, min(obs_date) AS first_date, max(obs_date) AS last_date, CAST(count(*) AS INTEGER) AS n_days,
       max(tmax) AS max_tmax, any_value(threshold) AS threshold
FROM hot GROUP BY station_id, run
"""

READINGS_AS_OF_SQL = f"""
WITH loaded AS (SELECT station_id, obs_date, element, loaded_at, max(value + 0.0) AS value
                FROM weather_obs WHERE {_VALID} AND element IN ('TMIN', 'TMAX') GROUP BY ALL),
changes AS (SELECT * FROM loaded
            QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY station_id, obs_date, element ORDER BY loaded_at))
SELECT station_id, obs_date, element, value, loaded_at AS known_from,
       lead(loaded_at) OVER (PARTITION BY station_id, obs_date, element ORDER BY loaded_at) AS known_to
FROM changes
"""

STATION_BREAKS_SQL = f"""
WITH placed AS (SELECT station_id, min({{'lat': radians(latitude), 'lon': radians(longitude)}}) AS spot FROM stations
                WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY station_id),
series AS (SELECT station_id, year, spot, mean_tmax - avg(mean_tmax) OVER (PARTITION BY station_id) AS level
           FROM ({STATION_YEAR_MEANS_SQL}) AS y JOIN placed USING (station_id) WHERE mean_tmax IS NOT NULL),
present AS (SELECT DISTINCT station_id, spot FROM series),
near AS (SELECT a.station_id, b.station_id AS neighbour FROM present AS a JOIN present AS b ON a.station_id <> b.station_id
         QUALIFY row_number() OVER (PARTITION BY a.station_id ORDER BY round(12742 * asin(sqrt(least(1,
           sin((a.spot.lat - b.spot.lat) / 2) ** 2 + cos(a.spot.lat) * cos(b.spot.lat) * sin((a.spot.lon - b.spot.lon) / 2) ** 2))), 6),
           b.station_id) <= 10),
around AS (SELECT near.station_id, year, avg(level) AS around FROM near JOIN series ON neighbour = series.station_id GROUP BY ALL),
d AS (SELECT station_id, year, level - around AS d FROM series JOIN around USING (station_id, year)),
z AS (SELECT *, (d - avg(d) OVER s) / stddev_samp(d) OVER s AS z, count(*) OVER s AS n, row_number() OVER (s ORDER BY year) AS k
      FROM d WINDOW s AS (PARTITION BY station_id)
      QUALIFY n >= 10 AND max(d) OVER s - min(d) OVER s > 5e-7),
cuts AS (SELECT a.station_id, a.n, a.k, min(b.year) FILTER (b.k > a.k) AS break_year,
                avg(b.d) FILTER (b.k > a.k) - avg(b.d) FILTER (b.k <= a.k) AS shift,
                a.k * avg(b.z) FILTER (b.k <= a.k) ** 2 + (a.n - a.k) * avg(b.z) FILTER (b.k > a.k) ** 2 AS statistic
         FROM z AS a JOIN z AS b ON a.station_id = b.station_id WHERE a.k < a.n GROUP BY a.station_id, a.n, a.k)
SELECT station_id, CAST(n AS INTEGER) AS n_years, break_year, shift, statistic FROM cuts
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(statistic, 6) DESC, k) = 1
"""
