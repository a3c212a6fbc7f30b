"""Climate queries over the test tables, checked against DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brightwork.operators import climate
from brightwork.plans import climate_queries as cq
from tests.oracle import assert_same_rows

CASES = [
    (cq.mean_tmax_by_station, cq.MEAN_TMAX_BY_STATION_SQL),
    (cq.station_means_report, cq.STATION_MEANS_SQL),
    (cq.element_vs_rest_report, cq.ELEMENT_VS_REST_SQL),
    (cq.station_year_means, cq.STATION_YEAR_MEANS_SQL),
    (cq.station_series_report, cq.STATION_SERIES_SQL),
    (cq.station_year_summaries, cq.STATION_YEAR_SUMMARIES_SQL),
    (cq.observations_typed, cq.OBSERVATIONS_TYPED_SQL),
    (cq.observation_quarantine, cq.OBSERVATION_QUARANTINE_SQL),
    (cq.merge_station_summaries, cq.STATION_MEANS_SQL),
    (cq.regional_climate_history, cq.REGIONAL_CLIMATE_HISTORY_SQL),
    (cq.station_days, cq.STATION_DAYS_SQL),
    (cq.station_element_coverage, cq.STATION_ELEMENT_COVERAGE_SQL),
    (cq.heat_waves, cq.HEAT_WAVES_SQL),
    (cq.readings_as_of, cq.READINGS_AS_OF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, mid_dir, query, sql):
    assert assert_same_rows(query(spark, mid_dir), mid_dir, sql) > 0


def test_quarantine_plus_typed_is_input(spark, mid_dir):
    total = spark.read.parquet(f"{mid_dir}/weather_obs.parquet").count()
    typed = cq.observations_typed(spark, mid_dir).count()
    bad = cq.observation_quarantine(spark, mid_dir).count()
    assert typed + bad == total


def test_summary_upsert_matches_single_pass(spark, mid_dir):
    from tests.oracle import assert_same_rows as same
    same(cq.station_summary_upsert(spark, mid_dir), mid_dir, cq.STATION_SUMMARY_UPSERT_SQL)


def test_coverage_on_odd_tables(spark, odd_dir):
    from tests.oracle import assert_same_rows as same
    same(cq.station_element_coverage(spark, odd_dir), odd_dir, cq.STATION_ELEMENT_COVERAGE_SQL)


def test_new_queries_on_odd_tables(spark, odd_dir):
    assert_same_rows(cq.heat_waves(spark, odd_dir), odd_dir, cq.HEAT_WAVES_SQL)
    assert_same_rows(cq.readings_as_of(spark, odd_dir), odd_dir, cq.READINGS_AS_OF_SQL)


def test_versions_give_back_every_earlier_table(spark, mid_dir):
    obs = spark.read.parquet(f"{mid_dir}/weather_obs.parquet")
    versions = cq.readings_as_of(spark, mid_dir)
    first, last = obs.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    for at in (first, first + (last - first) / 2, last):
        at = F.lit(at).cast(obs.schema["loaded_at"].dataType)
        then, expected = climate.days_as_of(versions, at), climate.station_days(obs.where(F.col("loaded_at") <= at))
        assert set(map(tuple, then.collect())) == set(map(tuple, expected.collect()))


def test_versions_of_many_readings_take_more_partitions(spark, small_dir, monkeypatch):
    obs = spark.read.parquet(f"{small_dir}/weather_obs.parquet")
    expected = set(map(tuple, climate.reading_versions(obs).collect()))
    n = obs.where("element IN ('TMIN', 'TMAX') AND value IS NOT NULL").count()
    monkeypatch.setattr(climate, "READINGS_PER_PARTITION", n // 40)
    versions = climate.reading_versions(obs)
    assert versions.rdd.getNumPartitions() >= 35
    assert set(map(tuple, versions.collect())) == expected


def test_hot_spells(spark):
    # A made-up year: 2 of 40 days may be above the threshold.
    days = [("A", f"202002{d:02}", 10.0) for d in range(1, 28)] + [("A", f"202003{d:02}", 11.0) for d in range(3, 14)]
    days += [("A", "20200229", 30.0), ("A", "20200301", 31.0), ("A", "20200230", 99.0), ("A", "20200302", None), ("B", "20200101", 5.0)]
    found = climate.heat_waves(spark.createDataFrame([(*d, None) for d in days], "station_id string, obs_date string, tmax double, tmin double"))
    assert [tuple(r) for r in found.collect()] == [("A", "20200229", "20200301", 2, 31.0, 11.0)]
