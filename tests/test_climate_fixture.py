"""Climate operators and jobs on a small hand-made CSV, including odd rows."""

from __future__ import annotations

import gzip
import os

import pytest

from brightwork.operators import climate
from brightwork.plans import climate_jobs, climate_queries
from brightwork.sources import read_observations

# Eight-field readings in the by-year layout; values are invented.
ROWS_1991 = """S1,19910101,TMAX,100,,,E,
S1,19910102,TMAX,200,,,E,0700
S1,19910101,TMIN,-50,,,E,
S1,19910101,PRCP,30,,,E,
S2,19910101,TMAX,70,,,E,
S4,19910101,PRCP,5,,,E,
"""
ROWS_1992 = """S1,19920101,TMAX,330,,I,E,
S1,19920101,TMIN,10,,,E,
S3,19920101,TMIN,-20,,,E,
S5,1992010,TMAX,10,,,E,
S5,19920102,TMAX,,,,E,
S6,19920102,tmax,10,,,E,
S6,19920102, TMIN,10,,,E,
"""


@pytest.fixture
def obs_dir(scratch):
    os.makedirs(f"{scratch}/obs")
    with open(f"{scratch}/obs/1991.csv", "w") as fh:
        fh.write(ROWS_1991)
    with gzip.open(f"{scratch}/obs/1992.csv.gz", "wt") as fh:
        fh.write(ROWS_1992)
    return f"{scratch}/obs"


def _rows(df, key="station_id"):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_station_means(spark, obs_dir):
    obs = read_observations(spark, obs_dir)
    assert _rows(climate.station_means(obs)) == {
        "S1": (-20.0, 210.0), "S2": (None, 70.0), "S3": (-20.0, None)}


def test_mean_tmax(spark, obs_dir):
    assert _rows(climate.mean_tmax(read_observations(spark, obs_dir))) == {
        "S1": (210.0,), "S2": (70.0,)}


def test_element_vs_rest(spark, obs_dir):
    got = _rows(climate.element_vs_rest(read_observations(spark, obs_dir)))
    assert got["S1"] == (-20.0, 165.0)
    assert got["S2"] == (None, 70.0)
    assert got["S3"] == (-20.0, None)
    assert got["S4"] == (None, 5.0)
    # Other spellings are "the rest"; the bad date and the missing value are not counted.
    assert got["S6"] == (None, 10.0)
    assert "S5" not in got


def test_series_and_merge(spark, obs_dir):
    obs = read_observations(spark, obs_dir)
    series = {r.station_id: [tuple(e) for e in r.series]
              for r in climate.station_series(climate.yearly_means(obs)).collect()}
    assert series == {"S1": [(1991, -50.0, 150.0), (1992, 10.0, 330.0)],
                      "S2": [(1991, None, 70.0)], "S3": [(1992, -20.0, None)]}
    flat = sorted(tuple(r) for r in climate.flatten_series(
        climate.station_series(climate.yearly_means(obs))).collect())
    assert flat == sorted(tuple(r) for r in climate.yearly_means(obs).collect())
    yearly = climate.summarize(obs, ("station_id", "year"))
    batches = [yearly.where(f"year = {y}") for y in (1991, 1992)]
    merged = _rows(climate.merge_summaries(*batches))
    assert merged["S1"] == (-20.0, 210.0)


def test_quarantine_reasons(spark, obs_dir):
    bad = climate.quarantined_observations(read_observations(spark, obs_dir)).collect()
    assert sorted((r.station_id, r.reason) for r in bad) == [("S5", "bad_date"), ("S5", "null_value")]


def test_report_jobs_write_expected_lines(spark, obs_dir, scratch):
    climate_jobs.station_means_job(spark, obs_dir, f"{scratch}/means")
    lines = {r.value for r in spark.read.text(f"{scratch}/means/report").collect()}
    assert lines == {"S1, -20.0, 210.0", "S2, None, 70.0", "S3, -20.0, None"}
    climate_jobs.station_means_job(spark, obs_dir, f"{scratch}/compact", sep=",")
    lines = {r.value for r in spark.read.text(f"{scratch}/compact/report").collect()}
    assert "S2,None,70.0" in lines
    climate_jobs.station_series_job(spark, obs_dir, f"{scratch}/series")
    lines = {r.value for r in spark.read.text(f"{scratch}/series/report").collect()}
    assert "S1,[(1991,-50.0,150.0),(1992,10.0,330.0)]" in lines
    assert "S3,[(1992,-20.0,None)]" in lines


def test_job_refuses_to_overwrite(spark, obs_dir, scratch):
    climate_jobs.station_means_job(spark, obs_dir, f"{scratch}/once")
    with pytest.raises(Exception):
        climate_jobs.station_means_job(spark, obs_dir, f"{scratch}/once")


def test_malformed_csv_fails(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write("S1,19910101,TMAX,not-a-number,,,E,\n")
    with pytest.raises(Exception):
        climate.station_means(read_observations(spark, path)).collect()


def test_station_coverage(spark, obs_dir):
    got = _rows(climate.station_coverage(read_observations(spark, obs_dir)))
    assert got["S1"] == (1991, 1992, 2, 3, 1, 0)
    assert got["S4"] == (1991, 1991, 0, 0, 1, 0)
    assert got["S5"] == (None, None, 0, 0, 0, 2)
    assert got["S6"] == (1992, 1992, 0, 0, 2, 0)


def test_merging_no_summaries(spark, scratch):
    rows = [("S1", "20000101", "PRCP", 1.0)]
    spark.createDataFrame(rows, "station_id string, obs_date string, element string, value double").write.parquet(
        f"{scratch}/weather_obs.parquet")
    assert climate_queries.merge_station_summaries(spark, scratch).count() == 0
