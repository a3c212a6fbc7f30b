"""Shifts of stations against their neighbours, planted and by a DuckDB statement."""

from __future__ import annotations

import random

import pytest

from brightwork.operators.station_breaks import largest_shifts, nearest_stations, neighbour_differences
from brightwork.plans import climate_queries as cq
from tests.oracle import assert_same_rows
from tests.test_nearest_station import distance


def test_same_as_a_comparison_with_all_stations(spark, mid_dir, odd_dir):
    assert assert_same_rows(cq.station_breaks(spark, mid_dir), mid_dir, cq.STATION_BREAKS_SQL, 6) > 0
    assert_same_rows(cq.station_breaks(spark, odd_dir), odd_dir, cq.STATION_BREAKS_SQL, 6)


@pytest.mark.parametrize("size", [0, 1, 4, 60])
def test_nearest_anywhere(spark, size):
    # A dense group, far stations at the poles and the date line, and some at one place.
    rng = random.Random(size)
    spots = [(rng.uniform(40, 41), rng.uniform(5, 6)) for _ in range(size - size // 3)]
    spots += [rng.choice([(89.9, 3.0), (-90.0, 0.0), (0.5, 179.9), (0.4, -180.0), (10.0, 10.0)]) for _ in range(size // 3)]
    at = {f"S{i:02}": spot for i, spot in enumerate(spots)}
    found = nearest_stations(spark.createDataFrame([(s, *p) for s, p in at.items()], "station_id string, latitude double, longitude double"), 5)
    expected = {(s, o) for s in at for _, o in sorted((round(distance(*at[s], *at[o]), 6), o) for o in at if o != s)[:5]}
    assert set(map(tuple, found.collect())) == expected


def test_a_moved_station_is_found(spark):
    # Made-up years: all stations share the weather, one moves in 2004 to a place three degrees warmer.
    rng = random.Random(1)
    weather = {year: rng.uniform(-20, 20) for year in range(1990, 2010)}
    yearly = [(f"S{i}", year, 100.0 + 5 * i + w + rng.uniform(-1, 1) + (30 if i == 3 and year >= 2004 else 0))
              for i in range(12) for year, w in weather.items()] + [("S3", 2010, None), ("far", 1990, 1.0)]
    places = [(f"S{i}", 45.0 + i / 100, 7.0) for i in range(12)] + [("far", None, 7.0), (None, 1.0, 1.0)]
    breaks = largest_shifts(neighbour_differences(
        spark.createDataFrame(yearly, "station_id string, year int, mean_tmax double"),
        spark.createDataFrame(places, "station_id string, latitude double, longitude double")))
    found = {r.station_id: r for r in breaks.collect()}
    assert max(found.values(), key=lambda r: r.statistic).station_id == "S3" and len(found) == 12
    assert (found["S3"].n_years, found["S3"].break_year) == (20, 2004) and 28 < found["S3"].shift < 32


def test_series_that_never_change_have_no_break(spark):
    rows = [("flat", year, 0.1) for year in range(20)] + [("short", year, float(year)) for year in range(9)]
    assert largest_shifts(spark.createDataFrame(rows, "station_id string, year int, difference double")).isEmpty()
