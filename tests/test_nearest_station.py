"""The nearest reporting station against a comparison with all stations."""

from __future__ import annotations

import math
import random

import duckdb
import pytest

from brightwork.operators.nearest_station import checklist_weather, nearest_station_days
from brightwork.plans import climate_queries as cq
from brightwork.plans import forest_queries as fq


def distance(a, b, c, d):
    """Between two positions in degrees, by the angle between vectors."""
    point = lambda lat, lon: (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
    p, q = point(math.radians(a), math.radians(b)), point(math.radians(c), math.radians(d))
    return 6371 * 2 * math.asin(min(1, math.dist(p, q) / 2))


def nearest(place, days, stations):
    lat, lon, day = place
    found = [(round(distance(lat, lon, *stations[s]), 6), s) for s, date in days if date == day and s in stations]
    return min([x for x in found if x[0] <= 100], default=None)


@pytest.mark.parametrize("around", [(0, 0), (0, 180), (89.6, 10), (-89.9, -170), (60, -179.8), (-45.3, 33)])
def test_everywhere_on_earth(spark, around):
    rng = random.Random(str(around))

    def somewhere():
        lat = max(-90.0, min(90.0, around[0] + rng.uniform(-1.5, 1.5)))
        return lat, (around[1] + rng.uniform(-2, 2) / max(math.cos(math.radians(lat)), 0.02) + 180) % 360 - 180

    stations = {f"S{i:02}": somewhere() for i in range(40)}
    stations["S99"] = stations["S98"] = stations["S01"]
    days = [(s, d) for s in stations for d in ("20200101", "20200102") if rng.random() < 0.6]
    places = [(*somewhere(), rng.choice(["20200101", "20200102", "20200103"])) for _ in range(150)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, latitude double, longitude double, obs_date string")
    found = checklist_weather(
        table, spark.createDataFrame([(s, d, 1.0, None) for s, d in days], "station_id string, obs_date string, tmin double, tmax double"),
        spark.createDataFrame([(s, *p) for s, p in stations.items()], "station_id string, latitude double, longitude double")).collect()
    expected = {i: nearest(p, days, stations) for i, p in enumerate(places)}
    assert {r.id: r.station_id for r in found} == {i: x and x[1] for i, x in expected.items()} and len(found) == 150
    assert all(abs(r.distance_km - expected[r.id][0]) < 1e-5 for r in found if r.station_id)
    assert sum(x is not None for x in expected.values()) > 30


def test_places_and_stations_that_are_not_on_earth(spark):
    rows = [(1, None, 0.0, "20200101"), (2, 91.0, 0.0, "20200101"), (3, 0.0, 181.0, "20200101"), (4, 0.0, 0.0, None),
            (5, float("nan"), 0.0, "20200101"), (6, 0.0, -180.0, "20200101"), (7, 90.0, 77.0, "20200101")]
    places = spark.createDataFrame(rows, "id int, latitude double, longitude double, obs_date string")
    days = spark.createDataFrame([(s, "20200101", 5.0, 6.0) for s in "ABCDE"], "station_id string, obs_date string, tmin double, tmax double")
    stations = spark.createDataFrame([("A", 0.0, 180.0), ("B", 90.0, -100.0), ("C", None, 1.0), ("D", -99.9999, 0.0)],
                                     "station_id string, latitude double, longitude double")
    found = {r.id: r.station_id for r in checklist_weather(places, days, stations).collect()}
    assert found == {1: None, 2: None, 3: None, 4: None, 5: None, 6: "A", 7: "B"}
    assert nearest_station_days(places.limit(0), days, stations).count() == nearest_station_days(places, days.limit(0), stations).count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_weather_of_the_checklist_tables(spark, folder, request):
    data = request.getfixturevalue(folder)
    found = fq.checklist_weather(spark, data).collect()
    stations = {r.station_id: (r.latitude, r.longitude) for r in spark.read.parquet(f"{data}/stations.parquet").collect()
                if r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    by_day = {}
    for r in cq.station_days(spark, data).collect():
        by_day.setdefault(r.obs_date, {})[r.station_id] = (r.tmin, r.tmax)
    lines, n = {(r.source, r.line_id): r for r in found}, 0
    for source in ("labeled", "unlabeled"):
        for line_id, line in duckdb.sql(f"SELECT line_id, line FROM '{data}/checklists_{source}.parquet'").fetchall():
            part = line.split(",")
            if len(part) < 1096 or part[4] in ("?", "YEAR") or "?" in part[5:7]:
                continue
            n, row, expected = n + 1, lines[source, line_id], None
            try:
                place, day = (float(part[2]), float(part[3])), f"{int(part[4]):04}{int(part[5]):02}{int(part[6]):02}"
            except ValueError:
                place = None
            if place and abs(place[0]) <= 90 and abs(place[1]) <= 180:
                expected = nearest((*place, day), [(s, day) for s in by_day.get(day, {})], stations)
            assert row.sampling_id == part[0]
            assert row.station_id == (expected and expected[1])
            assert not expected or abs(row.distance_km - expected[0]) < 1e-5
            assert (row.tmin, row.tmax) == (by_day[day][expected[1]] if expected else (None, None))
    assert n == len(found) and any(r.station_id for r in found)
