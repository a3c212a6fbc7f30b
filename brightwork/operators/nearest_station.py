"""The day's weather at the station nearest to a place.

Places and stations meet by day and by cell of a grid whose cells are at least as wide as the
search reaches, so a place looks at its own cell and those around it, whatever the number of
stations.  Rings of cells have fewer cells towards the poles, and the last cell of a ring is next
to the first.
"""

from __future__ import annotations

from math import degrees

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _cells_around(ring: Column, height: float) -> Column:
    """Cells in a ring of the grid; each is at least ``height`` degrees of a great circle wide."""
    outer = F.least(F.greatest(F.abs(ring * height), F.abs((ring + 1) * height)), F.lit(90.0))
    return F.greatest(F.floor(F.cos(F.radians(outer)) * 360 / height), F.lit(1))


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance on a sphere, by the haversine formula, which is exact for near places."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    away = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(away, F.lit(1.0))))


def on_earth(lat: Column, lon: Column) -> Column:
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _cell(lon: Column, ring: Column, height: float) -> Column:
    return F.floor((lon + 180) / (F.lit(360.0) / _cells_around(ring, height)))


def _grid_height(reach_km: float) -> float:
    """Height of the grid's rings: slightly more than the reach, so that rounding moves no station out of the cells around."""
    return degrees(reach_km / EARTH_RADIUS_KM) * (1 + 1e-6)


def listed_in_cells(stations: DataFrame, reach_km: float) -> DataFrame:
    """Stations with a position, and their cell: ``station_id, ring, cell, at_lat, at_lon``."""
    height, ring = _grid_height(reach_km), F.col("ring")
    return (stations.where(on_earth(F.col("latitude"), F.col("longitude"))).withColumn("ring", _ring(F.col("latitude"), height))
            .withColumn("cell", F.pmod(_cell(F.col("longitude"), ring, height), _cells_around(ring, height)))
            .select("station_id", "ring", "cell", F.col("latitude").alias("at_lat"), F.col("longitude").alias("at_lon")))


def cells_in_reach(places: DataFrame, reach_km: float) -> DataFrame:
    """``places`` once for each ``ring, cell`` that may hold a station within reach."""
    height, latitude, longitude = _grid_height(reach_km), F.col("latitude"), F.col("longitude")
    low, ring = F.radians(F.lit(height)), _ring(latitude, height)
    # How far the reach goes to the east and west; near a pole it goes all the way round.
    wide = F.when(F.abs(latitude) + height < 90, F.degrees(F.asin(F.sin(low) / F.cos(F.radians(latitude))))).otherwise(180.0)
    return (places.withColumn("wide", wide).withColumn("ring", F.explode(F.sequence(ring - 1, ring + 1)))
            .withColumn("cells", _cells_around(F.col("ring"), height))
            .withColumn("first", _cell(longitude - F.col("wide"), F.col("ring"), height))
            .withColumn("last", F.least(_cell(longitude + F.col("wide"), F.col("ring"), height), F.col("first") + F.col("cells") - 1))
            .withColumn("cell", F.explode(F.sequence("first", "last")))
            .withColumn("cell", F.pmod("cell", "cells")).select(*places.columns, "ring", "cell"))


def nearest_station_days(places: DataFrame, days: DataFrame, stations: DataFrame, reach_km: float = 100.0) -> DataFrame:
    """``places(obs_date, latitude, longitude)`` with ``station_id, distance_km, tmin, tmax`` of the nearest station.

    Only stations with a row in ``days(station_id, obs_date, tmin, tmax)`` for the date and a
    position in ``stations``, at most ``reach_km`` away, count; of equally near ones the first by
    ``station_id``.  Repeated places come back once, those without a station or position not at all.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    known = days.join(listed_in_cells(stations, reach_km), "station_id")
    dated = places.select("obs_date", "latitude", "longitude").where(on_earth(latitude, longitude) & F.col("obs_date").isNotNull())
    asked = cells_in_reach(dated.distinct(), reach_km)
    away = distance_km(latitude, longitude, F.col("at_lat"), F.col("at_lon"))
    near = asked.join(known, ["obs_date", "ring", "cell"]).withColumn("distance_km", away).where(F.col("distance_km") <= reach_km)
    # To the millimetre, so that rounding does not part stations that are equally near.
    best = F.min(F.struct(F.round("distance_km", 6), "station_id", "distance_km", "tmin", "tmax")).alias("best")
    return near.groupBy("obs_date", "latitude", "longitude").agg(best).select(
        "obs_date", "latitude", "longitude", "best.station_id", "best.distance_km", "best.tmin", "best.tmax")


def _ring(lat: Column, height: float) -> Column:
    return F.floor(lat / height)


def checklist_weather(checklists: DataFrame, days: DataFrame, stations: DataFrame, reach_km: float = 100.0) -> DataFrame:
    """Checklists with the weather at the nearest station: :func:`nearest_station_days` for each row.

    ``checklists`` has ``obs_date, latitude, longitude`` among its columns; all rows stay, with nulls
    where no station matches.
    """
    key = ["obs_date", "latitude", "longitude"]
    placed = F.col("obs_date").isNotNull() & on_earth(F.col("latitude"), F.col("longitude"))
    found = checklists.where(placed).join(nearest_station_days(checklists, days, stations, reach_km), key, "left")
    # Rows without a place would all meet in one task of the join.
    nowhere = checklists.where(~placed)
    for name in ("station_id", "distance_km", "tmin", "tmax"):
        nowhere = nowhere.withColumn(name, F.lit(None).cast(found.schema[name].dataType))
    return found.unionByName(nowhere)
