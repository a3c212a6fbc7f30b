"""The year in which a station's temperatures shift most against those of its neighbours.

A moved or rebuilt station keeps its name but not its level.  The weather of a year is the same
for stations near each other, so it cancels out in the difference from the neighbours, and a
shift of the station alone is left.
"""

from __future__ import annotations

from math import pi, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.operators.nearest_station import (EARTH_RADIUS_KM, cells_in_reach, distance_km, listed_in_cells,
                                                  on_earth)
from brightwork.session import cut_lineage

#: Digits to which distances, differences and statistics are compared, so that rounding decides nothing.
DIGITS = 6


def nearest_stations(stations: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest others of each station (all, if fewer): ``station_id, neighbour``.

    ``stations`` has ``station_id, latitude, longitude``, each station once and with a position.
    Of equally near ones the first by ``station_id`` count.  The search begins with a circle that
    would hold about one station if they were spread over the whole earth, and only stations that
    find too few look on in one twice as wide.  So the work for a station does not grow with their number.
    """
    total = stations.count()
    wanted, furthest = min(count, total - 1), pi * EARTH_RADIUS_KM
    reach = min(furthest, 2 * EARTH_RADIUS_KM / sqrt(max(total, 1)))
    found, left = None, stations
    order = Window.partitionBy("station_id").orderBy(F.round("distance_km", DIGITS), "neighbour")
    while True:
        others = listed_in_cells(stations, reach).withColumnRenamed("station_id", "neighbour")
        away = distance_km(F.col("latitude"), F.col("longitude"), F.col("at_lat"), F.col("at_lon"))
        near = (cells_in_reach(left, reach).join(others, ["ring", "cell"]).where("station_id != neighbour")
                .withColumn("distance_km", away))
        if reach < furthest:
            near = near.where(F.round("distance_km", DIGITS) <= reach)
        near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
        near = cut_lineage(near.select("station_id", "neighbour", "place"))
        full = near.where(F.col("place") == wanted).select("station_id")
        done = near if reach == furthest else near.join(full, "station_id", "left_semi")
        found = done if found is None else found.unionByName(done)
        if reach == furthest:
            return found.select("station_id", "neighbour")
        left = cut_lineage(left.join(full, "station_id", "left_anti"))
        if left.isEmpty():
            return found.select("station_id", "neighbour")
        reach = min(furthest, 2 * reach)


def neighbour_differences(yearly: DataFrame, stations: DataFrame, neighbours: int = 10) -> DataFrame:
    """Yearly TMAX against the neighbours': ``station_id, year, difference``.

    ``yearly`` has ``station_id, year, mean_tmax``, ``stations`` the positions.  Each station's years
    are taken from their own plain mean first.  Years that no neighbour has are left out, as are
    stations without a position; of several positions of one station the smallest counts.
    """
    placed = (stations.where(on_earth(F.col("latitude"), F.col("longitude"))).groupBy("station_id")
              .agg(F.min(F.struct("latitude", "longitude")).alias("at")).select("station_id", "at.*"))
    own = F.col("mean_tmax") - F.avg("mean_tmax").over(Window.partitionBy("station_id"))
    # Written, as the readings behind it would be read again for each step.
    series = cut_lineage(yearly.where("mean_tmax IS NOT NULL").join(placed, "station_id", "left_semi")
                         .select("station_id", "year", own.alias("level")))
    near = nearest_stations(cut_lineage(placed.join(series, "station_id", "left_semi")), neighbours)
    around = (near.join(series.withColumnRenamed("station_id", "neighbour"), "neighbour")
              .groupBy("station_id", "year").agg(F.avg("level").alias("around")))
    return series.join(around, ["station_id", "year"]).select("station_id", "year", (F.col("level") - F.col("around")).alias("difference"))


def largest_shifts(differences: DataFrame, min_years: int = 10) -> DataFrame:
    """The most likely break of each series: ``station_id, n_years, break_year, shift, statistic``.

    The standard normal homogeneity test: for every cut of the standardised series, the squared means
    of both parts weighted by their lengths; the largest sum, at the earliest such cut, is the
    ``statistic``.  ``break_year`` is the first year after the cut and ``shift`` the change of the
    mean.  Series of fewer than ``min_years`` and those that never change have no row.
    """
    whole = Window.partitionBy("station_id")
    order, d = whole.orderBy("year"), F.col("difference")
    rows = differences.select(
        "station_id", F.count(d).over(whole).cast("int").alias("n_years"), F.avg(d).over(whole).alias("mean"),
        F.stddev_samp(d).over(whole).alias("deviation"), (F.max(d).over(whole) - F.min(d).over(whole)).alias("spread"),
        F.sum(d).over(whole).alias("total"), F.row_number().over(order).alias("k"),
        F.sum(d).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"), F.lead("year").over(order).alias("break_year"))
    n, k = F.col("n_years"), F.col("k")
    cuts = (rows.where((n >= min_years) & (F.round("spread", DIGITS) > 0) & (k < n))
            .withColumn("before", F.col("upto") / k).withColumn("after", (F.col("total") - F.col("upto")) / (n - k)))
    part = lambda name: F.pow((F.col(name) - F.col("mean")) / F.col("deviation"), 2)
    cuts = cuts.withColumn("statistic", k * part("before") + (n - k) * part("after"))
    best = F.max_by(F.struct("n_years", "break_year", (F.col("after") - F.col("before")).alias("shift"), "statistic"),
                    F.struct(F.round("statistic", DIGITS), -k))
    return cuts.groupBy("station_id").agg(best.alias("best")).select("station_id", "best.*")
