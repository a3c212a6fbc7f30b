"""Round trips through the writers and readers."""

from __future__ import annotations

from brightwork.sources import (load_graph, save_graph, write_pairs, write_predictions,
                                write_series_report, write_station_report)


def _text(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_station_and_series_reports(spark, scratch):
    means = spark.createDataFrame([("S1", -20.0, 210.0), ("S2", None, 70.0)],
                                  "station_id string, mean_tmin double, mean_tmax double")
    write_station_report(means, f"{scratch}/spaced")
    write_station_report(means, f"{scratch}/compact", sep=",")
    assert _text(spark, f"{scratch}/spaced") == ["S1, -20.0, 210.0", "S2, None, 70.0"]
    assert _text(spark, f"{scratch}/compact") == ["S1,-20.0,210.0", "S2,None,70.0"]
    yearly = spark.createDataFrame([("S1", 1992, 10.0, 330.0), ("S1", 1991, -50.0, 150.0),
                                    ("S3", 1992, -20.0, None)],
                                   "station_id string, year int, mean_tmin double, mean_tmax double")
    write_series_report(yearly, f"{scratch}/series")
    assert _text(spark, f"{scratch}/series") == ["S1,[(1991,-50.0,150.0),(1992,10.0,330.0)]",
                                                 "S3,[(1992,-20.0,None)]"]


def test_pairs_and_predictions(spark, scratch):
    ranks = spark.createDataFrame([("a, b", 0.000982), ("x[1]", 0.5)], "page string, rank double")
    write_pairs(ranks, f"{scratch}/tab")
    write_pairs(ranks, f"{scratch}/pair", style="pair")
    assert _text(spark, f"{scratch}/tab") == ["a, b\t9.82E-4", "x[1]\t0.5"]
    assert _text(spark, f"{scratch}/pair") == ["(a, b,9.82E-4)", "(x[1],0.5)"]
    counts = spark.createDataFrame([("the", 3)], "word string, n bigint")
    write_pairs(counts, f"{scratch}/counts", key="word", value="n")
    assert _text(spark, f"{scratch}/counts") == ["the\t3"]
    preds = spark.createDataFrame([("S000123", 1.0), ("S9900000001", 0.0)],
                                  "sampling_id string, prediction double")
    write_predictions(preds, f"{scratch}/parts")
    assert _text(spark, f"{scratch}/parts") == ["S000123,1", "S9900000001,0"]


def test_graph_snapshot_round_trip(spark, scratch):
    rows = [("dummy", ["a, b", "x[1]"], 2, 0.25, 5), ("a, b", [], 0, 0.5, 5), ("x[1]", [], 0, 0.25, 5)]
    graph = spark.createDataFrame(rows, "page string, links array<string>, out_degree bigint, "
                                        "rank double, rounds int")
    save_graph(graph, f"{scratch}/snap")
    back = sorted(tuple(r) for r in load_graph(spark, f"{scratch}/snap").collect())
    assert back == sorted((p, list(ls), d, r, k) for p, ls, d, r, k in rows)
