"""Streams over small landing folders: restart, exactly-once and compaction."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brightwork.operators import climate, wordcount
from brightwork.streaming import running, silence, summary_store


def _obs(spark, rows):
    schema = running.OBSERVATION_TABLE_SCHEMA
    return spark.createDataFrame(rows, schema)


def _row(station, date, element, value, loaded):
    return (station, date, element, value, None, None, None, None, loaded)


def test_restart_continues_without_recount(spark, scratch):
    t = dt.datetime(2000, 1, 1)
    first = [_row("S1", "19991231", "TMAX", 10.0, t), _row("S1", "19991231", "TMIN", -10.0, t),
             _row("S1", "19991231", "TMAX", 10.0, t)]
    late = [_row("S1", "19900101", "TMAX", 40.0, t + dt.timedelta(days=900)),
            _row("S2", "2000010", "TMAX", 5.0, t + dt.timedelta(days=1))]
    _obs(spark, first).write.parquet(f"{scratch}/land/0001")
    source = f"{scratch}/land/*/*.parquet"

    def run_once():
        stream = running.parquet_stream(spark, source, running.OBSERVATION_TABLE_SCHEMA, 1)
        running.run_to_end(climate.station_means(stream), f"{scratch}/sink", f"{scratch}/ckpt")

    run_once()
    _obs(spark, late).write.parquet(f"{scratch}/land/0002")
    run_once()
    run_once()
    got = {r.station_id: (r.mean_tmin, r.mean_tmax)
           for r in running.latest(spark, f"{scratch}/sink", ["station_id"]).collect()}
    assert got == {"S1": (-10.0, 20.0)}

    running.compact(spark, f"{scratch}/sink", ["station_id"], f"{scratch}/snap")
    _obs(spark, [_row("S1", "20000102", "TMIN", -20.0, t)]).write.parquet(f"{scratch}/land/0003")
    run_once()
    got = {r.station_id: (r.mean_tmin, r.mean_tmax)
           for r in running.latest(spark, f"{scratch}/sink", ["station_id"], f"{scratch}/snap").collect()}
    assert got == {"S1": (-15.0, 20.0)}


def test_word_count_stream(spark, scratch):
    lines = spark.createDataFrame([(1, "a b a"), (2, ""), (3, "b\tc")], "line_id bigint, line string")
    lines.write.parquet(f"{scratch}/land/0001")
    stream = running.parquet_stream(spark, f"{scratch}/land/*/*.parquet", running.LINE_TABLE_SCHEMA)
    running.run_to_end(wordcount.word_count(stream), f"{scratch}/sink", f"{scratch}/ckpt")
    got = {r.word: r.n for r in running.latest(spark, f"{scratch}/sink", ["word"]).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_summary_store_days_and_reruns(spark, scratch):
    t = dt.datetime(2000, 1, 1, 12)
    rows = [_row("S1", "19991231", "TMAX", 10.0, t), _row("S1", "19991231", "TMIN", -10.0, t),
            _row("S1", "20000101", "TMAX", 30.0, t + dt.timedelta(days=1)),
            _row("S2", "20000101", "PRCP", 3.0, t + dt.timedelta(days=2)),
            _row("S3", "20000101", "TMIN", 1.0, t + dt.timedelta(days=3))]
    obs = _obs(spark, rows)
    store = f"{scratch}/store"
    assert summary_store.apply_load_days(spark, obs, store, dt.date(2000, 1, 1)) == 1
    first = {r.station_id: (r.n_tmin, r.n_tmax) for r in summary_store.stored_summary(spark, store).collect()}
    assert first == {"S1": (1, 1)}
    assert summary_store.apply_load_days(spark, obs, store) == 2
    assert summary_store.apply_load_days(spark, obs, store) == 2
    final = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in summary_store.stored_summary(spark, store).collect()}
    single = {r.station_id: (r.mean_tmin, r.mean_tmax) for r in climate.station_means(obs).collect()}
    assert final == single == {"S1": (-10.0, 20.0), "S3": (1.0, None)}
    days = summary_store.applied_days(spark, store).select(F.col("load_day").cast("string")).collect()
    assert sorted(r[0] for r in days) == ["2000-01-01", "2000-01-02", "2000-01-03", "2000-01-04"]


def test_summary_store_keeps_the_current_day_open(spark, scratch):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    old = [_row("S1", "20000101", "TMAX", 10.0, now - dt.timedelta(days=2)), _row("S1", "20000101", "TMAX", 99.0, None)]
    today = [_row("S1", "20000102", "TMAX", 20.0, now)]
    later = [_row("S1", "20000103", "TMAX", 60.0, now)]
    store = f"{scratch}/store"
    assert summary_store.apply_load_days(spark, _obs(spark, old + today), store) == 1
    assert [r.n_undated for r in summary_store.applied_days(spark, store).collect()] == [1]
    # The day ends after more of its readings have arrived.
    assert summary_store.apply_load_days(spark, _obs(spark, old + today + later), store, now.date()) == 2
    assert [(r.n_tmax, r.mean_tmax) for r in summary_store.stored_summary(spark, store).collect()] == [(3, 30.0)]


def test_summary_store_without_its_log_is_an_error(spark, scratch):
    _obs(spark, []).select("station_id").write.parquet(f"{scratch}/store/versions/version=1")
    with pytest.raises(RuntimeError, match="no log"):
        summary_store.apply_load_days(spark, _obs(spark, []), f"{scratch}/store")


def test_summary_store_reads_only_new_loads(spark, scratch, capsys):
    t = dt.datetime(2000, 1, 1, 12)
    _obs(spark, [_row("S1", "19991231", "TMAX", 10.0, t)]).write.parquet(f"{scratch}/obs")
    obs = spark.read.parquet(f"{scratch}/obs")
    summary_store.due_readings(obs, dt.date(2000, 1, 1), dt.date(2000, 1, 5)).explain()
    pushed = capsys.readouterr().out.split("PushedFilters")[1]
    assert "GreaterThanOrEqual(loaded_at,2000-01-02" in pushed and "LessThan(loaded_at,2000-01-06" in pushed


def test_silent_stations_are_reported_once(spark, scratch):
    at = lambda days, **more: dt.datetime(2000, 1, 1) + dt.timedelta(days=days, **more)
    source, sink = f"{scratch}/land/*/*.parquet", f"{scratch}/sink"

    def land(number, *seen):
        _obs(spark, [_row(s, None, "PRCP", None, t) for s, t in seen]).write.parquet(f"{scratch}/land/{number:04}")
        for _ in range(2):
            silence.watch_stations(spark, source, sink, f"{scratch}/ckpt", 1)
        return sorted(map(tuple, silence.station_alerts(spark, sink).collect()), key=repr)

    # Thirty days are not yet a silence, a microsecond more is one.
    assert land(1, ("A", at(0)), ("A", at(0)), ("B", at(0)), ("B", at(30))) == []
    assert land(2, ("B", at(30, microseconds=1))) == [("A", at(0), None)]
    assert land(3, ("A", at(50)), ("B", at(55))) == [("A", at(0), at(50))]
    # A late reading shortens the silence, another one ends it.
    assert land(4, ("A", at(10)), ("C", at(1))) == [("A", at(10), at(50)), ("C", at(1), None)]
    assert land(5, ("A", at(25))) == [("C", at(1), None)]
