"""Alerts for weather stations that stop reporting.

The state is a table of reporting runs: per station, spans of time without a silence in them.
Each micro-batch merges its readings into the runs that the batch before it left, and logs the
alerts that this raises, ends or withdraws.  Time is that of the readings, so a silence is noticed
as soon as any other station has reported long enough after it.  A late reading may fall into a
silence and shorten, split or end it, however late it comes.

Every batch writes its runs and alerts to folders of its own number and reads only those of the
batch before, so a batch repeated after a failure writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brightwork.streaming.running import OBSERVATION_TABLE_SCHEMA, latest, parquet_stream

#: Days of 24 hours that may pass between two readings of a station.
QUIET_DAYS = 30
KEY = ["station_id", "last_seen"]


def daily_spans(obs: DataFrame) -> DataFrame:
    """First and last load time per station and day: ``station_id, first_seen, last_seen``.

    Sums up a busy station before anything is shuffled.  Rows without a load time tell nothing.
    """
    return (obs.where("loaded_at IS NOT NULL").groupBy("station_id", F.to_date("loaded_at").alias("day"))
            .agg(F.min("loaded_at").alias("first_seen"), F.max("loaded_at").alias("last_seen")).drop("day"))


def reporting_runs(spans: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Spans of each station joined where at most ``quiet_days`` lie between them."""
    order = Window.partitionBy("station_id").orderBy("first_seen", "last_seen")
    until = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_seen") > until + F.make_dt_interval(F.lit(quiet_days)), F.lit(True))
    return (spans.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
            .groupBy("station_id", "run").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .drop("run"))


def silences(runs: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """The silence after each run: ``station_id, last_seen, back_at``, the last NULL while it lasts.

    After a station's last run there is one if the latest reading of any station is late enough.
    """
    back_at = F.lead("first_seen").over(Window.partitionBy("station_id").orderBy("first_seen"))
    now = runs.agg(F.max("last_seen")).scalar()
    return (runs.select("station_id", "last_seen", back_at.alias("back_at"))
            .where(F.coalesce("back_at", now) > F.col("last_seen") + F.make_dt_interval(F.lit(quiet_days))))


def watch_stations(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                   files_per_batch: int | None = None, quiet_days: int = QUIET_DAYS) -> None:
    """Take in all readings that have landed in ``source_dir`` since the last call, then stop."""
    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spans = daily_spans(batch)
        before = (session.read.schema(spans.schema).parquet(f"{sink_dir}/runs/batch_id={batch_id - 1}") if batch_id
                  else session.createDataFrame([], spans.schema))
        path = f"{sink_dir}/runs/batch_id={batch_id}"
        reporting_runs(spans.unionByName(before), quiet_days).write.mode("overwrite").parquet(path)
        then, now = silences(before, quiet_days), silences(session.read.schema(spans.schema).parquet(path), quiet_days)
        changed = now.exceptAll(then).withColumn("withdrawn", F.lit(False))
        gone = then.join(now, KEY, "left_anti").withColumn("withdrawn", F.lit(True))
        changed.unionByName(gone).write.mode("overwrite").parquet(f"{sink_dir}/alerts/batch_id={batch_id}")

    readings = parquet_stream(spark, source_dir, OBSERVATION_TABLE_SCHEMA, files_per_batch).select("station_id", "loaded_at")
    query = (readings.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(watch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def station_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All alerts as they stand now, from the log: ``station_id, last_seen, back_at``."""
    return latest(spark, f"{sink_dir}/alerts", KEY).where("NOT withdrawn").drop("withdrawn")
