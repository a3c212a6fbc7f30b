"""Running aggregates over streams of readings or text lines.

Each stream is a batch aggregation (``climate.station_means``,
``wordcount.word_count`` and the like) applied to a stream, in update mode.  Spark
keeps the running sums and counts in its checkpointed state store; every
micro-batch writes the rows it changed to ``<sink>/batch_id=<n>/``.  A batch
replayed after a failure rewrites the same folder with the same rows, so the
sink is exactly-once, and a restart from the checkpoint continues where the
last committed batch ended.  :func:`latest` folds the update log into the
current table: per key, the row of the highest batch.

No watermark is set: late readings still update their station or
station-year, and the state holds one entry per key (stations, station-years
or distinct tokens), which grows with the key space, not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Keeps the running sums on local disk, so a large key space does not have to fit in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

OBSERVATION_TABLE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("station_id", "obs_date", "element")]
    + [StructField("value", DoubleType())]
    + [StructField(name, StringType()) for name in ("m_flag", "q_flag", "s_flag", "obs_time")]
    + [StructField("loaded_at", TimestampNTZType())])
LINE_TABLE_SCHEMA = StructType([StructField("line_id", LongType()), StructField("line", StringType())])


def parquet_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """Files landing in ``source_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# -------------------------------------------------------------- execution

def run_update_log(aggregate: DataFrame, sink_dir: str, checkpoint: str,
                   once: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``aggregate`` in update mode, logging each batch's changed rows.

    ``once=True`` processes everything available now (in as many batches as
    the source allows) and stops; otherwise the query keeps running.
    ``state_partitions`` sizes the state store on the first start (size it to
    the number of keys); a restart keeps the count stored in the checkpoint.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}"))

    writer = (aggregate.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_batch(batch.drop("batch_id"), batch_id)))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    spark = aggregate.sparkSession
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def run_to_end(aggregate: DataFrame, sink_dir: str, checkpoint: str,
               state_partitions: int | None = None) -> None:
    """Process all available input, then stop; errors in the stream are raised."""
    query = run_update_log(aggregate, sink_dir, checkpoint, once=True,
                           state_partitions=state_partitions)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _fold(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*values, F.col("batch_id").alias("_batch")), F.col("batch_id")).alias("_row")
    return (rows.groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values],
                    F.col("_row._batch").alias("batch_id")))


def latest(spark: SparkSession, sink_dir: str, keys: Sequence[str],
           snapshot_dir: str | None = None) -> DataFrame:
    """The current table behind an update log: per key, the highest batch's row.

    With a snapshot written by :func:`compact`, only batch folders newer than
    the snapshot are read (the ``batch_id`` folder filter prunes the rest).
    """
    log = spark.read.parquet(sink_dir)
    if snapshot_dir is not None:
        snapshot = spark.read.parquet(snapshot_dir)
        through = snapshot.agg(F.max("batch_id")).collect()[0][0]
        if through is not None:
            log = snapshot.unionByName(log.where(F.col("batch_id") > F.lit(through)))
    return _fold(log, keys).drop("batch_id")


def compact(spark: SparkSession, sink_dir: str, keys: Sequence[str], snapshot_dir: str,
            previous_snapshot: str | None = None) -> None:
    """Fold the update log (after ``previous_snapshot``, if given) into a new snapshot.

    Each row keeps the batch it came from, so later reads start from the
    snapshot and scan only newer batches.  Nothing is deleted: old batch
    folders stay until a retention policy removes them.
    """
    log = spark.read.parquet(sink_dir)
    if previous_snapshot is not None:
        prior = spark.read.parquet(previous_snapshot)
        through = prior.agg(F.max("batch_id")).collect()[0][0]
        if through is not None:
            log = prior.unionByName(log.where(F.col("batch_id") > F.lit(through)))
    _fold(log, keys).write.parquet(snapshot_dir)
