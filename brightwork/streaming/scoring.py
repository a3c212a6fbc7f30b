"""Score checklists with a saved forest as their lines arrive.

The model is loaded once when the stream starts.  Each micro-batch is
cleaned with exactly the batch job's projection; its predictions and its
clean and rejected lines are written to ``predictions/batch_id=<n>/`` and
``checked/batch_id=<n>/``, so a replayed batch rewrites the same folders and
nothing is lost or repeated across a restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.operators import forest
from brightwork.plans.forest_jobs import scoring_examples, write_checked
from brightwork.sources import load_model
from brightwork.streaming.running import LINE_TABLE_SCHEMA, parquet_stream


def score_stream(spark: SparkSession, model_dir: str, source_dir: str, sink_dir: str,
                 checkpoint: str, files_per_batch: int | None = None) -> None:
    """Score every line available in ``source_dir``, then stop."""
    model = load_model(model_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        clean = write_checked(batch.select("line_id", "line"), f"{sink_dir}/checked/batch_id={batch_id}", "overwrite")
        scored = forest.predict(model, scoring_examples(clean))
        (scored.select("line_id", "sampling_id", F.col("prediction").cast("int").alias("prediction"))
         .write.mode("overwrite").parquet(f"{sink_dir}/predictions/batch_id={batch_id}"))

    lines = parquet_stream(spark, source_dir, LINE_TABLE_SCHEMA, files_per_batch)
    query = (lines.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(score_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scored_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir}/predictions").select("line_id", "sampling_id", "prediction")
