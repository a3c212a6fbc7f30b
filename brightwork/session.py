"""Session-level helpers: where durable intermediate data goes.

Iterative jobs (PageRank) and jobs that hand data from one run to the next
(model, graph snapshot, stream checkpoints) need a folder every executor can
reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private folder, which is
what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a fresh folder is made and recorded in the
    session conf; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf_value = spark.conf.get(CHECKPOINT_CONF, None)
    if not conf_value:
        conf_value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not conf_value:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        conf_value = tempfile.mkdtemp(prefix="brightwork-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, conf_value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_value)
    return conf_value


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/brightwork-work/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, keep_partitioning: bool = False,
                shuffle_partitions: int | None = None) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    With ``keep_partitioning`` the checkpoint job runs without adaptive
    re-planning, so the checkpointed table reports the hash partitioning it
    was written with and a later join on that key needs no exchange (an
    adaptively planned checkpoint reports its partitioning as unknown).
    ``shuffle_partitions`` fixes the partition count of the exchanges planned
    for ``df`` (so they match tables it joins that were partitioned before).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    settings = {}
    if keep_partitioning:
        settings["spark.sql.adaptive.enabled"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return df.checkpoint(eager=True)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
