"""Session settings and the shared work folder.

The timeline is built per game: after the latest landing of each game is
chosen, the event rows are hash-partitioned by ``game_id`` and every later
window, aggregate and join of the pipeline has ``game_id`` among its keys.
``spark.sql.requireAllClusterKeysForCoPartition=false`` lets those joins reuse
the ``game_id`` partitioning instead of reshuffling on the full key; a single
game is a bounded document (a few hundred events), so the co-partitioned join
cannot be skewed by it. Results are the same with or without the setting.

Landed documents hold hundreds of events each, and Spark's Parquet reader holds a
whole batch of rows in memory, 4,096 of them by default: more than a million events
for each task. ``spark.sql.parquet.columnarReaderBatchSize`` keeps that small.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}
# Bounds on the status data the driver keeps for finished work; plans of the
# timeline are large, and a long-lived session runs many of them.
STATUS_RETENTION = {
    "spark.sql.ui.retainedExecutions": "50",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "400",
    "spark.ui.retainedTasks": "20000",
}


def build_session(master: str | None = None, app_name: str = "huckline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the pipeline is tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **STATUS_RETENTION}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_pipeline_conf(spark: SparkSession) -> None:
    """Sets the session options that only change plans, never results."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key in ("spark.sql.requireAllClusterKeysForCoPartition", "spark.sql.parquet.columnarReaderBatchSize"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs in
    local mode (tests, a laptop) a fresh local folder is made and registered;
    on a cluster an unset directory is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="huckline-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root, unique to this run.

    Whatever Spark writes there makes the folder, wherever the root lies.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder, which cuts its lineage.

    What a lost executor held is read again, not computed again. The table stays
    until whoever owns the checkpoint folder clears it.
    """
    path = fresh_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Sends this package to the Python workers, once for each application.

    Operators that run Python inside tasks need it where it is not installed.
    """
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        source = os.path.dirname(os.path.abspath(__file__))
        packed = os.path.join(tempfile.mkdtemp(prefix="huckline-"), "huckline")
        context.addPyFile(shutil.make_archive(packed, "zip", os.path.dirname(source), os.path.basename(source)))
        _shared_with.add(context.applicationId)


_shared_with: set[str] = set()
