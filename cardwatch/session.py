"""Spark session settings shared by all jobs.

All event times in this system are UTC.  Spark renders and truncates
timestamps in the session time zone, so every job pins it to UTC before
planning anything (alert ids hash the printed timestamp, report days are
UTC calendar days).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings a production session should carry.  Adaptive execution re-plans
#: joins at run time from measured shuffle sizes (broadcasting only sides that
#: are measured to be small) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cardwatch", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Session settings the jobs rely on for correct results or for their plans.
#
# * UTC session zone: report days, alert ids and printed times are UTC.
# * JSON expression optimisation off: with it, Catalyst splits one
#   ``from_json`` whose fields are all used into one pruned parse per field,
#   which parses every topic record sixteen times instead of once.
# * Skewed joins are split even where an aggregation on the same key follows: one
#   corporate customer holds a large share of all transactions.
JOB_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def pin_utc(spark: SparkSession) -> None:
    """Apply the job settings (UTC session zone, single-pass JSON parsing) to a session."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage-cutting tables live under it, so
    that they survive the loss of any executor.  The setting is read from the
    session; callers that run without a cluster (tests) set it themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/cardwatch/{purpose}/{uuid.uuid4().hex}"
