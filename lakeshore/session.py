"""Session helpers: building a session for local runs and finding shared work folders.

Jobs that write tables (bronze, silver, the fact, summaries, stream checkpoints) need a folder that every
executor can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the
session and only filled in when unset, as in local runs and tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "lakeshore", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution stays on so shuffle partitions coalesce at small scale and skewed join partitions split at
    large scale; the time zone is pinned to UTC because the landing calendar is UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir``.

    Only a local session (one machine, as in tests) uses a folder under its warehouse when the setting is unset; on a
    cluster a machine-local folder would not be visible to the executors, so the setting is required there."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster (e.g. on the object store)")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one job run (nothing is ever reused or cleared)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_prefix(label: str = "lake") -> str:
    """A unique catalog prefix, so that separate job runs in one session never share table names."""
    return f"{label}_{uuid.uuid4().hex[:8]}"
