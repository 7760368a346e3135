"""Session helpers: checkpoint folder, staging paths and a ready-made session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names, setting one only in local mode.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage; a
    machine-local folder would lose checkpoints with their executor.  A local
    session without the setting gets a fresh folder under the system temp dir.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; checkpoints cannot live on one machine"
            )
        configured = tempfile.mkdtemp(prefix="starhouse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run's staging data."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starhouse-{name}-{uuid.uuid4().hex[:12]}"


def build_session(master: str | None = None, app_name: str = "starhouse", **conf: str) -> SparkSession:
    """A session with the settings the warehouse jobs assume (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if os.environ.get("STARHOUSE_QUIET", "1") == "1":
        spark.sparkContext.setLogLevel("ERROR")
    return spark
