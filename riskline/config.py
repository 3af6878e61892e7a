"""Session construction and the shared work folder for job artefacts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "riskline", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution, UTC time and a RocksDB state store."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Local sessions without one get a fresh folder of their own; a cluster
    session must name a shared folder, because executors on other machines
    cannot see a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskline-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root that belongs to this application."""
    root = checkpoint_root(spark).rstrip("/")
    app = spark.sparkContext.applicationId
    return "/".join([root, "riskline", app, *parts])


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under this application's run folder."""
    return run_folder(spark, f"{name}-{uuid.uuid4().hex[:12]}")
