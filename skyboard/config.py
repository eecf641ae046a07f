"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "skyboard", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the boards rely on.

    Feed times carry no zone, so the session zone stays UTC and formatting
    never shifts wall-clock times.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there, so a lost executor
    never loses finished work. A session without the setting falls back to a
    folder under the warehouse directory; on a cluster, name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:  # a running session can't be given the setting
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/skyboard/{name}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone; zone-less feed times must format unchanged."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
