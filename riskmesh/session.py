"""Spark session defaults, shared work folders and secrets."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for: adaptive execution re-plans joins
# from runtime sizes (broadcast only what is measured to be small), splits
# skewed shuffle partitions and coalesces tiny ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "riskmesh",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above (explicit ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; only a session on one machine may go without, and gets a fresh one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="riskmesh-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "riskmesh-work", uuid.uuid4().hex, *parts])


def get_secret(spark: SparkSession, name: str) -> str:
    """Secret from the session conf ``spark.riskmesh.secret.<name>`` or ``RISKMESH_<NAME>``.

    Raises when neither is set: pseudonymisation never falls back to a default key.
    """
    value = spark.conf.get(f"spark.riskmesh.secret.{name}", None) or os.environ.get(f"RISKMESH_{name.upper()}")
    if not value:
        raise ValueError(f"secret '{name}' is not configured (spark.riskmesh.secret.{name} or RISKMESH_{name.upper()})")
    return value
