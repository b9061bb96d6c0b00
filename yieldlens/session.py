"""Spark session helpers: a session for command-line runs and the shared
folder that jobs use for their working output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "yieldlens", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC session time and
    adaptive execution (partition coalescing and skew-join splitting)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    opt = sc._jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    return spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder; jobs that write working output need one.

    On a cluster it must be configured (spark.checkpoint.dir).  A local-mode
    session runs on one machine, so there a private temporary folder is
    created when none is set.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="yieldlens-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
        base = checkpoint_dir(spark)
    return base.rstrip("/")


def use_utc(spark: SparkSession) -> None:
    """Run the session in UTC so collected timestamps read as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/yieldlens-runs/{label}-{uuid.uuid4().hex[:12]}"
