"""Session set-up and the shared folders a job writes to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "strata", shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for the warehouse jobs.

    Adaptive execution re-plans joins at run time (broadcasting a side only when
    its measured size is under the threshold), coalesces small shuffle
    partitions and splits skewed join partitions, which matters because one
    reseller account and one best-selling product hold a large share of the
    order lines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.parquet.compression.codec", "zstd")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system so that reliable checkpoints
    survive lost executors. Only a local session without the setting gets a
    fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="strata-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/strata-{purpose}-{uuid.uuid4().hex[:12]}"
