"""Session helpers: shared working folders and a local session for tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir``. On a local master an
    unset value falls back to a fresh temporary folder (there the local disk
    is the only disk); on a cluster an unset value is an error, because a
    machine-local folder is not visible to other executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return "/".join([base.rstrip("/"), *parts])


def unique_dir(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder under :func:`shared_dir`."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerline") -> SparkSession:
    """A local session configured the way the library expects.

    Sets ``spark.checkpoint.dir`` only when it is not already configured.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("LEDGERLINE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark
