"""Session helpers: a tuned local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def local_session(app_name: str = "terrace", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for a single machine: UTC clock, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("TERRACE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` as the session was configured. When it is
    unset and Spark runs in local mode (tests, a laptop), a private temporary
    folder is created once per Spark context and registered as the checkpoint
    folder. On a cluster an unset value is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    key = id(sc._jsc)
    if key in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[key]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running table jobs"
        )
    root = tempfile.mkdtemp(prefix="terrace-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    _LOCAL_ROOTS[key] = root
    return root


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
