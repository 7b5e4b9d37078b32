"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "funnelkit") -> SparkSession:
    """A local-mode session with adaptive execution, UTC and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. Only when that setting is
    absent in local mode is a fresh local folder created and registered as the
    checkpoint folder; on a cluster the executors could not share one.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelkit-"))
        configured = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ship_by_value(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Grouped and mapped pandas functions run in executor Python processes.
    Functions of an importable module are normally sent by reference, which
    requires the package on every executor; sent by value, they only need
    NumPy and pandas there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
