"""Session set-up and the shared working folder for written intermediate tables.

Jobs that must persist something between steps (model bundles, run registries, stream
checkpoints, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_roots: dict[str, str] = {}


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = 8, app_name: str = "riskframe"
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no web UI.

    With ``master=None`` the cluster manager and partition count given by spark-submit are used.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master is not None and master.startswith("local"):
        # In local mode the driver is the only executor.
        builder = builder.config("spark.driver.memory", "8g")
    spark = (
        builder
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark



def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint directory.

    A local session without one gets a new temporary folder; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or _local_roots.get(spark.sparkContext.applicationId)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        if configured.startswith("file:"):
            configured = configured[len("file:"):]
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running this job on a cluster")
    folder = tempfile.mkdtemp(prefix="riskframe-")
    _local_roots[spark.sparkContext.applicationId] = folder
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty sub-folder of the shared root, unique to this call."""
    root = shared_root(spark)
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
