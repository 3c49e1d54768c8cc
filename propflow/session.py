"""Session helpers: tuning defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs rely on for scale.  They are applied only where the
# session has not chosen a value of its own.
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def tune_session(spark: SparkSession) -> None:
    """Apply JOB_DEFAULTS for keys the session leaves unset.

    Python workers on the same machine look for this library where the calling process has it.
    """
    root, environment = str(Path(__file__).resolve().parents[1]), spark.sparkContext.environment
    known = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([*known, root])
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Warehouse tables, intermediate results and streaming checkpoints live
    under it, so lost executors never take results with them.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder: use one under the
        # machine's temporary folder, shared by local sessions so a loaded
        # warehouse (keyed by its input files) is reused between them.
        value = os.path.join(tempfile.gettempdir(), "propflow-local")
        os.makedirs(value, exist_ok=True)
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store)"
        )
    return value.rstrip("/")
