"""Intermediate tables and files in the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from propflow.session import checkpoint_dir, tune_session


def prepare(spark: SparkSession) -> None:
    """Session settings for tasks over whole texts, where the session has none of its own.

    Python workers look for this library where the calling process has it, unless it is
    installed there, and get at most 2,000 texts at once.
    """
    tune_session(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) in (None, "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    root, environment = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment
    known = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([*known, root])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later jobs start from the written table, so a lost executor costs only the
    tasks it was running.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to the shared checkpoint folder and hand it to every executor.

    Returns the name under which tasks find their local copy with
    ``SparkFiles.get``; new executors fetch it when they start.
    """
    jvm = spark.sparkContext._jvm
    unique = f"{uuid.uuid4().hex}-{name}"
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/files/{unique}")
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    try:
        for at in range(0, len(content), 1 << 24):
            stream.write(content[at : at + (1 << 24)])
    finally:
        stream.close()
    spark.sparkContext.addFile(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
                               .makeQualified(path).toString())
    return unique
