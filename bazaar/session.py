"""Session helpers: the shared work folder and lineage cuts.

The work folder is the cluster's `spark.checkpoint.dir`, a shared location
that every executor can reach. Only a local session without that setting
(tests, a laptop) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running bazaar jobs")
    local = tempfile.mkdtemp(prefix="bazaar-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared work folder."""
    return f"{checkpoint_root(spark)}/bazaar-runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write the frame to the reliable checkpoint folder and read it
    back, so reuse and recovery after a lost executor do not recompute it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, on any file system Spark can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
