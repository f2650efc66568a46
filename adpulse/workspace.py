"""Where jobs keep checkpoints, staged data and their own output tables.

Jobs write below the shared folder that the cluster names in ``spark.checkpoint.dir``,
so staged tables and stream checkpoints survive the loss of any executor. The setting is
read from the session; only a local session with no setting gets a fresh folder of its
own (for tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        path = tempfile.mkdtemp(prefix="adpulse-")
        sc.setCheckpointDir(os.path.join(path, "rdd"))
        _LOCAL_DIRS[key] = path
    return _LOCAL_DIRS[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/adpulse/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back, so that later steps don't compute it again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller itself wrote in this run, wherever it lies."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
