"""Session settings and shared storage locations.

Library functions never create a session; they take one.  ``prepare`` applies
the settings every job relies on, and ``work_dir`` names a folder on the shared
checkpoint storage for jobs that write intermediate tables or stream state.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and accept JSON objects that repeat a key.

    Stored window bounds are zone-less wall-clock values and message stamps
    are UTC instants; a UTC session keeps every conversion explicit.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local session gets a fresh local folder, which is
    registered so later calls agree; on a cluster, whose machines could not
    share it, that is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="obsflow-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    base = checkpoint_root(spark)
    sep = "" if base.endswith("/") else "/"
    path = f"{base}{sep}obsflow/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage, and the rows outlive the executors that made them.
    """
    path = f"{work_dir(df.sparkSession, name)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
