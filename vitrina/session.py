"""Spark session settings and the shared scratch location.

Every job is a lazy DataFrame graph; the settings here only steer how Spark
executes it: adaptive execution (coalescing small shuffles and splitting
skewed partitions at run time), UTC as the session zone so that "the UTC day of
a timestamp" means the same thing on every executor, and Arrow for the few
Pandas-backed steps.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vitrina",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings that can change on a running session."""
    for key in ("spark.sql.session.timeZone",
                "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, DEFAULT_CONF[key])


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream checkpoints.

    On a cluster this is ``spark.checkpoint.dir``, which names storage that
    every executor can reach. Only when nothing is configured (a laptop or a
    test) a private temporary folder is created and registered.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="vitrina-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/vitrina/{name}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_local_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
