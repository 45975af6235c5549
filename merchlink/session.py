"""Session helpers: a sensible local session and the shared work folder.

Jobs that must persist an intermediate or final result (to cut lineage, to make a
restart resumable, or because writing the result is the job) write below the
session's work folder.  On a cluster that is the shared folder the cluster names in
``spark.checkpoint.dir``; ``merchlink.work.dir`` overrides it.  Only a local-mode
session without either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "merchlink.work.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "merchlink") -> SparkSession:
    """Build (or reuse) a local session with UTC time, AQE and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted results; set up for local sessions only."""
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir (or merchlink.work.dir) to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="merchlink-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: reuse the configured folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return
    spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "checkpoints"))


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder path for one job's output in this run."""
    root = work_root(spark)
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def job_state_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of a job over one data folder: the same path on every call, so the job can continue."""
    return f"{work_root(spark).rstrip('/')}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
