"""Session-level helpers: the shared folder for written tables, and the UTC session zone."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go below it, so that they survive the loss of an
    executor.  The stable configured value is preferred over the per-context folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for written tables")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder if it has no folder yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def use_utc(spark: SparkSession) -> None:
    """Times in the logs are UTC; calendar parts and timestamp text are read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def run_folder(spark: SparkSession, job: str, *, stable_key: str | None = None) -> str:
    """A folder for one job's written tables.

    With ``stable_key`` the folder is the same for the same inputs, which lets a job
    resume from the stages it already finished.  Without it every run gets a fresh one.
    """
    if stable_key is not None:
        tag = hashlib.sha1(stable_key.encode("utf-8")).hexdigest()[:16]
    else:
        tag = uuid.uuid4().hex
    return f"{shared_dir(spark)}/quizlens/{job}/{tag}"
