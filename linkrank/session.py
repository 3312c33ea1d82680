"""Session-level helpers: where a job may write shared state and how wide to shuffle."""

from __future__ import annotations

import hashlib
import posixpath
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, named by the cluster in ``spark.checkpoint.dir``.

    Jobs write their stored tables and round checkpoints below it, so a lost
    executor or a restarted application can pick them up again.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if base:
        if not current:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    if current:
        # setCheckpointDir appends one random folder per application.
        return posixpath.dirname(current.rstrip("/"))
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # All of a local session runs on this machine.
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
        return base
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
    )


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared folder for one job's stored output."""
    return posixpath.join(shared_dir(spark), "linkrank", *parts)


def dataset_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable folder for one job's output over one tables folder."""
    return job_dir(spark, *parts, hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared folder, unique to this call."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to lay out cached tables so joins reuse it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
