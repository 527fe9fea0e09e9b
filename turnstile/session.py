"""Session-level helpers: shared scratch space for written tables and checkpoints.

Jobs that cut lineage or publish tables write under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a fresh folder of its own, so a job never writes to a
machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """The lasting folder of a published result, the same in every run, so that a rerun replaces it.

    ``spark.turnstile.output.dir`` names the parent folder; without it, results
    lie in ``published`` under the checkpoint folder.
    """
    parent = spark.conf.get("spark.turnstile.output.dir", None)
    if not parent:
        parent = f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_root(spark)).rstrip('/')}/published"
    return f"{parent.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can reach."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def observing_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings, for jobs that observe the rows they write.

    Spark can't send a session that has observed anything to its tasks, as some evaluators of
    Spark ML do; so the caller's session stays as it is.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
