"""Session conventions shared by every job."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All timestamps in this library are UTC instants; render them as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster a job never falls back to a machine-local folder, since every
    executor must see what another one wrote; only a local-mode session, whose
    executors all run on this machine, gets a folder made for it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        # Local mode: every executor is a thread of this process, so a folder on
        # this machine is shared by all of them.
        import tempfile

        path = tempfile.mkdtemp(prefix="gridlens-shared-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused location under the shared folder."""
    return f"{shared_dir(spark)}/gridlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into the shared folder and read it from there, however often it is used."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns that folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/gridlens-checkpoints"
    sc.setCheckpointDir(path)
    return path
