"""Intermediate tables that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import scratch_path

NO_ID = -(1 << 63)


def settle(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps read the stored rows instead of computing them again, and a
    lost executor costs no more than its own tasks. The files stay there for
    readers of the lazy result; expire the folder like other checkpoints. ``options``
    go to the Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_in(column: str):
    """The id as a long that is never null, for code that compares ids."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def id_out(column: str):
    """The inverse of ``id_in``."""
    return F.nullif(F.col(column), F.lit(NO_ID))


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
