"""Read landed raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.schemas import RAW_TABLES


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow input at least one partition per core before per-row parsing.

    A landed table stored as a few large row groups would otherwise parse in
    a handful of tasks; a wide input (many files or splits) is left as it is,
    so at scale this adds no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:
        return df
    return df.repartition(cores) if narrow else df


def read_raw(spark: SparkSession, data_dir: str, name: str, spread_narrow: bool = True) -> DataFrame:
    """One landed table, ``{data_dir}/{name}.parquet``, read with its explicit schema."""
    df = spark.read.schema(RAW_TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if spread_narrow else df
