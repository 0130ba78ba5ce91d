"""Append-only audit of job runs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("job_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("run_ts_utc", T.TimestampType()),
    T.StructField("detail", T.StringType()),
])


def audit_path(root: str) -> str:
    return f"{root.rstrip('/')}/ops/pipeline_run_audit"


def append_audit(spark: SparkSession, root: str, job_name: str, status: str, detail: dict) -> None:
    """Append one run record; earlier records are never rewritten."""
    row = (job_name, status, dt.datetime.now(dt.timezone.utc),
           json.dumps(detail, default=str, sort_keys=True))
    spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path(root))


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path(root))
