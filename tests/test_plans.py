"""Physical plans: JVM-side execution, partitioned windows, pushed-down filters."""

import re

import pytest

from gridlens import queries as q
from gridlens.operators import supervised as sv

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_windows_are_partitioned_by_meter(spark, data_root):
    plan = plan_of(q.hourly_features(spark, f"{data_root}/sf0.001"))
    specs = re.findall(r"windowspecdefinition\(([^,)]+)", plan)
    assert specs and all(s.startswith("meter_id") for s in specs)


def test_recent_window_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(q.risk_windows_mart(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "timestamp_utc" in scan[0].split("PushedFilters:")[1].split("]")[0]


def test_scans_read_only_needed_columns(spark, data_root):
    plan = plan_of(q.decode_demand_payloads(spark, f"{data_root}/sf0.001"))
    schema = [line for line in plan.splitlines() if "FileScan parquet" in line][0].split("ReadSchema:")[1]
    assert "window_start" not in schema and "body" in schema


def sorts(df) -> int:
    return len(re.findall(r"Sort \[", plan_of(df).split("Initial Plan")[0]))


def test_training_split_sorts_once(spark):
    usable = spark.createDataFrame([], "meter_id bigint, horizon_hours int, timestamp_utc timestamp, target_mw double")
    assert sorts(sv.chronological_split(usable)) == 1
