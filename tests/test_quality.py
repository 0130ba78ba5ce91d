"""Data-quality checks: null ratios, uniqueness, accepted values, freshness, fingerprints."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens import contracts as ct
from gridlens.operators import quality as qa

UTC = dt.timezone.utc


def test_null_ratio_limits_and_empty_table(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,), (3.0,)], "x double")
    r = qa.null_ratios(df, "t", {"x": 0.25}).first()
    assert r.null_ratio == 0.25 and r.passed
    assert not qa.null_ratios(df, "t", {"x": 0.2}).first().passed
    empty = spark.createDataFrame([], "x double")
    e = qa.null_ratios(empty, "t", {"x": 1.0}).first()
    assert e.null_ratio == 1.0 and e.passed
    with pytest.raises(qa.ContractViolation):
        qa.enforce(qa.null_ratios(df, "t", {"x": 0.0}))


def test_required_columns_named(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(qa.ContractViolation, match="load_mw"):
        qa.require_columns(df, ["a", "load_mw", "timestamp_utc"], "t")


def test_unique_and_accepted_values(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 3), (None, 3)], "k int, t int")
    assert qa.unique_check(df, "t", ["k", "t"]).first().failing_rows == 2
    lv = spark.createDataFrame([("HIGH",), ("LOW",), (None,), ("BAD",)], "risk_level string")
    assert qa.accepted_values_check(lv, "m", "risk_level", ["HIGH", "MEDIUM", "LOW"]).first().failing_rows == 1


def test_freshness_boundaries(spark):
    as_of = dt.datetime(2026, 7, 1, tzinfo=UTC)
    rows = [(k, as_of - dt.timedelta(hours=h)) for k, h in ((1, 2), (2, 2.5), (3, 6), (4, 6.1))]
    df = spark.createDataFrame(rows, "k int, timestamp_utc timestamp")
    got = {r.series_key: r.status for r in qa.freshness(df, "load", F.col("k"), as_of).collect()}
    assert got == {"1": "pass", "2": "warn", "3": "warn", "4": "error"}


def test_fingerprint_sees_rename_retype_reorder():
    base = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    same = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    assert qa.schema_fingerprint(base) == qa.schema_fingerprint(same)
    for other in (T.StructType([T.StructField("b", T.StringType()), T.StructField("a", T.LongType())]),
                  T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())]),
                  T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())])):
        assert qa.schema_fingerprint(other) != qa.schema_fingerprint(base)
    assert qa.schema_text(base) == "a:bigint,b:string"


def test_declared_fingerprint_matches_conformed_frame(spark):
    rows = spark.createDataFrame([], ct.BRONZE_LOAD.ddl())
    assert qa.schema_fingerprint(rows.schema) == qa.declared_fingerprint(ct.BRONZE_LOAD)


def test_name_type_rules(spark):
    df = spark.createDataFrame([("timestamp_utc",), ("prediction_mw",), ("unknown_col",), ("lag_24",),
                                ("hour",), ("date",), ("abs_error",)], "c string")
    got = [r[0] for r in df.select(qa.name_type(F.col("c"))).collect()]
    assert got == ["timestamp", "double", "string", "double", "int", "date", "double"]


def test_short_series_thresholds(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(m, t0 + dt.timedelta(hours=i)) for m, n in ((1, 239), (2, 240), (3, 193)) for i in range(n)]
    df = spark.createDataFrame(rows, "meter_id bigint, timestamp_utc timestamp")
    got = {r.meter_id: r for r in qa.short_series_report(df).collect()}
    assert not got[1].passes_lag24 and got[2].passes_lag24
    assert got[3].complete_rows_h24 == 1 and not got[3].trainable and got[2].trainable


def test_fleet_quantiles_are_within_rank_tolerance(spark, data_root):
    import math

    from gridlens import queries as q
    data = f"{data_root}/odd"
    approx = {r.area_code: r for r in q.fleet_load_quantiles_approx(spark, data).collect()}
    hourly = q.resample_hourly(spark, data)
    areas = q._meter_stations(spark, data)
    values = {}
    for r in hourly.join(areas, "meter_id", "left").select("area_code", "load_mw").collect():
        values.setdefault(r.area_code, []).append(r.load_mw)
    assert set(values) == set(approx)
    for area, xs in values.items():
        xs.sort()
        n = len(xs)
        a = approx[area]
        assert a.n == n and a.p01 <= a.p50 <= a.p99
        for qv, got in ((0.01, a.p01), (0.5, a.p50), (0.99, a.p99)):
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= n / 1000
