"""Jobs: contract gates write nothing on failure, optional sources only warn, audit appends."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridlens import contracts as ct
from gridlens import queries as q
from gridlens.operators.quality import ContractViolation
from gridlens.plans import jobs as jb
from gridlens.plans.audit import read_audit
from gridlens.operators import supervised as sv
from gridlens.operators import timeseries as tsx
from gridlens.operators import weather as wx
from gridlens.schemas import LOAD_READINGS, WEATHER_PAYLOADS
from gridlens.sources import layers as ly
from gridlens.sources.load_lines import normalize_load
from gridlens.streaming import refresh

UTC = dt.timezone.utc


def land_lines(spark, folder, hours, meters=(1,)):
    """Land made-up load lines and one made-up area for the test."""
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(100 + m, i + 1, m, "EAST", (t0 + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M:%S+00:00"), None,
             str(500.0 + (i % 24)), t0 + dt.timedelta(days=30))
            for m in meters for i in range(hours)]
    spark.createDataFrame(rows, LOAD_READINGS).write.mode("overwrite").parquet(f"{folder}/load_readings.parquet")
    spark.createDataFrame([("EAST", "EAS", "ST1", "UTC", "East")],
                          "area_code string, respondent_code string, station_id string, time_zone string, "
                          "display_name string").write.mode("overwrite").parquet(f"{folder}/grid_areas.parquet")


def test_short_series_fail_the_silver_gate_and_nothing_is_written(spark, workdir):
    data, root = f"{workdir}/landed", f"{workdir}/wh"
    land_lines(spark, data, hours=200)
    jb.ingest_load(spark, data, root)
    with pytest.raises(ContractViolation, match="lag_24"):
        jb.build_silver(spark, root)
    assert ly.read_layer(spark, root, ct.SILVER, required=False) is None
    audit = read_audit(spark, root).collect()
    assert [(r.job_name, r.status) for r in audit] == [("build_silver", "failed")]


def test_long_series_pass_and_missing_weather_gives_null_columns(spark, workdir):
    data, root = f"{workdir}/landed", f"{workdir}/wh"
    land_lines(spark, data, hours=300)
    jb.ingest_load(spark, data, root)
    silver = jb.build_silver(spark, root)
    assert silver.count() == 300
    assert silver.where(F.col("hourlydrybulbtemperature").isNotNull()).count() == 0
    assert ly.read_layer(spark, root, ct.SILVER).columns[-1] == "date"


def test_optional_source_failure_is_a_warning_unless_strict(spark, workdir):
    data, root = f"{workdir}/landed", f"{workdir}/wh"
    land_lines(spark, data, hours=48)
    report = {r.source: r for r in jb.ingest_bronze(spark, data, root).collect()}
    assert report["load"].status == "ok" and report["load"].row_count == 48
    assert report["demand"].status == "warning" and report["weather"].status == "warning"
    detail = json.loads(read_audit(spark, root).first().detail)
    assert len(detail["warnings"]) == 2
    with pytest.raises(Exception):
        jb.ingest_bronze(spark, data, f"{workdir}/strict", strict=True)


def test_upsert_keeps_untouched_partitions_and_is_idempotent(spark, workdir):
    root = f"{workdir}/wh"
    t = dt.datetime(2026, 1, 1, tzinfo=UTC)
    schema = ct.GOLD_FORECAST.ddl()

    def rows(day, pred):
        ts = t + dt.timedelta(days=day)
        return (1, 24, ts, 10.0, pred, 9.0, 0, abs(10.0 - pred), ts.date())
    first = spark.createDataFrame([rows(0, 11.0), rows(1, 12.0)], schema)
    key = ["meter_id", "horizon_hours", "timestamp_utc"]
    ly.upsert_layer(spark, first, root, ct.GOLD_FORECAST, key, [F.lit(0)])
    ly.upsert_layer(spark, spark.createDataFrame([rows(1, 15.0)], schema), root, ct.GOLD_FORECAST, key, [F.lit(0)])
    ly.upsert_layer(spark, spark.createDataFrame([rows(1, 15.0)], schema), root, ct.GOLD_FORECAST, key, [F.lit(0)])
    got = sorted((r.timestamp_utc.day, r.prediction_mw) for r in ly.read_layer(spark, root, ct.GOLD_FORECAST).collect())
    assert got == [(1, 11.0), (2, 15.0)]


def land_weather(spark, path, day, measures):
    """Land one made-up station response per measure, each holding the measure's value at noon."""
    t = dt.datetime(2026, 1, day, 12, tzinfo=UTC)
    rows = [(day * 10 + i, "ST1", t, t, t, json.dumps({"results": [
        {"date": f"2026-01-{day:02d}T12:00:00", "datatype": name, "station": "ST1", "attributes": "", "value": value}]}))
        for i, (name, value) in enumerate(measures.items())]
    spark.createDataFrame(rows, WEATHER_PAYLOADS).write.mode("append").parquet(path)


def test_undeclared_weather_measures_reach_silver_and_its_features(spark, workdir):
    data, root = f"{workdir}/landed", f"{workdir}/wh"
    land_lines(spark, data, hours=300)
    land_weather(spark, f"{data}/weather_payloads.parquet", 2, {"HourlyWindSpeed": 3.0, "HourlyPrecipitation": 2.0})
    jb.ingest_load(spark, data, root)
    jb.ingest_weather(spark, data, root)
    silver = jb.build_silver(spark, root)
    assert silver.select("hourlyprecipitation", "hourlywindspeed").distinct().collect() == [(2.0, 3.0)]
    assert sv.feature_columns(silver.schema)[-5:] == sorted([*ct.WEATHER_MEASURES, "hourlyprecipitation"])
    # A measure that first arrives in the stream gets a column too; older days lack its values.
    land_weather(spark, f"{workdir}/landing", 3, {"HourlySnowDepth": 7.0})
    weather = refresh.stream_bronze_weather(spark, f"{workdir}/landing", root).orderBy("timestamp_utc").collect()
    assert [(r.hourlyprecipitation, r.hourlysnowdepth) for r in weather] == [(2.0, None), (None, 7.0)]


def test_silver_tasks_grow_with_bronze(spark, workdir, monkeypatch):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(m, "EAST", t0 + dt.timedelta(hours=i), 500.0 + i, t0.date()) for m in (1, 2) for i in range(20)]
    ly.overwrite_layer(spark.createDataFrame(rows, ct.BRONZE_LOAD.ddl()), workdir, ct.BRONZE_LOAD)
    monkeypatch.setattr(tsx, "READINGS_PER_TASK", 5)
    assert jb.silver_frame(spark, workdir).rdd.getNumPartitions() == 8


def test_refreshed_series_spread_by_their_readings(spark, workdir, monkeypatch):
    land_lines(spark, workdir, hours=40, meters=(1, 2))
    sizes, gather = [], tsx.gather_series
    monkeypatch.setattr(tsx, "gather_series", lambda hourly, n, *keys: sizes.append(n) or gather(hourly, n, *keys))
    refresh.incremental_refresh(spark, f"{workdir}/load_readings*.parquet", f"{workdir}/out", spark.read.parquet(f"{workdir}/grid_areas.parquet"))
    assert sizes == [80]


def test_newest_readings_are_chosen_in_tasks_that_follow_the_lines(spark, workdir, monkeypatch):
    land_lines(spark, workdir, hours=40, meters=(1, 2))
    monkeypatch.setattr(tsx, "READINGS_PER_TASK", 5)
    newest = q.latest_delivery_readings(spark, workdir)
    assert newest.rdd.getNumPartitions() == q.resample_hourly(spark, workdir).rdd.getNumPartitions() == 16
    assert newest.count() == 80
    lines = normalize_load(spark.read.parquet(f"{workdir}/load_readings.parquet"))
    assert refresh.newest_readings(lines, 80).rdd.getNumPartitions() == 16


def test_grid_beside_large_weather_spreads_by_its_readings(spark, monkeypatch):
    t0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
    hours = [t0 + dt.timedelta(hours=i) for i in range(20)]
    grid = spark.createDataFrame([(m, h) for m in (1, 2, 3) for h in hours], "meter_id bigint, timestamp_utc timestamp")
    stations = spark.createDataFrame([(1, "A"), (2, "B")], "meter_id bigint, station_id string")
    weather = spark.createDataFrame([(s, h, float(i)) for s in "AB" for i, h in enumerate(hours) if i % 3 == 1],
                                    "station_id string, timestamp_utc timestamp, wind double")

    def attached():
        return wx.attach_weather(grid, stations, weather, ["wind"], n_readings=60)

    small = attached().orderBy("meter_id", "timestamp_utc").collect()
    monkeypatch.setattr(wx, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(tsx, "READINGS_PER_TASK", 5)
    assert attached().rdd.getNumPartitions() == 12
    assert attached().orderBy("meter_id", "timestamp_utc").collect() == small
    assert [r.wind for r in small[:5]] == [1.0, 1.0, 1.0, 1.0, 4.0]
