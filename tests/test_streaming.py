"""Streaming merges equal the batch result, whatever the batch boundaries, and replays change nothing."""

import json
import os

import pyarrow.parquet as pq
import pytest

import datetime as dt
from gridlens.plans import jobs
from gridlens.plans.audit import read_audit
from gridlens.schemas import DEMAND_PAYLOADS, LOAD_READINGS, WEATHER_PAYLOADS
from gridlens.sources import layers as ly
from gridlens.streaming import freshness, refresh
from gridlens import contracts as ct
from gridlens.operators import forecasts as fc
from gridlens.sources.load_lines import normalize_load
from gridlens.sources.raw import read_raw
from gridlens.streaming import refresh as st
from gridlens.plans import jobs as jb


def land_in_slices(src: str, dest: str, order: list[str], slices: int) -> None:
    """Copy one landed table into ``slices`` files in arrival order (a landing folder)."""
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    step = -(-table.num_rows // slices)
    for i in range(slices):
        pq.write_table(table.slice(i * step, step), f"{dest}/part-{i:03d}.parquet")


def test_stream_forecast_upsert_equals_batch(spark, data_root, workdir):
    data = f"{data_root}/odd"
    land_in_slices(f"{data}/forecast_history.parquet", f"{workdir}/fh", ["published_at"], 3)
    got = st.stream_forecast_upsert(spark, f"{workdir}/fh", f"{workdir}/wh", max_files_per_trigger=1)
    want = fc.current_forecasts(read_raw(spark, data, "forecast_history"))
    cols = ct.FORECAST_HISTORY_GOLD.column_names
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == want.count()


def test_incremental_refresh_equals_build_silver(spark, data_root, workdir):
    data = f"{data_root}/odd"
    batch_root = f"{workdir}/batch"
    jb.ingest_load(spark, data, batch_root)
    jb.ingest_weather(spark, data, batch_root)
    want = jb.build_silver(spark, batch_root).select(*ct.SILVER.column_names)
    land_in_slices(f"{data}/load_readings.parquet", f"{workdir}/landing", ["fetched_at", "delivery_id", "line_no"], 3)
    root = f"{workdir}/incremental"
    jb.ingest_weather(spark, data, root)
    got = st.incremental_refresh(spark, f"{workdir}/landing", root, read_raw(spark, data, "grid_areas"),
                                 max_files_per_trigger=1).select(*ct.SILVER.column_names)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_continues_a_batch_lake(spark, workdir):
    """Batch history, then streamed hours and a late correction, equal one batch over everything."""
    # Made-up readings of one meter.
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def lines(delivery, hours, extra=0.0):
        return [(delivery, n, 1, "EAST", (start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ"), None,
                 str(500 + h % 24 + extra), start + dt.timedelta(days=40 + delivery)) for n, h in enumerate(hours, 1)]

    areas = spark.createDataFrame([("EAST", "E", "ST1", "UTC", "East")], "area_code string, respondent_code string, "
                                  "station_id string, time_zone string, display_name string")
    history, news = lines(1, range(300)), lines(2, range(300, 324)) + lines(3, [50], 7.0)
    for folder, rows in (("first", history), ("all", history + news)):
        spark.createDataFrame(rows, LOAD_READINGS).write.parquet(f"{workdir}/{folder}/load_readings.parquet")
        areas.write.parquet(f"{workdir}/{folder}/grid_areas.parquet")
        jobs.ingest_load(spark, f"{workdir}/{folder}", f"{workdir}/lake_{folder}")
        jobs.build_silver(spark, f"{workdir}/lake_{folder}")
    spark.createDataFrame(news, LOAD_READINGS).write.parquet(f"{workdir}/landing")
    refresh.incremental_refresh(spark, f"{workdir}/landing", f"{workdir}/lake_first", areas)
    for table in (ct.BRONZE_LOAD, ct.SILVER):
        got, want = (ly.read_layer(spark, f"{workdir}/lake_{x}", table) for x in ("first", "all"))
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_late_correction_rewrites_only_changed_dates(spark, workdir):
    # Made-up readings of two meters over 30 days; then one hour of one meter is restated within its usual range.
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    def line(delivery, meter, h, mw):
        return (delivery, h + 1, meter, "\tEAST\n", (start + dt.timedelta(hours=h)).strftime("%Y-%m-%dT%H:%M:%SZ"), None, str(mw),
                start + dt.timedelta(days=40 + delivery))

    areas = spark.createDataFrame([("EAST", "E", "ST1", "UTC", "East")], "area_code string, respondent_code string, "
                                  "station_id string, time_zone string, display_name string")
    rows = [line(m, m, h, 500 + h % 24) for m in (1, 2) for h in range(720)]
    spark.createDataFrame(rows, LOAD_READINGS).write.parquet(f"{workdir}/data/load_readings.parquet")
    areas.write.parquet(f"{workdir}/data/grid_areas.parquet")
    root = f"{workdir}/lake"
    jobs.ingest_load(spark, f"{workdir}/data", root)
    assert {r.area_code for r in spark.read.parquet(f"{root}/bronze/meter_stations").collect()} == {"EAST"}
    jobs.build_silver(spark, root)

    def files():
        folder = ly.layer_path(root, ct.SILVER)
        return {d: sorted(f for f in os.listdir(f"{folder}/{d}") if f.endswith(".parquet")) for d in os.listdir(folder) if d.startswith("date=")}

    before = files()
    spark.createDataFrame([line(3, 1, 50, 511)], LOAD_READINGS).write.parquet(f"{workdir}/landing")
    refresh.incremental_refresh(spark, f"{workdir}/landing", root, areas)
    after = files()
    # The hour itself, what lags behind it by up to a day, and by a week.
    assert {d for d in after if after[d] != before[d]} == {"date=2026-01-03", "date=2026-01-04", "date=2026-01-10"}
    assert len(after) == len(before) == 30
    day = ly.read_layer(spark, root, ct.SILVER).where("date = '2026-01-03' AND hour = 2").orderBy("meter_id").collect()
    assert [r.load_mw for r in day] == [511.0, 502.0]


def test_demand_and_weather_streams_continue_a_batch_lake(spark, workdir):
    """Responses streamed after a batch ingest update the same bronze tables."""
    # Made-up responses of one region and one station.
    asked = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)

    def demand(payload, mw):
        body = json.dumps({"response": {"data": [{"period": f"2026-01-01T{h:02d}", "value": v}
                                                 for h, v in mw.items()]}})
        return {"payload_id": payload, "respondent": "EAST", "requested_at": asked + dt.timedelta(hours=payload),
                "window_start": asked, "window_end": asked, "body": body}

    def weather(payload, wind):
        body = json.dumps({"results": [{"date": f"2026-01-01T{h:02d}:00:00", "datatype": "HourlyWindSpeed",
                                        "value": v} for h, v in wind.items()]})
        return {"payload_id": payload, "station_id": "ST1", "requested_at": asked, "window_start": asked,
                "window_end": asked, "body": body}

    def frame(rows, schema):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    frame([demand(1, {0: 10, 1: 11})], DEMAND_PAYLOADS).write.parquet(f"{workdir}/data/demand_payloads.parquet")
    frame([weather(1, {0: 4.0, 1: 5.0})], WEATHER_PAYLOADS).write.parquet(f"{workdir}/data/weather_payloads.parquet")
    root = f"{workdir}/lake"
    jb.ingest_demand(spark, f"{workdir}/data", root)
    jb.ingest_weather(spark, f"{workdir}/data", root)
    frame([demand(2, {1: 21, 2: 22})], DEMAND_PAYLOADS).write.parquet(f"{workdir}/demand")
    frame([weather(2, {1: 7.0, 2: 8.0})], WEATHER_PAYLOADS).write.parquet(f"{workdir}/weather")
    st.stream_bronze_demand(spark, f"{workdir}/demand", root)
    st.stream_bronze_weather(spark, f"{workdir}/weather", root)
    got = ly.read_layer(spark, root, ct.BRONZE_DEMAND).orderBy("timestamp_utc").collect()
    assert [r.demand_mw for r in got] == [10.0, 21.0, 22.0]
    got = ly.read_layer(spark, root, ct.BRONZE_WEATHER).orderBy("timestamp_utc").collect()
    assert [r.hourlywindspeed for r in got] == [4.0, 6.0, 8.0]


def test_freshness_alerts_come_once_across_batches_and_restarts(spark, data_root, workdir):
    """Runs that stop half-way and continue give the alerts of one run over everything."""
    data = f"{data_root}/odd"
    tables = {"load_readings": "fetched_at", "demand_payloads": "requested_at", "weather_payloads": "requested_at"}
    half = sorted(t for name, c in tables.items() for t in pq.read_table(f"{data}/{name}.parquet", columns=[c])[c].to_pylist())
    half = half[len(half) // 2]
    for name, landed in tables.items():
        table = pq.read_table(f"{data}/{name}.parquet").sort_by(landed)
        early = sum(t <= half for t in table[landed].to_pylist())
        for part, rows in (("early", table.slice(0, early)), ("late", table.slice(early))):
            os.makedirs(f"{workdir}/{part}/{name}")
            pq.write_table(rows, f"{workdir}/{part}/{name}/{part}.parquet")
        os.makedirs(f"{workdir}/landing/{name}")
    root = f"{workdir}/lake"
    paths = [f"{workdir}/landing/{name}" for name in tables]
    seen = []
    for part in ("early", "early", "late"):
        for name in tables:
            if not os.path.exists(f"{workdir}/landing/{name}/{part}.parquet"):
                os.link(f"{workdir}/{part}/{name}/{part}.parquet", f"{workdir}/landing/{name}/{part}.parquet")
        seen.append(sorted(tuple(r) for r in freshness.watch_freshness(spark, *paths, root).collect()))
    once = freshness.watch_freshness(spark, *(f"{data}/{name}*.parquet" for name in tables), f"{workdir}/other")
    assert seen[0] == seen[1] and set(seen[0]) < set(seen[2]) and seen[2] == sorted(tuple(r) for r in once.collect())
    written = spark.read.parquet(f"{root}/ops/freshness/alerts").drop("part")
    assert written.count() == len(seen[2])
    runs = [json.loads(r.detail) for r in read_audit(spark, root).where("job_name = 'watch_freshness'").orderBy("run_ts_utc").collect()]
    assert [r["batches"] for r in runs] == [1, 0, 1] and runs[0]["input_rows"] > 0 == runs[1]["input_rows"]


def test_failed_streams_are_audited(spark, data_root, workdir):
    def fail(batch, batch_id):
        raise ValueError("made-up fault")

    source = refresh.read_stream(spark, f"{data_root}/odd/demand_payloads*.parquet", DEMAND_PAYLOADS)
    with pytest.raises(Exception, match="made-up fault"):
        refresh.run_available(source, fail, f"{workdir}/_checkpoint", workdir, "failing")
    row = read_audit(spark, workdir).first()
    assert (row.job_name, row.status) == ("failing", "failed") and json.loads(row.detail)["input_rows"] > 0
