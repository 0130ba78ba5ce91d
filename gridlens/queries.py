"""Runnable reports: each takes (spark, data_dir) and returns a lazy DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``.  These functions
only wire readers to operators; all logic lives in the operator modules.
"""

from __future__ import annotations

import datetime as _dt
import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import contracts as ct
from gridlens.functions.calendar import calendar_columns
from gridlens.operators import forecasts as fc
from gridlens.operators import hindsight as hs
from gridlens.operators import marts as mt
from gridlens.operators import profiles as pf
from gridlens.operators import quality as qa
from gridlens.operators import readings as rd
from gridlens.operators import registry as rg
from gridlens.operators import reviews as rv
from gridlens.operators import supervised as sv
from gridlens.operators import timeseries as tsx
from gridlens.operators import weather as wx
from gridlens.operators.sizing import broadcast_if_small
from gridlens.plans import jobs as jb
from gridlens.plans.audit import append_audit, read_audit
from gridlens.session import ensure_checkpoint_dir, scratch_path, stored, use_utc
from gridlens.sources import archives as ar
from gridlens.sources import backfill as bf
from gridlens.sources import layers as ly
from gridlens.sources import payloads as pl
from gridlens.sources.load_lines import normalize_load as _normalize
from gridlens.sources.load_lines import quarantine_bad_readings as _quarantine
from gridlens.sources.raw import read_raw
from gridlens.streaming import freshness as fr
from gridlens.streaming import refresh as st

# Report parameters: the as-of time of the landed tables, the published horizon
# and the trained horizons.
AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)
PUBLISHED_HORIZON = 24
HORIZONS = [1, 24]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, data_dir, "load_readings")


def _n_lines(spark: SparkSession, data_dir: str) -> int:
    return read_raw(spark, data_dir, "load_readings", spread_narrow=False).count()


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest delivery of each reading, with the readings of one ``_hour`` in one task."""
    readings = tsx.gather_hours(_normalize(_lines(spark, data_dir)), _n_lines(spark, data_dir))
    return rd.latest_delivery(readings, ["meter_id", "_hour"])


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample_hourly(spark, data_dir).drop("n_readings")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means with each series in one task, for windows over it."""
    return tsx.gather_series(_hourly(spark, data_dir), _n_lines(spark, data_dir))


# --- landed load lines -------------------------------------------------------

def normalize_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize(_lines(spark, data_dir))


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantine(_lines(spark, data_dir))


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.dedup_first_arrival(_normalize(_lines(spark, data_dir)))


def latest_delivery_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze(spark, data_dir).drop("_hour")


def duplicate_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.duplicate_timestamps(_normalize(_lines(spark, data_dir)))


# --- hourly series -----------------------------------------------------------

def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.resample_hourly(_bronze(spark, data_dir), ["meter_id", "_hour"]).drop("_hour")


def hourly_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.hourly_spine(_series(spark, data_dir))


def quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.quantile_bounds(_hourly(spark, data_dir))


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = _series(spark, data_dir)
    return tsx.winsorize(tsx.hourly_spine(hourly), tsx.quantile_bounds(hourly))


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.clean_hourly_load(_series(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = tsx.hourly_spine(_series(spark, data_dir))
    return spine.select("meter_id", "timestamp_utc",
                        *[c.alias(n) for n, c in calendar_columns(F.col("timestamp_utc")).items()])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.lag_features(tsx.clean_hourly_load(_series(spark, data_dir)))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return (tsx.rolling_stats(tsx.clean_hourly_load(_series(spark, data_dir)))
            .select("meter_id", "timestamp_utc", "roll_mean_24", "roll_std_24"))


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.hourly_features(_series(spark, data_dir))


def meter_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.load_profile(tsx.clean_hourly_load(_series(spark, data_dir)))


def load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    hourly = _series(spark, data_dir)
    return pf.load_anomalies(hourly, pf.load_profile(tsx.clean_hourly_load(hourly)))


def load_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.load_outages(_series(spark, data_dir))


# --- published forecasts -----------------------------------------------------


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return fc.current_forecasts(read_raw(spark, data_dir, "forecast_history"))


def _latest(spark: SparkSession, data_dir: str, horizon: int = PUBLISHED_HORIZON) -> DataFrame:
    return fc.latest_forecasts(_current(spark, data_dir), horizon)


def current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.forecast_errors(_current(spark, data_dir))


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir)


def top_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.top_risk_events(_latest(spark, data_dir))


def peak_stress_index(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest(spark, data_dir)
    return fc.peak_stress_index(latest, fc.top_risk_events(latest))


def risk_windows_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.risk_windows_mart(_current(spark, data_dir), AS_OF)


def forecast_quality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.forecast_quality_mart(_current(spark, data_dir))


def model_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.model_performance_mart(_current(spark, data_dir))


def forecast_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.weekly_drift(_current(spark, data_dir))


def champion_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return rv.champion_review(read_raw(spark, data_dir, "model_registry"), _current(spark, data_dir))


def champion_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rg.champion_selection(read_raw(spark, data_dir, "model_registry"))


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rg.registry_lookup(read_raw(spark, data_dir, "model_registry"), AS_OF, [1, 24])


# --- payloads and weather ----------------------------------------------------


def _weather_long(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.decode_weather_payloads(read_raw(spark, data_dir, "weather_payloads"))


def _demand_items(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.decode_demand_items(read_raw(spark, data_dir, "demand_payloads"))


def _meter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.meter_areas(_lines(spark, data_dir), read_raw(spark, data_dir, "grid_areas"))


def decode_demand_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return pl.decode_demand_payloads(read_raw(spark, data_dir, "demand_payloads"))


def decode_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weather_long(spark, data_dir).select("payload_id", "station_id", "timestamp_utc",
                                                  "datatype", "value")


def rejected_demand_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand responses that yield no rows, with the reason."""
    use_utc(spark)
    return pl.rejected_demand_payloads(read_raw(spark, data_dir, "demand_payloads"))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.weather_wide(_weather_long(spark, data_dir), floor_to_hour=True)


def fleet_load_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th load percentiles per area over hourly means.

    ``percentile_approx`` merges fixed-size sketches map-side, so an area
    holding a large share of all meters costs no more than a small one.
    """
    hourly = _hourly(spark, data_dir)
    areas = wx.meter_areas(_lines(spark, data_dir), read_raw(spark, data_dir, "grid_areas"))
    q = F.percentile_approx("load_mw", [0.01, 0.5, 0.99], accuracy)
    return (hourly.join(areas.select("meter_id", "area_code"), "meter_id", "left")
            .groupBy("area_code").agg(F.count("load_mw").alias("n"), q.alias("_q"))
            .select("area_code", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p99")))


# --- supervised sets ---------------------------------------------------------


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tsx.hourly_features(_series(spark, data_dir))


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sup = sv.multi_horizon_targets(_features(spark, data_dir), HORIZONS)
    return sv.chronological_split(sv.complete_cases(sup))


def supervised_target(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    return (sv.supervised_target(_features(spark, data_dir), horizon)
            .select("meter_id", "timestamp_utc", "horizon_hours", "load_mw", "target_mw"))


def multi_horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.multi_horizon_targets(_features(spark, data_dir), HORIZONS)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    sup = sv.multi_horizon_targets(_features(spark, data_dir), HORIZONS)
    return sv.complete_cases(sup).select("meter_id", "horizon_hours", "timestamp_utc", "target_mw")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split_rows(spark, data_dir).select("meter_id", "horizon_hours", "timestamp_utc", "split")


def seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.seasonal_naive(_split_rows(spark, data_dir))


def seasonal_baseline_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.seasonal_baseline_quality(_features(spark, data_dir))


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.staging_view(_features(spark, data_dir))


def data_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.data_snapshot(_features(spark, data_dir))


def short_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.short_series_report(_features(spark, data_dir))


# --- jobs ----------------------------------------------------------------------


def _workspace(spark: SparkSession) -> str:
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    return scratch_path(spark, "warehouse")


def ingest_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _workspace(spark)
    info = jb.ingest_load(spark, data_dir, root)
    append_audit(spark, root, "ingest_bronze_load", "success", info)
    return ly.read_layer(spark, root, ct.BRONZE_LOAD)


def ingest_bronze_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _workspace(spark)
    info = jb.ingest_demand(spark, data_dir, root)
    append_audit(spark, root, "ingest_bronze_demand", "success", info)
    return ly.read_layer(spark, root, ct.BRONZE_DEMAND)


def ingest_bronze_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _workspace(spark)
    info = jb.ingest_weather(spark, data_dir, root)
    append_audit(spark, root, "ingest_bronze_weather", "success", info)
    return ly.read_layer(spark, root, st.with_stored_measures(spark, root, ct.BRONZE_WEATHER))


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return jb.ingest_bronze(spark, data_dir, _workspace(spark))


def _silver_root(spark: SparkSession, data_dir: str) -> str:
    root = _workspace(spark)
    jb.ingest_load(spark, data_dir, root)
    jb.ingest_weather(spark, data_dir, root)
    return root


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _silver_root(spark, data_dir)
    return jb.build_silver(spark, root)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of the written silver table, in their fixed order."""
    root = _silver_root(spark, data_dir)
    jb.build_silver(spark, root)
    names = sv.feature_columns(ly.read_written(spark, root, ct.SILVER).schema)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, feature string")


def train_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _silver_root(spark, data_dir)
    jb.build_silver(spark, root)
    return jb.train_and_register(spark, root, HORIZONS)


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return jb.forecast_day_ahead(spark, _features(spark, data_dir), _workspace(spark))


def _forecast_inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_raw(spark, data_dir, "forecast_history"), read_raw(spark, data_dir, "model_registry")


def forecast_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _workspace(spark)
    forecasts, _ = _forecast_inputs(spark, data_dir)
    ly.upsert_layer(spark, fc.current_forecasts(forecasts), root, ct.FORECAST_HISTORY_GOLD,
                    key=fc.FORECAST_KEY, newest_first=[F.col("published_at").desc()], incoming_unique=True)
    return ly.read_layer(spark, root, ct.FORECAST_HISTORY_GOLD).select(*ct.FORECAST_HISTORY_GOLD.column_names)


# --- layer checks over the tables the jobs write -------------------------------


# --- hindsight, settlement and areas -------------------------------------------


def lookahead_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.lookahead_free_features(_series(spark, data_dir))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.forecast_ranges(_current(spark, data_dir))


# --- archives, backfill and catalog -------------------------------------------


def decode_load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ar.decode_load_archives(read_raw(spark, data_dir, "load_archives"))


def unreadable_load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ar.unreadable_archives(read_raw(spark, data_dir, "load_archives"))


def backfill_windows(spark: SparkSession, data_dir: str, hours: int = 2160, chunk_days: int = 28) -> DataFrame:
    use_utc(spark)
    return bf.plan_windows(read_raw(spark, data_dir, "grid_areas"), AS_OF, hours, chunk_days)


def windowed_backfill_fetch(spark: SparkSession, data_dir: str, hours: int = 13200,
                            chunk_days: int = 28) -> DataFrame:
    """Backfill every area's history, with the landed fetch log as provider; one reading per area and time.

    The plan covers the whole landed span (13,200 hours before the as-of time).  Each of its
    requests is made with retries and answered as it was when it landed.  A request that
    never succeeded gives one row with its last status and no reading.
    """
    use_utc(spark)
    archives = read_raw(spark, data_dir, "load_archives")
    windows = bf.requested_windows(bf.plan_windows(read_raw(spark, data_dir, "grid_areas"), AS_OF, hours, chunk_days), archives)
    # The pauses of a live provider would only delay a replay.
    return jb.fetched_readings(bf.fetch_windows(windows, bf.LandedResponses(archives), concurrency=16, sleep=lambda seconds: None))


def resume_backfill(spark: SparkSession, data_dir: str, fetch: bf.Fetch | None = None) -> DataFrame:
    """What is still missing of each area's load since 2025, after trying to fetch it.

    Without a provider every request counts as unavailable, so the job reports all windows.
    """
    return jb.resume_backfill(
        spark, read_raw(spark, data_dir, "grid_areas"), read_raw(spark, data_dir, "load_archives"), _workspace(spark),
        fetch or (lambda area, start, end: (503, None)), _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc), AS_OF,
        sleep=_time.sleep if fetch else lambda seconds: None)


def area_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return jb.backfill_area_load(spark, read_raw(spark, data_dir, "load_archives"), _workspace(spark)).drop("date")


# --- streaming --------------------------------------------------------------------


def _landed(data_dir: str, name: str) -> str:
    """Landing pattern of a table's files: the table file and any later ``<name>*.parquet`` drops."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def streaming_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stream_bronze_load(spark, _landed(data_dir, "load_readings"), _workspace(spark))


def streaming_demand_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stream_bronze_demand(spark, _landed(data_dir, "demand_payloads"), _workspace(spark)).select(
        *ct.BRONZE_DEMAND.column_names)


def streaming_weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stream_bronze_weather(spark, _landed(data_dir, "weather_payloads"), _workspace(spark))


def streaming_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    gold = st.stream_forecast_upsert(spark, _landed(data_dir, "forecast_history"), _workspace(spark))
    return gold.select("meter_id", "horizon_hours", "timestamp_utc", "target_mw", "prediction_mw",
                       "abs_error", "published_at", "date")


def streaming_risk_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stream_risk_windows(spark, _landed(data_dir, "forecast_history"), _workspace(spark), AS_OF)


def freshness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each source's series fell silent for over two hours, and for over six."""
    return fr.watch_freshness(spark, *(_landed(data_dir, t) for t in ("load_readings", "demand_payloads", "weather_payloads")), _workspace(spark))


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _workspace(spark)
    jb.ingest_weather(spark, data_dir, root)
    return st.incremental_refresh(spark, _landed(data_dir, "load_readings"), root,
                                  read_raw(spark, data_dir, "grid_areas"))
