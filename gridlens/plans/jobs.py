"""The batch jobs: ingest bronze, build silver, train and register, publish gold.

Each job reads its inputs, checks its contract before writing, writes its
layer tables under ``root`` and appends one audit record, also on failure.
Tables are Parquet under ``root``; pass a folder every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens import contracts as ct
from gridlens.operators import bronze as br
from gridlens.operators import metrics as mx
from gridlens.operators import models as md
from gridlens.operators import quality as qa
from gridlens.operators import registry as rg
from gridlens.operators import supervised as sv
from gridlens.operators import timeseries as tsx
from gridlens.operators import weather as wx
from gridlens.plans.audit import append_audit
from gridlens.schemas import METRIC_NAMES, MODEL_REGISTRY
from gridlens.session import ensure_checkpoint_dir, stored, use_utc
from gridlens.sources import archives as ar
from gridlens.sources import backfill as bf
from gridlens.sources import layers as ly
from gridlens.sources.load_lines import normalize_load, quarantine_bad_readings
from gridlens.sources.payloads import decode_demand_items, rejected_demand_payloads
from gridlens.sources.raw import read_raw
from gridlens.streaming import refresh

REPORT_SCHEMA = ("source string, status string, row_count bigint, min_timestamp timestamp, "
                 "max_timestamp timestamp")


def _summary(df: DataFrame) -> dict:
    r = df.agg(F.count(F.lit(1)).alias("n"), F.min("timestamp_utc").alias("lo"),
               F.max("timestamp_utc").alias("hi")).first()
    return {"row_count": int(r["n"]), "min_timestamp": r["lo"], "max_timestamp": r["hi"]}


def _gate_and_write(spark: SparkSession, frame: DataFrame, root: str,
                    contract: ct.TableContract, is_stored: bool = False) -> dict:
    """Check required columns and null limits, then overwrite; nothing is written on failure.

    Row count and time bounds are observed while the table is written, so the
    written table is not read back to describe it. The frame is computed once, into
    the shared folder, unless it ``is_stored`` already.
    """
    from pyspark.sql import Observation

    qa.require_columns(frame, contract.required, contract.name)
    if not is_stored:
        frame = stored(frame, contract.name)
    checks = qa.enforce(qa.contract_null_report(frame, contract))
    seen = Observation(f"{contract.name}_written")
    observed = frame.observe(seen, F.count(F.lit(1)).alias("n"), F.min("timestamp_utc").alias("lo"),
                             F.max("timestamp_utc").alias("hi"))
    ly.overwrite_layer(observed, root, contract)
    m = seen.get
    return {"row_count": int(m["n"]), "min_timestamp": m["lo"], "max_timestamp": m["hi"],
            "fingerprint": qa.schema_fingerprint(ly.conform(frame, contract).schema),
            "null_checks": checks, "path": ly.layer_path(root, contract)}


# --- bronze ------------------------------------------------------------------

def ingest_load(spark: SparkSession, data_dir: str, root: str) -> dict:
    """Parse, quarantine, keep the newest delivery per reading, gate and write bronze load.

    Lines are deduplicated once; the table of current readings and the state that
    streams merge into are both written from that.  Also records each meter's area
    and station (from all of its landed lines), which the silver job uses to pick
    the weather station.
    """
    use_utc(spark)
    lines = read_raw(spark, data_dir, "load_readings")
    quarantine_bad_readings(lines).write.mode("overwrite").parquet(f"{root}/bronze/load_quarantine")
    n_lines = read_raw(spark, data_dir, "load_readings", spread_narrow=False).count()
    newest = stored(refresh.newest_readings(normalize_load(lines), n_lines), "newest-readings")
    info = _gate_and_write(spark, newest, root, ct.BRONZE_LOAD, is_stored=True)
    refresh.replace_load_state(newest, lines, root)
    stations = refresh.meter_stations_from_counts(spark, root, read_raw(spark, data_dir, "grid_areas"))
    stations.write.mode("overwrite").parquet(f"{root}/bronze/meter_stations")
    info["quarantined"] = spark.read.parquet(f"{root}/bronze/load_quarantine").count()
    return info


def ingest_demand(spark: SparkSession, data_dir: str, root: str) -> dict:
    use_utc(spark)
    payloads = read_raw(spark, data_dir, "demand_payloads")
    rejected_demand_payloads(payloads).write.mode("overwrite").parquet(f"{root}/bronze/demand_rejected")
    info = _gate_and_write(spark, br.bronze_demand(decode_demand_items(payloads)), root, ct.BRONZE_DEMAND)
    refresh.replace_demand_state(payloads, root)
    info["rejected_payloads"] = spark.read.parquet(f"{root}/bronze/demand_rejected").count()
    return info


def ingest_weather(spark: SparkSession, data_dir: str, root: str) -> dict:
    """Decode all observations once, then write their means with a column for every measure that has values."""
    use_utc(spark)
    refresh.replace_weather_state(read_raw(spark, data_dir, "weather_payloads"), root)
    measures = refresh.stored_measures(spark, root)
    wide = refresh.weather_means(ly.read_layer(spark, root, refresh.WEATHER_SUMS), measures)
    return _gate_and_write(spark, wide, root, ct.BRONZE_WEATHER.with_measures(measures))


def backfill_area_load(spark: SparkSession, archives: DataFrame, root: str) -> DataFrame:
    """Decode all fetched archives into the area load table; returns its rows.

    Windows that no attempt could serve go to a table of their own.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    try:
        lines = ar.split_archives(archives).checkpoint(eager=True)  # unzipped once, read twice
        failed_path = f"{root}/bronze/area_load_failed_windows"
        ar.failed_windows(lines, archives).write.mode("overwrite").parquet(failed_path)
        readings = ar.area_readings(lines, archives).withColumn("date", F.to_date("timestamp_utc"))
        info = _gate_and_write(spark, readings, root, ct.AREA_LOAD)
        info["windows"] = archives.select("area_code", "window_start", "window_end").distinct().count()
        info["failed_windows"] = spark.read.parquet(failed_path).count()
    except Exception as exc:
        append_audit(spark, root, "backfill_area_load", "failed", {"error": str(exc)})
        raise
    append_audit(spark, root, "backfill_area_load", "success", info)
    return ly.read_layer(spark, root, ct.AREA_LOAD)


def _as_archives(fetched: DataFrame, first_id: int) -> DataFrame:
    """Fetched windows in the form of landed archives, numbered from ``first_id`` by area and window."""
    order = Window.orderBy("area_code", "window_no", "window_start")  # one row per fetched window, without its body
    ids = fetched.select("area_code", "window_no", "window_start", (F.row_number().over(order) + (first_id - 1)).cast("long").alias("archive_id"))
    return fetched.join(ids, ["area_code", "window_no", "window_start"]).withColumn("fetched_at", F.current_timestamp())


def fetched_readings(fetched: DataFrame) -> DataFrame:
    """One reading per area and time from fetched windows, and one row per window that failed.

    Where requests overlap, the earliest one wins.
    """
    # Stored first, as every reading of the lazy input would fetch all windows again.
    new = stored(_as_archives(stored(fetched, "fetched-windows"), 1), "fetched-archives")
    decoded = ar.decode_load_archives(new).join(new.select(
        "archive_id", "area_code", "window_no", "window_start", "window_end", "attempts", "http_status"), "archive_id")
    first = F.min_by(F.struct("window_no", "attempts", "http_status", "load_mw"), F.struct("window_start", "archive_id", "load_mw"))
    readings = (decoded.groupBy("area_code", "timestamp_utc", "region").agg(first.alias("_w"))
                .select("area_code", "timestamp_utc", "region", "_w.*"))
    return readings.unionByName(new.where("http_status <> 200").select("area_code", "window_no", "attempts", "http_status"),
                                allowMissingColumns=True)


def resume_backfill(spark: SparkSession, areas: DataFrame, archives: DataFrame, root: str, fetch: bf.Fetch,
                    start: dt.datetime, end: dt.datetime, chunk_days: int = 28, concurrency: int = 4,
                    pause_seconds: float = 0.0, sleep=time.sleep) -> DataFrame:
    """Fetch only what no readable archive covers yet, and merge it into the area load table.

    ``fetch(area, start, end)`` returns a status and a zipped extract.  Readings that the
    table holds already stay.  Windows that still fail are reported in a table of their own
    and don't end the job.  Returns the windows that were missing, with the number of earlier
    attempts.
    """
    use_utc(spark)
    try:
        missing = stored(bf.missing_windows(areas, archives, ar.readable_archives(archives), start, end, chunk_days), "missing-windows")
        fetched = stored(bf.fetch_windows(missing, fetch, concurrency, pause_seconds, sleep), "fetched-windows")
        new = stored(_as_archives(fetched, (archives.agg(F.max("archive_id")).first()[0] or 0) + 1), "fetched-archives")
        lines = stored(ar.split_archives(new), "fetched-lines")
        readings = ar.area_readings(lines, new).withColumn("date", F.to_date("timestamp_utc"))
        qa.require_columns(readings, ct.AREA_LOAD.required, ct.AREA_LOAD.name)
        ly.upsert_layer(spark, readings, root, ct.AREA_LOAD, key=["region", "timestamp_utc"],
                        newest_first=[F.col("archive_id")], incoming_unique=True)
        failed_path = f"{root}/bronze/area_load_missing_windows"
        failed = ar.failed_windows(lines, new).drop("attempts").join(
            fetched.select("area_code", "window_start", "attempts"), ["area_code", "window_start"])
        failed.write.mode("overwrite").parquet(failed_path)
        info = {"windows": missing.count(), "failed_windows": spark.read.parquet(failed_path).count(),
                "row_count": lines.where("error IS NULL").count()}
    except Exception as exc:
        append_audit(spark, root, "resume_backfill", "failed", {"error": str(exc)})
        raise
    append_audit(spark, root, "resume_backfill", "success", info)
    return missing.drop("window_no")


def ingest_bronze(spark: SparkSession, data_dir: str, root: str, strict: bool = False,
                  hours: int = 2160, chunk_days: int = 28) -> DataFrame:
    """Land load (mandatory), demand and weather; report one row per source.

    A demand or weather failure keeps that source's previous table and is
    reported as 'warning' unless ``strict``.  Failures surface at write time
    because plans are lazy, so each write is guarded.  ``hours`` and
    ``chunk_days`` describe the fetch plan recorded with the run; landed
    deliveries are ingested whole.
    """
    if chunk_days <= 0:
        raise ValueError("chunk_days must be positive")
    rows, warnings, detail = [], [], {"hours": hours, "chunk_days": chunk_days}
    try:
        info = ingest_load(spark, data_dir, root)
    except Exception as exc:
        append_audit(spark, root, "ingest_bronze", "failed", {"source": "load", "error": str(exc)})
        raise
    rows.append(("load", "ok", info["row_count"], info["min_timestamp"], info["max_timestamp"]))
    detail["load"] = info
    for source, job in (("demand", ingest_demand), ("weather", ingest_weather)):
        try:
            info = job(spark, data_dir, root)
            rows.append((source, "ok", info["row_count"], info["min_timestamp"], info["max_timestamp"]))
            detail[source] = info
        except Exception as exc:
            if strict:
                append_audit(spark, root, "ingest_bronze", "failed", {"source": source, "error": str(exc)})
                raise
            warnings.append(f"{source}: {str(exc)}")
            rows.append((source, "warning", None, None, None))
    detail["warnings"] = warnings
    detail["report"] = [dict(zip(["source", "status", "row_count", "min_timestamp", "max_timestamp"], r))
                        for r in rows]
    append_audit(spark, root, "ingest_bronze", "success", detail)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# --- silver ------------------------------------------------------------------

def silver_frame(spark: SparkSession, root: str, keys: list[str] = ("meter_id",),
                 align_weather_to_hour: bool = False) -> DataFrame:
    """Hourly features per series from bronze load, with station weather attached.

    Weather joins on the exact observation time by default; pass
    ``align_weather_to_hour`` to floor observations to the hour first.
    """
    keys = list(keys)
    load = ly.read_layer(spark, root, ct.BRONZE_LOAD, required=True)
    measures = refresh.stored_measures(spark, root)
    weather = ly.read_layer(spark, root, ct.BRONZE_WEATHER.with_measures(measures), required=False)
    n = load.count()
    hourly = tsx.resample_hourly(tsx.gather_hours(load, n, keys), [*keys, "_hour"]).drop("_hour", "n_readings")
    features = tsx.hourly_features(tsx.gather_series(hourly, n, keys), keys)
    if weather is None:
        frame = features.withColumns({m: F.lit(None).cast("double") for m in measures})
    else:
        stations = spark.read.parquet(f"{root}/bronze/meter_stations")
        frame = wx.attach_weather(features, stations, weather, measures, keys,
                                  align_to_hour=align_weather_to_hour, n_readings=n)
    return frame.withColumn("date", F.to_date("timestamp_utc"))


def build_silver(spark: SparkSession, root: str, align_weather_to_hour: bool = False) -> DataFrame:
    """Build, check and write silver; a failed check writes nothing and is audited."""
    use_utc(spark)
    try:
        frame = silver_frame(spark, root, align_weather_to_hour=align_weather_to_hour)
        contract = refresh.with_stored_measures(spark, root, ct.SILVER)
        info = _gate_and_write(spark, frame, root, contract)
    except Exception as exc:
        append_audit(spark, root, "build_silver", "failed", {"error": str(exc)})
        raise
    append_audit(spark, root, "build_silver", "success", info)
    return ly.read_layer(spark, root, contract)


# --- training ----------------------------------------------------------------

def _metrics_dict(df: DataFrame) -> dict:
    r = df.first()
    return {m: (None if r is None or r[m] is None else float(r[m])) for m in METRIC_NAMES}


def model_version(horizon: int, when: dt.datetime) -> str:
    return f"h{horizon}-{when:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"


def train_and_register(spark: SparkSession, root: str, horizons: list[int] = (1, 24),
                       use_weather: bool = False, commit_hash: str = "unknown",
                       max_iter: int = 100, repeats: int = 5) -> DataFrame:
    """Per horizon: fit, score the hold-out, compare with the seasonal baseline, explain,
    choose a champion, save the model and predictions and append a registry entry."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    try:
        silver = ly.read_layer(spark, root, refresh.with_stored_measures(spark, root, ct.SILVER))
        features = sv.feature_columns(silver.schema) if use_weather else list(ct.BASE_FEATURES)
        snap = _summary(silver)
        sup = sv.multi_horizon_targets(silver, list(horizons))
        split = stored(sv.chronological_split(sv.complete_cases(sup, features)), "split-rows")
        out_rows, entries = [], []
        models = md.fit_horizons(split, list(horizons), features, max_iter=max_iter)
        for h in horizons:
            rows_h = split.where(F.col("horizon_hours") == h)
            n_train = rows_h.where(F.col("split") == "train").count()
            n_test = rows_h.where(F.col("split") == "test").count()
            model = models[h]
            created = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
            version = model_version(h, created)
            model_path = f"{root}/models/{version}"
            model.write().overwrite().save(model_path)
            test = rows_h.where(F.col("split") == "test")
            preds = md.score(model, test).select(*md.PREDICTION_COLUMNS)
            pred_path = f"{root}/predictions/{version}"
            preds.write.mode("overwrite").parquet(pred_path)
            preds = spark.read.parquet(pred_path)
            metrics = _metrics_dict(mx.forecast_metrics(preds, ["horizon_hours"], coarse=True))
            base = _metrics_dict(mx.forecast_metrics(preds, ["horizon_hours"], p="baseline_prediction_mw",
                                                     coarse=True))
            segs = [r.asDict() for r in mx.segment_metrics(preds, ["horizon_hours"], coarse=True).collect()]
            imp = md.permutation_importance(model, test, features, repeats=repeats)
            drivers = [(r["feature"], float(r["importance"]))
                       for r in imp.where(F.col("rank") <= 5).orderBy("rank").collect()]
            champion = ("gradient_boosted_trees" if metrics["mape"] is not None and base["mape"] is not None
                        and metrics["mape"] <= base["mape"] else rg.BASELINE_NAME)
            entries.append((version, h, "gradient_boosted_trees", created, commit_hash, metrics, base,
                            [(s["segment"], *[s[m] for m in METRIC_NAMES]) for s in segs],
                            drivers, (snap["row_count"], snap["min_timestamp"], snap["max_timestamp"]),
                            model_path, pred_path))
            out_rows.append((h, version, n_train, n_test, metrics, base, champion, drivers,
                             snap["row_count"], snap["min_timestamp"], snap["max_timestamp"]))
        spark.createDataFrame(entries, MODEL_REGISTRY).coalesce(1).write.mode("append") \
            .parquet(f"{root}/registry")
    except Exception as exc:
        append_audit(spark, root, "train_and_register", "failed", {"error": str(exc)})
        raise
    result = spark.createDataFrame(out_rows, TRAIN_RESULT_SCHEMA)
    append_audit(spark, root, "train_and_register", "success",
                 {"horizons": list(horizons), "entries": [r[1] for r in out_rows],
                  "n_train": {r[0]: r[2] for r in out_rows}, "n_test": {r[0]: r[3] for r in out_rows},
                  "row_count": snap["row_count"]})
    return result


def forecast_day_ahead(spark: SparkSession, features: DataFrame, root: str, max_iter: int = 100) -> DataFrame:
    """Forecast the 24 hours after each meter's last one and merge them into gold; returns this run's rows."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    try:
        forecasts = (md.day_ahead_forecast(stored(features, "features"), max_iter=max_iter)
                     .withColumn("date", F.to_date("timestamp_utc")).checkpoint(eager=True))
        ly.upsert_layer(spark, forecasts, root, ct.DAY_AHEAD, key=["meter_id", "timestamp_utc"],
                        newest_first=[F.lit(0)], incoming_unique=True)
    except Exception as exc:
        append_audit(spark, root, "forecast_day_ahead", "failed", {"error": str(exc)})
        raise
    append_audit(spark, root, "forecast_day_ahead", "success", {"row_count": forecasts.count()})
    return forecasts.drop("date")


TRAIN_RESULT_SCHEMA = (
    "horizon_hours int, model_version string, n_train bigint, n_test bigint, "
    "metrics map<string,double>, baseline_metrics map<string,double>, champion string, "
    "top_drivers array<struct<feature:string,importance:double>>, row_count bigint, "
    "min_timestamp timestamp, max_timestamp timestamp")


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(MODEL_REGISTRY).parquet(f"{root}/registry")
