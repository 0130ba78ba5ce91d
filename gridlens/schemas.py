"""Explicit schemas of the landed raw tables and of the layer tables we write.

Reading with a declared schema keeps a drifted upstream file from silently
changing types, and lets the Parquet reader prune columns before decoding.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()

LOAD_READINGS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("tac_area_name", T.StringType()),
    T.StructField("interval_start_gmt", T.StringType()),
    T.StructField("interval_end_gmt", T.StringType()),
    T.StructField("mw", T.StringType()),
    T.StructField("fetched_at", TS),
])

LOAD_ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("area_code", T.StringType()),
    T.StructField("window_start", TS),
    T.StructField("window_end", TS),
    T.StructField("fetched_at", TS),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content", T.BinaryType()),
])

DEMAND_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("respondent", T.StringType()),
    T.StructField("window_start", TS),
    T.StructField("window_end", TS),
    T.StructField("requested_at", TS),
    T.StructField("body", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("window_start", TS),
    T.StructField("window_end", TS),
    T.StructField("requested_at", TS),
    T.StructField("body", T.StringType()),
])

GRID_AREAS = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("respondent_code", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

FORECAST_HISTORY = T.StructType([
    T.StructField("meter_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("horizon_hours", T.IntegerType()),
    T.StructField("timestamp_utc", TS),
    T.StructField("target_mw", T.DoubleType()),
    T.StructField("prediction_mw", T.DoubleType()),
    T.StructField("baseline_prediction_mw", T.DoubleType()),
    T.StructField("is_peak_hour", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("published_at", TS),
    T.StructField("publish_batch_id", T.LongType()),
])

METRIC_NAMES = ["mae", "rmse", "mape", "smape", "wmape", "p90_ae"]

SEGMENT_METRICS = T.StructType(
    [T.StructField("segment", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES]
)

DRIVER = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("horizon_hours", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("created_at_utc", TS),
    T.StructField("commit_hash", T.StringType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("baseline_metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("segment_metrics", T.ArrayType(SEGMENT_METRICS)),
    T.StructField("top_drivers", T.ArrayType(DRIVER)),
    T.StructField("data_snapshot", T.StructType([
        T.StructField("row_count", T.LongType()),
        T.StructField("min_timestamp", TS),
        T.StructField("max_timestamp", TS),
    ])),
    T.StructField("model_path", T.StringType()),
    T.StructField("prediction_path", T.StringType()),
])

RAW_TABLES = {
    "load_readings": LOAD_READINGS,
    "load_archives": LOAD_ARCHIVES,
    "demand_payloads": DEMAND_PAYLOADS,
    "weather_payloads": WEATHER_PAYLOADS,
    "grid_areas": GRID_AREAS,
    "forecast_history": FORECAST_HISTORY,
    "model_registry": MODEL_REGISTRY,
}
