"""Published forecasts: current versions, latest back-test window, risk and stress.

Current forecasts pick the newest publication per (meter, horizon, origin)
with ``max_by`` (a partial aggregate, so any number of republications or
replays of one key collapse map-side).  Per-meter top-k steps use
``row_number`` windows, which Spark plans with a group limit before the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.errors import absolute_error, nan_to_null, signed_ape
from gridlens.operators.timeseries import RESAMPLE_HOURLY_SQL

FORECAST_KEY = ["meter_id", "horizon_hours", "timestamp_utc"]


def current_forecasts(history: DataFrame) -> DataFrame:
    """One row per (meter, horizon, origin): the newest publication; NaN becomes NULL."""
    payload = F.struct("target_mw", "prediction_mw", "baseline_prediction_mw", "is_peak_hour",
                       "region", "model_version", "published_at")
    newest = (history.groupBy(*FORECAST_KEY).agg(F.max_by(payload, F.col("published_at")).alias("w"))
              .select(*FORECAST_KEY, "w.*"))
    y = nan_to_null(F.col("target_mw"))
    p = nan_to_null(F.col("prediction_mw"))
    return newest.select(
        *FORECAST_KEY, y.alias("target_mw"), p.alias("prediction_mw"),
        nan_to_null(F.col("baseline_prediction_mw")).alias("baseline_prediction_mw"),
        "is_peak_hour", absolute_error(y, p).alias("abs_error"), "region", "model_version",
        "published_at", F.to_date("timestamp_utc").alias("date"))


def settle(current: DataFrame, hourly: DataFrame) -> DataFrame:
    """Current forecasts with the load measured since, and their errors against it.

    What was measured replaces the target known at publishing, late corrections included;
    where nothing was measured the published target stays.
    """
    target_hour = F.col("timestamp_utc") + F.col("horizon_hours") * F.expr("INTERVAL 1 HOUR")
    measured = hourly.select("meter_id", F.col("timestamp_utc").alias("_hour"), F.col("load_mw").alias("measured_mw"))
    rows = (current.withColumn("target_utc", target_hour).withColumn("_hour", F.date_trunc("hour", "target_utc"))
            .join(measured, ["meter_id", "_hour"], "left").withColumn("settled_mw", F.coalesce("measured_mw", "target_mw")))
    y, p = F.col("settled_mw"), F.col("prediction_mw")
    return rows.select("meter_id", "horizon_hours", "timestamp_utc", "target_utc", "prediction_mw",
                       F.col("target_mw").alias("published_mw"), "measured_mw", "settled_mw",
                       absolute_error(y, p).alias("abs_error"), signed_ape(y, p).alias("ape"))


def latest_forecasts(current: DataFrame, horizon: int = 24, n: int = 24) -> DataFrame:
    """Each meter's last ``n`` scored forecasts at ``horizon``, with absolute errors."""
    w = Window.partitionBy("meter_id").orderBy(F.col("timestamp_utc").desc())
    scored = current.where((F.col("horizon_hours") == horizon) & F.col("target_mw").isNotNull()
                           & F.col("prediction_mw").isNotNull())
    return (scored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select("meter_id", "horizon_hours", "timestamp_utc", "target_mw", "prediction_mw",
                    "baseline_prediction_mw", "is_peak_hour",
                    absolute_error(F.col("target_mw"), F.col("prediction_mw")).alias("abs_error")))


def top_risk_events(latest: DataFrame, k: int = 3) -> DataFrame:
    """Each meter's ``k`` worst-missed hours; ties go to the earlier hour."""
    w = Window.partitionBy("meter_id").orderBy(F.col("abs_error").desc(), F.col("timestamp_utc"))
    return (latest.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("meter_id", "rank", "timestamp_utc", "target_mw", "prediction_mw", "abs_error"))


def peak_stress_index(latest: DataFrame, top: DataFrame) -> DataFrame:
    """100 x mean error of the worst hours / mean target of the latest window, per meter."""
    typical = latest.groupBy("meter_id").agg(F.avg("target_mw").alias("_y"))
    worst = top.groupBy("meter_id").agg(F.avg("abs_error").alias("_e"))
    return (typical.join(worst, "meter_id", "left")
            .select("meter_id", (F.try_divide(F.col("_e"), F.when(F.col("_y") != 0, F.col("_y")))
                                 * 100).alias("peak_stress_index")))


# Equivalent SQL (DuckDB) over the view ``forecast_history``.
CURRENT_FORECASTS_SQL = """
SELECT meter_id, horizon_hours, timestamp_utc,
       CASE WHEN isnan(target_mw) THEN NULL ELSE target_mw END AS target_mw,
       CASE WHEN isnan(prediction_mw) THEN NULL ELSE prediction_mw END AS prediction_mw,
       CASE WHEN isnan(baseline_prediction_mw) THEN NULL ELSE baseline_prediction_mw END AS baseline_prediction_mw,
       is_peak_hour,
       abs((CASE WHEN isnan(target_mw) THEN NULL ELSE target_mw END)
           - (CASE WHEN isnan(prediction_mw) THEN NULL ELSE prediction_mw END)) AS abs_error,
       region, model_version, published_at, CAST(timestamp_utc AS DATE) AS date
FROM forecast_history
QUALIFY row_number() OVER (PARTITION BY meter_id, horizon_hours, timestamp_utc ORDER BY published_at DESC) = 1
"""

SETTLED_FORECASTS_SQL = f"""
SELECT c.meter_id, horizon_hours, c.timestamp_utc, c.timestamp_utc + horizon_hours * INTERVAL 1 HOUR AS target_utc,
       prediction_mw, target_mw AS published_mw, h.load_mw AS measured_mw, coalesce(h.load_mw, target_mw) AS settled_mw,
       abs(settled_mw - prediction_mw) AS abs_error,
       CASE WHEN settled_mw <> 0 THEN abs(settled_mw - prediction_mw) / settled_mw END AS ape
FROM ({CURRENT_FORECASTS_SQL}) c
LEFT JOIN ({RESAMPLE_HOURLY_SQL}) h ON h.meter_id = c.meter_id
  AND h.timestamp_utc = date_trunc('hour', c.timestamp_utc + horizon_hours * INTERVAL 1 HOUR)
"""

LATEST_FORECASTS_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, target_mw, prediction_mw, baseline_prediction_mw,
       is_peak_hour, abs(target_mw - prediction_mw) AS abs_error
FROM ({CURRENT_FORECASTS_SQL}) c
WHERE horizon_hours = 24 AND target_mw IS NOT NULL AND prediction_mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY timestamp_utc DESC) <= 24
"""

TOP_RISK_EVENTS_SQL = f"""
SELECT meter_id, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY abs_error DESC, timestamp_utc) AS INTEGER) AS rank,
       timestamp_utc, target_mw, prediction_mw, abs_error
FROM ({LATEST_FORECASTS_SQL}) l
QUALIFY rank <= 3
"""

PEAK_STRESS_INDEX_SQL = f"""
WITH l AS ({LATEST_FORECASTS_SQL}), t AS ({TOP_RISK_EVENTS_SQL})
SELECT l.meter_id, 100 * (SELECT avg(abs_error) FROM t WHERE t.meter_id = l.meter_id)
       / CASE WHEN avg(l.target_mw) <> 0 THEN avg(l.target_mw) END AS peak_stress_index
FROM l GROUP BY l.meter_id
"""

PUBLISH_GOLD_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, target_mw, prediction_mw, baseline_prediction_mw,
       is_peak_hour, abs_error, CAST(timestamp_utc AS DATE) AS date
FROM ({LATEST_FORECASTS_SQL}) l
"""

STREAMED_FORECAST_HISTORY_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, target_mw, prediction_mw, abs_error, published_at, date
FROM ({CURRENT_FORECASTS_SQL}) c
"""
