"""Reporting marts over current forecasts: errors, risk windows, daily quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.errors import absolute_error, risk_level, signed_ape

KEY = ["meter_id", "horizon_hours"]


def forecast_errors(current: DataFrame) -> DataFrame:
    """Absolute error and signed-denominator percentage error per current forecast."""
    y, p = F.col("target_mw"), F.col("prediction_mw")
    return current.select(*KEY, "timestamp_utc", "target_mw", "prediction_mw",
                          absolute_error(y, p).alias("abs_error"), signed_ape(y, p).alias("ape"))


def risk_windows_mart(current: DataFrame, as_of: dt.datetime, lookback_hours: int = 48) -> DataFrame:
    """Forecasts from ``as_of - lookback`` on (no upper bound), with risk level, worst first."""
    y, p = F.col("target_mw"), F.col("prediction_mw")
    start = F.lit(as_of) - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")
    ape = signed_ape(y, p)
    return (current.where(F.col("timestamp_utc") >= start)
            .select(*KEY, "timestamp_utc", "target_mw", "prediction_mw",
                    absolute_error(y, p).alias("absolute_error"), ape.alias("ape"),
                    risk_level(ape).alias("risk_level"))
            .orderBy(F.col("absolute_error").desc_nulls_last(), *KEY, "timestamp_utc"))


def _daily(current: DataFrame) -> DataFrame:
    y, p = F.col("target_mw"), F.col("prediction_mw")
    return current.select(*KEY, F.to_date("timestamp_utc").alias("forecast_date"),
                          absolute_error(y, p).alias("_e"), signed_ape(y, p).alias("_ape"))


def forecast_quality_mart(current: DataFrame) -> DataFrame:
    """Daily mae, rmse and MAPE (signed denominator) per meter and horizon."""
    return (_daily(current).groupBy(*KEY, "forecast_date")
            .agg(F.avg("_e").alias("mae"), F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
                 (F.avg("_ape") * 100).alias("mape")))


def model_performance_mart(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily quality plus approximate p90 error and 7- and 28-row rolling MAPE."""
    daily = (_daily(current).groupBy(*KEY, "forecast_date")
             .agg(F.avg("_e").alias("mae"), F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
                  (F.avg("_ape") * 100).alias("mape"),
                  F.percentile_approx("_e", 0.9, accuracy).alias("p90_absolute_error")))
    w = Window.partitionBy(*KEY).orderBy("forecast_date")
    return daily.withColumns({
        "mape_7d_rolling": F.avg("mape").over(w.rowsBetween(-6, 0)),
        "mape_28d_rolling": F.avg("mape").over(w.rowsBetween(-27, 0)),
    })


# Equivalent SQL (DuckDB) over the view ``forecast_history``.
def _current_sql() -> str:
    from gridlens.operators.forecasts import CURRENT_FORECASTS_SQL
    return CURRENT_FORECASTS_SQL


FORECAST_ERRORS_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, target_mw, prediction_mw,
       abs(target_mw - prediction_mw) AS abs_error,
       abs(target_mw - prediction_mw) / CASE WHEN target_mw <> 0 THEN target_mw END AS ape
FROM ({_current_sql()}) c
"""

RISK_WINDOWS_MART_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, target_mw, prediction_mw, abs_error AS absolute_error, ape,
       CASE WHEN ape > 0.10 THEN 'HIGH' WHEN ape > 0.05 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM ({FORECAST_ERRORS_SQL}) e
WHERE timestamp_utc >= TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 48 HOUR
ORDER BY absolute_error DESC NULLS LAST
"""

FORECAST_QUALITY_MART_SQL = f"""
SELECT meter_id, horizon_hours, CAST(timestamp_utc AS DATE) AS forecast_date,
       avg(abs_error) AS mae, sqrt(avg(abs_error * abs_error)) AS rmse, avg(ape) * 100 AS mape
FROM ({FORECAST_ERRORS_SQL}) e
GROUP BY 1, 2, 3
"""

MODEL_PERFORMANCE_MART_SQL = f"""
WITH daily AS (
  SELECT meter_id, horizon_hours, CAST(timestamp_utc AS DATE) AS forecast_date,
         avg(abs_error) AS mae, sqrt(avg(abs_error * abs_error)) AS rmse, avg(ape) * 100 AS mape,
         list_sort(list(abs_error) FILTER (WHERE abs_error IS NOT NULL))[
           CAST(ceil(0.9 * count(abs_error)) AS BIGINT)] AS p90_absolute_error
  FROM ({FORECAST_ERRORS_SQL}) e
  GROUP BY 1, 2, 3
)
SELECT *, avg(mape) OVER (PARTITION BY meter_id, horizon_hours ORDER BY forecast_date
                          ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mape_7d_rolling,
          avg(mape) OVER (PARTITION BY meter_id, horizon_hours ORDER BY forecast_date
                          ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS mape_28d_rolling
FROM daily
"""
