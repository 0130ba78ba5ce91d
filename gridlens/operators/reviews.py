"""How published forecasts hold up: week against week, and against the registered champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.forecasts import CURRENT_FORECASTS_SQL
from gridlens.operators.metrics import metric_sql, forecast_metrics
from gridlens.operators.registry import BASELINE_NAME, CHAMPION_SELECTION_SQL, champion_selection
from gridlens.schemas import METRIC_NAMES

SERIES = ["meter_id", "horizon_hours"]


def weekly_drift(current: DataFrame, tolerance: float = 1.1) -> DataFrame:
    """Each accuracy metric per meter, horizon and week (from Monday, UTC) beside the week before.

    ``degraded`` marks a value above ``tolerance`` times the previous one.  Only the
    calendar week directly before counts as previous.
    """
    week = F.to_date(F.date_trunc("week", "timestamp_utc"))
    weekly = forecast_metrics(current.withColumn("week_start", week), [*SERIES, "week_start"])
    w = Window.partitionBy(*SERIES).orderBy("week_start")
    adjacent = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                                 F.when(F.col("_adjacent"), F.lag(m).over(w)).alias("previous_value"))
                        for m in METRIC_NAMES])
    change = F.col("value") - F.col("previous_value")
    return (weekly.withColumn("_adjacent", adjacent).withColumn("_m", metrics)
            .select(*SERIES, "week_start", "n", F.explode("_m").alias("_m"))
            .select(*SERIES, "week_start", "_m.metric", "n", "_m.value", "_m.previous_value")
            .withColumn("change_pct", F.try_divide(100 * change, F.col("previous_value")))
            .withColumn("degraded", F.col("value") > tolerance * F.col("previous_value")))


def champion_review(registry: DataFrame, current: DataFrame) -> DataFrame:
    """The champion by published forecasts beside the one chosen at training time, per registry entry.

    A model's forecasts are pooled over all meters and grow with the data, hence the
    percentiles that never gather a group in one task.
    """
    key = ["model_version", "horizon_hours"]
    live = current.dropna(subset=["target_mw", "prediction_mw", "baseline_prediction_mw"])
    live = live.join(registry.select(*key), key, "left_semi")
    model = forecast_metrics(live, key, coarse=True).select(*key, "n", F.col("mape").alias("live_mape"))
    base = (forecast_metrics(live, key, p="baseline_prediction_mw", coarse=True)
            .select(*key, F.col("mape").alias("live_baseline_mape")))
    chosen = champion_selection(registry).select(*key, F.col("champion").alias("registered_champion"))
    winner = F.when(F.col("n") > 0, F.when(F.col("live_mape") <= F.col("live_baseline_mape"), F.col("model_name"))
                    .otherwise(F.lit(BASELINE_NAME)))
    return (registry.select(*key, "model_name").join(chosen, key).join(model, key, "left").join(base, key, "left")
            .withColumn("live_champion", winner)
            .select(*key, F.coalesce("n", F.lit(0)).alias("n"), "live_mape", "live_baseline_mape",
                    "registered_champion", "live_champion",
                    (F.col("live_champion") != F.col("registered_champion")).alias("overturned")))


# Equivalent SQL (DuckDB) over the views ``forecast_history`` and ``model_registry``.
_WEEKLY_SQL = metric_sql("meter_id, horizon_hours, week_start", f"""
SELECT *, CAST(date_trunc('week', timestamp_utc) AS DATE) AS week_start FROM ({CURRENT_FORECASTS_SQL}) c""")

WEEKLY_DRIFT_SQL = f"""
WITH weekly AS ({_WEEKLY_SQL}),
long AS ({" UNION ALL ".join(
    f"SELECT meter_id, horizon_hours, week_start, '{m}' AS metric, n, {m} AS value FROM weekly"
    for m in METRIC_NAMES)})
SELECT a.*, b.value AS previous_value,
       CASE WHEN b.value <> 0 THEN 100 * (a.value - b.value) / b.value END AS change_pct,
       a.value > 1.1 * b.value AS degraded
FROM long a LEFT JOIN long b ON b.meter_id = a.meter_id AND b.horizon_hours = a.horizon_hours
                            AND b.metric = a.metric AND b.week_start = a.week_start - 7
"""

_LIVE_SQL = f"""
SELECT model_version, horizon_hours, target_mw, prediction_mw, baseline_prediction_mw
FROM ({CURRENT_FORECASTS_SQL}) c
WHERE target_mw IS NOT NULL AND prediction_mw IS NOT NULL AND baseline_prediction_mw IS NOT NULL"""

CHAMPION_REVIEW_SQL = f"""
WITH model AS ({metric_sql("model_version, horizon_hours", _LIVE_SQL)}),
base AS ({metric_sql("model_version, horizon_hours", f'''
  SELECT model_version, horizon_hours, target_mw, baseline_prediction_mw AS prediction_mw FROM ({_LIVE_SQL}) l''')}),
judged AS (
  SELECT r.model_version, r.horizon_hours, coalesce(m.n, 0) AS n, m.mape AS live_mape, b.mape AS live_baseline_mape,
         c.champion AS registered_champion,
         CASE WHEN m.n > 0 THEN CASE WHEN m.mape <= b.mape THEN r.model_name ELSE 'seasonal_naive_t24' END END
           AS live_champion
  FROM model_registry r JOIN ({CHAMPION_SELECTION_SQL}) c USING (model_version, horizon_hours)
  LEFT JOIN model m USING (model_version, horizon_hours) LEFT JOIN base b USING (model_version, horizon_hours)
)
SELECT *, live_champion <> registered_champion AS overturned FROM judged
"""
