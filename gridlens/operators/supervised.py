"""Supervised sets: targets, usable rows, chronological split and the seasonal baseline.

All steps are windows over the series partition in time order, so they plan
onto the same shuffle and sort as the feature windows that precede them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.contracts import BASE_FEATURES

TS = "timestamp_utc"
NEVER_FEATURES = {"timestamp_utc", "target_mw", "load_mw", "region", "meter_id", "horizon_hours", "date"}


def supervised_target(features: DataFrame, horizon: int, keys: list[str] = ("meter_id",)) -> DataFrame:
    """Label each row with the load ``horizon`` rows later; rows without one are dropped."""
    w = Window.partitionBy(*keys).orderBy(TS)
    return (features.withColumn("target_mw", F.lead("load_mw", horizon).over(w))
            .where(F.col("target_mw").isNotNull())
            .withColumn("horizon_hours", F.lit(horizon).cast("int")))


def multi_horizon_targets(features: DataFrame, horizons: list[int],
                          keys: list[str] = ("meter_id",)) -> DataFrame:
    """Supervised rows for several horizons, stacked, from one ordered pass.

    Every horizon's target is a ``lead`` in the same window; the rows are
    then fanned out per horizon, so the features are computed once.
    """
    w = Window.partitionBy(*keys).orderBy(TS)
    leads = {f"_t{h}": F.lead("load_mw", h).over(w) for h in horizons}
    labels = F.array(*[F.struct(F.lit(h).cast("int").alias("horizon_hours"),
                                F.col(f"_t{h}").alias("target_mw")) for h in horizons])
    cols = list(features.columns)
    return (features.withColumns(leads).withColumn("_l", F.explode(labels))
            .select(*cols, "_l.horizon_hours", "_l.target_mw")
            .where(F.col("target_mw").isNotNull()))


def feature_columns(schema: T.StructType) -> list[str]:
    """Model features: the base calendar, lag and rolling columns present, then other numerics by name."""
    names = [f.name for f in schema.fields]
    base = [c for c in BASE_FEATURES if c in names]
    extra = sorted(f.name for f in schema.fields
                   if isinstance(f.dataType, T.NumericType) and f.name not in NEVER_FEATURES
                   and f.name not in base)
    return base + extra


def complete_cases(supervised: DataFrame, features: list[str] = BASE_FEATURES) -> DataFrame:
    """Rows with the target and every feature present: the rows a model can use."""
    return supervised.dropna(subset=list(features) + ["target_mw"])


def chronological_split(usable: DataFrame, ratio: float = 0.8,
                        keys: list[str] = ("meter_id",)) -> DataFrame:
    """First floor(c * ratio) rows of each (series, horizon) train, the rest test; never random.

    Groups where either side would be empty are left out.
    """
    g = [*keys, "horizon_hours"]
    c = F.count(F.lit(1)).over(Window.partitionBy(*g))
    rn = F.row_number().over(Window.partitionBy(*g).orderBy(TS))
    n_train = F.floor(F.col("_c") * F.lit(ratio))
    return (usable.withColumn("_rn", rn).withColumn("_c", c)  # in this order one sort serves both
            .where((n_train >= 1) & (n_train < F.col("_c")))
            .withColumn("split", F.when(F.col("_rn") <= n_train, F.lit("train")).otherwise(F.lit("test")))
            .drop("_c", "_rn"))


def seasonal_naive(split_rows: DataFrame, baseline_column: str = "lag_24") -> DataFrame:
    """Baseline forecast of each test row: the load 24 rows before the origin (any horizon)."""
    return (split_rows.where(F.col("split") == "test")
            .select("meter_id", "horizon_hours", TS, "target_mw", "is_peak_hour",
                    F.col(baseline_column).alias("baseline_prediction_mw")))


def seasonal_baseline_quality(features: DataFrame, horizon: int = 24,
                              keys: list[str] = ("meter_id",)) -> DataFrame:
    """Daily error of the seasonal naive forecast over the whole history, per series."""
    sup = supervised_target(features, horizon, keys).where(F.col("lag_24").isNotNull())
    y, p = F.col("target_mw"), F.col("lag_24")
    e = F.abs(y - p)
    return (sup.groupBy(*keys, F.to_date(TS).alias("forecast_date"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(e).alias("mae"),
                 F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
                 (F.avg(F.try_divide(e, F.when(y != 0, y))) * 100).alias("mape"))
            .select(*keys, "forecast_date", F.lit(horizon).cast("int").alias("horizon_hours"),
                    "n", "mae", "rmse", "mape"))


def staging_view(features: DataFrame) -> DataFrame:
    """Typed core silver columns for rows with a load; weather and other columns left out."""
    types = {"timestamp_utc": "timestamp", "load_mw": "double", "hour": "int", "day_of_week": "int",
             "month": "int", "is_weekend": "int", "is_peak_hour": "int", "lag_1": "double",
             "lag_24": "double", "lag_168": "double", "roll_mean_24": "double", "roll_std_24": "double"}
    return (features.where(F.col("load_mw").isNotNull())
            .select("meter_id", *[F.col(c).cast(t).alias(c) for c, t in types.items()]))


# Equivalent SQL (DuckDB) over the view ``load_readings``.
def _features_sql() -> str:
    from gridlens.operators.timeseries import HOURLY_FEATURES_SQL
    return HOURLY_FEATURES_SQL


_BASE = ", ".join(BASE_FEATURES)

SUPERVISED_TARGET_SQL = f"""
SELECT meter_id, timestamp_utc, CAST(24 AS INTEGER) AS horizon_hours, load_mw, target_mw FROM (
  SELECT *, lead(load_mw, 24) OVER (PARTITION BY meter_id ORDER BY timestamp_utc) AS target_mw
  FROM ({_features_sql()}) f) s
WHERE target_mw IS NOT NULL
"""

MULTI_HORIZON_TARGETS_SQL = f"""
WITH f AS ({_features_sql()}),
l AS (
  SELECT *, lead(load_mw, 1) OVER w AS t1, lead(load_mw, 24) OVER w AS t24
  FROM f WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp_utc)
)
SELECT meter_id, timestamp_utc, load_mw, {_BASE}, CAST(1 AS INTEGER) AS horizon_hours, t1 AS target_mw
FROM l WHERE t1 IS NOT NULL
UNION ALL
SELECT meter_id, timestamp_utc, load_mw, {_BASE}, CAST(24 AS INTEGER) AS horizon_hours, t24 AS target_mw
FROM l WHERE t24 IS NOT NULL
"""

_COMPLETE_WHERE = " AND ".join(f"{c} IS NOT NULL" for c in BASE_FEATURES + ["target_mw"])

COMPLETE_CASES_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, target_mw
FROM ({MULTI_HORIZON_TARGETS_SQL}) m WHERE {_COMPLETE_WHERE}
"""

_SPLIT_ROWS_SQL = f"""
SELECT *, CASE WHEN rn <= floor(c * 0.8) THEN 'train' ELSE 'test' END AS split FROM (
  SELECT *, count(*) OVER (PARTITION BY meter_id, horizon_hours) AS c,
         row_number() OVER (PARTITION BY meter_id, horizon_hours ORDER BY timestamp_utc) AS rn
  FROM ({MULTI_HORIZON_TARGETS_SQL}) m WHERE {_COMPLETE_WHERE}) x
WHERE floor(c * 0.8) >= 1 AND floor(c * 0.8) < c
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, split FROM ({_SPLIT_ROWS_SQL}) s
"""

SEASONAL_NAIVE_SQL = f"""
SELECT meter_id, horizon_hours, timestamp_utc, target_mw, is_peak_hour, lag_24 AS baseline_prediction_mw
FROM ({_SPLIT_ROWS_SQL}) s WHERE split = 'test'
"""

SEASONAL_BASELINE_QUALITY_SQL = f"""
SELECT meter_id, CAST(timestamp_utc AS DATE) AS forecast_date, CAST(24 AS INTEGER) AS horizon_hours,
       count(*) AS n, avg(abs(target_mw - lag_24)) AS mae,
       sqrt(avg((target_mw - lag_24) * (target_mw - lag_24))) AS rmse,
       avg(abs(target_mw - lag_24) / CASE WHEN target_mw <> 0 THEN target_mw END) * 100 AS mape
FROM (SELECT *, lead(load_mw, 24) OVER (PARTITION BY meter_id ORDER BY timestamp_utc) AS target_mw
      FROM ({_features_sql()}) f) s
WHERE target_mw IS NOT NULL AND lag_24 IS NOT NULL
GROUP BY 1, 2
"""

STAGING_VIEW_SQL = f"""
SELECT meter_id, timestamp_utc, load_mw, hour, day_of_week, month, is_weekend, is_peak_hour,
       lag_1, lag_24, lag_168, roll_mean_24, roll_std_24
FROM ({_features_sql()}) f WHERE load_mw IS NOT NULL
"""

DATA_SNAPSHOT_SQL = f"""
SELECT meter_id, count(*) AS row_count, min(timestamp_utc) AS min_timestamp, max(timestamp_utc) AS max_timestamp
FROM ({_features_sql()}) f GROUP BY meter_id
"""

SHORT_SERIES_REPORT_SQL = f"""
SELECT meter_id, hours, least(hours, 24) / hours AS lag24_null_ratio,
       least(hours, 24) / hours <= 0.10 AS passes_lag24,
       greatest(0, hours - 1 - 168) AS complete_rows_h1, greatest(0, hours - 24 - 168) AS complete_rows_h24,
       greatest(0, hours - 24 - 168) >= 2 AND greatest(0, hours - 1 - 168) >= 2 AS trainable
FROM (SELECT meter_id, count(*) AS hours FROM ({_features_sql()}) f GROUP BY meter_id) c
"""
