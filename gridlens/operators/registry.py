"""Model registry: champion decision and the entry in force per horizon."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_NAME = "seasonal_naive_t24"


def champion_selection(registry: DataFrame) -> DataFrame:
    """Model wins when its hold-out MAPE is <= the baseline's; otherwise the seasonal naive."""
    m = F.try_element_at(F.col("metrics"), F.lit("mape"))
    b = F.try_element_at(F.col("baseline_metrics"), F.lit("mape"))
    champ = F.when(m.isNotNull() & b.isNotNull() & (m <= b), F.col("model_name")).otherwise(F.lit(BASELINE_NAME))
    return registry.select("model_version", "horizon_hours", m.alias("model_mape"),
                           b.alias("baseline_mape"), champ.alias("champion"))


def entries_in_force(registry: DataFrame, as_of: dt.datetime, horizons: list[int]) -> DataFrame:
    """Per requested horizon, the newest entry created at or before ``as_of``."""
    w = Window.partitionBy("horizon_hours").orderBy(F.col("created_at_utc").desc(),
                                                    F.col("model_version").desc())
    return (registry.where(F.col("horizon_hours").isin(list(horizons))
                           & (F.col("created_at_utc") <= F.lit(as_of)))
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def require_horizons(entries: DataFrame, horizons: list[int]) -> None:
    """Fail when a requested horizon has no registry entry (reads one row per horizon)."""
    found = {r[0] for r in entries.select("horizon_hours").collect()}
    missing = sorted(set(horizons) - found)
    if missing:
        raise LookupError(f"model registry has no entry for horizon(s) {missing}")


def registry_lookup(registry: DataFrame, as_of: dt.datetime, horizons: list[int]) -> DataFrame:
    entries = entries_in_force(registry, as_of, horizons)
    require_horizons(entries, horizons)
    return entries.select("horizon_hours", "model_version", "created_at_utc", "commit_hash",
                          "model_path", "prediction_path")


# Equivalent SQL (DuckDB) over the view ``model_registry``.
CHAMPION_SELECTION_SQL = """
SELECT model_version, horizon_hours, metrics['mape'] AS model_mape, baseline_metrics['mape'] AS baseline_mape,
       CASE WHEN metrics['mape'] IS NOT NULL AND baseline_metrics['mape'] IS NOT NULL
                 AND metrics['mape'] <= baseline_metrics['mape'] THEN model_name
            ELSE 'seasonal_naive_t24' END AS champion
FROM model_registry
"""

REGISTRY_LOOKUP_SQL = """
SELECT horizon_hours, model_version, created_at_utc, commit_hash, model_path, prediction_path
FROM model_registry
WHERE horizon_hours IN (1, 24) AND created_at_utc <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY horizon_hours ORDER BY created_at_utc DESC, model_version DESC) = 1
"""
