"""Choosing one reading per series and instant from overlapping deliveries.

Both winners are picked with ``min_by``/``max_by`` over an explicit, total
arrival order, never a bare ``dropDuplicates``: the result does not depend on
partitioning or file order.  Both are partial aggregates: unless the caller has
brought equal keys together already, replayed files (however many copies of one
key) are collapsed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEYS = ["meter_id"]


def dedup_first_arrival(readings: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """One row per (keys, timestamp_utc): the first seen in arrival order.

    Arrival order is (fetched_at, delivery_id, line_no), smallest first.
    """
    order = F.struct("fetched_at", "delivery_id", "line_no")
    winner = F.min_by(F.struct("region", "load_mw", "delivery_id", "line_no"), order)
    return (readings.groupBy(*keys, "timestamp_utc").agg(winner.alias("w"))
            .select(*keys, "timestamp_utc", "w.region", "w.load_mw", "w.delivery_id", "w.line_no"))


def latest_delivery(readings: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """One row per (keys, timestamp_utc) where later deliveries replace earlier ones.

    The newest delivery wins (largest fetched_at, then delivery_id); inside a
    delivery the first line wins.  This is the content of bronze load.
    """
    order = F.struct("fetched_at", "delivery_id", (-F.col("line_no")).alias("neg_line"))
    winner = F.max_by(F.struct("region", "load_mw", "delivery_id"), order)
    return (readings.groupBy(*keys, "timestamp_utc").agg(winner.alias("w"))
            .select(*keys, "timestamp_utc", "w.region", "w.load_mw", "w.delivery_id"))


def duplicate_timestamps(readings: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Series instants landed more than once, and whether the copies disagree."""
    return (readings.groupBy(*keys, "timestamp_utc")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("delivery_id").alias("deliveries"),
                 F.countDistinct("load_mw").alias("distinct_values"))
            .where(F.col("copies") > 1)
            .withColumn("conflicting", F.col("distinct_values") > 1))


# Equivalent SQL (DuckDB) over the view ``load_readings``.
def _ranked(order: str) -> str:
    from gridlens.sources.load_lines import NORMALIZE_LOAD_SQL
    return f"""
SELECT * FROM ({NORMALIZE_LOAD_SQL}) n
QUALIFY row_number() OVER (PARTITION BY meter_id, timestamp_utc ORDER BY {order}) = 1
"""


DEDUP_READINGS_SQL = f"""
SELECT meter_id, timestamp_utc, region, load_mw, delivery_id, line_no
FROM ({_ranked('fetched_at, delivery_id, line_no')}) r
"""

LATEST_DELIVERY_READINGS_SQL = f"""
SELECT meter_id, timestamp_utc, region, load_mw, delivery_id
FROM ({_ranked('fetched_at DESC, delivery_id DESC, line_no')}) r
"""


def _duplicates_sql() -> str:
    from gridlens.sources.load_lines import NORMALIZE_LOAD_SQL
    return f"""
SELECT meter_id, timestamp_utc, count(*) AS copies, count(DISTINCT delivery_id) AS deliveries,
       count(DISTINCT load_mw) AS distinct_values, count(DISTINCT load_mw) > 1 AS conflicting
FROM ({NORMALIZE_LOAD_SQL}) n
GROUP BY meter_id, timestamp_utc
HAVING count(*) > 1
"""


DUPLICATE_TIMESTAMPS_SQL = _duplicates_sql()
