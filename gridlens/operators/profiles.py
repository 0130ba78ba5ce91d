"""What is typical for a meter, and where its measured load departs from it.

Groups and windows here hold one row per hour of a meter's history, so they are
bounded by time, however many raw lines a meter lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import calendar_columns
from gridlens.operators.timeseries import FILL_GAPS_SQL, HOURLY_SPINE_SQL, RESAMPLE_HOURLY_SQL, clip, series_window

TS = "timestamp_utc"
SLOT = ["day_of_week", "hour"]


def _with_slot(frame: DataFrame) -> DataFrame:
    calendar = calendar_columns(F.col(TS))
    return frame.withColumns({c: calendar[c] for c in SLOT})


def load_profile(cleaned: DataFrame) -> DataFrame:
    """Median, 10th and 90th percentile of each meter's cleaned load per UTC hour of the week."""
    q = F.percentile("load_mw", F.array(F.lit(0.5), F.lit(0.1), F.lit(0.9)))
    return (_with_slot(cleaned).groupBy("meter_id", *SLOT).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("meter_id", *SLOT, "n", F.col("_q")[0].alias("typical_mw"), F.col("_q")[1].alias("low_mw"),
                    F.col("_q")[2].alias("high_mw")))


def load_anomalies(hourly: DataFrame, profile: DataFrame, factor: float = 10.0) -> DataFrame:
    """Measured hours further from the typical load than ``factor`` times the meter's usual distance."""
    deviation = F.col("load_mw") - F.col("typical_mw")
    spread = F.percentile(F.abs("deviation_mw"), F.lit(0.5)).over(Window.partitionBy("meter_id"))
    return (_with_slot(hourly).join(profile.select("meter_id", *SLOT, "typical_mw"), ["meter_id", *SLOT])
            .withColumn("deviation_mw", deviation).withColumn("_spread", spread)
            .where((F.col("_spread") > 0) & (F.abs("deviation_mw") > factor * F.col("_spread")))
            .select("meter_id", TS, "load_mw", "typical_mw", "deviation_mw",
                    (F.col("deviation_mw") / F.col("_spread")).alias("score")))


def load_outages(hourly: DataFrame) -> DataFrame:
    """Every run of hours without load between two measured hours of a meter.

    ``filled_mw`` is the value gap filling gives those hours: the last measured load,
    clipped into the meter's own bounds.  Runs follow from the distance to the next
    measured hour, so the missing hours are never laid out.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    bounds = F.percentile("load_mw", F.array(F.lit(0.01), F.lit(0.99))).over(Window.partitionBy("meter_id"))
    return (hourly.where(F.col("load_mw").isNotNull())
            .withColumns({"outage_end": F.lead(TS).over(series_window(["meter_id"])), "_q": bounds})
            .where(F.col("outage_end") > F.col(TS) + hour)
            .select("meter_id", (F.col(TS) + hour).alias("outage_start"), "outage_end",
                    F.expr(f"timestampdiff(HOUR, {TS}, outage_end) - 1").alias("missing_hours"),
                    clip(F.col("load_mw"), F.col("_q")[0], F.col("_q")[1]).alias("filled_mw")))


# Equivalent SQL (DuckDB) over the view ``load_readings``.
LOAD_PROFILE_SQL = f"""
SELECT meter_id, CAST(isodow(timestamp_utc) - 1 AS INTEGER) AS day_of_week,
       CAST(hour(timestamp_utc) AS INTEGER) AS hour, count(*) AS n, quantile_cont(load_mw, 0.5) AS typical_mw,
       quantile_cont(load_mw, 0.1) AS low_mw, quantile_cont(load_mw, 0.9) AS high_mw
FROM ({FILL_GAPS_SQL}) f
GROUP BY 1, 2, 3
"""

LOAD_ANOMALIES_SQL = f"""
WITH d AS (
  SELECT h.meter_id, h.timestamp_utc, h.load_mw, p.typical_mw, h.load_mw - p.typical_mw AS deviation_mw
  FROM ({RESAMPLE_HOURLY_SQL}) h
  JOIN ({LOAD_PROFILE_SQL}) p ON p.meter_id = h.meter_id AND p.hour = hour(h.timestamp_utc)
                             AND p.day_of_week = isodow(h.timestamp_utc) - 1
), s AS (SELECT meter_id, quantile_cont(abs(deviation_mw), 0.5) AS spread FROM d GROUP BY 1)
SELECT meter_id, timestamp_utc, load_mw, typical_mw, deviation_mw, deviation_mw / spread AS score
FROM d JOIN s USING (meter_id)
WHERE spread > 0 AND abs(deviation_mw) > 10 * spread
"""

LOAD_OUTAGES_SQL = f"""
WITH missing AS (
  SELECT meter_id, timestamp_utc, f.load_mw AS filled_mw,
         timestamp_utc - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY meter_id ORDER BY timestamp_utc) AS run
  FROM ({HOURLY_SPINE_SQL}) s JOIN ({FILL_GAPS_SQL}) f USING (meter_id, timestamp_utc)
  WHERE s.load_mw IS NULL
)
SELECT meter_id, min(timestamp_utc) AS outage_start, max(timestamp_utc) + INTERVAL 1 HOUR AS outage_end,
       count(*) AS missing_hours, any_value(filled_mw) AS filled_mw
FROM missing GROUP BY meter_id, run
"""
