"""Statistics that use only what was known at the time, for honest back-tests.

A percentile over "everything so far" changes with every hour, so a window would sort a
series again for each of its rows.  Here each series is walked once in time order: new
values are inserted into a sorted list, from which any percentile is read directly.  A
series has at most one value per hour of its span, which bounds what a task holds.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import calendar_columns
from gridlens.operators.forecasts import CURRENT_FORECASTS_SQL
from gridlens.operators.timeseries import HOURLY_SPINE_SQL, TS, clip, hourly_spine, lag_columns, rolling_columns, series_window

DAY_MICROS = 86_400_000_000


def _percentile(values: list[float], q: float) -> float | None:
    """Exact percentile of sorted values with linear interpolation."""
    if not values:
        return None
    place = q * (len(values) - 1)
    low = int(place)
    return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def _walk(known: list[tuple], asked: list, quantiles: list[float]) -> Iterator[tuple]:
    """For each rising time in ``asked``: how many values were known before it, and their percentiles.

    ``known`` holds (time from which a value is known, value) in order of time.
    """
    values: list[float] = []
    nxt = 0
    for moment in asked:
        while nxt < len(known) and known[nxt][0] < moment:
            insort(values, known[nxt][1])
            nxt += 1
        yield len(values), *(_percentile(values, q) for q in quantiles)


def bounds_before_each_day(hourly: DataFrame, lower_q: float = 0.01, upper_q: float = 0.99) -> DataFrame:
    """Each meter's clipping bounds for every date of its span, from earlier dates only.

    Returns ``meter_id``, ``date``, ``lower_mw`` and ``upper_mw``, both NULL on the first date.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("micros")
        days = range(rows["micros"].iloc[0] // DAY_MICROS, rows["micros"].iloc[-1] // DAY_MICROS + 1)
        found = _walk(list(zip(rows["micros"], rows["load_mw"])), [d * DAY_MICROS for d in days], [lower_q, upper_q])
        _, low, high = zip(*found)
        return pd.DataFrame({"meter_id": rows["meter_id"].iloc[0], "date": pd.to_datetime(list(days), unit="D").date,
                             "lower_mw": pd.array(low, "Float64"), "upper_mw": pd.array(high, "Float64")})

    return (hourly.where(F.col("load_mw").isNotNull()).select("meter_id", F.unix_micros(TS).alias("micros"), "load_mw")
            .groupBy("meter_id").applyInPandas(run, "meter_id long, date date, lower_mw double, upper_mw double"))


def lookahead_free_features(hourly: DataFrame) -> DataFrame:
    """Hourly features in which no row depends on anything later.

    Load is clipped into the bounds of its own date, gaps take the nearest earlier value,
    and calendar, lag and rolling columns follow as in ``hourly_features``.
    """
    keys = ["meter_id"]
    grid = hourly_spine(hourly).withColumn("date", F.to_date(TS)).join(bounds_before_each_day(hourly), ["meter_id", "date"], "left")
    running = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    load = F.last(clip(F.col("load_mw"), F.col("lower_mw"), F.col("upper_mw")), ignorenulls=True).over(running)
    calendar = calendar_columns(F.col(TS))
    lags, rolling = lag_columns(keys=keys), rolling_columns(keys=keys)
    return (grid.withColumn("load_mw", load).withColumns(calendar).withColumns(lags).withColumns(rolling)
            .select("meter_id", TS, "load_mw", "lower_mw", "upper_mw", *calendar, *lags, *rolling))


def forecast_ranges(current: DataFrame, lower_q: float = 0.1, upper_q: float = 0.9) -> DataFrame:
    """A range around each forecast from the errors known at its origin, and whether load fell into it.

    An error is known once its target hour has passed.  Without known errors there is no range.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("origin")
        known = rows.dropna(subset=["error"])
        found = _walk(list(zip(known["target"], known["error"])), list(rows["origin"]), [lower_q, upper_q])
        n, low, high = zip(*found)
        return pd.DataFrame({"meter_id": rows["meter_id"], "horizon_hours": rows["horizon_hours"], "origin": rows["origin"],
                             "n_errors": n, "low": pd.array(low, "Float64"), "high": pd.array(high, "Float64")})

    forecasts = current.where(F.col("prediction_mw").isNotNull())
    hour = F.expr("INTERVAL 1 HOUR")
    errors = forecasts.select("meter_id", "horizon_hours", F.unix_micros(TS).alias("origin"),
                              F.unix_micros(F.col(TS) + F.col("horizon_hours") * hour).alias("target"),
                              (F.col("target_mw") - F.col("prediction_mw")).alias("error"))
    known = errors.groupBy("meter_id", "horizon_hours").applyInPandas(
        run, "meter_id long, horizon_hours int, origin long, n_errors long, low double, high double")
    low, high, y = F.col("prediction_mw") + F.col("low"), F.col("prediction_mw") + F.col("high"), F.col("target_mw")
    return (forecasts.withColumn("origin", F.unix_micros(TS)).join(known, ["meter_id", "horizon_hours", "origin"])
            .select("meter_id", "horizon_hours", TS, "target_mw", "prediction_mw", "n_errors", low.alias("low_mw"), high.alias("high_mw"),
                    ((low <= y) & (y <= high)).alias("inside")))


# Equivalent SQL (DuckDB) over the views ``load_readings`` and ``forecast_history``.
LOOKAHEAD_FREE_FEATURES_SQL = f"""
WITH spine AS ({HOURLY_SPINE_SQL}),
days AS (SELECT DISTINCT meter_id, CAST(timestamp_utc AS DATE) AS d FROM spine),
bounds AS (
  SELECT d.meter_id, d.d, quantile_cont(s.load_mw, 0.01) AS lower_mw, quantile_cont(s.load_mw, 0.99) AS upper_mw
  FROM days d LEFT JOIN spine s ON s.meter_id = d.meter_id AND CAST(s.timestamp_utc AS DATE) < d.d AND s.load_mw IS NOT NULL
  GROUP BY 1, 2
), clipped AS (
  SELECT s.meter_id, s.timestamp_utc, lower_mw, upper_mw,
         CASE WHEN s.load_mw IS NOT NULL THEN least(greatest(s.load_mw, lower_mw), upper_mw) END AS x
  FROM spine s JOIN bounds b ON b.meter_id = s.meter_id AND b.d = CAST(s.timestamp_utc AS DATE)
), f AS (
  SELECT meter_id, timestamp_utc, lower_mw, upper_mw,
         last_value(x IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY timestamp_utc
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS load_mw
  FROM clipped
)
SELECT meter_id, timestamp_utc, load_mw, lower_mw, upper_mw,
       CAST(hour(timestamp_utc) AS INTEGER) AS hour,
       CAST(isodow(timestamp_utc) - 1 AS INTEGER) AS day_of_week,
       CAST(month(timestamp_utc) AS INTEGER) AS month,
       CAST(isodow(timestamp_utc) - 1 >= 5 AS INTEGER) AS is_weekend,
       CAST(hour(timestamp_utc) BETWEEN 16 AND 20 AS INTEGER) AS is_peak_hour,
       lag(load_mw, 1) OVER w AS lag_1, lag(load_mw, 24) OVER w AS lag_24, lag(load_mw, 168) OVER w AS lag_168,
       avg(load_mw) OVER r AS roll_mean_24, stddev_samp(load_mw) OVER r AS roll_std_24
FROM f
WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp_utc),
       r AS (PARTITION BY meter_id ORDER BY timestamp_utc ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

FORECAST_RANGES_SQL = f"""
WITH cur AS (SELECT * FROM ({CURRENT_FORECASTS_SQL}) c WHERE prediction_mw IS NOT NULL),
known AS (
  SELECT a.meter_id, a.horizon_hours, a.timestamp_utc, count(b.target_mw) AS n_errors,
         quantile_cont(b.target_mw - b.prediction_mw, 0.1) AS low, quantile_cont(b.target_mw - b.prediction_mw, 0.9) AS high
  FROM cur a LEFT JOIN cur b ON b.meter_id = a.meter_id AND b.horizon_hours = a.horizon_hours AND b.target_mw IS NOT NULL
    AND b.timestamp_utc + b.horizon_hours * INTERVAL 1 HOUR < a.timestamp_utc
  GROUP BY 1, 2, 3
)
SELECT meter_id, horizon_hours, timestamp_utc, target_mw, prediction_mw, n_errors,
       prediction_mw + low AS low_mw, prediction_mw + high AS high_mw,
       prediction_mw + low <= target_mw AND target_mw <= prediction_mw + high AS inside
FROM cur JOIN known USING (meter_id, horizon_hours, timestamp_utc)
"""
