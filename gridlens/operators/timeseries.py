"""Regular hourly series per meter: resample, spine, clip, fill, lags, rolling.

Layout for scale: raw readings are reduced to hourly rows by aggregates in tasks
keyed by (series, hour), which spread evenly however hot a meter is.  Every window afterwards is partitioned by the series
keys and ordered by time with one shared spec, so the spine, clip bounds,
fills, lags and rolling statistics run after a single shuffle and sort.  A
series holds at most one row per hour of its span, so a window partition is
bounded by time, not by how many raw lines a meter lands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import calendar_columns

SERIES_KEYS = ["meter_id"]
TS = "timestamp_utc"
LAGS = (1, 24, 168)
READINGS_PER_TASK = 200_000


def series_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(TS)


def resample_hourly(readings: DataFrame, keys: list[str] = SERIES_KEYS,
                    value: str = "load_mw") -> DataFrame:
    """Mean and count of readings per series and hour [hh:00, hh+1:00), labelled by the start."""
    return (readings
            .groupBy(*keys, F.date_trunc("hour", F.col(TS)).alias(TS))
            .agg(F.avg(value).alias(value), F.count(value).alias("n_readings")))


def gather(rows: DataFrame, n_readings: int, keys: list[str]) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many tasks as ``n_readings`` call for."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_readings // READINGS_PER_TASK))
    return rows.repartition(tasks, *keys)


def gather_hours(readings: DataFrame, n_readings: int, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Bring each series' readings of one hour together and name that hour in ``_hour``.

    Choosing and averaging readings with ``_hour`` among the keys then sorts a bounded number of
    rows per task and needs no further shuffle. A meter with many readings still spreads by its hours.
    """
    return gather(readings.withColumn("_hour", F.date_trunc("hour", F.col(TS))), n_readings, [*keys, "_hour"])


def gather_series(hourly: DataFrame, n_readings: int, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Bring each series' rows together, in as many tasks as ``n_readings`` call for.

    The windows below need this shuffle anyway and keep its partitions. They sort a task's
    rows several times over, so with a fixed number of tasks their memory would grow with the table.
    """
    return gather(hourly, n_readings, keys)


def hourly_spine(hourly: DataFrame, keys: list[str] = SERIES_KEYS,
                 value: str = "load_mw") -> DataFrame:
    """Dense hourly grid per series from its first to its last hour; gaps hold NULL.

    Each observed hour expands to itself plus the empty hours up to the next
    observation, so the grid comes from one ordered pass, with no spine join.
    """
    w = series_window(keys)
    nxt = F.lead(TS).over(w)
    last_hour = F.coalesce(nxt - F.expr("INTERVAL 1 HOUR"), F.col(TS))
    return (hourly
            .select(*keys, TS, value, last_hour.alias("_until"))
            .select(*keys, value,
                    F.posexplode(F.sequence(F.col(TS), F.col("_until"),
                                            F.expr("INTERVAL 1 HOUR"))).alias("_pos", TS))
            .select(*keys, TS, F.when(F.col("_pos") == 0, F.col(value)).alias(value)))


def quantile_bounds(hourly: DataFrame, keys: list[str] = SERIES_KEYS, value: str = "load_mw",
                    lower_q: float = 0.01, upper_q: float = 0.99) -> DataFrame:
    """Exact, linearly interpolated lower and upper percentiles of each series' hourly values."""
    q = F.percentile(F.col(value), F.array(F.lit(lower_q), F.lit(upper_q)))
    return (hourly.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, F.col("_q")[0].alias("lower_mw"), F.col("_q")[1].alias("upper_mw")))


def clip(x: Column, lo: Column, hi: Column) -> Column:
    """Clip into [lo, hi]; a NULL stays NULL (``least``/``greatest`` alone would not)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, lo), hi))


def winsorize(spine: DataFrame, bounds: DataFrame, keys: list[str] = SERIES_KEYS,
              value: str = "load_mw") -> DataFrame:
    """Clip each series into its own bounds; missing hours stay missing."""
    return (spine.join(bounds, on=keys, how="left")
            .select(*keys, TS, clip(F.col(value), F.col("lower_mw"), F.col("upper_mw")).alias(value)))


def filled(x: Column, keys: list[str]) -> Column:
    """Forward fill, then backward fill, over the series in time order.

    The nearest later value of a leading gap is the series' first non-NULL
    value, so both fills are linear-time frames (a frame running to
    ``unboundedFollowing`` from the current row would be quadratic).
    """
    running = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return F.coalesce(F.last(x, ignorenulls=True).over(running),
                      F.first(x, ignorenulls=True).over(whole))


def fill_gaps(frame: DataFrame, keys: list[str] = SERIES_KEYS,
              columns: tuple[str, ...] = ("load_mw",)) -> DataFrame:
    """Fill the given columns forward then backward per series, with no limit."""
    return frame.withColumns({c: filled(F.col(c), keys) for c in columns})


def lag_columns(value: str = "load_mw", keys: list[str] = SERIES_KEYS,
                lags: tuple[int, ...] = LAGS) -> dict[str, Column]:
    w = series_window(keys)
    return {f"lag_{k}": F.lag(value, k).over(w) for k in lags}


def rolling_columns(value: str = "load_mw", keys: list[str] = SERIES_KEYS,
                    size: int = 24) -> dict[str, Column]:
    """Trailing mean and sample std of the previous ``size`` rows, current row excluded."""
    frame = series_window(keys).rowsBetween(-size, -1)
    return {f"roll_mean_{size}": F.avg(value).over(frame),
            f"roll_std_{size}": F.stddev_samp(value).over(frame)}


def lag_features(filled_frame: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    return filled_frame.withColumns(lag_columns(keys=keys))


def rolling_stats(filled_frame: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    return filled_frame.withColumns(rolling_columns(keys=keys))


def clean_hourly_load(hourly: DataFrame, keys: list[str] = SERIES_KEYS,
                      value: str = "load_mw") -> DataFrame:
    """Spine, clip into whole-history percentile bounds, then fill: one ordered pass.

    Bounds are window aggregates over the series partition that the spine
    already needs, so no separate aggregate-and-join shuffle is planned. The ordered
    window comes first: the other one reuses its sort.
    """
    whole = Window.partitionBy(*keys)
    q = F.percentile(F.col(value), F.array(F.lit(0.01), F.lit(0.99))).over(whole)
    w = series_window(keys)
    last_hour = F.coalesce(F.lead(TS).over(w) - F.expr("INTERVAL 1 HOUR"), F.col(TS))
    clipped = (hourly
               .select(*keys, TS, value, last_hour.alias("_until"))
               .withColumn("_q", q)
               .select(*keys, value, "_q",
                       F.posexplode(F.sequence(F.col(TS), F.col("_until"),
                                               F.expr("INTERVAL 1 HOUR"))).alias("_pos", TS))
               .select(*keys, TS,
                       clip(F.when(F.col("_pos") == 0, F.col(value)),
                            F.col("_q")[0], F.col("_q")[1]).alias(value)))
    return fill_gaps(clipped, keys, (value,))


def hourly_features(hourly: DataFrame, keys: list[str] = SERIES_KEYS,
                    time_zone: str = "UTC", peak_start: int = 16, peak_end: int = 20) -> DataFrame:
    """The silver feature frame (without weather) from hourly means per series."""
    base = clean_hourly_load(hourly, keys)
    cal = calendar_columns(F.col(TS), time_zone, peak_start, peak_end)
    return (base
            .withColumns(cal)
            .withColumns(lag_columns(keys=keys))
            .withColumns(rolling_columns(keys=keys))
            .select(*keys, TS, "load_mw", *cal.keys(), "lag_1", "lag_24", "lag_168",
                    "roll_mean_24", "roll_std_24"))


# Equivalent SQL (DuckDB) over the view ``load_readings``; each statement builds
# on the bronze load rows (newest delivery wins).
def _bronze_sql() -> str:
    from gridlens.operators.readings import LATEST_DELIVERY_READINGS_SQL
    return LATEST_DELIVERY_READINGS_SQL


RESAMPLE_HOURLY_SQL = f"""
SELECT meter_id, date_trunc('hour', timestamp_utc) AS timestamp_utc,
       avg(load_mw) AS load_mw, count(load_mw) AS n_readings
FROM ({_bronze_sql()}) b
GROUP BY 1, 2
"""

HOURLY_SPINE_SQL = f"""
WITH hourly AS ({RESAMPLE_HOURLY_SQL}),
grid AS (
  SELECT meter_id, unnest(generate_series(min(timestamp_utc), max(timestamp_utc), INTERVAL 1 HOUR)) AS timestamp_utc
  FROM hourly GROUP BY meter_id
)
SELECT g.meter_id, g.timestamp_utc, h.load_mw
FROM grid g LEFT JOIN hourly h USING (meter_id, timestamp_utc)
"""

QUANTILE_BOUNDS_SQL = f"""
SELECT meter_id, quantile_cont(load_mw, 0.01) AS lower_mw, quantile_cont(load_mw, 0.99) AS upper_mw
FROM ({RESAMPLE_HOURLY_SQL}) h
WHERE load_mw IS NOT NULL
GROUP BY meter_id
"""

WINSORIZE_SQL = f"""
SELECT s.meter_id, s.timestamp_utc,
       CASE WHEN s.load_mw IS NOT NULL THEN least(greatest(s.load_mw, b.lower_mw), b.upper_mw) END AS load_mw
FROM ({HOURLY_SPINE_SQL}) s LEFT JOIN ({QUANTILE_BOUNDS_SQL}) b USING (meter_id)
"""

FILL_GAPS_SQL = f"""
SELECT meter_id, timestamp_utc,
  coalesce(
    last_value(load_mw IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY timestamp_utc
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(load_mw IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY timestamp_utc
                                            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS load_mw
FROM ({WINSORIZE_SQL}) c
"""

CALENDAR_FEATURES_SQL = f"""
SELECT meter_id, timestamp_utc,
       CAST(hour(timestamp_utc) AS INTEGER) AS hour,
       CAST(isodow(timestamp_utc) - 1 AS INTEGER) AS day_of_week,
       CAST(month(timestamp_utc) AS INTEGER) AS month,
       CAST(isodow(timestamp_utc) - 1 >= 5 AS INTEGER) AS is_weekend,
       CAST(hour(timestamp_utc) BETWEEN 16 AND 20 AS INTEGER) AS is_peak_hour
FROM ({HOURLY_SPINE_SQL}) s
"""

LAG_FEATURES_SQL = f"""
SELECT meter_id, timestamp_utc, load_mw,
  lag(load_mw, 1) OVER w AS lag_1, lag(load_mw, 24) OVER w AS lag_24, lag(load_mw, 168) OVER w AS lag_168
FROM ({FILL_GAPS_SQL}) f
WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp_utc)
"""

ROLLING_STATS_SQL = f"""
SELECT meter_id, timestamp_utc,
  avg(load_mw) OVER w AS roll_mean_24, stddev_samp(load_mw) OVER w AS roll_std_24
FROM ({FILL_GAPS_SQL}) f
WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp_utc ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

HOURLY_FEATURES_SQL = f"""
SELECT meter_id, timestamp_utc, load_mw,
       CAST(hour(timestamp_utc) AS INTEGER) AS hour,
       CAST(isodow(timestamp_utc) - 1 AS INTEGER) AS day_of_week,
       CAST(month(timestamp_utc) AS INTEGER) AS month,
       CAST(isodow(timestamp_utc) - 1 >= 5 AS INTEGER) AS is_weekend,
       CAST(hour(timestamp_utc) BETWEEN 16 AND 20 AS INTEGER) AS is_peak_hour,
       lag(load_mw, 1) OVER w AS lag_1, lag(load_mw, 24) OVER w AS lag_24,
       lag(load_mw, 168) OVER w AS lag_168,
       avg(load_mw) OVER r AS roll_mean_24, stddev_samp(load_mw) OVER r AS roll_std_24
FROM ({FILL_GAPS_SQL}) f
WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp_utc),
       r AS (PARTITION BY meter_id ORDER BY timestamp_utc ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""
