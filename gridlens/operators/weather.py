"""Station weather: wide tables per station and time, and attachment to meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.parsing import WHITE_SPACE
from gridlens.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small
from gridlens.operators.timeseries import filled, gather
from gridlens.session import stored


def observed_measures(long: DataFrame) -> list[str]:
    """Lower-cased measure names that carry at least one value (a small, bounded list)."""
    rows = (long.where(F.col("value").isNotNull())
            .select(F.lower("datatype").alias("m")).distinct().collect())
    return sorted(r["m"] for r in rows if r["m"] is not None)


def weather_wide(long: DataFrame, measures: list[str] | None = None,
                 floor_to_hour: bool = False) -> DataFrame:
    """One row per (station, time) with a value; one mean column per measure.

    Measure names are compared lower-cased.  With ``floor_to_hour`` times are
    floored to the hour first, aligning off-hour observations with the grid.
    Pass ``measures`` to skip the discovery pass.
    """
    obs = long.where(F.col("value").isNotNull())
    if measures is None:
        measures = observed_measures(long)
    ts = F.date_trunc("hour", "timestamp_utc") if floor_to_hour else F.col("timestamp_utc")
    m = F.lower("datatype")
    aggs = [F.avg(F.when(m == name, F.col("value"))).alias(name) for name in measures]
    if not aggs:
        aggs = [F.count(F.lit(1)).alias("_n")]
    wide = obs.groupBy("station_id", ts.alias("timestamp_utc")).agg(*aggs)
    return wide.drop("_n") if "_n" in wide.columns else wide


def meter_areas(lines: DataFrame, grid_areas: DataFrame) -> DataFrame:
    """Each meter's area (most frequent trimmed area name, ties to the smaller) and station.

    Meters whose lines never name an area are absent; joining from the load
    side with a left join gives them a NULL area and station.
    """
    area = F.btrim("tac_area_name", F.lit(WHITE_SPACE))
    counts = (lines.where(F.col("tac_area_name").isNotNull())
              .groupBy("meter_id", area.alias("area_code")).count())
    best = (counts.groupBy("meter_id")
            .agg(F.min_by("area_code", F.struct((-F.col("count")).alias("c"), "area_code")).alias("area_code")))
    stations = broadcast_if_small(grid_areas.select("area_code", "station_id"), 100_000)
    return best.join(stations, "area_code", "left").select("meter_id", "area_code", "station_id")


def attach_weather(frame: DataFrame, meter_station: DataFrame, weather: DataFrame,
                   measures: list[str], keys: list[str] = ("meter_id",),
                   align_to_hour: bool = False, n_readings: int = 0) -> DataFrame:
    """Join each grid row to its station's weather at the exact same time, then fill.

    Observations off the hour (say 00:53) match no grid hour; with
    ``align_to_hour`` the station's rows are first floored to the hour and
    averaged per hour, so they do.

    The ``measures`` columns are returned in that order, NULL when the weather
    table lacks one; they are filled forward then backward per series.  A
    series without a station or without any exact match keeps NULL weather.  Both
    lookup sides are broadcast only behind a row-count check; the grid then keeps
    its series partitioning, so the fill windows need no further shuffle.  Beside larger
    weather the grid is shuffled, in as many tasks as ``n_readings`` call for.
    """
    keys = list(keys)
    present = [m for m in measures if m in weather.columns]
    wx = weather.select("station_id", "timestamp_utc", *present)
    if align_to_hour:
        wx = (wx.groupBy("station_id", F.date_trunc("hour", "timestamp_utc").alias("timestamp_utc"))
              .agg(*[F.avg(m).alias(m) for m in present]))
    place = ["station_id", "timestamp_utc"]
    grid = frame.join(broadcast_if_small(meter_station.select(*keys, "station_id")), keys, "left")
    wx = stored(wx, "weather")
    if wx.count() <= BROADCAST_ROW_LIMIT:
        joined = grid.join(F.broadcast(wx), place, "left")
    else:
        grid, wx = (gather(side, n_readings, place) for side in (grid, wx))
        joined = gather(grid.join(wx, place, "left"), n_readings, keys)
    out = joined.withColumns({m: filled(F.col(m), keys) for m in present})
    missing = {m: F.lit(None).cast("double") for m in measures if m not in present}
    return out.withColumns(missing).select(*frame.columns, *measures)


# Equivalent SQL (DuckDB) over the views ``load_readings``, ``grid_areas`` and ``weather_payloads``.
METER_STATIONS_SQL = r"""
WITH counted AS (
  SELECT meter_id, trim(tac_area_name, E' \t\n\r\f\x0B') AS area_code, count(*) AS c
  FROM load_readings WHERE tac_area_name IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT meter_id, area_code FROM counted
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY c DESC, area_code) = 1
)
SELECT b.meter_id, b.area_code, g.station_id
FROM best b LEFT JOIN grid_areas g ON g.area_code = b.area_code
"""


def _weather_join_sql() -> str:
    from gridlens.operators.bronze import BRONZE_WEATHER_SQL
    from gridlens.operators.timeseries import FILL_GAPS_SQL
    cols = ["hourlydewpointtemperature", "hourlydrybulbtemperature", "hourlyrelativehumidity",
            "hourlywindspeed"]
    fills = ",\n".join(
        f"""  coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY timestamp_utc
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           first_value({c} IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY timestamp_utc
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}""" for c in cols)
    return f"""
WITH f AS ({FILL_GAPS_SQL}), ms AS ({METER_STATIONS_SQL}), wx AS ({BRONZE_WEATHER_SQL}),
j AS (
  SELECT f.meter_id, f.timestamp_utc, f.load_mw, {", ".join("wx." + c for c in cols)}
  FROM f LEFT JOIN ms USING (meter_id)
  LEFT JOIN wx ON wx.station_id = ms.station_id AND wx.timestamp_utc = f.timestamp_utc
)
SELECT meter_id, timestamp_utc, load_mw,
{fills}
FROM j
"""


WEATHER_JOIN_SQL = _weather_join_sql()
