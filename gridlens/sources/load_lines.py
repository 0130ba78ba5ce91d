"""Typed readings from landed load CSV lines, and the quarantine of bad ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.parsing import keep_rows, load_number, parse_load_time

DEFAULT_REGION = "CAISO"


def _with_parsed(lines: DataFrame) -> DataFrame:
    return lines.select("*", parse_load_time(F.col("interval_start_gmt")).alias("_ts"),
                        load_number(F.col("mw")).alias("_mw"))


def normalize_load(lines: DataFrame, default_region: str = DEFAULT_REGION) -> DataFrame:
    """Lines whose interval start and load both parse, as typed readings.

    ``region`` is the landed area name exactly as written (or the default when
    the file lacked the column).  Repeated lines stay repeated: deduplication
    is a separate, explicitly ordered step.
    """
    parsed = _with_parsed(lines)
    good = F.col("_ts").isNotNull() & F.col("_mw").isNotNull()
    return keep_rows(parsed, good, [
        F.col("delivery_id"), F.col("line_no"), F.col("meter_id"),
        F.coalesce(F.col("tac_area_name"), F.lit(default_region)).alias("region"),
        F.col("_ts").alias("timestamp_utc"), F.col("_mw").alias("load_mw"), F.col("fetched_at"),
    ])


def quarantine_bad_readings(lines: DataFrame) -> DataFrame:
    """Exactly the lines ``normalize_load`` drops, with the reason and raw texts."""
    parsed = _with_parsed(lines)
    bad = F.col("_ts").isNull() | F.col("_mw").isNull()
    return keep_rows(parsed, bad, [
        F.col("delivery_id"), F.col("line_no"), F.col("meter_id"),
        F.col("interval_start_gmt").alias("raw_time"), F.col("mw").alias("raw_mw"),
        F.when(F.col("_ts").isNull(), F.lit("bad_time")).otherwise(F.lit("bad_value")).alias("reason"),
        F.col("fetched_at"),
    ])


# Equivalent SQL (DuckDB) for the two queries above, over a view ``load_readings``.
# The same accepted forms as the column parsers: ISO time with optional offset,
# or compact 'YYYYMMDDTHH:MM-0000'; finite decimal numbers after trimming.
LOAD_LINES_PARSED_SQL = r"""
SELECT *,
  CASE
    WHEN regexp_full_match(interval_start_gmt,
         '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN try_strptime(substr(interval_start_gmt, 1, 10) || 'T' || substr(interval_start_gmt, 12, 8)
         || CASE WHEN length(interval_start_gmt) = 19 OR substr(interval_start_gmt, 20) = 'Z'
                 THEN '+00:00' ELSE substr(interval_start_gmt, 20) END,
         '%Y-%m-%dT%H:%M:%S%z')
    WHEN regexp_full_match(interval_start_gmt, '[0-9]{8}T[0-9]{2}:[0-9]{2}-0000')
    THEN try_strptime(substr(interval_start_gmt, 1, 4) || '-' || substr(interval_start_gmt, 5, 2) || '-'
         || substr(interval_start_gmt, 7, 2) || 'T' || substr(interval_start_gmt, 10, 5) || ':00+00:00',
         '%Y-%m-%dT%H:%M:%S%z')
  END AS parsed_ts,
  CASE
    WHEN regexp_full_match(trim(mw, E' \t\n\r\f\x0B'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(TRY_CAST(trim(mw, E' \t\n\r\f\x0B') AS DOUBLE))
    THEN TRY_CAST(trim(mw, E' \t\n\r\f\x0B') AS DOUBLE)
  END AS parsed_mw
FROM load_readings
"""

NORMALIZE_LOAD_SQL = f"""
SELECT delivery_id, line_no, meter_id, coalesce(tac_area_name, 'CAISO') AS region,
       parsed_ts AS timestamp_utc, parsed_mw AS load_mw, fetched_at
FROM ({LOAD_LINES_PARSED_SQL}) p
WHERE parsed_ts IS NOT NULL AND parsed_mw IS NOT NULL
"""

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT delivery_id, line_no, meter_id, interval_start_gmt AS raw_time, mw AS raw_mw,
       CASE WHEN parsed_ts IS NULL THEN 'bad_time' ELSE 'bad_value' END AS reason, fetched_at
FROM ({LOAD_LINES_PARSED_SQL}) p
WHERE parsed_ts IS NULL OR parsed_mw IS NULL
"""
