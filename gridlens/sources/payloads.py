"""Decoders for the demand and weather API responses landed as JSON text.

Bodies are parsed with ``from_json`` against a declared shape; malformed or
truncated JSON becomes NULL and yields no rows.  Items are exploded with their
list position so "first item in list order" stays well defined downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.parsing import keep_rows, load_number, parse_demand_period, parse_naive_utc

DEMAND_BODY = "struct<response: struct<data: array<map<string,string>>>>"
WEATHER_BODY = "struct<results: array<struct<date: string, datatype: string, value: string>>>"


def _parsed(body: str, shape: str) -> Column:
    """The one JSON value of a body, or NULL; as an array item, it can't have other text after it."""
    items = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{shape}>")
    return F.when(F.size(items) == 1, items[0])


def _has_key(items: Column, key: str) -> Column:
    return F.coalesce(F.exists(items, lambda m: F.map_contains_key(m, F.lit(key))), F.lit(False))


def _demand_fields(payloads: DataFrame) -> DataFrame:
    """Per payload: its items and the field names chosen from keys present in any item."""
    items = F.col("_j.response.data")
    return (payloads
            .withColumn("_j", _parsed("body", DEMAND_BODY))
            .withColumns({
                "_items": items,
                "_value_key": F.when(_has_key(items, "value"), F.lit("value"))
                               .when(_has_key(items, "demand"), F.lit("demand")),
                "_period_key": F.when(_has_key(items, "period"), F.lit("period"))
                                .when(_has_key(items, "timestamp"), F.lit("timestamp")),
                "_region_key": F.when(_has_key(items, "respondent"), F.lit("respondent"))
                                .when(_has_key(items, "region"), F.lit("region")),
            }))


def decode_demand_items(payloads: DataFrame) -> DataFrame:
    """Demand items with their payload metadata and list position, typed.

    Field fallbacks are chosen per payload: value else demand; period else
    timestamp; respondent else region else the payload's own respondent.
    Items whose period or value does not parse are dropped.
    """
    fields = _demand_fields(payloads).where(F.col("_value_key").isNotNull())
    exploded = fields.select("payload_id", "respondent", "requested_at", "_value_key",
                             "_period_key", "_region_key",
                             F.posexplode("_items").alias("item_pos", "_m"))
    m = F.col("_m")
    region = F.when(F.col("_region_key").isNotNull(), F.try_element_at(m, F.col("_region_key"))) \
              .otherwise(F.col("respondent"))
    typed = exploded.select(
        "payload_id", "requested_at", "item_pos",
        parse_demand_period(F.try_element_at(m, F.col("_period_key"))).alias("timestamp_utc"),
        region.alias("region"),
        load_number(F.try_element_at(m, F.col("_value_key"))).alias("demand_mw"))
    good = F.col("timestamp_utc").isNotNull() & F.col("demand_mw").isNotNull()
    return keep_rows(typed, good, [F.col(c) for c in typed.columns])


def decode_demand_payloads(payloads: DataFrame) -> DataFrame:
    return decode_demand_items(payloads).select("payload_id", "timestamp_utc", "region", "demand_mw")


def rejected_demand_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no rows by construction, with the reason."""
    f = _demand_fields(payloads)
    invalid = F.col("_j").isNull() | F.get_json_object(F.col("body"), "$").isNull()
    reason = (F.when(invalid, F.lit("invalid_json"))
              .when(F.col("_items").isNull(), F.lit("no_response_data"))
              .when(F.size("_items") == 0, F.lit("empty_data"))
              .when(F.col("_value_key").isNull(), F.lit("no_value_field")))
    return (f.select("payload_id", "respondent", "requested_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def decode_weather_payloads(payloads: DataFrame) -> DataFrame:
    """One long row per observation item: time (UTC, to the second), measure as written, value."""
    j = _parsed("body", WEATHER_BODY)
    items = payloads.select("payload_id", "station_id", "requested_at",
                            F.posexplode(j["results"]).alias("item_pos", "_r"))
    return items.select(
        "payload_id", "station_id", "requested_at",
        parse_naive_utc(F.col("_r.date")).alias("timestamp_utc"),
        F.col("_r.datatype").alias("datatype"),
        F.col("_r.value").try_cast("double").alias("value"))


# Equivalent SQL (DuckDB) over the views ``demand_payloads`` and ``weather_payloads``.
DEMAND_ITEMS_SQL = r"""
WITH p AS (
  SELECT payload_id, respondent, requested_at,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.response.data') END AS data
  FROM demand_payloads
), items AS (
  SELECT payload_id, respondent, requested_at,
         unnest(CAST(data AS JSON[])) AS item, generate_subscripts(CAST(data AS JSON[]), 1) AS item_pos
  FROM p WHERE json_type(data) = 'ARRAY'
), keyed AS (
  SELECT *,
    bool_or(list_contains(json_keys(item), 'value')) OVER (PARTITION BY payload_id) AS has_value,
    bool_or(list_contains(json_keys(item), 'demand')) OVER (PARTITION BY payload_id) AS has_demand,
    bool_or(list_contains(json_keys(item), 'period')) OVER (PARTITION BY payload_id) AS has_period,
    bool_or(list_contains(json_keys(item), 'timestamp')) OVER (PARTITION BY payload_id) AS has_timestamp,
    bool_or(list_contains(json_keys(item), 'respondent')) OVER (PARTITION BY payload_id) AS has_respondent,
    bool_or(list_contains(json_keys(item), 'region')) OVER (PARTITION BY payload_id) AS has_region
  FROM items
), picked AS (
  SELECT payload_id, requested_at, item_pos,
    CASE WHEN has_value THEN item->>'value' WHEN has_demand THEN item->>'demand' END AS v,
    CASE WHEN has_period THEN item->>'period' WHEN has_timestamp THEN item->>'timestamp' END AS per,
    CASE WHEN has_respondent THEN item->>'respondent' WHEN has_region THEN item->>'region' ELSE respondent END AS region
  FROM keyed WHERE has_value OR has_demand
), typed AS (
  SELECT payload_id, requested_at, item_pos,
    CASE WHEN regexp_full_match(per, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}([+-][0-9]{2})?')
         THEN try_strptime(substr(per, 1, 13) || ':00:00' || CASE WHEN length(per) = 13 THEN '+00' ELSE substr(per, 14) END || ':00',
                           '%Y-%m-%dT%H:%M:%S%z') END AS timestamp_utc,
    region,
    CASE WHEN regexp_full_match(trim(v, E' \t\n\r\f\x0B'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(v, E' \t\n\r\f\x0B') AS DOUBLE))
         THEN TRY_CAST(trim(v, E' \t\n\r\f\x0B') AS DOUBLE) END AS demand_mw
  FROM picked
)
SELECT * FROM typed WHERE timestamp_utc IS NOT NULL AND demand_mw IS NOT NULL
"""

DECODE_DEMAND_PAYLOADS_SQL = f"""
SELECT payload_id, timestamp_utc, region, demand_mw FROM ({DEMAND_ITEMS_SQL}) d
"""

DECODE_WEATHER_PAYLOADS_SQL = """
WITH p AS (
  SELECT payload_id, station_id,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.results') END AS results
  FROM weather_payloads
), items AS (
  SELECT payload_id, station_id, unnest(CAST(results AS JSON[])) AS item
  FROM p WHERE json_type(results) = 'ARRAY'
)
SELECT payload_id, station_id,
       try_strptime((item->>'date') || '+00:00', '%Y-%m-%dT%H:%M:%S%z') AS timestamp_utc,
       item->>'datatype' AS datatype, TRY_CAST(item->>'value' AS DOUBLE) AS value
FROM items
"""
