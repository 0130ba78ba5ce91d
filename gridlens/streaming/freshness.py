"""Alerts when a series falls silent, from the landing streams of all sources.

A series' newest reading holds from the landing that brought it until the landing that
brings a newer one.  While it holds, it becomes two hours old ("warn"), then six ("error").
Time is landing time, so the result doesn't depend on when the stream runs or how it is
cut into micro-batches: every source moves the clock, and a silent series is noticed while
others go on.

State is one row per series.  Every micro-batch writes its alerts, then the state after it,
each to a folder named by the batch; a replayed batch starts from the state before it and
writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.schemas import DEMAND_PAYLOADS, LOAD_READINGS, WEATHER_PAYLOADS
from gridlens.session import stored, use_utc
from gridlens.sources.layers import path_exists
from gridlens.sources.load_lines import NORMALIZE_LOAD_SQL, normalize_load
from gridlens.sources.payloads import DECODE_WEATHER_PAYLOADS_SQL, DEMAND_ITEMS_SQL, decode_demand_items, decode_weather_payloads
from gridlens.streaming.refresh import read_stream, run_available

LIMIT_HOURS = {"warn": 2, "error": 6}
SERIES = ["source", "series_key"]
CLOCK = "clock"  # a source of landings without readings, which only move time on

_STATE = "source string, series_key string, newest timestamp, landed_at timestamp, seen_at timestamp"
_ALERTS = "source string, series_key string, newest timestamp, status string, alert_at timestamp"


def landings(load: DataFrame, demand: DataFrame, weather: DataFrame) -> DataFrame:
    """Readings of all sources as (source, series_key, landed_at, timestamp_utc), and every landing as such."""
    def of(source: str, rows: DataFrame, key: str, landed: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.col(key).cast("string").alias("series_key"),
                           F.col(landed).alias("landed_at"), "timestamp_utc")

    def tick(rows: DataFrame, landed: str) -> DataFrame:
        return rows.select(F.lit(CLOCK).alias("source"), F.lit(None).cast("string").alias("series_key"),
                           F.col(landed).alias("landed_at"), F.lit(None).cast("timestamp").alias("timestamp_utc"))

    return (of("load", normalize_load(load), "meter_id", "fetched_at")
            .unionByName(of("demand", decode_demand_items(demand), "region", "requested_at"))
            .unionByName(of("weather", decode_weather_payloads(weather).where(F.col("value").isNotNull()), "station_id", "requested_at"))
            .unionByName(tick(load, "fetched_at")).unionByName(tick(demand, "requested_at")).unionByName(tick(weather, "requested_at")))


def silent(held: DataFrame, told_until) -> DataFrame:
    """Alerts of newest readings that hold until ``until``, leaving out those before ``told_until``."""
    limits = F.array(*[F.struct(F.lit(s).alias("status"), F.make_dt_interval(hours=F.lit(h)).alias("limit")) for s, h in LIMIT_HOURS.items()])
    due = F.greatest(F.col("newest") + F.col("_l.limit"), F.col("landed_at"))
    return (held.where(F.col("newest").isNotNull()).withColumn("_l", F.explode(limits)).withColumn("alert_at", due)
            .where((F.col("alert_at") < F.col("until")) & (~F.col("open_before") | F.lit(told_until).isNull() | (F.col("alert_at") >= F.lit(told_until))))
            .select(*SERIES, "newest", "_l.status", "alert_at"))


def held_readings(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Each newest reading of a series, from the state on, with when it stopped holding (NULL: it still holds)."""
    steps = batch.groupBy(*SERIES, "landed_at").agg(F.max("timestamp_utc").alias("newest"), F.max("landed_at").alias("seen_at"))
    rows = (steps.withColumn("open_before", F.lit(False))
            .unionByName(state.withColumn("open_before", F.lit(True))))
    order = Window.partitionBy(*SERIES).orderBy("landed_at", F.desc("open_before"), "newest")
    before = F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*SERIES)
    rows = (rows.withColumn("_before", before).withColumn("seen_at", F.max("seen_at").over(whole)).withColumn("_row", F.row_number().over(order)))
    # A series without any reading keeps its first row, for its landing time.
    raised = rows.where((F.col("newest") > F.coalesce("_before", F.to_timestamp(F.lit("0001-01-01")))) | (F.col("_row") == 1))
    return raised.withColumn("until", F.lead("landed_at").over(order)).drop("_before", "_row")


def _latest(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """The rows of the last batch folder before ``before``, or none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(f"{schema}, batch_id long").parquet(path).where(F.col("batch_id") < before)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).drop("batch_id") if last is not None else spark.createDataFrame([], schema)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, each once."""
    path = f"{root}/ops/freshness/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _ALERTS)
    return spark.read.schema(_ALERTS).parquet(path).drop("part").distinct()


def watch_freshness(spark: SparkSession, load_path: str, demand_path: str, weather_path: str, root: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed since the last run and return all alerts so far.

    At the end of a run the clock stands at the latest landing of any source; newest readings
    that are too old by then are reported, and not again when they are replaced later.
    """
    use_utc(spark)
    folder = f"{root}/ops/freshness"

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = _latest(spark, f"{folder}/state", _STATE, batch_id)
        told = _latest(spark, f"{folder}/clock", "told_until timestamp", batch_id).agg(F.max("told_until")).first()[0]
        held = stored(held_readings(batch, state), "held-readings")
        silent(held.where(F.col("until").isNotNull()), told).write.mode("overwrite").parquet(f"{folder}/alerts/part=batch-{batch_id}")
        untouched = state.join(held.select(*SERIES).distinct(), (state["source"] == held["source"]) & state["series_key"].eqNullSafe(held["series_key"]), "left_anti")
        after = held.where(F.col("until").isNull()).select(*SERIES, "newest", "landed_at", "seen_at").unionByName(untouched)
        after.write.mode("overwrite").parquet(f"{folder}/state/batch_id={batch_id}")

    streams = [read_stream(spark, path, schema, max_files_per_trigger) for path, schema in
               ((load_path, LOAD_READINGS), (demand_path, DEMAND_PAYLOADS), (weather_path, WEATHER_PAYLOADS))]
    run_available(landings(*streams), handle, f"{folder}/_checkpoint", root, "watch_freshness")

    state = _latest(spark, f"{folder}/state", _STATE, 1 << 62)
    now = state.agg(F.max("seen_at")).first()[0]
    if now is not None:
        last = spark.read.schema("batch_id long").parquet(f"{folder}/state").agg(F.max("batch_id")).first()[0]
        told = _latest(spark, f"{folder}/clock", "told_until timestamp", last).agg(F.max("told_until")).first()[0]
        open_now = state.withColumns({"until": F.lit(now), "open_before": F.lit(True)})
        silent(open_now, told).write.mode("overwrite").parquet(f"{folder}/alerts/part=after-{last}")
        spark.createDataFrame([(now,)], "told_until timestamp").write.mode("overwrite").parquet(f"{folder}/clock/batch_id={last}")
    return read_alerts(spark, root)


# Equivalent SQL (DuckDB) over the views ``load_readings``, ``demand_payloads`` and ``weather_payloads``.
FRESHNESS_ALERTS_SQL = f"""
WITH readings AS (
  SELECT 'load' AS source, CAST(meter_id AS VARCHAR) AS series_key, fetched_at AS landed_at, timestamp_utc FROM ({NORMALIZE_LOAD_SQL}) l
  UNION ALL SELECT 'demand', region, requested_at, timestamp_utc FROM ({DEMAND_ITEMS_SQL}) d
  UNION ALL SELECT 'weather', w.station_id, requested_at, timestamp_utc
  FROM ({DECODE_WEATHER_PAYLOADS_SQL}) w JOIN weather_payloads USING (payload_id) WHERE value IS NOT NULL
), steps AS (
  SELECT source, series_key, landed_at, max(timestamp_utc) AS newest FROM readings WHERE timestamp_utc IS NOT NULL GROUP BY ALL
), raised AS (
  SELECT *, max(newest) OVER (PARTITION BY source, series_key ORDER BY landed_at
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM steps
  QUALIFY before IS NULL OR newest > before
), held AS (
  SELECT *, coalesce(lead(landed_at) OVER (PARTITION BY source, series_key ORDER BY landed_at),
                     (SELECT greatest((SELECT max(fetched_at) FROM load_readings), (SELECT max(requested_at) FROM demand_payloads),
                                      (SELECT max(requested_at) FROM weather_payloads)))) AS until
  FROM raised
)
SELECT source, series_key, newest, status, greatest(newest + hours * INTERVAL 1 HOUR, landed_at) AS alert_at
FROM held, (VALUES ('warn', 2), ('error', 6)) limits(status, hours)
WHERE greatest(newest + hours * INTERVAL 1 HOUR, landed_at) < until
"""
