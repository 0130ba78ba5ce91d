"""Incremental ingestion with Structured Streaming and idempotent ``foreachBatch`` merges.

Every stream reads landed files with a declared schema and a checkpoint, so a
restart resumes where it stopped.  Each micro-batch is merged into its table
by key with an explicit newest-first order (``upsert_layer``), so the result
does not depend on batch boundaries, and replaying a batch rewrites the same
rows.  Side outputs written per batch go to a folder named by the batch id,
which a replay overwrites instead of appending twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import contracts as ct
from gridlens.contracts import TableContract
from gridlens.functions.parsing import WHITE_SPACE
from gridlens.operators import forecasts as fc
from gridlens.operators import marts as mt
from gridlens.operators import timeseries as tsx
from gridlens.operators import weather as wx
from gridlens.operators.sizing import broadcast_if_small
from gridlens.plans.audit import append_audit
from gridlens.schemas import DEMAND_PAYLOADS, FORECAST_HISTORY, LOAD_READINGS, WEATHER_PAYLOADS
from gridlens.session import ensure_checkpoint_dir, stored, use_utc
from gridlens.sources import layers as ly
from gridlens.sources.load_lines import normalize_load, quarantine_bad_readings
from gridlens.sources.payloads import decode_demand_items, decode_weather_payloads, rejected_demand_payloads

LOAD_VERSIONS = TableContract(
    name="bronze_load_versions", database="bronze", catalog_table="load_versions",
    columns=[("meter_id", "bigint"), ("region", "string"), ("timestamp_utc", "timestamp"),
             ("load_mw", "double"), ("fetched_at", "timestamp"), ("delivery_id", "bigint"),
             ("line_no", "int"), ("date", "date")],
    partition_columns=["date"])

DEMAND_VERSIONS = TableContract(
    name="bronze_demand_versions", database="bronze", catalog_table="demand_versions",
    columns=[("region", "string"), ("timestamp_utc", "timestamp"), ("demand_mw", "double"),
             ("requested_at", "timestamp"), ("payload_id", "bigint"), ("item_pos", "int"), ("date", "date")],
    partition_columns=["date"])

WEATHER_SUMS = TableContract(
    name="bronze_weather_sums", database="bronze", catalog_table="weather_sums",
    columns=[("station_id", "string"), ("timestamp_utc", "timestamp"), ("measure", "string"),
             ("payload_id", "bigint"), ("value_sum", "double"), ("value_count", "bigint"), ("date", "date")],
    partition_columns=["date"])

# Per-batch area counts of each meter's landed lines; a replayed batch overwrites its own folder.
# The batch ingest replaces the whole folder by its own counts.
AREA_COUNTS_DIR = "{root}/bronze/meter_area_counts"

RECENT_FORECASTS = TableContract(
    name="recent_forecasts", database="gold", catalog_table="recent_forecasts",
    columns=ct.FORECAST_HISTORY_GOLD.columns, partition_columns=["date", "horizon_hours"])


def run_available(source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  root: str, job_name: str) -> None:
    """Process everything landed so far in micro-batches, then stop; progress is checkpointed.

    Every run appends an audit row with its batches and input rows, also on failure.

    Each micro-batch is persisted while its handler runs, because handlers
    read it more than once (quarantine, counts, merge); the landed files are
    then scanned once per batch.
    """
    seen = {"batches": 0, "input_rows": 0}

    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            seen["input_rows"] += batch.count()
            handler(batch, batch_id)
            seen["batches"] += 1
        finally:
            batch.unpersist()

    spark = source.sparkSession
    try:
        query = (source.writeStream.foreachBatch(persisted).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    except Exception as exc:
        append_audit(spark, root, job_name, "failed", {**seen, "error": str(exc)})
        raise
    append_audit(spark, root, job_name, "success", seen)


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# --- bronze load ----------------------------------------------------------------

def newest_readings(readings: DataFrame, n_lines: int) -> DataFrame:
    """Per (meter, instant) the newest delivery's first line, keeping its provenance.

    The number of tasks follows ``n_lines``, as each of them sorts its rows.
    """
    order = F.struct("fetched_at", "delivery_id", (-F.col("line_no")).alias("neg_line"))
    payload = F.struct("region", "load_mw", "fetched_at", "delivery_id", "line_no")
    return (tsx.gather(readings, n_lines, ["meter_id", "timestamp_utc"])
            .groupBy("meter_id", "timestamp_utc").agg(F.max_by(payload, order).alias("w"))
            .select("meter_id", "w.region", "timestamp_utc", "w.load_mw", "w.fetched_at", "w.delivery_id",
                    "w.line_no", F.to_date("timestamp_utc").alias("date")))


def area_counts(lines: DataFrame) -> DataFrame:
    """How many landed lines name each area, per meter."""
    return (lines.where(F.col("tac_area_name").isNotNull())
            .groupBy("meter_id", F.btrim("tac_area_name", F.lit(WHITE_SPACE)).alias("area_code")).agg(F.count(F.lit(1)).alias("n")))


def replace_load_state(newest: DataFrame, lines: DataFrame, root: str) -> None:
    """Start the state that streams merge into from all lines landed so far and their newest readings."""
    ly.overwrite_layer(newest, root, LOAD_VERSIONS)
    (area_counts(lines).withColumn("stream", F.lit("landed")).withColumn("batch_id", F.lit(0))
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("stream", "batch_id").parquet(AREA_COUNTS_DIR.format(root=root)))


def merge_load_batch(spark: SparkSession, lines: DataFrame, batch_id: int, root: str, stream: str) -> DataFrame:
    """Merge one micro-batch of landed lines into bronze load; returns the touched meters.

    The newest version of each reading is merged with its provenance; the dates it
    touches are then republished to the bronze load table that all jobs read.
    Side outputs are kept apart by ``stream``, since each numbers its own batches.
    """
    quarantine_bad_readings(lines).write.mode("overwrite").parquet(
        f"{root}/bronze/load_quarantine_stream/stream={stream}/batch_id={batch_id}")
    area_counts(lines).write.mode("overwrite").parquet(
        f"{AREA_COUNTS_DIR.format(root=root)}/stream={stream}/batch_id={batch_id}")
    readings = stored(newest_readings(normalize_load(lines), lines.count()), "newest-readings")
    merged = ly.upsert_layer(spark, readings, root, LOAD_VERSIONS,
                             key=["meter_id", "timestamp_utc"],
                             newest_first=[F.col("fetched_at").desc(), F.col("delivery_id").desc(), F.col("line_no")],
                             incoming_unique=True, is_stored=True)
    ly.replace_partitions(merged, root, ct.BRONZE_LOAD)
    return lines.select("meter_id").distinct()


def current_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    return ly.read_layer(spark, root, ct.BRONZE_LOAD)


def meter_stations_from_counts(spark: SparkSession, root: str, grid_areas: DataFrame) -> DataFrame:
    counts = spark.read.schema("meter_id bigint, area_code string, n bigint, stream string, batch_id bigint") \
        .parquet(AREA_COUNTS_DIR.format(root=root))
    totals = counts.groupBy("meter_id", "area_code").agg(F.sum("n").alias("count"))
    best = totals.groupBy("meter_id").agg(
        F.min_by("area_code", F.struct((-F.col("count")).alias("c"), "area_code")).alias("area_code"))
    return best.join(broadcast_if_small(grid_areas.select("area_code", "station_id")), "area_code", "left") \
        .select("meter_id", "area_code", "station_id")


def stream_bronze_load(spark: SparkSession, source_path: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep bronze load current from landed delivery files; returns the bronze rows."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_load_batch(spark, batch, batch_id, root, "bronze_load")

    run_available(read_stream(spark, source_path, LOAD_READINGS, max_files_per_trigger), handle,
                  f"{root}/stream/bronze_load/_checkpoint", root, "stream_bronze_load")
    return current_bronze_load(spark, root)


def refresh_silver_for(spark: SparkSession, root: str, meters: DataFrame, grid_areas: DataFrame) -> None:
    """Recompute silver for the given meters over their whole bronze history, then write what changed.

    Clip bounds and backward fill depend on all of a series, so a touched
    series is rebuilt whole.  Only dates on which a rebuilt row differs from the
    stored one are rewritten; all others are left as written.
    """
    bronze = current_bronze_load(spark, root).join(meters, "meter_id", "left_semi")
    n = bronze.count()
    hourly = tsx.resample_hourly(tsx.gather_hours(bronze, n), ["meter_id", "_hour"]).drop("_hour", "n_readings")
    features = tsx.hourly_features(tsx.gather_series(hourly, n))
    measures = stored_measures(spark, root)
    weather = ly.read_layer(spark, root, ct.BRONZE_WEATHER.with_measures(measures), required=False)
    if weather is None:
        frame = features.withColumns({m: F.lit(None).cast("double") for m in measures})
    else:
        stations = meter_stations_from_counts(spark, root, grid_areas).join(meters, "meter_id", "left_semi")
        frame = wx.attach_weather(features, stations, weather, measures, n_readings=n)
    contract = ct.SILVER.with_measures(measures)
    frame = stored(ly.conform(frame.withColumn("date", F.to_date("timestamp_utc")), contract), "rebuilt-silver")
    written = ly.read_layer(spark, root, contract, required=False)
    if written is not None:
        frame = ly.in_partitions(frame, changed_rows(frame, written.join(meters, "meter_id", "left_semi")), "date")
    ly.upsert_layer(spark, frame, root, contract, key=["meter_id", "timestamp_utc"],
                    newest_first=[F.lit(0)], incoming_unique=True, is_stored=True)


def changed_rows(rebuilt: DataFrame, written: DataFrame) -> DataFrame:
    """Rebuilt rows of which the table holds no equal one, to nine decimals.

    Means over several readings may differ in the last bit from run to run.  Only
    time, date and a digest of each row are shuffled.
    """
    values = [F.round(c, 9) if t == "double" else F.col(c) for c, t in rebuilt.dtypes]
    # Nulls are skipped by the hash, so their places are hashed as well.
    digest = F.xxhash64(*values, F.array(*(v.isNull() for v in values)))
    key = ["meter_id", "timestamp_utc", "date", digest.alias("digest")]
    return rebuilt.select(*key).join(written.select(*key), ["meter_id", "timestamp_utc", "date", "digest"], "left_anti")


def incremental_refresh(spark: SparkSession, source_path: str, root: str, grid_areas: DataFrame,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold landed load deliveries into bronze and refresh silver for the touched series."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = merge_load_batch(spark, batch, batch_id, root, "silver").checkpoint(eager=True)
        refresh_silver_for(spark, root, touched, grid_areas)

    run_available(read_stream(spark, source_path, LOAD_READINGS, max_files_per_trigger), handle,
                  f"{root}/stream/silver/_checkpoint", root, "stream_silver")
    return ly.read_layer(spark, root, with_stored_measures(spark, root, ct.SILVER))


# --- bronze demand and weather ----------------------------------------------------

def newest_demand(items: DataFrame) -> DataFrame:
    """Per (region, hour) the newest response's first item, keeping its provenance."""
    order = F.struct("requested_at", "payload_id", (-F.col("item_pos")).alias("neg_pos"))
    return (items.groupBy("region", "timestamp_utc")
            .agg(F.max_by(F.struct("demand_mw", "requested_at", "payload_id", "item_pos"), order).alias("w"))
            .select("region", "timestamp_utc", "w.*", F.to_date("timestamp_utc").alias("date")))


def weather_sums(long: DataFrame) -> DataFrame:
    """Sum and count of each payload's values, from which means over all payloads follow."""
    return (long.where(F.col("value").isNotNull())
            .groupBy("station_id", "timestamp_utc", F.lower("datatype").alias("measure"), "payload_id")
            .agg(F.sum("value").alias("value_sum"), F.count("value").alias("value_count"))
            .withColumn("date", F.to_date("timestamp_utc")))


def replace_demand_state(payloads: DataFrame, root: str) -> None:
    """Start the demand state that streams merge into from all responses landed so far."""
    ly.overwrite_layer(newest_demand(decode_demand_items(payloads)), root, DEMAND_VERSIONS)


def replace_weather_state(payloads: DataFrame, root: str) -> None:
    """Start the weather state that streams merge into from all responses landed so far."""
    ly.overwrite_layer(weather_sums(decode_weather_payloads(payloads)), root, WEATHER_SUMS)


def with_stored_measures(spark: SparkSession, root: str, contract: TableContract) -> TableContract:
    """The contract of a weather-bearing table, with a column for every measure that has values."""
    return contract.with_measures(stored_measures(spark, root))


def stored_measures(spark: SparkSession, root: str) -> list[str]:
    """The declared measures and all others that stored observations hold (a handful of names)."""
    sums = ly.read_layer(spark, root, WEATHER_SUMS, required=False)
    return ct.all_measures([] if sums is None else [r[0] for r in sums.select("measure").distinct().collect()])


def weather_means(sums: DataFrame, measures: list[str]) -> DataFrame:
    """Wide weather per station and observation time: each measure's mean over all payloads."""
    def of(m: str, column: str):
        return F.sum(F.when(F.col("measure") == m, F.col(column)))
    return (sums.groupBy("station_id", "timestamp_utc", "date")
            .agg(*[(of(m, "value_sum") / of(m, "value_count")).alias(m) for m in measures]))


def stream_bronze_demand(spark: SparkSession, source_path: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep bronze demand current from landed responses; returns the bronze rows."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejected_demand_payloads(batch).write.mode("overwrite").parquet(
            f"{root}/bronze/demand_rejected_stream/batch_id={batch_id}")
        newest = stored(newest_demand(decode_demand_items(batch)), "newest-demand")
        merged = ly.upsert_layer(spark, newest, root, DEMAND_VERSIONS, key=["region", "timestamp_utc"],
                                 newest_first=[F.col("requested_at").desc(), F.col("payload_id").desc(),
                                               F.col("item_pos")], incoming_unique=True, is_stored=True)
        ly.replace_partitions(merged, root, ct.BRONZE_DEMAND)

    run_available(read_stream(spark, source_path, DEMAND_PAYLOADS, max_files_per_trigger), handle,
                  f"{root}/stream/bronze_demand/_checkpoint", root, "stream_bronze_demand")
    return ly.read_layer(spark, root, ct.BRONZE_DEMAND)


def stream_bronze_weather(spark: SparkSession, source_path: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep wide bronze weather current; its means cover every payload seen, whatever the batches.

    Per-payload sums and counts are the merged state, keyed by payload, so a
    replayed batch replaces its own contribution instead of adding it twice.
    """
    use_utc(spark)
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = stored(weather_sums(decode_weather_payloads(batch)), "weather-sums")
        state = ly.upsert_layer(spark, sums, root, WEATHER_SUMS,
                                key=["station_id", "timestamp_utc", "measure", "payload_id"], newest_first=[F.lit(0)],
                                incoming_unique=True, is_stored=True)
        measures = stored_measures(spark, root)
        ly.replace_partitions(weather_means(state, measures), root, ct.BRONZE_WEATHER.with_measures(measures))

    run_available(read_stream(spark, source_path, WEATHER_PAYLOADS, max_files_per_trigger), handle,
                  f"{root}/stream/bronze_weather/_checkpoint", root, "stream_bronze_weather")
    return ly.read_layer(spark, root, with_stored_measures(spark, root, ct.BRONZE_WEATHER))


# --- gold ---------------------------------------------------------------------------

def stream_forecast_upsert(spark: SparkSession, source_path: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ly.upsert_layer(spark, fc.current_forecasts(batch), root, ct.FORECAST_HISTORY_GOLD,
                        key=fc.FORECAST_KEY, newest_first=[F.col("published_at").desc()], incoming_unique=True)

    run_available(read_stream(spark, source_path, FORECAST_HISTORY, max_files_per_trigger), handle,
                  f"{root}/stream/forecast_history/_checkpoint", root, "stream_forecast_history")
    return ly.read_layer(spark, root, ct.FORECAST_HISTORY_GOLD)


def stream_risk_windows(spark: SparkSession, source_path: str, root: str, as_of: dt.datetime,
                        lookback_hours: int = 48, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep only recent current forecasts as state; the mart is derived from it."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    start = F.lit(as_of) - F.expr(f"INTERVAL {int(lookback_hours)} HOURS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        recent = fc.current_forecasts(batch.where(F.col("timestamp_utc") >= start))
        ly.upsert_layer(spark, recent, root, RECENT_FORECASTS, key=fc.FORECAST_KEY,
                        newest_first=[F.col("published_at").desc()])

    run_available(read_stream(spark, source_path, FORECAST_HISTORY, max_files_per_trigger), handle,
                  f"{root}/stream/risk_windows/_checkpoint", root, "stream_risk_windows")
    state = ly.read_layer(spark, root, RECENT_FORECASTS, required=False)
    if state is None:
        state = spark.createDataFrame([], RECENT_FORECASTS.ddl())
    return mt.risk_windows_mart(state, as_of, lookback_hours)
