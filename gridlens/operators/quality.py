"""Data-quality checks as aggregates: one pass per table, results as small reports."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.contracts import TableContract

REPORT_SCHEMA = "table_name string, column_name string, null_ratio double, limit double, passed boolean"


class ContractViolation(RuntimeError):
    """A table broke its declared contract; nothing was written."""


def require_columns(df: DataFrame, columns: list[str], table_name: str) -> None:
    """Fail and name every missing column, before any work is scheduled."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ContractViolation(f"{table_name}: missing required columns {missing}")


def null_ratios(df: DataFrame, table_name: str, limits: dict[str, float]) -> DataFrame:
    """Null ratio per limited column in one aggregate pass; an empty table counts as 1.0."""
    if not limits:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    cols = list(limits)
    ratios = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.lit(1.0)).alias("null_ratio"),
                 F.lit(float(limits[c])).alias("limit")) for c in cols]))
    return (ratios.select(rows.alias("r"))
            .select(F.lit(table_name).alias("table_name"), "r.column_name", "r.null_ratio", "r.limit",
                    (F.col("r.null_ratio") <= F.col("r.limit")).alias("passed")))


def contract_null_report(df: DataFrame, contract: TableContract) -> DataFrame:
    return null_ratios(df, contract.name, contract.null_limits)


def enforce(report: DataFrame) -> list[dict]:
    """Collect a (small) check report and fail if any row did not pass."""
    rows = [r.asDict() for r in report.collect()]
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise ContractViolation(f"contract checks failed: {failed}")
    return rows


def not_null_checks(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Rows with a NULL per column, all counted in one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows"))
                               for c in columns]))
    return counts.select(rows.alias("r")).select(
        F.lit("not_null").alias("check_name"), F.lit(table_name).alias("table_name"),
        "r.column_name", "r.failing_rows")


def unique_check(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Rows whose (non-NULL) key occurs more than once."""
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    dup = df.where(present).groupBy(*key).count().where(F.col("count") > 1)
    return dup.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("failing_rows")).select(
        F.lit("unique").alias("check_name"), F.lit(table_name).alias("table_name"),
        F.lit(", ".join(key)).alias("column_name"), "failing_rows")


def accepted_values_check(df: DataFrame, table_name: str, column: str, values: list[str]) -> DataFrame:
    c = F.col(column)
    return df.agg(F.count_if(c.isNotNull() & ~c.isin(values)).alias("failing_rows")).select(
        F.lit("accepted_values").alias("check_name"), F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"), "failing_rows")


def with_passed(checks: DataFrame) -> DataFrame:
    return checks.withColumn("failing_rows", F.col("failing_rows").cast("long")) \
                 .withColumn("passed", F.col("failing_rows") == 0)


def freshness(series: DataFrame, source: str, key: Column, as_of: dt.datetime,
              warn_hours: float = 2.0, error_hours: float = 6.0) -> DataFrame:
    """Age in hours of each series' newest timestamp: pass, warn past 2 h, error past 6 h."""
    newest = series.groupBy(key.cast("string").alias("series_key")).agg(F.max("timestamp_utc").alias("newest"))
    age = (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0)
    return newest.select(F.lit(source).alias("source"), "series_key", "newest", age.alias("age_hours")) \
        .withColumn("status", F.when(F.col("age_hours") > error_hours, F.lit("error"))
                    .when(F.col("age_hours") > warn_hours, F.lit("warn")).otherwise(F.lit("pass")))


def schema_text(schema: T.StructType) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


def schema_fingerprint(schema: T.StructType) -> str:
    """SHA-256 of 'name:type' joined by ',' in column order."""
    return hashlib.sha256(schema_text(schema).encode("utf-8")).hexdigest()


def declared_fingerprint(contract: TableContract) -> str:
    text = ",".join(f"{c}:{t}" for c, t in contract.columns)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def name_type(column: Column) -> Column:
    """Catalog type guessed from a column name alone (the naming convention)."""
    return (F.when(column.isin("timestamp_utc", "run_ts_utc"), F.lit("timestamp"))
            .when(column == "date", F.lit("date"))
            .when(column == "region", F.lit("string"))
            .when(column.isin("horizon_hours", "is_peak_hour", "is_weekend", "hour", "day_of_week", "month"),
                  F.lit("int"))
            .when(column.endswith("_mw") | column.endswith("_error") | column.startswith("lag_")
                  | column.startswith("roll_"), F.lit("double"))
            .otherwise(F.lit("string")))


def catalog_type_rules(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    rows = [(table, f.name, f.dataType.simpleString()) for table, schema in schemas.items() for f in schema.fields]
    decl = spark.createDataFrame(rows, "table_name string, column_name string, declared_type string")
    return decl.select("table_name", "column_name", name_type(F.col("column_name")).alias("name_type"),
                       "declared_type").withColumn("agree", F.col("name_type") == F.col("declared_type"))


def short_series_report(features: DataFrame, keys: list[str] = ("meter_id",)) -> DataFrame:
    """Series too short for the lag_24 null limit (under 240 hours) or for a split."""
    n = F.col("hours")
    return (features.groupBy(*keys).agg(F.count(F.lit(1)).alias("hours"))
            .select(*keys, "hours",
                    (F.least(n, F.lit(24)) / n).alias("lag24_null_ratio"),
                    F.greatest(F.lit(0), n - 1 - 168).cast("long").alias("complete_rows_h1"),
                    F.greatest(F.lit(0), n - 24 - 168).cast("long").alias("complete_rows_h24"))
            .withColumn("passes_lag24", F.col("lag24_null_ratio") <= 0.10)
            .withColumn("trainable", (F.col("complete_rows_h24") >= 2) & (F.col("complete_rows_h1") >= 2))
            .select(*keys, "hours", "lag24_null_ratio", "passes_lag24", "complete_rows_h1",
                    "complete_rows_h24", "trainable"))


def data_snapshot(features: DataFrame, keys: list[str] = ("meter_id",)) -> DataFrame:
    return features.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                                       F.min("timestamp_utc").alias("min_timestamp"),
                                       F.max("timestamp_utc").alias("max_timestamp"))


# Equivalent SQL (DuckDB) over the raw views, as of 2026-07-01T00:00Z.
def _layer_sql() -> dict[str, str]:
    from gridlens.operators.bronze import BRONZE_DEMAND_SQL, BRONZE_WEATHER_SQL, INGEST_BRONZE_LOAD_SQL
    from gridlens.operators.forecasts import PUBLISH_GOLD_SQL
    from gridlens.operators.timeseries import HOURLY_FEATURES_SQL
    return {"bronze_load": INGEST_BRONZE_LOAD_SQL, "bronze_demand": BRONZE_DEMAND_SQL,
            "bronze_weather": BRONZE_WEATHER_SQL, "silver": HOURLY_FEATURES_SQL, "gold_forecast": PUBLISH_GOLD_SQL}


def _freshness_sql() -> str:
    t = _layer_sql()
    parts = []
    for source, table, key in (("load", "bronze_load", "meter_id"), ("demand", "bronze_demand", "region"),
                               ("weather", "bronze_weather", "station_id")):
        parts.append(f"""
SELECT '{source}' AS source, CAST({key} AS VARCHAR) AS series_key, max(timestamp_utc) AS newest,
       (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(max(timestamp_utc))) / 3600000000.0 AS age_hours
FROM ({t[table]}) x GROUP BY 2""")
    return f"""
SELECT *, CASE WHEN age_hours > 6 THEN 'error' WHEN age_hours > 2 THEN 'warn' ELSE 'pass' END AS status
FROM ({' UNION ALL '.join(parts)}) f
"""


def _null_ratio_sql() -> str:
    from gridlens.contracts import LAYER_TABLES
    t = _layer_sql()
    parts = []
    for c in LAYER_TABLES:
        for col, lim in c.null_limits.items():
            parts.append(f"""
SELECT '{c.name}' AS table_name, '{col}' AS column_name,
       coalesce(avg(CASE WHEN {col} IS NULL THEN 1.0 ELSE 0.0 END), 1.0) AS null_ratio,
       CAST({lim} AS DOUBLE) AS "limit"
FROM ({t[c.name]}) x""")
    return f"""SELECT *, null_ratio <= "limit" AS passed FROM ({' UNION ALL '.join(parts)}) r"""


def _quality_sql() -> str:
    from gridlens.operators.marts import RISK_WINDOWS_MART_SQL
    t = _layer_sql()
    checks = [f"SELECT 'not_null' AS check_name, 'bronze_load' AS table_name, '{c}' AS column_name, "
              f"count(*) FILTER (WHERE {c} IS NULL) AS failing_rows FROM ({t['bronze_load']}) x"
              for c in ("timestamp_utc", "region", "load_mw")]
    checks += [f"SELECT 'not_null', 'silver', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM ({t['silver']}) x"
               for c in ("timestamp_utc", "load_mw")]
    for name, src in (("silver", t["silver"]), ("staging_view", f"SELECT * FROM ({t['silver']}) s WHERE load_mw IS NOT NULL")):
        checks.append(f"""SELECT 'unique', '{name}', 'meter_id, timestamp_utc', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM ({src}) x WHERE meter_id IS NOT NULL AND timestamp_utc IS NOT NULL
  GROUP BY meter_id, timestamp_utc HAVING count(*) > 1) d""")
    checks.append(f"SELECT 'accepted_values', 'risk_windows_mart', 'risk_level', count(*) FILTER "
                  f"(WHERE risk_level IS NOT NULL AND risk_level NOT IN ('HIGH', 'MEDIUM', 'LOW')) "
                  f"FROM ({RISK_WINDOWS_MART_SQL}) m")
    return f"""SELECT check_name, table_name, column_name, CAST(failing_rows AS BIGINT) AS failing_rows,
       failing_rows = 0 AS passed FROM ({' UNION ALL '.join(checks)}) c"""


def _declared_sql(select: str) -> str:
    from gridlens.contracts import LAYER_TABLES
    values = ", ".join(f"('{c.name}', '{col}', '{typ}', {i})" for c in LAYER_TABLES
                       for i, (col, typ) in enumerate(c.columns))
    return f"WITH declared(table_name, column_name, declared_type, pos) AS (VALUES {values}) {select}"


CATALOG_TYPE_RULES_SQL = _declared_sql("""
SELECT table_name, column_name, name_type, declared_type, name_type = declared_type AS agree FROM (
  SELECT *, CASE
    WHEN column_name IN ('timestamp_utc', 'run_ts_utc') THEN 'timestamp'
    WHEN column_name = 'date' THEN 'date'
    WHEN column_name = 'region' THEN 'string'
    WHEN column_name IN ('horizon_hours', 'is_peak_hour', 'is_weekend', 'hour', 'day_of_week', 'month') THEN 'int'
    WHEN suffix(column_name, '_mw') OR suffix(column_name, '_error') OR prefix(column_name, 'lag_')
         OR prefix(column_name, 'roll_') THEN 'double'
    ELSE 'string' END AS name_type
  FROM declared) d
""")

SCHEMA_FINGERPRINT_SQL = _declared_sql("""
SELECT table_name, sha256(string_agg(column_name || ':' || declared_type, ',' ORDER BY pos)) AS fingerprint
FROM declared GROUP BY table_name
""")

SOURCE_FRESHNESS_SQL = _freshness_sql()
NULL_RATIO_REPORT_SQL = _null_ratio_sql()
DATA_QUALITY_CHECKS_SQL = _quality_sql()
