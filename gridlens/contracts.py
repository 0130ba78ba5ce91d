"""Typed contracts of the layer tables this library writes.

One declaration drives the writer (column order, partitioning), the catalog
(declared types win over name-based guesses), the null-ratio gate and the
schema fingerprint, so the four can never disagree.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

WEATHER_MEASURES = [
    "hourlydewpointtemperature",
    "hourlydrybulbtemperature",
    "hourlyrelativehumidity",
    "hourlywindspeed",
]


def all_measures(found: Iterable[str | None]) -> list[str]:
    """The declared weather measures, then any others found, by name."""
    return WEATHER_MEASURES + sorted({m for m in found if m} - set(WEATHER_MEASURES))


CALENDAR_COLUMNS = ["hour", "day_of_week", "month", "is_weekend", "is_peak_hour"]
LAG_COLUMNS = ["lag_1", "lag_24", "lag_168"]
ROLLING_COLUMNS = ["roll_mean_24", "roll_std_24"]
BASE_FEATURES = CALENDAR_COLUMNS + LAG_COLUMNS + ROLLING_COLUMNS


@dataclass(frozen=True)
class TableContract:
    name: str
    database: str
    catalog_table: str
    columns: list[tuple[str, str]]
    partition_columns: list[str]
    required: list[str] = field(default_factory=list)
    null_limits: dict[str, float] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def with_measures(self, measures: Iterable[str]) -> TableContract:
        """This contract plus a column for each weather measure it lacks; the date stays last."""
        extra = [(m, "double") for m in measures if m not in self.column_names]
        return replace(self, columns=[*self.columns[:-1], *extra, self.columns[-1]])

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


BRONZE_LOAD = TableContract(
    name="bronze_load", database="bronze", catalog_table="load",
    columns=[("meter_id", "bigint"), ("region", "string"), ("timestamp_utc", "timestamp"),
             ("load_mw", "double"), ("date", "date")],
    partition_columns=["date"],
    required=["timestamp_utc", "load_mw"],
    null_limits={"load_mw": 0.0},
)

BRONZE_DEMAND = TableContract(
    name="bronze_demand", database="bronze", catalog_table="demand",
    columns=[("region", "string"), ("timestamp_utc", "timestamp"), ("demand_mw", "double"),
             ("date", "date")],
    partition_columns=["date"],
    required=["timestamp_utc", "demand_mw"],
    null_limits={"demand_mw": 0.05},
)

BRONZE_WEATHER = TableContract(
    name="bronze_weather", database="bronze", catalog_table="weather",
    columns=[("station_id", "string"), ("timestamp_utc", "timestamp")]
    + [(m, "double") for m in WEATHER_MEASURES] + [("date", "date")],
    partition_columns=["date"],
    required=["station_id", "timestamp_utc"],
)

SILVER = TableContract(
    name="silver", database="silver", catalog_table="load_features_hourly",
    columns=[("meter_id", "bigint"), ("timestamp_utc", "timestamp"), ("load_mw", "double")]
    + [(c, "int") for c in CALENDAR_COLUMNS]
    + [(c, "double") for c in LAG_COLUMNS + ROLLING_COLUMNS]
    + [(m, "double") for m in WEATHER_MEASURES] + [("date", "date")],
    partition_columns=["date"],
    required=["timestamp_utc", "load_mw", "lag_1", "lag_24", "lag_168", "roll_mean_24",
              "roll_std_24", "is_peak_hour"],
    null_limits={"load_mw": 0.0, "lag_24": 0.10, "roll_mean_24": 0.05},
)

GOLD_FORECAST = TableContract(
    name="gold_forecast", database="gold", catalog_table="forecast_hourly",
    columns=[("meter_id", "bigint"), ("horizon_hours", "int"), ("timestamp_utc", "timestamp"),
             ("target_mw", "double"), ("prediction_mw", "double"),
             ("baseline_prediction_mw", "double"), ("is_peak_hour", "int"),
             ("abs_error", "double"), ("date", "date")],
    partition_columns=["date", "horizon_hours"],
    required=["timestamp_utc", "prediction_mw"],
    null_limits={"prediction_mw": 0.0},
)

LAYER_TABLES = [BRONZE_LOAD, BRONZE_DEMAND, BRONZE_WEATHER, SILVER, GOLD_FORECAST]

AREA_LOAD = TableContract(
    name="bronze_area_load", database="bronze", catalog_table="area_load",
    columns=[("region", "string"), ("timestamp_utc", "timestamp"), ("load_mw", "double"),
             ("archive_id", "bigint"), ("date", "date")],
    partition_columns=["date"],
    required=["timestamp_utc", "load_mw"],
)

SETTLED_FORECASTS = TableContract(
    name="gold_settled_forecasts", database="gold", catalog_table="settled_forecasts",
    columns=[("meter_id", "bigint"), ("horizon_hours", "int"), ("timestamp_utc", "timestamp"), ("target_utc", "timestamp"),
             ("prediction_mw", "double"), ("published_mw", "double"), ("measured_mw", "double"), ("settled_mw", "double"),
             ("abs_error", "double"), ("ape", "double"), ("date", "date")],
    partition_columns=["date"],
    required=["timestamp_utc", "prediction_mw"],
)

DAY_AHEAD = TableContract(
    name="gold_day_ahead", database="gold", catalog_table="forecast_day_ahead",
    columns=[("meter_id", "bigint"), ("timestamp_utc", "timestamp"), ("target_utc", "timestamp"),
             ("is_peak_hour", "int"), ("prediction_mw", "double"), ("baseline_prediction_mw", "double"),
             ("date", "date")],
    partition_columns=["date"],
)

FORECAST_HISTORY_GOLD = TableContract(
    name="gold_forecast_history", database="gold", catalog_table="forecast_history",
    columns=[("meter_id", "bigint"), ("horizon_hours", "int"), ("timestamp_utc", "timestamp"),
             ("target_mw", "double"), ("prediction_mw", "double"),
             ("baseline_prediction_mw", "double"), ("is_peak_hour", "int"),
             ("abs_error", "double"), ("region", "string"), ("model_version", "string"),
             ("published_at", "timestamp"), ("date", "date")],
    partition_columns=["date", "horizon_hours"],
)
