"""Column expressions: pure, JVM-side building blocks used by the operators."""

from gridlens.functions.parsing import load_number, parse_demand_period, parse_load_time, parse_naive_utc
from gridlens.functions.calendar import calendar_columns
from gridlens.functions.errors import absolute_error, risk_level, signed_ape, nan_to_null

__all__ = [
    "load_number", "parse_demand_period", "parse_load_time", "parse_naive_utc",
    "calendar_columns", "absolute_error", "risk_level", "signed_ape", "nan_to_null",
]
