"""Forecast error expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN means 'not observed'; Spark would otherwise let it poison averages."""
    return F.nanvl(c, F.lit(None).cast("double"))


def absolute_error(y: Column, p: Column) -> Column:
    """|y - p|, NULL when either side is NULL."""
    return F.abs(y - p)


def signed_ape(y: Column, p: Column) -> Column:
    """|y - p| / y with the target's sign kept; NULL when y is 0 or NULL."""
    return F.try_divide(absolute_error(y, p), F.when(y != 0, y))


def risk_level(ape: Column, high: float = 0.10, medium: float = 0.05) -> Column:
    """HIGH above 10 %, MEDIUM above 5 %, else LOW (NULL, zero and negative targets too)."""
    return (F.when(ape > high, F.lit("HIGH"))
            .when(ape > medium, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))
