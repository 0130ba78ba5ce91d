"""Calendar fields of an hourly timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: Column, time_zone: str = "UTC", peak_start: int = 16,
                     peak_end: int = 20) -> dict[str, Column]:
    """hour, day_of_week (Monday = 0), month, is_weekend and is_peak_hour.

    Fields are read in ``time_zone`` (UTC by default); the peak window is
    inclusive on both ends.  All flags are ints so they feed models directly.
    """
    local = ts if time_zone == "UTC" else F.from_utc_timestamp(ts, time_zone)
    hour = F.hour(local)
    dow = F.weekday(local)
    return {
        "hour": hour.cast("int"),
        "day_of_week": dow.cast("int"),
        "month": F.month(local).cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
        "is_peak_hour": hour.between(peak_start, peak_end).cast("int"),
    }
