"""Comparison helpers shared by the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import zipfile

import duckdb
import pandas as pd

RAW_TABLES = ["load_readings", "load_archives", "demand_payloads", "weather_payloads", "grid_areas",
              "forecast_history", "model_registry"]


FULL = ["INTERVALSTARTTIME_GMT", "INTERVALENDTIME_GMT", "OPR_DT", "OPR_HR", "TAC_AREA_NAME", "MARKET_RUN_ID", "MW"]


def zipped(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members:
            z.writestr(name, text)
    return buf.getvalue()


def table(header, rows):
    out = io.StringIO()
    w = csv.writer(out)
    w.writerow(header)
    w.writerows(rows)
    return out.getvalue()


def full_row(ts, area, mw):
    return [ts, "", "", "", area, "ACTUAL", mw]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False):
        out.append(tuple(None if (x is pd.NaT) else _norm_value(x) for x in rec))

    def key(r):
        return tuple((x is None, f"{x:.4e}" if isinstance(x, float) else str(x)) for x in r)
    return sorted(out, key=key)


def _same_day(x, y) -> bool:
    """A DATE read as a midnight timestamp on one side equals the plain date on the other."""
    sx, sy = str(x), str(y)
    return sx + "T00:00:00" == sy or sy + "T00:00:00" == sx


def same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """None when equal (floats within ``rel``), else a short description of the first difference."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    a, b = rows_of(got), rows_of(want)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{ra} != {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"{ra} != {rb}"
            elif x != y and str(x) != str(y) and not _same_day(x, y):
                return f"{ra} != {rb}"
    return None
