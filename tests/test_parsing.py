"""Landed text parsing: accepted forms, rejected forms, and the quarantine split."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.functions.parsing import load_number, parse_demand_period, parse_load_time
from gridlens.schemas import LOAD_READINGS
from gridlens.sources.load_lines import normalize_load, quarantine_bad_readings

UTC = dt.timezone.utc


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_time_forms(spark):
    got = _one(spark, parse_load_time, [
        "2025-03-04T05:00:00-00:00", "2025-03-04T05:00:00+00:00", "2025-03-04T05:00:00Z",
        "2025-03-04T05:00:00-08:00", "2025-03-04 05:00:00", "2025-03-04T05:00:00",
        "20250304T05:00-0000"])
    want = [dt.datetime(2025, 3, 4, 5, tzinfo=UTC)] * 7
    want[3] = dt.datetime(2025, 3, 4, 13, tzinfo=UTC)
    assert [g.replace(tzinfo=UTC) for g in got] == want


def test_bad_times_are_null(spark):
    got = _one(spark, parse_load_time, [
        "2025-13-45T99:00:00-00:00", "2025-02-30T01:00:00Z", "", None, "TBD", "N/A",
        " 2025-03-04T05:00:00Z", "2025-03-04T05:00", "20250304T05:00+0100",
        "2025-03-04T05:00:00+00:00\n", "2025-03-04T05:00:00Z\n", "20250304T05:00-0000\n"])
    assert got == [None] * 12


def test_numbers(spark):
    got = _one(spark, load_number, ["1204.5", " 12 ", "-3.5E2", ".5", "5.", "+7", "0"])
    assert got == [1204.5, 12.0, -350.0, 0.5, 5.0, 7.0, 0.0]
    junk = _one(spark, load_number, ["NaN", "nan", "n/a", "-", "#VALUE!", " 1,204.5", "", None,
                                     "NULL", "1e999", "Infinity", "ERR upstream gap"])
    assert junk == [None] * 12


def test_demand_periods(spark):
    got = _one(spark, parse_demand_period, ["2026-01-01T05", "2026-01-01T22-07", "2026-01-01", "NA", None])
    assert got[0].replace(tzinfo=UTC) == dt.datetime(2026, 1, 1, 5, tzinfo=UTC)
    assert got[1].replace(tzinfo=UTC) == dt.datetime(2026, 1, 2, 5, tzinfo=UTC)
    assert got[2:] == [None, None, None]


def test_every_line_lands_in_exactly_one_output(spark):
    # Landed lines made up for the test, junk included.
    fetched = dt.datetime(2025, 1, 2, tzinfo=UTC)
    rows = [
        (1, 1, 10, "AREA", "2025-01-01T00:00:00Z", None, "100.5", fetched),
        (1, 2, 10, None, "2025-01-01T01:00:00Z", None, "NaN", fetched),
        (1, 3, 10, "AREA ", "junk", None, "7", fetched),
        (1, 3, 10, "AREA ", "junk", None, "7", fetched),
        (1, 4, 11, None, None, None, None, fetched),
        (1, 5, 11, None, "2025-01-01T01:00:00-08:00", None, "-5", fetched),
    ]
    lines = spark.createDataFrame(rows, LOAD_READINGS)
    good = normalize_load(lines).collect()
    bad = quarantine_bad_readings(lines).collect()
    assert len(good) + len(bad) == len(rows)
    assert sorted((r.line_no, r.region, r.load_mw) for r in good) == [(1, "AREA", 100.5), (5, "CAISO", -5.0)]
    assert sorted((r.line_no, r.reason) for r in bad) == [(2, "bad_value"), (3, "bad_time"), (3, "bad_time"),
                                                           (4, "bad_time")]
