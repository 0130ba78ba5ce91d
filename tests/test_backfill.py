"""Backfill window plan and the retrying fetch loop (with a made-up provider)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridlens.plans import jobs
from gridlens.plans.audit import read_audit
from gridlens.schemas import LOAD_ARCHIVES
from gridlens import contracts as ct
from gridlens.sources import layers as ly
from gridlens.sources.archives import readable_archives
from gridlens.sources.backfill import LandedResponses, backoff_seconds, fetch_windows, missing_windows, plan_windows, requested_windows
from tests.helpers import FULL, full_row, table, zipped

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 7, 1, 0, 30, tzinfo=UTC)


def areas(spark):
    return spark.createDataFrame([("EAST",), ("WEST",)], "area_code string")


def test_plan_cuts_and_renders(spark):
    w = plan_windows(areas(spark), AS_OF, hours=2160, chunk_days=28).where("area_code = 'EAST'") \
        .orderBy("window_no").collect()
    assert len(w) == 4
    assert (w[-1].window_end - w[-1].window_start) == dt.timedelta(days=6)
    assert w[0].load_start == "20260402T00:00-0000" and w[-1].load_end == "20260701T00:00-0000"
    assert w[0].demand_start == "2026-04-02T00" and w[0].weather_start == "2026-04-02T00:00:00"
    ten = plan_windows(areas(spark), dt.datetime(2026, 5, 1, tzinfo=UTC), hours=960, chunk_days=10)
    assert ten.where("area_code = 'WEST'").count() == 4


def test_plan_rejects_non_positive_chunks(spark):
    with pytest.raises(ValueError):
        plan_windows(areas(spark), AS_OF, chunk_days=0)


def test_backoff_is_capped():
    assert [backoff_seconds(n) for n in (1, 2, 3, 6, 9)] == [1, 2, 4, 30, 30]


def test_fetch_retries_throttling_and_server_errors(spark):
    def fetch(area, start, end):
        # Made-up provider: the first window is throttled twice, WEST always fails.
        assert start.tzinfo is not None and end - start == dt.timedelta(hours=48)
        key = (area, start.isoformat())
        calls = fetch.calls.setdefault(key, 0) + 1
        fetch.calls[key] = calls
        if area == "WEST":
            return 503, b""
        return (429, b"") if calls <= 2 else (200, b"zip-bytes")
    fetch.calls = {}
    windows = plan_windows(areas(spark), AS_OF, hours=48, chunk_days=28)
    got = {r.area_code: r for r in fetch_windows(windows, fetch, concurrency=2, sleep=lambda s: None).collect()}
    assert got["EAST"].http_status == 200 and got["EAST"].attempts == 3 and got["EAST"].content == b"zip-bytes"
    assert got["WEST"].http_status == 503 and got["WEST"].attempts == 5 and got["WEST"].content is None


# The archives below are made up for the test: (id, area, first day, status, content).
DAY = dt.timedelta(days=1)
NEW_YEAR = dt.datetime(2025, 1, 1, tzinfo=UTC)


def land_attempts(spark, attempts):
    rows = [(i, area, NEW_YEAR + day * DAY, NEW_YEAR + (day + 2) * DAY, NEW_YEAR + 30 * DAY + dt.timedelta(minutes=i),
             n, status, content) for i, area, day, n, status, content in attempts]
    return spark.createDataFrame(rows, LOAD_ARCHIVES)


def extract(*rows, header=FULL):
    return zipped([("load.csv", table(header, rows))])


def test_area_backfill_unites_windows_and_reports_failed_ones(spark, workdir):
    noon = "2025-01-02T12:00:00Z"
    good = extract(full_row(noon, " EAST ", "10"), full_row(noon, "EAST", "11"), full_row("2025-01-09T00:00:00Z", " ", "3"))
    archives = land_attempts(spark, [
        (1, "EAST", 0, 1, 503, None), (2, "EAST", 0, 2, 200, good),
        (3, "EAST", 1, 1, 200, extract(full_row(noon, "EAST", "99"))),       # overlaps, but starts later
        (4, "WEST", 0, 1, 200, extract([noon, "5"], header=["INTERVALSTARTTIME_GMT", "MW"])),
        (5, "WEST", 2, 1, 429, None), (6, "WEST", 2, 2, 200, b"not a zip"),  # never readable
        (7, "WEST", 4, 9, 200, extract()),                                   # readable, but without lines
        (8, "EAST", 0, 3, 200, good)])                                       # a copy changes nothing
    got = {(r.region, r.timestamp_utc.day): (r.load_mw, r.archive_id)
           for r in jobs.backfill_area_load(spark, archives, workdir).collect()}
    assert got == {("EAST", 2): (10.0, 2), ("EAST", 9): (3.0, 2), ("WEST", 2): (5.0, 4)}
    failed = spark.read.parquet(f"{workdir}/bronze/area_load_failed_windows").collect()
    assert [(r.area_code, r.window_start.day, r.attempts, r.last_http_status) for r in failed] == [("WEST", 3, 2, 200)]


def test_landed_responses_are_retried_like_live_ones(spark):
    first, late = extract(full_row("2025-01-04T05:00:00Z", "EAST", "10")), extract(full_row("2025-01-04T05:00:00Z", "EAST", "11"))
    log = land_attempts(spark, [(1, "EAST", 3, 1, 429, None), (2, "EAST", 3, 2, 503, None), (3, "EAST", 3, 3, 200, first),
                                (4, "EAST", 4, 1, 200, late), (9, "WEST", 0, 1, 429, None), (10, "WEST", 0, 2, 500, None)])
    windows = requested_windows(plan_windows(areas(spark), NEW_YEAR + 8 * DAY, hours=192, chunk_days=4), log)
    waits = spark.sparkContext.accumulator(0)
    fetched = fetch_windows(windows, LandedResponses(log), concurrency=2, sleep=lambda s: waits.add(int(s)))
    got = sorted((r.area_code, r.window_no, r.timestamp_utc and r.timestamp_utc.hour, r.load_mw, r.attempts, r.http_status)
                 for r in jobs.fetched_readings(fetched).collect())
    # A request that landed its last answer keeps it, so WEST is asked five times.
    assert got == [("EAST", 0, 5, 10.0, 3, 200), ("WEST", 0, None, None, 5, 500)]
    assert waits.value == (1 + 2) + (1 + 2 + 4 + 8)


def test_missing_windows_equal_hour_by_hour_search(spark):
    empty = extract()
    log = [(1, "EAST", 3, 1, 503, None), (2, "EAST", 10, 1, 200, empty), (3, "EAST", 12, 1, 200, empty),  # touch: no gap
           (4, "EAST", 11, 1, 200, empty), (5, "EAST", 20, 1, 200, b"not a zip"), (6, "WEST", -1, 1, 200, empty),
           (7, "WEST", 39, 1, 200, empty), (8, "NOWHERE", 5, 1, 200, empty), (9, "EAST", 80, 1, 200, empty)]
    log, end = land_attempts(spark, log), NEW_YEAR + 40 * DAY
    got = missing_windows(areas(spark).unionByName(spark.createDataFrame([("NORTH",)], "area_code string")), log,
                          readable_archives(log), NEW_YEAR, end, chunk_days=9).collect()
    covered = {"EAST": {10, 11, 12, 13}, "WEST": {0, 39}, "NORTH": set()}
    tried = {"EAST": [(3, 5), (20, 22)], "WEST": [], "NORTH": []}
    want = []
    for area, days in covered.items():
        day = 0
        while day < 40:
            if day in days:
                day += 1
                continue
            stop = day
            while stop < 40 and stop not in days and stop - day < 9:
                stop += 1
            want.append((area, day, stop, sum(lo < stop and hi > day for lo, hi in tried[area])))
            day = stop
    day_of = lambda t: (t.replace(tzinfo=UTC) - NEW_YEAR) // DAY
    assert sorted((r.area_code, day_of(r.window_start), day_of(r.window_end), r.failed_attempts) for r in got) == sorted(want)


def test_resumed_backfill_leaves_nothing_to_fetch(spark, workdir):
    noon = lambda day: f"2025-01-{day:02d}T12:00:00Z"
    landed = land_attempts(spark, [(1, "EAST", 0, 1, 200, extract(full_row(noon(1), "EAST", "1"), full_row(noon(4), "EAST", "4"))),
                                   (2, "WEST", 0, 1, 503, None)])
    jobs.backfill_area_load(spark, landed, workdir)

    body = extract(full_row(noon(4), "EAST", "40"), full_row(noon(5), "EAST", "50"))

    def fetch(area, start, end):  # made-up provider: WEST stays down
        return (503, None) if area == "WEST" else (200, body)

    args = dict(start=NEW_YEAR, end=NEW_YEAR + 8 * DAY, chunk_days=3, sleep=lambda s: None)
    missing = jobs.resume_backfill(spark, areas(spark), landed, workdir, fetch, **args)
    assert sorted((r.area_code, r.window_start.day, r.window_end.day, r.failed_attempts) for r in missing.collect()) == [
        ("EAST", 3, 6, 0), ("EAST", 6, 9, 0), ("WEST", 1, 4, 1), ("WEST", 4, 7, 0), ("WEST", 7, 9, 0)]
    rows = {r.timestamp_utc.day: r.load_mw for r in ly.read_layer(spark, workdir, ct.AREA_LOAD).collect()}
    assert rows == {1: 1.0, 4: 4.0, 5: 50.0}  # readings that were there stay
    failed = spark.read.parquet(f"{workdir}/bronze/area_load_missing_windows").collect()
    assert sorted((r.area_code, r.window_start.day, r.attempts, r.last_http_status) for r in failed) == [
        ("WEST", 1, 5, 503), ("WEST", 4, 5, 503), ("WEST", 7, 5, 503)]
    audit = [(r.job_name, r.status, json.loads(r.detail)) for r in read_audit(spark, workdir).collect()]
    assert ("resume_backfill", "success", {"windows": 5, "failed_windows": 3, "row_count": 4}) in audit
    # Once every window was fetched, the next run finds none.
    more = missing.withColumn("archive_id", F.monotonically_increasing_id() + 10).select(
        "archive_id", "area_code", "window_start", "window_end", F.col("window_end").alias("fetched_at"), F.lit(1).alias("attempt"),
        F.lit(200).alias("http_status"), F.lit(extract()).alias("content"))
    full = landed.unionByName(more)
    assert missing_windows(areas(spark), full, readable_archives(full), args["start"], args["end"], 3).isEmpty()
