"""History backfill: plan fetch windows per area, then fetch them with retries.

The plan holds one row per area and window, so it grows with the span and not with
the data.  ``fetch_windows`` reads it as a Spark data source of its own: every
partition works through its windows in order, pauses between requests, and retries
throttling and server errors with bounded exponential back-off.  The number of
partitions caps how many requests run at once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from gridlens.session import scratch_path

RETRY_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = 5


def plan_windows(areas: DataFrame, as_of: dt.datetime, hours: int = 2160, chunk_days: int = 28) -> DataFrame:
    """Cut ``[as_of floored to the hour - hours, that end)`` into ``chunk_days`` windows per area.

    Request times are rendered in each provider's format: load
    ``yyyyMMdd'T'HH:mm-0000``, demand ``yyyy-MM-dd'T'HH``, weather ISO seconds.
    """
    if chunk_days <= 0:
        raise ValueError("chunk_days must be positive")
    end = F.date_trunc("hour", F.lit(as_of))
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    step = F.make_dt_interval(F.lit(chunk_days))
    starts = F.sequence(start, end, step)
    w = (areas.select("area_code", F.posexplode(starts).alias("window_no", "window_start"))
         .where(F.col("window_start") < end)
         .withColumn("window_end", F.least(F.col("window_start") + step, end)))

    def fmt(c: str, pattern: str):
        return F.date_format(F.col(c), pattern)

    return w.select(
        "area_code", F.col("window_no").cast("int"), "window_start", "window_end",
        fmt("window_start", "yyyyMMdd'T'HH:mm-0000").alias("load_start"),
        fmt("window_end", "yyyyMMdd'T'HH:mm-0000").alias("load_end"),
        fmt("window_start", "yyyy-MM-dd'T'HH").alias("demand_start"),
        fmt("window_end", "yyyy-MM-dd'T'HH").alias("demand_end"),
        fmt("window_start", "yyyy-MM-dd'T'HH:mm:ss").alias("weather_start"),
        fmt("window_end", "yyyy-MM-dd'T'HH:mm:ss").alias("weather_end"))


def backoff_seconds(attempt: int) -> float:
    """Wait before retry ``attempt`` (1-based): 1, 2, 4, ... capped at 30 seconds."""
    return float(min(2 ** (attempt - 1), 30))


FETCH_SCHEMA = ("area_code string, window_no int, window_start timestamp, window_end timestamp, "
                "attempts int, http_status int, content binary")


Fetch = Callable[[str, dt.datetime, dt.datetime], tuple[int, bytes | None]]


def fetch_with_retries(fetch: Fetch, area: str, start: dt.datetime, end: dt.datetime,
                       sleep: Callable[[float], None]) -> tuple[int, int, bytes | None]:
    """Attempts made, last status and body (only with status 200) of one window."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        status, body = fetch(area, start, end)
        if status not in RETRY_STATUSES or attempt == MAX_ATTEMPTS:
            break
        sleep(backoff_seconds(attempt))
    return attempt, status, body if status == 200 else None


class _Lane(InputPartition):
    """Windows that one task fetches one after the other."""

    def __init__(self, windows: list[tuple[str, int, dt.datetime, dt.datetime]]):
        self.windows = windows


class _WindowReader(DataSourceReader):
    def __init__(self, lanes: list[_Lane], fetch: Fetch, pause_seconds: float, sleep: Callable[[float], None]):
        self.lanes, self.fetch, self.pause_seconds, self.sleep = lanes, fetch, pause_seconds, sleep

    def partitions(self) -> list[_Lane]:
        return self.lanes

    def read(self, lane: _Lane) -> Iterator[tuple]:
        for k, (area, number, start, end) in enumerate(lane.windows):
            if k and self.pause_seconds:
                self.sleep(self.pause_seconds)
            yield area, number, start, end, *fetch_with_retries(self.fetch, area, start, end, self.sleep)


def fetch_windows(windows: DataFrame, fetch: Fetch, concurrency: int = 4, pause_seconds: float = 0.0,
                  sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every planned window on executors; ``fetch(area, start, end) -> (status, body)``.

    ``start`` and ``end`` are UTC.  Throttling and server errors are retried up to five
    attempts with back-off; the last status is kept, with no body unless it is 200.  Only
    the plan passes through the driver, a few numbers per window.  The result is lazy: store it if it is used more than once, or windows are fetched again.
    """
    def instant(micros: int) -> dt.datetime:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)

    plan = [(r[0], r[1], instant(r[2]), instant(r[3])) for r in windows.select(
        "area_code", "window_no", F.unix_micros("window_start"), F.unix_micros("window_end"))
        .orderBy("area_code", "window_no").collect()]
    lanes = [_Lane(plan[k::concurrency]) for k in range(min(concurrency, len(plan)))] or [_Lane([])]
    format_name = f"fetched-windows-{uuid.uuid4().hex[:12]}"

    class FetchedWindows(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return FETCH_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _WindowReader(lanes, fetch, pause_seconds, sleep)

    spark = windows.sparkSession
    spark.dataSource.register(FetchedWindows)
    return spark.read.format(format_name).load()


class LandedResponses:
    """A provider that answers each request as it was answered when it landed, attempt by attempt.

    Spark writes the log of fetch attempts to the shared folder, one folder per requested
    window, and a task reads only those of its own windows.
    """

    def __init__(self, archives: DataFrame):
        self.path = scratch_path(archives.sparkSession, "landed-responses")
        times = [F.unix_micros(c).cast("string") for c in ("window_start", "window_end")]
        (archives.select(F.md5(F.concat_ws("|", "area_code", *times)).alias("request"), "archive_id", "attempt",
                         "http_status", "content")
         .repartition("request").write.partitionBy("request").parquet(self.path))
        self.answers: dict[str, list[tuple]] = {}

    def __call__(self, area: str, start: dt.datetime, end: dt.datetime) -> tuple[int, bytes | None]:
        micros = [(t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1) for t in (start, end)]
        request = hashlib.md5("|".join(map(str, (area, *micros))).encode()).hexdigest()
        if request not in self.answers:
            self.answers = {request: self._landed(request)}
        answers = self.answers[request]
        # A request that landed no further attempt keeps its last answer.
        return answers.pop(0) if len(answers) > 1 else answers[0]

    def _landed(self, request: str) -> list[tuple]:
        from pyarrow import fs
        from pyarrow.parquet import read_table

        where = f"{self.path}/request={request}"
        files, where = fs.FileSystem.from_uri(where.replace("s3a://", "s3://", 1)) if ":" in where else (fs.LocalFileSystem(), where)
        if files.get_file_info(where).type == fs.FileType.NotFound:
            return [(404, None)]
        table = read_table(where, filesystem=files, partitioning=None).sort_by([("attempt", "ascending"), ("archive_id", "ascending")])
        return list(zip(table["http_status"].to_pylist(), table["content"].to_pylist()))


def requested_windows(windows: DataFrame, archives: DataFrame) -> DataFrame:
    """The requests that landed within a plan, each with the first planned window it reaches into.
    Ranges and windows meet by the days they share, so the work grows with the history.
    """
    def days(start: str, end: str):
        last = F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
        return F.explode(F.sequence(F.to_date(start), F.to_date(last))).alias("_day")

    requests = (archives.where(F.col("window_end") > F.col("window_start"))
                .select("area_code", F.col("window_start").alias("req_start"), F.col("window_end").alias("req_end")).distinct())
    return (windows.select("*", days("window_start", "window_end"))
            .join(requests.select("*", days("req_start", "req_end")), ["area_code", "_day"])
            .where((F.col("req_start") < F.col("window_end")) & (F.col("req_end") > F.col("window_start")))
            .groupBy("area_code", F.col("req_start").alias("window_start"), F.col("req_end").alias("window_end"))
            .agg(F.min("window_no").alias("window_no")))


def missing_windows(areas: DataFrame, archives: DataFrame, readable: DataFrame, start: dt.datetime,
                    end: dt.datetime, chunk_days: int = 28) -> DataFrame:
    """What no readable archive covers in ``[start, end)``, per area, cut into ``chunk_days`` windows.

    ``readable`` holds the ``archive_id`` of archives with a usable CSV.  Each stretch is as
    long as possible and cut from its beginning.  ``failed_attempts`` counts the area's
    archives whose requested window overlaps the missing one.  ``window_no`` numbers the
    windows of an area.
    """
    if chunk_days <= 0:
        raise ValueError("chunk_days must be positive")
    lo, hi = F.lit(start), F.lit(end)
    requests = archives.select("archive_id", "area_code", F.col("window_start").alias("req_start"), F.col("window_end").alias("req_end"))
    known = areas.select("area_code").distinct()
    # Nothing before the start and nothing after the end is wanted, as if both were covered.
    covered = (requests.join(readable.select("archive_id").distinct(), "archive_id", "left_semi")
               .where((F.col("req_start") < F.col("req_end")) & (F.col("req_end") > lo) & (F.col("req_start") < hi))
               .join(known, "area_code", "left_semi").select("area_code", "req_start", "req_end").distinct()
               .unionByName(known.select("area_code", F.explode(F.array(lo, hi)).alias("req_start")).withColumn("req_end", F.col("req_start"))))
    before = Window.partitionBy("area_code").orderBy("req_start", "req_end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (covered.withColumn("gap_start", F.max("req_end").over(before))
            .where(F.col("gap_start") < F.least("req_start", hi)).withColumn("gap_end", F.least("req_start", hi)))
    step = F.make_dt_interval(F.lit(chunk_days))
    windows = (gaps.select("area_code", "gap_end", F.explode(F.sequence("gap_start", "gap_end", step)).alias("window_start"))
               .where(F.col("window_start") < F.col("gap_end"))
               .select("area_code", "window_start", F.least(F.col("window_start") + step, F.col("gap_end")).alias("window_end")))
    overlap = ((F.col("m.area_code") == F.col("r.area_code")) & (F.col("r.req_start") < F.col("r.req_end"))
               & (F.col("r.req_start") < F.col("m.window_end")) & (F.col("r.req_end") > F.col("m.window_start")))
    return (windows.alias("m").join(requests.alias("r"), overlap, "left")
            .groupBy("m.area_code", "m.window_start", "m.window_end").agg(F.count("r.archive_id").alias("failed_attempts"))
            .withColumn("window_no", (F.row_number().over(Window.partitionBy("area_code").orderBy("window_start")) - 1).cast("int")))


# Equivalent SQL (DuckDB) over the view ``grid_areas``: 2160 hours before 2026-07-01T00:00Z in 28-day windows.
BACKFILL_WINDOWS_SQL = """
SELECT area_code,
       CAST(row_number() OVER (PARTITION BY area_code ORDER BY window_start) - 1 AS INTEGER) AS window_no,
       window_start,
       least(window_start + INTERVAL 28 DAY, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS window_end,
       strftime(window_start, '%Y%m%dT%H:%M-0000') AS load_start,
       strftime(least(window_start + INTERVAL 28 DAY, TIMESTAMPTZ '2026-07-01 00:00:00+00'), '%Y%m%dT%H:%M-0000') AS load_end,
       strftime(window_start, '%Y-%m-%dT%H') AS demand_start,
       strftime(least(window_start + INTERVAL 28 DAY, TIMESTAMPTZ '2026-07-01 00:00:00+00'), '%Y-%m-%dT%H') AS demand_end,
       strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS weather_start,
       strftime(least(window_start + INTERVAL 28 DAY, TIMESTAMPTZ '2026-07-01 00:00:00+00'), '%Y-%m-%dT%H:%M:%S') AS weather_end
FROM (
  SELECT area_code, unnest(generate_series(TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 2160 HOUR,
                                           TIMESTAMPTZ '2026-07-01 00:00:00+00', INTERVAL 28 DAY)) AS window_start
  FROM grid_areas) s
WHERE window_start < TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""
