"""Zipped load extracts: unzip on executors, type the lines in Spark.

Only the per-archive unzip and CSV split run in Python (``mapInPandas``, one
Arrow batch at a time); time and number parsing reuse the JVM-side column
parsers, so archives and landed CSV lines follow exactly the same rules.
"""

from __future__ import annotations

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.parsing import WHITE_SPACE, keep_rows, load_number, parse_load_time

TIME_COLUMN = "INTERVALSTARTTIME_GMT"
AREA_COLUMN = "TAC_AREA_NAME"
LOAD_COLUMN = "MW"
KNOWN_COLUMNS = (TIME_COLUMN, AREA_COLUMN, LOAD_COLUMN)

DECODED_SCHEMA = ("archive_id long, line_no int, raw_time string, raw_area string, raw_mw string, "
                  "has_area boolean, error string")


def first_csv_member(archive: zipfile.ZipFile) -> str | None:
    """The first member, in archive order, whose name ends in '.csv' in any case."""
    for info in archive.infolist():
        if info.filename.lower().endswith(".csv"):
            return info.filename
    return None


def split_archive(archive_id: int, content: bytes) -> list[tuple]:
    """Raw (time, area, load) texts of the first CSV, or one error row."""
    def error(reason: str) -> list[tuple]:
        return [(archive_id, None, None, None, None, None, reason)]
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        name = first_csv_member(archive)
        if name is None:
            return error("no_csv")
        text = archive.read(name).decode("utf-8-sig", errors="replace")
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, ValueError, NotImplementedError, RuntimeError):
        return error("bad_zip")
    try:
        rows = iter(list(csv.reader(io.StringIO(text))))
    except csv.Error:
        return error("bad_csv")
    header = next(rows, None)
    if header is None:
        return error("unknown_schema")
    header = [h.strip() for h in header]
    pos = {c: header.index(c) for c in KNOWN_COLUMNS if c in header}
    if len(pos) < 2:
        return error("unknown_schema")

    def cell(row: list[str], col: str) -> str | None:
        i = pos.get(col)
        return row[i] if i is not None and i < len(row) else None

    out = []
    for n, row in enumerate(rows, start=1):
        if not row:
            continue
        out.append((archive_id, n, cell(row, TIME_COLUMN), cell(row, AREA_COLUMN), cell(row, LOAD_COLUMN),
                    AREA_COLUMN in pos, None))
    return out


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_id", "line_no", "raw_time", "raw_area", "raw_mw", "has_area", "error"]
    for batch in batches:
        for archive_id, content in zip(batch["archive_id"], batch["content"]):
            # One frame per archive: memory holds a single expanded archive.
            out = pd.DataFrame(split_archive(int(archive_id), bytes(content)), columns=cols)
            yield out.astype({"archive_id": "int64", "line_no": "Int32", "has_area": "boolean"})


def split_archives(archives: DataFrame) -> DataFrame:
    """Raw lines (or one error row) per successfully fetched archive."""
    fetched = archives.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    return fetched.select("archive_id", "content").mapInPandas(_split_batches, DECODED_SCHEMA)


def readable_archives(archives: DataFrame) -> DataFrame:
    """Ids of the fetched archives with a usable first CSV, however many lines it has."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [not (lines := split_archive(i, bytes(c))) or lines[0][-1] is None for i, c in zip(batch["archive_id"], batch["content"])]
            yield batch.loc[good, ["archive_id"]]

    fetched = archives.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    return fetched.select("archive_id", "content").mapInPandas(check, "archive_id long")


def decode_load_archives(archives: DataFrame, default_region: str = "CAISO") -> DataFrame:
    """Typed readings from the first CSV of each archive; lines that do not parse are dropped."""
    lines = split_archives(archives).where(F.col("error").isNull())
    region = F.when(F.col("has_area"), F.col("raw_area")).otherwise(F.lit(default_region))
    typed = lines.select("archive_id", parse_load_time(F.col("raw_time")).alias("timestamp_utc"),
                         region.alias("region"), load_number(F.col("raw_mw")).alias("load_mw"))
    good = F.col("timestamp_utc").isNotNull() & F.col("load_mw").isNotNull()
    return keep_rows(typed, good, [F.col(c) for c in typed.columns])


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Fetched archives that yield no lines, with the reason (no CSV, unknown schema, bad zip)."""
    return split_archives(archives).where(F.col("error").isNotNull()).select("archive_id", F.col("error").alias("reason"))


def area_readings(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """One reading per area and time over all archives, from lines of ``split_archives``.

    Where requested windows overlap, the earliest window wins, then the earliest fetch,
    the smaller archive id and the earlier line.  An archive that names no area counts
    for the area it was requested for.
    """
    requested = archives.select("archive_id", "area_code", "window_start", "fetched_at")
    named = F.btrim("raw_area", F.lit(WHITE_SPACE))
    typed = (lines.where(F.col("error").isNull()).join(requested, "archive_id")
             .select(F.when(F.col("has_area") & (named != ""), named).otherwise(F.col("area_code")).alias("region"),
                     parse_load_time(F.col("raw_time")).alias("timestamp_utc"),
                     load_number(F.col("raw_mw")).alias("load_mw"), "archive_id", "window_start", "fetched_at", "line_no"))
    good = F.col("timestamp_utc").isNotNull() & F.col("load_mw").isNotNull()
    first = F.min_by(F.struct("load_mw", "archive_id"), F.struct("window_start", "fetched_at", "archive_id", "line_no"))
    return (keep_rows(typed, good, [F.col(c) for c in typed.columns])
            .groupBy("region", "timestamp_utc").agg(first.alias("_w")).select("region", "timestamp_utc", "_w.*"))


def failed_windows(lines: DataFrame, archives: DataFrame) -> DataFrame:
    """Requested windows of which no attempt gave a readable CSV, with the last status."""
    damaged = lines.where(F.col("error").isNotNull()).select("archive_id", F.lit(True).alias("_damaged"))
    readable = (F.col("http_status") == 200) & F.col("_fetched") & F.col("_damaged").isNull()
    return (archives.select("archive_id", "area_code", "window_start", "window_end", "fetched_at", "http_status",
                            F.col("content").isNotNull().alias("_fetched"))
            .join(damaged, "archive_id", "left").groupBy("area_code", "window_start", "window_end")
            .agg(F.max(readable).alias("_readable"), F.count(F.lit(1)).alias("attempts"),
                 F.max_by("http_status", F.struct("fetched_at", "archive_id")).alias("last_http_status"))
            .where(~F.col("_readable")).drop("_readable"))
