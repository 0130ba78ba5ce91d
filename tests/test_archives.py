"""Zipped load extracts: member choice, schema variants and unreadable archives.

Every archive here is made up for the test.
"""

import csv
import datetime as dt
import io

from gridlens.schemas import LOAD_ARCHIVES
from gridlens.sources.archives import decode_load_archives, unreadable_archives
from tests.helpers import FULL, full_row, table, zipped

UTC = dt.timezone.utc
ARCHIVES = {
    1: [("a.csv", table(FULL, [full_row("2025-01-01T00:00:00-00:00", "EAST", "10"),
                               full_row("2025-01-01T00:00:00-00:00", "EAST", "10"),
                               full_row("junk", "EAST", "5"), full_row("2025-01-01T01:00:00Z", "EAST", "NaN")])),
        ("b.csv", table(FULL, [full_row("2025-01-02T00:00:00Z", "EAST", "99")]))],
    2: [("notes.txt", "made-up readme"),
        ("X.CSV", table(["INTERVALSTARTTIME_GMT", "MW"], [["2025-01-01T05:00:00+00:00", " 7.5 "]]))],
    3: [("only.csv", table(["OPR_DT", "OPR_HR", "MW"], [["2025-01-01", "1", "3"]]))],
    4: [("readme.txt", "no table here")],
}


def brute_force(archives):
    """Straightforward decode of the same archives, for comparison."""
    out = []
    for aid, members in archives.items():
        names = [n for n, _ in members if n.lower().endswith(".csv")]
        if not names:
            continue
        text = dict(members)[names[0]]
        rows = list(csv.reader(io.StringIO(text)))
        head = rows[0]
        known = [c for c in ("INTERVALSTARTTIME_GMT", "TAC_AREA_NAME", "MW") if c in head]
        if len(known) < 2 or "INTERVALSTARTTIME_GMT" not in head:
            continue
        for r in rows[1:]:
            ts = r[head.index("INTERVALSTARTTIME_GMT")]
            mw = r[head.index("MW")].strip()
            try:
                parsed = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
                value = float(mw)
            except ValueError:
                continue
            if value != value:
                continue
            area = r[head.index("TAC_AREA_NAME")] if "TAC_AREA_NAME" in head else "CAISO"
            out.append((aid, parsed.astimezone(UTC).replace(tzinfo=None), area, value))
    return sorted(out)


def test_decode_matches_brute_force(spark):
    fetched = dt.datetime(2025, 2, 1, tzinfo=UTC)
    rows = [(aid, "EAST", fetched, fetched, fetched, 1, 200, zipped(m)) for aid, m in ARCHIVES.items()]
    rows.append((9, "EAST", fetched, fetched, fetched, 1, 429, None))
    df = spark.createDataFrame(rows, LOAD_ARCHIVES)
    got = sorted((r.archive_id, r.timestamp_utc.replace(tzinfo=None), r.region, r.load_mw)
                 for r in decode_load_archives(df).collect())
    assert got == brute_force(ARCHIVES)
    bad = {r.archive_id: r.reason for r in unreadable_archives(df).collect()}
    assert bad == {3: "unknown_schema", 4: "no_csv"}
