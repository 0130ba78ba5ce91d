"""Properties: the hourly series do not depend on input order, partitioning or replays."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.operators import readings as rd
from gridlens.operators import timeseries as tsx

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
SCHEMA = ("delivery_id bigint, line_no int, meter_id bigint, region string, timestamp_utc timestamp, "
          "load_mw double, fetched_at timestamp")

readings = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(0, 300), st.integers(0, 40),
              st.floats(-50, 5000, allow_nan=False)),
    min_size=1, max_size=60)


def as_rows(items):
    """Made-up readings: (delivery, meter, minute offset in steps of 15, hour offset, value)."""
    rows = []
    for n, (delivery, meter, quarter, hour, value) in enumerate(items):
        ts = T0 + dt.timedelta(hours=hour, minutes=15 * (quarter % 4))
        rows.append((delivery, n + 1, meter, "EAST", ts, value, T0 + dt.timedelta(days=delivery)))
    return rows


@settings(max_examples=6, deadline=None)
@given(readings, st.randoms(use_true_random=False), st.integers(1, 6))
def test_features_ignore_order_partitioning_and_replays(spark, items, rnd, parts):
    rows = as_rows(items)
    shuffled = list(rows) + rows[: len(rows) // 3]
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(rows, SCHEMA)
    b = spark.createDataFrame(shuffled, SCHEMA).repartition(parts)

    def features(df):
        hourly = tsx.resample_hourly(rd.latest_delivery(df)).drop("n_readings")
        return sorted(tsx.hourly_features(hourly).collect())
    fa, fb = features(a), features(b)
    assert len(fa) == len(fb)
    for x, y in zip(fa, fb):
        for u, v in zip(x, y):
            assert u == v or (isinstance(u, float) and isinstance(v, float) and abs(u - v) <= 1e-9 * max(1, abs(u)))
