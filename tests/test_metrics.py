"""Accuracy metrics, segments, risk levels and stress index on hand-computed cases."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import forecasts as fc
from gridlens.operators import marts as mt

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 30, tzinfo=UTC)


def pairs(spark, ys, ps, peak=0):
    def num(v):
        return None if v is None else float(v)
    rows = [(1, 24, T0 + dt.timedelta(hours=i), num(y), num(p), peak) for i, (y, p) in enumerate(zip(ys, ps))]
    return spark.createDataFrame(rows, "meter_id bigint, horizon_hours int, timestamp_utc timestamp, "
                                       "target_mw double, prediction_mw double, is_peak_hour int")


def test_risk_levels_at_boundaries(spark):
    df = pairs(spark, [100.0, 100.0, 100.0, 0.0, -100.0, None], [105.0, 110.0, 110.5, 5.0, -150.0, 1.0])
    mart = mt.risk_windows_mart(df, dt.datetime(2026, 7, 1, tzinfo=UTC)).collect()
    levels = {(r.target_mw, r.prediction_mw): r.risk_level for r in mart}
    assert levels[(100.0, 105.0)] == "LOW"
    assert levels[(100.0, 110.0)] == "MEDIUM"
    assert levels[(100.0, 110.5)] == "HIGH"
    assert levels[(0.0, 5.0)] == "LOW" and levels[(-100.0, -150.0)] == "LOW" and levels[(None, 1.0)] == "LOW"


def test_current_forecasts_newest_wins_and_nan_is_null(spark):
    pub1, pub2 = dt.datetime(2026, 1, 1, tzinfo=UTC), dt.datetime(2026, 1, 3, tzinfo=UTC)
    rows = [(1, "R", 24, T0, float("nan"), 5.0, 4.0, 0, "v1", pub1, 1),
            (1, "R", 24, T0, 10.0, 6.0, 4.0, 0, "v2", pub2, 2),
            (1, "R", 24, T0, 10.0, 6.0, 4.0, 0, "v2", pub2, 2),
            (1, "R", 1, T0, float("nan"), 6.0, None, 0, "v1", pub1, 1)]
    hist = spark.createDataFrame(rows, "meter_id bigint, region string, horizon_hours int, timestamp_utc timestamp, "
                                       "target_mw double, prediction_mw double, baseline_prediction_mw double, "
                                       "is_peak_hour int, model_version string, published_at timestamp, "
                                       "publish_batch_id bigint")
    cur = {r.horizon_hours: r for r in fc.current_forecasts(hist).collect()}
    assert cur[24].prediction_mw == 6.0 and cur[24].abs_error == 4.0
    assert cur[1].target_mw is None and cur[1].abs_error is None


def test_top_risk_ties_and_stress_index(spark):
    df = pairs(spark, [100.0, 100.0, 100.0, 100.0], [90.0, 110.0, 100.0, 95.0]) \
        .withColumn("baseline_prediction_mw", F.lit(None).cast("double"))
    latest = fc.latest_forecasts(df, 24)
    top = fc.top_risk_events(latest).orderBy("rank").collect()
    assert [r.timestamp_utc.hour for r in top] == [0, 1, 3]
    s = fc.peak_stress_index(latest, fc.top_risk_events(latest)).first()
    assert abs(s.peak_stress_index - 100 * (25 / 3) / 100) < 1e-9
    zero = pairs(spark, [0.0, 0.0], [1.0, 2.0]).withColumn("baseline_prediction_mw", F.lit(None).cast("double"))
    lz = fc.latest_forecasts(zero, 24)
    assert fc.peak_stress_index(lz, fc.top_risk_events(lz)).first().peak_stress_index is None
