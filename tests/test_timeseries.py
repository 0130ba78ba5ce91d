"""Hourly series operators on small hand-built series."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens import queries as q
from gridlens.operators import readings as rd
from gridlens.operators import supervised as sv
from gridlens.operators import timeseries as tsx

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def hourly(spark, values, meter=1, start=T0):
    rows = [(meter, start + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "meter_id bigint, timestamp_utc timestamp, load_mw double")


def test_ramp_bounds_interpolate(spark):
    b = tsx.quantile_bounds(hourly(spark, [10000.0 + i for i in range(200)])).first()
    assert round(b.lower_mw, 6) == 10001.99 and round(b.upper_mw, 6) == 10197.01


def test_short_ramp_targets(spark):
    feats = tsx.hourly_features(hourly(spark, [100.0 + i for i in range(30)]))
    sup = sv.supervised_target(feats, 24).orderBy("timestamp_utc").collect()
    # Targets are the clipped load: the last hour (129) is clipped to the 99th percentile.
    assert [round(r.target_mw, 6) for r in sup] == [124.0, 125.0, 126.0, 127.0, 128.0, 128.71]


def test_spine_is_dense_and_fill_carries_both_ways(spark):
    rows = [(1, T0, 5.0), (1, T0 + dt.timedelta(hours=3), 8.0), (2, T0 + dt.timedelta(hours=1), 1.0)]
    h = spark.createDataFrame(rows, "meter_id bigint, timestamp_utc timestamp, load_mw double")
    spine = tsx.hourly_spine(h).orderBy("meter_id", "timestamp_utc").collect()
    assert [(r.meter_id, r.load_mw) for r in spine] == [(1, 5.0), (1, None), (1, None), (1, 8.0), (2, 1.0)]
    framed = spark.createDataFrame([(1, T0 + dt.timedelta(hours=i), v) for i, v in
                                    enumerate([None, None, 3.0, None, 4.0, None])],
                                   "meter_id bigint, timestamp_utc timestamp, load_mw double")
    filled = tsx.fill_gaps(framed).orderBy("timestamp_utc").collect()
    assert [r.load_mw for r in filled] == [3.0, 3.0, 3.0, 3.0, 4.0, 4.0]


def test_series_do_not_affect_each_other(spark):
    a = hourly(spark, [float(i % 24) for i in range(300)], meter=1)
    b = hourly(spark, [1000.0 + i for i in range(50)], meter=2)
    both = tsx.hourly_features(a.unionByName(b)).where("meter_id = 1")
    alone = tsx.hourly_features(a)
    assert sorted(both.collect()) == sorted(alone.collect())


def test_lags_and_rolling_window(spark):
    feats = tsx.hourly_features(hourly(spark, [float(i) for i in range(200)])).orderBy("timestamp_utc").collect()
    assert feats[0].lag_1 is None and feats[0].roll_mean_24 is None and feats[1].roll_std_24 is None
    r = feats[30]
    assert r.lag_1 == feats[29].load_mw and r.lag_24 == feats[6].load_mw
    assert abs(r.roll_mean_24 - sum(x.load_mw for x in feats[6:30]) / 24) < 1e-9
    assert feats[168].lag_168 == feats[0].load_mw and feats[167].lag_168 is None


def test_sub_hourly_readings_average_into_their_hour(spark):
    rows = [(1, T0 + dt.timedelta(minutes=m), float(m)) for m in (0, 15, 30, 45, 60)]
    df = spark.createDataFrame(rows, "meter_id bigint, timestamp_utc timestamp, load_mw double")
    out = tsx.resample_hourly(df).orderBy("timestamp_utc").collect()
    assert [(r.load_mw, r.n_readings) for r in out] == [(22.5, 4), (60.0, 1)]


def test_dedup_orders_by_arrival_not_input(spark):
    f1, f2 = dt.datetime(2026, 1, 2, tzinfo=UTC), dt.datetime(2026, 1, 5, tzinfo=UTC)
    rows = [(7, 2, 1, "A", T0, 2.0, f2), (5, 1, 1, "A", T0, 1.0, f1), (5, 3, 1, "A", T0, 3.0, f1),
            (7, 2, 1, "A", T0, 2.0, f2)]
    df = spark.createDataFrame(rows, "delivery_id bigint, line_no int, meter_id bigint, region string, "
                                     "timestamp_utc timestamp, load_mw double, fetched_at timestamp")
    assert rd.dedup_first_arrival(df).first().load_mw == 1.0
    assert rd.latest_delivery(df).first().load_mw == 2.0
    dup = rd.duplicate_timestamps(df).first()
    assert (dup.copies, dup.deliveries, dup.distinct_values, dup.conflicting) == (4, 2, 3, True)


def test_split_is_chronological(spark):
    feats = tsx.hourly_features(hourly(spark, [float(i % 24) for i in range(400)]))
    sup = sv.complete_cases(sv.multi_horizon_targets(feats, [1, 24]))
    split = sv.chronological_split(sup)
    for h in (1, 24):
        rows = split.where(F.col("horizon_hours") == h)
        c = rows.count()
        train = rows.where("split = 'train'")
        assert train.count() == int(c * 0.8)
        last_train = train.agg(F.max("timestamp_utc")).first()[0]
        first_test = rows.where("split = 'test'").agg(F.min("timestamp_utc")).first()[0]
        assert last_train < first_test


def test_single_series_mode_without_keys(spark):
    rows = [(T0 + dt.timedelta(hours=i), 100.0 + i) for i in range(30)] + [(T0 + dt.timedelta(hours=40), 50.0)]
    df = spark.createDataFrame(rows, "timestamp_utc timestamp, load_mw double")
    feats = tsx.hourly_features(df, keys=[]).orderBy("timestamp_utc").collect()
    assert len(feats) == 41 and feats[35].load_mw == feats[29].load_mw
    readings = spark.createDataFrame(
        [(1, 1, "A", T0, 1.0, T0), (2, 1, "B", T0, 2.0, T0 + dt.timedelta(days=1))],
        "delivery_id bigint, line_no int, region string, timestamp_utc timestamp, load_mw double, "
        "fetched_at timestamp")
    first = rd.dedup_first_arrival(readings, keys=[]).collect()
    assert [(r.region, r.load_mw) for r in first] == [("A", 1.0)]


def test_series_spread_over_more_tasks_as_readings_grow(spark, monkeypatch, data_root):
    monkeypatch.setattr(tsx, "READINGS_PER_TASK", 10)
    rows = hourly(spark, [500.0] * 10).unionByName(hourly(spark, [700.0] * 5, meter=2))
    gathered = tsx.gather_series(rows, 155)
    assert gathered.rdd.getNumPartitions() == 16
    assert gathered.select("meter_id", F.spark_partition_id()).distinct().count() == 2
    monkeypatch.setattr(tsx, "READINGS_PER_TASK", 100)
    n_lines = spark.read.parquet(f"{data_root}/sf0.001/load_readings.parquet").count()
    features = q.hourly_features(spark, f"{data_root}/sf0.001")
    assert features.rdd.getNumPartitions() == -(-n_lines // 100)
