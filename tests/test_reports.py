"""Reports without equivalent SQL: feature order, fetch-log replay, rejected payloads."""

import datetime as dt

from pyspark.sql import types as T

from gridlens.operators import supervised as sv
from gridlens.schemas import DEMAND_PAYLOADS
from gridlens.sources.payloads import decode_demand_payloads, rejected_demand_payloads

UTC = dt.timezone.utc


def test_feature_order_puts_base_features_first_then_other_numerics_by_name():
    fields = [("timestamp_utc", T.TimestampType()), ("load_mw", T.DoubleType()), ("target_mw", T.DoubleType()),
              ("hourlydrybulbtemperature", T.DoubleType()), ("roll_std_24", T.DoubleType()), ("hour", T.IntegerType()),
              ("lag_1", T.DoubleType()), ("region", T.StringType()), ("meter_id", T.LongType()),
              ("date", T.DateType()), ("a_metric", T.DoubleType())]
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    assert sv.feature_columns(schema) == ["hour", "lag_1", "roll_std_24", "a_metric", "hourlydrybulbtemperature"]


def test_rejected_payloads_and_field_fallbacks(spark):
    # Response bodies made up for the test.
    bodies = [
        (1, '{"response": {"data": [{"value": "1e3", "period": "2025-12-31T17-08"}, {"value": "", "period": "2025-12-31T18-08"},'
            ' {"period": "2026-01-01T01+00", "respondent": "N2", "value": "-3."}, {"value": "1e3", "period": "2025-12-31T17-08"}]}}'),
        (2, '{"response": {"data": [{"timestamp": "2026-01-01T22-07", "region": "R2", "demand": 5}]}}'),
        (3, '{"response": {"data": [{"period": "2026-01-01T00", "other": 1}]}}'),
        (4, '{"error": "invalid or missing api_key"}'),
        (5, '{"response": {"data": []}}'),
        (6, '{"response": {"data": [{"period": "2026-01-01T00", "value": "NA"}, {"period": "bad", "value": 1}'),
        (7, '{"response": {"data": [{"period": "2026-01-01T03", "value": " 7 "}]}}'),
        (8, '{"response": {"data": [{"period": "2026-01-01T03", "value": "7"}]}} and more'),
        (9, '{"response": {"data": []}}, {"response": {"data": []}}'),
        (10, '{"response": {"data": [{"period": "2026-01-01T03\\n", "value": "7"}]}}'),
    ]
    t = dt.datetime(2026, 1, 2, tzinfo=UTC)
    df = spark.createDataFrame([(i, "DEF", t, t, t, b) for i, b in bodies], DEMAND_PAYLOADS)
    rows = sorted(((r.payload_id, r.timestamp_utc.replace(tzinfo=None), r.region, r.demand_mw)
                   for r in decode_demand_payloads(df).collect()), key=lambda r: (r[0], r[3]))
    assert rows == [(1, dt.datetime(2026, 1, 1, 1), "N2", -3.0), *[(1, dt.datetime(2026, 1, 1, 1), None, 1000.0)] * 2,
                    (2, dt.datetime(2026, 1, 2, 5), "R2", 5.0), (7, dt.datetime(2026, 1, 1, 3), "DEF", 7.0)]
    reasons = {r.payload_id: r.reason for r in rejected_demand_payloads(df).collect()}
    assert reasons == {3: "no_value_field", 4: "no_response_data", 5: "empty_data", 6: "invalid_json", 8: "invalid_json", 9: "invalid_json"}
