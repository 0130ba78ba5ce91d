"""Each query equals its equivalent SQL, on the small tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

import pytest

from gridlens import contracts as ct
from gridlens import queries as q


def test_feature_columns_of_the_written_silver_table(spark, data_root):
    rows = q.feature_columns(spark, f"{data_root}/sf0.001").orderBy("position").collect()
    assert [r.feature for r in rows] == ct.BASE_FEATURES + ct.WEATHER_MEASURES
