"""Layer checks report what the written files hold."""

import datetime as dt

import pytest

from gridlens import contracts as ct
from gridlens.sources import layers as ly

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture()
def lake(spark, workdir):
    """Every layer table with one made-up row."""
    values = {"bigint": 1, "string": "X", "timestamp": NOON, "double": 5.0, "int": 24, "date": NOON.date()}
    for c in ct.LAYER_TABLES:
        ly.overwrite_layer(spark.createDataFrame([tuple(values[t] for _, t in c.columns)], c.ddl()), workdir, c)
    return workdir


def rewrite(spark, root, contract, change):
    """Write an altered table in place of the written one."""
    path = ly.layer_path(root, contract)
    altered = change(ly.read_written(spark, root, contract)).checkpoint(eager=True)
    altered.write.mode("overwrite").partitionBy(*contract.partition_columns).parquet(path)


def test_a_table_without_rows_keeps_its_declared_schema(spark, workdir):
    ly.overwrite_layer(spark.createDataFrame([], ct.BRONZE_LOAD.ddl()), workdir, ct.BRONZE_LOAD)
    written = ly.read_written(spark, workdir, ct.BRONZE_LOAD)
    assert written.count() == 0 and written.columns == ct.BRONZE_LOAD.column_names
