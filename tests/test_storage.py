"""Stored tables: partition-local upserts, moving rows between partitions, schema checks, catalog names and the
warehouse publish."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from lakeshore.schemas import FACT_SCHEMA, PARTITION_COLUMNS
from lakeshore.sources.tables import SchemaMismatchError, overwrite, read_table, register, write_partitioned

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
T1 = dt.datetime(2024, 6, 1, 8, 0, 0)


def _fact_row(o, q, date):
    return (o, 10, 100, q, 2.0, round(q * 2.0, 2), date, f"h{o}", T0, "s3a://lake/landing/a.csv",
            f"{date.year:04d}", f"{date.month:02d}", None)


def _silver_row(o, q, date):
    return (o, 10, 100, q, 2.0, round(q * 2.0, 2), date, f"n{o}", T1, "s3a://lake/landing/b.csv")


def _partition_files(root):
    found = {}
    for year in sorted(os.listdir(root)):
        if year.startswith("Year="):
            for month in sorted(os.listdir(f"{root}/{year}")):
                files = [f for f in os.listdir(f"{root}/{year}/{month}") if f.endswith(".parquet")]
                if files:
                    found[(year, month)] = (sorted(files), [os.path.getmtime(f"{root}/{year}/{month}/{f}") for f in files])
    return found


@pytest.fixture()
def lake(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    fact = [_fact_row(1, 1, dt.date(2024, 1, 5)), _fact_row(2, 1, dt.date(2024, 2, 5)), _fact_row(3, 1, dt.date(2024, 3, 5))]
    write_partitioned(spark.createDataFrame(fact, FACT_SCHEMA), f"{root}/fact", PARTITION_COLUMNS)
    return root


def test_partition_values_stay_strings(spark, lake):
    assert dict(read_table(spark, f"{lake}/fact", FACT_SCHEMA).dtypes)["Month"] == "string"
    assert {r["Month"] for r in read_table(spark, f"{lake}/fact", FACT_SCHEMA).collect()} == {"01", "02", "03"}


def test_checked_overwrite_refuses_another_schema(spark, lake):
    overwrite(spark.createDataFrame([(1,)], "a int"), f"{lake}/t", replace_schema=False)
    with pytest.raises(SchemaMismatchError):
        overwrite(spark.createDataFrame([("x",)], "b string"), f"{lake}/t", replace_schema=False)
    overwrite(spark.createDataFrame([("x",)], "b string"), f"{lake}/t", replace_schema=True)
    assert read_table(spark, f"{lake}/t").columns == ["b"]


def test_register_keeps_names_but_follows_schema_when_asked(spark, lake):
    spark.sql("CREATE SCHEMA IF NOT EXISTS test_reg")
    overwrite(spark.createDataFrame([(1,)], "a int"), f"{lake}/r")
    register(spark, "test_reg.r", f"{lake}/r", follow_schema=True)
    overwrite(spark.createDataFrame([(1, "x")], "a int, b string"), f"{lake}/r")
    register(spark, "test_reg.r", f"{lake}/r", follow_schema=True)
    assert spark.table("test_reg.r").columns == ["a", "b"]
