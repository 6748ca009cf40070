"""Typed publishing, erasing customers, bulk loads and large baskets, beyond what their statements cover."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import  erasure
from lakeshore.sources.tables import read_table, write_partitioned


def test_erasing_again_removes_nothing(spark, small, tmp_path):
    first = {r["table_name"]: r for r in erasure.erase_customers(spark, small, lake=f"{tmp_path}/lake").collect()}
    assert first["landing_sales"]["rows_removed"] > 0 and first["tb_customer_summary"]["rows_removed"] == 1
    again = {r["table_name"]: r for r in erasure.erase_customers(spark, small, lake=f"{tmp_path}/lake").collect()}
    assert all(r["rows_removed"] == 0 and r["rows_left"] == first[name]["rows_left"] for name, r in again.items())


def test_rows_go_from_hundreds_of_partitions(spark, tmp_path):
    table = spark.range(2_400).selectExpr("id % 2 AS n", "CASE WHEN id > 1 THEN CAST(id DIV 2 AS STRING) END AS part")
    write_partitioned(table, f"{tmp_path}/t", ["part"])
    assert erasure.delete_rows(spark, f"{tmp_path}/t", table.schema, ["part"], F.col("n") == 1) == (1_200, 1_200)
    left = read_table(spark, f"{tmp_path}/t", table.schema)
    assert left.where("n = 0").count() == left.select("part").distinct().count() == left.count() == 1_200
