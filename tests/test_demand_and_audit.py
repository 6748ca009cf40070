"""Demand forecasts against the month before as forecast, and the audit of unloaded lines against the replayed fact."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import demand, replay
from lakeshore.plans.inputs import typed_landing
from lakeshore.schemas import FACT_KEY


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_month_before(spark, data_root, scale):
    fact = spark.read.parquet(f"{data_root}/{scale}/fact_sales_base.parquet")
    found = {r["product_id"]: r for r in demand.product_demand_forecast(spark, f"{data_root}/{scale}").collect()}
    rows = fact.where("product_id IS NOT NULL").select("product_id", "order_date", "quantity").collect()
    assert set(found) == {r["product_id"] for r in rows}
    month = next(iter(found.values()))["month"]
    before = (month - dt.timedelta(days=1)).replace(day=1)
    sold = defaultdict(int)
    for r in rows:
        if r["order_date"] is not None:
            sold[r["product_id"], r["order_date"].replace(day=1)] += r["quantity"] or 0
    assert all(r["actual"] == sold[p, month] and math.isfinite(r["forecast"]) for p, r in found.items())
    error = sum((r["forecast"] - r["actual"]) ** 2 for r in found.values())
    assert error <= 0.9 * sum((sold[p, before] - r["actual"]) ** 2 for p, r in found.items())


def test_later_sales_change_no_forecast(spark):
    rows = [(1, dt.date(2024, m, 9), 10 * m) for m in range(1, 7)] + [(2, dt.date(2024, 7, 1), 5), (3, None, 4)]
    sales = spark.createDataFrame(rows, "product_id long, order_date date, quantity int")
    month = F.lit(dt.date(2024, 7, 1))
    found = {r["product_id"]: r for r in demand.forecast_month(sales, month).collect()}
    assert found[1]["forecast"] == 60 and (found[2]["actual"], found[2]["forecast"]) == (5, 0) and found[3]["actual"] == 0
    more = sales.unionByName(spark.createDataFrame([(1, dt.date(2024, 7, 2), 999), (1, dt.date(2024, 9, 2), 7)], sales.schema))
    assert {r["product_id"]: r["forecast"] for r in demand.forecast_month(more, month).collect()} == {p: r["forecast"] for p, r in found.items()}


def test_audit_finds_lines_without_a_row_in_the_replayed_fact(spark, small, tmp_path):
    found = {r["file_name"]: r for r in replay.unloaded_sales_audit(spark, small, f"{tmp_path}/state").collect()}
    fact = replay.replay_run_log(spark, small, f"{tmp_path}/state")
    stored = {tuple(r) for r in fact.select(*FACT_KEY).collect()}
    keyed, missing, revenue = defaultdict(int), defaultdict(int), defaultdict(float)
    for r in typed_landing(spark, small).select("file_name", *FACT_KEY, "total_price").collect():
        if None not in tuple(r)[1:4]:
            keyed[r["file_name"]] += 1
            if tuple(r)[1:4] not in stored:
                missing[r["file_name"]] += 1
                revenue[r["file_name"]] += r["total_price"] or 0.0
    for name, r in found.items():
        assert (r["keyed_rows"], r["missing_rows"]) == (keyed[name], missing[name])
        assert (r["missing_revenue"] or 0.0) == pytest.approx(revenue[name], nan_ok=True)
    assert any(r["missing_rows"] for r in found.values()) and any(r["applied"] and not r["missing_rows"] for r in found.values())
