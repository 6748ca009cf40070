"""Approximate measures stay within their error bounds; previews show actual rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeshore.plans import fact_reports
from lakeshore.plans.inputs import fact_base


def _within(approx, exact):
    return approx == 0 if exact == 0 else abs(approx - exact) <= 0.05 * exact


def test_distinct_estimates_within_five_percent(spark, small, odd):
    for source_dir in (small, odd):
        fact = fact_base(spark, source_dir)
        exact = {r[0]: r[1] for r in fact.groupBy("product_id").agg(F.count_distinct("customer_id")).collect()}
        got = {r[0]: r[1] for r in fact_reports.approx_customers_per_product(spark, source_dir).collect()}
        assert got.keys() == exact.keys() and all(_within(got[k], exact[k]) for k in exact)
        exact = {r[0]: r[1] for r in fact.groupBy("customer_id").agg(F.count_distinct("order_id")).collect()}
        got = {r[0]: r[1] for r in fact_reports.approx_orders_per_customer(spark, source_dir).collect()}
        assert got.keys() == exact.keys() and all(_within(got[k], exact[k]) for k in exact)


def test_quantiles_within_rank_error(spark, odd):
    fact = fact_base(spark, odd).select("Year", "Month", "total_price").collect()
    groups = {}
    for r in fact:
        v = r["total_price"]
        if v is not None and not math.isnan(v):
            groups.setdefault((r["Year"], r["Month"]), []).append(v)
        else:
            groups.setdefault((r["Year"], r["Month"]), [])
    for row in fact_reports.approx_line_total_quantiles(spark, odd).collect():
        values = sorted(groups[(row["Year"], row["Month"])])
        n = len(values)
        assert row["rows"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            if n == 0:
                assert row[name] is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_preview_rows_are_actual_rows(spark, small):
    shown = fact_reports.preview_rows(spark, small)
    assert shown.count() == 10
    assert shown.exceptAll(fact_base(spark, small)).count() == 0


def test_quarantine_and_clean_rows_hold_every_line_once(spark, odd):
    import tempfile

    from lakeshore.plans.inputs import landing_sales
    from lakeshore.plans.landing_reports import quarantine_bad_rows

    location = tempfile.mkdtemp(prefix="quarantine-")
    bad = quarantine_bad_rows(spark, odd, location)
    clean = spark.read.parquet(f"{location}/clean")
    assert bad.count() + clean.count() == landing_sales(spark, odd).count()
    assert clean.where("order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL").count() == 0
