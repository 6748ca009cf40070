"""Customer segments against plain sums, and against many restarts of a plain clustering."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from lakeshore.plans import segments
from lakeshore.plans.inputs import fact_base


def _best_split(points, k, starts=60):
    """The smallest sum of squared distances that Lloyd's algorithm finds from many random starts."""
    random, best = np.random.default_rng(7), math.inf
    for _ in range(starts):
        means = points[random.choice(len(points), k, replace=False)]
        for _ in range(100):
            near = ((points[:, None] - means) ** 2).sum(2).argmin(1)
            moved = np.array([points[near == i].mean(0) if (near == i).any() else means[i] for i in range(k)])
            if np.allclose(moved, means):
                break
            means = moved
        best = min(best, ((points - means[near]) ** 2).sum())
    return best


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_segments_are_tight_and_numbered_by_revenue(spark, data_root, scale):
    source_dir = f"{data_root}/{scale}"
    found = {r["customer_id"]: r for r in segments.customer_segments(spark, source_dir).collect()}
    rows = fact_base(spark, source_dir).collect()
    today = max(r["sys_imported_at"] for r in rows).date()
    lines = defaultdict(list)
    for r in rows:
        if r["customer_id"] is not None and r["order_date"] is not None:
            lines[r["customer_id"]].append(r)
    assert found.keys() == lines.keys()
    for customer, own in lines.items():
        r = found[customer]
        assert r["recency_days"] == (today - max(x["order_date"] for x in own)).days
        assert r["orders"] == len({x["order_id"] for x in own} - {None})
        assert r["revenue"] == pytest.approx(sum(x["total_price"] for x in own if x["total_price"] is not None and math.isfinite(x["total_price"])))
    table = list(found.values())
    points = np.log1p(np.maximum([[r[c] for c in segments.MEASURES] for r in table], 0).astype(float))
    points = (points - points.mean(0)) / np.where(points.std(0) > 0, points.std(0), 1)
    segment = np.array([r["segment"] for r in table])
    assert set(segment) == set(range(1, 6))
    means = np.array([points[segment == i].mean(0) for i in range(1, 6)])
    distances = ((points[:, None] - means) ** 2).sum(2)
    assert distances[np.arange(len(points)), segment - 1].sum() <= 1.1 * _best_split(points, 5)
    assert (distances.argmin(1) + 1 != segment).mean() <= 0.01
    revenue = [np.mean([r["revenue"] for r in table if r["segment"] == i]) for i in range(1, 6)]
    assert revenue == sorted(revenue, reverse=True)


def test_few_or_no_customers(spark, small, tmp_path):
    fact = fact_base(spark, small)
    fact.where("false").write.parquet(f"{tmp_path}/none/fact_sales_base.parquet")
    assert segments.customer_segments(spark, f"{tmp_path}/none").count() == 0
    customer = fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL").first()["customer_id"]
    fact.where(f"customer_id = {customer}").write.parquet(f"{tmp_path}/one/fact_sales_base.parquet")
    assert [r["segment"] for r in segments.customer_segments(spark, f"{tmp_path}/one").collect()] == [1]
