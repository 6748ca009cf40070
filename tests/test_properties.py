"""Properties of the upsert on generated rows: with unique, non-NULL keys a replay changes only the update stamp,
and the summaries always add up to the fact."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshore.operators.measures import customer_summary, product_summary
from lakeshore.operators.merge import upsert
from lakeshore.schemas import FACT_COLUMNS, FACT_SCHEMA

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
T1 = dt.datetime(2024, 2, 1, 8, 0, 0)

keys = st.tuples(st.integers(1, 30), st.integers(1, 5), st.integers(1, 5))
line = st.tuples(st.integers(-3, 20), st.integers(0, 5000).map(lambda c: c / 100), st.integers(0, 400))


def _row(key, values, at):
    (o, c, p), (q, price, day) = key, values
    date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
    return (o, c, p, q, price, round(q * price, 2), date, "h", at, "s3a://lake/landing/x.csv",
            f"{date.year:04d}", f"{date.month:02d}", None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(keys, line, min_size=1, max_size=15))
def test_replaying_a_batch_only_restamps(spark, rows):
    stored = spark.createDataFrame([_row(k, v, T0) for k, v in rows.items()], FACT_SCHEMA)
    incoming = spark.createDataFrame([_row(k, v, T1) for k, v in rows.items()], FACT_SCHEMA)
    after = upsert(stored, incoming).collect()
    assert len(after) == len(rows)
    assert all(r["sys_updated_at"] == T1 for r in after)
    unchanged = [c for c in FACT_COLUMNS if c != "sys_updated_at"]
    assert sorted(tuple(r[c] for c in unchanged) for r in after) == sorted(
        tuple(r[c] for c in unchanged) for r in stored.collect()
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, line), min_size=1, max_size=20))
def test_summaries_add_up(spark, lines):
    fact = spark.createDataFrame([_row(k, v, T0) for k, v in lines], FACT_SCHEMA)
    total = sum(round(q * price, 2) for _, (q, price, _) in lines)
    quantity = sum(q for _, (q, _, _) in lines)
    customers = customer_summary(fact).collect()
    products = product_summary(fact).collect()
    assert abs(sum(r["revenue"] for r in customers) - total) < 1e-6
    assert abs(sum(r["total_revenue"] for r in products) - total) < 1e-6
    assert sum(r["total_quantity"] for r in customers) == sum(r["total_quantity"] for r in products) == quantity
