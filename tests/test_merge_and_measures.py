"""The keyed upsert on the listed merge cases, and the summary measures on an input that tells them apart."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeshore.operators.measures import customer_summary, product_summary
from lakeshore.operators.merge import CardinalityViolation, check_cardinality, inserts, upsert
from lakeshore.schemas import FACT_SCHEMA

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
T1 = dt.datetime(2024, 6, 1, 8, 0, 0)


def _row(o, c, p, q=1, price=10.0, date=dt.date(2024, 1, 5), at=T0, src="s3a://lake/landing/a.csv", updated=None):
    total = None if q is None or price is None else round(q * price, 2)
    y = None if date is None else f"{date.year:04d}"
    m = None if date is None else f"{date.month:02d}"
    return (o, c, p, q, price, total, date, f"h{o}{c}{p}{q}{price}", at, src, y, m, updated)


def _df(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_insert_update_keep(spark):
    stored = _df(spark, [_row(1, 10, 100), _row(2, 10, 100, q=5), _row(3, 10, 100, price=None)])
    incoming = _df(spark, [
        _row(2, 10, 100, q=6, date=dt.date(2024, 3, 9), at=T1, src="s3a://lake/landing/b.csv"),
        _row(3, 10, 100, price=None, at=T1),
        _row(4, 10, 100, at=T1),
    ])
    check_cardinality(stored, incoming)
    out = {r["order_id"]: r for r in upsert(stored, incoming).collect()}
    assert len(out) == 4
    assert out[1]["sys_updated_at"] is None and out[1]["quantity"] == 1  # kept
    moved = out[2]
    assert (moved["quantity"], moved["order_date"], moved["sys_updated_at"]) == (6, dt.date(2024, 3, 9), T1)
    # The partition and the import lineage stay those of the first load even though the date moved.
    assert (moved["Year"], moved["Month"], moved["sys_imported_at"], moved["sys_imported_from"]) == (
        "2024", "01", T0, "s3a://lake/landing/a.csv"
    )
    assert out[3]["sys_updated_at"] == T1  # identical values are updated too
    assert out[4]["sys_updated_at"] is None and out[4]["sys_imported_at"] == T1  # inserted


def test_incoming_null_overwrites(spark):
    stored = _df(spark, [_row(1, 10, 100, price=5.0)])
    incoming = _df(spark, [_row(1, 10, 100, price=None, at=T1)])
    (row,) = upsert(stored, incoming).collect()
    assert row["price"] is None and row["total_price"] is None


def test_duplicate_new_keys_are_all_inserted(spark):
    incoming = _df(spark, [_row(9, 10, 100, q=1), _row(9, 10, 100, q=2)])
    stored = _df(spark, [])
    check_cardinality(stored, incoming)
    assert sorted(r["quantity"] for r in upsert(stored, incoming).collect()) == [1, 2]


def test_two_incoming_for_one_stored_fails(spark):
    stored = _df(spark, [_row(9, 10, 100)])
    incoming = _df(spark, [_row(9, 10, 100, q=1), _row(9, 10, 100, q=2)])
    with pytest.raises(CardinalityViolation):
        check_cardinality(stored, incoming)


def test_two_stored_one_incoming_updates_both(spark):
    stored = _df(spark, [_row(9, 10, 100, q=1), _row(9, 10, 100, q=2)])
    incoming = _df(spark, [_row(9, 10, 100, q=7, at=T1)])
    check_cardinality(stored, incoming)
    assert [r["quantity"] for r in upsert(stored, incoming).collect()] == [7, 7]


def test_null_key_rows_are_inserted_again(spark):
    stored = _df(spark, [_row(9, None, 100)])
    incoming = _df(spark, [_row(9, None, 100, at=T1)])
    out = upsert(stored, incoming).collect()
    assert len(out) == 2
    assert inserts(stored, incoming).count() == 1


# Separating input: a count is not a distinct count and a weighted mean is not a plain mean here.
SMALL = [(1, 10, 100, 1, 10.0), (1, 10, 200, 4, 5.0), (2, 10, 100, 4, 15.0), (3, 20, 100, 0, 35.0), (4, 20, 300, 0, 8.0)]


def _small(spark):
    rows = [_row(o, c, p, q, price) for o, c, p, q, price in SMALL]
    return _df(spark, rows)


def test_customer_summary_measures_and_order(spark):
    got = [tuple(r) for r in customer_summary(_small(spark)).collect()]
    assert got == [(10, 2, 10.0, 9, 90.0, 4.5, 30.0, 10.0), (20, 2, 21.5, 0, 0.0, 0.0, 0.0, None)]


def test_product_summary_measures_and_order(spark):
    got = [tuple(r) for r in product_summary(_small(spark)).collect()]
    assert got[0][:4] == (100, 3, 2, 5) and got[0][4] == pytest.approx(5 / 3)
    assert got[0][5:] == (20.0, 14.0, 70.0, pytest.approx(70 / 3), 12.5)
    assert got[1] == (200, 1, 1, 4, 4.0, 5.0, 5.0, 20.0, 20.0, 5.0)
    assert got[2] == (300, 1, 1, 0, 0.0, 8.0, None, 0.0, 0.0, None)


def test_summary_ties_break_by_id_with_null_last(spark):
    rows = [_row(1, 30, 100, 1, 5.0), _row(2, None, 100, 1, 5.0), _row(3, 20, 100, 1, 5.0)]
    got = [r["customer_id"] for r in customer_summary(_df(spark, rows)).collect()]
    assert got == [20, 30, None]


def test_summaries_add_up_to_the_fact(spark, small):
    from lakeshore.plans.fact_reports import summary_consistency_check

    row = summary_consistency_check(spark, small).first()
    assert row["fact_quantity"] == row["customer_quantity"] == row["product_quantity"]
    assert row["customer_revenue"] == pytest.approx(row["fact_revenue"]) == pytest.approx(row["product_revenue"])


def test_positions_are_dense_and_follow_the_order(spark, small):
    from lakeshore.plans.fact_reports import customer_revenue_rank

    rows = customer_revenue_rank(spark, small).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    revenues = [r["revenue"] for r in rows if r["revenue"] is not None]
    assert revenues == sorted(revenues, reverse=True)


def test_summary_as_sql_over_a_view_matches(spark):
    from lakeshore.sources.tables import query

    sql = """
    WITH lines AS (SELECT * FROM tb_sales)
    SELECT customer_id, COUNT(DISTINCT order_id) AS total_orders, AVG(price) AS avg_price,
           CAST(SUM(quantity) AS BIGINT) AS total_quantity, SUM(total_price) AS revenue,
           try_divide(SUM(quantity), COUNT(DISTINCT order_id)) AS avg_items_per_order,
           AVG(total_price) AS avg_price_per_order, AVG(try_divide(total_price, quantity)) AS avg_price_per_product
    FROM lines GROUP BY customer_id ORDER BY SUM(total_price) DESC NULLS LAST, customer_id
    """
    via_sql = [tuple(r) for r in query(spark, sql, tb_sales=_small(spark)).collect()]
    assert via_sql == [tuple(r) for r in customer_summary(_small(spark)).collect()]
