"""Aggregate measures and the two gold summaries.

Every measure is a built-in aggregate, so Spark computes it with a partial (map-side) aggregation before the
shuffle on the grouping key; a customer holding a tenth of all lines costs one partial row per input partition.
Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.derive import safe_divide
from lakeshore.operators.transforms import rank_by


def total(col: str) -> Column:
    """Sum that skips NULLs and is NULL over no values."""
    return F.sum(col)


def mean(col: str) -> Column:
    """Unweighted mean that skips NULLs."""
    return F.avg(col)


def distinct_count(col: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(col)


def ratio(numerator: Column, denominator: Column) -> Column:
    """One aggregate divided by another; a zero divisor gives NULL."""
    return safe_divide(numerator, denominator)


def mean_ratio(numerator: str, denominator: str) -> Column:
    """Mean over lines of a per-line ratio; lines with a zero or NULL divisor drop out."""
    return F.avg(safe_divide(numerator, denominator))


def customer_measures() -> list[Column]:
    """Seven measures per customer, in their published order."""
    return [
        distinct_count("order_id").alias("total_orders"),
        mean("price").alias("avg_price"),
        total("quantity").cast("bigint").alias("total_quantity"),
        total("total_price").alias("revenue"),
        ratio(total("quantity"), distinct_count("order_id")).alias("avg_items_per_order"),
        # Per line, not per order, despite the name.
        mean("total_price").alias("avg_price_per_order"),
        mean_ratio("total_price", "quantity").alias("avg_price_per_product"),
    ]


def product_measures() -> list[Column]:
    """Nine measures per product, in their published order."""
    return [
        distinct_count("order_id").alias("total_orders"),
        distinct_count("customer_id").alias("total_customers"),
        total("quantity").cast("bigint").alias("total_quantity"),
        mean("quantity").alias("avg_quantity"),
        mean("price").alias("avg_price"),
        # A quantity-weighted unit price, despite the name.
        ratio(total("total_price"), total("quantity")).alias("avg_price_per_order"),
        total("total_price").alias("total_revenue"),
        mean("total_price").alias("avg_revenue_per_order"),
        mean_ratio("total_price", "quantity").alias("avg_revenue_per_unit"),
    ]


def customer_summary(fact: DataFrame) -> DataFrame:
    """One row per customer (NULL is a group of its own), highest revenue first, ties by customer id."""
    summary = fact.groupBy("customer_id").agg(*customer_measures())
    return rank_by(summary, "revenue", "customer_id")


def product_summary(fact: DataFrame) -> DataFrame:
    """One row per product (NULL is a group of its own), highest revenue first, ties by product id."""
    summary = fact.groupBy("product_id").agg(*product_measures())
    return rank_by(summary, "total_revenue", "product_id")


def approx_distinct_count(df: DataFrame, group: str, value: str, name: str, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per ``group`` (NULL is a group), by one sketch of fixed size per group.
    The sketch lists the values of small groups, so their counts are exact or nearly so; with 2^14 buckets large
    counts are off by about 1%."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, log_buckets))
    return df.groupBy(group).agg(F.coalesce(estimate, F.lit(0)).cast("bigint").alias(name))
