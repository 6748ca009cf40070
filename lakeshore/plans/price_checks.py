"""Holding back arriving sales lines whose price is far from what their product usually costs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.transforms import TYPED_COLUMNS
from lakeshore.plans.inputs import fact_base, typed_landing
from lakeshore.plans.landing_reports import TYPED_LANDING_SQL
from lakeshore.session import fresh_folder

#: How many times the usual price, or which part of it, a price may be.
FACTOR = 3.0


def usual_prices(fact: DataFrame) -> DataFrame:
    """The exact median price of each product, ``usual_price``, over its finite prices above zero.

    Equal prices are counted before anything is sorted, so a product with very many sales costs a row for each price that it
    ever had, and the running count over these rows spills where a list of prices would have to fit in memory."""
    real = (F.col("price") > 0) & (F.col("price") < math.inf)
    counts = fact.where(real & F.col("product_id").isNotNull()).groupBy("product_id", "price").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    upto = F.sum("n").over(product.orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumns({"upto": upto, "total": F.sum("n").over(product)})
    # The middle two of an even number of prices; both are the middle one of an odd number.
    lower = F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("price")))
    upper = F.min(F.when(2 * F.col("upto") > F.col("total"), F.col("price")))
    return placed.groupBy("product_id").agg((lower / 2 + upper / 2).alias("usual_price"))


def price_is_off(factor: float) -> Column:
    """Whether a line has a price outside its product's usual range. NaN is above every number here, so it is outside too."""
    low, high = F.col("usual_price") / factor, F.col("usual_price") * factor
    return F.coalesce(~F.col("price").between(low, high), F.lit(False))


def hold_back_price_errors(spark: SparkSession, source_dir: str, factor: float = FACTOR, location: str | None = None) -> DataFrame:
    """Split the typed landing lines into a table of lines to look at and a table of all others; return the first.

    A line is held back when its price is more than ``factor`` times its product's usual price, or less than that part of it.
    Lines without a price, or of a product that the fact has no price for, can't be judged and pass. The usual prices are
    stored first, so both tables are split by the same ones."""
    if not factor > 1:
        raise ValueError(f"factor must be above 1, not {factor}")
    location = location or fresh_folder(spark, "price-errors")
    usual_prices(fact_base(spark, source_dir)).write.parquet(f"{location}/usual_prices")
    lines = typed_landing(spark, source_dir).join(spark.read.parquet(f"{location}/usual_prices"), "product_id", "left")
    off = price_is_off(factor)
    values = ["file_name", *[c for c in TYPED_COLUMNS if c != "sys_hash"]]
    lines.where(off).select(*values, "usual_price").write.parquet(f"{location}/held_back")
    lines.where(~off).select("file_name", *TYPED_COLUMNS).write.parquet(f"{location}/passed")
    return spark.read.parquet(f"{location}/held_back")


HOLD_BACK_PRICE_ERRORS_SQL = f"""
WITH usual AS (
  SELECT product_id, median(price) AS usual_price FROM fact_sales_base
  WHERE price > 0 AND isfinite(price) AND product_id IS NOT NULL GROUP BY product_id)
SELECT file_name, order_id, customer_id, product_id, quantity, price, total_price, order_date, usual_price
FROM ({TYPED_LANDING_SQL}) JOIN usual USING (product_id)
WHERE price IS NOT NULL AND NOT (price >= usual_price / {FACTOR} AND price <= usual_price * {FACTOR})
"""
