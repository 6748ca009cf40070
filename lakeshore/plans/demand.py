"""Forecasting each product's demand for a month from the months before it.

A product's monthly demand is smoothed exponentially. Every product gets the smoothing that would have forecast its own past
months best: from the plain mean of all months, for demand that only scatters, to the last month alone, for demand that
moves. All of it is built-in expressions over one short array per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.derive import utc_date
from lakeshore.plans.inputs import fact_base

#: Months that the model looks back.
MONTHS = 36
#: Weights of the newest month to choose from. A month never weighs less than its share of the months so far.
RATES = (0.0, 0.1, 0.2, 0.35, 0.6, 1.0)


def smoothed(series: Column, rate: float) -> Column:
    """The smoothed level after the last month, and the summed squares of what each month missed its forecast by."""
    start = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("missed"), F.lit(0.0).alias("n"))

    def step(state: Column, demand: Column) -> Column:
        error = demand - state["level"]
        weight = F.greatest(F.lit(rate), 1 / (state["n"] + 1))
        missed = state["missed"] + F.when(state["n"] > 0, error * error).otherwise(0.0)
        return F.struct((state["level"] + weight * error).alias("level"), missed.alias("missed"), (state["n"] + 1).alias("n"))

    return F.aggregate(series, start, step, lambda state: F.struct(state["missed"].alias("missed"), state["level"].alias("level")))


def forecast_month(sales: DataFrame, month: Column, months: int = MONTHS) -> DataFrame:
    """Each product's ``actual`` demand in a month and its ``forecast`` from the ``months`` before. ``sales`` has
    ``product_id``, ``order_date`` and ``quantity``. A product without sales in these months is expected to sell nothing."""
    ago = F.months_between(month, F.trunc("order_date", "month")).cast("int")
    demand = sales.groupBy("product_id", ago.alias("ago")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("demand"))
    past = F.col("ago").between(1, months)
    history = demand.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("demand"))), F.lit(0)).alias("actual"),
        F.map_from_entries(F.collect_list(F.when(past, F.struct("ago", "demand")))).alias("sold"),
        F.max(F.when(past, F.col("ago"))).alias("first"),
    )
    # From the product's first month on; months without a sale count as 0.
    series = F.transform(F.sequence("first", F.lit(1), F.lit(-1)), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0)).cast("double"))
    best = F.array_min(F.array(*[smoothed(F.col("series"), rate) for rate in RATES]))
    return history.withColumn("series", series).select("product_id", "actual", F.coalesce(best["level"], F.lit(0.0)).alias("forecast"))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and actual demand of every product for the last whole month before the latest load."""
    fact = fact_base(spark, source_dir)
    latest = fact.agg(F.max("sys_imported_at").alias("at")).select(F.add_months(F.trunc(utc_date("at"), "month"), -1).alias("month")).first()["month"]
    month = F.lit(latest)
    sales = fact.where("product_id IS NOT NULL").select("product_id", "order_date", "quantity")
    return forecast_month(sales, month).select("product_id", month.alias("month"), "actual", "forecast")
