"""Groups of customers who are alike in how recently, how often and for how much they buy."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.derive import safe_divide, utc_date
from lakeshore.plans.inputs import fact_base
from lakeshore.session import fresh_folder

SEGMENTS = 5
#: Starts of the clustering, of which the best counts, as one alone can end in a poor split.
STARTS = 8
MEASURES = ["recency_days", "orders", "revenue"]


def buying_habits(fact: DataFrame) -> DataFrame:
    """Per customer with a dated line: days from the latest order to the day of the fact's latest load, distinct orders, and
    revenue over finite totals (0 without any)."""
    today = fact.agg(F.max(utc_date("sys_imported_at"))).first()[0]
    amount = F.when(F.abs("total_price") < math.inf, F.col("total_price"))
    return fact.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id").agg(
        F.date_diff(F.lit(today).cast("date"), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"),
    )


def scaled(habits: DataFrame) -> DataFrame:
    """``habits`` with a vector ``point``: the logarithm of each measure, with mean 0 and standard deviation 1 over all rows. A
    measure that is the same everywhere gives 0."""
    logs = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in MEASURES}
    facts = habits.agg(*[f(x).alias(f"{f.__name__}_{c}") for c, x in logs.items() for f in (F.avg, F.stddev_pop)]).first()

    def scale(c: str, x: Column) -> Column:
        return F.coalesce(safe_divide(x - F.lit(facts[f"avg_{c}"]), F.lit(facts[f"stddev_pop_{c}"])), F.lit(0.0))

    points = habits.withColumns({f"scaled_{c}": scale(c, x) for c, x in logs.items()})
    names = [f"scaled_{c}" for c in MEASURES]
    return VectorAssembler(inputCols=names, outputCol="point").transform(points).drop(*names)


def customer_segments(spark: SparkSession, source_dir: str, k: int = SEGMENTS, starts: int = STARTS) -> DataFrame:
    """Every customer's measures and ``segment``, 1 to ``k`` by falling mean revenue.

    The measures are stored first, as each pass of the clustering reads them. There are fewer segments than ``k`` if there are
    fewer different customers."""
    path = fresh_folder(spark, "buying-habits")
    buying_habits(fact_base(spark, source_dir)).write.parquet(path)
    habits = spark.read.parquet(path)
    if habits.isEmpty():
        return habits.withColumn("segment", F.lit(None).cast("int"))
    points = scaled(habits)
    # By rows, as the clustering by blocks fails on fewer different customers than segments.
    clustering = KMeans(solver="row", featuresCol="point", predictionCol="cluster", k=k, maxIter=100, tol=1e-4)
    models = [clustering.copy({clustering.seed: seed}).fit(points) for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    grouped = best.transform(points).drop("point")
    # One row for each segment.
    order = Window.orderBy(F.desc("mean"), "cluster")
    numbers = grouped.groupBy("cluster").agg(F.avg("revenue").alias("mean")).select("cluster", F.row_number().over(order).alias("segment"))
    return grouped.join(F.broadcast(numbers), "cluster").select("customer_id", *MEASURES, "segment")
