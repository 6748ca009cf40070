"""How each customer's and product's summary measures change from one replayed run of the log to the next.

The summaries are not computed again after every run. A sales line counts from the run that wrote it until the run that
replaces it, so each run adds some lines to an id's sums and takes others away, and a running total over an id's runs gives
the sums after each. Replaying never removes a key, so distinct orders and customers only grow: each counts from the first
run that brought it. All of this is one shuffle by key, one by id and run, and one by id.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.derive import safe_divide
from lakeshore.operators.merge import keyed, unkeyed
from lakeshore.plans.inputs import fact_base, landing_files, landing_sales
from lakeshore.plans.merge_reports import incoming
from lakeshore.plans.replay import log_applications, replay
from lakeshore.schemas import FACT_KEY
from lakeshore.session import fresh_folder

#: Values below this are summed as decimals, so that taking a line away leaves nothing of it behind.
EXACT_BELOW = 1e15
#: What is summed of a line.
VALUES = ["quantity", "price", "total_price", "unit_price"]


def line_spans(base: DataFrame, events: DataFrame) -> DataFrame:
    """Each version of each sales line: the ``position`` of the run that wrote it (0 for stored rows), the run that replaced it
    (``until``, NULL if none did) and in how many rows it is (``copies``).

    The first run that holds a key inserts all its rows of it. Each later one has a single row, or it would have failed, and
    all rows of the key take its values."""
    columns = [*FACT_KEY, "quantity", "price", "total_price", "position"]
    rows = base.withColumn("position", F.lit(0)).select(*columns).unionByName(events.select(*columns))
    rows = rows.withColumn("unit_price", safe_divide("total_price", "quantity"))
    key = Window.partitionBy(*FACT_KEY)
    ordered = key.orderBy("position")
    placed = keyed(rows).withColumns(
        {"first": F.min("position").over(key), "until": F.min("position").over(ordered.rangeBetween(1, Window.unboundedFollowing))}
    )
    held = F.count(F.when(F.col("position") == F.col("first"), 1)).over(key)
    copies = F.when(F.col("position") == F.col("first"), F.lit(1)).otherwise(held)
    alone = unkeyed(rows).withColumns({"until": F.lit(None).cast("int"), "copies": F.lit(1).cast("long")})
    return placed.withColumn("copies", copies.cast("long")).drop("first").unionByName(alone)


def _amounts(value: str) -> dict[str, Column]:
    """What a line adds to the sums of a value, ``times`` times; numbers that aren't finite are only counted."""
    x, times = F.col(value).cast("double"), F.col("times")
    product = x * times

    def count(condition: Column) -> Column:
        return F.when(condition, times)

    return {
        f"{value}_n": count(x.isNotNull()),
        f"{value}_sum": F.when(F.abs(product) < EXACT_BELOW, product.cast("decimal(28,12)")),
        f"{value}_large": F.when((F.abs(product) >= EXACT_BELOW) & (F.abs(x) < math.inf), product),
        f"{value}_large_n": count((F.abs(product) >= EXACT_BELOW) & (F.abs(x) < math.inf)),
        f"{value}_nan": count(F.isnan(x)),
        f"{value}_up": count(x == math.inf),
        f"{value}_down": count(x == -math.inf),
    }


def _sum(value: str) -> Column:
    """A value's sum from its running totals, NULL over no values."""
    up, down = F.col(f"{value}_up") > 0, F.col(f"{value}_down") > 0
    large = F.when(F.col(f"{value}_large_n") > 0, F.col(f"{value}_large")).otherwise(0.0)
    finite = F.coalesce(F.col(f"{value}_sum").cast("double"), F.lit(0.0)) + large
    special = F.when((F.col(f"{value}_nan") > 0) | (up & down), math.nan).when(up, math.inf).when(down, -math.inf)
    return F.when(F.col(f"{value}_n") > 0, F.coalesce(special, finite))


def _mean(value: str) -> Column:
    return safe_divide(_sum(value), F.col(f"{value}_n"))


#: Each summary's id, what it counts distinct values of, and its measures from the running totals.
SUMMARIES = {
    "customer": ("customer_id", ["order_id"], lambda: {
        "total_orders": F.col("order_id_distinct"),
        "avg_price": _mean("price"),
        "total_quantity": _sum("quantity"),
        "revenue": _sum("total_price"),
        "avg_items_per_order": safe_divide(_sum("quantity"), F.col("order_id_distinct")),
        "avg_price_per_order": _mean("total_price"),
        "avg_price_per_product": _mean("unit_price"),
    }),
    "product": ("product_id", ["order_id", "customer_id"], lambda: {
        "total_orders": F.col("order_id_distinct"),
        "total_customers": F.col("customer_id_distinct"),
        "total_quantity": _sum("quantity"),
        "avg_quantity": _mean("quantity"),
        "avg_price": _mean("price"),
        "avg_price_per_order": safe_divide(_sum("total_price"), _sum("quantity")),
        "total_revenue": _sum("total_price"),
        "avg_revenue_per_order": _mean("total_price"),
        "avg_revenue_per_unit": _mean("unit_price"),
    }),
}


def drift(spans: DataFrame, summary: str) -> DataFrame:
    """Each measure of one summary before and after every run that wrote a line of an id: ``position``, ``summary``, ``id``,
    ``measure``, ``before``, ``after``."""
    id_column, distinct, measures = SUMMARIES[summary]
    written = F.struct("position", F.col("copies").alias("times"))
    replaced = F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("position"), (-F.col("copies")).alias("times")))
    steps = spans.select(F.col(id_column).alias("id"), *VALUES, F.explode(F.array_compact(F.array(written, replaced))).alias("step"))
    amounts = {name: amount for value in VALUES for name, amount in _amounts(value).items()}
    moved = steps.select("id", "step.*", *VALUES).withColumns(amounts).groupBy("id", "position").agg(*[F.sum(c).alias(c) for c in amounts])
    firsts = [
        spans.where(F.col(c).isNotNull()).groupBy(F.col(id_column).alias("id"), F.col(c).alias("value")).agg(F.min("position").alias("position"))
        .groupBy("id", "position").agg(F.count("*").alias(f"{c}_distinct"))
        for c in distinct
    ]
    totals = [*amounts, *[f"{c}_distinct" for c in distinct]]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), firsts, moved)
    by_run = changes.groupBy("id", "position").agg(*[F.sum(c).alias(c) for c in totals])
    runs = Window.partitionBy("id").orderBy("position")
    running = by_run.select("id", "position", *[F.coalesce(F.sum(c).over(runs), F.lit(0)).alias(c) for c in totals])
    after = running.select("id", "position", F.struct(*[m.cast("double").alias(name) for name, m in measures().items()]).alias("after"))
    both = after.withColumn("before", F.lag("after").over(runs)).where("position > 0")
    rows = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"before.{name}").alias("before"), F.col(f"after.{name}").alias("after"))
        for name in measures()
    ])
    return both.select("position", F.lit(summary).alias("summary"), "id", F.inline(rows))


def summary_drift_between_runs(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every measure of the customers and products that a run of the log wrote lines of, before and after that run.

    Runs that changed nothing give no rows, and ``before`` is NULL for an id without an earlier line. Sums are exact to 12
    places, except where single values reach a thousand million million."""
    listing, lines, base = landing_files(spark, source_dir), landing_sales(spark, source_dir), fact_base(spark, source_dir)
    state = state_dir or fresh_folder(spark, "summary-drift")
    ledger = replay(spark, base, listing, lines, log_applications(spark, source_dir), state)
    applied = [(r["position"], r["run_id"], r["file_name"]) for r in ledger if r["applied"]]
    runs = spark.createDataFrame(applied, "position int, run_id long, file_name string")
    # The run log has one row for each attempt, a few hundred a year.
    events = incoming(listing, lines).join(F.broadcast(runs.select("file_name", "position")), "file_name")
    path = fresh_folder(spark, "line-spans")
    line_spans(base, events).write.parquet(path)
    spans = spark.read.parquet(path)
    changes = drift(spans, "customer").unionByName(drift(spans, "product"))
    return changes.join(F.broadcast(runs), "position").select(
        "run_id", "summary", "id", "measure", "before", "after", (F.col("after") - F.col("before")).alias("change")
    )
