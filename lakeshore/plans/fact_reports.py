"""Jobs over the stored gold fact: the two summaries, rankings, partition and lineage audits, approximate
measures, warehouse-typed exports and a partitioned storage round trip.

Each job reads the fact (column-pruned Parquet scan) from a folder of input tables and is either a single
aggregation (partial aggregation before the shuffle) or a pure scan-and-filter with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.derive import month_of, row_hash, year_of
from lakeshore.operators.measures import approx_distinct_count
from lakeshore.operators.measures import customer_summary as summarize_customers
from lakeshore.operators.measures import product_summary as summarize_products
from lakeshore.operators.transforms import HASHED_COLUMNS, preview, rank_by, with_position
from lakeshore.plans.inputs import fact_base
from lakeshore.schemas import (
    CUSTOMER_SUMMARY_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    PARTITION_COLUMNS,
    PRODUCT_SUMMARY_SCHEMA,
    WAREHOUSE_CUSTOMER_SUMMARY_TYPES,
    WAREHOUSE_FACT_TYPES,
    WAREHOUSE_PRODUCT_SUMMARY_TYPES,
)
from lakeshore.session import fresh_folder, fresh_prefix
from lakeshore.sources.tables import create_layers, layer_names, overwrite, read_table, register, stored_schema, write_partitioned
from lakeshore.sources.warehouse import conform

# ---------------------------------------------------------------------------------------------------------------
# Summaries, stored in the gold layer and named in the catalog.


def store_summary(spark: SparkSession, summary: DataFrame, path: str, name: str, schema, measure: str, key: str) -> DataFrame:
    """Overwrite a summary table (refusing one of another schema), name it, and return it highest revenue first.

    Stored files promise no order, so the order is applied to what is read back."""
    overwrite(summary.select(*[f.name for f in schema.fields]), path, replace_schema=False)
    register(spark, name, path)
    return rank_by(read_table(spark, path, schema), measure, key)


def current_fact(spark: SparkSession, source_dir: str, lake: str) -> DataFrame:
    """The fact that a lake keeps; for a lake without one, the given ``fact_sales_base``."""
    path = f"{lake}/gold/tb_fact_sales"
    return fact_base(spark, source_dir) if stored_schema(spark, path) is None else read_table(spark, path, FACT_SCHEMA)


def customer_summary(spark: SparkSession, source_dir: str, lake: str | None = None, prefix: str | None = None) -> DataFrame:
    """Seven revenue measures per customer over the whole fact, stored as ``<prefix>_gold.tb_customer_summary``."""
    lake = lake or fresh_folder(spark, "lake")
    prefix = prefix or fresh_prefix()
    create_layers(spark, lake, prefix)
    return store_summary(
        spark, summarize_customers(current_fact(spark, source_dir, lake)), f"{lake}/gold/tb_customer_summary",
        layer_names(prefix)["customer_summary"], CUSTOMER_SUMMARY_SCHEMA, "revenue", "customer_id",
    )


def product_summary(spark: SparkSession, source_dir: str, lake: str | None = None, prefix: str | None = None) -> DataFrame:
    """Nine sales measures per product over the whole fact, stored as ``<prefix>_gold.tb_product_summary``."""
    lake = lake or fresh_folder(spark, "lake")
    prefix = prefix or fresh_prefix()
    create_layers(spark, lake, prefix)
    return store_summary(
        spark, summarize_products(current_fact(spark, source_dir, lake)), f"{lake}/gold/tb_product_summary",
        layer_names(prefix)["product_summary"], PRODUCT_SUMMARY_SCHEMA, "total_revenue", "product_id",
    )


def _summary_sql(key: str, measures: str, order: str) -> str:
    return f"SELECT {key}, {measures} FROM fact_sales_base GROUP BY {key} ORDER BY {order} DESC NULLS LAST, {key}"


CUSTOMER_SUMMARY_SQL = _summary_sql(
    "customer_id",
    "count(DISTINCT order_id) AS total_orders, avg(price) AS avg_price, "
    "CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_price) AS revenue, "
    "sum(quantity) / nullif(count(DISTINCT order_id), 0) AS avg_items_per_order, "
    "avg(total_price) AS avg_price_per_order, avg(total_price / nullif(quantity, 0)) AS avg_price_per_product",
    "revenue",
)

PRODUCT_SUMMARY_SQL = _summary_sql(
    "product_id",
    "count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers, "
    "CAST(sum(quantity) AS BIGINT) AS total_quantity, avg(quantity) AS avg_quantity, avg(price) AS avg_price, "
    "sum(total_price) / nullif(sum(quantity), 0) AS avg_price_per_order, sum(total_price) AS total_revenue, "
    "avg(total_price) AS avg_revenue_per_order, avg(total_price / nullif(quantity, 0)) AS avg_revenue_per_unit",
    "total_revenue",
)


def customer_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by revenue with an explicit 1-based position (ties by customer id, NULL id last)."""
    summary = summarize_customers(fact_base(spark, source_dir)).select("customer_id", "revenue")
    return with_position(summary, "revenue", "customer_id")


def product_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by total revenue with an explicit 1-based position (ties by product id, NULL id last)."""
    summary = summarize_products(fact_base(spark, source_dir)).select("product_id", "total_revenue")
    return with_position(summary, "total_revenue", "product_id")


CUSTOMER_REVENUE_RANK_SQL = """
SELECT customer_id, revenue,
       row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id ASC NULLS LAST) AS position
FROM (SELECT customer_id, sum(total_price) AS revenue FROM fact_sales_base GROUP BY customer_id)
"""

PRODUCT_REVENUE_RANK_SQL = """
SELECT product_id, total_revenue,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS position
FROM (SELECT product_id, sum(total_price) AS total_revenue FROM fact_sales_base GROUP BY product_id)
"""


def summary_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: revenue and quantity totals of the fact and of both summaries built from it, side by side.

    The three sources are stacked and totalled in a single aggregation instead of being joined."""
    fact = fact_base(spark, source_dir)
    parts = [
        fact.select(F.lit("fact").alias("src"), F.col("total_price").alias("rev"), F.col("quantity").cast("bigint").alias("qty")),
        summarize_customers(fact).select(F.lit("customer").alias("src"), F.col("revenue").alias("rev"), F.col("total_quantity").alias("qty")),
        summarize_products(fact).select(F.lit("product").alias("src"), F.col("total_revenue").alias("rev"), F.col("total_quantity").alias("qty")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])

    def of(src: str, col: str):
        return F.sum(F.when(F.col("src") == src, F.col(col)))

    return stacked.agg(
        of("fact", "rev").alias("fact_revenue"),
        of("customer", "rev").alias("customer_revenue"),
        of("product", "rev").alias("product_revenue"),
        of("fact", "qty").cast("bigint").alias("fact_quantity"),
        of("customer", "qty").cast("bigint").alias("customer_quantity"),
        of("product", "qty").cast("bigint").alias("product_quantity"),
    )


SUMMARY_CONSISTENCY_CHECK_SQL = """
SELECT sum(total_price) AS fact_revenue, sum(total_price) AS customer_revenue, sum(total_price) AS product_revenue,
       CAST(sum(quantity) AS BIGINT) AS fact_quantity, CAST(sum(quantity) AS BIGINT) AS customer_quantity,
       CAST(sum(quantity) AS BIGINT) AS product_quantity
FROM fact_sales_base
"""

# ---------------------------------------------------------------------------------------------------------------
# Partition and lineage audits.


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, quantity and revenue per stored Year/Month partition (stored values, not the order date's)."""
    return fact_base(spark, source_dir).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_price").alias("revenue"),
    )


REVENUE_BY_MONTH_SQL = """
SELECT "Year", "Month", count(*) AS rows, CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_price) AS revenue
FROM fact_sales_base GROUP BY "Year", "Month"
"""


def fact_rows_by_source_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source file of the fact: rows it inserted, how many were updated since, and the load and update times."""
    return fact_base(spark, source_dir).groupBy("sys_imported_from").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("sys_updated_at").alias("updated_rows"),
        F.min("sys_imported_at").alias("first_imported_at"),
        F.max("sys_imported_at").alias("last_imported_at"),
        F.max("sys_updated_at").alias("last_updated_at"),
    )


FACT_ROWS_BY_SOURCE_FILE_SQL = """
SELECT sys_imported_from, count(*) AS rows, count(sys_updated_at) AS updated_rows,
       min(sys_imported_at) AS first_imported_at, max(sys_imported_at) AS last_imported_at,
       max(sys_updated_at) AS last_updated_at
FROM fact_sales_base GROUP BY sys_imported_from
"""


def stale_partition_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows stored in a partition other than their order date's year and month (compared NULL-safely)."""
    fact = fact_base(spark, source_dir)
    in_place = F.col("Year").eqNullSafe(year_of("order_date")) & F.col("Month").eqNullSafe(month_of("order_date"))
    return fact.where(~in_place)


STALE_PARTITION_ROWS_SQL = """
SELECT * FROM fact_sales_base
WHERE NOT ("Year" IS NOT DISTINCT FROM strftime(order_date, '%Y')
           AND "Month" IS NOT DISTINCT FROM strftime(order_date, '%m'))
"""


def hash_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose stored fingerprint no longer matches their own stored values, with the expected one."""
    fact = fact_base(spark, source_dir)
    checked = fact.withColumn("expected_hash", row_hash(*HASHED_COLUMNS))
    return checked.where(~F.col("sys_hash").eqNullSafe(F.col("expected_hash")))


# The fingerprint of a row's values, with numbers printed as Spark prints them.
ROW_FINGERPRINT_SQL = """
sha256(concat_ws(',', order_id, customer_id, product_id, quantity,
    CASE WHEN isnan(price) THEN 'NaN' WHEN isinf(price) AND price > 0 THEN 'Infinity'
         WHEN isinf(price) THEN '-Infinity' ELSE CAST(price AS VARCHAR) END,
    CASE WHEN isnan(total_price) THEN 'NaN' WHEN isinf(total_price) AND total_price > 0 THEN 'Infinity'
         WHEN isinf(total_price) THEN '-Infinity' ELSE CAST(total_price AS VARCHAR) END,
    order_date))
"""

HASH_DRIFT_CHECK_SQL = f"""
SELECT * FROM (SELECT *, {ROW_FINGERPRINT_SQL} AS expected_hash FROM fact_sales_base)
WHERE sys_hash IS DISTINCT FROM expected_hash
"""


def repair_stored_fact(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """The fact stored anew with the partition of each row's own order date, the fingerprint of its own values, and
    without the copies that replays added for rows that lack part of their key.

    Such rows match nothing in an upsert, so each replay of their file inserts them again. Of rows with equal values
    from the same file only those loaded first stay. Rows with a full key all stay."""
    location = location or fresh_folder(spark, "repaired-fact")
    fact = fact_base(spark, source_dir)
    full_key = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
    keyless = fact.where(~full_key)
    values = [*HASHED_COLUMNS, "sys_imported_from"]
    loads = keyless.groupBy(*[F.col(c).alias(f"first_{c}") for c in values]).agg(F.min("sys_imported_at").alias("first_load"))
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in values]
    originals = (
        keyless.join(loads, same).where(F.col("sys_imported_at").isNull() | (F.col("sys_imported_at") == F.col("first_load")))
        .select(*FACT_COLUMNS)
    )
    repaired = fact.where(full_key).unionByName(originals).withColumns(
        {"Year": year_of("order_date"), "Month": month_of("order_date"), "sys_hash": row_hash(*HASHED_COLUMNS)}
    )
    write_partitioned(repaired, location, PARTITION_COLUMNS)
    return read_table(spark, location, FACT_SCHEMA).select(*FACT_COLUMNS)


REPAIR_STORED_FACT_SQL = f"""
SELECT * REPLACE ({ROW_FINGERPRINT_SQL} AS sys_hash, strftime(order_date, '%Y') AS "Year", strftime(order_date, '%m') AS "Month")
FROM (
  SELECT * FROM fact_sales_base
  QUALIFY (order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL) OR sys_imported_at IS NULL
       OR sys_imported_at = min(sys_imported_at) OVER (PARTITION BY order_id, customer_id, product_id, quantity, price,
                                                       total_price, order_date, sys_imported_from)
)
"""

# ---------------------------------------------------------------------------------------------------------------
# Approximate measures: fixed-size sketches per group instead of exact distinct sets or sorts.

# Accuracy of the quantile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_customers_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per product, within about 1%."""
    return approx_distinct_count(fact_base(spark, source_dir), "product_id", "customer_id", "approx_customers")


def approx_orders_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct orders per customer, within about 1%."""
    return approx_distinct_count(fact_base(spark, source_dir), "customer_id", "order_id", "approx_orders")


def approx_line_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile line total per stored Year/Month partition."""
    fact = fact_base(spark, source_dir)
    value = F.when(~F.isnan("total_price"), F.col("total_price"))
    grouped = fact.groupBy(*PARTITION_COLUMNS).agg(
        F.count(value).alias("rows"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return grouped.select(
        *PARTITION_COLUMNS, "rows", *[F.col("q").getItem(i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


# ---------------------------------------------------------------------------------------------------------------
# Inspection, warehouse shapes and storage round trip.


def preview_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """A few actual rows of the fact for inspection."""
    return preview(fact_base(spark, source_dir), n)


def warehouse_fact_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact shaped to the warehouse's declared column types and widths."""
    return conform(fact_base(spark, source_dir), WAREHOUSE_FACT_TYPES)


def warehouse_customer_summary_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer summary shaped to the warehouse's declared types (counts as 32-bit integers)."""
    return conform(summarize_customers(fact_base(spark, source_dir)), WAREHOUSE_CUSTOMER_SUMMARY_TYPES)


def warehouse_product_summary_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product summary shaped to the warehouse's declared types (counts as 32-bit integers)."""
    return conform(summarize_products(fact_base(spark, source_dir)), WAREHOUSE_PRODUCT_SUMMARY_TYPES)


WAREHOUSE_FACT_EXPORT_SQL = "SELECT * FROM fact_sales_base"

WAREHOUSE_CUSTOMER_SUMMARY_EXPORT_SQL = CUSTOMER_SUMMARY_SQL.replace(
    "count(DISTINCT order_id) AS total_orders", "CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders"
).replace("CAST(sum(quantity) AS BIGINT) AS total_quantity", "CAST(sum(quantity) AS INTEGER) AS total_quantity")

WAREHOUSE_PRODUCT_SUMMARY_EXPORT_SQL = (
    PRODUCT_SUMMARY_SQL.replace(
        "count(DISTINCT order_id) AS total_orders", "CAST(count(DISTINCT order_id) AS INTEGER) AS total_orders"
    )
    .replace("count(DISTINCT customer_id) AS total_customers", "CAST(count(DISTINCT customer_id) AS INTEGER) AS total_customers")
    .replace("CAST(sum(quantity) AS BIGINT) AS total_quantity", "CAST(sum(quantity) AS INTEGER) AS total_quantity")
)


def fact_partition_roundtrip(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Store the fact laid out by Year and Month at a new location and read it back with the declared schema."""
    location = location or fresh_folder(spark, "fact-roundtrip")
    write_partitioned(fact_base(spark, source_dir), location, PARTITION_COLUMNS)
    return read_table(spark, location, FACT_SCHEMA).select(*FACT_COLUMNS)


FACT_PARTITION_ROUNDTRIP_SQL = "SELECT * FROM fact_sales_base"


def partition_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored Year/Month partition: rows, revenue, the partition's share of all fact rows, and the largest
    customer's share of the partition's rows — the numbers that decide partition sizes and where salting pays off.

    Rows are counted per (partition, customer) first (partial aggregation keeps a hot customer cheap); the largest
    customer per partition is a max over those counts, not a sort."""
    fact = fact_base(spark, source_dir)
    per_customer = fact.groupBy(*PARTITION_COLUMNS, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("rev")
    )
    per_partition = per_customer.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("n").alias("rows"), F.sum("rev").alias("revenue"), F.max("n").alias("top_customer_rows")
    )
    total = fact.count()
    return per_partition.select(
        *PARTITION_COLUMNS,
        F.col("rows").cast("bigint").alias("rows"),
        "revenue",
        (F.col("rows") / F.lit(total)).alias("share_of_rows"),
        (F.col("top_customer_rows") / F.col("rows")).alias("top_customer_share"),
    )


PARTITION_SKEW_REPORT_SQL = """
WITH per_customer AS (
  SELECT "Year", "Month", customer_id, count(*) AS n, sum(total_price) AS rev FROM fact_sales_base GROUP BY ALL
)
SELECT "Year", "Month", CAST(sum(n) AS BIGINT) AS rows, sum(rev) AS revenue,
       sum(n) / (SELECT count(*) FROM fact_sales_base) AS share_of_rows, max(n) / sum(n) AS top_customer_share
FROM per_customer GROUP BY "Year", "Month"
"""


def customer_activity_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month (from the order date; NULL dates one group): distinct customers, distinct orders, revenue,
    and how many customers ordered for the first time that month (new) or had ordered before (returning).

    Work is per (month, customer) first, so a hot customer is one row per month; a customer's first month is a
    minimum over those rows."""
    fact = fact_base(spark, source_dir).withColumn("order_month", F.trunc("order_date", "month"))
    per_month = fact.groupBy("order_month").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("total_price").alias("revenue")
    )
    active = fact.where(F.col("customer_id").isNotNull()).groupBy("order_month", "customer_id").agg(F.lit(1).alias("_one"))
    first = active.where(F.col("order_month").isNotNull()).groupBy("customer_id").agg(F.min("order_month").alias("_first"))
    flagged = active.join(first, "customer_id", "left").groupBy("order_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("order_month") == F.col("_first"), 1)).alias("new_customers"),
    )
    joined = per_month.join(flagged, per_month["order_month"].eqNullSafe(flagged["order_month"]), "left").select(
        per_month["order_month"], "customers", "new_customers", "orders", "revenue"
    )
    return joined.select(
        "order_month",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.when(F.col("order_month").isNull(), F.lit(0))
        .otherwise(F.coalesce("customers", F.lit(0)) - F.coalesce("new_customers", F.lit(0)))
        .cast("bigint").alias("returning_customers"),
        F.col("orders").cast("bigint").alias("orders"),
        "revenue",
    )


CUSTOMER_ACTIVITY_BY_MONTH_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month FROM fact_sales_base),
active AS (SELECT DISTINCT order_month, customer_id FROM f WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, min(order_month) AS first_month FROM active WHERE order_month IS NOT NULL GROUP BY 1),
flags AS (SELECT a.order_month, count(*) AS customers,
                 count(*) FILTER (WHERE a.order_month = fi.first_month) AS new_customers
          FROM active a LEFT JOIN first fi USING (customer_id) GROUP BY a.order_month),
months AS (SELECT order_month, count(DISTINCT order_id) AS orders, sum(total_price) AS revenue FROM f GROUP BY 1)
SELECT m.order_month, coalesce(fl.customers, 0) AS customers, coalesce(fl.new_customers, 0) AS new_customers,
       CASE WHEN m.order_month IS NULL THEN 0 ELSE coalesce(fl.customers, 0) - coalesce(fl.new_customers, 0) END AS returning_customers, m.orders, m.revenue
FROM months m LEFT JOIN flags fl ON m.order_month IS NOT DISTINCT FROM fl.order_month
"""


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many come back in each later month, and what they spend.

    Sales are added up per customer and month first, so a hot customer is one row a month in all that follows."""
    fact = fact_base(spark, source_dir).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = fact.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("total_price").alias("spent"))
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_customers"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    return (
        active.join(cohorts, "customer_id").groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue")).join(sizes, "cohort_month")
        .select(
            "cohort_month", "months_since", "cohort_customers", "active_customers",
            (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue",
        )
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH sales AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_price,
         CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
  FROM fact_sales_base WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM sales GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_customers AS retention,
       sum(total_price) AS revenue
FROM sales JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_customers
"""
