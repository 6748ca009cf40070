"""Table layouts of the sales lakehouse, layer by layer.

Landing and bronze are all strings; silver and the gold fact have fixed typed layouts; the summaries are fixed by
their measures; the warehouse declares its own narrower types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six business columns every landing file must carry, in their standard order.
STANDARD_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]

# The merge key of the gold fact.
FACT_KEY = ["order_id", "customer_id", "product_id"]

# Columns of the fact that an update rewrites from the incoming row (besides sys_updated_at).
UPDATED_COLUMNS = ["quantity", "price", "total_price", "order_date", "sys_hash"]

# Partition columns of the gold fact.
PARTITION_COLUMNS = ["Year", "Month"]

# Landing rows as stored by position: the six standard fields, an optional seventh, and the source file.
LANDING_FIELDS = STANDARD_COLUMNS + ["extra_field"]

LANDING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in LANDING_FIELDS]
    + [T.StructField("file_name", T.StringType(), True)]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("total_price", T.DoubleType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("sys_hash", T.StringType(), True),
        T.StructField("sys_imported_at", T.TimestampType(), True),
        T.StructField("sys_imported_from", T.StringType(), True),
    ]
)

FACT_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields
    + [
        T.StructField("Year", T.StringType(), True),
        T.StructField("Month", T.StringType(), True),
        T.StructField("sys_updated_at", T.TimestampType(), True),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

CUSTOMER_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("total_orders", T.LongType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        T.StructField("total_quantity", T.LongType(), True),
        T.StructField("revenue", T.DoubleType(), True),
        T.StructField("avg_items_per_order", T.DoubleType(), True),
        T.StructField("avg_price_per_order", T.DoubleType(), True),
        T.StructField("avg_price_per_product", T.DoubleType(), True),
    ]
)

PRODUCT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType(), True),
        T.StructField("total_orders", T.LongType(), True),
        T.StructField("total_customers", T.LongType(), True),
        T.StructField("total_quantity", T.LongType(), True),
        T.StructField("avg_quantity", T.DoubleType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        T.StructField("avg_price_per_order", T.DoubleType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("avg_revenue_per_order", T.DoubleType(), True),
        T.StructField("avg_revenue_per_unit", T.DoubleType(), True),
    ]
)

# Warehouse declarations: column -> (Spark type to conform to, maximum text length or None).
# Strings are bounded varchar(500) for hash and path, varchar(4) Year, varchar(2) Month; counts and summed
# quantities are 32-bit integers. avg_items_per_order is declared int but kept double so no fraction is lost.
WAREHOUSE_FACT_TYPES = {
    "order_id": ("bigint", None),
    "customer_id": ("bigint", None),
    "product_id": ("bigint", None),
    "quantity": ("int", None),
    "price": ("double", None),
    "total_price": ("double", None),
    "order_date": ("date", None),
    "sys_hash": ("string", 500),
    "sys_imported_at": ("timestamp", None),
    "sys_imported_from": ("string", 500),
    "Year": ("string", 4),
    "Month": ("string", 2),
    "sys_updated_at": ("timestamp", None),
}

WAREHOUSE_CUSTOMER_SUMMARY_TYPES = {
    "customer_id": ("bigint", None),
    "total_orders": ("int", None),
    "avg_price": ("double", None),
    "total_quantity": ("int", None),
    "revenue": ("double", None),
    "avg_items_per_order": ("double", None),
    "avg_price_per_order": ("double", None),
    "avg_price_per_product": ("double", None),
}

WAREHOUSE_PRODUCT_SUMMARY_TYPES = {
    "product_id": ("bigint", None),
    "total_orders": ("int", None),
    "total_customers": ("int", None),
    "total_quantity": ("int", None),
    "avg_quantity": ("double", None),
    "avg_price": ("double", None),
    "avg_price_per_order": ("double", None),
    "total_revenue": ("double", None),
    "avg_revenue_per_order": ("double", None),
    "avg_revenue_per_unit": ("double", None),
}

# Catalog names of the layer tables, relative to a prefix P: P_bronze.tb_sales and so on.
LAYER_TABLES = {
    "bronze": ("bronze", "tb_sales"),
    "silver": ("silver", "tb_sales"),
    "fact": ("gold", "tb_fact_sales"),
    "customer_summary": ("gold", "tb_customer_summary"),
    "product_summary": ("gold", "tb_product_summary"),
}
