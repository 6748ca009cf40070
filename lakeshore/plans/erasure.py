"""Erasing customers from a lake, as a deletion request demands: raw lines, fact and both summaries.

The fact loses its rows partition by partition: only partitions that hold rows of these customers are read and written.
Raw lines are partitioned by file, with the same effect. Summaries are then recomputed from what is left of the fact, as
one product's measures mix the purchases of many customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.parsing import lenient_long
from lakeshore.operators.measures import customer_summary, product_summary
from lakeshore.plans.inputs import fact_base, landing_sales
from lakeshore.schemas import CUSTOMER_SUMMARY_SCHEMA, FACT_SCHEMA, LANDING_SCHEMA, PARTITION_COLUMNS, PRODUCT_SUMMARY_SCHEMA
from lakeshore.session import fresh_folder
from lakeshore.sources.tables import (
    empty_partitions,
    in_partitions,
    overwrite,
    overwrite_partitions,
    read_table,
    stored_schema,
    write_partitioned,
)

#: The customer erased when none are given.
CUSTOMERS = (100_000_000_001,)

ERASED_SCHEMA = T.StructType().add("table_name", T.StringType()).add("rows_removed", T.LongType()).add("rows_left", T.LongType())


def delete_rows(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str], theirs: Column) -> tuple[int, int]:
    """Delete rows of a partitioned table, writing only the partitions that hold some. Returns rows removed and left.

    The list of touched partitions is held on the driver: at most one for each month or landing file."""
    table = read_table(spark, path, schema)
    counts = table.groupBy(*partition_by).agg(F.count("*").alias("n"), F.count(F.when(theirs, 1)).alias("removed")).collect()
    touched = [row for row in counts if row["removed"]]
    rest = [tuple(row[p] for p in partition_by) for row in touched if row["n"] > row["removed"]]
    emptied = [tuple(row[p] for p in partition_by) for row in touched if row["n"] == row["removed"]]
    if rest:
        overwrite_partitions(table.where(in_partitions(partition_by, rest)).where(~F.coalesce(theirs, F.lit(False))), path, partition_by)
    empty_partitions(spark, path, schema, partition_by, emptied)
    removed = sum(row["removed"] for row in touched)
    return removed, sum(row["n"] for row in counts) - removed


def _summary(spark: SparkSession, path: str, schema: T.StructType, summary: DataFrame) -> tuple[int, int]:
    before = read_table(spark, path, schema).count()
    overwrite(summary.select(*schema.names), path, replace_schema=False)
    left = read_table(spark, path, schema).count()
    return before - left, left


def store_customer_tables(spark: SparkSession, source_dir: str, lake: str) -> None:
    """Store the four tables that hold customers in a lake without them."""
    if stored_schema(spark, f"{lake}/landing/landing_sales") is None:
        write_partitioned(landing_sales(spark, source_dir), f"{lake}/landing/landing_sales", ["file_name"])
    if stored_schema(spark, f"{lake}/gold/tb_fact_sales") is None:
        write_partitioned(fact_base(spark, source_dir), f"{lake}/gold/tb_fact_sales", PARTITION_COLUMNS)
    fact = read_table(spark, f"{lake}/gold/tb_fact_sales", FACT_SCHEMA)
    for name, summary in (("tb_customer_summary", customer_summary), ("tb_product_summary", product_summary)):
        if stored_schema(spark, f"{lake}/gold/{name}") is None:
            overwrite(summary(fact), f"{lake}/gold/{name}")


def erase_customers(spark: SparkSession, source_dir: str, customers: Sequence[int] = CUSTOMERS, lake: str | None = None) -> DataFrame:
    """Erase customers from the tables of a lake (default: a new one, filled from the given tables). One row per table:
    ``table_name``, ``rows_removed``, ``rows_left``.

    Raw lines are matched by the typed customer id, so padding, signs or leading zeros hide nothing. Rows without a
    readable customer stay. Erasing the same customers again removes nothing."""
    lake = lake or fresh_folder(spark, "erasure")
    store_customer_tables(spark, source_dir, lake)
    ids = [int(c) for c in customers]
    fact = f"{lake}/gold/tb_fact_sales"
    rows = {
        "landing_sales": delete_rows(spark, f"{lake}/landing/landing_sales", LANDING_SCHEMA, ["file_name"], lenient_long("customer_id").isin(ids)),
        "tb_fact_sales": delete_rows(spark, fact, FACT_SCHEMA, PARTITION_COLUMNS, F.col("customer_id").isin(ids)),
    }
    left = read_table(spark, fact, FACT_SCHEMA)
    rows["tb_customer_summary"] = _summary(spark, f"{lake}/gold/tb_customer_summary", CUSTOMER_SUMMARY_SCHEMA, customer_summary(left))
    rows["tb_product_summary"] = _summary(spark, f"{lake}/gold/tb_product_summary", PRODUCT_SUMMARY_SCHEMA, product_summary(left))
    return spark.createDataFrame([(name, *counts) for name, counts in rows.items()], ERASED_SCHEMA)


ERASE_CUSTOMERS_SQL = f"""
WITH raw AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE regexp_full_match(c, '[+-]?0*{CUSTOMERS[0]}(\\.[0-9]*)?') AND c NOT LIKE '-%') AS removed
  FROM (SELECT regexp_replace(customer_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS c FROM landing_sales)),
fact AS (SELECT *, coalesce(customer_id = {CUSTOMERS[0]}, false) AS theirs FROM fact_sales_base)
SELECT 'landing_sales' AS table_name, removed AS rows_removed, n - removed AS rows_left FROM raw
UNION ALL SELECT 'tb_fact_sales', count(*) FILTER (WHERE theirs), count(*) FILTER (WHERE NOT theirs) FROM fact
UNION ALL SELECT 'tb_customer_summary', CAST(max(theirs) AS BIGINT), count(DISTINCT coalesce(customer_id, -1)) - CAST(max(theirs) AS BIGINT) FROM fact
UNION ALL SELECT 'tb_product_summary', count(*) FILTER (WHERE gone), count(*) FILTER (WHERE NOT gone)
          FROM (SELECT bool_and(theirs) AS gone FROM fact GROUP BY product_id)
"""
