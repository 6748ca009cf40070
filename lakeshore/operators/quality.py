"""Row quarantine: splitting raw landing rows into cleanly typed rows and rows that cannot be loaded as facts.

A row is bad when an id or the order date types to NULL (a key part, or the partition date, is missing), or when a
quantity or price that was given does not parse. Each bad row keeps its raw text and gets the first failing field
as its reason; every other row goes on typed. The split is a pure per-row projection, so it streams as well as it
runs in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.transforms import TYPED_COLUMNS, type_sales
from lakeshore.schemas import STANDARD_COLUMNS

# Fields checked, in the order that decides the reported reason.
REASON_ORDER = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]

RAW_COLUMNS = ["file_name", *STANDARD_COLUMNS]


def with_reason(lines: DataFrame) -> DataFrame:
    """Raw lines with their typed values (prefixed ``typed_``) and ``reason``: the first failing field, or NULL."""
    rows = type_sales(lines, keep_before=RAW_COLUMNS, output_prefix="typed_")
    failing: dict[str, Column] = {
        "order_id": F.col("typed_order_id").isNull(),
        "customer_id": F.col("typed_customer_id").isNull(),
        "product_id": F.col("typed_product_id").isNull(),
        "quantity": F.col("quantity").isNotNull() & F.col("typed_quantity").isNull(),
        "price": F.col("price").isNotNull() & F.col("typed_price").isNull(),
        "order_date": F.col("typed_order_date").isNull(),
    }
    reason = F.lit(None).cast("string")
    for field in reversed(REASON_ORDER):
        reason = F.when(failing[field], F.lit(field)).otherwise(reason)
    return rows.withColumn("reason", reason)


def _rows_where(checked: DataFrame, kept: Column, *columns: Column) -> DataFrame:
    """The ``columns`` of the rows to be ``kept``. Spark would move a filter below the typing, where it parses every value again,
    and several times; a generator that gives one row or none stays where it is."""
    return checked.select(F.inline(F.when(kept, F.array(F.struct(*columns)))))


def bad_rows(checked: DataFrame) -> DataFrame:
    """The quarantined rows: raw fields, file name and reason."""
    return _rows_where(checked, F.col("reason").isNotNull(), *[F.col(c) for c in [*RAW_COLUMNS, "reason"]])


def good_rows(checked: DataFrame) -> DataFrame:
    """The clean rows, typed: file name and the typed silver columns."""
    return _rows_where(checked, F.col("reason").isNull(), F.col("file_name"), *[F.col(f"typed_{c}").alias(c) for c in TYPED_COLUMNS])
