"""Row-wise DataFrame transforms of the layers: name cleaning, lineage, typing, partition values, ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.functions.derive import line_total, month_of, never_updated, row_hash, year_of
from lakeshore.functions.names import check_no_collisions, clean_name
from lakeshore.functions.parsing import (
    clean_date_text,
    date_from_cleaned,
    double_from_trimmed,
    integer_from_trimmed,
    trim_controls,
)
from lakeshore.schemas import STANDARD_COLUMNS
from lakeshore.session import shared_root

# Typed business columns in silver order, with the derived total and fingerprint.
TYPED_COLUMNS = STANDARD_COLUMNS[:5] + ["total_price", "order_date", "sys_hash"]

# The values a row fingerprint covers, in order; lineage is never hashed.
HASHED_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "total_price", "order_date"]

#: Rows that a task gets at most on average where ``dealt_by`` knows their number.
ROWS_DEALT = 500_000


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name; fail naming both columns when two clean to the same name."""
    check_no_collisions(df.columns)
    renames = {c: clean_name(c) for c in df.columns if clean_name(c) != c}
    return df.withColumnsRenamed(renames) if renames else df


def with_lineage(df: DataFrame, source: str, at: Column | None = None) -> DataFrame:
    """Append the load time ``sys_imported_at`` (one value for all rows) and the source URI ``sys_imported_from``."""
    loaded_at = at if at is not None else F.current_timestamp()
    return df.withColumns({"sys_imported_at": loaded_at.cast("timestamp"), "sys_imported_from": F.lit(source)})


def type_sales(
    df: DataFrame,
    keep_before: list[str] | None = None,
    keep_after: list[str] | None = None,
    output_prefix: str = "",
) -> DataFrame:
    """Type the six raw business columns of ``df`` by the lenient rules, derive the line total and fingerprint;
    no row is dropped.

    ``keep_before`` and ``keep_after`` name columns carried along unchanged before and after the typed ones (such
    as the source file name, or the lineage columns); ``output_prefix`` renames the typed columns.

    The work is split into steps (trimmed text, values, total, fingerprint) that each compute an expression once:
    the optimizer does not merge a step into the next when that would repeat a costly expression, so every
    regular expression runs once per value.
    """
    before, after = keep_before or [], keep_after or []
    carried = list(dict.fromkeys(before + after))
    numeric = STANDARD_COLUMNS[:5]
    texts = df.select(
        *[F.col(c) for c in carried],
        *[trim_controls(c).alias(f"_t_{c}") for c in numeric],
        clean_date_text("order_date").alias("_t_order_date"),
    )
    values = texts.select(
        *[F.col(c) for c in carried],
        integer_from_trimmed("_t_order_id", "bigint").alias("_v_order_id"),
        integer_from_trimmed("_t_customer_id", "bigint").alias("_v_customer_id"),
        integer_from_trimmed("_t_product_id", "bigint").alias("_v_product_id"),
        integer_from_trimmed("_t_quantity", "int").alias("_v_quantity"),
        double_from_trimmed("_t_price").alias("_v_price"),
        date_from_cleaned("_t_order_date").alias("_v_order_date"),
    )
    totals = values.withColumn("_v_total_price", line_total("_v_quantity", "_v_price"))
    hashed = totals.withColumn("_v_sys_hash", row_hash(*[f"_v_{c}" for c in HASHED_COLUMNS]))
    return hashed.select(
        *[F.col(c) for c in before],
        *[F.col(f"_v_{c}").alias(f"{output_prefix}{c}") for c in TYPED_COLUMNS],
        *[F.col(c) for c in after],
    )


def with_total_and_hash(df: DataFrame) -> DataFrame:
    """Add ``total_price`` and ``sys_hash`` to rows with the six typed business columns, with the values of ``type_sales``. Jobs that
    first move or drop rows add them afterwards, as a fingerprint is as long as the rest of a row."""
    return df.withColumn("total_price", line_total("quantity", "price")).withColumn("sys_hash", row_hash(*HASHED_COLUMNS))


def with_year_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add the partition values ``Year`` (``yyyy``) and ``Month`` (``MM``) of a date; NULL for a NULL date."""
    return df.withColumns({"Year": year_of(date_col), "Month": month_of(date_col)})


def with_update_marker(df: DataFrame) -> DataFrame:
    """Add ``sys_updated_at`` as a NULL timestamp, meaning the row was never updated."""
    return df.withColumn("sys_updated_at", never_updated())


def dealt_by(df: DataFrame, *columns: str, rows: int = 0) -> DataFrame:
    """Deal rows by columns to all of the session's shuffle partitions, or to more if ``rows``, their number, calls for it.

    A number that is given keeps Spark from merging small partitions, so a grouping that hardly shrinks the rows holds only a small
    share of them in a task's memory: about ``ROWS_DEALT`` at most if their number is told."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // ROWS_DEALT)), *columns)


def rank_order(measure: str, tie_break: str) -> list[Column]:
    """Sort order: measure descending with NULL last, then the tie-break ascending with NULL last."""
    return [F.col(measure).desc_nulls_last(), F.col(tie_break).asc_nulls_last()]


def rank_by(df: DataFrame, measure: str, tie_break: str) -> DataFrame:
    """Order groups by a measure, highest first, with an explicit tie-break so the order is total."""
    return df.orderBy(*rank_order(measure, tie_break))


def with_position(df: DataFrame, measure: str, tie_break: str, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``rank_by`` order.

    ``row_number`` over an unpartitioned window would pull every row into one task, so the numbering is done
    from a global sort instead. The range-sorted rows are checkpointed (so partition boundaries cannot move
    between uses), each row's partition and place within it come from its monotonically increasing id, and a
    running sum over the per-partition counts (one row per partition, so bounded by the partition count) gives
    each partition's offset.
    """
    ordered = df.orderBy(*rank_order(measure, tie_break)).withColumn("_mono", F.monotonically_increasing_id())
    shared_root(df.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    numbered = ordered.withColumns(
        {
            "_part": F.shiftright("_mono", 33),
            "_local": F.col("_mono").bitwiseAND(F.lit((1 << 33) - 1)) + 1,
        }
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    result = numbered.join(F.broadcast(offsets), "_part")
    return result.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_mono", "_local", "_offset"
    )


def preview(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """A few actual rows of a stage for inspection; ordering first makes the choice repeatable."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
