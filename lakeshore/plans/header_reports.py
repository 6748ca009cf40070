"""Audits of the landing files' header lines: cleaned names, collisions the bronze load rejects, and drift from the
six standard columns. They read only the landing listing (one row per file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.headers import clean_names, header_columns
from lakeshore.plans.inputs import landing_files
from lakeshore.schemas import STANDARD_COLUMNS


def sanitize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing file's header names, position by position, raw and cleaned as the bronze load cleans them."""
    return header_columns(landing_files(spark, source_dir))


SANITIZE_COLUMN_NAMES_SQL = """
SELECT file_name, CAST(pos AS INTEGER) AS position, raw_name,
       regexp_replace(raw_name, '[ ,;{}()\\n\\t=]', '', 'g') AS clean_name
FROM (SELECT file_name, unnest(string_split(header_line, ',')) AS raw_name,
             generate_subscripts(string_split(header_line, ','), 1) AS pos
      FROM landing_files WHERE header_line IS NOT NULL)
"""


def header_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files whose cleaned names repeat, with the positions of each repeated name."""
    cols = header_columns(landing_files(spark, source_dir))
    grouped = cols.groupBy("file_name", "clean_name").agg(F.sort_array(F.collect_list("position")).alias("positions"))
    return grouped.where(F.size("positions") > 1)


HEADER_COLLISIONS_SQL = f"""
SELECT file_name, clean_name, list_sort(list(position)) AS positions
FROM ({SANITIZE_COLUMN_NAMES_SQL}) GROUP BY file_name, clean_name HAVING count(*) > 1
"""


def header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing files whose cleaned header is not exactly the six standard names in order: the standard names they
    miss, the names they add, and whether all six are present but out of place."""
    listing = landing_files(spark, source_dir)
    names = clean_names(F.col("header_line"))
    standard = F.array(*[F.lit(c) for c in STANDARD_COLUMNS])
    drift = listing.select(
        "file_name",
        names.alias("names"),
    ).select(
        "file_name",
        F.filter(standard, lambda c: ~F.array_contains(F.col("names"), c)).alias("missing"),
        F.filter(F.col("names"), lambda c: ~F.array_contains(standard, c)).alias("extra"),
        F.col("names"),
    )
    all_present = F.size("missing") == 0
    in_place = F.slice("names", 1, len(STANDARD_COLUMNS)) == standard
    exact = F.col("names") == standard
    return drift.where(~exact).select("file_name", "missing", "extra", (all_present & ~in_place).alias("reordered"))


__all__ = ["header_collisions", "header_drift", "sanitize_column_names"]


HEADER_DRIFT_SQL = """
WITH h AS (
  SELECT file_name,
         list_transform(coalesce(string_split(header_line, ','), []),
                        lambda x: regexp_replace(x, '[ ,;{}()\\n\\t=]', '', 'g')) AS names,
         ['order_id', 'customer_id', 'product_id', 'quantity', 'price', 'order_date'] AS std
  FROM landing_files
)
SELECT file_name,
       list_filter(std, lambda c: NOT list_contains(names, c)) AS missing,
       list_filter(names, lambda c: NOT list_contains(std, c)) AS extra,
       len(list_filter(std, lambda c: NOT list_contains(names, c))) = 0 AND names[1:6] <> std AS reordered
FROM h WHERE names <> std
"""
