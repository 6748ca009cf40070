"""Reading the lakehouse's input tables from a folder of Parquet tables (one ``<name>.parquet`` each).

* ``landing_files``: the landing folder's listing, one row per file (name, URI, header line, landing time).
* ``batch_runs``: the scheduler's run log, one row per attempt; rows exported twice are identical copies.
* ``landing_sales``: every data line of every landing file, fields by position, all strings.
* ``fact_sales_base``: the stored gold fact before the first run of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators.transforms import type_sales
from lakeshore.schemas import FACT_COLUMNS


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "landing_files")


def landing_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "landing_sales")


def batch_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run log with each attempt once (exported copies of a row are identical, so one is kept)."""
    return read_input(spark, source_dir, "batch_runs").dropDuplicates(["run_id"])


def fact_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored gold fact, columns in the fact's own order."""
    return read_input(spark, source_dir, "fact_sales_base").select(*FACT_COLUMNS)


def typed_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing line typed by the lenient silver rules, fields by position, with its file name."""
    return type_sales(landing_sales(spark, source_dir), keep_before=["file_name"])
