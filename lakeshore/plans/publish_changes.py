"""Keeping a warehouse copy of the fact up to date by publishing only the rows that changed.

The changes are found by comparing the copy as it is with the fact, not from a record of what was sent. So a publish that was
stopped is simply repeated: partitions that it had replaced no longer differ, and the others are still to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.inputs import fact_base
from lakeshore.plans.layers import partition_filter
from lakeshore.plans.replay import replay_run_log
from lakeshore.schemas import FACT_COLUMNS, FACT_SCHEMA, PARTITION_COLUMNS
from lakeshore.session import fresh_folder
from lakeshore.sources.tables import empty_partitions, overwrite_partitions, read_table, stored_schema, write_partitioned


def count_copies(*signed: tuple[DataFrame, int | str]) -> DataFrame:
    """Each distinct row of several tables with ``copies``: how often it is in them, each table counted with its weight (a
    number, or a column of it). NULL equals NULL here, NaN equals NaN and -0.0 equals 0.0."""
    weighted = [t.select(*FACT_COLUMNS, (F.col(w) if isinstance(w, str) else F.lit(w)).cast("long").alias("copies")) for t, w in signed]
    rows = weighted[0]
    for other in weighted[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy(*FACT_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies <> 0")


def row_changes(published: DataFrame, fact: DataFrame) -> DataFrame:
    """The fewest whole rows to add (``copies`` above 0) and to remove (below 0) that turn ``published`` into ``fact``."""
    return count_copies((fact, 1), (published, -1))


def apply_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Rewrite the partitions of a stored copy that ``changes`` touches. There is at most one per calendar month."""
    parts = [tuple(r) for r in changes.select(*PARTITION_COLUMNS).distinct().collect()]
    if not parts:
        return
    old = read_table(spark, path, FACT_SCHEMA).where(partition_filter(parts))
    new = count_copies((old, 1), (changes, "copies"))
    left = {tuple(r) for r in new.select(*PARTITION_COLUMNS).distinct().collect()}
    rows = new.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*FACT_COLUMNS)
    overwrite_partitions(rows, path, PARTITION_COLUMNS)
    empty_partitions(spark, path, FACT_SCHEMA, PARTITION_COLUMNS, [p for p in parts if p not in left])


def publish_changes(spark: SparkSession, fact: DataFrame, warehouse: str) -> DataFrame:
    """Bring the copy under ``warehouse`` up to date with ``fact``; the changes that it took, as stored."""
    path, log = f"{warehouse}/tb_fact_sales", fresh_folder(spark, "published-changes")
    row_changes(read_table(spark, path, FACT_SCHEMA), fact).write.parquet(log)
    changes = spark.read.parquet(log)
    apply_changes(spark, path, changes)
    return changes


def warehouse_publish_changes(spark: SparkSession, source_dir: str, warehouse: str | None = None, state_dir: str | None = None) -> DataFrame:
    """Publish what the run log changed in the fact, and return these changes.

    ``warehouse`` is a folder that both sides can reach. One without a copy yet starts with the fact as it was stored before the
    log. No connection and so no credentials are involved."""
    warehouse = (warehouse or fresh_folder(spark, "warehouse")).rstrip("/")
    if stored_schema(spark, f"{warehouse}/tb_fact_sales") is None:
        write_partitioned(fact_base(spark, source_dir), f"{warehouse}/tb_fact_sales", PARTITION_COLUMNS)
    return publish_changes(spark, replay_run_log(spark, source_dir, state_dir), warehouse)
