"""Loading file after file into one lake that is kept between runs, each stage a job of its own.

Stages hand data to each other only through the lake's tables: bronze takes a landing file, silver what bronze holds, gold
upserts what silver holds into the fact, and the summaries are computed from the fact. A stage can therefore be run alone
on an existing lake (:func:`run_stage`).

Each finished stage adds a row to the lake's ``load_log`` as its last step. A load that was stopped goes on at the first
stage without such a row. The stage that was cut short runs again from stored tables: bronze, silver and summaries are
replaced as a whole, and the fact load takes back what its first attempt inserted. A finished load is never applied again.

A file that a stage rejects (colliding or missing column names, several rows for one stored row) is logged with the
reason, leaves the fact and the summaries as they were, and the next file goes on. Any other error stops the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.names import HeaderCollisionError, MissingColumnsError
from lakeshore.operators.headers import file_layouts
from lakeshore.operators.merge import CardinalityViolation
from lakeshore.plans.daily import Lake, bronze_stage, gold_stage, open_lake, seed_fact, silver_stage, summary_stage
from lakeshore.plans.inputs import landing_files
from lakeshore.schemas import FACT_SCHEMA
from lakeshore.sources.tables import read_table, stored_schema

STAGES = ("bronze", "silver", "gold", "summaries")
REJECTIONS = (HeaderCollisionError, MissingColumnsError, CardinalityViolation)

LOG_SCHEMA = (
    T.StructType()
    .add("file_name", T.StringType()).add("load_time", T.TimestampType())
    .add("stage", T.StringType()).add("rejected", T.StringType()).add("logged_at", T.TimestampType())
)

#: A landing file and its load time.
Load = tuple[str, dt.datetime]


def load_log(spark: SparkSession, lake: str) -> list[Row]:
    """The finished stages of a lake, oldest first: ``file_name``, ``load_time``, ``stage`` and, if the stage rejected
    the file, the reason. There are up to four rows for each load."""
    path = f"{lake}/load_log"
    if stored_schema(spark, path) is None:
        return []
    return read_table(spark, path, LOG_SCHEMA).orderBy("logged_at").collect()


def _commit(spark: SparkSession, lake: str, load: Load, stage: str, rejected: str | None = None) -> None:
    row = spark.createDataFrame([(*load, stage, rejected, dt.datetime.now())], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{lake}/load_log")


def run_stage(spark: SparkSession, lake: Lake, stage: str, source_dir: str | None = None, load: Load | None = None) -> None:
    """Run one stage from the tables that the lake holds. Only bronze needs the landing tables and a file."""
    if stage == "bronze":
        bronze_stage(spark, source_dir, lake, *load)
    else:
        {"silver": silver_stage, "gold": gold_stage, "summaries": summary_stage}[stage](spark, lake)


def load_file(spark: SparkSession, source_dir: str, lake: Lake, load: Load) -> None:
    """Take one file through the stages that its load hasn't finished yet."""
    log = load_log(spark, lake.paths.root)
    own = [row for row in log if (row["file_name"], row["load_time"]) == load]
    if any(row["rejected"] is not None or row["stage"] == STAGES[-1] for row in own):
        return
    # Bronze and silver hold the file that was loaded last; a load that another one overtook starts again.
    finished = {row["stage"] for row in own} if own and log[-1] in own else set()
    for stage in STAGES:
        if stage in finished:
            continue
        try:
            run_stage(spark, lake, stage, source_dir, load)
        except REJECTIONS as error:
            _commit(spark, lake.paths.root, load, stage, f"{type(error).__name__}: {error}")
            return
        _commit(spark, lake.paths.root, load, stage)


def newest_loads(spark: SparkSession, source_dir: str, days: int) -> list[Load]:
    """The files that landed last and have the standard columns, oldest first, each with its landing time."""
    layouts = file_layouts(landing_files(spark, source_dir)).where("silver_ok")
    rows = layouts.orderBy(F.col("landed_at").desc(), F.col("file_name").desc()).select("file_name", "landed_at").limit(days).collect()
    return [(row["file_name"], row["landed_at"]) for row in reversed(rows)]


def load_days_into_kept_lake(
    spark: SparkSession, source_dir: str, loads: Sequence[Load] | None = None, lake: str | None = None, prefix: str | None = None, days: int = 3
) -> DataFrame:
    """Load files (default: those of the last three days that landed) into a lake, in order, and return its fact.

    A lake without a fact starts with the given ``fact_sales_base``. ``loads`` are pairs of file name and load time, with
    rising times. Calling this again with the same lake goes on where a stop left off."""
    opened = open_lake(spark, lake, prefix)
    seed_fact(spark, source_dir, opened)
    for load in loads if loads is not None else newest_loads(spark, source_dir, days):
        load_file(spark, source_dir, opened, tuple(load))
    return read_table(spark, opened.paths.fact, FACT_SCHEMA)
