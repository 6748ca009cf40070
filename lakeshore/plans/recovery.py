"""Bringing in the sales of files that the daily load rejects for their column names.

Names like ``order id``, ``Order-ID`` or ``(order_id)`` all mean ``order_id``, so such files can be read after all. They come
late: by now the fact may hold newer corrections of the same lines, which must stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.headers import file_layouts, raw_names
from lakeshore.operators.merge import keyed, unkeyed
from lakeshore.plans.inputs import landing_files, landing_sales
from lakeshore.plans.key_history import arrival_order, latest_per_key, store_gold
from lakeshore.plans.merge_reports import incoming
from lakeshore.plans.replay import replay_run_log
from lakeshore.schemas import FACT_COLUMNS, FACT_KEY, LANDING_FIELDS, STANDARD_COLUMNS
from lakeshore.session import fresh_folder


def letters(name: Column) -> Column:
    """A name's letters from A to Z, in lower case."""
    return F.lower(F.regexp_replace(name, "[^A-Za-z]", ""))


def readable_layouts(listing: DataFrame) -> DataFrame:
    """Where the fields of rejected files are when only the letters of a name count, in the form of ``file_layouts``.

    The first of several equal names is taken. A file that still lacks a standard name stays rejected (``silver_ok``)."""
    rejected = listing.join(file_layouts(listing).where("NOT silver_ok").select("file_name"), "file_name", "left_semi")
    names = F.transform(F.slice(raw_names(F.col("header_line")), 1, len(LANDING_FIELDS)), letters)
    places = rejected.select(
        "file_name", "landing_path", "landed_at",
        *[F.array_position(names, letters(F.lit(c))).cast("int").alias(f"pos_{c}") for c in STANDARD_COLUMNS],
    )
    return places.withColumn("silver_ok", F.least(*[f"pos_{c}" for c in STANDARD_COLUMNS]) > 0)


def add_late_rows(fact: DataFrame, late: DataFrame) -> DataFrame:
    """The fact with the rows of ``late`` in place of its own rows of the same keys, unless one of those was written after the
    late rows landed (their ``sys_imported_at``). Rows without a full key are all added."""
    keys = keyed(late).select(*FACT_KEY).distinct()
    # Only the few stored rows of these keys have to be looked at.
    written = keyed(fact).join(keys, FACT_KEY, "left_semi").select(*FACT_KEY, F.coalesce("sys_updated_at", "sys_imported_at").alias("written"))
    last = written.groupBy(*FACT_KEY).agg(F.max("written").alias("written"))
    newer = F.coalesce(F.col("written") > F.col("sys_imported_at"), F.lit(False))
    winners = keyed(late).join(last, FACT_KEY, "left").where(~newer).select(*FACT_COLUMNS)
    kept = keyed(fact).join(winners.select(*FACT_KEY), FACT_KEY, "left_anti").select(*FACT_COLUMNS)
    return kept.unionByName(unkeyed(fact)).unionByName(winners).unionByName(unkeyed(late))


def recover_rejected_files(spark: SparkSession, source_dir: str, state_dir: str | None = None, lake: str | None = None) -> DataFrame:
    """The fact after the run log, with the sales of rejected files that can be read by the letters of their column names.

    The latest of these files decides about a key. The recovered rows are stored first, as every step reads them; then the
    fact is written by year and month, and both summaries are refreshed."""
    lake = lake or fresh_folder(spark, "recovered")
    fact = replay_run_log(spark, source_dir, state_dir)
    listing = landing_files(spark, source_dir)
    source = incoming(listing, landing_sales(spark, source_dir), layouts=readable_layouts(listing))
    newest = latest_per_key(keyed(source), arrival_order(listing)).select(*FACT_COLUMNS)
    path = f"{lake}/recovered_lines"
    newest.unionByName(unkeyed(source).select(*FACT_COLUMNS)).write.mode("overwrite").parquet(path)
    return store_gold(add_late_rows(fact, spark.read.parquet(path)), f"{lake}/gold")
