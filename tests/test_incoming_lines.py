"""What jobs keep of landing lines while files arrive."""

from __future__ import annotations

import datetime as dt

from lakeshore.functions.derive import row_hash
from lakeshore.operators.quality import bad_rows, good_rows, with_reason
from lakeshore.operators.transforms import HASHED_COLUMNS
from lakeshore.plans.replay import APPLICATION_SCHEMA, apply_block, stored_incoming
from lakeshore.schemas import FACT_SCHEMA, STANDARD_COLUMNS

HEADER = ",".join(STANDARD_COLUMNS)


def test_checked_lines_are_parsed_once(spark):
    rows = [("1", "2", "3", "4", "2.5", "2024-01-05", "a.csv"), ("1", "2", "3", "x", "2.5", "2024-01-05", "a.csv")]
    checked = with_reason(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*STANDARD_COLUMNS, "file_name"])))
    for split in (good_rows(checked), bad_rows(checked)):
        # One pattern for each of the four integers and the date, two for the price.
        assert split._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 7
        assert split.count() == 1


def test_fingerprints_of_incoming_lines_are_not_shuffled(spark, tmp_path):
    listing = spark.createDataFrame(
        [("a.csv", "s3a://lake/landing/a.csv", HEADER, dt.datetime(2024, 3, 1))],
        "file_name string, landing_path string, header_line string, landed_at timestamp",
    )
    lines = spark.createDataFrame([("1", "2", "3", "4", "2.5", "2024-01-05", None, "a.csv")], ", ".join(f"{c} string" for c in [*STANDARD_COLUMNS, "extra_field", "file_name"]))
    source = stored_incoming(listing, lines, f"{tmp_path}/incoming")
    runs = spark.createDataFrame([(1, 1, "a.csv", dt.datetime(2024, 3, 2))], APPLICATION_SCHEMA)
    fact, _ = apply_block(spark.createDataFrame([], FACT_SCHEMA), source, runs)
    plan = fact._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Aggregate" in line and "sys_hash" in line]
    assert fact.where(fact["sys_hash"] == row_hash(*HASHED_COLUMNS)).count() == 1
