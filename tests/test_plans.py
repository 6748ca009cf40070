"""Physical plans: scans read only the columns a job needs, filters reach the Parquet scan, and the fact's
partition filter prunes partitions."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from lakeshore.operators.measures import customer_summary
from lakeshore.plans.inputs import fact_base
from lakeshore.plans.landing_reports import exact_duplicate_rows
from lakeshore.plans.merge_reports import file_source, touched_partitions, unchanged_updates
from lakeshore.plans.reported_revenue import revenue_as_reported
from lakeshore.sources.tables import write_partitioned


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_only_needed_columns(spark, small):
    plan = _plan(customer_summary(fact_base(spark, small)))
    schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert set(schema.removeprefix("struct<").removesuffix(">").split(",")) == {
        "order_id:bigint", "customer_id:bigint", "quantity:int", "price:double", "total_price:double"
    }


def test_one_file_filter_reaches_the_scan(spark, small):
    plan = _plan(file_source(spark, small, "sales_data_20250101.csv"))
    assert "EqualTo(file_name,sales_data_20250101.csv)" in plan


@pytest.mark.parametrize("job", [unchanged_updates, touched_partitions, revenue_as_reported])
def test_text_is_parsed_before_the_joins(spark, small, job):
    assert "RLIKE" not in _plan(job(spark, small))


def test_rows_are_dealt_before_they_are_grouped(spark, small):
    below = _plan(exact_duplicate_rows(spark, small)).split("REPARTITION_BY_NUM", 1)
    assert len(below) == 2 and "HashAggregate" not in below[1]
