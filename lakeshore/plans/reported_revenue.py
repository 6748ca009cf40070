"""Revenue of every order month as it was known at the end of each later month.

Late and corrected lines keep changing months that were closed. Instead of loading the files again for every report month,
each row is given the months in which it was part of the fact: from the month its file landed in until the month of the next
file that holds its key. Rows with the same months are summed before they are spread over the months.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.derive import utc_date
from lakeshore.operators.merge import keyed, unkeyed
from lakeshore.plans.inputs import fact_base, landing_files, landing_sales
from lakeshore.plans.key_history import arrival_order
from lakeshore.plans.merge_reports import INCOMING_SQL, incoming, parsed_once
from lakeshore.schemas import FACT_COLUMNS, FACT_KEY


def known_rows(stored: DataFrame, source: DataFrame, listing: DataFrame) -> DataFrame:
    """Every row that the fact had at the end of some month: ``order_date``, ``total_price``, the month ``since`` which it was
    known, and the month ``until`` which it stayed (exclusive; NULL if it is still there). Months are first days; a stored row
    is known since before the first file, which is NULL.

    Of the files that hold a key, the fact keeps the rows of the latest; rows without a full key all stay."""
    landed = arrival_order(listing).select("file_name", "arrival", F.trunc(utc_date("landed_at"), "month").alias("since"))
    columns = [*FACT_KEY, "order_date", "total_price", "arrival", "since"]
    before = stored.withColumns({"arrival": F.lit(0), "since": F.lit(None).cast("date")}).select(*columns)
    rows = before.unionByName(source.join(landed, "file_name").select(*columns))
    # Seen from the last file, the next month is the smallest so far: a running minimum, whatever the number of rows.
    later = Window.partitionBy(*FACT_KEY).orderBy(F.desc("arrival")).rangeBetween(Window.unboundedPreceding, -1)
    replaced = keyed(rows).withColumn("until", F.min("since").over(later))
    kept = unkeyed(rows).withColumn("until", F.lit(None).cast("date"))
    return replaced.unionByName(kept).select("order_date", "total_price", "since", "until")


def revenue_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue of each order month at the end of each report month, and the change since the report before.

    The report months are those in which files landed, from the first to the last. The stored partition of a row doesn't
    matter, only its order date; rows without one form a month of their own (NULL). Values that aren't finite are skipped."""
    listing = landing_files(spark, source_dir)
    source = parsed_once(incoming(listing, landing_sales(spark, source_dir)), ["file_name", *FACT_KEY, "order_date", "total_price"])
    rows = known_rows(fact_base(spark, source_dir), source, listing)
    amount = F.when(F.abs("total_price") < math.inf, F.col("total_price"))
    sums = rows.groupBy(F.trunc("order_date", "month").alias("order_month"), "since", "until").agg(
        F.count("*").alias("lines"), F.sum(amount).alias("revenue")
    )
    month = F.trunc(utc_date("landed_at"), "month")
    first, last = (F.lit(day).cast("date") for day in listing.agg(F.min(month), F.max(month)).first())
    start, end = F.coalesce("since", first), F.coalesce(F.add_months("until", -1), last)
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    reports = sums.withColumn("report_month", F.explode(months)).groupBy("report_month", "order_month").agg(
        F.sum("lines").alias("lines"), F.round(F.sum("revenue"), 2).alias("revenue")
    )
    by_month = Window.partitionBy("order_month").orderBy("report_month")
    last_report = F.lag("report_month").over(by_month) == F.add_months("report_month", -1)
    change = F.when(last_report, F.round(F.col("revenue") - F.lag("revenue").over(by_month), 2))
    return reports.select("report_month", "order_month", "lines", "revenue", change.alias("change"))


_KEY_SQL = ", ".join(FACT_KEY)
_FULL_KEY_SQL = " AND ".join(f"{k} IS NOT NULL" for k in FACT_KEY)

REVENUE_AS_REPORTED_SQL = f"""
WITH files AS (SELECT file_name, landed_at AT TIME ZONE 'UTC' AS landed FROM landing_files),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(landed)), date_trunc('month', max(landed)), INTERVAL 1 MONTH)) AS DATE) AS report_month
  FROM files),
source AS (SELECT i.*, landed FROM ({INCOMING_SQL}) i JOIN files USING (file_name)),
ranked AS (
  SELECT report_month, s.*, rank() OVER (PARTITION BY report_month, {_KEY_SQL} ORDER BY landed DESC, file_name DESC) AS r
  FROM months JOIN source s ON landed < report_month + INTERVAL 1 MONTH),
fact AS (
  SELECT report_month, order_date, total_price FROM ranked WHERE r = 1 OR NOT ({_FULL_KEY_SQL})
  UNION ALL SELECT report_month, order_date, total_price FROM months CROSS JOIN fact_sales_base b
  WHERE NOT EXISTS (SELECT 1 FROM source s WHERE landed < report_month + INTERVAL 1 MONTH AND {' AND '.join(f's.{k} = b.{k}' for k in FACT_KEY)})),
reports AS (
  SELECT report_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS lines,
         round(sum(total_price) FILTER (WHERE isfinite(total_price)), 2) AS revenue
  FROM fact GROUP BY ALL)
SELECT n.*, round(n.revenue - b.revenue, 2) AS change
FROM reports n LEFT JOIN reports b
  ON b.report_month = n.report_month - INTERVAL 1 MONTH AND b.order_month IS NOT DISTINCT FROM n.order_month
"""
