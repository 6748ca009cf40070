"""Audits of the raw landing lines: how they type, what fails, what repeats, how late they arrive.

Every job reads the whole landing table and types it with the silver layer's lenient rules (fields by
position). All of them are scans followed by one aggregation on their reporting key, so each is one shuffle with
map-side partial aggregation; a file or customer holding a third of the lines costs one partial row per input
partition, not one oversized task.

Each job has a DuckDB statement beside it that states the same result over the same tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.derive import month_of, year_of
from lakeshore.functions.parsing import clean_date_text, lenient_date, lenient_double, lenient_int, lenient_long
from lakeshore.operators.measures import customer_summary
from lakeshore.operators.merge import has_full_key
from lakeshore.operators.quality import REASON_ORDER, bad_rows, good_rows, with_reason
from lakeshore.operators.transforms import dealt_by
from lakeshore.plans.inputs import landing_files, landing_sales, typed_landing
from lakeshore.schemas import FACT_KEY, STANDARD_COLUMNS
from lakeshore.session import fresh_folder

# ---------------------------------------------------------------------------------------------------------------
# DuckDB forms of the lenient typing rules, shared by the statements below.

_TRIM = r"regexp_replace({x}, '^[\x00-\x20\x7F]+|[\x00-\x20\x7F]+$', '', 'g')"


def _sql_int(x: str, target: str) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]*(\\.[0-9]*)?') AND {t} NOT IN ('', '+', '-') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
        f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
        f"ELSE regexp_extract({t}, '^[+-]?([0-9]*)', 1) END AS {target}) END"
    )


def _sql_double(x: str) -> str:
    t = _TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN 'NaN'::DOUBLE "
        f"WHEN {t} = '-Infinity' THEN '-Infinity'::DOUBLE "
        f"WHEN regexp_full_match({t}, '[+]?Infinity') THEN 'Infinity'::DOUBLE END"
    )


def _sql_clean_date(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9-]', '', 'g')"


def _sql_date(x: str) -> str:
    c = _sql_clean_date(x)
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}})?)?') THEN TRY_CAST("
        f"split_part({c}, '-', 1) || '-' || lpad(coalesce(nullif(split_part({c}, '-', 2), ''), '1'), 2, '0') || '-' "
        f"|| lpad(coalesce(nullif(split_part({c}, '-', 3), ''), '1'), 2, '0') AS DATE) END"
    )


def _sql_text(x: str) -> str:
    # Numbers printed the way the JVM prints them (within the plain-decimal range).
    return (
        f"CASE WHEN isnan({x}) THEN 'NaN' WHEN isinf({x}) AND {x} > 0 THEN 'Infinity' "
        f"WHEN isinf({x}) THEN '-Infinity' ELSE CAST({x} AS VARCHAR) END"
    )


def typed_lines_sql(source: str, carried: list[str]) -> str:
    """DuckDB form of the typing rules over a relation with the six raw fields, carrying some columns first."""
    keep = "".join(f"{c}, " for c in carried)
    return f"""
SELECT {keep}order_id, customer_id, product_id, quantity, price, total_price, order_date,
       sha256(concat_ws(',', order_id, customer_id, product_id, quantity, {_sql_text('price')},
                        {_sql_text('total_price')}, order_date)) AS sys_hash
FROM (
  SELECT *, round(quantity * price, 2) + 0.0 AS total_price
  FROM (
    SELECT {keep}
           {_sql_int('order_id', 'BIGINT')} AS order_id,
           {_sql_int('customer_id', 'BIGINT')} AS customer_id,
           {_sql_int('product_id', 'BIGINT')} AS product_id,
           {_sql_int('quantity', 'INTEGER')} AS quantity,
           {_sql_double('price')} AS price,
           {_sql_date('order_date')} AS order_date
    FROM {source}
  )
)
"""


# The typed landing lines: file_name, the typed business columns, the line total and the row fingerprint.
TYPED_LANDING_SQL = typed_lines_sql("landing_sales", ["file_name"])

TYPE_LANDING_ROWS_SQL = TYPED_LANDING_SQL

ROW_HASH_SQL = TYPED_LANDING_SQL

# ---------------------------------------------------------------------------------------------------------------


def type_landing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landing line typed by the lenient silver rules, repeats kept, never failing on a bad value."""
    return typed_landing(spark, source_dir)


def row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every typed landing line with its SHA-256 fingerprint of the business values (lineage not hashed)."""
    return typed_landing(spark, source_dir).select(
        "file_name", "order_id", "customer_id", "product_id", "quantity", "price", "total_price", "order_date",
        "sys_hash",
    )


def line_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line total of every distinct typed (quantity, price) pair, with how many lines carry it."""
    typed = typed_landing(spark, source_dir)
    pairs = typed.groupBy("quantity", "price").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.select(
        "quantity", "price", F.round(F.col("quantity").cast("double") * F.col("price"), 2).alias("total_price"),
        "rows",
    )


LINE_TOTAL_SQL = f"""
SELECT quantity, price, round(quantity * price, 2) + 0.0 AS total_price, count(*) AS rows
FROM ({TYPED_LANDING_SQL}) GROUP BY quantity, price
"""


def partition_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The Year and Month partition values of every distinct typed order date, with its line count."""
    dates = typed_landing(spark, source_dir).groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"))
    return dates.select("order_date", year_of("order_date").alias("Year"), month_of("order_date").alias("Month"), "rows")


PARTITION_COLUMNS_SQL = f"""
SELECT order_date, strftime(order_date, '%Y') AS "Year", strftime(order_date, '%m') AS "Month", count(*) AS rows
FROM ({TYPED_LANDING_SQL}) GROUP BY order_date
"""

_INTEGER_FIELDS = ["order_id", "customer_id", "product_id", "quantity"]


def lenient_integer_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every distinct raw id and quantity text parses under the lenient integer rule."""
    lines = landing_sales(spark, source_dir).select(*_INTEGER_FIELDS)
    melted = lines.unpivot([], _INTEGER_FIELDS, "field", "raw").where(F.col("raw").isNotNull())
    counted = melted.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows"))
    value = F.when(F.col("field") == "quantity", lenient_int("raw").cast("bigint")).otherwise(lenient_long("raw"))
    return counted.select("field", "raw", value.alias("value"), "rows")


LENIENT_INTEGER_PARSE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, {f} AS raw, CAST({_sql_int(f, 'INTEGER' if f == 'quantity' else 'BIGINT')} AS BIGINT) "
    f"AS value, count(*) AS rows FROM landing_sales WHERE {f} IS NOT NULL GROUP BY {f}"
    for f in _INTEGER_FIELDS
)


def lenient_double_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every distinct raw price text parses under the lenient double rule (NaN and infinities are values)."""
    prices = landing_sales(spark, source_dir).where(F.col("price").isNotNull())
    counted = prices.groupBy(F.col("price").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", lenient_double("raw").alias("value"), "rows")


LENIENT_DOUBLE_PARSE_SQL = f"""
SELECT price AS raw, {_sql_double('price')} AS value, count(*) AS rows
FROM landing_sales WHERE price IS NOT NULL GROUP BY price
"""


def date_clean_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every distinct raw order date is cleaned and parsed, with its line count."""
    dates = landing_sales(spark, source_dir).where(F.col("order_date").isNotNull())
    counted = dates.groupBy(F.col("order_date").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", clean_date_text("raw").alias("cleaned"), lenient_date("raw").alias("value"), "rows")


DATE_CLEAN_PARSE_SQL = f"""
SELECT order_date AS raw, {_sql_clean_date('order_date')} AS cleaned, {_sql_date('order_date')} AS value,
       count(*) AS rows
FROM landing_sales WHERE order_date IS NOT NULL GROUP BY order_date
"""

# Readable date forms that the cleaning rule loses: year/month/day with slashes, day-month-year, and an ISO date
# followed by a time of day.
_SLASHED = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
_DAY_FIRST = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_WITH_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _ymd(text, pattern: str, y: int, m: int, d: int):
    parts = [F.regexp_extract(text, pattern, i) for i in (y, m, d)]
    return F.when(text.rlike(pattern), F.concat_ws("-", *parts).try_cast("date"))


def date_lost_by_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order dates that hold a readable date but type to NULL under the cleaning rule."""
    dates = landing_sales(spark, source_dir).where(F.col("order_date").isNotNull() & lenient_date("order_date").isNull())
    counted = dates.groupBy(F.col("order_date").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    core = F.regexp_replace("raw", r"^[ ;]+|[ ;]+$", "")
    readable = F.coalesce(_ymd(core, _SLASHED, 1, 2, 3), _ymd(core, _DAY_FIRST, 3, 2, 1), _ymd(core, _WITH_TIME, 1, 2, 3))
    return counted.select("raw", readable.alias("readable_date"), "rows").where(F.col("readable_date").isNotNull())


def _sql_ymd(core: str, pattern: str, y: int, m: int, d: int) -> str:
    return (
        f"CASE WHEN regexp_full_match({core}, '{pattern[1:-1]}') THEN TRY_CAST("
        f"regexp_extract({core}, '{pattern}', {y}) || '-' || lpad(regexp_extract({core}, '{pattern}', {m}), 2, '0') "
        f"|| '-' || lpad(regexp_extract({core}, '{pattern}', {d}), 2, '0') AS DATE) END"
    )


_SQL_CORE = "regexp_replace(order_date, '^[ ;]+|[ ;]+$', '', 'g')"

DATE_LOST_BY_CLEANING_SQL = f"""
SELECT raw, readable_date, rows FROM (
  SELECT order_date AS raw,
         coalesce({_sql_ymd(_SQL_CORE, _SLASHED, 1, 2, 3)}, {_sql_ymd(_SQL_CORE, _DAY_FIRST, 3, 2, 1)},
                  {_sql_ymd(_SQL_CORE, _WITH_TIME, 1, 2, 3)}) AS readable_date,
         count(*) AS rows
  FROM landing_sales
  WHERE order_date IS NOT NULL AND ({_sql_date('order_date')}) IS NULL
  GROUP BY order_date
) WHERE readable_date IS NOT NULL
"""

# File names that carry their batch day: sales_data_yyyyMMdd.csv or sales_data_yyyyMMdd_resend.csv.
_DATED_FILE = r"^sales_data_([0-9]{8})(_resend)?\.csv$"


def late_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between each line's order date and the day in its file's name, counted per file and lateness."""
    typed = typed_landing(spark, source_dir).where(F.col("order_date").isNotNull() & F.col("file_name").rlike(_DATED_FILE))
    file_date = F.try_to_date(F.regexp_extract("file_name", _DATED_FILE, 1), "yyyyMMdd")
    late = typed.select("file_name", F.datediff(file_date, F.col("order_date")).alias("lateness_days"))
    return late.where(F.col("lateness_days").isNotNull()).groupBy("file_name", "lateness_days").agg(
        F.count(F.lit(1)).alias("rows")
    )


LATE_ROWS_REPORT_SQL = f"""
SELECT file_name, CAST(date_diff('day', order_date, file_date) AS INTEGER) AS lateness_days, count(*) AS rows
FROM (SELECT *, TRY_CAST(strptime(regexp_extract(file_name, '{_DATED_FILE}', 1), '%Y%m%d') AS DATE) AS file_date
      FROM ({TYPED_LANDING_SQL}) WHERE order_date IS NOT NULL AND regexp_full_match(file_name, '{_DATED_FILE[1:-1]}'))
WHERE file_date IS NOT NULL
GROUP BY ALL
"""


def _failed(raw: str, typed_col) -> F.Column:
    return F.col(raw).isNotNull() & typed_col.isNull()


def cast_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file and field: raw values present, and how many of them the lenient typing turns into NULL.

    Lines are counted per file in one aggregation, then every listed file gets its six rows (zeros included) by a
    join with the listing, which is one row per file.
    """
    lines = landing_sales(spark, source_dir)
    parsers = {
        "order_id": lenient_long, "customer_id": lenient_long, "product_id": lenient_long,
        "quantity": lenient_int, "price": lenient_double, "order_date": lenient_date,
    }
    aggs = []
    for field in STANDARD_COLUMNS:
        aggs.append(F.count(field).alias(f"present_{field}"))
        aggs.append(F.count(F.when(_failed(field, parsers[field](field)), 1)).alias(f"failed_{field}"))
    per_file = lines.groupBy("file_name").agg(*aggs)
    listed = landing_files(spark, source_dir).select("file_name").join(per_file, "file_name", "left")
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(field).alias("field"),
                    F.coalesce(F.col(f"present_{field}"), F.lit(0)).cast("bigint").alias("present"),
                    F.coalesce(F.col(f"failed_{field}"), F.lit(0)).cast("bigint").alias("failed"),
                )
                for field in STANDARD_COLUMNS
            ]
        )
    )
    return listed.select("file_name", rows.alias("r")).select("file_name", "r.field", "r.present", "r.failed")


def _sql_failure(field: str) -> str:
    x = f"s.{field}"
    parser = {
        "quantity": _sql_int(x, "INTEGER"), "price": _sql_double(x), "order_date": _sql_date(x),
    }.get(field, _sql_int(x, "BIGINT"))
    return (
        f"SELECT f.file_name, '{field}' AS field, count({x}) AS present, "
        f"count(*) FILTER (WHERE {x} IS NOT NULL AND ({parser}) IS NULL) AS failed "
        f"FROM landing_files f LEFT JOIN landing_sales s ON s.file_name = f.file_name GROUP BY f.file_name"
    )


CAST_FAILURE_REPORT_SQL = "\nUNION ALL\n".join(_sql_failure(f) for f in STANDARD_COLUMNS)


def daily_batch_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation per landing file: lines, fully keyed lines, quantity, revenue and distinct orders."""
    typed = typed_landing(spark, source_dir)
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(has_full_key(), 1)).alias("keyed_lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("total_price").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    listed = landing_files(spark, source_dir).select("file_name").join(per_file, "file_name", "left")
    return listed.select(
        "file_name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("keyed_lines", F.lit(0)).cast("bigint").alias("keyed_lines"),
        "total_quantity",
        "revenue",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )


DAILY_BATCH_TOTALS_SQL = f"""
SELECT f.file_name, count(t.file_name) AS lines,
       count(*) FILTER (WHERE t.order_id IS NOT NULL AND t.customer_id IS NOT NULL AND t.product_id IS NOT NULL)
         AS keyed_lines,
       CAST(sum(t.quantity) AS BIGINT) AS total_quantity, sum(t.total_price) AS revenue,
       count(DISTINCT t.order_id) AS orders
FROM landing_files f LEFT JOIN ({TYPED_LANDING_SQL}) t ON t.file_name = f.file_name
GROUP BY f.file_name
"""


def null_key_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file, the lines whose key has a NULL part after typing (every load inserts them again)."""
    typed = typed_landing(spark, source_dir).where(~has_full_key())
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("order_id").isNull(), 1)).alias("null_order"),
        F.count(F.when(F.col("customer_id").isNull(), 1)).alias("null_customer"),
        F.count(F.when(F.col("product_id").isNull(), 1)).alias("null_product"),
    )


NULL_KEY_ROWS_SQL = f"""
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS null_order,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product
FROM ({TYPED_LANDING_SQL})
WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
GROUP BY file_name
"""


def duplicate_keys_in_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that one landing file holds more than once, with how many distinct value triples they carry.

    Counted in two aggregations (per key and value triple, then per key) rather than with a distinct aggregate.
    """
    typed = typed_landing(spark, source_dir).where(has_full_key())
    per_value = typed.groupBy("file_name", *FACT_KEY, "quantity", "price", "order_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_key = per_value.groupBy("file_name", *FACT_KEY).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_values")
    )
    return per_key.where("rows >= 2")


DUPLICATE_KEYS_IN_BATCH_SQL = f"""
SELECT file_name, order_id, customer_id, product_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_values
FROM (SELECT file_name, order_id, customer_id, product_id, quantity, price, order_date, count(*) AS n
      FROM ({TYPED_LANDING_SQL})
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY ALL)
GROUP BY file_name, order_id, customer_id, product_id
HAVING sum(n) >= 2
"""

_RAW_COLUMNS = ["file_name", *STANDARD_COLUMNS, "extra_field"]


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines repeated verbatim (all eight columns, exact text) within a landing file, with their copy count.

    Few lines repeat, so counting them where they are read would only fill memory with most of the table. They are dealt by
    their text first; copies lie within one file, so they fit in a task."""
    lines = dealt_by(landing_sales(spark, source_dir), *_RAW_COLUMNS)
    return lines.groupBy(*_RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(_RAW_COLUMNS)}, count(*) AS copies FROM landing_sales GROUP BY ALL HAVING count(*) >= 2
"""


def cross_batch_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys sent in two or more landing files: how many files, the first and last by landing time, and whether
    their quantity, price or date differ between copies."""
    typed = typed_landing(spark, source_dir).where(has_full_key())
    listing = landing_files(spark, source_dir).select("file_name", "landed_at")
    per_value = typed.groupBy("file_name", *FACT_KEY, "quantity", "price", "order_date").agg(F.count(F.lit(1)).alias("n"))
    with_time = per_value.join(listing, "file_name", "left")
    arrival = F.struct("landed_at", "file_name")
    values = F.struct("quantity", "price", "order_date")
    per_key = with_time.groupBy(*FACT_KEY).agg(
        F.count_distinct("file_name").alias("files"),
        F.min(arrival).getField("file_name").alias("first_file"),
        F.max(arrival).getField("file_name").alias("last_file"),
        # All copies agree exactly when the smallest and largest value triple are the same (NULLs compare equal).
        F.min(values).alias("_low"),
        F.max(values).alias("_high"),
    )
    return per_key.where("files >= 2").select(
        *FACT_KEY, "files", "first_file", "last_file", (~F.col("_low").eqNullSafe(F.col("_high"))).alias("changed")
    )


CROSS_BATCH_RESENDS_SQL = f"""
WITH typed AS (
  SELECT t.*, f.landed_at FROM ({TYPED_LANDING_SQL}) t LEFT JOIN landing_files f ON f.file_name = t.file_name
  WHERE t.order_id IS NOT NULL AND t.customer_id IS NOT NULL AND t.product_id IS NOT NULL
), per_key AS (
  SELECT order_id, customer_id, product_id, count(DISTINCT file_name) AS files,
         arg_min(file_name, (landed_at, file_name)) AS first_file,
         arg_max(file_name, (landed_at, file_name)) AS last_file
  FROM typed GROUP BY ALL
), per_value AS (
  SELECT order_id, customer_id, product_id, count(*) AS n_values
  FROM (SELECT DISTINCT order_id, customer_id, product_id, quantity, price, order_date FROM typed)
  GROUP BY ALL
)
SELECT k.order_id, k.customer_id, k.product_id, k.files, k.first_file, k.last_file, v.n_values > 1 AS changed
FROM per_key k JOIN per_value v USING (order_id, customer_id, product_id)
WHERE k.files >= 2
"""


def customer_summary_from_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven customer measures straight from every typed landing line, with no merge and no write."""
    return customer_summary(typed_landing(spark, source_dir))


def quarantine_bad_rows(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Split every landing line into a clean typed table and a quarantine table of lines with an unparseable value
    or a missing key part (with the first failing field as the reason); returns the quarantine as stored.

    The reason is a function of the line alone, so the two writes split the lines exactly: each line lands in one
    table, and neither write needs a stored copy of the checked lines."""
    location = location or fresh_folder(spark, "quarantine")
    checked = with_reason(landing_sales(spark, source_dir))
    good_rows(checked).write.parquet(f"{location}/clean")
    bad_rows(checked).write.parquet(f"{location}/quarantine")
    return spark.read.parquet(f"{location}/quarantine")


def _sql_bad(field: str) -> str:
    typed = {"quantity": _sql_int(field, "INTEGER"), "price": _sql_double(field), "order_date": _sql_date(field)}.get(
        field, _sql_int(field, "BIGINT")
    )
    if field in ("quantity", "price"):
        return f"({field} IS NOT NULL AND ({typed}) IS NULL)"
    return f"(({typed}) IS NULL)"


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT file_name, order_id, customer_id, product_id, quantity, price, order_date,
         CASE {' '.join(f"WHEN {_sql_bad(f)} THEN '{f}'" for f in REASON_ORDER)} END AS reason
  FROM landing_sales
) WHERE reason IS NOT NULL
"""


CUSTOMER_SUMMARY_FROM_LANDING_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS total_orders, avg(price) AS avg_price,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_price) AS revenue,
       sum(quantity) / nullif(count(DISTINCT order_id), 0) AS avg_items_per_order,
       avg(total_price) AS avg_price_per_order, avg(total_price / nullif(quantity, 0)) AS avg_price_per_product
FROM ({TYPED_LANDING_SQL}) GROUP BY customer_id
"""


def landing_file_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file: data lines, characters of raw field text, and the file's share of all landing lines — to
    spot hot files and size partitions before a load. Files with no lines appear with zeros."""
    lines = landing_sales(spark, source_dir)
    text = sum((F.coalesce(F.length(c), F.lit(0)) for c in [*STANDARD_COLUMNS, "extra_field"]), F.lit(0))
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.sum(text).alias("chars"))
    total = lines.count()
    listed = landing_files(spark, source_dir).select("file_name").join(per_file, "file_name", "left")
    return listed.select(
        "file_name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("chars", F.lit(0)).cast("bigint").alias("chars"),
        F.try_divide(F.coalesce("lines", F.lit(0)), F.lit(total)).alias("share_of_lines"),
    )


LANDING_FILE_SIZES_SQL = """
SELECT f.file_name, count(s.file_name) AS lines,
       CAST(coalesce(sum(coalesce(length(s.order_id), 0) + coalesce(length(s.customer_id), 0)
           + coalesce(length(s.product_id), 0) + coalesce(length(s.quantity), 0) + coalesce(length(s.price), 0)
           + coalesce(length(s.order_date), 0) + coalesce(length(s.extra_field), 0)), 0) AS BIGINT) AS chars,
       count(s.file_name) / (SELECT count(*) FROM landing_sales) AS share_of_lines
FROM landing_files f LEFT JOIN landing_sales s ON s.file_name = f.file_name
GROUP BY f.file_name
"""
