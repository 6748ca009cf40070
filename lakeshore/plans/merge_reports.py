"""What each landing file would do to the stored fact if it were upserted alone: pairs, inserts, updates,
cardinality failures, touched partitions and no-op updates.

Every file is analysed at once, as one set-based job: the typed incoming rows of all accepted files carry their
file name, and are matched with the fact on the three-part key. Counts are taken per (file, key) and per key on
each side before the sides meet, so the jobs that only count never build the (target, source) pairs; only
``merge_match`` and ``merge_update``, whose output is the pairs, do.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.headers import fields_by_header, file_layouts
from lakeshore.operators.merge import ambiguous_keys, has_full_key, inserts, keyed, unkeyed, updates
from lakeshore.operators.transforms import TYPED_COLUMNS, type_sales, with_total_and_hash, with_update_marker, with_year_month
from lakeshore.plans.inputs import fact_base, landing_files, landing_sales
from lakeshore.plans.landing_reports import typed_lines_sql
from lakeshore.schemas import FACT_COLUMNS, FACT_KEY, PARTITION_COLUMNS, STANDARD_COLUMNS
from lakeshore.session import fresh_folder
from lakeshore.sources.tables import overwrite, read_table

#: Newest files that are tried one at a time before all are analysed.
TRIED_FILES = 5


class NoLoadableFileError(ValueError):
    """Every landing file holds several rows for one stored row, so none can be upserted."""


def incoming(
    listing: DataFrame, lines: DataFrame, load_time: Column | None = None, layouts: DataFrame | None = None
) -> DataFrame:
    """The upsert source of every file the bronze and silver loads accept: its lines typed by the silver rules,
    with lineage (``load_time`` per file, default its landing time; the file's URI), partition values and an empty
    update marker. Columns: file_name, then the fact's columns. ``layouts`` tells where a file's fields are (default: as
    the loads find them)."""
    picked = fields_by_header(lines, file_layouts(listing) if layouts is None else layouts)
    at = load_time if load_time is not None else F.col("landed_at")
    typed = type_sales(picked, keep_before=["file_name"], keep_after=["landing_path", "landed_at"]).select(
        "file_name",
        *TYPED_COLUMNS,
        at.cast("timestamp").alias("sys_imported_at"),
        F.col("landing_path").alias("sys_imported_from"),
    )
    return with_update_marker(with_year_month(typed)).select("file_name", *FACT_COLUMNS)


def all_incoming(spark: SparkSession, source_dir: str) -> DataFrame:
    return incoming(landing_files(spark, source_dir), landing_sales(spark, source_dir))


def parsed_once(source: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of typed rows, stored in a new folder and read from there.

    Spark moves a filter or join on a typed value below the typing, and then parses the text again for each of them. Jobs that
    use the values more than once read numbers instead."""
    rows, path = source.select(*columns), fresh_folder(source.sparkSession, "parsed-lines")
    overwrite(rows, path)
    return read_table(source.sparkSession, path, rows.schema)


def _source_key_counts(source: DataFrame) -> DataFrame:
    return keyed(source).groupBy("file_name", *FACT_KEY).agg(F.count(F.lit(1)).alias("source_rows"))


def _target_key_counts(fact: DataFrame) -> DataFrame:
    return keyed(fact).groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("target_rows"))


def merge_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (stored row, incoming row) pair on equal non-NULL keys, for every accepted landing file."""
    source = keyed(all_incoming(spark, source_dir)).select(
        "file_name", *FACT_KEY, F.col("quantity").alias("source_quantity"), F.col("order_date").alias("source_order_date")
    )
    target = keyed(fact_base(spark, source_dir)).select(
        *FACT_KEY, F.col("quantity").alias("target_quantity"), F.col("order_date").alias("target_order_date")
    )
    pairs = target.join(source, FACT_KEY, "inner")
    return pairs.select(
        "file_name", *FACT_KEY, "target_quantity", "source_quantity", "target_order_date", "source_order_date"
    )


def cardinality_violations(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Per file, the keys held by two or more incoming rows and at least one stored row."""
    repeated = _source_key_counts(source).where("source_rows > 1")
    return repeated.join(_target_key_counts(fact), FACT_KEY, "inner")


def merge_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file, the stored keys that several of its incoming rows would update (the upsert then fails)."""
    return cardinality_violations(all_incoming(spark, source_dir), fact_base(spark, source_dir)).select(
        "file_name", *FACT_KEY, "source_rows", "target_rows"
    )


def merge_plan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file merged alone: incoming rows, inserts, updated and untouched stored rows, and whether the
    merge fails. Files the bronze or silver load rejects fail with no counts."""
    listing = landing_files(spark, source_dir)
    fact = fact_base(spark, source_dir)
    source = incoming(listing, landing_sales(spark, source_dir))
    fact_rows = fact.count()
    hits = _source_key_counts(source).join(_target_key_counts(fact), FACT_KEY, "inner")
    per_file_hits = hits.groupBy("file_name").agg(
        F.sum("source_rows").alias("matched_source"),
        F.sum("target_rows").alias("updated"),
        F.max(F.col("source_rows") > 1).alias("fails"),
    )
    per_file_rows = source.groupBy("file_name").agg(F.count(F.lit(1)).alias("source_rows"))
    layouts = file_layouts(listing).select("file_name", "silver_ok")
    joined = layouts.join(per_file_rows, "file_name", "left").join(per_file_hits, "file_name", "left")
    ok = F.col("silver_ok")
    rows = F.coalesce("source_rows", F.lit(0))
    matched = F.coalesce("matched_source", F.lit(0))
    updated = F.coalesce("updated", F.lit(0))
    return joined.select(
        "file_name",
        F.when(ok, rows).cast("bigint").alias("source_rows"),
        F.when(ok, rows - matched).cast("bigint").alias("inserted"),
        F.when(ok, updated).cast("bigint").alias("updated"),
        F.when(ok, F.lit(fact_rows) - updated).cast("bigint").alias("untouched"),
        F.when(ok, F.coalesce("fails", F.lit(False))).otherwise(F.lit(True)).alias("fails"),
    )


def touched_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file, the (Year, Month) partitions its upsert rewrites: stored partitions of matched rows and
    the partitions of inserted rows (NULL Year and Month form one partition)."""
    source = parsed_once(all_incoming(spark, source_dir), ["file_name", *FACT_KEY, *PARTITION_COLUMNS])
    places = keyed(fact_base(spark, source_dir)).select(*FACT_KEY, F.struct(*PARTITION_COLUMNS).alias("stored")).distinct()
    # One pass finds both: a matched row gives the stored partitions of its key, another one its own.
    part = F.coalesce("stored", F.struct(*PARTITION_COLUMNS))
    keyed_parts = keyed(source).join(places, FACT_KEY, "left").select("file_name", part.alias("part")).distinct()
    return keyed_parts.select("file_name", "part.*").unionByName(unkeyed(source).select("file_name", *PARTITION_COLUMNS)).distinct()


def unchanged_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing file with matches: (stored, incoming) pairs, and how many rewrite identical business values
    (equal fingerprints). Pairs are counted from the number of stored rows, never built.

    Few incoming rows match, so only those are fingerprinted."""
    source = keyed(parsed_once(all_incoming(spark, source_dir), ["file_name", *STANDARD_COLUMNS]))
    fact = keyed(fact_base(spark, source_dir))
    matched = with_total_and_hash(source.join(_target_key_counts(fact), FACT_KEY))
    alike = fact.groupBy(*FACT_KEY, "sys_hash").agg(F.count(F.lit(1)).alias("alike"))
    counts = matched.join(alike, [*FACT_KEY, "sys_hash"], "left").groupBy("file_name").agg(
        F.sum("target_rows").alias("matched_pairs"), F.coalesce(F.sum("alike"), F.lit(0)).cast("bigint").alias("unchanged_pairs")
    )
    return counts.withColumn("changed_pairs", F.col("matched_pairs") - F.col("unchanged_pairs"))


def loadable_files(spark: SparkSession, source_dir: str, twice: bool = False) -> DataFrame:
    """Landing files that load cleanly into the stored fact on their own: accepted by the bronze and silver loads
    and free of cardinality violations. With ``twice``, also files that can be loaded a second time on top of
    their first load (no key repeated within the file). Columns: file_name, landing_path, landed_at."""
    listing = landing_files(spark, source_dir)
    layouts = file_layouts(listing).where("silver_ok").select("file_name", "landing_path", "landed_at")
    source = incoming(listing, landing_sales(spark, source_dir))
    bad = cardinality_violations(source, fact_base(spark, source_dir)).select("file_name")
    if twice:
        bad = bad.unionByName(_source_key_counts(source).where("source_rows > 1").select("file_name"))
    return layouts.join(bad.distinct(), "file_name", "left_anti")


def latest_loadable_file(spark: SparkSession, source_dir: str, twice: bool = False):
    """The most recently landed file that loads cleanly (ties by name), as a Row (file_name, landing_path,
    landed_at), or None."""
    rows = loadable_files(spark, source_dir, twice).orderBy(F.col("landed_at").desc(), F.col("file_name").desc()).limit(1)
    found = rows.collect()
    return found[0] if found else None


def file_source(spark: SparkSession, source_dir: str, file_name: str, load_time: Column | None = None) -> DataFrame:
    """The upsert source of one landing file (silver rows with partition values), lineage stamped ``load_time``
    (default: the file's landing time)."""
    listing = landing_files(spark, source_dir).where(F.col("file_name") == file_name)
    lines = landing_sales(spark, source_dir).where(F.col("file_name") == file_name)
    return incoming(listing, lines, load_time).select(*FACT_COLUMNS)


def latest_standard_file(spark: SparkSession, source_dir: str) -> str:
    """The most recently landed file with exactly the six standard names in their order. Only reads the listing."""
    in_order = reduce(and_, [F.col(f"pos_{c}") == i for i, c in enumerate(STANDARD_COLUMNS, start=1)])
    layouts = file_layouts(landing_files(spark, source_dir)).where(in_order & (F.col("width") == len(STANDARD_COLUMNS)))
    found = layouts.orderBy(F.col("landed_at").desc(), F.col("file_name").desc()).select("file_name").first()
    if found is None:
        raise ValueError("no landing file has the six standard names")
    return found["file_name"]


def loads_cleanly(spark: SparkSession, source_dir: str, file_name: str) -> bool:
    """Whether no stored row is matched by several rows of the file. Reads that file's lines and the fact's keys."""
    return ambiguous_keys(fact_base(spark, source_dir), file_source(spark, source_dir, file_name)).isEmpty()


def default_file_name(spark: SparkSession, source_dir: str, twice: bool = False) -> str:
    """The most recently landed file that loads cleanly into the stored fact (with ``twice``: also a second time).

    The newest files are tried one at a time; only when none of them loads are all files analysed at once."""
    if not twice:
        accepted = file_layouts(landing_files(spark, source_dir)).where("silver_ok")
        newest = accepted.orderBy(F.col("landed_at").desc(), F.col("file_name").desc()).select("file_name").limit(TRIED_FILES)
        for row in newest.collect():
            if loads_cleanly(spark, source_dir, row["file_name"]):
                return row["file_name"]
    chosen = latest_loadable_file(spark, source_dir, twice)
    if chosen is None:
        raise NoLoadableFileError("no landing file loads cleanly into the stored fact")
    return chosen["file_name"]


def _stamp(load_time) -> Column | None:
    return None if load_time is None else F.lit(load_time).cast("timestamp")


def merge_insert(spark: SparkSession, source_dir: str, file_name: str | None = None, load_time=None) -> DataFrame:
    """The incoming rows of one file (default: the latest one with the standard names) that the upsert inserts: no stored
    match, or a NULL key part. Lineage is stamped with ``load_time`` (default: the file's landing time)."""
    name = file_name or latest_standard_file(spark, source_dir)
    source = file_source(spark, source_dir, name, _stamp(load_time))
    return inserts(fact_base(spark, source_dir), source).select(*FACT_COLUMNS)


def merge_update(spark: SparkSession, source_dir: str, file_name: str | None = None, load_time=None) -> DataFrame:
    """The new state of every stored row one file (default: the latest one with the standard names) updates, one row per
    (stored, incoming) pair, stamped with ``load_time`` (default: the file's landing time)."""
    name = file_name or latest_standard_file(spark, source_dir)
    source = file_source(spark, source_dir, name, _stamp(load_time))
    return updates(fact_base(spark, source_dir), source)


__all__ = [
    "all_incoming",
    "cardinality_violations",
    "has_full_key",
    "incoming",
    "latest_loadable_file",
    "loadable_files",
    "merge_cardinality",
    "merge_insert",
    "merge_match",
    "merge_plan_counts",
    "merge_update",
    "touched_partitions",
    "unchanged_updates",
]


# ---------------------------------------------------------------------------------------------------------------
# DuckDB statements of the same results, for testing.

_KEYS_SQL = " AND ".join(f"{{a}}.{k} = {{b}}.{k}" for k in FACT_KEY)
_FULL_KEY_SQL = " AND ".join(f"{k} IS NOT NULL" for k in FACT_KEY)


def _on(a: str, b: str) -> str:
    return _KEYS_SQL.format(a=a, b=b)


_LAYOUTS_SQL = """
SELECT file_name, landing_path, landed_at, len(names) AS width, len(list_distinct(names)) = len(names) AS bronze_ok,
       list_position(names, 'order_id') AS p1, list_position(names, 'customer_id') AS p2,
       list_position(names, 'product_id') AS p3, list_position(names, 'quantity') AS p4,
       list_position(names, 'price') AS p5, list_position(names, 'order_date') AS p6
FROM (SELECT *, list_transform(coalesce(string_split(header_line, ','), []),
                               lambda x: regexp_replace(x, '[ ,;{}()\\n\\t=]', '', 'g')) AS names
      FROM landing_files)
"""

_PICKED_SQL = f"""
SELECT s.file_name, l.landing_path, l.landed_at,
       {', '.join(f"list_extract([s.order_id, s.customer_id, s.product_id, s.quantity, s.price, s.order_date, s.extra_field], l.p{i + 1}) AS {c}" for i, c in enumerate(STANDARD_COLUMNS))}
FROM landing_sales s JOIN ({_LAYOUTS_SQL}) l ON l.file_name = s.file_name
WHERE l.bronze_ok AND {' AND '.join(f'l.p{i} IS NOT NULL' for i in range(1, 7))}
"""


def incoming_sql(load_time: str = "landed_at") -> str:
    """Typed incoming rows of every accepted file (file_name + the fact's columns), lineage stamped ``load_time``."""
    typed = typed_lines_sql(f"({_PICKED_SQL})", ["file_name", "landing_path", "landed_at"])
    return f"""
SELECT file_name, order_id, customer_id, product_id, quantity, price, total_price, order_date, sys_hash,
       CAST({load_time} AS TIMESTAMPTZ) AS sys_imported_at, landing_path AS sys_imported_from,
       strftime(order_date, '%Y') AS "Year", strftime(order_date, '%m') AS "Month",
       CAST(NULL AS TIMESTAMPTZ) AS sys_updated_at
FROM ({typed})
"""


INCOMING_SQL = incoming_sql()

FACT_COLS_SQL = ", ".join(f'"{c}"' for c in FACT_COLUMNS)

MERGE_MATCH_SQL = f"""
SELECT s.file_name, t.order_id, t.customer_id, t.product_id, t.quantity AS target_quantity,
       s.quantity AS source_quantity, t.order_date AS target_order_date, s.order_date AS source_order_date
FROM fact_sales_base t JOIN ({INCOMING_SQL}) s ON {_on('t', 's')}
"""

_VIOLATIONS_SQL = f"""
SELECT s.file_name, s.order_id, s.customer_id, s.product_id, s.n AS source_rows, t.n AS target_rows
FROM (SELECT file_name, order_id, customer_id, product_id, count(*) AS n FROM ({INCOMING_SQL})
      WHERE {_FULL_KEY_SQL} GROUP BY ALL HAVING count(*) > 1) s
JOIN (SELECT order_id, customer_id, product_id, count(*) AS n FROM fact_sales_base WHERE {_FULL_KEY_SQL} GROUP BY ALL) t
  ON {_on('s', 't')}
"""

MERGE_CARDINALITY_SQL = _VIOLATIONS_SQL

MERGE_PLAN_COUNTS_SQL = f"""
WITH inc AS ({INCOMING_SQL}),
src AS (SELECT file_name, order_id, customer_id, product_id, count(*) AS s FROM inc WHERE {_FULL_KEY_SQL} GROUP BY ALL),
tgt AS (SELECT order_id, customer_id, product_id, count(*) AS t FROM fact_sales_base WHERE {_FULL_KEY_SQL} GROUP BY ALL),
hits AS (SELECT file_name, sum(s) AS matched, sum(t) AS updated, bool_or(s > 1) AS fails
         FROM src JOIN tgt USING (order_id, customer_id, product_id) GROUP BY file_name),
rows AS (SELECT file_name, count(*) AS n FROM inc GROUP BY file_name),
lay AS ({_LAYOUTS_SQL})
SELECT l.file_name,
       CASE WHEN ok THEN coalesce(r.n, 0) END AS source_rows,
       CASE WHEN ok THEN coalesce(r.n, 0) - coalesce(h.matched, 0) END AS inserted,
       CASE WHEN ok THEN coalesce(h.updated, 0) END AS updated,
       CASE WHEN ok THEN (SELECT count(*) FROM fact_sales_base) - coalesce(h.updated, 0) END AS untouched,
       CASE WHEN ok THEN coalesce(h.fails, false) ELSE true END AS fails
FROM (SELECT *, bronze_ok AND p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL AND p4 IS NOT NULL
                AND p5 IS NOT NULL AND p6 IS NOT NULL AS ok FROM lay) l
LEFT JOIN rows r ON r.file_name = l.file_name LEFT JOIN hits h ON h.file_name = l.file_name
"""

TOUCHED_PARTITIONS_SQL = f"""
WITH inc AS ({INCOMING_SQL})
SELECT DISTINCT s.file_name, t."Year", t."Month" FROM fact_sales_base t JOIN inc s ON {_on('t', 's')}
UNION
SELECT DISTINCT s.file_name, s."Year", s."Month" FROM inc s
WHERE NOT EXISTS (SELECT 1 FROM fact_sales_base t WHERE {_on('t', 's')})
"""

UNCHANGED_UPDATES_SQL = f"""
SELECT s.file_name, count(*) AS matched_pairs, count(*) FILTER (WHERE s.sys_hash = t.sys_hash) AS unchanged_pairs,
       count(*) - count(*) FILTER (WHERE s.sys_hash = t.sys_hash) AS changed_pairs
FROM fact_sales_base t JOIN ({INCOMING_SQL}) s ON {_on('t', 's')}
GROUP BY s.file_name
"""


def loadable_sql(twice: bool = False) -> str:
    repeated = (
        f" UNION SELECT file_name FROM ({INCOMING_SQL}) WHERE {_FULL_KEY_SQL} "
        f"GROUP BY file_name, order_id, customer_id, product_id HAVING count(*) > 1"
        if twice
        else ""
    )
    return f"""
SELECT file_name, landing_path, landed_at FROM ({_LAYOUTS_SQL})
WHERE bronze_ok AND p1 IS NOT NULL AND p2 IS NOT NULL AND p3 IS NOT NULL AND p4 IS NOT NULL AND p5 IS NOT NULL
  AND p6 IS NOT NULL AND file_name NOT IN (SELECT file_name FROM ({_VIOLATIONS_SQL}){repeated})
"""


def chosen_file_sql(twice: bool = False) -> str:
    """The default file of the single-file jobs: the latest landed one that loads cleanly."""
    return f"SELECT file_name, landing_path, landed_at FROM ({loadable_sql(twice)}) ORDER BY landed_at DESC, file_name DESC LIMIT 1"


STANDARD_FILE_SQL = f"""
SELECT file_name, landing_path, landed_at FROM ({_LAYOUTS_SQL})
WHERE width = 6 AND p1 = 1 AND p2 = 2 AND p3 = 3 AND p4 = 4 AND p5 = 5 AND p6 = 6
ORDER BY landed_at DESC, file_name DESC LIMIT 1
"""


def file_source_sql(twice: bool = False, load_time: str = "landed_at", chosen: str | None = None) -> str:
    return f"""
SELECT {FACT_COLS_SQL} FROM ({incoming_sql(load_time)})
WHERE file_name = (SELECT file_name FROM ({chosen or chosen_file_sql(twice)}))
"""


MERGE_INSERT_SQL = f"""
SELECT s.* FROM ({file_source_sql(chosen=STANDARD_FILE_SQL)}) s
WHERE NOT EXISTS (SELECT 1 FROM fact_sales_base t WHERE {_on('t', 's')})
"""

_UPDATED = {"quantity", "price", "total_price", "order_date", "sys_hash"}


def upsert_sql(target: str, source: str, move_partitions: bool = False) -> str:
    """DuckDB form of the upsert of ``source`` rows into ``target`` rows (both relations with the fact's columns)."""
    moved = {"Year", "Month"} if move_partitions else set()

    def pick(c: str) -> str:
        if c in _UPDATED or c in moved:
            return f'CASE WHEN s.order_id IS NULL THEN t."{c}" ELSE s."{c}" END AS "{c}"'
        if c == "sys_updated_at":
            return 'CASE WHEN s.order_id IS NULL THEN t.sys_updated_at ELSE s.sys_imported_at END AS sys_updated_at'
        return f't."{c}"'

    return f"""
SELECT {', '.join(pick(c) for c in FACT_COLUMNS)}
FROM {target} t LEFT JOIN (SELECT * FROM {source} WHERE {_FULL_KEY_SQL}) s ON {_on('t', 's')}
UNION ALL
SELECT s.* FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {_on('t', 's')})
"""


MERGE_UPDATE_SQL = f"""
SELECT {', '.join(
    f's."{c}"' if c in _UPDATED else ('s.sys_imported_at AS sys_updated_at' if c == 'sys_updated_at' else f't."{c}"')
    for c in FACT_COLUMNS)}
FROM fact_sales_base t JOIN ({file_source_sql(chosen=STANDARD_FILE_SQL)}) s ON {_on('t', 's')}
"""
