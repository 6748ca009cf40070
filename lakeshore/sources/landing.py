"""The landing area: raw CSV files, one per daily batch, read as strings.

A landing file has a header line and comma-separated data lines. Reading never infers types: every field is a
string, an empty field is NULL, a short line is padded with NULLs and surplus fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions.derive import utc_date
from lakeshore.schemas import LANDING_FIELDS, LANDING_SCHEMA

# Default object name of a day's batch: ``sales_data_`` + the interval end as yyyyMMdd (UTC) + ``.csv``.
BATCH_FILE_PREFIX = "sales_data_"
BATCH_FILE_DATE_PATTERN = "yyyyMMdd"
BATCH_FILE_SUFFIX = ".csv"


def read_landing_csv(spark: SparkSession, path: str | list[str], sep: str = ",") -> DataFrame:
    """Read landing CSV with its header, every column a string, names as written in the header."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)


def read_quoted_csv(spark: SparkSession, path: str, names: list[str], multi_line: bool = True) -> DataFrame:
    """Read one landing file by position under the given names; its header line is skipped.

    A field with a comma, quote or line break is expected in quotes, its own quotes doubled, and reads back unchanged, with
    its padding. Line breaks in fields keep Spark from splitting the file; turn ``multi_line`` off for very large files
    that have none."""
    by_position = T.StructType([T.StructField(f"field_{i}", T.StringType()) for i in range(len(names))])
    reader = spark.read.schema(by_position).option("header", True).option("enforceSchema", True).option("multiLine", multi_line)
    rows = reader.option("quote", '"').option("escape", '"').csv(path)
    return rows.select(*[F.col(f"field_{i}").alias(name) for i, name in enumerate(names)])


def landing_location(root: str, file_name: str) -> str:
    """Where a landing file lives: ``<root>/<file name>``."""
    return f"{root.rstrip('/')}/{file_name}"


def batch_file_name(interval_end: Column) -> Column:
    """The default file of a run: ``sales_data_`` + the UTC day of the interval end as yyyyMMdd + ``.csv``."""
    day = F.date_format(utc_date(interval_end), BATCH_FILE_DATE_PATTERN)
    return F.concat(F.lit(BATCH_FILE_PREFIX), day, F.lit(BATCH_FILE_SUFFIX))


def resolved_file_name(conf_filename: Column, interval_end: Column) -> Column:
    """A run's file: a non-empty override wins (spaces count as given); otherwise the dated default name."""
    given = conf_filename.isNotNull() & (conf_filename != "")
    return F.when(given, conf_filename).otherwise(batch_file_name(interval_end))


def resolve_batch_path(root: str, interval_end_day: str, filename: str | None = None) -> str:
    """Driver-side form of the same rule for one run: the override if non-empty, else the dated name.

    ``interval_end_day`` is the UTC day of the run's interval end as ``yyyyMMdd``.
    """
    name = filename if filename else f"{BATCH_FILE_PREFIX}{interval_end_day}{BATCH_FILE_SUFFIX}"
    return landing_location(root, name)


def read_batch(spark: SparkSession, root: str, interval_end_day: str, filename: str | None = None) -> DataFrame:
    """Read one run's batch from the landing area, by override or by date."""
    return read_landing_csv(spark, resolve_batch_path(root, interval_end_day, filename))


def file_name_of_path(path: Column, root: str) -> Column:
    """The landing file name of a scanned path: its first path segment below the landing root, URL-decoded."""
    after_root = F.substring_index(path, _path_part(root) + "/", -1)
    return F.url_decode(F.substring_index(after_root, "/", 1))


def _path_part(root: str) -> str:
    # Scanned paths are URIs (file:/..., s3a://bucket/...); compare on the part after the scheme.
    text = root.rstrip("/")
    for scheme in ("file://", "file:"):
        if text.startswith(scheme):
            return text[len(scheme):]
    return text.split("://", 1)[1] if "://" in text else text


def read_landing_folder(spark: SparkSession, root: str, sep: str = ",") -> DataFrame:
    """Read every landing file below ``root`` by position (the header names are not used), with its file name.

    The fixed schema holds the six standard fields and an optional seventh; each file's header line is skipped.
    """
    schema = LANDING_SCHEMA[: len(LANDING_FIELDS)]
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
        .csv(root)
    )
    return rows.select(*LANDING_FIELDS, file_name_of_path(F.col("_metadata.file_path"), root).alias("file_name"))
