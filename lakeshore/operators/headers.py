"""Header analysis of landing files, over the landing listing (one row per file, header line as text).

The bronze load names each file's fields by its cleaned header; the silver load then picks the six standard
columns by name. Computing that mapping for every file at once lets the per-file loads be replayed or audited
as one set-based job instead of one job per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.names import FORBIDDEN_NAME_PATTERN
from lakeshore.schemas import LANDING_FIELDS, STANDARD_COLUMNS


def raw_names(header_line: Column) -> Column:
    """The header's raw names in order; a missing header has none."""
    return F.coalesce(F.split(header_line, ",", -1), F.array().cast("array<string>"))


def clean_names(header_line: Column) -> Column:
    """The header's cleaned names in order."""
    return F.transform(raw_names(header_line), lambda n: F.regexp_replace(n, FORBIDDEN_NAME_PATTERN, ""))


def header_columns(listing: DataFrame) -> DataFrame:
    """One row per file and header position: file_name, position (1 based), raw_name, clean_name."""
    exploded = listing.select("file_name", F.posexplode(raw_names(F.col("header_line"))).alias("pos", "raw_name"))
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.regexp_replace("raw_name", FORBIDDEN_NAME_PATTERN, "").alias("clean_name"),
    )


def file_layouts(listing: DataFrame) -> DataFrame:
    """Per landing file: whether bronze accepts it (no colliding cleaned names), whether silver accepts it (all six
    standard names present), and the header position of each standard column (0 when absent).

    Columns: file_name, landing_path, landed_at, width (number of names), bronze_ok, silver_ok,
    pos_<standard name>...
    """
    names = clean_names(F.col("header_line"))
    positions = {f"pos_{c}": F.array_position(names, c).cast("int") for c in STANDARD_COLUMNS}
    bronze_ok = F.size(F.array_distinct(names)) == F.size(names)
    all_present = F.lit(True)
    for p in positions.values():
        all_present = all_present & (p > 0)
    return listing.select(
        "file_name",
        "landing_path",
        "landed_at",
        F.size(names).alias("width"),
        bronze_ok.alias("bronze_ok"),
        (bronze_ok & all_present).alias("silver_ok"),
        *[col.alias(name) for name, col in positions.items()],
    )


def fields_by_header(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """The six standard raw fields of every line of a silver-accepted file, picked by the file's own header.

    Fields are stored by position; a file whose header orders the standard names differently is read the way
    the silver load reads its bronze table, by name. Lines of rejected files are dropped here. Columns:
    file_name, landing_path, landed_at, the six standard raw fields.
    """
    accepted = layouts.where("silver_ok")
    joined = lines.join(accepted, "file_name")
    fields = F.array(*[F.col(c) for c in LANDING_FIELDS])
    picked = [F.try_element_at(fields, F.col(f"pos_{c}")).alias(c) for c in STANDARD_COLUMNS]
    return joined.select("file_name", "landing_path", "landed_at", *picked)
