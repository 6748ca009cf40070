"""The keyed upsert of the gold fact, as plain DataFrame operations.

A stored (target) row and an incoming (source) row match when every key part is non-NULL and equal; a row with a
NULL key part never matches, so it is inserted on every load. Matched rows take the incoming business values and
are stamped with the load time; unmatched incoming rows are inserted; stored rows the batch does not mention are
kept. A stored row matched by two or more incoming rows makes the whole upsert fail before anything is written.

Rows with a NULL key part never take part in a join here: they cannot match, and sending them through a shuffle
would put all of them into the one partition that NULL hashes to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.schemas import FACT_COLUMNS, FACT_KEY, UPDATED_COLUMNS


class CardinalityViolation(ValueError):
    """Several incoming rows would update the same stored row."""


def has_full_key(keys: list[str] = FACT_KEY) -> Column:
    """True when every key part is non-NULL, i.e. when the row can match at all."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def keyed(df: DataFrame, keys: list[str] = FACT_KEY) -> DataFrame:
    return df.where(has_full_key(keys))


def unkeyed(df: DataFrame, keys: list[str] = FACT_KEY) -> DataFrame:
    return df.where(~has_full_key(keys))


def matched(target: DataFrame, source: DataFrame, keys: list[str] = FACT_KEY) -> DataFrame:
    """Every (target row, source row) pair with equal, non-NULL keys. Columns other than the key come prefixed
    with ``target_`` and ``source_``. A key with two stored and two incoming rows gives four pairs."""
    t = keyed(target, keys).select(*keys, *[F.col(c).alias(f"target_{c}") for c in target.columns if c not in keys])
    s = keyed(source, keys).select(*keys, *[F.col(c).alias(f"source_{c}") for c in source.columns if c not in keys])
    return t.join(s, keys, "inner")


def inserts(target: DataFrame, source: DataFrame, keys: list[str] = FACT_KEY) -> DataFrame:
    """Incoming rows that match no stored row, repeats kept, including every row with a NULL key part."""
    target_keys = keyed(target, keys).select(*keys)
    return keyed(source, keys).join(target_keys, keys, "left_anti").unionByName(unkeyed(source, keys))


def ambiguous_keys(target: DataFrame, source: DataFrame, keys: list[str] = FACT_KEY) -> DataFrame:
    """Keys held by two or more incoming rows and at least one stored row: key, source_rows, target_rows.

    Both sides are counted per key before they meet, so no pair is ever built.
    """
    repeated = keyed(source, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("source_rows")).where("source_rows > 1")
    stored = keyed(target, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("target_rows"))
    return repeated.join(stored, keys, "inner")


def check_cardinality(target: DataFrame, source: DataFrame, keys: list[str] = FACT_KEY) -> None:
    """Raise before any write when several incoming rows match one stored row."""
    bad = ambiguous_keys(target, source, keys).limit(5).collect()
    if bad:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise CardinalityViolation(f"several incoming rows match the same stored row for keys {shown}")


def updates(
    target: DataFrame,
    source: DataFrame,
    keys: list[str] = FACT_KEY,
    set_columns: list[str] = UPDATED_COLUMNS,
    stamp_from: str = "sys_imported_at",
    columns: list[str] = FACT_COLUMNS,
) -> DataFrame:
    """The new state of every matched stored row, one row per (target, source) pair: the ``set_columns`` from the
    source (NULLs too), ``sys_updated_at`` from the source's ``stamp_from`` column (its load time), everything else
    kept from the target. There is no change detection: identical rows are updated too."""
    s = keyed(source, keys).select(*keys, *[F.col(c).alias(f"_new_{c}") for c in _carried(set_columns, stamp_from)])
    pairs = keyed(target, keys).join(s, keys, "inner")
    return pairs.select(*[_assign(c, set_columns, stamp_from, F.lit(True)) for c in columns])


def _carried(set_columns: list[str], stamp_from: str) -> list[str]:
    return set_columns + ([stamp_from] if stamp_from not in set_columns else [])


def _assign(column: str, set_columns: list[str], stamp_from: str, matched: Column) -> Column:
    if column in set_columns:
        return F.when(matched, F.col(f"_new_{column}")).otherwise(F.col(column)).alias(column)
    if column == "sys_updated_at":
        return F.when(matched, F.col(f"_new_{stamp_from}").cast("timestamp")).otherwise(F.col(column)).alias(column)
    return F.col(column)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: list[str] = FACT_KEY,
    set_columns: list[str] = UPDATED_COLUMNS,
    stamp_from: str = "sys_imported_at",
    columns: list[str] = FACT_COLUMNS,
) -> DataFrame:
    """The merged table: matched stored rows updated, other stored rows kept, unmatched incoming rows inserted.

    The stored side is the preserved side of a left outer join with the incoming rows, and inserts are an anti
    join, so a small batch can be broadcast into a scan of the stored table, and a skewed stored key can be split
    by adaptive execution (a full outer join allows neither). Call ``check_cardinality`` first: with at most one
    incoming row per stored key, the left join yields exactly one row per stored row.
    """
    s = keyed(source, keys).select(
        *keys, F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in _carried(set_columns, stamp_from)]
    )
    stored = keyed(target, keys).join(s, keys, "left")
    is_match = F.coalesce(F.col("_matched"), F.lit(False))
    kept_or_updated = stored.select(*[_assign(c, set_columns, stamp_from, is_match) for c in columns])
    new_rows = inserts(target, source, keys).select(*columns)
    return kept_or_updated.unionByName(unkeyed(target, keys).select(*columns)).unionByName(new_rows)
