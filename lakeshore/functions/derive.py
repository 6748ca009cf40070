"""Derived columns of the silver and gold layers: line total, row fingerprint, partition values, markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date patterns of the partition columns: 4-digit year and zero-padded month.
YEAR_PATTERN = "yyyy"
MONTH_PATTERN = "MM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times unit price, rounded half up to 2 places; NULL if either is NULL."""
    return F.round(_col(quantity).cast("double") * _col(price), 2)


def row_hash(*cols: Column | str) -> Column:
    """SHA-256 (64 lower-case hex digits) of the values joined with ``','``; NULL values are skipped.

    Numbers print as Spark prints them (``25.0``, ``1.0E7``, ``NaN``) and dates as ``yyyy-MM-dd``. Because NULLs
    leave no empty slot, different rows can share a hash, so it is a change fingerprint, never a key.
    """
    return F.sha2(F.concat_ws(",", *[_col(c).cast("string") for c in cols]), 256)


def year_of(date: Column | str) -> Column:
    """The 4-digit year of a date as text; NULL for a NULL date."""
    return F.date_format(_col(date), YEAR_PATTERN)


def month_of(date: Column | str) -> Column:
    """The zero-padded month of a date as text (``'03'``); NULL for a NULL date."""
    return F.date_format(_col(date), MONTH_PATTERN)


def never_updated() -> Column:
    """The update marker of a freshly inserted fact row: a typed NULL timestamp."""
    return F.lit(None).cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division to a double that gives NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))
