"""Lenient text-to-value parsing, as built-in Column expressions.

Raw landing values are dirty: padded with spaces or tabs, written as ``12.0``, signed, or not numbers at all.
The silver layer never fails on them: a value that does not parse becomes NULL. The rules live in the
expressions themselves, so they give the same answer whatever the session's ANSI setting is.

* Integers: trim spaces and control characters from both ends; accept an optional sign, ASCII digits and an
  optional ``.`` followed by digits; truncate the fraction toward zero. Anything else, and out-of-range values,
  give NULL.
* Doubles: after the same trimming, a decimal or exponent number, or ``NaN`` / ``Infinity`` with an optional sign.
* Dates: delete every character but ASCII digits and ``-``; then accept a 4-digit year, optionally followed by
  ``-month`` and ``-day`` of one or two digits, that form a real date (missing parts are 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends before parsing a number: ASCII space, control characters and DEL.
EDGE_CHARACTERS = "".join(chr(c) for c in range(0x00, 0x21)) + "\x7f"

# Whole-text patterns of the accepted numeric forms (ASCII digits only).
_INTEGER_TEXT = r"^[+-]?[0-9]*(\.[0-9]*)?$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL_TEXT = r"^[+-]?(NaN|Infinity)$"

# Characters kept when cleaning a date, and the accepted shape of the cleaned text.
_NOT_DATE_CHAR = r"[^0-9-]"
_DATE_TEXT = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Strip spaces, tabs and other ASCII control characters from both ends; inner characters stay."""
    return F.trim(_col(c), F.lit(EDGE_CHARACTERS))


def integer_from_trimmed(text: Column | str, target: str = "bigint") -> Column:
    """The lenient integer rule on text already trimmed by ``trim_controls``; ``target`` is bigint or int."""
    text = _col(text)
    well_formed = text.rlike(_INTEGER_TEXT) & ~text.isin("", "+", "-")
    # The sign and digits before the point; a bare sign or nothing (as in '.5') means zero.
    whole = F.substring_index(text, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.concat(whole, F.lit("0"))).otherwise(whole)
    return F.when(well_formed, whole.try_cast(target))


def double_from_trimmed(text: Column | str) -> Column:
    """The lenient double rule on text already trimmed by ``trim_controls``."""
    text = _col(text)
    special = (
        F.when(text.endswith("NaN"), F.lit(float("nan")))
        .when(text.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
        .when(text.rlike(_SPECIAL_TEXT), special)
        .cast("double")
    )


def date_from_cleaned(cleaned: Column | str) -> Column:
    """The lenient date rule on text already cleaned by ``clean_date_text``."""
    cleaned = _col(cleaned)
    return F.when(cleaned.rlike(_DATE_TEXT), cleaned.try_cast("date"))


def lenient_long(c: Column | str) -> Column:
    """Parse an id to a 64-bit integer: ``' 7 '`` is 7, ``'-2.7'`` is -2, ``'.5'`` is 0, junk is NULL."""
    return integer_from_trimmed(trim_controls(c), "bigint")


def lenient_int(c: Column | str) -> Column:
    """Parse a quantity to a 32-bit integer by the same rule; values beyond 32 bits are NULL."""
    return integer_from_trimmed(trim_controls(c), "int")


def lenient_double(c: Column | str) -> Column:
    """Parse a price: ``'00.0'`` is 0.0, ``'1e2'`` is 100.0, ``'NaN'`` is NaN; ``'1,5'`` or ``'12 EUR'`` are NULL."""
    return double_from_trimmed(trim_controls(c))


def clean_date_text(c: Column | str) -> Column:
    """Delete every character but ASCII digits and ``-`` (this removes trailing semicolons and slashes)."""
    return F.regexp_replace(_col(c), _NOT_DATE_CHAR, "")


def lenient_date(c: Column | str) -> Column:
    """Parse a raw order date after cleaning: ``'2024-3-5;;'`` is 2024-03-05, ``'2024-03'`` is 2024-03-01.

    Cleaning loses some readable dates on purpose: ``'2024/03/05'`` becomes ``'20240305'`` and a date with a time
    gains its digits, so both give NULL, as do impossible days.
    """
    return date_from_cleaned(clean_date_text(c))
