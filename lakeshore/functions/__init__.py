"""Scalar Column expressions: lenient parsing, derived columns and name cleaning."""

from lakeshore.functions.derive import (
    line_total,
    month_of,
    never_updated,
    row_hash,
    safe_divide,
    utc_date,
    year_of,
)
from lakeshore.functions.names import clean_name, clean_name_col
from lakeshore.functions.parsing import (
    clean_date_text,
    lenient_date,
    lenient_double,
    lenient_int,
    lenient_long,
    trim_controls,
)

__all__ = [
    "clean_date_text",
    "clean_name",
    "clean_name_col",
    "lenient_date",
    "lenient_double",
    "lenient_int",
    "lenient_long",
    "line_total",
    "month_of",
    "never_updated",
    "row_hash",
    "safe_divide",
    "trim_controls",
    "utc_date",
    "year_of",
]
