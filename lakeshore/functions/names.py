"""Column-name cleaning of the bronze layer.

Landing headers carry spaces, trailing semicolons and brackets that break table formats. Cleaning deletes every
space, comma, semicolon, curly brace, parenthesis, newline, tab and ``=``; case, underscores and every other
character are kept, so cleaning a clean name changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters deleted from column names: space , ; { } ( ) newline tab =
FORBIDDEN_NAME_CHARS = " ,;{}()\n\t="

_FORBIDDEN = re.compile(r"[ ,;{}()\n\t=]")
FORBIDDEN_NAME_PATTERN = r"[ ,;{}()\n\t=]"


def clean_name(name: str) -> str:
    """Clean one column name (driver-side; headers are metadata, not data)."""
    return _FORBIDDEN.sub("", name)


def clean_name_col(c: Column | str) -> Column:
    """Clean column names held as data, such as the header lines of a landing listing."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, FORBIDDEN_NAME_PATTERN, "")


def header_names(header_line: str | None) -> list[str]:
    """Split a raw header line on commas into its raw names, in order; no header gives no names."""
    return [] if header_line is None else header_line.split(",")


def collisions(names: list[str]) -> dict[str, list[int]]:
    """Cleaned names that occur at two or more positions (1 based), with those positions."""
    seen: dict[str, list[int]] = {}
    for position, name in enumerate(names, start=1):
        seen.setdefault(clean_name(name), []).append(position)
    return {name: positions for name, positions in seen.items() if len(positions) > 1}


class HeaderCollisionError(ValueError):
    """Two or more raw column names clean to the same name, so the load cannot tell them apart."""


class MissingColumnsError(ValueError):
    """A file lacks a standard column after cleaning, so it cannot be typed."""


def check_no_collisions(names: list[str]) -> None:
    """Raise naming every group of raw names that clean to the same name."""
    repeated = collisions(names)
    if repeated:
        details = "; ".join(
            f"{' and '.join(repr(names[p - 1]) for p in positions)} both clean to {clean!r}"
            for clean, positions in repeated.items()
        )
        raise HeaderCollisionError(f"colliding column names: {details}")
