"""Lenient parsing, name cleaning and derived columns on dirty values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import (
    clean_name,
    lenient_date,
    lenient_double,
    lenient_int,
    lenient_long,
    line_total,
    month_of,
    row_hash,
    utc_date,
    year_of,
)
from lakeshore.functions.names import HeaderCollisionError, check_no_collisions


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient-session"])
def session(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


INTEGERS = {
    " 7 ": 7, "+3": 3, "2.7": 2, "-2.7": -2, ".5": 0, "\t4": 4, "007": 7, "-0.5": 0, " 12.0 ": 12, "1.": 1,
    "x": None, "1e2": None, "": None, "+": None, "4 ": None, "１２": None, " 19  .0": None,
    "99999999999999999999": None, "two": None,
}


def test_lenient_long(session):
    assert _apply(session, lenient_long, list(INTEGERS)) == list(INTEGERS.values())


def test_lenient_int_range(session):
    assert _apply(session, lenient_int, ["3000000000", "2147483647", "-2147483648", " 5 "]) == [None, 2147483647, -2147483648, 5]


def test_lenient_double(session):
    values = ["00.0", "1e2", "NaN", "-Infinity", "+Infinity", " 6.06 ", ".5", "x", "1,5", "", "12.5 EUR", "1.5d", "0x1F", None]
    got = _apply(session, lenient_double, values)
    assert got[:2] == [0.0, 100.0]
    assert math.isnan(got[2])
    assert got[3:7] == [float("-inf"), float("inf"), 6.06, 0.5]
    assert got[7:] == [None] * 7


def test_lenient_date(session):
    values = ["2024-03-05;;;", "2024-3-5", "2024-03", "2024", "2024/03/05", "05-03-2024", "2024-02-30",
              "2024-03-05 10:15:00", "2024-13", "words", None]
    got = _apply(session, lenient_date, values)
    d = dt.date
    assert got == [d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 1), d(2024, 1, 1), None, None, None, None, None, None, None]


def test_partition_values_and_utc_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 5),), (None,)], "d date")
    assert [tuple(r) for r in df.select(year_of("d"), month_of("d")).collect()] == [("2024", "03"), (None, None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            instant = spark.range(1).select(F.timestamp_seconds(F.lit(1735776000 + 1800)).alias("t"))  # 2025-01-02T00:30Z
            assert instant.select(utc_date("t")).first()[0] == dt.date(2025, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_line_total_rounds_half_up_and_keeps_nan(session):
    df = session.createDataFrame([(1, 1.005), (2, 6.06), (None, 1.0), (0, float("inf")), (1, -0.0)], "q int, p double")
    got = [r[0] for r in df.select(line_total("q", "p")).collect()]
    assert got[:3] == [1.01, 12.12, None]
    assert math.isnan(got[3])
    assert got[4] == 0.0


def test_row_hash_skips_nulls_and_prints_like_the_jvm(spark):
    df = spark.createDataFrame([(1, None, 25.0, 1e7)], "a bigint, b bigint, c double, d double")
    import hashlib

    expected = hashlib.sha256(b"1,25.0,1.0E7").hexdigest()
    assert df.select(row_hash("a", "b", "c", "d")).first()[0] == expected


def test_clean_name():
    assert [clean_name(n) for n in ["unit cost", "(x)", "day;;", "order_date;;;;;;;", "Ab_c-d"]] == [
        "unitcost", "x", "day", "order_date", "Ab_c-d"
    ]
    assert clean_name(clean_name(" a{b}=c\t")) == clean_name(" a{b}=c\t")


def test_colliding_names_fail_naming_both():
    with pytest.raises(HeaderCollisionError, match="'a b' and 'ab'"):
        check_no_collisions(["a b", "ab", "c"])
