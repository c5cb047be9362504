"""Column functions on hand-worked values, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditpit.functions import (
    clean_identifier,
    clean_int,
    clean_number,
    parse_date,
    plain_int,
    plain_number,
    to_double,
)

SCRUB_CASES = [
    ("23_", 23.0, 23),
    ("__10000__", 10000.0, 10000),
    ("1,234.5", 1234.5, 1234),
    ("-0.9", -0.9, 0),
    ("1e5", 15.0, 15),
    ("99999999999", 99999999999.0, None),
    ("_", None, None),
    (".", None, None),
    ("1.2.3", None, None),
    ("1-2", None, None),
    (None, None, None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_clean_number_and_int(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in SCRUB_CASES], "s string")
    got = df.select("s", clean_number("s").alias("d"), clean_int("s").alias("i")).collect()
    assert [(r.s, r.d, r.i) for r in got] == SCRUB_CASES


def test_clean_identifier(spark, ansi):
    # Junk identifiers made up for the test.
    df = spark.createDataFrame([("#?*8",), ("n/a",), ("123-45-6789",), (None,)], "s string")
    assert [r[0] for r in df.select(clean_identifier("s")).collect()] == ["8", "", "123-45-6789", None]


def test_plain_numbers_are_not_scrubbed(spark, ansi):
    df = spark.createDataFrame([("1200_",), ("-12.5",), ("+3",), ("12",), ("NaN",), (" 1",)], "s string")
    rows = df.select(plain_number("s").alias("d"), plain_int("s").alias("i"), to_double("s").alias("f")).collect()
    assert [r.d for r in rows][:4] == [None, -12.5, 3.0, 12.0]
    assert [r.i for r in rows][:4] == [None, -12, 3, 12]
    assert rows[4].d is None and rows[4].f != rows[4].f  # NaN
    assert rows[5].d is None


def test_parse_date_exact_only(spark, ansi):
    df = spark.createDataFrame([("2024-07-01",), ("2024/07/01",), ("2024-7-1",), ("2024-02-30",), (None,),
                                ("2024-02-29",)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [dt.date(2024, 7, 1), None, None, None, None, dt.date(2024, 2, 29)]


def test_results_do_not_depend_on_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-11-03",)], "s string")
        assert df.select(F.unix_date(parse_date("s"))).first()[0] == (dt.date(2024, 11, 3) - dt.date(1970, 1, 1)).days
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
