"""Cleaning functions on hand-made cells, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staylake.functions import parse, text


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_int(spark):
    got = _one(spark, ["3", "3.0", "03", "3.5", "-1", " 3", "NaN", None, "", "3.0\n"], parse.parse_int)
    assert got == [3, 3, 3, None, None, None, None, None, None, None]


def test_parse_price_range_before_rounding(spark):
    got = _one(
        spark,
        ["150", "150.0", "99.95", "-5", "0", "12500", "10000.004", "$1,200.00", "99.995", "NaN", "10000"],
        parse.parse_price,
    )
    assert got == [
        Decimal("150.00"), Decimal("150.00"), Decimal("99.95"), None, Decimal("0.00"), None, None,
        None, Decimal("100.00"), None, Decimal("10000.00"),
    ]


def test_parse_dates(spark):
    got = _one(spark, ["5/3/2015", "05/03/2015", "31/2/2015", "2015-03-05", "5/3/15", "NaN"], parse.parse_dmy)
    assert got == [dt.date(2015, 3, 5), dt.date(2015, 3, 5), None, None, None, None]
    got = _one(spark, ["2020-05-12", "2020-5-1", "12/05/2020", None], parse.parse_ymd)
    assert got == [dt.date(2020, 5, 12), dt.date(2020, 5, 1), None, None]


def test_flags(spark):
    cells = ["t", "f", "T", "NaN", None]
    assert _one(spark, cells, parse.parse_flag_nullable) == [True, False, None, None, None]
    assert _one(spark, cells, parse.parse_flag) == [True, False, False, False, False]


def test_extract_code_and_file_month(spark):
    assert _one(spark, ["LGA10050", "10050", "LGA", None], parse.extract_code) == [10050, 10050, None, None]
    assert _one(spark, ["12_2020.csv", "01_2021.csv", "x.csv"], parse.file_month) == [
        dt.date(2020, 12, 1), dt.date(2021, 1, 1), None,
    ]


def test_names(spark):
    assert _one(spark, ["Hill (C)", " Hill ", "\tHill"], text.clean_lga_name) == ["Hill (C", "Hill", "\tHill"]
    assert _one(spark, ["Hill (C)", "Hill (C", "HILL ", "hill (nsw)", "Port (Hill) Bay"], text.area_key) == [
        "HILL", "HILL", "HILL", "HILL", "PORT (HILL) BAY",
    ]
    assert _one(spark, ["straße", "NaN", None], lambda c: text.upper_name(c)) == ["STRASSE", "UNKNOWN", "UNKNOWN"]


def test_long_numbers_keep_their_order_and_rounding(spark):
    from decimal import Decimal

    from staylake.functions.parse import parse_price

    texts = ["10000.00000000001", "99.99499999999", "10000", "9" * 30, "-" + "9" * 30, "0.005"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_price("t")).collect()
    assert [r[0] for r in rows] == [None, Decimal("99.99"), Decimal("10000.00"), None, None, Decimal("0.01")]
