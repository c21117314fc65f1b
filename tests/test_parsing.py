from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadlens.functions.parsing import parse_date, parse_decimal, parse_utc


@pytest.mark.parametrize("text,expected", [
    ("1,0005", Decimal("1.001")), ("-1.0005", Decimal("-1.001")), ("1e3", Decimal("1000.000")),
    ("  1.5  ", Decimal("1.500")), ("999999999.9994", Decimal("999999999.999")),
    ("1.234560E+04", Decimal("12345.600")), ("999999999.9995", None), ("", None),
    ("1 234,5", None), ("1,234.5", None), ("NaN", None), ("n/a", None),
])
def test_parse_decimal(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_decimal("s")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("2024-10-27 01:00", "2024-10-27 01:00:00"), ("2024-10-27T01:00:00Z", "2024-10-27 01:00:00"),
    ("2024-10-27 01:00:00+02:00", "2024-10-27 01:00:00"),
    ("2024-10-27 01:00:00.123", "2024-10-27 01:00:00.123"), ("2024-10-27", None), ("2024", None),
    ("2024-10-27 junk", None),
])
def test_parse_utc(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string") \
        .select(parse_utc("s").cast("string")).first()[0]
    assert got == expected


def test_parse_utc_is_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        got = spark.createDataFrame([("2024-10-27 01:00:00", "2024-10-27 00:45:00")], "a string, b string") \
            .select(((parse_utc("a") - parse_utc("b")) == F.make_dt_interval(
                F.lit(0), F.lit(0), F.lit(15), F.lit(0)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got is True


def test_parse_date(spark):
    rows = spark.createDataFrame([("2024-10-27",), ("2024",), ("27.10.2024",)], "s string") \
        .select(parse_date("s").cast("string")).collect()
    assert [r[0] for r in rows] == ["2024-10-27", None, None]
