"""Column cleaning and parsing functions on small hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.functions.codes import clean_country, clean_email, clean_tier, parse_amount, parse_day
from quarry.functions.text import clean_code, clean_text
from quarry.functions.time import iso_weekday, utc_day, utc_hour, week_start


def apply(spark, fn, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text(spark):
    decomposed = "Ñorlund"
    got = apply(spark, clean_text, ["  Norlund \t  s.r.o. ", decomposed, "   ", None, " Ab c "])
    assert got == ["Norlund s.r.o.", "Ñorlund", None, None, "Ab c"]
    assert apply(spark, clean_code, [" brand#12 ", "x"]) == ["BRAND#12", "X"]


def test_clean_email(spark):
    got = apply(spark, clean_email, [" Info@Carrier.Example", "n/a", "a@b@c", "a b@c", "@c", "a@", None])
    assert got == ["info@carrier.example", None, None, None, None, None, None]


def test_clean_country_and_tier(spark):
    assert apply(spark, clean_country, ["de ", "D1", "deu", " pl", None]) == ["DE", None, None, "PL", None]
    assert apply(spark, clean_tier, [" GOLD", "Silver ", "platinum", None]) == ["gold", "silver", None, None]


def test_parse_day(spark):
    got = apply(spark, parse_day, ["2024-02-29", "29/02/2024", "2024/02/29", "2023-02-29", "",
                                   "unknown", None, " 2024-01-05 ", "2024-1-5"])
    d = dt.date(2024, 2, 29)
    assert got == [d, d, d, None, None, None, None, dt.date(2024, 1, 5), None]


def test_parse_amount(spark):
    got = apply(spark, parse_amount, ["2500", "2,500.00", "EUR 2500", "eur2500.5", " 12.345 ", "-5",
                                      "abc", "", None, "1e3", "12345678901234"])
    assert got == [Decimal("2500.00"), Decimal("2500.00"), Decimal("2500.00"), Decimal("2500.50"),
                   Decimal("12.35"), None, None, None, None, None, None]


def test_utc_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 5, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    r = df.select(utc_day(F.col("t")).alias("d"), utc_hour(F.col("t")).alias("h")).first()
    assert r.d == dt.date(2025, 1, 5) and r.h == 23
    days = spark.createDataFrame([(dt.date(2025, 1, 5),), (dt.date(2025, 1, 6),), (dt.date(2024, 12, 31),)], "d date")
    got = days.select(week_start(F.col("d")), iso_weekday(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(dt.date(2024, 12, 30), 7), (dt.date(2025, 1, 6), 1),
                                       (dt.date(2024, 12, 30), 2)]
