"""Value cleaning and territorial codes on small hand-written rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rocznik.functions import codes
from rocznik.functions.cleaning import clean_count, clean_decimal, year_int
from rocznik.operators.keys import register_codes, usable_register_rows

NBSP = "\u00a0"

# text, decimal, count
NUMBERS = [
    ("120", Decimal("120.00"), 120),
    ("1 234", None, 1234),
    ("1" + NBSP + "234", None, 1234),
    ("120.0", Decimal("120.00"), 1200),
    ("12,5", Decimal("12.50"), 125),
    ("1,000", Decimal("1.00"), 1000),
    ("-5", Decimal("-5.00"), 5),
    ("1.005", Decimal("1.01"), 1005),
    ("-1.005", Decimal("-1.01"), 1005),
    ("1.2E7", Decimal("12000000.00"), 127),
    ("1.234,56", None, 123456),
    ("12 szt", None, 12),
    (" 2500,50 ", Decimal("2500.50"), 250050),
    ("-", None, None),
    ("nan", None, None),
    ("None", None, None),
    ("", None, None),
    (None, None, None),
    ("٣", None, None),
]


def test_clean_numbers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBERS], "v string")
    got = df.select("v", clean_decimal(F.col("v")).alias("d"), clean_count(F.col("v")).alias("c")).collect()
    for row, (text, dec, cnt) in zip(got, NUMBERS):
        assert row.v == text
        assert row.d == dec, text
        assert row.c == cnt, text


def test_year_int(spark):
    df = spark.createDataFrame([("2023",), ("2023.0",), (" 1999 ",), ("x",), (None,)], "y string")
    assert [r.y for r in df.select(year_int(F.col("y")).alias("y")).collect()] == [2023, 2023, 1999, None, None]


UNIT_IDS = [
    ("000200008021", "0208021", True),
    ("990299908021", "0208021", True),
    ("0002000080219", "0208021", False),
    ("0002", "02", False),
    ("00", "", False),
]


def test_code_from_unit_id(spark):
    df = spark.createDataFrame([(u,) for u, _, _ in UNIT_IDS], "unit_id string")
    got = df.select(codes.code_from_unit_id(F.col("unit_id")).alias("c"),
                    codes.unit_id_well_formed(F.col("unit_id")).alias("ok")).collect()
    assert [(r.c, r.ok) for r in got] == [(c, ok) for _, c, ok in UNIT_IDS]


REGISTER = [
    ("02", "08", "02", "1", "0208021"),
    ("2.0", "8.0", "2.9", "1.0", "0208021"),
    ("02", "", "NaN", "1", "0200001"),
    ("02", None, None, "3", "0200003"),
    ("02", "123", "02", "1", "02123021"),
    ("02", "08", "", "", None),
    ("xx", "08", "02", "1", None),
    ("02", "08", "02", "NaN", None),
    (None, "08", "02", "1", None),
    ("02", "08", "02", "inf", None),
]


def _register(spark, rows):
    return spark.createDataFrame(
        [(w, p, g, r, "n", "d", "2025-01-01") for w, p, g, r, _ in rows],
        "woj string, pow string, gmi string, rodz string, nazwa string, nazwa_dod string, stan_na string",
    )


def test_code_from_parts(spark):
    reg = _register(spark, REGISTER)
    assert usable_register_rows(reg).count() == sum(1 for *_, c in REGISTER if c is not None)
    got = sorted(r.area_code for r in register_codes(reg).collect())
    assert got == sorted(c for *_, c in REGISTER if c is not None)


def test_code_from_parts_fails_on_junk_county(spark):
    reg = _register(spark, [("02", "xx", "02", "1", None)])
    with pytest.raises(PySparkException):
        register_codes(reg).collect()


def test_classification(spark):
    df = spark.createDataFrame([("0208021",), ("0208072",), ("1405043",), ("1405044",), ("12",)], "c string")
    got = [r.t for r in df.select(codes.municipality_type(F.col("c")).alias("t")).collect()]
    assert got == ["urban", "rural", "urban-rural", "other", "other"]
