"""Column functions on odd text and odd numbers."""

from __future__ import annotations

import math

import pytest

from emlak.functions import (
    format_quote,
    parse_decimal_text,
    parse_int_any_script,
    strip_control,
    truncate_price,
)


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("150", 150), ("-5", -5), ("+7", 7), ("٣٠٠", 300), ("１５０", 150), ("०४२", 42),
        (" 150", None), ("12.5", None), ("150m2", None), ("1,200", None), ("", None),
        ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), (None, None),
        ("15O", None), ("+", None),
    ],
)
def test_parse_int_any_script(spark, text, expected):
    got = one_col(spark, [text], "string").select(parse_int_any_script("v").alias("x")).first().x
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("120", 120.0), (" 95", 95.0), ("95\n", 95.0), ("1.250", 1.25), ("-3", -3.0), ("\t7.5 ", 7.5),
     ("120 m2", None), ("120 m²", None), ("1,5", None), ("", None), (".5", None), ("5.", None), (None, None)],
)
def test_parse_decimal_text(spark, text, expected):
    got = one_col(spark, [text], "string").select(parse_decimal_text("v").alias("x")).first().x
    assert got == expected


@pytest.mark.parametrize(
    "prediction, price",
    [(245999.9, 245000), (999.9, 0), (-1500.5, -1000), (3e9, 2147483000), (-3e9, -2147483000),
     (float("nan"), 0), (float("inf"), 2147483000), (float("-inf"), -2147483000), (None, None), (0.0, 0)],
)
def test_truncate_price(spark, prediction, price):
    got = one_col(spark, [prediction], "double").select(truncate_price("v").alias("p")).first().p
    assert got == price
    if prediction is not None and not math.isnan(prediction) and abs(prediction) < 2147483000:
        assert abs(prediction - got) < 1000


def test_format_quote(spark):
    df = one_col(spark, [245000, 0, -1000], "int").select(format_quote("v").alias("q"))
    assert [r.q for r in df.collect()] == ["Fiyat 245000 TL", "Fiyat 0 TL", "Fiyat -1000 TL"]


def test_strip_control_keeps_no_break_space(spark):
    df = one_col(spark, ["\t x \n", " x", "\x00y\x1f"], "string").select(strip_control("v").alias("s"))
    assert [r.s for r in df.collect()] == ["x", " x", "y"]
