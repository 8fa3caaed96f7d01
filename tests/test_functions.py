"""Column helpers: parsing, padding, folding and exact rounding."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerline.functions import (
    clean_order_id,
    fold,
    lenient_date,
    lenient_postal_code,
    normalize_header,
    pad_postal_code,
    strict_money,
)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_clean_order_id(spark):
    got = one(spark, [("1,234",), (" 02111 ",), ("150,000,069",), (None,)], "v string", clean_order_id("v"))
    assert got == [1234, 2111, 150000069, None]


def test_clean_order_id_fails_on_text(spark):
    with pytest.raises(Exception):
        one(spark, [("12a",)], "v string", clean_order_id("v"))


def test_money_rounds_half_away_from_zero(spark):
    got = one(spark, [("19.725",), ("-5.2320",), ("0.005",)], "v string", strict_money("v"))
    assert got == [Decimal("19.73"), Decimal("-5.23"), Decimal("0.01")]


def test_lenient_postal_code(spark):
    rows = [("02102",), ("2102",), ("2102.0",), ("n/a",), ("",), ("2102.5",), (None,)]
    assert one(spark, rows, "v string", lenient_postal_code("v")) == [2102, 2102, 2102, None, None, None, None]


def test_lenient_date(spark):
    rows = [("2016-02-30",), ("2016-02-29",), ("2016-1-5",), ("junk",), (None,)]
    got = [str(d) if d else None for d in one(spark, rows, "v string", lenient_date("v"))]
    assert got == [None, "2016-02-29", None, None, None]


def test_pad_postal_code(spark):
    got = one(spark, [(2102,), (123456,), (None,), (0,)], "v int", pad_postal_code("v"))
    assert got == ["02102", "123456", None, "00000"]


def test_fold(spark):
    got = one(spark, [("Low",), ("Low ",), (" low",), ("LOW",)], "v string", fold("v"))
    assert set(got) == {"low"}


def test_normalize_header():
    assert normalize_header(" Product Sub-Category ") == "product_sub_category"
    assert normalize_header("Quantity ordered new") == "quantity_ordered_new"
    assert normalize_header("Sales, USD") == "sales_usd"
