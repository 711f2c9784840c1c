"""Cell cleaning and locale parsing on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from profitlane.functions.cells import (
    canonical_name,
    canonical_names,
    clean_text,
    column_letter_index,
    integer_or_null,
)
from profitlane.functions.fingerprint import row_fingerprint
from profitlane.functions.parsing import parse_decimal_comma, parse_money, parse_polish_date


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_trims_unicode_space(spark):
    vals = ["  a ", " b ", "﻿c", "   ", "", None, "d e"]
    assert one_col(spark, vals, clean_text) == ["a", "b", "c", None, None, None, "d e"]


def test_integer_or_null(spark):
    vals = ["3", "-2", "+4", "2.0", "n/a", "", None, "99999999999999999999999"]
    assert one_col(spark, vals, integer_or_null) == [3, -2, 4, None, None, None, None, None]


def test_parse_money_locale_forms(spark):
    vals = ["12,34 €", "1 234,50 €", "€12,34", "0", "0,00 €", "1,234567 €", None]
    got = one_col(spark, vals, lambda c: parse_money(c))
    assert got == [Decimal("12.34"), Decimal("1234.50"), Decimal("12.34"), Decimal("0"),
                   Decimal("0"), Decimal("1.234567"), None]


def test_parse_money_lenient_and_strict(spark):
    assert one_col(spark, ["abc"], lambda c: parse_money(c, strict=False)) == [None]
    with pytest.raises(Exception, match="unreadable amount"):
        one_col(spark, ["abc"], lambda c: parse_money(c, strict=True))


def test_parse_decimal_comma(spark):
    assert one_col(spark, ["-8,16", "13.5", "x"], parse_decimal_comma) == [
        Decimal("-8.16"), Decimal("13.5"), None]


def test_parse_polish_date(spark):
    vals = ["31 gru. 2025, 23:48 CET(UTC+1)", "1 maj 2025, 23:59 CEST(UTC+2)",
            "5 paź. 2025, 00:01 CEST(UTC+2)", "31 sty. 2025, 12:00 CET(UTC+1)", None]
    got = one_col(spark, vals, lambda c: parse_polish_date(c))
    assert got == [dt.date(2025, 12, 31), dt.date(2025, 5, 1), dt.date(2025, 10, 5),
                   dt.date(2025, 1, 31), None]


def test_parse_polish_date_rejects_unknown_month(spark):
    assert one_col(spark, ["31 dec. 2025, 23:48"], lambda c: parse_polish_date(c, strict=False)) == [None]


def test_canonical_names():
    assert canonical_name(" Wydatek (EUR) ") == "wydatek_eur"
    assert canonical_name("Sprzedaż bazowa") == "sprzedaz_bazowa"
    assert canonical_name("1st col") == "col_1st_col"
    assert canonical_name("") == "col_unnamed"
    with pytest.raises(ValueError):
        canonical_names(["Data", "data"])


def test_column_letters():
    assert column_letter_index("A") == 0
    assert column_letter_index("AH") == 33
    assert column_letter_index("AR") == 43


def test_fingerprint_keeps_null_positions(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    hashes = [r[0] for r in df.select(row_fingerprint(["x", "y", "z"])).collect()]
    assert hashes[0] != hashes[1]


def test_master_conflicts_fail_and_copies_collapse(spark):
    from profitlane.plans.clean import products_clean
    cols = "sku_internal string, product_name string, ean string, cogs_pln string"
    copies = spark.createDataFrame([("KT-1", "Lampe", "1", "2,50"), (" KT-1 ", "Lampe", "1", "2,50"),
                                    ("kt-1", "Lampe", "1", "3"), (None, "x", None, None)], cols)
    got = {r["sku_internal"]: r["cogs_pln"] for r in products_clean(copies).collect()}
    assert got == {"KT-1": Decimal("2.5"), "kt-1": Decimal("3")}
    conflict = spark.createDataFrame([("KT-1", "Lampe", "1", "2,50"), ("KT-1", "Lampe", "1", "2,60")], cols)
    with pytest.raises(Exception, match="conflicting product rows"):
        products_clean(conflict).count()
