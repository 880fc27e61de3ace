"""Column helpers: account keys, money rounding, labels, periods, masking hashes.

Names and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from custody_analytics.functions import accent_free_key, canonical_account, month_label, ratio, strip_ws
from custody_analytics.functions.dates import lenient_date
from custody_analytics.operators import masking
from custody_analytics.operators.ingest import sheet_amount
from custody_analytics.operators.periods import Period


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_canonical_account_forms(spark):
    cases = {" 00123 ": "123", "\t0042\t": "42", "123": "123", "abc ": "abc", "000": "0", "CX-001": "CX-001"}
    for raw, want in cases.items():
        assert one(spark, canonical_account, raw) == want
    assert one(spark, canonical_account, None) is None


def test_strip_removes_tabs_and_newlines(spark):
    assert one(spark, strip_ws, "\t x y \n") == "x y"


def test_accent_free_key_composed_and_decomposed(spark):
    composed = "Jo\u00e3o P\u00e9 "
    decomposed = "Joa\u0303o Pe\u0301"
    assert one(spark, accent_free_key, composed) == "joao_pe"
    assert one(spark, accent_free_key, decomposed) == "joao_pe"
    assert one(spark, accent_free_key, "Šimek Őry") == "simek_ory"


def test_month_label(spark):
    assert one(spark, month_label, dt.date(2025, 1, 1), "v date") == "Jan/25"


def test_ratio_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 0), (5, -1)], "n int, d int")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 100.0, 1)).collect()]
    assert got == [12.5, None, None]
    third = spark.createDataFrame([(1, 3)], "n int, d int").select(ratio(F.col("n"), F.col("d"), 100.0, 1)).first()[0]
    assert third == 33.3


def test_ratio_takes_totals_beyond_twenty_digits(spark):
    df = spark.sql("""SELECT * FROM VALUES (123456789012345678901234.56BD, 200000000000000000000000.00BD),
                      (-1.00BD, 3.00BD), (-1.00BD, 8.00BD) AS t(n, d)""")
    assert [r[0] for r in df.select(ratio(F.col("n"), F.col("d"), 100.0, 1)).collect()] == [61.7, -33.3, -12.5]


def test_lenient_dates(spark):
    assert one(spark, lenient_date, "2026-03-25T00:00:00") == dt.date(2026, 3, 25)
    for bad in ("31/12/2026", "", None, "2026-02-30"):
        assert one(spark, lenient_date, bad) is None


def test_sheet_amounts(spark):
    cases = {"12,5": 12.5, "1.234,56": None, "-3": -3.0, "abc": None, "7": 7.0, "+.5": 0.5}
    for text, want in cases.items():
        assert one(spark, sheet_amount, text) == want


def test_period_bounds(spark):
    lo, hi = Period.parse("3m").bounds("2024-05-31")
    row = spark.range(1).select(lo.alias("lo")).first()
    assert row["lo"] == dt.date(2024, 2, 29) and hi is None
    assert Period.parse("bogus").name == "12m"
    assert Period.parse("custom").name == "12m"
    lo, hi = Period.parse("custom", "2025-01-01").bounds("2025-06-30")
    assert spark.range(1).select(lo, hi).first() == (dt.date(2025, 1, 1), dt.date(2025, 6, 30))
    lo, hi = Period.parse("all").bounds("2025-06-30", "history")
    assert spark.range(1).select(lo).first()[0] == dt.date(2010, 1, 1)


def test_masking_known_values(spark):
    df = spark.createDataFrame([("123", 123, 100.0)], "s string, n bigint, a double")
    row = df.select(
        masking.h(F.col("s"), "demo").alias("h"),
        masking.mask_account(F.col("n"), "demo", df.schema["n"].dataType).alias("acc"),
        masking.mask_amount(F.col("a"), F.col("s"), "demo", df.schema["a"].dataType).alias("amt"),
    ).first()
    assert (row["h"], row["acc"], row["amt"]) == (1770312216, 7312216, 77.28)
    name = spark.createDataFrame([("Ana Lima",)], "c string").select(masking.mask_name(F.col("c"), "Cliente", "demo"))
    assert name.first()[0] == "Cliente 2956"


def test_masked_account_forms_agree(spark):
    df = spark.createDataFrame([(" 00123 ",), ("123",), ("123.0",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(masking.mask_account(F.col("s"), "demo", df.schema["s"].dataType)).collect()]
    assert got[:3] == ["7312216"] * 3 and got[3] == "" and got[4] is None


def test_brazilian_money_formats(spark):
    from decimal import Decimal

    from custody_analytics.functions.text import brl_number, compact_money

    df = spark.createDataFrame([(Decimal("1234.56"),), (Decimal("-1234567.891"),), (Decimal("5000"),),
                                (Decimal("1234567"),), (Decimal("12345678.9"),), (None,)], "v decimal(20,6)")
    rows = df.select(brl_number(F.col("v")).alias("b"), compact_money(F.col("v")).alias("c")).collect()
    assert [r["b"] for r in rows] == ["1.234,56", "1.234.567,89", "5.000,00", "1.234.567,00", "12.345.678,90", None]
    assert [r["c"] for r in rows] == ["R$ 1.235", "R$ -1.234.568", "R$ 5.000", "R$ 1,2M", "R$ 12,3M", "—"]


def test_masking_ranges_are_parameters(spark):
    from dataclasses import replace

    df = spark.createDataFrame([("123", "Ana Lima")], "account_raw string, name string")
    wide = replace(masking.MaskPolicy(("account_raw",), {"name": "Cliente"}), account_range=10**12,
                   account_offset=10**12, name_range=10**6)
    row = masking.apply_policy(df, wide, "demo").first()
    assert row["account_raw"] == str(1770312216 + 10**12)
    assert row["name"].startswith("Cliente ") and len(row["name"]) == len("Cliente ") + 6
