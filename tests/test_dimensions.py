"""Advisor attribution, client names, profiles and enrichment, on hand-built rows.

Names, accounts and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from custody_analytics import schemas
from custody_analytics.operators import dimensions as dim
from tests.builders import D, revenue, table

AS_OF = D(2025, 11, 28)


def base(spark, rows):
    return table(spark, schemas.ADVISOR_BASE, rows)


def overrides(spark, rows):
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("created_at", dt.datetime(2025, 1, 1))
        full.append(r)
    return table(spark, schemas.ADVISOR_OVERRIDES, full)


def advisors(df):
    return {r["account_id"]: r["advisor"] for r in df.collect()}


def test_override_ending_on_as_of_wins_and_day_before_does_not(spark):
    b = base(spark, [{"account_id": 1, "advisor": "Base A", "month": D(2025, 11, 1)},
                     {"account_id": 2, "advisor": "Base B", "month": D(2025, 11, 1)}])
    o = overrides(spark, [
        {"account_id": 1, "advisor": " over one ", "valid_from": D(2025, 1, 1), "valid_to": AS_OF},
        {"account_id": 2, "advisor": "over two", "valid_from": D(2025, 1, 1), "valid_to": D(2025, 11, 27)},
    ])
    assert advisors(dim.advisor_map(b, o, AS_OF)) == {1: "OVER ONE", 2: "BASE B"}


def test_only_latest_base_month_and_tie_breaks(spark):
    b = base(spark, [
        {"account_id": 1, "advisor": "Old", "month": D(2025, 10, 1)},
        {"account_id": 1, "advisor": "zeta", "month": D(2025, 11, 1)},
        {"account_id": 1, "advisor": "Alpha", "month": D(2025, 11, 1)},
        {"account_id": 3, "advisor": "Gone", "month": D(2025, 10, 1)},
    ])
    o = overrides(spark, [
        {"account_id": 4, "advisor": "B", "valid_from": D(2025, 6, 1), "valid_to": None,
         "created_at": dt.datetime(2025, 6, 1)},
        {"account_id": 4, "advisor": "A", "valid_from": D(2025, 6, 1), "valid_to": None,
         "created_at": dt.datetime(2025, 6, 1)},
        {"account_id": 4, "advisor": "Later start", "valid_from": D(2025, 7, 1), "valid_to": None,
         "created_at": dt.datetime(2025, 1, 1)},
        {"account_id": 5, "advisor": "old created", "valid_from": D(2025, 7, 1), "valid_to": None,
         "created_at": dt.datetime(2025, 1, 1)},
        {"account_id": 5, "advisor": "new created", "valid_from": D(2025, 7, 1), "valid_to": None,
         "created_at": dt.datetime(2025, 2, 1)},
        {"account_id": 6, "advisor": "future", "valid_from": D(2025, 12, 1), "valid_to": None},
    ])
    got = advisors(dim.advisor_map(b, o, AS_OF))
    assert got == {1: "ALPHA", 4: "LATER START", 5: "NEW CREATED"}


def test_active_advisors_keeps_fully_overridden_advisor(spark):
    b = base(spark, [{"account_id": 1, "advisor": " Ana ", "month": D(2025, 11, 1)},
                     {"account_id": 2, "advisor": "", "month": D(2025, 11, 1)},
                     {"account_id": 3, "advisor": None, "month": D(2025, 11, 1)}])
    o = overrides(spark, [{"account_id": 1, "advisor": "bia", "valid_from": D(2025, 1, 1), "valid_to": None}])
    got = [r["advisor"] for r in dim.active_advisors(b, o, AS_OF).collect()]
    assert got == ["ANA", "BIA"]


def test_client_names_greatest_non_blank(spark):
    r = revenue(spark, [
        {"reference_date": D(2025, 1, 1), "account_id": 7, "client": "Zé "},
        {"reference_date": D(2025, 2, 1), "account_id": 7, "client": "Ana"},
        {"reference_date": D(2025, 3, 1), "account_id": 7, "client": "   "},
        {"reference_date": D(2025, 3, 1), "account_id": 8, "client": None},
    ])
    assert {x["account_id"]: x["client"] for x in dim.client_names(r).collect()} == {7: "Zé "}


def test_latest_profile_takes_newest_extraction_even_if_null(spark):
    s = table(spark, schemas.SUITABILITY, [
        {"account_raw": " 00012", "profile": "Moderado", "code": "c", "extracted_on": D(2025, 11, 17)},
        {"account_raw": "12", "profile": None, "code": "c", "extracted_on": D(2025, 11, 24)},
        {"account_raw": "13", "profile": "Arrojado", "code": "c", "extracted_on": D(2025, 11, 24)},
        {"account_raw": "13", "profile": "Agressivo", "code": "c", "extracted_on": D(2025, 11, 24)},
    ])
    got = {r["account"]: r["profile"] for r in dim.latest_profile(s).collect()}
    assert got == {"12": None, "13": "Agressivo"}


def test_enrich_joins_padded_accounts_and_keeps_unknown(spark):
    rows = spark.createDataFrame([("123",), ("abc",)], "account string")
    names = spark.createDataFrame([("123", "Cliente X")], "account string, client string")
    adv = spark.createDataFrame([("123", "ana")], "account string, advisor string")
    got = {r["account"]: (r["client"], r["advisor"]) for r in dim.enrich_accounts(rows, names, adv).collect()}
    assert got == {"123": ("Cliente X", "ANA"), "abc": ("", "")}


def test_scope_without_advisor_name_is_an_error():
    import pytest

    with pytest.raises(ValueError):
        dim.Scope(role="assessor", advisor=None).advisor_filter()
    assert dim.Scope(role="admin").advisor_filter() is None
    assert dim.Scope(role="backoffice", advisor=" ana ").advisor_filter() == "ANA"
