"""Advisor priority rules at every threshold, ranking and documents.

Advisors, accounts and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custody_analytics.operators import priorities as pr

WEDNESDAY = dt.date(2025, 11, 26)


def test_cash_levels(spark):
    df = spark.createDataFrame(
        [("a1", "low adv", Decimal("49999.99")), ("a2", " mid adv", Decimal("50000")), ("a3", "high", Decimal("150000")),
         ("a4", "HIGH", Decimal("50000")), ("a5", "  ", Decimal("999999"))],
        "account string, advisor string, cash decimal(38,2)")
    got = {r["advisor"]: (r["level"], r["n_accounts"], r["featured_account"]) for r in pr.cash_priorities(df).collect()}
    assert got == {"LOW ADV": ("low", 1, "a1"), "MID ADV": ("medium", 1, "a2"), "HIGH": ("high", 2, "a3")}


def test_maturity_buckets_on_a_wednesday(spark):
    rows = [("a", "X", 0, Decimal("5000")), ("b", "X", 4, Decimal("5000")), ("c", "X", 5, Decimal("5000")),
            ("d", "X", 31, Decimal("5000")), ("e", "X", 1, Decimal("2999.99"))]
    df = spark.createDataFrame(rows, "account string, advisor string, days_left int, value decimal(38,2)")
    got = {r["level"]: (r["n_rows"], r["featured_account"], r["featured_days"])
           for r in pr.maturity_priorities(df, WEDNESDAY).collect()}
    assert got == {"high": (2, "a", 0), "medium": (1, "c", 5)}
    without_today = {r["level"]: r["n_rows"] for r in pr.maturity_priorities(df, WEDNESDAY, include_today=False).collect()}
    assert without_today == {"high": 1, "medium": 1}


def test_dormancy_levels(spark):
    rows = [("a", "X", 60), ("b", "X", 61), ("c", "X", 90), ("d", "X", 59), ("e", "Y", 30), ("f", "Y", 70)]
    df = spark.createDataFrame(rows, "account string, advisor string, days_dormant int")
    got = {(r["advisor"], r["bucket"]): (r["level"], r["n_accounts"], r["featured_account"])
           for r in pr.dormancy_priorities(df).collect()}
    assert got == {("X", "long"): ("high", 3, "c"), ("X", "short"): ("low", 1, "d"),
                   ("Y", "short"): ("low", 1, "e"), ("Y", "long"): ("medium", 1, "f")}


def test_drop_levels(spark):
    def drop(adv, amount):
        return ("acc-" + adv, adv, Decimal("1000000") - Decimal(amount), Decimal("1000000"))

    rows = [drop("A", "30000"), drop("B", "100000"), drop("C", "500000"), drop("D", "500000.01")]
    rows += [("d1", "E", Decimal("0"), Decimal("40000")), ("d2", "E", Decimal("0"), Decimal("50000")),
             ("d3", "E", Decimal("0"), Decimal("200000"))]
    df = spark.createDataFrame(rows, "account string, advisor string, auc decimal(38,2), prior_auc decimal(38,2)")
    got = {r["advisor"]: (r["bucket"], r["level"], r["n_accounts"]) for r in pr.drop_priorities(df).collect()}
    assert got == {"B": ("moderate", "low", 1), "C": ("big", "medium", 1), "D": ("big", "high", 1),
                   "E": ("big", "medium", 1)}


def test_ranking_office_list_and_documents(spark):
    cash = spark.createDataFrame([("JOÃO", "cash", "low", "1")], "advisor string, kind string, level string, featured_account string")
    mat = spark.createDataFrame([("JOÃO", "maturity", "high", "2"), ("JOÃO", "maturity", "medium", "3")],
                                "advisor string, kind string, level string, featured_account string")
    dorm = spark.createDataFrame([("ANA", "long", "dormancy", "medium", "4")],
                                 "advisor string, bucket string, kind string, level string, featured_account string")
    drop = spark.createDataFrame([("ANA", "big", "drop", "medium", "5")],
                                 "advisor string, bucket string, kind string, level string, featured_account string")
    items = pr.advisor_priorities(cash, mat, dorm, drop)
    ranked = [(r["advisor"], r["rank"], r["kind"], r["level"]) for r in items.collect()]
    assert ranked == [("ANA", 1, "dormancy", "medium"), ("ANA", 2, "drop", "medium"),
                      ("JOÃO", 1, "maturity", "high"), ("JOÃO", 2, "maturity", "medium"), ("JOÃO", 3, "cash", "low")]
    office = [(r["position"], r["advisor"], r["rank"]) for r in pr.office_priorities(items, 3).collect()]
    assert office == [(1, "JOÃO", 1), (2, "ANA", 1), (3, "ANA", 2)]
    docs = {r["doc_id"]: r for r in pr.priority_documents(items, pr.office_priorities(items), "2025-11-28 08:00:00").collect()}
    assert set(docs) == {"ana", "joao", "admin"}
    assert [i["kind"] for i in docs["joao"]["items"]] == ["maturity", "maturity", "cash"]
    assert len(docs["admin"]["items"]) == 5
    assert docs["admin"]["generated_at"] == dt.datetime(2025, 11, 28, 8, 0)


def test_documents_with_texts(spark, data_dir):
    from custody_analytics.plans import priorities

    docs = priorities.daily_advisor_priorities(spark, str(data_dir / "sf0.01"), with_texts=True).collect()
    items = [i for d in docs for i in d["items"]]
    assert items and all(i["title"] and i["description"] for i in items)
    plain = priorities.daily_advisor_priorities(spark, str(data_dir / "sf0.01")).collect()
    assert sorted((d["doc_id"], [(i["kind"], i["level"]) for i in d["items"]]) for d in docs) == sorted(
        (d["doc_id"], [(i["kind"], i["level"]) for i in d["items"]]) for d in plain)
