"""Alert thresholds, both presets, ROA arithmetic and the scored alert list.

Accounts and amounts below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from custody_analytics.operators import alerts as al
from custody_analytics.operators import history as hi
from tests.builders import D, positions, revenue

AS_OF = D(2025, 11, 28)


def empty_dims(spark):
    names = spark.createDataFrame([], "account string, client string")
    adv = spark.createDataFrame([("1", "ana"), ("2", "bia")], "account string, advisor string")
    return names, adv


def test_idle_cash_threshold_both_presets(spark):
    p = positions(spark, [
        {"account_raw": "1", "snapshot_date": AS_OF, "asset_class": "Caixa", "subclass": "Conta Corrente",
         "gross_value": 4999.99},
        {"account_raw": " 2", "snapshot_date": AS_OF, "asset_class": "Caixa", "subclass": "Caixa Investido",
         "gross_value": 3000},
        {"account_raw": "002", "snapshot_date": AS_OF, "asset_class": "Caixa", "subclass": "Conta Corrente",
         "gross_value": 2000},
        {"account_raw": "2", "snapshot_date": AS_OF, "asset_class": "Renda Fixa", "gross_value": 15000},
        {"account_raw": "2", "snapshot_date": AS_OF, "asset_class": "Aluguel de Ações", "gross_value": 99999},
        {"account_raw": "1", "snapshot_date": D(2025, 11, 27), "asset_class": "Caixa", "gross_value": 90000},
    ])
    names, adv = empty_dims(spark)
    top = al.idle_cash(p, names, adv, n=50).collect()
    assert [(r["account"], r["cash"], r["auc"], r["cash_pct"], r["advisor"]) for r in top] == [
        ("2", Decimal("5000.00"), Decimal("20000.00"), 25.0, "BIA")]
    batch = al.idle_cash(p, names, adv, n=None).collect()
    assert [(r["account"], r["cash"]) for r in batch] == [("2", Decimal("5000.00"))]


def test_dormancy_boundaries(spark):
    p = positions(spark, [
        {"account_raw": a, "snapshot_date": AS_OF, "asset_class": "Renda Fixa", "gross_value": 5000}
        for a in ("1", "2", "3")
    ] + [{"account_raw": "3", "snapshot_date": D(2025, 5, 2), "asset_class": "Renda Fixa", "gross_value": 1}])
    r = revenue(spark, [
        {"reference_date": D(2025, 9, 29), "account_id": 1},   # 60 days before: not dormant for 60
        {"reference_date": D(2025, 9, 28), "account_id": 2},   # 61 days before: dormant
    ])
    names, adv = empty_dims(spark)
    got = {x["account"]: x["days_dormant"] for x in
           al.dormant_accounts(r, p, names, adv, AS_OF, 60, 50, never_billed_from=None).collect()}
    assert got == {"2": 61, "3": (AS_OF - D(2025, 5, 2)).days}
    batch = {x["account"]: x["days_dormant"] for x in
             al.dormant_accounts(r, p, names, adv, AS_OF, 30, None, never_billed_from=D(2020, 1, 1)).collect()}
    assert batch == {"1": 60, "2": 61, "3": (AS_OF - D(2020, 1, 1)).days}


def test_drops_and_movers_need_an_earlier_snapshot(spark):
    p = positions(spark, [{"account_raw": "1", "snapshot_date": AS_OF, "asset_class": "Fundo", "gross_value": 10}])
    names, adv = empty_dims(spark)
    assert al.auc_drops(p, names, adv, 60, None).count() == 0
    assert hi.top_movers(p, names, adv, 30, 20).count() == 0


def test_drops_and_movers(spark):
    prior = D(2025, 9, 26)
    p = positions(spark, [
        {"account_raw": "1", "snapshot_date": AS_OF, "asset_class": "Fundo", "gross_value": 500},
        {"account_raw": "1", "snapshot_date": prior, "asset_class": "Fundo", "gross_value": 1000},
        {"account_raw": "2", "snapshot_date": AS_OF, "asset_class": "Fundo", "gross_value": 700},
        {"account_raw": "3", "snapshot_date": prior, "asset_class": "Fundo", "gross_value": 9999},
    ])
    names, adv = empty_dims(spark)
    drops = al.auc_drops(p, names, adv, 60, 50).collect()
    assert [(r["account"], r["delta"], r["change_pct"]) for r in drops] == [("1", Decimal("-500.00"), -50.0)]
    movers = {r["account"]: (r["prior_auc"], r["delta"]) for r in hi.top_movers(p, names, adv, 30, 20).collect()}
    assert movers == {"1": (Decimal("1000.00"), Decimal("-500.00")), "2": (Decimal("0.00"), Decimal("700.00"))}


def test_monthly_roa_example(spark):
    p = positions(spark, [
        {"account_raw": "1", "snapshot_date": D(2025, 3, 3), "asset_class": "Fundo", "gross_value": 10000},
        {"account_raw": "1", "snapshot_date": D(2025, 3, 4), "asset_class": "Fundo", "gross_value": 30000},
    ])
    r = revenue(spark, [{"reference_date": D(2025, 3, 1), "account_id": 1, "gross_revenue": 100}])
    row = hi.monthly_roa(r, p).first()
    assert row["roa_pct"] == 6.0 and row["avg_auc"] == Decimal("20000")


def test_priority_score_with_all_four_alerts(spark):
    names, adv = empty_dims(spark)
    maturing = [{"account_raw": "1", "snapshot_date": AS_OF, "asset_class": "Renda Fixa", "name": n, "subclass": "CDB",
                 "maturity_date": D(2025, 12, d), "gross_value": 100} for n, d in [("a", 1), ("b", 2), ("c", 3)]]
    p = positions(spark, [
        {"account_raw": "1", "snapshot_date": AS_OF, "asset_class": "Caixa", "gross_value": 8000},
        {"account_raw": "1", "snapshot_date": D(2025, 9, 26), "asset_class": "Fundo", "gross_value": 99999},
    ] + maturing)
    r = revenue(spark, [{"reference_date": D(2024, 1, 1), "account_id": 9}])
    cash = al.idle_cash(p, names, adv, n=50)
    mat = al.upcoming_maturities(p, names, adv, AS_OF, 90, 100, by_subclass=True)
    dormant = al.dormant_accounts(r, p, names, adv, AS_OF, 60, 50, never_billed_from=None)
    drops = al.auc_drops(p, names, adv, 60, 50)
    row = al.priority_accounts(cash, mat, dormant, drops).first()
    assert row["score"] == 8
    assert row["alerts"] == ["cash", "maturity", "dormant", "drop"]
    assert row["cash"] == Decimal("8000.00")


def test_underlying_prices_aliases_and_history_window(spark):
    from custody_analytics.operators.positions import underlying_prices

    opts = spark.createDataFrame([("Strike: 1 | Ref: VALEON | PM: 2",), ("Ref: ABCD3",), ("Ref:  | PM: 1",),
                                  ("Ref: NOPE3",)], "extra_info string")
    q = spark.createDataFrame([
        ("VALE3.SA", D(2025, 11, 28), None), ("VALE3.SA", D(2025, 11, 27), 61.234),
        ("ABCD3.SA", D(2025, 11, 28), None), ("ABCD3.SA", D(2025, 11, 27), None), ("ABCD3.SA", D(2025, 11, 26), None),
        ("ABCD3.SA", D(2025, 11, 25), None), ("ABCD3.SA", D(2025, 11, 24), None), ("ABCD3.SA", D(2025, 11, 21), 9.0),
        ("VALE3.SA", D(2025, 12, 1), 99.0),
    ], "symbol string, quote_date date, close double")
    got = {r["underlying"]: r["price"] for r in underlying_prices(opts, q, AS_OF).collect()}
    assert got == {"VALEON": 61.23}
    custom = spark.createDataFrame([("ABCD3", "VALE3.SA")], "underlying string, symbol string")
    got = {r["underlying"]: r["price"] for r in underlying_prices(opts, q, AS_OF, aliases=custom).collect()}
    assert got == {"ABCD3": 61.23}
