"""Trades that bring made-up accounts to the model portfolio closest to them."""

from __future__ import annotations

from custody_analytics.operators.rebalancing import model_rebalancing
from tests.builders import D, positions

DAY = D(2025, 6, 2)


def stock(account, ticker, value, day=DAY, asset_class="Ação"):
    return {"account_raw": account, "snapshot_date": day, "asset_class": asset_class, "ticker": ticker, "gross_value": value}


def test_trades_to_the_closest_model(spark):
    models = spark.createDataFrame([
        ("Growth", "AAA3", 0.25), ("Growth", " aaa3", 0.25), ("Growth", "BBB3", 0.5), ("Growth", "CCC3", -1.0), ("Growth", None, 9.0),
        ("Value", "BBB3", 3.0), ("Value", "DDD3", 1.0), (None, "AAA3", 1.0), (" ", "AAA3", 1.0), ("Empty", "AAA3", None),
    ], "portfolio string, ticker string, weight double")
    rows = positions(spark, [
        stock("1", "AAA3", 30), stock("001", "aaa3 ", 30), stock("1\t", "ZZZ3", 40),
        stock("1", "BBB3", 500, D(2025, 5, 30)), stock("1", "BBB3", 500, asset_class="Aluguel de Ações"),
        stock("2", "BBB3", 100),  # as near to one model as it can be to Growth: 0.75 against 0.5
        stock("3", "ZZZ3", 10), stock("4", None, 10), stock("4", "AAA3", 5), stock("4", "AAA3", -5)])
    found = {tuple(r) for r in model_rebalancing(rows, models).collect()}
    assert found == {
        ("1", "Growth", "AAA3", 60.0, 50.0, -10.0), ("1", "Growth", "BBB3", 0.0, 50.0, 50.0), ("1", "Growth", "ZZZ3", 40.0, 0.0, -40.0),
        ("2", "Value", "BBB3", 100.0, 75.0, -25.0), ("2", "Value", "DDD3", 0.0, 25.0, 25.0)}


def test_equal_models_go_by_name_and_none_gives_nothing(spark):
    models = spark.createDataFrame([("B", "AAA3", 0.1), ("A", "AAA3", 0.7)], "portfolio string, ticker string, weight double")
    rows = positions(spark, [stock("1", "AAA3", 30)])
    assert [tuple(r) for r in model_rebalancing(rows, models).collect()] == [("1", "A", "AAA3", 30.0, 30.0, 0.0)]
    assert model_rebalancing(rows, models.limit(0)).count() == model_rebalancing(rows.limit(0), models).count() == 0
