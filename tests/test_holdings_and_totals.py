"""Changes of holdings, daily totals, missing days and profile renewals on small made-up tables."""

from __future__ import annotations

import itertools
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from custody_analytics import schemas
from custody_analytics.operators import dimensions, holdings, totals
from custody_analytics.sinks.writers import write_snapshots
from custody_analytics.sources.tables import Tables, table_path
from tests.builders import D, positions, table
from tests.compare import multiset


def day(n: int):
    return D(2025, 6, n)


def row(account, n, name, quantity=1.0, value=10, **other):
    return {"account_raw": account, "snapshot_date": day(n), "asset_class": "Ação", "name": name, "quantity": quantity, "gross_value": value, **other}


def test_holding_changes(spark):
    rows = positions(spark, [
        row("1", 2, "a"), row(" 001", 2, "b"), row("1", 2, "b"), row("2", 2, "x"),
        row("2", 3, "x"),  # account 1 misses this day, which closes nothing
        row("1", 4, "a", 1.0000001, 99), row("1", 4, "b", 3.0, 5), row("1", 4, None, None, "1.005"),
        row("1", 5, "a", side="C"), row("1", 5, None, 0.0), row("1", 5, "b", 3.0)])
    found = [(r.snapshot_date.day, r.prior_date.day, r["name"], r.side, r.change, r.prior_quantity, r.quantity, r.prior_value, r.value)
             for r in holdings.holding_changes(rows).collect()]
    assert sorted(found, key=str) == sorted([
        (4, 2, "b", None, "changed", 2.0, 3.0, Decimal("20.00"), Decimal("5.00")),
        (4, 2, None, None, "opened", 0.0, 0.0, Decimal("0.00"), Decimal("1.01")),
        (5, 4, "a", "C", "opened", 0.0, 1.0, Decimal("0.00"), Decimal("10.00")),
        (5, 4, "a", None, "closed", 1.0000001, 0.0, Decimal("99.00"), Decimal("0.00"))], key=str)


def odd_holdings(seed: int) -> list[dict]:
    """Made-up rows: accounts that miss days, holdings that come and go, repeated rows, and rows without account, day or quantity."""
    r, rows = random.Random(seed), []
    for account in ("1", " 02", "3", None):
        for n in sorted(r.sample(range(1, 13), 9)) + [None]:
            for name in r.choices(["a", "b", "c", None], k=5):
                rows.append({**row(account, 1, name, r.choice([None, 0.0, 1.0, 1.0, 1.0, 2.0, float("nan")]), r.randint(0, 3)), "snapshot_date": n and day(n)})
    return rows


def by_account_and_day(rows: list[dict]) -> dict:
    """Quantity and value of each holding by account, day and name; rows without account or day are nobody's."""
    held = {}
    for r in rows:
        if r["account_raw"] and r["snapshot_date"]:
            names = held.setdefault(r["account_raw"].strip().lstrip("0"), {}).setdefault(r["snapshot_date"], {})
            q, v = names.get(r["name"], (0.0, 0))
            names[r["name"]] = q + (r["quantity"] or 0.0), v + r["gross_value"]
    return held


def test_changes_equal_a_comparison_day_by_day(spark):
    rows, expected = odd_holdings(7), []
    for account, days in by_account_and_day(rows).items():
        for prior, now in itertools.pairwise(sorted(days)):
            for name in days[prior].keys() | days[now].keys():
                (q0, v0), (q1, v1) = (days[d].get(name, (0.0, 0)) for d in (prior, now))
                change = "opened" if name not in days[prior] else "closed" if name not in days[now] else "changed" if not abs(q1 - q0) <= 0.000001 else None
                if change:
                    expected.append((account, now, prior, name, change, str(q0), str(q1), v0, v1))
    found = holdings.holding_changes(positions(spark, rows)).collect()
    assert multiset((r.account, r.snapshot_date, r.prior_date, r["name"], r.change, str(r.prior_quantity), str(r.quantity), r.prior_value, r.value)
                    for r in found) == multiset(expected)


def test_client_money_equals_a_comparison_day_by_day(spark):
    rows, flow, market = odd_holdings(8), 0, 0
    stored = sorted({r["snapshot_date"] for r in rows if r["snapshot_date"]})
    for days in by_account_and_day(rows).values():
        own = sorted(days)
        before = [] if own[0] == stored[0] else [None]  # all that an account brings later is new
        for prior, now in itertools.pairwise(before + own + [d for d in stored if d > own[-1]][:1]):
            for name in days.get(prior, {}).keys() | days.get(now, {}).keys():
                (q0, v0), (q1, v1) = (days.get(d, {}).get(name, (0.0, 0)) for d in (prior, now))
                moved = v1 * q0 / q1 - v0 if q0 and q1 and abs(q0) < math.inf and abs(q1) < math.inf else 0
                flow, market = flow + v1 - v0 - moved, market + moved
    found = holdings.net_new_money(positions(spark, rows), spark.createDataFrame([], "account string, advisor string")).collect()
    assert [tuple(r) for r in found] == [("", day(1), pytest.approx(flow, abs=0.006), pytest.approx(market, abs=0.006))]


def test_holdings_are_shuffled_by_name_once(spark):
    rows, nobody = positions(spark, [row("1", 2, "a")]), spark.createDataFrame([], "account string, advisor string")
    for found in (holdings.holding_changes(rows), holdings.net_new_money(rows, nobody)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert len([x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "maturity_date" in x]) == 1


def test_unchanged_holdings_are_not_joined_with_days(spark, monkeypatch):
    steps, joined = holdings.holding_steps, []
    monkeypatch.setattr(holdings, "holding_steps", lambda held, days: joined.append(held) or steps(held, days))
    rows = [row(a, n, "a") for a in ("1", "2") for n in range(1, 10)] + [row("1", n, "b", float(n > 4)) for n in range(1, 10)]
    assert [(r.account, r.snapshot_date, r["name"], r.change) for r in holdings.holding_changes(positions(spark, rows)).collect()] == [("1", day(5), "b", "changed")]
    # Each holding's first and last day, and the day of the change.
    assert joined[0].count() == 7


def test_client_money_and_prices(spark):
    rows = positions(spark, [
        row("1", 2, "a", 10.0, 100), row("1", 3, "a", 12.0, 240),  # the price doubled, then two more were bought
        row("2", 3, "b", 1.0, 50),  # arrives later, then leaves
        row("1", 4, "a", 12.0, 240), row("1", 4, "gift", 0.0, 7)])
    advisors = spark.createDataFrame([("1", "ANA")], "account string, advisor string")
    found = {r.advisor: (r.flow, r.market) for r in holdings.net_new_money(rows, advisors).collect()}
    assert found == {"ANA": (47.0, 100.0), "": (0.0, 0.0)}


def test_missing_days_of_accounts(spark):
    stored = [("9", n) for n in (2, 3, 4, 6, 9, 10)]
    rows = positions(spark, [row(a, n, "a", value=n) for a, n in stored + [("001", 3), ("1", 9), ("1", 10), ("5", 2), ("5", 3)]]
                     + [row("5", 6, "x", asset_class="Aluguel de Ações")])
    found = totals.account_day_holes(totals.account_totals(rows)).collect()
    assert sorted(map(tuple, found)) == [
        ("1", day(4), day(6), 2, Decimal("3.00"), Decimal("9.00")), ("5", day(4), day(4), 1, Decimal("3.00"), Decimal("0.00"))]


def stored_positions(spark, root, rows):
    write_snapshots(rows, table_path(root, "positions"), "snapshot_date")
    return Tables(spark, root).positions


@pytest.fixture()
def written(monkeypatch):
    """The execution of every DataFrame that a test writes as Parquet, in order."""
    parquet, found = DataFrameWriter.parquet, []

    def recorded(writer, *args, **options):
        found.append(writer._df._jdf.queryExecution())
        return parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    return found


def test_profile_renewals(spark):
    as_of = D(2025, 8, 1)
    ends = {"1": D(2025, 7, 31), "2": as_of, "3": D(2025, 10, 30), "4": D(2025, 10, 31), "5": None, "6": D(2025, 9, 1)}
    rows = [{"account_raw": f"00{a}", "profile": "Moderado", "expires_on": e, "extracted_on": day(9)} for a, e in ends.items()]
    rows += [{"account_raw": "3", "profile": "Arrojado", "expires_on": D(2025, 8, 5), "extracted_on": day(9)},  # equally new, ends earlier
             {"account_raw": "4", "profile": "Moderado", "expires_on": as_of, "extracted_on": day(2)},  # older
             {"account_raw": "6", "profile": None, "expires_on": D(2026, 9, 1), "extracted_on": day(16)}]
    funded = spark.createDataFrame([(str(a), 5) for a in range(1, 8)], "account string, auc int")
    none = spark.createDataFrame([], "account string, client string"), spark.createDataFrame([], "account string, advisor string")
    found = dimensions.profile_renewals(funded, table(spark, schemas.SUITABILITY, rows), *none, as_of).collect()
    assert {r.account: (r.state, r.days_left, r.profile) for r in found} == {
        "1": ("expired", -1, "Moderado"), "2": ("due", 0, "Moderado"), "3": ("due", 90, "Arrojado"), "5": ("missing", None, "Moderado"),
        "6": ("missing", 396, None), "7": ("missing", None, None)}
