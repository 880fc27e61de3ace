"""Responsible advisors on past days, payouts to others, handovers. All names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custody_analytics import schemas
from custody_analytics.functions.text import person_name
from custody_analytics.operators import attribution
from tests.builders import D, positions, revenue, table

T0 = dt.datetime(2025, 1, 1)


def override(account, advisor, start, end=None, created=0):
    return {"account_id": account, "advisor": advisor, "valid_from": start, "valid_to": end, "created_at": T0 + dt.timedelta(days=created)}


def plain_advisor(account, day, base, overrides):
    """The rule read row by row."""
    def name(x):
        return unicodedata.normalize("NFC", (x or "").strip().upper())

    valid = [o for o in overrides if o["account_id"] == account and o["valid_from"] <= day and (o["valid_to"] is None or o["valid_to"] >= day)]
    if valid:
        return name(min(valid, key=lambda o: (-o["valid_from"].toordinal(), -o["created_at"].timestamp(), name(o["advisor"])))["advisor"])
    month = max((b["month"] for b in base if b["month"] <= day), default=None)
    return min((name(b["advisor"]) for b in base if b["account_id"] == account and b["month"] == month and name(b["advisor"])), default="")


def test_advisors_equal_a_plain_lookup(spark):
    rng = random.Random(1)
    days = [D(2024, 12, 1) + dt.timedelta(days=i) for i in range(200)]
    names = ["Ana", " ana\t", "JOÃO", "João", "Bia", "", "  "]
    overrides = [override(rng.randrange(6), rng.choice(names), rng.choice(days), rng.choice([*days, None, D(9999, 12, 31)]), rng.randrange(3)) for _ in range(60)]
    base = [{"account_id": rng.randrange(8), "advisor": rng.choice([*names, None]), "month": D(2025, m, 1)} for m in (1, 2, 4) for _ in range(8)]
    asked = [(a, day) for a in range(9) for day in days]
    found = attribution.advisors_on(spark.createDataFrame(asked, "account_id long, day date"), table(spark, schemas.ADVISOR_BASE, base),
                                    table(spark, schemas.ADVISOR_OVERRIDES, overrides)).collect()
    assert {(r.account_id, r.day): r.advisor for r in found} == {(a, day): plain_advisor(a, day, base, overrides) for a, day in asked}
    assert len(found) == len(asked)


def test_span_nodes_hold_exactly_their_days(spark):
    spans = [(D(2025, 1, 1), D(2025, 1, 1)), (D(2025, 1, 3), D(2025, 3, 17)), (D(2025, 2, 1), None), (D(2025, 5, 2), D(2025, 5, 1))]
    days = [D(2024, 12, 30) + dt.timedelta(days=i) for i in range(130)]
    nodes = spark.createDataFrame(spans, "a date, b date").select(attribution.span_nodes(*map(F.col, "ab"))).collect()
    above = spark.createDataFrame([(d,) for d in days], "d date").select(attribution.day_nodes(F.col("d"))).collect()
    for (start, end), (held,) in zip(spans, nodes, strict=True):
        assert [len(set(held) & set(own)) for (own,) in above] == [int(start <= d and (end is None or d <= end)) for d in days]
        assert len(held) <= 2 * attribution.LEVELS


def test_names_are_compared_with_composed_accents(spark):
    names = [" João ", "João", "JOÃO", None, "\t", "Nguyễn", "plain", "x́\n"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select(person_name(F.col("n")))
    assert [r[0] for r in df.collect()] == [unicodedata.normalize("NFC", (n or "").strip().upper()) for n in names]


def test_payouts_to_someone_else(spark):
    month = D(2025, 3, 1)
    lines = [(1, "Ana", 10), (1, "bia ", 5), (1, "BIA", -5), (1, None, "0.005"), (2, "Ana", 7), (3, "Ana", 1), (4, "Ana", 1)]
    rev = revenue(spark, [{"reference_date": month, "account_id": a, "advisor": n, "net_payout": p} for a, n, p in lines])
    base = table(spark, schemas.ADVISOR_BASE, [{"account_id": a, "advisor": "Ana", "month": month} for a in (1, 2, 4)])
    overrides = table(spark, schemas.ADVISOR_OVERRIDES, [override(2, "Caio", D(2025, 2, 1), month), override(4, " ", month)])
    found = {(r.account_id, r.paid_advisor): (r.responsible_advisor, r.n_lines, r.net_payout)
             for r in attribution.payout_attribution_audit(rev, base, overrides).collect()}
    assert found == {(1, "BIA"): ("ANA", 2, Decimal("0.00")), (1, ""): ("ANA", 1, Decimal("0.01")), (2, "ANA"): ("CAIO", 1, Decimal("7.00"))}


def test_handovers_and_the_assets_that_moved(spark):
    base = table(spark, schemas.ADVISOR_BASE, [
        {"account_id": 1, "advisor": "Ana", "month": D(2025, 6, 1)}, {"account_id": 1, "advisor": "ANA ", "month": D(2025, 7, 1)},
        {"account_id": 2, "advisor": "Ana", "month": D(2025, 6, 1)}])
    overrides = table(spark, schemas.ADVISOR_OVERRIDES, [override(1, "Bia", D(2025, 6, 10), D(2025, 6, 12)), override(1, "ana", D(2025, 7, 3))])
    held = positions(spark, [{"account_raw": "0001", "snapshot_date": D(2025, 6, d), "asset_class": "Ação", "gross_value": d} for d in (5, 9, 12)])
    found = attribution.advisor_handovers(base, overrides, held, D(2025, 6, 1), D(2025, 7, 31)).collect()
    assert sorted((r.account_id, r.changed_on, r.from_advisor, r.to_advisor, r.auc) for r in found) == [
        (1, D(2025, 6, 10), "ANA", "BIA", 9), (1, D(2025, 6, 13), "BIA", "ANA", 12), (2, D(2025, 7, 1), "ANA", "", 0)]


def test_one_advisor_needs_a_name(spark, data_dir):
    from custody_analytics.plans.revenue import advisor_revenue_by_month

    for name in (None, " "):
        with pytest.raises(ValueError):
            advisor_revenue_by_month(spark, str(data_dir / "sf0.001"), name)
