"""Change-log folds equal a one-by-one replay of the log. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from custody_analytics import schemas
from custody_analytics.operators import catalog, records
from tests.builders import D, table

T0 = dt.datetime(2025, 6, 1)
PRIV = ("admin", "backoffice")


def log(spark, rows):
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("seq", i + 1)
        r.setdefault("changed_at", T0 + dt.timedelta(hours=r["seq"]))
        r["fields"] = json.dumps(r.get("fields", {}))
        full.append(r)
    return table(spark, schemas.CHANGE_LOG, full)


def replay_leads(rows):
    """One-by-one replay: apply each change in order, exactly as a single-record handler would."""
    leads, gone = {}, set()
    for r in sorted(rows, key=lambda x: x["seq"]):
        key, f = r["record_key"], r.get("fields", {})
        if key in gone:
            continue
        lead = leads.get(key)
        if r["op"] == "create":
            if lead is None:
                leads[key] = {"owner_uid": r["actor_uid"], **{k: v for k, v in f.items() if v is not None},
                              "created_at": r["changed_at"], "updated_at": r["changed_at"]}
            continue
        if lead is None:
            continue
        if not (r["actor_role"] in PRIV or r["actor_uid"] == lead["owner_uid"]):
            continue
        lead["updated_at"] = r["changed_at"]
        if r["op"] == "delete":
            gone.add(key)
            del leads[key]
        elif r["op"] == "update":
            for k, v in f.items():
                if v is None:
                    continue
                if k == "owner_uid":
                    if r["actor_role"] in PRIV:
                        lead["owner_uid"] = v
                else:
                    lead[k] = v
    return leads


def random_lead_log(seed: int, n: int = 120):
    rng = random.Random(seed)
    users = ["u1", "u2", "u3"]
    rows = []
    for seq in range(1, n + 1):
        key = f"le-{rng.randint(1, 8)}"
        op = rng.choice(["create", "update", "update", "update", "delete"])
        role = rng.choice(["assessor", "assessor", "assessor", "admin", "backoffice"])
        fields = {}
        if op in ("create", "update"):
            for k in ("name", "status", "notes"):
                if rng.random() < 0.5:
                    fields[k] = rng.choice([None, f"{k}-{seq}"])
            if rng.random() < 0.3:
                fields["total_auc"] = rng.choice([None, 1000.5, 2000])
            if op == "update" and rng.random() < 0.3:
                fields["owner_uid"] = rng.choice(users)
        rows.append({"seq": seq, "entity": "lead", "op": op, "record_key": key, "actor_uid": rng.choice(users),
                     "actor_role": role, "changed_at": T0 + dt.timedelta(minutes=seq), "fields": fields})
    return rows


def test_lead_fold_equals_replay(spark):
    for seed, chunk in [(0, 1_000_000), (1, 7), (2, 1), (3, 25)]:
        rows = random_lead_log(seed)
        want = replay_leads(rows)
        leads, rejected = records.apply_lead_changes(log(spark, rows), chunk=chunk)
        got = {r["lead_id"]: r for r in leads.collect()}
        assert set(got) == set(want), seed
        for key, w in want.items():
            g = got[key]
            assert g["owner_uid"] == w["owner_uid"], (seed, key)
            for k in ("name", "status", "notes"):
                assert g[k] == w.get(k), (seed, key, k)
            total = w.get("total_auc")
            assert g["total_auc"] == (None if total is None else float(total))
            assert g["potential_auc"] == round(float(total or 0), 2)
            assert (g["created_at"], g["updated_at"]) == (w["created_at"], w["updated_at"])
        assert {r["seq"] for r in rejected.collect()} <= {r["seq"] for r in rows}


def test_contacts_need_a_live_lead_and_its_owner(spark):
    rows = [
        {"seq": 1, "entity": "contact", "op": "create", "record_key": "c0", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"lead_id": "L", "contact_date": "2025-06-01"}},
        {"seq": 2, "entity": "lead", "op": "create", "record_key": "L", "actor_uid": "u1", "actor_role": "assessor"},
        {"seq": 3, "entity": "contact", "op": "create", "record_key": "c1", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"lead_id": "L", "contact_date": "2025-07-10", "next_follow_up": "2025-08-01"}},
        {"seq": 4, "entity": "contact", "op": "create", "record_key": "c2", "actor_uid": "u2", "actor_role": "assessor",
         "fields": {"lead_id": "L", "contact_date": "2025-09-01"}},
        {"seq": 5, "entity": "lead", "op": "update", "record_key": "L", "actor_uid": "a", "actor_role": "admin",
         "fields": {"owner_uid": "u2"}},
        {"seq": 6, "entity": "contact", "op": "create", "record_key": "c3", "actor_uid": "u2", "actor_role": "assessor",
         "fields": {"lead_id": "L", "contact_date": "2025-05-01", "next_follow_up": ""}},
        {"seq": 7, "entity": "contact", "op": "create", "record_key": "c4", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"lead_id": "L", "contact_date": "2025-10-01"}},
    ]
    rollup, rejected, history = records.contact_rollup(log(spark, rows))
    assert [tuple(r) for r in rollup.collect()] == [("L", 2, D(2025, 5, 1), D(2025, 8, 1))]
    small_chunks = records.contact_rollup(log(spark, rows), chunk=2)[0]
    assert [tuple(r) for r in small_chunks.collect()] == [("L", 2, D(2025, 5, 1), D(2025, 8, 1))]
    assert sorted(r["contact_id"] for r in rejected.collect()) == ["c0", "c2", "c4"]
    assert [r["contact_id"] for r in history.collect()] == ["c1", "c3"]


def test_override_fold(spark):
    existing = table(spark, schemas.ADVISOR_OVERRIDES, [
        {"account_id": 1, "advisor": "old", "valid_from": D(2025, 1, 1), "created_at": T0},
        {"account_id": 2, "advisor": "keep", "valid_from": D(2025, 1, 1), "created_at": T0}])

    def ins(seq, acc, adv, role="admin"):
        return {"seq": seq, "entity": "override", "op": "insert", "record_key": f"{acc}", "actor_uid": "x",
                "actor_role": role, "fields": {"account_id": acc, "advisor": adv, "valid_from": "2025-01-01",
                                               "valid_to": None, "reason": ""}}

    rows = [ins(1, 1, "first"), {"seq": 2, "entity": "override", "op": "delete", "record_key": "1", "actor_uid": "x",
                                 "actor_role": "backoffice", "fields": {"account_id": 1, "valid_from": "2025-01-01"}},
            ins(3, 1, "after delete"), ins(4, 3, "refused", role="assessor")]
    folded, rejected = records.apply_override_changes(existing, log(spark, rows))
    assert sorted((r["account_id"], r["advisor"]) for r in folded.collect()) == [(1, "after delete"), (2, "keep")]
    assert [r["seq"] for r in rejected.collect()] == [4]


def test_tickets_and_approvals(spark):
    rows = [
        {"entity": "ticket", "op": "create", "record_key": "t1", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"title": "  Erro  ", "kind": "Bug", "priority": "Alta", "description": " d "}},
        {"entity": "ticket", "op": "create", "record_key": "t2", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"title": "x", "kind": "bug", "priority": "Alta"}},
        {"entity": "ticket", "op": "set_status", "record_key": "t1", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"status": "Concluído"}},
        {"entity": "ticket", "op": "set_status", "record_key": "t1", "actor_uid": "a", "actor_role": "admin",
         "fields": {"status": "Em análise"}},
        {"entity": "ticket", "op": "set_status", "record_key": "t1", "actor_uid": "a", "actor_role": "admin",
         "fields": {"status": "Fechado"}},
        {"entity": "approval", "op": "create", "record_key": "a1", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"client": "C", "valid_from": "2025-01-01", "valid_to": "2025-02-01", "note": None}},
        {"entity": "approval", "op": "attach_reply", "record_key": "a1", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"reply_name": "r.pdf", "reply_date": "2025-01-15"}},
        {"entity": "approval", "op": "update", "record_key": "a1", "actor_uid": "u2", "actor_role": "assessor",
         "fields": {"client": "not allowed"}},
        {"entity": "approval", "op": "create", "record_key": "a2", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"client": "D"}},
        {"entity": "approval", "op": "attach_reply", "record_key": "a2", "actor_uid": "u1", "actor_role": "assessor",
         "fields": {"reply_name": "s.pdf", "reply_date": "2025-01-15"}},
        {"entity": "approval", "op": "detach_reply", "record_key": "a2", "actor_uid": "b", "actor_role": "backoffice"},
        {"entity": "approval", "op": "create", "record_key": "a3", "actor_uid": "u1", "actor_role": "assessor"},
        {"entity": "approval", "op": "delete", "record_key": "a3", "actor_uid": "u1", "actor_role": "assessor"},
        {"entity": "approval", "op": "update", "record_key": "a3", "actor_uid": "u1", "actor_role": "admin",
         "fields": {"client": "ghost"}},
    ]
    df = log(spark, rows)
    t = [(r["ticket_id"], r["title"], r["status"], r["description"]) for r in records.ticket_status(df).collect()]
    assert t == [("t1", "Erro", "Em análise", "d")]
    approvals, rejected = records.approval_register(df)
    got = {r["approval_id"]: (r["client"], r["reply_name"], r["reply_date"]) for r in approvals.collect()}
    assert got == {"a1": ("C", "r.pdf", D(2025, 1, 15)), "a2": ("D", None, None)}


def test_committee_and_manual_products(spark):
    rows = [
        {"entity": "committee_pick", "op": "add", "record_key": "k", "actor_uid": "a", "actor_role": "admin",
         "fields": {"list_name": "portfolios", "item": "B"}},
        {"entity": "committee_pick", "op": "add", "record_key": "k", "actor_uid": "a", "actor_role": "admin",
         "fields": {"list_name": "portfolios", "item": "A"}},
        {"entity": "committee_pick", "op": "add", "record_key": "k", "actor_uid": "a", "actor_role": "admin",
         "fields": {"list_name": "fixed_income", "item": "F1"}},
        {"entity": "committee_pick", "op": "remove", "record_key": "k", "actor_uid": "a", "actor_role": "admin",
         "fields": {"list_name": "fixed_income", "item": "F1"}},
        {"entity": "manual_product", "op": "create", "record_key": "m1", "actor_uid": "a", "actor_role": "admin",
         "fields": {"name": "P", "minimum": "2500,5", "term_months": " 36", "yield_text": "", "maturity_date": "2026-01-01"}},
        {"entity": "manual_product", "op": "create", "record_key": "m2", "actor_uid": "a", "actor_role": "admin",
         "fields": {"name": "Q", "minimum": "5.000,00", "term_months": "36m"}},
        {"entity": "manual_product", "op": "create", "record_key": "m3", "actor_uid": "a", "actor_role": "admin",
         "fields": {"name": "R"}},
        {"entity": "manual_product", "op": "delete", "record_key": "m3", "actor_uid": "a", "actor_role": "admin"},
    ]
    df = log(spark, rows)
    assert [tuple(r) for r in catalog.committee_picks(df).collect()] == [("fixed_income", []), ("portfolios", ["A", "B"])]
    got = {r["product_id"]: (r["minimum"], r["term_months"], r["yield_text"], r["maturity_date"])
           for r in catalog.manual_product_catalog(df).collect()}
    assert got == {"m1": (Decimal("2500.5"), 36, None, D(2026, 1, 1)), "m2": (None, None, None, None)}


def test_manual_products_follow_privileged_changes_only(spark):
    def change(op, key, role, name):
        return {"entity": "manual_product", "op": op, "record_key": key, "actor_uid": name, "actor_role": role, "fields": {"name": name}}

    rows = [change("create", "m1", "assessor", "A"), change("create", "m1", "backoffice", "B"), change("create", "m1", "admin", "later"),
            change("create", "m2", "assessor", "C"), change("create", "m3", "admin", "old"), change("delete", "m3", "admin", ""),
            change("create", "m3", "admin", "D"), change("delete", "m3", "assessor", ""), change("create", "m4", "admin", "E"),
            change("delete", "m4", "backoffice", "")]
    assert {r.product_id: r["name"] for r in catalog.manual_product_catalog(log(spark, rows)).collect()} == {"m1": "B", "m3": "D"}


def test_refused_changes_are_listed_with_their_reason(spark):
    def change(entity, op, key, who, role="assessor", **fields):
        return {"entity": entity, "op": op, "record_key": key, "actor_uid": who, "actor_role": role, "fields": fields}

    steps = [
        (change("lead", "update", "l1", "u1", name="early"), "not_found"),
        (change("lead", "create", "l1", "u1"), None),
        (change("lead", "create", "l1", "u1"), "exists"),
        (change("contact", "create", "c1", "u2", lead_id="l1"), "forbidden"),
        (change("lead", "update", "l1", "u1", owner_uid="u2"), None),  # the owner stays
        (change("contact", "create", "c2", "u1", lead_id="l1"), None),
        (change("lead", "update", "l1", "u9", "admin", owner_uid="u2"), None),
        (change("lead", "update", "l1", "u1", name="x"), "forbidden"),
        (change("contact", "create", "c3", "u2", lead_id="l1"), None),
        (change("lead", "delete", "l1", "u2"), None),
        (change("lead", "create", "l1", "u2"), "exists"),
        (change("lead", "update", "l1", "u2"), "not_found"),
        (change("contact", "create", "c4", "u2", lead_id="l1"), "not_found"),
        (change("contact", "create", "c5", "u2"), "not_found"),
        (change("approval", "create", "l1", "u1"), None),
        (change("approval", "attach_reply", "l1", "u2"), "forbidden"),
        (change("approval", "delete", "none", "u2", "admin"), "not_found"),
    ]
    df = log(spark, [c for c, _ in steps])
    want = {i + 1: (c["entity"], c["op"], c["record_key"], c["actor_uid"], reason) for i, (c, reason) in enumerate(steps) if reason}
    for chunk in (1, 1_000_000):
        assert {r.seq: tuple(r)[1:] for r in records.refused_changes(df, chunk).collect()} == want
    assert sorted(r.contact_id for r in records.accepted_contacts(df).collect()) == ["c2", "c3"]


def test_record_tables_are_published_together(spark, data_dir, scratch, monkeypatch):
    from custody_analytics.plans import records as plans
    from custody_analytics.sinks.versions import read_published
    from tests.compare import multiset

    root, dest, tables = str(scratch / "office"), str(scratch / "records"), ("leads", "contacts", "approvals", "refused")
    changes = spark.read.parquet(str(data_dir / "sf0.01" / "change_log.parquet")).where("entity in ('lead', 'contact', 'approval')")
    middle = changes.selectExpr("percentile(seq, 0.5)").first()[0]
    changes.where(changes.seq <= middle).write.parquet(f"{root}/change_log.parquet")

    def stored():
        return {t: multiset(read_published(spark, dest, t).collect()) for t in tables}

    plans.run_record_changes(spark, root, dest)
    before = stored()
    changes.where(changes.seq > middle).write.mode("append").parquet(f"{root}/change_log.parquet")
    with monkeypatch.context() as m:  # the run stops after some of its tables
        m.setattr(records, "refused_changes", lambda log: log.selectExpr("raise_error('stopped') AS seq"))
        try:
            plans.run_record_changes(spark, root, dest)
            raise AssertionError("the run should stop")
        except Exception as err:
            assert "stopped" in str(err)
    assert stored() == before
    plans.run_record_changes(spark, root, dest)
    after = stored()
    assert after != before and after["leads"] == multiset(records.apply_lead_changes(changes)[0].collect())
    plans.run_record_changes(spark, root, dest)
    assert stored() == after
