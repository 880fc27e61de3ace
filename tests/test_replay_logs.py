"""Folds of the sample change logs equal a one-by-one replay of the same logs in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from custody_analytics.operators import records
from custody_analytics.sources.tables import scan_table

PRIV = ("admin", "backoffice")


def amount(v):
    if v is None:
        return None
    t = str(v).replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


def day(v):
    if not isinstance(v, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v[:10]):
        return None
    try:
        return dt.date.fromisoformat(v[:10])
    except ValueError:
        return None


def text(v):
    """A field value as the text a JSON path lookup returns (numbers as written, objects as JSON)."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def load_log(path):
    rows = pq.read_table(path).to_pylist()
    for r in rows:
        r["f"] = json.loads(r["fields"])
        r["changed_at"] = r["changed_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return sorted(rows, key=lambda r: r["seq"])


def replay_owned(rows, entity, owner_field):
    """Records of one entity after applying each change in order; also the owner at every seq."""
    recs, gone, owner_at = {}, set(), {}
    for r in rows:
        if r["entity"] != entity:
            continue
        key, f = r["record_key"], r["f"]
        rec = recs.get(key)
        if key in gone:
            continue
        if r["op"] == "create":
            if rec is None:
                recs[key] = {"owner": r["actor_uid"], "fields": {k: text(v) for k, v in f.items() if v is not None},
                             "created_at": r["changed_at"], "updated_at": r["changed_at"], "reply": (None, None)}
            continue
        if rec is None:
            continue
        if not (r["actor_role"] in PRIV or r["actor_uid"] == rec["owner"]):
            continue
        rec["updated_at"] = r["changed_at"]
        if r["op"] == "delete":
            gone.add(key)
            del recs[key]
        elif r["op"] == "update":
            for k, v in f.items():
                if v is None:
                    continue
                if owner_field and k == owner_field:
                    if r["actor_role"] in PRIV:
                        rec["owner"] = v
                else:
                    rec["fields"][k] = text(v)
        elif r["op"] == "attach_reply":
            rec["reply"] = (text(f.get("reply_name")), text(f.get("reply_date")))
        elif r["op"] == "detach_reply":
            rec["reply"] = (None, None)
    return recs


def samples(data_dir):
    return [data_dir / s for s in ("sf0.01", "odd") if (data_dir / s).exists()]


def test_leads_equal_replay(spark, data_dir):
    for root in samples(data_dir):
        want = replay_owned(load_log(root / "change_log.parquet"), "lead", "owner_uid")
        got = {r["lead_id"]: r for r in records.apply_lead_changes(scan_table(spark, str(root), "change_log"))[0].collect()}
        assert set(got) == set(want), root
        for key, w in want.items():
            g, f = got[key], w["fields"]
            assert g["owner_uid"] == w["owner"], key
            assert [g[c] for c in ("name", "status", "ranking", "temperature", "notes")] == [
                f.get(c) for c in ("name", "status", "ranking", "temperature", "notes")], key
            assert (g["total_auc"], g["custody_auc"]) == (amount(f.get("total_auc")), amount(f.get("custody_auc")))
            assert g["potential_auc"] == pytest.approx(round((amount(f.get("total_auc")) or 0)
                                                             - (amount(f.get("custody_auc")) or 0), 2))
            assert (g["created_at"], g["updated_at"]) == (w["created_at"], w["updated_at"])


def test_approvals_equal_replay(spark, data_dir):
    for root in samples(data_dir):
        want = replay_owned(load_log(root / "change_log.parquet"), "approval", None)
        got = {r["approval_id"]: r for r in records.approval_register(scan_table(spark, str(root), "change_log"))[0].collect()}
        assert set(got) == set(want), root
        for key, w in want.items():
            g, f = got[key], w["fields"]
            assert [g[c] for c in ("client", "client_email", "kind", "note")] == [
                f.get(c) for c in ("client", "client_email", "kind", "note")], key
            assert (g["valid_from"], g["valid_to"]) == (day(f.get("valid_from")), day(f.get("valid_to"))), key
            assert (g["reply_name"], g["reply_date"]) == (w["reply"][0], day(w["reply"][1])), key
            assert (g["owner_uid"], g["created_at"], g["updated_at"]) == (w["owner"], w["created_at"], w["updated_at"])


def test_contacts_equal_replay(spark, data_dir):
    for root in samples(data_dir):
        rows = load_log(root / "change_log.parquet")
        leads, gone, contacts = {}, set(), {}
        for r in rows:
            if r["entity"] == "lead":
                key = r["record_key"]
                if key in gone:
                    continue
                if r["op"] == "create":
                    leads.setdefault(key, r["actor_uid"])
                    continue
                if key not in leads or not (r["actor_role"] in PRIV or r["actor_uid"] == leads[key]):
                    continue
                if r["op"] == "delete":
                    gone.add(key)
                    del leads[key]
                elif r["op"] == "update" and r["f"].get("owner_uid") is not None and r["actor_role"] in PRIV:
                    leads[key] = r["f"]["owner_uid"]
            elif r["entity"] == "contact" and r["op"] == "create":
                lead = r["f"].get("lead_id")
                if lead in leads and (r["actor_role"] in PRIV or r["actor_uid"] == leads[lead]):
                    contacts.setdefault(lead, []).append(r)
        want = {}
        for lead, cs in contacts.items():
            if lead not in leads:
                continue
            follow = [c for c in cs if c["f"].get("next_follow_up")]
            want[lead] = (len(cs), day(cs[-1]["f"].get("contact_date")),
                          day(follow[-1]["f"]["next_follow_up"]) if follow else None)
        rollup, _, history = records.contact_rollup(scan_table(spark, str(root), "change_log"))
        got = {r["lead_id"]: (r["n_contacts"], r["last_contact"], r["next_follow_up"]) for r in rollup.collect()}
        assert got == want, root
        want_history = sorted((lead, c["record_key"]) for lead, cs in contacts.items() if lead in leads for c in cs)
        assert sorted((r["lead_id"], r["contact_id"]) for r in history.collect()) == want_history
