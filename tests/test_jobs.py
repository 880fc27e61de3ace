"""Writers and write jobs: day partitions, append-only registries, exports, documents and reruns."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from custody_analytics import schemas
from custody_analytics.plans import loads, records
from custody_analytics.sinks import append_new, export_csv, publish_documents, write_snapshots
from custody_analytics.sources.tables import scan_table, table_path
from tests.builders import D, positions


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_write_snapshots_replaces_only_present_days(spark, scratch):
    path = str(scratch / "positions.parquet")
    day1 = positions(spark, [{"account_raw": "1", "snapshot_date": D(2025, 1, 1), "gross_value": 1}])
    day2 = positions(spark, [{"account_raw": "2", "snapshot_date": D(2025, 1, 2), "gross_value": 2}])
    write_snapshots(day1.unionByName(day2), path, "snapshot_date")
    again = positions(spark, [{"account_raw": "3", "snapshot_date": D(2025, 1, 2), "gross_value": 3}])
    write_snapshots(again, path, "snapshot_date")
    write_snapshots(again.where("false"), path, "snapshot_date")
    got = rows_of(scan_table(spark, str(scratch), "positions").select("account_raw", "snapshot_date"))
    assert got == [("1", D(2025, 1, 1)), ("3", D(2025, 1, 2))]


def test_append_new_never_rewrites_and_is_idempotent(spark, scratch):
    path = str(scratch / "first_seen.parquet")
    a = spark.createDataFrame([("1", D(2025, 1, 1)), (None, D(2025, 1, 1))], schemas.FIRST_SEEN)
    append_new(spark, a, path, "account", schemas.FIRST_SEEN)
    b = spark.createDataFrame([("1", D(2024, 1, 1)), ("2", D(2025, 2, 1))], schemas.FIRST_SEEN)
    append_new(spark, b, path, "account", schemas.FIRST_SEEN)
    append_new(spark, b, path, "account", schemas.FIRST_SEEN)
    got = rows_of(spark.read.schema(schemas.FIRST_SEEN).parquet(path).where(F.col("account").isNotNull()))
    assert got == [("1", D(2025, 1, 1)), ("2", D(2025, 2, 1))]


def test_daily_position_load_rerun_gives_same_tables(spark, data_dir, scratch):
    landing = str(data_dir / "sf0.001")
    warehouse = str(scratch / "warehouse")
    src = scan_table(spark, landing, "positions")
    write_snapshots(src, table_path(warehouse, "positions"), "snapshot_date")
    scan_table(spark, landing, "first_seen").write.parquet(table_path(warehouse, "first_seen"))

    first = loads.run_daily_position_load(spark, landing, warehouse)
    loaded_days = {r["request_date"] for r in first["outcomes"].where("outcome = 'loaded'").collect()}
    after_one = rows_of(scan_table(spark, warehouse, "positions"))
    seen_one = rows_of(scan_table(spark, warehouse, "first_seen"))
    assert loaded_days and all(d.weekday() < 5 for d in loaded_days)
    untouched = rows_of(src.where(~F.col("snapshot_date").isin(*loaded_days)))
    stored_other = rows_of(scan_table(spark, warehouse, "positions").where(~F.col("snapshot_date").isin(*loaded_days)))
    assert stored_other == untouched

    second = loads.run_daily_position_load(spark, landing, warehouse)
    assert second["outcomes"].where("outcome = 'loaded'").count() == 0
    assert rows_of(scan_table(spark, warehouse, "positions")) == after_one
    assert rows_of(scan_table(spark, warehouse, "first_seen")) == seen_one
    missing = loads.first_seen_rows(scan_table(spark, warehouse, "positions"), scan_table(spark, warehouse, "first_seen"))
    assert missing.count() == 0


def test_override_export_is_one_csv_with_header(spark, data_dir, scratch):
    out = records.run_override_export(spark, str(data_dir / "sf0.01"), str(scratch / "export"))
    files = sorted(Path(out).glob("part-*.csv"))
    assert len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0] == "account_id,advisor,valid_from,valid_to,reason,created_at,created_by"
    dates = [dt.datetime.strptime(line.split(",")[2], "%d/%m/%Y") for line in lines[1:]]
    assert dates == sorted(dates, reverse=True)


def test_publish_documents_upsert_and_full_refresh(spark):
    prev = spark.createDataFrame([("a", 1), ("b", 1)], "doc_id string, v int")
    new = spark.createDataFrame([("b", 2), ("c", 2)], "doc_id string, v int")
    assert rows_of(publish_documents(new, prev)) == [("a", 1), ("b", 2), ("c", 2)]
    assert rows_of(publish_documents(new, prev, full_refresh=True)) == [("b", 2), ("c", 2)]


def test_export_csv_keeps_order(spark, scratch):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int").orderBy(F.col("x").desc())
    out = export_csv(df, str(scratch / "x"))
    assert [line for line in next(Path(out).glob("part-*.csv")).read_text().splitlines()] == ["x", "3", "2", "1"]


def test_masked_copy_writes_joinable_tables(spark, data_dir, scratch):
    dest = str(scratch / "masked")
    written = records.run_masked_copy(spark, str(data_dir / "sf0.01"), dest)
    tables = ["advisor_base", "advisor_overrides", "positions", "revenue", "suitability"]
    assert written == dict.fromkeys(tables, "written")
    none = records.run_masked_copy(spark, str(scratch / "nothing-here"), str(scratch / "masked-nothing"))
    assert none == dict.fromkeys(tables, "missing")
    rev = scan_table(spark, dest, "revenue").select(F.col("account_id").cast("string").alias("a")).distinct()
    pos = scan_table(spark, dest, "positions").select(F.col("account_raw").alias("a")).distinct()
    assert rev.join(pos, "a").count() > 0


def test_daily_priority_documents_upsert_by_day(spark, data_dir, scratch):
    from custody_analytics.plans import priorities

    docs = str(scratch / "docs")
    root = str(data_dir / "sf0.01")
    first = priorities.run_daily_advisor_priorities(spark, root, docs, generated_at="2025-11-27 08:00:00")
    day1 = {r["doc_id"] for r in spark.read.parquet(first).collect()}
    (scratch / "docs" / "day=2025-11-27b").mkdir()  # what a stopped write leaves behind
    second = priorities.run_daily_advisor_priorities(spark, root, docs, generated_at="2025-11-28 08:00:00")
    again = priorities.run_daily_advisor_priorities(spark, root, docs, generated_at="2025-11-28 08:00:00")
    assert second == again
    rows = spark.read.parquet(second).collect()
    assert {r["doc_id"] for r in rows} == day1
    assert len(rows) == len(day1)
    refreshed = priorities.run_daily_advisor_priorities(spark, root, docs, generated_at="2025-11-28 08:00:00",
                                                        full_refresh=True)
    assert {r["doc_id"] for r in spark.read.parquet(refreshed).collect()} == day1


def test_write_jobs_rerun_to_the_same_tables(spark, data_dir, scratch):
    from custody_analytics.operators.periods import snapshot_as_of

    landing = str(data_dir / "sf0.01")
    wh = str(scratch / "wh")
    for _ in range(2):
        rejected = loads.run_weekly_suitability_load(spark, landing, wh)
        loads.run_model_portfolio_load(spark, landing, wh)
    suit = scan_table(spark, wh, "suitability")
    assert rows_of(suit) == rows_of(loads.weekly_suitability_load(spark, landing))
    assert rejected.count() == 1
    assert scan_table(spark, wh, "model_allocations").count() == loads.model_allocations_load(spark, landing).count()
    assert scan_table(spark, wh, "model_fundamentals").count() == loads.model_fundamentals_load(spark, landing).count()

    folded = str(scratch / "overrides-v2")
    refused = records.run_override_changes(spark, landing, folded)
    assert rows_of(spark.read.parquet(folded)) == rows_of(records.apply_override_changes(spark, landing))
    assert refused.where("reason = 'not_privileged'").count() == refused.count()

    write_snapshots(scan_table(spark, landing, "positions"), table_path(wh, "positions"), "snapshot_date")
    scan_table(spark, landing, "first_seen").write.parquet(table_path(wh, "first_seen"))
    added = loads.run_first_seen_refresh(spark, wh)
    assert rows_of(added) == rows_of(loads.first_seen_refresh(spark, landing))
    assert loads.run_first_seen_refresh(spark, wh).count() == 0

    bad = loads.run_lead_sheet_import(spark, landing, wh, "2025-12-01 09:00:00")
    leads = spark.read.parquet(table_path(wh, "sheet_leads"))
    imported = loads.lead_sheet_import(spark, landing)
    assert leads.count() == imported.where("outcome = 'accepted'").count()
    assert bad.count() == imported.where("outcome = 'rejected'").count()
    loads.run_lead_sheet_import(spark, landing, wh, "2025-12-02 09:00:00")
    assert spark.read.parquet(table_path(wh, "sheet_leads")).count() == leads.count()

    prior = snapshot_as_of(scan_table(spark, landing, "positions"), 30).select("snapshot_date").distinct().collect()
    assert [r[0] for r in prior] == [D(2025, 10, 29)]
