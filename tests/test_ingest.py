"""Landed responses: validation outcomes, the twelve position branches, loads and lead sheets.

All documents below are made up for the tests.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from custody_analytics import schemas
from custody_analytics.functions.documents import is_json_array, is_json_object
from custody_analytics.operators import ingest
from custody_analytics.plans import loads
from tests.builders import D, table


def responses(spark, rows):
    full = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("response_id", i + 1)
        r.setdefault("endpoint", "positions")
        r.setdefault("status", 200)
        if not isinstance(r.get("body"), str):
            r["body"] = json.dumps(r.get("body"))
        full.append(r)
    return table(spark, schemas.LANDED_RESPONSES, full)


def flat(spark, body, day=D(2025, 12, 1)):
    df = responses(spark, [{"account_raw": "1", "request_date": day, "body": body}])
    return ingest.flatten_positions(ingest.latest_position_responses(df)).collect()


def test_fund_without_acquisition_gives_one_zero_row_and_empty_list_none(spark):
    fund = {"Fund": {"BenchMark": "CDI", "FundName": "F", "ManagerName": "M", "FundCNPJCode": "1"}, "ShareValue": 2}
    rows = flat(spark, {"AccountNumber": "1", "InvestmentFund": [fund, dict(fund, Acquisition=[])]})
    assert len(rows) == 1
    r = rows[0]
    assert (r["asset_class"], r["quantity"], r["price"], r["gross_value"]) == ("Fundo", 0.0, 2.0, Decimal("0"))
    assert r["extra_info"] == "CNPJ: 1"


def test_current_account_truthiness_and_cash_names(spark):
    body = {"AccountNumber": "1", "Cash": [
        {"CurrentAccount": {"Value": 0}}, {"CurrentAccount": {"Value": "0"}}, {"CurrentAccount": {"Value": 12.5}},
        {"CurrentAccount": {}, "CashInvested": [
            {"Name": {"Nome": "Saldo", "Indexador": "CDI"}, "GrossValue": "100.5", "MaturityDate": "2026-01-02T00:00:00"},
            {"Name": "Texto", "GrossValue": 7}]}]}
    rows = flat(spark, body)
    current = sorted(r["gross_value"] for r in rows if r["subclass"] == "Conta Corrente")
    assert current == [Decimal("0"), Decimal("12.5")]
    invested = {r["name"]: (r["rate_index"], r["gross_value"], r["maturity_date"]) for r in rows
                if r["subclass"] == "Caixa Investido"}
    assert invested == {"Saldo": ("CDI", Decimal("100.5"), D(2026, 1, 2)), "Texto": (None, Decimal("7"), None)}


def test_all_branches_and_dates(spark):
    body = {
        "AccountNumber": " 001 ", "PositionDate": "2030-01-01",
        "FixedIncome": [{"IssuerType": "CDB", "AccountingGroupCode": "CDB X", "MaturityDate": "31/12/2026",
                         "GrossValue": 10, "NetValue": None}],
        "Equities": [{"OptionPositions": [{"OptionType": "CALL", "Ticker": "OPT1", "BuySell": "V", "TotalValue": -5,
                                           "StrikePrice": 9.5, "ReferenceAsset": {"Ticker": "ABCD3"},
                                           "AveragePrice": {"Price": 1.2}}],
                      "StockPositions": [{"Description": "Co", "GrossValue": 100, "IncomeTax": 1.5}],
                      "StockLendingPositions": [{"Ticker": "L1", "MarketValue": 3, "RatePorcent": 2,
                                                 "TransactionDate": "2025-01-01T10:00:00"}]}],
        "FixedIncomeStructuredNote": [{"AccountingGroupCode": "COE1", "FantasyName": "", "GrossValue": 1}],
        "CryptoCoin": [{"Asset": {"Type": "Cripto", "Name": "Coin", "Code": "C1"}, "GrossFinancial": 2}],
        "PensionInformations": [{"FundType": "VGBL", "GrossValue": 4}],
        "PendingSettlements": [{"Equities": [{"Transaction": "Dividendo", "FinancialValue": 5}],
                                "FixedIncome": [{"Transaction": "Juros", "FinancialValue": 6}]}],
        "CashCollateral": [{"ReserveType": "Margem", "FinancialValue": 7, "Protocol": "P1"}],
        "Derivative": [{"ignored": True}],
    }
    rows = flat(spark, body)
    classes = sorted(r["asset_class"] for r in rows)
    assert classes == sorted(["Renda Fixa", "Derivativo", "Ação", "Aluguel de Ações", "COE", "Cripto", "Previdência",
                              "Provento a Receber", "Provento a Receber", "Garantia"])
    by = {r["asset_class"]: r for r in rows}
    assert by["Renda Fixa"]["maturity_date"] is None and by["Renda Fixa"]["net_value"] == Decimal("0")
    assert by["Derivativo"]["extra_info"] == "Strike: 9.5 | Ref: ABCD3 | PM: 1.2"
    assert by["Derivativo"]["subclass"] == "Opção CALL" and by["Derivativo"]["net_value"] == Decimal("-5")
    assert by["Ação"]["net_value"] == Decimal("98.5")
    assert by["Aluguel de Ações"]["extra_info"] == "Taxa: 2% | Início: 2025-01-01"
    assert by["COE"]["name"] == "COE1"
    assert all(r["snapshot_date"] == D(2025, 12, 1) for r in rows)
    assert all(r["account_raw"] == " 001 " for r in rows)


def test_position_outcomes(spark):
    ok = {"AccountNumber": "1"}
    df = responses(spark, [
        {"response_id": 1, "account_raw": "1", "request_date": D(2025, 12, 1), "body": ok},        # superseded
        {"response_id": 2, "account_raw": "001", "request_date": D(2025, 12, 1), "body": ok},      # loaded
        {"response_id": 3, "account_raw": "2", "request_date": D(2025, 12, 1), "body": ok, "status": 429},
        {"response_id": 4, "account_raw": "3", "request_date": D(2025, 12, 1), "body": '{"AccountNumber": "3"'},
        {"response_id": 5, "account_raw": "4", "request_date": D(2025, 12, 1), "body": {"AccountNumber": " "}},
        {"response_id": 6, "account_raw": "5", "request_date": D(2025, 12, 6), "body": ok},        # Saturday
        {"response_id": 7, "account_raw": "6", "request_date": D(2025, 11, 28), "body": ok},       # stored
        {"response_id": 8, "account_raw": "7", "request_date": D(2025, 12, 8), "body": ok},        # after as_of
    ])
    stored = spark.createDataFrame([(D(2025, 11, 28),)], "snapshot_date date")
    got = {r["response_id"]: (r["outcome"], r["reason"]) for r in
           ingest.position_outcomes(df, stored, D(2025, 12, 5)).collect()}
    assert got == {1: ("superseded", None), 2: ("loaded", None), 3: ("rejected", "status"),
                   4: ("rejected", "invalid_json"), 5: ("rejected", "no_account"), 6: ("skipped", None),
                   7: ("skipped", None), 8: ("skipped", None)}


def test_unreadable_numbers_refuse_the_document(spark):
    def stock(**numbers):
        return {"AccountNumber": "1", "Equities": [{"StockPositions": [{"Description": "Co", **numbers}]}]}

    bodies = [stock(), stock(GrossValue=None), stock(GrossValue="12.5", IncomeTax=2), stock(GrossValue="1.234,56"),
              stock(GrossValue=5e14), stock(GrossValue=100, IncomeTax="-"), stock(Quantity="many")]
    df = responses(spark, [{"account_raw": str(i), "request_date": D(2025, 12, 1), "body": b} for i, b in enumerate(bodies)])
    stored = spark.createDataFrame([], "snapshot_date date")
    got = {r["response_id"]: (r["outcome"], r["reason"]) for r in
           ingest.position_outcomes(df, stored, D(2025, 12, 5)).collect()}
    assert got == {i: ("loaded", None) if i <= 3 else ("rejected", "bad_number") for i in range(1, 8)}
    rows = ingest.flatten_positions(ingest.latest_position_responses(df)).collect()
    assert sorted(r["net_value"] for r in rows) == [0, 0, Decimal("10.5")]


def test_only_one_whole_json_object_is_a_document(spark):
    cases = {'{"a": 1}': True, ' {"a": 1}\n': True, "{}": True, '{"a": 1, "a": 2}': True, '{"a": 1} trailing': False,
             '{"a": 1}{"a": 2}': False, '{"a": 1}, {"a": 2}': False, '{"a": 1}] x': False, "{'a': 1}": False,
             '[{"a": 1}]': False, "5": False, "null": False, "": False, '{"a": 1': False}
    df = spark.createDataFrame(list(cases.items()), "body string, want boolean")
    got = {r[0]: r[1] for r in df.select("body", is_json_object(F.col("body"))).collect()}
    assert got == cases


def test_bodies_are_parsed_once_and_stay_out_of_the_search_for_the_latest(spark, data_dir):
    df = loads.flatten_positions(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    latest = plan[plan.index("LeftSemi"):]
    assert latest.count("body#") <= plan.count("Relation [") * 2 and "Aggregate" in latest


def test_missing_snapshots_are_unstored_weekdays_per_account(spark):
    accounts = spark.createDataFrame([("1",), ("2",)], "account_raw string")
    stored = spark.createDataFrame([(D(2025, 12, 1),)], "snapshot_date date")
    got = sorted(tuple(r) for r in ingest.missing_snapshots(accounts, stored, D(2025, 11, 29), D(2025, 12, 3)).collect())
    assert got == [("1", D(2025, 12, 2)), ("1", D(2025, 12, 3)), ("2", D(2025, 12, 2)), ("2", D(2025, 12, 3))]


def test_suitability_latest_response_and_lenient_dates(spark):
    df = responses(spark, [
        {"response_id": 1, "endpoint": "suitability", "account_raw": " 9", "request_date": D(2025, 12, 1),
         "body": {"description": "Moderado", "code": "M1", "initDate": "2024-01-01T00:00:00", "expirationDate": ""}},
        {"response_id": 2, "endpoint": "suitability", "account_raw": " 9", "request_date": D(2025, 12, 1),
         "body": {"description": "Arrojado", "code": "A1", "initDate": "bad", "expirationDate": "2026-01-01"}},
        {"response_id": 3, "endpoint": "suitability", "account_raw": "8", "request_date": D(2025, 12, 1),
         "body": {"description": "x"}, "status": 401},
    ])
    accepted, rejected = ingest.split_suitability(df)
    rows = ingest.flatten_suitability(accepted).collect()
    assert [(r["account_raw"], r["profile"], r["valid_from"], r["expires_on"]) for r in rows] == [
        (" 9", "Arrojado", None, D(2026, 1, 1))]
    assert [(r["account_raw"], r["reason"]) for r in rejected.collect()] == [("8", "status")]


def test_portfolio_loads(spark):
    alloc = [{"name": "P1", "typeInitial": "R", "validityStart": "2025-01-01", "weight": 1,
              "previousProfitability": "1.5", "assets": [{"weight": "0.25", "asset": {"ticker": "T1", "sector": {"name": "S"}}},
                                                         {"weight": 0.75, "asset": {"ticker": "T2"}}]},
             {"name": "Empty", "assets": []}, {"name": "Missing"}]
    fund = [{"name": "", "id": "pf-9", "inAssets": [{"asset": {"company": "C", "currentFundamentals": {"pl": 3}}}]}]
    df = responses(spark, [
        {"response_id": 1, "endpoint": "allocations", "request_date": D(2025, 12, 1), "body": alloc},
        {"response_id": 2, "endpoint": "allocations", "request_date": D(2025, 12, 1), "body": "[broken"},
        {"response_id": 3, "endpoint": "fundamentals", "request_date": D(2025, 12, 1), "body": fund},
    ])
    a = ingest.flatten_allocations(ingest.latest_array_responses(df.where(F.col("endpoint") == "allocations")))
    assert sorted((r["portfolio"], r["ticker"], r["weight"], r["previous_return"], r["sector"]) for r in a.collect()) == [
        ("P1", "T1", 0.25, 1.5, "S"), ("P1", "T2", 0.75, 1.5, None)]
    f = ingest.flatten_fundamentals(ingest.latest_array_responses(df.where(F.col("endpoint") == "fundamentals")))
    assert [(r["portfolio"], r["price_earnings"]) for r in f.collect()] == [("pf-9", 3.0)]


def test_lead_sheet_import(spark):
    # Made-up sheet lines.
    rows = [
        {"upload_id": 1, "line_no": 1, "owner_uid": "u1", "name": "⚠ legenda"},
        {"upload_id": 1, "line_no": 2, "owner_uid": "u1", "name": "   "},
        {"upload_id": 1, "line_no": 3, "owner_uid": "u1", "name": " Ana ", "total_auc": "12,5", "custody_auc": "1.234,56",
         "ranking": "Desafio", "temperature": "quente"},
        {"upload_id": 1, "line_no": 4, "owner_uid": "u1", "name": "Bia", "ranking": "bogus", "temperature": "x"},
        {"upload_id": 1, "line_no": 5, "owner_uid": "u1", "name": "Caio", "total_auc": "10", "custody_auc": "2.5",
         "ranking": " ", "temperature": "LEAD"},
    ]
    got = {r["line_no"]: (r["outcome"], r["error"], r["name"], r["total_auc"], r["custody_auc"], r["potential_auc"])
           for r in ingest.import_leads(table(spark, schemas.LEAD_SHEET, rows)).collect()}
    assert got == {3: ("rejected", "temperature", "Ana", 12.5, None, 12.5), 4: ("rejected", "ranking", "Bia", None, None, 0.0),
                   5: ("accepted", None, "Caio", 10.0, 2.5, 7.5)}


def test_split_responses_generic(spark):
    df = responses(spark, [
        {"response_id": 1, "account_raw": "1", "request_date": D(2025, 12, 1), "body": {"AccountNumber": "1"}},
        {"response_id": 2, "account_raw": "2", "request_date": D(2025, 12, 1), "body": {"Other": 1}},
        {"response_id": 3, "account_raw": "3", "request_date": D(2025, 12, 1), "body": "{", "status": 500},
    ])
    accepted, rejected = ingest.split_responses(df, "AccountNumber")
    assert [r["response_id"] for r in accepted.collect()] == [1]
    assert sorted((r["response_id"], r["reason"]) for r in rejected.collect()) == [(2, "missing_AccountNumber"),
                                                                                   (3, "status")]


def test_listed_accounts_and_csv_sheets(spark, scratch):
    from custody_analytics.plans import loads

    lists = responses(spark, [{"endpoint": "accounts", "request_date": D(2025, 12, 1),
                               "body": {"accounts": [" 001 ", "2", "", None, "2"]}}])
    assert sorted(r[0] for r in ingest.listed_accounts(lists).collect()) == ["001", "2"]
    # Made-up sheet saved as CSV.
    (scratch / "lead_sheet.csv").write_text(
        "upload_id,line_no,owner_uid,name,phone,email,old_account,source,total_auc,custody_auc,ranking,temperature,status,notes\n"
        "7,1,u9,Ana,,,,,\"12,5\",,Desafio,LEAD,,\n")
    rows = loads.lead_sheet_import(spark, str(scratch), fmt="csv").collect()
    assert [(r["line_no"], r["outcome"], r["total_auc"]) for r in rows] == [(1, "accepted", 12.5)]


def test_large_and_small_numbers_keep_their_value(spark):
    body = {"AccountNumber": "1", "FixedIncome": [{"GrossValue": 15707753.25, "NetValue": "15707753.25",
                                                   "Quantity": 0.0001, "Price": 1e3}]}
    r = flat(spark, body)[0]
    assert (r["gross_value"], r["net_value"], r["quantity"], r["price"]) == (
        Decimal("15707753.25"), Decimal("15707753.25"), 0.0001, 1000.0)


def test_labels_print_plain_numbers(spark):
    body = {"AccountNumber": "1", "CryptoCoin": [{"Asset": {"Code": "C"}, "CostBasis": 15707753.25}],
            "Equities": [{"OptionPositions": [{"StrikePrice": 0.0001, "ReferenceAsset": {"Ticker": "X"},
                                               "AveragePrice": {"Price": 12}}]}]}
    labels = sorted(r["extra_info"] for r in flat(spark, body))
    assert labels == ["CostBasis: 15707753.25 | Código: ", "Strike: 0.0001 | Ref: X | PM: 12"]


def test_only_one_whole_json_array_is_a_portfolio_list(spark):
    cases = {"[]": True, ' [1, {"a": 2}]\n': True, "[1] trailing": False, "[1], [2]": False, '{"a": []}': False, "[1": False, "null": False, "": False}
    df = spark.createDataFrame([(c,) for c in cases], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_json_array(F.col("body"))).collect()} == cases


def test_numbers_beyond_their_column_refuse_the_document(spark):
    bodies = [f'{{"AccountNumber": "1", "FixedIncome": [{{"Quantity": {n}, "GrossValue": 1}}]}}' for n in ("1e300", "1e400", "-1e400", '"Infinity"')]
    rows = responses(spark, [{"response_id": i, "account_raw": str(i), "body": b} for i, b in enumerate(bodies)])
    assert [r.reason for r in ingest.read_positions(rows).orderBy("response_id").collect()] == [None, "bad_number", "bad_number", "bad_number"]
