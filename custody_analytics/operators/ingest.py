"""Ingestion of landed custodian responses and uploaded sheets.

Responses arrive as ``(response_id, endpoint, account_raw, request_date, status, body)`` rows with the
JSON body as text. Bodies are parsed with ``from_json`` against declared schemas whose leaves are
strings (custodians send numbers both bare and quoted); numbers are cast afterwards. Every branch is
flattened with higher-order functions inside the JVM and exploded once with ``inline``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date, lenient_date
from custody_analytics.functions.documents import is_json_array, is_json_object, json_document, with_computed
from custody_analytics.functions.keys import canonical_account, strip_ws
from custody_analytics.functions.text import blank_to_null

# ── Validation ──────────────────────────────────────────────────────────────


def latest_response(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Flag ``is_latest``: the greatest ``response_id`` per key (a retry supersedes earlier attempts).

    The maximum is an aggregate joined back on the key (null keys included), so a key with very many
    retries is pre-aggregated rather than gathered in one task.
    """
    top = responses.groupBy(*keys).agg(F.max("response_id").alias("_top"))
    cond = [responses[k].eqNullSafe(top[k]) for k in keys]
    joined = responses.join(top, cond, "left").select(responses["*"], top["_top"])
    return joined.withColumn("is_latest", F.col("response_id") == F.col("_top")).drop("_top")


def response_states(responses: DataFrame, stored_days: DataFrame, as_of) -> DataFrame:
    """``response_id, account, request_date, state, failed`` of landed position responses, without reading bodies.

    ``state`` is ``skipped`` when the day is already stored, a weekend or after ``as_of``, and otherwise
    ``superseded`` unless it is the latest response of its account and day. ``failed`` is ``status`` unless
    that is 200. ``stored_days`` has one column ``snapshot_date`` with distinct stored days.
    """
    a = as_date(as_of)
    stored = stored_days.select(F.col("snapshot_date").alias("request_date"), F.lit(True).alias("_stored"))
    r = responses.select("response_id", canonical_account(F.col("account_raw")).alias("account"), "request_date",
                         "status").join(F.broadcast(stored), "request_date", "left")  # one row per calendar day
    skipped = F.coalesce(F.col("_stored"), F.lit(False)) | (F.weekday("request_date") >= 5) | (F.col("request_date") > a)
    r = r.withColumn("_skip", skipped)
    top = r.groupBy("account", "request_date").agg(
        F.max(F.when(~F.col("_skip"), F.col("response_id"))).alias("_top"))
    r = r.join(top, [r["account"].eqNullSafe(top["account"]), r["request_date"].eqNullSafe(top["request_date"])],
               "left").select(r["*"], top["_top"])
    state = F.when(F.col("_skip"), "skipped").when(F.col("response_id") != F.col("_top"), "superseded")
    failed = F.when(F.col("status") != 200, "status")
    return r.select("response_id", "account", "request_date", state.alias("state"), failed.alias("failed"))


def read_open_responses(responses: DataFrame, states: DataFrame) -> DataFrame:
    """The bodies that may load, read by ``read_positions``."""
    open_ = states.where("state is null and failed is null").select("response_id")
    return read_positions(responses.join(open_, "response_id", "left_semi"))


def outcomes_of(states: DataFrame, read: DataFrame) -> DataFrame:
    """``response_id, account, request_date, outcome, reason``: the states completed by what was read."""
    refused = read.where("reason is not null").groupBy("response_id").agg(F.min("reason").alias("_why"))
    reason = F.when(F.col("state").isNull(), F.coalesce("failed", "_why"))
    outcome = F.coalesce("state", F.when(reason.isNotNull(), "rejected").otherwise("loaded"))
    return states.join(refused, "response_id", "left").select(
        "response_id", "account", "request_date", outcome.alias("outcome"), reason.alias("reason"))


def position_outcomes(responses: DataFrame, stored_days: DataFrame, as_of) -> DataFrame:
    """Outcome of every landed position response for a load on ``as_of``.

    A latest response that is not skipped is ``rejected`` (reason ``status``, ``invalid_json``, ``no_account``
    or ``bad_number``) or ``loaded``. Only bodies that may load are read.
    """
    states = response_states(responses, stored_days, as_of)
    return outcomes_of(states, read_open_responses(responses, states))


def latest_position_responses(responses: DataFrame) -> DataFrame:
    """The latest response per account and day, where its status is 200; bodies are fetched for those only."""
    narrow = responses.select("response_id", "request_date", "status",
                              canonical_account(F.col("account_raw")).alias("account"))
    latest = latest_response(narrow, ["account", "request_date"]).where(F.col("is_latest") & (F.col("status") == 200))
    return responses.join(latest.select("response_id"), "response_id", "left_semi")


# ── Position documents ─────────────────────────────────────────────────────

_S = "string"
_FIXED_INCOME = (
    "IssuerType string, AccountingGroupCode string, Ticker string, ISIN string, Issuer string, "
    "IndexYieldRate string, MaturityDate string, Quantity string, Price string, GrossValue string, "
    "IncomeTax string, IOFTax string, NetValue string"
)
_SETTLEMENT = "Transaction string, Description string, Ticker string, SettlementDate string, FinancialValue string"
POSITION_DOCUMENT = (
    "AccountNumber string, PositionDate string, "
    f"FixedIncome array<struct<{_FIXED_INCOME}>>, "
    "InvestmentFund array<struct<Fund: struct<BenchMark: string, FundName: string, ManagerName: string, "
    "FundCNPJCode: string>, ShareValue: string, Acquisition: array<struct<NumberOfShares: string, "
    "GrossAssetValue: string, IncomeTax: string, VirtualIOF: string, NetAssetValue: string>>>>, "
    "Equities array<struct<"
    "OptionPositions: array<struct<OptionType: string, Ticker: string, BuySell: string, MaturityDate: string, "
    "Quantity: string, MarketPremium: string, TotalValue: string, StrikePrice: string, "
    "ReferenceAsset: struct<Ticker: string>, AveragePrice: struct<Price: string>>>, "
    "StockPositions: array<struct<SectorDescription: string, Description: string, Ticker: string, "
    "ISINCode: string, Quantity: string, MarketPrice: string, GrossValue: string, IncomeTax: string, "
    "PrevClose: string, EquityTypeDescription: string>>, "
    "StockLendingPositions: array<struct<LendingType: string, Ticker: string, MaturityDate: string, "
    "Quantity: string, MarketPrice: string, MarketValue: string, IRTax: string, TotalValue: string, "
    "RatePorcent: string, TransactionDate: string>>>>, "
    "Cash array<struct<CurrentAccount: string, CashInvested: array<struct<Name: string, MaturityDate: string, "
    "Quantity: string, CostPrice: string, GrossValue: string, IncomeTax: string, IofTax: string, "
    "NetValue: string>>>>, "
    "FixedIncomeStructuredNote array<struct<AccountingGroupCode: string, FantasyName: string, Ticker: string, "
    "Issuer: string, ReferenceIndexName: string, MaturityDate: string, Quantity: string, Price: string, "
    "GrossValue: string, IncomeTax: string, IOFTax: string, NetValue: string, ReferenceIndexValue: string, "
    "CostPrice: string>>, "
    "CryptoCoin array<struct<Asset: struct<Type: string, Name: string, Code: string, ProductCode: string>, "
    "Quantity: string, MarketPrice: string, GrossFinancial: string, IncomeTax: string, IOFTax: string, "
    "Financial: string, CostBasis: string>>, "
    "PensionInformations array<struct<FundType: string, CertificateName: string, CorporateName: string, "
    "TaxRegime: string, CostPrice: string, GrossValue: string, NetValue: string, CorporateCNPJ: string, "
    "CertificateStatus: string, IncomeType: string>>, "
    f"PendingSettlements array<struct<Equities: array<struct<{_SETTLEMENT}>>, "
    f"FixedIncome: array<struct<{_SETTLEMENT}>>>>, "
    "CashCollateral array<struct<ReserveType: string, BlockedMethod: string, FinancialValue: string, "
    "Protocol: string>>"
)

# Output fields of one flattened holding, before numbers are cast. Numbers stay text until the end.
_ROW_TEXT = ["asset_class", "subclass", "name", "ticker", "isin", "issuer", "rate_index", "maturity", "side",
             "quantity", "price", "gross", "tax", "iof", "net", "extra_info"]


def _num(c: Column) -> Column:
    """A listed number: missing or null reads as 0."""
    return F.coalesce(c, F.lit("0"))


def plain_number(text: Column) -> Column:
    """Numbers that JSON parsing rendered in exponent form (``1.5E7``) back in plain decimal notation."""
    d = F.regexp_replace(text.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    return F.when(text.rlike(r"^-?[0-9.]+[eE][-+]?[0-9]+$"), F.regexp_replace(d, r"\.$", "")).otherwise(text)


def _label(*pairs: tuple[str, Column]) -> Column:
    """``label: value`` pairs joined by `` | ``; a missing value prints as empty."""
    parts = []
    for label, value in pairs:
        parts.append(F.concat(F.lit(f"{label}: "), F.coalesce(plain_number(value), F.lit(""))))
    return F.concat_ws(" | ", *parts)


def _row(asset_class: str | Column, subclass=None, name=None, ticker=None, isin=None, issuer=None,
         rate_index=None, maturity=None, side=None, quantity=None, price=None, gross=None, tax=None, iof=None,
         net=None, extra_info=None) -> Column:
    vals = {
        "asset_class": F.lit(asset_class) if isinstance(asset_class, str) else asset_class,
        "subclass": subclass, "name": name, "ticker": ticker, "isin": isin, "issuer": issuer,
        "rate_index": rate_index, "maturity": maturity, "side": side, "quantity": quantity, "price": price,
        "gross": gross, "tax": tax, "iof": iof, "net": net, "extra_info": extra_info,
    }
    return F.struct(*[(v if v is not None else F.lit(None).cast(_S)).cast(_S).alias(k) for k, v in vals.items()])


def _each(arr: Column, fn) -> Column:
    """Map every element of an array (absent arrays read as empty)."""
    return F.transform(F.coalesce(arr, F.array()), fn)


def _flat(arr: Column, fn) -> Column:
    """Map every element to an array of rows and concatenate them."""
    return F.flatten(F.transform(F.coalesce(arr, F.array()), fn))


def position_rows(doc: Column) -> Column:
    """All holdings of one parsed position document as an array of text rows, branch by branch."""
    fixed_income = _each(doc["FixedIncome"], lambda x: _row(
        "Renda Fixa", x["IssuerType"], x["AccountingGroupCode"], x["Ticker"], x["ISIN"], x["Issuer"],
        x["IndexYieldRate"], x["MaturityDate"], None, _num(x["Quantity"]), _num(x["Price"]),
        _num(x["GrossValue"]), _num(x["IncomeTax"]), _num(x["IOFTax"]), _num(x["NetValue"])))

    def fund(f):
        # A fund without acquisitions (key missing or null) still yields one zero-valued row; [] yields none.
        acq = F.when(f["Acquisition"].isNull(), F.array(F.lit(None).cast(
            "struct<NumberOfShares:string,GrossAssetValue:string,IncomeTax:string,VirtualIOF:string,"
            "NetAssetValue:string>"))).otherwise(f["Acquisition"])
        return F.transform(acq, lambda a: _row(
            "Fundo", f["Fund"]["BenchMark"], f["Fund"]["FundName"], None, None, f["Fund"]["ManagerName"], None,
            None, None, _num(a["NumberOfShares"]), _num(f["ShareValue"]), _num(a["GrossAssetValue"]),
            _num(a["IncomeTax"]), _num(a["VirtualIOF"]), _num(a["NetAssetValue"]),
            _label(("CNPJ", f["Fund"]["FundCNPJCode"]))))

    funds = _flat(doc["InvestmentFund"], fund)

    options = _flat(doc["Equities"], lambda e: _each(e["OptionPositions"], lambda o: _row(
        "Derivativo", F.concat(F.lit("Opção "), F.coalesce(o["OptionType"], F.lit(""))), o["Ticker"], o["Ticker"],
        None, None, None, o["MaturityDate"], o["BuySell"], _num(o["Quantity"]), _num(o["MarketPremium"]),
        _num(o["TotalValue"]), None, None, _num(o["TotalValue"]),
        _label(("Strike", o["StrikePrice"]), ("Ref", o["ReferenceAsset"]["Ticker"]),
               ("PM", o["AveragePrice"]["Price"])))))

    def stock_net(s):
        gross = _num(s["GrossValue"]).try_cast("decimal(20,6)")
        tax = _num(s["IncomeTax"]).try_cast("decimal(20,6)")
        return (gross - tax).cast(_S)

    stocks = _flat(doc["Equities"], lambda e: _each(e["StockPositions"], lambda s: _row(
        "Ação", s["SectorDescription"], s["Description"], s["Ticker"], s["ISINCode"], None, None, None, None,
        _num(s["Quantity"]), _num(s["MarketPrice"]), _num(s["GrossValue"]), _num(s["IncomeTax"]), None,
        stock_net(s), _label(("PrevClose", s["PrevClose"]), ("Tipo", s["EquityTypeDescription"])))))

    lending = _flat(doc["Equities"], lambda e: _each(e["StockLendingPositions"], lambda s: _row(
        "Aluguel de Ações", s["LendingType"], s["Ticker"], s["Ticker"], None, None, None, s["MaturityDate"], None,
        _num(s["Quantity"]), _num(s["MarketPrice"]), _num(s["MarketValue"]), _num(s["IRTax"]), None,
        _num(s["TotalValue"]),
        _label(("Taxa", F.concat(F.coalesce(s["RatePorcent"], F.lit("")), F.lit("%"))),
               ("Início", F.substring(s["TransactionDate"], 1, 10))))))

    def current_account(c):
        raw = c["CurrentAccount"]
        value = F.get_json_object(raw, "$.Value")
        quoted = raw.rlike(r'"Value"\s*:\s*"')
        # Only a truthy value yields a row: a non-empty string ("0" included), or a non-zero number.
        truthy = F.when(quoted, value != "").otherwise(
            F.coalesce(value.try_cast("double") != 0, (value.isNotNull()) & ~value.isin("false", "null", "0")))
        row = _row("Caixa", F.lit("Conta Corrente"), F.lit("Conta Corrente"), gross=value, net=value)
        return F.when(F.coalesce(truthy, F.lit(False)), F.array(row)).otherwise(F.array())

    def invested(i):
        name = i["Name"]
        is_obj = F.coalesce(F.json_object_keys(name).isNotNull(), F.lit(False))
        return _row("Caixa", F.lit("Caixa Investido"),
                    F.when(is_obj, F.get_json_object(name, "$.Nome")).otherwise(name), None, None, None,
                    F.when(is_obj, F.get_json_object(name, "$.Indexador")), i["MaturityDate"], None,
                    _num(i["Quantity"]), _num(i["CostPrice"]), _num(i["GrossValue"]), _num(i["IncomeTax"]),
                    _num(i["IofTax"]), _num(i["NetValue"]))

    cash = _flat(doc["Cash"], lambda c: F.concat(current_account(c), _each(c["CashInvested"], invested)))

    notes = _each(doc["FixedIncomeStructuredNote"], lambda x: _row(
        "COE", x["AccountingGroupCode"],
        F.coalesce(F.when(x["FantasyName"] != "", x["FantasyName"]), x["AccountingGroupCode"]), x["Ticker"], None,
        x["Issuer"], x["ReferenceIndexName"], x["MaturityDate"], None, _num(x["Quantity"]), _num(x["Price"]),
        _num(x["GrossValue"]), _num(x["IncomeTax"]), _num(x["IOFTax"]), _num(x["NetValue"]),
        _label(("Índice", x["ReferenceIndexValue"]), ("PM", x["CostPrice"]))))

    crypto = _each(doc["CryptoCoin"], lambda x: _row(
        "Cripto", x["Asset"]["Type"], x["Asset"]["Name"], x["Asset"]["Code"], None, None, None, None, None,
        _num(x["Quantity"]), _num(x["MarketPrice"]), _num(x["GrossFinancial"]), _num(x["IncomeTax"]),
        _num(x["IOFTax"]), _num(x["Financial"]),
        _label(("CostBasis", x["CostBasis"]), ("Código", x["Asset"]["ProductCode"]))))

    pension = _each(doc["PensionInformations"], lambda x: _row(
        "Previdência", x["FundType"], x["CertificateName"], None, None, x["CorporateName"], x["TaxRegime"], None,
        None, None, _num(x["CostPrice"]), _num(x["GrossValue"]), None, None, _num(x["NetValue"]),
        _label(("CNPJ", x["CorporateCNPJ"]), ("Status", x["CertificateStatus"]), ("Renda", x["IncomeType"]))))

    def settlement(x):
        return _row("Provento a Receber", x["Transaction"], x["Description"], x["Ticker"], None, None, None,
                    x["SettlementDate"], None, None, None, _num(x["FinancialValue"]), None, None,
                    _num(x["FinancialValue"]))

    pending = _flat(doc["PendingSettlements"], lambda p: F.concat(
        _each(p["Equities"], settlement), _each(p["FixedIncome"], settlement)))

    collateral = _each(doc["CashCollateral"], lambda x: _row(
        "Garantia", x["ReserveType"], x["BlockedMethod"], gross=_num(x["FinancialValue"]),
        net=_num(x["FinancialValue"]), extra_info=_label(("Protocolo", x["Protocol"]))))

    return F.concat(fixed_income, funds, options, stocks, lending, cash, notes, crypto, pension, pending, collateral)


_NUMBERS = {"quantity": "double", "price": "double", "gross": "decimal(20,6)", "tax": "decimal(20,6)",
            "iof": "decimal(20,6)", "net": "decimal(20,6)"}


def read_positions(responses: DataFrame) -> DataFrame:
    """Parse each position body once: its account number, its holdings as text rows and why it is refused.

    ``reason`` is ``invalid_json`` unless the body is one JSON object, ``no_account`` without an account
    number, ``bad_number`` if a number of a holding is not numeric or too large for its column, else null.
    """
    doc, rows = F.col("_document"), F.col("holdings")
    read = with_computed(responses, "_document", json_document(F.col("body"), POSITION_DOCUMENT)).drop("body")
    read = with_computed(read, "holdings", position_rows(doc))

    def unreadable(row: Column) -> Column:
        # A number too large for a double casts to infinity, not to null.
        read = {c: F.abs(row[c].try_cast(kind)) for c, kind in _NUMBERS.items()}
        return reduce(or_, [row[c].isNotNull() & ~F.coalesce(n < float("inf"), F.lit(False)) for c, n in read.items()])

    number = doc["AccountNumber"]
    reason = (
        F.when(doc.isNull(), "invalid_json")
        .when(number.isNull() | (strip_ws(number) == ""), "no_account")
        .when(F.exists(rows, unreadable), "bad_number")
    )
    return read.select("response_id", "request_date", number.alias("account_number"), "holdings", reason.alias("reason"))


def flatten_positions(responses: DataFrame) -> DataFrame:
    """The eighteen ``positions`` columns from landed position responses, dated by the requested day.

    Refused bodies give no rows. Numbers that are absent read as 0 where the branch lists them; tax, IOF
    and net value are never null. Maturities keep their first ten characters and invalid ones become null.
    """
    return stored_rows(read_positions(responses))


def stored_rows(read: DataFrame) -> DataFrame:
    """The ``positions`` rows of bodies read by ``read_positions``."""
    rows = read.where("reason is null").select(
        F.col("account_number").alias("account_raw"), F.col("request_date").alias("snapshot_date"),
        F.inline("holdings"),
    )
    money = "decimal(20,6)"
    zero = F.lit(0).cast(money)
    return rows.select(
        "account_raw", "snapshot_date", "asset_class", "subclass", "name", "ticker", "isin", "issuer",
        "rate_index", lenient_date(F.col("maturity")).alias("maturity_date"), "side",
        F.col("quantity").try_cast("double").alias("quantity"), F.col("price").try_cast("double").alias("price"),
        F.coalesce(F.col("gross").try_cast(money), zero).alias("gross_value"),
        F.coalesce(F.col("tax").try_cast(money), zero).alias("income_tax"),
        F.coalesce(F.col("iof").try_cast(money), zero).alias("iof_tax"),
        F.coalesce(F.col("net").try_cast(money), zero).alias("net_value"),
        F.col("extra_info"),
    )


# ── Account gaps ────────────────────────────────────────────────────────────


def listed_accounts(account_lists: DataFrame) -> DataFrame:
    """``account_raw``: distinct trimmed entries of the ``accounts`` arrays of landed account-list bodies."""
    accounts = F.from_json(F.col("body"), "accounts array<string>")["accounts"]
    rows = account_lists.select(F.explode(accounts).alias("account_raw"))
    return rows.select(strip_ws(F.col("account_raw")).alias("account_raw")).where(
        F.col("account_raw").isNotNull() & (F.col("account_raw") != "")).distinct()


def missing_snapshots(accounts: DataFrame, stored_days: DataFrame, start, as_of) -> DataFrame:
    """``account_raw, request_date``: weekdays in ``[start, as_of]`` without any stored snapshot, per account.

    The calendar is generated per account (bounded by the date range) and stored days are removed with
    an anti join, so the work is proportional to the output and no cross join is planned.
    """
    days = F.explode(F.sequence(as_date(start), as_date(as_of))).alias("request_date")
    cal = accounts.select("account_raw", days).where(F.weekday("request_date") < 5)
    stored = stored_days.select(F.col("snapshot_date").alias("request_date"))
    return cal.join(stored, "request_date", "left_anti").select("account_raw", "request_date")


# ── Suitability and model portfolios ───────────────────────────────────────

SUITABILITY_DOCUMENT = "description string, code string, initDate string, expirationDate string"


def split_suitability(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) suitability responses; only the latest per account and day counts."""
    r = latest_response(responses, ["account_raw", "request_date"]).where("is_latest")
    ok = (F.col("status") == 200) & is_json_object(F.col("body"))
    rejected = r.where(~ok).select(
        "response_id", "account_raw", "request_date",
        F.when(F.col("status") != 200, "status").otherwise("invalid_json").alias("reason"))
    return r.where(ok), rejected


def flatten_suitability(accepted: DataFrame) -> DataFrame:
    """One suitability row per accepted response; dates are lenient, text is kept as given."""
    d = F.from_json(F.col("body"), SUITABILITY_DOCUMENT)
    return accepted.select(
        "account_raw", d["description"].alias("profile"), d["code"].alias("code"),
        lenient_date(d["initDate"]).alias("valid_from"), lenient_date(d["expirationDate"]).alias("expires_on"),
        F.col("request_date").alias("extracted_on"),
    )


def latest_array_responses(responses: DataFrame) -> DataFrame:
    """Portfolio responses with status 200 and a JSON array body; the latest per request day."""
    ok = responses.where((F.col("status") == 200) & is_json_array(F.col("body")))
    return latest_response(ok, ["request_date"]).where("is_latest").drop("is_latest")


ALLOCATION_DOCUMENT = (
    "array<struct<name: string, typeInitial: string, validityStart: string, validityEnd: string, "
    "previousProfitability: string, accumulatedProfitability: string, previousIndex: string, "
    "accumulatedIndex: string, assets: array<struct<weight: string, asset: struct<ticker: string, "
    "company: string, sector: struct<name: string>>>>>>"
)

FUNDAMENTALS_DOCUMENT = (
    "array<struct<name: string, id: string, comparativeIndex: string, accumulatedIndex: string, "
    "accumulatedProfitability: string, inAssets: array<struct<asset: struct<company: string, "
    "sector: struct<name: string>, currentFundamentals: struct<evEbitda: string, pl: string, pvp: string>>>>>>"
)


def _num_d(c: Column) -> Column:
    return c.try_cast("double")


def flatten_allocations(responses: DataFrame) -> DataFrame:
    """One row per model portfolio and asset per extraction day; a portfolio without assets gives none."""
    p = responses.select("request_date", F.explode(F.from_json(F.col("body"), ALLOCATION_DOCUMENT)).alias("p"))
    a = p.select("request_date", "p", F.explode(F.col("p.assets")).alias("a"))
    return a.select(
        F.col("p.name").alias("portfolio"), F.col("p.typeInitial").alias("kind"),
        lenient_date(F.col("p.validityStart")).alias("valid_from"),
        lenient_date(F.col("p.validityEnd")).alias("valid_to"),
        _num_d(F.col("p.previousProfitability")).alias("previous_return"),
        _num_d(F.col("p.accumulatedProfitability")).alias("total_return"),
        _num_d(F.col("p.previousIndex")).alias("previous_index"),
        _num_d(F.col("p.accumulatedIndex")).alias("total_index"),
        F.col("a.asset.ticker").alias("ticker"), F.col("a.asset.company").alias("company"),
        F.col("a.asset.sector.name").alias("sector"), _num_d(F.col("a.weight")).alias("weight"),
        F.col("request_date").alias("extracted_on"),
    )


def flatten_fundamentals(responses: DataFrame) -> DataFrame:
    """One row per model portfolio and company per extraction day; an empty name falls back to the id."""
    p = responses.select("request_date", F.explode(F.from_json(F.col("body"), FUNDAMENTALS_DOCUMENT)).alias("p"))
    a = p.select("request_date", "p", F.explode(F.col("p.inAssets")).alias("a"))
    return a.select(
        F.coalesce(F.when(F.col("p.name") != "", F.col("p.name")), F.col("p.id")).alias("portfolio"),
        F.col("p.comparativeIndex").alias("benchmark"),
        _num_d(F.col("p.accumulatedIndex")).alias("total_index"),
        _num_d(F.col("p.accumulatedProfitability")).alias("total_return"),
        F.col("a.asset.company").alias("company"), F.col("a.asset.sector.name").alias("sector"),
        _num_d(F.col("a.asset.currentFundamentals.evEbitda")).alias("ev_ebitda"),
        _num_d(F.col("a.asset.currentFundamentals.pl")).alias("price_earnings"),
        _num_d(F.col("a.asset.currentFundamentals.pvp")).alias("price_book"),
        F.col("request_date").alias("extracted_on"),
    )


# ── Lead sheets ────────────────────────────────────────────────────────────

# Accepted values of the prospect sheet's ranking and temperature columns (exact text).
LEAD_RANKINGS = ["Com certeza", "Possivelmente", "Stand By", "Desafio", "Não Vem"]
LEAD_TEMPERATURES = ["Quente", "Morno", "Frio", "LEAD"]
LEGEND_MARK = "⚠"
_SHEET_CELLS = ["name", "phone", "email", "old_account", "source", "total_auc", "custody_auc", "ranking",
                "temperature", "status", "notes"]


def sheet_amount(text: Column) -> Column:
    """A sheet amount: commas become points; an optionally signed number with at most one point, else null."""
    t = F.regexp_replace(text, ",", ".")
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double"))


def import_leads(sheet: DataFrame) -> DataFrame:
    """Validate uploaded sheet lines: one row per named, non-legend line with its outcome and first error."""
    cells = sheet.select("upload_id", "line_no", "owner_uid", *[blank_to_null(F.col(c)).alias(c) for c in _SHEET_CELLS])
    cells = cells.dropDuplicates(["upload_id", "line_no"])
    lines = cells.where(F.col("name").isNotNull() & ~F.col("name").startswith(LEGEND_MARK))
    error = (
        F.when(F.col("ranking").isNotNull() & ~F.col("ranking").isin(*LEAD_RANKINGS), "ranking")
        .when(F.col("temperature").isNotNull() & ~F.col("temperature").isin(*LEAD_TEMPERATURES), "temperature")
    )
    total, custody = sheet_amount(F.col("total_auc")), sheet_amount(F.col("custody_auc"))
    return lines.select(
        "upload_id", "line_no", F.when(error.isNotNull(), "rejected").otherwise("accepted").alias("outcome"),
        error.alias("error"), "owner_uid", "name", "ranking", "temperature", total.alias("total_auc"),
        custody.alias("custody_auc"),
        F.round(F.coalesce(total, F.lit(0.0)) - F.coalesce(custody, F.lit(0.0)), 2).alias("potential_auc"),
        "phone", "email", "old_account", "source", "status", "notes",
    )


def leads_from_sheet(imported: DataFrame, imported_at) -> DataFrame:
    """Accepted sheet lines as new leads owned by the uploader."""
    ts = imported_at if isinstance(imported_at, Column) else F.lit(str(imported_at)).cast("timestamp")
    return imported.where(F.col("outcome") == "accepted").select(
        F.concat_ws("-", F.lit("sheet"), F.col("upload_id").cast("string"), F.col("line_no").cast("string")).alias(
            "lead_id"),
        "owner_uid", "name", "phone", "email", "old_account", "source", "ranking", "temperature", "status",
        "notes", "total_auc", "custody_auc", "potential_auc", ts.alias("created_at"), ts.alias("updated_at"),
    )


def split_responses(responses: DataFrame, required_key: str | None = None,
                    keys: tuple[str, ...] = ("account_raw", "request_date")) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) landed responses; only the latest response per ``keys`` counts.

    A response is accepted with status 200, a JSON object body and, when ``required_key`` is given, a
    non-blank value under that key. Rejects carry the account, the day and the first failed check.
    """
    r = latest_response(responses, list(keys)).where("is_latest").drop("is_latest")
    reason = F.when(F.col("status") != 200, "status").when(~is_json_object(F.col("body")), "invalid_json")
    if required_key is not None:
        value = F.get_json_object(F.col("body"), f"$.{required_key}")
        reason = reason.when(value.isNull() | (strip_ws(value) == ""), "missing_" + required_key)
    r = r.withColumn("reason", reason)
    return r.where(F.col("reason").isNull()).drop("reason"), r.where(F.col("reason").isNotNull()).select(
        "response_id", *keys, "reason")
