"""Declared schemas of every stored table. Jobs never infer a schema.

Money is ``decimal(20,6)`` so that sums do not depend on partitioning; timestamps are UTC.
"""

from __future__ import annotations

import re

MONEY = "decimal(20,6)"

POSITIONS = (
    "account_raw string, snapshot_date date, asset_class string, subclass string, name string, "
    "ticker string, isin string, issuer string, rate_index string, maturity_date date, side string, "
    f"quantity double, price double, gross_value {MONEY}, income_tax {MONEY}, iof_tax {MONEY}, "
    f"net_value {MONEY}, extra_info string"
)



def column_names(ddl: str) -> list[str]:
    """Column names of a DDL schema string (commas inside type parameters are skipped)."""
    return [m.group(1) for m in re.finditer(r"(?:^|,)\s*([A-Za-z_][A-Za-z0-9_]*)\s", re.sub(r"\([^)]*\)", "", ddl))]


POSITION_COLUMNS = column_names(POSITIONS)

REVENUE = (
    "reference_date date, revenue_date date, account_id bigint, client string, advisor string, "
    "advisor_code string, main_advisor string, category string, payout_category string, product string, "
    f"asset string, revenue_type string, gross_revenue {MONEY}, net_revenue {MONEY}, "
    f"gross_commission {MONEY}, net_commission {MONEY}, payout_rate decimal(9,6), net_payout {MONEY}"
)

ADVISOR_BASE = "account_id bigint, advisor string, month date"

ADVISOR_OVERRIDES = (
    "account_id bigint, advisor string, valid_from date, valid_to date, reason string, "
    "created_at timestamp, created_by string"
)

SUITABILITY = (
    "account_raw string, profile string, code string, valid_from date, expires_on date, extracted_on date"
)

FIRST_SEEN = "account string, first_seen_date date"

LANDED_RESPONSES = (
    "response_id bigint, endpoint string, account_raw string, request_date date, status int, body string"
)

WEBHOOK_DELIVERIES = "seq bigint, received_at timestamp, payload string"

CHANGE_LOG = (
    "seq bigint, entity string, op string, record_key string, actor_uid string, actor_role string, "
    "changed_at timestamp, fields string"
)

LEAD_SHEET = (
    "upload_id bigint, line_no bigint, owner_uid string, name string, phone string, email string, "
    "old_account string, source string, total_auc string, custody_auc string, ranking string, "
    "temperature string, status string, notes string"
)

FIXED_INCOME_OFFERS = (
    "product_id string, product_name string, issuer_name string, risk_name string, "
    "index_capture_name string, type_interests string, type_amortization string, "
    "type_liquidity_name string, description_time_limit string, risk_level int, amount_time_month int, "
    "amount_time_day int, percent_index_value double, tax_value double, cdb_cdi_index_equivalent double, "
    "cdb_year_index_equivalent double, pu_value double, available_ballast double, "
    f"min_application_value {MONEY}, max_application_value {MONEY}, ballast_available_value {MONEY}, "
    "income_tax_free boolean, secondary boolean, is_highlighted boolean, application_date date, "
    "application_deadline date, settlement_date date, extracted_on date"
)

QUOTES = "symbol string, quote_date date, close double"

MODEL_ALLOCATIONS = (
    "portfolio string, kind string, valid_from date, valid_to date, previous_return double, "
    "total_return double, previous_index double, total_index double, ticker string, company string, "
    "sector string, weight double, extracted_on date"
)

MODEL_FUNDAMENTALS = (
    "portfolio string, benchmark string, total_index double, total_return double, company string, "
    "sector string, ev_ebitda double, price_earnings double, price_book double, extracted_on date"
)

TABLES = {
    "positions": POSITIONS,
    "revenue": REVENUE,
    "advisor_base": ADVISOR_BASE,
    "advisor_overrides": ADVISOR_OVERRIDES,
    "suitability": SUITABILITY,
    "first_seen": FIRST_SEEN,
    "landed_responses": LANDED_RESPONSES,
    "webhook_deliveries": WEBHOOK_DELIVERIES,
    "change_log": CHANGE_LOG,
    "lead_sheet": LEAD_SHEET,
    "fixed_income_offers": FIXED_INCOME_OFFERS,
    "quotes": QUOTES,
    "model_allocations": MODEL_ALLOCATIONS,
    "model_fundamentals": MODEL_FUNDAMENTALS,
}

# Snapshot tables are stored partitioned by their day column so that reads of one day prune files.
PARTITION_COLUMNS = {
    "positions": "snapshot_date",
    "suitability": "extracted_on",
    "model_allocations": "extracted_on",
    "model_fundamentals": "extracted_on",
}
