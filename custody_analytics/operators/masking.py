"""Demo pseudonymisation that keeps masked tables joinable.

``h(v)`` is the first eight hex digits of SHA-256 of ``salt:v``, read as an unsigned integer. Accounts
are normalised first (trimmed; numeric text reduced to the digits of its integer part), so padded and
unpadded forms mask alike in every table. The ranges are small on purpose (demo masking, not
anonymity): collisions become likely from a few thousand accounts, and tickers, quantities and taxes
stay clear.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custody_analytics.functions.keys import strip_ws

ACCOUNT_RANGE, ACCOUNT_OFFSET = 9_000_000, 1_000_000
NAME_RANGE = 10_000
SCALE_BASE, SCALE_STEP, SCALE_BUCKETS = "0.6", "0.0008", 1000


def h(value: Column, salt: str) -> Column:
    """First 8 hex digits of SHA-256(``salt:value``) as a non-negative integer."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), value), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def normalised_account(col: Column) -> Column:
    """Trimmed account; numeric text becomes the digits of its integer part (``' 00123 '`` → ``'123'``)."""
    t = strip_ws(col.cast("string"))
    int_part = F.regexp_extract(t, r"^([0-9]+)(\.[0-9]*)?$", 1)
    digits = F.regexp_replace(int_part, r"^0+(?=[0-9])", "")
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]*)?$"), digits).otherwise(t)


def _blank(col: Column) -> Column:
    return col.isNull() | (strip_ws(col.cast("string")) == "")


def account_hash(col: Column, salt: str) -> Column:
    """``h`` of the normalised account: the one hash every account-based mask derives from."""
    return h(normalised_account(col), salt)


def mask_account(col: Column, salt: str, data_type: T.DataType, hashed: Column | None = None,
                 account_range: int = ACCOUNT_RANGE, account_offset: int = ACCOUNT_OFFSET) -> Column:
    """Pseudonymous account in ``[offset, offset + range)`` (default 1,000,000 to 9,999,999).

    Keeps the column type; null and blank pass through.
    """
    hv = account_hash(col, salt) if hashed is None else hashed
    masked = F.pmod(hv, F.lit(account_range)) + F.lit(account_offset)
    return F.when(_blank(col), col).otherwise(masked.cast(data_type))


def mask_name(col: Column, label: str, salt: str, name_range: int = NAME_RANGE) -> Column:
    """``label`` plus the zero-padded digits of ``h(trimmed name) mod name_range`` (four by default).

    Case-sensitive; null and blank pass through.
    """
    width = len(str(name_range - 1))
    num = F.pmod(h(strip_ws(col), salt), F.lit(name_range)).cast("string")
    return F.when(_blank(col), col).otherwise(F.concat(F.lit(f"{label} "), F.lpad(num, width, "0")))


def amount_factor(account: Column, salt: str, hashed: Column | None = None) -> Column:
    """Per-account scale ``0.6 + (h(account) mod 1000) × 0.0008`` as an exact ``decimal(6,4)``."""
    hv = account_hash(account, salt) if hashed is None else hashed
    bucket = F.pmod(hv, F.lit(SCALE_BUCKETS)).cast("decimal(4,0)")
    factor = F.lit(SCALE_BASE).cast("decimal(5,4)") + bucket * F.lit(SCALE_STEP).cast("decimal(5,4)")
    return factor.cast("decimal(6,4)")


def mask_amount(col: Column, account: Column, salt: str, data_type: T.DataType, hashed: Column | None = None) -> Column:
    """Scale an amount by the real account's factor and round half-up to cents; null stays null.

    Operands are sized so the product stays within 38 digits: it is exact before the one rounding.
    """
    value = col.cast("decimal(20,6)") if isinstance(data_type, T.DecimalType) else col.cast("decimal(26,12)")
    return F.round(value * amount_factor(account, salt, hashed), 2).cast(data_type)


@dataclass(frozen=True)
class MaskPolicy:
    """Which columns of one table hold accounts, names (with their label) and amounts."""

    accounts: tuple[str, ...] = ()
    names: dict = field(default_factory=dict)
    amounts: tuple[str, ...] = ()
    amount_account: str | None = None
    # Pseudonym ranges: wider ranges make collisions between distinct accounts or names rarer.
    account_range: int = ACCOUNT_RANGE
    account_offset: int = ACCOUNT_OFFSET
    name_range: int = NAME_RANGE


# Default policy of the masked demo copy: every table masks its account column.
DEFAULT_POLICIES = {
    "positions": MaskPolicy(("account_raw",), {}, ("gross_value", "net_value", "price"), "account_raw"),
    "revenue": MaskPolicy(
        ("account_id",),
        {"client": "Cliente", "advisor": "Assessor", "advisor_code": "Assessor", "main_advisor": "Assessor"},
        ("gross_revenue", "net_revenue", "gross_commission", "net_commission", "net_payout"),
        "account_id",
    ),
    "advisor_base": MaskPolicy(("account_id",), {"advisor": "Assessor"}),
    "advisor_overrides": MaskPolicy(("account_id",), {"advisor": "Assessor", "created_by": "Assessor"}),
    "suitability": MaskPolicy(("account_raw",)),
}


def apply_policy(df: DataFrame, policy: MaskPolicy, salt: str) -> DataFrame:
    """Amounts (scaled by the real account), then names, then accounts, in one pass over the rows.

    Each account column is hashed once per row in a first projection; every mask then reads the original
    columns and those hashes, so amounts see the real account even though the account column is replaced
    in the same projection. Column order and types are unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    hashed_cols = list(dict.fromkeys([*policy.accounts, *([policy.amount_account] if policy.amounts else [])]))
    keys = {c: f"_hash_{i}" for i, c in enumerate(hashed_cols)}
    staged = df.select("*", *[account_hash(F.col(c), salt).alias(k) for c, k in keys.items()])
    new: dict[str, Column] = {}
    for c in policy.amounts:
        new[c] = mask_amount(F.col(c), F.col(policy.amount_account), salt, types[c], F.col(keys[policy.amount_account]))
    for c, label in policy.names.items():
        new[c] = mask_name(F.col(c), label, salt, policy.name_range)
    for c in policy.accounts:
        new[c] = mask_account(F.col(c), salt, types[c], F.col(keys[c]), policy.account_range, policy.account_offset)
    return staged.select(*[new.get(c, F.col(c)).alias(c) for c in df.columns])
