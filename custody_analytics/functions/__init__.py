"""Column expressions shared by all jobs. Each returns a ``Column`` evaluated inside the JVM."""

from custody_analytics.functions.dates import as_date, month_label
from custody_analytics.functions.keys import canonical_account, numeric_account_id, strip_ws
from custody_analytics.functions.money import money, ratio, round_money
from custody_analytics.functions.text import accent_free_key, blank_to_null, is_blank

__all__ = [
    "accent_free_key",
    "as_date",
    "blank_to_null",
    "canonical_account",
    "is_blank",
    "money",
    "month_label",
    "numeric_account_id",
    "ratio",
    "round_money",
    "strip_ws",
]
