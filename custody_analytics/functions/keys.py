"""Account keys.

Custody feeds write an account as plain digits, zero-padded to nine digits, padded with spaces or tabs,
or as non-numeric text; revenue and advisor tables hold it as an integer. Every job joins, groups and
counts on one canonical text key: surrounding white space removed, and for all-digit values the number
without leading zeros. Integer keys become the same text by casting, so both sides meet on one column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_WS = r"^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, newlines) at both ends; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def canonical_account(col: Column | str) -> Column:
    """Canonical account text: trimmed; all-digit values lose their leading zeros (``'000'`` is ``'0'``)."""
    t = strip_ws(col)
    return F.when(t.rlike(r"^[0-9]+$"), F.regexp_replace(t, r"^0+(?=[0-9])", "")).otherwise(t)


def numeric_account_id(col: Column | str) -> Column:
    """Integer account id of a canonical account, null when it is not all digits or too large."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{1,18}$"), c.cast("bigint"))


def account_text(account_id: Column | str) -> Column:
    """Canonical account text of an integer account id."""
    return _c(account_id).cast("string")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
