"""Money arithmetic: sums stay decimal, rounding is half-up (away from zero on ties)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_money(col: Column, places: int = 2) -> Column:
    """Round a decimal half-up and widen to ``decimal(38, places)``."""
    return F.round(col, places).cast(f"decimal(38,{places})")


def money(col: Column | str, places: int = 2) -> Column:
    """Sum of a money column, rounded half-up after summing."""
    c = F.col(col) if isinstance(col, str) else col
    return round_money(F.sum(c), places)


def ratio(num: Column, den: Column, scale: float = 1.0, places: int = 1) -> Column:
    """``num * scale / den`` rounded half-up to ``places`` as a double; null unless ``den > 0``.

    The rounding is done by whole division of exact decimals, so it sees the exact value and not a binary
    approximation or an already rounded quotient. Totals may have up to 25 digits before the point.
    """
    factor = Decimal(str(scale)) * 10 ** places
    wide = "decimal(38,6)"
    top = F.abs(num.cast(wide)) * F.lit(2 * factor)
    below = den.cast(wide)
    halves = F.call_function("div", (top + below).cast(wide), (below * 2).cast(wide))
    return F.when(den > 0, F.signum(num.cast("double")) * halves / F.lit(float(10 ** places)))
