"""Text helpers."""

from __future__ import annotations

import json
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from custody_analytics.functions.keys import strip_ws

# Precomposed Latin letters and their base letters: all that decompose into a letter and combining marks.
_LETTERS = {c: unicodedata.normalize("NFD", c) for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])}
ACCENTED = "".join(c for c, parts in _LETTERS.items() if len(parts) > 1)
UNACCENTED = "".join(_LETTERS[c][0] for c in ACCENTED)

# Each letter followed by its combining marks, and the one character that stands for both.
_COMPOSED = json.dumps({parts: c for c, parts in _LETTERS.items() if len(parts) > 1})


def is_blank(col: Column) -> Column:
    """True when null or empty after removing surrounding white space."""
    return col.isNull() | (strip_ws(col) == "")


def blank_to_null(col: Column) -> Column:
    """The trimmed text, or null when it is blank."""
    t = strip_ws(col)
    return F.when(t != "", t)


def accent_free_key(col: Column) -> Column:
    """Document key of a name: accents removed, lower-cased, trimmed, inner spaces as ``_``.

    Precomposed letters are mapped to their base letter and combining marks (U+0300–U+036F) dropped,
    so composed and decomposed spellings give the same key.
    """
    base = F.regexp_replace(F.translate(col, ACCENTED, UNACCENTED), r"[\u0300-\u036f]", "")
    return F.regexp_replace(F.lower(strip_ws(base)), " ", "_")


def brl_number(col: Column, places: int = 2) -> Column:
    """Unsigned amount in Brazilian notation: thousands with ``.``, decimals with ``,`` (``1.234,56``)."""
    return F.translate(F.format_number(F.abs(col), places), ",.", ".,")


def compact_money(col: Column) -> Column:
    """``R$ 1,2M`` from a million up, whole reais with thousands separators below, ``—`` for null."""
    millions = F.concat(F.lit("R$ "), F.translate(F.format_number(col / F.lit(1_000_000), 1), ",.", ".,"), F.lit("M"))
    units = F.concat(F.lit("R$ "), F.translate(F.format_number(col, 0), ",.", ".,"))
    return F.when(col.isNull(), F.lit("—")).when(col >= 1_000_000, millions).otherwise(units)


def person_name(col: Column) -> Column:
    """A name as it is compared: trimmed, upper-cased, Latin accents composed into one character; ``''`` for null."""
    name = F.upper(F.coalesce(strip_ws(col), F.lit("")))
    composed = F.from_json(F.lit(_COMPOSED), "map<string,string>")
    letters = F.regexp_extract_all(name, F.lit(r"(?s).[\u0300-\u036f]*"), F.lit(0))
    joined = F.array_join(F.transform(letters, lambda c: F.when(F.length(c) > 1, F.coalesce(
        F.try_element_at(composed, c), c)).otherwise(c)), "")
    return F.when(name.rlike(r"[\u0300-\u036f]"), joined).otherwise(name)
