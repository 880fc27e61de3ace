"""Fuzzy search for short licence notices.

A notice may differ from the text by a few edits. Cut into one more part than that, at least one part
stands in the text unchanged. Exact search for the parts finds the candidates, and bounded-error matching
of the ``regex`` library verifies the edits around each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import free_name, read_table
from custody_analytics.llm.words import PLAIN, WORD

FOUND = "struct<words: bigint, places: array<struct<label: string, notice: string, start: bigint, end: bigint, word: bigint, errors: int>>>"
# One edit is allowed for this many characters of a notice.
CHARACTERS_PER_EDIT = 10
# Words up to this length must stand unchanged: an edit makes another word of them.
SHORT_WORD = 3


@dataclass(frozen=True)
class Notice:
    """A phrase of plain lower-case words, and the licence it stands for."""

    label: str
    phrase: str

    @cached_property
    def edits(self) -> int:
        return len(self.phrase) // CHARACTERS_PER_EDIT

    @cached_property
    def seeds(self) -> list[tuple[bytes, int]]:
        """The parts of the phrase, one more than edits, each with the number of bytes before it."""
        edges = [i * len(self.phrase) // (self.edits + 1) for i in range(self.edits + 2)]
        return [(self.phrase[a:b].encode(), len(self.phrase[:a].encode())) for a, b in zip(edges, edges[1:], strict=False)]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(f"(?e)(?<= )(?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.edits}}}(?= )")

    @cached_property
    def fixed(self) -> set[str]:
        return {w for w in self.phrase.split() if len(w) <= SHORT_WORD}


PHRASES = (Notice("mit", "mit license"), Notice("apache", "apache license"), Notice("gpl", "general public license"))
NOTICES = (
    *PHRASES,
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("mpl", "mozilla public license"),
    Notice("cc", "licensed under cc by"),
    Notice("cc", "creative commons attribution"),
)


def places(words: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """``start, end, errors`` in bytes of every exact place, and of the near ones between them.

    ``words`` are separated, preceded and followed by one space.
    """
    size, reach = len(notice.phrase.encode()), 4 * notice.edits + 1
    guarded = f" {notice.phrase} ".encode()
    exact, near = set(), []
    for seed, before in notice.seeds:
        at = words.find(seed)
        while at >= 0:
            start = at - before
            if start > 0 and words.startswith(guarded, start - 1):
                exact.add(start)
            else:
                near.append((max(start - reach, 0), start + size + reach))
            at = words.find(seed, at + 1)
    found = [(start, start + size, 0) for start in exact]
    if near and notice.edits:
        rest = bytearray(words)
        for start in exact:
            rest[start:start + size] = bytes(size)
        found += _near_places(rest, notice, sorted(near))
    return sorted(found)


def _near_places(words: bytearray, notice: Notice, near: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """Places with errors within the given stretches; stretches that meet are searched as one."""
    joined = near[:1]
    for start, end in near[1:]:
        if start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    for start, end in joined:
        # A match begins and ends at a space, so words that the stretch cuts play no part.
        start, end = words.find(b" ", start), words.rfind(b" ", start, end) + 1
        text = words[start:end].decode("utf-8", "replace") if 0 <= start < end else ""
        for match in notice.pattern.finditer(text):
            if notice.fixed <= set(match[0].split()):
                begin = start + len(text[:match.start()].encode())
                yield begin, begin + len(match[0].encode()), sum(match.fuzzy_counts)


def search(text: str | None, notices: tuple[Notice, ...]) -> dict:
    """The number of words of a text, and its notices by place, then in the order of ``notices``."""
    text = text or ""
    plain = text.encode("utf-8", "replace").translate(PLAIN).split()
    words = b" %s " % b" ".join(plain)
    found = sorted((start, i, end, errors) for i, notice in enumerate(notices) for start, end, errors in places(words, notice))
    if not found:
        return {"words": len(plain), "places": []}
    numbers, number, at = [], -1, 0
    for start, _, end, _ in found:
        number += words.count(b" ", at, start)
        at = start
        numbers.append((number, number + words.count(b" ", start, end)))
    wanted, spans = {n for pair in numbers for n in pair}, {}
    for n, word in enumerate(islice(re.finditer(WORD, text), max(wanted) + 1)):
        if n in wanted:
            spans[n] = word.span()
    return {"words": len(plain), "places": [
        {"label": notices[i].label, "notice": notices[i].phrase, "start": spans[first][0], "end": spans[last][1], "word": first, "errors": errors}
        for (_, i, _, errors), (first, last) in zip(found, numbers, strict=True)]}


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text_col: str = "text", notices_col: str = "notices",
                 words_col: str = "n_words") -> DataFrame:
    """``docs`` with the number of words of each whole text and the notices in it.

    ``notices_col`` is an array of ``label, notice, start, end, word, errors``: the span in characters, the
    number of its first word, and the edits that separate it from the phrase. Every place without errors is
    listed. Near places do not overlap places of the same notice. Null and empty texts have no words and
    no notices. Rows may repeat, and other columns stay as they are.
    """
    @F.arrow_udf(FOUND)
    def searched(texts: pa.Array) -> pa.Array:
        rows = [search(t.as_py(), notices) for t in texts]
        return pa.array(rows, pa.struct([("words", pa.int64()), ("places", pa.list_(pa.struct([
            ("label", pa.string()), ("notice", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("word", pa.int64()),
            ("errors", pa.int32())])))]))

    found = free_name(docs, "found")
    return docs.withColumn(found, searched(F.col(text_col))).select(
        *docs.columns, F.col(found)["words"].alias(words_col), F.col(found)["places"].alias(notices_col))


def likeness(places: Column) -> Column:
    """The greatest share of a notice's characters that stands unchanged; 0 without notices."""
    return F.coalesce(F.array_max(F.transform(places, lambda p: 1 - p["errors"] / F.length(p["notice"]))), F.lit(0.0))


def labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def document_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that all ``documents`` name: exact places of the three common phrases, and labels of all notices."""
    found = find_notices(read_table(spark, root, "documents").select("doc_id", "text"))
    phrases = [p.phrase for p in PHRASES]
    exact = F.filter("notices", lambda p: (p["errors"] == 0) & p["notice"].isin(phrases))
    starts = F.transform("base", lambda p: p["word"])
    return found.withColumn("base", exact).select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        likeness(F.col("notices")).alias("score"))
