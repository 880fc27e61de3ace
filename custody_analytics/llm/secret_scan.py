"""Secrets in texts, found through a trigram inverted index.

Each rule's pattern implies which three-letter sequences a text must hold to match it. An index lists the
documents of every such trigram; intersecting its lists gives the candidates, and only those are searched
with the pattern. A rule whose pattern implies no trigram searches every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import free_name, read_table

# Strings that a part of a pattern may stand for before it counts as unknown.
MOST_STRINGS = 64
# Matches of one text that are placed together.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first, whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def _strings(items) -> set[str] | None:
    """All strings that a sequence of pattern parts can match, or None if they are many or unknown."""
    found = {""}
    for op, arg in items:
        if op is ops.LITERAL:
            part = {chr(arg)}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            part = {chr(a) for _, a in arg}
        elif op is ops.SUBPATTERN:
            part = _strings(arg[-1])
        elif op is ops.BRANCH:
            parts = [_strings(b) for b in arg[1]]
            part = None if None in parts else set().union(*parts)
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[1] <= 3:
            once = _strings(arg[2])
            part = None if once is None else {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(once, repeat=n)}
        else:
            part = None
        if part is None or len(part) * len(found) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Lower-case trigrams that every match of a pattern implies.

    A text can only match if each element of the list has an alternative whose trigrams are all in it. An
    empty list means that nothing is implied.
    """
    runs: list[set[str]] = [{""}]

    def read(items) -> None:
        for item in items:
            op, arg = item
            part = _strings([item])
            if part is not None and len(part) * len(runs[-1]) <= MOST_STRINGS:
                runs[-1] = {a + b for a in runs[-1] for b in part}
                continue
            runs.append({""})
            if op is ops.SUBPATTERN:
                read(arg[-1])
            elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0]:
                read(arg[2])
            runs.append({""})

    read(parser.parse(pattern))
    query = []
    for run in runs:
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in map(str.lower, run)}
        if frozenset() not in options:
            query.append({o for o in options if not any(other < o for other in options)})
    return query


def trigram_index(docs: DataFrame, trigrams: Iterable[str], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``trigram, id``: the documents that hold each of these trigrams in any letter case."""
    low = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in sorted(trigrams)]))
    return low.select(F.explode(held).alias("trigram"), "id")


def candidates(index: DataFrame, queries: dict[str, list[set[frozenset[str]]]]) -> DataFrame:
    """``id, kinds``: the documents whose trigrams satisfy the queries of some kinds."""
    spark = index.sparkSession
    wanted = [(kind, part, option, trigram, 1 << place)
              for kind, query in queries.items() for part, options in enumerate(query)
              for option, trigrams in enumerate(sorted(options, key=sorted)) for place, trigram in enumerate(sorted(trigrams))]
    whole = reduce(lambda a, b: {**a, b[:3]: a.get(b[:3], 0) | b[4]}, wanted, {})
    table = spark.createDataFrame([(*w, whole[w[:3]]) for w in wanted],
                                  "kind string, part int, option int, trigram string, bit long, whole long")
    met = (index.join(F.broadcast(table), "trigram")  # one short row for each trigram of the rules
           .groupBy("id", "kind", "part", "option", "whole").agg(F.bit_or("bit").alias("bits")).where("bits = whole"))
    parts = F.create_map(*[F.lit(x) for kind, query in queries.items() for x in (kind, len(query))])
    kinds = met.groupBy("id", "kind").agg(F.count_distinct("part").alias("parts")).where(F.col("parts") == parts[F.col("kind")])
    return kinds.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` values."""
    return _let(values, lambda v: F.transform(F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(v, at, BLOCK)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What ``combine`` (a sum or maximum, from 0) makes of all values before each one.

    Growing an array step by step copies it each time, so values are combined in blocks, then the blocks.
    """
    def scan(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("all"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, start, lambda s, x: F.struct(
            combine(s["all"], x).alias("all"), F.concat(s["before"], F.array(s["all"])).alias("before")))

    def joined(scanned: Column) -> Column:
        firsts = scan(F.transform(scanned, lambda block: block["all"]))["before"]
        return F.zip_with(scanned, firsts, lambda block, first: F.transform(block["before"], lambda x: combine(first, x)))

    return F.flatten(_let(F.transform(_blocks(values), scan), joined))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """``start, place, end`` of a rule's matches: what lies between matches tells where each one starts."""
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("group"))
    none = F.array().cast("array<struct<start:int,place:int,end:int>>")

    def placed(held: Column) -> Column:
        before = running(F.transform(held, lambda x: x["gap"] + F.coalesce(x["match"], F.lit(0))), lambda a, b: a + b)
        spans = F.zip_with(held, before, lambda x, at: F.when(x["group"] >= rule.least, F.struct(
            (at + x["gap"]).alias("start"), F.lit(place).alias("place"), (at + x["gap"] + x["match"]).alias("end"))))
        return F.array_compact(spans)

    return F.when(text.rlike(rule.pattern), _let(lengths, placed)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", id_col: str = "doc_id",
                 spans_col: str = "spans") -> DataFrame:
    """``docs`` with the matches of all rules in every whole text, in a new column ``spans_col``.

    It is an array of ``kind, start, end`` in characters, by start and then in the order of the rules. Null
    texts have none. Rows and other columns stay as they are; rows with one id may repeat, and those
    without an id are searched in full.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {k: q for k, q in queries.items() if q}
    text, searched, rows = F.coalesce(F.col(text_col), F.lit("")), {k: F.lit(True) for k in queries}, docs
    if indexed:
        trigrams = {t for q in indexed.values() for options in q for o in options for t in o}
        kinds = free_name(docs, "kinds")
        found = candidates(trigram_index(docs, trigrams, text_col, id_col), indexed)
        rows = docs.join(found.select(F.col("id").alias(id_col), F.col("kinds").alias(kinds)), id_col, "left")
        searched |= {k: F.col(id_col).isNull() | F.coalesce(F.array_contains(kinds, k), F.lit(False)) for k in indexed}
    none = F.array().cast("array<struct<start:int,place:int,end:int>>")
    each = [F.when(searched[r.kind], _spans(text, r, i)).otherwise(none) for i, r in enumerate(rules)]
    names = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(F.array_sort(F.concat(*each)), lambda s: F.struct(
        F.get(names, s["place"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select(*docs.columns, named.alias(spans_col))


def redact(text: Column, spans: Column, instead: str = "[SECRET]") -> Column:
    """A text with its spans, which come by start, replaced; overlapping spans are replaced as one."""
    before = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    apart = F.filter(F.zip_with(spans, before, lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"))), lambda s: s["start"] >= s["at"])

    # Finding a character in a long text takes time, so each block of spans first gets its own stretch.
    def stretch(block: Column) -> Column:
        first, last = F.get(block, F.lit(0))["at"], F.element_at(block, -1)["start"]
        return F.struct(first.alias("first"), F.substring(text, first + 1, last - first).alias("text"), block.alias("spans"))

    def kept(part: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.substring(part["text"], s["at"] - part["first"] + 1, s["start"] - s["at"]))

    pieces = F.flatten(F.transform(F.transform(_blocks(apart), stretch), kept))
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(F.concat(pieces, F.array(rest)), instead))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each kind all ``documents`` hold, and where."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(r.kind) for r in RULES], listed.alias("spans")).select(
        "doc_id", *[f"n_{r.kind}" for r in RULES], F.sha2("spans", 256).alias("base_sha256"), "spans")
