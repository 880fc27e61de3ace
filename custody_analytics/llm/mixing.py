"""Mixing sources to target weights.

Documents may belong to several sources. They are counted by membership pattern, and a minimum-cost flow
routes the patterns' words to the sources' targets; taking a document again costs more each time, so
nothing repeats while fresh text is left. Each pattern then goes through its documents in the order of a
hash and selects every one that still fits into its share.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
# A pattern's documents are summed up in so many steps of a hash.
STEPS = 1 << 16
# About so many documents are looked at one by one where a step does not fit.
SINGLE = 2000


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, none above ``most`` times its size; what that cuts off is shared again."""
    found = [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    left = total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        if not full:
            for i in open_:
                found[i] = left * weights[i] / weight
            break
        for i in full:
            found[i] = float(most * sizes[i])
        left -= sum(found[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return found


@dataclass
class Arc:
    to: int
    room: int
    cost: int
    back: int  # place of the reverse arc


def route(capacity: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], copies: int) -> list[int]:
    """Words that each pattern gives, by the cheapest flow that fills the sources' quotas as far as possible.

    ``members`` names the sources of each pattern. The ``n``-th copy of a pattern's words costs ``n``. The
    network has one node for each pattern and source; documents never enter it.
    """
    n, sink = len(capacity), 1 + len(capacity) + len(quotas)
    arcs: list[list[Arc]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        arcs[a].append(Arc(b, room, cost, len(arcs[b])))
        arcs[b].append(Arc(a, 0, -cost, len(arcs[a]) - 1))

    for i, (words, sources) in enumerate(zip(capacity, members, strict=True)):
        for copy in range(copies):
            connect(0, 1 + i, words, copy + 1)
        for source in sources:
            connect(1 + i, 1 + n + source, copies * words, 0)
    for source, quota in enumerate(quotas):
        connect(1 + n + source, sink, quota, 0)

    while True:  # fill the cheapest path that has room
        cost, via = {0: 0}, {}
        queue = deque([0])
        while queue:
            a = queue.popleft()
            for i, arc in enumerate(arcs[a]):
                if arc.room and cost[a] + arc.cost < cost.get(arc.to, 1 << 60):
                    cost[arc.to], via[arc.to] = cost[a] + arc.cost, (a, i)
                    queue.append(arc.to)
        if sink not in cost:
            return [sum(arcs[1 + i][arc].room for arc in range(copies)) for i in range(n)]
        path, at = [], sink
        while at:
            at, i = via[at]
            path.append(arcs[at][i])
        room = min(arc.room for arc in path)
        for arc in path:
            arc.room -= room
            arcs[arc.to][arc.back].room += room


@dataclass
class Mix:
    """``documents``: id, key, size, pattern, taken. ``patterns``: the sources each pattern stands for.

    ``sources``: each source's size and target, by name. ``key``: the documents' key from the input's columns.
    """

    documents: DataFrame
    patterns: dict[str, list[str | None]]
    sources: dict[str | None, tuple[int, float]]
    key: Column


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, copies: int = 2, text_col: str = "text",
        id_col: str = "doc_id", sources: Column | None = None) -> Mix:
    """How many words of each document a mixture takes: no more than ``copies`` times the document.

    Sources by name, null last, get the ``weights`` in turn and share ``share`` times the size of all
    documents. ``sources`` gives the array of a document's sources (default: the column ``source``).
    Documents are taken whole; rows equal in id, text and sources are one document. Null and empty texts
    have size 0. Sources and patterns of sources are few: one row for each goes through the driver.
    """
    names = F.array("source") if sources is None else sources
    pattern = F.to_json(F.array_sort(F.array_distinct(names)))
    key = F.xxhash64(F.col(id_col), F.col(text_col), pattern)
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        pattern.alias("pattern"), key.alias("key")), "sizes").withColumn("step", F.pmod("key", F.lit(STEPS)))
    totals = {r.pattern: r.size for r in sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    patterns = sorted(totals)
    members = [json.loads(p) for p in patterns]
    known = sorted({s for m in members for s in m}, key=lambda s: (s is None, s or ""))
    sizes = [sum(totals[p] for p, m in zip(patterns, members, strict=True) if s in m) for s in known]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(known))], share * sum(totals.values()), copies)
    given = route([totals[p] for p in patterns], [[known.index(s) for s in m] for m in members], [round(t) for t in wanted], copies)

    spark = docs.sparkSession
    whole = [g // totals[p] if totals[p] else 0 for p, g in zip(patterns, given, strict=True)]
    rest = [g - w * totals[p] for p, w, g in zip(patterns, whole, given, strict=True)]
    plan = spark.createDataFrame(list(zip(patterns, whole, rest, strict=True)), "pattern string, whole bigint, rest bigint")
    planned = sized.join(F.broadcast(plan), "pattern")  # one row for each pattern, built above
    return Mix(_select(planned), dict(zip(patterns, members, strict=True)), dict(zip(known, zip(sizes, wanted, strict=True), strict=True)), key)


def _select(planned: DataFrame) -> DataFrame:
    """Take every document ``whole`` times, and some once more until each pattern has given its ``rest``.

    In the order of the hash, every document that fits into what is left is added; so at the end less is
    left than any other document has. Whole steps are added while they fit. From the first that does not,
    some documents are looked at one by one; then whole steps follow again, of documents that still fit.
    """
    spark = planned.sparkSession
    gaps = {r.pattern: (r.rest, -1) for r in planned.where("rest > 0").groupBy("pattern").agg(F.first("rest").alias("rest")).collect()}
    runs: list[tuple] = []  # pattern, steps between which documents up to a size are added, that size
    single: list[tuple] = []
    by_step = Window.partitionBy("pattern").orderBy("step")  # at most STEPS rows each
    while gaps:
        table = spark.createDataFrame([(p, *g) for p, g in gaps.items()], "pattern string, gap bigint, last bigint")
        fitting = planned.join(F.broadcast(table), "pattern").where("step > last and size between 1 and gap")
        steps = fitting.groupBy("pattern", "gap", "step").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        steps = steps.withColumn("sum", F.sum("size").over(by_step)).withColumn("over", F.col("sum") > F.col("gap"))
        steps = steps.withColumn("before", F.sum(F.when(F.col("over"), F.col("rows")).otherwise(0)).over(by_step) - F.col("rows"))
        found = steps.groupBy("pattern").agg(
            F.coalesce(F.max(F.expr("if(over, null, sum)")), F.lit(0)).alias("sum"), F.min(F.expr("if(over, step, null)")).alias("first"),
            F.max(F.expr(f"if(over and before < {SINGLE}, step, null)")).alias("last")).collect()
        runs += [(r.pattern, gaps[r.pattern][1], STEPS if r.first is None else r.first, gaps[r.pattern][0]) for r in found]
        edges = [(r.pattern, r.first, r.last, gaps[r.pattern][0] - r.sum) for r in found if r.first is not None]
        gaps = {p: (left, last) for p, _, last, left in edges if left}
        if not gaps:
            break
        table = spark.createDataFrame(edges, "pattern string, first bigint, last bigint, gap bigint")
        near = planned.join(F.broadcast(table), "pattern").where("step between first and last and size between 1 and gap")
        for p, _, key, size in sorted(near.groupBy("pattern", "step", "key").agg(F.sum("size").alias("size")).collect()):
            left, last = gaps.get(p, (0, 0))
            if size <= left:
                single.append((p, key, True))
                gaps[p] = left - size, last
        gaps = {p: g for p, g in gaps.items() if g[0]}
    ranges: dict[str, list] = {}
    for p, *run in runs:
        ranges.setdefault(p, []).append(tuple(run))
    table = spark.createDataFrame(list(ranges.items()), "pattern string, runs array<struct<after: bigint, before: bigint, most: bigint>>")
    chosen = spark.createDataFrame(single, "pattern string, key bigint, alone boolean")
    in_run = F.expr("size > 0 and exists(runs, r -> step > r.after and step < r.before and size <= r.most)")
    again = F.coalesce(in_run, F.lit(False)) | F.col("alone").isNotNull()
    return planned.join(F.broadcast(table), "pattern", "left").join(F.broadcast(chosen), ["pattern", "key"], "left").select(
        "id", "key", "size", "pattern", (F.col("size") * (F.col("whole") + again.cast("bigint"))).alias("taken"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mixture of all sources takes of each of the ``documents``, with its source's target."""
    mixed = mix(read_table(spark, root, "documents"))
    rows = [(pattern, *mixed.sources[source]) for pattern, (source,) in mixed.patterns.items()]
    sources = spark.createDataFrame(rows, "pattern string, source_size bigint, target double")
    return mixed.documents.join(F.broadcast(sources), "pattern", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
