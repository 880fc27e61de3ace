"""Ranked lexical search of many stated queries, without an index of the documents.

All terms of the queries form one Aho-Corasick automaton. Each term is guarded by a space on both sides, so
that only whole words match. One scan of the texts counts in how many documents each term occurs, and a
second one scores every document for every query that shares a term with it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import read_table
from custody_analytics.llm.words import WORD, plain_texts

# Characters of the terms of one automaton; more queries are searched in several passes.
TERM_CHARACTERS = 20_000_000
# Scores held at once: documents times queries.
SCORES = 1 << 22
# How much of a document's length counts against it, in percent.
LENGTH_SHARE = 90


@dataclass
class Terms:
    """Distinct terms of a block of queries: which queries hold each, as one list with the ends of its parts."""

    automaton: ahocorasick.Automaton
    queries: np.ndarray
    ends: np.ndarray
    n_queries: int

    @classmethod
    def of(cls, queries: list[list[str]]) -> Terms:
        holders = defaultdict(list)
        for number, terms in enumerate(queries):
            for term in terms:
                holders[term].append(number)
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(holders):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        lists = list(holders.values())
        return cls(automaton, np.array([q for held in lists for q in held], np.int64), np.cumsum([len(x) for x in lists]), len(queries))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text, and for every text and term that meet: the text, the term and how often it occurs."""
        sizes, parts, size = np.zeros(len(texts), np.int64), [], len(self.ends)
        for i, plain in enumerate(plain_texts(texts)):
            words = plain.split()
            sizes[i] = len(words)
            line = b" %s " % b" ".join(words)
            found = np.fromiter((term for _, term in self.automaton.iter(line.decode("utf-8", "replace"))), np.int64)
            parts.append(np.unique(found + i * size, return_counts=True))
        keys = np.concatenate([k for k, _ in parts]) if parts else np.empty(0, np.int64)
        times = np.concatenate([t for _, t in parts]) if parts else np.empty(0, np.int64)
        return sizes, *np.divmod(keys, size), times


def _statistics(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Per partition: documents that hold each term; then, as terms -1 and -2, those with words and all words."""
    terms = shared.value
    held, documents, words = np.zeros(len(terms.ends), np.int64), 0, 0
    for batch in batches:
        sizes, _, found, _ = terms.counts(batch.column(0))
        held += np.bincount(found, minlength=len(held))
        documents += int((sizes > 0).sum())
        words += int(sizes.sum())
    numbers = np.append(np.flatnonzero(held), [-1, -2])
    yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.append(held[held > 0], [documents, words]))], names=["term", "n"])


def _best(batches: Iterator[pa.RecordBatch], shared, weights: np.ndarray, documents: int, words: int, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a partition for each query: ``query, id, score``."""
    terms = shared.value
    first = np.append(0, terms.ends[:-1])
    best = [np.empty(0, np.int64) for _ in range(3)]
    least = np.ones(terms.n_queries, np.int64)
    rows = max(SCORES // max(terms.n_queries, 1), 1)
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            sizes, text, term, times = terms.counts(batch.column(1))
            length = 100 - LENGTH_SHARE + (LENGTH_SHARE * sizes[text] * documents) // words
            gained = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length))
            # Every gain goes to all queries that hold the term.
            shares = terms.ends[term] - first[term]
            place = np.arange(shares.sum()) - np.repeat(np.cumsum(shares) - shares, shares) + np.repeat(first[term], shares)
            scores = np.zeros((batch.num_rows, terms.n_queries), np.int64)
            np.add.at(scores, (np.repeat(text, shares), terms.queries[place]), np.repeat(gained, shares))
            scores[batch.column(0).is_null().to_numpy(zero_copy_only=False)] = 0
            row, query = np.nonzero(scores >= least)
            ids = batch.column(0).fill_null(0).to_numpy()
            query, ids, scores = (np.concatenate(x) for x in zip(best, (query, ids[row], scores[row, query]), strict=True))
            order = np.lexsort((ids, -scores, query))
            query, ids, scores = query[order], ids[order], scores[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = [x[rank < top] for x in (query, ids, scores)]
            full = rank == top - 1
            least[query[full]] = scores[full]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], names=["query", "id", "score"])


def _blocks(items: DataFrame, text_col: str, item_col: str) -> Iterator[list[tuple]]:
    """``item, terms`` of the items that have terms, in blocks whose terms have a bounded length."""
    words = F.explode(F.regexp_extract_all(F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(WORD), F.lit(0)))
    terms = items.select(F.col(item_col).alias("item"), words.alias("term")).distinct()
    size = terms.agg(F.sum(F.length("term"))).first()[0] or 0
    count = -(-size // TERM_CHARACTERS)
    for block in range(count):
        part = terms.where(F.pmod(F.xxhash64("item"), F.lit(count)) == block)
        rows = part.groupBy("item").agg(F.collect_list("term").alias("terms")).orderBy("item").collect()
        if rows:
            yield rows


def search(docs: DataFrame, items: DataFrame, top: int = 10, text_col: str = "text", id_col: str = "doc_id",
           item_col: str = "item_id") -> DataFrame:
    """``item_col, rank, id_col, score``: the ``top`` documents of each item with a score above 0, best first.

    Rare terms weigh more, repeats count less and less, and long documents are marked down; all in whole
    numbers. Equal scores go by ascending id, an integer. Rows that share an item id are one item with the
    terms of all. Null texts have no terms. Documents without an id count in the statistics but are not
    listed; repeated ones are listed each.
    """
    spark, found = docs.sparkSession, None
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    for block in _blocks(items, text_col, item_col):
        terms = Terms.of([b.terms for b in block])
        shared = spark.sparkContext.broadcast(terms)
        counted = dict(tuple(r) for r in texts.select("text").mapInArrow(partial(_statistics, shared=shared), "term bigint, n bigint")
                       .groupBy("term").agg(F.sum("n")).collect())  # one row for each term
        documents, words = counted.get(-1, 0), counted.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counted.get(t, 0) + 1)))
                            for t in range(len(terms.ends))], np.int64)
        best = texts.mapInArrow(partial(_best, shared=shared, weights=weights, documents=documents, words=max(words, 1), top=top),
                                "query bigint, id bigint, score bigint")
        names = spark.createDataFrame([(i, b.item) for i, b in enumerate(block)], f"query bigint, item {items.schema[item_col].dataType.simpleString()}")
        best = best.join(F.broadcast(names), "query").select("item", "id", "score")
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = items.select(F.col(item_col).alias("item"), F.lit(0).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("score")).limit(0)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best of all ``documents`` for each ``benchmark`` text."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
