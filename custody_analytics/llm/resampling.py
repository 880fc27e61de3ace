"""Importance resampling: documents drawn by how much their words resemble a target distribution.

Runs of one to three words are hashed into buckets. A bucket's gain is the logarithm of how much likelier
it is in the target than in the documents. A document's weight sums the gains of its runs, and random
noise of the Gumbel distribution makes the highest scores a draw by weight. The last score drawn is found
by quickselect, so that only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import read_table, stored
from custody_analytics.llm.words import PIECE, pieces, plain_texts

BUCKETS = 10_000
LONGEST_RUN = 3
# Pivots of one step of the selection.
PIVOTS = 16


@lru_cache(maxsize=1024)
def _shift(length: int) -> np.ndarray:
    """How each byte of a CRC-32 moves when ``length`` zero bytes follow: four tables of 256 values."""
    zeros = bytes(length)
    none = zlib.crc32(zeros)
    moved = np.array([zlib.crc32(zeros, 1 << i) ^ none for i in range(32)], np.uint32).reshape(4, 1, 8)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8).reshape(256, 1), axis=1, bitorder="little")
    return np.bitwise_xor.reduce(moved * bits, axis=2)


def appended(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts from those of their halves and the byte lengths of the right ones."""
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    out = right.copy()
    for size, rows in zip(sizes.tolist(), np.split(order, starts[1:]), strict=True):
        table, part = _shift(size), left[rows]
        for i in range(4):
            out[rows] ^= table[i][part >> np.uint32(8 * i) & np.uint32(255)]
    return out


def run_buckets(words: list[bytes], text: np.ndarray, buckets: int, known: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text, bucket`` of every run of one, two and three words that ends after the first ``known`` words.

    ``text`` tells to which text each word belongs; no run crosses from one text to another.
    """
    coded = pa.array(words, pa.large_binary()).dictionary_encode()
    distinct, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    runs = np.array([zlib.crc32(w) for w in distinct], np.uint32)[at]
    spaced = np.array([zlib.crc32(b" " + w) for w in distinct], np.uint32)[at]
    lengths = np.array([len(w) + 1 for w in distinct], np.int64)[at]
    for before in range(LONGEST_RUN):
        if before:
            runs = appended(runs[:-1], spaced[before:], lengths[before:])
        last = text[before:]
        whole = (last == text[:len(last)]) & (np.arange(before, len(text)) >= known)
        yield last[whole], runs[whole] % buckets


def text_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole texts in blocks of bounded size: the text of each word, and the text and bucket of each run."""
    words, owner, known, size = [], [], 0, 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = np.array(owner, np.int64)
        runs = list(run_buckets(words, text, buckets, known))
        return text[known:], np.concatenate([t for t, _ in runs]), np.concatenate([b for _, b in runs])

    for i, plain in enumerate(plain_texts(texts)):
        for part in pieces(plain):
            words += part
            owner += [i] * len(part)
            size += sum(map(len, part))
            if size >= PIECE:
                yield block()
                # The next runs of this text begin in its last two words.
                words, owner, size = words[1 - LONGEST_RUN:], owner[1 - LONGEST_RUN:], 0
                known = len(words)
    if words:
        yield block()


def _counted(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(buckets, np.int64)
    for batch in batches:
        for _, _, found in text_buckets(batch.column(0), buckets):
            totals += np.bincount(found, minlength=buckets)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(totals)], names=["bucket", "runs"])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of the words of all texts (one column) fall into each bucket."""
    parts = texts.mapInArrow(partial(_counted, buckets=buckets), "bucket bigint, runs bigint")
    totals = np.zeros(buckets, np.int64)
    for bucket, runs in parts.groupBy("bucket").agg(F.sum("runs")).collect():  # one row for each bucket
        totals[bucket] = runs
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm by which a bucket is likelier in the target, smoothed, rounded down."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        words, runs, weight = (np.zeros(n, np.int64) for _ in range(3))
        for word_text, run_text, found in text_buckets(batch.column(1), len(gains)):
            words += np.bincount(word_text, minlength=n)
            runs += np.bincount(run_text, minlength=n)
            weight += np.bincount(run_text, gains[found], n).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, runs, weight))],
                                         names=["id", "n_words", "n_features", "weight"])


def noise(id_col: Column, seed: int) -> Column:
    """Thousandths of a value of the Gumbel distribution, rounded down; equal ids and seeds give equal noise."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), id_col.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def kth_smallest(keys: DataFrame, k: int, pivots: int = PIVOTS) -> tuple:
    """The ``k``-th smallest row (from 1) of a table of distinct rows, which are compared column by column.

    Each step draws random rows among those still in question, counts exactly how many lie before each,
    and goes on between two of them. Only the drawn rows reach the driver.
    """
    if k < 1:
        raise ValueError("k starts at 1")
    row = F.struct(*keys.columns)

    def literal(values: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, keys.schema, strict=True)])

    low = high = None
    step = 0
    while True:
        open_ = keys
        if low is not None:
            open_ = open_.where(row > literal(low))
        if high is not None:
            open_ = open_.where(row < literal(high))
        drawn = sorted((tuple(r) for r in open_.orderBy(F.xxhash64(*keys.columns, F.lit(step))).limit(pivots).collect()),
                       key=lambda r: [(v is not None, v) for v in r])
        if not drawn:
            raise ValueError("k is above the number of rows")
        before = keys.agg(*[F.count_if(row < literal(p)) for p in drawn]).first()
        for pivot, smaller in zip(drawn, before, strict=True):
            if smaller == k - 1:
                return pivot
            if smaller < k:
                low = pivot
            else:
                high = pivot
                break
        step += 1


def ranked(rows: DataFrame, order: list[str], rank_col: str = "rank") -> DataFrame:
    """``rows`` numbered from 1 in the order of these columns, without gathering them in one task."""
    cut = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranked")
    sizes = cut.groupBy("part").count()  # one row for each partition
    before = sizes.select("part", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return cut.join(F.broadcast(before), "part").select(*rows.columns, (F.col("before") + within).alias(rank_col))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int = 42, least_words: int = 20, buckets: int = BUCKETS,
             text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, n_features, weight, score, rank``: one row per row of ``docs``; ``rank`` is null for those not drawn.

    Draws ``percent`` % of the documents with at least ``least_words`` words, highest scores first and equal
    ones by id. ``target`` holds the texts to resemble. Texts that are null or have no words weigh nothing.
    Rows that repeat an id share its noise and are drawn each on its own; rows without an id come first
    among equal scores.
    """
    gains = bucket_gains(bucket_counts(docs.select(text_col), buckets), bucket_counts(target.select(text_col), buckets))
    typed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = typed.mapInArrow(partial(_weighed, gains=gains), f"id {typed.schema['id'].dataType.simpleString()}, "
                               "n_words bigint, n_features bigint, weight bigint")
    scored = stored(weighed.select("*", (F.col("weight") + noise(F.col("id"), seed)).alias("score"),
                                   F.monotonically_increasing_id().alias("row")), "scored")
    scored = scored.withColumn("below", -F.col("score"))
    eligible = scored.where(F.col("n_words") >= least_words)
    size = eligible.count() * percent // 100
    order = ["below", "id", "row"]
    drawn = F.lit(False)
    if size:
        last = kth_smallest(eligible.select(*order), size)
        drawn = (F.col("n_words") >= least_words) & (F.struct(*order) <= F.struct(*[
            F.lit(v).cast(scored.schema[c].dataType).alias(c) for c, v in zip(order, last, strict=True)]))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank")]
    winners = ranked(scored.where(drawn), order)
    return winners.select(*columns).unionByName(scored.where(~drawn).withColumn("rank", F.lit(None)).select(*columns))


def document_resample(spark: SparkSession, root: str) -> DataFrame:
    """Five percent of all ``documents``, drawn by likeness to the ``benchmark`` texts."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), percent=5)
