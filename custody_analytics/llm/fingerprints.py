"""Document fingerprints: one-permutation MinHash in packed bits.

Every shingle of a text is hashed once. The top bits of a hash choose one of ``BINS`` bins, and each bin
keeps its smallest hash. An empty bin takes the value of a filled one, probed in an order that depends on
the bin only, so that equal sets agree and likenesses stay unbiased (optimal densification). The
fingerprint holds the low four bits of every bin as one hexadecimal digit; digits that agree by chance are
taken out of the likeness.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import free_name, read_table

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
PROBES = 12
SEED = 17
_HASH_BITS = 64 - BIN_BITS
_LOW = (1 << _HASH_BITS) - 1
SPACES = " \t\n\x0b\x0c\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where a function of array elements reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shingle_hashes(text: Column) -> Column:
    """A 64-bit hash of each shingle; fewer words than it has, or none, make one shingle."""
    words = F.transform(F.split(F.btrim(text, F.lit(SPACES)), f"[{SPACES}]+"), lambda w: F.xxhash64(w))

    def hashes(words: Column) -> Column:
        def shingle(first: Column, i: Column) -> Column:
            return F.xxhash64(first, *[F.get(words, i + k) for k in range(1, SHINGLE_WORDS)])

        return F.when(F.size(words) < SHINGLE_WORDS, F.array(F.xxhash64(words))).otherwise(
            F.transform(F.slice(words, F.lit(1), F.size(words) - (SHINGLE_WORDS - 1)), shingle))

    return _let(words, hashes)


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin, in order of the bins; an empty bin has the largest hash it can hold."""
    ends = F.array(*[F.lit((b << _HASH_BITS) + _LOW) for b in range(-BINS // 2, BINS // 2)])
    return _let(F.sort_array(F.concat(hashes, ends)), lambda ordered: F.filter(
        ordered, lambda h, i: (i == 0) | (F.shiftright(h, _HASH_BITS) != F.shiftright(F.get(ordered, i - 1), _HASH_BITS))))


def _digits(bins: Column) -> Column:
    """One digit for each bin: the low bits of its hash, or for an empty bin those of a filled one.

    A borrowed hash is hashed again with the number of the bin that borrows it, so that bins with one
    origin agree by chance independently.
    """
    rng, hex_digits = random.Random(SEED), F.array(*[F.lit(d) for d in "0123456789abcdef"])
    orders = [F.array(*[F.lit(rng.randrange(BINS)) for _ in range(BINS)]) for _ in range(PROBES)]
    held = F.transform(bins, lambda h: F.when(h.bitwiseAND(F.lit(_LOW)) != _LOW, h))

    def digits(held: Column, filled: Column) -> Column:
        def digit(own: Column, i: Column) -> Column:
            # Where all probes meet empty bins: the filled bin that comes first in this bin's own order.
            first = F.array_min(F.transform(filled, lambda h: F.xxhash64(h, i)))
            borrowed = F.coalesce(*[F.get(held, F.get(order, i)) for order in orders])
            low = F.coalesce(own, F.when(borrowed.isNull(), first).otherwise(F.xxhash64(borrowed, i)))
            return F.get(hex_digits, low.bitwiseAND(F.lit(15)).cast("int"))

        return F.array_join(F.transform(held, digit), "")

    return _let(held, lambda held: _let(F.array_compact(held), lambda filled: digits(held, filled)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``BINS`` hexadecimal digits. Null counts as empty."""
    return _let(_smallest(_shingle_hashes(F.coalesce(text, F.lit("")))), _digits)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, from their fingerprints: 0 to 1."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda x: x)) / F.lit(BINS)
    return F.greatest(F.lit(0.0), (same - 1 / 16) / (1 - 1 / 16))


def with_next(docs: DataFrame, columns: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``next_<column>`` from the document with the next smaller id; the last one is followed by the first.

    Ids are cut into ranges of similar size, one for each shuffle partition, and each range also gets the
    first document of the range that follows. Documents without an id follow all others; documents with one
    id go by a hash of their texts. Other columns may have any names but those of the new ones.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit((i + 1) / n) for i in range(n)])
    cuts = docs.agg(F.percentile_approx(id_col, shares, F.lit(max(10_000, 10 * n)))).first()[0] or []
    key = F.col(id_col)

    def range_of(ends: list[int]) -> Column:
        """How many of the ends lie below an id, found among every ``step``-th end first."""
        step = max(1, round(len(ends) ** 0.5))
        if not ends:
            return F.lit(0)
        tops = F.array(*[F.lit(e) for e in ends[step - 1::step]])
        groups = F.array(*[F.array(*[F.lit(e) for e in ends[i:i + step]]) for i in range(0, len(ends), step)])
        return _let(F.size(F.filter(tops, lambda e: e < key)), lambda top: top * step + F.coalesce(
            F.size(F.filter(F.get(groups, top), lambda e: e < key)), F.lit(0)))

    # The percentiles are near the wanted places; the largest ids below them are exact.
    near = range_of(sorted(set(cuts[:-1])))
    ranges = docs.where(key.isNotNull()).select(near.alias("range"), key.alias("id")).groupBy("range").agg(F.max("id").alias("end"))
    ends = sorted(r.end for r in ranges.collect())
    place, last = F.coalesce(range_of(ends), F.lit(0)), F.lit(max(0, len(ends) - 1))
    followed = F.array(*[F.lit(e) for e in ends]) if ends else F.array().cast("array<bigint>")
    copies = F.when(F.array_contains(followed, key), F.array(
        F.struct(place.alias("range"), F.lit(False).alias("ghost")),
        F.struct(F.when(place == last, 0).otherwise(place + 1).alias("range"), F.lit(True).alias("ghost"))))
    one = F.array(F.struct(place.alias("range"), F.lit(False).alias("ghost")))
    at = free_name(docs, "place_of_row")
    placed = docs.select("*", F.explode(F.coalesce(copies, one)).alias(at))
    order = Window.partitionBy(F.col(at)["range"]).orderBy(F.col(at)["ghost"], F.desc_nulls_last(id_col), F.xxhash64(text_col))
    following = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where(~F.col(at)["ghost"]).drop(at)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of an edited version of each.

    In the edited text the last third gives way to the beginning of the next document. The likenesses tell
    how well fingerprints find a partly rewritten text, and how far apart unrelated texts lie.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = docs.select("*", F.length("text").cast("bigint").alias("n_chars"), fingerprint(F.col("text")).alias("fingerprint"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next_text", F.lit(1), third))
    both = with_next(printed, ["text", "fingerprint"]).select(
        "doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    digests = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                          fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return digests.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
