"""Near-duplicate documents by SimHash, compared in bit slices.

Fingerprints that differ in at most ``radius`` of 64 bits agree on enough whole bands of bits, so they
meet in a group that shares those bands. Within groups the fingerprints are stored as 64 bit planes, and
one pass of word operations updates the distances of 64 pairs at a time in carry-save counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import read_table, stored

BITS = 64
SEED = 42
# Shingle hashes whose bits are counted at once.
HASHES = 1 << 16
# Rows whose groups are compared together.
ROWS = 100_000
# Planes after which blocks without a pair in reach are dropped.
PLANES = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text: a bit is 1 if it is set in over half of the shingle hashes.

    A-Z are lower-cased and words are cut at ASCII white space. Fewer words than a shingle has make one
    shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), HASHES):
        part = [xxhash.xxh64_intdigest(joined[a:b], SEED)
                for a, b in zip(starts[at:at + HASHES], ends[at:at + HASHES], strict=False)]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])


def planes_of(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row ``b`` holds bit ``b`` of every fingerprint, 64 fingerprints to a word."""
    padded = np.zeros(-(-len(prints) // BITS) * BITS, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view("<u8")


def _lanes(flags: np.ndarray, words: int) -> np.ndarray:
    """One bit for each flag, in the order of the planes."""
    packed = np.zeros(words * 8, np.uint8)
    bits = np.packbits(flags, bitorder="little")
    packed[:len(bits)] = bits
    return packed.view("<u8")


def within_radius(planes: np.ndarray, shift: int, asked: np.ndarray, radius: int) -> np.ndarray:
    """Indexes ``i`` with the flag ``asked[i]`` whose fingerprint is within ``radius`` of that at ``i + shift``.

    The planes are compared with themselves, shifted. Blocks of 64 pairs are abandoned as soon as every
    pair asked for exceeds the radius.
    """
    skip, bits = divmod(shift, BITS)
    words = planes.shape[1]
    open_ = _lanes(asked, words)
    block = np.flatnonzero(open_)
    block = block[block + skip < words]
    open_ = open_[block]
    beyond = np.minimum(block + skip + 1, words - 1)
    levels = [np.zeros(len(block), "<u8") for _ in range((radius + 1).bit_length())]
    for plane in range(0, BITS, 2):
        differ = []
        for p in planes[plane:plane + 2]:
            other = p[block + skip]
            if bits:
                other = (other >> np.uint64(bits)) | (p[beyond] << np.uint64(BITS - bits))
            differ.append(p[block] ^ other)
        # Carry-save: two new bits and the ones give new ones and a carry into the higher counters.
        a, b = differ
        half = levels[0] ^ a
        carry = (levels[0] & a) | (half & b)
        levels[0] = half ^ b
        for i in range(1, len(levels)):
            levels[i], carry = levels[i] ^ carry, levels[i] & carry
        open_ &= ~carry
        if (plane + 2) % PLANES == 0:
            open_ &= ~_exceeds(levels, radius)
            alive = np.flatnonzero(open_)
            if len(alive) < len(block):
                block, beyond, open_, levels = block[alive], beyond[alive], open_[alive], [x[alive] for x in levels]
            if not len(block):
                break
    found = np.unpackbits(open_.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(found)
    return block[at] * BITS + lane


def _exceeds(levels: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits of the counters whose value is above ``radius``."""
    above, equal = np.zeros_like(levels[0]), ~np.zeros_like(levels[0])
    for i in reversed(range(len(levels))):
        if radius >> i & 1:
            equal &= levels[i]
        else:
            above |= equal & levels[i]
            equal &= ~levels[i]
    return above


def spanning_links(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each set of fingerprints in reach of each other within a group of equal keys.

    ``keys`` must be sorted. Every row but the first of a set gets one link, to that first row.
    """
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    ends = np.repeat(np.append(starts[1:], len(keys)), np.diff(np.append(starts, len(keys))))
    sizes = ends - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    rows = np.flatnonzero(sizes > 1)
    root = np.arange(len(keys))
    shift, planes, held = 1, None, rows
    while len(rows):
        if planes is None or 2 * len(rows) < len(held):
            held = rows
            # Groups stay whole, so ends move by the rows left out before them.
            place = np.searchsorted(held, ends[held] - 1) + 1
            planes = planes_of(prints[held])
        lanes = np.arange(len(held))
        first = within_radius(planes, shift, lanes + shift < place, radius)
        a, b = held[first], held[first + shift]
        new = root[a] != root[b]
        for a, b in zip(a[new].tolist(), b[new].tolist(), strict=True):
            a, b = _root(root, a), _root(root, b)
            root[max(a, b)] = min(a, b)
        shift += 1
        rows = rows[sizes[rows] > shift]
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return linked, np.array([_root(root, i) for i in linked.tolist()], np.int64)


def _root(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = int(root[i])
    return i


def _link(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within groups of rows that arrive sorted by key; a group may span batches."""
    held = [tuple(np.empty(0, np.int64) for _ in range(3))]

    def links(last: bool) -> pa.RecordBatch:
        nonlocal held
        keys, ids, prints = (np.concatenate(x) for x in zip(*held, strict=True))
        whole = len(keys) if last else int(np.searchsorted(keys, keys[-1]))
        held = [(keys[whole:], ids[whole:], prints[whole:])]
        a, b = spanning_links(keys[:whole], prints[:whole].view(np.uint64), radius)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    size, enough = 0, ROWS
    for batch in batches:
        held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        size += batch.num_rows
        if size >= enough:
            yield links(last=False)
            size = len(held[0][0])
            enough = ROWS + 2 * size
    yield links(last=True)


def _band_keys(print_: Column, radius: int, bands: int) -> Column:
    """A key for each choice of ``bands - radius`` bands: equal keys mean that all its bands are equal."""
    edges = [round(i * BITS / bands) for i in range(bands + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    keys = []
    for i, chosen in enumerate(combinations(masks, bands - radius)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(i), print_.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask))))
    return F.array(*keys)


def link_prints(prints: DataFrame, radius: int, bands: int = 5) -> DataFrame:
    """``a, b``: links between ids of different fingerprints (``id, print``) that give the right components.

    Five bands and a radius of 2 compare fingerprints that agree on 38 bits. Only 26 bits can differ
    within a group, which bounds it however many documents one group of near copies has.
    """
    if not 0 <= radius < bands:
        raise ValueError("radius must be below the number of bands")
    keyed = prints.select(F.explode(_band_keys(F.col("print"), radius, bands)).alias("key"), "id", "print")
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(partial(_link, radius=radius), "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable, for every id that has a link (``a, b``).

    Alternates two steps until nothing changes: every id links its larger neighbours to its smallest
    one, then its smaller neighbours to the smallest. Each step only groups and joins.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = size
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2, text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """``id_col, fingerprint, component_id``: one row per input row.

    Documents link when their fingerprints differ in at most ``radius`` bits; a component is named by the
    smallest id it reaches. Null and empty texts have fingerprint 0 and link like others. Ids are
    integers; rows with a null id join no component, but show that of an equal fingerprint.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    prints = stored(rows.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "id bigint, print bigint"), "prints")
    first = stored(prints.groupBy("print").agg(F.min("id").alias("id")).where("id is not null"), "prints")
    found = components(link_prints(first, radius))
    named = stored(first.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component_id")), "prints")
    return prints.join(named, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all ``documents``: three-word shingles, at most two differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
