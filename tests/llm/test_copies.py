"""Near-duplicates and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from custody_analytics.llm import fingerprints, simhash


def components(n: int, linked) -> list[int]:
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(n):
        for j in range(i + 1, n):
            if linked(i, j):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_bit_slices_find_every_link(radius):
    rng = np.random.default_rng(radius)
    for groups in (1, 3, 60):
        n = 300
        keys = np.sort(rng.integers(0, groups, n))
        prints = rng.integers(0, 2**63, 4).astype(np.uint64)[rng.integers(0, 4, n)]
        for _ in range(radius + 2):
            prints = prints ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
        root = np.arange(n)
        rows, firsts = simhash.spanning_links(keys, prints, radius)
        root[rows] = firsts
        assert root.tolist() == components(n, lambda i, j: keys[i] == keys[j] and int(prints[i] ^ prints[j]).bit_count() <= radius)


def brute_fingerprint(text: str) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_link_as_brute_force_says(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    texts = ["", None, " \n", "One", "one", "İ x", *base]
    for text in base:
        for _ in range(8):
            part = text.split()
            part[rng.randrange(120)] = rng.choice(words)
            texts.append(" ".join(part))
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)] + [(None, "one", 1), (9, "One", 1)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component int").repartition(3)).collect()
    assert len(found) == len(rows)
    prints = [brute_fingerprint(t or "") for t in texts]
    roots = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    by_id = {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None}
    assert by_id == {i * 3: (f"{p:016x}", r * 3) for i, (p, r) in enumerate(zip(prints, roots, strict=True))}
    assert [r.component_id for r in found if r.doc_id is None] == [9]
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 75), (75, 100), (7, 7)]
    found = simhash.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(1, 41)} | {75: 50, 100: 50}


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)}


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(2)
    rows = []
    for i in range(150):
        size, kept = rng.choice([1, 4, 6, 40, 500]), rng.random()
        a = [f"w{rng.randrange(5000)}" for _ in range(size)]
        b = a[:int(size * kept)] + [f"v{rng.randrange(5000)}" for _ in range(size - int(size * kept))]
        rows.append((i, " ".join(a), " ".join(b)))
    df = spark.createDataFrame(rows, "i int, a string, b string")
    found = df.select("a", "b", fingerprints.fingerprint(F.col("a")).alias("fa"), fingerprints.fingerprint(F.col("b")).alias("fb"))
    errors = []
    for r in found.select("a", "b", fingerprints.likeness(F.col("fa"), F.col("fb")).alias("near"), "fa").collect():
        x, y = shingles(r.a), shingles(r.b)
        assert len(r.fa) == fingerprints.BINS and 0 <= r.near <= 1
        errors.append(r.near - len(x & y) / len(x | y))
    assert max(map(abs, errors)) < 0.2 and abs(np.mean(errors)) < 0.02


def test_next_document_follows_across_ranges(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-10**6, 10**6), 500)
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string").repartition(7)
    found = dict(map(tuple, fingerprints.with_next(docs, ["doc_id"]).select("doc_id", "next_doc_id").collect()))
    order = sorted(ids, reverse=True)
    assert found == dict(zip(order, order[1:] + order[:1], strict=True))
    one = fingerprints.with_next(docs.where(f"doc_id = {ids[0]}"), ["doc_id"]).first()
    assert one.next_doc_id == one.doc_id
    assert fingerprints.with_next(docs.limit(0), ["doc_id"]).count() == 0
    odd = spark.createDataFrame([(None, "a", 1, 2, 3), (1, None, 1, 2, 3), (1, None, 1, 2, 3), (2, "", 1, 2, 3)],
                                "doc_id long, text string, range int, ghost int, at int")
    followed = fingerprints.with_next(odd, ["doc_id"])
    assert followed.columns == [*odd.columns, "next_doc_id"] and [r["range"] for r in followed.collect()] == [1] * 4


def test_edited_texts(spark, scratch):
    texts = {1: "abcdefghi", 2: "xy", 5: "", 9: "0123456789é"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(scratch)).collect()}
    edited = {9: "01234567", 5: "", 2: "xy", 1: "abcdef012"}
    assert {i: r.edited_sha256 for i, r in found.items()} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}
    assert found[2].near_edited == 1 and found[2].fingerprint == found[2].edited_fingerprint
