"""Licence notices, importance resampling and lexical search against plain computations on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from custody_analytics.llm import lexical_search, notices, resampling, words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: str | None) -> list[str]:
    return re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def odd_texts(parts: list[str], n: int, seed: int) -> list[str | None]:
    """Made-up texts, with null, empty, repeated and very long ones."""
    rng = random.Random(seed)
    texts = ["".join(rng.choice(parts) + rng.choice([" ", ", ", "\n", "_", "—"]) for _ in range(rng.randrange(60))) for _ in range(n)]
    return [*texts, None, "", " ,.", texts[0], texts[0], "".join(rng.choices([p + " " for p in parts], k=2000)), "É" * 5000]


def test_words_are_cut_alike_in_pieces():
    texts = odd_texts(["Ab1", "ção", "É", "x", " ", "\x85y", "字"], 50, 1)
    for size in (1, 7, 1 << 20):
        plain = words.plain_texts(pa.array(texts))
        assert [[w.decode() for part in words.pieces(p, size) for w in part] for p in plain] == [plain_words(t) for t in texts]


def test_notices_hold_every_exact_place(spark):
    phrases = [("mit", "MIT License"), ("gpl", "general public license"), ("apache", "Apache  license")]
    texts = odd_texts([p for _, p in phrases] + ["mit", "License", "general", "public", "été"], 80, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "mit license", "y")], "doc_id long, text string, found string")
    rows = notices.find_notices(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        held = plain_words(r.text)
        assert r.n_words == len(held)
        want = Counter((p.phrase, i) for p in notices.PHRASES for i in range(len(held)) if held[i:i + len(p.phrase.split())] == p.phrase.split())
        assert Counter((p.notice, p.word) for p in r.notices if not p.errors) == want
        for p in r.notices:
            span = " ".join(plain_words(r.text[p.start:p.end]))
            assert (span == p.notice) == (p.errors == 0) and plain_words(r.text[:p.start]) == held[:p.word]
    assert notices.find_notices(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,found", [
    ("Released under the MIT Licence.", [("mit", 1)]),
    ("the wit license", []),  # a short name must stand as it is
    ("Mozila Publik-License 2.0", [("mpl", 2)]),
    ("Mozzila Publikk Licens", []),  # four edits are too many
    ("mit licens mit license", [("mit", 1), ("mit", 0)]),
    ("summit license", []),
    ("Permission is hereby granted, free-of-charge, to any persons obtaining a coppy", [("mit", 2)]),
    ("", []), (None, []),
])
def test_near_notices(text, found):
    assert [(p["label"], p["errors"]) for p in notices.search(text, notices.NOTICES)["places"]] == found


def test_near_places_equal_a_search_of_the_whole_text():
    rng = random.Random(3)
    notice = notices.Notice("gpl", "general public license")
    for _ in range(300):
        letters = list("general public license")
        for _ in range(rng.randrange(4)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "x", "é", "le"])
        text = f"so ein {''.join(letters)} ende"
        line = b" %s " % b" ".join(w.encode() for w in plain_words(text))
        whole = [m for m in notice.pattern.finditer(line.decode())]
        assert len(notices.places(line, notice)) == len(whole)


def test_document_notices(spark, scratch):
    rows = [(1, "x MIT License, mit license; MPL: mozilla public licens"), (2, None), (3, "nothing here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(scratch / "documents.parquet"))
    found = {r.doc_id: tuple(r)[1:] for r in notices.document_notices(spark, str(scratch)).collect()}
    assert found == {1: (9, 2, 1, 3, "mit", "mit,mpl", 1.0), 2: (0, 0, None, None, "", "", 0.0), 3: (2, 0, None, None, "", "", 0.0)}


def test_checksums_of_joined_texts():
    left, right = [b"", b"a", b"some text", b"x" * 300], [b"b", b"", b" more", b"y" * 1000]
    joined = resampling.appended(*(np.array([zlib.crc32(t) for t in part], np.uint32) for part in (left, right)), np.array([len(r) for r in right]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in zip(left, right, strict=True)]


def runs(text: str | None) -> list[str]:
    held = plain_words(text)
    return [" ".join(held[i:i + n]) for n in (1, 2, 3) for i in range(len(held) - n + 1)]


def test_resampling_equals_a_plain_draw(spark, scratch, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE", 500)  # texts are cut into blocks here, too
    texts = odd_texts(["Alpha", "beta", "gamma", "délta", "x1", "of", "the"], 300, 4)
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[1])]
    target = ["alpha BETA gamma", "the délta of the délta", None, ""]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(scratch / "documents.parquet"))
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(str(scratch / "benchmark.parquet"))

    def bucket(run: str) -> int:
        return zlib.crc32(run.encode()) % 10_000

    source, goal = Counter(bucket(r) for _, t in rows for r in runs(t)), Counter(bucket(r) for t in target for r in runs(t))
    s_all, t_all = sum(source.values()), sum(goal.values())
    expected = []
    for i, t in rows:
        weight = sum(math.floor(1000 * math.log((goal[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000)))) for b in map(bucket, runs(t)))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(runs(t)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(plain_words(t)) >= 20))
    able = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], e[0]))
    drawn = {e[:4]: n + 1 for n, e in enumerate(able[:len(able) * 5 // 100])}
    assert len(drawn) > 5
    got = resampling.document_resample(spark, str(scratch)).collect()
    assert Counter(map(tuple, got)) == Counter((*e[:4], drawn.get(e[:4])) for e in expected)


def test_resampling_of_small_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    drawn = resampling.resample(docs, docs, percent=100)
    assert sorted(r["rank"] for r in drawn.collect()) == [1, 2, 3]
    assert resampling.resample(docs.limit(0), docs, percent=50).count() == 0
    assert [r["rank"] for r in resampling.resample(docs, docs.limit(0), percent=10).collect()] == [None] * 3


def test_selection_among_ties(spark):
    keys = spark.createDataFrame([(i % 3, i % 7, i) for i in range(200)] + [(0, None, 200)], "a int, b int, c int").repartition(5)
    ordered = sorted(map(tuple, keys.collect()), key=lambda r: (r[0], r[1] is not None, r[1], r[2]))
    for k in (1, 2, 100, 201):
        assert resampling.kth_smallest(keys, k, pivots=3) == ordered[k - 1]
    with pytest.raises(ValueError):
        resampling.kth_smallest(keys, 202)


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(plain_words(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    out = []
    for item in sorted({i for i, _ in items}):
        scored = []
        for doc, held in counts:
            m = 10 + 90 * sum(held.values()) * n_docs // n_words
            score = 0
            for term in {w for i, t in items if i == item for w in plain_words(t)} & set(held):
                df = sum(term in c for _, c in counts)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * held[term] // (1000 * held[term] + 8 * m))
            if score and doc is not None:
                scored.append((-score, doc))
        out += [(item, n + 1, doc, -score) for n, (score, doc) in enumerate(sorted(scored)[:top])]
    return out


def test_search_equals_a_plain_one(spark, monkeypatch):
    texts = odd_texts(["Alpha", "beta", "gamma", "délta", "x1", "of", "the", "rare"], 150, 5)
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "alpha"), (3, texts[3])]
    items = [(1, "ALPHA beta"), (2, "délta, délta of"), (3, None), (4, "unseen words"), (5, "rare"), (5, "x1 É"), (6, "")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items_df = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items, 10)
    assert sorted(map(tuple, lexical_search.search(docs_df, items_df).collect())) == expected
    monkeypatch.setattr(lexical_search, "TERM_CHARACTERS", 8)  # several passes
    monkeypatch.setattr(lexical_search, "SCORES", 64)  # several blocks in a task
    assert sorted(map(tuple, lexical_search.search(docs_df, items_df).collect())) == expected
    assert lexical_search.search(docs_df.limit(0), items_df).count() == lexical_search.search(docs_df, items_df.limit(0)).count() == 0
