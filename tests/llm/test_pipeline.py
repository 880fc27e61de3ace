"""The pipeline on a small corpus with copies, secrets, odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "po") for b in ("ra", "su", "ti", "ve", "xo")]
    rows = [(i, " ".join(rng.choices(words, k=60)), None if i % 9 == 0 else "xx", f"s{i % 3}", 1, "a", "b") for i in range(60)]
    rows += [(100, rows[5][1], "xx", "s1", 1, "a", "b"), (101, None, "xx", "s1", 1, "a", "b"), (102, "1 2 3", "xx", None, 1, "a", "b")]
    # A credential made up for the test.
    rows[7] = (7, rows[7][1] + " password=abcdefgh1234", *rows[7][2:])
    rows.append(rows[8])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kinds string, spans string")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
        kept[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == columns
            empty = stage(spark, docs.limit(0), "")
            assert empty.columns == columns and empty.count() == 0
    assert {r.doc_id for r in kept["language"]} == {*range(60), 100} and {r.lang for r in kept["language"]} == {"xx"}
    assert sorted(r.doc_id for r in kept["near-duplicates"]) == list(range(60))
    assert [r.text[-9:] for r in kept["secrets"] if r.doc_id == 7] == [" [SECRET]"]
    assert len(kept["mix"]) == len(kept["tokens"]) > 60
    assert all(r.n_tokens == len(r.ids) > 0 for r in kept["tokens"])


def test_different_texts_under_one_id_all_stay(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(60)) for _ in range(12)]
    rows = [(7, t, "s") for t in texts[:8]] + [(None, t, "s") for t in texts[8:]] + [(3, texts[0], "s"), (9, texts[1], "s"), (9, texts[8], "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.text: r.doc_id for r in kept} == {t: 7 for t in texts[1:8]} | {t: None for t in texts[9:]} | {texts[0]: 3, texts[8]: 9}
    mixed = corpus_pipeline.mix_sources(spark, docs.where("doc_id = 7"), "").collect()
    assert {r.text for r in mixed} == set(texts[:8]) and len(mixed) == 12
