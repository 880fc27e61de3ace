"""Classifiers on small made-up corpora: accuracy on documents they did not learn from, and odd rows."""

from __future__ import annotations

import math
import random
import zlib

import pytest

from custody_analytics.llm import language_id, quality, toxicity
from custody_analytics.llm.corpus import bounded_sample

SYLLABLES = {"one": ["the", "ing", "and", "ter", "wha", "son"], "two": ["ön", "sch", "ein", "ver", "keit", "auf"],
             "three": ["é", "eau", "que", "oi", "les", "ment"]}


def sentence(rng: random.Random, language: str, words: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """doc_id, text, lang, quality, toxic; the insults are invented words."""
    rng, rows = random.Random(5), []
    for i in range(900):
        language = rng.choice(list(SYLLABLES))
        words, good, toxic = sentence(rng, language, rng.randrange(20, 200)), i % 5 != 0, i % 4 == 1
        if toxic:
            for _ in range(3):
                words[rng.randrange(len(words))] = "zorg" + rng.choice(["", "ling", "o", "us"])
        if not good:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words), language, int(good), int(toxic)))
    return rows


def test_languages_of_held_out_documents(spark, corpus, scratch):
    odd = [(2001, None, "one"), (2002, "123 !!", "two"), (2003, "", None), (2004, "ein ver", None)]
    spark.createDataFrame([r[:3] for r in corpus] + odd, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in language_id.document_languages(spark, str(scratch)).collect()}
    assert {i: found[i].lang_pred for i in (2001, 2002, 2003)} == dict.fromkeys((2001, 2002, 2003), "und")
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())
    out = [r for r in corpus if found[r[0]].held_out]
    assert sum(found[r[0]].lang_pred == r[2] for r in out) / len(out) > 0.98


def test_language_profiles_without_anything_learned(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(docs)
    assert language_id.identify(docs, profiles).first().lang_pred == "und"
    assert language_id.identify(docs.limit(0), profiles).count() == 0


@pytest.mark.parametrize(("query", "place", "folds", "fold"), [
    (quality.document_quality, 3, 5, 0), (toxicity.document_toxicity, 4, 4, 2)])
def test_labels_of_held_out_documents(spark, corpus, scratch, query, place, folds, fold):
    texts = [r[:3] for r in corpus] + [(3001, None, None), (3002, "", "one")]
    spark.createDataFrame(texts, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], r[3], r[4]) for r in corpus if r[0] % 10 != 3] + [(3002, None, None), (9999, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in query(spark, str(scratch)).collect()}
    assert len(found) == len(texts) and found[3001].score == found[3002].score
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % folds == fold) for i, r in found.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    out = [r for r in corpus if found[r[0]].held_out]
    assert sum(found[r[0]].predicted == r[place] for r in out) / len(out) > 0.95


def test_toxicity_learned_from_long_texts(spark):
    rng, rows = random.Random(8), []
    for i in range(240):  # "zorg" is an invented insult, found in long texts only
        words = sentence(rng, "one", 5000 if i % 2 else 50)
        if i % 4 == 1:
            words[rng.randrange(len(words))] = "zorg"
        rows.append((i, " ".join(words), int(i % 4 == 1)))
    assert min(len(r[1]) for r in rows if r[2]) > 20_000
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs, language_id.Profiles.of([]))
    fresh = [" ".join(sentence(rng, "one", 5000)) for _ in range(20)]
    assert sum(model.score(t) < toxicity.THRESHOLD <= model.score(t + " zorg") for t in fresh) >= 18


def test_quality_is_learned_from_whole_texts():
    """What tells the labels apart stands between other text, far from the ends."""
    rng, texts = random.Random(9), []
    for i in range(160):
        words = sentence(rng, "one", 1000)
        if i % 2:
            words[300:500] = [w + "###" for w in words[300:500]]
        texts.append(" ".join(words))
    network = quality.train(texts[:120], quality.np.array([i % 2 for i in range(120)], float), epochs=12)
    assert sum((network.score(t) > 0.5) == i % 2 for i, t in enumerate(texts[120:])) >= 38


def test_quality_scores_equal_a_plain_computation():
    net = quality.train(["good text here", "bad ###"], quality.np.array([1.0, 0.0]), epochs=1)
    for text in ("", "é", "some words " * 120):
        data, odds, total = text.encode() + bytes(quality.CHUNK + quality.WIDTH), 0.0, 0.0
        for at in range(0, max(len(text.encode()), 1), quality.CHUNK):
            best = [max(0, *(sum(float(net.filters[k][data[i + k] if i + k < len(data) else 0][f]) for k in range(quality.WIDTH))
                             for i in range(at, at + quality.CHUNK))) for f in range(quality.FILTERS)]
            filled = min(max(len(text.encode()) - at, 0), quality.CHUNK) / quality.CHUNK
            inner = [math.tanh(sum(x * float(w) for x, w in zip([*best, filled, 1], column, strict=True))) for column in net.hidden.T]
            odds += (filled + 1e-3) * (sum(x * float(w) for x, w in zip(inner, net.output, strict=False)) + float(net.output[-1]))
            total += filled + 1e-3
        assert net.score(text) == pytest.approx(1 / (1 + math.exp(-odds / total)), abs=1e-4)


def test_blocks_cut_no_word_and_no_letters(monkeypatch):
    rng = random.Random(6)
    texts = [" ".join(sentence(rng, language, 60)) for language in SYLLABLES] + ["x" * 300, "a " + "é" * 90 + "! b", " ", "ab", "-" * 70, ""]
    whole = [(toxicity.word_hashes(t), *language_id.gram_counts(t)) for t in texts]
    for size in (7, 16, 64):
        monkeypatch.setattr(toxicity, "BLOCK", size)
        monkeypatch.setattr(language_id, "BLOCK", size)
        toxicity._powers.cache_clear()
        for text, expected in zip(texts, whole, strict=True):
            for a, b in zip((toxicity.word_hashes(text), *language_id.gram_counts(text)), expected, strict=True):
                assert a.tolist() == b.tolist()
    toxicity._powers.cache_clear()


def test_models_from_no_labels_at_all():
    assert 0 <= quality.train([], quality.np.zeros(0)).score("text") <= 1
    nothing = language_id.Profiles.of([])
    assert 0 <= toxicity.fit([], quality.np.zeros(0), nothing).score("text") <= 1


def test_sample_is_bounded_by_class(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, 'rare', 'hot') kind")
    sizes = dict(map(tuple, bounded_sample(rows, "kind", "id", 500).groupBy("kind").count().collect()))
    assert all(400 < n < 600 for n in sizes.values()) and len(sizes) == 2
