"""Toxicity by a convolutional network over hashed word embeddings.

A word's vector is the sum of vectors for the word and for its first few bytes, found by hash: inflected
and compound forms share what their stem has learned. Filters one to three words wide look at every place
of the text, and each filter's strongest response feeds one probability. The score at which a text counts
as toxic is set for each language, which is read from the text itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import held_out, labelled_sample, read_table
from custody_analytics.llm.language_id import Profiles, learn_profiles
from custody_analytics.llm.training import Adam, balanced

STEMS = (3, 4, 5, 6)  # leading bytes that have a vector of their own
DIMENSIONS = 8
WIDTHS = (1, 2, 3)  # words a filter covers
FILTERS = 8  # of each width
SLOT_BITS = 20
# Bytes hashed at once; a block ends between two words.
BLOCK = 1 << 18
THRESHOLD = 0.3
SEED = 11
_PRIME = 0x100000001B3
_MIX = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(BLOCK + 1, _PRIME, np.uint64), np.full(BLOCK + 1, pow(_PRIME, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of stretches that cut no word: up to ``BLOCK`` bytes, or one longer word."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~_WORD_BYTE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            while not len(gaps) and end < len(data):
                gaps = np.flatnonzero(~_WORD_BYTE[data[end:end + BLOCK]])
                end = end + int(gaps[0]) if len(gaps) else min(end + BLOCK, len(data))
        yield at, end
        at = end


def _long_word(word: np.ndarray) -> np.ndarray:
    """The hashes of one word of more than ``BLOCK`` bytes."""
    up, total = _powers()[0], 0
    for at in range(0, len(word), BLOCK):
        part = word[at:at + BLOCK] + np.uint64(1)
        total += int((part * up[:len(part)]).sum(dtype=np.uint64)) * pow(_PRIME, at, 1 << 64)
    sums = [int(((word[:stem] + np.uint64(1)) * up[:stem]).sum(dtype=np.uint64)) for stem in STEMS] + [total]
    return np.array([[((s + i + 1) * _MIX | 1) % (1 << 64) for i, s in enumerate(sums)]], np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """For each word of a whole text, lower-cased: hashes of its stems and of itself; 0 where it has no such stem."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace"), np.uint8)
    up, down = _powers()
    found = [np.empty((0, len(STEMS) + 1), np.uint64)]
    for at, to in _blocks(data):
        block = data[at:to]
        if len(block) > BLOCK:
            found.append(_long_word(block))
            continue
        edges = np.diff(np.concatenate([[0], _WORD_BYTE[block], [0]]).astype(np.int8))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((block + np.uint64(1)) * up[:len(block)], dtype=np.uint64)])
        hashes = np.zeros((len(starts), len(STEMS) + 1), np.uint64)
        for i, stem in enumerate((*STEMS, BLOCK)):
            end = np.minimum(starts + stem, ends)
            value = ((sums[end] - sums[starts]) * down[starts] + np.uint64(i + 1)) * np.uint64(_MIX)
            hashes[:, i] = np.where((ends - starts > stem) | (stem == BLOCK), value | np.uint64(1), 0)
        found.append(hashes)
    return np.concatenate(found)


@dataclass
class WordNetwork:
    """Vectors by hash, filters of several widths, and what their strongest responses say."""

    slots: np.ndarray  # row of the vector for the top bits of a hash; row 0 is zero
    keys: np.ndarray  # the whole hash each row stands for
    vectors: np.ndarray
    filters: list[np.ndarray]  # one of (words, DIMENSIONS, FILTERS) for each width
    output: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the vectors for these hashes; those never learned have row 0."""
        rows = self.slots[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        return np.where(self.keys[rows] == hashes, rows, 0)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """What each filter gives where it starts at each word; beyond the last word all is zero."""
        words = np.zeros((len(rows) + max(WIDTHS), DIMENSIONS), np.float32)
        words[:len(rows)] = self.vectors[rows].sum(axis=1)
        return np.concatenate([sum(words[k:k + len(rows) + 1] @ f[k] for k in range(len(f))) for f in self.filters], axis=1)

    def odds(self, text: str | None) -> float:
        """Log-odds that a whole text is toxic, before calibration."""
        rows = self.rows(word_hashes(text))
        best = np.zeros(len(self.output) - 1, np.float32)
        for at in range(0, len(rows), BLOCK):
            best = np.maximum(best, self.responses(rows[at:at + BLOCK + max(WIDTHS) - 1]).max(axis=0))
        return float(best @ self.output[:-1] + self.output[-1])


def _vocabulary(documents: Iterable[np.ndarray], labels: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes found in at least ``least`` documents, the most frequent last, and how much each speaks for toxicity."""
    seen = [np.unique(d[d > 0]) for d in documents]
    keys, place = np.unique(np.concatenate([np.empty(0, np.uint64), *seen]), return_inverse=True)
    toxic = np.bincount(place, np.repeat(labels, [len(s) for s in seen]), len(keys))
    clean = np.bincount(place, minlength=len(keys)) - toxic
    lean = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / (len(labels) - labels.sum() + 1))
    order = np.argsort(toxic + clean, kind="stable")
    order = order[(toxic + clean)[order] >= least]
    return keys[order], lean[order]


def train(texts: list[str | None], labels: np.ndarray, epochs: int = 7, rate: float = 0.02, batch: int = 64,
          least: int = 3) -> WordNetwork:
    """Fit a network to whole texts with labels 0 and 1, by Adam on the log loss.

    Words and stems found in fewer than ``least`` texts get no vector. The first dimension starts with how
    much more often toxic texts have the word, and one filter starts by reading it.
    """
    rng = np.random.default_rng(SEED)
    keys, lean = _vocabulary((word_hashes(t) for t in texts), labels, least)
    slots = np.zeros(1 << SLOT_BITS, np.int32)
    slots[(keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] = np.arange(1, len(keys) + 1)
    vectors = np.zeros((len(keys) + 1, DIMENSIONS), np.float32)
    vectors[1:] = rng.normal(0, 0.02, (len(keys), DIMENSIONS))
    vectors[1:, 0] += np.clip(lean, -3, 3) / 4
    filters = [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    filters[0][0, :, 0] = np.eye(DIMENSIONS)[0]
    output = np.append(rng.normal(0, 0.2, len(WIDTHS) * FILTERS), 0).astype(np.float32)
    output[0] = 1
    net = WordNetwork(slots, np.concatenate([np.zeros(1, np.uint64), keys]), vectors, filters, output)

    documents = [net.rows(word_hashes(t)) for t in texts]  # hashed again: all hashes at once take twice the memory
    weights, ends = balanced(labels), np.cumsum([FILTERS] * len(WIDTHS))
    adam = Adam((net.vectors, *net.filters, net.output), rate, epochs * -(-len(labels) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.split(order, range(batch, len(order), batch)) if len(order) else []:
            gradients = [np.zeros_like(p) for p in adam.parts]
            for i in chosen.tolist():
                rows = documents[i]
                responses = net.responses(rows)
                at = responses.argmax(axis=0)
                best = np.maximum(responses[at, np.arange(len(at))], 0)
                wrong = (1 / (1 + np.exp(-(best @ output[:-1] + output[-1]))) - labels[i]) * weights[i] / len(chosen)
                gradients[-1] += wrong * np.append(best, 1)
                to_best = wrong * output[:-1] * (best > 0)
                for f, (filters_, end) in enumerate(zip(net.filters, ends, strict=True)):
                    for j in range(FILTERS):
                        column = end - FILTERS + j
                        if to_best[column] == 0:
                            continue
                        for k, word in enumerate(rows[at[column]:at[column] + WIDTHS[f]]):
                            gradients[1 + f][k, :, j] += to_best[column] * net.vectors[word].sum(axis=0)
                            gradients[0][word] += to_best[column] * filters_[k, :, j]
            gradients[0][0] = 0
            adam.update(gradients)
    return net


@dataclass
class ToxicityModel:
    """A network, language profiles, and the log-odds from which a text of each language counts as toxic."""

    network: WordNetwork
    profiles: Profiles
    limits: dict[str | None, float]  # None: of languages with too few texts to set their own

    def score(self, text: str | None) -> float:
        """Probability that a whole text is toxic; ``THRESHOLD`` is where its language's limit lies."""
        limit = self.limits.get(self.profiles.predict(text)[0], self.limits[None])
        odds = self.network.odds(text) - limit + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def best_limit(odds: np.ndarray, labels: np.ndarray) -> float:
    """The limit with the smallest balanced error; of a whole range of such limits, its middle."""
    order = np.argsort(odds, kind="stable")
    odds, weights = odds[order], balanced(labels)[order]
    toxic = labels[order] == 1
    # Error of a limit before each place: toxic texts below it and clean ones above.
    errors = np.append(0, np.cumsum(weights * toxic)) + np.append(np.cumsum((weights * ~toxic)[::-1])[::-1], 0)
    bounds = np.concatenate([[odds[0] - 1], odds, [odds[-1] + 1]])
    at = int(np.argmin(errors + 1e9 * np.append(False, np.append(odds[1:] == odds[:-1], False))))
    return float((bounds[at] + bounds[at + 1]) / 2)


def learn(docs: DataFrame, labels: DataFrame, profiles: Profiles, label_col: str = "toxic", text_col: str = "text",
          id_col: str = "doc_id", per_label: int = 1500, least: int = 30) -> ToxicityModel:
    """Train on about ``per_label`` documents of each label and calibrate on a further fifth of them.

    Texts of any length are learned from, whole; the driver holds only the sample.
    Languages with fewer than ``least`` calibration texts of either label share one limit.
    """
    sample = labelled_sample(docs, labels, label_col, text_col, id_col, per_label)
    rows = sorted(sample.where("text is not null").collect(), key=lambda r: (str(r.id), r.text))
    return fit([r.text for r in rows], np.array([r.label for r in rows], np.float64), profiles, least)


def fit(texts: list[str], labels: np.ndarray, profiles: Profiles, least: int = 30) -> ToxicityModel:
    """Train on four fifths of the texts and set the limits on the rest.

    The first words of every clean text are one more clean text, down to none at all: having little to
    say is no sign of toxicity.
    """
    apart = np.arange(len(texts)) % 5 == 0
    clean = np.flatnonzero(labels == 0)
    texts = texts + [" ".join(texts[i].split()[:(0, 1, 2, 4, 8, 16)[n % 6]]) for n, i in enumerate(clean.tolist())]
    labels, apart = np.append(labels, np.zeros(len(clean))), np.append(apart, apart[clean])
    network = train([t for t, a in zip(texts, apart, strict=True) if not a], labels[~apart])
    if not apart.any():
        return ToxicityModel(network, profiles, {None: 0.0})
    labels, texts = labels[apart], [t for t, a in zip(texts, apart, strict=True) if a]
    odds = np.array([network.odds(t) for t in texts])
    languages = np.array([profiles.predict(t)[0] for t in texts])
    limits: dict[str | None, float] = {None: best_limit(odds, labels)}
    for language in np.unique(languages).tolist():
        own = languages == language
        if min((labels[own] == 1).sum(), (labels[own] == 0).sum()) >= least:
            limits[language] = best_limit(odds[own], labels[own])
    return ToxicityModel(network, profiles, limits)


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.value.score(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, score``: the probability that each whole text is toxic, one row per input row.

    Null texts count as empty and get a score like any other. Ids may repeat or be null; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample: about 10 MB
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(partial(_score, model=shared), schema).withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled ones outside the held-out quarter."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    out = held_out("doc_id", 4, 2)
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    model = learn(docs.where(~out), labels.where(~out), learn_profiles(docs.where(~out)))
    return score_texts(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
