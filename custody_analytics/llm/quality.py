"""Text quality by a convolutional network over bytes.

Learned filters look at every stretch of ``WIDTH`` bytes. A document is covered by overlapping chunks;
each filter's strongest response in a chunk goes into a small dense layer that judges the chunk, and the
chunks' judgements, weighed by length, combine into one probability. Pooling over chunks of one size makes
long and short documents comparable: monotonous text leaves most filters silent however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import held_out, labelled_sample, read_table
from custody_analytics.llm.training import Adam, balanced

WIDTH = 6
# Filter positions in a chunk; the chunk itself is WIDTH - 1 bytes longer and shares those with the next.
CHUNK = 512
FILTERS = 24
HIDDEN = 16
# Chunks that are judged at once.
BLOCK = 16
SEED = 7


def chunks_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of a whole text's bytes, filled up with zeros, and the share of each that is text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(n * CHUNK + WIDTH - 1, np.uint8)
    padded[:len(data)] = data
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]
    filled = np.minimum(len(data) - CHUNK * np.arange(n), CHUNK) / CHUNK
    return chunks, filled.astype(np.float32)


@dataclass
class ByteNetwork:
    """The filters (a weight for each place and byte) and the dense layers above them."""

    filters: np.ndarray  # WIDTH, 256, FILTERS
    hidden: np.ndarray  # FILTERS + 2, HIDDEN: pooled responses, filled share, 1
    output: np.ndarray  # HIDDEN + 1

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """What each filter gives at each position of each chunk."""
        found = self.filters[0][chunks[:, :CHUNK]]
        for k in range(1, WIDTH):
            found += self.filters[k][chunks[:, k:k + CHUNK]]
        return found

    def judge(self, best: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of chunks with these strongest responses, and what the layers below gave."""
        below = np.concatenate([np.maximum(best, 0), filled[:, None], np.ones_like(filled)[:, None]], axis=1)
        inner = np.tanh(below @ self.hidden)
        return inner @ self.output[:-1] + self.output[-1], inner, below

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and where it lies; a few chunks are read at once."""
        best, at = np.empty((len(chunks), FILTERS), np.float32), np.empty((len(chunks), FILTERS), np.int64)
        for i in range(0, len(chunks), BLOCK):
            responses = self.responses(chunks[i:i + BLOCK])
            places = responses.argmax(axis=1)
            at[i:i + BLOCK] = places
            best[i:i + BLOCK] = np.take_along_axis(responses, places[:, None], axis=1)[:, 0]
        return best, at

    def score(self, text: str | None) -> float:
        """Probability that a whole text is good."""
        chunks, filled = chunks_of(text)
        best = np.concatenate([self.responses(chunks[i:i + BLOCK]).max(axis=1) for i in range(0, len(chunks), BLOCK)])
        odds = (self.judge(best, filled)[0] * shares(filled)).sum()
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def shares(filled: np.ndarray) -> np.ndarray:
    """How much each chunk of a document counts in its judgement."""
    weights = filled + 1e-3
    return weights / weights.sum()


def train(texts: Sequence[str | None], labels: np.ndarray, epochs: int = 8, rate: float = 0.01, batch: int = 16) -> ByteNetwork:
    """Fit a network to whole texts with labels 0 and 1, by Adam on the log loss.

    A text's chunks are judged and combined as in scoring. Both labels get the same total weight. With one
    label only, every score leans to that label.
    """
    rng = np.random.default_rng(SEED)
    net = ByteNetwork(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                      rng.normal(0, 0.3, (FILTERS + 2, HIDDEN)).astype(np.float32),
                      np.append(rng.normal(0, 0.3, HIDDEN), 0).astype(np.float32))
    documents, weights = [chunks_of(t) for t in texts], balanced(labels)
    adam = Adam((net.filters, net.hidden, net.output), rate, epochs * -(-len(labels) // batch))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)) if len(order) else []:
            chunks = np.concatenate([documents[i][0] for i in rows])
            filled = np.concatenate([documents[i][1] for i in rows])
            share = np.concatenate([shares(documents[i][1]) for i in rows])
            owner = np.repeat(np.arange(len(rows)), [len(documents[i][1]) for i in rows])
            best, at = net.strongest(chunks)
            odds, inner, below = net.judge(best, filled)
            wrong = (1 / (1 + np.exp(-np.bincount(owner, odds * share))) - labels[rows]) * weights[rows] / len(rows)
            wrong = (wrong[owner] * share).astype(np.float32)
            to_output = np.append(inner.T @ wrong, wrong.sum())
            to_inner = np.outer(wrong, net.output[:-1]) * (1 - inner ** 2)
            to_hidden = below.T @ to_inner
            to_best = (to_inner @ net.hidden[:FILTERS].T) * (best > 0)
            to_filters = np.zeros_like(net.filters)
            for k in range(WIDTH):
                np.add.at(to_filters[k], (np.take_along_axis(chunks, at + k, axis=1), np.arange(FILTERS)), to_best)
            adam.update((to_filters, to_hidden, to_output))
    return net


def learn(docs: DataFrame, labels: DataFrame, label_col: str = "quality", text_col: str = "text", id_col: str = "doc_id",
          per_label: int = 1500) -> ByteNetwork:
    """Train on about ``per_label`` whole documents of each label; the driver holds only this sample.

    Rows without a label are left out, and null texts count as empty.
    """
    sample = labelled_sample(docs, labels, label_col, text_col, id_col, per_label)
    rows = sorted(sample.collect(), key=lambda r: (str(r.id), r.text or ""))
    return train([r.text for r in rows], np.array([r.label for r in rows], np.float64))


def _score(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [network.score(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])


def score_texts(docs: DataFrame, network: ByteNetwork, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, score``: the probability that each whole text is good, one row per input row.

    Null texts count as empty and get a score like any other. Ids may repeat or be null; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(partial(_score, network=network), schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all ``documents``, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    out = held_out("doc_id", 5, 0)
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    scored = score_texts(docs, learn(docs.where(~out), labels.where(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
