"""Language identification by rank-order profiles.

A profile lists the most frequent character n-grams (one to three letters, with word edges) in order. A
document gets the language whose profile is nearest by out-of-place distance: for each of the document's
own most frequent n-grams, how far its rank lies from its rank in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custody_analytics.llm.corpus import bounded_sample, held_out, read_table

UNDETERMINED = "und"
# Ranks that count, in documents and in profiles; an n-gram beyond them is this far out of place.
RANKS = 400
# Characters whose n-grams are counted at once.
BLOCK = 1 << 20
_BITS = 21  # enough for any code point


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0 (a word edge)."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a whole text, lower-cased, in ascending order, and how often each occurs.

    An n-gram is a number made of the code points of its letters, with 0 for an edge at its ends. Texts are
    counted in blocks that overlap by the neighbours of their first and last characters.
    """
    low, blocks = text.lower(), []
    for at in range(0, len(low), BLOCK):
        end = min(at + BLOCK, len(low))
        raw = low[max(at - 1, 0):end + 1].encode("utf-32-le", "replace")
        codes = np.concatenate([np.zeros(int(at == 0), np.int64), _letters()[np.frombuffer(raw, "<u4")], np.zeros(int(end == len(low)), np.int64)])
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        # Each pair belongs to the block of its second letter; the last one ends at the text's edge.
        pairs = len(codes) - (1 if end == len(low) else 2)
        first, second = codes[:pairs], codes[1:pairs + 1]
        grams = np.concatenate([-b[b > 0], (first << 42 | second)[(first | second) > 0],
                                (a << 42 | b << 21 | c)[b > 0]])
        grams.sort()
        starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
        blocks.append((grams[starts], np.diff(np.append(starts, len(grams)))))
    return total_counts(blocks)


def total_counts(blocks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of several counts of n-grams."""
    if len(blocks) == 1:
        return blocks[0]
    if not blocks:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams, place = np.unique(np.concatenate([g for g, _ in blocks]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in blocks]), len(grams)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go by the n-gram's number."""
    if len(grams) > RANKS:
        least = np.partition(counts, -RANKS)[-RANKS]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:RANKS]


@dataclass
class Profiles:
    """The n-grams of all languages' profiles in ascending order, and each one's rank in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray  # one row per n-gram, one column per language

    @classmethod
    def of(cls, rows: list[tuple[str, int, int]]) -> Profiles:
        """From rows of language, n-gram and rank; languages are kept in order of name."""
        languages = sorted({r[0] for r in rows})
        grams = np.unique(np.array([r[1] for r in rows], np.int64))
        ranks = np.full((len(grams) + 1, len(languages)), RANKS, np.int64)  # the last row: in no profile
        for language, gram, rank in rows:
            ranks[np.searchsorted(grams, gram), languages.index(language)] = rank
        return cls(languages, grams, ranks)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how much nearer it is than the next one, from 0 to 1.

        Texts without a letter, and all texts where nothing was learned, are undetermined with score 0.
        """
        grams = ranked(*gram_counts(text or ""))
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        at = np.where(self.grams[at] == grams, at, len(self.grams))
        known = self.ranks[at]
        places = np.arange(len(grams))[:, None]
        distances = np.where(known < RANKS, np.abs(known - places), RANKS).sum(axis=0)
        best = int(distances.argmin())
        others = np.delete(distances, best)
        nearest = int(others.min()) if len(others) else RANKS * len(grams)
        return self.languages[best], float((nearest - distances[best]) / nearest) if nearest else 0.0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            by_language.setdefault(language, []).append(gram_counts(text or ""))
        for language, blocks in by_language.items():
            grams, counts = total_counts(blocks)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams),
                                              pa.array(counts)], names=["language", "gram", "n"])


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                   per_language: int = 2000) -> Profiles:
    """Profiles of all languages in ``lang_col`` from about ``per_language`` documents of each.

    Rows without a language are left out. The driver gets a profile's length of rows for each language.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("language"), F.col(text_col).alias("text"))
    sample = bounded_sample(known.where("language is not null"), "language", "id", per_language)
    counts = sample.select("language", "text").mapInArrow(_count, "language string, gram bigint, n bigint")
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    best = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order) - 1)
    return Profiles.of([tuple(r) for r in best.where(F.col("rank") < RANKS).select("language", "gram", "rank").collect()])


def _predict(batches: Iterator[pa.RecordBatch], profiles: Profiles, place: int, names: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [profiles.predict(t) for t in batch.column(place).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=[*batch.schema.names, *names])


def identify(docs: DataFrame, profiles: Profiles, text_col: str = "text", names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the language of every whole text and its score, in two columns with these ``names``.

    Null texts and texts without a letter give ``und``. Rows and other columns stay as they are.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    return docs.mapInArrow(partial(_predict, profiles=profiles, place=docs.columns.index(text_col), names=names), schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all ``documents``, learned from the two thirds of them that are not held out."""
    docs = read_table(spark, root, "documents")
    out = held_out("doc_id", 3, 1)
    found = identify(docs.select("doc_id", "text"), learn_profiles(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")
