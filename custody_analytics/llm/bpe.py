"""Byte-pair encoding and decoding through an index of pair occurrences.

The distinct pieces of a batch lie in one array of symbols. An index maps each pair that the vocabulary
merges to all its positions; ranks are applied in ascending order, each to all its positions at once, and
the pairs that a merge creates are added to the lists of their own, later ranks. The work of a rank
depends on how often its pair occurs, not on the size of the batch.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.llm.corpus import read_table
from custody_analytics.llm.pieces import PieceEncoder, byte_letters, split_words

# Characters of distinct pieces that are merged together: bounds the arrays of one step to about 150 MB.
PIECE_CHARS = 3_000_000


@dataclass
class Vocabulary:
    """Merge rules in rank order and the bytes of every id."""

    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE file of the ``tokenizers`` library.

        Raises ``ValueError`` for files with other steps, and for merges that are not ranked after the
        merges that make their parts (ascending ranks would then not give the library's result).
        """
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if (spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or not split.get("use_regex", True) or model.get("dropout") or model.get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
            raise ValueError(f"{path} is not a plain byte-level BPE file")
        vocab, letters = model["vocab"], byte_letters()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made: dict[str, int] = {}
        for rank, (a, b) in enumerate(pairs):
            if a + b in made or any(len(x) > 1 and x not in made for x in (a, b)):
                raise ValueError(f"{path}: merge {rank} is not ranked after its parts")
            made[a + b] = rank
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: i for i, c in enumerate(letters)}
        token_bytes = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            token_bytes[i] = bytes(map(byte_of.__getitem__, token)) if set(token) <= byte_of.keys() else token.encode()
        for token, i in special.items():
            token_bytes[i] = token.encode()
        ids = np.array([[vocab[a], vocab[b], vocab[a + b]] for a, b in pairs], np.int64).reshape(-1, 3)
        return cls(ids[:, 0], ids[:, 1], ids[:, 2], np.array([vocab[c] for c in letters], np.int64), token_bytes, special)


class PairIndexEncoder:
    """Applies a vocabulary's merges to many pieces of text at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = v = vocabulary
        self.size = len(v.token_bytes)
        keys = v.left * self.size + v.right
        self.rank_of_key = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank_of_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that merges each pair, or -1."""
        if not len(self.keys):
            return np.full(len(left), -1)
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank_of_key[at], -1)

    def encode_pieces(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in order, and how many each has."""
        found, start, held = [], 0, 0
        for i, piece in enumerate(pieces):
            held += len(piece)
            if held >= PIECE_CHARS or i + 1 == len(pieces):
                found.append(self._merge(pieces[start:i + 1]))
                start, held = i + 1, 0
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _merge(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        v = self.vocabulary
        text, word_ends, piece_ends = split_words(pieces)
        data = np.frombuffer(text, np.uint8)
        symbols = v.byte_ids[data]
        following = np.arange(1, len(data) + 1, dtype=np.int32)
        before = following - 2
        following[word_ends - 1] = -1
        before[word_ends[:-1]] = -1

        occurrences: dict[int, list[np.ndarray]] = defaultdict(list)

        def index(positions: np.ndarray) -> None:
            """Add the pairs that start at these positions to the lists of their ranks."""
            ranks = self.ranks(symbols[positions], symbols[following[positions]])
            active = ranks >= 0
            ranks, positions = ranks[active], positions[active]
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for rank, a, b in zip(ranks[starts].tolist() if len(ranks) else [], starts, [*starts[1:], len(ranks)],
                                  strict=False):
                occurrences[rank].append(positions[a:b])

        index(np.flatnonzero(following >= 0).astype(np.int32))
        for rank in range(len(v.merged)):
            if rank not in occurrences:
                continue
            lists = occurrences.pop(rank)
            first = lists[0] if len(lists) == 1 else np.concatenate(lists)
            # An earlier rank may have taken a listed pair apart.
            second = following[first]
            here = (symbols[first] == v.left[rank]) & (second >= 0) & (symbols[second] == v.right[rank])
            first, second = first[here], second[here]
            if v.left[rank] == v.right[rank]:
                first, second = _leftmost(first, second)
            if not len(first):
                continue
            after = following[second]
            symbols[first], symbols[second], following[first] = v.merged[rank], -1, after
            inside = after >= 0
            before[after[inside]] = first[inside]
            # A merged symbol before another one is listed once, as the start of its pair.
            previous = before[first]
            previous = previous[previous >= 0]
            index(np.concatenate([previous[symbols[previous] != v.merged[rank]], first[inside]]))
        alive = symbols >= 0
        return symbols[alive].astype(np.uint32), np.diff(np.append(0, np.cumsum(alive))[piece_ends], prepend=0)


def _leftmost(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of overlapping occurrences of a pair of equal symbols, those that merging from the left takes."""
    order = np.argsort(first)
    first, second = first[order], second[order]
    keep, taken = [], -1
    for i, (a, b) in enumerate(zip(first.tolist(), second.tolist(), strict=True)):
        if a != taken:
            keep.append(i)
            taken = b
    return first[keep], second[keep]


def decode(ids: Sequence[int], token_bytes: Sequence[bytes]) -> str:
    """Text of a sequence of ids; bytes that are not UTF-8 become U+FFFD."""
    return b"".join([token_bytes[i] for i in ids]).decode("utf-8", "replace")


def _round_trip(batches: Iterator[pa.RecordBatch], vocabulary, with_ids: bool) -> Iterator[pa.RecordBatch]:
    v = vocabulary.value
    encoder = PieceEncoder(PairIndexEncoder(v).encode_pieces, v.special)
    decimal = [str(i) for i in range(len(v.token_bytes))]
    for batch in batches:
        all_ids, counts, id_digests, text_digests = [], [], [], []
        for encoded in encoder.encode(t or "" for t in batch.column(1).to_pylist()):
            ids = encoded.tolist()
            all_ids.append(encoded.astype(np.int32))
            counts.append(len(ids))
            id_digests.append(hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest())
            text_digests.append(hashlib.sha256(decode(ids, v.token_bytes).encode()).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
             pa.array(text_digests, pa.string()), *[pa.array(all_ids, pa.list_(pa.int32()))] * with_ids],
            names=["id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids])


def _encode(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    v = vocabulary.value
    encoder = PieceEncoder(PairIndexEncoder(v).encode_pieces, v.special)
    for batch in batches:
        ids = [e.astype(np.int32) for e in encoder.encode(t or "" for t in batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    table = vocabulary.value.token_bytes
    for batch in batches:
        texts = [None if ids is None else decode(ids, table) for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])


def _apply(docs: DataFrame, step, column: str, id_col: str, vocabulary: Vocabulary, fields: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary file: a few MB whatever the corpus
    rows = docs.select(F.col(id_col).alias("id"), F.col(column).alias("value"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {fields}"
    return rows.mapInArrow(partial(step, vocabulary=shared), schema).withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, ids``: the token ids of every whole text; null and empty texts give an empty list."""
    return _apply(docs, _encode, text_col, id_col, vocabulary, "ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", id_col: str = "doc_id") -> DataFrame:
    """``id_col, text``: the text of every list of ids; a null list gives a null text."""
    return _apply(encoded, _decode, ids_col, id_col, vocabulary, "text string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", id_col: str = "doc_id",
               with_ids: bool = False) -> DataFrame:
    """Encode every text and decode its ids again; one row per input row, in one pass.

    Returns ``id_col, n_tokens, ids_sha256`` (of the decimal ids joined by commas), ``decoded_sha256`` and,
    if asked for, ``ids``. Null texts count as empty. Rows may repeat and ids may be null; other columns
    are ignored.
    """
    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return _apply(docs, partial(_round_trip, with_ids=with_ids), text_col, id_col, vocabulary, fields)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``; ``tokenizer`` is the path of a byte-level BPE file."""
    return round_trip(read_table(spark, root, "documents"), Vocabulary.load(tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
