"""Token files: one compressed frame per document and a seek table at the end.

A file follows the seekable Zstandard format: independent frames, then a skippable frame that lists each
frame's sizes and checksum. A reader finds a document through the table and decompresses that frame only.

    frame 0..n-1   token ids of one document, little-endian, 2 or 4 bytes each
    frame n        directory: bytes per id (int64), then the documents' ids (int64)
    seek table     compressed size, size and checksum (low half of XXH64) of each frame
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from custody_analytics.llm.bpe import default_tokenizer
from custody_analytics.llm.corpus import read_table, stored
from custody_analytics.llm.pieces import PieceEncoder, byte_letters, split_words
from custody_analytics.session import fresh_dir

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Stands for a null document id in a file's directory.
NULL_ID = -(2**63)


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to a binary stream; ``close`` writes the directory and the seek table."""

    def __init__(self, out, id_bytes: int = 4, level: int = 3):
        self.out, self.dtype = out, np.dtype(f"<u{id_bytes}")
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._frame(ids.astype(self.dtype).tobytes())
        self.doc_ids.append(NULL_ID if doc_id is None else doc_id)

    def close(self) -> None:
        self._frame(np.array([self.dtype.itemsize, *self.doc_ids], "<i8").tobytes())
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Random access to the documents of a token file (a seekable binary stream)."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        frames, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise ValueError("not a token file")
        source.seek(end - 9 - frames * ENTRY.itemsize)
        self.entries = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["compressed"], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()
        width, *self.doc_ids = np.frombuffer(self._frame(frames - 1), "<i8").tolist()
        self.dtype = np.dtype(f"<u{width}")

    def _frame(self, i: int) -> bytes:
        self.source.seek(int(self.offsets[i]))
        data = self.decompressor.decompress(self.source.read(int(self.entries["compressed"][i])))
        if _checksum(data) != self.entries["checksum"][i]:
            raise ValueError(f"frame {i} is damaged")
        return data

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, i: int) -> np.ndarray:
        """Ids of the ``i``-th document."""
        return np.frombuffer(self._frame(i), self.dtype)

    def read(self, doc_id: int) -> np.ndarray:
        """Ids of the first document with this id; ``KeyError`` if there is none. Ids are in ascending order."""
        i = int(np.searchsorted(self.doc_ids, doc_id))
        if i == len(self) or self.doc_ids[i] != doc_id:
            raise KeyError(doc_id)
        return self[i]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> PieceEncoder | None:
    """An encoder that remembers pieces, or None where the file has other steps than byte-level BPE.

    The library's merge step is called for new words only; its split of whole texts would take most of the
    time. One encoder serves all tasks of a worker process.
    """
    tokenizer = Tokenizer.from_str(spec)
    split = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder()
    if (tokenizer.normalizer or not isinstance(split, pre_tokenizers.ByteLevel) or split.add_prefix_space
            or not split.use_regex or any(t.lstrip or t.rstrip or t.single_word for t in added.values())):
        return None
    letters = dict(enumerate(byte_letters()))
    model = tokenizer.model

    def encode_pieces(pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        data, words, ends = split_words(pieces)
        text, cuts = data.decode("latin-1").translate(letters), words.tolist()
        encoded = [model.tokenize(text[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)]
        tokens = np.append(0, np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded))))
        counts = np.diff(tokens[np.searchsorted(words, ends, side="right")], prepend=0)
        return np.fromiter((t.id for ts in encoded for t in ts), np.uint32, tokens[-1]), counts

    return PieceEncoder(encode_pieces, {t.content: i for i, t in added.items()})


def encode_batch(spec: str, texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Ids of each text as the ``tokenizers`` library gives them, without added special tokens."""
    encoder = _encoder(spec)
    if encoder:
        return encoder.encode(texts)
    return (np.array(e.ids, np.uint32) for e in Tokenizer.from_str(spec).encode_batch(list(texts), add_special_tokens=False))


def _write(batches: Iterator[pa.RecordBatch], spec, end_id: int, folder: str, id_bytes: int) -> Iterator[pa.RecordBatch]:
    """Write the task's documents to one file and name it; an empty task writes none."""
    task = TaskContext.get()
    files, base = fs.FileSystem.from_uri(folder)
    name = f"tokens-{task.partitionId():06d}.zst"
    unfinished = f"{base}/_{name}-{task.taskAttemptId()}"
    writer, n_tokens = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if writer is None:
            files.create_dir(base, recursive=True)
            out = files.open_output_stream(unfinished)
            writer = TokenFileWriter(out, id_bytes)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode_batch(spec.value, texts), strict=True):
            writer.add(doc_id, np.append(ids, np.uint32(end_id)))
            n_tokens += len(ids) + 1
    if writer is not None:
        writer.close()
        out.close()
        files.move(unfinished, f"{base}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(writer.doc_ids)], "n_tokens": [n_tokens]})


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, text_col: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """Encode every whole text and write token files in ascending order of integer document ids.

    Every document ends with ``end_id``. Null texts count as empty, null ids come first, and documents
    with one id stand together in an order that depends on their texts. Returns ``file, n_docs, n_tokens``
    and ``start`` (tokens in all files before), one row per file. A repeated task replaces its own file.
    """
    spark = docs.sparkSession
    spec = Path(tokenizer).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast(spec)  # a vocabulary file: a few MB whatever the corpus
    id_bytes = 2 if max(Tokenizer.from_str(spec).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    order = [F.col("id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    write = partial(_write, spec=shared, end_id=end_id, folder=folder, id_bytes=id_bytes)
    files = stored(rows.mapInArrow(write, "file string, n_docs bigint, n_tokens bigint"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, base = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
            with files.open_input_file(f"{base}/{name}") as source:
                tokens = TokenFile(source)
                counts, digests = [], []
                for i in range(len(tokens)):
                    ids = tokens[i]
                    counts.append(len(ids))
                    digests.append(zlib.crc32(ids.astype("<u4").tobytes()))
                starts = start + np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
                doc_ids = pa.array([None if i == NULL_ID else i for i in tokens.doc_ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts), pa.array(counts, pa.int64()), pa.array(digests, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_index(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from its token file.

    ``files`` is what ``write_tokens`` returned. The checksum is the CRC-32 of the ids as little-endian
    unsigned 32-bit integers.
    """
    spread = files.select("file", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(partial(_read, folder=folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_documents(paths: Iterable[str], doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
    """Ids of the requested documents from a few token files; other documents are not decompressed."""
    found, wanted = {}, set(doc_ids)
    for path in paths:
        files, base = fs.FileSystem.from_uri(path)
        with files.open_input_file(base) as source:
            tokens = TokenFile(source)
            found |= {i: tokens.read(i) for i in wanted.intersection(tokens.doc_ids)}
    return found


def token_index(spark: SparkSession, root: str, tokenizer: str | None = None, folder: str | None = None,
                end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as token files and list each document as its file holds it.

    ``folder`` must be one that every executor reaches; by default a new one below the shared root.
    """
    folder = folder or fresh_dir(spark, "tokens")
    files = write_tokens(read_table(spark, root, "documents"), folder, tokenizer or default_tokenizer(), end_id)
    return read_index(files, folder)
