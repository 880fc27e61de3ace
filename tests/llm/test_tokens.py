"""Tokenization: ids equal the tokenizers library's, files give back exactly what was written."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from custody_analytics.llm import bpe, token_store

ODD = ["", " ", "a", "  a", "a  b \n\n c\t", "don't we'll 'S", "x<|endoftext|>y <|endoftext|>  z", "aaaaaaaaaaaaa bbbb",
       "é—ü　 字字 😀", "\n a\r\n", "1234 56,7.8", "end "]


@pytest.fixture(scope="module")
def path() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.default_tokenizer()


def random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    parts = [*"aab bB  \n\t.,'s1!é— 　字\x1c\x85", "<|endoftext|>", "the", "'ll", "😀"]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(n)]


def test_encoders_agree_with_the_library(path):
    library, texts = Tokenizer.from_file(path), random_texts(3000)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    v = bpe.Vocabulary.load(path)
    encoder = bpe.PieceEncoder(bpe.PairIndexEncoder(v).encode_pieces, v.special, remembered=500)
    assert [ids.tolist() for part in (texts[:1500], texts[1500:]) for ids in encoder.encode(part)] == expected
    with open(path, encoding="utf-8") as spec:
        assert [ids.tolist() for ids in token_store.encode_batch(spec.read(), texts)] == expected
    assert [bpe.decode(ids, v.token_bytes) for ids in expected] == [library.decode(ids, skip_special_tokens=False) for ids in expected]


def test_decoding_broken_characters(path):
    library, v = Tokenizer.from_file(path), bpe.Vocabulary.load(path)
    for ids in ([447], [447, 251, 13], [10263, 50256, 100]):
        assert bpe.decode(ids, v.token_bytes) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_on_rows(spark, path):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (3, None, "x"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe.round_trip(docs, bpe.Vocabulary.load(path), with_ids=True).collect()
    assert len(found) == len(rows)
    texts = sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t, _ in rows)
    assert sorted(r.decoded_sha256 for r in found) == texts
    assert all(r.n_tokens == len(r.ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest() for r in found)
    again = bpe.decode_ids(bpe.encode_texts(docs, bpe.Vocabulary.load(path)), bpe.Vocabulary.load(path))
    assert sorted(r.text for r in again.collect()) == sorted(t or "" for _, t, _ in rows)
    assert bpe.round_trip(docs.limit(0), bpe.Vocabulary.load(path)).count() == 0


def test_token_file_reads_single_documents_and_finds_damage():
    out = io.BytesIO()
    writer = token_store.TokenFileWriter(out, id_bytes=2)
    documents = {None: [7], -5: [], 3: [1, 2, 3], 9: list(range(5000))}
    for doc_id, ids in documents.items():
        writer.add(doc_id, np.array(ids, np.uint32))
    writer.close()
    tokens = token_store.TokenFile(io.BytesIO(out.getvalue()))
    assert [tokens[i].tolist() for i in range(len(tokens))] == list(documents.values())
    assert tokens.read(9).tolist() == documents[9] and tokens.read(-5).tolist() == []
    with pytest.raises(KeyError):
        tokens.read(4)
    damaged = bytearray(out.getvalue())
    damaged[int(tokens.offsets[2]) + int(tokens.entries["compressed"][2]) - 1] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_store.TokenFile(io.BytesIO(bytes(damaged))).read(3)


def test_written_files_hold_every_document_in_order(spark, path, scratch):
    texts = random_texts(300)
    rows = [(i * 7 - 50, t or None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    folder = f"file://{scratch}/tokens"
    found = token_store.read_index(token_store.write_tokens(docs, folder, path, end_id=2), folder).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    for (doc_id, text), row in zip(rows, found, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    files = [str(p) for p in (scratch / "tokens").iterdir()]
    assert {k: v[-1] for k, v in token_store.read_documents(files, [-50, 6, 1]).items()} == {-50: 2, 6: 2}
    empty = token_store.write_tokens(docs.limit(0), folder + "-none", path, end_id=2)
    assert token_store.read_index(empty, folder + "-none").count() == 0
