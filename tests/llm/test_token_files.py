"""Token files: round trips, and searches against plain arrays."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridlens.llm import packing, token_files
from gridlens.llm.bpe import tokenizer_file
from gridlens.session import scratch_path

GAPS = [" " * 1_500_000 + "ab", "x  " + " \n" * 700_000, "a" + " " * 1_200_000 + "\tb c" + "　" * 1_200_000]


@pytest.mark.parametrize("size, highest", [(0, 0), (1, 0), (64, 1), (1000, 5), (5000, 50_000)])
def test_shards_answer_like_arrays(size, highest):
    gen = np.random.default_rng(size)
    documents = [np.minimum(gen.geometric(0.2, n) - 1, highest).astype(np.uint32) for n in (size // 3, 0, size - size // 3)]
    ids = np.concatenate(documents)
    shard = token_files.Shard(token_files.pack_shard(7, [3, None, -4], documents) + b"\n")
    assert shard.place == 7 and shard.doc_ids.to_pylist() == [3, None, -4]
    assert shard.tokens().tolist() == ids.tolist()
    at = gen.integers(0, max(1, size), min(size, 200))
    assert shard.read(at).tolist() == ids[at].tolist()
    for token in {0, 1, highest, highest + 1, 70_000, *ids[:20].tolist()}:
        assert shard.find(token).tolist() == np.flatnonzero(ids == token).tolist()
        assert shard.count(token) == (ids == token).sum() and shard.count(token, size // 4, size // 2) == (ids[size // 4:size // 2] == token).sum()


def test_documents_come_back_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 1 << 12)
    path = tokenizer_file("byte_bpe_50k.json")
    known, gen = Tokenizer.from_file(path), random.Random(4)
    texts = [None, "", " ", "river", "é 😀\x00\n", *[" ".join(gen.choices(["river", "stone", "light"], k=gen.randrange(900))) for _ in range(60)]]
    ids = [None, *gen.sample(range(-50, 500), len(texts) - 3), 7, 7]
    rows = spark.createDataFrame([(i, t, "kept", 1) for i, t in zip(ids, texts)], "doc_id long, text string, ids string, shard int")
    folder = scratch_path(spark, "token-files")
    token_files.write_tokens(rows, path, folder)
    files = token_files.shard_files(spark, folder)
    packed = {}
    for i, t in zip(ids, texts):
        packed.setdefault(i, []).append([*known.encode(t or "", add_special_tokens=False).ids, 2])
    found, start = sorted(token_files.document_places(files).collect(), key=lambda r: r.start), 0
    assert [r.doc_id for r in found] == sorted(ids, key=lambda i: (i is not None, i))
    for r in found:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in [(len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for x in packed[r.doc_id]]
        start += r.n_tokens
    read = {(r.doc_id, tuple(np.frombuffer(bytes(r.ids), "<u4").tolist())) for r in token_files.read_documents(files).collect()}
    assert read == {(i, tuple(x)) for i, docs in packed.items() for x in docs}
    token = packed[ids[3]][0][0]
    assert sorted((r.doc_id, r.place) for r in token_files.find_token(files, token).collect() if r.doc_id not in (None, 7)) == sorted(
        (i, k) for i, docs in packed.items() if i not in (None, 7) for k, x in enumerate(docs[0]) if x == token)


def test_an_empty_table_gives_no_documents(spark):
    folder = scratch_path(spark, "token-files")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file("byte_bpe_50k.json"), folder)
    assert token_files.document_places(token_files.shard_files(spark, folder)).count() == 0


@pytest.mark.parametrize("text", GAPS)
def test_very_long_white_space_is_encoded(text):
    path = tokenizer_file("byte_bpe_50k.json")
    assert packing.encoder(path)(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
