"""Token files: the ids of a corpus in compressed shards that can be searched.

A shard holds the ids of consecutive documents as a wavelet matrix.  Each bit of
the ids is a plane of its own, the highest first; after each plane the ids are
parted by that bit, zeros before ones, each part in its old order.  Counting ones
up to a place (rank) and finding the k-th one (select) then lead from plane to
plane.  So an id can be read, counted or found without unpacking the others.

Shards are written by Spark as one file each, in the order of the documents, and
can be opened by any program with ``Shard(bytes)``.

File format, all numbers little-endian: the magic text, unsigned 64-bit numbers
for the shard's place, its ids, planes and documents; then zstandard frames, each
after its length as an unsigned 64-bit number: document ids (64-bit), a byte for
each document that is 1 if it has no id, document lengths (64-bit), and the
planes as 64-bit words, lowest bit first.  A line feed may follow.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.bpe import tokenizer_file
from gridlens.llm.packing import END_ID, encoder
from gridlens.llm.texts import stored, table
from gridlens.session import scratch_path

MAGIC = b"WMTOKENS"
HEAD = struct.Struct("<8s4Q")
#: Ids after which a shard ends; the last document is never parted.
SHARD_IDS = 1 << 22
#: Bytes of text that one task is to encode at most, and room for the numbers of its shards.
TASK_BYTES, TASK_SHARDS = 1 << 25, 1 << 24
#: Documents that are read at a time.
READ_DOCUMENTS = 1000
LEVEL = 3


def _words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


def pack_shard(place: int, doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """The file of one shard, from the ids of each of its documents."""
    ids = np.concatenate([np.zeros(0, np.uint32), *documents]).astype(np.uint32)
    planes = int(ids.max(initial=0)).bit_length()
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is None for d in doc_ids], np.uint8),
             np.array([len(d) for d in documents], "<i8")]
    for level in range(planes - 1, -1, -1):
        bit = (ids >> level & 1).astype(bool)
        parts.append(_words(bit))
        ids = np.concatenate([ids[~bit], ids[bit]])
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    frames = [pack(p.tobytes()) for p in parts]
    return b"".join([HEAD.pack(MAGIC, place, len(ids), planes, len(doc_ids)),
                     *(x for f in frames for x in (struct.pack("<Q", len(f)), f))])


class Plane:
    """Bits with the number of ones before each word."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = size - int(self.before[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").astype(bool)

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place, from 0 to the size."""
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        low = np.append(self.words, np.uint64(0))[word] & (np.uint64(1) << rest) - np.uint64(1)
        return self.before[word] + np.bitwise_count(low)

    def find(self, k: np.ndarray, one: int) -> np.ndarray:
        """Place of the k-th one or zero, from 0."""
        before = self.before if one else np.minimum(np.arange(len(self.before)) * 64, self.size) - self.before
        word = np.searchsorted(before, k, "right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == one
        return word * 64 + (np.cumsum(bits, 1) == (k - before[word] + 1)[:, None]).argmax(1)


class Shard:
    """A shard's file: read, count and find ids by their planes."""

    def __init__(self, data: bytes):
        magic, self.place, self.size, planes, docs = HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at, parts = HEAD.size, []
        for _ in range(planes + 3):
            length, = struct.unpack_from("<Q", data, at)
            parts.append(zstandard.ZstdDecompressor().decompress(memoryview(data)[at + 8:at + 8 + length]))
            at += 8 + length
        ids, missing, lengths = np.frombuffer(parts[0], "<i8"), np.frombuffer(parts[1], bool), np.frombuffer(parts[2], "<i8")
        self.doc_ids = pa.array(ids, mask=missing)
        #: Where each document starts, and the end of the last.
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self._words = [np.frombuffer(p, "<u8") for p in parts[3:]]

    @cached_property
    def planes(self) -> list[Plane]:
        return [Plane(w, self.size) for w in self._words]

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.size, "<u4")
        for level, words in enumerate(reversed(self._words)):
            bit = np.unpackbits(words.view(np.uint8), count=self.size, bitorder="little").astype(bool)
            zeros, parted = self.size - int(np.count_nonzero(bit)), ids
            ids = np.empty_like(parted)
            ids[~bit] = parted[:zeros]
            ids[bit] = parted[zeros:] | np.uint32(1 << level)
        return ids

    def read(self, at: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        at, ids = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane in self.planes:
            bit, ones = plane.bit(at), plane.ones(at)
            at, ids = np.where(bit, plane.zeros + ones, at - ones), ids << 1 | bit
        return ids

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the places of a token from ``start`` to ``end`` lie after the last plane."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        for level, plane in zip(range(len(self.planes) - 1, -1, -1), self.planes):
            ones = plane.ones(np.array([start, end]))
            start, end = (plane.zeros + ones if token >> level & 1 else np.array([start, end]) - ones).tolist()
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs from one place up to, but not including, another."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def find(self, token: int) -> np.ndarray:
        """All places of a token, in order."""
        at = np.arange(*self._range(token, 0, self.size))
        if not len(at):
            return at
        for level, plane in enumerate(reversed(self.planes)):
            one = token >> level & 1
            at = plane.find(at - plane.zeros if one else at, one)
        return at


def shards(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Shard files of the documents of one task, in their order."""
    place = TaskContext.get().partitionId() * TASK_SHARDS
    ids, documents, size = [], [], 0

    def full() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place]), pa.array([pack_shard(place, ids, documents)])], ["shard", "file"])

    encode = encoder(path)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            documents.append(np.append(encode(text.as_py() or ""), end_id))
            size += len(documents[-1])
            if size >= SHARD_IDS:
                yield full()
                place, ids, documents, size = place + 1, [], [], 0
    if ids:
        yield full()


def write_tokens(docs: DataFrame, path: str, folder: str, end_id: int = END_ID) -> None:
    """Write the ids of rows (doc_id, text), each with ``end_id`` after it, as shard files below ``folder``.

    Documents go by ascending doc_id, those without one first, equal ones by a
    hash of their texts.  Null and empty texts are the end id alone.  An empty
    table gives no file.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1 + size // TASK_BYTES, docs.sparkSession.sparkContext.defaultParallelism)
    # The last key parts equal rows, so that many of them are no single task.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.col("row")]
    dealt = (rows.withColumn("row", F.monotonically_increasing_id())
             .repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "text"))
    files = dealt.mapInArrow(lambda b: shards(b, path, end_id), "shard long, file binary")
    # The text writer puts the bytes of a row into its file as they are.
    files.select("shard", F.col("file").cast("string")).write.partitionBy("shard").text(folder)


def shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content) of all shard files below a folder."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", "content"))


def per_shard(files: DataFrame, rows: Callable[[Shard], Iterator[list]], columns: str) -> DataFrame:
    """``columns`` that ``rows`` gives for each shard file, some documents at a time."""
    names = [c.split()[0] for c in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for values in rows(Shard(content.as_buffer())):
                    yield pa.RecordBatch.from_arrays(values, names)

    return files.select("content").mapInArrow(run, columns)


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, ids) of all documents in shard files; ``ids`` are unsigned 32-bit numbers, packed."""
    def rows(shard: Shard) -> Iterator[list]:
        ids = shard.tokens()
        for k in range(0, len(shard.doc_ids), READ_DOCUMENTS):
            edges = shard.starts[k:k + READ_DOCUMENTS + 1]
            yield [shard.doc_ids[k:k + READ_DOCUMENTS], pa.array([ids[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())]

    return per_shard(files, rows, "doc_id long, ids binary")


def find_token(files: DataFrame, token: int) -> DataFrame:
    """(doc_id, place) of every occurrence of a token in shard files; no other ids are unpacked."""
    def rows(shard: Shard) -> Iterator[list]:
        at = shard.find(token)
        document = np.searchsorted(shard.starts, at, "right") - 1
        yield [shard.doc_ids.take(pa.array(document)), pa.array(at - shard.starts[document])]

    return per_shard(files, rows, "doc_id long, place long")


def document_places(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of all documents in shard files; ``start`` counts over all shards."""
    def rows(shard: Shard) -> Iterator[list]:
        ids, edges = shard.tokens(), shard.starts
        yield [pa.array(np.full(len(shard.doc_ids), shard.place, np.int64)), shard.doc_ids, pa.array(edges[:-1]),
               pa.array(np.diff(edges)), pa.array([zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())]

    docs = stored(per_shard(files, rows, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard = (docs.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
             .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return docs.join(shard, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def document_token_places(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and read back where each document lies."""
    folder = scratch_path(spark, "token-files")
    write_tokens(table(spark, tables_dir, "documents"), vocabulary_file or tokenizer_file("byte_bpe_50k.json"), folder)
    return document_places(shard_files(spark, folder))
