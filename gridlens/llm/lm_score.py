"""Language-model scores of texts by context-tree weighting.

The model predicts a text byte by byte, and each byte as eight binary choices.
For every choice the last bytes form a tree of contexts, from none to DEPTH
bytes.  Each context estimates the next bit from its counts (Krichevsky and
Trofimov's estimator), and the tree mixes the estimates of all depths by how
well each would have coded the training texts.  A mark ends every text, so the
probabilities of all texts add up to one.

Every context that occurs has its place in the tree, so the tree grows with the
corpus and stays in stored tables.  Contexts that end in the same bytes are
weighed together in one task; only the contexts of up to SHORT bytes, whose
number the alphabet limits, are sent to all tasks.  Documents are scored in
parts of bounded size, each joined by the values of its own distinct grams.
Grams travel as compressed arrays, one for each part and bucket of context
endings, so Spark moves thousands of rows where there are millions of grams.  A
smoothed word model is scored beside it in the same way.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import ensure_checkpoint_dir, stored, table
from gridlens.llm.toxicity import in_fold

DEPTH, SHORT = 5, 2
START, END = 0xFE, 0xFF  # bytes that UTF-8 never holds
#: Bytes of text handled together in numpy.
CHUNK = 1 << 22
#: Bytes of the documents of one part, and what a document counts besides its text.
PART_BYTES, ROW_BYTES = 1 << 25, 256
#: Slots for looking up the grams of a part.
SLOT_BITS = 22
#: Buckets of grams by the end of their context; as many again hold the words, by their hash.
BUCKETS = 256
#: Grams whose contexts are weighed at a time, and parts whose grams are handled together.
PIECE, PARTS_TOGETHER = 1 << 19, 256
SMOOTHING = 0.1


def packed(values: np.ndarray) -> bytes:
    """An array of 8-byte numbers, compressed with the bytes of equal weight side by side."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys, stored as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _ending_hash(gram: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the SHORT + 1 bytes before the last of each gram."""
    ending = gram >> np.uint64(8) & np.uint64((1 << 8 * SHORT + 8) - 1)
    return ending * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)


def grams(texts: list[bytes], depth: int = DEPTH) -> np.ndarray:
    """For every byte of the texts and their end marks: itself and the ``depth`` bytes before, as one number."""
    mark = bytes([START]) * depth
    raw = np.frombuffer(b"".join([mark + t + bytes([END]) for t in texts]), np.uint8)
    codes = np.zeros(max(0, len(raw) - depth), np.uint64)
    for k in range(depth + 1):
        codes <<= np.uint64(8)
        codes |= raw[k:len(raw) - depth + k]
    return codes[raw[depth:] != START]


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHUNK bytes."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _summed(gram: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order with the sums of their counts (1 each without counts)."""
    if n is None:
        gram.sort()
        first = np.flatnonzero(np.diff(gram, prepend=~gram[:1]))
        return gram[first], np.diff(first, append=len(gram))
    order = np.argsort(gram)
    gram = gram[order]
    first = np.flatnonzero(np.diff(gram, prepend=~gram[:1]))
    return gram[first], np.add.reduceat(n[order], first)


@lru_cache(maxsize=2)
def _log_gammas(more: float) -> np.ndarray:
    return np.array([math.lgamma(k + more) for k in range(1 << 14)])


def log_gamma(n: np.ndarray, more: float) -> np.ndarray:
    """Logarithm of the gamma function at ``n + more`` for counts ``n``; small counts come from a table."""
    small = _log_gammas(more)
    out = small[np.minimum(n, len(small) - 1).astype(np.int64)]
    large = np.flatnonzero(n >= len(small))
    out[large] = [math.lgamma(k + more) for k in n[large]]
    return out


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return log_gamma(zeros, 0.5) + log_gamma(ones, 0.5) - log_gamma(zeros + ones, 1.0) - math.log(math.pi)


class ContextTree:
    """The contexts of some lengths, longest first, of distinct grams with their training counts.

    ``below`` has for each of the eight choices the code lengths of the next
    longer contexts, summed by choice in order; None if there are none.
    ``above`` has the same for the next shorter ones, with the choices' numbers.
    """

    def __init__(self, gram: np.ndarray, n: np.ndarray, lengths: range, below: list[np.ndarray] | None = None):
        self.levels, self.above = [], []
        for length in lengths:
            keys, row = np.unique(gram & np.uint64((1 << 8 * length + 8) - 1), return_inverse=True)
            count = np.bincount(row, n, len(keys))
            one, stop, met = np.empty((8, len(keys))), np.ones((8, len(keys))), np.empty((8, len(keys)), bool)
            self.above = []
            for bit in range(8):
                node = keys >> np.uint64(8 - bit)
                first = np.flatnonzero(np.diff(node, prepend=~node[:1]))
                size = np.diff(first, append=len(keys))
                total = np.add.reduceat(count, first)
                ones = np.add.reduceat(count * (keys >> np.uint64(7 - bit) & np.uint64(1)), first)
                code = log_estimate(total - ones, ones)
                if below is not None:
                    both = np.logaddexp(code, below[bit])
                    stop[bit] = np.repeat(np.exp(code - both), size)
                    code = both - math.log(2)
                one[bit], met[bit] = np.repeat((ones + 0.5) / (total + 1), size), np.repeat(total > 0, size)
                if length:
                    shorter, at = np.unique(node[first] & np.uint64((1 << 8 * length - 8 + bit) - 1), return_inverse=True)
                    self.above.append((shorter, np.bincount(at, code, len(shorter))))
            self.levels.append((row, one, stop, met))
            below = [code for _, code in self.above]

    def mix(self, at: np.ndarray, p: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of a one in each choice of the grams ``at``, given those by longer contexts where there are any."""
        for row, one, stop, met in self.levels:
            r = row[at]
            mixed = np.where(longer, stop[:, r] * one[:, r] + (1 - stop[:, r]) * p, one[:, r])
            p, longer = np.where(met[:, r], mixed, p), longer | met[:, r]
        return p, longer


def _long_contexts(gram: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ContextTree]]:
    """Places and tree of the grams of a bucket, some at a time but all of one ending together."""
    piece = _ending_hash(gram) // np.uint64(BUCKETS) % np.uint64(1 + len(gram) // PIECE)
    for i in range(1 + len(gram) // PIECE):
        at = np.flatnonzero(piece == i)
        if len(at):
            yield at, ContextTree(gram[at], n[at], range(DEPTH, SHORT, -1))


def summed_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all rows of a bucket: its distinct keys with the sums of their counts."""
    bucket, key, n, more, waiting = None, np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0
    for batch in batches:
        for bucket, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("bucket", "keys", "n"))):
            more.append((unpacked_keys(keys), unpacked(counts, np.int64)))
            waiting += len(more[-1][0])
            if waiting > max(CHUNK, len(key)):
                key, n = _summed(*map(np.concatenate, zip((key, n), *more)))
                more, waiting = [], 0
    key, n = _summed(*map(np.concatenate, zip((key, n), *more)))
    yield pa.RecordBatch.from_pydict({"bucket": [bucket], "keys": [packed_keys(key)], "n": [packed(n)],
                                      "total": [int(n.sum())], "known": [int((n > 0).sum())]})


def short_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each bucket adds to the short contexts: the code lengths that longer ones pass on to each of the eight
    choices, and, as choice 8, the counts of the short grams."""
    for batch in batches:
        for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("n").to_pylist()):
            gram, n = unpacked_keys(keys), unpacked(counts, np.int64)
            nodes = [(bit, *above) for _, tree in _long_contexts(gram, n) for bit, above in enumerate(tree.above)]
            nodes.append((8, *_summed(gram & np.uint64((1 << 8 * SHORT + 8) - 1), n)))
            for bit, node, value in nodes:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(node), bit, np.int32)), pa.array(node.view(np.int64)),
                                                  pa.array(value.astype(float))], ["bit", "node", "value"])


def short_tree(counts: DataFrame) -> tuple[np.ndarray, ContextTree]:
    """The grams of up to SHORT bytes of context, in order, and their tree."""
    nodes = (counts.filter(F.col("bucket") < BUCKETS).mapInArrow(short_nodes, "bit int, node long, value double")
             .groupBy("bit", "node").agg(F.sum("value").alias("value")).toArrow()
             .sort_by([("bit", "ascending"), ("node", "ascending")]))
    bit, node, value = (nodes.column(c).to_numpy() for c in ("bit", "node", "value"))
    known = node[bit == 8].astype(np.uint64)
    return known, ContextTree(known, value[bit == 8], range(SHORT, -1, -1), [value[bit == b] for b in range(8)])


def gram_values(gram: np.ndarray, n: np.ndarray, known: np.ndarray, top: ContextTree) -> np.ndarray:
    """log10 probability of the last byte of each gram of a bucket after the others.

    ``n`` tells how often each occurs in the training texts (0 if never).
    """
    values = np.empty(len(gram))
    for at, tree in _long_contexts(gram, n):
        none = np.full((8, len(at)), 0.5)
        p, longer = tree.mix(np.arange(len(at)), none, np.zeros(none.shape, bool))
        p, _ = top.mix(np.searchsorted(known, gram[at] & np.uint64((1 << 8 * SHORT + 8) - 1)), p, longer)
        choice = gram[at] >> np.arange(7, -1, -1, dtype=np.uint64)[:, None] & np.uint64(1)
        values[at] = np.log10(np.where(choice == 1, p, 1 - p)).sum(0)
    return values


class _Words:
    """Distinct words in order of appearance."""

    def __init__(self):
        self.ids: defaultdict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__

    def numbers(self, text: bytes) -> np.ndarray:
        return np.fromiter(map(self.ids.__getitem__, text.lower().split()), np.int64)

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh64_intdigest, self.ids), np.uint64, len(self.ids))


PART_ROWS = "part long, doc_id long, held_out boolean, text binary, bucket long, keys binary, n binary"


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents with the number of their part, and the distinct grams and words of each part with their
    training counts."""
    names = ["part", "doc_id", "held_out", "text", "bucket", "keys", "n"]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.binary(), pa.binary()]

    def filled(size: int, **values: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([values.get(k, pa.nulls(size, t)) for k, t in zip(names, kinds)], names)

    def vocabulary() -> Iterator[pa.RecordBatch]:
        hashes = words.hashes()
        trained = np.zeros(len(hashes), np.int64)
        trained[:len(times)] = times
        for key, n, bucket in ((gram, count, _ending_hash(gram) % np.uint64(BUCKETS)),
                               (*_summed(hashes, trained), None)):
            bucket = key % np.uint64(BUCKETS) + np.uint64(BUCKETS) if bucket is None else bucket
            order = np.argsort(bucket, kind="stable")
            first = np.flatnonzero(np.diff(bucket[order], prepend=~bucket[order][:1]))
            rows = np.split(order, first[1:]) if len(first) else []
            yield filled(len(rows), part=pa.array(np.full(len(rows), number)),
                         bucket=pa.array(bucket[order][first].astype(np.int64)),
                         keys=pa.array([packed_keys(key[r]) for r in rows], pa.binary()),
                         n=pa.array([packed(n[r]) for r in rows], pa.binary()))

    number, size = TaskContext.get().partitionId() << 24, 0
    gram, count, words, times = np.zeros(0, np.uint64), np.zeros(0, np.int64), _Words(), np.zeros(0, np.int64)
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        held = np.array(batch.column("held_out").to_pylist(), bool)
        for a, b in _chunks(texts):
            for out in (False, True):
                mine = [t for t, h in zip(texts[a:b], held[a:b]) if h == out]
                more, m = _summed(grams(mine))
                gram, count = _summed(np.concatenate([gram, more]), np.concatenate([count, m * (not out)]))
                seen = np.concatenate([np.zeros(0, np.int64), *map(words.numbers, mine)])
                if not out:
                    times = np.bincount(seen, minlength=len(words.ids)) + np.pad(times, (0, len(words.ids) - len(times)))
            yield filled(b - a, part=pa.array(np.full(b - a, number)), doc_id=batch.column("doc_id").slice(a, b - a),
                         held_out=batch.column("held_out").slice(a, b - a), text=pa.array(texts[a:b], pa.binary()))
            size += sum(map(len, texts[a:b])) + ROW_BYTES * (b - a)
            if size >= PART_BYTES:
                yield from vocabulary()
                number, size = number + 1, 0
                gram, count, words, times = gram[:0], count[:0], _Words(), times[:0]
    yield from vocabulary()


def _slots(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the rows in order, with their values."""
    key = np.concatenate([np.zeros(0, np.uint64), *map(unpacked_keys, rows.column("keys").to_pylist())])
    value = np.concatenate([np.zeros(0), *(unpacked(v, float) for v in rows.column("value").to_pylist())])
    order = np.argsort(key)
    return key[order], value[order]


def part_scores(docs: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Sums over the grams and the words of each document of a part."""
    gram, chance = _entries(vocabulary.filter(pc.less(vocabulary.column("bucket"), BUCKETS)))
    word, trained = _entries(vocabulary.filter(pc.greater_equal(vocabulary.column("bucket"), BUCKETS)))
    place = np.zeros(1 << SLOT_BITS, np.int32)
    place[_slots(gram)] = np.arange(len(gram))
    texts, scores = docs.column("text").to_pylist(), []
    for a, b in _chunks(texts):
        mine = grams(texts[a:b])
        at = place[_slots(mine)]
        lost = np.flatnonzero(gram[at] != mine)  # another gram has the slot
        at[lost] = np.searchsorted(gram, mine[lost])
        ends = np.cumsum([len(t) + 1 for t in texts[a:b]])
        scores.append(np.add.reduceat(chance[at], np.concatenate([[0], ends[:-1]])))
    words = _Words()
    numbers = [words.numbers(t) for t in texts]
    times = trained[np.searchsorted(word, words.hashes())]
    logs = np.log10(times + SMOOTHING)
    return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
                     "n_tokens": pa.array([len(w) + 1 for w in numbers], pa.int64()),
                     "known": pa.array([int((times[w] > 0).sum()) for w in numbers], pa.int64()),
                     "logs": pa.array([float(logs[w].sum()) for w in numbers], pa.float64()),
                     "score": pa.array(np.concatenate(scores))})


def language_scores(docs: DataFrame) -> DataFrame:
    """Scores of rows (doc_id, text, held_out), learning from those that are not held out.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score (word
    model) and score (context tree), both as log10 probabilities.  Null texts
    count as empty.  Words are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = stored(docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(parts, PART_ROWS), "parts")
    texts = rows.filter("bucket is null").select("part", "doc_id", "held_out", "text")
    size = texts.agg(F.count_if(~F.col("held_out")).alias("ends"), F.count_distinct("part").alias("parts")).first()
    ends, groups = size["ends"], 1 + size["parts"] // PARTS_TOGETHER
    grams_of = (rows.filter("bucket is not null")
                .select("part", "bucket", "keys", "n", F.pmod(F.xxhash64("part"), F.lit(groups)).alias("together")))
    sums = "bucket long, keys binary, n binary, total long, known long"
    counts = stored(grams_of.groupBy("bucket", "together").applyInArrow(summed_buckets, sums)
                    .groupBy("bucket").applyInArrow(summed_buckets, sums), "counts")
    total = counts.filter(F.col("bucket") >= BUCKETS).agg(F.sum("total").alias("n"), F.sum("known").alias("v")).first()
    n, v = (total["n"] or 0) + ends, (total["v"] or 0) + (ends > 0)
    short = spark.sparkContext.broadcast(short_tree(counts))

    def part_values(mine: pa.Table, counted: pa.Table) -> pa.Table:
        out = []
        if mine.num_rows:
            bucket, keys, times = (counted.column(c)[0].as_py() for c in ("bucket", "keys", "n"))
            key, value = unpacked_keys(keys), unpacked(times, np.int64)
            value = gram_values(key, value, *short.value) if bucket < BUCKETS else value.astype(float)
            out = [packed(value[np.searchsorted(key, unpacked_keys(k))]) for k in mine.column("keys").to_pylist()]
        return pa.table({"of": mine.column("part"), "bucket": mine.column("bucket"), "keys": mine.column("keys"),
                         "value": pa.array(out, pa.binary())})

    everywhere = counts.select("bucket", "keys", "n", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("together"))
    vocabulary = (grams_of.drop("n").groupBy("bucket", "together").cogroup(everywhere.groupBy("bucket", "together"))
                  .applyInArrow(part_values, "of long, bucket long, keys binary, value binary"))
    sums = texts.groupBy("part").cogroup(vocabulary.groupBy("of")).applyInArrow(
        part_scores, "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double")
    none = math.log10(n + SMOOTHING * (v + 1))
    end = math.log10(ends + SMOOTHING)
    return sums.select("doc_id", "held_out", "n_tokens", (F.col("known") + F.lit(int(ends > 0))).alias("n_known"),
                       F.lit(n).cast("long").alias("train_tokens"),
                       (F.col("logs") + end - F.col("n_tokens") * none).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; a tenth of them, by the CRC-32 of the id, is held out of the training."""
    docs = table(spark, tables_dir, "documents")
    return language_scores(docs.select("doc_id", "text", in_fold("doc_id", 10).alias("held_out")))
