"""Packing of documents into training sequences of a fixed length.

Only the number of pieces of each length matters for the plan, so the plan is
made from a histogram with at most as many rows as a sequence has tokens,
whatever the number of documents.  First the reduction of Martello and Toth
fixes sets that no other choice can beat: a piece nothing fits beside, a pair
that fills a sequence, a pair where no third piece could go.  Best-fit
decreasing packs the rest.  Pieces then look up their places by rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.bpe import BYTE_LEVEL_PATTERN, tokenizer_file, vocabulary
from gridlens.llm.texts import stored, table

CAPACITY = 1024
END_ID = 2
#: Pieces that are ranked together; a common length takes many such parts.
RANKED_PIECES = 1 << 16
#: A long run of white space; the last character before a word belongs to what follows.
LONG_GAP = regex.compile(r"(\s{100000,}(?!\S))")

PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                              ("ids_crc32", pa.int64())]))


@dataclass(frozen=True)
class Load:
    """Sequences that are filled alike: runs of (length, copies), and how many there are."""

    runs: tuple[tuple[int, int], ...]
    times: int


def reduce_instance(counts: dict[int, int], capacity: int) -> list[Load]:
    """Take dominating sets out of ``counts`` and return them."""
    fixed = []
    for size in sorted(counts, reverse=True):
        while counts.get(size):
            counts[size] -= 1
            left = sorted(s for s, n in counts.items() if n)
            counts[size] += 1
            room = capacity - size
            fitting = left[:bisect_right(left, room)]
            if not fitting:
                fixed.append(Load(((size, 1),), counts.pop(size)))
                break
            partner, least = fitting[-1], fitting[0]
            second = least if counts[least] - (least == size) > 1 else fitting[1] if len(fitting) > 1 else capacity
            if partner != room and least + second <= room:
                break
            times = counts[size] // 2 if partner == size else min(counts[size], counts[partner])
            # With two smallest pieces too large together, this holds only while they stay the smallest.
            fixed.append(Load(((size, 2),) if partner == size else ((size, 1), (partner, 1)), times))
            counts[size] -= times
            counts[partner] -= times
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Load]:
    """Best-fit decreasing over a histogram; sequences filled alike are handled as one."""
    open_loads: dict[int, list[Load]] = {capacity: []}
    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        n = counts[size]
        while n:
            room = min((r for r, loads in open_loads.items() if r >= size and loads), default=capacity)
            each = room // size
            load = open_loads[room].pop() if open_loads.get(room) else Load((), -(-n // each))
            full = min(load.times, n // each)
            for copies, times in ((each, full), (n % each, 1) if full < load.times and n % each else (0, 0)):
                if times:
                    open_loads.setdefault(room - copies * size, []).append(
                        Load((*load.runs, (size, copies)), times))
                    n -= copies * times
                    load = Load(load.runs, load.times - times)
            if load.times and load.runs:
                open_loads.setdefault(room, []).append(load)
    return [load for loads in open_loads.values() for load in loads]


@dataclass(frozen=True)
class Plan:
    """Places by length: for ranks from ``first[i]`` on, sequence ``sequence[i]`` and up, at ``offset[i]``."""

    places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    sequences: int

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
        for size in np.unique(length):
            at = length == size
            first, sequences, offsets = self.places[int(size)]
            i = np.searchsorted(first, rank[at], "right") - 1
            sequence[at], offset[at] = sequences[i] + rank[at] - first[i], offsets[i]
        return sequence, offset


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Where the pieces of each length go, for a histogram of lengths from 1 to ``capacity``."""
    counts = dict(counts)
    loads = reduce_instance(counts, capacity) + best_fit(counts, capacity)
    places: dict[int, list[tuple[int, int, int]]] = {}
    next_rank: dict[int, int] = {}
    sequence = 0
    for load in loads:
        offset = 0
        for size, copies in load.runs:
            for _ in range(copies):
                rank = next_rank.get(size, 0)
                places.setdefault(size, []).append((rank, sequence, offset))
                next_rank[size] = rank + load.times
                offset += size
        sequence += load.times
    return Plan({size: tuple(np.array(x, np.int64) for x in zip(*rows)) for size, rows in places.items()}, sequence)


@lru_cache(maxsize=2)
def _encoder(path: str) -> tiktoken.Encoding:
    """The file's vocabulary as ranks: its ids follow the order of its merges."""
    known = vocabulary(path)
    ranks = {bytes(known.bytes[c] for c in name): i for i, name in enumerate(known.names)
             if name and name not in known.special}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=known.special)


def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function that gives the ids of a text of any length."""
    known = _encoder(path)

    def encode(text: str) -> np.ndarray:
        try:
            return known.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern runs out of stack on very long runs of white space, which are words of their own
            parts = LONG_GAP.split(text)
            return np.concatenate([np.frombuffer(vocabulary(path).encode(p), "<u4") if i % 2 else
                                   known.encode_to_numpy(p, allowed_special="all") for i, p in enumerate(parts)])
    return encode


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32) of a document's pieces; only the first may be short."""
    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def pieces(text: Column, path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """Array of the pieces of each text; null and empty texts are the end id alone."""
    def run(texts: pa.Array) -> pa.Array:
        encode = encoder(path)
        return pa.array([cut(np.append(encode(t or ""), end_id).astype("<u4"), capacity)
                         for t in texts.to_pylist()], _PIECES)
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, PIECES)(text)


def pack(docs: DataFrame, path: str, capacity: int = CAPACITY, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Every piece of every row with its place in a sequence.

    Rows with the same id are packed each for itself.  An empty table gives no rows.
    """
    cut_up = docs.select(F.col(id_col).alias("doc_id"), F.explode(pieces(F.col(text_col), path, capacity)).alias("p"))
    items = stored(cut_up.select("doc_id", "p.*"), "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(1 + items.count() // RANKED_PIECES)).alias("part")
    sizes = stored(items.groupBy("length", part).count(), "piece-counts")
    places = plan({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()},
                  capacity)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (items.withColumn("part", part).withColumn("n", F.row_number().over(inside) - 1)
              .join(sizes, ["length", "part"]))

    def find(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = places.find(length.to_numpy(False), rank.to_numpy(False))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])
    find.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    place = F.arrow_udf(find, "sequence_id: long, offset: long")(F.col("length"), F.col("before") + F.col("n"))
    return (ranked.withColumn("place", place)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(table(spark, tables_dir, "documents"), vocabulary_file or tokenizer_file("byte_bpe_50k.json"))
