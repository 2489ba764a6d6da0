"""Near duplicates by SimHash fingerprints.

Two fingerprints within the radius agree in at least two of ``radius + 2``
bands of bits, so only fingerprints that share two bands are compared.  The
comparison is bit-sliced: one array per bit position holds that bit of many
fingerprints, and one machine word compares 64 pairs at a time.  Differences
are added up in carry-save counters, and words in which every pair has gone
over the radius are dropped on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.blocks import pair_cells
from gridlens.llm.components import lowest_of_component
from gridlens.llm.texts import ensure_checkpoint_dir, per_text, stored, table

SHINGLE, RADIUS, SEED = 4, 4, 42
#: Fingerprints of one group of a common key; a task compares two groups at a time.
GROUP_ROWS = 2048
#: Words of 64 pairs that are compared together.
PAIR_WORDS = 1 << 13


@lru_cache(maxsize=1)
def _bits() -> np.ndarray:
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64 bits as a signed integer, each set if set in over half of the shingles' hashes; 0 without words."""
    words = text.encode().lower().split()  # bytes know only ASCII letters and white space
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64, n)
    columns = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ _bits()
    return int(np.packbits(counts.ravel() * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """Fingerprint as a signed long; null texts count as empty."""
    return per_text(lambda t: (fingerprint(t, shingle),), {"f": "long"})(text)["f"]


def linked_rows(cells: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row the lowest row it is linked to, directly or through others.

    Rows link if they share a cell and their fingerprints differ in at most
    ``radius`` bits.  ``cells`` is sorted.  A word stands for 64 neighbouring
    rows against those ``shift`` places further on; pairs that are linked
    already are not looked at again.
    """
    n = len(cells)
    words = -(-n // 64)
    bits = np.zeros((64 * words, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.zeros((64, 2 * words + 2), np.uint64)
    planes[:, :words] = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    follow = np.zeros((words, 64), np.int64)  # how many rows of the cell follow
    follow.ravel()[:n] = np.searchsorted(cells, cells, "right") - 1 - np.arange(n)
    reach = follow.max(1)
    start = np.concatenate([[0], np.cumsum(reach)])
    labels, lanes = np.arange(64 * words), np.arange(64)
    for low in range(0, int(start[-1]), PAIR_WORDS):
        k = np.arange(low, min(low + PAIR_WORDS, int(start[-1])))
        word = np.searchsorted(start, k, "right") - 1
        shift = k - start[word] + 1
        left = 64 * word[:, None] + lanes
        open_pairs = follow[word] >= shift[:, None]
        open_pairs &= labels[left] != labels[np.minimum(left + shift[:, None], n - 1)]
        alive = np.packbits(open_pairs, axis=1, bitorder="little").view(np.uint64).ravel()
        counters = np.zeros((radius.bit_length(), len(k)), np.uint64)
        for b in range(64):
            if b % 8 == 0:
                alive &= ~_above(counters, radius)
                keep = np.flatnonzero(alive)
                word, shift, alive, counters = word[keep], shift[keep], alive[keep], counters[:, keep]
                if not len(keep):
                    break
            plane, at, by = planes[b], word + shift // 64, (shift % 64).astype(np.uint64)
            carry = plane[word] ^ (plane[at] >> by | plane[at + 1] << np.uint64(1) << np.uint64(63) - by)
            for counter in counters:  # add one to each pair that differs here
                counter ^= carry
                carry &= ~counter
            alive &= ~carry  # ran over the highest counter
        alive &= ~_above(counters, radius)
        row, lane = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        found = 64 * word[row] + lane
        labels = join_labels(labels, found, found + shift[row])
    return labels[:n]


def _above(counters: np.ndarray, limit: int) -> np.ndarray:
    """Pairs whose count, spread over the counters from the lowest bit on, is above ``limit``."""
    above, same = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for bit in reversed(range(len(counters))):
        if limit >> bit & 1:
            same &= counters[bit]
        else:
            above |= same & counters[bit]
            same &= ~counters[bit]
    return above


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (each the lowest row of its set) after joining the sets of linked rows."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def whole_cells(batches: Iterator[pa.RecordBatch], column: str = "cell") -> Iterator[pa.Table]:
    """Arrow batches, sorted by cell, put together so that no cell is cut in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch.column(column).to_numpy()
        edge = int(np.searchsorted(cells, cells[-1]))
        if edge or (rest and rest[-1].column(column)[-1].as_py() != cells[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, edge)])
            rest = []
        rest.append(batch.slice(edge))
    if rest:
        yield pa.Table.from_batches(rest)


def close_prints(prints: DataFrame, radius: int = RADIUS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``f`` within the radius of each other.

    ``prints`` is a stored table of distinct fingerprints.  Rows that are linked
    through others already get no link of their own, so a large group of near
    copies gives about as many links as it has members.
    """
    bands = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for band in pair for b in band) for pair in combinations(bands, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("f").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    keyed = prints.select("f", F.explode(keys).alias("k")).select("f", "k.band", "k.bits")
    cells = pair_cells(keyed, ["band", "bits"], "f", group_rows).select("cell", "f")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_cells(batches):
            f = part.column("f").to_numpy()
            labels = linked_rows(part.column("cell").to_numpy(), f.view(np.uint64), radius)
            member = np.flatnonzero(labels != np.arange(len(f)))
            yield pa.RecordBatch.from_arrays([pa.array(f[member]), pa.array(f[labels[member]])], ["a", "b"])

    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(compare, "a long, b long").distinct())


def _print_groups(rows: DataFrame, value: Column, radius: int) -> DataFrame:
    """(f, component_id) of the distinct fingerprints of ``rows``, with the lowest ``value`` of each group."""
    prints = stored(rows.groupBy("f").agg(F.min(value).alias("first")), "distinct-fingerprints")
    return stored(lowest_of_component(prints, close_prints(prints, radius), "f", "first")
                  .select("f", "component_id"), "fingerprint-groups")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(doc_id, f, component_id) of every row; the component's id is its lowest document id.

    Texts without words share fingerprint 0 and link like any others.  Rows
    that repeat an id are kept, each with its own fingerprint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle).alias("f")),
                  "fingerprints")
    groups = _print_groups(rows, F.col("doc_id"), radius)
    return rows.join(groups, "f").select("doc_id", "f", "component_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_copies(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row of each group of near copies, that with the lowest id, with all its columns.

    Rows are told apart by a number of their own, so one stays of rows that
    repeat an id, and rows without an id count like any others, after those with one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")
    prints = stored(rows.select("row", F.col("doc.doc_id").alias("doc_id"),
                                fingerprints(F.col("doc.text"), shingle).alias("f")), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    kept = _print_groups(prints, first, radius).select("component_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
