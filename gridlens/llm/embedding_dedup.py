"""Near-duplicate vectors by a subspace join.

For unit vectors a cosine of at least c means a squared distance of at most
2 - 2c.  Vectors are rotated and cut into blocks of dimensions; if two lie that
close, at least one block holds no more than its proportional share of the
distance.  So each block is range-joined under its share alone, and only the
pairs found are compared in full, in double precision.

Equal vectors are joined once for all.  The range join deals vectors into slabs
of a block's first coordinate, wide enough that partners lie in one slab or in
neighbouring ones, and splits full slabs over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.blocks import pair_cells
from gridlens.llm.components import lowest_of_component
from gridlens.llm.simhash import join_labels, whole_cells
from gridlens.llm.texts import ensure_checkpoint_dir, stored, table

MIN_COSINE = 0.95
BLOCKS = 4
#: Components of all vectors in one group of a full slab; a task compares two groups at a time.
GROUP_VALUES = 1 << 21
TILE_ROWS = 256
#: Pairs that are verified at a time.
PAIRS = 100_000
#: Room for rounding; candidates within it are decided by the exact comparison.
SLACK = 1e-5


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation; it spreads any difference over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(20).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # no overflow or loss for extreme lengths
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _edges(size: int, blocks: int) -> np.ndarray:
    return np.linspace(0, size, min(blocks, size) + 1).astype(int)


def _shares(size: int, blocks: int, min_cosine: float) -> np.ndarray:
    """Squared distance allowed in each block, in proportion to its dimensions."""
    return (2 - 2 * min_cosine) * np.diff(_edges(size, blocks)) / size + SLACK


def slabs(batches: Iterator[pa.RecordBatch], min_cosine: float, blocks: int) -> Iterator[pa.RecordBatch]:
    """A row for each vector, block and slab; vectors near a slab's lower edge enter the one below too."""
    for batch in batches:
        vectors = batch.column("embedding")
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            turned = _unit(_matrix(vectors.take(pa.array(rows)))) @ rotation(int(size))
            for b, (edge, share) in enumerate(zip(_edges(size, blocks), _shares(size, blocks, min_cosine))):
                reach = np.sqrt(share)
                place = turned[:, edge] / (4 * reach)
                home = np.floor(place).astype(np.int32)
                low = np.flatnonzero(place - home <= 0.25 + SLACK)
                take, slab = np.concatenate([rows, rows[low]]), np.concatenate([home, home[low] - 1])
                chosen = batch.take(pa.array(take))
                yield pa.RecordBatch.from_arrays(
                    [chosen.column("rep"), chosen.column("n"), chosen.column("embedding"),
                     pa.array(np.full(len(take), size, np.int32)), pa.array(np.full(len(take), b, np.int32)),
                     pa.array(slab), pa.array(np.concatenate([home, home[low]]))],
                    ["rep", "n", "embedding", "size", "block", "slab", "home"])


def compare(batches: Iterator[pa.RecordBatch], min_cosine: float, blocks: int) -> Iterator[pa.RecordBatch]:
    """For each linked vector of a cell: one it is connected to, and how many rows it links to.

    A pair counts only where it is found first: in the lowest block within its
    share, the lower of the two home slabs, and one cell of that slab.
    """
    for part in whole_cells(batches):
        cells = part.column("cell").to_numpy()
        starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
        for start, end in zip(starts, [*starts[1:], len(cells)]):
            cell = part.slice(start, end - start)
            rep, n, home, side = (cell.column(c).to_numpy() for c in ("rep", "n", "home", "side"))
            block, slab = cell.column("block")[0].as_py(), cell.column("slab")[0].as_py()
            # Rows are sorted by side: those of the first meet the others, or each other in an inner cell.
            firsts = int(np.searchsorted(side, side[0], "right"))
            inner = firsts == len(side) and bool(cell.column("inner")[0].as_py())
            if len(side) == (1 if inner else firsts):
                continue
            x = _unit(_matrix(cell.column("embedding")))
            edges, shares = _edges(x.shape[1], blocks), _shares(x.shape[1], blocks, min_cosine)
            turned = x @ rotation(x.shape[1])
            near = turned[:, edges[block]:edges[block + 1]].astype(np.float32)
            half = (near * near).sum(1) / 2
            links, labels = np.zeros(len(rep), np.int64), np.arange(len(rep))
            for low in range(0, firsts, TILE_ROWS):
                high = min(low + TILE_ROWS, firsts)
                others = low if inner else firsts
                # |a - b|^2 <= share, written as a lower bound on the product a.b
                products = near[low:high] @ near[others:].T
                products -= half[others:]
                left, right = np.nonzero(products >= (half[low:high] - np.float32(shares[block] / 2 + SLACK))[:, None])
                left, right = left + low, right + others
                keep = (left < right) & (np.minimum(home[left], home[right]) == slab)
                left, right = left[keep], right[keep]
                for k in range(0, len(left), PAIRS):
                    a, b = left[k:k + PAIRS], right[k:k + PAIRS]
                    apart = np.add.reduceat((turned[a] - turned[b]) ** 2, edges[:-1], axis=1)
                    first = (apart <= shares).argmax(1) == block
                    first &= apart[:, block] <= shares[block]
                    first &= np.einsum("ij,ij->i", x[a], x[b]) >= min_cosine
                    a, b = a[first], b[first]
                    np.add.at(links, a, n[b])
                    np.add.at(links, b, n[a])
                    labels = join_labels(labels, a, b)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(rep[found]), pa.array(rep[labels[found]]),
                                              pa.array(links[found])], ["a", "b", "links"])


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, blocks: int = BLOCKS,
                 group_values: int = GROUP_VALUES) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for rows (vec_id, embedding).

    Vectors that are null, empty, zero or hold null or non-finite values link
    with nothing.  Vectors of different sizes do not link.  Repeated rows are
    vectors like any others.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    value = F.col("embedding")
    usable = (F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
              & F.exists(value, lambda v: v != 0))
    rows = stored(vectors.select("vec_id", F.when(usable, value).alias("embedding")), "vectors")
    reps = stored(rows.filter("embedding is not null").groupBy("embedding")
                  .agg(F.min("vec_id").alias("rep"), F.count("*").alias("n")), "distinct-vectors")
    kind = reps.schema["embedding"].dataType.simpleString()
    keyed = stored(reps.mapInArrow(lambda b: slabs(b, min_cosine, blocks),
                                   f"rep long, n long, embedding {kind}, size int, block int, slab int, home int"),
                   "vector-slabs")
    cells = pair_cells(keyed, ["size", "block", "slab"], "rep", F.lit(group_values) / F.col("size"))
    found = stored(cells.repartition("cell").sortWithinPartitions("cell", "side")
                   .mapInArrow(lambda b: compare(b, min_cosine, blocks), "a long, b long, links long"), "vector-links")
    groups = lowest_of_component(reps.select("rep", "n"), found.select("a", "b"), "rep", "rep")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    known = (groups.join(links, F.col("rep") == F.col("a"), "left")
             .select("rep", "component_id", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    known = stored(reps.select("rep", "embedding").join(known, "rep").drop("rep"), "vector-groups")
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return near_vectors(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
