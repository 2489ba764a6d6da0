"""Whitening of vectors by their leading principal components.

Golub-Kahan-Lanczos bidiagonalisation finds the components: the centred rows X
are multiplied with a direction v, the result with the transposed rows, and both
sides are made orthogonal to all earlier directions.  What is left are the few
numbers of a bidiagonal matrix, whose singular values and vectors give the
deviations and components.

A product runs over the stored rows, and each task returns one sum per
dimension.  The directions on the side of the rows, u = Xw, are as long as the
table.  They are held by their short weights w, so nothing of the table's length
is kept or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import stored, table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Entries of a vector beyond this have no exact whole number in double precision.
LARGEST = float(1 << 52)
#: Values in one stored block of rows.
BLOCK_VALUES = 1 << 19
#: Error of a component at which the search for it ends, and the share of the largest deviation that counts as none.
ACCURACY, NOTHING = 1e-13, 1e-10
BLOCKS = "size int, n long, ids array<long>, x binary"


def whole_vectors(batches: Iterator[pa.RecordBatch], scale: int, offset: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the vectors that can be used, as whole numbers floor(scale * c) + offset."""
    for batch in batches:
        ids, vectors = batch.columns
        sizes = vectors.value_lengths().to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            step = max(1, BLOCK_VALUES // int(size))
            for take in (pa.array(rows[k:k + step]) for k in range(0, len(rows), step)):
                c = vectors.take(take).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                usable = (np.abs(c) < LARGEST / scale).all(1)  # neither null nor non-finite entries pass
                x = np.floor(c[usable] * scale).astype(np.int64) + offset
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([len(x)], pa.int64()),
                     pa.array([ids.take(take).filter(pa.array(usable)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([x.tobytes()], pa.binary())], ["size", "n", "ids", "x"])


def _matrix(block: bytes, size: int) -> np.ndarray:
    return np.frombuffer(block, np.int64).reshape(-1, size)


def summed(blocks: DataFrame, size: int, values: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``values(x)`` over all blocks of rows; each task adds up its own blocks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("x"):
                more = values(_matrix(block.as_buffer(), size))
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    rows = blocks.select("x").mapInArrow(run, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(rows.collect())])


def _orthogonal(v: np.ndarray, to: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # the second time takes out what rounding left
        for q in to:
            v = v - (q @ v) * q
    return v


def singular_chain(product: Callable[[np.ndarray], np.ndarray], outside: list[np.ndarray], size: int,
                   wanted: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Singular values (largest first) and right vectors of X in the space orthogonal to ``outside``.

    ``product(v)`` is X'(Xv).  The last value tells whether the vectors fill
    the whole space; if not, the first ``wanted`` are accurate.
    """
    gen = np.random.default_rng(size + len(outside))
    room = size - len(outside)
    v = _orthogonal(gen.standard_normal(size), outside)
    v /= np.linalg.norm(v)
    right, weights, images = [], [], []  # v, w with u = Xw, and X'u
    upper = np.zeros((room, room))
    while True:
        k = len(right)
        right.append(v)
        w, image = v, product(v)
        for _ in range(2):
            for i in range(k):
                share = images[i] @ w
                upper[i, k] += share
                w, image = w - share * weights[i], image - share * images[i]
        length = np.sqrt(max(w @ image, 0.0))
        upper[k, k] = length
        if length <= NOTHING * np.abs(upper).max():
            upper[k, k], w, image = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, image = w / length, image / length
        weights.append(w)
        images.append(image)
        ahead = _orthogonal(image, outside + right)
        rest = np.linalg.norm(ahead)
        left, values, turned = np.linalg.svd(upper[:k + 1, :k + 1])
        if k + 1 < room:
            gaps = np.abs(np.diff(values)) if k else np.zeros(1)
            near = np.minimum(np.append(gaps, np.inf), np.append(np.inf, gaps))[:wanted]
            done = k + 1 > wanted and (rest * np.abs(left[k, :wanted]) <= ACCURACY * near).all()
            if rest <= NOTHING * values[0]:  # nothing leads on from here, so go on from anywhere else
                ahead = _orthogonal(gen.standard_normal(size), outside + right)
                rest, done = np.linalg.norm(ahead), False
        if k + 1 == room or done:
            return values, turned @ np.array(right), k + 1 == room
        v = ahead / rest


def components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X and their right vectors.

    A chain meets only one vector of each distinct value.  So after one has
    ended early, another starts outside what was found, until it brings
    nothing larger.
    """
    values, vectors = np.zeros(0), np.zeros((0, size))
    while len(values) < size:
        more, rows, whole = singular_chain(product, list(vectors), size, min(wanted, size - len(values)))
        take = len(more) if whole else wanted
        least = np.sort(values)[-wanted] if len(values) >= wanted else -1.0
        values, vectors = np.append(values, more[:take]), np.concatenate([vectors, rows[:take]])
        if whole or more[0] <= least:
            break
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[order]


def whiten(vectors: DataFrame, wanted: int = COMPONENTS, scale: int = SCALE, offset: int = OFFSET) -> DataFrame:
    """Whitened values of rows (vec_id, embedding), one row for each vector and component.

    Vectors count as whole numbers x = floor(scale * c) + offset.  Left out are
    null and empty vectors, those with null, non-finite or far too large
    entries, and those of another length than most.  Repeated rows count each
    for itself.  Components without any deviation are left out, so equal
    vectors, or a single one, give no rows.

    Columns: vec_id, component (from 1), n (vectors), deviation (sum over the
    dimensions of (n * x - sum)^2, exact; null where a long can't hold it),
    whitened, explained (share of the whole variance) and identity_error (the
    largest entry by which the covariance of the whitened values misses the
    identity).
    """
    spark = vectors.sparkSession
    given = vectors.filter(F.size("embedding") > 0).select(F.col("vec_id").cast("long"), "embedding")
    blocks = stored(given.mapInArrow(lambda b: whole_vectors(b, scale, offset), BLOCKS), "whole-vectors").filter("n > 0")
    sizes = blocks.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if sizes is None:
        return spark.createDataFrame([], columns)
    size, n = sizes["size"], sizes["n"]
    blocks = blocks.filter(F.col("size") == size)
    sums = summed(blocks, size, lambda x: x.sum(0), "long")
    # Whole and fractional parts of the means are taken off one after the other, so large offsets cost no digits.
    whole, part = sums // n, (sums % n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part

    def product(v: np.ndarray) -> np.ndarray:
        return summed(blocks, size, lambda x: (c := centred(x)).T @ (c @ v))

    values, directions = components(product, size, min(wanted, size))
    total = summed(blocks, size, lambda x: (centred(x) ** 2).sum(0)).sum()
    found = values > NOTHING * max(values[0], np.sqrt(total))
    values, directions = values[found], directions[found]
    k = len(values)
    if not k:
        return spark.createDataFrame([], columns)
    explained = values ** 2 / total
    scaled = (directions / values[:, None] * np.sqrt(n)).T
    spread = summed(blocks, size, lambda x: ((y := centred(x) @ scaled).T @ y).ravel()).reshape(k, k) / n
    error = float(np.abs(spread - np.eye(k)).max())
    exact = [int(s) for s in sums]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column("ids"), batch.column("x")):
                x = _matrix(block.as_buffer(), size)
                y = centred(x) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids.values.to_numpy(zero_copy_only=False), k)) if not ids.values.null_count
                     else ids.values.take(pa.array(np.repeat(np.arange(len(x)), k))),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(y) * k, n)),
                     pa.array([d for d in deviations(x, n, exact) for _ in range(k)], pa.int64()), pa.array(y.ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(y) * k, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "x").mapInArrow(rows, columns)


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact sum of (n * x - sum)^2 for each row; None beyond the range of a long."""
    limit = np.iinfo(np.int64).max
    far = max(max(abs(n * int(a) - s), abs(n * int(b) - s)) for a, b, s in zip(x.min(0), x.max(0), sums)) if len(x) else 0
    kind = np.int64 if far * far * len(sums) <= limit and n * int(np.abs(x).max(initial=0)) <= limit else object
    apart = x.astype(kind) * n - np.array(sums, kind)
    return [int(d) if d <= limit else None for d in (apart * apart).sum(1)]


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to eight whitened values of every stored embedding."""
    return whiten(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
