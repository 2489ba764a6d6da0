"""Previous/next row lookups per key that do not put a hot key into one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in
a single task.  Here rows are windowed per (key, time bucket) instead, and
the last row of each bucket is carried into the key's next non-empty bucket
as a marker row, so the first real row of a bucket still sees its true
neighbour.  The carried rows come from a small per-(key, bucket) table, one
row per bucket, so the only window over a whole key runs on that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import bucket_start

DAY_MS = 86_400_000


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str], ts_col: str, direction: str = "previous",
                   bucket_ms: int = DAY_MS, prefix: str | None = None) -> DataFrame:
    """Add ``prev_<c>`` (or ``next_<c>``) for each ``c`` in ``cols``.

    ``order`` is the total order within a key; its first column must be the
    time ``ts_col`` that decides the bucket.  Keys may be null; nulls group
    together.  The first (or last) row of a key gets nulls.
    """
    assert order[0] == ts_col
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    carried = list(dict.fromkeys(list(order) + list(cols)))
    base = df.withColumn("_b", bucket_start(ts_col, bucket_ms)).withColumn("_real", F.lit(True))
    edge = F.max if direction == "previous" else F.min
    edges = (base.groupBy(*keys, "_b")
             .agg(edge(F.struct(*[F.col(c) for c in carried])).alias("_edge")))
    wb = Window.partitionBy(*keys).orderBy("_b")
    step = F.lead("_b").over(wb) if direction == "previous" else F.lag("_b").over(wb)
    markers = (edges.withColumn("_to", step).filter(F.col("_to").isNotNull())
               .select(*keys, F.col("_to").alias("_b"),
                       *[F.col("_edge." + c).alias(c) for c in carried],
                       F.lit(False).alias("_real")))
    u = base.unionByName(markers, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_b").orderBy(*[F.col(c) for c in order])
    fn = F.lag if direction == "previous" else F.lead
    for c in cols:
        u = u.withColumn(prefix + c, fn(F.col(c)).over(w))
    return u.filter(F.col("_real")).drop("_b", "_real")


def _bucketed(df: DataFrame, ts_col: str, bucket_ms: int) -> DataFrame:
    return df.withColumn("_b", bucket_start(ts_col, bucket_ms)).withColumn("_real", F.lit(True))


def carry_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str,
               out_col: str, ts_col: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """``out_col`` = the last non-null ``value_col`` at or before each row of its key.

    Rows are windowed per (key, time bucket).  Each bucket's last non-null
    value goes into a small per-(key, bucket) table; a window over that
    table gives each bucket the value carried in from earlier buckets, which
    enters the bucket as a marker row ahead of its real rows.
    """
    assert order[0] == ts_col
    base = _bucketed(df, ts_col, bucket_ms)
    ordering = F.when(F.col(value_col).isNotNull(), F.struct(*[F.col(c) for c in order]))
    per = base.groupBy(*keys, "_b").agg(F.max_by(value_col, ordering).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    markers = (per.withColumn("_carry", F.last("_last", ignorenulls=True).over(wb))
               .filter(F.col("_carry").isNotNull())
               .select(*keys, "_b", F.col("_carry").alias(value_col),
                       (F.col("_b") - 1).alias(ts_col), F.lit(False).alias("_real")))
    u = base.unionByName(markers, allowMissingColumns=True)
    w = (Window.partitionBy(*keys, "_b").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, 0))
    u = u.withColumn(out_col, F.last(value_col, ignorenulls=True).over(w))
    return u.filter(F.col("_real")).drop("_b", "_real")


def carry_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str,
              out_col: str, ts_col: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """``out_col`` = running sum of ``value_col`` (nulls as 0) up to and including each row.

    As ``carry_last``: per-bucket totals form a small table whose prefix
    sums enter each bucket as a marker row, so no key is summed in one task.
    """
    assert order[0] == ts_col
    base = _bucketed(df, ts_col, bucket_ms)
    per = base.groupBy(*keys, "_b").agg(F.sum(F.coalesce(F.col(value_col), F.lit(0.0))).alias("_tot"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    markers = (per.withColumn("_carry", F.sum("_tot").over(wb))
               .filter(F.col("_carry").isNotNull())
               .select(*keys, "_b", F.col("_carry").alias(value_col),
                       (F.col("_b") - 1).alias(ts_col), F.lit(False).alias("_real")))
    u = base.unionByName(markers, allowMissingColumns=True)
    w = (Window.partitionBy(*keys, "_b").orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, 0))
    u = u.withColumn(out_col, F.sum(F.coalesce(F.col(value_col), F.lit(0.0))).over(w))
    return u.filter(F.col("_real")).drop("_b", "_real")
