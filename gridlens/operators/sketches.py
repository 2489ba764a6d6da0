"""Membership and frequency summaries built and probed as DataFrames.

A Bloom filter of ``m`` bits is stored as a table of 64-bit words
``(word, bits)``.  Building is a hash of each key into ``k`` positions and a
``bit_or`` per word (a partial aggregate, so the member table itself is
never shuffled).  Probing hashes the probe keys the same way and joins on
the word; a probe passes when all its ``k`` bits are set.  The word table
is ``m / 64`` rows, a size known before it is used, so it is broadcast only
when that size is under a limit and joined by shuffle otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
BROADCAST_LIMIT_BYTES = 64 << 20


def positions(keys: Sequence[str], m: int, k: int) -> Column:
    """Array of the ``k`` bit positions of a key (``xxhash64`` with the hash index mixed in)."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in keys]
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda i: F.pmod(F.xxhash64(i, *cols), F.lit(m)))


def bloom_build(members: DataFrame, keys: Sequence[str], m: int, k: int) -> DataFrame:
    """Bloom filter words ``(word, bits)`` for the members' keys."""
    pos = members.select(F.explode(positions(keys, m, k)).alias("_p"))
    return (pos.select((F.col("_p") / WORD_BITS).cast("bigint").alias("word"),
                       F.expr(f"shiftleft(1L, cast(pmod(_p, {WORD_BITS}) as int))").alias("_bit"))
            .groupBy("word").agg(F.bit_or("_bit").alias("bits")))


def _maybe_broadcast(words: DataFrame, m: int) -> DataFrame:
    return F.broadcast(words) if (m // 8) <= BROADCAST_LIMIT_BYTES else words


def bloom_probe(probes: DataFrame, keys: Sequence[str], words: DataFrame, m: int, k: int) -> DataFrame:
    """Probes whose key may be a member (no false negatives)."""
    p = probes.withColumn("_probe", F.struct(*[F.col(c) for c in probes.columns]))
    pos = p.select("_probe", F.explode(positions(keys, m, k)).alias("_p"))
    pos = pos.select("_probe", (F.col("_p") / WORD_BITS).cast("bigint").alias("word"),
                     (F.col("_p") % WORD_BITS).cast("int").alias("_off"))
    j = pos.join(_maybe_broadcast(words, m), "word", "left")
    set_bit = F.coalesce(F.expr("(bits & shiftleft(1L, _off)) != 0"), F.lit(False))
    passed = (j.groupBy("_probe").agg(F.min(set_bit).alias("_all")).filter("_all"))
    return passed.select("_probe.*")


def bloom_combine(a: DataFrame, b: DataFrame | None, op: str, m: int) -> DataFrame:
    """AND, OR or XOR of two equally sized filters, or NOT of one (words absent = all zero)."""
    op = op.upper()
    n_words = (m + WORD_BITS - 1) // WORD_BITS
    last_mask = (1 << (m % WORD_BITS)) - 1 if m % WORD_BITS else -1
    if op == "NOT":
        spark = a.sparkSession
        allw = spark.range(n_words).withColumnRenamed("id", "word")
        j = allw.join(a, "word", "left")
        inv = F.bitwise_not(F.coalesce("bits", F.lit(0).cast("bigint")))
        inv = F.when(F.col("word") == n_words - 1, inv.bitwiseAND(F.lit(last_mask))).otherwise(inv)
        return j.select("word", inv.alias("bits")).filter(F.col("bits") != 0)
    j = (a.withColumnRenamed("bits", "_a").join(b.withColumnRenamed("bits", "_b"), "word", "full_outer"))
    x = F.coalesce("_a", F.lit(0).cast("bigint"))
    y = F.coalesce("_b", F.lit(0).cast("bigint"))
    if op == "AND":
        bits = x.bitwiseAND(y)
    elif op == "OR":
        bits = x.bitwiseOR(y)
    elif op == "XOR":
        bits = x.bitwiseXOR(y)
    else:
        raise ValueError(f"unknown operation {op!r}")
    return j.select("word", bits.alias("bits")).filter(F.col("bits") != 0)


def false_positive_bound(n: int, m: int, k: int) -> float:
    """Expected false-positive rate ``(1 - e^(-k n / m))^k``."""
    return (1.0 - math.exp(-k * n / m)) ** k if m else 1.0


def counting_estimates(rows: DataFrame, keys: Sequence[str], m: int, k: int,
                       cap: int | None = None, delta_col: str | None = None) -> DataFrame:
    """Counting-filter estimate of each distinct key's row count (never below the truth).

    Counters are a ``groupBy(position)`` sum over every row (a partial
    aggregate) of 1, or of ``delta_col`` when rows carry inserts (+n) and
    deletes (-n); each key's estimate is the minimum of its ``k`` counters,
    optionally saturated at ``cap``.  Keys whose net count is zero still get
    a row (their estimate may then be above zero).
    """
    inc = F.col(delta_col) if delta_col else F.lit(1)
    counters = (rows.select(F.explode(positions(keys, m, k)).alias("_p"), inc.alias("_d"))
                .groupBy("_p").agg(F.sum("_d").cast("bigint").alias("_c")))
    if cap is not None:
        counters = counters.withColumn("_c", F.least(F.col("_c"), F.lit(cap)))
    distinct = rows.select(*keys).dropDuplicates(list(keys))
    kp = distinct.select(F.struct(*keys).alias("_key"), F.explode(F.array_distinct(positions(keys, m, k)))
                         .alias("_p"))
    est = kp.join(counters, "_p", "inner").groupBy("_key").agg(F.min("_c").alias("estimate"))
    return est.select(*[F.col("_key." + c).alias(c) for c in keys], "estimate")
