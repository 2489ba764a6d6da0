"""Keyed tables: total sort with global positions, merge, lookups and as-of search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import bucket_start

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                         partitions: int | None = None) -> DataFrame:
    """Totally sort ``df`` and number rows 0..n-1 in that order, without one-task sorting.

    Rows are range-partitioned and sorted within partitions; each row's
    in-partition index comes from ``monotonically_increasing_id``.  The
    sorted data is materialized once (a reliable checkpoint) so the
    per-partition counts and the final numbering see the same partition
    boundaries; the per-partition offsets are a table with one row per
    partition.
    """
    parts = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    sorted_df = df.repartitionByRange(int(parts), *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = sorted_df.withColumn("_pid", F.shiftright(mid, _LOCAL_BITS)).withColumn(
        "_local", mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = F.broadcast(offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    return (tagged.join(offsets, "_pid", "inner")
            .withColumn(pos_col, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))


def lookup(probes: DataFrame, table: DataFrame, key: str, how: str = "get",
           fields: Sequence[str] = ()) -> DataFrame:
    """Exact get (every probe, with ``found``), membership or non-membership of probe keys."""
    keys = table.select(F.col(key).alias("_k"), *fields, F.lit(True).alias("found"))
    if how == "get":
        j = probes.join(keys, probes[key] == keys["_k"], "left")
        return j.withColumn("found", F.coalesce("found", F.lit(False))).drop("_k")
    if how == "member":
        # Table keys are unique, so an inner join keeps each found probe once.
        return probes.join(keys, probes[key] == keys["_k"], "inner").drop("_k")
    if how == "absent":
        out = probes.join(keys, probes[key] == keys["_k"], "left_anti").withColumn("found", F.lit(False))
        for f in fields:
            out = out.withColumn(f, F.lit(None).cast(table.schema[f].dataType))
        return out
    raise ValueError(f"unknown lookup mode {how!r}")


def closest(probes: DataFrame, table: DataFrame, by: Sequence[str], probe_ts: str, table_ts: str,
            payload: Sequence[str], before: bool = False, bucket_ms: int = 3_600_000) -> DataFrame:
    """As-of search: for each probe the table row with the nearest time at or after it.

    With ``before`` the nearest at or before.  Rows are matched within the
    same ``by`` key.  Probes and table rows are windowed per (key, time
    bucket); the nearest table row in a later (or earlier) bucket comes from
    a small per-(key, bucket) table of each bucket's first (or last) table
    row, so no key is ever sorted in a single task.  Adds ``match_ts`` and the
    payload columns (null when nothing matches).
    """
    t = table.select(*by, F.col(table_ts).alias("_ts"), *payload).dropDuplicates([*by, "_ts"])
    p = probes.withColumn("_ts", F.col(probe_ts))
    hit = F.struct(F.col("_ts").alias("match_ts"), *[F.col(c) for c in payload])
    # At equal times the table row must sit on the searched side of the probe.
    t_rows = t.select(*by, "_ts", hit.alias("_hit"), F.lit(0 if before else 1).alias("_tie"))
    p_rows = p.select(*by, "_ts", F.struct(*[F.col(c) for c in probes.columns]).alias("_p"),
                      F.lit(1 if before else 0).alias("_tie"))
    u = (t_rows.unionByName(p_rows, allowMissingColumns=True)
         .withColumn("_b", bucket_start("_ts", bucket_ms)))
    # Nearest table row in a strictly later (earlier) bucket, from the per-bucket edge table.
    edge = F.min if not before else F.max
    edges = t_rows.withColumn("_b", bucket_start("_ts", bucket_ms)).groupBy(*by, "_b").agg(
        edge(F.struct("_ts", "_hit")).alias("_edge"))
    buckets = u.select(*by, "_b").distinct().join(edges, [*by, "_b"], "left")
    wb = Window.partitionBy(*by).orderBy("_b")
    frame = (wb.rowsBetween(1, Window.unboundedFollowing) if not before
             else wb.rowsBetween(Window.unboundedPreceding, -1))
    pick = F.first if not before else F.last
    carry = buckets.withColumn("_carry", pick(F.col("_edge._hit"), ignorenulls=True).over(frame)).select(
        *by, "_b", "_carry")
    w = Window.partitionBy(*by, "_b").orderBy("_ts", "_tie")
    inner = (w.rowsBetween(0, Window.unboundedFollowing) if not before
             else w.rowsBetween(Window.unboundedPreceding, 0))
    found = (u.withColumn("_in", pick(F.col("_hit"), ignorenulls=True).over(inner))
             .filter(F.col("_p").isNotNull())
             .select(*by, "_b", "_p", "_in"))
    cond = [found[c].eqNullSafe(carry[c]) for c in by] + [found["_b"] == carry["_b"]]
    res = found.join(carry, cond, "left").select(
        found["_p"], F.coalesce(found["_in"], carry["_carry"]).alias("_m"))
    return res.select(*[F.col("_p." + c).alias(c) for c in probes.columns],
                      F.col("_m.match_ts").alias("match_ts"),
                      *[F.col("_m." + c).alias(c) for c in payload])


def key_bounds(keys: DataFrame, key: str) -> DataFrame:
    """First, middle (position ceil(n/2)) and last distinct key, and the key count."""
    distinct = keys.select(key).distinct()
    ranked = with_global_position(distinct, [F.col(key)])
    stats = ranked.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first_key"),
                       F.max(key).alias("last_key"))
    mid = ranked.select(F.col("pos"), F.col(key).alias("middle_key"))
    j = stats.withColumn("_mid", F.ceil(F.col("n") / 2) - 1).join(
        mid, F.col("_mid") == F.col("pos"), "left")
    return j.select("first_key", "middle_key", "last_key", "n")


def key_range(df: DataFrame, key: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo <= key < hi``; pushed down to the Parquet scan."""
    if lo >= hi:
        return df.limit(0)
    return df.filter((F.col(key) >= F.lit(lo)) & (F.col(key) < F.lit(hi)))


def with_ranges(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Rows with ``pos``, the position of their key among all distinct keys, and ``range_no``.

    Range i of ``parts`` holds the positions from floor(i * n / parts) up to,
    but not including, floor((i + 1) * n / parts), for n distinct keys.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    keys = with_global_position(df.select(key).distinct(), [F.col(key)])
    range_no = F.expr(f"((pos + 1) * {parts} - 1) div {max(1, keys.count())}").cast("int")
    return df.join(keys.select(key, "pos", range_no.alias("range_no")), key)


def range_table(rows: DataFrame, key: str) -> DataFrame:
    """One row for each range of ``with_ranges`` that isn't empty."""
    keys = rows.groupBy("range_no", "pos").agg(F.min(key).alias("k"))
    return keys.groupBy("range_no").agg(F.min("pos").alias("first_position"), F.min("k").alias("first_key"),
                                        F.max("k").alias("last_key"), F.count("*").alias("keys"))
