"""Cluster, node and queue report operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.history import queue_prefixes
from gridlens.operators.ordered import carry_last, with_neighbour

NODE_STATES = ["RUNNING", "UNHEALTHY", "LOST", "DECOMMISSIONED", "REBOOTED"]
DEFAULT_RACK = "/default-rack"


def latest_reports(heartbeats: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Each node's report with the largest ``ts_ms`` at or before ``now_ms``."""
    df = heartbeats if now_ms is None else heartbeats.filter(F.col("ts_ms") <= F.lit(now_ms))
    cols = [c for c in df.columns if c != "node_id"]
    return (df.groupBy("node_id").agg(F.max_by(F.struct(*cols), F.col("ts_ms")).alias("_r"))
            .select("node_id", *[F.col("_r." + c).alias(c) for c in cols]))


def host_racks(heartbeats: DataFrame) -> DataFrame:
    """Host to rack, from each host's latest report."""
    return heartbeats.groupBy("host").agg(F.max_by("rack", "ts_ms").alias("rack"))


def with_rack(df: DataFrame, racks: DataFrame, host_col: str = "host") -> DataFrame:
    """Left join a host-to-rack table; unknown hosts get the default rack.

    The mapping has one row per host; the join is left to AQE, which
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    r = racks.select(F.col("host").alias("_rack_host"), F.col("rack"))
    return (df.join(r, df[host_col] == r["_rack_host"], "left")
            .withColumn("rack", F.coalesce(F.col("rack"), F.lit(DEFAULT_RACK)))
            .drop("_rack_host"))


def admitted(nodes: DataFrame, include: Sequence[str], exclude: Sequence[str]) -> DataFrame:
    """Keep nodes named (by host, case-insensitive and trimmed, or by exact IP) by the lists."""
    def named(values):
        if not values:
            return F.lit(False)
        names = [v.strip().lower() for v in values]
        hit = F.lower(F.trim(F.col("host"))).isin(names) | F.col("ip").isin(list(values))
        return F.coalesce(hit, F.lit(False))

    keep = ~named(exclude)
    if include:
        keep = keep & named(include)
    return nodes.filter(keep)


def silences(heartbeats: DataFrame, now_ms: int | None, expiry_ms: int) -> DataFrame:
    """Gaps longer than ``expiry_ms`` between a node's consecutive distinct reports.

    With ``now_ms`` the silence after the last report runs to now and is
    reported with a null end; without it trailing silences are not reported.
    """
    df = heartbeats.select("node_id", "ts_ms")
    if now_ms is not None:
        df = df.filter(F.col("ts_ms") <= F.lit(now_ms))
    df = df.distinct()
    nxt = with_neighbour(df, ["node_id"], ["ts_ms"], ["ts_ms"], "ts_ms", direction="next")
    until = F.col("next_ts_ms")
    end = F.coalesce(until, F.lit(now_ms)) if now_ms is not None else until
    return (nxt.withColumn("_end", end)
            .filter(F.col("_end").isNotNull() & ((F.col("_end") - F.col("ts_ms")) > F.lit(expiry_ms)))
            .select("node_id", F.col("ts_ms").alias("silent_from_ms"),
                    until.alias("silent_until_ms"), (F.col("_end") - F.col("ts_ms")).alias("gap_ms")))


def state_intervals(heartbeats: DataFrame) -> DataFrame:
    """Runs of consecutive reports in the same state per node (gaps and islands).

    A report starts a run when its state differs from the node's previous
    report; every report is tagged with the start of its run by a carried
    scan; runs are then a plain aggregate.  The lookups are bucketed by day,
    so a node with a very long history is not sorted in one task.
    """
    df = heartbeats.select("node_id", "ts_ms", "state").dropDuplicates(["node_id", "ts_ms"])
    df = with_neighbour(df, ["node_id"], ["ts_ms"], ["state"], "ts_ms")
    starts = F.col("prev_state").isNull() | (F.col("prev_state") != F.col("state"))
    df = df.withColumn("_start", F.when(starts, F.col("ts_ms")))
    df = carry_last(df, ["node_id"], ["ts_ms"], "_start", "from_ms", "ts_ms")
    runs = df.groupBy("node_id", "from_ms").agg(F.first("state").alias("state"),
                                                 F.count(F.lit(1)).alias("reports"))
    nxt = with_neighbour(runs, ["node_id"], ["from_ms"], ["from_ms"], "from_ms", direction="next")
    return nxt.select("node_id", "state", "from_ms", F.col("next_from_ms").alias("to_ms"), "reports")


def explode_queues(df: DataFrame, queue_col: str = "queue") -> DataFrame:
    """One row per (row, queue or ancestor) so counts roll up the queue tree."""
    return df.withColumn("_queue", F.explode(queue_prefixes(F.col(queue_col))))
