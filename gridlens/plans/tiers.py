"""Stored metric tiers: 15-second cluster slices, and hourly values that are kept for longer.

The tiers are written once from the samples.  Reads are answered from them alone,
so their cost follows what is asked for, not the number of samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import bucket_start
from gridlens.operators import metrics as M
from gridlens.operators import rollups as R
from gridlens.plans.metrics import cluster_series_read, host_series_read
from gridlens.plans.writers import write_cluster_slices
from gridlens.session import scratch_path
from gridlens.sources import store as ST

DAY_MS = 86_400_000
NOW_MS, SLICE_TTL_MS, HOURLY_TTL_MS = 1_775_044_800_000, 30 * DAY_MS, 365 * DAY_MS


def write_tiers(spark: SparkSession, tables_dir: str, store_dir: str) -> None:
    """Write all cluster slices, then the hourly values made from the stored slices."""
    write_cluster_slices(spark, tables_dir, store_dir)
    hourly = R.cluster_hourly(ST.read_days(spark, f"{store_dir}/slices"))
    ST.upsert_by_day(spark, hourly, f"{store_dir}/cluster_hourly", [*M.CLUSTER_SERIES, "hour_ms"], "hour_ms")


def expire_tiers(spark: SparkSession, store_dir: str, now_ms: int, slice_ttl_ms: int = SLICE_TTL_MS,
                 hourly_ttl_ms: int = HOURLY_TTL_MS) -> None:
    """Drop the rows of each tier that are past its own time to live."""
    ST.expire_days(spark, f"{store_dir}/slices", "slice_ms", now_ms, slice_ttl_ms)
    ST.expire_days(spark, f"{store_dir}/cluster_hourly", "hour_ms", now_ms, hourly_ttl_ms)


def read_tiers(spark: SparkSession, store_dir: str, now_ms: int, slice_ttl_ms: int = SLICE_TTL_MS,
               hourly_ttl_ms: int = HOURLY_TTL_MS) -> DataFrame:
    """Cluster series over all time that any tier holds.

    An hour is read from its slices while all of them are kept, later from its
    hourly row, so no time is covered twice.
    """
    hour, cutoff = bucket_start("slice_ms", R.HOUR_MS), F.lit(now_ms - slice_ttl_ms)
    slices = ST.read_days(spark, f"{store_dir}/slices").filter(hour >= cutoff).select(
        *M.CLUSTER_SERIES, F.col("slice_ms").alias("time_ms"), F.lit("slice").alias("tier"), "value", "max", "min")
    hours = ST.read_days(spark, f"{store_dir}/cluster_hourly").filter(
        (F.col("hour_ms") < cutoff) & (F.col("hour_ms") >= F.lit(now_ms - hourly_ttl_ms))).select(
        *M.CLUSTER_SERIES, F.col("hour_ms").alias("time_ms"), F.lit("hour").alias("tier"), F.col("avg").alias("value"), "max", "min")
    return slices.unionByName(hours)


def metric_long_range_read(spark: SparkSession, tables_dir: str, now_ms: int = NOW_MS, slice_ttl_ms: int = SLICE_TTL_MS,
                           hourly_ttl_ms: int = HOURLY_TTL_MS) -> DataFrame:
    """Each metric's whole cluster series, from tiers that are written and expired first."""
    store_dir = scratch_path(spark, "tiers")
    write_tiers(spark, tables_dir, store_dir)
    expire_tiers(spark, store_dir, now_ms, slice_ttl_ms, hourly_ttl_ms)
    return read_tiers(spark, store_dir, now_ms, slice_ttl_ms, hourly_ttl_ms)


def read_stored_metrics(spark: SparkSession, store_dir: str, names: Sequence[str] | None, host: str | None = None,
                        app_id: str | None = None, instance_id: str | None = None, start_ms: int | None = None,
                        end_ms: int | None = None, limit: int = 5760) -> DataFrame:
    """Metric read from the tables that ``io.slices_from_posts`` keeps: slices without a host, samples with one.

    Days outside the time range are not read.
    """
    def rows(table: str) -> DataFrame:
        df = ST.read_days(spark, f"{store_dir}/{table}")
        for bound, keep in ((start_ms, F.Column.__ge__), (end_ms, F.Column.__le__)):
            if bound is not None:
                df = df.filter(keep(F.col("day"), F.to_date(F.timestamp_millis(M.normalize_epoch(F.lit(bound))))))
        return df

    if not host:
        out = cluster_series_read(rows("slices"), names, app_id, instance_id, start_ms, end_ms, limit)
        return out.select(*M.SERIES, "start_ms", F.lit(None).cast("bigint").alias("ingest_ms"), "points")
    samples = rows("samples").withColumnRenamed("post_id", "seq")
    return host_series_read(samples, names, host, app_id, instance_id, start_ms, end_ms, limit).select(
        *M.SERIES, "start_ms", "ingest_ms", "points")


METRIC_LONG_RANGE_READ_SQL = """
WITH p AS (SELECT trim(metric, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS metric, host, lower(app_id) AS app_id,
                  nullif(instance_id, '') AS instance_id, ts_ms, arg_max(value, seq) AS value
           FROM metric_points GROUP BY ALL),
h AS (SELECT metric, host, app_id, instance_id, ts_ms - (ts_ms % 15000) AS slice_ms, avg(value) AS value FROM p GROUP BY ALL),
s AS (SELECT metric, app_id, instance_id, slice_ms, slice_ms - (slice_ms % 3600000) AS hour_ms, avg(value) AS value,
             max(value) AS max, min(value) AS min FROM h GROUP BY ALL)
SELECT metric, app_id, instance_id, slice_ms AS time_ms, 'slice' AS tier, value, max, min FROM s
WHERE hour_ms >= 1775044800000 - 2592000000
UNION ALL
SELECT metric, app_id, instance_id, hour_ms, 'hour', avg(value), max(max), min(min) FROM s
WHERE hour_ms < 1775044800000 - 2592000000 AND hour_ms >= 1775044800000 - 31536000000
GROUP BY metric, app_id, instance_id, hour_ms
"""
