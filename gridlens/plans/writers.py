"""Jobs that maintain stored tables: rollup tiers, history, entity store, logs, exports.

Each writer takes the folder of source tables and a destination folder.
Upserts rewrite only the day partitions they touch, so rerunning a range
replaces its rows instead of duplicating them; read their tables with ``store.read_days``.  Full-table writes refuse an
existing destination unless ``mode="overwrite"`` is passed on purpose.
Rewrites that drop rows (retention, expiry) write to a new folder and never
delete their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import app_number, bucket_start
from gridlens.operators import entities as E
from gridlens.operators import keyed as KV
from gridlens.operators import logs as LG
from gridlens.operators import metrics as M
from gridlens.operators import rollups as R
from gridlens.plans import history as HP
from gridlens.plans import io as IOP
from gridlens.plans import tagged as TP
from gridlens.plans.entities import stored
from gridlens.session import ensure_checkpoint_dir
from gridlens.sources import read_table
from gridlens.sources import store as ST


def _points_in(spark, tables_dir, start_ms, end_ms, width_ms):
    """Samples of every bucket that overlaps [start_ms, end_ms), aligned to whole buckets."""
    pts = read_table(spark, tables_dir, "metric_points")
    if start_ms is not None:
        pts = pts.filter(F.col("ts_ms") >= F.lit(start_ms - (start_ms % width_ms)))
    if end_ms is not None:
        pts = pts.filter(F.col("ts_ms") < F.lit(end_ms - (end_ms % width_ms) + width_ms))
    return pts


def write_cluster_slices(spark: SparkSession, tables_dir: str, store_dir: str,
                         start_ms: int | None = None, end_ms: int | None = None) -> None:
    """Upsert 15-second cluster slices for a time range into ``store_dir/slices``."""
    pts = _points_in(spark, tables_dir, start_ms, end_ms, R.SLICE_MS)
    slices = R.cluster_slice_rollup(pts)
    ST.upsert_by_day(spark, slices, f"{store_dir}/slices", M.CLUSTER_SERIES + ["slice_ms"], "slice_ms")


def write_hourly(spark: SparkSession, tables_dir: str, store_dir: str,
                 start_ms: int | None = None, end_ms: int | None = None) -> None:
    """Upsert the host hourly and cluster hourly tiers for a time range."""
    pts = _points_in(spark, tables_dir, start_ms, end_ms, R.HOUR_MS)
    ST.upsert_by_day(spark, R.host_hourly(pts), f"{store_dir}/host_hourly", M.SERIES + ["hour_ms"], "hour_ms")
    cluster = R.cluster_hourly(R.cluster_slice_rollup(pts))
    ST.upsert_by_day(spark, cluster, f"{store_dir}/cluster_hourly", M.CLUSTER_SERIES + ["hour_ms"], "hour_ms")


def backfill_slices(spark: SparkSession, tables_dir: str, store_dir: str,
                    delay_ms: int = R.DEFAULT_DELAY_MS) -> None:
    """Recompute just the slices touched by late points, from all of their points, and replace them."""
    pts = M.normalize_points(read_table(spark, tables_dir, "metric_points")).withColumn("slice_ms", bucket_start("ts_ms", R.SLICE_MS))
    keys = [*M.CLUSTER_SERIES, "slice_ms"]
    late = pts.filter(F.col("ingest_ms") >= F.col("slice_ms") + F.lit(R.SLICE_MS + delay_ms)).select(*keys).distinct()
    touched = M.latest_points(R.restrict_to(pts, late, keys), cluster_by=["slice_ms"], keep=("value",))
    slices = R.cluster_slices(R.host_slice_values(touched)).select(*keys, "sum", "hosts", "max", "min", "value")
    ST.upsert_by_day(spark, slices, f"{store_dir}/slices", keys, "slice_ms")


def write_history(spark: SparkSession, tables_dir: str, store_dir: str, mode: str = "errorifexists") -> None:
    """Write the paired apps, attempts and containers tables (missing times stay null)."""
    HP.history_build(spark, tables_dir).write.mode(mode).parquet(f"{store_dir}/apps")
    HP.attempt_history(spark, tables_dir).write.mode(mode).parquet(f"{store_dir}/attempts")
    HP.container_history(spark, tables_dir).write.mode(mode).parquet(f"{store_dir}/containers")


def retain_history(spark: SparkSession, store_dir: str, dst: str, n: int = 1000) -> None:
    """Rewrite the history tables into ``dst`` keeping the n most recently finished and all unfinished."""
    apps = spark.read.parquet(f"{store_dir}/apps")
    recent = (apps.filter(F.col("finish_ms").isNotNull())
              .orderBy(F.col("finish_ms").desc(), app_number(F.col("app_id")).desc(), F.col("app_id").desc())
              .limit(int(n)).select("app_id"))
    keep = recent.unionByName(apps.filter(F.col("finish_ms").isNull()).select("app_id"))
    apps.join(keep, "app_id", "left_semi").write.mode("errorifexists").parquet(f"{dst}/apps")
    for table in ("attempts", "containers"):
        (spark.read.parquet(f"{store_dir}/{table}").join(keep, "app_id", "left_semi")
         .write.mode("errorifexists").parquet(f"{dst}/{table}"))


def write_entity_store(spark: SparkSession, tables_dir: str, store_dir: str, mode: str = "errorifexists") -> None:
    """Fold the put log and write entities, events, tags, relations and rejected puts.

    Folding the same log again gives the same tables.
    """
    E.write_store(E.build_store(spark, read_table(spark, tables_dir, "entity_puts")), store_dir, mode)


def expire_entity_store(spark: SparkSession, store_dir: str, dst: str, cutoff_ms: int) -> None:
    """Rewrite a written entity store into ``dst`` without entities started at or before the cutoff."""
    E.write_store(E.expire(stored(spark, store_dir), cutoff_ms), dst)


def write_logs_table(spark: SparkSession, tables_dir: str, dst: str, mode: str = "errorifexists") -> DataFrame:
    """Write container logs partitioned by app_id; return the paths that are not container logs."""
    logs, others = LG.container_logs(read_table(spark, tables_dir, "log_files"))
    logs.write.mode(mode).partitionBy("app_id").parquet(dst)
    return others


def write_sorted_containers(spark: SparkSession, tables_dir: str, dst: str) -> None:
    """Write container records totally sorted, with ``pos``, so file order follows ``pos``."""
    ensure_checkpoint_dir(spark)
    df = read_table(spark, tables_dir, "container_records")
    order = [F.col("container_id"), F.col("written_ms"), F.col("record")]
    ranked = KV.with_global_position(df, order)
    (ranked.repartitionByRange(F.col("pos")).sortWithinPartitions("pos")
     .write.mode("errorifexists").parquet(dst))


def export_metric_json(spark: SparkSession, tables_dir: str, dst: str, mode: str = "errorifexists") -> None:
    """Write one metric envelope per series as text lines."""
    ST.write_lines(IOP.metric_json_export(spark, tables_dir), dst, mode=mode)


def export_point_series(spark: SparkSession, tables_dir: str, dst: str, mode: str = "errorifexists") -> None:
    """Write per-metric point series documents as text lines (files only, no table)."""
    ST.write_lines(IOP.point_series_export(spark, tables_dir).select(F.col("doc").alias("line")), dst,
                   mode=mode)


def export_metric_lines(spark: SparkSession, tables_dir: str, dst: str, mode: str = "errorifexists") -> None:
    """Write daemon metrics records as plain metric text lines."""
    ST.write_lines(TP.metric_lines_export(spark, tables_dir), dst, mode=mode)


def expire_samples(spark: SparkSession, samples_dir: str, now_ms: int, ttl_ms: int = 86_400_000) -> None:
    """Drop samples past their time to live, judged by receive time, from a table partitioned by its day.

    Days that have wholly expired are dropped unread.
    """
    ST.expire_days(spark, samples_dir, "ingest_ms", now_ms, ttl_ms)


def write_samples_by_receipt(spark: SparkSession, tables_dir: str, samples_dir: str) -> None:
    """Write stored metric points partitioned by the day they were received, as ``expire_samples`` needs them."""
    ST.overwrite_days(spark, read_table(spark, tables_dir, "metric_points"), samples_dir, "ingest_ms")
