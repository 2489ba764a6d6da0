"""Declared schemas of the stored telemetry tables and their readers.

Every table is Parquet, read with an explicit schema so that nothing is
inferred and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BinaryType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NAME_VALUE_JSON = T.ArrayType(_struct(("name", _S), ("value_json", _S)))

SCHEMAS: dict[str, T.StructType] = {
    "metric_points": _struct(
        ("metric", _S), ("host", _S), ("app_id", _S), ("instance_id", _S),
        ("ts_ms", _L), ("value", _D), ("ingest_ms", _L), ("seq", _L)),
    "metric_posts": _struct(
        ("post_id", _L), ("received_ms", _L), ("remote_host", _S), ("body", _S)),
    "tagged_records": _struct(
        ("record_id", _L), ("ts_ms", _L), ("hostname", _S), ("context", _S), ("record", _S),
        ("tags", T.ArrayType(_struct(("name", _S), ("value", _S)))),
        ("metrics", T.ArrayType(_struct(("name", _S), ("kind", _S), ("value", _D))))),
    "entity_puts": _struct(
        ("seq", _L), ("insert_ms", _L), ("entity_type", _S), ("entity_id", _S), ("start_ms", _L),
        ("events", T.ArrayType(_struct(("ts_ms", _L), ("event_type", _S), ("info", NAME_VALUE_JSON)))),
        ("related", T.ArrayType(_struct(("rel_type", _S), ("rel_id", _S)))),
        ("primary_filters", NAME_VALUE_JSON), ("other_info", NAME_VALUE_JSON), ("put_user", _S)),
    "app_records": _struct(
        ("app_id", _S), ("record", _S), ("written_ms", _L), ("name", _S), ("app_type", _S),
        ("queue", _S), ("user_name", _S), ("submit_ms", _L), ("start_ms", _L), ("finish_ms", _L),
        ("diagnostics", _S), ("final_status", _S), ("state", _S), ("tags", T.ArrayType(_S))),
    "entity_posts": _struct(
        ("post_id", _L), ("received_ms", _L), ("remote_user", _S), ("body", _S)),
    "attempt_records": _struct(
        ("app_attempt_id", _S), ("app_id", _S), ("attempt_no", _I), ("record", _S),
        ("written_ms", _L), ("host", _S), ("rpc_port", _I), ("master_container_id", _S),
        ("diagnostics", _S), ("tracking_url", _S), ("final_status", _S), ("state", _S)),
    "container_records": _struct(
        ("container_id", _S), ("record", _S), ("written_ms", _L), ("memory_mb", _L),
        ("vcores", _L), ("node_id", _S), ("priority", _I), ("start_ms", _L), ("finish_ms", _L),
        ("diagnostics", _S), ("exit_status", _I), ("state", _S)),
    "node_heartbeats": _struct(
        ("node_id", _S), ("ts_ms", _L), ("host", _S), ("ip", _S), ("rack", _S), ("state", _S),
        ("http_address", _S), ("health_report", _S), ("mem_total_mb", _L), ("vcores_total", _L),
        ("mem_used_mb", _L), ("vcores_used", _L), ("num_containers", _I)),
    "queue_config": _struct(
        ("queue_path", _S), ("parent_path", _S), ("capacity_pct", _D), ("max_capacity_pct", _D),
        ("state", _S), ("submit_acl", _S), ("user_limit_factor", _D)),
    "host_snapshots": _struct(
        ("host", _S), ("ts_ms", _L), ("cpu_count", _I), ("cpu_user_s", _D), ("cpu_nice_s", _D),
        ("cpu_system_s", _D), ("cpu_idle_s", _D), ("cpu_iowait_s", _D), ("cpu_irq_s", _D),
        ("cpu_softirq_s", _D), ("mem_total_bytes", _L), ("mem_free_bytes", _L),
        ("mem_buffers_bytes", _L), ("mem_cached_bytes", _L), ("net_bytes_in", _L),
        ("net_bytes_out", _L), ("disk_read_bytes", _L), ("disk_write_bytes", _L),
        ("mounts", T.ArrayType(_struct(("mountpoint", _S), ("fstype", _S), ("total_bytes", _L),
                                       ("used_bytes", _L), ("free_bytes", _L))))),
    "proc_snapshots": _struct(
        ("host", _S), ("ts_ms", _L), ("pid", _L), ("ppid", _L), ("name", _S), ("state", _S),
        ("utime_ticks", _L), ("stime_ticks", _L), ("vmem_bytes", _L), ("rss_pages", _L),
        ("read_bytes", _L), ("write_bytes", _L), ("container_id", _S),
        ("smaps", T.ArrayType(_struct(("perms", _S), ("shared_dirty_kb", _L), ("pss_kb", _L),
                                      ("private_dirty_kb", _L), ("private_clean_kb", _L))))),
    "log_files": _struct(
        ("path", _S), ("owner", _S), ("app_id", _S), ("node_id", _S), ("container_id", _S),
        ("log_type", _S), ("length", _L), ("mtime_ms", _L), ("content", _B)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
