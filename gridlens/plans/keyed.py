"""Keyed-table jobs: total sort, merge, lookups, as-of search, bounds, range scans and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import keyed as KV
from gridlens.operators import sketches as SK
from gridlens.plans.history import CONTAINERS_CTE_SQL, containers
from gridlens.session import ensure_checkpoint_dir
from gridlens.sources import read_table


def sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container records totally sorted by id, write time and record kind, with global positions."""
    ensure_checkpoint_dir(spark)
    df = read_table(spark, tables_dir, "container_records")
    return KV.with_global_position(df, [F.col("container_id"), F.col("written_ms"), F.col("record")])


def merge_sorted_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three history record streams merged into one stream ordered by write time."""
    ensure_checkpoint_dir(spark)
    parts = []
    for table, id_col, source in (("app_records", "app_id", "app"),
                                  ("attempt_records", "app_attempt_id", "attempt"),
                                  ("container_records", "container_id", "container")):
        parts.append(read_table(spark, tables_dir, table).select(
            "written_ms", F.lit(source).alias("source"), F.col(id_col).alias("id"), "record"))
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    order = [F.col("written_ms"), F.col("source"), F.col("id"), F.col("record")]
    return KV.with_global_position(u, order).select("pos", "written_ms", "source", "id", "record")


def keyed_lookup(spark: SparkSession, tables_dir: str, how: str = "get") -> DataFrame:
    """Each log file's container looked up in container history (get, member or absent)."""
    probes = (read_table(spark, tables_dir, "log_files").filter(F.col("container_id").isNotNull())
              .select("path", "container_id"))
    table = containers(spark, tables_dir).select("container_id", "memory_mb", "node_id", "exit_status")
    out = KV.lookup(probes, table, "container_id", how, ["memory_mb", "node_id", "exit_status"])
    return out.select("path", "container_id", "found", "memory_mb", "node_id", "exit_status")


def closest_heartbeat(spark: SparkSession, tables_dir: str, before: bool = False) -> DataFrame:
    """Each log file's nearest same-node heartbeat at or after (or at or before) its mtime."""
    probes = read_table(spark, tables_dir, "log_files").select("path", "node_id", "mtime_ms")
    beats = read_table(spark, tables_dir, "node_heartbeats").select("node_id", "ts_ms", "state")
    out = KV.closest(probes, beats, ["node_id"], "mtime_ms", "ts_ms", ["state"], before=before)
    return out.select("path", "node_id", "mtime_ms", F.col("match_ts").alias("match_ts_ms"), "state")


def key_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First, middle and last container id and the number of distinct ids."""
    ensure_checkpoint_dir(spark)
    return KV.key_bounds(read_table(spark, tables_dir, "container_records"), "container_id")


def key_range_scan(spark: SparkSession, tables_dir: str, lo: str = "container_1772380812345_0010",
                   hi: str = "container_1772380812345_0020") -> DataFrame:
    """Container records with ``lo <= container_id < hi``, unchanged."""
    return KV.key_range(read_table(spark, tables_dir, "container_records"), "container_id", lo, hi)


def key_split_ranges(spark: SparkSession, tables_dir: str, parts: int = 64) -> DataFrame:
    """Ranges of equally many container ids, for exports that run side by side."""
    ensure_checkpoint_dir(spark)
    ids = read_table(spark, tables_dir, "container_records").select("container_id").distinct()
    return KV.range_table(KV.with_ranges(ids, "container_id", parts), "container_id")


def write_ranges(rows: DataFrame, key: str, path: str, parts: int = 64) -> None:
    """Write rows split by ranges of their keys: ``rows`` with a folder for each range, and the table ``ranges``."""
    ensure_checkpoint_dir(rows.sparkSession)
    (KV.with_ranges(rows, key, parts).repartition("range_no").sortWithinPartitions("range_no", "pos")
     .write.partitionBy("range_no").parquet(f"{path}/rows"))
    KV.range_table(rows.sparkSession.read.parquet(f"{path}/rows"), key).coalesce(1).write.parquet(f"{path}/ranges")


def entries_at(spark: SparkSession, path: str, position: int) -> DataFrame:
    """The rows of the key at a position of what ``write_ranges`` wrote; none outside 0 to n - 1.

    The table of ranges tells the one folder to read.
    """
    ranges = spark.read.parquet(f"{path}/ranges")
    at = ranges.filter((F.col("first_position") <= position) & (F.col("first_position") + F.col("keys") > position)).first()
    rows = spark.read.parquet(f"{path}/rows").filter(F.col("range_no") == (at["range_no"] if at else -1))
    return rows.filter(F.col("pos") == position).drop("pos", "range_no")


def bloom_prefilter(spark: SparkSession, tables_dir: str, bits_per_key: int = 10, k: int = 7) -> DataFrame:
    """Container entity ids passed by a Bloom filter of the container history ids."""
    members = read_table(spark, tables_dir, "container_records").select("container_id").distinct()
    n = members.count()
    m = max(bits_per_key * n, 64)
    words = SK.bloom_build(members, ["container_id"], m, k)
    probes = (read_table(spark, tables_dir, "entity_puts").filter(F.col("entity_type") == "CONTAINER")
              .select("entity_id").distinct())
    return SK.bloom_probe(probes, ["entity_id"], words, m, k)


def bloom_combine(spark: SparkSession, tables_dir: str, bits_per_key: int = 10, k: int = 7) -> DataFrame:
    """Filters of started and of finished containers, combined with AND, OR, XOR and NOT.

    Output rows are ``(op, word, bits)`` for every non-zero word of each
    combination; OR equals the filter of the union of both sets.
    """
    recs = read_table(spark, tables_dir, "container_records")
    started = recs.filter(F.col("record") == "start").select("container_id")
    finished = recs.filter(F.col("record") == "finish").select("container_id")
    n = recs.select("container_id").distinct().count()
    m = max(bits_per_key * n, 64)
    a = SK.bloom_build(started, ["container_id"], m, k)
    b = SK.bloom_build(finished, ["container_id"], m, k)
    out = None
    for op in ("AND", "OR", "XOR", "NOT"):
        part = SK.bloom_combine(a, b if op != "NOT" else None, op, m).select(
            F.lit(op).alias("op"), "word", "bits")
        out = part if out is None else out.unionByName(part)
    return out


def approx_series_frequency(spark: SparkSession, tables_dir: str, counters_per_key: int = 16,
                            k: int = 4, cap: int | None = None) -> DataFrame:
    """Counting-filter estimate of rows per stored series key; never an underestimate."""
    rows = read_table(spark, tables_dir, "metric_points").select("metric", "host", "app_id", "instance_id")
    keys = ["metric", "host", "app_id", "instance_id"]
    n = rows.dropDuplicates(keys).count()
    m = max(counters_per_key * n, 64)
    return SK.counting_estimates(rows, keys, m, k, cap)


# ----------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

SORT_BY_KEY_SQL = """
SELECT *, row_number() OVER (ORDER BY container_id, written_ms, record) - 1 AS pos FROM container_records
"""

MERGE_SORTED_HISTORY_SQL = """
WITH u AS (SELECT written_ms, 'app' AS source, app_id AS id, record FROM app_records
           UNION ALL SELECT written_ms, 'attempt', app_attempt_id, record FROM attempt_records
           UNION ALL SELECT written_ms, 'container', container_id, record FROM container_records)
SELECT row_number() OVER (ORDER BY written_ms, source, id, record) - 1 AS pos, written_ms, source, id, record FROM u
"""

KEYED_LOOKUP_SQL = "WITH " + CONTAINERS_CTE_SQL + """
SELECT l.path, l.container_id, c.container_id IS NOT NULL AS found, c.memory_mb, c.node_id, c.exit_status
FROM log_files l LEFT JOIN containers c ON c.container_id = l.container_id
WHERE l.container_id IS NOT NULL
"""

CLOSEST_HEARTBEAT_SQL = """
WITH hb AS (SELECT node_id, ts_ms, any_value(state) AS state FROM node_heartbeats GROUP BY node_id, ts_ms)
SELECT l.path, l.node_id, l.mtime_ms, hb.ts_ms AS match_ts_ms, hb.state
FROM log_files l ASOF LEFT JOIN hb ON l.node_id = hb.node_id AND hb.ts_ms >= l.mtime_ms
"""

KEY_BOUNDS_SQL = """
WITH k AS (SELECT DISTINCT container_id FROM container_records),
r AS (SELECT container_id, row_number() OVER (ORDER BY container_id) AS rn, count(*) OVER () AS n FROM k)
SELECT min(container_id) AS first_key, max(container_id) FILTER (WHERE rn = ceil(n / 2.0)) AS middle_key,
       max(container_id) AS last_key, any_value(n) AS n FROM r
"""

KEY_RANGE_SCAN_SQL = """
SELECT * FROM container_records
WHERE container_id >= 'container_1772380812345_0010' AND container_id < 'container_1772380812345_0020'
"""

KEY_SPLIT_RANGES_SQL = """
WITH k AS (SELECT container_id, row_number() OVER (ORDER BY container_id) - 1 AS pos, count(*) OVER () AS n
           FROM (SELECT DISTINCT container_id FROM container_records))
SELECT i AS range_no, min(pos) AS first_position, min(container_id) AS first_key, max(container_id) AS last_key, count(*) AS keys
FROM k, range(64) r(i) WHERE pos >= (i * n) // 64 AND pos < ((i + 1) * n) // 64 GROUP BY i
"""
