"""Host and process resource jobs over ``host_snapshots`` and ``proc_snapshots``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import resources as RS
from gridlens.plans.history import containers
from gridlens.sources import read_table


def _hosts(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "host_snapshots")


def _procs(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "proc_snapshots")


def host_cpu_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU busy percent and per-mode shares between consecutive host snapshots."""
    return RS.cpu_percent(_hosts(spark, tables_dir))


def host_counter_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second network, disk and CPU rates between consecutive host snapshots."""
    return RS.counter_rates(_hosts(spark, tables_dir))


def host_memory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available, used and percent-used memory per host snapshot."""
    return RS.memory_usage(_hosts(spark, tables_dir))


def host_disk_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk totals over real mounts per host snapshot and the fullest mount."""
    return RS.disk_usage(_hosts(spark, tables_dir))


def process_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every descendant of each container launch process, per process snapshot."""
    return RS.process_trees(spark, _procs(spark, tables_dir)).select(
        "host", "ts_ms", "root_pid", "container_id", "pid", "depth")


def process_tree_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory and CPU of each container's process tree per snapshot."""
    procs = _procs(spark, tables_dir)
    return RS.tree_usage(RS.process_trees(spark, procs), procs)


def mapped_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory attributed to processes with mapping detail."""
    return RS.mapped_memory(_procs(spark, tables_dir))


def container_limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First snapshot at which each container's process tree breaks its memory limit."""
    procs = _procs(spark, tables_dir)
    usage = RS.tree_usage(RS.process_trees(spark, procs), procs)
    return RS.limit_breaches(usage, containers(spark, tables_dir))


def top_processes(spark: SparkSession, tables_dir: str, k: int = 5, by: str = "cpu") -> DataFrame:
    """Top k processes per host snapshot by CPU ticks (or I/O bytes) since the previous snapshot."""
    return RS.top_processes(_procs(spark, tables_dir), k, by)


def process_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processes per state in each host snapshot."""
    return RS.state_counts(_procs(spark, tables_dir))


# ----------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.
# Percentages round the decimal text of the double, halves away from zero.

def _round1(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE)"


_SNAP_CTE = """
s AS (SELECT DISTINCT ON (host, ts_ms) * FROM host_snapshots),
t AS (SELECT *, cpu_user_s + cpu_nice_s + cpu_system_s + cpu_idle_s + cpu_iowait_s + cpu_irq_s + cpu_softirq_s
                AS total FROM s),
p AS (SELECT *, total - cpu_idle_s AS busy, lag(ts_ms) OVER w AS pts, lag(total) OVER w AS ptotal,
             lag(total - cpu_idle_s) OVER w AS pbusy, lag(cpu_user_s) OVER w AS pu, lag(cpu_system_s) OVER w AS psy,
             lag(cpu_idle_s) OVER w AS pid_, lag(cpu_iowait_s) OVER w AS pio,
             lag(net_bytes_in) OVER w AS pni, lag(net_bytes_out) OVER w AS pno,
             lag(disk_read_bytes) OVER w AS pdr, lag(disk_write_bytes) OVER w AS pdw
      FROM t WINDOW w AS (PARTITION BY host ORDER BY ts_ms))
"""

HOST_CPU_PERCENT_SQL = "WITH " + _SNAP_CTE + f"""
SELECT host, ts_ms, pts AS prev_ts_ms,
  CASE WHEN total - ptotal <= 0 THEN NULL WHEN busy - pbusy <= 0 THEN 0.0
       ELSE {_round1('100.0 * (busy - pbusy) / (total - ptotal)')} END AS cpu_pct,
  CASE WHEN total - ptotal > 0 THEN {_round1('100.0 * (cpu_user_s - pu) / (total - ptotal)')} END AS user_pct,
  CASE WHEN total - ptotal > 0 THEN {_round1('100.0 * (cpu_system_s - psy) / (total - ptotal)')} END AS system_pct,
  CASE WHEN total - ptotal > 0 THEN {_round1('100.0 * (cpu_idle_s - pid_) / (total - ptotal)')} END AS idle_pct,
  CASE WHEN total - ptotal > 0 THEN {_round1('100.0 * (cpu_iowait_s - pio) / (total - ptotal)')} END AS iowait_pct
FROM p WHERE pts IS NOT NULL
"""

HOST_COUNTER_RATES_SQL = "WITH " + _SNAP_CTE + """,
q AS (SELECT *, (ts_ms - pts) / 1000.0 AS dt FROM p WHERE pts IS NOT NULL)
SELECT host, ts_ms,
  CASE WHEN net_bytes_in >= pni THEN (net_bytes_in - pni) / dt END AS net_in_bps,
  CASE WHEN net_bytes_out >= pno THEN (net_bytes_out - pno) / dt END AS net_out_bps,
  CASE WHEN disk_read_bytes >= pdr THEN (disk_read_bytes - pdr) / dt END AS disk_read_bps,
  CASE WHEN disk_write_bytes >= pdw THEN (disk_write_bytes - pdw) / dt END AS disk_write_bps,
  CASE WHEN busy >= pbusy THEN (busy - pbusy) / dt / cpu_count END AS busy_cores
FROM q
"""

HOST_MEMORY_USAGE_SQL = f"""
WITH s AS (SELECT DISTINCT ON (host, ts_ms) * FROM host_snapshots)
SELECT host, ts_ms, mem_free_bytes + mem_buffers_bytes + mem_cached_bytes AS available_bytes,
       mem_total_bytes - mem_free_bytes AS used_bytes,
       CASE WHEN mem_total_bytes <> 0 THEN
         {_round1('100.0 * (mem_total_bytes - (mem_free_bytes + mem_buffers_bytes + mem_cached_bytes)) / mem_total_bytes')}
       END AS pct
FROM s
"""

HOST_DISK_USAGE_SQL = """
WITH s AS (SELECT DISTINCT ON (host, ts_ms) host, ts_ms, mounts FROM host_snapshots),
m AS (SELECT host, ts_ms, unnest(mounts) AS mt FROM s),
r AS (SELECT host, ts_ms, mt.mountpoint AS mp, mt.total_bytes AS t, mt.used_bytes AS u, mt.free_bytes AS f
      FROM m WHERE mt.total_bytes > 0),
a AS (SELECT host, ts_ms, sum(t) AS t, sum(u) AS u, sum(coalesce(f, 0)) AS f,
             first(mp ORDER BY 1.0 * u / t DESC, mp) AS fullest_mount,
             first(100.0 * u / t ORDER BY 1.0 * u / t DESC, mp) AS fullest_pct
      FROM r GROUP BY host, ts_ms)
SELECT s.host, s.ts_ms, coalesce(a.t, 0) / 1073741824.0 AS total_gib, coalesce(a.u, 0) / 1073741824.0 AS used_gib,
       coalesce(a.f, 0) / 1073741824.0 AS free_gib, 100.0 * a.u / a.t AS pct, a.fullest_mount, a.fullest_pct
FROM s LEFT JOIN a ON a.host = s.host AND a.ts_ms = s.ts_ms
"""

_TREES_CTE = """
p AS (SELECT DISTINCT ON (host, ts_ms, pid) * FROM proc_snapshots),
trees AS (
  WITH RECURSIVE t(host, ts_ms, root_pid, container_id, pid, depth) AS (
    SELECT host, ts_ms, pid, container_id, pid, 0 FROM p WHERE container_id IS NOT NULL
    UNION ALL
    SELECT c.host, c.ts_ms, t.root_pid, t.container_id, c.pid, t.depth + 1
    FROM t JOIN p c ON c.host = t.host AND c.ts_ms = t.ts_ms AND c.ppid = t.pid)
  SELECT * FROM t)
"""

PROCESS_TREES_SQL = "WITH " + _TREES_CTE + " SELECT host, ts_ms, root_pid, container_id, pid, depth FROM trees"

_USAGE_CTE = _TREES_CTE + """,
sn AS (SELECT host, ts_ms, dense_rank() OVER (PARTITION BY host ORDER BY ts_ms) AS snap
       FROM (SELECT DISTINCT host, ts_ms FROM proc_snapshots)),
m AS (SELECT t.*, sn.snap,
             sn.snap - row_number() OVER (PARTITION BY t.host, t.container_id, t.pid ORDER BY sn.snap) AS run
      FROM trees t JOIN sn ON sn.host = t.host AND sn.ts_ms = t.ts_ms),
a AS (SELECT m.*, row_number() OVER (PARTITION BY host, container_id, pid, run ORDER BY snap) AS age FROM m),
usage AS (
  SELECT a.container_id, a.host, a.ts_ms, sum(p.vmem_bytes) AS vmem_bytes, sum(p.rss_pages * 4096) AS rss_bytes,
         coalesce(sum(p.vmem_bytes) FILTER (WHERE age > 1), 0) AS old_vmem_bytes,
         coalesce(sum(p.rss_pages * 4096) FILTER (WHERE age > 1), 0) AS old_rss_bytes,
         sum(p.utime_ticks + p.stime_ticks) AS cpu_ticks, count(*) AS members
  FROM a JOIN p ON p.host = a.host AND p.ts_ms = a.ts_ms AND p.pid = a.pid
  GROUP BY a.container_id, a.host, a.ts_ms)
"""

PROCESS_TREE_USAGE_SQL = "WITH " + _USAGE_CTE + " SELECT * FROM usage"

MAPPED_MEMORY_SQL = """
WITH p AS (SELECT DISTINCT ON (host, ts_ms, pid) host, ts_ms, pid, smaps FROM proc_snapshots WHERE smaps IS NOT NULL)
SELECT host, ts_ms, pid,
  coalesce(list_sum(list_transform(
    list_filter(smaps, lambda m: NOT (substr(m.perms, 2, 1) <> 'w' AND ends_with(m.perms, 's'))),
    lambda m: least(m.shared_dirty_kb, m.pss_kb) + m.private_dirty_kb + m.private_clean_kb)), 0) AS mapped_kb
FROM p
"""

TOP_PROCESSES_SQL = """
WITH p AS (SELECT DISTINCT ON (host, ts_ms, pid) * FROM proc_snapshots),
sn AS (SELECT host, ts_ms, lag(ts_ms) OVER (PARTITION BY host ORDER BY ts_ms) AS prev
       FROM (SELECT DISTINCT host, ts_ms FROM p)),
u AS (SELECT p.host, p.ts_ms, p.pid, p.name,
             (p.utime_ticks + p.stime_ticks) - coalesce(q.utime_ticks + q.stime_ticks, 0) AS usage
      FROM p JOIN sn ON sn.host = p.host AND sn.ts_ms = p.ts_ms
      LEFT JOIN p q ON q.host = p.host AND q.ts_ms = sn.prev AND q.pid = p.pid),
r AS (SELECT *, row_number() OVER (PARTITION BY host, ts_ms ORDER BY usage DESC, pid) AS rank FROM u)
SELECT host, ts_ms, rank, pid, name, usage FROM r WHERE rank <= 5
"""

PROCESS_STATE_COUNTS_SQL = """
SELECT host, ts_ms, state, count(DISTINCT pid) AS processes
FROM (SELECT DISTINCT ON (host, ts_ms, pid) * FROM proc_snapshots) GROUP BY ALL
"""

CONTAINER_LIMIT_BREACHES_SQL = "WITH " + _USAGE_CTE + """,
c AS (SELECT container_id, any_value(memory_mb) FILTER (WHERE record = 'start') AS memory_mb
      FROM container_records GROUP BY container_id),
l AS (SELECT container_id, memory_mb * 1048576 AS pmem, floor(2.1 * memory_mb * 1048576)::BIGINT AS vmem
      FROM c WHERE memory_mb IS NOT NULL),
b AS (SELECT u.*, l.pmem, l.vmem,
             CASE WHEN u.vmem_bytes > 2 * l.vmem OR u.old_vmem_bytes > l.vmem THEN 'virtual'
                  WHEN u.rss_bytes > 2 * l.pmem OR u.old_rss_bytes > l.pmem THEN 'physical' END AS kind
      FROM usage u JOIN l ON l.container_id = u.container_id)
SELECT container_id, arg_min(host, [ts_ms]) AS host, min(ts_ms) AS ts_ms, arg_min(kind, ts_ms) AS kind,
       arg_min(CASE WHEN kind = 'virtual' THEN vmem_bytes ELSE rss_bytes END, ts_ms) AS usage_bytes,
       arg_min(CASE WHEN kind = 'virtual' THEN vmem ELSE pmem END, ts_ms) AS limit_bytes
FROM b WHERE kind IS NOT NULL GROUP BY container_id
"""
