"""Fleet resource accounting over host and process snapshots.

Formulas follow the usual procfs conventions: CPU busy time is total minus
idle, available memory is free + buffers + cached, rates are deltas of
cumulative counters over elapsed seconds (null across a counter reset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators.ordered import with_neighbour
from gridlens.session import ensure_checkpoint_dir

CPU_MODES = ["cpu_user_s", "cpu_nice_s", "cpu_system_s", "cpu_idle_s", "cpu_iowait_s", "cpu_irq_s",
             "cpu_softirq_s"]
PAGE_BYTES = 4096
GIB = float(1 << 30)


def distinct_snapshots(host_snapshots: DataFrame) -> DataFrame:
    """One row per (host, ts_ms); repeated reports are copies."""
    return host_snapshots.dropDuplicates(["host", "ts_ms"])


def cpu_totals(df: DataFrame) -> DataFrame:
    total = sum((F.col(c) for c in CPU_MODES[1:]), F.col(CPU_MODES[0]))
    return df.withColumn("_total", total).withColumn("_busy", F.col("_total") - F.col("cpu_idle_s"))


def cpu_percent(snapshots: DataFrame) -> DataFrame:
    """Busy and per-mode CPU percent between each host snapshot and the previous one."""
    df = cpu_totals(distinct_snapshots(snapshots))
    cols = ["_total", "_busy", "cpu_user_s", "cpu_system_s", "cpu_idle_s", "cpu_iowait_s"]
    df = with_neighbour(df.select("host", "ts_ms", *cols), ["host"], ["ts_ms"], ["ts_ms"] + cols, "ts_ms")
    df = df.filter(F.col("prev_ts_ms").isNotNull())
    d = F.col("_total") - F.col("prev__total")
    grew = F.col("_busy") - F.col("prev__busy")

    def pct(expr):
        return F.when(d > 0, F.round(F.lit(100.0) * expr / d, 1))

    return df.select(
        "host", "ts_ms", "prev_ts_ms",
        F.when(d > 0, F.when(grew <= 0, F.lit(0.0)).otherwise(F.round(F.lit(100.0) * grew / d, 1)))
        .alias("cpu_pct"),
        pct(F.col("cpu_user_s") - F.col("prev_cpu_user_s")).alias("user_pct"),
        pct(F.col("cpu_system_s") - F.col("prev_cpu_system_s")).alias("system_pct"),
        pct(F.col("cpu_idle_s") - F.col("prev_cpu_idle_s")).alias("idle_pct"),
        pct(F.col("cpu_iowait_s") - F.col("prev_cpu_iowait_s")).alias("iowait_pct"))


COUNTERS = {"net_bytes_in": "net_in_bps", "net_bytes_out": "net_out_bps",
            "disk_read_bytes": "disk_read_bps", "disk_write_bytes": "disk_write_bps"}


def counter_rates(snapshots: DataFrame) -> DataFrame:
    """Per-second rates of cumulative counters; null where a counter went backwards."""
    df = cpu_totals(distinct_snapshots(snapshots))
    cols = list(COUNTERS) + ["_busy"]
    df = with_neighbour(df.select("host", "ts_ms", "cpu_count", *cols), ["host"], ["ts_ms"],
                        ["ts_ms"] + cols, "ts_ms")
    df = df.filter(F.col("prev_ts_ms").isNotNull())
    dt = (F.col("ts_ms") - F.col("prev_ts_ms")) / F.lit(1000.0)

    def rate(c):
        delta = F.col(c) - F.col("prev_" + c)
        return F.when(delta >= 0, delta / dt)

    return df.select("host", "ts_ms", *[rate(c).alias(a) for c, a in COUNTERS.items()],
                     (rate("_busy") / F.col("cpu_count")).alias("busy_cores"))


def memory_usage(snapshots: DataFrame) -> DataFrame:
    """Available, used and percent-used memory per host snapshot."""
    df = distinct_snapshots(snapshots)
    avail = F.col("mem_free_bytes") + F.col("mem_buffers_bytes") + F.col("mem_cached_bytes")
    total = F.col("mem_total_bytes")
    pct = F.when(total != 0, F.round(F.lit(100.0) * (total - avail) / total, 1))
    return df.select("host", "ts_ms", avail.alias("available_bytes"),
                     (total - F.col("mem_free_bytes")).alias("used_bytes"), pct.alias("pct"))


def disk_usage(snapshots: DataFrame) -> DataFrame:
    """Disk totals over real mounts per host snapshot, and the fullest mount."""
    df = distinct_snapshots(snapshots)
    real = F.filter(F.coalesce(F.col("mounts"), F.array()), lambda m: m["total_bytes"] > 0)

    def total(field):
        return F.aggregate(real, F.lit(0).cast("bigint"), lambda a, m: a + F.coalesce(m[field], F.lit(0)))

    def ratio(m):
        return m["used_bytes"] / m["total_bytes"]

    def cmp(a, b):
        return (F.when(ratio(a) > ratio(b), -1).when(ratio(a) < ratio(b), 1)
                .when(a["mountpoint"] < b["mountpoint"], -1)
                .when(a["mountpoint"] > b["mountpoint"], 1).otherwise(0))

    fullest = F.get(F.array_sort(real, cmp), 0)
    out = df.select("host", "ts_ms", real.alias("_real"), total("total_bytes").alias("_t"),
                    total("used_bytes").alias("_u"), total("free_bytes").alias("_f"),
                    fullest.alias("_full"))
    has = F.size("_real") > 0
    return out.select(
        "host", "ts_ms", (F.col("_t") / GIB).alias("total_gib"), (F.col("_u") / GIB).alias("used_gib"),
        (F.col("_f") / GIB).alias("free_gib"),
        F.when(has, F.lit(100.0) * F.col("_u") / F.col("_t")).alias("pct"),
        F.when(has, F.col("_full.mountpoint")).alias("fullest_mount"),
        F.when(has, F.lit(100.0) * F.col("_full.used_bytes") / F.col("_full.total_bytes"))
        .alias("fullest_pct"))


def distinct_processes(procs: DataFrame) -> DataFrame:
    """One row per (host, ts_ms, pid); repeated rows are copies."""
    return procs.dropDuplicates(["host", "ts_ms", "pid"])


def process_trees(spark: SparkSession, procs: DataFrame) -> DataFrame:
    """All descendants of each container launch process within each snapshot.

    A recursive walk down ``ppid`` links: level 0 holds the roots (processes
    with a container id); each level joins the previous one to its children
    in the same snapshot, until no process is left.  A process has one parent,
    so the only loop the walk can meet leads back to its root, where it ends.
    """
    ensure_checkpoint_dir(spark)
    p = distinct_processes(procs).select("host", "ts_ms", "pid", "ppid", "container_id").checkpoint()
    level = p.filter(F.col("container_id").isNotNull()).select(
        "host", "ts_ms", F.col("pid").alias("root_pid"), "container_id", "pid",
        F.lit(0).alias("depth"))
    children = p.select("host", "ts_ms", F.col("pid").alias("_child"), F.col("ppid").alias("pid"))
    levels = [level]
    while True:
        nxt = (level.join(children, ["host", "ts_ms", "pid"], "inner").filter(F.col("_child") != F.col("root_pid"))
               .select("host", "ts_ms", "root_pid", "container_id", F.col("_child").alias("pid"),
                       (F.col("depth") + 1).alias("depth")))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        level = nxt
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.withColumn("depth", F.col("depth").cast("int"))


def tree_usage(trees: DataFrame, procs: DataFrame) -> DataFrame:
    """Per container tree and snapshot: memory, memory of older members, CPU ticks, members.

    A member's age counts the consecutive snapshots of its host, ending at
    this one, in which the same pid belongs to the same container's tree.
    """
    p = distinct_processes(procs).select("host", "ts_ms", "pid", "vmem_bytes", "rss_pages",
                                         "utime_ticks", "stime_ticks")
    snaps = procs.select("host", "ts_ms").distinct()
    snaps = snaps.withColumn("_snap", F.dense_rank().over(Window.partitionBy("host").orderBy("ts_ms")))
    m = trees.join(snaps, ["host", "ts_ms"], "inner")
    w = Window.partitionBy("host", "container_id", "pid").orderBy("_snap")
    m = m.withColumn("_run", F.col("_snap") - F.row_number().over(w))
    wr = Window.partitionBy("host", "container_id", "pid", "_run").orderBy("_snap")
    m = m.withColumn("age", F.row_number().over(wr))
    m = m.join(p, ["host", "ts_ms", "pid"], "inner")
    old = F.col("age") > 1
    rss = F.col("rss_pages") * F.lit(PAGE_BYTES)
    return m.groupBy("container_id", "host", "ts_ms").agg(
        F.sum("vmem_bytes").cast("bigint").alias("vmem_bytes"),
        F.sum(rss).cast("bigint").alias("rss_bytes"),
        F.coalesce(F.sum(F.when(old, F.col("vmem_bytes"))), F.lit(0)).cast("bigint").alias("old_vmem_bytes"),
        F.coalesce(F.sum(F.when(old, rss)), F.lit(0)).cast("bigint").alias("old_rss_bytes"),
        F.sum(F.col("utime_ticks") + F.col("stime_ticks")).cast("bigint").alias("cpu_ticks"),
        F.count(F.lit(1)).alias("members"))


def mapped_memory(procs: DataFrame) -> DataFrame:
    """Memory attributed to each process from its mapping detail, skipping read-only shared maps."""
    df = distinct_processes(procs.filter(F.col("smaps").isNotNull()))
    kept = F.filter("smaps", lambda m: ~((F.substring(m["perms"], 2, 1) != "w")
                                         & m["perms"].endswith("s")))
    total = F.aggregate(kept, F.lit(0).cast("bigint"), lambda a, m: a + F.least(
        m["shared_dirty_kb"], m["pss_kb"]) + m["private_dirty_kb"] + m["private_clean_kb"])
    return df.select("host", "ts_ms", "pid", total.alias("mapped_kb"))


def limit_breaches(usage: DataFrame, containers: DataFrame) -> DataFrame:
    """First snapshot at which each container tree breaks its virtual or physical memory limit.

    Physical limit = memory_mb MiB; virtual limit = floor(2.1 x physical).  A
    snapshot breaches when usage exceeds twice the limit, or the usage of
    members older than one snapshot exceeds it; virtual is checked first.
    """
    c = containers.filter(F.col("memory_mb").isNotNull()).select(
        "container_id", (F.col("memory_mb") * F.lit(1048576)).alias("_pmem"))
    c = c.withColumn("_vmem", F.floor(F.lit(2.1) * F.col("_pmem")).cast("bigint"))
    df = usage.join(c, "container_id", "inner")
    virt = (F.col("vmem_bytes") > 2 * F.col("_vmem")) | (F.col("old_vmem_bytes") > F.col("_vmem"))
    phys = (F.col("rss_bytes") > 2 * F.col("_pmem")) | (F.col("old_rss_bytes") > F.col("_pmem"))
    df = (df.withColumn("kind", F.when(virt, F.lit("virtual")).when(phys, F.lit("physical")))
          .filter(F.col("kind").isNotNull())
          .withColumn("usage_bytes", F.when(F.col("kind") == "virtual", F.col("vmem_bytes"))
                      .otherwise(F.col("rss_bytes")))
          .withColumn("limit_bytes", F.when(F.col("kind") == "virtual", F.col("_vmem"))
                      .otherwise(F.col("_pmem"))))
    first = (df.groupBy("container_id")
             .agg(F.min_by(F.struct("host", "ts_ms", "kind", "usage_bytes", "limit_bytes"),
                           F.struct("ts_ms", "host")).alias("_b")))
    return first.select("container_id", "_b.host", "_b.ts_ms", "_b.kind",
                        F.col("_b.usage_bytes").cast("bigint").alias("usage_bytes"),
                        F.col("_b.limit_bytes").cast("bigint").alias("limit_bytes"))


def top_processes(procs: DataFrame, k: int = 5, by: str = "cpu") -> DataFrame:
    """Top k processes per host snapshot by CPU ticks (or I/O bytes) since the previous snapshot."""
    p = distinct_processes(procs)
    use = (F.col("utime_ticks") + F.col("stime_ticks")) if by == "cpu" else (
        F.col("read_bytes") + F.col("write_bytes"))
    p = p.withColumn("_total", use)
    snaps = p.select("host", "ts_ms").distinct()
    snaps = with_neighbour(snaps, ["host"], ["ts_ms"], ["ts_ms"], "ts_ms")
    prev = p.select("host", F.col("ts_ms").alias("prev_ts_ms"), "pid", F.col("_total").alias("_prev"))
    df = (p.join(snaps, ["host", "ts_ms"], "inner")
          .join(prev, ["host", "prev_ts_ms", "pid"], "left")
          .withColumn("usage", (F.col("_total") - F.coalesce("_prev", F.lit(0))).cast("bigint")))
    w = Window.partitionBy("host", "ts_ms").orderBy(F.col("usage").desc(), F.col("pid").asc())
    return (df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("host", "ts_ms", F.col("rank").cast("int").alias("rank"), "pid", "name", "usage"))


def state_counts(procs: DataFrame) -> DataFrame:
    """Processes per state in each host snapshot."""
    p = distinct_processes(procs)
    return p.groupBy("host", "ts_ms", "state").agg(F.countDistinct("pid").alias("processes"))
