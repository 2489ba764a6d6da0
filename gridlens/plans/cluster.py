"""Cluster, node and queue report jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import app_number, bucket_start
from gridlens.operators import cluster as C
from gridlens.operators import history as H
from gridlens.plans.history import APPS_CTE_SQL, CONTAINERS_CTE_SQL, apps, containers
from gridlens.sources import read_table

MID_SPAN_MS = 1772496000000   # default report time: the middle of the stored span
END_SPAN_MS = 1772582400000
AGE_CUTS = (60, 300, 1440)


def _heartbeats(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "node_heartbeats")


def _queues(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "queue_config")


def _scalar(df: DataFrame, col: str):
    """Fetch one aggregate value (a single row) to the driver."""
    row = df.select(col).first()
    return None if row is None else row[0]


# ----------------------------------------------------------------- nodes

def node_search(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS,
                states: Sequence[str] | None = None, node_id: str | None = None) -> DataFrame:
    """Nodes by latest state or id; lost, decommissioned and rebooted nodes show no address."""
    df = C.latest_reports(_heartbeats(spark, tables_dir), now_ms)
    if states:
        df = df.filter(F.upper(F.col("state")).isin([s.upper() for s in states]))
    if node_id:
        df = df.filter(F.col("node_id") == F.lit(node_id))
    gone = F.col("state").isin("LOST", "DECOMMISSIONED", "REBOOTED")
    return df.select("node_id", "host", "rack", "state",
                     F.when(gone, F.lit("")).otherwise(F.col("http_address")).alias("http_address"),
                     F.col("ts_ms").alias("last_report_ms"), "mem_used_mb",
                     (F.col("mem_total_mb") - F.col("mem_used_mb")).alias("mem_avail_mb"),
                     "num_containers", "health_report")


def admitted_nodes(spark: SparkSession, tables_dir: str, include: Sequence[str] = (),
                   exclude: Sequence[str] = ("w000000.grid.example", "10.0.0.2")) -> DataFrame:
    """Nodes admitted by include and exclude lists of host names or IPs."""
    nodes = _heartbeats(spark, tables_dir).select("node_id", "host", "ip").distinct()
    return C.admitted(nodes, list(include), list(exclude))


def heartbeat_gaps(spark: SparkSession, tables_dir: str, now_ms: int = END_SPAN_MS,
                   expiry_ms: int = 600_000) -> DataFrame:
    """Nodes silent strictly longer than the expiry between reports or before now."""
    return C.silences(_heartbeats(spark, tables_dir), now_ms, expiry_ms)


def node_state_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node, the intervals over which its reported state stayed the same."""
    return C.state_intervals(_heartbeats(spark, tables_dir))


def node_usage(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS) -> DataFrame:
    """Per node: running containers, their memory and the memory left."""
    nodes = C.latest_reports(_heartbeats(spark, tables_dir), now_ms).select("node_id", "mem_total_mb")
    run = (containers(spark, tables_dir).filter(H.running_at(now_ms))
           .groupBy("node_id").agg(F.count(F.lit(1)).alias("containers"),
                                   F.sum(F.coalesce("memory_mb", F.lit(0))).alias("used_mb")))
    return (nodes.join(run, "node_id", "left")
            .select("node_id", F.coalesce("containers", F.lit(0)).cast("bigint").alias("containers"),
                    F.coalesce("used_mb", F.lit(0)).cast("bigint").alias("used_mb"),
                    (F.col("mem_total_mb") - F.coalesce("used_mb", F.lit(0))).cast("bigint")
                    .alias("available_mb")))


def rack_utilization(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS) -> DataFrame:
    """Per rack at ``now_ms``: nodes, running nodes, memory and cores in use, and containers.

    Built from each node's latest report at or before ``now_ms``; capacity
    and use count only nodes whose latest state is RUNNING.
    """
    rep = C.latest_reports(_heartbeats(spark, tables_dir), now_ms)
    running = F.col("state") == "RUNNING"

    def run_sum(c):
        return F.coalesce(F.sum(F.when(running, F.col(c))), F.lit(0)).cast("bigint")

    return rep.groupBy("rack").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_if(running).alias("running_nodes"),
        run_sum("mem_total_mb").alias("mem_total_mb"), run_sum("mem_used_mb").alias("mem_used_mb"),
        run_sum("vcores_total").alias("vcores_total"), run_sum("vcores_used").alias("vcores_used"),
        run_sum("num_containers").alias("containers"))


# ----------------------------------------------------------------- queues

def _app_queue_counts(a: DataFrame, now_ms: int) -> DataFrame:
    now = F.lit(now_ms)
    submitted = F.col("submit_ms") <= now
    started = F.col("start_ms") <= now
    finished = F.col("finish_ms") <= now
    unfinished = F.col("finish_ms").isNull() | (F.col("finish_ms") > now)
    return [
        F.count_if(F.coalesce(submitted, F.lit(False))).alias("submitted"),
        F.count_if(F.coalesce(submitted & (F.col("start_ms").isNull() | (F.col("start_ms") > now)),
                              F.lit(False))).alias("pending"),
        F.count_if(F.coalesce(started & unfinished, F.lit(False))).alias("running"),
        F.count_if(F.coalesce(finished & (F.col("final_status") == "SUCCEEDED"), F.lit(False)))
        .alias("completed"),
        F.count_if(F.coalesce(finished & (F.col("final_status") == "FAILED"), F.lit(False)))
        .alias("failed"),
        F.count_if(F.coalesce(finished & (F.col("final_status") == "KILLED"), F.lit(False)))
        .alias("killed"),
    ]


COUNT_COLS = ["submitted", "pending", "running", "completed", "failed", "killed"]


def queue_app_counts(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS,
                     by_user: bool = True) -> DataFrame:
    """Application counts per queue and every ancestor, optionally per user, at ``now_ms``."""
    a = C.explode_queues(apps(spark, tables_dir).filter(F.col("queue").isNotNull()))
    totals = a.groupBy(F.col("_queue").alias("queue")).agg(*_app_queue_counts(a, now_ms))
    cfg = _queues(spark, tables_dir).select(F.col("queue_path").alias("queue"))
    every = cfg.unionByName(totals.select("queue")).distinct()
    out = (every.join(totals, "queue", "left")
           .select("queue", F.lit(None).cast("string").alias("user_name"),
                   *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLS]))
    if by_user:
        users = (a.groupBy(F.col("_queue").alias("queue"), "user_name")
                 .agg(*_app_queue_counts(a, now_ms))
                 .filter((F.col("submitted") > 0) & F.col("user_name").isNotNull())
                 .select("queue", "user_name", *[F.col(c).cast("bigint") for c in COUNT_COLS]))
        out = out.unionByName(users)
    return out


def _running_containers(spark, tables_dir, now_ms) -> DataFrame:
    a = apps(spark, tables_dir).select("app_id", "queue", "user_name")
    c = (containers(spark, tables_dir).filter(H.running_at(now_ms))
         .select("app_id", "memory_mb", "vcores"))
    return c.join(a, "app_id", "inner")


def queue_resources(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS) -> DataFrame:
    """Allocated containers, memory and cores per queue and its ancestors at ``now_ms``."""
    run = C.explode_queues(_running_containers(spark, tables_dir, now_ms).filter(F.col("queue").isNotNull()))
    per = run.groupBy(F.col("_queue").alias("queue")).agg(
        F.count(F.lit(1)).alias("allocated_containers"),
        F.sum(F.coalesce("memory_mb", F.lit(0))).alias("allocated_mb"),
        F.sum(F.coalesce("vcores", F.lit(0))).alias("allocated_vcores"))
    cfg = _queues(spark, tables_dir).select(F.col("queue_path").alias("queue"))
    every = cfg.unionByName(per.select("queue")).distinct()
    return every.join(per, "queue", "left").select(
        "queue", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                   for c in ("allocated_containers", "allocated_mb", "allocated_vcores")])


def queue_allocation_timeline(spark: SparkSession, tables_dir: str, width_ms: int = 3_600_000) -> DataFrame:
    """Allocated containers, memory and cores per queue (and ancestors) at the end of every interval.

    Each container adds its size when it starts and removes it when it
    finishes; the signed deltas are summed per queue and interval (a partial
    aggregate) and a running sum over the small per-queue interval table
    gives the allocation.  Intervals run from each queue's first change to
    its last; containers of unknown applications or queues are skipped.
    """
    a = apps(spark, tables_dir).filter(F.col("queue").isNotNull()).select("app_id", "queue")
    c = containers(spark, tables_dir).filter(F.col("start_ms").isNotNull()).join(a, "app_id", "inner")
    mem, cores = F.coalesce("memory_mb", F.lit(0)), F.coalesce("vcores", F.lit(0))
    starts = c.select("queue", F.col("start_ms").alias("t"), F.lit(1).alias("dn"), mem.alias("dmb"),
                      cores.alias("dvc"))
    ends = c.filter(F.col("finish_ms").isNotNull()).select(
        "queue", F.col("finish_ms").alias("t"), F.lit(-1).alias("dn"), (-mem).alias("dmb"), (-cores).alias("dvc"))
    deltas = C.explode_queues(starts.unionByName(ends)).withColumn("interval_ms", bucket_start("t", width_ms))
    per = deltas.groupBy(F.col("_queue").alias("queue"), "interval_ms").agg(
        F.sum("dn").alias("dn"), F.sum("dmb").alias("dmb"), F.sum("dvc").alias("dvc"))
    step = F.lit(width_ms).cast("bigint")
    w = Window.partitionBy("queue").orderBy("interval_ms")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    per = (per.withColumn("allocated_containers", F.sum("dn").over(run).cast("bigint"))
           .withColumn("allocated_mb", F.sum("dmb").over(run).cast("bigint"))
           .withColumn("allocated_vcores", F.sum("dvc").over(run).cast("bigint"))
           .withColumn("_next", F.lead("interval_ms").over(w)))
    cols = ["allocated_containers", "allocated_mb", "allocated_vcores"]
    quiet = (per.filter(F.col("_next") > F.col("interval_ms") + step)
             .select("queue", F.explode(F.sequence(F.col("interval_ms") + step, F.col("_next") - step, step))
                     .alias("interval_ms"), *cols))
    return per.select("queue", "interval_ms", *cols).unionByName(quiet)


def running_age_histogram(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS,
                          cuts: Sequence[int] = AGE_CUTS) -> DataFrame:
    """Running applications per queue (and ancestors) bucketed by age in minutes, zeros kept."""
    labels = [f"0-{cuts[0]}"] + [f"{a}-{b}" for a, b in zip(cuts, cuts[1:])] + [f"{cuts[-1]}+"]
    age = (F.lit(now_ms) - F.col("start_ms")) / F.lit(60000.0)
    bucket = F.lit(labels[-1])
    for cut, label in reversed(list(zip(cuts, labels))):
        bucket = F.when(age < F.lit(float(cut)), F.lit(label)).otherwise(bucket)
    a = (apps(spark, tables_dir).filter(F.col("queue").isNotNull() & H.running_at(now_ms))
         .withColumn("bucket", bucket))
    per = C.explode_queues(a).groupBy(F.col("_queue").alias("queue"), "bucket").agg(
        F.count(F.lit(1)).alias("apps"))
    queues = (_queues(spark, tables_dir).select(F.col("queue_path").alias("queue"))
              .unionByName(per.select("queue")).distinct())
    grid = queues.withColumn("bucket", F.explode(F.array(*[F.lit(x) for x in labels])))
    return grid.join(per, ["queue", "bucket"], "left").select(
        "queue", "bucket", F.coalesce("apps", F.lit(0)).cast("bigint").alias("apps"))


def _cluster_running_totals(spark, tables_dir, now_ms) -> DataFrame:
    rep = C.latest_reports(_heartbeats(spark, tables_dir), now_ms).filter(F.col("state") == "RUNNING")
    return rep.agg(F.coalesce(F.sum("mem_total_mb"), F.lit(0)).alias("mb"),
                   F.coalesce(F.sum("vcores_total"), F.lit(0)).alias("vcores"))


def queue_utilization(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS) -> DataFrame:
    """Each queue's share of the cluster and of its capacity, and memory left under its maximum."""
    used = queue_resources(spark, tables_dir, now_ms).select(
        "queue", F.col("allocated_mb").alias("used_mb"))
    cfg = _queues(spark, tables_dir)
    anc = (cfg.select("queue_path", F.explode(H.queue_prefixes(F.col("queue_path"))).alias("_anc"))
           .join(cfg.select(F.col("queue_path").alias("_anc"), "capacity_pct", "max_capacity_pct"),
                 "_anc", "inner")
           .groupBy("queue_path")
           .agg(F.product(F.col("capacity_pct") / 100.0).alias("abs_capacity"),
                F.product(F.col("max_capacity_pct") / 100.0).alias("abs_max_capacity")))
    cluster_mb = float(_scalar(_cluster_running_totals(spark, tables_dir, now_ms), "mb") or 0)
    cm = F.lit(cluster_mb)
    denom = F.col("abs_capacity") * cm
    return (anc.withColumnRenamed("queue_path", "queue").join(used, "queue", "left")
            .withColumn("used_mb", F.coalesce("used_mb", F.lit(0)).cast("bigint"))
            .select("queue", "used_mb", "abs_capacity", "abs_max_capacity",
                    (F.when(cm == 0, F.lit(0.0)).otherwise(F.col("used_mb") / cm)).alias("cluster_share"),
                    F.when(denom == 0, F.lit(0.0)).otherwise(F.col("used_mb") / denom).alias("queue_share"),
                    F.greatest(F.lit(0.0), F.col("abs_max_capacity") * cm - F.col("used_mb"))
                    .alias("available_mb")))


def dominant_shares(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS) -> DataFrame:
    """Users ranked by dominant share (larger of memory and core share) of running containers."""
    run = _running_containers(spark, tables_dir, now_ms).filter(F.col("user_name").isNotNull())
    per = run.groupBy("user_name").agg(
        F.sum(F.coalesce("memory_mb", F.lit(0))).cast("bigint").alias("used_mb"),
        F.sum(F.coalesce("vcores", F.lit(0))).cast("bigint").alias("used_vcores"))
    tot = _cluster_running_totals(spark, tables_dir, now_ms).first()
    mb, vc = float(tot["mb"] or 0), float(tot["vcores"] or 0)
    mem_share = F.col("used_mb") / F.lit(mb) if mb else F.lit(None).cast("double")
    core_share = F.col("used_vcores") / F.lit(vc) if vc else F.lit(None).cast("double")
    shares = (per.withColumn("mem_share", mem_share).withColumn("core_share", core_share)
              .withColumn("dominant_share", F.greatest("mem_share", "core_share"))
              .withColumn("_other", F.least("mem_share", "core_share")))
    # One row per user: the ranking window runs over a table the size of the user list.
    w = Window.orderBy(F.col("dominant_share").desc(), F.col("_other").desc())
    return shares.withColumn("rank", F.rank().over(w).cast("int")).select(
        "user_name", "used_mb", "used_vcores", "mem_share", "core_share", "dominant_share", "rank")


def queue_report(spark: SparkSession, tables_dir: str, queue: str = "root.eng", recursive: bool = True,
                 now_ms: int = MID_SPAN_MS) -> DataFrame:
    """A queue with its children (or whole subtree), capacities, state and current applications."""
    cfg = _queues(spark, tables_dir)
    depth = F.size(F.split(F.col("queue_path"), r"\.")) - F.lit(len(queue.split(".")))
    under = F.col("queue_path").startswith(queue + ".")
    sel = (F.col("queue_path") == F.lit(queue)) | (under if recursive else (under & (depth == 1)))
    rows = cfg.filter(sel)
    live = (apps(spark, tables_dir)
            .filter((F.col("submit_ms") <= F.lit(now_ms))
                    & (F.col("finish_ms").isNull() | (F.col("finish_ms") > F.lit(now_ms))))
            .groupBy(F.col("queue").alias("queue_path"))
            .agg(F.array_sort(F.collect_list(F.struct(app_number(F.col("app_id")).alias("_n"),
                                                      F.col("app_id")))).alias("_apps")))
    return (rows.join(live, "queue_path", "left")
            .select("queue_path", "capacity_pct", "max_capacity_pct", "state",
                    F.coalesce(F.transform("_apps", lambda s: s["app_id"]),
                               F.array().cast("array<string>")).alias("apps")))


def queue_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per queue and UTC day of submission: outcomes and mean elapsed time of finished apps."""
    a = apps(spark, tables_dir).filter(F.col("queue").isNotNull() & F.col("submit_ms").isNotNull())
    day = F.to_date(F.timestamp_millis(F.col("submit_ms")))
    elapsed = F.when(F.col("start_ms").isNotNull() & F.col("finish_ms").isNotNull(),
                     F.col("finish_ms") - F.col("start_ms"))
    fin = F.col("has_finish")
    return (a.groupBy("queue", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("submitted"),
                 F.count_if(fin & (F.col("final_status") == "SUCCEEDED")).alias("succeeded"),
                 F.count_if(fin & (F.col("final_status") == "FAILED")).alias("failed"),
                 F.count_if(fin & (F.col("final_status") == "KILLED")).alias("killed"),
                 F.avg(elapsed).alias("mean_elapsed_ms")))


def cluster_summary(spark: SparkSession, tables_dir: str, now_ms: int = MID_SPAN_MS) -> DataFrame:
    """One-row cluster summary: application counts, memory totals and node counts by state."""
    root = (queue_app_counts(spark, tables_dir, now_ms, by_user=False)
            .filter((F.col("queue") == "root") & F.col("user_name").isNull())
            .select(*[F.col(c).alias("apps_" + c) for c in COUNT_COLS]))
    rep = C.latest_reports(_heartbeats(spark, tables_dir), now_ms)
    running = F.col("state") == "RUNNING"

    def run_sum(expr):
        return F.coalesce(F.sum(F.when(running, expr)), F.lit(0)).cast("bigint")

    nodes = rep.agg(run_sum(F.col("mem_used_mb")).alias("allocated_mb"),
                    run_sum(F.col("mem_total_mb") - F.col("mem_used_mb")).alias("available_mb"),
                    run_sum(F.col("num_containers")).alias("containers"),
                    *[F.count_if(F.col("state") == s).alias(n) for s, n in
                      zip(C.NODE_STATES, ["active_nodes", "unhealthy_nodes", "lost_nodes",
                                          "decommissioned_nodes", "rebooted_nodes"])])
    # Both sides are single-row aggregates; stack them and fold into one row.
    both = root.unionByName(nodes, allowMissingColumns=True)
    cols = ["apps_" + c for c in COUNT_COLS] + ["allocated_mb", "available_mb"]
    out = both.agg(*[F.max(c).alias(c) for c in cols + ["containers", "active_nodes",
                                                         "unhealthy_nodes", "lost_nodes",
                                                         "decommissioned_nodes", "rebooted_nodes"]])
    return out.select(*["apps_" + c for c in COUNT_COLS], "allocated_mb", "available_mb",
                      (F.col("allocated_mb") + F.col("available_mb")).alias("total_mb"),
                      "containers", "active_nodes", "unhealthy_nodes", "lost_nodes",
                      "decommissioned_nodes", "rebooted_nodes")


# ----------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

_LATEST_SQL = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY ts_ms DESC) AS rn
                 FROM node_heartbeats WHERE ts_ms <= 1772496000000) WHERE rn = 1)
"""

NODE_SEARCH_SQL = "WITH " + _LATEST_SQL + """
SELECT node_id, host, rack, state,
       CASE WHEN state IN ('LOST', 'DECOMMISSIONED', 'REBOOTED') THEN '' ELSE http_address END AS http_address,
       ts_ms AS last_report_ms, mem_used_mb, mem_total_mb - mem_used_mb AS mem_avail_mb, num_containers, health_report
FROM latest
"""

ADMITTED_NODES_SQL = """
SELECT DISTINCT node_id, host, ip FROM node_heartbeats
WHERE NOT (lower(trim(host)) IN ('w000000.grid.example', '10.0.0.2') OR ip IN ('w000000.grid.example', '10.0.0.2'))
"""

HEARTBEAT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT node_id, ts_ms FROM node_heartbeats WHERE ts_ms <= 1772582400000),
n AS (SELECT node_id, ts_ms, lead(ts_ms) OVER (PARTITION BY node_id ORDER BY ts_ms) AS nxt FROM t)
SELECT node_id, ts_ms AS silent_from_ms, nxt AS silent_until_ms, coalesce(nxt, 1772582400000) - ts_ms AS gap_ms
FROM n WHERE coalesce(nxt, 1772582400000) - ts_ms > 600000
"""

NODE_STATE_INTERVALS_SQL = """
WITH t AS (SELECT node_id, ts_ms, any_value(state) AS state FROM node_heartbeats GROUP BY node_id, ts_ms),
f AS (SELECT *, CASE WHEN lag(state) OVER (PARTITION BY node_id ORDER BY ts_ms) IS DISTINCT FROM state
                     THEN 1 ELSE 0 END AS brk FROM t),
g AS (SELECT *, sum(brk) OVER (PARTITION BY node_id ORDER BY ts_ms) AS run FROM f),
r AS (SELECT node_id, run, any_value(state) AS state, min(ts_ms) AS from_ms, count(*) AS reports
      FROM g GROUP BY node_id, run)
SELECT node_id, state, from_ms, lead(from_ms) OVER (PARTITION BY node_id ORDER BY from_ms) AS to_ms, reports FROM r
"""

NODE_USAGE_SQL = "WITH " + CONTAINERS_CTE_SQL + "," + _LATEST_SQL + """,
run AS (SELECT node_id, count(*) AS containers, sum(coalesce(memory_mb, 0)) AS used_mb FROM containers
        WHERE start_ms <= 1772496000000 AND (finish_ms IS NULL OR finish_ms > 1772496000000) GROUP BY node_id)
SELECT l.node_id, coalesce(r.containers, 0) AS containers, coalesce(r.used_mb, 0) AS used_mb,
       l.mem_total_mb - coalesce(r.used_mb, 0) AS available_mb
FROM latest l LEFT JOIN run r ON r.node_id = l.node_id
"""

_PREFIXES = """
list_transform(range(1, len(string_split(queue, '.')) + 1),
               lambda i: array_to_string(string_split(queue, '.')[1:i], '.'))
"""

_COUNTS = """
    count(*) FILTER (WHERE submit_ms <= 1772496000000) AS submitted,
    count(*) FILTER (WHERE submit_ms <= 1772496000000 AND (start_ms IS NULL OR start_ms > 1772496000000)) AS pending,
    count(*) FILTER (WHERE start_ms <= 1772496000000 AND (finish_ms IS NULL OR finish_ms > 1772496000000)) AS running,
    count(*) FILTER (WHERE finish_ms <= 1772496000000 AND final_status = 'SUCCEEDED') AS completed,
    count(*) FILTER (WHERE finish_ms <= 1772496000000 AND final_status = 'FAILED') AS failed,
    count(*) FILTER (WHERE finish_ms <= 1772496000000 AND final_status = 'KILLED') AS killed
"""

QUEUE_APP_COUNTS_SQL = APPS_CTE_SQL + f""",
x AS (SELECT *, unnest({_PREFIXES}) AS q FROM apps WHERE queue IS NOT NULL),
tot AS (SELECT q, {_COUNTS} FROM x GROUP BY q),
usr AS (SELECT q, user_name, {_COUNTS} FROM x WHERE user_name IS NOT NULL GROUP BY q, user_name),
queues AS (SELECT queue_path AS q FROM queue_config UNION SELECT DISTINCT q FROM x)
SELECT queues.q AS queue, NULL::VARCHAR AS user_name, coalesce(submitted, 0) AS submitted,
       coalesce(pending, 0) AS pending, coalesce(running, 0) AS running, coalesce(completed, 0) AS completed,
       coalesce(failed, 0) AS failed, coalesce(killed, 0) AS killed
FROM queues LEFT JOIN tot ON tot.q = queues.q
UNION ALL
SELECT q, user_name, submitted, pending, running, completed, failed, killed FROM usr WHERE submitted > 0
"""

_RUNNING_CONTAINERS = """
rc AS (SELECT c.memory_mb, c.vcores, a.queue, a.user_name FROM containers c JOIN apps a ON a.app_id = c.app_id
       WHERE c.start_ms <= 1772496000000
         AND (c.finish_ms IS NULL OR c.finish_ms > 1772496000000))
"""

QUEUE_RESOURCES_SQL = APPS_CTE_SQL + "," + CONTAINERS_CTE_SQL + "," + _RUNNING_CONTAINERS + f""",
x AS (SELECT *, unnest({_PREFIXES}) AS q FROM rc),
per AS (SELECT q, count(*) AS n, sum(coalesce(memory_mb, 0)) AS mb, sum(coalesce(vcores, 0)) AS vc
        FROM x GROUP BY q),
queues AS (SELECT queue_path AS q FROM queue_config UNION SELECT DISTINCT q FROM x)
SELECT queues.q AS queue, coalesce(n, 0) AS allocated_containers, coalesce(mb, 0) AS allocated_mb,
       coalesce(vc, 0) AS allocated_vcores
FROM queues LEFT JOIN per ON per.q = queues.q
"""

RUNNING_AGE_HISTOGRAM_SQL = APPS_CTE_SQL + f""",
running AS (SELECT *, (1772496000000 - start_ms) / 60000.0 AS age FROM apps
      WHERE queue IS NOT NULL AND start_ms <= 1772496000000
        AND (finish_ms IS NULL OR finish_ms > 1772496000000)),
x AS (SELECT unnest({_PREFIXES}) AS q,
             CASE WHEN age < 60 THEN '0-60' WHEN age < 300 THEN '60-300' WHEN age < 1440 THEN '300-1440'
                  ELSE '1440+' END AS bucket FROM running),
per AS (SELECT q, bucket, count(*) AS apps FROM x GROUP BY ALL),
queues AS (SELECT queue_path AS q FROM queue_config UNION SELECT DISTINCT q FROM x),
grid AS (SELECT q, bucket FROM queues, (VALUES ('0-60'), ('60-300'), ('300-1440'), ('1440+')) b(bucket))
SELECT g.q AS queue, g.bucket, coalesce(per.apps, 0) AS apps
FROM grid g LEFT JOIN per ON per.q = g.q AND per.bucket = g.bucket
"""

QUEUE_UTILIZATION_SQL = APPS_CTE_SQL + "," + CONTAINERS_CTE_SQL + "," + _RUNNING_CONTAINERS + "," + _LATEST_SQL + f""",
x AS (SELECT *, unnest({_PREFIXES}) AS q FROM rc),
used AS (SELECT q, sum(coalesce(memory_mb, 0)) AS mb FROM x GROUP BY q),
cm AS (SELECT coalesce(sum(mem_total_mb), 0)::DOUBLE AS mb FROM latest WHERE state = 'RUNNING'),
anc AS (SELECT c.queue_path, product(a.capacity_pct / 100.0) AS abs_capacity,
               product(a.max_capacity_pct / 100.0) AS abs_max_capacity
        FROM queue_config c JOIN queue_config a
          ON c.queue_path = a.queue_path OR starts_with(c.queue_path, a.queue_path || '.')
        GROUP BY c.queue_path)
SELECT anc.queue_path AS queue, coalesce(used.mb, 0) AS used_mb, abs_capacity, abs_max_capacity,
       CASE WHEN cm.mb = 0 THEN 0.0 ELSE coalesce(used.mb, 0) / cm.mb END AS cluster_share,
       CASE WHEN abs_capacity * cm.mb = 0 THEN 0.0 ELSE coalesce(used.mb, 0) / (abs_capacity * cm.mb) END AS queue_share,
       greatest(0.0, abs_max_capacity * cm.mb - coalesce(used.mb, 0)) AS available_mb
FROM anc CROSS JOIN cm LEFT JOIN used ON used.q = anc.queue_path
"""

DOMINANT_SHARES_SQL = APPS_CTE_SQL + "," + CONTAINERS_CTE_SQL + "," + _RUNNING_CONTAINERS + "," + _LATEST_SQL + """,
tot AS (SELECT sum(mem_total_mb)::DOUBLE AS mb, sum(vcores_total)::DOUBLE AS vc FROM latest WHERE state = 'RUNNING'),
per AS (SELECT user_name, sum(coalesce(memory_mb, 0)) AS used_mb, sum(coalesce(vcores, 0)) AS used_vcores
        FROM rc WHERE user_name IS NOT NULL GROUP BY user_name),
s AS (SELECT per.*, used_mb / tot.mb AS mem_share, used_vcores / tot.vc AS core_share FROM per, tot)
SELECT user_name, used_mb, used_vcores, mem_share, core_share, greatest(mem_share, core_share) AS dominant_share,
       rank() OVER (ORDER BY greatest(mem_share, core_share) DESC, least(mem_share, core_share) DESC) AS rank
FROM s
"""

QUEUE_REPORT_SQL = APPS_CTE_SQL + """,
live AS (SELECT queue, list(app_id ORDER BY TRY_CAST(regexp_extract(app_id, '_([0-9]+)$', 1) AS BIGINT)) AS apps
         FROM apps WHERE submit_ms <= 1772496000000 AND (finish_ms IS NULL OR finish_ms > 1772496000000)
         GROUP BY queue)
SELECT c.queue_path, c.capacity_pct, c.max_capacity_pct, c.state, coalesce(live.apps, []) AS apps
FROM queue_config c LEFT JOIN live ON live.queue = c.queue_path
WHERE c.queue_path = 'root.eng' OR starts_with(c.queue_path, 'root.eng.')
"""

QUEUE_DAILY_REPORT_SQL = APPS_CTE_SQL + """
SELECT queue, CAST(epoch_ms(submit_ms) AS DATE) AS day, count(*) AS submitted,
       count(*) FILTER (WHERE has_finish AND final_status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE has_finish AND final_status = 'FAILED') AS failed,
       count(*) FILTER (WHERE has_finish AND final_status = 'KILLED') AS killed,
       avg(finish_ms - start_ms) AS mean_elapsed_ms
FROM apps WHERE queue IS NOT NULL AND submit_ms IS NOT NULL GROUP BY ALL
"""

CLUSTER_SUMMARY_SQL = APPS_CTE_SQL + "," + _LATEST_SQL + f""",
a AS (SELECT {_COUNTS} FROM apps WHERE queue IS NOT NULL),
n AS (SELECT coalesce(sum(mem_used_mb) FILTER (WHERE state = 'RUNNING'), 0) AS allocated_mb,
             coalesce(sum(mem_total_mb - mem_used_mb) FILTER (WHERE state = 'RUNNING'), 0) AS available_mb,
             coalesce(sum(num_containers) FILTER (WHERE state = 'RUNNING'), 0) AS containers,
             count(*) FILTER (WHERE state = 'RUNNING') AS active_nodes,
             count(*) FILTER (WHERE state = 'UNHEALTHY') AS unhealthy_nodes,
             count(*) FILTER (WHERE state = 'LOST') AS lost_nodes,
             count(*) FILTER (WHERE state = 'DECOMMISSIONED') AS decommissioned_nodes,
             count(*) FILTER (WHERE state = 'REBOOTED') AS rebooted_nodes
      FROM latest)
SELECT submitted AS apps_submitted, pending AS apps_pending, running AS apps_running, completed AS apps_completed,
       failed AS apps_failed, killed AS apps_killed, allocated_mb, available_mb, allocated_mb + available_mb AS total_mb,
       containers, active_nodes, unhealthy_nodes, lost_nodes, decommissioned_nodes, rebooted_nodes
FROM a, n
"""

QUEUE_ALLOCATION_TIMELINE_SQL = APPS_CTE_SQL + "," + CONTAINERS_CTE_SQL + f""",
c AS (SELECT c.*, a.queue FROM containers c JOIN apps a ON a.app_id = c.app_id
      WHERE a.queue IS NOT NULL AND c.start_ms IS NOT NULL),
d AS (SELECT queue, start_ms AS t, 1 AS dn, coalesce(memory_mb, 0) AS dmb, coalesce(vcores, 0) AS dvc FROM c
      UNION ALL
      SELECT queue, finish_ms, -1, -coalesce(memory_mb, 0), -coalesce(vcores, 0) FROM c WHERE finish_ms IS NOT NULL),
x AS (SELECT unnest({_PREFIXES}) AS q, t - (((t % 3600000) + 3600000) % 3600000) AS i, dn, dmb, dvc FROM d),
per AS (SELECT q, i, sum(dn) AS dn, sum(dmb) AS dmb, sum(dvc) AS dvc FROM x GROUP BY q, i),
span AS (SELECT q, min(i) AS lo, max(i) AS hi FROM per GROUP BY q),
grid AS (SELECT q, unnest(range(lo, hi + 1, 3600000)) AS i FROM span),
g AS (SELECT grid.q, grid.i, coalesce(per.dn, 0) AS dn, coalesce(per.dmb, 0) AS dmb, coalesce(per.dvc, 0) AS dvc
      FROM grid LEFT JOIN per ON per.q = grid.q AND per.i = grid.i)
SELECT q AS queue, i AS interval_ms,
       sum(dn) OVER w AS allocated_containers, sum(dmb) OVER w AS allocated_mb, sum(dvc) OVER w AS allocated_vcores
FROM g WINDOW w AS (PARTITION BY q ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RACK_UTILIZATION_SQL = "WITH " + _LATEST_SQL + """
SELECT rack, count(*) AS nodes, count(*) FILTER (WHERE state = 'RUNNING') AS running_nodes,
       coalesce(sum(mem_total_mb) FILTER (WHERE state = 'RUNNING'), 0) AS mem_total_mb,
       coalesce(sum(mem_used_mb) FILTER (WHERE state = 'RUNNING'), 0) AS mem_used_mb,
       coalesce(sum(vcores_total) FILTER (WHERE state = 'RUNNING'), 0) AS vcores_total,
       coalesce(sum(vcores_used) FILTER (WHERE state = 'RUNNING'), 0) AS vcores_used,
       coalesce(sum(num_containers) FILTER (WHERE state = 'RUNNING'), 0) AS containers
FROM latest GROUP BY rack
"""
