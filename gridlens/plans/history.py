"""Application history jobs: paired records, reports, searches and lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import app_number
from gridlens.operators import history as H
from gridlens.sources import read_table

SPAN_START_MS = 1772409600000  # first moment of the stored two-day span
SPAN_END_MS = 1772582400000    # end of the stored two-day span
DEFAULT_NOW_MS = 1772582400000
APP_STATES = ["NEW", "NEW_SAVING", "SUBMITTED", "ACCEPTED", "RUNNING", "FINISHED", "FAILED", "KILLED"]


def apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.build_apps(read_table(spark, tables_dir, "app_records"))


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.build_attempts(read_table(spark, tables_dir, "attempt_records"))


def containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.build_containers(read_table(spark, tables_dir, "container_records"))


def history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications paired from their start and finish records."""
    return apps(spark, tables_dir).select("app_id", *H.APP_START[:6], *H.APP_FINISH, "tags")


def attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per attempt, pairing its start and finish records."""
    return attempts(spark, tables_dir).select(
        "app_attempt_id", "app_id", "attempt_no", *H.ATTEMPT_START, *H.ATTEMPT_FINISH)


def container_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per container with its attempt and application ids derived from the id."""
    return containers(spark, tables_dir).select(
        "container_id", "app_attempt_id", "app_id", *H.CONTAINER_START, *H.CONTAINER_FINISH)


def container_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container ids split into cluster stamp, application, attempt and sequence."""
    ids = read_table(spark, tables_dir, "container_records").select("container_id").distinct()
    lin = H.container_lineage(F.col("container_id"))
    return ids.select("container_id", *[lin[c].alias(c) for c in
                                        ("cluster_ts", "app_id", "app_attempt_id", "attempt_no",
                                         "container_no")])


def app_reports(spark: SparkSession, tables_dir: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Application reports with the highest-numbered attempt and elapsed time."""
    a = apps(spark, tables_dir)
    cur = (attempts(spark, tables_dir)
           .groupBy("app_id")
           .agg(F.max_by(F.struct("app_attempt_id", "host", "rpc_port", "tracking_url"),
                         F.col("attempt_no")).alias("_c")))
    elapsed = (F.when(F.col("start_ms").isNull(), F.lit(None).cast("bigint"))
               .when(F.col("finish_ms").isNotNull(), F.col("finish_ms") - F.col("start_ms"))
               .otherwise(F.lit(now_ms) - F.col("start_ms")))
    return (a.join(cur, "app_id", "left")
            .select("app_id", "user_name", "queue", "final_status",
                    F.coalesce(F.col("_c.app_attempt_id"), F.lit("N/A")).alias("current_attempt_id"),
                    F.when(F.col("_c").isNull(), F.lit("N/A")).otherwise(F.col("_c.host")).alias("host"),
                    F.when(F.col("_c").isNull(), F.lit(-1)).otherwise(F.col("_c.rpc_port"))
                    .cast("int").alias("rpc_port"),
                    F.col("_c.tracking_url").alias("tracking_url"),
                    elapsed.alias("elapsed_ms")))


def master_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attempt's master container (attempts whose master is unknown are left out)."""
    at = attempts(spark, tables_dir).select("app_attempt_id", "master_container_id")
    c = containers(spark, tables_dir).select("container_id", "node_id", "memory_mb", "start_ms",
                                             "finish_ms", "exit_status")
    return (at.join(c, at["master_container_id"] == c["container_id"], "inner")
            .select("app_attempt_id", "container_id", "node_id", "memory_mb", "start_ms",
                    "finish_ms", "exit_status"))


def container_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container reports with the owning application's user and aggregated-log location."""
    c = containers(spark, tables_dir)
    a = apps(spark, tables_dir).select("app_id", "user_name")
    url = F.when(F.col("node_id").isNotNull() & F.col("user_name").isNotNull(),
                 F.concat(F.lit("/applicationhistory/logs/"), F.col("node_id"), F.lit("/"),
                          F.col("container_id"), F.lit("/"), F.col("container_id"), F.lit("/"),
                          F.col("user_name")))
    return (c.join(a, "app_id", "left")
            .select("container_id", "app_id", "user_name", "node_id", "state", "exit_status",
                    url.alias("log_url")))


def app_search(spark: SparkSession, tables_dir: str,
               states: Sequence[str] | None = ("finished", "FAILED"),
               types: Sequence[str] | None = ("batch", "SPARK"),
               tags: Sequence[str] | None = None, users: Sequence[str] | None = None,
               queues: Sequence[str] | None = None, final_status: Sequence[str] | str | None = None,
               started: tuple[int, int] | None = (SPAN_START_MS, SPAN_END_MS),
               finished: tuple[int, int] | None = None, limit: int = 100) -> DataFrame:
    """Find applications by attributes and closed time ranges, then keep the first ``limit``.

    Results are ordered by the numeric application number.  A non-positive
    limit or a reversed range is an error.
    """
    if limit is None or limit <= 0:
        raise ValueError("limit must be positive")
    for rng in (started, finished):
        if rng is not None and rng[0] is not None and rng[1] is not None and rng[0] > rng[1]:
            raise ValueError("range start is after its end")
    a = apps(spark, tables_dir)
    a = a.withColumn("state", H.effective_state(a))
    return _search(a, states, types, tags, users, queues, final_status, started, finished, limit)


def _search(a: DataFrame, states, types, tags, users, queues, final_status, started, finished,
            limit) -> DataFrame:
    conds = []
    if states:
        conds.append(F.col("state").isin([s.upper() for s in states]))
    if types:
        conds.append(F.lower(F.col("app_type")).isin([t.lower() for t in types]))
    if tags:
        conds.append(F.arrays_overlap(F.transform(F.col("tags"), lambda t: F.lower(t)),
                                      F.array(*[F.lit(t.lower()) for t in tags])))
    if users:
        conds.append(F.col("user_name").isin(list(users)))
    if queues:
        conds.append(F.col("queue").isin(list(queues)))
    if final_status:
        fs = [final_status] if isinstance(final_status, str) else list(final_status)
        conds.append(F.col("final_status").isin(fs))
    for col, rng in (("start_ms", started), ("finish_ms", finished)):
        if rng is None:
            continue
        lo, hi = rng
        if lo is not None:
            conds.append(F.col(col) >= F.lit(lo))
        if hi is not None:
            conds.append(F.col(col) <= F.lit(hi))
    for c in conds:
        a = a.filter(F.coalesce(c, F.lit(False)))
    return (a.orderBy(app_number(F.col("app_id")).asc_nulls_last(), F.col("app_id"))
            .limit(int(limit))
            .select("app_id", "app_type", "state", "final_status", "start_ms", "finish_ms"))


def app_state_counts(spark: SparkSession, tables_dir: str, states: Sequence[str] = tuple(APP_STATES),
                     types: Sequence[str] | None = None) -> DataFrame:
    """Applications per state (and type), listing every requested combination, zeros kept."""
    a = apps(spark, tables_dir)
    a = a.withColumn("_state", H.effective_state(a)).filter(F.col("_state").isNotNull())
    want_states = [s.upper() for s in states]
    if not types:
        counts = a.groupBy(F.col("_state").alias("state")).agg(F.count(F.lit(1)).alias("count"))
        grid = spark.createDataFrame([(s, "*") for s in want_states], "state string, app_type string")
        return (grid.join(counts, "state", "left")
                .select("state", "app_type", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))
    want_types = list(dict.fromkeys(t.lower() for t in types))
    counts = (a.filter(F.col("has_start"))
              .groupBy(F.col("_state").alias("state"), F.lower(F.col("app_type")).alias("app_type"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = spark.createDataFrame([(s, t) for s in want_states for t in want_types],
                                 "state string, app_type string")
    return (grid.join(counts, ["state", "app_type"], "left")
            .select("state", "app_type", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def recent_app_retention(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The n most recently finished applications plus every unfinished one."""
    a = apps(spark, tables_dir).select("app_id", "finish_ms")
    recent = (a.filter(F.col("finish_ms").isNotNull())
              .orderBy(F.col("finish_ms").desc(), app_number(F.col("app_id")).desc(),
                       F.col("app_id").desc())
              .limit(int(n)))
    return recent.unionByName(a.filter(F.col("finish_ms").isNull()))


def app_resource_seconds(spark: SparkSession, tables_dir: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Memory and core seconds used by each application's containers."""
    c = (containers(spark, tables_dir)
         .filter(F.col("start_ms").isNotNull() & F.col("memory_mb").isNotNull())
         .withColumn("_dur", F.coalesce(F.col("finish_ms"), F.lit(now_ms)) - F.col("start_ms")))
    per = c.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("containers"),
        F.sum(F.floor(F.col("memory_mb") * F.col("_dur") / 1000)).cast("bigint").alias("mb_seconds"),
        F.sum(F.floor(F.col("vcores") * F.col("_dur") / 1000)).cast("bigint").alias("vcore_seconds"))
    a = apps(spark, tables_dir).select("app_id", "user_name", "queue")
    return per.join(a, "app_id", "left").select(
        "app_id", "user_name", "queue", "containers", "mb_seconds", "vcore_seconds")


def failed_attempt_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts with their diagnostics and their master container's exit status."""
    at = attempts(spark, tables_dir).filter(F.col("final_status") == "FAILED")
    c = containers(spark, tables_dir).select(
        F.col("container_id").alias("_cid"), F.col("exit_status").alias("master_exit_status"),
        F.col("diagnostics").alias("master_diagnostics"), "node_id")
    return (at.join(c, at["master_container_id"] == c["_cid"], "left")
            .select("app_attempt_id", "app_id", "attempt_no", "diagnostics", "master_container_id",
                    "master_exit_status", "master_diagnostics", "node_id"))


# ----------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

APPS_CTE_SQL = """
WITH r AS (SELECT DISTINCT * FROM app_records),
apps AS (
  SELECT a.app_id, s.name, s.app_type, s.queue, s.user_name, s.submit_ms, s.start_ms, f.finish_ms,
         f.diagnostics, CASE WHEN f.app_id IS NULL THEN 'UNDEFINED' ELSE f.final_status END AS final_status,
         f.state, s.tags, s.app_id IS NOT NULL AS has_start, f.app_id IS NOT NULL AS has_finish
  FROM (SELECT DISTINCT app_id FROM app_records) a
  LEFT JOIN (SELECT * FROM r WHERE record = 'start') s ON s.app_id = a.app_id
  LEFT JOIN (SELECT * FROM r WHERE record = 'finish') f ON f.app_id = a.app_id)
"""

ATTEMPTS_CTE_SQL = """
attempts AS (
  SELECT a.app_attempt_id, coalesce(s.app_id, f.app_id) AS app_id, coalesce(s.attempt_no, f.attempt_no) AS attempt_no,
         s.host, s.rpc_port, s.master_container_id, f.diagnostics, f.tracking_url,
         CASE WHEN f.app_attempt_id IS NULL THEN 'UNDEFINED' ELSE f.final_status END AS final_status, f.state
  FROM (SELECT DISTINCT app_attempt_id FROM attempt_records) a
  LEFT JOIN (SELECT DISTINCT * FROM attempt_records WHERE record = 'start') s ON s.app_attempt_id = a.app_attempt_id
  LEFT JOIN (SELECT DISTINCT * FROM attempt_records WHERE record = 'finish') f ON f.app_attempt_id = a.app_attempt_id)
"""

_LINEAGE = "'^container_([0-9]+)_([0-9]+)_([0-9]+)_([0-9]+)$'"

CONTAINERS_CTE_SQL = f"""
lin AS (
  SELECT container_id,
         CASE WHEN regexp_matches(container_id, {_LINEAGE}) THEN regexp_extract(container_id, {_LINEAGE}, 1) END AS p1,
         CASE WHEN regexp_matches(container_id, {_LINEAGE}) THEN regexp_extract(container_id, {_LINEAGE}, 2) END AS p2,
         CASE WHEN regexp_matches(container_id, {_LINEAGE}) THEN regexp_extract(container_id, {_LINEAGE}, 3) END AS p3,
         CASE WHEN regexp_matches(container_id, {_LINEAGE}) THEN regexp_extract(container_id, {_LINEAGE}, 4) END AS p4
  FROM (SELECT DISTINCT container_id FROM container_records)),
lineage AS (
  SELECT container_id, TRY_CAST(p1 AS BIGINT) AS cluster_ts,
         'application_' || p1 || '_' || CASE WHEN length(p2) >= 4 THEN p2 ELSE lpad(p2, 4, '0') END AS app_id,
         'appattempt_' || p1 || '_' || CASE WHEN length(p2) >= 4 THEN p2 ELSE lpad(p2, 4, '0') END || '_'
           || CASE WHEN length(p3) >= 6 THEN p3 ELSE lpad(p3, 6, '0') END AS app_attempt_id,
         TRY_CAST(p3 AS INTEGER) AS attempt_no, TRY_CAST(p4 AS BIGINT) AS container_no
  FROM lin),
containers AS (
  SELECT l.container_id, l.app_attempt_id, l.app_id, s.memory_mb, s.vcores, s.node_id, s.priority, s.start_ms,
         f.finish_ms, f.diagnostics, f.exit_status, f.state
  FROM lineage l
  LEFT JOIN (SELECT DISTINCT * FROM container_records WHERE record = 'start') s ON s.container_id = l.container_id
  LEFT JOIN (SELECT DISTINCT * FROM container_records WHERE record = 'finish') f ON f.container_id = l.container_id)
"""

HISTORY_BUILD_SQL = APPS_CTE_SQL + """
SELECT app_id, name, app_type, queue, user_name, submit_ms, start_ms, finish_ms, diagnostics, final_status,
       state, tags FROM apps
"""

ATTEMPT_HISTORY_SQL = "WITH " + ATTEMPTS_CTE_SQL + " SELECT * FROM attempts"

CONTAINER_HISTORY_SQL = "WITH " + CONTAINERS_CTE_SQL + " SELECT * FROM containers"

CONTAINER_LINEAGE_SQL = "WITH " + CONTAINERS_CTE_SQL + """
SELECT container_id, cluster_ts, app_id, app_attempt_id, attempt_no, container_no FROM lineage
"""

APP_REPORTS_SQL = APPS_CTE_SQL + "," + ATTEMPTS_CTE_SQL + """,
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY attempt_no DESC) AS rn
                       FROM attempts) WHERE rn = 1)
SELECT a.app_id, a.user_name, a.queue, a.final_status, coalesce(c.app_attempt_id, 'N/A') AS current_attempt_id,
       CASE WHEN c.app_id IS NULL THEN 'N/A' ELSE c.host END AS host,
       CASE WHEN c.app_id IS NULL THEN -1 ELSE c.rpc_port END AS rpc_port, c.tracking_url,
       CASE WHEN a.start_ms IS NULL THEN NULL WHEN a.finish_ms IS NOT NULL THEN a.finish_ms - a.start_ms
            ELSE 1772582400000 - a.start_ms END AS elapsed_ms
FROM apps a LEFT JOIN cur c ON c.app_id = a.app_id
"""

MASTERCONTAINERS_CTE_SQL = "WITH " + ATTEMPTS_CTE_SQL + "," + CONTAINERS_CTE_SQL + """
SELECT a.app_attempt_id, c.container_id, c.node_id, c.memory_mb, c.start_ms, c.finish_ms, c.exit_status
FROM attempts a JOIN containers c ON c.container_id = a.master_container_id
"""

CONTAINER_REPORTS_SQL = APPS_CTE_SQL + "," + CONTAINERS_CTE_SQL + """
SELECT c.container_id, c.app_id, a.user_name, c.node_id, c.state, c.exit_status,
       CASE WHEN c.node_id IS NOT NULL AND a.user_name IS NOT NULL THEN
         '/applicationhistory/logs/' || c.node_id || '/' || c.container_id || '/' || c.container_id || '/'
         || a.user_name END AS log_url
FROM containers c LEFT JOIN apps a ON a.app_id = c.app_id
"""

APP_SEARCH_SQL = APPS_CTE_SQL + """,
e AS (SELECT *, CASE WHEN has_start AND NOT has_finish THEN 'RUNNING' ELSE upper(state) END AS est FROM apps)
SELECT app_id, app_type, est AS state, final_status, start_ms, finish_ms FROM e
WHERE est IN ('FINISHED', 'FAILED') AND lower(app_type) IN ('batch', 'spark')
  AND start_ms BETWEEN 1772409600000 AND 1772582400000
ORDER BY TRY_CAST(regexp_extract(app_id, '_([0-9]+)$', 1) AS BIGINT), app_id LIMIT 100
"""

APP_STATE_COUNTS_SQL = APPS_CTE_SQL + """,
e AS (SELECT *, CASE WHEN has_start AND NOT has_finish THEN 'RUNNING' ELSE upper(state) END AS est FROM apps),
s AS (SELECT * FROM (VALUES ('NEW'), ('NEW_SAVING'), ('SUBMITTED'), ('ACCEPTED'), ('RUNNING'), ('FINISHED'),
                            ('FAILED'), ('KILLED')) t(state))
SELECT s.state, '*' AS app_type, (SELECT count(*) FROM e WHERE e.est = s.state) AS count FROM s
"""

RECENT_APP_RETENTION_SQL = APPS_CTE_SQL + """
(SELECT app_id, finish_ms FROM apps WHERE finish_ms IS NOT NULL
 ORDER BY finish_ms DESC, TRY_CAST(regexp_extract(app_id, '_([0-9]+)$', 1) AS BIGINT) DESC, app_id DESC LIMIT 1000)
UNION ALL
SELECT app_id, finish_ms FROM apps WHERE finish_ms IS NULL
"""

APP_RESOURCE_SECONDS_SQL = APPS_CTE_SQL + "," + CONTAINERS_CTE_SQL + """,
c AS (SELECT app_id, memory_mb, vcores, coalesce(finish_ms, 1772582400000) - start_ms AS d
      FROM containers WHERE start_ms IS NOT NULL AND memory_mb IS NOT NULL)
SELECT c.app_id, any_value(a.user_name) AS user_name, any_value(a.queue) AS queue, count(*) AS containers,
       sum(floor(memory_mb * d / 1000))::BIGINT AS mb_seconds, sum(floor(vcores * d / 1000))::BIGINT AS vcore_seconds
FROM c LEFT JOIN apps a ON a.app_id = c.app_id GROUP BY c.app_id
"""

FAILED_ATTEMPT_DIAGNOSTICS_SQL = "WITH " + ATTEMPTS_CTE_SQL + "," + CONTAINERS_CTE_SQL + """
SELECT a.app_attempt_id, a.app_id, a.attempt_no, a.diagnostics, a.master_container_id,
       c.exit_status AS master_exit_status, c.diagnostics AS master_diagnostics, c.node_id
FROM attempts a LEFT JOIN containers c ON c.container_id = a.master_container_id
WHERE a.final_status = 'FAILED'
"""
