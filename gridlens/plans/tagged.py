"""Jobs over daemon metrics records (``tagged_records``)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import metrics as M
from gridlens.operators import tagged as TG
from gridlens.operators.sinks import Filter, Sink, check_sinks, route
from gridlens.sources import read_table

DEFAULT_FLATTEN = {"cluster": ["Queue"], "rpc": ["*"]}


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tagged_records")


def tagged_running_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running value of each record metric: counters add, gauges set and restart the value."""
    return TG.running_values(_tagged(spark, tables_dir))


def tagged_changed_only(spark: SparkSession, tables_dir: str, width_ms: int = 60_000) -> DataFrame:
    """Only metrics a source updated in each interval, with their last value there."""
    return TG.changed_only(_tagged(spark, tables_dir), width_ms).select(
        *TG.SOURCE, "interval_ms", "metric", "value")


def tagged_densify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record filled with all metrics its source has reported so far."""
    return TG.densify(_tagged(spark, tables_dir))


def tagged_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value of every metric per source."""
    return TG.latest(_tagged(spark, tables_dir))


def tagged_drop_series(spark: SparkSession, tables_dir: str,
                       tags: Sequence[tuple[str, str | None]] = (("Context", "cluster"),
                                                                 ("Queue", "root"))) -> DataFrame:
    """Records kept after removing those whose tags contain all the given tags."""
    return TG.drop_series(_tagged(spark, tables_dir), list(tags)).select(
        "record_id", "ts_ms", "context", "record")


def tagged_interval_totals(spark: SparkSession, tables_dir: str, width_ms: int = 60_000) -> DataFrame:
    """Sum of counter increments per source, metric and interval."""
    return TG.interval_totals(_tagged(spark, tables_dir), width_ms).select(
        *TG.SOURCE, "interval_ms", "metric", "total", "n")


def tagged_flatten(spark: SparkSession, tables_dir: str,
                   tags_for_context: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Tagged records as named series samples ``context.record[.tag=value].metric``."""
    chosen = DEFAULT_FLATTEN if tags_for_context is None else tags_for_context
    return M.flatten_tagged(_tagged(spark, tables_dir), dict(chosen)).select(
        "record_id", "metric", "host", "ts_ms", "value")


def tag_filter(spark: SparkSession, tables_dir: str,
               include: Sequence[str] = ("Queue:root.eng*",),
               exclude: Sequence[str] = ("User:svc_*",)) -> DataFrame:
    """Records whose tags pass include and exclude ``name:pattern`` rules."""
    return M.filter_tags(_tagged(spark, tables_dir), list(include), list(exclude)).select(
        "record_id", "ts_ms", "context", "record")


SINKS = (
    Sink("jvm", 10, "jvm", metrics=Filter(include=["Mem.*|Gc(Count|TimeMillis)"])),
    Sink("queues", 60, "cluster", "glob", records=Filter(include=["Queue*"]), tags=Filter(exclude=["User:svc_*"])),
    Sink("slow", 60, metrics=Filter(exclude=[".*(NumOps|AvgTime)"])),
)


def metrics_sink_routing(spark: SparkSession, tables_dir: str, sinks: Sequence[Sink] = SINKS) -> DataFrame:
    """What each configured sink gets of the daemon metrics records."""
    check_sinks(spark, sinks)
    return route(_tagged(spark, tables_dir), sinks)


def deliver(spark: SparkSession, tables_dir: str, out_dir: str, sinks: Sequence[Sink] = SINKS) -> None:
    """Write each sink's records into a folder of its own, ``sink=<name>``, in one pass over the records."""
    metrics_sink_routing(spark, tables_dir, sinks).write.partitionBy("sink").parquet(out_dir)


def metric_lines_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records rendered as plain text metric lines."""
    return TG.metric_line(_tagged(spark, tables_dir))


def metric_lines_import(lines: DataFrame, tagged: DataFrame) -> DataFrame:
    """Parse metric lines back into items, using each source record's tag count.

    Records whose tag or metric names or tag values contain ``', '`` or
    ``'='`` cannot be split back exactly; they are flagged ``bad``.
    """
    def unsafe(c):
        return c.contains(", ") | c.contains("=")

    counts = tagged.select(
        "record_id", F.size("tags").alias("n_tags"),
        (F.exists("tags", lambda t: unsafe(t["name"]) | F.coalesce(unsafe(t["value"]), F.lit(False)))
         | F.exists("metrics", lambda m: unsafe(m["name"]))).alias("bad"))
    parsed = TG.parse_metric_lines(lines, counts.select("record_id", "n_tags"))
    return parsed.join(counts.select("record_id", "bad"), "record_id", "left").select(
        "record_id", "position", "kind", "name", "text_value", "value",
        F.coalesce("bad", F.lit(False)).alias("bad"))


# ----------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables that state what the jobs return.

_ENTRIES_CTE = """
e AS (SELECT hostname, context, record, tags, record_id, ts_ms, pos, m.name AS metric, m.kind AS kind,
             m.value AS value
      FROM (SELECT *, unnest(metrics) AS m, generate_subscripts(metrics, 1) AS pos FROM tagged_records))
"""

TAGGED_LATEST_SQL = "WITH " + _ENTRIES_CTE + """
SELECT hostname, context, record, tags, metric, arg_max(ts_ms, [ts_ms, record_id, pos]) AS ts_ms,
       arg_max(value, [ts_ms, record_id, pos]) AS value
FROM e GROUP BY hostname, context, record, tags, metric
"""

TAGGED_CHANGED_ONLY_SQL = "WITH " + _ENTRIES_CTE + """
SELECT hostname, context, record, tags, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS interval_ms, metric,
       arg_max(value, [ts_ms, record_id, pos]) AS value
FROM e GROUP BY ALL
"""

TAGGED_INTERVAL_TOTALS_SQL = "WITH " + _ENTRIES_CTE + """
SELECT hostname, context, record, tags, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS interval_ms, metric,
       sum(value) AS total, count(*) AS n
FROM e WHERE kind = 'counter' GROUP BY ALL
"""

TAGGED_RUNNING_VALUES_SQL = "WITH " + _ENTRIES_CTE + """,
s AS (SELECT *, sum(CASE WHEN kind = 'gauge' THEN 1 ELSE 0 END) OVER (
        PARTITION BY hostname, context, record, tags, metric ORDER BY ts_ms, record_id, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM e)
SELECT record_id, metric, kind, sum(value) OVER (
        PARTITION BY hostname, context, record, tags, metric, seg ORDER BY ts_ms, record_id, pos
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_value
FROM s
"""

TAGGED_DENSIFY_SQL = "WITH " + _ENTRIES_CTE + """,
firsts AS (SELECT hostname, context, record, tags, metric, min([ts_ms, record_id]) AS f FROM e GROUP BY ALL),
recs AS (SELECT hostname, context, record, tags, record_id, ts_ms FROM tagged_records),
grid AS (SELECT r.record_id, r.ts_ms, r.hostname, r.context, r.record, r.tags, f.metric
         FROM recs r JOIN firsts f ON r.hostname IS NOT DISTINCT FROM f.hostname AND r.context = f.context
           AND r.record = f.record AND r.tags = f.tags AND [r.ts_ms, r.record_id] >= f.f),
own AS (SELECT record_id, metric, arg_max(value, pos) AS v FROM e GROUP BY ALL)
SELECT g.record_id, g.metric, last_value(o.v IGNORE NULLS) OVER (
         PARTITION BY g.hostname, g.context, g.record, g.tags, g.metric ORDER BY g.ts_ms, g.record_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
       o.record_id IS NULL AS carried
FROM grid g LEFT JOIN own o ON o.record_id = g.record_id AND o.metric = g.metric
"""

TAGGED_DROP_SERIES_SQL = """
SELECT record_id, ts_ms, context, record FROM tagged_records
WHERE NOT (len(list_filter(tags, lambda t: t.name = 'Context' AND t.value IS NOT DISTINCT FROM 'cluster')) > 0
       AND len(list_filter(tags, lambda t: t.name = 'Queue' AND t.value IS NOT DISTINCT FROM 'root')) > 0)
"""

TAGGED_FLATTEN_SQL = """
WITH r AS (
  SELECT record_id, hostname, ts_ms,
         context || '.' || record || array_to_string(list_transform(list_filter(tags, lambda t:
           (context = 'rpc' OR (context = 'cluster' AND t.name = 'Queue'))
           AND t.name NOT IN ('Context', 'Hostname') AND t.value IS NOT NULL),
           lambda t: '.' || t.name || '=' || t.value), '') AS prefix,
         unnest(metrics) AS m
  FROM tagged_records)
SELECT record_id, prefix || '.' || m.name AS metric, hostname AS host, ts_ms, m.value AS value FROM r
"""

TAG_FILTER_SQL = """
SELECT record_id, ts_ms, context, record FROM tagged_records
WHERE len(list_filter(tags, lambda t: t.name = 'Queue' AND t.value IS NOT NULL AND t.value GLOB 'root.eng*')) > 0
   OR NOT len(list_filter(tags, lambda t: t.name = 'User' AND t.value IS NOT NULL AND t.value GLOB 'svc_*')) > 0
"""

METRIC_LINES_EXPORT_SQL = """
WITH items AS (
  SELECT record_id, ts_ms, context, record,
         list_transform(tags, lambda t: t.name || '=' || coalesce(t.value, 'null'))
         || list_transform(metrics, lambda m: m.name || '=' || CAST(m.value AS VARCHAR)) AS it
  FROM tagged_records)
SELECT record_id, CAST(ts_ms AS VARCHAR) || ' ' || context || '.' || record
       || CASE WHEN len(it) = 0 THEN '' ELSE ': ' || array_to_string(it, ', ') END AS line
FROM items
"""

METRICS_SINK_ROUTING_SQL = """
WITH r AS (SELECT *, list_bool_or(list_transform(tags, lambda t: t.name = 'User' AND coalesce(starts_with(t.value, 'svc_'), false))) AS svc
           FROM tagged_records)
SELECT 'jvm' AS sink, record_id, ts_ms, list_transform(list_filter(metrics, lambda m: regexp_full_match(m.name, 'Mem.*|Gc(Count|TimeMillis)')),
       lambda m: {'name': m.name, 'value': m.value}) AS metrics
FROM r WHERE ts_ms % 10000 = 0 AND context = 'jvm'
UNION ALL
SELECT 'queues', record_id, ts_ms, list_transform(metrics, lambda m: {'name': m.name, 'value': m.value})
FROM r WHERE ts_ms % 60000 = 0 AND context = 'cluster' AND starts_with(record, 'Queue') AND NOT coalesce(svc, false)
UNION ALL
SELECT 'slow', record_id, ts_ms, list_transform(list_filter(metrics, lambda m: NOT regexp_full_match(m.name, '.*(NumOps|AvgTime)')),
       lambda m: {'name': m.name, 'value': m.value})
FROM r WHERE ts_ms % 60000 = 0
"""
