"""Metric jobs over the stored samples table ``metric_points``.

Each function takes a session and the folder holding the stored tables and
returns a lazy DataFrame; parameters default to the values a dashboard or
operator would normally use.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import bucket_start
from gridlens.operators import metrics as M
from gridlens.operators import rollups as R
from gridlens.operators import stats as S
from gridlens.operators.ordered import with_neighbour
from gridlens.sources import read_table

def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_points")


def _clean(spark, tables_dir, cluster_by=None) -> DataFrame:
    return M.clean_points(_points(spark, tables_dir), cluster_by=cluster_by)


# ----------------------------------------------------------------- slices

def cluster_slice_rollup(spark: SparkSession, tables_dir: str, width_ms: int = R.SLICE_MS,
                         origin_ms: int = 0) -> DataFrame:
    """Cluster-wide value of each metric per 15-second slice.

    Per series and slice the host value is the mean of its points; across
    hosts a slice gets sum, host count, max, min and value = sum / hosts.
    """
    return R.cluster_slice_rollup(_points(spark, tables_dir), width_ms, origin_ms)


def cluster_slice_rollup_halving(spark: SparkSession, tables_dir: str, width_ms: int = R.SLICE_MS,
                                 origin_ms: int = 0) -> DataFrame:
    """The slice rollup in compatibility mode: the host value halves toward each newer point."""
    return R.cluster_slice_rollup(_points(spark, tables_dir), width_ms, origin_ms, mean="halving")


def host_slice_values(spark: SparkSession, tables_dir: str, width_ms: int = R.SLICE_MS,
                      origin_ms: int = 0) -> DataFrame:
    """One mean value per series per half-open slice, labelled by slice start."""
    pts = R.sliced_points(_points(spark, tables_dir), width_ms, origin_ms)
    return R.host_slice_values(pts).select(*M.SERIES, "slice_ms", "value", "n")


def minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and minute: avg, max, min and number of points."""
    df = M.normalize_points(_points(spark, tables_dir)).withColumn(
        "minute_ms", bucket_start("ts_ms", R.MINUTE_MS))
    pts = M.latest_points(df, cluster_by=["minute_ms"], keep=("value",))
    return (pts.groupBy(*M.SERIES, "minute_ms")
            .agg(F.avg("value").alias("avg"), F.max("value").alias("max"),
                 F.min("value").alias("min"), F.count(F.lit(1)).alias("n")))


def host_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollup per series: mean of minute means, max, min, count and minute detail."""
    return R.host_hourly(_points(spark, tables_dir))


def cluster_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly cluster rollup built from the 15-second cluster slices."""
    slices = R.cluster_slice_rollup(_points(spark, tables_dir))
    return R.cluster_hourly(slices).select(
        *M.CLUSTER_SERIES, "hour_ms", "avg", "max", "min", "n", "points")


def late_samples(spark: SparkSession, tables_dir: str, width_ms: int = R.SLICE_MS,
                 origin_ms: int = 0, delay_ms: int = R.DEFAULT_DELAY_MS) -> DataFrame:
    """Counted points that arrived after the rollup cycle of their slice had run."""
    return R.late_samples(_clean(spark, tables_dir), width_ms, origin_ms, delay_ms)


def slice_backfill(spark: SparkSession, tables_dir: str, width_ms: int = R.SLICE_MS,
                   origin_ms: int = 0, delay_ms: int = R.DEFAULT_DELAY_MS) -> DataFrame:
    """Slices touched by late points, recomputed from all points (late ones included)."""
    pts = R.sliced_points(_points(spark, tables_dir), width_ms, origin_ms, keep=("value", "ingest_ms"), hosts_together=True)
    close = F.col("slice_ms") + F.lit(width_ms + delay_ms)
    affected = (pts.filter(F.col("ingest_ms") >= close)
                .select(*M.CLUSTER_SERIES, "slice_ms").distinct())
    slices = R.cluster_slices(R.host_slice_values(pts))
    return R.restrict_to(slices, affected, M.CLUSTER_SERIES + ["slice_ms"]).select(
        *M.CLUSTER_SERIES, "slice_ms", "sum", "hosts", "max", "min", "value")


DEFAULT_THRESHOLDS = {"cpu_user": 1.0, "mem_free": 100000.0, "load_one": 0.5}


def small_change_suppression(spark: SparkSession, tables_dir: str,
                             thresholds: Mapping[str, float] | None = None) -> DataFrame:
    """Drop points that differ from the series' previous point by less than a threshold."""
    th = DEFAULT_THRESHOLDS if thresholds is None else thresholds
    pts = _clean(spark, tables_dir).select(*M.SERIES, "ts_ms", "value")
    return R.suppress_small_changes(pts, th)


def sender_buffer_batches(spark: SparkSession, tables_dir: str, span_ms: int = 59_000) -> DataFrame:
    """Send batches per series: a batch closes at the first point 59 s after its first."""
    return R.send_batches(_clean(spark, tables_dir), span_ms).select(
        *M.SERIES, "first_ts_ms", "last_ts_ms", "n", "points")


# ----------------------------------------------------------------- reads

def series_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per series: point map, first point time and earliest receive time."""
    pts = M.latest_points(M.normalize_points(_points(spark, tables_dir)), keep=("value",),
                          first_ingest=True)
    return M.merge_series(pts).select(*M.SERIES, "start_ms", "ingest_ms", "n", "points")


def host_metric_read(spark: SparkSession, tables_dir: str,
                     names: Sequence[str] | None = ("cpu_user", "mem_free"),
                     host: str | None = "gw00.grid.example", app_id: str | None = None,
                     instance_id: str | None = None, start_ms: int | None = None,
                     end_ms: int | None = None, limit: int = 5760) -> DataFrame:
    """Raw metric read: filter, keep the first ``limit`` stored rows, merge per series."""
    return host_series_read(M.normalize_points(_points(spark, tables_dir)), names, host, app_id, instance_id,
                            start_ms, end_ms, limit)


def host_series_read(samples: DataFrame, names: Sequence[str] | None, host: str | None, app_id: str | None,
                     instance_id: str | None, start_ms: int | None, end_ms: int | None, limit: int) -> DataFrame:
    """``host_metric_read`` over normalized samples."""
    rows = M.select_metrics(samples, names, host, app_id, instance_id, start_ms, end_ms)
    order = [F.col("metric").asc_nulls_first(), F.col("ts_ms").asc_nulls_first(),
             F.col("host").asc_nulls_first(), F.col("app_id").asc_nulls_first(),
             F.col("instance_id").asc_nulls_first(), F.col("seq").asc_nulls_first()]
    kept = M.limit_rows(rows, limit, order)
    winners = kept.groupBy(*M.SERIES, "ts_ms").agg(
        F.max_by("value", "seq").alias("value"), F.min("ingest_ms").alias("ingest_ms"))
    return (winners.groupBy(*M.SERIES)
            .agg(F.min("ts_ms").alias("start_ms"), F.min("ingest_ms").alias("ingest_ms"),
                 M.points_map().alias("points")))


def _slice_time_bounds(start_ms, end_ms, width_ms=R.SLICE_MS, origin_ms=0):
    """Sample-time bounds equivalent to slice_ms in [start, end), for scan pushdown."""
    from gridlens.functions import SECONDS_LIMIT

    def norm(t):
        return t * 1000 if t < SECONDS_LIMIT else t

    def ceil_slice(t):
        return t + ((origin_ms - t) % width_ms)

    lo = ceil_slice(norm(start_ms)) if start_ms is not None else None
    hi = ceil_slice(norm(end_ms)) if end_ms is not None else None
    return lo, hi


def cluster_metric_read(spark: SparkSession, tables_dir: str,
                        names: Sequence[str] | None = ("cpu_user", "load_one"),
                        app_id: str | None = None, instance_id: str | None = None,
                        start_ms: int | None = None, end_ms: int | None = None,
                        limit: int = 5760) -> DataFrame:
    """Cluster metric read from the slices, merged per cluster series into a point map."""
    pts = M.normalize_points(_points(spark, tables_dir))
    lo, hi = _slice_time_bounds(start_ms, end_ms)
    if lo is not None:
        pts = pts.filter(F.col("ts_ms") >= lo)
    if hi is not None:
        pts = pts.filter(F.col("ts_ms") < hi)
    pts = M.select_metrics(pts, names, None, app_id, instance_id, require_predicate=False)
    return cluster_series_read(R.cluster_slice_rollup(pts, normalized=True), names, app_id, instance_id,
                               start_ms, end_ms, limit)


def cluster_series_read(slices: DataFrame, names: Sequence[str] | None, app_id: str | None, instance_id: str | None,
                        start_ms: int | None, end_ms: int | None, limit: int) -> DataFrame:
    """``cluster_metric_read`` over cluster slices."""
    slices = M.select_metrics(slices, names, None, app_id, instance_id, start_ms, end_ms,
                              time_col="slice_ms")
    order = [F.col("metric").asc_nulls_first(), F.col("slice_ms").asc_nulls_first(),
             F.col("app_id").asc_nulls_first(), F.col("instance_id").asc_nulls_first()]
    kept = M.limit_rows(slices, limit, order)
    return (kept.groupBy(*M.CLUSTER_SERIES)
            .agg(F.min("slice_ms").alias("start_ms"), M.points_map("slice_ms", "value").alias("points"))
            .select("metric", F.lit(None).cast("string").alias("host"), "app_id", "instance_id",
                    "start_ms", "points"))


def metric_read_routed(spark: SparkSession, tables_dir: str,
                       names: Sequence[str] | None = ("cpu_user",), host: str | None = None,
                       app_id: str | None = None, instance_id: str | None = None,
                       start_ms: int | None = None, end_ms: int | None = None,
                       limit: int = 5760) -> DataFrame:
    """Metric read entry point: cluster slices without a host, raw samples with one."""
    if host is None or host == "":
        out = cluster_metric_read(spark, tables_dir, names, app_id, instance_id, start_ms, end_ms,
                                  limit)
        return out.select("metric", "host", "app_id", "instance_id", "start_ms",
                          F.lit(None).cast("bigint").alias("ingest_ms"), "points")
    return host_metric_read(spark, tables_dir, names, host, app_id, instance_id, start_ms, end_ms,
                            limit).select("metric", "host", "app_id", "instance_id", "start_ms",
                                          "ingest_ms", "points")


def single_metric_read(spark: SparkSession, tables_dir: str, name: str = "cpu_user",
                       host: str | None = "", app_id: str | None = None,
                       instance_id: str | None = None, start_ms: int | None = None,
                       end_ms: int | None = None) -> DataFrame:
    """One metric raw: every matching series folds into one map labelled with the first."""
    rows = M.select_metrics(M.normalize_points(_points(spark, tables_dir)), [name], host, app_id,
                            instance_id, start_ms, end_ms)
    label = F.min(F.struct(F.col("host"), F.col("app_id"), F.col("instance_id")))
    per_ts = (rows.groupBy("metric", "ts_ms")
              .agg(F.max_by("value", "seq").alias("value"), label.alias("_label")))
    return (per_ts.groupBy("metric")
            .agg(F.min("_label").alias("_label"), F.min("ts_ms").alias("start_ms"),
                 M.points_map().alias("points"))
            .select("metric", F.col("_label.host").alias("host"),
                    F.col("_label.app_id").alias("app_id"),
                    F.col("_label.instance_id").alias("instance_id"), "start_ms", "points"))


def series_gaps(spark: SparkSession, tables_dir: str, gap_ms: int = 300_000) -> DataFrame:
    """Collection gaps: consecutive points of a series more than ``gap_ms`` apart.

    One row per gap with the last point before it and the first after it.
    The next-point lookup is bucketed by day, so a long series is not
    sorted in one task.
    """
    pts = M.latest_points(M.normalize_points(_points(spark, tables_dir)), keep=("value",))
    nxt = with_neighbour(pts.select(*M.SERIES, "ts_ms"), M.SERIES, ["ts_ms"], ["ts_ms"], "ts_ms",
                         direction="next")
    return (nxt.filter(F.col("next_ts_ms") - F.col("ts_ms") > F.lit(gap_ms))
            .select(*M.SERIES, F.col("ts_ms").alias("gap_from_ms"), F.col("next_ts_ms").alias("gap_until_ms"),
                    (F.col("next_ts_ms") - F.col("ts_ms")).alias("gap_ms")))


# ----------------------------------------------------------------- filters

def metric_name_filter(spark: SparkSession, tables_dir: str,
                       include: Sequence[str] = ("cpu_*", "jvm.*"),
                       exclude: Sequence[str] = ("cpu_idle", "jvm.JvmMetrics.Gc*")) -> DataFrame:
    """Stored rows whose (untrimmed) metric name passes the include/exclude globs."""
    return M.filter_names(_points(spark, tables_dir), "metric", list(include), list(exclude))


# ----------------------------------------------------------------- statistics

def series_sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: count, mean, sample variance, stddev, min and max of point values."""
    pts = M.latest_points(M.normalize_points(_points(spark, tables_dir)), keep=("value",))
    return S.sample_stats(pts, M.SERIES)


def interval_stats(spark: SparkSession, tables_dir: str, width_ms: int = 3_600_000) -> DataFrame:
    """Per series and interval statistics with running totals; idle intervals repeat."""
    df = M.normalize_points(_points(spark, tables_dir)).withColumn(
        "interval_ms", bucket_start("ts_ms", width_ms))
    pts = M.latest_points(df, cluster_by=["interval_ms"], keep=("value",))
    return S.interval_stats(pts, M.SERIES, width_ms).select(
        *M.SERIES, "interval_ms", "n", "mean", "stddev", "min", "max", "total_n", "all_min", "all_max")


def _quantile_points(spark, tables_dir, width_ms):
    df = M.normalize_points(_points(spark, tables_dir)).withColumn(
        "interval_ms", bucket_start("ts_ms", width_ms))
    return M.latest_points(df, cluster_by=["interval_ms"], keep=("value",))


def interval_quantiles_exact(spark: SparkSession, tables_dir: str,
                             width_ms: int = 3_600_000) -> DataFrame:
    """Exact p50..p99 per metric and interval over all hosts' points; empty intervals zero."""
    return S.interval_quantiles(_quantile_points(spark, tables_dir, width_ms), ["metric"],
                                "interval_ms", width_ms, exact=True)


def interval_quantiles_approx(spark: SparkSession, tables_dir: str,
                              width_ms: int = 3_600_000) -> DataFrame:
    """One-pass approximate p50..p99 per metric and interval within the allowed rank errors."""
    return S.interval_quantiles(_quantile_points(spark, tables_dir, width_ms), ["metric"],
                                "interval_ms", width_ms, exact=False)


def rack_metric_rollup(spark: SparkSession, tables_dir: str, metric: str = "cpu_user") -> DataFrame:
    """Hourly per-rack average of one host metric; unknown hosts go to the default rack."""
    from gridlens.operators.cluster import host_racks, with_rack

    pts = _clean(spark, tables_dir).filter(F.col("metric") == F.lit(metric))
    racks = host_racks(read_table(spark, tables_dir, "node_heartbeats"))
    df = with_rack(pts, racks).withColumn("hour_ms", bucket_start("ts_ms", R.HOUR_MS))
    return df.groupBy("rack", "hour_ms").agg(
        F.avg("value").alias("avg"), F.countDistinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("n"))


# ----------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views by table name)
# that state what the jobs above return; the test suite compares the two.

_POINTS_SQL = """
WITH norm AS (
  SELECT trim(metric) AS metric, host, lower(app_id) AS app_id, nullif(instance_id, '') AS instance_id,
         ts_ms, value, ingest_ms, seq
  FROM metric_points),
pts AS (
  SELECT metric, host, app_id, instance_id, ts_ms, arg_max(value, seq) AS value,
         arg_max(ingest_ms, seq) AS ingest_ms, max(seq) AS seq
  FROM norm GROUP BY metric, host, app_id, instance_id, ts_ms)
"""

CLUSTER_SLICE_ROLLUP_SQL = _POINTS_SQL + """,
hv AS (
  SELECT metric, host, app_id, instance_id,
         ts_ms - (((ts_ms % 15000) + 15000) % 15000) AS slice_ms, avg(value) AS value
  FROM pts GROUP BY ALL)
SELECT metric, app_id, instance_id, slice_ms, sum(value) AS sum, count(*) AS hosts,
       max(value) AS max, min(value) AS min, sum(value) / count(*) AS value
FROM hv GROUP BY metric, app_id, instance_id, slice_ms
"""

CLUSTER_SLICE_ROLLUP_HALVING_SQL = _POINTS_SQL + """,
hv AS (
  SELECT metric, host, app_id, instance_id,
         ts_ms - (((ts_ms % 15000) + 15000) % 15000) AS slice_ms,
         list_reduce(list(value ORDER BY ts_ms), lambda acc, x: (acc + x) / 2) AS value
  FROM pts GROUP BY ALL)
SELECT metric, app_id, instance_id, slice_ms, sum(value) AS sum, count(*) AS hosts,
       max(value) AS max, min(value) AS min, sum(value) / count(*) AS value
FROM hv GROUP BY metric, app_id, instance_id, slice_ms
"""

HOST_SLICE_VALUES_SQL = _POINTS_SQL + """
SELECT metric, host, app_id, instance_id, ts_ms - (((ts_ms % 15000) + 15000) % 15000) AS slice_ms,
       avg(value) AS value, count(*) AS n
FROM pts GROUP BY ALL
"""

MINUTE_STATS_SQL = _POINTS_SQL + """
SELECT metric, host, app_id, instance_id, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS minute_ms,
       avg(value) AS avg, max(value) AS max, min(value) AS min, count(*) AS n
FROM pts GROUP BY ALL
"""

HOST_HOURLY_ROLLUP_SQL = _POINTS_SQL + """,
m AS (
  SELECT metric, host, app_id, instance_id, ts_ms - (((ts_ms % 60000) + 60000) % 60000) AS minute_ms,
         avg(value) AS avg, max(value) AS max, min(value) AS min, count(*) AS n
  FROM pts GROUP BY ALL)
SELECT metric, host, app_id, instance_id,
       minute_ms - (((minute_ms % 3600000) + 3600000) % 3600000) AS hour_ms,
       avg(avg) AS avg, max(max) AS max, min(min) AS min, sum(n) AS n,
       list({'minute_ms': minute_ms, 'avg': avg, 'max': max, 'min': min, 'n': n} ORDER BY minute_ms) AS minutes
FROM m GROUP BY metric, host, app_id, instance_id, hour_ms
"""

CLUSTER_HOURLY_ROLLUP_SQL = _POINTS_SQL + """,
hv AS (
  SELECT metric, host, app_id, instance_id,
         ts_ms - (((ts_ms % 15000) + 15000) % 15000) AS slice_ms, avg(value) AS value
  FROM pts GROUP BY ALL),
sl AS (
  SELECT metric, app_id, instance_id, slice_ms, sum(value) / count(*) AS value,
         max(value) AS max, min(value) AS min
  FROM hv GROUP BY ALL)
SELECT metric, app_id, instance_id, slice_ms - (((slice_ms % 3600000) + 3600000) % 3600000) AS hour_ms,
       avg(value) AS avg, max(max) AS max, min(min) AS min, count(*) AS n,
       map(list(slice_ms ORDER BY slice_ms), list(value ORDER BY slice_ms)) AS points
FROM sl GROUP BY metric, app_id, instance_id, hour_ms
"""

LATE_SAMPLES_SQL = _POINTS_SQL + """,
s AS (SELECT *, ts_ms - (((ts_ms % 15000) + 15000) % 15000) AS slice_ms FROM pts)
SELECT metric, host, app_id, instance_id, ts_ms, ingest_ms, seq, slice_ms,
       ingest_ms - (slice_ms + 15000) AS lateness_ms
FROM s WHERE ingest_ms >= slice_ms + 15000 + 120000
"""

SLICE_BACKFILL_SQL = """
SELECT r.* FROM (""" + CLUSTER_SLICE_ROLLUP_SQL + """) r
WHERE EXISTS (SELECT 1 FROM (""" + LATE_SAMPLES_SQL + """) l
              WHERE l.metric = r.metric AND l.app_id = r.app_id
                AND l.instance_id IS NOT DISTINCT FROM r.instance_id AND l.slice_ms = r.slice_ms)
"""

SMALL_CHANGE_SUPPRESSION_SQL = _POINTS_SQL + """,
th AS (SELECT * FROM (VALUES ('cpu_user', 1.0), ('mem_free', 100000.0), ('load_one', 0.5)) t(metric, threshold)),
w AS (
  SELECT p.*, lag(value) OVER (PARTITION BY metric, host, app_id, instance_id ORDER BY ts_ms) AS prev
  FROM pts p)
SELECT w.metric, host, app_id, instance_id, ts_ms, value
FROM w LEFT JOIN th ON th.metric = w.metric
WHERE th.threshold IS NULL OR prev IS NULL OR abs(value - prev) >= th.threshold
"""

SERIES_MERGE_SQL = _POINTS_SQL + """,
first_ingest AS (SELECT metric, host, app_id, instance_id, min(ingest_ms) AS ingest_ms FROM norm GROUP BY ALL)
SELECT p.metric, p.host, p.app_id, p.instance_id, min(ts_ms) AS start_ms, any_value(f.ingest_ms) AS ingest_ms,
       count(*) AS n, map(list(ts_ms ORDER BY ts_ms), list(value ORDER BY ts_ms)) AS points
FROM pts p JOIN first_ingest f ON f.metric = p.metric AND f.host = p.host AND f.app_id = p.app_id
  AND f.instance_id IS NOT DISTINCT FROM p.instance_id
GROUP BY p.metric, p.host, p.app_id, p.instance_id
"""

SERIES_SAMPLE_STATS_SQL = _POINTS_SQL + """
SELECT metric, host, app_id, instance_id, count(*) AS n, avg(value) AS mean,
       coalesce(var_samp(value), 0) AS variance, sqrt(coalesce(var_samp(value), 0)) AS stddev,
       min(value) AS min, max(value) AS max
FROM pts GROUP BY ALL
"""

INTERVAL_STATS_SQL = _POINTS_SQL + """,
per AS (
  SELECT metric, host, app_id, instance_id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS interval_ms,
         count(*) AS n, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS stddev,
         min(value) AS min, max(value) AS max
  FROM pts GROUP BY ALL),
grid AS (
  SELECT metric, host, app_id, instance_id, unnest(range(lo, hi + 1, 3600000)) AS interval_ms
  FROM (SELECT metric, host, app_id, instance_id, min(interval_ms) AS lo, max(interval_ms) AS hi
        FROM per GROUP BY metric, host, app_id, instance_id)),
full_ AS (
  SELECT g.metric, g.host, g.app_id, g.instance_id, g.interval_ms, coalesce(p.n, 0) AS n,
         p.mean, p.stddev, p.min, p.max
  FROM grid g LEFT JOIN per p ON p.metric = g.metric AND p.host = g.host AND p.app_id = g.app_id
    AND p.instance_id IS NOT DISTINCT FROM g.instance_id AND p.interval_ms = g.interval_ms)
SELECT metric, host, app_id, instance_id, interval_ms, n,
  last_value(mean IGNORE NULLS) OVER w AS mean, last_value(stddev IGNORE NULLS) OVER w AS stddev,
  last_value(min IGNORE NULLS) OVER w AS min, last_value(max IGNORE NULLS) OVER w AS max,
  sum(n) OVER w AS total_n, min(min) OVER w AS all_min, max(max) OVER w AS all_max
FROM full_
WINDOW w AS (PARTITION BY metric, host, app_id, instance_id ORDER BY interval_ms
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

INTERVAL_QUANTILES_EXACT_SQL = _POINTS_SQL + """,
per AS (
  SELECT metric, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS interval_ms,
         count(*) AS n, list_sort(list(value)) AS v
  FROM pts GROUP BY ALL),
grid AS (
  SELECT metric, unnest(range(lo, hi + 1, 3600000)) AS interval_ms
  FROM (SELECT metric, min(interval_ms) AS lo, max(interval_ms) AS hi FROM per GROUP BY metric))
SELECT g.metric, g.interval_ms, coalesce(p.n, 0) AS n,
  coalesce(p.v[ceil(0.5 * p.n)::BIGINT], 0) AS p50, coalesce(p.v[ceil(0.75 * p.n)::BIGINT], 0) AS p75,
  coalesce(p.v[ceil(0.9 * p.n)::BIGINT], 0) AS p90, coalesce(p.v[ceil(0.95 * p.n)::BIGINT], 0) AS p95,
  coalesce(p.v[ceil(0.99 * p.n)::BIGINT], 0) AS p99
FROM grid g LEFT JOIN per p ON p.metric = g.metric AND p.interval_ms = g.interval_ms
"""

_NORM_SQL = """
WITH norm AS (
  SELECT trim(metric) AS metric, host, lower(app_id) AS app_id, nullif(instance_id, '') AS instance_id,
         ts_ms, value, ingest_ms, seq
  FROM metric_points)
"""

HOST_METRIC_READ_SQL = _NORM_SQL + """,
kept AS (
  SELECT * FROM norm WHERE metric IN ('cpu_user', 'mem_free') AND host = 'gw00.grid.example'
  ORDER BY metric, ts_ms, host, app_id, instance_id NULLS FIRST, seq LIMIT 5760),
w AS (SELECT metric, host, app_id, instance_id, ts_ms, arg_max(value, seq) AS value, min(ingest_ms) AS ingest_ms
      FROM kept GROUP BY ALL)
SELECT metric, host, app_id, instance_id, min(ts_ms) AS start_ms, min(ingest_ms) AS ingest_ms,
       map(list(ts_ms ORDER BY ts_ms), list(value ORDER BY ts_ms)) AS points
FROM w GROUP BY metric, host, app_id, instance_id
"""

CLUSTER_METRIC_READ_SQL = """
WITH sl AS (""" + CLUSTER_SLICE_ROLLUP_SQL + """),
kept AS (SELECT * FROM sl WHERE metric IN ('cpu_user', 'load_one')
         ORDER BY metric, slice_ms, app_id, instance_id NULLS FIRST LIMIT 5760)
SELECT metric, NULL::VARCHAR AS host, app_id, instance_id, min(slice_ms) AS start_ms,
       map(list(slice_ms ORDER BY slice_ms), list(value ORDER BY slice_ms)) AS points
FROM kept GROUP BY metric, app_id, instance_id
"""

METRIC_READ_ROUTED_SQL = """
WITH sl AS (""" + CLUSTER_SLICE_ROLLUP_SQL + """),
kept AS (SELECT * FROM sl WHERE metric IN ('cpu_user')
         ORDER BY metric, slice_ms, app_id, instance_id NULLS FIRST LIMIT 5760)
SELECT metric, NULL::VARCHAR AS host, app_id, instance_id, min(slice_ms) AS start_ms, NULL::BIGINT AS ingest_ms,
       map(list(slice_ms ORDER BY slice_ms), list(value ORDER BY slice_ms)) AS points
FROM kept GROUP BY metric, app_id, instance_id
"""

SINGLE_METRIC_READ_SQL = _NORM_SQL + """,
rows_ AS (SELECT * FROM norm WHERE metric = 'cpu_user'),
lab AS (SELECT host, app_id, instance_id FROM rows_ ORDER BY host NULLS FIRST, app_id NULLS FIRST,
        instance_id NULLS FIRST LIMIT 1),
per AS (SELECT ts_ms, arg_max(value, seq) AS value FROM rows_ GROUP BY ts_ms)
SELECT 'cpu_user' AS metric, (SELECT host FROM lab) AS host, (SELECT app_id FROM lab) AS app_id,
       (SELECT instance_id FROM lab) AS instance_id, min(ts_ms) AS start_ms,
       map(list(ts_ms ORDER BY ts_ms), list(value ORDER BY ts_ms)) AS points
FROM per HAVING count(*) > 0
"""

METRIC_NAME_FILTER_SQL = """
SELECT * FROM metric_points
WHERE (metric GLOB 'cpu_*' OR metric GLOB 'jvm.*')
   OR NOT (metric GLOB 'cpu_idle' OR metric GLOB 'jvm.JvmMetrics.Gc*')
"""

RACK_METRIC_ROLLUP_SQL = _POINTS_SQL + """,
racks AS (SELECT host, arg_max(rack, ts_ms) AS rack FROM node_heartbeats GROUP BY host)
SELECT coalesce(r.rack, '/default-rack') AS rack, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS hour_ms,
       avg(value) AS avg, count(DISTINCT p.host) AS hosts, count(*) AS n
FROM pts p LEFT JOIN racks r ON r.host = p.host
WHERE p.metric = 'cpu_user'
GROUP BY ALL
"""

SERIES_GAPS_SQL = _POINTS_SQL + """,
n AS (SELECT metric, host, app_id, instance_id, ts_ms,
             lead(ts_ms) OVER (PARTITION BY metric, host, app_id, instance_id ORDER BY ts_ms) AS nxt FROM pts)
SELECT metric, host, app_id, instance_id, ts_ms AS gap_from_ms, nxt AS gap_until_ms, nxt - ts_ms AS gap_ms
FROM n WHERE nxt - ts_ms > 300000
"""
