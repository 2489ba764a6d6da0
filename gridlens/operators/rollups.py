"""Time-series rollups: per-host slice values, cluster slices, minute and hourly tiers.

Cluster slices follow two steps.  First each series gets one value per
half-open slice (the mean of its points, or the halving fold of the
compatibility mode).  Then the per-host values of a slice are combined
across hosts into sum, host count, max and min; raw points never enter the
second step.  Points are deduplicated in the same partitioning as both steps,
so cluster slices take one hash exchange on (cluster series, slice).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import bucket_start
from gridlens.operators.metrics import CLUSTER_SERIES, SERIES, latest_points, normalize_points, points_map
from gridlens.operators.ordered import with_neighbour

SLICE_MS = 15_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DEFAULT_DELAY_MS = 120_000


def sliced_points(samples: DataFrame, width_ms: int = SLICE_MS, origin_ms: int = 0,
                  normalized: bool = False, keep=("value",), hosts_together: bool = False) -> DataFrame:
    """Clean points with their ``slice_ms``, clustered by (series, slice) or (cluster series, slice)."""
    df = samples if normalized else normalize_points(samples)
    df = df.withColumn("slice_ms", bucket_start("ts_ms", width_ms, origin_ms))
    return latest_points(df, cluster_by=["slice_ms"], keep=keep, hosts_together=hosts_together)


def host_slice_values(points: DataFrame, mean: str = "true") -> DataFrame:
    """One value per series per slice from points carrying ``slice_ms``.

    ``mean="true"`` is the plain mean.  ``mean="halving"`` folds the points in
    ascending time: start with the first value, then ``h = (h + v) / 2``.
    """
    keys = SERIES + ["slice_ms"]
    if mean == "true":
        return points.groupBy(*keys).agg(F.avg("value").alias("value"),
                                         F.count(F.lit(1)).alias("n"))
    if mean != "halving":
        raise ValueError(f"unknown mean mode {mean!r}")
    pts = F.array_sort(F.collect_list(F.struct("ts_ms", "value")))
    return (points.groupBy(*keys).agg(pts.alias("_p"))
            .select(*keys,
                    F.aggregate(F.slice("_p", 2, 1 << 30), F.col("_p")[0]["value"],
                                lambda acc, x: (acc + x["value"]) / 2).alias("value"),
                    F.size("_p").cast("bigint").alias("n")))


def cluster_slices(host_values: DataFrame, time_col: str = "slice_ms") -> DataFrame:
    """Combine per-host slice values across hosts: sum, hosts, max, min and mean value."""
    return (host_values.groupBy(*CLUSTER_SERIES, time_col)
            .agg(F.sum("value").alias("sum"), F.count(F.lit(1)).alias("hosts"),
                 F.max("value").alias("max"), F.min("value").alias("min"))
            .withColumn("value", F.col("sum") / F.col("hosts")))


def cluster_slice_rollup(samples: DataFrame, width_ms: int = SLICE_MS, origin_ms: int = 0,
                         mean: str = "true", normalized: bool = False) -> DataFrame:
    """Samples to cluster slices (per-host mean per slice, then across hosts)."""
    pts = sliced_points(samples, width_ms, origin_ms, normalized=normalized, hosts_together=True)
    return cluster_slices(host_slice_values(pts, mean=mean)).select(
        *CLUSTER_SERIES, "slice_ms", "sum", "hosts", "max", "min", "value")


def minute_stats(points: DataFrame, extra_keys=()) -> DataFrame:
    """Per series and minute: avg, max, min and number of points.

    ``points`` are clean points; ``extra_keys`` (for example ``hour_ms``) are
    carried through the grouping so an upstream partitioning on them is reused.
    """
    df = points.withColumn("minute_ms", bucket_start("ts_ms", MINUTE_MS))
    return df.groupBy(*SERIES, *extra_keys, "minute_ms").agg(
        F.avg("value").alias("avg"), F.max("value").alias("max"),
        F.min("value").alias("min"), F.count(F.lit(1)).alias("n"))


def host_hourly(samples: DataFrame, normalized: bool = False) -> DataFrame:
    """Per series and hour: mean of minute means, max, min, point count and minute detail."""
    df = samples if normalized else normalize_points(samples)
    df = df.withColumn("hour_ms", bucket_start("ts_ms", HOUR_MS))
    pts = latest_points(df, cluster_by=["hour_ms"], keep=("value",))
    minutes = minute_stats(pts, extra_keys=["hour_ms"])
    detail = F.struct("minute_ms", "avg", "max", "min", "n")
    return (minutes.groupBy(*SERIES, "hour_ms")
            .agg(F.avg("avg").alias("avg"), F.max("max").alias("max"), F.min("min").alias("min"),
                 F.sum("n").alias("n"), F.array_sort(F.collect_list(detail)).alias("minutes"))
            .select(*SERIES, "hour_ms", "avg", "max", "min", "n", "minutes"))


def cluster_hourly(slices: DataFrame) -> DataFrame:
    """Per cluster series and hour: mean slice value, max of max, min of min, slice values."""
    df = slices.withColumn("hour_ms", bucket_start("slice_ms", HOUR_MS))
    return (df.groupBy(*CLUSTER_SERIES, "hour_ms")
            .agg(F.avg("value").alias("avg"), F.max("max").alias("max"), F.min("min").alias("min"),
                 F.count(F.lit(1)).alias("n"), points_map("slice_ms", "value").alias("points")))


def late_samples(points: DataFrame, width_ms: int = SLICE_MS, origin_ms: int = 0,
                 delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Clean points received after the cycle that should have counted their slice."""
    df = points.withColumn("slice_ms", bucket_start("ts_ms", width_ms, origin_ms))
    close = F.col("slice_ms") + F.lit(width_ms)
    return (df.filter(F.col("ingest_ms") >= close + F.lit(delay_ms))
            .withColumn("lateness_ms", F.col("ingest_ms") - close)
            .select(*SERIES, "ts_ms", "ingest_ms", "seq", "slice_ms", "lateness_ms"))


def affected_slices(late: DataFrame) -> DataFrame:
    """Distinct cluster slice keys touched by late points."""
    return late.select(*CLUSTER_SERIES, "slice_ms").distinct()


def restrict_to(df: DataFrame, keys_df: DataFrame, keys) -> DataFrame:
    """Semi-join on possibly-null keys."""
    cond = [df[k].eqNullSafe(keys_df[k]) for k in keys]
    return df.join(keys_df, cond, "left_semi")


def suppress_small_changes(points: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Drop points within the metric's threshold of the series' previous point.

    The previous point is the immediately preceding one, kept or not; first
    points and metrics without a threshold are always kept.  The thresholds
    are a short list, joined as a literal map rather than a table.
    """
    if not thresholds:
        return points
    tmap = F.create_map(*[x for k, v in thresholds.items() for x in (F.lit(k), F.lit(float(v)))])
    df = with_neighbour(points, SERIES, ["ts_ms"], ["value"], "ts_ms")
    th = F.try_element_at(tmap, F.col("metric"))
    keep = (th.isNull() | F.col("prev_value").isNull()
            | (F.abs(F.col("value") - F.col("prev_value")) >= th))
    return df.filter(keep).drop("prev_value")


BATCH_POINT_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("app_id", T.StringType()), T.StructField("instance_id", T.StringType()),
    T.StructField("first_ts_ms", T.LongType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("value", T.DoubleType()), T.StructField("is_close", T.BooleanType()),
])


def send_batches(points: DataFrame, span_ms: int = 59_000) -> DataFrame:
    """Group each series' points into send batches that close ``span_ms`` after opening.

    A batch opens at a point and closes, inclusive, at the first point at
    least ``span_ms`` later; the next point opens the next batch.  Points
    are hash-partitioned by series and sorted, then each partition is walked
    once with ``mapInPandas``: the only state carried from point to point
    (and across Arrow batches) is the series and the open batch's start, so
    memory stays constant however long a series is, and there is one Python
    call per Arrow batch rather than per series.  Every point leaves tagged
    with its batch start; Spark then builds the batches and drops the ones
    that never closed.
    """
    import numpy as np
    import pandas as pd

    cols = [f.name for f in BATCH_POINT_SCHEMA.fields]
    keys = list(SERIES)

    def walk(batches):
        cur_key, t0 = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            kf = pdf[keys].astype(object).where(pdf[keys].notna(), "\u0000")
            change = (kf != kf.shift()).any(axis=1).to_numpy()
            ts = pdf["ts_ms"].to_numpy(dtype="int64")
            first = np.empty(len(ts), dtype="int64")
            close = np.zeros(len(ts), dtype=bool)
            starts = list(np.flatnonzero(change)) + [len(ts)]
            if starts[0] != 0:
                starts = [0] + starts
            for a, b in zip(starts, starts[1:]):
                key = tuple(kf.iloc[a])
                if key != cur_key:
                    cur_key, t0 = key, None
                i = a
                while i < b:
                    if t0 is None:
                        t0 = int(ts[i])
                    j = a + int(np.searchsorted(ts[a:b], t0 + span_ms, side="left"))
                    j = max(j, i)
                    if j < b:
                        first[i:j + 1] = t0
                        close[j] = True
                        t0 = None
                        i = j + 1
                    else:
                        first[i:b] = t0
                        i = b
            out = pdf.assign(first_ts_ms=first, is_close=close)
            yield out[cols]

    tagged = (points.select(*SERIES, "ts_ms", "value")
              .repartition(*SERIES)
              .sortWithinPartitions(*SERIES, "ts_ms")
              .mapInPandas(walk, BATCH_POINT_SCHEMA))
    return (tagged.groupBy(*SERIES, "first_ts_ms")
            .agg(F.max(F.when(F.col("is_close"), F.col("ts_ms"))).alias("last_ts_ms"),
                 F.count(F.lit(1)).alias("n"), points_map().alias("points"))
            .filter(F.col("last_ts_ms").isNotNull())
            .select(*SERIES, "first_ts_ms", "last_ts_ms", "n", "points"))
