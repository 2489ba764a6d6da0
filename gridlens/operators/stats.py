"""Sample statistics, interval statistics and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.75, 0.9, 0.95, 0.99)
QUANTILE_NAMES = ("p50", "p75", "p90", "p95", "p99")
# Allowed rank error of each reported quantile, as a share of the count.
QUANTILE_ERRORS = (0.05, 0.025, 0.01, 0.005, 0.001)


def sample_stats(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean, sample variance (0 for one sample), stddev, min and max per key."""
    v = F.col(value)
    var = F.coalesce(F.var_samp(v), F.lit(0.0))
    return (df.groupBy(*keys)
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), var.alias("variance"),
                 F.min(v).alias("min"), F.max(v).alias("max"))
            .withColumn("stddev", F.sqrt("variance"))
            .select(*keys, "n", "mean", "variance", "stddev", "min", "max"))


def interval_stats(points: DataFrame, keys: Sequence[str], width_ms: int,
                   bucket_col: str = "interval_ms") -> DataFrame:
    """Per key and interval: count, mean, stddev, min, max and running totals.

    Every interval between a key's first and last interval gets a row; an idle
    one has n = 0 and repeats the previous mean, stddev, min and max.
    ``points`` must carry ``bucket_col``.  One window over the per-interval
    aggregate (a row per key and active interval) gives the running totals
    and the next active interval; the idle intervals in between are exploded
    from the row before them, so no grid has to be joined back.
    """
    v = F.col("value")
    per = (points.groupBy(*keys, bucket_col)
           .agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                F.coalesce(F.stddev_samp(v), F.lit(0.0)).alias("stddev"),
                F.min(v).alias("min"), F.max(v).alias("max")))
    w = Window.partitionBy(*keys).orderBy(bucket_col)
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    per = (per.withColumn("total_n", F.sum("n").over(running))
           .withColumn("all_min", F.min("min").over(running))
           .withColumn("all_max", F.max("max").over(running))
           .withColumn("_next", F.lead(bucket_col).over(w)))
    step = F.lit(width_ms).cast("bigint")
    idle = (per.filter(F.col("_next") > F.col(bucket_col) + step)
            .withColumn(bucket_col, F.explode(F.sequence(F.col(bucket_col) + step, F.col("_next") - step, step)))
            .withColumn("n", F.lit(0).cast("bigint")))
    return per.unionByName(idle).drop("_next")


def interval_quantiles(points: DataFrame, keys: Sequence[str], bucket_col: str, width_ms: int,
                       exact: bool = True, accuracy: int = 5000, exact_below: int = 2000) -> DataFrame:
    """p50, p75, p90, p95 and p99 per key and interval; empty intervals report zeros.

    Exact mode is the value at 1-based position ceil(q * n).

    Approximate mode must land within a rank error of ``e * n`` of ``q * n``
    (0.1 % for p99).  A one-pass ``percentile_approx`` sketch (a partial
    aggregate, so hot groups stay spread) meets that once a group holds
    ``exact_below`` points or more.  Smaller groups, where one rank is more
    than the allowed error, take the exact value at the nearest rank instead;
    those groups are bounded in size, so their ranking window is small.
    """
    v = F.col("value")
    group = [*keys, bucket_col]
    if exact:
        qs = [F.expr(f"percentile_disc({q}) within group (order by value)") for q in QUANTILES]
        per = points.groupBy(*group).agg(
            F.count(v).alias("n"), *[q.alias(name) for q, name in zip(qs, QUANTILE_NAMES)])
    else:
        arr = F.percentile_approx(v, list(QUANTILES), accuracy)
        per = points.groupBy(*group).agg(F.count(v).alias("n"), arr.alias("_a"))
        per = per.select(*group, "n", *[F.col("_a")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)])
        small = per.filter(F.col("n") < exact_below).select(*group, "n")
        ranked = (points.join(small, group, "inner")
                  .withColumn("_r", F.row_number().over(Window.partitionBy(*group).orderBy("value"))))
        near = [F.greatest(F.lit(1), F.least(F.col("n"), F.floor(F.lit(q) * F.col("n") + F.lit(0.5))))
                for q in QUANTILES]
        exact_small = ranked.groupBy(*group).agg(
            *[F.max(F.when(F.col("_r") == r, v)).alias("_x_" + name) for r, name in zip(near, QUANTILE_NAMES)])
        per = per.join(exact_small, group, "left").select(
            *group, "n", *[F.coalesce("_x_" + name, name).alias(name) for name in QUANTILE_NAMES])
    # Empty intervals between a key's active ones report zeros.
    step = F.lit(width_ms).cast("bigint")
    nxt = F.lead(bucket_col).over(Window.partitionBy(*keys).orderBy(bucket_col))
    per = per.withColumn("_next", nxt)
    empty = (per.filter(F.col("_next") > F.col(bucket_col) + step)
             .select(*keys, F.explode(F.sequence(F.col(bucket_col) + step, F.col("_next") - step, step))
                     .alias(bucket_col),
                     F.lit(0).cast("bigint").alias("n"), *[F.lit(0.0).alias(c) for c in QUANTILE_NAMES]))
    return per.select(*group, F.col("n").cast("bigint").alias("n"),
                      *[F.col(c).cast("double").alias(c) for c in QUANTILE_NAMES]).unionByName(empty)
