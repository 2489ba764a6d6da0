"""Metric sample operators: normalization, latest-write-wins, reads and filters.

A *point* is one row per (series, ts_ms) where the series key is
``(metric, host, app_id, instance_id)``.  Stored samples arrive dirty:
names with stray spaces, app ids in mixed case, ``''`` and null instances
meaning the same, replayed and rewritten points.  ``normalize_points`` and
``latest_points`` turn them into clean points every other job builds on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import glob_to_regex, normalize_epoch

SERIES = ["metric", "host", "app_id", "instance_id"]
CLUSTER_SERIES = ["metric", "app_id", "instance_id"]


def normalize_points(samples: DataFrame) -> DataFrame:
    """Trim metric names, lower-case app ids and read ``''`` instances as null."""
    return (samples
            .withColumn("metric", F.btrim(F.col("metric"), F.lit(" \t\n\v\f\r")))
            .withColumn("app_id", F.lower(F.col("app_id")))
            .withColumn("instance_id",
                        F.when(F.col("instance_id") == "", F.lit(None).cast("string"))
                        .otherwise(F.col("instance_id"))))


PART_BYTES = 4 << 20  # stored bytes behind one part: some 300,000 samples


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows by ``keys`` into more parts the more is stored, so that a task's memory stays the same.

    Left alone, Spark joins parts up to a size in shuffled bytes.  Repeated
    names take little room there but much in memory, where over a million
    samples would meet in one task.  Rows of unknown size are left to Spark.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    if size >= 1 << 60:
        return rows.repartition(*keys)
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES)), *keys)


def latest_points(samples: DataFrame, cluster_by: Sequence[str] | None = None,
                  keep: Sequence[str] = ("value", "ingest_ms", "seq"),
                  first_ingest: bool = False, hosts_together: bool = False) -> DataFrame:
    """One row per (series, ts_ms): the write with the largest ``seq`` wins.

    ``keep`` names the columns to carry from the winning write; each is its
    own fixed-width ``max_by`` so Spark can hash-aggregate (a struct payload
    would force a sort-based aggregate) and the scan reads only what is
    kept.  ``first_ingest`` adds ``first_ingest_ms``, the earliest receive
    time over every write of the point.

    ``cluster_by`` names extra columns (usually a time bucket) to hash
    partition on together with the series key before deduplicating.  A later
    aggregation grouped by series and that bucket then needs no second
    shuffle, and a hot series is still spread over many tasks because the
    bucket varies.  Without it Spark shuffles on (series, ts_ms) itself.
    With ``hosts_together`` all hosts of a cluster series share the part of a
    bucket, so combining them needs no second shuffle either.
    Null keys group together, as the store treats them.
    """
    keys = list(SERIES) + ["ts_ms"]
    df = samples
    if cluster_by:
        df = spread(df, *(CLUSTER_SERIES if hosts_together else SERIES), *cluster_by)
        keys += list(cluster_by)
    aggs = [(F.max("seq") if c == "seq" else F.max_by(c, "seq")).alias(c) for c in keep]
    if first_ingest:
        aggs.append(F.min("ingest_ms").alias("first_ingest_ms"))
    return df.groupBy(*keys).agg(*aggs)


def clean_points(samples: DataFrame, cluster_by: Sequence[str] | None = None) -> DataFrame:
    """``normalize_points`` followed by ``latest_points``."""
    return latest_points(normalize_points(samples), cluster_by=cluster_by)


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and v == "") or (
        isinstance(v, (list, tuple)) and len(v) == 0)


def select_metrics(points: DataFrame, names: Sequence[str] | None = None, host: str | None = None,
                   app_id: str | None = None, instance_id: str | None = None,
                   start_ms: int | None = None, end_ms: int | None = None,
                   time_col: str = "ts_ms", require_predicate: bool = True) -> DataFrame:
    """AND of metric name ``IN``, key equalities and ``time_col`` in [start, end).

    An empty string or missing argument adds no predicate; asking for nothing
    at all is an error, as an unbounded read of the store is never intended.
    Bounds below 9999999999 are seconds.  ``app_id`` compares lower-cased.
    """
    preds: list[Column] = []
    if not _blank(names):
        preds.append(F.col("metric").isin(list(names)))
    if not _blank(host):
        preds.append(F.col("host") == F.lit(host))
    if not _blank(app_id):
        preds.append(F.col("app_id") == F.lit(app_id.lower()))
    if not _blank(instance_id):
        preds.append(F.col("instance_id") == F.lit(instance_id))
    if start_ms is not None:
        preds.append(F.col(time_col) >= normalize_epoch(F.lit(int(start_ms))))
    if end_ms is not None:
        preds.append(F.col(time_col) < normalize_epoch(F.lit(int(end_ms))))
    if not preds:
        if require_predicate:
            raise ValueError("a metric read needs at least one predicate")
        return points
    cond = preds[0]
    for p in preds[1:]:
        cond = cond & p
    return points.filter(cond)


def limit_rows(df: DataFrame, limit: int, order: Sequence[Column]) -> DataFrame:
    """Keep the first ``limit`` rows in a total order (a top-k, not a sort)."""
    if limit is None or limit <= 0:
        raise ValueError("limit must be positive")
    return df.orderBy(*order).limit(int(limit))


def points_map(ts: str = "ts_ms", value: str = "value") -> Column:
    """Aggregate expression: map ts -> value with keys in ascending order."""
    return F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(ts), F.col(value)))))


def merge_series(points: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One record per series: the point map, first point time and earliest receive time.

    ``points`` must already hold one row per (series, ts_ms).  The earliest
    receive time is taken from ``first_ingest_ms`` when present (every write
    of the point), else from the winning writes' ``ingest_ms``.
    """
    ingest = "first_ingest_ms" if "first_ingest_ms" in points.columns else "ingest_ms"
    return points.groupBy(*keys).agg(
        F.min("ts_ms").alias("start_ms"),
        F.min(ingest).alias("ingest_ms"),
        F.count(F.lit(1)).alias("n"),
        points_map().alias("points"))


def unpack_series(records: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Inverse of ``merge_series``: one row per map entry."""
    return records.select(*keys, F.explode("points").alias("ts_ms", "value"))


def whole_match(pattern: str, syntax: str = "glob") -> str:
    """A pattern as a Java regular expression for the whole text; ``syntax`` is glob or regex."""
    if syntax not in ("glob", "regex"):
        raise ValueError(f"unknown pattern syntax {syntax!r}")
    return glob_to_regex(pattern) if syntax == "glob" else rf"\A(?:{pattern})\z"


def name_filter(col: Column | str, include: Sequence[str] = (), exclude: Sequence[str] = (), syntax: str = "glob") -> Column:
    """Predicate with the pattern filter precedence on a name column.

    Accept on an include match; else reject on an exclude match; else reject
    only when includes are given and excludes are not; else accept.
    """
    c = F.col(col) if isinstance(col, str) else col
    return _verdict(_any_match(c, include, syntax), _any_match(c, exclude, syntax), include, exclude)


def _verdict(included: Column, excluded: Column, include: Sequence[str], exclude: Sequence[str]) -> Column:
    return F.when(included, True).when(excluded, False).otherwise(F.lit(not include or bool(exclude)))


def _any_match(c: Column, patterns: Sequence[str], syntax: str) -> Column:
    if not patterns:
        return F.lit(False)
    return F.coalesce(reduce(Column.__or__, [c.rlike(whole_match(p, syntax)) for p in patterns]), F.lit(False))


def filter_names(df: DataFrame, col: str, include: Sequence[str] = (),
                 exclude: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose ``col`` passes the include/exclude glob patterns."""
    return df.filter(name_filter(col, include, exclude))


def tag_rule(rule: str) -> tuple[str, str]:
    """Tag name and value pattern of a ``name:pattern`` rule."""
    name, colon, pattern = rule.partition(":")
    if not colon or not name:
        raise ValueError(f"a tag rule must be name:pattern, not {rule!r}")
    return name, pattern


def tag_filter(tags: Column | str, include: Sequence[str] = (), exclude: Sequence[str] = (), syntax: str = "glob") -> Column:
    """Predicate on an array of tags by ``name:pattern`` rules, with name-filter precedence.

    A rule matches if any tag of exactly that name has a matching value.
    """
    def matches(rule: str) -> Column:
        name, pattern = tag_rule(rule)
        return F.exists(tags, lambda t: (t["name"] == name) & t["value"].isNotNull() & t["value"].rlike(whole_match(pattern, syntax)))

    def any_rule(rules: Sequence[str]) -> Column:
        return F.coalesce(reduce(Column.__or__, map(matches, rules)), F.lit(False)) if rules else F.lit(False)

    return _verdict(any_rule(include), any_rule(exclude), include, exclude)


def filter_tags(df: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = (),
                tags: str = "tags") -> DataFrame:
    """Keep records whose tags pass ``tag_filter``."""
    return df.filter(tag_filter(tags, include, exclude))


def flatten_tagged(tagged: DataFrame, tags_for_context: dict[str, Sequence[str]]) -> DataFrame:
    """Tagged records to named samples ``context.record[.tag=value].metric``.

    ``tags_for_context`` maps a context to the tag names folded into the
    series name, ``["*"]`` meaning all tags.  ``Context`` and ``Hostname``
    echo tags and tags with null values never enter the name.
    """
    ctx_all = [c for c, names in tags_for_context.items() if "*" in names]
    chosen_pairs = [(c, n) for c, names in tags_for_context.items() if "*" not in names for n in names]

    def chosen(t):
        cond = F.lit(False)
        if ctx_all:
            cond = cond | F.col("context").isin(ctx_all)
        for c, n in chosen_pairs:
            cond = cond | ((F.col("context") == F.lit(c)) & (t["name"] == F.lit(n)))
        return cond & ~t["name"].isin("Context", "Hostname") & t["value"].isNotNull()

    parts = F.transform(F.filter(F.col("tags"), chosen),
                        lambda t: F.concat(F.lit("."), t["name"], F.lit("="), t["value"]))
    prefix = F.concat(F.col("context"), F.lit("."), F.col("record"), F.array_join(parts, ""))
    return (tagged
            .select("record_id", "hostname", "ts_ms", prefix.alias("_prefix"),
                    F.posexplode("metrics").alias("_pos", "_m"))
            .select("record_id",
                    F.concat(F.col("_prefix"), F.lit("."), F.col("_m.name")).alias("metric"),
                    F.col("hostname").alias("host"), "ts_ms",
                    F.col("_m.value").alias("value"), "_pos"))
