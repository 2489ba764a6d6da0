"""Structured Streaming jobs.

Most jobs share one pattern, built for exactly-once results under restarts:

1. Read the input folder as a file stream with a declared schema.
2. In ``foreachBatch``, store the micro-batch's useful rows under a
   ``batch=<id>`` partition (overwritten on replay, so a retried batch never
   doubles).
3. Recompute only what the micro-batch touched, from all stored rows of the
   affected days, and replace it in the output tables.  Rollups count points
   that come on time only, so a micro-batch touches few of their time buckets,
   and these are recomputed whole.
4. The checkpoint records the batch as done only after the writes return,
   so a crash replays the batch and a pause of any length is caught up.

Results therefore equal the batch jobs over the same (on-time) rows no
matter how input is split into micro-batches.  The send buffer is the
exception: it is a genuinely stateful per-series operator and runs as
``applyInPandasWithState``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions import bucket_start
from gridlens.operators import metrics as M
from gridlens.operators import rollups as R
from gridlens.operators import stats as S
from gridlens.operators.cluster import silences
from gridlens.plans.io import ingest_posts
from gridlens.sources import SCHEMAS
from gridlens.sources import store as ST
from gridlens.session import ensure_checkpoint_dir


def file_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None
                ) -> DataFrame:
    """A Parquet file stream over a folder of one stored table's files, in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _start(df: DataFrame, fn, checkpoint: str, name: str) -> StreamingQuery:
    return (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).queryName(name).start())


def _store_batch(rows: DataFrame, path: str, batch_id: int, ts_col: str) -> None:
    """Write a micro-batch's rows to ``day=/batch=`` partitions, replacing them on replay."""
    (ST.with_day(rows, ts_col).withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(path))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> str | None:
    """Path of the newest committed snapshot ``base/v=<batch>[-<attempt>]``, or None.

    With ``before``, only snapshots of earlier batches count: a replayed batch
    must not see what it wrote before it failed.
    """
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return None
    best = None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith("v=") or not fs.exists(st.getPath().suffix("/_SUCCESS")):
            continue
        batch, _, attempt = name[2:].partition("-")
        key = (int(batch), int(attempt or 0))
        if (before is None or key[0] < before) and (best is None or key > best[0]):
            best = (key, f"{base}/{name}")
    return None if best is None else best[1]


def read_latest(spark: SparkSession, base: str, before: int | None = None) -> DataFrame | None:
    """The newest committed snapshot of a versioned state table, of batches below ``before`` if given."""
    path = latest_version(spark, base, before)
    return None if path is None else spark.read.parquet(path)


def write_version(spark: SparkSession, df: DataFrame, base: str, batch_id: int) -> None:
    """Write a new snapshot for ``batch_id``; never touches existing snapshots.

    A replayed batch whose snapshot already committed keeps it (the content
    is the same); a snapshot left half-written by a failure is skipped and a
    fresh attempt folder is used.
    """
    attempt = 0
    while True:
        name = f"{base}/v={batch_id:012d}" + (f"-{attempt}" if attempt else "")
        p, fs = _fs(spark, name)
        if not fs.exists(p):
            df.write.mode("errorifexists").parquet(name)
            return
        if fs.exists(p.suffix("/_SUCCESS")):
            return
        attempt += 1


# ----------------------------------------------------------------- metric ingest

def ingest_posts_stream(spark: SparkSession, source_dir: str, samples_path: str, rejects_path: str,
                        checkpoint: str) -> StreamingQuery:
    """Continuous envelope ingest: upsert samples by the latest-post rule, quarantine rejects."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ingest_posts(spark, batch, samples_path, rejects_path)
        batch.unpersist()

    return _start(file_stream(spark, source_dir, "metric_posts"), apply, checkpoint, "ingest_posts")


# ----------------------------------------------------------------- rollups

def _on_time(df: DataFrame, bucket: str, width_ms: int, delay_ms: int) -> DataFrame:
    return df.filter(F.col("ingest_ms") < F.col(bucket) + F.lit(width_ms + delay_ms))


def _rollup(spark: SparkSession, points: DataFrame, store_dir: str, batch_id: int, bucket: str,
            rollups: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Store a micro-batch's points, then recompute the ``bucket`` times it touched in each table of ``rollups``.

    Each of these names a table below ``store_dir`` and how to make its rows from points.
    """
    path = f"{store_dir}/points"
    _store_batch(points, path, batch_id, bucket)
    schema = ST.with_day(points, bucket).withColumn("batch", F.lit(batch_id)).schema
    stored = spark.read.schema(schema).parquet(path)
    touched = stored.filter(F.col("batch") == batch_id).select("day", bucket).distinct().persist()
    if touched.count():
        days = [r.day for r in touched.select("day").distinct().collect()]
        rows = (stored.filter(F.col("day").isin(days)).join(touched, ["day", bucket], "left_semi")
                .select(*points.columns))
        for table, make in rollups.items():
            ST.replace_times(spark, make(rows), f"{store_dir}/{table}", bucket, touched, days)
    touched.unpersist()


def cluster_slices_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                          width_ms: int = R.SLICE_MS, origin_ms: int = 0,
                          delay_ms: int = R.DEFAULT_DELAY_MS) -> StreamingQuery:
    """Continuous cluster slices: on-time points only, touched slices recomputed and replaced.

    Tables under ``store_dir``: ``points`` (on-time points by day and batch)
    and ``slices`` (keyed by metric, app_id, instance_id, slice_ms; by day).
    """
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        pts = M.normalize_points(batch).withColumn("slice_ms", bucket_start("ts_ms", width_ms, origin_ms))
        _rollup(spark, _on_time(pts, "slice_ms", width_ms, delay_ms), store_dir, batch_id, "slice_ms",
                {"slices": lambda rows: R.cluster_slice_rollup(rows, width_ms, origin_ms, normalized=True)})

    return _start(file_stream(spark, source_dir, "metric_points"), apply, checkpoint, "cluster_slices")


def hourly_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                  delay_ms: int = R.DEFAULT_DELAY_MS) -> StreamingQuery:
    """Continuous host hourly and cluster hourly rollups over on-time points.

    Tables under ``store_dir``: ``points``, ``host_hourly`` (keyed by series
    and hour) and ``cluster_hourly`` (keyed by cluster series and hour).
    """
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, batch_id: int) -> None:
        pts = M.normalize_points(batch).withColumn("hour_ms", bucket_start("ts_ms", R.HOUR_MS))
        _rollup(spark, _on_time(pts, "hour_ms", R.HOUR_MS, delay_ms), store_dir, batch_id, "hour_ms", {
            "host_hourly": lambda rows: R.host_hourly(rows, normalized=True),
            "cluster_hourly": lambda rows: R.cluster_hourly(R.cluster_slice_rollup(rows, normalized=True))})

    return _start(file_stream(spark, source_dir, "metric_points"), apply, checkpoint, "hourly")


def interval_stats_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                          width_ms: int = 60_000, delay_ms: int = R.DEFAULT_DELAY_MS) -> StreamingQuery:
    """Per-metric statistics over tumbling intervals of on-time points.

    ``store_dir/stats`` holds n, mean, stddev, min and max;
    ``store_dir/quantiles`` the approximate p50..p99 of the same points.
    """
    ensure_checkpoint_dir(spark)

    def clean(rows: DataFrame) -> DataFrame:
        return M.latest_points(rows, cluster_by=["interval_ms"], keep=("value",))

    def quantiles(rows: DataFrame) -> DataFrame:
        found = S.interval_quantiles(clean(rows), ["metric"], "interval_ms", width_ms, exact=False)
        return found.filter(F.col("n") > 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        pts = M.normalize_points(batch).withColumn("interval_ms", bucket_start("ts_ms", width_ms))
        _rollup(spark, _on_time(pts, "interval_ms", width_ms, delay_ms), store_dir, batch_id, "interval_ms",
                {"stats": lambda rows: interval_moments(clean(rows)), "quantiles": quantiles})

    return _start(file_stream(spark, source_dir, "metric_points"), apply, checkpoint, "interval_stats")


def interval_moments(points: DataFrame) -> DataFrame:
    """Per (metric, interval): n, mean, sample stddev (0 for one point), min and max."""
    st = S.sample_stats(points, ["metric", "interval_ms"])
    return st.select("metric", "interval_ms", "n", "mean", "stddev", "min", "max")


# ----------------------------------------------------------------- node expiry

def node_expiry_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint: str,
                       expiry_ms: int = 600_000) -> StreamingQuery:
    """Alerts for node silences longer than the expiry, closed by a later report.

    Each micro-batch stores its reports, then recomputes the silences of the
    nodes it touched from all their stored reports and replaces those nodes'
    alerts in a new snapshot of ``store_dir/alerts`` (read it with
    ``read_latest``), so out-of-order reports still give the batch answer.
    """
    ensure_checkpoint_dir(spark)
    reports_path, alerts_path = f"{store_dir}/reports", f"{store_dir}/alerts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("node_id", "ts_ms").persist()
        if rows.isEmpty():
            rows.unpersist()
            return
        _store_batch(rows, reports_path, batch_id, "ts_ms")
        nodes = rows.select("node_id").distinct()
        stored = spark.read.parquet(reports_path).join(nodes, "node_id", "left_semi")
        alerts = silences(stored, None, expiry_ms)
        replace_keys(spark, alerts, alerts_path, ["node_id"], nodes, batch_id)
        rows.unpersist()

    return _start(file_stream(spark, source_dir, "node_heartbeats"), apply, checkpoint, "node_expiry")


def replace_keys(spark: SparkSession, rows: DataFrame, path: str, keys, touched: DataFrame,
                 batch_id: int) -> None:
    """New snapshot: every row whose ``keys`` appear in ``touched`` replaced by ``rows``."""
    old = read_latest(spark, path, batch_id)
    merged = rows if old is None else old.join(touched, list(keys), "left_anti").unionByName(rows)
    write_version(spark, merged, path, batch_id)


# ----------------------------------------------------------------- send buffer

SEND_OUT = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("host", T.StringType()),
    T.StructField("app_id", T.StringType()), T.StructField("instance_id", T.StringType()),
    T.StructField("first_ts_ms", T.LongType()), T.StructField("last_ts_ms", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("entries", T.ArrayType(T.StructType([T.StructField("ts_ms", T.LongType()),
                                                       T.StructField("value", T.DoubleType())]))),
])
SEND_TABLE = T.StructType([*SEND_OUT.fields, T.StructField("batch", T.LongType()), T.StructField("open", T.BooleanType())])


def send_buffer_stream(spark: SparkSession, source_dir: str, out_path: str, checkpoint: str,
                       span_ms: int = 59_000) -> StreamingQuery:
    """Per-series send buffer: hold points until one arrives ``span_ms`` after the first.

    Points are taken in arrival (``seq``) order; a repeated timestamp replaces
    the buffered value.  Each micro-batch writes the buffers it closed and all
    that stay open, with their points as ``entries``, to ``batch=/open=``
    partitions of ``out_path``, replacing them on replay.  The next one goes on
    from the open ones; none is ever evicted.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        points = M.normalize_points(batch).select(
            *M.SERIES, F.lit(None).cast("bigint").alias("first_ts_ms"), "seq", "ts_ms", "value")
        if batch_id:
            held = (spark.read.schema(SEND_TABLE).parquet(out_path)
                    .filter((F.col("batch") == batch_id - 1) & F.col("open"))
                    .select(*M.SERIES, "first_ts_ms", F.lit(None).cast("bigint").alias("seq"), F.inline("entries")))
            points = held.unionByName(points)
        (send_buffers(points, span_ms)
         .withColumns({"batch": F.lit(batch_id), "open": F.col("last_ts_ms").isNull()})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "open").parquet(out_path))

    return _start(file_stream(spark, source_dir, "metric_points"), apply, checkpoint, "send_buffer")


def send_buffers(points: DataFrame, span_ms: int) -> DataFrame:
    """Each series' buffers in arrival order; one without ``last_ts_ms`` is still open.

    Points held from before come without ``seq`` and with the ``first_ts_ms``
    of their buffer.  Sorted parts are walked once, and only the last buffer
    is carried from one Arrow batch to the next.
    """
    series, columns = list(M.SERIES), SEND_OUT.names

    def walk(batches):
        import numpy as np
        import pyarrow as pa

        def buffers(rows, ends):
            """Rows of whole buffers, which end before the positions ``ends``, as one row per buffer."""
            rows, ends = rows.slice(0, int(ends[-1])), np.asarray(ends)
            starts = np.concatenate([[0], ends[:-1]])
            number = np.repeat(np.arange(len(ends)), ends - starts)
            ts = rows["ts_ms"].to_numpy()
            order = np.lexsort((np.arange(len(ts)), ts, number))
            # Of points with the same time in a buffer the last to arrive stays.
            last = np.append((np.diff(number[order]) != 0) | (np.diff(ts[order]) != 0), True)
            kept = order[last]
            n = np.bincount(number[kept], minlength=len(ends))
            entries = pa.StructArray.from_arrays([pa.array(ts[kept]), rows["value"].combine_chunks().take(pa.array(kept))],
                                                 ["ts_ms", "value"])
            first = rows.take(pa.array(starts))
            t0 = np.where(first["first_ts_ms"].is_null(), ts[starts], first["first_ts_ms"].fill_null(0))
            closing = ts[ends - 1]
            return pa.RecordBatch.from_arrays(
                [*[first[c].combine_chunks() for c in series], pa.array(t0), pa.array(closing, mask=closing < t0 + span_ms),
                 pa.array(n), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), entries)],
                columns)

        rest, t0 = None, None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = 0 if rest is None else len(rest)
            ends = []
            for i, (new, first, ts) in enumerate(zip(*(batch[c].to_pylist() for c in ("new", "first_ts_ms", "ts_ms"))), held):
                if new and t0 is not None:
                    ends.append(i)
                    t0 = None
                if t0 is None:
                    t0 = ts if first is None else first
                if ts >= t0 + span_ms:
                    ends.append(i + 1)
                    t0 = None
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            if ends:
                yield buffers(rows, ends)
            rest = rows.slice(ends[-1] if ends else 0)
        if rest is not None and len(rest):
            yield buffers(rest, [len(rest)])

    order = [*M.SERIES, "seq"]
    first = F.row_number().over(Window.partitionBy(*M.SERIES).orderBy("seq")) == 1
    return (M.spread(points, *M.SERIES).sortWithinPartitions(*order).withColumn("new", first)
            .mapInArrow(walk, SEND_OUT))


def send_batches_table(spark: SparkSession, out_path: str) -> DataFrame:
    """Read the closed send batches written by ``send_buffer_stream``."""
    df = spark.read.schema(SEND_TABLE).parquet(out_path).filter(~F.col("open"))
    return df.select(*M.SERIES, "first_ts_ms", "last_ts_ms", "n",
                     F.map_from_entries("entries").alias("points"))


# ----------------------------------------------------------------- entities

def entity_store_stream(spark: SparkSession, source_dir: str, store_dir: str,
                        checkpoint: str) -> StreamingQuery:
    """Continuous entity upsert from a put stream that arrives in ``seq`` order.

    Each micro-batch is folded against the stored entities (which exist
    before every put of the batch), so placeholder chains that cross batch
    boundaries resolve as in one fold over the whole log.  Tables under
    ``store_dir``: ``puts`` (the log, by batch), ``rejects`` (by batch), and
    the versioned snapshots ``entities``, ``events``, ``tags`` and
    ``relations`` (read them with ``read_latest``).
    """
    from gridlens.operators import entities as E
    from gridlens.functions import canonical_json
    ensure_checkpoint_dir(spark)
    ent_path = f"{store_dir}/entities"

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{store_dir}/puts"))
        existing = read_latest(spark, ent_path, batch_id)
        st = E.build_store(spark, batch, existing)
        new_ents = st.entities.select(*E.ENTITY, "start_ms", "insert_ms", "owner", "source")
        if existing is not None:
            upd = st.owner_updates.withColumnRenamed("owner", "_new_owner")
            old = (existing.join(upd, E.ENTITY, "left")
                   .withColumn("owner", F.coalesce("owner", "_new_owner")).drop("_new_owner"))
            ents = old.unionByName(new_ents)
        else:
            ents = new_ents
        write_version(spark, ents, ent_path, batch_id)
        ev_keys = E.ENTITY + ["ts_ms", "event_type"]
        replace_rows(spark, st.events, f"{store_dir}/events", ev_keys, batch_id)
        tags_path = f"{store_dir}/tags"
        prim = st.tags.filter(F.col("kind") == "primary")
        other = st.tags.filter(F.col("kind") == "other")
        old_tags = read_latest(spark, tags_path, batch_id)
        if old_tags is not None:
            old_prim = old_tags.filter(F.col("kind") == "primary").withColumn("_c", canonical_json("value_json"))
            prim = (prim.withColumn("_c", canonical_json("value_json"))
                    .join(old_prim.select(*E.ENTITY, "name", "_c"), E.ENTITY + ["name", "_c"], "left_anti")
                    .drop("_c"))
            kept_other = old_tags.filter(F.col("kind") == "other").join(
                other.select(*E.ENTITY, "name"), E.ENTITY + ["name"], "left_anti")
            merged = (old_tags.filter(F.col("kind") == "primary").unionByName(prim)
                      .unionByName(kept_other).unionByName(other))
        else:
            merged = prim.unionByName(other)
        write_version(spark, merged, tags_path, batch_id)
        replace_rows(spark, st.relations, f"{store_dir}/relations",
                     E.ENTITY + ["rel_type", "rel_id"], batch_id)
        (st.rejects.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{store_dir}/rejects"))

    return _start(file_stream(spark, source_dir, "entity_puts"), apply, checkpoint, "entity_store")


def replace_rows(spark: SparkSession, rows: DataFrame, path: str, keys, batch_id: int) -> None:
    """New snapshot of a versioned table with ``rows`` upserted by ``keys`` (new rows win)."""
    old = read_latest(spark, path, batch_id)
    if old is None:
        merged = rows
    else:
        cond = [old[k].eqNullSafe(rows[k]) for k in keys]
        merged = old.join(rows.select(*keys), cond, "left_anti").unionByName(rows)
    write_version(spark, merged, path, batch_id)
