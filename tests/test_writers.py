"""Table-maintaining jobs: idempotent upserts, rewrites into new folders, exports."""

import os
import tempfile

from pyspark.sql import functions as F

from gridlens.plans import history, metrics, writers
from gridlens.sources import read_table
from gridlens.sources.store import read_days
from tests.conftest import data_root


def _tables():
    return os.path.join(data_root(), "sf0.001")


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_slice_upsert_is_idempotent_and_rangewise(spark):
    store = tempfile.mkdtemp(prefix="gridlens-store-")
    t = _tables()
    cols = ["metric", "app_id", "instance_id", "slice_ms", "sum", "hosts"]
    writers.write_cluster_slices(spark, t, store, end_ms=1772496000000)
    writers.write_cluster_slices(spark, t, store, start_ms=1772490000000)
    writers.write_cluster_slices(spark, t, store, start_ms=1772490000000)
    got = read_days(spark, f"{store}/slices").drop("day")
    assert _rows(got, cols) == _rows(metrics.cluster_slice_rollup(spark, t), cols)


def test_hourly_and_backfill(spark):
    store = tempfile.mkdtemp(prefix="gridlens-store-")
    t = _tables()
    writers.write_hourly(spark, t, store)
    cols = ["metric", "host", "app_id", "instance_id", "hour_ms", "n"]
    assert _rows(read_days(spark, f"{store}/host_hourly"), cols) == \
        _rows(metrics.host_hourly_rollup(spark, t), cols)
    writers.write_cluster_slices(spark, t, store)
    before = read_days(spark, f"{store}/slices").count()
    writers.backfill_slices(spark, t, store)
    assert read_days(spark, f"{store}/slices").count() == before


def test_history_retention_rewrite(spark):
    store, dst = tempfile.mkdtemp(prefix="gridlens-hist-"), tempfile.mkdtemp(prefix="gridlens-kept-") + "/out"
    t = _tables()
    writers.write_history(spark, t, store)
    writers.retain_history(spark, store, dst, n=5)
    kept = {r.app_id for r in spark.read.parquet(f"{dst}/apps").collect()}
    want = {r.app_id for r in history.recent_app_retention(spark, t, n=5).collect()}
    assert kept == want
    assert spark.read.parquet(f"{dst}/containers").join(
        spark.read.parquet(f"{dst}/apps"), "app_id", "left_anti").count() == 0


def test_entity_store_write_and_expiry(spark):
    store, dst = tempfile.mkdtemp(prefix="gridlens-ent-"), tempfile.mkdtemp(prefix="gridlens-ent2-") + "/out"
    t = _tables()
    writers.write_entity_store(spark, t, store)
    writers.expire_entity_store(spark, store, dst, 1772496000000)
    ents = spark.read.parquet(f"{dst}/entities")
    assert ents.filter(F.col("start_ms") <= 1772496000000).count() == 0
    rel = spark.read.parquet(f"{dst}/entity_relations")
    gone = spark.read.parquet(f"{store}/entities").filter(F.col("start_ms") <= 1772496000000)
    assert rel.join(gone.select("entity_type", "entity_id"), ["entity_type", "entity_id"], "left_semi").count() == 0


def test_logs_table_and_sorted_table(spark):
    t = _tables()
    dst = tempfile.mkdtemp(prefix="gridlens-logs-") + "/logs"
    others = writers.write_logs_table(spark, t, dst)
    assert spark.read.parquet(dst).count() + others.count() == read_table(spark, t, "log_files").count()
    sdst = tempfile.mkdtemp(prefix="gridlens-sorted-") + "/sorted"
    writers.write_sorted_containers(spark, t, sdst)
    pos = [r.pos for r in spark.read.parquet(sdst).collect()]
    assert pos == sorted(pos) == list(range(len(pos)))
