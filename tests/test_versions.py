"""Stored tables stay whole when a job stops between any two of its writes."""

import tempfile

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from gridlens.plans import metrics, tiers, writers
from gridlens.sources import SCHEMAS
from gridlens.sources.store import read_days
from gridlens.sources.versions import PartitionedTable
from gridlens.streaming import jobs

HOUR = 3_600_000
DAY = 24 * HOUR
T0 = 1772409600000


class Stopped(Exception):
    pass


@pytest.fixture
def stop_after(monkeypatch):
    """Let so many writes or new lists succeed, then fail every further one; None lets all pass."""
    left = [None]

    def counted(owner, name):
        real = getattr(owner, name)

        def run(*args, **kwargs):
            if left[0] is not None:
                if left[0] == 0:
                    raise Stopped
                left[0] -= 1
            return real(*args, **kwargs)
        monkeypatch.setattr(owner, name, run)

    counted(DataFrameWriter, "parquet")
    counted(PartitionedTable, "commit")
    return lambda n: left.__setitem__(0, n)


def rows(df):
    return sorted(map(tuple, df.drop("day").collect()), key=repr)


def folder():
    return tempfile.mkdtemp(prefix="gridlens-versions-")


def point(seq, ts, value, metric="cpu", host="a", late=0):
    return metric, host, "host", None, ts, value, ts + 1000 + late, seq


def points(spark, *values):
    return spark.createDataFrame(list(values), SCHEMAS["metric_points"])


def test_upsert_keeps_other_rows_and_days(spark):
    table = PartitionedTable(spark, folder())
    make = lambda *values: spark.createDataFrame(list(values), "day string, k long, v long")
    table.upsert(make(), ["k"])
    assert table.read().count() == 0
    table.upsert(make(("a", 1, 1), ("a", None, 2), ("b", 1, 3)), ["k"])
    table.upsert(make(("a", None, 5), ("c", 1, 6)), ["k"])
    table.upsert(make(), ["k"])
    assert sorted(map(tuple, table.read().collect()), key=repr) == [("a", 1, 1), ("a", None, 5), ("b", 1, 3), ("c", 1, 6)]
    table.upsert(make(("a", None, 4), ("b", 1, 9)), ["k"], latest=["v"])
    assert sorted(map(tuple, table.read().collect()), key=repr) == [("a", 1, 1), ("a", None, 5), ("b", 1, 9), ("c", 1, 6)]
    assert all(name not in table.state()["parts"].values() for name in map(lambda f: f.rsplit("/", 1)[1], table.unused_folders()))


def run_with_stops(stop_after, job):
    """Run a job that stops at its first write, again up to its second, and so on until it ends; returns the number of stops."""
    for n in range(30):
        stop_after(n)
        try:
            job()
            return n
        except Exception:
            continue
        finally:
            stop_after(None)


@pytest.mark.parametrize("job, table, expected", [
    (jobs.cluster_slices_stream, "slices", [(0, 11.0), (15_000, 2.0), (HOUR, 5.0), (DAY, 4.0)]),
    (jobs.hourly_stream, "cluster_hourly", [(0, 3.75), (HOUR, 5.0), (DAY, 4.0)])])
def test_streams_survive_a_stop_between_writes(spark, stop_after, job, table, expected):
    work = folder()
    start = lambda: job(spark, f"{work}/source", work, f"{work}/ckpt").awaitTermination()
    for part in ([point(1, T0, 1.0), point(2, T0 + 5000, 3.0), point(3, T0 + HOUR, 5.0, host="b")],
                 [point(4, T0, 15.0), point(5, T0 + 6000, 2.0, host="b"), point(6, T0 + 15_000, 2.0), point(7, T0 + DAY, 4.0)]):
        points(spark, *part).coalesce(1).write.mode("append").parquet(f"{work}/source")
        assert run_with_stops(stop_after, start) >= 3
    assert [(r[3] - T0, r[4]) for r in rows(read_days(spark, f"{work}/{table}"))] == expected


def test_long_range_read_by_hand(spark):
    work = folder()
    points(spark, point(1, T0, 1.0), point(2, T0 + 15_000, 3.0), point(3, T0 + HOUR, 5.0), point(4, T0 + HOUR, 7.0, host="b"),
           point(5, T0 + 2 * HOUR + 30_000, 4.0), point(6, T0 - DAY, 8.0)).write.parquet(f"{work}/metric_points.parquet")
    read = lambda now: sorted((r.time_ms - T0, r.tier, r.value, r.max, r.min) for r in tiers.metric_long_range_read(
        spark, work, now, slice_ttl_ms=DAY, hourly_ttl_ms=3 * DAY).collect())
    assert read(T0 + DAY + HOUR) == [(-DAY, "hour", 8.0, 8.0, 8.0), (0, "hour", 2.0, 3.0, 1.0), (HOUR, "slice", 6.0, 7.0, 5.0),
                                     (2 * HOUR + 30_000, "slice", 4.0, 4.0, 4.0)]
    assert read(T0 + DAY + HOUR + 1)[2][:2] == (HOUR, "hour")
    assert [r[0] for r in read(T0 + 3 * DAY + 1)] == [HOUR, 2 * HOUR]
    tiers.write_tiers(spark, work, f"{work}/tiers")
    assert all("/tiers/" in f for f in tiers.read_tiers(spark, f"{work}/tiers", T0 + DAY).inputFiles())


def test_expired_days_are_dropped_unread(spark):
    work, samples = folder(), folder()
    points(spark, *[point(i, T0 + i * DAY, 1.0) for i in range(4)]).write.parquet(f"{work}/metric_points.parquet")
    writers.write_samples_by_receipt(spark, work, samples)
    before = PartitionedTable(spark, samples).state()["parts"]
    writers.expire_samples(spark, samples, T0 + 3 * DAY + 500, DAY)
    after = PartitionedTable(spark, samples).state()["parts"]
    assert read_days(spark, samples).count() == 2 and len(before) == 4 and len(after) == 2
    assert after["day=2026-03-05"] == before["day=2026-03-05"]


def test_backfill_replaces_only_late_slices(spark):
    work, store = folder(), folder()
    points(spark, point(1, T0, 1.0), point(2, T0 + 15_000, 3.0)).write.parquet(f"{work}/metric_points.parquet")
    writers.write_cluster_slices(spark, work, store)
    points(spark, point(3, T0 + 1000, 5.0, late=HOUR), point(4, T0 + 16_000, 9.0)).write.mode("append").parquet(f"{work}/metric_points.parquet")
    writers.backfill_slices(spark, work, store)
    assert [(r[3] - T0, r[8]) for r in rows(read_days(spark, f"{store}/slices"))] == [(0, 3.0), (15_000, 3.0)]
