"""Steps of the streams on rows made up for the tests; expected values are written by hand."""

from datetime import date

from gridlens.sources import store
from gridlens.streaming.jobs import send_buffers


def test_buffers_go_on_from_held_points(spark):
    rows = [("m", "h", "a", None, 10, None, 10, 1.0), ("m", "h", "a", None, 10, None, 5, 2.0),
            ("m", "h", "a", None, None, 7, 10, 3.0), ("m", "h", "a", None, None, 8, 110, 4.0),
            ("m", "h", "a", None, None, 9, 110, 5.0), ("m", "h", "a", "i", None, 3, 50, 6.0)]
    points = spark.createDataFrame(rows, "metric string, host string, app_id string, instance_id string, "
                                         "first_ts_ms long, seq long, ts_ms long, value double")
    found = sorted((r.instance_id or "", r.first_ts_ms, r.last_ts_ms, r.n, [tuple(e) for e in r.entries])
                   for r in send_buffers(points, 100).collect())
    assert found == [("", 10, 110, 3, [(5, 2.0), (10, 3.0), (110, 4.0)]), ("", 110, None, 1, [(110, 5.0)]),
                     ("i", 50, None, 1, [(50, 6.0)])]


def test_times_are_replaced_whole(spark, tmp_path):
    rows = lambda *values: spark.createDataFrame(values, "key string, hour_ms long")
    path, day = str(tmp_path / "t"), [date(1970, 1, 1)]
    times = lambda *hours: store.with_day(spark.createDataFrame([(h,) for h in hours], "hour_ms long"), "hour_ms")
    store.replace_times(spark, rows(("a", 1), ("b", 1), ("a", 2)), path, "hour_ms", times(1, 2), day)
    store.replace_times(spark, rows(("c", 1)), path, "hour_ms", times(1), day)
    assert sorted((r.key, r.hour_ms) for r in store.read_days(spark, path).collect()) == [("a", 2), ("c", 1)]
