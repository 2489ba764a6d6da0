"""Sink routing and key ranges on small rows whose results are written out by hand."""

import tempfile

import pytest

from gridlens.operators.sinks import Filter, Sink, check_sinks, route
from gridlens.plans import keyed, tagged
from gridlens.sources import SCHEMAS


def record(number, ts, context, name, tags=(), metrics=("MemUsed", "GcCount", "GcTime")):
    return number, ts, "h", context, name, list(tags), [(m, "gauge", float(i)) for i, m in enumerate(metrics)]


def routed(spark, sinks, *records):
    rows = route(spark.createDataFrame(list(records), SCHEMAS["tagged_records"]), sinks).collect()
    return sorted((r.sink, r.record_id, [m.name for m in r.metrics]) for r in rows)


def test_period_context_and_filters(spark):
    sinks = [Sink("a", 10, "jvm", metrics=Filter(["Mem.*|Gc(Count|Millis)"])),
             Sink("b", 60, None, "glob", records=Filter(["Queue*"]), tags=Filter(exclude=["User:svc_*"])),
             Sink("c", 10, metrics=Filter(exclude=["Gc.*", "Mem"]))]
    rows = [record(1, 10_000, "jvm", "x"), record(2, 60_000, "JVM", "Queue1", [("User", "ann"), ("User", None)]),
            record(3, 60_000, "q", "Queue1", [("User", "svc_etl")]), record(4, 60_500, "jvm", "Queue"), record(5, 60_000, "q", "aQueue", (), ["GcX"]),
            record(6, 0, "jvm", "Queue", (), [])]
    every = ["MemUsed", "GcCount", "GcTime"]
    assert routed(spark, sinks, *rows) == [("a", 1, ["MemUsed", "GcCount"]), ("a", 6, []), ("b", 2, every), ("b", 6, []),
                                           ("c", 1, ["MemUsed"]), ("c", 2, ["MemUsed"]), ("c", 3, ["MemUsed"]), ("c", 5, []), ("c", 6, [])]


def test_an_include_match_comes_before_an_exclude_match(spark):
    one = record(1, 0, "c", "r", [("t", "ab")], ["ab", "ac", "b"])
    sink = lambda **k: [Sink("s", 1, **k)]
    assert routed(spark, sink(metrics=Filter(["ab"], ["a."])), one) == [("s", 1, ["ab", "b"])]
    assert routed(spark, sink(metrics=Filter(["ab"])), one) == [("s", 1, ["ab"])]
    assert routed(spark, sink(tags=Filter(["t:a"])), one) == [] and routed(spark, sink(tags=Filter(["t:a."])), one)


@pytest.mark.parametrize("sink", [Sink("s", 1, tags=Filter(["User"])), Sink("s", 1, records=Filter(["(a"])), Sink("s", 1, syntax="like", metrics=Filter(["a"])),
                                  Sink("s", 0), Sink("s", 1, tags=Filter(exclude=["a:["]))])
def test_bad_rules_are_refused_before_any_read(spark, sink):
    with pytest.raises(ValueError):
        tagged.metrics_sink_routing(spark, "no-such-folder", [sink])
    with pytest.raises(ValueError):
        check_sinks(spark, [Sink("s", 1), Sink("s", 2)])


def test_each_sink_has_a_folder(spark):
    work = tempfile.mkdtemp(prefix="gridlens-sinks-")
    spark.createDataFrame([record(1, 0, "c", "r")], SCHEMAS["tagged_records"]).write.parquet(f"{work}/tagged_records.parquet")
    tagged.deliver(spark, work, f"{work}/out", [Sink("one", 1), Sink("two", 1, "c")])
    assert [spark.read.parquet(f"{work}/out/sink={s}").count() for s in ("one", "two")] == [1, 1]


def test_ranges_and_entries_by_position(spark):
    work = tempfile.mkdtemp(prefix="gridlens-ranges-")
    keys = ["b", "a", "é", "z", "a", "Z", "c", "d"]
    rows = spark.createDataFrame(list(zip(keys, range(8))), "k string, v long")
    keyed.write_ranges(rows, "k", f"{work}/few", 3)
    found = sorted(tuple(r) for r in spark.read.parquet(f"{work}/few/ranges").select("range_no", "first_position", "first_key", "last_key", "keys").collect())
    assert found == [(0, 0, "Z", "a", 2), (1, 2, "b", "c", 2), (2, 4, "d", "é", 3)]
    at = lambda n: sorted((r.k, r.v) for r in keyed.entries_at(spark, f"{work}/few", n).collect())
    assert at(1) == [("a", 1), ("a", 4)] and at(6) == [("é", 2)] and at(7) == at(-1) == []
    keyed.write_ranges(rows, "k", f"{work}/many", 100)
    assert spark.read.parquet(f"{work}/many/ranges").filter("keys = 1").count() == 7
    with pytest.raises(ValueError):
        keyed.write_ranges(rows, "k", f"{work}/none", 0)
