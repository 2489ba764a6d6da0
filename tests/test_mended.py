"""Deep trees, repeated filters and odd text: expected values are written by hand."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.functions import canonical_json, glob_to_regex
from gridlens.operators import entities, resources, tagged
from gridlens.sources import SCHEMAS
from gridlens.sources.readers import read_entity_batches
from gridlens.sources.store import read_days
from gridlens.streaming import jobs


def test_process_chains_of_any_depth_and_loops(spark):
    schema = "host string, ts_ms long, pid long, ppid long, container_id string"
    chain = [("h", 0, i, i - 1, "c" if i == 1 else None) for i in range(1, 101)]
    loop = [("k", 0, 1, 2, "d"), ("k", 0, 2, 1, None)]
    trees = resources.process_trees(spark, spark.createDataFrame(chain + loop, schema))
    assert {(r.host, r["max(depth)"], r["count(1)"]) for r in trees.groupBy("host").agg(
        F.max("depth"), F.count("*")).collect()} == {("h", 99, 100), ("k", 1, 2)}


def test_json_numbers_compare_by_value(spark):
    row = spark.range(1).select(*[(canonical_json(F.lit(a)) == canonical_json(F.lit(b))).alias(str(i)) for i, (a, b) in
                                  enumerate([("100", "1e2"), ("123", "123.0"), ("1", '"1"')])]).first()
    assert list(row) == [True, True, False]


def test_patterns_cross_line_breaks(spark):
    row = spark.range(1).select(F.lit("a\nb").rlike(glob_to_regex("a*b")), F.lit("ab\n").rlike(glob_to_regex("ab"))).first()
    assert list(row) == [True, False]


def test_gauges_restart_running_values_without_losing_digits(spark):
    entries = [("counter", 1e16), ("gauge", 0.5), ("counter", 1.0), ("gauge", None), ("counter", 2.0)]
    day = 86_400_000
    rows = [(i, i * day, "h", "c", "r", None, [("m", kind, value)]) for i, (kind, value) in enumerate(entries)]
    records = spark.createDataFrame(rows, "record_id long, ts_ms long, hostname string, context string, record string, "
                                          "tags string, metrics array<struct<name string, kind string, value double>>")
    found = {r.record_id: r.running_value for r in tagged.running_values(records).collect()}
    assert found == {0: 1e16, 1: 0.5, 2: 1.5, 3: None, 4: 3.5}


def test_entity_batches_are_numbered_in_order_of_arrival(spark, tmp_path):
    for name, at, ids in (("b", 1000, ["x", "y"]), ("a", 2000, ["z"])):
        lines = [json.dumps({"entities": [{"entitytype": "t", "entity": i}, {"entitytype": "t", "entity": i + "2"}]}) for i in ids]
        (tmp_path / name).write_text("\n".join(lines))
        os.utime(tmp_path / name, (at, at))
    puts = {r.seq: r.entity_id for r in read_entity_batches(spark, str(tmp_path)).collect()}
    assert puts == dict(enumerate(["x", "x2", "y", "y2", "z", "z2"]))


def _puts(spark, rows):
    schema = SCHEMAS["entity_puts"]
    empty = {"events": [], "related": [], "primary_filters": [], "other_info": []}
    return spark.createDataFrame([tuple({**empty, **r}.get(f.name) for f in schema.fields) for r in rows], schema)


def test_entity_folds_leave_nothing_cached(spark):
    held = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = held()
    store = entities.build_store(spark, _puts(spark, [
        {"seq": 0, "insert_ms": 1, "entity_type": "t", "entity_id": "a", "start_ms": 5, "related": [("t", "b")]},
        {"seq": 1, "insert_ms": 1, "entity_type": "t", "entity_id": "b"},
        {"seq": 2, "insert_ms": 1, "entity_type": "t", "entity_id": "c"}]))
    assert {(r.entity_id, r.start_ms) for r in store.entities.collect()} == {("a", 5), ("b", 5)}
    assert [r.entity_id for r in store.rejects.collect()] == ["c"]
    assert held() == before


def test_a_replayed_entity_batch_does_not_see_its_own_writes(spark, tmp_path, monkeypatch):
    # The first put names no start and comes before its entity exists, so it must stay rejected.
    _puts(spark, [{"seq": 0, "insert_ms": 1, "entity_type": "t", "entity_id": "a"},
                  {"seq": 1, "insert_ms": 1, "entity_type": "t", "entity_id": "a", "start_ms": 5}]
          ).coalesce(1).write.parquet(str(tmp_path / "in"))
    run = lambda: jobs.entity_store_stream(spark, *(str(tmp_path / d) for d in ("in", "store", "checkpoint"))).awaitTermination()

    def lost(*args):
        raise RuntimeError("lost after the entities were written")

    with monkeypatch.context() as m:
        m.setattr(jobs, "replace_rows", lost)
        with pytest.raises(Exception, match="lost after"):
            run()
    assert jobs.read_latest(spark, str(tmp_path / "store/entities")).count() == 1
    run()
    assert [r.seq for r in spark.read.parquet(str(tmp_path / "store/rejects")).collect()] == [0]


def test_large_whole_metric_values_keep_their_digits(spark):
    values = [5.0, 12345678.0, -3e9, 0.5, 1e17, 123456789.5, 1e300, None]
    record = [(1, 7, "h", "c", "r", [], [("m", "gauge", v) for v in values])]
    line = tagged.metric_line(spark.createDataFrame(record, SCHEMAS["tagged_records"])).first().line
    assert line.startswith("7 c.r: m=5.0, m=12345678.0, m=-3000000000.0, m=0.5, m=100000000000000000.0, ")
