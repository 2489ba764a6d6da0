"""File readers on small files written by the test (all names and values are made up)."""

import json
import os
import tempfile

from gridlens.operators import entities as E
from gridlens.sources.readers import read_entity_batches, read_lines, read_log_tree


def test_entity_batches_fold(spark):
    d = tempfile.mkdtemp(prefix="gridlens-entities-")
    batch = {"entities": [
        {"entitytype": "type_1", "entity": "id_1", "starttime": 123,
         "events": [{"timestamp": 123, "eventtype": "start_event", "eventinfo": {"k": 1}}],
         "relatedentities": {"type_2": ["id_2"]}, "primaryfilters": {"user": ["username", 7]},
         "otherinfo": {"status": "RUNNING"}},
        {"entitytype": "bad", "entity": "no_start", "otherinfo": {"x": 1}}]}
    with open(os.path.join(d, "puts.json"), "w") as f:
        f.write(json.dumps(batch) + "\n")
    puts = read_entity_batches(spark, d, put_user="alice")
    rows = puts.collect()
    assert [(r.entity_type, r.entity_id) for r in rows] == [("type_1", "id_1"), ("bad", "no_start")]
    assert rows[0].related[0].rel_type == "type_2" and rows[0].events[0].info[0].value_json == "1"
    assert sorted(p.value_json for p in rows[0].primary_filters) == ['"username"', "7"]
    store = E.build_store(spark, puts)
    assert {(r.entity_type, r.entity_id, r.start_ms) for r in store.entities.collect()} == {
        ("type_1", "id_1", 123), ("type_2", "id_2", 123)}
    assert [r.entity_id for r in store.rejects.collect()] == ["no_start"]


def test_read_lines_custom_delimiter(spark):
    d = tempfile.mkdtemp(prefix="gridlens-lines-")
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("one|two|three|")
    assert [r.line for r in read_lines(spark, d, "|").collect()] == ["one", "two", "three"]


def test_read_log_tree(spark):
    root = tempfile.mkdtemp(prefix="gridlens-logs-")
    leaf = os.path.join(root, "ana", "logs", "application_1_0001", "w1.example_45454",
                        "container_1_0001_01_000001")
    os.makedirs(leaf)
    with open(os.path.join(leaf, "stderr"), "wb") as f:
        f.write(b"boom\n")
    with open(os.path.join(root, "stray.txt"), "wb") as f:
        f.write(b"x")
    rows = read_log_tree(spark, root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.owner, r.app_id, r.node_id, r.container_id, r.log_type, r.length) == (
        "ana", "application_1_0001", "w1.example:45454", "container_1_0001_01_000001", "stderr", 5)
