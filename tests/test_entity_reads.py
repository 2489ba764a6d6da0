"""Every entity read from stored tables, on a small made-up log whose answers are written out by hand."""

import json
import tempfile

import pytest

from gridlens.operators import entities as E
from gridlens.plans import writers
from gridlens.sources import SCHEMAS

NO = "no-put-log-here"


def put(seq, kind, name, start=None, events=(), related=(), primary=(), other=(), user="ann", insert=None):
    return (seq, seq * 10 if insert is None else insert, kind, name, start, [(t, e, [("k", json.dumps(t))]) for t, e in events], list(related),
            [(n, json.dumps(v)) for n, v in primary], [(n, json.dumps(v)) for n, v in other], user)


PUTS = [
    put(1, "job", "a", 100, [(100, "start"), (150, "step"), (200, "end")], primary=[("user", "ann")], other=[("status", "done"), ("n", 5)]),
    put(2, "job", "b", 200, [(200, "start")], related=[("data", "x")], primary=[("user", "bob")], other=[("status", "done")], user="bob"),
    put(3, "job", "c", 200, primary=[("user", "ann"), ("user", "eve")], other=[("status", "open")]),
    put(4, "job", "d", 300, primary=[("user", "ann")], other=[("status", "done"), ("n", 5.0)]),
    put(5, "data", "y"),  # rejected: neither a start nor events, and nobody named it
    put(6, "data", "x", related=[("data", "z")], user="eve"),
]


@pytest.fixture(scope="module")
def store(spark):
    work = tempfile.mkdtemp(prefix="gridlens-reads-")
    spark.createDataFrame(PUTS, SCHEMAS["entity_puts"]).write.parquet(f"{work}/entity_puts.parquet")
    writers.write_entity_store(spark, work, f"{work}/store")
    return f"{work}/store"


def ids(df):
    return [r.entity_id for r in sorted(df.collect(), key=lambda r: r["rank"])]


def test_a_long_chain_of_placeholders_takes_few_rounds(spark, monkeypatch):
    creation = [("data", "0", None, 7, 1, "explicit", None, None)] + [("data", str(i), None, None, i, "relation", "data", str(i - 1)) for i in range(1, 1500)]
    table = spark.createDataFrame(creation, "entity_type string, entity_id string, owner string, start_ms long, insert_ms long, source string, "
                                            "namer_type string, namer_id string")
    rounds, frame = [], type(table)
    real = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a, **k: rounds.append(1) or real(self, *a, **k))
    starts = E._resolve_starts(table)
    assert starts.count() == 1500 and starts.filter("start_ms = 7").count() == 1500 and len(rounds) <= 12
