"""The entity store fold against a one-put-at-a-time simulation of the store rules."""

import json
import os
import re

import pytest

from gridlens.operators import entities as E
from gridlens.sources import read_table
from tests.conftest import data_root


def _canon(v):
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except (TypeError, ValueError):
        return "raw:" + str(v)


def simulate(puts):
    """Apply puts in seq order exactly as the store rules describe."""
    ents, rejects, rel, events, prim, other = {}, [], set(), {}, {}, {}
    for p in sorted(puts, key=lambda r: r["seq"]):
        key = (p["entity_type"], p["entity_id"])
        evs = p["events"] or []
        if key not in ents:
            if p["start_ms"] is None and not evs:
                rejects.append((p["seq"], *key))
                continue
            start = p["start_ms"] if p["start_ms"] is not None else min(e["ts_ms"] for e in evs)
            src = "explicit" if p["start_ms"] is not None else "event"
            ents[key] = {"start": start, "insert": p["insert_ms"], "owner": p["put_user"], "source": src}
        elif ents[key]["owner"] is None and ents[key]["source"] == "relation":
            ents[key]["owner"] = p["put_user"]
        for r in p["related"] or []:
            other_key = (r["rel_type"], r["rel_id"])
            if other_key not in ents:
                ents[other_key] = {"start": ents[key]["start"], "insert": p["insert_ms"], "owner": None,
                                   "source": "relation"}
            rel.add((*other_key, *key))
        for e in evs:
            info = {}
            for kv in e["info"] or []:
                if kv["name"] is not None:
                    info[kv["name"]] = kv["value_json"]
            events[(*key, e["ts_ms"], e["event_type"])] = info
        for t in p["primary_filters"] or []:
            prim.setdefault((*key, t["name"], _canon(t["value_json"])), t["value_json"])
        for t in p["other_info"] or []:
            other[(*key, t["name"])] = t["value_json"]
    return ents, rejects, rel, events, prim, other


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark):
    tables = os.path.join(data_root(), request.param)
    puts = read_table(spark, tables, "entity_puts")
    rows = [r.asDict(recursive=True) for r in puts.collect()]
    return E.build_store(spark, puts), simulate(rows)


def test_entities_and_start_sources(both):
    store, (ents, *_rest) = both
    got = {(r.entity_type, r.entity_id): (r.start_ms, r.insert_ms, r.owner, r.source)
           for r in store.entities.collect()}
    want = {k: (v["start"], v["insert"], v["owner"], v["source"]) for k, v in ents.items()}
    assert got == want


def test_rejects(both):
    store, (_e, rejects, *_rest) = both
    got = sorted((r.seq, r.entity_type, r.entity_id) for r in store.rejects.collect())
    assert got == sorted(rejects)
    assert {r.error for r in store.rejects.collect()} <= {"NO_START_TIME"}


def test_relations(both):
    store, (_e, _r, rel, *_rest) = both
    got = {(r.entity_type, r.entity_id, r.rel_type, r.rel_id) for r in store.relations.collect()}
    assert got == rel


def test_events(both):
    store, (_e, _r, _rel, events, *_rest) = both
    got = {(r.entity_type, r.entity_id, r.ts_ms, r.event_type): dict(r.info) for r in store.events.collect()}
    assert got == events


def test_tags(both):
    store, (_e, _r, _rel, _ev, prim, other) = both
    rows = store.tags.collect()
    got_p = {(r.entity_type, r.entity_id, r.name, _canon(r.value_json)): r.value_json
             for r in rows if r.kind == "primary"}
    got_o = {(r.entity_type, r.entity_id, r.name): r.value_json for r in rows if r.kind == "other"}
    assert got_p == prim
    assert got_o == other


def test_fixture_puts(spark):
    """Placeholders, explicit and event starts and a rejected bare put (made-up names and values)."""
    rows = [
        (1, 1, "type_2", "id_2", None, [(789, "launch_event", []), (-123, "init_event", [])], [], [], []),
        (2, 2, "type_1", "id_1", 123, [(123, "start_event", [])], [("type_2", "id_2")], [("user", '"username"')], []),
        (3, 3, "type_1", "id_2", None, [(123, "start_event", [])], [("type_2", "id_2")], [], []),
        (4, 4, "type_1", "id_1", None, [(456, "end_event", [("event info 1", '"val1"')])], [], [], []),
        (5, 5, "type_1", "id_2", 789, [(456, "end_event", [])], [], [], []),
        (6, 6, "badentity", "badentityid", None, [], [], [], [("info1", '"val1"')]),
        (7, 7, "type_4", "id_4", 42, [], [("type_5", "id_5")], [], []),
    ]
    schema = read_table(spark, os.path.join(data_root(), "sf0.001"), "entity_puts").schema
    data = [(s, i, t, e, st, [(a, b, [(n, v) for n, v in inf]) for a, b, inf in ev], [r for r in rl],
             [f for f in pf], [o for o in oi], "u") for s, i, t, e, st, ev, rl, pf, oi in rows]
    store = E.build_store(spark, spark.createDataFrame(data, schema))
    starts = {(r.entity_type, r.entity_id): r.start_ms for r in store.entities.collect()}
    assert starts == {("type_1", "id_1"): 123, ("type_1", "id_2"): 123, ("type_2", "id_2"): -123,
                      ("type_4", "id_4"): 42, ("type_5", "id_5"): 42}
    assert [r.seq for r in store.rejects.collect()] == [6]
    rel = {(r.entity_type, r.entity_id, r.rel_type, r.rel_id) for r in store.relations.collect()}
    assert rel == {("type_2", "id_2", "type_1", "id_1"), ("type_2", "id_2", "type_1", "id_2"),
                   ("type_5", "id_5", "type_4", "id_4")}


def test_valid_puts_are_not_sent_to_every_task(spark, sf0001):
    plans = []

    class Cutter(E._Cutter):
        def __call__(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().__call__(df)

    puts, cut = read_table(spark, sf0001, "entity_puts"), Cutter()
    E.resolve_valid_seqs(cut, E._put_meta(puts), E._edges(puts))
    cut.release()
    joins = re.findall(r"(\w+) \[seq#\w+\], \[seq#\w+\], LeftSemi", "\n".join(plans))
    assert set(joins) == {"SortMergeJoin"}
