"""Non-default parameters of a few jobs against DuckDB statements written here."""

import os

from gridlens.plans import history, keyed
from gridlens.plans.history import APPS_CTE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_root


def _tables():
    return os.path.join(data_root(), "sf0.01")


def test_state_counts_by_type(spark):
    t = _tables()
    sql = APPS_CTE_SQL + """,
    e AS (SELECT *, CASE WHEN has_start AND NOT has_finish THEN 'RUNNING' ELSE upper(state) END AS est FROM apps),
    g AS (SELECT s, ty FROM (VALUES ('RUNNING'), ('FINISHED'), ('FAILED')) a(s),
                            (VALUES ('batch'), ('spark')) b(ty))
    SELECT g.s AS state, g.ty AS app_type,
           (SELECT count(*) FROM e WHERE e.est = g.s AND has_start AND lower(e.app_type) = g.ty) AS count
    FROM g
    """
    job = history.app_state_counts(spark, t, states=["running", "FINISHED", "failed"], types=["BATCH", "spark"])
    assert_same(job, duck(t), sql, "app_state_counts by type")


def test_closest_heartbeat_before(spark):
    t = _tables()
    sql = """
    WITH hb AS (SELECT node_id, ts_ms, any_value(state) AS state FROM node_heartbeats GROUP BY node_id, ts_ms)
    SELECT l.path, l.node_id, l.mtime_ms, hb.ts_ms AS match_ts_ms, hb.state
    FROM log_files l ASOF LEFT JOIN hb ON l.node_id = hb.node_id AND hb.ts_ms <= l.mtime_ms
    """
    assert_same(keyed.closest_heartbeat(spark, t, before=True), duck(t), sql, "closest before")


def test_keyed_lookup_member_and_absent(spark):
    t = _tables()
    get = {r.path: r for r in keyed.keyed_lookup(spark, t).collect()}
    member = {r.path for r in keyed.keyed_lookup(spark, t, how="member").collect()}
    absent = keyed.keyed_lookup(spark, t, how="absent").collect()
    assert member == {p for p, r in get.items() if r.found}
    assert {r.path for r in absent} == {p for p, r in get.items() if not r.found}
    assert all(r.memory_mb is None and r.node_id is None for r in absent)
