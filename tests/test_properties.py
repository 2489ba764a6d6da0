"""Properties of jobs whose output is not a single SQL statement: sketches, round trips, buffers."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from gridlens.operators import metrics as M
from gridlens.operators import sketches as SK
from gridlens.plans import keyed, metrics
from gridlens.sources import read_table
from gridlens.operators.stats import QUANTILE_ERRORS, QUANTILE_NAMES, QUANTILES
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


def test_bloom_prefilter_has_no_false_negatives(spark, tables):
    members = {r.container_id for r in read_table(spark, tables, "container_records").collect()}
    probes = {r.entity_id for r in read_table(spark, tables, "entity_puts")
              .filter(F.col("entity_type") == "CONTAINER").collect()}
    passed = {r.entity_id for r in keyed.bloom_prefilter(spark, tables).collect()}
    assert probes & members <= passed
    outsiders = probes - members
    n, m, k = len(members), 10 * len(members), 7
    if outsiders:
        rate = len(passed & outsiders) / len(outsiders)
        assert rate <= SK.false_positive_bound(n, m, k) + 0.01 or len(outsiders) < 50


def test_bloom_or_is_the_union_filter(spark, tables):
    recs = read_table(spark, tables, "container_records")
    n = recs.select("container_id").distinct().count()
    m = max(10 * n, 64)
    out = {(r.op, r.word): r.bits for r in keyed.bloom_combine(spark, tables).collect()}
    union = SK.bloom_build(recs.select("container_id").distinct(), ["container_id"], m, 7)
    want = {r.word: r.bits for r in union.collect() if r.bits != 0}
    assert {w: b for (op, w), b in out.items() if op == "OR"} == want


def test_counting_filter_never_underestimates(spark, tables):
    rows = read_table(spark, tables, "metric_points").collect()
    truth = {}
    for r in rows:
        key = (r.metric, r.host, r.app_id, r.instance_id)
        truth[key] = truth.get(key, 0) + 1
    est = {(r.metric, r.host, r.app_id, r.instance_id): r.estimate
           for r in keyed.approx_series_frequency(spark, tables).collect()}
    assert set(est) == set(truth)
    assert all(est[k] >= v for k, v in truth.items())
    assert sum(est[k] == v for k, v in truth.items()) >= 0.95 * len(truth)


def test_counting_filter_cap(spark, tables):
    est = keyed.approx_series_frequency(spark, tables, cap=15).agg(F.max("estimate")).first()[0]
    assert est <= 15


def test_approx_quantiles_within_rank_error(spark, tables):
    exact = {(r.metric, r.interval_ms): r for r in metrics.interval_quantiles_exact(spark, tables).collect()}
    approx = metrics.interval_quantiles_approx(spark, tables).collect()
    pts = M.clean_points(read_table(spark, tables, "metric_points")).collect()
    groups = {}
    for p in pts:
        groups.setdefault((p.metric, p.ts_ms - p.ts_ms % 3600000), []).append(p.value)
    assert len(approx) == len(exact)
    for r in approx:
        assert r.n == exact[(r.metric, r.interval_ms)].n
        vals = sorted(groups.get((r.metric, r.interval_ms), []))
        if not vals:
            assert all(r[c] == 0 for c in QUANTILE_NAMES)
            continue
        n = len(vals)
        for name, q, err in zip(QUANTILE_NAMES, QUANTILES, QUANTILE_ERRORS):
            v = r[name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            # Within e * n of q * n, or as close as any rank can be when no rank is that close.
            slack = max(err * n, min(abs(k - target) for k in range(1, n + 1)))
            dist = 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert dist <= slack + 1e-9, (r.metric, r.interval_ms, name)


def _send_batches(points, span=59000):
    out = []
    by = {}
    for p in points:
        by.setdefault((p.metric, p.host, p.app_id, p.instance_id), []).append((p.ts_ms, p.value))
    for key, pts in by.items():
        pts.sort()
        i = 0
        while i < len(pts):
            j = next((x for x in range(i, len(pts)) if pts[x][0] >= pts[i][0] + span), None)
            if j is None:
                break
            out.append((*key, pts[i][0], pts[j][0], j - i + 1, tuple(pts[i:j + 1])))
            i = j + 1
    return sorted(out, key=repr)


def test_send_batches_walk(spark, tables):
    pts = M.clean_points(read_table(spark, tables, "metric_points")).collect()
    got = sorted(((r.metric, r.host, r.app_id, r.instance_id, r.first_ts_ms, r.last_ts_ms, r.n,
                   tuple(sorted(r.points.items()))) for r in metrics.sender_buffer_batches(spark, tables).collect()),
                 key=repr)
    assert got == _send_batches(pts)


def test_flagship_fixture(spark):
    """Host a: 1@0, 2@5000, 6@10000, 10@15000; host b: 5@1000 (made-up points)."""
    rows = [("m", "a", "app", None, 0, 1.0, 0, 1), ("m", "a", "app", None, 5000, 2.0, 0, 2),
            ("m", "a", "app", None, 10000, 6.0, 0, 3), ("m", "a", "app", None, 15000, 10.0, 0, 4),
            ("m", "b", "app", None, 1000, 5.0, 0, 5), ("m", "b", "app", "", 1000, 7.0, 0, 4),
            ("m", "b", "APP", None, -14000, -3.0, 0, 6)]
    df = spark.createDataFrame(rows, "metric string, host string, app_id string, instance_id string, "
                                     "ts_ms bigint, value double, ingest_ms bigint, seq bigint")
    from gridlens.operators.rollups import cluster_slice_rollup
    true_mean = {r.slice_ms: (r.sum, r.hosts, r.max, r.min, r.value) for r in cluster_slice_rollup(df).collect()}
    assert true_mean[0] == (8.0, 2, 5.0, 3.0, 4.0)
    assert true_mean[15000] == (10.0, 1, 10.0, 10.0, 10.0)
    assert true_mean[-15000] == (-3.0, 1, -3.0, -3.0, -3.0)
    halving = {r.slice_ms: (r.sum, r.hosts, r.max, r.min, r.value)
               for r in cluster_slice_rollup(df, mean="halving").collect()}
    assert halving[0] == (8.75, 2, 5.0, 3.75, 4.375)
    assert not math.isnan(halving[15000][0])


def test_counting_filter_deletes(spark):
    """Inserts and deletes of made-up keys: estimates never fall below the net count."""
    rows = [("a", 1)] * 5 + [("a", -2), ("b", 1), ("b", -1), ("c", 3)]
    df = spark.createDataFrame(rows, "k string, d long")
    est = {r.k: r.estimate for r in SK.counting_estimates(df, ["k"], 64, 4, delta_col="d").collect()}
    assert est["a"] >= 3 and est["b"] >= 0 and est["c"] >= 3


def test_send_batches_across_arrow_batches(spark, tables):
    """Tiny Arrow batches split series across Python calls; the walk must carry its state."""
    from gridlens.operators.rollups import send_batches
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        clean = M.clean_points(read_table(spark, tables, "metric_points"))
        got = sorted(((r.metric, r.host, r.app_id, r.instance_id, r.first_ts_ms, r.last_ts_ms, r.n,
                       tuple(sorted(r.points.items()))) for r in send_batches(clean).collect()), key=repr)
    finally:
        spark.conf.set(key, old)
    assert got == _send_batches(clean.collect())
