"""Jobs over samples cut their work into more parts the more is stored."""

import os

import pytest

from gridlens.operators import metrics as M
from gridlens.plans import metrics


@pytest.mark.parametrize("query", [
    metrics.cluster_hourly_rollup,
    metrics.cluster_slice_rollup,
    metrics.slice_backfill,
    metrics.host_hourly_rollup,
    metrics.minute_stats,
    metrics.host_slice_values,
    metrics.interval_stats,
])
def test_parts_follow_the_stored_size(spark, sf0001, monkeypatch, query):
    size = os.path.getsize(f"{sf0001}/metric_points.parquet")
    for parts in (20, 40):
        monkeypatch.setattr(M, "PART_BYTES", -(-size // parts))
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert f", {parts}), REPARTITION_BY_NUM" in plan
