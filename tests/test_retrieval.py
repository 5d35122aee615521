"""Vector search against brute force, and approximate queries against their bounds."""

import math
import os

import numpy as np
from tidewater.plans import clickstream, services
from tidewater.sources.tables import read_table


def brute_top_k(rows, k):
    ok = [(i, np.asarray(v, dtype=np.float64)) for i, v in rows
          if v is not None and len(v) and all(x is not None for x in v) and np.linalg.norm(np.asarray(v, float)) > 0]
    out = set()
    for qi, qv in ok:
        cands = [(-(qv @ cv) / (np.linalg.norm(qv) * np.linalg.norm(cv)), ci) for ci, cv in ok
                 if ci != qi and len(cv) == len(qv)]
        for rank, (_, ci) in enumerate(sorted(cands)[:k], 1):
            out.add((qi, rank, ci))
    return out


def shuffled_rows(plan):
    """Rows that all exchanges of an executed plan wrote."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_approx_percentile_rank_bounds(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = services.run_approx_latency_percentiles(spark, tables).collect()
    m = read_table(spark, tables, "app_metrics").where("response_time_ms is not null").toPandas()
    m["ws"] = m["timestamp"].dt.floor("h")
    groups = {k: np.sort(g.response_time_ms.to_numpy()) for k, g in m.groupby(["service_name", "endpoint", "ws"])}
    assert len(got) == len(groups)
    for r in got[:300]:
        vals = groups[(r.service_name, r.endpoint, r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start)]
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = np.nonzero(vals == v)[0] + 1
            assert any(abs(rk - p * n) <= 0.01 * n + 1 for rk in ranks)


def test_approx_daily_visitors_within_five_percent(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.day: r for r in clickstream.run_approx_daily_visitors(spark, tables).collect()}
    w = read_table(spark, tables, "web_events").toPandas()
    w["day"] = w.event_timestamp.dt.date
    exact = w.groupby("day").agg(v=("user_id", "nunique"), s=("session_id", "nunique"))
    assert len(got) == len(exact)
    for day, row in exact.iterrows():
        assert abs(got[day].visitors - row.v) <= 0.05 * row.v
        assert abs(got[day].sessions - row.s) <= 0.05 * row.s
