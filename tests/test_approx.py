"""Sketch-based reports stay within their stated error against exact answers."""

from __future__ import annotations

import numpy as np
import pytest
from oracle import run_sql

from funnelkit.plans import reports
from funnelkit.plans.reports import DURATIONS_SQL
from funnelkit.plans.funnel import USERS_SQL


def _rank_ok(values: np.ndarray, v: float, p: float) -> bool:
    """``v`` is a data value whose rank band (tied values share one) lies within 0.01 of ``p``."""
    values = np.sort(values)
    below = np.searchsorted(values, v, side="left") / len(values)
    at_or_below = np.searchsorted(values, v, side="right") / len(values)
    slack = 0.01 + 1.0 / len(values)
    return v in values and below - slack <= p <= at_or_below + slack


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_distinct_users(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.company_id, r.stage): r.approx_users for r in reports.approx_distinct_users(spark, base).collect()}
    exact = run_sql(
        base,
        """SELECT company_id, 'all' AS stage, count(DISTINCT user_id) AS n FROM funnel_events GROUP BY 1
           UNION ALL SELECT company_id, event_name, count(DISTINCT user_id) FROM funnel_events
           WHERE event_name IN ('visit', 'signup', 'activation', 'purchase') GROUP BY 1, 2""",
    )
    want = {(r.company_id, r.stage): r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for k, n in want.items():
        err = abs(got[k] - n)
        assert got[k] >= 0
        assert err <= (0.05 * n if n >= 1000 else 50), (k, got[k], n)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_duration_quantiles(spark, request, which):
    base = request.getfixturevalue(which)
    dl = run_sql(base, "WITH" + DURATIONS_SQL + " SELECT company_id, metric, hours FROM dl")
    for r in reports.approx_duration_quantiles(spark, base).collect():
        vals = dl[(dl.company_id == r.company_id) & (dl.metric == r.metric)].hours.to_numpy()
        assert r.n == len(vals)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, p), (r.company_id, r.metric, p)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_revenue_quantiles(spark, request, which):
    base = request.getfixturevalue(which)
    u = run_sql(base, "WITH" + USERS_SQL + " SELECT company_id, revenue FROM u WHERE purchased")
    for r in reports.approx_revenue_quantiles(spark, base).collect():
        vals = u[u.company_id == r.company_id].revenue.to_numpy()
        assert r.n == len(vals)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(vals, v, p), (r.company_id, p)
