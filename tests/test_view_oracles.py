"""Saved views and segment comparisons against plain SQL on DuckDB."""

from __future__ import annotations

from statistics import NormalDist

import pytest
from oracle import assert_same, run_sql

from funnelkit.plans import views as v

CASES = [
    (v.filter_events, v.FILTER_EVENTS_SQL),
    (v.filtered_view_funnels, v.FILTERED_VIEW_FUNNELS_SQL),
    (v.segment_stage_comparison, v.SEGMENT_STAGE_COMPARISON_SQL),
    (v.segment_summary_comparison, v.SEGMENT_SUMMARY_COMPARISON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    actual = job(spark, base).toPandas()
    expected = run_sql(base, sql)
    assert_same(actual, expected, tol=1e-9, label=job.__name__)


def test_ad_hoc_filter_matches_views(spark, sf_small):
    from funnelkit.operators.views import apply_filters
    from funnelkit.sources.tables import read_table

    events = read_table(spark, sf_small, "funnel_events")
    got = apply_filters(events, ["email", "organic"], [], None, "2024-03-01", "2024-03-31").select("event_id").collect()
    want = run_sql(
        sf_small,
        """SELECT event_id FROM funnel_events WHERE traffic_source IN ('email', 'organic')
           AND event_timestamp >= TIMESTAMP '2024-03-01' AND event_timestamp < TIMESTAMP '2024-04-01'""",
    )
    assert sorted(r.event_id for r in got) == sorted(want.event_id)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_significance_matches_normal_distribution(spark, request, which):
    base = request.getfixturevalue(which)
    got = v.segment_significance(spark, base).toPandas()
    want = run_sql(base, v.SEGMENT_Z_SQL)
    assert_same(got[list(want.columns)], want, tol=1e-9, label="segment_significance")
    names = run_sql(base, "SELECT pair_id, segment_a, segment_b FROM ab_pairs").set_index("pair_id")
    for row in got[got.status == "ok"].itertuples():
        p = 2 * NormalDist().cdf(-abs(row.z))
        assert abs(row.p_value - p) <= 1e-6
        assert row.significant == (p < 0.05)
        assert row.winner == (names.loc[row.pair_id, "segment_a" if row.z > 0 else "segment_b"] if p < 0.05 else None)
    assert got[got.status == "no_data"][["a_users", "z", "p_value", "winner"]].isna().all(axis=None)
