"""Report jobs against their plain-SQL statements on DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_same, run_sql

from funnelkit.plans import reports as r

CASES = [
    (r.funnel_breakdown, r.FUNNEL_BREAKDOWN_SQL),
    (r.ltv_by_segment, r.LTV_BY_SEGMENT_SQL),
    (r.top_segments, r.TOP_SEGMENTS_SQL),
    (r.segment_options, r.SEGMENT_OPTIONS_SQL),
    (r.segment_combo_funnel, r.SEGMENT_COMBO_FUNNEL_SQL),
    (r.dataset_overview, r.DATASET_OVERVIEW_SQL),
    (r.time_to_conversion, r.TIME_TO_CONVERSION_SQL),
    (r.time_to_conversion_stats, r.TIME_TO_CONVERSION_STATS_SQL),
    (r.duration_histogram, r.DURATION_HISTOGRAM_SQL),
    (r.duration_box_stats, r.DURATION_BOX_STATS_SQL),
    (r.cohort_funnel_weekly, r.COHORT_FUNNEL_WEEKLY_SQL),
    (r.cohort_funnel_monthly, r.COHORT_FUNNEL_MONTHLY_SQL),
    (r.cohort_retention_weekly, r.COHORT_RETENTION_WEEKLY_SQL),
    (r.cohort_revenue_curve, r.COHORT_REVENUE_CURVE_SQL),
    (r.channel_attribution, r.CHANNEL_ATTRIBUTION_SQL),
    (r.revenue_summary, r.REVENUE_SUMMARY_SQL),
    (r.revenue_distribution, r.REVENUE_DISTRIBUTION_SQL),
    (r.revenue_histogram, r.REVENUE_HISTOGRAM_SQL),
    (r.user_journeys, r.USER_JOURNEYS_SQL),
    (r.top_journeys, r.TOP_JOURNEYS_SQL),
    (r.journey_summary, r.JOURNEY_SUMMARY_SQL),
    (r.final_stage_distribution, r.FINAL_STAGE_DISTRIBUTION_SQL),
    (r.late_arrival_report, r.LATE_ARRIVAL_REPORT_SQL),
    (r.event_quality_report, r.EVENT_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    actual = job(spark, base).toPandas()
    expected = run_sql(base, sql)
    assert_same(actual, expected, tol=1e-9, label=job.__name__)
