"""Dashboard panels of saved views against each report run alone on the view's events."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.operators import views
from funnelkit.operators.rollup import user_rollup
from funnelkit.plans import funnel, reports
from funnelkit.plans.common import events
from funnelkit.plans.views import refresh_views
from funnelkit.schema import VIEW_FILTERS

DAY = dt.date(2024, 6, 1)
# Made-up views: tenant, sources, devices, countries, start, end.
VIEWS = [
    (1, 2, None, None, None, None, None),
    (2, None, None, None, None, None, None),
    (3, 1, ["email", "email", None], [], None, DAY, None),
    (4, None, [], ["mobile"], ["USA", "France"], None, DAY),
    (5, 3, None, None, ["no such country"], None, None),
    (6, 1, None, None, None, DAY, DAY - dt.timedelta(1)),
]
PLAIN = {
    "conversion_rates": (funnel.conversion_rates, "stage"),
    "funnel_kpis": (funnel.funnel_kpis, None),
    "funnel_breakdown": (reports.funnel_breakdown, "value"),
    "time_to_conversion_stats": (reports.time_to_conversion_stats, "metric"),
    "cohort_funnel_weekly": (reports.cohort_funnel_weekly, "cohort"),
    "revenue_summary": (reports.revenue_summary, None),
    "ltv_by_segment": (reports.ltv_by_segment, "value"),
    "journey_summary": (reports.journey_summary, None),
}


def cells(rows) -> dict:
    return {(r.report, r.dimension, r["item"], r.metric): None if r.value is None else pytest.approx(r.value, rel=1e-9, abs=1e-9) for r in rows}


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_panels(spark, request, tmp_path, which):
    base = request.getfixturevalue(which)
    log = events(spark, base)
    rows = refresh_views(log, spark.createDataFrame(VIEWS, VIEW_FILTERS), str(tmp_path / which)).collect()
    found = {v[0]: cells(r for r in rows if r.filter_id == v[0]) for v in VIEWS}
    assert sum(map(len, found.values())) == len(rows)
    # A view with only a tenant gives that tenant's own reports.
    own = {}
    for report, (job, item) in PLAIN.items():
        for r in job(spark, base).where("company_id = 2").collect():
            row = r.asDict()
            labels = row.get("dimension", ""), "" if item is None else str(row[item])
            own |= {(report, *labels, c): row[c] for c in row if c not in ("company_id", "dimension", item)}
    assert found[1] == own
    for view, tenant, sources, devices, countries, start, end in VIEWS[1:]:
        some = log if tenant is None else log.where(F.col("company_id") == tenant)
        lists = ([x for x in values or [] if x is not None] for values in (sources, devices, countries))
        users = user_rollup(views.apply_filters(some, *lists, start, end).withColumn("filter_id", F.lit(view)), ("filter_id", "company_id"))
        want = {k: None if r is None else r for k, r in cells(views.dashboard_panels(users).collect()).items()}
        assert found[view].keys() == want.keys()
        assert bool(want) == (view < 5)
        for key, value in want.items():
            assert (value is None and found[view][key] is None) or found[view][key].expected == value, key


def test_no_views(spark, sf_small):
    assert views.filter_events(events(spark, sf_small), spark.createDataFrame([], VIEW_FILTERS)).count() == 0
