"""Physical plans: filters and columns reach the scan, tenants are pruned, shuffles stay few,
per-group limits run before the shuffle, and no row-at-a-time Python runs in the reports."""

from __future__ import annotations

from funnelkit.operators.views import apply_filters
from funnelkit.plans import funnel, reports, store
from funnelkit.sources.tables import read_table


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    events = read_table(spark, sf_small, "funnel_events")
    df = apply_filters(events, ["email"], None, ["USA"], "2024-03-01", "2024-03-31").select("event_id")
    text = plan_text(df)
    assert "EqualTo(traffic_source,email)" in text and "EqualTo(country,USA)" in text
    assert "GreaterThanOrEqual(event_timestamp" in text
    assert "ReadSchema: struct<event_id:bigint,event_timestamp:timestamp_ntz,traffic_source:string,country:string>" in text


def test_rollup_shuffles_and_prunes(spark, sf_small):
    text = plan_text(funnel.funnel_counts(spark, sf_small))
    # At most: re-delivery removal, the user rollup and the small per-tenant aggregate. Stage
    # flags ignore duplicates, so Catalyst may drop the re-delivery removal altogether.
    assert text.count("Arguments: hashpartitioning") <= 3
    assert "received_at" not in text
    revenue = plan_text(reports.revenue_summary(spark, sf_small))
    assert revenue.count("Arguments: hashpartitioning") == 3
    assert "SortAggregate" not in text
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in text


def test_top_k_limits_before_shuffle(spark, sf_small):
    text = plan_text(reports.top_journeys(spark, sf_small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_one_tenant_read_prunes_partitions(spark, sf_small, tmp_path):
    st = store.build_store(spark, sf_small, str(tmp_path / "store"))
    df = st.tenant_events("Nettleway Studio")
    assert len(df.collect()) > 0
    assert "dynamicpruningexpression" in plan_text(df)


def test_reports_stay_in_the_jvm(spark, sf_small):
    for job in (reports.funnel_breakdown, reports.cohort_funnel_weekly, reports.user_journeys, reports.revenue_summary):
        text = plan_text(job(spark, sf_small))
        for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
            assert python not in text, (job.__name__, python)
