"""Tenant store jobs against plain SQL on DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_same, run_sql

from funnelkit.plans import store as st

CASES = [
    (st.normalize_store_events, st.NORMALIZE_STORE_EVENTS_SQL),
    (st.tenant_funnel_summary, st.TENANT_FUNNEL_SUMMARY_SQL),
    (st.load_tenant_events, st.LOAD_TENANT_EVENTS_SQL),
    (st.delete_tenant, st.DELETE_TENANT_SQL),
    (st.tenant_stats, st.TENANT_STATS_SQL),
    (st.export_events_csv, st.EXPORT_EVENTS_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    actual = job(spark, base).toPandas()
    expected = run_sql(base, sql)
    assert_same(actual, expected, tol=1e-9, label=job.__name__)


def test_store_stats(spark, sf_small):
    row = st.store_stats(spark, sf_small).first()
    expected = run_sql(
        sf_small,
        "WITH" + st.NORMALIZED_SQL + """
        SELECT (SELECT count(*) FROM companies) AS c, count(*) AS e, count(DISTINCT user_id) AS u FROM k""",
    ).iloc[0]
    assert (row.total_companies, row.total_events, row.total_users) == (expected.c, expected.e, expected.u)
    assert row.db_size_mb > 0


def test_unknown_tenant_is_an_error(spark, sf_small, tmp_path):
    store = st.build_store(spark, sf_small, str(tmp_path / "store"))
    before = store.events().count()
    with pytest.raises(KeyError):
        store.drop_tenant("no such tenant")
    assert store.events().count() == before
