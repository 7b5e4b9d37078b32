"""Funnel jobs against their plain-SQL statements on DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest
from oracle import assert_same, run_sql

from funnelkit.plans import funnel

CASES = [
    (funnel.user_stage_flags, funnel.USER_STAGE_FLAGS_SQL),
    (funnel.funnel_counts, funnel.FUNNEL_COUNTS_SQL),
    (funnel.conversion_rates, funnel.CONVERSION_RATES_SQL),
    (funnel.funnel_summary, funnel.FUNNEL_SUMMARY_SQL),
    (funnel.funnel_kpis, funnel.FUNNEL_KPIS_SQL),
    (funnel.biggest_dropoff, funnel.BIGGEST_DROPOFF_SQL),
    (funnel.funnel_trend_daily, funnel.FUNNEL_TREND_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    actual = job(spark, base).toPandas()
    expected = run_sql(base, sql)
    assert_same(actual, expected, tol=1e-9, label=job.__name__)
