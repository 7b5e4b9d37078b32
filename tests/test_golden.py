"""Hand-checked results on two tiny logs built here: a clean funnel and a messy one.

The rows are made up for the test; the expected numbers were worked out by
hand from the definitions of each report.
"""

from __future__ import annotations

import datetime as dt

import pytest

from funnelkit.operators import cohorts, compare, funnel, journeys, revenue, timing
from funnelkit.operators.propensity import training_sets
from funnelkit.operators.rollup import user_rollup

SCHEMA = (
    "event_id bigint, company_id bigint, user_id string, event_name string, event_timestamp timestamp_ntz, "
    "traffic_source string, device string, country string, revenue double"
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CLEAN = [
    (1, "u1", "visit", "2024-01-01 00:00:00", "email", "desktop", "USA", 0.0),
    (2, "u1", "signup", "2024-01-01 02:00:00", "email", "desktop", "USA", 0.0),
    (3, "u1", "activation", "2024-01-02 02:00:00", "email", "desktop", "USA", 0.0),
    (4, "u1", "purchase", "2024-01-04 02:00:00", "email", "desktop", "USA", 100.0),
    (5, "u2", "visit", "2024-01-07 23:00:00", "email", "mobile", "UK", 0.0),
    (6, "u2", "signup", "2024-01-08 03:00:00", "email", "mobile", "UK", 0.0),
    (7, "u2", "activation", "2024-01-08 15:00:00", "email", "mobile", "UK", 0.0),
    (8, "u3", "visit", "2024-01-08 00:00:00", "social", "mobile", "USA", 0.0),
    (9, "u3", "signup", "2024-01-08 06:00:00", "social", "mobile", "USA", 0.0),
    (10, "u4", "visit", "2024-02-01 12:00:00", "social", "desktop", "UK", 0.0),
    (11, "u5", "visit", "2024-02-02 00:00:00", "social", "mobile", "USA", 0.0),
    (12, "u5", "signup", "2024-02-02 08:00:00", "social", "mobile", "USA", 0.0),
    (13, "u5", "activation", "2024-02-02 14:00:00", "social", "mobile", "USA", 0.0),
    (14, "u5", "purchase", "2024-02-03 14:00:00", "social", "mobile", "USA", 20.0),
    (15, "u5", "purchase", "2024-02-05 00:00:00", "social", "mobile", "USA", 30.0),
]

MESSY = [
    (1, "m1", "signup", "2024-03-01 10:00:00", "ads", "mobile", "USA", 0.0),
    (2, "m1", "purchase", "2024-03-01 12:00:00", "ads", "mobile", "USA", 10.0),
    (3, "m2", "signup", "2024-03-02 08:00:00", "seo", None, "USA", 0.0),
    (4, "m2", "visit", "2024-03-02 09:00:00", "seo", "tablet", "USA", 5.0),
    (5, "m3", "visit", "2024-03-03 23:59:59.500000", "seo", "desktop", None, 0.0),
    (6, "m3", "visit", "2024-03-04 01:00:00", "email", "mobile", None, 0.0),
    (7, "m4", "visit", "2024-03-04 02:00:00", "seo", "desktop", "USA", 0.0),
    (8, "m4", "purchase", "2024-03-04 03:00:00", "seo", "desktop", "USA", 0.0),
]


def _events(spark, rows):
    return spark.createDataFrame([(i, 1, u, n, ts(t), s, d, c, r) for i, u, n, t, s, d, c, r in rows], SCHEMA)


@pytest.fixture(scope="module")
def clean(spark):
    ev = _events(spark, CLEAN)
    return ev, user_rollup(ev)


@pytest.fixture(scope="module")
def messy(spark):
    ev = _events(spark, MESSY)
    return ev, user_rollup(ev)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_clean_funnel(clean):
    _, users = clean
    rates = _by(funnel.conversion_rates(users), "stage")
    assert [rates[s]["count"] for s in ("visit", "signup", "activation", "purchase")] == [5, 4, 3, 2]
    assert [rates[s].step_conversion_rate for s in ("visit", "signup", "activation", "purchase")] == [100, 80, 75, 66.67]
    assert [rates[s].overall_conversion_rate for s in ("visit", "signup", "activation", "purchase")] == [100, 80, 60, 40]
    assert [rates[s].dropoff_count for s in ("visit", "signup", "activation", "purchase")] == [0, 1, 1, 1]
    assert [rates[s].dropoff_rate for s in ("visit", "signup", "activation", "purchase")] == [0, 20, 25, 33.33]
    worst = funnel.biggest_dropoff(funnel.conversion_rates(users)).collect()
    assert [(r.stage, r.dropoff_rate) for r in worst] == [("purchase", 33.33)]


def test_clean_timing_and_cohorts(clean):
    _, users = clean
    stats = _by(timing.time_to_conversion_stats(users), "metric")
    got = {k: (v["count"], v.mean_hours, v.median_hours, v.std_hours, v.min_hours, v.max_hours) for k, v in stats.items()}
    assert got == {
        "Visit → Signup": (4, 5, 5, 2.58, 2, 8),
        "Signup → Activation": (3, 14, 12, 9.17, 6, 24),
        "Activation → Purchase": (2, 36, 36, 16.97, 24, 48),
        "Visit → Purchase": (2, 56, 56, 25.46, 38, 74),
    }
    weekly = {r.cohort.isoformat(): r.users for r in cohorts.cohort_funnel(users, "week").collect()}
    assert weekly == {"2024-01-01": 2, "2024-01-08": 1, "2024-01-29": 2}
    monthly = {r.cohort.isoformat(): r.users for r in cohorts.cohort_funnel(users, "month").collect()}
    assert monthly == {"2024-01-01": 3, "2024-02-01": 2}


def test_clean_journeys(clean):
    ev, users = clean
    top = journeys.top_journeys(ev, users, 2).orderBy("rank").collect()
    assert [(r.user_id, r.event_count, r.journey_duration_hours) for r in top] == [("u1", 4, 74.0), ("u5", 5, 72.0)]
    assert top[1].journey_path.endswith("purchase → purchase")


def test_clean_comparison(spark, clean):
    ev, _ = clean
    pairs = spark.createDataFrame([(1, 1, "traffic_source", "email", "social")], "pair_id bigint, company_id bigint, segment_column string, segment_a string, segment_b string")
    r = compare.segment_summary_comparison(ev, pairs).first()
    assert (r.a_conversion_rate, r.b_conversion_rate, r.conversion_diff, r.conversion_lift) == (50, 33.33, 16.67, 50)
    assert (r.arpu_diff, r.arpu_lift, r.winner) == (33.33, 200, "email")
