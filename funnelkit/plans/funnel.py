"""Funnel jobs over the landed event log, per tenant.

Each job reads the tables in ``base_dir``, removes re-delivered events, rolls
events up to users and aggregates once more. The ``*_SQL`` constants state
the same results in plain SQL over tables registered under their names; the
test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import funnel as ops
from funnelkit.operators.rollup import user_stage_flags as project_flags
from funnelkit.plans.common import TENANT, events, users

# Events with re-deliveries removed, and the per-tenant user rollup, in SQL.
EVENTS_SQL = """
e AS (
  SELECT * FROM funnel_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

USERS_SQL = (
    EVENTS_SQL
    + """,
u AS (
  SELECT company_id, user_id,
    coalesce(bool_or(event_name = 'visit'), false) AS visited,
    coalesce(bool_or(event_name = 'signup'), false) AS signed_up,
    coalesce(bool_or(event_name = 'activation'), false) AS activated,
    coalesce(bool_or(event_name = 'purchase'), false) AS purchased,
    arg_min(traffic_source, (event_timestamp IS NULL, event_timestamp, event_id))
      FILTER (WHERE traffic_source IS NOT NULL) AS traffic_source,
    arg_min(device, (event_timestamp IS NULL, event_timestamp, event_id))
      FILTER (WHERE device IS NOT NULL) AS device,
    arg_min(country, (event_timestamp IS NULL, event_timestamp, event_id))
      FILTER (WHERE country IS NOT NULL) AS country,
    sum(coalesce(CASE WHEN isnan(revenue) THEN 0 ELSE revenue END, 0)::DECIMAL(38,6))::DOUBLE AS revenue,
    sum(CASE WHEN event_name = 'purchase'
        THEN coalesce(CASE WHEN isnan(revenue) THEN 0 ELSE revenue END, 0) ELSE 0 END::DECIMAL(38,6))::DOUBLE
      AS purchase_revenue,
    min(CASE WHEN event_name = 'visit' THEN event_timestamp END) AS first_visit,
    min(CASE WHEN event_name = 'signup' THEN event_timestamp END) AS first_signup,
    min(CASE WHEN event_name = 'activation' THEN event_timestamp END) AS first_activation,
    min(CASE WHEN event_name = 'purchase' THEN event_timestamp END) AS first_purchase,
    min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event,
    count(event_timestamp) AS event_count
  FROM e GROUP BY company_id, user_id
)"""
)

USER_STAGE_FLAGS_SQL = (
    "WITH"
    + USERS_SQL
    + """
SELECT company_id, user_id, visited, signed_up, activated, purchased,
       traffic_source, device, country, revenue, purchase_revenue
FROM u"""
)

WIDE_COUNTS_SQL = (
    USERS_SQL
    + """,
w AS (
  SELECT company_id,
    count_if(visited)::BIGINT AS c0, count_if(signed_up)::BIGINT AS c1,
    count_if(activated)::BIGINT AS c2, count_if(purchased)::BIGINT AS c3,
    count(*)::BIGINT AS users, sum(revenue::DECIMAL(38,6))::DOUBLE AS revenue
  FROM u GROUP BY company_id
),
s AS (
  SELECT company_id, 'visit' AS stage, 0 AS "order", c0 AS count, c0 AS prev, c0 AS first FROM w
  UNION ALL SELECT company_id, 'signup', 1, c1, c0, c0 FROM w
  UNION ALL SELECT company_id, 'activation', 2, c2, c1, c0 FROM w
  UNION ALL SELECT company_id, 'purchase', 3, c3, c2, c0 FROM w
)"""
)

FUNNEL_COUNTS_SQL = "WITH" + WIDE_COUNTS_SQL + '\nSELECT company_id, stage, "order", count FROM s'

CONVERSION_RATES_SQL = (
    "WITH"
    + WIDE_COUNTS_SQL
    + """
SELECT company_id, stage, "order", count,
  CASE WHEN "order" = 0 THEN 100.0 WHEN prev = 0 THEN 0.0
       ELSE round_even(count::DOUBLE / prev * 100 * 100, 0) / 100 END AS step_conversion_rate,
  CASE WHEN first = 0 THEN 0.0 ELSE round_even(count::DOUBLE / first * 100 * 100, 0) / 100 END
    AS overall_conversion_rate,
  CASE WHEN "order" = 0 THEN 0 ELSE prev - count END::BIGINT AS dropoff_count,
  100.0 - CASE WHEN "order" = 0 THEN 100.0 WHEN prev = 0 THEN 0.0
       ELSE round_even(count::DOUBLE / prev * 100 * 100, 0) / 100 END AS dropoff_rate
FROM s"""
)

FUNNEL_SUMMARY_SQL = (
    "WITH"
    + USERS_SQL
    + """
SELECT count_if(visited)::BIGINT AS visit_count, count_if(signed_up)::BIGINT AS signup_count,
  count_if(activated)::BIGINT AS activation_count, count_if(purchased)::BIGINT AS purchase_count,
  sum(revenue::DECIMAL(38,6))::DOUBLE AS total_revenue,
  round(count_if(signed_up) * 100.0 / nullif(count_if(visited), 0), 2)::DOUBLE AS visit_to_signup_rate,
  round(count_if(activated) * 100.0 / nullif(count_if(signed_up), 0), 2)::DOUBLE AS signup_to_activation_rate,
  round(count_if(purchased) * 100.0 / nullif(count_if(activated), 0), 2)::DOUBLE AS activation_to_purchase_rate,
  round(count_if(purchased) * 100.0 / nullif(count_if(visited), 0), 2)::DOUBLE AS overall_conversion_rate
FROM u"""
)

FUNNEL_KPIS_SQL = (
    "WITH"
    + USERS_SQL
    + """,
k AS (
  SELECT company_id, count_if(visited)::BIGINT AS visitors, count_if(signed_up)::BIGINT AS signups,
    count_if(activated)::BIGINT AS activations, count_if(purchased)::BIGINT AS purchases,
    sum(revenue::DECIMAL(38,6))::DOUBLE AS total_revenue
  FROM u GROUP BY company_id
)
SELECT company_id, visitors, signups, activations, purchases, total_revenue,
  CASE WHEN visitors = 0 THEN 0.0 ELSE round_even(signups::DOUBLE / visitors * 100 * 100, 0) / 100 END AS visit_to_signup,
  CASE WHEN signups = 0 THEN 0.0 ELSE round_even(activations::DOUBLE / signups * 100 * 100, 0) / 100 END AS signup_to_activation,
  CASE WHEN activations = 0 THEN 0.0 ELSE round_even(purchases::DOUBLE / activations * 100 * 100, 0) / 100 END AS activation_to_purchase,
  CASE WHEN visitors = 0 THEN 0.0 ELSE round_even(purchases::DOUBLE / visitors * 100 * 100, 0) / 100 END AS overall
FROM k"""
)

BIGGEST_DROPOFF_SQL = (
    "WITH rates AS ("
    + CONVERSION_RATES_SQL
    + """)
SELECT company_id, stage, dropoff_rate, dropoff_count FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY dropoff_rate DESC, "order") AS rn
  FROM rates WHERE "order" > 0
) WHERE rn = 1 AND dropoff_rate > 0"""
)


FUNNEL_TREND_DAILY_SQL = (
    "WITH"
    + EVENTS_SQL
    + """,
d AS (
  SELECT company_id, event_timestamp::DATE AS event_date, user_id,
    bool_or(event_name = 'visit') AS v, bool_or(event_name = 'signup') AS s,
    bool_or(event_name = 'activation') AS a, bool_or(event_name = 'purchase') AS p,
    sum(CASE WHEN event_name = 'purchase'
        THEN coalesce(CASE WHEN isnan(revenue) THEN 0 ELSE revenue END, 0) ELSE 0 END::DECIMAL(38,6)) AS r
  FROM e WHERE event_timestamp IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT company_id, event_date, count_if(v)::BIGINT AS visitors, count_if(s)::BIGINT AS signups,
    count_if(a)::BIGINT AS activations, count_if(p)::BIGINT AS purchases, sum(r)::DOUBLE AS purchase_revenue
  FROM d GROUP BY ALL
)
SELECT company_id, event_date, visitors, signups, activations, purchases, purchase_revenue,
  CASE WHEN visitors = 0 THEN 0.0 ELSE round_even(signups::DOUBLE / visitors * 100 * 100, 0) / 100 END
    AS visit_to_signup_rate,
  CASE WHEN signups = 0 THEN 0.0 ELSE round_even(activations::DOUBLE / signups * 100 * 100, 0) / 100 END
    AS signup_to_activation_rate,
  CASE WHEN activations = 0 THEN 0.0 ELSE round_even(purchases::DOUBLE / activations * 100 * 100, 0) / 100 END
    AS activation_to_purchase_rate
FROM c"""
)


def user_stage_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tenant user: stage flags, first-seen segments, revenue and purchase revenue."""
    return project_flags(users(spark, base_dir), TENANT)


def funnel_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users reaching each stage per tenant, four rows per tenant."""
    return ops.funnel_counts(users(spark, base_dir), TENANT)


def conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and stage: step and overall rates and drop-offs."""
    return ops.conversion_rates(users(spark, base_dir), TENANT)


def funnel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for the whole log: stage counts, revenue and four rates."""
    return ops.funnel_summary(users(spark, base_dir), ())


def funnel_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline indicators per tenant, zero on empty denominators."""
    return ops.funnel_kpis(users(spark, base_dir), TENANT)


def biggest_dropoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, the later stage losing the largest share of the previous stage's users."""
    return ops.biggest_dropoff(ops.conversion_rates(users(spark, base_dir), TENANT), TENANT)


def funnel_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and event day: stage users, purchase revenue and same-day step rates."""
    return ops.daily_trend(events(spark, base_dir), TENANT)
