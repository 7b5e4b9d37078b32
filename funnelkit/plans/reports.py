"""Per-tenant report jobs over the landed event log: segments, timing, cohorts,
revenue, journeys and data quality.

Each job takes the folder holding the tables. The ``*_SQL`` constants state
the same results in plain SQL (DuckDB dialect) over tables registered under
their names; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import attribution, cohorts, journeys, quality, revenue, segments, timing
from funnelkit.plans.common import TENANT, events, users
from funnelkit.plans.funnel import EVENTS_SQL, USERS_SQL
from funnelkit.sources.tables import read_table

# Users unpivoted to (dimension, value) rows with a non-null value, in SQL.
DIM_USERS_SQL = (
    USERS_SQL
    + """,
du AS (
  SELECT u.*, d.dimension, d.value FROM u,
  LATERAL (VALUES ('traffic_source', u.traffic_source), ('device', u.device), ('country', u.country))
    AS d(dimension, value)
  WHERE d.value IS NOT NULL
)"""
)


def _pct_zz(num: str, den: str) -> str:
    return (
        f"CASE WHEN {den} = 0 AND {num} = 0 THEN 0.0 WHEN {den} = 0 THEN NULL "
        f"ELSE round_even({num}::DOUBLE / {den} * 100 * 100, 0) / 100 END"
    )


def _pct0(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN 0.0 ELSE round_even({num}::DOUBLE / {den} * 100 * 100, 0) / 100 END"


def _r2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


BREAKDOWN_SQL = (
    DIM_USERS_SQL
    + """,
b AS (
  SELECT company_id, dimension, value,
    count_if(visited)::BIGINT AS visits, count_if(signed_up)::BIGINT AS signups,
    count_if(activated)::BIGINT AS activations, count_if(purchased)::BIGINT AS purchases,
    sum(revenue::DECIMAL(38,6))::DOUBLE AS revenue, count(*)::BIGINT AS users
  FROM du GROUP BY ALL
)"""
)

FUNNEL_BREAKDOWN_SQL = (
    "WITH"
    + BREAKDOWN_SQL
    + f"""
SELECT company_id, dimension, value, visits, signups, activations, purchases, revenue, users,
  {_pct_zz('signups', 'visits')} AS visit_to_signup_rate,
  {_pct_zz('activations', 'signups')} AS signup_to_activation_rate,
  {_pct_zz('purchases', 'activations')} AS activation_to_purchase_rate,
  {_pct_zz('purchases', 'visits')} AS overall_conversion_rate
FROM b"""
)

LTV_CTES = f""",
l AS (
  SELECT company_id, dimension, value, sum(revenue::DECIMAL(38,6))::DOUBLE AS total_revenue, (sum(revenue::DECIMAL(38,6))::DOUBLE / count(revenue)) AS avg_revenue,
    count(*)::BIGINT AS users, count_if(purchased)::BIGINT AS purchasers
  FROM du GROUP BY ALL
),
lt AS (
  SELECT *, {_r2('total_revenue / users')} AS ltv, {_pct0('purchasers', 'users')} AS conversion_rate FROM l
)"""

LTV_SQL = DIM_USERS_SQL + LTV_CTES

LTV_BY_SEGMENT_SQL = (
    "WITH"
    + LTV_SQL
    + "\nSELECT company_id, dimension, value, total_revenue, avg_revenue, users, purchasers, ltv, conversion_rate FROM lt"
)

TOP_SEGMENTS_SQL = (
    "WITH"
    + BREAKDOWN_SQL
    + LTV_CTES
    + """,
sc AS (
  SELECT company_id, dimension, value, 'visits' AS metric, visits::DOUBLE AS score FROM b
  UNION ALL SELECT company_id, dimension, value, 'ltv', ltv FROM lt
)
SELECT company_id, dimension, metric, rank::INTEGER AS rank, value, score FROM (
  SELECT *, row_number() OVER (PARTITION BY company_id, dimension, metric ORDER BY score DESC NULLS LAST, value) AS rank
  FROM sc
) WHERE rank <= 10"""
)

SEGMENT_OPTIONS_SQL = (
    "WITH"
    + USERS_SQL
    + """,
dv AS (
  SELECT DISTINCT company_id, d.dimension, d.value FROM funnel_events f,
  LATERAL (VALUES ('traffic_source', f.traffic_source), ('device', f.device), ('country', f.country))
    AS d(dimension, value)
  WHERE d.value IS NOT NULL
)
SELECT company_id, dimension, value,
  row_number() OVER (PARTITION BY company_id, dimension ORDER BY value)::INTEGER AS position
FROM dv"""
)

SEGMENT_COMBO_FUNNEL_SQL = (
    "WITH"
    + USERS_SQL
    + """
SELECT company_id, traffic_source, device, country,
  count_if(visited)::BIGINT AS visits, count_if(signed_up)::BIGINT AS signups,
  count_if(activated)::BIGINT AS activations, count_if(purchased)::BIGINT AS purchases,
  count(*)::BIGINT AS users, sum(revenue::DECIMAL(38,6))::DOUBLE AS revenue
FROM u GROUP BY ALL"""
)

DATASET_OVERVIEW_SQL = (
    "WITH"
    + USERS_SQL
    + """
SELECT company_id, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS events,
  min(event_timestamp)::DATE AS first_date, max(event_timestamp)::DATE AS last_date
FROM e GROUP BY company_id"""
)

DURATIONS_SQL = (
    USERS_SQL
    + """,
t AS (
  SELECT company_id, user_id,
    (epoch_us(first_signup) - epoch_us(first_visit)) / 3600000000.0 AS time_visit_to_signup,
    (epoch_us(first_activation) - epoch_us(first_signup)) / 3600000000.0 AS time_signup_to_activation,
    (epoch_us(first_purchase) - epoch_us(first_activation)) / 3600000000.0 AS time_activation_to_purchase,
    (epoch_us(first_purchase) - epoch_us(first_visit)) / 3600000000.0 AS time_visit_to_purchase
  FROM u
),
dl AS (
  SELECT company_id, user_id, m.metric, m.hours, m.us FROM t JOIN u USING (company_id, user_id),
  LATERAL (VALUES ('Visit → Signup', time_visit_to_signup, epoch_us(first_signup) - epoch_us(first_visit)),
                  ('Signup → Activation', time_signup_to_activation, epoch_us(first_activation) - epoch_us(first_signup)),
                  ('Activation → Purchase', time_activation_to_purchase,
                   epoch_us(first_purchase) - epoch_us(first_activation)),
                  ('Visit → Purchase', time_visit_to_purchase, epoch_us(first_purchase) - epoch_us(first_visit)))
    AS m(metric, hours, us)
  WHERE m.hours IS NOT NULL
)"""
)

TIME_TO_CONVERSION_SQL = (
    "WITH"
    + DURATIONS_SQL
    + """
SELECT company_id, user_id, time_visit_to_signup, time_signup_to_activation,
  time_activation_to_purchase, time_visit_to_purchase FROM t"""
)

TIME_TO_CONVERSION_STATS_SQL = (
    "WITH"
    + DURATIONS_SQL
    + f"""
SELECT company_id, metric, count(*)::BIGINT AS count,
  {_r2('sum(us)::DOUBLE / count(*) / 3600000000.0')} AS mean_hours, {_r2('quantile_cont(hours, 0.5)')} AS median_hours,
  {_r2('stddev_samp(hours)')} AS std_hours, {_r2('min(hours)')} AS min_hours, {_r2('max(hours)')} AS max_hours
FROM dl GROUP BY company_id, metric"""
)


def _histogram_sql(values_cte: str, keys: str, value: str) -> str:
    """Brute-force histogram: every value tested against every bin's bounds."""
    return f""",
hb AS (SELECT {keys}, min({value}) AS lo, max({value}) AS hi, (max({value}) - min({value})) / 30.0 AS w
       FROM {values_cte} GROUP BY {keys}),
grid AS (
  SELECT hb.*, g.bin::INTEGER AS bin, lo + (g.bin - 1) * w AS bin_start, lo + g.bin * w AS bin_end
  FROM hb, LATERAL (SELECT unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 31) END) AS bin) g
)
SELECT {', '.join('grid.' + k.strip() for k in keys.split(','))}, grid.bin, grid.bin_start, grid.bin_end,
  count(v.{value})::BIGINT AS count
FROM grid LEFT JOIN {values_cte} v ON {' AND '.join(f'v.{k.strip()} = grid.{k.strip()}' for k in keys.split(','))}
  AND (grid.hi = grid.lo
       OR (v.{value} >= grid.bin_start AND v.{value} < grid.bin_end)
       OR (grid.bin = 30 AND v.{value} >= grid.bin_start))
GROUP BY ALL"""


DURATION_HISTOGRAM_SQL = "WITH" + DURATIONS_SQL + _histogram_sql("dl", "company_id, metric", "hours")

DURATION_BOX_STATS_SQL = (
    "WITH"
    + DURATIONS_SQL
    + """,
q AS (
  SELECT company_id, metric, quantile_cont(hours, 0.25) AS q1, quantile_cont(hours, 0.5) AS median,
    quantile_cont(hours, 0.75) AS q3
  FROM dl GROUP BY company_id, metric
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.company_id, f.metric, q1, median, q3, iqr, lower_fence, upper_fence,
  min(hours) FILTER (WHERE hours >= lower_fence) AS whisker_low,
  max(hours) FILTER (WHERE hours <= upper_fence) AS whisker_high,
  count_if(hours < lower_fence OR hours > upper_fence)::BIGINT AS outliers
FROM f JOIN dl USING (company_id, metric) GROUP BY ALL"""
)


def _cohort_sql(unit: str) -> str:
    return (
        "WITH"
        + USERS_SQL
        + f""",
c AS (
  SELECT company_id, date_trunc('{unit}', first_visit)::DATE AS cohort,
    count_if(visited)::BIGINT AS visits, count_if(signed_up)::BIGINT AS signups,
    count_if(activated)::BIGINT AS activations, count_if(purchased)::BIGINT AS purchases,
    sum(purchase_revenue::DECIMAL(38,6))::DOUBLE AS revenue, count(*)::BIGINT AS users
  FROM u WHERE first_visit IS NOT NULL GROUP BY ALL
)
SELECT company_id, cohort, visits, signups, activations, purchases, revenue, users,
  {_pct0('signups', 'visits')} AS visit_to_signup_rate,
  {_pct0('activations', 'signups')} AS signup_to_activation_rate,
  {_pct0('purchases', 'activations')} AS activation_to_purchase_rate,
  {_pct0('purchases', 'visits')} AS overall_conversion_rate
FROM c"""
    )


COHORT_FUNNEL_WEEKLY_SQL = _cohort_sql("week")

COHORT_RETENTION_WEEKLY_SQL = (
    "WITH"
    + USERS_SQL
    + """,
c AS (SELECT company_id, user_id, date_trunc('week', first_visit)::DATE AS cohort FROM u WHERE first_visit IS NOT NULL),
s AS (SELECT company_id, cohort, count(*)::BIGINT AS cohort_users FROM c GROUP BY ALL),
a AS (SELECT DISTINCT company_id, user_id, date_trunc('week', event_timestamp)::DATE AS week FROM e
      WHERE event_timestamp IS NOT NULL),
o AS (
  SELECT c.company_id, c.cohort, ((a.week - c.cohort) // 7)::INTEGER AS week_offset, count(*)::BIGINT AS active_users
  FROM a JOIN c USING (company_id, user_id) WHERE a.week >= c.cohort GROUP BY ALL
)
SELECT o.company_id, o.cohort, o.week_offset, s.cohort_users, o.active_users,
  round_even(o.active_users::DOUBLE / s.cohort_users * 100 * 100, 0) / 100 AS retention
FROM o JOIN s USING (company_id, cohort)"""
)
COHORT_FUNNEL_MONTHLY_SQL = _cohort_sql("month")

# Every purchase with each of its touches; a purchase without touches has one row with null counts.
CHANNEL_ATTRIBUTION_SQL = (
    "WITH"
    + EVENTS_SQL
    + """,
p AS (SELECT company_id, user_id, event_id, event_timestamp AS ts,
        coalesce(CASE WHEN isnan(revenue) THEN 0 ELSE revenue END, 0)::DOUBLE AS amount
      FROM e WHERE event_name = 'purchase'),
t AS (SELECT company_id, user_id, event_id, event_timestamp AS ts, traffic_source FROM e
      WHERE event_name = 'visit' AND traffic_source IS NOT NULL AND event_timestamp IS NOT NULL),
m AS (
  SELECT p.company_id, p.event_id, p.amount, t.traffic_source,
    count(*) OVER (PARTITION BY p.event_id) AS touches,
    row_number() OVER (PARTITION BY p.event_id ORDER BY t.ts, t.event_id) AS nth
  FROM p LEFT JOIN t ON t.company_id = p.company_id AND t.user_id = p.user_id
    AND (t.ts < p.ts OR (t.ts = p.ts AND t.event_id < p.event_id))
)
SELECT company_id, traffic_source,
  sum(CASE WHEN nth = 1 THEN amount ELSE 0 END) AS first_touch_revenue,
  sum(CASE WHEN nth = touches THEN amount ELSE 0 END) AS last_touch_revenue,
  sum(amount / touches) AS linear_revenue
FROM m GROUP BY ALL"""
)

COHORT_REVENUE_CURVE_SQL = (
    "WITH"
    + USERS_SQL
    + """,
c AS (SELECT company_id, user_id, date_trunc('month', first_visit)::DATE AS cohort FROM u WHERE first_visit IS NOT NULL),
s AS (SELECT company_id, cohort, count(*)::BIGINT AS users FROM c GROUP BY ALL),
l AS (SELECT company_id, date_trunc('month', max(event_timestamp))::DATE AS last_month FROM e GROUP BY company_id),
g AS (
  SELECT company_id, cohort, users, unnest(range(0, date_diff('month', cohort, last_month) + 1))::INT AS month_offset
  FROM s JOIN l USING (company_id)
),
p AS (
  SELECT company_id, cohort, greatest(0, date_diff('month', cohort, event_timestamp::DATE))::INT AS month_offset,
    sum(coalesce(CASE WHEN isnan(revenue) THEN 0 ELSE revenue END, 0)::DECIMAL(38,6))::DOUBLE AS revenue
  FROM e JOIN c USING (company_id, user_id)
  WHERE event_name = 'purchase' AND event_timestamp IS NOT NULL GROUP BY ALL
),
r AS (SELECT company_id, cohort, month_offset, users, coalesce(revenue, 0) AS revenue FROM g LEFT JOIN p USING (company_id, cohort, month_offset)),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY company_id, cohort ORDER BY month_offset) AS cumulative_revenue FROM r)
SELECT *, cumulative_revenue / users AS revenue_per_user FROM t"""
)

REVENUE_SUMMARY_SQL = (
    "WITH"
    + USERS_SQL
    + f""",
s AS (SELECT company_id, sum(revenue::DECIMAL(38,6))::DOUBLE AS rev, count_if(purchased)::BIGINT AS paying_users,
             count(*)::BIGINT AS total_users FROM u GROUP BY company_id)
SELECT company_id, {_r2('rev')} AS total_revenue,
  CASE WHEN total_users = 0 THEN 0.0 ELSE {_r2('rev / total_users')} END AS arpu,
  CASE WHEN paying_users = 0 THEN 0.0 ELSE {_r2('rev / paying_users')} END AS arppu,
  paying_users, total_users, {_pct0('paying_users', 'total_users')} AS conversion_to_paid
FROM s"""
)

REVENUE_DISTRIBUTION_SQL = (
    "WITH"
    + USERS_SQL
    + """
SELECT company_id, count(*)::BIGINT AS count, (sum(revenue::DECIMAL(38,6))::DOUBLE / count(revenue)) AS mean, stddev_samp(revenue) AS std,
  min(revenue) AS min, quantile_cont(revenue, 0.25) AS q25, quantile_cont(revenue, 0.5) AS q50,
  quantile_cont(revenue, 0.75) AS q75, max(revenue) AS max
FROM u WHERE purchased GROUP BY company_id"""
)

REVENUE_HISTOGRAM_SQL = (
    "WITH" + USERS_SQL + ",\npu AS (SELECT company_id, revenue FROM u WHERE revenue > 0)" + _histogram_sql("pu", "company_id", "revenue")
)

JOURNEYS_SQL = (
    USERS_SQL
    + """,
p AS (
  SELECT company_id, user_id,
    string_agg(event_name, ' → ' ORDER BY event_timestamp NULLS LAST, event_id) AS journey_path
  FROM e GROUP BY company_id, user_id
),
j AS (
  SELECT u.company_id, u.user_id, p.journey_path, first_event, last_event, event_count::BIGINT AS event_count,
    traffic_source, device, country, revenue,
    round_even((epoch_us(last_event) - epoch_us(first_event)) / 3600000000.0 * 100, 0) / 100 AS journey_duration_hours,
    CASE WHEN purchased THEN 'purchase' WHEN activated THEN 'activation' WHEN signed_up THEN 'signup'
         ELSE 'visit' END AS final_stage
  FROM u JOIN p USING (company_id, user_id)
),
tj AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY revenue DESC, user_id) AS rank FROM j
  ) WHERE rank <= 100
)"""
)

USER_JOURNEYS_SQL = (
    "WITH"
    + JOURNEYS_SQL
    + """
SELECT company_id, user_id, journey_path, first_event, last_event, event_count, traffic_source, device,
  country, revenue, journey_duration_hours, final_stage FROM j"""
)

TOP_JOURNEYS_SQL = (
    "WITH"
    + JOURNEYS_SQL
    + """
SELECT company_id, rank::INTEGER AS rank, user_id, journey_path, event_count, revenue,
  journey_duration_hours, final_stage FROM tj"""
)

JOURNEY_SUMMARY_SQL = (
    "WITH"
    + JOURNEYS_SQL
    + """
SELECT company_id, count(*)::BIGINT AS journeys, count_if(final_stage = 'purchase')::BIGINT AS purchased,
  avg(event_count) AS avg_events, avg(journey_duration_hours) AS avg_duration_hours
FROM tj GROUP BY company_id"""
)

FINAL_STAGE_DISTRIBUTION_SQL = (
    "WITH"
    + JOURNEYS_SQL
    + """
SELECT t.company_id, s.final_stage, count(tj.user_id)::BIGINT AS journeys
FROM (SELECT DISTINCT company_id FROM tj) t
CROSS JOIN (VALUES ('purchase'), ('activation'), ('signup'), ('visit')) s(final_stage)
LEFT JOIN tj ON tj.company_id = t.company_id AND tj.final_stage = s.final_stage
GROUP BY ALL"""
)

LATE_ARRIVAL_REPORT_SQL = (
    "WITH"
    + USERS_SQL
    + """
SELECT company_id, received_at::DATE AS arrival_date, count(*)::BIGINT AS events,
  count_if(event_timestamp IS NULL)::BIGINT AS no_time,
  count(*) FILTER (WHERE received_at > event_timestamp + INTERVAL 24 HOUR)::BIGINT AS late_1d,
  max((epoch_us(received_at) - epoch_us(event_timestamp)) / 3600000000.0) AS max_delay_hours
FROM e GROUP BY ALL"""
)

EVENT_QUALITY_REPORT_SQL = (
    "WITH"
    + USERS_SQL
    + """,
r AS (SELECT company_id, count(*)::BIGINT AS rows FROM funnel_events GROUP BY company_id),
q AS (
  SELECT company_id, count(*)::BIGINT AS events,
    count_if(event_timestamp IS NULL)::BIGINT AS null_time,
    count_if(lower(event_name) NOT IN ('visit', 'signup', 'activation', 'purchase'))::BIGINT AS bad_name,
    count_if(event_name NOT IN ('visit', 'signup', 'activation', 'purchase')
             AND lower(event_name) IN ('visit', 'signup', 'activation', 'purchase'))::BIGINT AS miscased_name,
    count_if(traffic_source IS NULL)::BIGINT AS null_source,
    count_if(device IS NULL)::BIGINT AS null_device,
    count_if(country IS NULL)::BIGINT AS null_country,
    count_if(revenue IS NULL OR isnan(revenue))::BIGINT AS bad_revenue,
    count_if(NOT (revenue IS NULL OR isnan(revenue)) AND revenue < 0)::BIGINT AS negative_revenue,
    count_if(NOT (revenue IS NULL OR isnan(revenue)) AND revenue <> 0 AND event_name <> 'purchase')::BIGINT
      AS revenue_off_purchase
  FROM e GROUP BY company_id
)
SELECT company_id, rows, events, rows - events AS redelivered, null_time, bad_name, miscased_name,
  null_source, null_device, null_country, bad_revenue, negative_revenue, revenue_off_purchase
FROM r JOIN q USING (company_id)"""
)


def funnel_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel counts, revenue and rates per tenant and segment value of each dimension."""
    return segments.funnel_breakdown(users(spark, base_dir), TENANT)


def ltv_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, users, purchasers, LTV and conversion per tenant and segment value."""
    return segments.ltv_by_segment(users(spark, base_dir), TENANT)


def top_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and dimension, the ten values with most visitors and the ten with highest LTV."""
    u = users(spark, base_dir)
    return segments.top_segments(segments.funnel_breakdown(u, TENANT), segments.ltv_by_segment(u, TENANT), 10, TENANT)


def segment_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct event-level values of each dimension per tenant."""
    return segments.segment_options(read_table(spark, base_dir, "funnel_events"), TENANT)


def segment_combo_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel counts and revenue per tenant and combination of source, device and country."""
    return segments.segment_combo_funnel(users(spark, base_dir), TENANT)


def dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users, events and first and last event dates per tenant."""
    return segments.dataset_overview(events(spark, base_dir), TENANT)


def time_to_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, hours between first occurrences of the funnel stages."""
    return timing.time_to_conversion(users(spark, base_dir), TENANT)


def time_to_conversion_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and transition: count, mean, median, deviation, min and max hours."""
    return timing.time_to_conversion_stats(users(spark, base_dir), TENANT)


def duration_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and transition, conversion times in 30 equal-width bins."""
    return timing.duration_histogram(users(spark, base_dir), TENANT)


def duration_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and transition: quartiles, fences, whiskers and outliers of conversion times."""
    return timing.duration_box_stats(users(spark, base_dir), TENANT)


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based quartiles of conversion times per tenant and transition."""
    return timing.approx_duration_quantiles(users(spark, base_dir), TENANT)


def cohort_funnel_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel counts and purchase revenue per tenant and week of first visit."""
    return cohorts.cohort_funnel(users(spark, base_dir), "week", TENANT)


def cohort_retention_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, weekly acquisition cohort and week offset: cohort users active that week."""
    return cohorts.cohort_retention(events(spark, base_dir), users(spark, base_dir), TENANT)


def cohort_funnel_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel counts and purchase revenue per tenant and month of first visit."""
    return cohorts.cohort_funnel(users(spark, base_dir), "month", TENANT)


def cohort_revenue_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and monthly acquisition cohort, revenue per acquired user as it builds up by month."""
    return cohorts.cohort_revenue_curve(events(spark, base_dir), TENANT)


def channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, purchase revenue credited to the traffic sources of earlier visits, by first, last and every touch."""
    return attribution.channel_attribution(events(spark, base_dir), TENANT)


def revenue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant: total revenue, ARPU, ARPPU, paying users and conversion to paid."""
    return revenue.revenue_summary(users(spark, base_dir), TENANT)


def revenue_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, summary statistics and exact quartiles of purchasers' revenue."""
    return revenue.revenue_distribution(users(spark, base_dir), TENANT)


def revenue_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, users with positive revenue in 30 equal-width bins."""
    return revenue.revenue_histogram(users(spark, base_dir), TENANT)


def approx_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based revenue quantiles of purchasers per tenant."""
    return revenue.approx_revenue_quantiles(users(spark, base_dir), TENANT)


def user_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the ordered event path with times, counts, revenue, duration and furthest stage."""
    return journeys.user_journeys(events(spark, base_dir), TENANT)


def top_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, the journeys of the 100 users with most revenue."""
    e = events(spark, base_dir)
    return journeys.top_journeys(e, users(spark, base_dir), 100, TENANT)


def journey_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, headline numbers over the top 100 revenue journeys."""
    top = journeys.final_stage(journeys.top_revenue_users(users(spark, base_dir), 100, TENANT))
    return journeys.journey_summary(top, TENANT)


def final_stage_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, the top 100 revenue journeys by furthest stage, zeros included."""
    top = journeys.final_stage(journeys.top_revenue_users(users(spark, base_dir), 100, TENANT))
    return journeys.final_stage_distribution(top, TENANT)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant and arrival day: events, untimed rows, rows over a day late and the largest delay."""
    return quality.late_arrival_report(events(spark, base_dir, with_arrival=True), TENANT)


def event_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant, counts of re-deliveries, missing times, bad names, missing segments and bad revenue."""
    landed = read_table(spark, base_dir, "funnel_events")
    return quality.event_quality_report(landed, TENANT)


def approx_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per tenant and stage, for very large logs."""
    return quality.approx_distinct_users(read_table(spark, base_dir, "funnel_events"), TENANT)
