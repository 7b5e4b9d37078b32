"""Saved views and saved segment comparisons, refreshed for every row at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators import compare, views
from funnelkit.operators.rollup import user_rollup
from funnelkit.plans.common import events
from funnelkit.plans.funnel import EVENTS_SQL
from funnelkit.session import run_dir
from funnelkit.sources.tables import read_table

FILTERED_EVENTS_SQL = (
    EVENTS_SQL
    + """,
fe AS (
  SELECT v.filter_id, e.* FROM e JOIN view_filters v ON (v.company_id IS NULL OR v.company_id = e.company_id)
  WHERE (v.traffic_sources IS NULL OR len(v.traffic_sources) = 0
         OR coalesce(list_contains(v.traffic_sources, e.traffic_source), false))
    AND (v.devices IS NULL OR len(v.devices) = 0 OR coalesce(list_contains(v.devices, e.device), false))
    AND (v.countries IS NULL OR len(v.countries) = 0 OR coalesce(list_contains(v.countries, e.country), false))
    AND (v.start_date IS NULL OR coalesce(e.event_timestamp >= v.start_date::TIMESTAMP, false))
    AND (v.end_date IS NULL OR coalesce(e.event_timestamp < (v.end_date + 1)::TIMESTAMP, false))
)"""
)

FILTER_EVENTS_SQL = "WITH" + FILTERED_EVENTS_SQL + "\nSELECT filter_id, event_id FROM fe"

FILTERED_VIEW_FUNNELS_SQL = (
    "WITH"
    + FILTERED_EVENTS_SQL
    + """,
vu AS (
  SELECT filter_id, company_id, user_id,
    coalesce(bool_or(event_name = 'visit'), false) AS visited,
    coalesce(bool_or(event_name = 'signup'), false) AS signed_up,
    coalesce(bool_or(event_name = 'activation'), false) AS activated,
    coalesce(bool_or(event_name = 'purchase'), false) AS purchased
  FROM fe GROUP BY ALL
),
w AS (
  SELECT filter_id, count_if(visited)::BIGINT AS c0, count_if(signed_up)::BIGINT AS c1,
    count_if(activated)::BIGINT AS c2, count_if(purchased)::BIGINT AS c3
  FROM vu GROUP BY filter_id
),
s AS (
  SELECT filter_id, 'visit' AS stage, 0 AS "order", c0 AS count, c0 AS prev, c0 AS first FROM w
  UNION ALL SELECT filter_id, 'signup', 1, c1, c0, c0 FROM w
  UNION ALL SELECT filter_id, 'activation', 2, c2, c1, c0 FROM w
  UNION ALL SELECT filter_id, 'purchase', 3, c3, c2, c0 FROM w
)
SELECT filter_id, stage, "order", count,
  CASE WHEN "order" = 0 THEN 100.0 WHEN prev = 0 THEN 0.0
       ELSE round_even(count::DOUBLE / prev * 100 * 100, 0) / 100 END AS step_conversion_rate,
  CASE WHEN first = 0 THEN 0.0 ELSE round_even(count::DOUBLE / first * 100 * 100, 0) / 100 END
    AS overall_conversion_rate,
  CASE WHEN "order" = 0 THEN 0 ELSE prev - count END::BIGINT AS dropoff_count,
  100.0 - CASE WHEN "order" = 0 THEN 100.0 WHEN prev = 0 THEN 0.0
       ELSE round_even(count::DOUBLE / prev * 100 * 100, 0) / 100 END AS dropoff_rate
FROM s"""
)

SIDES_SQL = (
    EVENTS_SQL
    + """,
se AS (
  SELECT p.pair_id, s.side, e.* FROM e JOIN ab_pairs p USING (company_id),
  LATERAL (SELECT 'a' AS side UNION ALL SELECT 'b') s
  WHERE (s.side = 'a' AND CASE p.segment_column WHEN 'traffic_source' THEN e.traffic_source
                                 WHEN 'device' THEN e.device WHEN 'country' THEN e.country END = p.segment_a)
     OR (s.side = 'b' AND CASE p.segment_column WHEN 'traffic_source' THEN e.traffic_source
                                 WHEN 'device' THEN e.device WHEN 'country' THEN e.country END = p.segment_b)
),
su AS (
  SELECT pair_id, side, company_id, user_id,
    coalesce(bool_or(event_name = 'visit'), false) AS visited,
    coalesce(bool_or(event_name = 'signup'), false) AS signed_up,
    coalesce(bool_or(event_name = 'activation'), false) AS activated,
    coalesce(bool_or(event_name = 'purchase'), false) AS purchased,
    sum(coalesce(CASE WHEN isnan(revenue) THEN 0 ELSE revenue END, 0)::DECIMAL(38,6)) AS revenue
  FROM se GROUP BY ALL
)"""
)

SEGMENT_STAGE_COMPARISON_SQL = (
    "WITH"
    + SIDES_SQL
    + """,
w AS (
  SELECT pair_id, side, count_if(visited)::BIGINT AS c0, count_if(signed_up)::BIGINT AS c1,
    count_if(activated)::BIGINT AS c2, count_if(purchased)::BIGINT AS c3
  FROM su GROUP BY ALL
),
s AS (
  SELECT pair_id, side, 'visit' AS stage, 0 AS "order", c0 AS count, 100.0 AS rate FROM w
  UNION ALL SELECT pair_id, side, 'signup', 1, c1,
    CASE WHEN c0 = 0 THEN 0.0 ELSE round_even(c1::DOUBLE / c0 * 100 * 100, 0) / 100 END FROM w
  UNION ALL SELECT pair_id, side, 'activation', 2, c2,
    CASE WHEN c1 = 0 THEN 0.0 ELSE round_even(c2::DOUBLE / c1 * 100 * 100, 0) / 100 END FROM w
  UNION ALL SELECT pair_id, side, 'purchase', 3, c3,
    CASE WHEN c2 = 0 THEN 0.0 ELSE round_even(c3::DOUBLE / c2 * 100 * 100, 0) / 100 END FROM w
)
SELECT a.pair_id, a.stage, a."order", a.count AS a_count, b.count AS b_count, a.rate AS a_rate, b.rate AS b_rate,
  a.rate - b.rate AS rate_diff,
  CASE WHEN b.rate = 0 THEN NULL ELSE round_even((a.rate - b.rate) / b.rate * 100 * 100, 0) / 100 END AS rate_lift
FROM s a JOIN s b ON a.pair_id = b.pair_id AND a.stage = b.stage AND a.side = 'a' AND b.side = 'b'"""
)

SEGMENT_SUMMARY_COMPARISON_SQL = (
    "WITH"
    + SIDES_SQL
    + """,
ev AS (SELECT pair_id, count(*) FILTER (WHERE side = 'a') AS a_events, count(*) FILTER (WHERE side = 'b') AS b_events
       FROM se GROUP BY pair_id),
ps AS (
  SELECT pair_id, side, count(*) AS users, count_if(purchased) AS purchases, sum(revenue)::DOUBLE AS revenue
  FROM su GROUP BY ALL
),
x AS (
  SELECT p.pair_id, p.segment_a, p.segment_b,
    coalesce(ev.a_events, 0)::BIGINT AS a_events, coalesce(ev.b_events, 0)::BIGINT AS b_events,
    a.users AS a_users, b.users AS b_users, a.purchases AS a_purchases, b.purchases AS b_purchases,
    a.revenue AS a_revenue, b.revenue AS b_revenue,
    a.purchases::DOUBLE / a.users * 100 AS ca, b.purchases::DOUBLE / b.users * 100 AS cb,
    a.revenue / a.users AS ra, b.revenue / b.users AS rb
  FROM ab_pairs p LEFT JOIN ev USING (pair_id)
  LEFT JOIN ps a ON a.pair_id = p.pair_id AND a.side = 'a'
  LEFT JOIN ps b ON b.pair_id = p.pair_id AND b.side = 'b'
),
y AS (SELECT *, a_events > 0 AND b_events > 0 AS ok FROM x)
SELECT pair_id, CASE WHEN ok THEN 'ok' ELSE 'no_data' END AS status, a_events, b_events,
  CASE WHEN ok THEN a_users END::BIGINT AS a_users, CASE WHEN ok THEN b_users END::BIGINT AS b_users,
  CASE WHEN ok THEN a_purchases END::BIGINT AS a_purchases, CASE WHEN ok THEN b_purchases END::BIGINT AS b_purchases,
  CASE WHEN ok THEN round_even(ca * 100, 0) / 100 END AS a_conversion_rate,
  CASE WHEN ok THEN round_even(cb * 100, 0) / 100 END AS b_conversion_rate,
  CASE WHEN ok THEN round_even(a_revenue * 100, 0) / 100 END AS a_revenue,
  CASE WHEN ok THEN round_even(b_revenue * 100, 0) / 100 END AS b_revenue,
  CASE WHEN ok THEN round_even(ra * 100, 0) / 100 END AS a_arpu,
  CASE WHEN ok THEN round_even(rb * 100, 0) / 100 END AS b_arpu,
  CASE WHEN ok THEN round_even((ca - cb) * 100, 0) / 100 END AS conversion_diff,
  CASE WHEN ok THEN CASE WHEN cb = 0 THEN 0.0 ELSE round_even((ca - cb) / cb * 100 * 100, 0) / 100 END END
    AS conversion_lift,
  CASE WHEN ok THEN round_even((ra - rb) * 100, 0) / 100 END AS arpu_diff,
  CASE WHEN ok THEN CASE WHEN rb <= 0 THEN 0.0 ELSE round_even((ra - rb) / rb * 100 * 100, 0) / 100 END END
    AS arpu_lift,
  CASE WHEN ok THEN CASE WHEN ca > cb THEN segment_a WHEN ca < cb THEN segment_b ELSE 'tie' END END AS winner
FROM y"""
)

# Both sides' conversion and the z statistic; the p-value follows from z.
SEGMENT_Z_SQL = (
    "WITH"
    + SIDES_SQL
    + """,
c AS (
  SELECT pair_id, count_if(side = 'a') AS na, count_if(side = 'b') AS nb,
    count_if(side = 'a' AND purchased) AS pa, count_if(side = 'b' AND purchased) AS pb
  FROM su GROUP BY pair_id HAVING na > 0 AND nb > 0
),
r AS (SELECT *, (pa + pb)::DOUBLE / (na + nb) AS r FROM c)
SELECT pair_id, CASE WHEN na IS NULL THEN 'no_data' ELSE 'ok' END AS status, na::BIGINT AS a_users, nb::BIGINT AS b_users,
  pa::BIGINT AS a_purchases, pb::BIGINT AS b_purchases, pa::DOUBLE / na AS a_rate, pb::DOUBLE / nb AS b_rate,
  CASE WHEN r IN (0, 1) THEN 0 ELSE (pa::DOUBLE / na - pb::DOUBLE / nb) / sqrt(r * (1 - r) * (1.0 / na + 1.0 / nb)) END::DOUBLE AS z
FROM ab_pairs LEFT JOIN r USING (pair_id)"""
)


def filter_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every saved view, the ids of the events passing its filters."""
    selected = views.filter_events(events(spark, base_dir), read_table(spark, base_dir, "view_filters"))
    return selected.select("filter_id", "event_id")


def view_funnels(events_df: DataFrame, view_filters: DataFrame, out_dir: str) -> DataFrame:
    """Refresh every saved view and write the reports partitioned by view; returns what was written."""
    report = views.filtered_view_funnels(views.filter_events(events_df, view_filters))
    report.write.mode("overwrite").partitionBy("filter_id").parquet(out_dir)
    spark = events_df.sparkSession
    return spark.read.schema(report.schema).parquet(out_dir).select(*report.columns)


def filtered_view_funnels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage counts, rates and drop-offs of every saved view, written per view."""
    out = run_dir(spark, "view_funnels")
    return view_funnels(events(spark, base_dir), read_table(spark, base_dir, "view_filters"), out)


def refresh_views(events_df: DataFrame, view_filters: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild every report panel of every view and write them by view; returns what was written.

    The log is read once, for the users of all views; the reports start from those.
    """
    spark = events_df.sparkSession
    users = user_rollup(views.filter_events(events_df, view_filters), ("filter_id", "company_id"))
    users.write.parquet(f"{out_dir}/users")
    panels = views.dashboard_panels(spark.read.schema(users.schema).parquet(f"{out_dir}/users"))
    panels.repartition("filter_id").write.partitionBy("filter_id").parquet(f"{out_dir}/panels")
    return spark.read.schema(panels.schema).parquet(f"{out_dir}/panels").select(*panels.columns)


def refresh_saved_dashboards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All report panels of every saved view, from the events that the view selects."""
    return refresh_views(events(spark, base_dir), read_table(spark, base_dir, "view_filters"), run_dir(spark, "dashboards"))


def segment_stage_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each saved pair, both segments' stage counts and step rates with difference and lift."""
    return compare.segment_stage_comparison(events(spark, base_dir), read_table(spark, base_dir, "ab_pairs"))


def segment_summary_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each saved pair, per-side users, purchases, conversion, revenue, ARPU, lifts and winner."""
    return compare.segment_summary_comparison(events(spark, base_dir), read_table(spark, base_dir, "ab_pairs"))


def segment_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each saved pair, whether the difference in conversion is significant, and the winner if so."""
    return compare.segment_significance(events(spark, base_dir), read_table(spark, base_dir, "ab_pairs"))
