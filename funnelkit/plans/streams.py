"""Streaming jobs over the landed event log, each run to the end of the available input.

Each job streams ``funnel_events`` from ``base_dir`` with an available-now
trigger into its own folder under the shared work folder, waits for the
stream to finish, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.schema import DIMENSIONS, STAGES
from funnelkit.session import run_dir
from funnelkit.sources.tables import table_path
from funnelkit.streaming import jobs


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.event_stream(spark, table_path(base_dir, "funnel_events"))


def streaming_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store built by the streaming ingest: one row per kept event id."""
    root = run_dir(spark, "stream_ingest")
    q = jobs.ingest_stream(_events(spark, base_dir), f"{root}/store", f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/store").select(
        "event_id",
        F.col("company_id").cast("bigint").alias("company_id"),
        "user_id",
        "event_name",
        "event_timestamp",
        *DIMENSIONS,
        "revenue",
    )


def streaming_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per tenant and stage from the stream, zeros included for tenants with users."""
    root = run_dir(spark, "stream_stage_counts")
    q = jobs.stage_counts_stream(_events(spark, base_dir), f"{root}/counts", f"{root}/checkpoint")
    q.awaitTermination()
    counts = spark.read.parquet(f"{root}/counts")
    tenants = counts.select("company_id").distinct()
    grid = tenants.select(
        "company_id",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(i).alias("order")) for i, s in enumerate(STAGES)])),
    )
    return grid.join(counts, ["company_id", "stage"], "left").select(
        "company_id", "stage", "order", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def streaming_user_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-user rollup maintained by the stream, as of the end of the input."""
    root = run_dir(spark, "stream_user_rollup")
    q = jobs.user_rollup_stream(_events(spark, base_dir), f"{root}/users", f"{root}/checkpoint")
    q.awaitTermination()
    return jobs.latest_rows(spark, f"{root}/users", ["company_id", "user_id"]).select(
        "company_id", "user_id", "visited", "signed_up", "activated", "purchased", *DIMENSIONS, "revenue", "purchase_revenue"
    )


def streaming_daily_stage_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per tenant, event day and stage, maintained by the stream."""
    root = run_dir(spark, "stream_daily")
    q = jobs.daily_stage_users_stream(_events(spark, base_dir), f"{root}/daily", f"{root}/checkpoint")
    q.awaitTermination()
    return jobs.latest_rows(spark, f"{root}/daily", ["company_id", "event_date", "stage"]).select(
        "company_id", "event_date", "stage", F.col("users").cast("bigint").alias("users")
    )


# The streamed results equal these batch statements over the whole log.
DAILY_STAGE_USERS_SQL = """WITH
e AS (
  SELECT * FROM funnel_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)
SELECT company_id, event_timestamp::DATE AS event_date, event_name AS stage, count(DISTINCT user_id)::BIGINT AS users
FROM e WHERE event_name IN ('visit', 'signup', 'activation', 'purchase') AND event_timestamp IS NOT NULL
GROUP BY ALL"""
