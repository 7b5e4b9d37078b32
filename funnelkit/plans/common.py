"""Shared inputs of the named jobs: cleaned events and the per-tenant user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.operators.events import distinct_events
from funnelkit.operators.rollup import user_rollup
from funnelkit.sources.tables import read_table

TENANT = ("company_id",)

# Event columns the reports read; the arrival time only matters to arrival reports.
EVENT_COLUMNS = (
    "event_id",
    "company_id",
    "user_id",
    "event_name",
    "event_timestamp",
    "traffic_source",
    "device",
    "country",
    "revenue",
)


def events(spark: SparkSession, base_dir: str, with_arrival: bool = False) -> DataFrame:
    """The landed event log with re-deliveries removed (one row per event id)."""
    columns = [*EVENT_COLUMNS, "received_at"] if with_arrival else list(EVENT_COLUMNS)
    return distinct_events(read_table(spark, base_dir, "funnel_events"), columns)


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-tenant user rollup of the landed log."""
    return user_rollup(events(spark, base_dir), TENANT)
