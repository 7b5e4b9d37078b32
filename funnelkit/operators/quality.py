"""Data-quality and arrival reports over the landed log, plus approximate user counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.exprs import hours_between
from funnelkit.schema import STAGES

BY = ("company_id",)


def event_quality_report(landed: DataFrame, by: Sequence[str] = BY, columns: Sequence[str] | None = None) -> DataFrame:
    """Counts of the landed log's problems per tenant, in one pass over the log.

    Copies of an event are exact, so grouping the landed rows by all their
    columns gives one row per event id with its number of deliveries:
    ``rows`` sums the deliveries, ``events`` counts event ids and
    ``redelivered`` is the difference. The other counts run over one row per
    event id. A name with surrounding spaces is bad.
    """
    cols = list(columns) if columns else [c for c in landed.columns if c != "received_at"]
    per_event = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    name = F.col("event_name")
    lowered = F.lower(name)
    is_stage = F.coalesce(name.isin(*STAGES), F.lit(False))
    lower_is_stage = F.coalesce(lowered.isin(*STAGES), F.lit(False))
    rev = F.col("revenue")
    bad_rev = rev.isNull() | F.isnan(rev)
    problems = per_event.groupBy(*by).agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_timestamp").isNull()).alias("null_time"),
        F.count_if(~lower_is_stage).alias("bad_name"),
        F.count_if(~is_stage & lower_is_stage).alias("miscased_name"),
        F.count_if(F.col("traffic_source").isNull()).alias("null_source"),
        F.count_if(F.col("device").isNull()).alias("null_device"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(bad_rev).alias("bad_revenue"),
        F.count_if(~bad_rev & (rev < 0)).alias("negative_revenue"),
        F.count_if(~bad_rev & (rev != 0) & ~F.coalesce(name == F.lit("purchase"), F.lit(False))).alias("revenue_off_purchase"),
    )
    return problems.select(
        *by,
        F.col("rows").cast("bigint").alias("rows"),
        "events",
        (F.col("rows") - F.col("events")).cast("bigint").alias("redelivered"),
        "null_time",
        "bad_name",
        "miscased_name",
        "null_source",
        "null_device",
        "null_country",
        "bad_revenue",
        "negative_revenue",
        "revenue_off_purchase",
    )


def late_arrival_report(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per tenant and arrival day: events, rows without time, rows over a day late, largest delay."""
    delay = hours_between("event_timestamp", "received_at")
    return (
        events.withColumn("arrival_date", F.to_date("received_at"))
        .groupBy(*by, "arrival_date")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_timestamp").isNull()).alias("no_time"),
            F.count_if(F.col("received_at") > F.col("event_timestamp") + F.expr("INTERVAL 24 HOURS")).alias("late_1d"),
            F.max(delay).alias("max_delay_hours"),
        )
    )


def approx_distinct_users(events: DataFrame, by: Sequence[str] = BY, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per tenant and stage (``all`` for any row).

    The sketch is mergeable, so the shuffle carries one small sketch per
    tenant, stage and input split however many rows a user or tenant has.
    """
    stage = F.when(F.col("event_name").isin(*STAGES), F.col("event_name"))
    tagged = events.select(*by, "user_id", F.explode(F.array(F.lit("all"), stage)).alias("stage")).where(F.col("stage").isNotNull())
    return tagged.groupBy(*by, "stage").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
