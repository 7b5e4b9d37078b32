"""The user rollup: the one event-sized aggregation most reports share.

Events are grouped by ``(*by, user_id)`` in a single pass that computes every
per-user fact the reports need. Catalyst prunes the aggregates a report does
not use, so asking for two columns costs two aggregates. The aggregation has
a partial (map-side) phase, so a placeholder user holding a large share of
all rows collapses to one partial row per input split before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.exprs import (
    clean_amount,
    exact_sum,
    earliest_non_null,
    first_time_of,
    hours_between,
    r2,
    stage_flag,
)
from funnelkit.schema import DIMENSIONS, FLAGS, STAGES, TRANSITIONS


def user_rollup(events: DataFrame, by: Sequence[str] = ("company_id",), user: str = "user_id") -> DataFrame:
    """One row per ``(*by, user)`` with the shared per-user facts.

    Columns: the four stage flags (exact names; stages are independent), the
    first non-null value of each dimension (earliest by time, nulls last,
    then ``event_id``), ``revenue`` over all rows and ``purchase_revenue``
    over exact purchase rows (null and NaN count 0), the first time of each
    stage, ``first_event``/``last_event`` over non-null times,
    ``event_count`` of rows with a time and ``rows`` of all rows.
    """
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    amount = clean_amount("revenue")
    aggs = [stage_flag(name, s).alias(f) for s, f in zip(STAGES, FLAGS)]
    aggs += [earliest_non_null(d).alias(d) for d in DIMENSIONS]
    aggs += [
        exact_sum(amount).alias("revenue"),
        exact_sum(F.when(name == F.lit("purchase"), amount).otherwise(F.lit(0.0))).alias("purchase_revenue"),
    ]
    aggs += [first_time_of(name, s).alias(f"first_{s}") for s in STAGES]
    aggs += [
        F.min(ts).alias("first_event"),
        F.max(ts).alias("last_event"),
        F.count(ts).alias("event_count"),
        F.count(F.lit(1)).alias("rows"),
    ]
    return events.groupBy(*by, user).agg(*aggs)


def user_stage_flags(users: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Project the rollup to the stage-flag table."""
    return users.select(*by, "user_id", *FLAGS, *DIMENSIONS, "revenue", "purchase_revenue")


def with_durations(users: DataFrame) -> DataFrame:
    """Add the four first-to-first transition times in hours (unrounded, may be negative)."""
    return users.withColumns(
        {column: hours_between(f"first_{a}", f"first_{b}") for _, column, a, b in TRANSITIONS}
    )


def final_stage(users: DataFrame) -> DataFrame:
    """Add ``final_stage``: the furthest stage flagged, ``visit`` when none is."""
    expr = (
        F.when(F.col("purchased"), F.lit("purchase"))
        .when(F.col("activated"), F.lit("activation"))
        .when(F.col("signed_up"), F.lit("signup"))
        .otherwise(F.lit("visit"))
    )
    return users.withColumn("final_stage", expr).withColumn(
        "journey_duration_hours", r2(hours_between("first_event", "last_event"))
    )
