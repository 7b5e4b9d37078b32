"""Event-level cleaning: re-delivery removal and store normalisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.exprs import clean_amount, truncate_time
from funnelkit.schema import DIMENSIONS, STAGES, UNKNOWN


def distinct_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event id, keeping ``columns`` (all by default; ``event_id`` always).

    Re-deliveries are exact copies of an earlier row, so removing them is a
    ``distinct`` over the kept columns: a hash aggregation with grouping keys
    only, whose map-side phase drops copies that share an input split. The
    shuffle is hashed on all kept columns including the near-unique event
    id, so a tenant or user holding a large share of rows does not skew it.
    """
    cols = list(columns) if columns else list(events.columns)
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    return events.select(*cols).distinct()


def normalize_store_events(events: DataFrame) -> DataFrame:
    """Bring landed events to stored form, flagging rows the store rejects.

    ``kept`` is false with ``reason`` ``null_timestamp`` when the event time
    is null, else ``invalid_event_name`` when the lower-cased name is not a
    funnel stage (spaces count). Every row is normalised the same way: names
    lower-cased, time truncated to the second, null dimensions set to
    ``unknown`` and null or NaN revenue set to 0.
    """
    lowered = F.lower(F.col("event_name"))
    reason = (
        F.when(F.col("event_timestamp").isNull(), F.lit("null_timestamp"))
        .when(~F.coalesce(lowered.isin(*STAGES), F.lit(False)), F.lit("invalid_event_name"))
    )
    cols = {
        "event_name": lowered,
        "event_timestamp": truncate_time("event_timestamp", "second"),
        "revenue": clean_amount("revenue"),
        "reason": reason,
    }
    for d in DIMENSIONS:
        cols[d] = F.coalesce(F.col(d), F.lit(UNKNOWN))
    out = events.withColumns(cols).withColumn("kept", F.col("reason").isNull())
    return out.select(
        "event_id",
        "company_id",
        "user_id",
        "event_name",
        "event_timestamp",
        *DIMENSIONS,
        "revenue",
        "kept",
        "reason",
    )
