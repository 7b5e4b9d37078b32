"""User journeys: each user's ordered event path and the top revenue journeys.

A path is every event name in time order (nulls last, then ``event_id``).
Building it with one ``collect_list`` per user would send a placeholder user
holding a tenth of the log to one task as one list. Instead events are first
grouped into hourly chunks per user (rows without a time into chunks of
event-id ranges); each chunk sorts and joins its own names, and the user's
path joins the chunk strings in chunk order. Chunks keep sorting and list
building parallel and bounded; only the final string is per user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.exprs import clean_amount, money_parts, money_total, truncate_time
from funnelkit.operators.rollup import final_stage
from funnelkit.schema import DIMENSIONS, FLAGS, PATH_SEPARATOR, STAGES

BY = ("company_id",)
NULL_TIME_CHUNK = 1 << 20


def _chunked(events: DataFrame) -> DataFrame:
    ts = F.col("event_timestamp")
    chunk = F.struct(
        ts.isNull().alias("no_time"),
        truncate_time(ts, "hour").alias("hour"),
        F.when(ts.isNull(), F.floor(F.col("event_id") / F.lit(NULL_TIME_CHUNK))).alias("block"),
    )
    return events.withColumn("_chunk", chunk)


def _item() -> Column:
    ts = F.col("event_timestamp")
    return F.struct(ts.alias("ts"), F.col("event_id").alias("seq"), F.col("event_name").alias("name"))


def _part() -> Column:
    """A chunk's sorted names joined, keyed by the chunk for ordering the chunks."""
    names = F.array_join(F.transform(F.array_sort(F.collect_list(_item())), lambda x: x["name"]), PATH_SEPARATOR)
    return F.struct(F.col("_chunk").alias("k"), names.alias("p"))


def _joined_parts(parts: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda x: x["p"]), PATH_SEPARATOR)


def journey_paths(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """``(*by, user_id, journey_path)`` with names joined by `` → `` in event order."""
    parts = _chunked(events).groupBy(*by, "user_id", "_chunk").agg(_part().alias("_part"))
    return parts.groupBy(*by, "user_id").agg(_joined_parts(F.col("_part")).alias("journey_path"))


def user_journeys(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One row per user: path, first and last times, timed event count, dimensions, revenue,
    duration in hours (2 dp) and furthest stage flagged.

    Built in one pass of two aggregations: per user and chunk, the chunk's
    path piece and partial facts (stage flags, earliest dimension values with
    their sort keys, money parts, first and last times, timed rows); per user,
    the pieces in chunk order and the combined facts. No separate user
    rollup is needed.
    """
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    whole, micros, rest = money_parts(clean_amount("revenue"))
    key = [ts.isNull().alias("no_time"), ts.alias("ts"), F.col("event_id").alias("seq")]
    per_chunk = _chunked(events).groupBy(*by, "user_id", "_chunk").agg(
        _part().alias("_part"),
        *[F.max(name == F.lit(s)).alias(f"_{f}") for s, f in zip(STAGES, FLAGS)],
        *[F.min(F.when(F.col(d).isNotNull(), F.struct(*key, F.col(d).alias("v")))).alias(f"_{d}") for d in DIMENSIONS],
        F.sum(whole).alias("_whole"),
        F.sum(micros).alias("_micros"),
        F.sum(rest).alias("_rest"),
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(ts).alias("_timed"),
    )
    per_user = per_chunk.groupBy(*by, "user_id").agg(
        _joined_parts(F.col("_part")).alias("journey_path"),
        *[F.coalesce(F.max(f"_{f}"), F.lit(False)).alias(f) for f in FLAGS],
        *[F.min(f"_{d}")["v"].alias(d) for d in DIMENSIONS],
        money_total(F.sum("_whole"), F.sum("_micros"), F.sum("_rest")).alias("revenue"),
        F.min("_first").alias("first_event"),
        F.max("_last").alias("last_event"),
        F.sum("_timed").cast("bigint").alias("event_count"),
    )
    return final_stage(per_user).select(
        *by,
        "user_id",
        "journey_path",
        "first_event",
        "last_event",
        "event_count",
        *DIMENSIONS,
        "revenue",
        "journey_duration_hours",
        "final_stage",
    )


def top_revenue_users(users: DataFrame, n: int = 100, by: Sequence[str] = BY, ties: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per group the ``n`` users with most revenue (equal ones in the order of ``ties``), with ``rank``.

    The row-number filter becomes a per-partition group limit before the
    shuffle, so each input split sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(F.col("revenue").desc(), *ties)
    return users.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_journeys(events: DataFrame, users: DataFrame, n: int = 100, by: Sequence[str] = BY) -> DataFrame:
    """Journeys of the top ``n`` revenue users per group.

    Users are chosen first; paths are built only for their events, which a
    semi-join against the chosen users (at most ``n`` per group) selects.
    """
    top = final_stage(top_revenue_users(users, n, by))
    chosen = events.join(top.select(*by, "user_id"), [*by, "user_id"], "left_semi")
    return top.join(journey_paths(chosen, by), [*by, "user_id"]).select(
        *by, "rank", "user_id", "journey_path", "event_count", "revenue", "journey_duration_hours", "final_stage"
    )


def journey_summary(top: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Journeys, purchasers, mean events and mean duration over the chosen journeys."""
    return top.groupBy(*by).agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("final_stage") == F.lit("purchase")).alias("purchased"),
        F.avg("event_count").alias("avg_events"),
        F.avg("journey_duration_hours").alias("avg_duration_hours"),
    )


def final_stage_distribution(top: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Journeys per furthest stage, zeros included, four rows per group."""
    order = list(reversed(STAGES))
    wide = top.groupBy(*by).agg(*[F.count_if(F.col("final_stage") == F.lit(s)).alias(s) for s in order])
    rows = F.array(*[F.struct(F.lit(s).alias("final_stage"), F.col(s).alias("journeys")) for s in order])
    return wide.select(*by, F.inline(rows))
