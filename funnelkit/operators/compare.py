"""Saved segment comparisons (A against B within one tenant).

Events are split before the user rollup: side A holds the tenant's events
whose chosen dimension equals ``segment_a`` exactly, side B likewise, so a
user whose dimension changes can be on both sides. Each pair side is a
``(tenant, dimension, value)`` key that events meet through an equi-join;
all pairs are then rolled up in one aggregation keyed by
``(pair_id, side, user)``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.exprs import exact_sum, pct_or_zero, r2, ratio
from funnelkit.operators.funnel import COUNT_COLUMNS, stage_rows
from funnelkit.operators.rollup import user_rollup
from funnelkit.schema import DIMENSIONS, FLAGS

SIDES = ("a", "b")
SIGNIFICANCE_LEVEL = 0.05


def side_events(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Events tagged with ``pair_id`` and ``side`` (``a`` or ``b``); an event may carry both.

    Pair sides become rows ``(tenant, dimension, value)`` and each event is
    offered once per dimension, so events meet only the sides they match
    through one equi-join, instead of every pair of their tenant.
    """
    sides = pairs.select(
        "pair_id",
        "company_id",
        F.col("segment_column").alias("_dimension"),
        F.inline(
            F.array(
                F.struct(F.lit("a").alias("side"), F.col("segment_a").alias("_value")),
                F.struct(F.lit("b").alias("side"), F.col("segment_b").alias("_value")),
            )
        ),
    )
    offered = events.select(
        "*",
        F.inline(F.array(*[F.struct(F.lit(d).alias("_dimension"), F.col(d).alias("_value")) for d in DIMENSIONS])),
    )
    return offered.join(sides, ["company_id", "_dimension", "_value"]).drop("_dimension", "_value")


def _side_users(events: DataFrame, pairs: DataFrame) -> DataFrame:
    return user_rollup(side_events(events, pairs), ("pair_id", "side", "company_id"))


def segment_stage_comparison(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair and stage: both sides' counts and step rates, difference and lift.

    ``rate_lift`` is the difference relative to B in percent (null when B's
    rate is 0). Pairs where a side has no events give no rows.
    """
    users = _side_users(events, pairs)
    wide = users.groupBy("pair_id", "side").agg(*[F.count_if(F.col(f)).alias(n) for f, n in zip(FLAGS, COUNT_COLUMNS)])
    rows = stage_rows(wide, ("pair_id", "side"))
    rows = rows.withColumn(
        "rate", F.when(F.col("order") == 0, F.lit(100.0)).otherwise(pct_or_zero("count", "prev_count"))
    )
    both = rows.groupBy("pair_id", "stage", "order").agg(
        *[F.max(F.when(F.col("side") == s, F.col("count"))).alias(f"{s}_count") for s in SIDES],
        *[F.max(F.when(F.col("side") == s, F.col("rate"))).alias(f"{s}_rate") for s in SIDES],
    )
    both = both.where(F.col("a_count").isNotNull() & F.col("b_count").isNotNull())
    diff = F.col("a_rate") - F.col("b_rate")
    return both.select(
        "pair_id",
        "stage",
        "order",
        "a_count",
        "b_count",
        "a_rate",
        "b_rate",
        diff.alias("rate_diff"),
        r2(ratio(diff, "b_rate") * F.lit(100.0)).alias("rate_lift"),
    )


def segment_summary_comparison(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair: users, purchases, conversion, revenue and ARPU per side, differences, lifts and winner.

    ``status`` is ``no_data`` (other columns null) when a side has no
    events. Differences and lifts use unrounded values; lifts are 0 when B's
    value is 0 (ARPU: 0 or below). The winner has the higher conversion,
    ``tie`` when equal.
    """
    tagged = side_events(events, pairs)
    counts = tagged.groupBy("pair_id").agg(*[F.count_if(F.col("side") == s).alias(f"{s}_events") for s in SIDES])
    users = user_rollup(tagged, ("pair_id", "side", "company_id"))
    per_side = users.groupBy("pair_id", "side").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("purchased")).alias("purchases"),
        exact_sum("revenue").alias("revenue"),
    )
    wide = per_side.groupBy("pair_id").agg(
        *[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for s in SIDES for c in ("users", "purchases", "revenue")]
    )
    base = (
        pairs.select("pair_id", "segment_a", "segment_b")
        .join(counts, "pair_id", "left")
        .join(wide, "pair_id", "left")
        .withColumns({f"{s}_events": F.coalesce(F.col(f"{s}_events"), F.lit(0)).cast("bigint") for s in SIDES})
    )
    ok = (F.col("a_events") > 0) & (F.col("b_events") > 0)

    def only_ok(c):
        return F.when(ok, c)

    conv = {s: ratio(f"{s}_purchases", f"{s}_users") * F.lit(100.0) for s in SIDES}
    arpu = {s: ratio(f"{s}_revenue", f"{s}_users") for s in SIDES}
    conv_diff = conv["a"] - conv["b"]
    arpu_diff = arpu["a"] - arpu["b"]
    return base.select(
        "pair_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("no_data")).alias("status"),
        "a_events",
        "b_events",
        only_ok(F.col("a_users")).cast("bigint").alias("a_users"),
        only_ok(F.col("b_users")).cast("bigint").alias("b_users"),
        only_ok(F.col("a_purchases")).cast("bigint").alias("a_purchases"),
        only_ok(F.col("b_purchases")).cast("bigint").alias("b_purchases"),
        only_ok(r2(conv["a"])).alias("a_conversion_rate"),
        only_ok(r2(conv["b"])).alias("b_conversion_rate"),
        only_ok(r2("a_revenue")).alias("a_revenue"),
        only_ok(r2("b_revenue")).alias("b_revenue"),
        only_ok(r2(arpu["a"])).alias("a_arpu"),
        only_ok(r2(arpu["b"])).alias("b_arpu"),
        only_ok(r2(conv_diff)).alias("conversion_diff"),
        only_ok(F.when(conv["b"] == 0, F.lit(0.0)).otherwise(r2(ratio(conv_diff, conv["b"]) * F.lit(100.0)))).alias("conversion_lift"),
        only_ok(r2(arpu_diff)).alias("arpu_diff"),
        only_ok(F.when(arpu["b"] <= 0, F.lit(0.0)).otherwise(r2(ratio(arpu_diff, arpu["b"]) * F.lit(100.0)))).alias("arpu_lift"),
        only_ok(
            F.when(conv["a"] > conv["b"], F.col("segment_a")).when(conv["a"] < conv["b"], F.col("segment_b")).otherwise(F.lit("tie"))
        ).alias("winner"),
    )


def segment_significance(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair: a two-sided two-proportion z-test of conversion to purchase.

    The winner is the side with the higher rate, named only when the p-value is
    below ``SIGNIFICANCE_LEVEL``. ``status`` is ``no_data`` (later columns null)
    when a side has no users. ``z`` is 0 when nobody or everybody purchased.
    """

    # Spark has no error function; the table has one row per pair.
    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore").astype("float64")

    sides = _side_users(events, pairs).groupBy("pair_id").agg(
        *[F.count_if(F.col("side") == s).alias(f"{s}_users") for s in SIDES],
        *[F.count_if((F.col("side") == s) & F.col("purchased")).alias(f"{s}_purchases") for s in SIDES],
    )
    tested = sides.where((F.col("a_users") > 0) & (F.col("b_users") > 0))
    pooled = ratio(F.col("a_purchases") + F.col("b_purchases"), F.col("a_users") + F.col("b_users"))
    spread = F.sqrt(pooled * (1 - pooled) * (ratio(F.lit(1), "a_users") + ratio(F.lit(1), "b_users")))
    tested = tested.withColumns({f"{s}_rate": ratio(f"{s}_purchases", f"{s}_users") for s in SIDES})
    tested = tested.withColumn("z", F.when(spread > 0, F.try_divide(F.col("a_rate") - F.col("b_rate"), spread)).otherwise(F.lit(0.0)))
    tested = tested.withColumn("p", two_sided("z")).withColumn("significant", F.col("p") < SIGNIFICANCE_LEVEL)
    higher = F.when(F.col("z") > 0, F.col("segment_a")).otherwise(F.col("segment_b"))
    return pairs.select("pair_id", "segment_a", "segment_b").join(tested, "pair_id", "left").select(
        "pair_id",
        F.when(F.col("a_users").isNull(), F.lit("no_data")).otherwise(F.lit("ok")).alias("status"),
        *[f"{s}_{c}" for c in ("users", "purchases", "rate") for s in SIDES],
        "z",
        F.round("p", 6).alias("p_value"),
        "significant",
        F.when(F.col("significant"), higher).alias("winner"),
    )
