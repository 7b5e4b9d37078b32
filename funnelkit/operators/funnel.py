"""Stage counts, conversion rates, drop-offs and headline summaries.

All reports here start from the user rollup and aggregate it once more by
the grouping columns (``by``), so one job serves one funnel, every tenant or
every saved view. Long four-row tables are produced with ``inline`` over the
wide counts, which needs no window and no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.exprs import (
    clean_amount,
    exact_sum,
    pct_or_zero,
    round_half_away,
    stage_flag,
)
from funnelkit.schema import FLAGS, STAGES

COUNT_COLUMNS = ("visits", "signups", "activations", "purchases")


def wide_counts(users: DataFrame, by: Sequence[str] = ("company_id",), names: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Users per stage flag as four columns, plus ``users`` and ``revenue``."""
    aggs = [F.count_if(F.col(f)).alias(n) for f, n in zip(FLAGS, names)]
    aggs += [F.count(F.lit(1)).alias("users"), exact_sum("revenue").alias("revenue")]
    return users.groupBy(*by).agg(*aggs)


def stage_rows(wide: DataFrame, by: Sequence[str] = ("company_id",), names: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Unpivot wide counts to four rows per group with the previous stage's count."""
    structs = []
    for order, (stage, n) in enumerate(zip(STAGES, names)):
        prev = F.col(names[order - 1]) if order else F.col(n)
        structs.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(order).alias("order"),
                F.col(n).cast("bigint").alias("count"),
                prev.cast("bigint").alias("prev_count"),
                F.col(names[0]).cast("bigint").alias("first_count"),
            )
        )
    return wide.select(*by, F.inline(F.array(*structs)))


def funnel_counts(users: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Users reaching each stage: four rows per group, zeros included."""
    return stage_rows(wide_counts(users, by), by).select(*by, "stage", "order", "count")


def conversion_rates(users: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Step and overall rates and drop-offs per stage.

    The entry stage has step rate 100 and no drop-off. Later stages compare
    with the previous stage's count (rate 0 when it is 0); overall compares
    with visitors. Stages are independent, so rates can exceed 100 and
    drop-offs can be negative; nothing is clamped.
    """
    rows = stage_rows(wide_counts(users, by), by)
    step = F.when(F.col("order") == 0, F.lit(100.0)).otherwise(pct_or_zero("count", "prev_count"))
    return rows.select(
        *by,
        "stage",
        "order",
        "count",
        step.alias("step_conversion_rate"),
        pct_or_zero("count", "first_count").alias("overall_conversion_rate"),
        F.when(F.col("order") == 0, F.lit(0)).otherwise(F.col("prev_count") - F.col("count")).cast("bigint").alias("dropoff_count"),
        (F.lit(100.0) - step).alias("dropoff_rate"),
    )


def funnel_summary(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per group: stage counts, total revenue and four rates.

    Rates are percent, rounded half away from zero, and null on a zero
    denominator.
    """
    wide = wide_counts(users, by, ("visit_count", "signup_count", "activation_count", "purchase_count"))

    def rate(num: str, den: str):
        return round_half_away(F.col(num).cast("double") * F.lit(100.0) / F.when(F.col(den) != 0, F.col(den).cast("double")))

    return wide.select(
        *by,
        "visit_count",
        "signup_count",
        "activation_count",
        "purchase_count",
        F.col("revenue").alias("total_revenue"),
        rate("signup_count", "visit_count").alias("visit_to_signup_rate"),
        rate("activation_count", "signup_count").alias("signup_to_activation_rate"),
        rate("purchase_count", "activation_count").alias("activation_to_purchase_rate"),
        rate("purchase_count", "visit_count").alias("overall_conversion_rate"),
    )


def funnel_kpis(users: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Headline row per group; rates are 0 on a zero denominator."""
    wide = wide_counts(users, by, ("visitors", "signups", "activations", "purchases"))
    return wide.select(
        *by,
        "visitors",
        "signups",
        "activations",
        "purchases",
        F.col("revenue").alias("total_revenue"),
        pct_or_zero("signups", "visitors").alias("visit_to_signup"),
        pct_or_zero("activations", "signups").alias("signup_to_activation"),
        pct_or_zero("purchases", "activations").alias("activation_to_purchase"),
        pct_or_zero("purchases", "visitors").alias("overall"),
    )


def biggest_dropoff(rates: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Per group, the non-entry stage with the highest drop-off rate (earliest on a tie).

    Groups whose highest drop-off rate is 0 or below give no row. Each group
    has at most three candidate rows and is already clustered by ``by``.
    """
    w = Window.partitionBy(*by).orderBy(F.col("dropoff_rate").desc(), F.col("order").asc())
    ranked = rates.where(F.col("order") > 0).withColumn("_rank", F.row_number().over(w))
    return ranked.where((F.col("_rank") == 1) & (F.col("dropoff_rate") > 0)).select(
        *by, "stage", "dropoff_rate", "dropoff_count"
    )



def daily_trend(events: DataFrame, by: Sequence[str] = ("company_id",)) -> DataFrame:
    """Per group and event day: users with each stage that day, purchase revenue and same-day rates.

    Only rows with a time count. A user counts for a stage on every day they
    have a row named exactly that stage. Rates are percent, half to even, 0
    on a zero denominator. The first aggregation is keyed by day and user,
    so a very active user is split by day before the per-day counts.
    """
    name = F.col("event_name")
    amount = F.when(name == F.lit("purchase"), clean_amount("revenue")).otherwise(F.lit(0.0))
    per_user = (
        events.where(F.col("event_timestamp").isNotNull())
        .withColumn("event_date", F.to_date("event_timestamp"))
        .groupBy(*by, "event_date", "user_id")
        .agg(*[stage_flag(name, s).alias(f) for s, f in zip(STAGES, FLAGS)], exact_sum(amount).alias("_revenue"))
    )
    counts = per_user.groupBy(*by, "event_date").agg(
        *[F.count_if(F.col(f)).alias(n) for f, n in zip(FLAGS, ("visitors", "signups", "activations", "purchases"))],
        exact_sum("_revenue").alias("purchase_revenue"),
    )
    return counts.select(
        *by,
        "event_date",
        "visitors",
        "signups",
        "activations",
        "purchases",
        "purchase_revenue",
        pct_or_zero("signups", "visitors").alias("visit_to_signup_rate"),
        pct_or_zero("activations", "signups").alias("signup_to_activation_rate"),
        pct_or_zero("purchases", "activations").alias("activation_to_purchase_rate"),
    )
