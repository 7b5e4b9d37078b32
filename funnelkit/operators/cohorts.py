"""Acquisition cohorts: funnel counts by the week or month of a user's first visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.exprs import clean_amount, exact_sum, pct_or_zero, ratio
from funnelkit.schema import FLAGS

BY = ("company_id",)


def cohort_funnel(users: DataFrame, period: str = "week", by: Sequence[str] = BY) -> DataFrame:
    """Users grouped by the Monday (``week``) or first day (``month``) of their first visit.

    Users without a timed exact visit are left out. Revenue counts purchase
    events only. Rates are percent, half to even, 0 on a zero denominator.
    This is an acquisition view, not a retention matrix.
    """
    unit = "week" if period == "week" else "month"
    cohort = F.trunc(F.to_date("first_visit"), unit)
    agg = (
        users.where(F.col("first_visit").isNotNull())
        .withColumn("cohort", cohort)
        .groupBy(*by, "cohort")
        .agg(
            *[F.count_if(F.col(f)).alias(n) for f, n in zip(FLAGS, ("visits", "signups", "activations", "purchases"))],
            exact_sum("purchase_revenue").alias("revenue"),
            F.count(F.lit(1)).alias("users"),
        )
    )
    return agg.select(
        *by,
        "cohort",
        "visits",
        "signups",
        "activations",
        "purchases",
        "revenue",
        "users",
        pct_or_zero("signups", "visits").alias("visit_to_signup_rate"),
        pct_or_zero("activations", "signups").alias("signup_to_activation_rate"),
        pct_or_zero("purchases", "activations").alias("activation_to_purchase_rate"),
        pct_or_zero("purchases", "visits").alias("overall_conversion_rate"),
    )


def cohort_retention(events: DataFrame, users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Weekly retention of acquisition cohorts: the share of each cohort active in each later week.

    A user's cohort is the Monday of the week of their first timed exact
    visit; they are active in a week when they have any timed event in it.
    Weeks before the cohort week are ignored. ``week_offset`` counts weeks
    from the cohort week (0 is the cohort week itself); ``retention`` is the
    percent of the cohort active, half to even. Activity is first reduced to
    one row per user and week, so a very active user adds one row per week.
    """
    week = F.trunc(F.to_date("event_timestamp"), "week")
    active = events.where(F.col("event_timestamp").isNotNull()).select(*by, "user_id", week.alias("week")).distinct()
    cohort = users.where(F.col("first_visit").isNotNull()).select(
        *by, "user_id", F.trunc(F.to_date("first_visit"), "week").alias("cohort")
    )
    sizes = cohort.groupBy(*by, "cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    offsets = (
        active.join(cohort, [*by, "user_id"])
        .withColumn("week_offset", (F.datediff("week", "cohort") / F.lit(7)).cast("int"))
        .where(F.col("week_offset") >= 0)
        .groupBy(*by, "cohort", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return offsets.join(sizes, [*by, "cohort"]).select(
        *by,
        "cohort",
        "week_offset",
        "cohort_users",
        "active_users",
        pct_or_zero("active_users", "cohort_users").alias("retention"),
    )


def cohort_revenue_curve(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Purchase revenue of monthly acquisition cohorts, month by month, and its running total per user.

    A user's cohort is the month of their first timed exact visit. Every cohort
    has a row for each month up to the latest event of its group. Purchases made
    before the cohort's month count in month 0; those without a time are left
    out. Events are first reduced to one row per user and month, so the window
    over a user is short however many events that user has.
    """
    timed = events.where(F.col("event_timestamp").isNotNull())
    name, ts = F.col("event_name"), F.col("event_timestamp")
    month = F.trunc(F.to_date("event_timestamp"), "month")
    monthly = timed.groupBy(*by, "user_id", month.alias("month")).agg(
        F.min(F.when(name == "visit", ts)).alias("first_visit"),
        exact_sum(F.when(name == "purchase", clean_amount("revenue")).otherwise(F.lit(0.0))).alias("revenue"),
    )
    first = F.min("first_visit").over(Window.partitionBy(*by, "user_id"))
    placed = monthly.withColumn("cohort", F.trunc(F.to_date(first), "month")).where(F.col("cohort").isNotNull())
    totals = placed.groupBy(*by, "cohort", F.greatest("month", "cohort").alias("month")).agg(
        exact_sum("revenue").alias("revenue"), F.count_if(F.col("month") == F.col("cohort")).alias("users")
    )
    cohorts = totals.groupBy(*by, "cohort").agg(
        F.sum("users").alias("users"), F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("earned")
    )
    latest = timed.groupBy(*by).agg(F.trunc(F.to_date(F.max("event_timestamp")), "month").alias("last_month"))
    months = F.sequence("cohort", "last_month", F.expr("INTERVAL 1 MONTH"))
    rows = cohorts.join(latest, list(by)).select(*by, "cohort", "users", "earned", F.posexplode(months).alias("month_offset", "month"))
    so_far = Window.partitionBy(*by, "cohort").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("revenue", F.coalesce(F.try_element_at("earned", "month"), F.lit(0.0)))
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far))
        .select(*by, "cohort", "month_offset", "users", "revenue", "cumulative_revenue", ratio("cumulative_revenue", "users").alias("revenue_per_user"))
    )
