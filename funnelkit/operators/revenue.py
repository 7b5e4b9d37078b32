"""Revenue reports over the user table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.exprs import exact_avg, exact_sum, pct_or_zero, r2, ratio_or
from funnelkit.functions.quantiles import equal_width_histogram, exact_quantiles
from funnelkit.operators.timing import approx_quantiles
from funnelkit.session import work_dir

BY = ("company_id",)


def revenue_summary(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Total revenue, ARPU, ARPPU, paying users and conversion to paid.

    "Paying" is the purchase flag; ARPPU divides everyone's revenue by the
    paying users. Ratios use unrounded revenue and are 0 on a zero
    denominator.
    """
    agg = users.groupBy(*by).agg(
        exact_sum("revenue").alias("_revenue"),
        F.count_if(F.col("purchased")).alias("paying_users"),
        F.count(F.lit(1)).alias("total_users"),
    )
    return agg.select(
        *by,
        r2("_revenue").alias("total_revenue"),
        r2(ratio_or("_revenue", "total_users")).alias("arpu"),
        r2(ratio_or("_revenue", "paying_users")).alias("arppu"),
        "paying_users",
        "total_users",
        pct_or_zero("paying_users", "total_users").alias("conversion_to_paid"),
    )


def revenue_distribution(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of purchasers' revenue.

    Purchasers are read twice (moments and quartiles), so they are
    checkpointed once first.
    """
    work_dir(users.sparkSession)
    buyers = users.where(F.col("purchased")).select(*by, "revenue").checkpoint(eager=True)
    moments = buyers.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        exact_avg("revenue").alias("mean"),
        F.stddev_samp("revenue").alias("std"),
        F.min("revenue").alias("min"),
        F.max("revenue").alias("max"),
    )
    q = exact_quantiles(buyers, list(by), "revenue", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    return moments.join(q, list(by)).select(*by, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def revenue_histogram(users: DataFrame, by: Sequence[str] = BY, bins: int = 30) -> DataFrame:
    """Users with positive revenue in ``bins`` equal-width revenue bins."""
    return equal_width_histogram(users.where(F.col("revenue") > 0), list(by), "revenue", bins)


def approx_revenue_quantiles(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sketch-based revenue quantiles of purchasers, rank error within 1e-4."""
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9, "q99": 0.99}
    return approx_quantiles(users.where(F.col("purchased")), list(by), "revenue", probs)
