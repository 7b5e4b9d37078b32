"""Time to conversion: per-user transition times and their per-tenant statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.exprs import micros_between, r2
from funnelkit.functions.quantiles import equal_width_histogram, exact_quantiles
from funnelkit.operators.rollup import with_durations
from funnelkit.schema import TRANSITIONS
from funnelkit.session import work_dir

BY = ("company_id",)
DURATION_COLUMNS = tuple(c for _, c, _, _ in TRANSITIONS)


def time_to_conversion(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per user, hours between first occurrences of the stages; null when either is missing."""
    return with_durations(users).select(*by, "user_id", *DURATION_COLUMNS)


def durations_long(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Non-null transition times as ``(*by, metric, hours, micros)`` rows (``micros`` exact)."""
    pairs = F.array(
        *[
            F.struct(
                F.lit(label).alias("metric"),
                F.col(c).alias("hours"),
                micros_between(f"first_{a}", f"first_{b}").alias("micros"),
            )
            for label, c, a, b in TRANSITIONS
        ]
    )
    return (
        with_durations(users)
        .select(*by, F.inline(pairs))
        .where(F.col("hours").isNotNull())
    )


def time_to_conversion_stats(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Count, mean, exact median, sample deviation, min and max per transition, 2 dp.

    The durations are read twice (moments and median), so they are
    checkpointed once first.
    """
    work_dir(users.sparkSession)
    long = durations_long(users, by).checkpoint(eager=True)
    keys = [*by, "metric"]
    # The mean comes from the exact sum of microseconds, so it does not depend on
    # the order in which partial sums meet.
    moments = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        (F.sum("micros").cast("double") / F.count(F.lit(1)) / F.lit(3.6e9)).alias("mean_hours"),
        F.stddev_samp("hours").alias("std_hours"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
    )
    median = exact_quantiles(long, keys, "hours", {"median_hours": 0.5}).drop("n")
    return moments.join(median, keys).select(
        *keys,
        "count",
        r2("mean_hours").alias("mean_hours"),
        r2("median_hours").alias("median_hours"),
        r2("std_hours").alias("std_hours"),
        r2("min_hours").alias("min_hours"),
        r2("max_hours").alias("max_hours"),
    )


def duration_histogram(users: DataFrame, by: Sequence[str] = BY, bins: int = 30) -> DataFrame:
    """Transition times in ``bins`` equal-width bins per tenant and transition."""
    return equal_width_histogram(durations_long(users, by), [*by, "metric"], "hours", bins)


def box_stats(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, Tukey fences, whiskers and outlier counts per group (unrounded).

    The values are read twice (quartiles, then the tails against the
    fences), so they are checkpointed once first.
    """
    work_dir(values.sparkSession)
    values = values.select(*keys, value).checkpoint(eager=True)
    q = exact_quantiles(values, keys, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "lower_fence": F.col("q1") - F.lit(1.5) * F.col("iqr"),
            "upper_fence": F.col("q3") + F.lit(1.5) * F.col("iqr"),
        }
    )
    v = F.col(value)
    tails = (
        values.where(v.isNotNull())
        .join(q.select(*keys, "lower_fence", "upper_fence"), list(keys))
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("lower_fence"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("upper_fence"), v)).alias("whisker_high"),
            F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"),
        )
    )
    return q.join(tails, list(keys)).select(
        *keys, "q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "whisker_low", "whisker_high", "outliers"
    )


def duration_box_stats(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return box_stats(durations_long(users, by), [*by, "metric"], "hours")


def approx_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: dict, accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's mergeable quantile sketch, rank error at most ``1 / accuracy``.

    Each result is a value present in the data. The sketch is built with a
    partial aggregate, so memory per group stays bounded however large the
    group is. ``n`` is the exact count.
    """
    sketch = F.percentile_approx(F.col(value), [float(p) for p in probs.values()], accuracy)
    agg = values.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def approx_duration_quantiles(users: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return approx_quantiles(durations_long(users, by), [*by, "metric"], "hours", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
