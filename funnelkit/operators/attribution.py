"""Channel attribution: credit purchases to the traffic sources of the visits before them.

A touch of a purchase is any earlier visit of the same user with a traffic source.
Which touch was first or last, and how many there were, are running values over a
user's events. One window per user would sort a placeholder user's share of the
whole log in one task, so a user's events are cut into hours: windows inside the
hours find the values of that hour, and a window over the user's hours, one row
each, carries them on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.exprs import clean_amount, exact_sum, truncate_time

BY = ("company_id",)


def _either_sum(a: Column, b: Column) -> Column:
    """``a + b`` where one may be missing; null if both are."""
    return F.coalesce(a + b, a, b)


def channel_attribution(events: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Purchase revenue per ``(*by, traffic_source)`` by first, last and every touch.

    The first and last touch get a purchase's whole amount, or all touches get equal
    shares. Touches come before the purchase by time, then ``event_id``. Purchases
    without touches, such as those without a time, are credited to a null source, so
    each column adds up to the purchase revenue. A source has a row if it touched a
    purchase. Null and NaN amounts count 0.
    """
    user = [*by, "user_id"]
    name, ts = F.col("event_name"), F.col("event_timestamp")
    bought = name == "purchase"
    touched = (name == "visit") & F.col("traffic_source").isNotNull() & ts.isNotNull()
    rows = events.where(bought | touched).select(
        *user,
        "event_id",
        ts.alias("ts"),
        truncate_time(ts, "hour").alias("hour"),
        F.when(touched, F.col("traffic_source")).alias("source"),
        F.when(bought, clean_amount("revenue")).alias("amount"),
    )
    timed = rows.where("ts is not null")

    in_hour = Window.partitionBy(*user, "hour").orderBy("ts", "event_id")
    hours_before = Window.partitionBy(*user).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours_after = Window.partitionBy(*user).orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = in_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    order = F.when(F.col("source").isNotNull(), F.struct("ts", "event_id"))
    hours = timed.groupBy(*user, "hour").agg(
        F.count("source").alias("touches"), F.min_by("source", order).alias("first"), F.max_by("source", order).alias("last")
    )
    before = hours.select(
        *user,
        "hour",
        F.coalesce(F.sum("touches").over(hours_before), F.lit(0)).alias("touches_before"),
        F.first("first", ignorenulls=True).over(hours_before).alias("first_before"),
        F.last("last", ignorenulls=True).over(hours_before).alias("last_before"),
    )
    touches = F.col("touches_before") + F.count("source").over(so_far)
    known = timed.join(before, [*user, "hour"]).select(
        *timed.columns,
        F.coalesce("first_before", F.first("source", ignorenulls=True).over(so_far)).alias("first_touch"),
        F.coalesce(F.last("source", ignorenulls=True).over(so_far), "last_before").alias("last_touch"),
        F.when(touches > 0, F.col("amount") / touches).alias("share"),
    )
    # A touch earns its share of every purchase after it.
    after = known.groupBy(*user, "hour").agg(F.sum("share").alias("shares")).select(
        *user, "hour", F.sum("shares").over(hours_after).alias("shares_after")
    )
    earned = known.where("source is not null or share is not null").join(after, [*user, "hour"]).select(
        *by, "source", _either_sum(F.col("shares_after"), F.sum("share").over(from_here)).alias("linear")
    )

    zero, amount = F.lit(0.0), F.col("amount")

    def credit(source: Column, first: Column, last: Column, linear: Column) -> Column:
        return F.struct(source.alias("traffic_source"), first.alias("first"), last.alias("last"), linear.alias("linear"))

    nobody = F.lit(None).cast("string")
    untouched = F.col("first_touch").isNull()
    purchases = known.select(*by, "amount", "first_touch", "last_touch").unionByName(
        rows.where("ts is null").select(*by, "amount", nobody.alias("first_touch"), nobody.alias("last_touch"))
    )
    whole = purchases.where("amount is not null").select(
        *by,
        F.inline(
            F.array(
                credit(F.col("first_touch"), amount, zero, F.when(untouched, amount).otherwise(zero)),
                credit(F.col("last_touch"), zero, amount, zero),
            )
        ),
    )
    shared = earned.where("source is not null and linear is not null").select(
        *by, F.col("source").alias("traffic_source"), zero.alias("first"), zero.alias("last"), "linear"
    )
    return whole.unionByName(shared).groupBy(*by, "traffic_source").agg(
        exact_sum("first").alias("first_touch_revenue"),
        exact_sum("last").alias("last_touch_revenue"),
        F.sum("linear").alias("linear_revenue"),
    )
