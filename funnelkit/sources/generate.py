"""Seeded demo events, generated in parallel, and the load-or-generate entry point.

Each user draws its dimensions once, always visits, and reaches each later
stage with a probability that depends on its source and device, after a
random delay; purchases carry a log-normal amount. Every random draw is a
hash of ``(seed, user, draw number)``, so the output is the same whatever
the partitioning, and users are generated independently on the executors.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.schema import DIMENSIONS

# Category weights of the demo population, in the order they are drawn.
SOURCE_WEIGHTS = (
    ("organic", 0.25),
    ("paid_search", 0.20),
    ("social", 0.18),
    ("email", 0.15),
    ("referral", 0.12),
    ("direct", 0.10),
)
DEVICE_WEIGHTS = (("desktop", 0.45), ("mobile", 0.45), ("tablet", 0.10))
COUNTRY_WEIGHTS = (
    ("USA", 0.30),
    ("UK", 0.12),
    ("Canada", 0.10),
    ("Germany", 0.10),
    ("France", 0.08),
    ("Australia", 0.07),
    ("Brazil", 0.06),
    ("India", 0.06),
    ("Japan", 0.05),
    ("Other", 0.06),
)

# Conversion boosts by source and for desktop, and per-step base rates and caps.
SOURCE_BOOST = {"email": 1.15, "referral": 1.15, "paid_search": 1.10}
DESKTOP_BOOST = 1.05
SIGNUP_RATE, SIGNUP_CAP = 0.45, 0.65
ACTIVATION_RATE, ACTIVATION_CAP = 0.55, 0.70
PURCHASE_RATE, PURCHASE_CAP = 0.50, 0.60

# Purchase amounts: log-normal(mean 3.5, sigma 0.8) clipped to [9.99, 999.99], 2 decimals.
REVENUE_MU, REVENUE_SIGMA, REVENUE_MIN, REVENUE_MAX = 3.5, 0.8, 9.99, 999.99

# Visits start in the first (span - 30) days of the calendar.
VISIT_TAIL_DAYS = 30

MANTISSA = float(1 << 53)


def uniform(seed: int, key: Column, draw: int) -> Column:
    """A uniform in [0, 1) from a hash of the seed, the user key and the draw number."""
    h = F.xxhash64(F.lit(seed), key, F.lit(draw))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(MANTISSA)


def int_below(u: Column, n: int | Column) -> Column:
    """An integer in ``[0, n)`` from a uniform."""
    return F.floor(u * n).cast("int")


def categorical(u: Column, weights) -> Column:
    """A category drawn by cumulative weights."""
    total = sum(w for _, w in weights)
    expr = F.lit(weights[-1][0])
    acc = 0.0
    branches = []
    for name, w in weights[:-1]:
        acc += w / total
        branches.append((acc, name))
    for edge, name in reversed(branches):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return expr


def generate_events(users: DataFrame, start_date: str = "2024-01-01", end_date: str = "2024-12-31", seed: int = 42) -> DataFrame:
    """Demo events for every row of ``users`` (a ``user_id`` column), ordered columns of the event log.

    Output: ``user_id, event_name, event_timestamp, traffic_source, device,
    country, revenue``.
    """
    key = F.col("user_id").cast("string")
    start = dt.date.fromisoformat(start_date)
    span = (dt.date.fromisoformat(end_date) - start).days
    visit_days = max(1, span - VISIT_TAIL_DAYS)

    def u(i: int) -> Column:
        return uniform(seed, key, i)

    source = categorical(u(1), SOURCE_WEIGHTS)
    device = categorical(u(2), DEVICE_WEIGHTS)
    country = categorical(u(3), COUNTRY_WEIGHTS)
    base = users.select(key.alias("user_id"), source.alias("traffic_source"), device.alias("device"), country.alias("country"))

    boost = F.lit(1.0)
    for s, b in SOURCE_BOOST.items():
        boost = F.when(F.col("traffic_source") == s, F.lit(b)).otherwise(boost)
    boost = boost * F.when(F.col("device") == "desktop", F.lit(DESKTOP_BOOST)).otherwise(F.lit(1.0))

    origin = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp_ntz")

    def minutes(c: Column) -> Column:
        return F.make_dt_interval(F.lit(0), F.lit(0), c)

    visit = origin + F.make_dt_interval(int_below(u(4), visit_days), int_below(u(5), 24), int_below(u(6), 60))
    signup_at = F.col("_visit") + minutes(int_below(u(8), 48 * 60))
    activation_at = F.col("_signup") + F.make_dt_interval(int_below(u(10), 7), int_below(u(11), 24), int_below(u(12), 60))
    purchase_at = F.col("_activation") + F.make_dt_interval(int_below(u(14), 14), int_below(u(15), 24), int_below(u(16), 60))
    normal = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u(17))) * F.cos(F.lit(2 * math.pi) * u(18))
    amount = F.round(F.least(F.greatest(F.exp(F.lit(REVENUE_MU) + F.lit(REVENUE_SIGMA) * normal), F.lit(REVENUE_MIN)), F.lit(REVENUE_MAX)), 2)

    staged = (
        base.withColumn("_boost", boost)
        .withColumn("_visit", visit)
        .withColumn("_signed", u(7) < F.least(F.lit(SIGNUP_RATE) * F.col("_boost"), F.lit(SIGNUP_CAP)))
        .withColumn("_signup", signup_at)
        .withColumn("_activated", F.col("_signed") & (u(9) < F.least(F.lit(ACTIVATION_RATE) * F.col("_boost"), F.lit(ACTIVATION_CAP))))
        .withColumn("_activation", activation_at)
        .withColumn("_purchased", F.col("_activated") & (u(13) < F.least(F.lit(PURCHASE_RATE) * F.col("_boost"), F.lit(PURCHASE_CAP))))
        .withColumn("_purchase", purchase_at)
    )
    zero = F.lit(0.0)
    events = F.array(
        F.struct(F.lit("visit").alias("event_name"), F.col("_visit").alias("event_timestamp"), zero.alias("revenue")),
        F.when(F.col("_signed"), F.struct(F.lit("signup").alias("event_name"), F.col("_signup").alias("event_timestamp"), zero.alias("revenue"))),
        F.when(F.col("_activated"), F.struct(F.lit("activation").alias("event_name"), F.col("_activation").alias("event_timestamp"), zero.alias("revenue"))),
        F.when(F.col("_purchased"), F.struct(F.lit("purchase").alias("event_name"), F.col("_purchase").alias("event_timestamp"), amount.alias("revenue"))),
    )
    return staged.select("user_id", *DIMENSIONS, F.inline(F.filter(events, lambda e: e.isNotNull()))).select(
        "user_id", "event_name", "event_timestamp", *DIMENSIONS, "revenue"
    )


def load_or_generate(spark: SparkSession, path: str, users: DataFrame, **kwargs) -> DataFrame:
    """Read the demo event file at ``path``; if it does not exist, generate it from ``users``,
    write it (never over an existing file) and read it back."""
    from funnelkit.sources.files import CSV_OPTIONS

    reader = spark.read.options(**CSV_OPTIONS).schema(
        "user_id string, event_name string, event_timestamp timestamp_ntz, traffic_source string, "
        "device string, country string, revenue double"
    )
    try:
        return reader.csv(path)
    except AnalysisException:
        pass  # no demo file yet
    generate_events(users, **kwargs).write.mode("ignore").options(**CSV_OPTIONS).csv(path)
    return reader.csv(path)
