"""Column expressions shared by the reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: ColumnLike) -> Column:
    """Round to 2 decimals, half to even, on the binary value times 100.

    ``rint(x * 100) / 100`` agrees with NumPy and DuckDB's ``round_even``;
    Spark's ``bround`` rounds the decimal text of the double instead and
    differs at near-ties.
    """
    return F.rint(col(c) * F.lit(100.0)) / F.lit(100.0)


def round_half_away(c: ColumnLike) -> Column:
    """Round to 2 decimals, half away from zero, like SQL ``ROUND(x, 2)`` on a double."""
    x = col(c)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double; null when ``den`` is 0 or null (never raises)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or(num: ColumnLike, den: ColumnLike, default: float = 0.0) -> Column:
    """``num / den``, or ``default`` when ``den`` is 0."""
    return F.coalesce(ratio(num, den), F.lit(float(default)))


def pct_or_zero(num: ColumnLike, den: ColumnLike) -> Column:
    """Percent rounded half to even; 0 on a zero denominator."""
    return r2(ratio_or(num, den) * F.lit(100.0))


def pct_or_null(num: ColumnLike, den: ColumnLike) -> Column:
    """Percent rounded half to even; null on a zero denominator."""
    return r2(ratio(num, den) * F.lit(100.0))


def pct_zero_over_zero(num: ColumnLike, den: ColumnLike) -> Column:
    """Percent rounded half to even; 0 for 0/0 and null for n/0 with n > 0."""
    return F.when((col(den) == 0) & (col(num) == 0), F.lit(0.0)).otherwise(pct_or_null(num, den))


def clean_amount(c: ColumnLike) -> Column:
    """Revenue with null and NaN counted as 0; negatives kept."""
    return F.coalesce(F.nanvl(col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """``end - start`` in fractional hours at microsecond precision; null if either is null."""
    return micros_between(start, end) / F.lit(3.6e9)


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """``end - start`` of two zone-less times in microseconds, whatever the session's time zone."""
    seconds = (col(end) - col(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def truncate_time(ts: ColumnLike, unit: str) -> Column:
    """A zone-less time cut to its ``second`` or ``hour``, whatever the session's time zone."""
    second = F.extract(F.lit("SECOND"), col(ts))
    if unit == "second":
        return col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second % 1)
    return col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.extract(F.lit("MINUTE"), col(ts)), second)


def event_order_key(ts: ColumnLike = "event_timestamp", seq: ColumnLike = "event_id") -> Column:
    """Sort key of an event: time with nulls last, then the store sequence number."""
    return F.struct(col(ts).isNull().alias("no_time"), col(ts).alias("ts"), col(seq).alias("seq"))


def earliest_non_null(value: ColumnLike, ts: ColumnLike = "event_timestamp", seq: ColumnLike = "event_id") -> Column:
    """Aggregate: the value on the earliest row where it is not null.

    Earliest is by event time (nulls last), then sequence number. ``min_by``
    skips rows whose ordering key is null, so the key is nulled where the
    value is null.
    """
    v = col(value)
    return F.min_by(v, F.when(v.isNotNull(), event_order_key(ts, seq)))


def stage_flag(name: ColumnLike, stage: str) -> Column:
    """Aggregate: whether any row is named exactly ``stage``."""
    return F.coalesce(F.bool_or(col(name) == F.lit(stage)), F.lit(False))


def first_time_of(name: ColumnLike, stage: str, ts: ColumnLike = "event_timestamp") -> Column:
    """Aggregate: earliest non-null time among rows named exactly ``stage``."""
    return F.min(F.when(col(name) == F.lit(stage), col(ts)))


# Money is summed exactly: whole units and millionths in two integer sums, so
# the total does not depend on the order in which partial sums meet and the
# aggregation buffers stay fixed-width (hash aggregation). What these cannot
# hold, finer fractions and amounts of a billion or more, goes into a third sum.
MONEY = "decimal(38,6)"
MICROS = 1_000_000
LARGEST_EXACT = 1e9


def money_parts(c: ColumnLike) -> tuple[Column, Column, Column]:
    """Whole units and millionths of a money value as longs, and the rest as a double, to be summed."""
    x = col(c).cast("double")
    exact = F.when(F.abs(x) < LARGEST_EXACT, x).when(x.isNotNull(), F.lit(0.0))
    whole = F.floor(exact)
    micros = F.round((exact - whole) * F.lit(float(MICROS)))
    rest = x - (whole * F.lit(float(MICROS)) + micros) / F.lit(float(MICROS))
    return whole.cast("bigint"), micros.cast("bigint"), rest


def money_total(whole_sum: Column, micros_sum: Column, rest_sum: Column) -> Column:
    """The total of summed money parts, as a double."""
    exact = whole_sum.cast(MONEY) + micros_sum.cast(MONEY) / F.lit(MICROS).cast(MONEY)
    return exact.cast("double") + rest_sum


def exact_sum(c: ColumnLike) -> Column:
    """Aggregate: order-independent sum of a money column, returned as a double."""
    return money_total(*map(F.sum, money_parts(c)))


def exact_avg(c: ColumnLike) -> Column:
    """Aggregate: order-independent mean of a money column, as a double."""
    return (exact_sum(c) / F.count(col(c))).cast("double")
