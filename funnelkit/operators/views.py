"""Saved dashboard views: event filters, and the reports of every view refreshed together.

A view filters events by tenant (or all tenants), three segment lists and an
inclusive date range. Views are indexed by what they demand: their tenant, and one of the
segment values in one of their lists. An event is looked up under its own tenant and values
only, so it meets no more views than can match; the remaining filters run on those.
The lookup is an equi-join, which Spark broadcasts while the views are few. Each key is split
into ``PARTS`` by event id, so that one tenant's events are spread when they are many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.cohorts import cohort_funnel
from funnelkit.operators.funnel import conversion_rates, funnel_kpis
from funnelkit.operators.journeys import journey_summary, top_revenue_users
from funnelkit.operators.revenue import revenue_summary
from funnelkit.operators.rollup import final_stage, user_rollup
from funnelkit.operators.segments import funnel_breakdown, ltv_by_segment
from funnelkit.operators.timing import time_to_conversion_stats

# The list of allowed values that a view has for each segment dimension.
SEGMENT_LISTS = {"traffic_source": "traffic_sources", "device": "devices", "country": "countries"}
PARTS = 16
VIEW = ("filter_id",)


def _in_list(value: str, allowed: str):
    """True when the list is null or empty, else exact membership (a null value fails)."""
    lst = F.col(allowed)
    return F.when(lst.isNull() | (F.size(lst) == 0), F.lit(True)).otherwise(F.coalesce(F.array_contains(lst, F.col(value)), F.lit(False)))


def _view_index(views: DataFrame) -> DataFrame:
    """Each view under the keys (``_key``) of the events that may pass it.

    Its first segment list with values gives a key for each value; a view without lists has one key.
    """
    dimension, values = F.lit(""), F.array(F.lit(""))
    for name, allowed in reversed(SEGMENT_LISTS.items()):
        listed = F.size(allowed) > 0
        dimension, values = F.when(listed, name).otherwise(dimension), F.when(listed, F.array_distinct(allowed)).otherwise(values)
    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    indexed = views.withColumn("_dimension", dimension).withColumn("_value", F.explode(values)).withColumn("_part", F.explode(parts))
    return indexed.where("_value is not null").withColumn("_key", _key(*map(F.col, ("company_id", "_dimension", "_value", "_part"))))


def _key(tenant: Column, dimension: Column, value: Column, part: Column) -> Column:
    return F.struct(
        F.coalesce(tenant, F.lit(0)).cast("bigint").alias("tenant"),
        tenant.isNull().alias("all"),
        dimension.alias("dimension"),
        value.alias("value"),
        part.cast("int").alias("part"),
    )


def _event_keys(kinds: list[tuple[bool, str]]) -> Column:
    """The keys of an event: for each kind of key that some view has, ``(all tenants, dimension)``."""
    part = F.pmod(F.xxhash64("event_id"), F.lit(PARTS))
    keys = []
    for everyone, dimension in kinds:
        tenant = F.lit(None).cast("bigint") if everyone else F.col("company_id")
        value = F.col(dimension) if dimension else F.lit("")
        # A null value is in no list.
        keys.append(F.when(value.isNotNull(), _key(tenant, F.lit(dimension), value, part)))
    return F.array_compact(F.array(*keys))


def filter_events(events: DataFrame, views: DataFrame) -> DataFrame:
    """Events passing each view's filters, with the view's ``filter_id``.

    Date bounds: on or after ``start_date`` at midnight and before the day
    after ``end_date``; a null event time fails any bound. Filters act on
    events, before any user rollup.
    """
    index = _view_index(views)
    kinds = sorted((r["all"], r.dimension) for r in index.select("_key.all", "_key.dimension").distinct().collect())
    if not kinds:
        return events.withColumn("filter_id", F.lit(None).cast("bigint")).where(F.lit(False))
    ts = F.col("event_timestamp")
    start = F.col("start_date").cast("timestamp_ntz")
    end = F.date_add(F.col("end_date"), 1).cast("timestamp_ntz")
    cond = (
        _in_list("traffic_source", "traffic_sources")
        & _in_list("device", "devices")
        & _in_list("country", "countries")
        & (F.col("start_date").isNull() | F.coalesce(ts >= start, F.lit(False)))
        & (F.col("end_date").isNull() | F.coalesce(ts < end, F.lit(False)))
    )
    lookup = index.select("_key", "filter_id", *SEGMENT_LISTS.values(), "start_date", "end_date")
    joined = events.withColumn("_key", F.explode(_event_keys(kinds))).join(lookup, "_key")
    return joined.where(cond).drop("_key", *SEGMENT_LISTS.values(), "start_date", "end_date")


def filtered_view_funnels(filtered: DataFrame) -> DataFrame:
    """Stage counts, rates and drop-offs per view, from users built on the view's events only."""
    users = user_rollup(filtered, ("filter_id", "company_id"))
    return conversion_rates(users, ("filter_id",))


def _panel(report: DataFrame, name: str, dimension: str | None = None, item: str | None = None) -> DataFrame:
    """A report in long form: one row for each of its rows and numeric columns."""
    labels = {*VIEW, dimension, item}
    numbers = [c for c in report.columns if c not in labels]
    cells = F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in numbers))
    text = {n: F.col(c).cast("string") if c else F.lit("") for n, c in (("dimension", dimension), ("item", item))}
    return report.select(*VIEW, F.lit(name).alias("report"), *(c.alias(n) for n, c in text.items()), F.inline(cells))


def dashboard_panels(users: DataFrame) -> DataFrame:
    """Every report panel of every view in long form: ``filter_id, report, dimension, item, metric, value``.

    ``users`` is the user rollup of each view's events by view and tenant; a view's users form
    one group, whatever their tenants. It is read by each report, so it should be stored.
    """
    top = final_stage(top_revenue_users(users, by=VIEW, ties=("user_id", "company_id")))
    panels = [
        _panel(conversion_rates(users, VIEW), "conversion_rates", item="stage"),
        _panel(funnel_kpis(users, VIEW), "funnel_kpis"),
        _panel(funnel_breakdown(users, VIEW), "funnel_breakdown", "dimension", "value"),
        _panel(time_to_conversion_stats(users, VIEW), "time_to_conversion_stats", item="metric"),
        _panel(cohort_funnel(users, "week", VIEW), "cohort_funnel_weekly", item="cohort"),
        _panel(revenue_summary(users, VIEW), "revenue_summary"),
        _panel(ltv_by_segment(users, VIEW), "ltv_by_segment", "dimension", "value"),
        _panel(journey_summary(top, VIEW), "journey_summary"),
    ]
    together = panels[0]
    for panel in panels[1:]:
        together = together.unionByName(panel)
    return together


def apply_filters(
    events: DataFrame,
    traffic_sources=None,
    devices=None,
    countries=None,
    start_date=None,
    end_date=None,
) -> DataFrame:
    """One ad-hoc filter: three exact-match lists and an inclusive date range.

    ``None`` or an empty list means no filter on that field (an empty
    ``isin`` would match nothing, so it is skipped). The end day is included
    whole: times before the day after ``end_date`` pass. A null time fails
    any date bound. The predicates compare raw columns with literals, so
    they reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for column, allowed in (("traffic_source", traffic_sources), ("device", devices), ("country", countries)):
        if allowed:
            cond = cond & F.col(column).isin(list(allowed))
    ts = F.col("event_timestamp")
    if start_date is not None:
        cond = cond & (ts >= F.lit(start_date).cast("date").cast("timestamp_ntz"))
    if end_date is not None:
        cond = cond & (ts < F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz"))
    return events.where(cond)
