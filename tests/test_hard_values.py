"""Values at the edges of what the reports and upload rules accept. All rows are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.exprs import exact_sum, hours_between, truncate_time


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([4e-7] * 10, 4e-6), ([1e20, 1.0], 1e20), ([math.inf, 1.0], math.inf), ([9.99] * 100, 999.0), ([0.1, 0.2, -0.3], 0.0), ([None], None)],
)
def test_sums_lose_nothing(spark, amounts, total):
    got = spark.createDataFrame([(a,) for a in amounts], "x double").agg(exact_sum("x")).first()[0]
    assert got == total or got == pytest.approx(total, rel=1e-12, abs=1e-18)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # New York's clocks skip from 02:00 to 03:00 on this day.
        a, b = (F.lit(t).cast("timestamp_ntz") for t in ("2024-03-10 01:30:15.25", "2024-03-10 02:30:15.75"))
        row = spark.range(1).select(
            hours_between(a, b), hours_between(b, a), truncate_time(b, "second").cast("string"), truncate_time(b, "hour").cast("string")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == 3600.5 / 3600 and row[1] == -row[0]
    assert row[2:] == ("2024-03-10 02:30:15", "2024-03-10 02:00:00")
