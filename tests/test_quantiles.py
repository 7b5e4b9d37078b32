"""Exact quantiles when most rows of a group share one value."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from funnelkit.functions.quantiles import exact_quantiles

PROBS = {"low": 0.0, "q25": 0.25, "q50": 0.5, "q97": 0.97, "high": 1.0}


def test_one_value_holds_most_rows(spark):
    rows = spark.range(5000).select(
        (F.col("id") % 2).alias("k"), F.when(F.col("id") % 10 < 9, F.lit(9.99)).otherwise(F.col("id") * 0.5 - 700).alias("x")
    )
    local = rows.toPandas()
    got = exact_quantiles(rows, ["k"], "x", PROBS, partitions=7).toPandas().set_index("k")
    for k, values in local.groupby("k")["x"]:
        assert got.loc[k, "n"] == len(values)
        np.testing.assert_allclose(got.loc[k, list(PROBS)].astype(float), np.quantile(values, list(PROBS.values())), rtol=1e-12)


def test_nulls_and_single_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, 4.0), (2, None)], "k int, x double")
    got = exact_quantiles(rows, ["k"], "x", {"q50": 0.5}).collect()
    assert [tuple(r) for r in got] == [(1, 1, 4.0)]
