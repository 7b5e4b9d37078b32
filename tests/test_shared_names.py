"""The upload jobs when several registered tenants have the same name. All tables here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.plans import store as st
from funnelkit.schema import COMPANIES, FUNNEL_EVENTS, UPLOAD_BATCHES, UPLOAD_LINES

DAY = dt.datetime(2024, 5, 1)
LATER = DAY + dt.timedelta(1)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {
        "companies": ([(i, "Ada", DAY, DAY) for i in (3, 1, 2)], COMPANIES),
        "funnel_events": ([(i, i, "a", "visit", DAY, None, None, None, 0.0, DAY) for i in (1, 2, 3)], FUNNEL_EVENTS),
        "upload_batches": ([(7, "Ada", "append", LATER, "x.csv", None, "user_id,event_name,event_timestamp", None)], UPLOAD_BATCHES),
        "upload_lines": ([(7, n, f"u{n},visit,2024-01-01") for n in (1, 2)], UPLOAD_LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_an_upload_has_one_outcome(spark, base):
    assert [tuple(r) for r in st.ingest_upload_batches(spark, base).collect()] == [(7, "saved", None, 2, 2)]


def test_consolidation_counts_an_upload_once(spark, base):
    assert [tuple(r) for r in st.consolidate_tenants(spark, base).collect()] == [("Ada", DAY, 2, 5, 3)]


def test_the_first_tenant_is_updated(spark, base):
    got = sorted(map(tuple, st.tenant_registry_upsert(spark, base).collect()))
    assert got == [(1, "Ada", DAY, LATER)]


def test_an_upload_makes_one_version(spark, base):
    got = [tuple(r)[:6] for r in st.version_tenant_stores(spark, base).collect()]
    assert sorted(got, key=lambda r: r[1]) == [("Ada", 0, None, None, 3, 1), ("Ada", 1, 7, "append", 5, 3)]


def test_a_replacing_upload_leaves_only_its_own_events(spark, base, tmp_path):
    replacing = spark.read.parquet(f"{base}/upload_batches.parquet").withColumn("mode", F.lit("replace"))
    replacing.write.parquet(f"{tmp_path}/upload_batches.parquet")
    for name in ("companies", "funnel_events", "upload_lines"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert sorted(r.user_id for r in st.merged_event_store(spark, str(tmp_path)).collect()) == ["u1", "u2"]
    got = sorted(tuple(r)[:6] for r in st.version_tenant_stores(spark, str(tmp_path)).collect())
    assert got == [("Ada", 0, None, None, 3, 1), ("Ada", 1, 7, "replace", 2, 2)]
