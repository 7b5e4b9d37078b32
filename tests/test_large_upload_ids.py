"""The upload jobs over batches whose ids need most of a long. All tables here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from funnelkit.plans import store as st
from funnelkit.schema import COMPANIES, FUNNEL_EVENTS, UPLOAD_BATCHES, UPLOAD_LINES

DAY = dt.datetime(2024, 5, 1)
FIRST, SECOND = 1 << 40, (1 << 62) + 1


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    header = "user_id,event_name,event_timestamp"
    tables = {
        "companies": ([(1, "Ada", DAY, DAY)], COMPANIES),
        "funnel_events": ([(1, 1, "a", "visit", DAY, None, None, None, 0.0, DAY)], FUNNEL_EVENTS),
        "upload_batches": (
            [(i, name, "append", DAY + dt.timedelta(d), "x.csv", None, header, None) for d, (i, name) in enumerate([(FIRST, "Ada"), (SECOND, "ada")], 1)],
            UPLOAD_BATCHES,
        ),
        "upload_lines": ([(i, n, f"u{n},visit,2024-01-01") for i in (FIRST, SECOND) for n in (1, 2)], UPLOAD_LINES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_consolidation(spark, base):
    assert [tuple(r) for r in st.consolidate_tenants(spark, base).collect()] == [("Ada", DAY, 1, 5, 3)]


def test_outcomes(spark, base):
    got = sorted(map(tuple, st.ingest_upload_batches(spark, base).collect()))
    assert got == [(FIRST, "saved", None, 2, 2), (SECOND, "saved", None, 2, 2)]


def test_registry(spark, base):
    got = sorted(tuple(r)[1:] for r in st.tenant_registry_upsert(spark, base).collect())
    assert got == [("Ada", DAY, DAY + dt.timedelta(1)), ("ada", DAY + dt.timedelta(2), DAY + dt.timedelta(2))]


def test_versions(spark, base):
    got = sorted(tuple(r)[:6] for r in st.version_tenant_stores(spark, base).collect())
    assert got == [("Ada", 0, None, None, 1, 1), ("Ada", 1, FIRST, "append", 3, 3), ("ada", 1, SECOND, "append", 2, 2)]
