"""Upload jobs against a brute-force plain-Python walk of the same rules."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
import upload_rules as rules

from funnelkit.plans import store as st


def _load(base):
    batches = pd.read_parquet(f"{base}/upload_batches.parquet")
    lines = pd.read_parquet(f"{base}/upload_lines.parquet")
    companies = pd.read_parquet(f"{base}/companies.parquet")
    bl = []
    for b in batches.to_dict("records"):
        cm = b["column_map"]
        b["column_map"] = None if cm is None else [dict(e) for e in cm]
        b["file_type"] = None if pd.isna(b["file_type"]) else b["file_type"]
        b["header"] = None if pd.isna(b["header"]) else b["header"]
        b["submitted_at"] = pd.Timestamp(b["submitted_at"]).to_pydatetime()
        bl.append(b)
    by_batch = {}
    for r in lines.itertuples(index=False):
        by_batch.setdefault(r.batch_id, []).append((int(r.line_no), r.line))
    comp = []
    for c in companies.to_dict("records"):
        c["created_at"] = pd.Timestamp(c["created_at"]).to_pydatetime()
        c["updated_at"] = pd.Timestamp(c["updated_at"]).to_pydatetime()
        comp.append(c)
    return bl, by_batch, comp


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def case(request):
    base = request.getfixturevalue(request.param)
    batches, lines, companies = _load(base)
    return base, batches, lines, companies, rules.evaluate(batches, lines)


def test_records(spark, case):
    base, batches, lines, _, ev = case
    got = sorted(
        (r.batch_id, r.line_no, r.field, r.value) for r in st.read_upload_records(spark, base).collect()
    )
    want = sorted(
        (bid, no, k, v) for bid, e in ev.items() for no, rec in e["records"] for k, v in rec.items()
    )
    assert got == want


def test_mapping(spark, case):
    base, _, _, _, ev = case
    got = sorted((r.batch_id, r.target, r.source) for r in st.detect_column_mapping(spark, base).collect())
    want = sorted(
        (bid, t, s)
        for bid, e in ev.items()
        for t, s in e["mapping"].items()
    )
    assert got == want


def test_outcomes(spark, case):
    base, _, _, _, ev = case
    got = {r.batch_id: (r.status, r.reason, r.events_saved, r.users_saved) for r in st.ingest_upload_batches(spark, base).collect()}
    want = {}
    for bid, e in ev.items():
        if e["reason"] is None:
            timed = [p for p in e["rows"] if p["parsed"] is not None]
            want[bid] = ("saved", None, len(timed), len({p["raw_user_id"] for p in timed}))
        else:
            want[bid] = ("rejected", e["reason"], 0, 0)
    assert got == want


def test_validation(spark, case):
    base, _, _, _, ev = case
    got = sorted((r.batch_id, r.check, r.passed, r.offending_rows) for r in st.validate_upload_batches(spark, base).collect())
    want = []
    for bid, e in ev.items():
        if e["format"] is None or not e["records"]:
            continue
        if any(x not in e["effective"] for x in ("user_id", "event_name", "event_timestamp")):
            want.append((bid, "required_columns", False, 0))
            continue
        bad = sum(1 for p in e["rows"] if p["raw_event_name"] not in rules.STAGES)
        unparsed = sum(1 for p in e["rows"] if p["parsed"] is None)
        want += [
            (bid, "required_columns", True, 0),
            (bid, "event_names", bad == 0, bad),
            (bid, "has_visit", any(p["raw_event_name"] == "visit" for p in e["rows"]), 0),
            (bid, "timestamps", unparsed < len(e["rows"]), unparsed),
        ]
    assert got == sorted(want)


def test_timestamps(spark, case):
    base, _, _, _, ev = case
    got = sorted(
        (r.batch_id, r.line_no, r.raw, r.parsed) for r in st.parse_event_timestamps(spark, base).collect()
    )
    want = sorted(
        (bid, p["line_no"], p["raw_event_timestamp"], p["parsed"])
        for bid, e in ev.items()
        if "event_timestamp" in e["effective"]
        for p in e["rows"]
    )
    assert got == want


def test_prepared(spark, case):
    base, _, _, _, ev = case
    got = sorted(tuple(r) for r in st.prepare_upload_events(spark, base).collect())
    want = []
    for bid, e in ev.items():
        if e["reason"] is not None:
            continue
        for p in e["rows"]:
            t = rules.typed(p, e["effective"])
            want.append(
                (bid, p["line_no"], t["user_id"], t["event_name"], t["event_timestamp"], t["traffic_source"], t["device"], t["country"], t["revenue"])
            )
    assert got == sorted(want)


def _landed_kept(spark, base):
    return [r.asDict() for r in st.normalize_store_events(spark, base).where("kept").collect()]


def test_merged_store_and_registry(spark, case):
    base, batches, _, companies, ev = case
    store, registry = rules.fold(batches, ev, companies, _landed_kept(spark, base))
    got = sorted(
        (r.tenant, r.user_id, r.event_name, r.event_timestamp, r.traffic_source, r.device, r.country, round(r.revenue, 6))
        for r in st.merged_event_store(spark, base).collect()
    )
    want = sorted(
        (name, r["user_id"], r["event_name"], r["event_timestamp"], r["traffic_source"], r["device"], r["country"], round(r["revenue"], 6))
        for name, rows in store.items()
        for r in rows
    )
    assert got == want
    regs = {r.company_name: (r.created_at, r.updated_at) for r in st.tenant_registry_upsert(spark, base).collect()}
    assert regs == {n: (v["created_at"], v["updated_at"]) for n, v in registry.items()}


def test_revenue_text_rules():
    assert rules.plain_number("12.5") == 12.5
    assert rules.plain_number("1,200.50") is None
    assert rules.plain_number("junk") is None
    assert not math.isnan(rules.plain_number("-3") or 0)
