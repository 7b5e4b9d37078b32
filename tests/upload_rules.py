"""A plain-Python statement of the upload rules, used as a brute-force check.

It walks the batches one by one and applies them to an in-memory store in
submission order, exactly as the rules read, with no attempt at speed.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
import re

STAGES = ("visit", "signup", "activation", "purchase")
TARGETS = ("user_id", "event_name", "event_timestamp", "traffic_source", "device", "country", "revenue")
KEYWORDS = {
    "user_id": ("user_id", "userid", "user", "customer_id", "customerid", "customer", "id"),
    "event_name": ("event_name", "eventname", "event", "action", "activity", "type"),
    "event_timestamp": ("event_timestamp", "timestamp", "time", "date", "datetime", "created_at", "created"),
    "traffic_source": ("traffic_source", "source", "channel", "medium", "utm_source"),
    "device": ("device", "device_type", "platform"),
    "country": ("country", "region", "location", "geo"),
    "revenue": ("revenue", "amount", "value", "price", "total"),
}
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _not_json(name):
    raise ValueError(name)


def fmt_of(batch) -> str | None:
    if batch["file_type"] is not None:
        t = batch["file_type"].lower()
        return t if t in ("csv", "json") else None
    name = batch["file_name"].lower()
    if name.endswith(".csv"):
        return "csv"
    if name.endswith(".json"):
        return "json"
    return None


def split_line(line: str) -> list:
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False))


def parse(batch, lines):
    """Records of one batch as (line_no, {field: value}) plus the ordered columns."""
    f = fmt_of(batch)
    out, cols = [], []
    if f == "csv" and batch["header"] is not None:
        cols = split_line(batch["header"])
        for no, line in lines:
            if line.strip() == "":
                continue
            vals = split_line(line)
            if len(vals) != len(cols):
                continue
            out.append((no, {c: (v if v != "" else None) for c, v in zip(cols, vals)}))
    elif f == "json":
        seen = {}
        for no, line in sorted(lines):
            try:
                obj = json.loads(line, parse_int=str, parse_float=str, parse_constant=_not_json)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            rec = {}
            for pos, (k, v) in enumerate(obj.items()):
                if isinstance(v, (dict, list)):
                    v = json.dumps(v, separators=(",", ":"))
                elif isinstance(v, bool):
                    v = "true" if v else "false"
                elif v is not None:
                    v = str(v)
                rec[k] = v
                seen.setdefault(k, (no, pos))
            out.append((no, rec))
        cols = sorted(seen, key=lambda k: seen[k])
    return f, cols, out


def mapping(batch, cols):
    if batch["column_map"] is not None:
        m = {}
        for e in batch["column_map"]:
            if e["target"] in TARGETS and e["source"] not in (None, "", "(none)"):
                m[e["target"]] = e["source"]
        return m
    m = {}
    for t in TARGETS:
        for kw in KEYWORDS[t]:
            hit = next((c for c in cols if kw in c.lower()), None)
            if hit is not None:
                m[t] = hit
                break
    return m


def effective(cols, m):
    if all(r in cols for r in ("user_id", "event_name", "event_timestamp")):
        return {t: t for t in TARGETS if t in cols}
    rename = {}
    for t in TARGETS:
        s = m.get(t)
        if s is not None and s in cols:
            rename[s] = t
    out = {}
    for t in TARGETS:
        srcs = [s for s, tt in rename.items() if tt == t]
        if srcs:
            out[t] = srcs[0]
        elif t in cols and t not in rename:
            out[t] = t
    return out


def parse_ts(raw):
    if raw is None:
        return None
    text = raw.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?(?:Z|[+-]\d{2}:\d{2})?", text)
    try:
        if m:
            y, mo, d, h, mi, s, frac = m.groups()
            us = int((frac or "0")[:6].ljust(6, "0"))
            return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), us)
        m = re.fullmatch(r"(\d{1,2})([/.])(\d{1,2})\2(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?", text)
        if m:
            a, _, b, y, h, mi, s = m.groups()
            a, b = int(a), int(b)
            mo, d = (b, a) if a > 12 else (a, b)
            return dt.datetime(int(y), mo, d, int(h or 0), int(mi or 0), int(s or 0))
        m = re.fullmatch(r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", text)
        if m and m.group(1).lower() in MONTHS:
            return dt.datetime(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
    except ValueError:
        return None
    return None


def plain_number(v):
    if v is None:
        return None
    t = v.strip(" ")
    if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", t):
        x = float(t)
        return x if math.isfinite(x) else None
    return None


def evaluate(batches, lines_by_batch):
    """Per batch: format, columns, mapping, effective sources, records, status, reason, prepared rows."""
    out = {}
    for b in batches:
        f, cols, recs = parse(b, lines_by_batch.get(b["batch_id"], []))
        m = mapping(b, cols) if cols or b["column_map"] is not None else {}
        eff = effective(cols, m)
        prepared = []
        for no, rec in recs:
            row = {"line_no": no}
            for t in TARGETS:
                row["raw_" + t] = rec.get(eff[t]) if t in eff else None
            row["parsed"] = parse_ts(row["raw_event_timestamp"])
            prepared.append(row)
        if f is None:
            reason = "unknown_format"
        elif not recs:
            reason = "empty"
        elif any(r not in eff for r in ("user_id", "event_name", "event_timestamp")):
            reason = "missing_column"
        elif any(p["raw_event_name"] not in STAGES for p in prepared):
            reason = "invalid_event_name"
        elif not any(p["raw_event_name"] == "visit" for p in prepared):
            reason = "no_visit"
        elif all(p["parsed"] is None for p in prepared):
            reason = "no_valid_time"
        else:
            reason = None
        out[b["batch_id"]] = {
            "format": f,
            "columns": cols,
            "mapping": m,
            "effective": eff,
            "records": recs,
            "rows": prepared,
            "reason": reason,
        }
    return out


def typed(row, eff):
    r = {"user_id": row["raw_user_id"], "event_name": row["raw_event_name"], "event_timestamp": row["parsed"]}
    for d in ("traffic_source", "device", "country"):
        r[d] = (row["raw_" + d] or None) if d in eff else "unknown"
    r["revenue"] = plain_number(row["raw_revenue"]) or 0.0 if "revenue" in eff else 0.0
    return r


def fold(batches, evaluated, companies, landed_kept):
    """Apply saved batches in order to the store; returns (store rows by tenant name, registry)."""
    registry = {c["company_name"]: dict(c) for c in companies}
    by_id = {c["company_id"]: c["company_name"] for c in companies}
    store = {}
    for r in landed_kept:
        store.setdefault(by_id[r["company_id"]], []).append(r)
    next_id = max(c["company_id"] for c in companies)
    for b in sorted(batches, key=lambda x: (x["submitted_at"], x["batch_id"])):
        ev = evaluated[b["batch_id"]]
        if ev["reason"] is not None:
            continue
        name = b["company_name"]
        if name not in registry:
            next_id += 1
            registry[name] = {
                "company_id": next_id,
                "company_name": name,
                "created_at": b["submitted_at"],
                "updated_at": b["submitted_at"],
            }
        registry[name]["updated_at"] = b["submitted_at"]
        if b["mode"] == "replace":
            store[name] = []
        for row in ev["rows"]:
            if row["parsed"] is None:
                continue
            t = typed(row, ev["effective"])
            store.setdefault(name, []).append(
                {
                    "user_id": t["user_id"],
                    "event_name": t["event_name"].lower(),
                    "event_timestamp": t["event_timestamp"].replace(microsecond=0),
                    "traffic_source": t["traffic_source"] or "unknown",
                    "device": t["device"] or "unknown",
                    "country": t["country"] or "unknown",
                    "revenue": t["revenue"],
                }
            )
    return store, registry
