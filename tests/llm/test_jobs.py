"""The text jobs' result columns over whole small tables, against the libraries and plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from funnelkit.llm import jobs
from funnelkit.llm.common import read_tokenizer

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(base):
    rows = pd.read_parquet(f"{base}/documents.parquet")
    return list(zip(rows["doc_id"].tolist(), (t or "" for t in rows["text"])))


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def library(name: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(read_tokenizer(name))
    found.no_truncation()
    found.no_padding()
    return found


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_encoded_documents(spark, base, docs):
    coder, want = library(jobs.WORD_VOCABULARY), []
    for doc_id, text in docs:
        ids = coder.encode(text, add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(coder.decode(ids, skip_special_tokens=False))))
    assert rows_of(jobs.encode_documents(spark, base)) == sorted(want)


def test_stored_token_ids(spark, base, docs):
    coder, want, start = library(jobs.BYTE_VOCABULARY), [], 0
    for doc_id, text in sorted(docs):
        ids = [*coder.encode(text, add_special_tokens=False).ids, jobs.END_ID]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows_of(jobs.store_token_ids(spark, base)) == want


def test_benchmark_passages(spark, base, docs):
    items = pd.read_parquet(f"{base}/benchmark.parquet")
    windows: dict[tuple, set[str]] = {}
    for item, text in zip(items["item_id"], items["text"]):
        words = WORDS.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    sizes, want = {len(w) for w in windows}, []
    for doc_id, text in docs:
        words = WORDS.findall(text.translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if here := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= here
        want.append((doc_id, len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    assert any(r[5] for r in want)
    assert rows_of(jobs.find_benchmark_passages(spark, base)) == sorted(want)


def test_quality_measures(spark, base, docs):
    want = []
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs: dict[tuple, list[int]] = {}
        for i in range(len(words) - 4):
            runs.setdefault(tuple(words[i : i + 5]), []).append(i)
        repeated = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    found = rows_of(jobs.apply_quality_rules(spark, base))
    assert [r[:-1] for r in found] == sorted(want)
    assert not any(kept and failed for *_, failed, kept in found)


def test_judged_urls(spark, base):
    pages = pd.read_parquet(f"{base}/pages.parquet")
    found = {r.page_id: r for r in jobs.judge_page_urls(spark, base).collect()}
    assert len(found) == pages["page_id"].nunique()
    for page_id, url in zip(pages["page_id"], pages["url"]):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = host.translate(LOWER)
        fits = [r for r in jobs.URL_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        row = found[page_id]
        assert (row.host, row.path, row.rule) == (host, path, best and best[0] + best[1])
        assert row.verdict == (best[2] if best else "block" if row.mined_rule else "allow")


def test_whole_tables_are_graded_placed_and_joined(spark, base, docs):
    ids = sorted(d for d, _ in docs)
    grades = jobs.grade_documents(spark, base).collect()
    assert sorted(r.doc_id for r in grades) == ids and all(0 <= r.expected_grade <= jobs.TOP_GRADE for r in grades)
    placed = jobs.place_documents(spark, base).collect()
    assert sorted(r.doc_id for r in placed) == ids and {r.shard for r in placed} <= set(jobs.SHARDS)
    classes = {r.doc_id: r.class_id for r in jobs.link_near_copies(spark, base).collect()}
    assert sorted(classes) == ids
    first: dict[str, int] = {}
    for doc_id, text in sorted(docs):
        if WORDS.search(text):
            assert classes[doc_id] == classes[first.setdefault(text, doc_id)]


def test_extracted_articles(spark, base):
    pages = pd.read_parquet(f"{base}/pages.parquet")
    found = jobs.extract_main_text(spark, base).collect()
    assert sorted(r.page_id for r in found) == sorted(pages["page_id"])
    for r in found:
        assert r.n_chars == len(r.text) and r.text == " ".join(r.text.split())
        assert all(a != b or a != " " for a, b in pairwise(r.text))
