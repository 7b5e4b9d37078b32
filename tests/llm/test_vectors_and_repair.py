"""Top-k search, whitening and conversation repair against brute-force versions, with odd rows.

All vectors and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import jobs, top_scores, turn_repair, whitening

VECTORS = "vec_id long, embedding array<float>, id int, x int, row int, block int, component int"


def table(spark, vectors, ids=None):
    """A vector table whose other columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, 1, 1, 1, 1) for i, v in zip(ids or range(len(vectors)), vectors)], VECTORS)


def odd_vectors(n: int, width: int = 6) -> list:
    draw = np.random.default_rng(5)
    made = [[float(c) for c in v] for v in draw.normal(size=(n, width)).astype(np.float32)]
    made[3] = made[7] = made[8]  # copies
    made[4] = [0.0] * width
    return [*made, None, [1.0, None, *[0.0] * (width - 2)], [float("nan")] * width, [float("inf")] * width, [0.5]]


def numbers(vectors, width: int = 6):
    """Places and whole-number components of the vectors that take part."""
    good = [i for i, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    return good, np.array([[int(np.floor(256 * c)) for c in [*vectors[i], *[0.0] * (width - len(vectors[i]))]] for i in good])


@pytest.mark.parametrize("block_rows,query_rows", [(4096, 256), (20, 7)])
def test_top_scores_equal_brute_force(spark, monkeypatch, block_rows, query_rows):
    monkeypatch.setattr(top_scores, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(top_scores, "QUERY_ROWS", query_rows)
    vectors = odd_vectors(90)
    good, x = numbers(vectors)
    want = []
    for q, own in enumerate(good):
        if own % 4 == 0:
            others = sorted((-int(x[i] @ x[q]), good[i]) for i in range(len(good)) if i != q)[:5]
            want += [(own, r, i, -s) for r, (s, i) in enumerate(others, 1)]
    found = top_scores.top_scores(table(spark, vectors), F.col("id") % 4 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_reading_stops_early_without_losing_a_tie(monkeypatch):
    monkeypatch.setattr(top_scores, "FEW", 8)
    monkeypatch.setattr(top_scores, "STEP", 16)
    draw = np.random.default_rng(4)
    x = draw.integers(-3, 4, size=(900, 5)) * draw.integers(1, 40, size=(900, 1))
    lists, ids, stopped = top_scores.SortedLists(x), draw.permutation(900), 0
    for q in range(60):
        query, own = x[q] * (q > 0), np.array([q])
        stopped += len(lists.contenders(query, 5, own)) < 50
        scores = x @ query
        want = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        rows, found = lists.best(query, 5, own, ids)
        assert rows.tolist() == want and found.tolist() == scores[want].tolist()
    assert stopped > 50


def test_top_scores_of_few_and_repeated_rows(spark):
    some = table(spark, [[1.0], [1.0], [1.0], [2.0]], [0, 0, 7, None])
    found = top_scores.top_scores(some, F.col("id") == 0).collect()
    # Both rows with the id 0 find the other one and row 7; the row without an id takes no part.
    assert sorted(map(tuple, found)) == [(0, 1, 0, 65536)] * 2 + [(0, 2, 7, 65536)] * 2
    assert top_scores.top_scores(some.limit(0), F.col("id") == 0).count() == 0


def test_whitening_equals_eigenvectors(spark):
    vectors = odd_vectors(90)
    good, x = numbers(vectors)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = whitening.whiten(table(spark, vectors)).toPandas()
    assert len(rows) == 4 * len(good) and set(rows["n"]) == {n} and rows["identity_error"].max() < 1e-9
    for c in range(1, 5):
        own = rows[rows["component"] == c].set_index("vec_id").loc[good]
        want = (x - sums / n) @ directions[:, -c] / np.sqrt(values[-c])
        sign = np.sign(want @ own["whitened"])
        assert np.allclose(sign * own["whitened"], want, atol=1e-9)
        assert np.allclose(own["explained"], values[-c] / values.sum())
        assert own["deviation"].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance(spark):
    flat = whitening.whiten(table(spark, [[1.0, 2.0, 0.0], [2.0, 4.0, 0.0], [3.0, 6.0, 0.0]])).toPandas()
    first, rest = flat[flat["component"] == 1], flat[flat["component"] > 1]
    assert np.allclose(sorted(first["whitened"].abs()), [0, 1.5**0.5, 1.5**0.5]) and np.allclose(first["explained"], 1)
    assert rest["whitened"].isna().all() and (rest["explained"] == 0).all() and len(rest) == 6
    assert whitening.whiten(table(spark, [[1.0, 2.0]] * 2)).where("whitened is null and deviation = 0").count() == 4
    assert whitening.whiten(table(spark, [None])).count() == 0
    assert whitening.whiten(table(spark, [[]])).count() == 0


def test_factor_and_rotation():
    draw = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (12, 5), (40, 40)):
        half = draw.normal(size=(size, rank)) * np.logspace(0, -4, rank)
        factor = whitening.pivoted_cholesky(half @ half.T)
        assert np.allclose(factor @ factor.T, half @ half.T, atol=1e-12)
        found = whitening.orthogonal_columns(factor)
        products = found.T @ found
        assert np.allclose(products, np.diag(products.diagonal()), atol=1e-12)
        assert np.allclose(products.diagonal()[:rank], np.linalg.svd(half, compute_uv=False)[: len(products)] ** 2)


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and repaired turns by searching all edits in order of cost and audit; rows are role, text, fault."""
    heap, seen = [(0, "", 0, ())], {}
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(role[:1] for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        key = at, "S" if roles == "s" else roles[-1:]
        if seen.setdefault(key, cost) < cost:
            continue
        ways = [(2, "I", 0, (role, "")) for role in ("user", "assistant")]
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if fault in ("", "truncated"):
                extra = fault != ""
                ways += [(extra, "K", 1, (role, text)), *((2 + extra, "R", 1, (r, text)) for r in ("user", "assistant"))]
        for more, letter, used, turn in ways:
            if turn[0] and re.fullmatch("s?(ua)*u?", roles + turn[0][0]):
                heapq.heappush(heap, (cost + more, audit + letter, at + used, (*out, turn)))


def described(turns) -> dict:
    """The expected report and digest of one conversation."""
    turns = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    rows, seen = [], set()
    for _, _, role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    placed = [t for known, t, _, _ in turns if known]
    faults = [fault for _, _, fault in rows]
    cost, audit, out = cheapest(rows)
    return {
        "gaps": max(placed) - min(placed) + 1 - len(set(placed)) if placed else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest(),
    }


@pytest.mark.parametrize("chunk_bits", [12, 1])
def test_repair_equals_search_of_all_edits(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    draw = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", "", None], ["Yes.", "No?", "cut off", "", " \n", None, "Well! \t", "é.\nand"]
    conversations = {None: [(0, "user", "Hi.")], 1: [(None, None, None)], 2: [(5, "user", "Hi."), (5, "user", "Hi."), (2, "assistant", "Yo.")]}
    for c in range(3, 150):
        n = draw.randrange(1, 9)
        conversations[c] = [(draw.choice([t, t, t, t + 2, None]), draw.choice(roles), draw.choice(texts)) for t in range(n)]
    rows = [(c, *t, 1, 1) for c, turns in conversations.items() for t in turns]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, conv int")
    ids = df.select("conv_id").unionByName(spark.range(900, 901).select(F.col("id").alias("conv_id")))
    found = {r.conv_id: r.asDict() for r in jobs.repair_digests(df, ids).collect()}
    for c, turns in [*conversations.items(), (900, [])]:
        assert found.pop(c) == {"conv_id": c, **described(turns)}
    assert not found
    assert jobs.repair_digests(df.limit(0), ids.limit(0)).count() == 0


def test_long_conversation_is_repaired_in_linear_time():
    turns = "".join(random.Random(2).choices(turn_repair.LETTERS, k=200_000))
    cost, edits = turn_repair.cheapest_edits(turns)
    assert len(edits) == len(turns) and cost > 0
