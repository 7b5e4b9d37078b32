"""Quality classifier: ordinal regression on graded ratings, used to select documents.

Ratings are grades 0, 1, ... in rising order. One weight per hashed text feature
is shared by all grades, and ordered thresholds cut the score into grades
(cumulative logits): P(grade > k) = sigmoid(score - threshold k). The model gives
each text its expected grade and the probability of the top grade, by which
documents are kept.

Features of a text are present or absent: its words without outer punctuation,
in lower case; the punctuation around them; and steps of its share of repeated
words, of words in capitals and of words with inner or outer symbols.

The fit reads at most ``sample_size`` rated documents, chosen by a hash of their
id; their hashed features, not their texts, are collected. Scoring covers every
document.

Rules for unusual input: a null or empty text has only the step features and is
graded like any other; ratings with a null id or grade, or of absent documents,
are ignored; a document rated twice counts twice; when no rating is left, every
grade is equally likely and every document is kept. Rows are scored one by one,
so repeated rows and other columns have no influence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
SAMPLE_SIZE = 12_000
RIDGE = 2.0
STEPS = 150
# A document is kept when the top grade is at least this likely.
KEEP_FROM = 0.5
MEMO_SIZE = 150_000

CORE = re.compile(r"^([\W_]*)(.*?)([\W_]*)$", re.DOTALL)
GRADES = "expected_grade double, top_probability double"


def _hash(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % FEATURES


def _step(name: str, part: float) -> int:
    return _hash(f"{name} {int(part * 10)}")


class Featurizer:
    """Text to sorted feature numbers, remembering the features of words seen before."""

    def __init__(self) -> None:
        self.memo: dict[str, tuple[int, ...]] = {}

    def word(self, word: str) -> tuple[int, ...]:
        before, core, after = CORE.match(word).groups()
        found = [_hash("w " + core.lower())] if core else []
        found += [_hash("p " + mark) for mark in (before, after) if mark]
        if len(self.memo) >= MEMO_SIZE:
            self.memo.clear()
        self.memo[word] = out = tuple(found)
        return out

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        distinct = set(words)
        memo = self.memo
        found: set[int] = set()
        for w in distinct:
            found.update(memo.get(w) or self.word(w))
        n = max(1, len(words))
        capitals = sum(map(str.isupper, words))
        plain = sum(map(str.isalpha, words))
        found.update((_step("repeated", 1 - len(distinct) / n), _step("capitals", capitals / n), _step("symbols", 1 - plain / n)))
        return np.fromiter(found, dtype=np.int32, count=len(found))


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))


def fit(features: list[np.ndarray], grades: np.ndarray, top: int) -> OrdinalModel:
    """Cumulative-logit regression with a ridge penalty on the weights, by Adam on all rows.

    Thresholds are a first value and positive gaps, so they stay in order.
    """
    weights = np.zeros(FEATURES)
    if not len(grades):
        return OrdinalModel(weights, np.log(np.arange(1, top + 1) / np.arange(top, 0, -1)))
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    used, columns = np.unique(np.concatenate(features), return_inverse=True)
    w, cuts = np.zeros(len(used)), np.zeros(top)
    moments = [np.zeros(len(used) + top), np.zeros(len(used) + top)]
    n = len(grades)
    for step in range(1, STEPS + 1):
        scores = np.bincount(rows, weights=w[columns], minlength=n)
        thresholds = cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])
        p = OrdinalModel(w, thresholds).above(scores)
        edges = np.column_stack([np.ones(n), p, np.zeros(n)])
        at = np.arange(n)
        chance = np.maximum(edges[at, grades] - edges[at, grades + 1], 1e-12)
        slope = np.column_stack([np.zeros(n), p * (1 - p), np.zeros(n)])
        lower, upper = slope[at, grades] / chance, slope[at, grades + 1] / chance
        pull = -(lower - upper)
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, lower)
        np.add.at(by_cut, grades + 1, -upper)
        by_cut = by_cut[1:-1]
        tails = np.cumsum(by_cut[::-1])[::-1]
        gradient = np.concatenate(
            [np.bincount(columns, weights=pull[rows], minlength=len(used)) + RIDGE * w, [tails[0]], tails[1:] * np.exp(cuts[1:])]
        )
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = 0.05 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        w -= move[: len(used)]
        cuts -= move[len(used) :]
    weights[used] = w
    return OrdinalModel(weights, cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))]))


def train(
    docs: DataFrame, ratings: DataFrame, top: int, sample_size: int = SAMPLE_SIZE, id_col: str = "doc_id", text_col: str = "text"
) -> OrdinalModel:
    """Fit on a sample of ``ratings`` (``id_col``, ``grade`` from 0 to ``top``) joined to their texts."""
    chosen = (
        ratings.select(F.col(id_col).alias("id"), F.col("grade").cast("int").alias("grade"))
        .where(F.col("id").isNotNull() & F.col("grade").between(0, top))
        .orderBy(F.xxhash64("id"), "id", "grade")
        .limit(sample_size)
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        featurizer = Featurizer()
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "features": [featurizer(t).astype("<i4").tobytes() for t in batch["text"]]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The sample is bounded, so it can be sent to every executor.
    rated = texts.join(F.broadcast(chosen), "id").select("grade", "text")
    rows = rated.mapInPandas(features, "grade int, features binary").toPandas()
    return fit([np.frombuffer(b, dtype="<i4") for b in rows["features"]], rows["grade"].to_numpy(dtype=np.int64), top)


def grader(model: OrdinalModel, spark) -> Column:
    """A function from a text column to a struct of ``GRADES``."""
    sent = spark.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    @F.pandas_udf(GRADES)
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, thresholds = sent.value
        featurizer = Featurizer()
        for texts in batches:
            scores = np.array([weights[featurizer(t)].sum(dtype=np.float64) for t in texts])
            above = OrdinalModel(weights, thresholds).above(scores)
            yield pd.DataFrame({"expected_grade": above.sum(axis=1), "top_probability": above[:, -1]})

    return grade.asNondeterministic()
