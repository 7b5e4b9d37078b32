"""N-gram Jaccard join: link texts whose sets of five-word shingles overlap by 80% or more.

1. Each text becomes a set of shingles, and ``MARKS`` one-byte MinHash values of
   it. Texts with equal sets are one node, however many copies there are.
2. Texts that agree in eight consecutive values share a bucket. Two texts at the
   threshold share none of the 64 buckets with a chance below 1 in 100,000.
3. A bucket is dealt into blocks of bounded size, and each pair of blocks is a
   group. Inside a group every pair is judged once, in the first bucket it shares.
4. A group reports, for each text, how many rows it is linked to and one text that
   stands for those it is joined with. So the result grows with the texts, not with
   the pairs, although every link is found and counted.

A comparison reads the MinHash values step by step. After each step the number
of equal values gives the posterior chance that the true similarity reaches the
threshold (uniform prior); a pair is dropped once it is below ``TOLERANCE``. The
pairs that remain are decided exactly on their whole shingle sets. Those sets are
large, so only the groups and texts with such pairs get them, in a second pass.

Rules for unusual input: words are compared in lower case, without punctuation.
A text of fewer than five words is one shingle. A text without words, or null,
is alone in its class. Repeated rows each get a row in the result. Other columns
are not read, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.common import materialize
from funnelkit.llm.components import connected_components
from funnelkit.llm.shingles import WORD, WordHashes, mix, shingles

WORDS_PER_SHINGLE = 5
SIMILARITY = 0.8
BUCKETS, VALUES_PER_BUCKET = 64, 8
MARKS = BUCKETS * VALUES_PER_BUCKET
TOLERANCE = 1e-6
STEP = 64
# Texts and shingles in a block, about; a longer text is a block by itself.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 1 << 20
GROUP = ("band", "bucket", "low", "high")

_FACTORS = mix(np.arange(1, MARKS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    words = WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, dtype=np.uint64)
    return np.unique(shingles(hashes.array(words, len(words)), min(WORDS_PER_SHINGLE, len(words))))


def set_id(found: np.ndarray) -> int | None:
    """A 64-bit name of a shingle set; none for the empty set."""
    return int(mix(found + np.uint64(len(found))).sum(dtype=np.uint64).astype(np.int64)) if len(found) else None


def min_hash(found: np.ndarray) -> bytes:
    """One byte for each MinHash value; equal bytes of unequal values are 1 in 256."""
    least = np.full(MARKS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 1024):
        np.minimum(least, (found[at : at + 1024, None] * _FACTORS).min(axis=0), out=least)
    return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


@lru_cache
def least_matches(threshold: float = SIMILARITY, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """``(values compared, fewest equal values)`` with which a pair stays a candidate.

    With a uniform prior, P(similarity >= t | m of n equal) is the chance of at
    most m successes in n + 1 trials of probability t.
    """
    out = []
    for n in range(STEP, MARKS + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def surviving(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Indexes of the rows of ``left`` and ``right`` (MinHash bytes) that stay candidates."""
    alive = np.arange(len(left))
    equal = np.zeros(len(left), dtype=np.int64)
    for upto, fewest in least_matches():
        step = slice(upto - STEP, upto)
        equal += np.count_nonzero(left[alive, step] == right[alive, step], axis=1)
        enough = equal >= fewest
        alive, equal = alive[enough], equal[enough]
        if not len(alive):
            break
    return alive


def _marks(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint8).reshape(-1, MARKS)


def sketch(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_id, size, marks`` for every row."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(t, hashes) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "text_id": pd.array([set_id(s) for s in sets], dtype="Int64"),
                    "size": [len(s) for s in sets],
                    "marks": [min_hash(s) if len(s) else None for s in sets],
                }
            )

    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return found.mapInPandas(rows, f"id {found.schema['id'].dataType.simpleString()}, text_id long, size int, marks binary")


def _groups(texts: DataFrame) -> DataFrame:
    """``GROUP, text_id, own``: the groups of every text, and its own block there."""
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
        lambda i: F.struct(i.alias("band"), F.substring("marks", i * VALUES_PER_BUCKET + 1, F.lit(VALUES_PER_BUCKET)).alias("bucket")),
    )
    placed = texts.select(F.inline(bands), "text_id", "size")
    filled = placed.groupBy("band", "bucket").agg(F.count("*").alias("texts"), F.sum("size").alias("shingles")).where("texts > 1")
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("shingles") / BLOCK_SHINGLES))
    shared = placed.join(filled.select("band", "bucket", blocks.alias("blocks")), ["band", "bucket"])
    dealt = shared.withColumn("own", F.pmod(F.xxhash64("text_id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return dealt.select("band", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "text_id", "own")


def _gathered(members: DataFrame, texts: DataFrame, *columns: str) -> DataFrame:
    """One row for each group, with lists of its members' values; a group is two blocks at most."""
    values = ["text_id", "own", *columns]
    return members.join(texts.select("text_id", *columns), "text_id").groupBy(*GROUP).agg(*(F.collect_list(c).alias(c) for c in values))


def _likely_pairs(group) -> Iterator[tuple[int, np.ndarray]]:
    """Each member's number with those of later members that may be similar enough.

    Pairs that share an earlier bucket are left to that one, and pairs inside one
    block to the group of that block with itself.
    """
    marks = np.frombuffer(b"".join(group.marks), dtype=np.uint8).reshape(-1, MARKS)
    earlier = marks.view(np.uint64)[:, : group.band]
    for i in range(len(marks) - 1):
        sizes = group.size[i + 1 :]
        other = np.minimum(sizes, group.size[i]) >= SIMILARITY * np.maximum(sizes, group.size[i])
        if group.low != group.high:
            other &= group.own[i + 1 :] != group.own[i]
        j = np.flatnonzero(other) + i + 1
        # Near copies share most buckets, so this leaves few pairs to all but the first of them.
        j = j[~(earlier[j] == earlier[i]).any(axis=1)]
        if len(j):
            j = j[surviving(np.broadcast_to(marks[i], (len(j), MARKS)), marks[j])]
        if len(j):
            yield i, j


def _candidates(groups: DataFrame) -> DataFrame:
    """``GROUP, text_id, own`` of the members that have a likely pair in the group."""

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for group in batch.itertuples(index=False):
                likely = np.zeros(len(group.text_id), dtype=bool)
                for i, j in _likely_pairs(group):
                    likely[i] = likely[j] = True
                key = group.band, group.bucket, group.low, group.high
                found += [(*key, text_id, own) for text_id, own in zip(group.text_id[likely], group.own[likely])]
            yield pd.DataFrame(found, columns=[*GROUP, "text_id", "own"])

    return groups.mapInPandas(prune, "band int, bucket binary, low long, high long, text_id long, own long")


def _shingle_sets(needed: DataFrame, texts: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``text_id, shingles`` of the needed texts, from one row of ``docs`` each."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingle_set(t, hashes) for t in batch["text"]]
            yield pd.DataFrame({"text_id": pd.array([set_id(s) for s in found], dtype="Int64"), "shingles": [s.tobytes() for s in found]})

    sources = texts.join(needed, "text_id", "left_semi").select(F.col("source").alias("needed_id"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = rows.join(sources, F.col("id").eqNullSafe(F.col("needed_id")), "left_semi").mapInPandas(sets, "text_id long, shingles binary")
    return read.dropDuplicates(["text_id"])


def _links(groups: DataFrame) -> DataFrame:
    """``text_id, head, linked``: the rows linked to a text in one group, and the first text it is joined with there."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for group in batch.itertuples(index=False):
                n = len(group.text_id)
                starts = np.cumsum([0, *group.size[:-1]])
                names, shingle = np.unique(np.frombuffer(b"".join(group.shingles), dtype=np.uint64), return_inverse=True)
                head, linked = np.arange(n), np.zeros(n, dtype=np.int64)
                for i, j in _likely_pairs(group):
                    mine = np.zeros(len(names), dtype=np.int32)
                    mine[shingle[starts[i] : starts[i] + group.size[i]]] = 1
                    both = np.add.reduceat(mine[shingle], starts)[j]
                    j = j[both >= SIMILARITY * (group.size[i] + group.size[j] - both)]
                    if len(j):
                        linked[i] += group.copies[j].sum()
                        linked[j] += group.copies[i]
                        joined = np.unique(head[[i, *j]])
                        head[np.isin(head, joined)] = joined[0]
                some = linked > 0
                found += zip(group.text_id[some], group.text_id[head[some]], linked[some])
            yield pd.DataFrame(found, columns=["text_id", "head", "linked"])

    return groups.mapInPandas(verify, "text_id long, head long, linked long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, class_id, n_links`` of every row.

    ``class_id`` is the smallest id of the texts joined with this one, directly
    or through others. ``n_links`` counts the other rows whose shingle sets
    overlap enough with this row's.
    """
    members = materialize(sketch(docs, id_col, text_col), "near_copy_sketches")
    texts = members.where("text_id is not null").groupBy("text_id").agg(
        F.min("id").alias("source"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("marks").alias("marks")
    )
    texts = materialize(texts, "near_copy_texts")

    likely = materialize(_candidates(_gathered(_groups(texts), texts, "size", "marks")), "near_copy_candidates")
    sets = _shingle_sets(likely.select("text_id").distinct(), texts, docs, id_col, text_col)
    whole = materialize(sets.join(texts.drop("source"), "text_id"), "near_copy_sets")
    links = materialize(_links(_gathered(likely, whole, "size", "marks", "copies", "shingles")), "near_copy_links")

    components = connected_components(links, "text_id", "head").withColumnRenamed("node", "text_id")
    linked = links.groupBy("text_id").agg(F.sum("linked").alias("linked"))
    named = texts.select("text_id", "source", "copies").join(components, "text_id", "left").join(linked, "text_id", "left")
    named = named.withColumn("component", F.coalesce("component", "text_id"))
    classes = named.groupBy("component").agg(F.min("source").alias("class_id"))
    n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
    by_text = named.join(classes, "component").select("text_id", "class_id", n_links.alias("n_links"))
    return members.select("id", "text_id").join(by_text, "text_id", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
