"""Exact top-k search by inner product, reading sorted lists from the top only.

For a block of vectors, each dimension has a list of its values in order. A query reads
all lists in step, each from the end that adds most to its score. What has been read of a
vector, plus the least and the most that its unread dimensions can still add, bounds its
score from below and above. Reading stops when all but a few vectors are sure to miss the
block's best ``k``; only those few get their final scores. The best of all blocks are
the result, so it is exact.

Queries and vectors meet in pairs of blocks of bounded size, one task for each pair.
The stated queries are compared with all rows, so the work grows with both.

Rules for unusual input: vectors that are null or hold a null or non-finite component take
no part, nor do rows with a null id; shorter vectors end in zeros; equal scores go to the
smaller id; rows that share an id are searched, and found, each for itself; a query has
fewer results when there are fewer other rows; an empty table gives no rows; other columns
are not read. Components are exact as whole numbers, and so are scores that fit 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.common import materialize
from funnelkit.llm.vectors import as_matrix, whole_numbers

BLOCK_ROWS, QUERY_ROWS = 4096, 256
# Lists are read this many entries at a time.
STEP = 256
# Reading stops when this many vectors, or fewer, can still be among the best.
FEW = 64
FOUND = "row long, query_id long, vec_id long, score long"


class SortedLists:
    """The vectors of one block, and for each dimension their order from the largest and from the smallest value."""

    def __init__(self, x: np.ndarray) -> None:
        self.x = x
        rising = x.argsort(axis=0, kind="stable").T
        self.order = np.stack([rising[:, ::-1], rising])
        self.values = np.take_along_axis(np.stack([x.T, x.T]), self.order, axis=2).astype(float)
        self.largest = np.abs(x).max(axis=0).astype(float)

    def contenders(self, query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
        """Rows that may have one of the ``k`` highest scores, without the rows ``own``."""
        size = len(self.x)
        used = np.flatnonzero(query)
        side, weights = (query[used] < 0).astype(int), query[used].astype(float)
        places = np.arange(len(used))[:, None] * size
        # At first each dimension adds the least that it can; reading a value adds the rest.
        least = weights * self.values[side, used, -1]
        lower = np.full(size, least.sum())
        unread = np.ones(len(used) * size, dtype=np.float32)
        # Room for rounding, so that no tie is lost.
        room = 1e-5 * np.abs(weights) @ self.largest[used]
        open_rows = np.ones(size, dtype=bool)
        open_rows[own] = False
        for at in range(0, size, STEP):
            rows, values = self.order[side, used, at : at + STEP], self.values[side, used, at : at + STEP] * weights[:, None]
            lower += np.bincount(rows.ravel(), weights=(values - least[:, None]).ravel(), minlength=size)
            unread[rows + places] = 0
            most = values[:, -1] - least
            sure = lower[open_rows]
            if len(sure) <= max(FEW, k):
                break
            floor = np.partition(sure, -k)[-k] - room
            # While a vector that no list has shown yet could qualify, none can be ruled out for good.
            if least.sum() + most.sum() < floor:
                open_rows &= lower + most.astype(np.float32) @ unread.reshape(-1, size) >= floor
        return np.flatnonzero(open_rows)

    def best(self, query: np.ndarray, k: int, own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the ``k`` highest scores, smaller ids first among equals, and the scores."""
        rows = self.contenders(query, k, own)
        scores = self.x[rows] @ query
        first = np.lexsort((ids[rows], -scores))[:k]
        return rows[first], scores[first]


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the highest inner product, for each row where ``is_query``.

    ``is_query`` is a condition on the column ``id``.
    """
    numbered = whole_numbers(vectors, id_col, vector_col).where("id is not null").withColumn("row", F.monotonically_increasing_id())
    rows = materialize(numbered, "top_scores")
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries"), F.max(F.size("x")).alias("width")).first()
    width = size.width or 0
    blocks, groups = (max(1, -(-n // each)) for n, each in ((size.rows, BLOCK_ROWS), (size.queries, QUERY_ROWS)))

    def dealt(df: DataFrame, name: str, parts: int, other: str, copies: int) -> DataFrame:
        """Rows dealt into ``parts`` blocks, once for each block of the other side; each pair of blocks has a task."""
        own = F.pmod(F.xxhash64("row", F.lit(name)), F.lit(parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return df.withColumn(name, own).withColumn(other, every).repartition(blocks * groups, "block", "group")

    def search(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids, numbers = (found.column(c).to_numpy() for c in ("id", "row"))
        lists = SortedLists(as_matrix(found.column("x"), width)) if len(ids) else None
        out: list[tuple[int, int, int, int]] = []
        if lists:
            queries = as_matrix(asked.column("x"), width)
            for row, query_id, query in zip(asked.column("row").to_numpy(), asked.column("id").to_numpy(), queries):
                best, scores = lists.best(query, k, np.flatnonzero(numbers == row), ids)
                out += [(row, query_id, i, s) for i, s in zip(ids[best], scores)]
        columns = zip(*out) if out else [[]] * 4
        return pa.table({c.split()[0]: pa.array(v, pa.int64()) for c, v in zip(FOUND.split(", "), columns)})

    candidates = dealt(rows, "block", blocks, "group", groups).groupBy("block", "group")
    queries = dealt(rows.where(is_query), "group", groups, "block", blocks).groupBy("block", "group")
    found = candidates.cogroup(queries).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
