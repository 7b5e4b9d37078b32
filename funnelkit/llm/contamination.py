"""Benchmark decontamination: find whole windows of benchmark items inside documents.

Both sides become words: runs of digits, letters a-z (A-Z is lowered) and all
non-ASCII characters. Each window of ``WINDOW`` consecutive item words is looked
for; an item with fewer words is one shorter window.

The search is a prefix-filtered set join. A window consists of word shingles, and
a document contains it only if it contains all of them, so it is enough to join
one: the rarest in the corpus. Documents give the places of those of their
shingles that any benchmark item has; counting them gives the rarity order.
After the join, position and length bounds drop windows that would not fit into
the document, and the rest is compared word by word.

Which shingles belong to the benchmark is told to the executors by a bit table
of fixed size (``FILTER_BITS``), whatever the size of the benchmark. It may let
other shingles pass, which the join then drops, but loses none.

Rules for unusual input: a null text has no words and no hits; items without
words are ignored; items that share an id are one item, and a null item id is
not listed; repeated document rows each get their own result; an empty benchmark
leaves every document clean. Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.common import materialize
from funnelkit.llm.shingles import WordHashes, shingles

WINDOW = 10
WORDS_PER_SHINGLE = 5
FILTER_BITS = 1 << 27

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


class _LoweredHashes(WordHashes):
    """Hashes of words as if A-Z were lower case."""

    def __missing__(self, word: str) -> int:
        lowered = word.translate(ASCII_LOWER)
        found = super().__missing__(lowered)
        self[word] = found
        return found


def _windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words, width, offset, shingle``: every shingle of every item window."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _LoweredHashes()
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = [w.translate(ASCII_LOWER) for w in WORD.findall(text or "")]
                n = len(words)
                if not n:
                    continue
                width = min(window, n)
                size = min(WORDS_PER_SHINGLE, width)
                found = shingles(hashes.array(words, n), size).astype(np.int64)
                at = [(i, o) for i in range(n - width + 1) for o in range(width - size + 1)]
                yield pd.DataFrame(
                    {
                        "item_id": item_id,
                        "words": [" ".join(words[i : i + width]) for i, _ in at],
                        "width": width,
                        "offset": [o for _, o in at],
                        "shingle": [found[i + o] for i, o in at],
                    }
                )

    return items.mapInPandas(rows, "item_id string, words string, width int, offset int, shingle long")


def _filter(windows: DataFrame) -> np.ndarray:
    """The bit table of all window shingles; its size does not depend on their number."""
    bit = F.col("shingle").bitwiseAND(FILTER_BITS - 1)
    cells = windows.select(F.shiftright(bit, 3).alias("cell"), F.expr("shiftleft(1, CAST(shingle & 7 AS INT))").alias("bit"))
    used = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    table[used["cell"].to_numpy(dtype=np.int64)] = used["bits"].to_numpy(dtype=np.uint8)
    return table


def _shared_places(docs: DataFrame, table: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """``row, id, n_words, places``; a place is a shingle with the words around it."""
    sent = docs.sparkSession.sparkContext.broadcast(table)
    reach = window - 1

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits, hashes = sent.value, _LoweredHashes()
        for batch in batches:
            counts, places = [], []
            for text in batch["text"]:
                words = WORD.findall(text or "")
                n = len(words)
                numbers = hashes.array(words, n)
                here = []
                for size in sizes:
                    found = shingles(numbers, size)
                    known = (bits[(found & np.uint64(FILTER_BITS - 1)) >> np.uint64(3)] >> (found & np.uint64(7)).astype(np.uint8)) & 1
                    for p in np.flatnonzero(known).tolist():
                        low = max(0, p - reach)
                        around = " ".join(words[low : p + window]).translate(ASCII_LOWER)
                        here.append({"shingle": int(found[p : p + 1].astype(np.int64)[0]), "at": p, "low": low, "around": around})
                counts.append(n)
                places.append(here)
            yield pd.DataFrame({"row": batch["row"], "id": batch["id"], "n_words": counts, "places": places})

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(
        rows, f"row long, id {kind}, n_words long, places array<struct<shingle: bigint, at: int, low: int, around: string>>"
    )


def contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``id_col, n_words, n_hit, items`` of every row.

    ``n_hit`` counts the document's words inside any occurrence of an item
    window; ``items`` lists the ids of the items found, as sorted text.
    """
    windows = materialize(_windows(items.select(F.col(item_col).cast("string").alias("item_id"), F.col("text")), window), "benchmark_windows")
    sizes = sorted(r[0] for r in windows.select(F.least("width", F.lit(WORDS_PER_SHINGLE))).distinct().collect())
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    read = materialize(_shared_places(numbered, _filter(windows), sizes, window), "benchmark_places")

    places = read.select("row", "n_words", F.inline("places"))
    rarity = places.groupBy("shingle").agg(F.count("*").alias("found"))
    rarest = windows.join(rarity, "shingle").groupBy("item_id", "words", "width").agg(
        F.min(F.struct("found", "offset", "shingle")).alias("prefix")
    )
    wanted = rarest.select("item_id", "words", "width", "prefix.offset", "prefix.shingle")
    start = F.col("at") - F.col("offset")
    here = F.array_join(F.slice(F.split("around", " "), start - F.col("low") + 1, F.col("width")), " ")
    fits = (start >= 0) & (start + F.col("width") <= F.col("n_words"))
    hits = (
        places.join(wanted, "shingle")
        .where(fits)
        .where(F.when(fits, here) == F.col("words"))
        .select("row", "item_id", start.alias("start"), (start + F.col("width")).alias("end"))
    )

    # Words covered by overlapping occurrences count once.
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    by_row = hits.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy("row").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    return read.select("row", "id", "n_words").join(by_row, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
