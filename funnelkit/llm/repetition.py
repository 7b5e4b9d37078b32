"""Quality rules on repetition: how much of a text lies inside repeated word runs and lines.

The words of a text become integers; a rolling hash grows runs of 2 to 10 words
from them in numpy. A run of n words can only repeat where its first n - 1 words
repeat, so each length looks only at the places that the shorter one left. For
each measured length the rule looks at the share of the text's word characters
covered by runs that occur at least twice, the first occurrence included.

Rules for unusual input: a null text has no words; a text without words has
zero measures and is rejected as too short. Rows are judged one by one, so
repeated rows get equal results, other columns have no influence, and an empty
table gives an empty table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
BASE_RUN, BASE_PERCENT = 5, 20
# Largest share of word characters inside repeated runs, by run length in words.
MAX_COVERED = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
# Largest share of word characters in lines that repeat an earlier line.
MAX_LINE_CHARS = 0.20
# Most symbols for each word.
MAX_SYMBOLS = 0.2

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, dup_line_chars long, "
    "covered_chars array<bigint>"
)


def covered(words: np.ndarray, lengths: np.ndarray, sizes: tuple[int, ...]) -> dict[int, tuple[int, int]]:
    """Words and characters inside repeated runs, for each run length in ``sizes``."""
    out = dict.fromkeys(sizes, (0, 0))
    n = len(words)
    at = np.arange(n)
    rolling = words.copy()
    for size in range(1, max(sizes) + 1):
        if size > 1:
            at = at[at + size <= n]
            with np.errstate(over="ignore"):
                rolling[at] = rolling[at] * np.int64(0x5851F42D4C957F2D) + words[at + size - 1]
        order = np.argsort(rolling[at], kind="stable")
        values = rolling[at][order]
        same = values[1:] == values[:-1]
        repeated = np.zeros(len(at), dtype=bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        at = at[repeated]
        if not len(at):
            break
        if size in out:
            edge = np.zeros(n + 1, dtype=np.int64)
            edge[at] += 1
            edge[at + size] -= 1
            inside = np.cumsum(edge[:-1]) > 0
            out[size] = int(inside.sum()), int(lengths[inside].sum())
    return out


def measure(text: str | None) -> tuple:
    """The values of ``MEASURES`` for one text."""
    text = text or ""
    found = WORD.findall(text)
    n = len(found)
    lengths = np.fromiter(map(len, found), dtype=np.int64, count=n)
    runs = covered(np.fromiter(map(hash, found), dtype=np.int64, count=n), lengths, tuple(MAX_COVERED))
    seen: set[str] = set()
    dup_lines = dup_chars = 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += sum(map(len, WORD.findall(line)))
        elif WORD.search(line):
            seen.add(line)
    symbols = sum(map(text.count, SYMBOLS))
    return n, int(lengths.sum()), symbols, dup_lines, runs[BASE_RUN][0], dup_chars, [c for _, c in runs.values()]


def measures() -> Column:
    """A function from a text column to a struct of ``MEASURES``."""

    @F.pandas_udf(MEASURES)
    def repetition(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return repetition.asNondeterministic()


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated five-word runs."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > BASE_PERCENT * m["n_words"])


def passes(m: Column) -> Column:
    """Whether the measures ``m`` meet every rule."""
    chars = m["word_chars"]
    ok = ~base_failed(m) & (m["dup_line_chars"] <= MAX_LINE_CHARS * chars) & (m["n_symbols"] <= MAX_SYMBOLS * m["n_words"])
    for i, most in enumerate(MAX_COVERED.values()):
        ok = ok & (m["covered_chars"][i] <= most * chars)
    return ok
