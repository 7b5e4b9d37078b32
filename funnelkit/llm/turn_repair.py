"""Conversation repair: the cheapest edits that turn a damaged conversation into a well-formed one.

A well-formed conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn. Turns without text and repeated turns must go. A turn can be
kept (free), given the other role (2) or deleted (3), and a turn without text can be inserted
(2); a turn whose text breaks off costs 1 more while it stays.

The edits of a conversation are arcs of a lattice: a row of four nodes for each turn (what the
output ends with so far), and arcs that consume a turn or insert one. The cheapest way through is found by
auction. Every node has a price; a path grows from its end along the arc that is cheapest
with the next node's price, or, if that exceeds the end's own price, raises the price and
steps back. Prices are kept from one start to the next, from the last turn to the first, so
they converge to the exact distances. An arc is tight when the prices of its ends differ
by its cost; following tight arcs from the start, the first letter of the alphabet wins at each node.

Whole turns are dealt over the tasks by conversation and turn number, so one huge conversation is shared by many.
Of each turn only one letter reaches the task that repairs the conversation.

Rules for unusual input: a null role or text is empty; turns with equal numbers are ordered
by role and text, and null numbers come first; a null conversation id is a conversation;
other columns are not read; an empty table gives no conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.common import materialize

SPACE = r"\x20\x09-\x0D"
RENAME, DELETE, INSERT, BROKEN = 2, 3, 2, 1
# Letters of turns: four for each state, by the first letter of the role (s, u, a, other).
GOOD, TRUNCATED, BLANK, REPEATED = "ABCD", "EFGH", "IJKL", "MNOP"
LETTERS = GOOD + TRUNCATED + BLANK + REPEATED
END = "$"
# Edits: the last four are a user or assistant turn inserted, and a turn given that role.
KEPT, DELETED, USER_IN, ASSISTANT_IN, TO_USER, TO_ASSISTANT = "KDuaUA"
CHUNK_BITS = 12
# Repairs of conversations up to this length are remembered, since few kinds make up most of a corpus.
SHORT = 32

# What the output ends with: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)


def _arcs(letter: str, node: int) -> list[tuple[str, str, int, int, bool]]:
    """Ways on from a node before a turn: audit letter, edit, cost, next node, and whether the turn is consumed."""
    user_next = node != USER
    after = USER if user_next else ASSISTANT
    if letter == END:
        return [("", "", 0, NOTHING, True)] if node in (NOTHING, ASSISTANT) else _insertion(user_next, after)
    out = [("D", DELETED, DELETE, node, True), *_insertion(user_next, after)]
    if letter in GOOD + TRUNCATED:
        broken, role = BROKEN * (letter in TRUNCATED), LETTERS.index(letter) % 4
        if role == 0 and node == NOTHING:
            out.append(("K", KEPT, broken, SYSTEM, True))
        if role == (1 if user_next else 2):
            out.append(("K", KEPT, broken, after, True))
        out.append(("R", TO_USER if user_next else TO_ASSISTANT, RENAME + broken, after, True))
    return sorted(out)


def _insertion(user_next: bool, after: int) -> list[tuple[str, str, int, int, bool]]:
    return [("I", USER_IN if user_next else ASSISTANT_IN, INSERT, after, False)]


ARCS = {letter: [_arcs(letter, node) for node in range(4)] for letter in LETTERS + END}


def auction_prices(letters: str) -> list[list[int]]:
    """For each place before, between and after the turns: the cost from each node to the end."""
    turns = letters + END
    prices = [[0] * 4 for _ in range(len(turns) + 1)]
    for at in range(len(turns) - 1, -1, -1):
        arcs, ahead = ARCS[turns[at]], prices[at + 1]
        # No node is nearer to the end than the nearest one ahead, so this start breaks no arc's bound.
        here = prices[at] = [min(ahead)] * 4
        final: set[int] = set()
        for start in range(4):
            path = [start]
            while path[-1] not in final:
                end = path[-1]
                cost, used, node = min((c + (ahead if used else here)[n], used, n) for _, _, c, n, used in arcs[end])
                if here[end] < cost:
                    here[end] = cost
                    if len(path) > 1:
                        path.pop()
                elif used:
                    break
                else:
                    path.append(node)
            final.update(path)
    return prices


def cheapest_edits(letters: str) -> tuple[int, list[str]]:
    """The least cost and, among the cheapest edits, those whose audit letters come first.

    The edits of each turn are insertions before it and its own; the last turn also has those after it.
    """
    turns, prices = letters + END, auction_prices(letters)
    edits, at, node = [""] * len(turns), 0, NOTHING
    while at < len(turns):
        for _, edit, cost, after, used in ARCS[turns[at]][node]:
            if cost + prices[at + used][after] == prices[at][node]:
                break
        edits[at] += edit
        at, node = at + used, after
    after_all = edits.pop()
    if edits:
        edits[-1] += after_all
    return prices[0][NOTHING], edits


def _repair(chunks: Column) -> Column:
    """Cost and edits of a conversation whose letters come in chunks; the edits come in the same chunks."""

    @F.pandas_udf("cost long, edits array<string>")
    def solve_all(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        remembered = lru_cache(50_000)(cheapest_edits)
        for batch in batches:
            out = []
            for parts in batch:
                letters = "".join(parts)
                cost, edits = remembered(letters) if len(letters) <= SHORT else cheapest_edits(letters)
                ends = list(accumulate(map(len, parts), initial=0))
                out.append((cost, ["".join(edits[a:b]) for a, b in pairwise(ends)]))
            yield pd.DataFrame(out, columns=["cost", "edits"])

    return solve_all(chunks)


def _letter(role: Column, text: Column, repeated: Column) -> Column:
    """The letter of a turn: its first fault, and the first letter of its role."""
    fault = (
        F.when(~text.rlike(f"[^{SPACE}]"), BLANK)
        .when(repeated, REPEATED)
        .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED)
        .otherwise(GOOD)
    )
    place = F.position(F.substring(role, 1, 1), F.lit("sua"))
    kind = F.when((role == "") | (place == 0), 4).otherwise(place)
    return F.substring(fault, kind, F.lit(1))


def _placed(turns: DataFrame) -> DataFrame:
    """Turns with a number ``place`` that rises in the order of conversations and turns."""
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")}
    rows = turns.select(F.col("conv_id").alias("conv"), F.col("turn"), text["role"].alias("role"), text["text"].alias("text"))
    order = ["conv", "turn", "role", "text"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Written, so that the numbers stay the same.
    return materialize(dealt.withColumn("place", F.monotonically_increasing_id()), "turn_repair")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns a report with one row for each conversation, ``conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit``, and the repaired turns, ``conv_id, place, role, text``,
    whose ``place`` gives their order. ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles
    cannot follow each other, and ``audit`` has a letter for each edit: K(eep), R(ename), D(elete), I(nsert).
    """
    placed = _placed(turns)
    same = Window.partitionBy("conv", "role", "digest").orderBy("place")
    marks = placed.withColumn("digest", F.sha2("text", 256)).withColumn("repeated", F.row_number().over(same) > 1)
    letters = marks.select("conv", "place", _letter(F.col("role"), F.col("text"), F.col("repeated")).alias("letter"))
    chunks = (
        letters.groupBy("conv", F.shiftright("place", CHUNK_BITS).alias("chunk"))
        .agg(F.min("place").alias("first"), F.array_sort(F.collect_list(F.struct("place", "letter"))).alias("turns"))
        .select("conv", F.struct("first", F.array_join("turns.letter", "").alias("letters")).alias("chunk"))
    )
    whole = chunks.groupBy("conv").agg(F.array_sort(F.collect_list("chunk")).alias("chunks"))
    solved = materialize(whole.withColumn("found", _repair(F.col("chunks.letters"))), "turn_repair_edits")
    numbers = placed.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    return _report(solved, numbers), _repaired(placed, solved)


def _report(solved: DataFrame, numbers: DataFrame) -> DataFrame:
    letters = F.array_join("chunks.letters", "")
    kinds = {"blank": BLANK, "duplicate": REPEATED, "truncated": TRUNCATED}
    counts = [F.regexp_count(letters, F.lit(f"[{kind}]")).cast("long").alias(name) for name, kind in kinds.items()]
    legal = F.regexp_count(F.translate(letters, LETTERS, "suao" * 4), F.lit("(?=su|ua|au)"))
    audit = F.translate(F.array_join("found.edits", ""), USER_IN + ASSISTANT_IN + TO_USER + TO_ASSISTANT, "IIRR")
    report = solved.select(
        "conv", *counts, (F.length(letters) - 1 - legal).cast("long").alias("illegal"), "found.cost", audit.alias("audit")
    )
    joined = report.join(numbers.withColumnRenamed("conv", "c"), F.col("conv").eqNullSafe(F.col("c")))
    return joined.select(F.col("conv").alias("conv_id"), "gaps", *kinds, "illegal", "cost", "audit")


def _repaired(placed: DataFrame, solved: DataFrame) -> DataFrame:
    chunks = solved.select(F.explode(F.arrays_zip(F.col("chunks.first").alias("first"), F.col("found.edits").alias("edits"))).alias("chunk"))
    by_turn = F.regexp_extract_all("chunk.edits", F.lit("[ua]*[KDUA](?:[ua]+$)?"), F.lit(0))
    edits = chunks.select("chunk.first", F.posexplode(by_turn).alias("nth", "edits")).select((F.col("first") + F.col("nth")).alias("place"), "edits")
    edited = placed.join(edits, "place").select("conv", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("nth", "edit"))
    edit = F.col("edit")
    role = F.when(edit == KEPT, F.col("role")).when(edit.isin(USER_IN, TO_USER), "user").otherwise("assistant")
    text = F.when(edit.isin(USER_IN, ASSISTANT_IN), "").otherwise(F.col("text"))
    return edited.where(~edit.isin(DELETED, "")).select(
        F.col("conv").alias("conv_id"), F.struct("place", "nth").alias("place"), role.alias("role"), text.alias("text")
    )
