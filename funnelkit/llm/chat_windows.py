"""Chat formatting: conversations as training windows of bounded length with a loss mask.

Turns are marked as ``<|start|>role<|sep|>text<|end|>``. Running sums of turn
lengths place every turn in one window as a target; a window ends between turns.
A window opens with the conversation's system turn and repeats the turns just
before it, up to a limit, as context. The loss mask covers the text of the
assistant turns that are targets, so each is learnt from once; repeated turns
are masked out.

Lengths are counted in words and marks (``turn_length``), a stand-in for tokens.
A window's targets are at most ``span`` long, plus what its last turn exceeds
that by, since turns are never cut; its context is at most ``history`` long, plus
the system turn.

Control strings inside a role or text get a backslash after their first
character, and backslashes are doubled; ``unescape`` undoes both.

All of it is built-in Spark SQL. Sums run over chunks of ``CHUNK`` turn numbers
first and then over the chunks, so one huge conversation is not summed in one task.

Rules for unusual input: a null text or role is empty; turns with equal numbers
are ordered by role and text, repeated rows are repeated turns, and null turn
numbers come first; a null conversation id is a conversation; only a system turn
that opens a conversation is retained; other columns are not read; an empty
table gives no windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEP, END = "<|start|>", "<|sep|>", "<|end|>"
# Strings that mark turns in this and other common chat templates.
CONTROL = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")
SPAN, HISTORY = 2048, 512
CHUNK = 256


def escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        out = F.replace(out, F.lit(mark), F.lit(f"{mark[0]}\\{mark[1:]}"))
    return out


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_length(text: Column) -> Column:
    """Words and marks of a turn, and three for its frame."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 3


def _placed(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation and the length before and after it."""
    order = ["turn", "role", "text"]
    in_chunk = Window.partitionBy("conv", "chunk").orderBy(*order)
    inner = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    chunks = turns.groupBy("conv", "chunk").agg(F.sum("length").alias("total"), F.count("*").alias("turns"))
    earlier = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select(
        F.col("conv").alias("c"),
        F.col("chunk").alias("k"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("length_before"),
        F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("turns_before"),
    )
    summed = turns.withColumn("place", F.row_number().over(in_chunk)).withColumn("upto", F.sum("length").over(inner))
    same = F.col("conv").eqNullSafe(F.col("c")) & F.col("chunk").eqNullSafe(F.col("k"))
    return summed.join(starts, same).select(
        "conv",
        "role",
        "text",
        (F.col("place") + F.col("turns_before")).alias("place"),
        (F.col("upto") - F.col("length") + F.col("length_before")).alias("before"),
    )


def chat_windows(
    turns: DataFrame,
    span: int = SPAN,
    history: int = HISTORY,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, window, text, n_context, loss_spans`` of every window.

    ``n_context`` is the number of turns at its start that are only context.
    ``loss_spans`` are ``(start, length)`` in characters, the first at 0.
    """
    read = turns.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.floor(F.col(turn_col) / CHUNK).alias("chunk"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    placed = _placed(read.withColumn("length", turn_length(F.col("text")).cast("long")))

    # A turn is a target of its own window, and context of the next ones that begin within reach.
    own = F.floor(F.col("before") / span)
    reach = F.greatest(own, F.floor((F.col("before") + history) / span))
    shown = placed.withColumn("own", own).withColumn("window", F.explode(F.sequence(own, reach)))
    targets = shown.where("window = own")
    system = placed.where((F.col("place") == 1) & (F.col("role") == "system")).select(
        F.col("conv").alias("c"), F.col("role").alias("system_role"), F.col("text").alias("system_text")
    )

    piece = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEP))
    shown = shown.select(
        "conv",
        "window",
        F.struct(
            "place",
            (F.col("window") == F.col("own")).alias("target"),
            ((F.col("window") == F.col("own")) & (F.col("role") == "assistant")).alias("learnt"),
            piece.alias("head"),
            escape(F.col("text")).alias("body"),
        ).alias("piece"),
    )
    windows = shown.groupBy("conv", "window").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    # Context without a target would be a window of its own after a very long turn.
    windows = windows.where(F.exists("pieces", lambda p: p["target"]))
    windows = windows.join(system, F.col("conv").eqNullSafe(F.col("c")), "left")
    retained = F.struct(
        F.lit(0).cast("long").alias("place"),
        F.lit(False).alias("target"),
        F.lit(False).alias("learnt"),
        F.concat(F.lit(START), escape(F.col("system_role")), F.lit(SEP)).alias("head"),
        escape(F.col("system_text")).alias("body"),
    )
    needs_system = F.col("system_role").isNotNull() & (F.col("pieces")[0]["place"] > 1)
    pieces = F.when(needs_system, F.concat(F.array(retained), F.col("pieces"))).otherwise(F.col("pieces"))
    whole = windows.select("conv", "window", pieces.alias("pieces"))

    def add(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        size = F.length(p["body"])
        spans = F.when(p["learnt"], F.concat(state["spans"], F.array(F.struct(begin.alias("start"), size.alias("length"))))).otherwise(state["spans"])
        return F.struct((begin + size + len(END)).alias("at"), spans.alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    return whole.select(
        F.col("conv").alias(id_col),
        "window",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.size(F.filter("pieces", lambda p: ~p["target"])).alias("n_context"),
        F.aggregate("pieces", none, add, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted window: an array of ``(role, text)``, unescaped."""
    framed = F.filter(F.split(text, r"\Q" + END + r"\E"), lambda t: t != "")
    parts = F.transform(framed, lambda t: F.split(F.substring(t, len(START) + 1, 2**31 - 1), r"\Q" + SEP + r"\E", 2))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
