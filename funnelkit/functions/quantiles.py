"""Exact order statistics per group without sending a group to one task.

A window ``partitionBy(group).orderBy(value)`` would sort each whole group in
a single task, which fails when one tenant holds a third of all rows. Here
the rows are first counted by ``(group, value)``, so a value that most rows
share is one row, and the distinct values are range-partitioned, so a large
group spreads over many partitions. The rank of a value is the number of group
rows in earlier partitions (a small table of per-partition counts with a running
sum) plus those before it in its own partition. Only partitions that hold a
wanted rank are looked into.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.session import work_dir


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], partitions: int | None = None, extra: DataFrame | None = None) -> DataFrame:
    """Add ``_rank``, the 0-based position of each row in its ``keys`` group by ``order``.

    Group keys must be non-null. Rows tied on ``order`` get distinct ranks in
    an unspecified order; give a unique ``order`` when that matters.
    ``extra``, if given, is a table keyed by ``keys`` whose other columns are
    attached to every row (it must be small: one row per group).
    """
    ranged = df.repartitionByRange(partitions, *keys, *order) if partitions else df.repartitionByRange(*keys, *order)
    numbered = ranged.sortWithinPartitions(*keys, *order).withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    # One placement for both reads of the rows, as for the quantiles below.
    work_dir(df.sparkSession)
    ordered = numbered.checkpoint(eager=True)
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = ordered.groupBy(*keys, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    spans = spans.select(*keys, "_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    if extra is not None:
        spans = spans.join(extra, list(keys))
    ranked = ordered.join(spans, [*keys, "_pid"])
    return ranked.withColumn("_rank", F.col("_offset") + F.col("_mid") - F.col("_first")).drop("_pid", "_mid", "_first", "_offset")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float], partitions: int | None = None) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position ``p * (n - 1)``.

    Returns ``keys``, ``n`` and one column per entry of ``probs``. Keys must be
    non-null. Null values are ignored; groups without values give no row. This is
    the definition of DuckDB's ``quantile_cont`` and NumPy's default percentile.
    """
    values = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull()).groupBy(*keys, "_v").agg(F.count("*").alias("_n"))
    # Without an explicit count, adaptive execution may merge small neighbouring
    # ranges; merged ranges stay in order, so the rank arithmetic holds.
    ranged = values.repartitionByRange(partitions, *keys, "_v") if partitions else values.repartitionByRange(*keys, "_v")
    # Range bounds come from sampling, so every read must see one placement: a
    # checkpoint in the shared folder, which also survives executor loss.
    work_dir(df.sparkSession)
    placed = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = placed.groupBy(*keys, "_pid").agg(F.sum("_n").alias("_cnt"))
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    named = F.array(*[F.struct(F.lit(name).alias("_q"), F.lit(float(p)).alias("_p")) for name, p in probs.items()])
    targets = (
        spans.groupBy(*keys)
        .agg(F.sum("_cnt").alias("n"))
        .select(*keys, "n", F.inline(named))
        .withColumn("_pos", F.col("_p") * (F.col("n") - 1))
        .withColumns({"_lo": F.floor("_pos").cast("bigint"), "_hi": F.ceil("_pos").cast("bigint")})
    )
    ranks = targets.select(*keys, F.explode(F.array("_lo", "_hi")).alias("_rank")).distinct()
    wanted = (
        spans.join(ranks, list(keys))
        .where((F.col("_rank") >= F.col("_offset")) & (F.col("_rank") < F.col("_offset") + F.col("_cnt")))
        .groupBy(*keys, "_pid", "_offset")
        .agg(F.collect_list("_rank").alias("_want"))
    )
    upto = Window.partitionBy(*keys, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ended = placed.join(wanted, [*keys, "_pid"]).withColumn("_end", F.col("_offset") + F.sum("_n").over(upto))
    here = F.filter("_want", lambda r: (r < F.col("_end")) & (r >= F.col("_end") - F.col("_n")))
    picked = ended.select(*keys, F.explode(here).alias("_rank"), "_v")
    lo = picked.withColumnsRenamed({"_rank": "_lo", "_v": "_vlo"})
    hi = picked.withColumnsRenamed({"_rank": "_hi", "_v": "_vhi"})
    interp = (
        targets.join(lo, [*keys, "_lo"])
        .join(hi, [*keys, "_hi"])
        .withColumn("_val", F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    )
    return interp.groupBy(*keys, "n").agg(*[F.max(F.when(F.col("_q") == name, F.col("_val"))).alias(name) for name in probs])


def equal_width_histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 30) -> DataFrame:
    """Counts of non-null values in ``bins`` equal-width bins between each group's min and max.

    Bin ``b`` spans ``[lo + (b-1)w, lo + b w)`` with ``w = (hi - lo) / bins``;
    the maximum goes into the last bin and empty bins report 0. A group whose
    values are all equal gets one bin holding all of them. The per-group
    bounds table has one row per group and is joined back to the values.
    """
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    bounds = vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def start(b):
        return F.col("_lo") + (b - F.lit(1)) * F.col("_w")

    def end(b):
        return F.col("_lo") + b * F.col("_w")

    guess = (F.floor(F.try_divide(F.col("_v") - F.col("_lo"), F.col("_w"))) + F.lit(1)).cast("bigint")
    fixed = F.when(F.col("_v") < start(guess), guess - 1).when(F.col("_v") >= end(guess), guess + 1).otherwise(guess)
    binned = vals.join(bounds, list(keys)).withColumn(
        "bin",
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))).cast("int"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        *keys,
        "_lo",
        "_w",
        F.explode(F.when(F.col("_hi") == F.col("_lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        start(F.col("bin")).alias("bin_start"),
        end(F.col("bin")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
