"""Sharding: stable placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size
is prime: it starts at a slot and moves on by a step, both hashed from the
shard's name, so it visits every slot once. The shards take turns claiming the
next free slot they prefer until the table is full. Shares differ by one slot at
most, and when a shard is added or removed few slots change hands.

A row's key is hashed to a slot and the table, which Spark broadcasts, names the
shard: one lookup for each row, without moving any row. The table has
``TABLE_SIZE`` rows whatever the size of the data.

Rules for unusual input: a null key is a key like any other; equal keys share a
shard; an empty table gives an empty result. The shard list must not be empty or
longer than the table, and its names must differ.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from funnelkit.llm.common import free_name

TABLE_SIZE = 65_537


def _number(name: str, use: str) -> int:
    return int.from_bytes(blake2b(f"{use} {name}".encode(), digest_size=8).digest(), "little")


def fill_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot."""
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one, and no more than the table has slots")
    places = [_number(s, "start") % size for s in shards]
    steps = [_number(s, "step") % (size - 1) + 1 for s in shards]
    table: list[str | None] = [None] * size
    left = size
    while left:
        for i, shard in enumerate(shards):
            while table[places[i]] is not None:
                places[i] = (places[i] + steps[i]) % size
            table[places[i]] = shard
            left -= 1
            if not left:
                break
    return table


def lookup_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``slot, shard``."""
    number = {s: str(i) for i, s in enumerate(shards)}
    # The table is one text in the plan: the shards' numbers by slot.
    numbers = F.split(F.lit(",".join(number[s] for s in fill_table(shards, size))), ",")
    rows = spark.range(1).select(F.posexplode(numbers).alias("slot", "number"))
    return rows.select("slot", F.element_at(F.array(*map(F.lit, shards)), F.col("number").cast("int") + 1).alias("shard"))


def place(df: DataFrame, key_col: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``df`` with two more columns, ``slot`` and ``shard`` (underscores are added if the names are taken)."""
    slot, shard = free_name(df, "slot"), free_name(df, "shard")
    table = lookup_table(df.sparkSession, shards, size).toDF(slot, shard)
    return df.withColumn(slot, F.pmod(F.xxhash64(df[key_col]), F.lit(size)).cast("int")).join(F.broadcast(table), slot).select(*df.columns, slot, shard)


def write_shards(df: DataFrame, path: str, key_col: str, shards: list[str], size: int = TABLE_SIZE) -> None:
    """Write ``df`` to the new folder ``path``, with a subfolder for each shard.

    Rows are brought together by shard, so shards get few files. Spark splits large shards
    and merges small ones into files of the size that the session advises.
    """
    placed = place(df, key_col, shards, size)
    slot, shard = placed.columns[-2:]
    placed.drop(slot).hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def read_shards(spark: SparkSession, path: str, columns: StructType, shard: str = "shard") -> DataFrame:
    """The rows that ``write_shards`` wrote, with their shard; ``columns`` is the schema of what was written."""
    return spark.read.schema(StructType([*columns.fields, StructField(shard, StringType())])).parquet(path)
