"""Structured Streaming versions of the ingest and rollup jobs.

The landed event log is read as a file stream (a folder, a glob, or one file
through a one-file glob), in arrival order. Every job first drops
re-delivered event ids with a stateful ``dropDuplicates`` keyed by event id;
re-deliveries can come at any delay, so that state is kept for the life of
the stream (run it on a RocksDB state store at scale). All progress and state
live in the query's checkpoint folder, so a stopped job resumes where it
left off.

Sinks are written with ``foreachBatch`` and are idempotent per micro-batch:
a batch replayed after a failure rewrites exactly the files of its first
attempt (partitions keyed by the batch id, overwritten dynamically), so a
restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelkit.functions.exprs import clean_amount, earliest_non_null, exact_sum, stage_flag
from funnelkit.operators.events import normalize_store_events
from funnelkit.schema import DIMENSIONS, FLAGS, FUNNEL_EVENTS, STAGES

BATCH_COLUMN = "_batch"


def stream_path(path: str) -> str:
    """A path the file source can watch: folders and globs as given, one file as a one-file glob."""
    head, tail = os.path.split(path.rstrip("/"))
    if "." in tail and not any(ch in tail for ch in "*?[{"):
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed event log as a stream with its declared schema."""
    reader = spark.readStream.schema(FUNNEL_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def distinct_stream(events: DataFrame) -> DataFrame:
    """Each event id once, however often it is re-delivered."""
    return events.dropDuplicates(["event_id"])


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple = ()) -> None:
    """Write one micro-batch under its own partition; a replay overwrites the same files."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, BATCH_COLUMN)
        .parquet(path)
    )


def _start(frame, sink, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_stream(events: DataFrame, store_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Normalise the stream into the tenant store; invalid rows go to quarantine with a reason.

    Store rows are partitioned by tenant (and micro-batch, which makes each
    write idempotent).
    """
    normalized = normalize_store_events(distinct_stream(events))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept = batch.where(F.col("kept")).drop("kept", "reason")
        _write_batch(kept, store_path, batch_id, ("company_id",))
        _write_batch(batch.where(~F.col("kept")).drop("kept"), quarantine_path, batch_id, ("company_id",))
        batch.unpersist()

    return _start(normalized, sink, checkpoint, "append", available_now)


def stage_counts_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Users per tenant and stage, kept current. Tenants are registered by any row (stage ``""``).

    The result is one row per tenant and stage, so it is small and written
    whole after every micro-batch.
    """
    stage = F.coalesce(F.when(F.col("event_name").isin(*STAGES), F.col("event_name")), F.lit(""))
    firsts = distinct_stream(events).select("company_id", "user_id", stage.alias("stage")).dropDuplicates(
        ["company_id", "user_id", "stage"]
    )
    counts = firsts.groupBy("company_id", "stage").agg(F.count(F.lit(1)).alias("count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    return _start(counts, sink, checkpoint, "complete", available_now)


def user_rollup_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The per-user rollup as an updating table: each micro-batch writes the users it changed."""
    name = F.col("event_name")
    amount = clean_amount("revenue")
    rollup = distinct_stream(events).groupBy("company_id", "user_id").agg(
        *[stage_flag(name, s).alias(f) for s, f in zip(STAGES, FLAGS)],
        *[earliest_non_null(d).alias(d) for d in DIMENSIONS],
        exact_sum(amount).alias("revenue"),
        exact_sum(F.when(name == F.lit("purchase"), amount).otherwise(F.lit(0.0))).alias("purchase_revenue"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_path, batch_id)

    return _start(rollup, sink, checkpoint, "update", available_now)


def daily_stage_users_stream(events: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Distinct users per tenant, event day and stage; late rows update their day."""
    timed = distinct_stream(events).where(F.col("event_name").isin(*STAGES) & F.col("event_timestamp").isNotNull())
    firsts = timed.select(
        "company_id", F.to_date("event_timestamp").alias("event_date"), F.col("event_name").alias("stage"), "user_id"
    ).dropDuplicates(["company_id", "event_date", "stage", "user_id"])
    counts = firsts.groupBy("company_id", "event_date", "stage").agg(F.count(F.lit(1)).alias("users"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_path, batch_id)

    return _start(counts, sink, checkpoint, "update", available_now)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table behind an update log: per key, the row of the latest micro-batch."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
