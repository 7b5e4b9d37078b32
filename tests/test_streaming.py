"""Streaming jobs: final results equal the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import pandas as pd
import pytest
from oracle import assert_same, run_sql

from funnelkit.plans import funnel, store, streams
from funnelkit.schema import FUNNEL_EVENTS
from funnelkit.streaming import jobs


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stream_equals_batch(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(
        streams.streaming_stage_counts(spark, base).toPandas(),
        funnel.funnel_counts(spark, base).toPandas(),
        label="stage_counts",
    )
    assert_same(
        streams.streaming_user_rollup(spark, base).toPandas(),
        funnel.user_stage_flags(spark, base).toPandas(),
        tol=1e-9,
        label="user_rollup",
    )
    assert_same(
        streams.streaming_daily_stage_users(spark, base).toPandas(),
        run_sql(base, streams.DAILY_STAGE_USERS_SQL),
        label="daily",
    )
    kept = store.normalize_store_events(spark, base).where("kept").drop("kept", "reason").toPandas()
    assert_same(streams.streaming_event_ingest(spark, base).toPandas(), kept, tol=1e-12, label="ingest")


def test_restart_does_not_lose_or_repeat(spark, odd_dir, tmp_path):
    """Feed the log in arrival-ordered files over two runs sharing one checkpoint."""
    landed = pd.read_parquet(f"{odd_dir}/funnel_events.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    chunks = [landed.iloc[k : k + 5000] for k in range(0, len(landed), 5000)]
    # The same rows delivered again in a later file: re-deliveries across files.
    chunks.append(landed.iloc[:300])
    df_schema = spark.createDataFrame([], FUNNEL_EVENTS).schema
    root = tmp_path / "out"

    def deliver(i):
        spark.createDataFrame(chunks[i], df_schema).coalesce(1).write.parquet(str(inbox / f"part{i:03d}"))

    def run():
        events = jobs.event_stream(spark, str(inbox / "part*"), max_files_per_trigger=1)
        q = jobs.ingest_stream(events, str(root / "store"), str(root / "quarantine"), str(root / "checkpoint"))
        q.awaitTermination()

    half = len(chunks) // 2
    for i in range(half):
        deliver(i)
    run()
    for i in range(half, len(chunks)):
        deliver(i)
    run()
    got = spark.read.parquet(str(root / "store")).select("event_id").toPandas()
    expected = store.normalize_store_events(spark, odd_dir).where("kept").select("event_id").toPandas()
    assert got.event_id.is_unique
    assert sorted(got.event_id) == sorted(expected.event_id)


def test_rollups_survive_restart(spark, odd_dir, tmp_path):
    """Counts, user rows and daily users after two runs over split input equal the batch results."""
    landed = pd.read_parquet(f"{odd_dir}/funnel_events.parquet")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    chunks = [landed.iloc[k : k + 7000] for k in range(0, len(landed), 7000)]
    chunks.append(landed.iloc[-500:])
    schema = spark.createDataFrame([], FUNNEL_EVENTS).schema
    out = tmp_path / "out"

    def run():
        events = jobs.event_stream(spark, str(inbox / "part*"), max_files_per_trigger=1)
        for start in (jobs.stage_counts_stream, jobs.user_rollup_stream, jobs.daily_stage_users_stream):
            name = start.__name__
            q = start(events, str(out / name), str(out / f"{name}_checkpoint"))
            q.awaitTermination()

    for phase in (chunks[: len(chunks) // 2], chunks[len(chunks) // 2 :]):
        for chunk in phase:
            i = len(list(inbox.iterdir()))
            spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(str(inbox / f"part{i:03d}"))
        run()

    counts = spark.read.parquet(str(out / "stage_counts_stream"))
    got_counts = {(r.company_id, r.stage): r["count"] for r in counts.where("stage <> ''").collect()}
    want_counts = {
        (r.company_id, r.stage): r["count"] for r in funnel.funnel_counts(spark, odd_dir).where("count > 0").collect()
    }
    assert got_counts == want_counts
    users = jobs.latest_rows(spark, str(out / "user_rollup_stream"), ["company_id", "user_id"])
    assert_same(
        users.select(*funnel.user_stage_flags(spark, odd_dir).columns).toPandas(),
        funnel.user_stage_flags(spark, odd_dir).toPandas(),
        tol=1e-9,
        label="user_rollup_restart",
    )
    daily = jobs.latest_rows(spark, str(out / "daily_stage_users_stream"), ["company_id", "event_date", "stage"])
    assert_same(
        daily.select("company_id", "event_date", "stage", daily.users.cast("bigint").alias("users")).toPandas(),
        run_sql(odd_dir, streams.DAILY_STAGE_USERS_SQL),
        label="daily_restart",
    )
