"""The demo event log: read it if present, otherwise generate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.session import run_dir
from funnelkit.sources.generate import load_or_generate
from funnelkit.sources.tables import read_table


def load_or_generate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demo events for one demo user per landed user, read from the demo file or generated.

    The demo population mirrors the landed log's users (one demo user per
    tenant user, keyed ``<company_id>:<user_id>``), so the demo grows with
    the data it stands in for.
    """
    users = read_table(spark, base_dir, "funnel_events").select(
        F.concat_ws(":", F.col("company_id").cast("string"), F.col("user_id")).alias("user_id")
    ).distinct()
    return load_or_generate(spark, f"{run_dir(spark, 'demo')}/demo_events.csv", users)
