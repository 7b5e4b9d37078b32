"""Readers for the Parquet tables a deployment lands in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelkit.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema.

    Known tables get an explicit schema, so no job is spent on inference and
    a key such as ``007`` stays text.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def funnel_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "funnel_events")
