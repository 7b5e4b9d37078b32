"""Helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from funnelkit.session import run_dir
from funnelkit.sources.tables import table_path

# The characters that Unicode calls white space, as a regular expression class body.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def read_columns(spark: SparkSession, base_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(base_dir, table)).select(*columns)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the cluster's shared storage and read it back.

    This cuts the lineage with files that survive a lost executor, and gives
    Spark the real size of the table when it plans the next join.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name like ``base`` that ``df`` does not use (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, from ``folder`` or else ``$TOKENIZER_DIR``.

    It is read where the job is planned and travels to the executors inside the
    job, so they need no access to the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()
