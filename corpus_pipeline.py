"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``. ``run`` writes its result to
shared storage and gives that to the next stage, so a lost executor costs one
stage at most and every stage works on all that the one before has kept.
Each row of ``documents`` is a document, also when its id is null or used by others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import bpe, contamination, grading, jobs, near_copies, repetition
from funnelkit.llm.common import free_name, materialize, read_columns, read_tokenizer
from funnelkit.sources.tables import table_path


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and that column's name; written, so that the numbers stay the same."""
    row = free_name(docs, "row")
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "pipeline_rows"), row


def select_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are most likely of the top grade."""
    model = grading.train(docs, jobs.graded_labels(spark, sf_dir), jobs.TOP_GRADE)
    grade = free_name(docs, "grade")
    graded = docs.withColumn(grade, grading.grader(model, spark)(F.col("text")))
    return graded.where(F.col(grade)["top_probability"] >= grading.KEEP_FROM).drop(grade)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the rules on repetition and symbols."""
    found = free_name(docs, "measures")
    return docs.withColumn(found, repetition.measures()(F.col("text"))).where(repetition.passes(F.col(found))).drop(found)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies, that with the smallest id."""
    rows, row = _numbered(docs)
    classes = near_copies.near_copies(rows, row).join(rows.select(row, "doc_id"), row)
    # A document without an id stays only if no other of its class has one.
    first = classes.groupBy("class_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", row)).alias("first"))
    return rows.join(first.select(F.col("first")[row].alias(row)), row, "left_semi").drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without any window of a benchmark item."""
    rows, row = _numbered(docs)
    found = contamination.contamination(rows, read_columns(spark, sf_dir, "benchmark", "item_id", "text"), id_col=row)
    return rows.join(found.where("n_hit = 0").select(row), row, "left_semi").drop(row)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every document; ids are little-endian unsigned 32-bit integers."""
    ids = bpe.encoder(spark, read_tokenizer(jobs.WORD_VOCABULARY))(F.col("text"))
    coded = docs.select("doc_id", ids.alias("token_ids"))
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", select_by_grade),
    ("quality rules", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
