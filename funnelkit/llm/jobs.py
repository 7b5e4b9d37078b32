"""The text operators applied to the tables of one folder.

Each job takes ``(spark, base_dir)`` and reads its whole tables. Digests stand in
for long texts and id lists in the results; the operators return those in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import (
    bpe,
    chat_windows,
    contamination,
    grading,
    main_text,
    near_copies,
    repetition,
    shard_table,
    token_files,
    top_scores,
    turn_repair,
    url_filter,
    whitening,
)
from funnelkit.llm.common import read_columns, read_tokenizer
from funnelkit.session import run_dir
from funnelkit.sources.tables import table_path

# Host, path prefix and verdict of the maintained list.
URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]
WORD_VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"
END_ID = 2
SHARDS = [f"shard-{i:03d}" for i in range(128)]
TOP_GRADE = 2


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's url, by the maintained list or by rules mined from labelled documents.

    A page's url ends with the id of the document it shows, which has the label.
    """
    pages = read_columns(spark, base_dir, "pages", "page_id", "url")
    labels = read_columns(spark, base_dir, "labels", "doc_id", "quality", "toxic")
    shown = F.regexp_extract(url_filter.path_of(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labelled = pages.select("url", shown.try_cast("bigint").alias("doc_id"))
    return url_filter.judge_urls(pages, URL_RULES, labelled.join(labels, "doc_id").select("url", bad.alias("bad")))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document with the word-level vocabulary and decode it again."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    coded = docs.select("doc_id", bpe.round_trip(spark, read_tokenizer(WORD_VOCABULARY))(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page, without the site's frame."""
    pages = read_columns(spark, base_dir, "pages", "page_id", "url", "html")
    return main_text.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def link_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies.near_copies(read_columns(spark, base_dir, "documents", "doc_id", "text"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read turns and learnt texts back from the windows."""
    windows = chat_windows.chat_windows(turns)
    targets = F.slice(chat_windows.read_turns(F.col("text")), F.col("n_context") + 1, F.lit(2**31 - 1))
    learnt = F.transform("loss_spans", lambda s: chat_windows.unescape(F.substring(F.col("text"), s["start"] + 1, s["length"])))
    read = windows.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.size(targets).alias("turns"),
        F.struct(
            "window",
            F.array_join(F.transform(targets, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join(learnt, "").alias("learnt"),
        ).alias("read"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("read")).alias("read")
    )
    loss = F.array_join(F.transform("read", lambda r: r["learnt"]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(F.transform("read", lambda r: r["turns"]), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, for every id in ``conversations`` (``conv_id``).

    A conversation without any turn left needs no edits and is empty.
    """
    report, repaired = turn_repair.repair(turns)
    line = F.concat("role", F.lit(":"), "text").alias("line")
    counts = [c for c in report.columns if c not in ("conv_id", "audit")]
    # Ids, reports and turns are grouped together, so a null id needs no special join.
    parts = (
        conversations.select("conv_id")
        .unionByName(report.select("conv_id", F.struct(*counts, "audit").alias("report")), allowMissingColumns=True)
        .unionByName(repaired.select("conv_id", F.struct("place", line).alias("turn")), allowMissingColumns=True)
    )
    whole = parts.groupBy("conv_id").agg(F.max("report").alias("report"), F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select(
        "conv_id",
        *(F.coalesce(F.col("report")[c], F.lit(0)).alias(c) for c in counts),
        F.coalesce("report.audit", F.lit("")).alias("audit"),
        F.sha2(F.array_join("turns.line", "\n"), 256).alias("repaired_sha256"),
    )


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five other vectors most like each fiftieth one."""
    return top_scores.top_scores(read_columns(spark, base_dir, "embeddings", "vec_id", "embedding"), F.col("id") % 50 == 0)


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's coordinates along the four strongest components, with unit variance."""
    return whitening.whiten(read_columns(spark, base_dir, "embeddings", "vec_id", "embedding"))


def find_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that lie in windows of benchmark items, and the items found."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    found = contamination.contamination(docs, read_columns(spark, base_dir, "benchmark", "item_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def store_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to compressed files in id order and read them back."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    path = run_dir(spark, "token_files")
    token_files.write_tokens(docs, path, read_tokenizer(BYTE_VOCABULARY), END_ID)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def apply_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition and symbol measures of every document, and whether it passes the rules."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    m = F.col("m")
    return docs.select("doc_id", repetition.measures()(F.col("text")).alias("m")).select(
        "doc_id",
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        repetition.base_failed(m).alias("base_failed"),
        repetition.passes(m).alias("kept"),
    )


def graded_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels as grades: 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return read_columns(spark, base_dir, "labels", "doc_id", "quality", "toxic").select("doc_id", grade.alias("grade"))


def grade_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, the chance of the top grade, and whether it is selected."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    model = grading.train(docs, graded_labels(spark, base_dir), TOP_GRADE)
    return docs.select("doc_id", grading.grader(model, spark)(F.col("text")).alias("g")).select(
        "doc_id", "g.expected_grade", "g.top_probability", (F.col("g.top_probability") >= grading.KEEP_FROM).alias("kept")
    )


def place_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to shards, and read back where each of them is."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    path = run_dir(spark, "document_shards")
    shard_table.write_shards(docs, path, "doc_id", SHARDS)
    return shard_table.read_shards(spark, path, docs.schema).select("doc_id", "shard")
