"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def words(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


def test_stages(spark, tmp_path):
    good = [(i, words(i), "x", 1) for i in range(40)]
    bad = [(100 + i, words(100 + i) + " scum" + " ### $$$" * 40, "x", 1) for i in range(40)]
    odd = [(200, words(3), "x", 1), (201, words(4) + " more", None, None), (202, words(999) + " " + words(500, 15), "x", 1), (203, None, None, None), (204, "", "x", 1)]
    spark.createDataFrame(good + bad + odd, "doc_id long, text string, grade string, measures int").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(500, 15))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(range(40))
    assert all(r.n_tokens * 4 == len(r.token_ids) for r in rows)


def test_documents_with_equal_or_no_ids(spark, tmp_path):
    a, b, c, d, e = (words(i) for i in range(5))
    leaked = e + " " + words(500, 15)
    rows = [(None, a), (None, b), (5, c), (5, d), (7, c + " more"), (None, d), (5, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, words(500, 15))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def kept(stage):
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    assert kept(corpus_pipeline.drop_near_copies) == sorted([(None, a), (None, b), (5, c), (5, d), (5, leaked)], key=str)
    assert kept(corpus_pipeline.drop_contaminated) == sorted(rows[:-1], key=str)
