"""The cleaning pipeline over tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_each_stage_keeps_columns_and_clean_rows(spark):
    clean = [f"plain words number {i} about topic {i * 7} with some more text {i * 13} to read here" for i in range(30)]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(clean)]
    rows += [(100, clean[0], "en", "s", 5), (0, clean[0], "en", "s", len(clean[0])), (0, "another text with the same id", None, None, None),
             (None, clean[1], "en", "s", 1), (200, None, None, None, None), (201, "", "en", "s", 0), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    want = sorted([(i, t) for i, t in enumerate(clean)] + [(0, "another text with the same id"), (200, None), (201, ""), (None, None)], key=str)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == want


ODD = [(None, None, None, None, None), (1, "", "en", "s", 0), (2, None, None, "s", None), (2, "repeated id", "en", None, 11), (2, "repeated id", "en", None, 11),
       (3, "word " * 50_000, "en", "s", 250_000)]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("stage", [pipeline.keep_good, pipeline.drop_toxic, pipeline.drop_benchmark_leaks, pipeline.encode])
def test_stages_keep_odd_rows_and_take_empty_tables(spark, scratch, stage):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, None), (2, ""), (3, "some words that no document here has at all")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(ODD, DOCS)
    assert sorted((str(r.doc_id) for r in stage(spark, docs, scratch).collect())) == sorted(str(r[0]) for r in ODD)
    assert stage(spark, docs.limit(0), scratch).count() == 0


def test_leaked_passages_take_a_document_out_and_encoding_decodes(spark, scratch):
    item = "which of these seven planets has the longest day when measured from one sunrise to the next"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"Before it. {item} After it.", "en", "s", 1), (2, "Plain Words here", "en", "s", 1)], DOCS)
    left = pipeline.drop_benchmark_leaks(spark, docs, scratch)
    assert [r.doc_id for r in left.collect()] == [2]
    out = pipeline.encode(spark, left, scratch).first()
    assert out.decoded.replace("</w>", "").split() == ["plain", "words", "here"] and out.n_tokens == 3


def test_runs_over_stored_tables(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    out = pipeline.run(spark, f"{data_root}/sf0.01")
    assert 0 < out.count() < docs.count()
    assert out.filter(F.col("n_tokens") * 4 != F.octet_length("token_ids")).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 1, None), (2, 0, None)], [(1, 1, 1)], [(1, 1, 0)]])
def test_without_labels_of_both_classes_no_document_counts_as_toxic(spark, scratch, labels):
    rows = [(1, "plain words"), (2, "other words"), (3, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert sorted(map(tuple, pipeline.drop_toxic(spark, docs, scratch).collect()), key=str) == sorted(rows, key=str)
