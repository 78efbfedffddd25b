"""Cleaning of a text corpus for training, stage by stage.

Documents of poor quality go first, then toxic ones; of every group of near-duplicates one
document stays; documents that hold a benchmark passage go; the rest is encoded as token ids.
Each stage takes (spark, docs, base_dir) and returns a DataFrame; all but the last keep the
columns of the documents. ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.llm.bpe import encode_documents, load_vocabulary
from stitchlake.llm.decontamination import leaked_passages
from stitchlake.llm.ngram_join import linked_documents
from stitchlake.llm.quality import quality_model, quality_score
from stitchlake.llm.toxicity import toxicity_model, toxicity_score
from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of good quality by their text and metadata, nulls included; all of them when the labels don't tell good from poor."""
    model = quality_model(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(quality_score(model, F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars")) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that don't score as toxic; all of them when the labels don't tell toxic texts from clean ones."""
    model = toxicity_model(docs, read_table(spark, base_dir, "labels"))
    return docs if model is None else docs.filter(toxicity_score(F.col("text"), model) < 0.5)


def _rows_of(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose id and text stand in ``keys(doc_id, text_key)``, or don't; a null id equals a null id."""
    keys = keys.select(*[F.col(c).alias(a) for c, a in (("doc_id", "_id"), ("text_key", "_key"), ("times", "_times")) if c in keys.columns])
    return docs.join(keys, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), how)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of every group of linked documents the one with the smallest id; texts without words have no duplicates."""
    folder = new_run_dir(spark, "near-duplicates")
    linked_documents(docs).write.parquet(folder)
    texts = spark.read.parquet(folder).groupBy("doc_id", "text_key").agg(
        F.count("*").alias("times"), F.min("n_shingles").alias("n_shingles"), F.min("group_id").alias("group_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "times")).alias("first")
    kept = texts.filter("n_shingles > 0").groupBy("group_id").agg(first).select("first.doc_id", "first.text_key", "first.times")
    wordless = texts.filter("n_shingles = 0").select("doc_id", "text_key", F.lit(1).cast("long").alias("times"))
    # what is kept grows with the documents, so both sides are joined alike at every size
    rows = _rows_of(docs, kept.unionByName(wordless).hint("merge"), "inner")
    # the kept row itself may be repeated in the table
    repeated = rows.filter("_times > 1").dropDuplicates(["doc_id", "text"])
    return rows.filter("_times = 1").unionByName(repeated).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; null and empty texts have none. An empty benchmark takes nothing out."""
    return _rows_of(docs, leaked_passages(docs, read_table(spark, base_dir, "benchmark")).distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents and the text decoded from them, with the columns that describe them.

    Null and empty texts have no tokens and decode to an empty text.
    """
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encode_documents(docs, vocabulary).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored before the next one starts."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
