"""Drawing documents that resemble a target, by importance weights over hashed n-grams.

A text is brought to words with single blanks between them, and one overlapped regex scan yields
the span of every word and of every pair of neighbours, whose checksum names a bucket. Buckets that
the target uses more than the corpus have a gain above zero; a document's weight is the mean gain
of its n-grams. Random noise that depends on the document alone is added to the weights, so
taking the highest sums is a draw without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

BUCKETS = 10_000
SPANS = 1 << 16  # spans of a text that are held at once
LEAST_WORDS = 20  # shorter documents are never drawn
SCALE = 1000  # gains, weights and scores are whole thousandths

# Each byte as the scan sees it: A-Z in lower case, every other ASCII byte but letters and digits a blank.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# From the start of a word: the word, and the pair with the next one if there is one.
_SPANS = regex.compile(rb"(?<![^ ])([^ ]++)(?: [^ ]++)?")


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """The bucket of every word and of every pair of neighbouring words, repeats included."""
    words = b" ".join((text or b"").translate(_PLAIN).split())
    found, parts = _SPANS.finditer(words, overlapped=True), []
    while spans := [crc32(s) for m in islice(found, SPANS) for s in m.group(1, 0)]:
        parts.append(np.array(spans, dtype=np.uint32) % BUCKETS)
    if parts:
        parts[-1] = parts[-1][:-1]  # the last word has no neighbour
    return np.concatenate(parts).astype("<u2") if parts else np.zeros(0, dtype="<u2")


def with_buckets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, buckets) for every row; ``buckets`` are packed as unsigned 16-bit integers, none for null and wordless texts."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                packed = [ngram_buckets(t.as_py()).tobytes() for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(packed, pa.binary())], ["id", "buckets"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(scan, f"id {id_type}, buckets binary")


def bucket_counts(scanned: DataFrame) -> np.ndarray:
    """How many n-grams fell into each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for packed in batch.column("buckets"):
                total += np.bincount(np.frombuffer(packed.as_py(), dtype="<u2"), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for row in scanned.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the corpus, one n-gram added to every bucket."""
    all_t, all_s = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t))) for t, s in zip(target.tolist(), corpus.tolist(), strict=True)])


def noise(name: object, seed: int) -> int:
    """Gumbel noise that depends on the seed and the document's id alone."""
    drawn = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) for every row of ``docs``; ``rank`` counts the drawn ones from 1, others have none.

    Of the rows with at least ``LEAST_WORDS`` words, ``percent`` in a hundred are drawn (rounded down): those with
    the highest scores, ties to the smaller id. Rows that repeat an id are drawn one by one; a null id has noise
    of its own and comes last among equals. Texts without words have weight 0. Either table may be empty.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "resampling")
    with_buckets(docs, id_col, text_col).write.parquet(f"{folder}/buckets")
    scanned = spark.read.parquet(f"{folder}/buckets")
    gains = bucket_gains(bucket_counts(with_buckets(target.select(F.lit(0).alias("id"), text_col), "id", text_col)), bucket_counts(scanned))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            found = [np.frombuffer(b.as_py(), dtype="<u2") for b in batch.column("buckets")]
            sizes = [len(f) for f in found]
            weights = [int(gains[f].sum()) // max(1, n) for f, n in zip(found, sizes, strict=True)]
            scores = [w + noise(i.as_py(), seed) for w, i in zip(weights, ids, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *[pa.array(x, pa.int64()) for x in (sizes, weights, scores)]], ["id", "n_features", "weight", "score"])

    id_type = scanned.schema["id"].dataType.simpleString()
    # w words have w - 1 pairs
    long_enough = F.col("n_features") >= 2 * LEAST_WORDS - 1
    # sorted over all tasks; a row's place is its task's number and its number in the task
    (scanned.mapInArrow(weigh, f"id {id_type}, n_features long, weight long, score long")
     .orderBy(long_enough.desc(), F.desc("score"), F.col("id").asc_nulls_last())
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    rows = spark.read.parquet(f"{folder}/sorted")
    task = F.shiftright("place", 33)
    sizes = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.count_if(long_enough).alias("fit")).orderBy("task").collect()
    before, so_far = {}, 0
    for part in sizes:
        before[part.task] = so_far
        so_far += part.n
    drawn = percent * sum(part.fit for part in sizes) // 100
    starts = spark.createDataFrame(list(before.items()), "task long, before long")  # one row for each task
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return rows.withColumn("task", task).join(F.broadcast(starts), "task").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those like the benchmark's texts with the best chances."""
    return resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
