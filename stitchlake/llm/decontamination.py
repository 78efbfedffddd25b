"""Benchmark passages in documents: SimHash of item-sized windows, Hamming blocks, exact weighted similarity.

1. Windows as long as a benchmark item are laid over each document wherever it shares a word
   shingle with the item, in line with it; a window elsewhere shares nothing with that item.
2. Windows and items get 64-bit SimHash fingerprints of their weighted shingles. Cut into eight blocks, two
   fingerprints within the radius of 23 bits differ by two bits at most in one block, so an index of
   each item block with every change of up to two bits returns all fingerprints within the radius.
3. Candidates are verified by exact weighted Jaccard similarity, each shingle weighing as often as it occurs.

Everything runs as DataFrame expressions. Words are runs of letters and digits, lower-cased.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

BLOCKS, BLOCK_BITS, FLIPS = 8, 8, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
_MASKS = [sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(BLOCK_BITS), n)]


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def shingle_array(text: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words of a text in order; null for a text with fewer words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    runs = lambda w: F.when(F.size(w) >= size, F.transform(F.sequence(F.lit(1), F.size(w) - size + 1), lambda i: F.xxhash64(F.slice(w, i, size))))
    return _once(words, runs)


def fingerprints(shingles: DataFrame, key: str) -> DataFrame:
    """(key, fingerprint, weight) from ``shingles(key, shingle, times)``; ``weight`` is the sum of ``times``."""
    bit = lambda b: F.shiftrightunsigned("shingle", b).bitwiseAND(F.lit(1))
    sums = shingles.groupBy(key).agg(F.sum("times").alias("weight"), *[F.sum(F.col("times") * bit(b)).alias(f"b{b}") for b in range(64)])
    value = F.lit(0).cast("long")
    for b in range(64):
        value = value.bitwiseOR(F.when(2 * F.col(f"b{b}") > F.col("weight"), F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long")).otherwise(F.lit(0).cast("long")))
    return sums.select(key, value.alias("fingerprint"), "weight")


def _blocks(changes: list[int]) -> Column:
    """(block number, block value) of a fingerprint, one for every block and change of its bits."""
    value = lambda b: F.shiftrightunsigned("fingerprint", b * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return F.explode(F.array(*[F.struct(F.lit(b).alias("block"), value(b).bitwiseXOR(F.lit(m)).alias("value"))
                               for b in range(BLOCKS) for m in changes]))


def leaked_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(id, text_key, item, similarity, first_word, n_words) for each document and item it holds a passage of.

    Of several places the most similar counts, then the first. ``text_key`` (xxhash64 of the text)
    tells apart rows that repeat an id with another text; repeated rows give one row. Null and
    empty texts, and texts or items of fewer than ``size`` words, hold and match nothing. A null document id or
    item id is an id like any other. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "leaks")
    (items.select(F.col(item_col).alias("item"), shingle_array(F.col(item_text_col), size).alias("run"))
     .filter("run IS NOT NULL").withColumn("item_key", F.xxhash64("item", "run")).distinct().write.parquet(f"{work}/items"))
    known = spark.read.parquet(f"{work}/items")
    (known.select("item_key", F.size("run").alias("length"), F.posexplode("run").alias("at", "shingle")).write.parquet(f"{work}/item-shingles"))
    item_shingles = spark.read.parquet(f"{work}/item-shingles")

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    # places where a document has a shingle of an item; the item's offset gives the window's start
    seeds = texts.select("id", "text_key", F.posexplode(shingle_array(F.col("text"), size)).alias("pos", "shingle"))
    (seeds.join(item_shingles, "shingle").select("id", "text_key", "length", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"))
     .distinct().write.parquet(f"{work}/places"))
    places = spark.read.parquet(f"{work}/places")
    found = places.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "length")).alias("places"))
    found = found.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "places")
    runs = (texts.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
            .select("id", "text_key", "places", shingle_array(F.col("text"), size).alias("run")))
    cut = _once(F.col("run"), lambda run: F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), p["length"].alias("length"), F.slice(run, p["start"] + 1, p["length"]).alias("run"))))
    (runs.select("id", "text_key", F.inline(cut)).withColumn("window", F.xxhash64("length", "run")).write.parquet(f"{work}/windows"))
    windows = spark.read.parquet(f"{work}/windows")

    # equal windows of many documents are compared once
    distinct = windows.groupBy("window", "length").agg(F.first("run").alias("run"))
    (distinct.select("window", "length", F.explode("run").alias("shingle")).groupBy("window", "length", "shingle")
     .agg(F.count("*").alias("times")).write.parquet(f"{work}/window-shingles"))
    window_shingles = spark.read.parquet(f"{work}/window-shingles")
    item_weights = item_shingles.groupBy("item_key", "shingle").agg(F.count("*").alias("times"))

    lengths = known.select("item_key", F.size("run").alias("length"))
    index = (fingerprints(item_weights, "item_key").join(lengths, "item_key")
             .select("item_key", "length", F.col("fingerprint").alias("item_print"), F.col("weight").alias("item_weight"), _blocks(_MASKS).alias("b"))
             .select("item_key", "length", "item_print", "item_weight", "b.*"))
    probes = (fingerprints(window_shingles, "window").join(window_shingles.select("window", "length").distinct(), "window")
              .select("window", "length", "fingerprint", "weight", _blocks([0]).alias("b")).select("window", "length", "fingerprint", "weight", "b.*"))
    near = (probes.join(index, ["length", "block", "value"])
            .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("window", "item_key", "weight", "item_weight").distinct())

    both = (near.join(window_shingles.select("window", "shingle", "times"), "window")
            .join(item_weights.withColumnRenamed("times", "item_times"), ["item_key", "shingle"])
            .groupBy("window", "item_key", "weight", "item_weight").agg(F.sum(F.least("times", "item_times")).alias("shared"))
            .withColumn("similarity", F.col("shared") / (F.col("weight") + F.col("item_weight") - F.col("shared")))
            .filter(F.col("similarity") >= threshold).select("window", "item_key", "similarity"))
    hits = windows.join(both, "window").join(known.select("item_key", "item"), "item_key")
    best = F.struct("similarity", -F.col("start"), (F.col("length") + size - 1).alias("n_words"))
    return (hits.groupBy("id", "text_key", "item").agg(F.max(best).alias("m"))
            .select(F.col("id").alias(id_col), "text_key", F.col("item").alias(item_col), F.col("m.similarity").alias("similarity"),
                    (-F.col("m.col2")).alias("first_word"), F.col("m.n_words").alias("n_words")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the place and the similarity."""
    return leaked_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("text_key")
