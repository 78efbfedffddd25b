"""Cross-entropy difference between a target and a background language model.

Both are interpolated n-gram models of the same order and smoothing over one vocabulary,
the 256 byte values of UTF-8. The background is counted over every document, the target
over the documents wanted more of. A document's score is the mean over its tokens of
(target loss - background loss) in bits: negative scores read more like the target than
the corpus does. Every n-gram is counted exactly, in a stored table that grows with the
corpus. A bounded number of the most frequent ones is sent to the tasks that hold the documents and
scored there; the documents' rarer n-grams are joined with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.llm.shingles import grouped
from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

ORDER = 4
_PAD = b"\x00" * (ORDER - 1)
PRIOR = 4.0  # tokens that the shorter context's estimate counts for
_DOC_BITS = 22  # texts handled together are fewer than 2^22
_HELD = 1 << 21  # sums that a task holds before it passes them on
FREQUENT = 1 << 20  # n-grams at most whose losses every task holds, 16 bytes each


def _ngrams(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For texts from ``a`` on: (a, text of each position counted from a, its place in the padded text, the n-gram ending there).

    An n-gram is the number with its last byte lowest, so its own last bytes are a remainder.
    """
    for a, b in grouped(texts):
        part = [_PAD + (t or b"") for t in texts[a:b]]
        data = np.frombuffer(_PAD + b"".join(part), dtype=np.uint8).astype(np.int64)
        code = data[ORDER - 1:].copy()
        for j in range(1, ORDER):
            code |= data[ORDER - 1 - j:len(data) - j] << 8 * j
        sizes = np.array([len(t) for t in part])
        place = np.arange(len(code)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield a, np.repeat(np.arange(b - a), sizes), place, code


class _Sums:
    """Sums by key within a task; when there are too many to hold, they are handed on as they stand."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.parts.append((keys, values))
        self.size += len(keys)
        if self.size > 2 * _HELD:
            keys, values = self._merged()
            self.parts, self.size = [(keys, values)], len(keys)
            if len(keys) > _HELD:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.size:
            yield self._merged()
        self.parts, self.size = [], 0

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = _first_of_each(keys)
        return keys[first], np.add.reduceat(values[order], first)


def _first_of_each(ordered: np.ndarray) -> np.ndarray:
    """Positions at which a new value begins."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(ordered)), dtype=bool), ordered[1:] != ordered[:-1])))


def ngram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(gram, n): how often each n-gram of the full order occurs in all rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums()
        out = lambda found: (pa.RecordBatch.from_arrays([pa.array(k), pa.array(n)], ["gram", "n"]) for k, n in found)
        for batch in batches:
            for _, _, place, code in _ngrams(batch.column("text").cast(pa.binary()).to_pylist()):
                code = np.sort(code[place >= ORDER - 2])  # the last pad counts as the context of a first token
                first = _first_of_each(code)
                yield from out(sums.add(code[first], np.diff(np.append(first, len(code)))))
        yield from out(sums.rest())

    return docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def loss_table(spark: SparkSession, target: DataFrame, background: DataFrame) -> DataFrame:
    """(gram, more, n), stored: target loss less background loss, in bits, of the last token of every n-gram counted in either.

    ``n`` is how often both counted it.
    """
    folder = new_run_dir(spark, "language-models")
    both = target.select("gram", F.col("n").alias("t"), F.lit(0).cast("long").alias("b")).unionByName(
        background.select("gram", F.lit(0).cast("long").alias("t"), F.col("n").alias("b")))
    both.groupBy("gram").agg(F.sum("t").alias("t"), F.sum("b").alias("b")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    def joined(rows: DataFrame, length: int, key: Column, name: str) -> DataFrame:
        """``rows`` with the counts of the shorter n-gram ``key``; a context that only ends texts was counted too."""
        shorter = counts.groupBy(F.col("gram").bitwiseAND((1 << 8 * length) - 1).alias("_key")).agg(
            F.sum("t").alias(f"{name}_t"), F.sum("b").alias(f"{name}_b"))
        # there are at most 256 and 65,536 n-grams of one and two bytes
        return rows.withColumn("_key", key).join(F.broadcast(shorter) if length <= 2 else shorter, "_key", "left").drop("_key")

    rows = counts.crossJoin(F.broadcast(counts.agg(F.coalesce(F.sum("t"), F.lit(0)).alias("c0_t"), F.coalesce(F.sum("b"), F.lit(0)).alias("c0_b"))))
    for n in range(1, ORDER):
        mask = (1 << 8 * n) - 1
        rows = joined(rows, n, F.col("gram").bitwiseAND(mask), f"s{n}")
        rows = joined(rows, n, F.shiftright("gram", 8).bitwiseAND(mask), f"c{n}")
    loss = {}
    for m in ("t", "b"):
        p = F.lit(1 / 256)
        for n in range(1, ORDER + 1):
            seen = F.col(f"s{n}_{m}" if n < ORDER else m)
            p = (seen + PRIOR * p) / (F.greatest(F.coalesce(F.col(f"c{n - 1}_{m}"), F.lit(0)), seen) + PRIOR)
        loss[m] = -F.log2(p)
    rows.select("gram", (loss["t"] - loss["b"]).alias("more"), (F.col("t") + F.col("b")).alias("n")).write.parquet(f"{folder}/losses")
    return spark.read.parquet(f"{folder}/losses")


def split_by_frequency(losses: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """At most ``most`` of the n-grams, all more frequent than the others: (their grams in order, their losses, the other rows)."""
    size = F.floor(8 * F.log2("n"))
    cut, taken = 0, 0
    for row in losses.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred rows
        taken += row["count"]
        if taken > most:
            cut = row["size"] + 1
            break
    frequent = losses.filter(size >= cut).select("gram", "more").toArrow().sort_by("gram")
    return frequent["gram"].to_numpy(), frequent["more"].to_numpy(), losses.filter(size < cut).select("gram", "more")


def loss_difference(docs: DataFrame, losses: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """(id, score, n_tokens) for every row of ``docs``; null and empty texts score 0 over 0 tokens.

    ``losses`` must come from counts that include these documents. The rarer n-grams of about 2 MB of texts
    are joined together, each with the list of the texts it occurs in.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    grams_known, more_known, rare = split_by_frequency(losses, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((grams_known, more_known))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, (known, more) = ["gram", "row", "found", "id", "n_tokens", "total"], shared.value
        for batch in batches:
            texts, row, ids = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("row").to_numpy(), batch.column("id")
            total = np.zeros(len(row))
            for a, doc, place, code in _ngrams(texts):
                inside = place >= len(_PAD)
                key = np.sort(code[inside] << _DOC_BITS | doc[inside])
                first = _first_of_each(key)
                times, key = np.diff(np.append(first, len(key))), key[first]
                gram, doc = key >> _DOC_BITS, key & (1 << _DOC_BITS) - 1
                at = np.searchsorted(known, gram)
                here = np.zeros(len(gram), dtype=bool)
                here[at < len(known)] = known[at[at < len(known)]] == gram[at < len(known)]
                sums = np.bincount(doc[here], weights=more[at[here]] * times[here])
                total[a:a + len(sums)] += sums
                gram, found = gram[~here], doc[~here] << 32 | times[~here]
                begins = _first_of_each(gram)
                cuts = (np.append(begins, len(found)) * 8).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(cuts), pa.py_buffer(found)])
                none = lambda kind: pa.nulls(len(begins), kind)
                yield pa.RecordBatch.from_arrays([pa.array(gram[begins]), pa.array(np.full(len(begins), row[a])), packed, none(ids.type),
                                                  none(pa.int64()), none(pa.float64())], names)
            # the document's own line; its key is no n-gram and differs from line to line, so that the join spreads them
            yield pa.RecordBatch.from_arrays([pa.array(-1 - row), pa.array(row), pa.nulls(len(row), pa.binary()), ids,
                                              pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(total)], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, names, id_of = _Sums(), ["row", "id", "n_tokens", "total"], None
        out = lambda found: (pa.RecordBatch.from_arrays([pa.array(k), pa.nulls(len(k), id_of), pa.nulls(len(k), pa.int64()), pa.array(v)], names)
                             for k, v in found)
        for batch in batches:
            id_of = batch.column("id").type
            own = batch.filter(batch.column("n_tokens").is_valid())
            yield pa.RecordBatch.from_arrays([own.column("row"), own.column("id"), own.column("n_tokens"), own.column("total")], names)
            grams = batch.filter(batch.column("n_tokens").is_null())
            lists = grams.column("found").to_pylist()
            found = np.frombuffer(b"".join(lists), dtype=np.int64)
            sizes = np.array([len(x) // 8 for x in lists], dtype=np.int64)
            more = np.repeat(grams.column("more").to_numpy(zero_copy_only=False), sizes) * (found & 0xFFFFFFFF)
            yield from out(sums.add(np.repeat(grams.column("row").to_numpy(), sizes) + (found >> 32), more))
        yield from out(sums.rest())

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    grams = rows.mapInArrow(occurrences, f"gram long, row long, found binary, id {id_type}, n_tokens long, total double")
    totals = grams.join(rare, "gram", "left").drop("gram").mapInArrow(add_up, f"row long, id {id_type}, n_tokens long, total double")
    return totals.groupBy("row").agg(F.max("id").alias(id_col), F.sum("total").alias("total"), F.sum("n_tokens").alias("n_tokens")).select(
        id_col, (F.coalesce("total", F.lit(0.0)) / F.greatest("n_tokens", F.lit(1))).alias("score"), "n_tokens")


def target_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score of every document between the documents labelled good and the whole corpus (lower: more like the good ones)."""
    docs = read_table(spark, base_dir, "documents")
    good = read_table(spark, base_dir, "labels").filter("quality = 1").select("doc_id")
    target = docs.join(good.hint("merge"), "doc_id", "left_semi")  # the labels grow with the documents: joined alike at every size
    losses = loss_table(spark, ngram_counts(target), ngram_counts(docs))
    return loss_difference(docs, losses)
