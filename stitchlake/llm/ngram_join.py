"""Exact Jaccard self-join of documents on word shingles, answered as groups of linked documents.

Two documents link when their sets of ``size`` word shingles have a Jaccard similarity of
at least ``threshold`` percent. The join follows set relations instead of comparing every
pair of an index list:

1. Documents with equal sets share one set id, so copies are joined once.
2. A fixed-size table of shingle frequencies, counted over all documents, orders shingles from
   rare to frequent. Sets that reach the threshold share a shingle among the first
   ``(1 - t) * |set| + 1`` in that order, so only these enter the index lists, with their position.
3. Each list's leader is the set that holds the shingle earliest: the member with the fewest
   rarer shingles of its own, usually the text the others were copied from. Only
   (leader, member) pairs of similar size are compared, a number linear in the lists.
4. Sets that now hang together need no further comparison. For the other members of a list
   the answers follow from the leader's: Jaccard distance is a metric, so a member at distance
   d from the leader can link only with members at distance d - (1 - t) or more, and only
   with list entries whose size and position leave enough shingles to share. These pairs
   are compared in a second pass, after which no link between two groups can be missing.

Shingles and sets are compared as 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stitchlake.llm.shingles import shingle_set, word_sequences
from stitchlake.operators.graph import hooking_round
from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

BUCKET_BITS = 18  # shingle frequencies are counted in 2^18 buckets: 1 MB whatever the corpus
_REST = np.array(64 - BUCKET_BITS, dtype=np.uint64)
_ROWS = 1 << 18  # index rows sent back to Spark at once


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def shingle_frequencies(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """Documents per shingle bucket, over every document; a bucket holds the shingles with equal leading bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        for batch in batches:
            sets = [shingle_set(w, size) >> _REST for w in word_sequences(_texts(batch, "text"))]
            if sets:
                total += np.bincount(np.concatenate(sets).astype(np.int64), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])

    counts = (docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def _rare_first(shingles: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The set renamed so that numeric order is the order from rare to frequent (a bijection)."""
    rest = shingles & ((np.array(1, dtype=np.uint64) << _REST) - np.array(1, dtype=np.uint64))
    return np.sort((rank[(shingles >> _REST).astype(np.int64)] << _REST) | rest)


def index_entries(docs: DataFrame, id_col: str, text_col: str, size: int, threshold: int,
                  frequencies: np.ndarray) -> DataFrame:
    """One row per document (token null) and one row per entry of its set in the index lists (token set)."""
    rank = np.empty(len(frequencies), dtype=np.uint64)
    rank[np.argsort(frequencies, kind="stable")] = np.arange(len(frequencies), dtype=np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(rank)
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, text_key long, token long, set_id long, n long, pos long"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, indexed = shared.value, set()
        for batch in batches:
            set_ids, sizes, entries, held = [], [], [], 0
            for words in word_sequences(_texts(batch, "text")):
                ranked = _rare_first(shingle_set(words, size), order)
                n = len(ranked)
                sizes.append(n)
                if not n:
                    set_ids.append(None)
                    continue
                sid = int.from_bytes(hashlib.blake2b(ranked.tobytes(), digest_size=8).digest(), "little", signed=True)
                set_ids.append(sid)
                if sid not in indexed:
                    indexed.add(sid)
                    prefix = n + (-threshold * n) // 100 + 1
                    entries.append((ranked[:prefix], sid, n))
                    held += prefix
                    if held >= _ROWS:
                        yield _entries(entries, batch.schema.field("id").type)
                        entries, held = [], 0
            if entries:
                yield _entries(entries, batch.schema.field("id").type)
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), none, pa.array(set_ids, pa.int64()),
                 pa.array(sizes, pa.int64()), none], ["id", "text_key", "token", "set_id", "n", "pos"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
            .mapInArrow(build, schema))


def _entries(entries: list[tuple[np.ndarray, int, int]], id_type: pa.DataType) -> pa.RecordBatch:
    lengths = [len(t) for t, _, _ in entries]
    rows = sum(lengths)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(rows, id_type), pa.nulls(rows, pa.int64()),
         pa.array(np.concatenate([t for t, _, _ in entries]).view(np.int64)),
         pa.array(np.repeat(np.array([s for _, s, _ in entries], dtype=np.int64), lengths)),
         pa.array(np.repeat(np.array([n for _, _, n in entries], dtype=np.int64), lengths)),
         pa.array(np.concatenate([np.arange(k, dtype=np.int64) for k in lengths]))],
        ["id", "text_key", "token", "set_id", "n", "pos"])


def compare_sets(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """(a, b, shared, united) for pairs of set ids, from the texts that hold the sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, united, last, left_set = [], [], None, None
            left = batch.column("a").to_pylist()
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                new = [i for i in range(part.num_rows) if i == 0 or left[at + i] != left[at + i - 1]]
                own = [shingle_set(w, size) for w in word_sequences(part.column("text_a").take(pa.array(new)).cast(pa.binary()).to_pylist())]
                by_row = dict(zip(new, own, strict=True))
                for i, words in enumerate(word_sequences(_texts(part, "text_b"))):
                    left_set = by_row.get(i, left_set)
                    other = shingle_set(words, size)
                    same = len(np.intersect1d(left_set, other, assume_unique=True))
                    shared.append(same)
                    united.append(len(left_set) + len(other) - same)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()),
                                              pa.array(united, pa.int64())], ["a", "b", "shared", "united"])

    with_b = pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, shared long, united long")


def _groups(spark: SparkSession, links: DataFrame, work: str) -> DataFrame:
    """(set_id, label) with one label per connected group of ``links(a, b)``; every round is written to ``work``."""
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("label"))
    labels.write.parquet(f"{work}/round=0")
    turn, changed = 0, 1
    while changed:
        labels = spark.read.parquet(f"{work}/round={turn}").select("node", "label")
        turn += 1
        seen = Observation()
        hooking_round(edges, labels).observe(seen, F.count_if("changed").alias("changed")).write.parquet(f"{work}/round={turn}")
        changed = seen.get["changed"]
    return spark.read.parquet(f"{work}/round={turn}").select(F.col("node").alias("set_id"), "label")


def linked_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     threshold: int = 80) -> DataFrame:
    """(id, text_key, n_shingles, component_id, group_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included;
    ``text_key`` (xxhash64 of the text) tells apart rows that repeat an id with another text, and
    ``group_id`` their groups, which may then have the same smallest id.
    Null, empty and blank texts have no shingles and link with nothing: their component is
    their own id. Texts of fewer than ``size`` words are one shingle. Repeated rows appear as
    often as they are in ``docs``. A null id is passed over when a group's smallest id is
    chosen, and a group of null ids only has a null component. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "ngram-join")
    frequencies = shingle_frequencies(docs, text_col, size)
    index_entries(docs, id_col, text_col, size, threshold, frequencies).write.parquet(f"{work}/entries")
    entries = spark.read.parquet(f"{work}/entries")
    sets = entries.filter("token IS NULL").select("id", "text_key", "set_id", "n")
    lists = entries.filter("token IS NOT NULL").select("token", "set_id", "n", "pos")

    leaders = (lists.groupBy("token").agg(F.min_by("set_id", "pos").alias("leader"), F.min("set_id").alias("low"),
                                          F.max("set_id").alias("high"))
               .filter("low <> high").select("token", "leader"))
    lists.join(leaders, "token").write.parquet(f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")

    # one stored text per set that has company in some list
    holders = (sets.join(lists.select("set_id").distinct(), "set_id", "left_semi")
               .groupBy("set_id").agg(F.min(F.struct("id", "text_key")).alias("doc")).select("set_id", "doc.*"))
    (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_key"))
     .join(holders, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_key") == F.col("text_key")))
     .select("set_id", "text").write.parquet(f"{work}/texts"))
    texts = spark.read.parquet(f"{work}/texts")

    sizes = lists.select("set_id", "n").distinct()
    first = (lists.filter("leader <> set_id").select(F.col("leader").alias("a"), F.col("set_id").alias("b"), "n").distinct()
             .join(sizes.select(F.col("set_id").alias("a"), F.col("n").alias("a_n")), "a")
             .filter(f"100 * least(a_n, n) >= {threshold} * greatest(a_n, n)").select("a", "b"))
    compare_sets(first, texts, size).distinct().write.parquet(f"{work}/with-leaders")
    answers = spark.read.parquet(f"{work}/with-leaders")
    is_link = F.expr(f"100 * shared >= {threshold} * united")
    groups = _groups(spark, answers.filter(is_link), f"{work}/leader-groups")

    second = _open_pairs(lists, sizes, answers, groups, threshold)
    compare_sets(second, texts, size).filter(is_link).select("a", "b").distinct().write.parquet(f"{work}/others")
    both = answers.filter(is_link).select("a", "b").unionByName(spark.read.parquet(f"{work}/others"))
    groups = _groups(spark, both, f"{work}/groups")

    labelled = sets.join(groups, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = labelled.filter("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("smallest"))
    return (labelled.join(smallest, "label", "left")
            .select(F.col("id").alias(id_col), "text_key", F.col("n").alias("n_shingles"),
                    F.coalesce("smallest", "id").alias("component_id"), F.col("label").alias("group_id")))


def _open_pairs(lists: DataFrame, sizes: DataFrame, answers: DataFrame, groups: DataFrame, threshold: int) -> DataFrame:
    """Pairs of one list whose answer the leader's answers leave open.

    Both sides of a link between two groups stand in a common list, and at most one of them
    belongs to the group of that list's leader. So every member outside the leader's
    group is paired with the members that size, position and distance to the leader allow.
    A member too unlike the leader in size was not compared with it: its distance is known
    from below only.
    """
    far = 1 - threshold / 100
    known = answers.select(F.col("a").alias("leader"), F.col("b").alias("set_id"),
                           (1 - F.col("shared") / F.col("united")).alias("distance"))
    labels = groups.select("set_id", "label")
    of_leader = (sizes.join(labels, "set_id", "left")
                 .select(F.col("set_id").alias("leader"), F.coalesce("label", "set_id").alias("leader_label"), F.col("n").alias("leader_n")))
    low = F.when(F.col("leader") == F.col("set_id"), 0.0).otherwise(1 - F.least("n", "leader_n") / F.greatest("n", "leader_n"))
    high = F.when(F.col("leader") == F.col("set_id"), 0.0).otherwise(1.0)
    members = (lists.join(known, ["leader", "set_id"], "left").join(labels, "set_id", "left").join(of_leader, "leader")
               .select("token", "set_id", "n", "pos", F.coalesce("label", "set_id").alias("label"), "leader_label",
                       F.coalesce("distance", low).alias("low"), F.coalesce("distance", high).alias("high")))
    outside = members.filter("label <> leader_label")
    x = outside.select("token", *[F.col(c).alias(f"x_{c}") for c in ("set_id", "n", "pos", "label", "low", "high")])
    # members that no outside member of the list can reach are dropped before the join
    reach = outside.groupBy("token").agg(F.min("low").alias("nearest"))
    y = members.join(reach, "token").filter(f"label <> leader_label OR high >= nearest - {far} - 1e-9")
    share = threshold / (100 + threshold)  # of both sizes together, the least that must be shared
    return (x.join(y, "token")
            .filter("x_label <> label AND (label = leader_label OR x_set_id < set_id)")
            .filter(f"x_low - high <= {far} + 1e-9 AND low - x_high <= {far} + 1e-9")
            .filter(f"100 * least(x_n, n) >= {threshold} * greatest(x_n, n)")
            # at the first shingle two sets share, all else they share stands behind it in both
            .filter(f"least(x_n - x_pos, n - pos) >= {share} * (x_n + n) - 1e-6")
            .select(F.least("x_set_id", "set_id").alias("a"), F.greatest("x_set_id", "set_id").alias("b")).distinct())


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity of 0.8 or more."""
    docs = read_table(spark, base_dir, "documents")
    return linked_documents(docs).select("doc_id", "n_shingles", "component_id")
