"""Exact top-k search by inner product over a pivot-distance index.

Vectors gain one coordinate that gives them all the same length, so the largest inner product
is the smallest Euclidean distance. Every vector is keyed by its nearest pivot and its distance to it, and
a pivot's vectors are cut into annuli of similar distance. A query first searches the annulus
that it falls into itself. Its k-th score there is a bound: by the triangle inequality an
annulus between r and s around a pivot at distance d holds nothing nearer than r - d or d - s, so only
annuli that can still beat the bound are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

PIVOTS = 32
SAMPLE = 4096  # vectors that the pivots are chosen from
BINS = 256  # steps of distance that annuli are put together from
CELL_ROWS = 4096  # vectors searched at once; a fuller annulus is dealt into several cells
QUERY_ROWS = 4096  # queries that meet one cell at once


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else column.tolist()
    return np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1)


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from one another: each next pivot is the farthest from those chosen."""
    chosen = [0]
    nearest = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        if nearest.max() == 0:
            break
        chosen.append(int(nearest.argmax()))
    return vectors[chosen]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """Distances to every pivot; ``extra`` is the added coordinate, which the pivots have at 0."""
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1)[None, :] - 2 * vectors @ pivots.T + (extra ** 2)[:, None]
    return np.sqrt(np.maximum(squares, 0))


def _best(rows: pd.DataFrame, probes: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of a cell for every probe, ties to the smaller id."""
    rows = rows.sort_values("id", kind="stable")
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"])
    found = []
    for at in range(0, len(probes), 256):
        part = probes.iloc[at:at + 256]
        scores = vectors @ _matrix(part["v"]).T
        for j, query in enumerate(part["query_id"]):
            s = np.where(ids == query, -np.inf, scores[:, j])
            cut = np.partition(s, -k)[-k] if len(s) > k else -np.inf
            above = np.flatnonzero(s > cut)
            level = np.flatnonzero((s == cut) & (s > -np.inf))[:k - len(above)]
            pick = np.concatenate((above, level))
            found.append(pd.DataFrame({"query_id": query, "id": ids[pick], "score": s[pick]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of ``vectors`` with the largest inner product, all if there are fewer.

    Rows with the query's own id are no candidates; equal scores go to the smaller id. Ids are
    whole numbers, and a query that repeats counts once for each id. Rows with a null id, and null vectors
    or vectors with null or non-finite components, take no part, nor do vectors of another length than
    most. Scores are exact while components are whole numbers and sums stay below 2^53.
    """
    spark = vectors.sparkSession
    work = new_run_dir(spark, "vector-search")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, dtype=np.float64) for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([v.tobytes() for v in packed], pa.binary()),
                                              pa.array([float(v @ v) for v in packed], pa.float64())], ["id", "v", "square"])

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        whole = df.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).filter("id IS NOT NULL AND v IS NOT NULL AND size(v) > 0")
        odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        return whole.filter(~F.exists("v", odd)).mapInArrow(pack, "id long, v binary, square double")

    usable(vectors).write.parquet(f"{work}/vectors")
    usable(queries).dropDuplicates(["id"]).write.parquet(f"{work}/queries")
    rows, asked = spark.read.parquet(f"{work}/vectors"), spark.read.parquet(f"{work}/queries")
    width = rows.groupBy(F.octet_length("v").alias("w")).agg(F.count("*").alias("n"), F.max("square").alias("m")).orderBy(F.desc("n"), "w").first()
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    if width is None:
        return empty
    rows, asked = rows.filter(F.octet_length("v") == width.w), asked.filter(F.octet_length("v") == width.w)
    waves = asked.count() // QUERY_ROWS + 1
    top = max(width.m, 1e-9)

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
    pivots = choose_pivots(_matrix(sample["v"].combine_chunks()), PIVOTS)
    step = 2 * np.sqrt(top) / BINS  # no two vectors are farther apart

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                extra = np.sqrt(np.maximum(top - batch.column("square").to_numpy(), 0))
                d = pivot_distances(_matrix(batch.column("v")), pivots, extra)
                near = d.argmin(axis=1)
                r = d[np.arange(len(d)), near]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(near.astype(np.int32)), pa.array(r),
                                                  pa.array(np.minimum(r // step, BINS - 1).astype(np.int32))], ["id", "v", "pivot", "r", "bin"])

    rows.mapInArrow(key, "id long, v binary, pivot int, r double, bin int").write.parquet(f"{work}/keyed")
    keyed = spark.read.parquet(f"{work}/keyed")
    # at most PIVOTS * BINS rows, whatever the number of vectors
    bins = keyed.groupBy("pivot", "bin").agg(F.count("*").alias("n"), F.min("r").alias("low"), F.max("r").alias("high")).orderBy("pivot", "bin").collect()
    annuli, annulus_of = [], np.zeros((len(pivots), BINS), dtype=np.int64)
    for b in bins:
        last = annuli[-1] if annuli else None
        if last and last["pivot"] == b.pivot and last["n"] + b.n <= CELL_ROWS:
            last["n"], last["high"] = last["n"] + b.n, b.high
        else:
            annuli.append({"pivot": b.pivot, "n": b.n, "low": b.low, "high": b.high})
        annulus_of[b.pivot, b.bin] = len(annuli) - 1
    parts = np.array([-(-a["n"] // CELL_ROWS) for a in annuli])
    of_pivot, low, high = (np.array([a[c] for a in annuli]) for c in ("pivot", "low", "high"))

    @F.udf("struct<annulus:int,parts:int>", useArrow=True)
    def place(pivot: int, step_no: int):
        a = int(annulus_of[pivot, step_no])
        return a, int(parts[a])

    cells = (keyed.withColumn("a", place("pivot", "bin"))
             .select("id", "v", F.col("a.annulus").alias("annulus"), F.pmod(F.xxhash64("id"), F.col("a.parts")).cast("int").alias("part"),
                     F.explode(F.sequence(F.lit(0), F.lit(waves - 1))).alias("wave")))

    def probes(bounded: bool):
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, 64):
                    part = batch.slice(i, 64)
                    v = _matrix(part.column("v"))
                    d = pivot_distances(v, pivots, np.zeros(len(v)))[:, of_pivot]
                    gap = np.maximum(np.maximum(d - high, low - d), 0)
                    home = gap.argmin(axis=1)
                    if bounded:
                        best = ((v ** 2).sum(axis=1)[:, None] + top - gap ** 2) / 2
                        bound = part.column("bound").to_numpy(zero_copy_only=False)[:, None]
                        wanted = best * (1 + 1e-9) + 1e-6 >= np.where(np.isnan(bound), -np.inf, bound)
                    else:
                        wanted = np.arange(len(annuli))[None, :] == home[:, None]
                    q, a = np.nonzero(wanted)
                    first = part.column("id").to_numpy()[q] % parts[a]
                    if bounded:  # all parts but the one searched before
                        times = parts[a]
                        q, a, first = np.repeat(q, times), np.repeat(a, times), np.repeat(first, times)
                        cell = np.concatenate([np.arange(t) for t in times]) if len(times) else np.zeros(0, int)
                        new = (a != home[q]) | (cell != first)
                        q, a, first = q[new], a[new], cell[new]
                    take = pa.array(q)
                    yield pa.RecordBatch.from_arrays([part.column("id").take(take), part.column("v").take(take), pa.array(a.astype(np.int32)),
                                                      pa.array(first.astype(np.int32))], ["query_id", "v", "annulus", "part"])
        return visit

    def search(chosen: DataFrame) -> DataFrame:
        keys = ["annulus", "part", "wave"]
        waved = chosen.withColumn("wave", F.pmod(F.xxhash64("query_id"), F.lit(waves)).cast("int"))
        return (cells.groupBy(*keys).cogroup(waved.groupBy(*keys))
                .applyInPandas(lambda a, b: _best(a, b, k) if len(a) and len(b) else pd.DataFrame({"query_id": [], "id": [], "score": []}),
                               "query_id long, id long, score double"))

    schema = "query_id long, v binary, annulus int, part int"
    search(asked.mapInArrow(probes(False), schema)).write.parquet(f"{work}/home")
    home = spark.read.parquet(f"{work}/home")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    bound = home.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    rest = search(asked.join(bound, "id", "left").select("id", "v", "bound").mapInArrow(probes(True), schema))
    return (home.unionByName(rest).withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, components in whole 1024ths."""
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(F.floor(c * 1024).cast("double")))
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", x.alias("embedding"))
    found = exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
