"""Hard negatives for contrastive training, found through a multiway hyperplane tree.

A negative is hard when its score lies in a window just below a positive's. Vectors gain one
coordinate that gives them all the same length, so a window of inner products is an annulus of
distances around the anchor. Each node of the tree has several split points, and a vector belongs to the
nearest one. The node keeps, for every split point, the smallest and largest distance to the vectors of
every sibling subtree. An anchor knows its distance to the split point, so the triangle
inequality gives the distances at which its annulus can lie, and siblings whose range doesn't
meet them are left out. The leaves that remain are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

SAMPLE = 8192  # vectors that the tree is built from
FANOUT = 8
LEAF_ROWS = 4096  # vectors that a leaf should hold; fuller ones are compared in several parts
LEAF_SAMPLE = 16  # a node with fewer sampled vectors is not split further
SEARCHES = 4096  # searches that meet one part of a leaf at once
SEARCH = "anchor long, positive long, own int, same boolean, low double, high double, v binary"


@dataclass
class Node:
    splits: np.ndarray  # points in the lengthened space, one per child
    children: list[Node | int]  # a number names a leaf
    number: int = 0
    near: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))  # [split, child]: smallest distance to the child's vectors
    far: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))


def _vectors(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else column.tolist()
    return np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1)


def lengthen(v: np.ndarray, top: float) -> np.ndarray:
    """The vectors with a last coordinate that makes their squared length ``top``."""
    return np.column_stack((v, np.sqrt(np.maximum(top - (v ** 2).sum(axis=1), 0))))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None, :] - 2 * a @ b.T, 0))


def build_tree(sample: np.ndarray, leaf_sample: float) -> tuple[Node | int, list[Node], int]:
    """(root, inner nodes, number of leaves); a leaf has at most ``leaf_sample`` of the sampled vectors, or equal ones."""
    nodes: list[Node] = []
    leaves = 0

    def grow(rows: np.ndarray) -> Node | int:
        nonlocal leaves
        chosen = [0]
        if len(rows) > leaf_sample:
            nearest = np.full(len(rows), np.inf)
            while len(chosen) < FANOUT:  # split points far from one another
                nearest = np.minimum(nearest, distances(rows, rows[chosen[-1:]])[:, 0])
                nearest[chosen] = 0
                if nearest.max() < 1e-6:
                    break
                chosen.append(int(nearest.argmax()))
        if len(chosen) == 1:
            leaves += 1
            return leaves - 1
        node = Node(rows[chosen], [], len(nodes))
        nodes.append(node)
        child = distances(rows, node.splits).argmin(axis=1)
        node.children = [grow(rows[child == c]) for c in range(len(chosen))]
        return node

    return grow(sample), nodes, leaves


def descend(root: Node | int, points: np.ndarray) -> Iterator[tuple[Node | int, np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """Every node that some points reach: (node, their places, their distances to its split points, the child of each)."""
    queue = [(root, np.arange(len(points)))]
    while queue:
        node, rows = queue.pop()
        if isinstance(node, int):
            yield node, rows, None, None
            continue
        d = distances(points[rows], node.splits)
        child = d.argmin(axis=1)
        yield node, rows, d, child
        queue.extend((node.children[c], rows[child == c]) for c in np.unique(child))


def leaves_in_reach(root: Node | int, points: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, places of the points whose annulus may hold some of its vectors)."""
    queue = [(root, np.arange(len(points)))]
    while queue:
        node, rows = queue.pop()
        if isinstance(node, int):
            yield node, rows
            continue
        d = distances(points[rows], node.splits)
        low = np.maximum(d - outer[rows, None], inner[rows, None] - d)[:, :, None]
        high = (d + outer[rows, None])[:, :, None]
        slack = 1e-6 * (1 + high)
        meets = ((node.near[None] <= high + slack) & (node.far[None] >= low - slack)).all(axis=1)
        queue.extend((c, rows[meets[:, i]]) for i, c in enumerate(node.children) if meets[:, i].any())


def best_of(rows: pd.DataFrame, searches: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows within the window of each search, ties to the smaller id."""
    rows = rows.sort_values("id", kind="stable")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _vectors(rows["v"])
    found = []
    for at in range(0, len(searches), 256):
        part = searches.iloc[at:at + 256]
        anchor, own, same, low, high = (part[c].to_numpy()[:, None] for c in ("anchor", "own", "same", "low", "high"))
        scores = _vectors(part["v"]) @ vectors.T
        fits = (scores >= low) & (scores <= high)
        fits &= ((labels == own) == same) & (ids != anchor)
        search, row = np.nonzero(fits)
        score = scores[search, row]
        order = np.lexsort((row, -score, search))
        place = np.arange(len(order)) - np.searchsorted(search, search)  # within the search; sorting keeps each search's stretch
        order = order[place < k]
        search, row = search[order], row[order]
        found.append(pd.DataFrame({"anchor": anchor[search, 0], "positive": part["positive"].to_numpy()[search], "high": high[search, 0],
                                   "id": ids[row], "score": score[order]}))
    return pd.concat(found)


class NegativeIndex:
    """Labelled vectors in the leaves of a tree, for searches by window of score and by label."""

    def __init__(self, rows: DataFrame, folder: str):
        """``rows(id, label, v)`` with packed vectors of one length; the table is stored leaf by leaf in ``folder``."""
        spark = rows.sparkSession
        count, top = rows.agg(F.count("*"), F.max("square")).first()
        self.top = max(top, 1e-9)
        drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "label", "v").toPandas()
        self.sample = drawn.sort_values("id", kind="stable")
        self.root, self.nodes, _ = build_tree(lengthen(_vectors(drawn["v"]), self.top), max(LEAF_SAMPLE, LEAF_ROWS * len(drawn) / count))
        root, nodes, top = self.root, self.nodes, self.top

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = np.zeros(batch.num_rows, dtype=np.int32)
                for node, places, _, _ in descend(root, lengthen(_vectors(batch.column("v")), top)) if batch.num_rows else ():
                    if isinstance(node, int):
                        leaf[places] = node
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "v", "leaf"])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = {n.number: (np.full((len(n.splits),) * 2, np.inf), np.full((len(n.splits),) * 2, -np.inf)) for n in nodes}
            for batch in batches:
                for node, _, d, child in descend(root, lengthen(_vectors(batch.column("v")), top)) if batch.num_rows else ():
                    if d is not None:
                        near, far = seen[node.number]
                        for c in np.unique(child):
                            near[:, c] = np.minimum(near[:, c], d[child == c].min(axis=0))
                            far[:, c] = np.maximum(far[:, c], d[child == c].max(axis=0))
            found = [(n, s, c, near[s, c], far[s, c]) for n, (near, far) in seen.items() for s, c in zip(*np.nonzero(far >= 0), strict=True)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=["node", "split", "child", "near", "far"]).astype(
                {"node": "int32", "split": "int32", "child": "int32", "near": "float64", "far": "float64"}), preserve_index=False)

        rows.select("id", "label", "v").mapInArrow(place, "id long, label int, v binary, leaf int").write.parquet(f"{folder}/leaves")
        self.rows = spark.read.parquet(f"{folder}/leaves")
        for node in nodes:
            node.near, node.far = (np.full((len(node.splits),) * 2, x) for x in (np.inf, -np.inf))
        # at most FANOUT * FANOUT rows for each node of the tree, which is bounded by the sample
        for r in (self.rows.mapInArrow(ranges, "node int, split int, child int, near double, far double")
                  .groupBy("node", "split", "child").agg(F.min("near").alias("near"), F.max("far").alias("far")).collect()):
            nodes[r.node].near[r.split, r.child], nodes[r.node].far[r.split, r.child] = r.near, r.far
        self.sizes = self.rows.groupBy("leaf").agg(F.count("*").alias("rows"))

    def search(self, searches: DataFrame, k: int, folder: str) -> DataFrame:
        """(anchor, positive, high, id, score): the ``k`` best rows for each of ``searches`` (see SEARCH).

        A row fits when its score lies between ``low`` and ``high``, its id isn't the anchor's, and its label is the
        anchor's own or, unless ``same``, another.
        """
        root, top, sample = self.root, self.top, self.sample

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                asked = batch.to_pandas()
                # the k-th best of the sampled rows is a bound for the k-th best of all
                known = best_of(sample, asked.assign(anchor=asked["anchor"], positive=np.arange(len(asked))), k)
                known = known.groupby("positive")["score"].agg(["size", "min"])
                known = known[known["size"] == k]
                low = asked["low"].to_numpy().copy()
                low[known.index.to_numpy(dtype=np.int64)] = known["min"]
                v = _vectors(batch.column("v"))
                both = (v ** 2).sum(axis=1) + top
                outer, inner = (np.sqrt(np.maximum(both - 2 * np.clip(s, -both, both), 0)) for s in (low, asked["high"].to_numpy()))
                for leaf, places in leaves_in_reach(root, np.column_stack((v, np.zeros(len(v)))), inner, outer):
                    out = asked.iloc[places].assign(low=low[places], leaf=np.int32(leaf))
                    yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)

        kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64(), "binary": pa.binary()}
        schema = pa.schema([(c, kinds[t]) for c, t in (f.split() for f in f"{SEARCH}, leaf int".split(", "))])
        searches.mapInArrow(visit, f"{SEARCH}, leaf int").write.parquet(f"{folder}/visits")
        visits = searches.sparkSession.read.parquet(f"{folder}/visits")
        # a leaf is cut into parts of its own size, and copied only for as many blocks of searches as it has
        shape = (visits.groupBy("leaf").agg(F.count("*").alias("n")).join(self.sizes, "leaf")
                 .select("leaf", F.ceil(F.col("n") / SEARCHES).cast("int").alias("blocks"), F.ceil(F.col("rows") / LEAF_ROWS).cast("int").alias("parts")))
        shape = F.broadcast(shape)  # one row for each leaf of the tree
        each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        share = lambda c, n: F.pmod(F.xxhash64(*c), F.col(n)).cast("int")
        cells = self.rows.join(shape, "leaf").select("id", "label", "v", "leaf", share(["id"], "parts").alias("part"), each("blocks").alias("block"))
        asked = visits.join(shape, "leaf").select(*visits.columns, share(["anchor", "positive"], "blocks").alias("block"), each("parts").alias("part"))
        keys, out = ["leaf", "part", "block"], "anchor long, positive long, high double, id long, score double"
        none = pd.DataFrame({c.split()[0]: [] for c in out.split(", ")})
        found = cells.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(lambda a, b: best_of(a, b, k) if len(a) and len(b) else none, out)
        best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors among ``vectors``.

    An anchor's positives are the ``positives`` best other rows of its label. For each, the ``negatives`` best rows of other
    labels are returned whose score is at least ``least_percent`` in a hundred of the positive's and at most equal to it;
    a pair without such rows gives none. Higher scores come first, equal ones by smaller id. Rows without id, label or
    vector take no part, nor do vectors with null or non-finite components or of another length than most. A row that repeats
    an id counts like any other, but an id is asked, and is a positive, once. Scores are exact while components are
    whole numbers and sums stay below 2^53. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = [np.array(x, dtype=np.float64) for x in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.select(["id", "label", "anchor"]).columns, pa.array([x.tobytes() for x in v], pa.binary()),
                                              pa.array([float(x @ x) for x in v], pa.float64())], ["id", "label", "anchor", "v", "square"])

    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"),
                    F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(vector_col).cast("array<double>").alias("v"))
     .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & ~F.exists("v", odd))
     .mapInArrow(pack, "id long, label int, anchor boolean, v binary, square double").write.parquet(f"{folder}/vectors"))
    rows = spark.read.parquet(f"{folder}/vectors")
    length = rows.groupBy(F.octet_length("v").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    if length is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")
    rows = rows.filter(F.octet_length("v") == length.bytes)
    index = NegativeIndex(rows, folder)
    anchors = rows.filter("anchor").groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct(F.col("label").alias("own"), "v")).alias("a")).select("anchor", "a.*")
    anchors.write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    anything = anchors.select("anchor", F.lit(0).cast("long").alias("positive"), "own", F.lit(True).alias("same"),
                              F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), "v")
    index.search(anything, positives, f"{folder}/positives").write.parquet(f"{folder}/positives/found")
    pairs = (spark.read.parquet(f"{folder}/positives/found").groupBy("anchor", F.col("id").alias("positive")).agg(F.max("score").alias("high")))
    windows = pairs.join(anchors, "anchor").select("anchor", "positive", "own", F.lit(False).alias("same"),
                                                   F.ceil(F.col("high") * least_percent / 100).cast("double").alias("low"), "high", "v")
    return index.search(windows, negatives, f"{folder}/negatives").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, components in whole 256ths; a seventh of the labels is shifted by one."""
    x = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(F.isnan(c) | (F.abs(c) == float("inf")), c).otherwise(F.floor(c * 256).cast("double")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", x.alias("embedding"), label.alias("label"))
    score = lambda c: F.col(c).cast("long").alias(c)
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0).select("anchor_id", "positive_id", "rank", "negative_id", score("positive_score"), score("negative_score"))
