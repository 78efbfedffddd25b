"""Graph operators: connected components of identity links, and reachability.

Connected components use minimum-label hooking with shortcuts (in the manner of
the Shiloach-Vishkin family of algorithms). Every round is one join of the edge
table with the current labels plus node-sized joins and aggregates, and the
labels of each round are written to shared storage: the lineage stays one round
long, and a stopped job restarts from the last saved round.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stitchlake.session import storage_root
from stitchlake.sources.storage import list_dir, path_exists, write_and_read


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every link, self links and repeats removed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).filter(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _completed_rounds(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Round number -> folder of each completed round (a folder counts once its _SUCCESS marker exists)."""
    done = {}
    for name in list_dir(spark, state_dir):
        if name.startswith("round=") and path_exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            done[int(name.split("=", 1)[1].split(".", 1)[0])] = f"{state_dir}/{name}"
    return done


def _fresh(spark: SparkSession, path: str) -> str:
    """``path``, or a new sibling attempt folder when an interrupted run left a partial one there."""
    return path if not path_exists(spark, path) else f"{path}.attempt-{uuid.uuid4().hex[:8]}"


def _saved(spark: SparkSession, state_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Table ``name`` of the state folder: read when a finished copy exists, else built and written once."""
    done = [f"{state_dir}/{n}" for n in list_dir(spark, state_dir)
            if (n == name or n.startswith(f"{name}.attempt-")) and path_exists(spark, f"{state_dir}/{n}/_SUCCESS")]
    if not done:
        done = [_fresh(spark, f"{state_dir}/{name}")]
        build().write.parquet(done[0])
    return spark.read.parquet(done[0])


def connected_components(spark: SparkSession, edges: DataFrame, state_dir: str, max_rounds: int | None = None,
                         src: str = "src", dst: str = "dst", initial: DataFrame | None = None) -> DataFrame:
    """(node, cluster_id) for every node of ``edges(src, dst)``; cluster_id = smallest node in its component.

    Nodes are first numbered in their sort order: a range-partitioned sort
    followed by ``monotonically_increasing_id`` gives every node a 64-bit id whose
    order is the order of the node values, so the rounds join and aggregate longs
    instead of strings, and the smallest id of a component names its smallest node.

    State under ``state_dir``: ``nodes`` (node -> id), ``edges`` (undirected edges
    of ids) and ``round=N`` (labels after round N). A rerun on the same folder resumes.

    ``max_rounds`` stops a run early, to be resumed on the same folder; its labels are not final then.

    ``initial`` (node, cluster_id) may hold the clustering of an earlier graph whose
    links are all still present, such as yesterday's links: every earlier cluster
    id is the smallest node of a part of its component, so it is a valid starting
    label, and the rounds only have to join the earlier clusters that new links
    connect.
    """
    ends = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node")))
    ids = _saved(spark, state_dir, "nodes", lambda: ends.filter(F.col("node").isNotNull()).distinct()
                 .orderBy("node").withColumn("nid", F.monotonically_increasing_id()))

    def id_edges() -> DataFrame:
        und = undirected_edges(edges, src, dst)
        a = ids.select(F.col("node").alias("src"), F.col("nid").alias("s"))
        b = ids.select(F.col("node").alias("dst"), F.col("nid").alias("d"))
        return und.join(a, "src").join(b, "dst").select(F.col("s").alias("src"), F.col("d").alias("dst"))

    e = _saved(spark, state_dir, "edges", id_edges)

    rounds = _completed_rounds(spark, state_dir)
    start = max(rounds) if rounds else -1
    if start < 0:
        # every endpoint is a node, also one seen only in a self link
        nearest = e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("m"))
        start_labels = ids.select(F.col("nid").alias("node")).join(nearest, "node", "left")
        if initial is not None:
            seeds = (initial.join(ids.select(F.col("node"), F.col("nid").alias("_n")), "node")
                     .join(ids.select(F.col("node").alias("cluster_id"), F.col("nid").alias("seed")), "cluster_id")
                     .select(F.col("_n").alias("node"), "seed"))
            start_labels = start_labels.join(seeds, "node", "left")
        else:
            start_labels = start_labels.withColumn("seed", F.lit(None).cast("long"))
        init = start_labels.select(
            "node", F.least("node", F.coalesce("m", "node"), F.coalesce("seed", "node")).alias("label"),
            F.lit(True).alias("changed"),
        )
        rounds[0] = _fresh(spark, f"{state_dir}/round=0")
        init.write.parquet(rounds[0])
        start = 0
    labels = spark.read.parquet(rounds[start])
    rnd = start
    # a round read back from storage is checked once; written rounds count their changes while writing
    changed = labels.filter("changed").limit(1).count()
    while changed > 0 and (max_rounds is None or rnd < max_rounds):
        rnd += 1
        out = _fresh(spark, f"{state_dir}/round={rnd}")
        seen = Observation(f"round-{rnd}")
        hooking_round(e, labels.select("node", "label")).observe(
            seen, F.count_if(F.col("changed")).alias("changed")).write.parquet(out)
        changed = seen.get["changed"]
        labels = spark.read.parquet(out)
    names = ids.select(F.col("nid").alias("node"), F.col("node").alias("text"))
    cluster_names = ids.select(F.col("nid").alias("label"), F.col("node").alias("cluster_id"))
    return labels.join(names, "node").join(cluster_names, "label").select(F.col("text").alias("node"), "cluster_id")


def hooking_round(e: DataFrame, labels: DataFrame) -> DataFrame:
    """One round of minimum-label hooking with shortcuts (labels always name a node of the same component).

    With ``gp`` the label of a node's label, every node ``u`` lowers its label to
    the smallest of its own ``gp`` and the ``gp`` of its neighbours, and hooks its
    label (its parent) onto that same smallest neighbour value. Parents and
    children move together, so chains shrink by halves and the number of rounds
    grows with the logarithm of the component size, not its diameter. The edge
    table is joined once per round; everything else is node sized. The hook rows
    of a huge component all target one node, but they meet in a min aggregate,
    which combines them map-side.
    """
    parent = labels.select(F.col("node").alias("p"), F.col("label").alias("gp"))
    n = labels.join(parent, labels["label"] == parent["p"]).select("node", "label", "gp")
    gv = n.select(F.col("node").alias("v"), F.col("gp").alias("gpv"))
    near = e.join(gv, e["dst"] == gv["v"]).groupBy("src").agg(F.min("gpv").alias("m"))
    step = n.join(near, n["node"] == near["src"], "left")
    own = F.struct(F.col("node").alias("node"), F.least("label", "gp", F.coalesce("m", "gp")).alias("c"),
                   F.col("label").alias("prev"))
    hook = F.when(F.col("m").isNotNull(), F.struct(F.col("label").alias("node"), F.col("m").alias("c"),
                                                    F.lit(None).cast(labels.schema["label"].dataType).alias("prev")))
    cand = step.select(F.explode(F.array(own, hook)).alias("x")).filter(F.col("x").isNotNull()).select("x.*")
    nxt = cand.groupBy("node").agg(F.min("c").alias("label"), F.max("prev").alias("prev"))
    return nxt.select("node", "label", (F.col("label") != F.col("prev")).alias("changed"))


def with_cluster_size(clusters: DataFrame) -> DataFrame:
    """Add cluster_size; counts are aggregated per cluster, then joined back on cluster_id."""
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("node", "cluster_id", "cluster_size")


def pairs_in_clusters(spark: SparkSession, left: DataFrame, right: DataFrame, work_dir: str, left_rows: int = 16_000, right_rows: int = 3_500) -> DataFrame:
    """Every pair of a row of ``left`` and a row of ``right`` with the same cluster_id.

    A cluster has as many pairs as the product of its rows on both sides, so a huge one would keep a single task
    busy while its rows look few. Its rows are cut into parts of about ``left_rows`` and ``right_rows``, and each two parts
    meet in a place of their own: no task holds more than that of a cluster at once, and the pairs spread over all tasks.
    """
    left = write_and_read(spark, left, f"{work_dir}/left")
    right = write_and_read(spark, right, f"{work_dir}/right")
    count = lambda df, l, r: df.select("cluster_id", F.lit(l).alias("l"), F.lit(r).alias("r"))
    rows = count(left, 1, 0).union(count(right, 0, 1)).groupBy("cluster_id").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    large = rows.filter((F.col("l") > 0) & (F.col("r") > 0) & ((F.col("l") > left_rows) | (F.col("r") > right_rows)))
    large = write_and_read(spark, large.select("cluster_id", F.ceil(F.col("l") / left_rows).alias("_lefts"), F.ceil(F.col("r") / right_rows).alias("_rights")),
                           f"{work_dir}/large")
    places = large.agg(F.sum(F.col("_lefts") * F.col("_rights"))).first()[0] or 0
    # a fixed number of tasks: by their bytes, adaptive execution would put these few rows together again
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + places

    def placed(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*df.columns), F.coalesce(own, F.lit(1)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1)) - 1))
        return df.join(large, "cluster_id", "left").select(*df.columns, part.alias(own), every.alias(other)).repartition(tasks, "cluster_id", "_lefts", "_rights")

    return placed(left, "_lefts", "_rights").join(placed(right, "_rights", "_lefts"), ["cluster_id", "_lefts", "_rights"]).drop("_lefts", "_rights")


def add_links(spark: SparkSession, stored: DataFrame, links: DataFrame, state_dir: str) -> DataFrame:
    """Clusters ``(node, cluster_id, cluster_size)`` after new ``links(src, dst)``, from the stored ones.

    Only the clusters that the links touch are stitched: each is one node of a small graph, named by its
    cluster id, which is its smallest node. Nodes not stored yet start as clusters of their own.
    """
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct().join(stored, "node", "left")
    ends.select("node", F.coalesce("cluster_id", "node").alias("part"), F.coalesce("cluster_size", F.lit(1)).alias("size"),
                F.col("cluster_id").isNull().alias("new")).write.parquet(f"{state_dir}/ends")
    ends = spark.read.parquet(f"{state_dir}/ends")
    part = lambda side: ends.select(F.col("node").alias(side), F.col("part").alias(f"{side}_part"))
    edges = links.join(part("src"), "src").join(part("dst"), "dst").select(F.col("src_part").alias("src"), F.col("dst_part").alias("dst"))
    joined = connected_components(spark, edges, f"{state_dir}/rounds").withColumnRenamed("node", "part")
    joined = joined.join(ends.groupBy("part").agg(F.max("size").alias("size")), "part")
    sizes = joined.groupBy("cluster_id").agg(F.sum("size").alias("_size"))
    moved = joined.join(sizes, "cluster_id").select(F.col("part"), F.col("cluster_id").alias("_id"), "_size")
    kept = stored.join(moved, stored["cluster_id"] == moved["part"], "left").select(
        "node", F.coalesce("_id", "cluster_id").alias("cluster_id"), F.coalesce("_size", "cluster_size").alias("cluster_size"))
    return kept.unionByName(ends.filter("new").join(moved, "part").select("node", F.col("_id").alias("cluster_id"), F.col("_size").alias("cluster_size")))


def remove_links(spark: SparkSession, stored: DataFrame, links: DataFrame, state_dir: str) -> DataFrame:
    """(node, cluster_id) after taking out some of ``links(src, dst, removed)``, from the clusters over all of them.

    Only clusters that lost a link are stitched again, over the links they have left. A node without links is
    a cluster of its own.
    """
    ids = stored.select(F.col("node").alias("src"), "cluster_id")
    touched = links.filter("removed").select("src").distinct().join(ids, "src").select("cluster_id").distinct()
    touched.write.parquet(f"{state_dir}/touched")
    touched = spark.read.parquet(f"{state_dir}/touched")
    nodes = stored.join(touched, "cluster_id", "left_semi").select("node")
    left = links.filter("NOT removed").join(ids, "src").join(touched, "cluster_id", "left_semi").select("src", "dst")
    # a link to itself keeps a node without others in the graph
    again = connected_components(spark, left.unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"))), f"{state_dir}/rounds")
    return stored.join(touched, "cluster_id", "left_anti").select("node", "cluster_id").unionByName(again)


def cluster_history(spark: SparkSession, edges: DataFrame, state_dir: str) -> DataFrame:
    """(node, cluster_id, from_day) over ``edges(src, dst, day)``, where a link counts from its day on.

    One row for every cluster a node has belonged to; cluster_id is the smallest node of the component on those days.
    As links only add up, a node's cluster id only gets smaller, so its history is a short list of falling steps. All
    days are worked out at once: the rounds lower these lists instead of single labels, and the
    work grows with the changes, not with the days. Rounds are stored as in ``connected_components``.
    """
    ends = edges.select(F.col("src").alias("node"), "day").union(edges.select("dst", "day")).groupBy("node").agg(F.min("day").alias("day"))
    ids = _saved(spark, state_dir, "nodes", lambda: ends.filter(F.col("node").isNotNull()).orderBy("node").withColumn("nid", F.monotonically_increasing_id()))

    def id_edges() -> DataFrame:
        a = edges.join(ids.select(F.col("node").alias("src"), F.col("nid").alias("s")), "src").join(
            ids.select(F.col("node").alias("dst"), F.col("nid").alias("d")), "dst").filter("s <> d")
        both = a.select(F.explode(F.array(F.struct("s", "d"), F.struct(F.col("d").alias("s"), F.col("s").alias("d")))).alias("x"), "day")
        return both.groupBy(F.col("x.s").alias("src"), F.col("x.d").alias("dst")).agg(F.min("day").alias("day"))

    e = _saved(spark, state_dir, "edges", id_edges)
    rounds = _completed_rounds(spark, state_dir)
    if not rounds:
        rounds[0] = _fresh(spark, f"{state_dir}/round=0")
        ids.select(F.col("nid").alias("node"), "day", F.col("nid").alias("label"), F.lit(False).alias("hook"), F.lit(True).alias("changed")).write.parquet(rounds[0])
    rnd = max(rounds)
    steps = spark.read.parquet(rounds[rnd])
    changed = steps.filter("changed").limit(1).count()
    while changed > 0:
        rnd += 1
        out = _fresh(spark, f"{state_dir}/round={rnd}")
        seen = Observation(f"history-{rnd}")
        _history_round(e, steps).observe(seen, F.count_if(F.col("changed")).alias("changed")).write.parquet(out)
        changed = seen.get["changed"]
        steps = spark.read.parquet(out)
    names = ids.select(F.col("nid").alias("node"), F.col("node").alias("text"))
    clusters = ids.select(F.col("nid").alias("label"), F.col("node").alias("cluster_id"))
    return steps.filter("NOT hook").join(names, "node").join(clusters, "label").select(F.col("text").alias("node"), "cluster_id", F.col("day").alias("from_day"))


def _history_round(e: DataFrame, stored: DataFrame) -> DataFrame:
    """One round over the steps (node, day, label): lower labels come from neighbours, from the label's own steps, and from hooks.

    A hook tells the label that a node had before that it is connected to the lower one, as in ``hooking_round``. Candidates meet in a
    minimum per node and day, which is combined map-side, so a window holds at most one row per day.
    """
    steps = stored.filter("NOT hook").select("node", "day", "label")
    no_label = F.lit(None).cast("long").alias("had")
    other = steps.select(F.col("node").alias("n"), F.col("day").alias("since"), F.col("label").alias("low"))
    near = e.join(other, e["dst"] == other["n"]).select(F.col("src").alias("node"), F.greatest("day", "since").alias("day"), "low", no_label)
    lower = other.filter("low < n")
    jump = steps.filter("label < node").join(lower, F.col("label") == F.col("n")).select("node", F.greatest("day", "since").alias("day"), "low", no_label)
    hooks = stored.filter("hook").select("node", "day", F.col("label").alias("low"), no_label)
    own = steps.select("node", "day", F.col("label").alias("low"), F.col("label").alias("had"))
    best = own.unionByName(near).unionByName(jump).unionByName(hooks).groupBy("node", "day").agg(F.min("low").alias("low"), F.min("had").alias("had"))
    w = Window.partitionBy("node").orderBy("day")
    best = best.select("node", "day", F.min("low").over(w).alias("low"), F.min("had").over(w).alias("had"),
                       F.min("low").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    fell = F.col("low") < F.col("had")
    step = F.when(F.col("earlier").isNull() | (F.col("low") < F.col("earlier")),
                  F.struct("node", "day", F.col("low").alias("label"), F.lit(False).alias("hook"), fell.alias("changed")))
    hook = F.when(fell & (F.col("had") != F.col("node")),
                  F.struct(F.col("had").alias("node"), "day", F.col("low").alias("label"), F.lit(True).alias("hook"), F.lit(False).alias("changed")))
    return best.select(F.explode(F.array(step, hook)).alias("x")).filter("x IS NOT NULL").select("x.*")


def cluster_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two clusterings ``(node, cluster_id)`` of a graph at two times, per cluster of ``after``.

    nodes = its nodes now, nodes_before = those of them already clustered before,
    clusters_before = distinct earlier clusters among them, and change: 'split'
    when an earlier cluster of its nodes is now spread over several clusters,
    else 'new' (no node seen before), 'merged' (two or more earlier clusters),
    'grown' (one earlier cluster, more nodes) or 'unchanged'. All counts are
    partial aggregates, so a cluster holding a large share of all nodes is
    combined map-side.
    """
    j = after.join(before.select("node", F.col("cluster_id").alias("before_id")), "node", "left")
    spread = (j.filter(F.col("before_id").isNotNull()).groupBy("before_id")
              .agg(F.count_distinct("cluster_id").alias("parts")))
    per = j.join(spread, "before_id", "left").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count("before_id").alias("nodes_before"),
        F.count_distinct("before_id").alias("clusters_before"),
        F.max("parts").alias("_parts"),
    )
    change = (F.when(F.col("_parts") > 1, "split").when(F.col("nodes_before") == 0, "new")
              .when(F.col("clusters_before") > 1, "merged").when(F.col("nodes") > F.col("nodes_before"), "grown")
              .otherwise("unchanged"))
    return per.select("cluster_id", "nodes", "nodes_before", "clusters_before", change.alias("change"))


def reachable(edges: DataFrame, roots: DataFrame, max_depth: int | None = None) -> DataFrame:
    """(root, node, depth): nodes reachable from each root by one or more edges, shortest depth.

    Breadth-first: each level joins the frontier with the edges and drops pairs
    already reached (the visited set), so cycles end. ``edges(src, dst)``,
    ``roots(root)``; a root reached again through a cycle appears with the cycle length.
    """
    storage_root(edges.sparkSession)
    e = edges.select("src", "dst").distinct().checkpoint()
    frontier = roots.select(F.col("root"), F.col("root").alias("node"))
    visited = None
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        step = frontier.join(e, frontier["node"] == e["src"]).select("root", F.col("dst").alias("node")).distinct()
        if visited is not None:
            step = step.join(visited.select("root", "node"), ["root", "node"], "left_anti")
        step = step.checkpoint()
        if step.limit(1).count() == 0:
            break
        level = step.withColumn("depth", F.lit(depth))
        visited = level if visited is None else visited.unionByName(level)
        frontier = step
    if visited is None:
        return roots.sparkSession.createDataFrame([], "root string, node string, depth int")
    return visited
