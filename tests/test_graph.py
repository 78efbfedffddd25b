"""Connected components and reachability on small graphs built here."""

import random

from stitchlake.operators import graph


def components(spark, edges, scratch):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r.node: r.cluster_id for r in graph.connected_components(spark, df, scratch).collect()}


def brute_force(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find_and_ignore_order(spark, tmp_path):
    rng = random.Random(3)
    nodes = [f"N:{i:03d}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(50)]
    edges += [(f"C:{i}", f"C:{i + 1}") for i in range(30)]  # a long chain
    edges += [("S:1", "S:1"), ("A:1", "A:2"), ("A:2", "A:1")]  # self link and repeated pair
    want = brute_force(edges)
    got = components(spark, edges, str(tmp_path / "a"))
    assert got == want
    flipped = [(b, a) for a, b in reversed(edges)]
    assert components(spark, flipped, str(tmp_path / "b")) == want


def test_components_resume_from_saved_round(spark, tmp_path):
    edges = [(f"C:{i:02d}", f"C:{i + 1:02d}") for i in range(20)]
    df = spark.createDataFrame(edges, "src string, dst string")
    state = str(tmp_path / "state")
    graph.connected_components(spark, df, state, max_rounds=2)
    done = {r.node: r.cluster_id for r in graph.connected_components(spark, df, state).collect()}
    assert set(done.values()) == {"C:00"}


def test_reachable_shortest_depth_and_cycles(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    roots = spark.createDataFrame([("a",)], "root string")
    got = {(r.node, r.depth) for r in graph.reachable(edges, roots).collect()}
    assert got == {("b", 1), ("c", 1), ("a", 2)}


def test_cluster_changes_cover_every_kind(spark):
    before = spark.createDataFrame(
        [("a", "a"), ("b", "a"), ("c", "c"), ("d", "c"), ("e", "e"), ("f", "f"), ("g", "f"), ("h", "h")],
        "node string, cluster_id string")
    # a+b and c+d merge; e keeps alone and gains x; f+g split apart; h unchanged; y is new
    after = spark.createDataFrame(
        [("a", "a"), ("b", "a"), ("c", "a"), ("d", "a"), ("e", "e"), ("x", "e"), ("f", "f"), ("g", "g"),
         ("h", "h"), ("y", "y")],
        "node string, cluster_id string")
    got = {r["cluster_id"]: (r["nodes"], r["nodes_before"], r["clusters_before"], r["change"])
           for r in graph.cluster_changes(before, after).collect()}
    assert got == {"a": (4, 4, 2, "merged"), "e": (2, 1, 1, "grown"), "f": (1, 1, 1, "split"),
                   "g": (1, 1, 1, "split"), "h": (1, 1, 1, "unchanged"), "y": (1, 0, 0, "new")}


def test_components_on_shuffled_chains_trees_and_non_ascii_names(spark, tmp_path):
    rng = random.Random(11)
    names = [f"X:{i}" for i in range(120)]
    rng.shuffle(names)
    edges = [(names[i], names[i + 1]) for i in range(59)]  # a chain whose labels are in random order
    edges += [(names[60 + (i - 1) // 2], names[60 + i]) for i in range(1, 60)]  # a binary tree
    # code point order: 'Z' < 'z' < 'é' < '中'
    edges += [("E:中", "E:é"), ("E:é", "E:z"), ("E:z", "E:Z")]
    want = brute_force(edges)
    got = components(spark, edges, str(tmp_path / "c"))
    assert got == want
    assert got["E:中"] == "E:Z"


def test_components_seeded_with_an_earlier_clustering_give_the_same_result(spark, tmp_path):
    rng = random.Random(5)
    nodes = [f"N:{i:03d}" for i in range(80)]
    old = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(40)]
    new = old + [(rng.choice(nodes), rng.choice(nodes)) for _ in range(25)] + [("Z:1", "N:000")]
    earlier = graph.connected_components(spark, spark.createDataFrame(old, "src string, dst string"), str(tmp_path / "old"))
    seeded = graph.connected_components(spark, spark.createDataFrame(new, "src string, dst string"), str(tmp_path / "new"),
                                        initial=earlier)
    assert {r.node: r.cluster_id for r in seeded.collect()} == brute_force(new)


def test_pairs_of_a_large_cluster_are_whole_and_spread_over_tasks(spark, scratch):
    from pyspark.sql import functions as F

    left = [("big", f"l{i}") for i in range(120)] + [("small", "l"), ("left only", "l"), (None, "l"), ("twice", "l"), ("twice", "l")]
    right = [("big", f"r{i}") for i in range(90)] + [("small", "r"), ("small", "s"), ("right only", "r"), (None, "r"), ("twice", "r")]
    pairs = graph.pairs_in_clusters(spark, spark.createDataFrame(left, "cluster_id string, a string"), spark.createDataFrame(right, "cluster_id string, b string"),
                                    scratch, left_rows=30, right_rows=10)
    got = pairs.select("cluster_id", "a", "b", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.cluster_id, r.a, r.b) for r in got) == sorted((c, a, b) for c, a in left for d, b in right if c and c == d)
    tasks = [r.task for r in got if r.cluster_id == "big"]
    assert max(tasks.count(t) for t in set(tasks)) < len(tasks) / 3
