"""Cluster tables kept up to date by day and after removed links, against a fresh stitching."""

import datetime as dt
import os
import random

from stitchlake.operators import graph

from .test_graph import brute_force

LINKS = "link_id long, src_namespace string, src_id string, dst_namespace string, dst_id string, linked_at timestamp"


def store(spark, folder, links):
    spark.createDataFrame(links, LINKS).write.parquet(f"{folder}/identity_links.parquet")
    return folder


def random_links(n, days, seed=4):
    r = random.Random(seed)
    start = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    return [(i, "N", f"{r.randrange(60):02d}", "N", f"{r.randrange(60):02d}", start + dt.timedelta(days=r.randrange(days))) for i in range(n)]


def nodes(links):
    return [(f"{x[1]}:{x[2]}", f"{x[3]}:{x[4]}") for x in links]


def test_removed_links_split_only_their_clusters(spark, scratch):
    r = random.Random(9)
    edges = nodes(random_links(45, 1, seed=2)) + [("X:1", "X:2"), ("X:2", "X:3"), ("X:1", "X:1")]
    gone = {i for i in range(len(edges)) if r.random() < 0.3} | {45, 46}
    links = spark.createDataFrame([(a, b, i in gone) for i, (a, b) in enumerate(edges)], "src string, dst string, removed boolean")
    old = brute_force(edges)
    stored = spark.createDataFrame(list(old.items()), "node string, cluster_id string")
    left = brute_force([e for i, e in enumerate(edges) if i not in gone])
    got = {x.node: x.cluster_id for x in graph.remove_links(spark, stored, links, f"{scratch}/r").collect()}
    assert got == {n: left.get(n, n) for n in old}
    same = graph.remove_links(spark, stored, links.selectExpr("src", "dst", "false AS removed"), f"{scratch}/s")
    assert {x.node: x.cluster_id for x in same.collect()} == old


def daily_history(links):
    """What union-find gives for every day, as (node, cluster_id) -> [first day, last day or None]."""
    days = sorted({x[5].date() for x in links})
    found, day = {}, days[0]
    while day <= days[-1]:
        for pair in brute_force(nodes([x for x in links if x[5].date() <= day])).items():
            found.setdefault(pair, [day, day])[1] = day
        day += dt.timedelta(days=1)
    return {pair: (first, None if last == days[-1] else last) for pair, (first, last) in found.items()}
