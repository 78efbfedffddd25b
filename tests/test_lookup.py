"""Removals through the identity lookup touch only the batches that it names."""

import os

from stitchlake.plans import lookup

ROWS = "fragment_id long, dataset_id string, batch_id long, identities array<struct<namespace: string, id: string>>"


def made(spark, rows):
    return spark.createDataFrame(rows, ROWS)


def state(spark, store):
    held = {(r.batch_id, r.namespace, r.id): r.rows for r in lookup.identity_lookup(spark, store).collect()}
    return held, sorted(r.fragment_id for r in lookup.stored_rows(spark, store, "t").collect())


def test_only_named_batches_are_rewritten(spark, scratch):
    a, b = ("Email", "A@x.org"), ("Email", "b@x.org")
    rows = [(1, "d1", 1, [a, a, None]), (2, "d1", 1, [b]), (3, "d1", 2, [b, (None, "x"), ("Email", None)]), (4, "d2", 3, [a]), (5, "d2", 4, None), (6, "d2", 4, [])]
    lookup.update_lookup(spark, scratch, "t", made(spark, rows), keep_rows=True)
    assert state(spark, scratch) == ({(1, *a): 1, (1, *b): 1, (2, *b): 1, (3, *a): 1}, [1, 2, 3, 4, 5, 6])
    ids = spark.createDataFrame([("Email", "a@x.org", "*"), ("Email", "a@x.org", "d1")], "namespace string, key string, scope string")
    done = {r.batch_id: (r.rows_before, r.rows_removed) for r in lookup.remove_identities(spark, scratch, "t", ids).collect()}
    assert done == {1: (2, 1), 3: (1, 1)}
    newest = sorted(os.listdir(f"{scratch}/t"))[-1]
    assert [n for n in os.listdir(f"{scratch}/t/{newest}") if n.startswith("batch_id")] == ["batch_id=1"]  # batch 3 has no rows left
    assert state(spark, scratch) == ({(1, *b): 1, (2, *b): 1}, [2, 3, 5, 6])
    assert lookup.remove_identities(spark, scratch, "t", ids).count() == 0


def test_batches_added_replaced_and_deleted(spark, scratch):
    a, b = ("N", "a"), ("N", "b")
    lookup.update_lookup(spark, scratch, "t", made(spark, [(1, "d", 1, [a]), (2, "d", 2, [a])]), keep_rows=True)
    lookup.update_lookup(spark, scratch, "t", made(spark, [(3, "d", 2, [b]), (4, "d", 3, [b])]), keep_rows=True)
    assert state(spark, scratch) == ({(1, *a): 1, (2, *b): 1, (3, *b): 1}, [1, 3, 4])
    lookup.update_lookup(spark, scratch, "t", made(spark, []), spark.createDataFrame([(1,)], "batch_id long"), keep_rows=True)
    assert state(spark, scratch) == ({(2, *b): 1, (3, *b): 1}, [3, 4])


def test_scope_limits_a_removal_to_its_dataset(spark, scratch):
    a = ("N", "a")
    lookup.update_lookup(spark, scratch, "t", made(spark, [(1, "d1", 1, [a]), (2, "d2", 1, [a]), (3, "d2", 2, [a])]), keep_rows=True)
    ids = spark.createDataFrame([("N", "a", "d1")], "namespace string, key string, scope string")
    assert [tuple(r) for r in lookup.remove_identities(spark, scratch, "t", ids).collect()] == [(1, 2, 1)]
    assert state(spark, scratch) == ({(1, *a): 1, (2, *a): 1}, [2, 3])


def test_a_removal_looks_into_the_folders_of_named_batches_only(spark, scratch):
    a, b = ("N", "a"), ("N", "b")
    lookup.update_lookup(spark, scratch, "t", made(spark, [(1, "d", 1, [a]), (2, "d", 1, [b]), (3, "d", 2, [b])]), keep_rows=True)
    os.makedirs(f"{scratch}/t/elsewhere=1")
    with open(f"{scratch}/t/elsewhere=1/part.parquet", "w") as f:
        f.write("made up for this test: a file that can't be read as a table")
    ids = spark.createDataFrame([("N", "a", "*")], "namespace string, key string, scope string")
    assert [tuple(r) for r in lookup.remove_identities(spark, scratch, "t", ids).collect()] == [(1, 2, 1)]
