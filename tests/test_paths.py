"""Nested-path operators on small frames built here (values are made up for the tests)."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stitchlake.functions import paths

ROW_SCHEMA = ("id int, a struct<b: string, c: struct<d: int>>, tags array<string>, "
              "items array<struct<sku: string, qty: int>>")


def frame(spark):
    rows = [
        (1, ("x", (5,)), ["t1", "t2"], [("s1", 1), ("s2", 2), ("s3", 3)]),
        (2, None, [], []),
        (3, (None, None), None, [("s9", None)]),
    ]
    return spark.createDataFrame(rows, ROW_SCHEMA)


def test_get_path_indexes_lists_and_falls_back(spark):
    df = frame(spark)
    got = {r.id: r.v for r in df.select("id", paths.get_path(df, ["a.b", "items.1.sku"], "none").alias("v")).collect()}
    assert got == {1: "x", 2: "none", 3: "none"}
    missing = df.select(paths.get_path(df, "a.zz").alias("v")).collect()
    assert all(r.v is None for r in missing)


def test_contains_path_is_false_for_empty_or_missing_lists(spark):
    df = frame(spark)
    got = {r.id: r.f for r in df.select("id", paths.contains_path(df, "items.sku", "s2").alias("f")).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_set_path_creates_parents_and_keeps_existing(spark):
    df = frame(spark)
    out = paths.set_path(df, "a.c.e", F.lit(7))
    got = {r.id: (r.a.c.e if r.a and r.a.c else None) for r in out.collect()}
    assert got[1] == 7
    kept = paths.set_path(df, "a.b", F.lit("new"))
    assert {r.id: r.a.b for r in kept.collect()}[1] == "x"
    forced = paths.set_path(df, "a.b", F.lit("new"), override=True)
    assert {r.id: r.a.b for r in forced.collect()}[1] == "new"
    fresh = paths.set_path(df, "z.y", F.lit(1))
    assert all(r.z.y == 1 for r in fresh.collect())


def test_drop_field_value_and_position(spark):
    df = frame(spark)
    assert "b" not in paths.drop_field(df, "a.b").schema["a"].dataType.fieldNames()
    no_s2 = df.select("id", paths.drop_list_values("items", lambda x: x["sku"] == "s2").alias("i"))
    assert [e.sku for e in {r.id: r.i for r in no_s2.collect()}[1]] == ["s1", "s3"]
    no_first = df.select("id", paths.drop_list_position("items", 0).alias("i"))
    assert [e.sku for e in {r.id: r.i for r in no_first.collect()}[1]] == ["s2", "s3"]


def test_explode_keeps_rows_with_empty_lists(spark):
    df = frame(spark)
    out = paths.explode_list(df, "items", ["id"]).collect()
    assert len(out) == 3 + 1 + 1
    empty = [r for r in out if r.id == 2]
    assert empty[0]["items"] is None and empty[0]["items_sku"] is None


def test_flatten_then_unflatten_is_identity(spark):
    df = frame(spark).select("id", "a", "items")
    flat = paths.flatten_row(df, max_items=3, sep=".", index_fmt="[{i}]")
    assert "items.[2].sku" in flat.columns
    target = StructType([df.schema[c] for c in df.columns])
    back = paths.unflatten(flat, target).orderBy("id").collect()
    orig = df.orderBy("id").collect()
    assert back[0] == orig[0]
    assert back[1]["items"] == [] and back[2]["items"] == orig[2]["items"]


def test_deep_merge_right_wins_and_lists_concatenate(spark):
    schema = "l struct<p: struct<x: string, y: string>, ids: array<string>>, r struct<p: struct<x: string, y: string>, ids: array<string>>"
    df = spark.createDataFrame([((("a", "b"), ["1"]), ((None, "B"), ["2"]))], schema)
    dtype = df.schema["l"].dataType
    m = df.select(paths.deep_merge(F.col("l"), F.col("r"), dtype).alias("m")).first().m
    assert m.p.x == "a" and m.p.y == "B" and m.ids == ["1", "2"]


def test_explode_rows_multiplies_siblings_and_keeps_empty_lists(spark):
    from stitchlake.functions.paths import explode_rows

    df = spark.createDataFrame(
        [(1, [("a", [("x",), ("y",)]), ("b", [])], [(10,), (20,), (30,)], {"k": "v"}),
         (2, [], None, {"k": None}),
         (3, None, [(40,)], None)],
        "id int, a array<struct<n:string, inner:array<struct<t:string>>>>, b array<struct<q:int>>, s struct<k:string>")
    out = explode_rows(df)
    assert out.columns == ["id", "a", "a_n", "a_inner", "a_inner_t", "b", "b_q", "s_k"]
    rows = sorted(tuple(r) for r in out.filter("id = 1").collect())
    # a: element 0 has 2 inner records, element 1 none (kept) -> 3 rows; times 3 records of b -> 9
    assert len(rows) == 9
    assert sorted({(r[1], r[3], r[4]) for r in rows}, key=str) == sorted(
        {(0, 0, "x"), (0, 1, "y"), (1, None, None)}, key=str)
    assert sorted(tuple(r) for r in out.filter("id > 1").collect()) == [
        (2, None, None, None, None, None, None, None), (3, None, None, None, None, 0, 40, None)]
