"""Schema rule checks on rows built here (values made up for the tests)."""

from stitchlake.functions.rules import FieldRule, broken_rules


def test_rules_null_passes_but_required(spark):
    df = spark.createDataFrame(
        [(1, None, "ab", [("SKU-1", 1)]), (2, "x", "zz-ab", [("bad", 0), (None, 5)]), (3, "toolongvalue", None, [])],
        "id int, name string, code string, items array<struct<sku: string, qty: int>>",
    )
    rules = [
        FieldRule("name", required=True, max_length=5),
        FieldRule("code", pattern="ab", enum_values=("ab", "zz-ab")),
        FieldRule("items[]{}.sku", pattern="^SKU-"),
        FieldRule("items[]{}.qty", minimum=1, maximum=999),
        FieldRule("missing", required=True),
    ]
    got = {r.id: r.b for r in df.select("id", broken_rules(df, rules).alias("b")).collect()}
    assert got[1] == ["missing:required", "name:required"]
    assert got[2] == ["items[]{}.qty:minimum", "items[]{}.sku:pattern", "missing:required"]
    assert got[3] == ["missing:required", "name:max_length"]
