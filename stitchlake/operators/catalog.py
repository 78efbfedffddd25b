"""Field-catalog operators: observable schema, searches, unions and diffs of schema definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def field_paths(schema: StructType, inner: bool = False) -> list[tuple[str, Column]]:
    """(path, filled predicate) for every leaf of a schema in catalog form.

    Struct fields join with '.', leaves of a list of structs read
    ``list[]{}.field`` and count as filled when some element has a non-null
    value. With ``inner`` the struct and list nodes themselves are included.
    """
    out: list[tuple[str, Column]] = []

    def walk(prefix: str, dtype: DataType, value, in_list: str | None):
        if isinstance(dtype, StructType):
            if inner:
                out.append((prefix, _filled(value, in_list)))
            for f in dtype.fields:
                walk(f"{prefix}.{f.name}", f.dataType, _child(value, f.name), in_list)
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType) and in_list is None:
            if inner:
                out.append((f"{prefix}[]{{}}", value.isNotNull()))
            for f in dtype.elementType.fields:
                walk(f"{prefix}[]{{}}.{f.name}", f.dataType, [f.name], prefix)
        else:
            out.append((prefix, _filled(value, in_list)))

    for f in schema.fields:
        walk(f.name, f.dataType, F.col(f"`{f.name}`"), None)
    return out


def _child(value, name):
    return value + [name] if isinstance(value, list) else value[name]


def _filled(value, in_list: str | None) -> Column:
    if in_list is None:
        return value.isNotNull()

    def elem(x):
        v = x
        for part in value:
            v = v[part]
        return v.isNotNull()

    return F.coalesce(F.exists(F.col(in_list), elem), F.lit(False))


def observed_fields(df: DataFrame, group: str = "dataset_id", inner: bool = False) -> DataFrame:
    """(group, path, filled): rows per group with a value at each path, in one aggregate pass."""
    paths = field_paths(df.schema, inner)
    wide = df.groupBy(group).agg(*[F.count_if(c).alias(f"c{i}") for i, (_, c) in enumerate(paths)])
    rows = F.array(*[F.struct(F.lit(p).alias("path"), F.col(f"c{i}").alias("filled")) for i, (p, _) in enumerate(paths)])
    return wide.select(group, F.inline(rows))


def last_part(path: Column) -> Column:
    return F.element_at(F.split(path, r"\."), -1)


def search_fields(catalog: DataFrame, text: str, partial: bool = True, case_sensitive: bool = False) -> DataFrame:
    """Fields whose name (last path part), path or title contains (or equals) the text."""
    def norm(c: Column) -> Column:
        return c if case_sensitive else F.lower(c)

    term = text if case_sensitive else text.lower()
    cols = [last_part(F.col("path")), F.col("path"), F.col("title")]
    conds = [F.coalesce(norm(c).contains(term) if partial else (norm(c) == term), F.lit(False)) for c in cols]
    return catalog.filter(conds[0] | conds[1] | conds[2])


def search_attributes(catalog: DataFrame, attrs: dict, regex: bool = False, join: str = "outer") -> DataFrame:
    """Fields whose attributes equal (or match, anchored at the start) the values; outer = any, inner = all."""
    conds = []
    for name, value in attrs.items():
        c = F.col(name).cast("string")
        conds.append(F.coalesce(c.rlike(f"^(?:{value})") if regex else (c == F.lit(value)), F.lit(False)))
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if join == "inner" else (cond | c)
    return catalog.filter(cond)


def union_schema(catalog: DataFrame, members: list[str]) -> DataFrame:
    """All paths of the member schemas; each takes the definition of the first member (list order) declaring it."""
    ranked = catalog.filter(F.col("schema_id").isin(members)).withColumn(
        "_rank", F.array_position(F.array(*[F.lit(m) for m in members]), F.col("schema_id"))
    )
    first = ranked.groupBy("path").agg(F.min_by(F.struct("schema_id", "type", "title"), "_rank").alias("d"))
    return first.select("path", "d.schema_id", "d.type", "d.title")


def schema_diff(catalog: DataFrame, a: str, b: str) -> DataFrame:
    """Paths only in a or b, and type or title changes on shared paths."""
    left = catalog.filter(F.col("schema_id") == a).select("path", F.col("type").alias("type_a"), F.col("title").alias("title_a"))
    right = catalog.filter(F.col("schema_id") == b).select("path", F.col("type").alias("type_b"), F.col("title").alias("title_b"))
    both = left.join(right, "path", "full")
    change = (
        F.when(F.col("type_b").isNull(), "only_a")
        .when(F.col("type_a").isNull(), "only_b")
        .when(F.col("type_a") != F.col("type_b"), "type")
        .when(~F.col("title_a").eqNullSafe(F.col("title_b")), "title")
    )
    return both.select("path", change.alias("change"), "type_a", "type_b", "title_a", "title_b").filter(F.col("change").isNotNull())


def name_similarity(sources: DataFrame, destinations: DataFrame) -> DataFrame:
    """Best destination per source field by case-folded last-part edit distance.

    Both sides are field lists (schema-sized, not data-sized), so every source is
    scored against every destination.
    """
    s = sources.select("source_field", F.lower(last_part(F.col("source_field"))).alias("_s"))
    d = destinations.select(F.col("path").alias("destination"), F.lower(last_part(F.col("path"))).alias("_d"))
    pairs = s.crossJoin(d)
    score = F.lit(1.0) - F.levenshtein("_s", "_d") / F.greatest(F.length("_s"), F.length("_d"), F.lit(1))
    best = pairs.withColumn("score", score).groupBy("source_field").agg(
        F.min_by(F.struct("destination", "score"), F.struct((-F.col("score")).alias("n"), F.col("destination"))).alias("b")
    )
    return best.select(
        "source_field", F.when(F.col("b.score") >= 0.5, F.col("b.destination")).alias("destination"), F.col("b.score").alias("score")
    )


def diff_environments(artifacts: DataFrame, base: str, targets: list[str] | None = None) -> DataFrame:
    """(target, kind, name, change, differing_paths) for artifacts that differ from the base environment.

    Artifacts correspond by kind and name; of several in one environment the one modified last
    counts. Properties are compared as sets of (path, value), entries without a path left out.
    """
    named = F.filter(F.coalesce("properties", F.array().cast("array<struct<path:string,value:string>>")), lambda p: p["path"].isNotNull())
    pairs = F.array_distinct(F.transform(named, lambda p: F.struct(p["path"].alias("path"), p["value"].cast("string").alias("value"))))
    newest = (artifacts.filter(F.col("environment").isNotNull()).groupBy("environment", "kind", "name")
              .agg(F.max_by(F.struct("description", pairs.alias("properties")), F.struct("modified_at", "artifact_id")).alias("d")))
    there = newest.filter(F.col("environment") != base if targets is None else F.col("environment").isin(targets))
    environments = there.select(F.col("environment").alias("target")).distinct()
    ours = newest.filter(F.col("environment") == base).select("kind", "name", F.col("d").alias("b")).crossJoin(F.broadcast(environments))
    theirs = there.select(F.col("environment").alias("t_target"), F.col("kind").alias("t_kind"), F.col("name").alias("t_name"), F.col("d").alias("t"))
    same = (F.col("target") == F.col("t_target")) & F.col("kind").eqNullSafe(F.col("t_kind")) & F.col("name").eqNullSafe(F.col("t_name"))
    both = ours.join(theirs, same, "full")
    one_side = F.concat(F.array_except("b.properties", "t.properties"), F.array_except("t.properties", "b.properties"))
    paths = F.array_sort(F.array_distinct(F.transform(one_side, lambda p: p["path"])))
    differs = (F.size(paths) > 0) | ~F.col("b.description").eqNullSafe(F.col("t.description"))
    change = F.when(F.col("t").isNull(), "missing").when(F.col("b").isNull(), "added").when(differs, "changed")
    in_base = F.col("b").isNotNull()
    return both.select(F.coalesce("target", "t_target").alias("target"), F.when(in_base, F.col("kind")).otherwise(F.col("t_kind")).alias("kind"),
                       F.when(in_base, F.col("name")).otherwise(F.col("t_name")).alias("name"), change.alias("change"),
                       F.when(change == "changed", paths).alias("differing_paths")).filter("change IS NOT NULL")
