"""Dot-path operators on nested columns.

A path such as ``person.first_name`` or ``products.0.sku`` is compiled against the
DataFrame schema into one column expression, so reading, setting, removing,
flattening and rebuilding nested values all run as built-in expressions inside
whole-stage code generation, never as per-row Python.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def _child_type(dtype: DataType, part: str) -> DataType | None:
    if isinstance(dtype, StructType):
        for f in dtype.fields:
            if f.name == part:
                return f.dataType
        return None
    if isinstance(dtype, MapType):
        return dtype.valueType
    return None


def _field_getter(name: str):
    return lambda x: x[name]


def resolve(schema: StructType, path: str) -> tuple[Column, DataType | None]:
    """Column and type at a dot path; a numeric part indexes a list from 0.

    A missing field or position is null. Through a list of structs, a field
    name maps over the elements and gives a list.
    """
    parts = path.split(".")
    dtype: DataType | None = schema
    column: Column | None = None
    for part in parts:
        if dtype is None:
            return F.lit(None), None
        if isinstance(dtype, ArrayType):
            if part.isdigit():
                column = F.get(column, int(part))
                dtype = dtype.elementType
                continue
            elem = _child_type(dtype.elementType, part)
            if elem is None:
                return F.lit(None), None
            column = F.transform(column, _field_getter(part))
            dtype = ArrayType(elem)
            continue
        child = _child_type(dtype, part)
        if child is None:
            return F.lit(None), None
        column = F.col(f"`{part}`") if column is None else column[part]
        dtype = child
    return column, dtype


def get_path(df: DataFrame, paths: str | list[str], fallback=None) -> Column:
    """First non-null value among the paths (in the given order), else ``fallback``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    cols = [resolve(df.schema, p)[0].cast("string") for p in paths]
    if fallback is not None:
        cols.append(F.lit(str(fallback)))
    return F.coalesce(*cols) if len(cols) > 1 else cols[0]


def contains_path(df: DataFrame, path: str, value) -> Column:
    """True when the list at ``path`` holds ``value``; false for empty or missing lists."""
    column, dtype = resolve(df.schema, path)
    if not isinstance(dtype, ArrayType):
        return F.coalesce(column == F.lit(value), F.lit(False))
    return F.coalesce(F.exists(column, lambda x: F.coalesce(x == F.lit(value), F.lit(False))), F.lit(False))


def _build_nested(parts: list[str], value: Column) -> Column:
    out = value
    for part in reversed(parts):
        out = F.struct(out.alias(part))
    return out


def set_path(df: DataFrame, path: str, value: Column, override: bool = False) -> DataFrame:
    """Set ``value`` at a dot path, creating missing parents.

    Without ``override`` an existing non-null value is kept.
    """
    parts = path.split(".")
    top = parts[0]
    if top not in df.columns:
        return df.withColumn(top, _build_nested(parts[1:], value) if len(parts) > 1 else value)
    dtype = df.schema[top].dataType
    existing, _ = resolve(df.schema, path)
    new_value = value if override else F.coalesce(existing, value)
    if len(parts) == 1:
        return df.withColumn(top, new_value)
    # a null parent becomes a struct of nulls, so the new field can be added to it
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in dtype.fields]) if isinstance(dtype, StructType) else None
    parent = F.coalesce(F.col(top), empty) if empty is not None else F.col(top)
    depth = 1
    t = dtype
    while depth < len(parts) - 1 and isinstance(t, StructType) and _child_type(t, parts[depth]) is not None:
        t = _child_type(t, parts[depth])
        depth += 1
    if depth == len(parts) - 1:
        target = parent.withField(".".join(parts[1:]), new_value)
    else:
        target = parent.withField(".".join(parts[1:depth + 1]), _build_nested(parts[depth + 1:], value))
    return df.withColumn(top, target)


def record(**fields: Column) -> dict[str, Column]:
    """A record to assign to a path; fields that it doesn't name are null."""
    return fields


def _assigned(column: Column, dtype: DataType, parts: list[str], value: Column | dict[str, Column]) -> Column:
    """``column`` with ``value`` at the rest of a path."""
    if not parts:
        if isinstance(value, dict):
            return F.struct(*[value.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in dtype.fields])
        return value.cast(dtype)
    head, rest = parts[0], parts[1:]
    if isinstance(dtype, ArrayType):
        position = int(head.strip("[]"))
        items = F.coalesce(column, F.array().cast(dtype))
        inner = lambda x: _assigned(x, dtype.elementType, rest, value)
        replaced = F.transform(items, lambda x, i: F.when(i == position, inner(x)).otherwise(x))
        return F.when(F.size(items) > position, replaced).otherwise(F.concat(items, F.array(inner(F.lit(None).cast(dtype.elementType)))))
    if head not in dtype.fieldNames():
        raise ValueError(f"no field {head} in {dtype.simpleString()}")
    return F.struct(*[(_assigned(column[f.name], f.dataType, rest, value) if f.name == head else column[f.name]).alias(f.name) for f in dtype.fields])


def assign_path(df: DataFrame, path: str, value: Column | dict[str, Column]) -> DataFrame:
    """Set a value, or a ``record``, at a dot path that may hold list positions such as ``orders.[0].items.[2]``.

    A position inside the list replaces that element, or only its named field; a position past the end appends one element
    without filling the gap. Null lists count as empty, null records as records of nulls. All else stays as it is.
    """
    top, *rest = path.split(".")
    return df.withColumn(top, _assigned(F.col(top), df.schema[top].dataType, rest, value))


def drop_field(df: DataFrame, path: str) -> DataFrame:
    """Remove a struct field at a dot path, or a whole top-level column."""
    parts = path.split(".")
    if len(parts) == 1:
        return df.drop(path)
    return df.withColumn(parts[0], F.col(parts[0]).dropFields(".".join(parts[1:])))


def drop_list_values(column: str, predicate) -> Column:
    """The list at ``column`` without the entries matching ``predicate(x)``."""
    return F.filter(F.col(column), lambda x: ~F.coalesce(predicate(x), F.lit(False)))


def drop_list_position(column: str, index: int) -> Column:
    """The list without its 0-based position ``index``."""
    return F.filter(F.col(column), lambda x, i: i != F.lit(index))


def append_unique(column: str, entry: Column, same) -> Column:
    """Append ``entry`` unless an element matches it by ``same(x, entry)``; null entry adds nothing."""
    arr = F.col(column)
    present = F.exists(arr, lambda x: F.coalesce(same(x, entry), F.lit(False)))
    return F.when(entry.isNull() | present, arr).otherwise(F.array_append(arr, entry))


def flat_columns(schema: StructType, max_items: int = 3, sep: str = "_", index_fmt: str = "{i}") -> list[Column]:
    """One column per leaf; lists of structs give ``name_I_field`` for I < max_items.

    Lists of plain values stay lists. ``index_fmt`` writes the position part
    (``"[{i}]"`` gives ``identities.[0].id`` with ``sep="."``).
    """
    out: list[Column] = []

    def walk(col: Column, dtype: DataType, name: str) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(col[f.name], f.dataType, f"{name}{sep}{f.name}")
        elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            for i in range(max_items):
                walk(F.get(col, i), dtype.elementType, f"{name}{sep}{index_fmt.format(i=i)}")
        else:
            out.append(col.alias(name))

    for f in schema.fields:
        if isinstance(f.dataType, (StructType, ArrayType)):
            walk(F.col(f"`{f.name}`"), f.dataType, f.name)
        else:
            out.append(F.col(f"`{f.name}`"))
    return out


def flatten_row(df: DataFrame, max_items: int = 3, sep: str = "_", index_fmt: str = "{i}") -> DataFrame:
    return df.select(*flat_columns(df.schema, max_items, sep, index_fmt))


def explode_list(df: DataFrame, path: str, keep: list[str], sep: str = "_") -> DataFrame:
    """One row per list element (index in column ``path``, fields as ``path_field``).

    Rows with an empty list stay, with null index and fields.
    """
    elem = df.schema[path].dataType.elementType
    exploded = df.select(*keep, F.posexplode_outer(path).alias("_pos", "_elem"))
    fields = [F.col("_elem")[f.name].alias(f"{path}{sep}{f.name}") for f in elem.fields]
    return exploded.select(*keep, F.col("_pos").alias(path), *fields)


def _is_record_list(dtype: DataType) -> bool:
    return isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType)


def _flat_keep_lists(col: Column, dtype: DataType, name: str, sep: str) -> list[Column]:
    """Struct leaves as path-named columns; lists of records are kept whole under their path name."""
    if isinstance(dtype, StructType):
        return [c for f in dtype.fields for c in _flat_keep_lists(col[f.name], f.dataType, f"{name}{sep}{f.name}", sep)]
    return [col.alias(name)]


def explode_rows(df: DataFrame, sep: str = "_") -> DataFrame:
    """Full expansion of a nested record: structs become path-named columns and every list of
    records is exploded, its column holding the 0-based element index and ``list_field``
    columns the element's fields.

    Sibling lists multiply (a row with lists of 2 and 3 records gives 6 rows);
    a row whose list is empty or null stays, with null index and fields; lists
    inside list elements are exploded in turn. Lists of plain values stay lists.
    """
    cols: list[Column] = []
    for f in df.schema.fields:
        cols.extend(_flat_keep_lists(F.col(f"`{f.name}`"), f.dataType, f.name, sep))
    out = df.select(*cols)
    while True:
        lists = [f for f in out.schema.fields if _is_record_list(f.dataType)]
        if not lists:
            return out
        target = lists[0]
        exploded = out.select("*", F.posexplode_outer(F.col(f"`{target.name}`")).alias("_pos", "_elem"))
        chosen: list[Column] = []
        for name in out.columns:
            if name == target.name:
                chosen.append(F.col("_pos").alias(name))
                for fld in target.dataType.elementType.fields:
                    chosen.extend(_flat_keep_lists(F.col("_elem")[fld.name], fld.dataType, f"{name}{sep}{fld.name}", sep))
            else:
                chosen.append(F.col(f"`{name}`"))
        out = exploded.select(*chosen)


def unflatten(df: DataFrame, target: StructType, sep: str = ".") -> DataFrame:
    """Rebuild nested columns of ``target`` from flat path-named columns.

    Struct leaves come from ``a.b`` columns; list-of-struct entries from
    ``list.[i].field`` columns. Trailing entries whose fields are all null are dropped.
    """
    cols = set(df.columns)

    def build(prefix: str, dtype: DataType) -> Column:
        if isinstance(dtype, StructType):
            return F.struct(*[build(f"{prefix}{sep}{f.name}", f.dataType).alias(f.name) for f in dtype.fields])
        if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
            idx = sorted({int(c[len(prefix) + 2:].split("]")[0]) for c in cols if c.startswith(f"{prefix}{sep}[")})
            entries = [build(f"{prefix}{sep}[{i}]", dtype.elementType) for i in idx]
            if not entries:
                return F.array().cast(dtype)
            filled = [
                F.when(reduce(or_, [F.col(f"`{prefix}{sep}[{i}]{sep}{f.name}`").isNotNull() for f in dtype.elementType.fields]), F.lit(i + 1))
                for i in idx
            ]
            keep = F.greatest(F.lit(0), *filled) if filled else F.lit(0)
            return F.slice(F.array(*entries), 1, keep)
        name = f"`{prefix}`"
        return F.col(name).cast(dtype) if prefix in cols else F.lit(None).cast(dtype)

    return df.select(*[build(f.name, f.dataType).alias(f.name) for f in target.fields])


def _merge(left: Column, right: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        merged = F.struct(*[_merge(left[f.name], right[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(left.isNull() & right.isNull(), F.lit(None).cast(dtype)).otherwise(merged)
    if isinstance(dtype, ArrayType):
        return F.when(left.isNull(), right).when(right.isNull(), left).otherwise(F.concat(left, right))
    return F.coalesce(right, left)


def deep_merge(left: Column, right: Column, dtype: DataType) -> Column:
    """Recursive merge: structs field by field, lists concatenated, a non-null right value wins."""
    return _merge(left, right, dtype)
