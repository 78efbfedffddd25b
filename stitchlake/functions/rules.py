"""Schema rules as column predicates.

Rule rows come from the field catalog (``schema_fields``): one row per path with
``required``, ``enum_values``, ``pattern``, ``min_length``, ``max_length``,
``minimum``, ``maximum``. Each attribute becomes one named check ``path:rule``;
a row's broken checks are gathered into one sorted array in a single projection.

Semantics: a null value passes every check except ``required``; ``pattern`` is
found anywhere in the text; lengths count characters; bounds are inclusive; a
path containing ``[]{}`` applies the check to every element of that list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stitchlake.functions.paths import resolve

RULE_NAMES = ("required", "enum", "pattern", "min_length", "max_length", "minimum", "maximum")


@dataclass(frozen=True)
class FieldRule:
    path: str
    required: bool = False
    enum_values: tuple | None = None
    pattern: str | None = None
    min_length: int | None = None
    max_length: int | None = None
    minimum: float | None = None
    maximum: float | None = None


def rules_from_catalog(schema_fields: DataFrame, schema_id: str) -> list[FieldRule]:
    """Rule rows of one schema. The field catalog is a small, fixed-size table."""
    rows = (
        schema_fields.filter(F.col("schema_id") == schema_id)
        .select("path", "required", "enum_values", "pattern", "min_length", "max_length", "minimum", "maximum")
        .orderBy("path")
        .collect()
    )
    out = []
    for r in rows:
        out.append(
            FieldRule(
                path=r["path"],
                required=bool(r["required"]),
                enum_values=tuple(r["enum_values"]) if r["enum_values"] is not None else None,
                pattern=r["pattern"],
                min_length=r["min_length"],
                max_length=r["max_length"],
                minimum=r["minimum"],
                maximum=r["maximum"],
            )
        )
    return out


def _value_checks(rule: FieldRule, v: Column) -> list[tuple[str, Column]]:
    """(rule name, broken?) for one value; null passes all but required."""
    checks = []
    if rule.required:
        checks.append(("required", v.isNull()))
    if rule.enum_values is not None:
        checks.append(("enum", v.isNotNull() & ~v.cast("string").isin(list(rule.enum_values))))
    if rule.pattern is not None:
        checks.append(("pattern", v.isNotNull() & ~v.cast("string").rlike(rule.pattern)))
    if rule.min_length is not None:
        checks.append(("min_length", v.isNotNull() & (F.char_length(v.cast("string")) < F.lit(rule.min_length))))
    if rule.max_length is not None:
        checks.append(("max_length", v.isNotNull() & (F.char_length(v.cast("string")) > F.lit(rule.max_length))))
    if rule.minimum is not None:
        checks.append(("minimum", v.isNotNull() & (v.cast("string").try_cast("double") < F.lit(float(rule.minimum)))))
    if rule.maximum is not None:
        checks.append(("maximum", v.isNotNull() & (v.cast("string").try_cast("double") > F.lit(float(rule.maximum)))))
    return checks


def _element_check(rule: FieldRule, name: str, field: str, is_struct: bool):
    """Predicate on one list element: true when the element breaks check ``name``."""
    def broken(x):
        value = x[field] if field and is_struct else x
        return dict(_value_checks(rule, value))[name]

    return broken


def rule_checks(df: DataFrame, rules: list[FieldRule]) -> list[tuple[str, Column]]:
    """(``path:rule`` name, column true when broken) for every attribute of every rule."""
    out = []
    for rule in rules:
        if "[]" in rule.path:
            list_path, _, rest = rule.path.partition("[]{}")
            list_path = list_path.rstrip("[]")
            rest = rest.lstrip(".")
            arr, dtype = resolve(df.schema, list_path)
            if not isinstance(dtype, ArrayType):
                continue
            elem_type = dtype.elementType
            for name, _ in _value_checks(rule, F.lit(None)):
                broken = _element_check(rule, name, rest, isinstance(elem_type, StructType))
                out.append((f"{rule.path}:{name}", F.coalesce(F.exists(arr, broken), F.lit(False))))
            continue
        value, dtype = resolve(df.schema, rule.path)
        for name, cond in _value_checks(rule, value):
            out.append((f"{rule.path}:{name}", F.coalesce(cond, F.lit(False))))
    return out


def broken_rules(df: DataFrame, rules: list[FieldRule]) -> Column:
    """Sorted distinct ``path:rule`` names broken by the row (empty when none)."""
    checks = rule_checks(df, rules)
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks]))))
