"""Schema documents to field-catalog rows.

A schema document is JSON: ``{"$id", "allOf": [field group, ...]}`` where each
group has a ``title`` and nested ``properties``; a property is an object (with
``properties``), an array (``items``) or a leaf with ``type``, optional
``format``, ``meta:xdmType``, ``title`` and constraints, and parents list their
``required`` children. Documents are walked inside Spark tasks (``mapInPandas``),
so many documents flatten in parallel; the first definition of a path wins.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIELD_ROW_SCHEMA = (
    "schema_id string, ordinal int, path string, type string, title string, field_group string, required boolean, "
    "minimum double, maximum double, min_length int, max_length int, pattern string, enum_values array<string>"
)

# JSON type words (with format) and the catalog type word each stands for, when no meta:xdmType is given.
_TYPE_WORDS = {("string", None): "string", ("string", "date"): "date", ("string", "date-time"): "date-time",
               ("number", None): "double", ("integer", None): "long", ("boolean", None): "boolean",
               ("object", None): "object", ("array", None): "array"}


def _type_word(node: dict) -> str:
    if "meta:xdmType" in node:
        return node["meta:xdmType"]
    return _TYPE_WORDS.get((node.get("type"), node.get("format")), node.get("type") or "object")


def walk_document(schema_id: str, doc: dict) -> list[dict]:
    rows: list[dict] = []

    def emit(path: str, node: dict, group: str, required: bool) -> None:
        rows.append({
            "schema_id": schema_id, "ordinal": len(rows), "path": path, "type": _type_word(node),
            "title": node.get("title"), "field_group": group, "required": required,
            "minimum": node.get("minimum"), "maximum": node.get("maximum"),
            "min_length": node.get("minLength"), "max_length": node.get("maxLength"),
            "pattern": node.get("pattern"), "enum_values": node.get("enum"),
        })

    def props(prefix: str, node: dict, group: str) -> None:
        required = set(node.get("required", []))
        for name, child in node.get("properties", {}).items():
            path = f"{prefix}{name}"
            if child.get("type") == "array" and isinstance(child.get("items"), dict) and "properties" in child["items"]:
                emit(f"{path}[]{{}}", child, group, name in required)
                props(f"{path}[]{{}}.", child["items"], group)
            else:
                emit(path, child, group, name in required)
                if "properties" in child:
                    props(f"{path}.", child, group)

    for part in doc.get("allOf", [doc]):
        props("", part, part.get("title"))
    return rows


def _flatten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [c.split(" ")[0] for c in FIELD_ROW_SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for sid, text in zip(batch["schema_id"], batch["doc"]):
            rows.extend(walk_document(sid, json.loads(text)))
        yield pd.DataFrame(rows, columns=cols)


def flatten_schema_documents(docs: DataFrame) -> DataFrame:
    """One row per (schema_id, path) with type, title, group, required flag and constraints."""
    rows = docs.select("schema_id", "doc").mapInPandas(_flatten_batches, FIELD_ROW_SCHEMA)
    first = Window.partitionBy("schema_id", "path").orderBy("ordinal")
    return rows.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n", "ordinal")
