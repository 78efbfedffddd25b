"""Decoding of raw inlet messages.

A payload is a JSON envelope ``{"header": ..., "body": {"xdmMeta": ..., "xdmEntity": ...}}``.
Some senders store header and body as JSON text inside strings; those are decoded
a second time. Parsing goes through Spark's VARIANT type, so every step stays a
built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_single_json(text: Column) -> Column:
    """True when the text is exactly one JSON value, white space around it allowed.

    ``try_parse_json`` accepts text after a complete value, so the text is parsed as the first
    of two list items: only a single value leaves the second item, a mark, in its place.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end-mark"]'))), "$", "array<variant>")
    mark = F.try_variant_get(F.get(items, F.lit(1)), "$", "string")
    return F.coalesce((F.size(items) == 2) & (mark == "end-mark"), F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _decoded(v: Column, path: str) -> Column:
    """Sub-value at ``path``; a JSON string holding an object or array is parsed again."""
    sub = F.try_variant_get(v, path, "variant")
    return F.when(_kind(sub) == "STRING", F.try_parse_json(F.try_variant_get(sub, "$", "string"))).otherwise(sub)


def parse_ts(text: Column) -> Column:
    """Event time given as ISO-8601 text (UTC) or epoch milliseconds; a time without a date is null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), F.timestamp_millis(text.try_cast("bigint"))).when(
        text.rlike(r"^\s*[+-]?[0-9]{4,}"), text.try_cast("timestamp")
    )


def decode_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``valid``, ``usable`` and a VARIANT ``entity`` column to raw messages.

    valid: the payload is exactly one JSON value. usable: it is an object whose
    decoded body holds an object ``xdmEntity``.
    """
    p = F.col(payload)
    v = F.try_parse_json(p)
    df = messages.withColumn("_v", v).withColumn("valid", is_single_json(p))
    df = df.withColumn("_body", F.when(_kind(F.col("_v")).startswith("OBJECT"), _decoded(F.col("_v"), "$.body")))
    df = df.withColumn("_header", F.when(_kind(F.col("_v")).startswith("OBJECT"), _decoded(F.col("_v"), "$.header")))
    df = df.withColumn("entity", F.try_variant_get(F.col("_body"), "$.xdmEntity", "variant"))
    usable = F.col("valid") & F.coalesce(_kind(F.col("entity")).startswith("OBJECT"), F.lit(False))
    return df.withColumn("usable", usable).drop("_v", "_body")


def entity_text(path: str) -> Column:
    """Text of a field of the decoded entity (numbers rendered as text)."""
    return F.try_variant_get(F.col("entity"), path, "string")


def entity_fields(df: DataFrame) -> DataFrame:
    """Standard event fields of the decoded entity."""
    return df.select(
        "*",
        entity_text("$._id").alias("event_id"),
        parse_ts(entity_text("$.timestamp")).alias("ts"),
        entity_text("$.eventType").alias("event_type"),
        entity_text("$.identityMap.ECID[0].id").alias("device_id"),
        entity_text("$.identityMap.CRMID[0].id").alias("crm_id"),
        entity_text("$.commerce.order.priceTotal").alias("price_total_text"),
        entity_text("$.commerce.order.currencyCode").alias("currency_code"),
    )
