"""Inlet message jobs: parse error rates, typed views and mapping of decoded messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.functions.messages import decode_messages, entity_fields, entity_text, parse_ts
from stitchlake.sources.tables import Tables

# Reference SQL of message decoding: validity, quoted header/body decoded, entity fields.
MESSAGES_CTE = """
m0 AS (SELECT message_id, inlet_id, received_at, payload, coalesce(json_valid(payload), false) AS valid FROM stream_messages),
m1 AS (SELECT *, CASE WHEN valid AND json_type(payload) = 'OBJECT' THEN
         CASE WHEN json_type(payload, '$.body') = 'VARCHAR' THEN
                CASE WHEN json_valid(payload ->> '$.body') THEN json(payload ->> '$.body') END
              ELSE payload -> '$.body' END END AS body FROM m0),
m2 AS (SELECT *, CASE WHEN json_type(body, '$.xdmEntity') = 'OBJECT' THEN body -> '$.xdmEntity' END AS entity FROM m1),
msg AS (SELECT message_id, inlet_id, received_at, payload, valid, entity, valid AND entity IS NOT NULL AS usable,
          entity ->> '$._id' AS event_id,
          CASE WHEN regexp_matches(entity ->> '$.timestamp', '^-?[0-9]+$')
               THEN make_timestamp(CAST(entity ->> '$.timestamp' AS BIGINT) * 1000)
               ELSE CAST(TRY_CAST(entity ->> '$.timestamp' AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts,
          entity ->> '$.eventType' AS event_type,
          entity ->> '$.identityMap.ECID[0].id' AS device_id,
          entity ->> '$.identityMap.CRMID[0].id' AS crm_id,
          entity ->> '$.commerce.order.priceTotal' AS price_text,
          entity ->> '$.commerce.order.currencyCode' AS currency_code
        FROM m2)
"""

MESSAGE_PARSE_ERROR_RATE_SQL = "WITH " + MESSAGES_CTE + """
SELECT inlet_id, count(*) AS lines, count(*) FILTER (WHERE NOT valid) AS bad_lines,
       100.0 * count(*) FILTER (WHERE NOT valid) / count(*) AS error_pct FROM msg GROUP BY inlet_id
"""


def message_parse_error_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per inlet: messages, messages that are not exactly one JSON value, and their share in %."""
    m = decode_messages(Tables(spark, base_dir).stream_messages)
    out = m.groupBy("inlet_id").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("bad_lines"))
    return out.withColumn("error_pct", F.lit(100.0) * F.col("bad_lines") / F.col("lines"))


TYPED_VIEW_SQL = "WITH " + MESSAGES_CTE + """
SELECT message_id, event_id, ts, event_type, TRY_CAST(price_text AS DOUBLE) AS revenue FROM msg WHERE valid
"""

# Declared type words of the field catalog and how text becomes that type.
_CASTS = {
    "string": lambda c: c,
    "date-time": parse_ts,
    "date": lambda c: c.try_cast("date"),
    "double": lambda c: c.try_cast("double"),
    "long": lambda c: c.try_cast("bigint"),
    "int": lambda c: c.try_cast("int"),
    "boolean": lambda c: c.try_cast("boolean"),
}


def cast_declared(text: Column, type_word: str) -> Column:
    return _CASTS.get(type_word, lambda c: c)(text)


def typed_view(spark: SparkSession, base_dir: str, schema_id: str = "sch_event") -> DataFrame:
    """Text fields of valid messages cast to the declared types of the event schema; bad casts null."""
    t = Tables(spark, base_dir)
    wanted = {"event_id": "$._id", "ts": "$.timestamp", "event_type": "$.eventType", "commerce.revenue": "$.commerce.order.priceTotal"}
    declared = {
        r["path"]: r["type"]
        for r in t.schema_fields.filter((F.col("schema_id") == schema_id) & F.col("path").isin(list(wanted))).collect()
    }  # four catalog rows
    m = decode_messages(t.stream_messages).filter("valid")
    cols = [cast_declared(entity_text(src), declared.get(path, "string")).alias(path.split(".")[-1]) for path, src in wanted.items()]
    return m.select("message_id", *cols)


# Default rule set mapping decoded inlet messages onto the event schema:
# (source type, source, destination); ATTRIBUTE copies an entity path, EXPRESSION is Spark SQL over ``entity``.
DEFAULT_MAPPING = (
    ("ATTRIBUTE", "_id", "event_id"),
    ("EXPRESSION", "timestamp", "ts"),
    ("EXPRESSION", "lower(variant_get(entity, '$.eventType', 'string'))", "event_type"),
    ("ATTRIBUTE", "identityMap.ECID[0].id", "device_id"),
    ("ATTRIBUTE", "identityMap.CRMID[0].id", "crm_id"),
    ("EXPRESSION", "try_cast(variant_get(entity, '$.commerce.order.priceTotal', 'string') AS double)", "commerce.revenue"),
    ("EXPRESSION", "upper(variant_get(entity, '$.commerce.order.currencyCode', 'string'))", "commerce.currency"),
)


def _source_column(kind: str, source: str) -> Column:
    if kind == "ATTRIBUTE":
        return entity_text("$." + source)
    if source == "timestamp":
        return parse_ts(entity_text("$.timestamp"))
    return F.expr(source)


def apply_mapping(df: DataFrame, rules=DEFAULT_MAPPING, keep: tuple = ("message_id",)) -> DataFrame:
    """Evaluate each rule and fold dotted destinations into structs (one projection)."""
    tree: dict = {}
    for kind, source, dest in rules:
        node = tree
        parts = dest.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = _source_column(kind, source)

    def build(node: dict) -> list[Column]:
        return [F.struct(*build(v)).alias(k) if isinstance(v, dict) else v.alias(k) for k, v in node.items()]

    return df.select(*keep, *build(tree))


APPLY_MAPPING_SQL = "WITH " + MESSAGES_CTE + """
SELECT message_id, event_id, ts, lower(event_type) AS event_type, device_id, crm_id,
       struct_pack(revenue := TRY_CAST(price_text AS DOUBLE), currency := upper(currency_code)) AS commerce
FROM msg WHERE valid
"""


def apply_mapping_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map every valid inlet message onto the event schema with the default rule set."""
    m = decode_messages(Tables(spark, base_dir).stream_messages).filter("valid")
    return apply_mapping(m)


def parsed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return entity_fields(decode_messages(Tables(spark, base_dir).stream_messages))


STREAM_INGEST_MESSAGES_SQL = "WITH " + MESSAGES_CTE + """
SELECT message_id, inlet_id, received_at, event_id, ts, event_type, device_id, crm_id, TRY_CAST(price_text AS DOUBLE) AS revenue
FROM msg WHERE usable
"""
