"""Data-quality jobs: schema-rule validation of events and fragments, batch ingestion with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.functions.rules import broken_rules, rules_from_catalog
from stitchlake.session import new_run_dir
from stitchlake.sources.storage import path_exists, write_and_read
from stitchlake.sources.tables import Tables


def _values_sql(table: str, key: str, scalar_paths: list[str], list_paths: list[str]) -> str:
    parts = [f"SELECT {key}, '{p}' AS path, CAST({p} AS VARCHAR) AS v FROM {table}" for p in scalar_paths]
    for p in list_paths:
        lst, field = p.split("[]{}.")
        parts.append(
            f"SELECT {key}, '{p}', CAST(e.{field} AS VARCHAR) FROM (SELECT {key}, unnest({lst}) AS e FROM {table})"
        )
    return "\nUNION ALL ".join(parts)


def _broken_sql(values: str, rules: str, join_on: str) -> str:
    """Reference SQL: (key, 'path:rule') for every broken check, values joined to catalog rule rows."""
    checks = [
        ("required", "r.required AND v.v IS NULL"),
        ("enum", "r.enum_values IS NOT NULL AND v.v IS NOT NULL AND NOT list_contains(r.enum_values, v.v)"),
        ("pattern", "r.pattern IS NOT NULL AND v.v IS NOT NULL AND NOT regexp_matches(v.v, r.pattern)"),
        ("min_length", "r.min_length IS NOT NULL AND v.v IS NOT NULL AND length(v.v) < r.min_length"),
        ("max_length", "r.max_length IS NOT NULL AND v.v IS NOT NULL AND length(v.v) > r.max_length"),
        ("minimum", "r.minimum IS NOT NULL AND v.v IS NOT NULL AND TRY_CAST(v.v AS DOUBLE) < r.minimum"),
        ("maximum", "r.maximum IS NOT NULL AND v.v IS NOT NULL AND TRY_CAST(v.v AS DOUBLE) > r.maximum"),
    ]
    body = "\nUNION ALL ".join(
        f"SELECT v.k, r.path || ':{name}' AS rule FROM vals v JOIN ({rules}) r ON {join_on} WHERE {cond}" for name, cond in checks
    )
    return f"vals AS ({values}),\nbroken AS ({body})"


_EVENT_SCALARS = ["event_id", "ts", "event_type", "device_id", "page.url", "page.name", "commerce.revenue",
                  "commerce.currency", "channel"]
_EVENT_LISTS = ["products[]{}.sku", "products[]{}.quantity"]

_EVENT_BROKEN = _broken_sql(
    _values_sql("ev", "k", _EVENT_SCALARS, _EVENT_LISTS),
    "SELECT * FROM schema_fields WHERE schema_id = 'sch_event'",
    "r.path = v.path",
)

INGEST_EVENT_BATCH_SQL = f"""
WITH ev AS (SELECT row_number() OVER () AS k, * FROM experience_events),
{_EVENT_BROKEN},
bad AS (SELECT DISTINCT k FROM broken)
SELECT batch_id, count(*) AS rows_in, count(bad.k) AS rows_bad, 100.0 * count(bad.k) / count(*) AS bad_pct,
       CASE WHEN 100.0 * count(bad.k) / count(*) > 5 THEN 'failed' ELSE 'success' END AS status
FROM ev LEFT JOIN bad USING (k) GROUP BY batch_id
"""

STREAM_VALIDATE_EVENTS_SQL = f"""
WITH ev AS (SELECT row_number() OVER () AS k, * FROM experience_events),
{_EVENT_BROKEN},
b AS (SELECT k, list_sort(list_distinct(list(rule))) AS broken FROM broken GROUP BY k)
SELECT event_id, batch_id, coalesce(b.broken, []) AS broken FROM ev LEFT JOIN b USING (k)
"""


def validate_events(events: DataFrame, schema_fields: DataFrame, schema_id: str = "sch_event") -> DataFrame:
    """Events with ``broken``: sorted distinct 'path:rule' names of the schema's rules they break."""
    return events.withColumn("broken", broken_rules(events, rules_from_catalog(schema_fields, schema_id)))


def ingest_batches(spark: SparkSession, events: DataFrame, schema_fields: DataFrame, table_dir: str,
                   max_bad_pct: float = 5.0, schema_id: str = "sch_event") -> DataFrame:
    """Validate a set of batches; store good rows of passing batches, quarantine bad rows, report per batch.

    All rows go to one table, ``<table_dir>/batches``, partitioned by batch_id and
    written with dynamic partition overwrite; the column ``kind`` says where a row
    belongs: 'event' (good row of a passing batch), 'quarantine' (bad row, with its
    ``broken`` rule names) or 'rejected' (good row of a failed batch). Every batch
    of the input writes rows, so a rerun replaces the whole earlier output of that
    batch, also when its status changed. :func:`event_table` and
    :func:`quarantine_table` read the two tables. The rules run in two passes over
    the input: one for the per-batch counts, one for the write.
    """
    rules = rules_from_catalog(schema_fields, schema_id)
    validated = events.withColumn("broken", broken_rules(events, rules))
    is_bad = F.size("broken") > 0
    stats = validated.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(is_bad).alias("rows_bad"))
    stats = stats.withColumn("bad_pct", F.lit(100.0) * F.col("rows_bad") / F.col("rows_in")).withColumn(
        "status", F.when(F.col("bad_pct") > F.lit(float(max_bad_pct)), "failed").otherwise("success")
    )
    # one row per batch of this run, kept as the run's report
    report = write_and_read(spark, stats, new_run_dir(spark, "ingest_report"))
    kind = F.when(is_bad, "quarantine").when(F.col("status") == "success", "event").otherwise("rejected")
    rows = validated.join(report.select("batch_id", "status"), "batch_id").withColumn(
        "kind", kind).drop("status")
    (rows.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{table_dir}/batches"))
    return report.select("batch_id", "rows_in", "rows_bad", "bad_pct", "status")


def event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Good rows of every passing batch stored under ``table_dir``."""
    return spark.read.parquet(f"{table_dir}/batches").filter(F.col("kind") == "event").drop("kind", "broken")


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bad rows of every batch stored under ``table_dir``, with the names of the rules they break."""
    return spark.read.parquet(f"{table_dir}/batches").filter(F.col("kind") == "quarantine").drop("kind")


def ingest_event_batch(spark: SparkSession, base_dir: str, max_bad_pct: float = 5.0, table_dir: str | None = None) -> DataFrame:
    """Validate the stored events batch by batch against the event schema rules (tolerance ``max_bad_pct`` %)."""
    t = Tables(spark, base_dir)
    return ingest_batches(spark, t.experience_events, t.schema_fields, table_dir or new_run_dir(spark, "ingest"), max_bad_pct)


_PROFILE_SCALARS = ["crm_id", "person.first_name", "person.last_name", "person.birth_date", "person.gender",
                    "contact.email", "contact.phone", "home.city", "home.country_code", "home.postal_code",
                    "loyalty.tier", "loyalty.points", "consents.email_marketing", "ts"]
_PROFILE_LISTS = ["identities[]{}.namespace"]

_PROFILE_BROKEN = _broken_sql(
    _values_sql("fr", "k", _PROFILE_SCALARS, _PROFILE_LISTS).replace("SELECT k,", "SELECT k, sid,").replace(
        "(SELECT k, sid, unnest", "(SELECT k, sid, unnest"),
    "SELECT * FROM schema_fields",
    "r.path = v.path AND r.schema_id = v.sid",
)

_FRAGMENTS_WITH_SCHEMA = """
fr AS (SELECT p.fragment_id AS k, coalesce(r.schema_id, 'sch_profile') AS sid, p.* FROM profile_fragments p
       LEFT JOIN dataset_registry r USING (dataset_id))
"""

VALIDATE_PROFILES_SQL = "WITH " + _FRAGMENTS_WITH_SCHEMA + ",\n" + _PROFILE_BROKEN + """,
b AS (SELECT k, list_sort(list_distinct(list(rule))) AS broken FROM broken GROUP BY k)
SELECT fr.fragment_id, coalesce(b.broken, []) AS broken FROM fr LEFT JOIN b USING (k)
"""

RULE_REPORT_SQL = "WITH " + _FRAGMENTS_WITH_SCHEMA + ",\n" + _PROFILE_BROKEN + """
SELECT rule, count(DISTINCT k) AS fragments, 100.0 * count(DISTINCT k) / (SELECT count(*) FROM profile_fragments) AS share_pct
FROM broken GROUP BY rule
"""


def validate_profiles(spark: SparkSession, base_dir: str, default_schema: str = "sch_profile") -> DataFrame:
    """Per fragment, the sorted 'path:rule' names broken under the schema of its dataset."""
    t = Tables(spark, base_dir)
    f = t.profile_fragments.join(t.dataset_registry.select("dataset_id", "schema_id"), "dataset_id", "left").withColumn(
        "schema_id", F.coalesce("schema_id", F.lit(default_schema))
    )
    schemas = sorted({r["schema_id"] for r in t.dataset_registry.select("schema_id").distinct().collect()} | {default_schema})
    broken = None
    for sid in schemas:  # a handful of schemas: one rule expression each, chosen per row
        b = broken_rules(f, rules_from_catalog(t.schema_fields, sid))
        broken = F.when(F.col("schema_id") == sid, b) if broken is None else broken.when(F.col("schema_id") == sid, b)
    return f.select("fragment_id", broken.otherwise(F.array().cast("array<string>")).alias("broken"))


def rule_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fragments breaking each rule and their share of all fragments."""
    v = validate_profiles(spark, base_dir)
    total = v.select(F.count(F.lit(1))).scalar()
    per_rule = v.select("fragment_id", F.explode("broken").alias("rule")).groupBy("rule").agg(
        F.count_distinct("fragment_id").alias("fragments")
    )
    return per_rule.select("rule", "fragments", (F.lit(100.0) * F.col("fragments") / total).alias("share_pct"))


def stored_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batch ids with rows in the event table under ``table_dir``."""
    if not path_exists(spark, f"{table_dir}/batches"):
        return spark.createDataFrame([], "batch_id bigint")
    return event_table(spark, table_dir).select("batch_id").distinct()
