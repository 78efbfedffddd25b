"""Field-catalog jobs: observable schema, availability, lineage, searches, unions, diffs, mapping suggestions."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.functions.messages import decode_messages
from stitchlake.operators import catalog as cat
from stitchlake.operators.batches import mapper_errors
from stitchlake.sources.tables import Tables

# Leaf paths of the profile fragment table, in catalog form.
FRAGMENT_LEAVES = (
    "fragment_id", "crm_id", "dataset_id", "batch_id", "ts",
    "person.first_name", "person.last_name", "person.birth_date", "person.gender",
    "contact.email", "contact.phone", "home.city", "home.country_code", "home.postal_code",
    "loyalty.tier", "loyalty.points", "loyalty.joined", "consents.email_marketing", "consents.data_sharing",
    "identities[]{}.namespace", "identities[]{}.id", "identities[]{}.is_primary", "identities[]{}.auth_state",
)


def _duck_filled(path: str) -> str:
    if path.endswith("[]{}"):
        return f"count(*) FILTER (WHERE {path[:-4]} IS NOT NULL)"
    if "[]{}" in path:
        lst, field = path.split("[]{}.")
        return f"count(*) FILTER (WHERE len(list_filter({lst}, lambda x: x.{field} IS NOT NULL)) > 0)"
    return f"count(*) FILTER (WHERE {path} IS NOT NULL)"


OBSERVED_FIELDS_SQL = "\nUNION ALL ".join(
    f"SELECT dataset_id, '{p}' AS path, {_duck_filled(p)} AS filled FROM profile_fragments GROUP BY dataset_id"
    for p in FRAGMENT_LEAVES
)


def observed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observable schema of the fragments: per dataset, rows with a value at each leaf path."""
    return cat.observed_fields(Tables(spark, base_dir).profile_fragments)


FIELD_AVAILABILITY_SQL = "WITH obs AS (" + OBSERVED_FIELDS_SQL + """)
SELECT DISTINCT r.dataset_id, s.path, CASE WHEN coalesce(o.filled, 0) > 0 THEN 'schema_dataset' ELSE 'schema_only' END AS availability
FROM dataset_registry r JOIN schema_fields s ON s.schema_id = r.schema_id
LEFT JOIN obs o ON o.dataset_id = r.dataset_id AND o.path = s.path
WHERE r.kind = 'record' AND s.type NOT IN ('object', 'array')
  AND r.dataset_id IN (SELECT dataset_id FROM profile_fragments)
"""


def field_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared leaf fields of each record dataset, flagged as filled in the data or only declared."""
    t = Tables(spark, base_dir)
    obs = cat.observed_fields(t.profile_fragments)
    present = t.profile_fragments.select("dataset_id").distinct()
    reg = t.dataset_registry.filter(F.col("kind") == "record").join(present, "dataset_id", "left_semi")
    declared = reg.select("dataset_id", "schema_id").join(
        t.schema_fields.filter(~F.col("type").isin("object", "array")).select("schema_id", "path"), "schema_id"
    ).select("dataset_id", "path").distinct()
    out = declared.join(obs, ["dataset_id", "path"], "left")
    avail = F.when(F.coalesce(F.col("filled"), F.lit(0)) > 0, "schema_dataset").otherwise("schema_only")
    return out.select("dataset_id", "path", avail.alias("availability"))


def field_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each profile path: declaring schemas, datasets filling it, flows loading those datasets, audiences using it.

    Each side is aggregated once per path, then left-joined on path.
    """
    t = Tables(spark, base_dir)
    fields = t.schema_fields.filter(F.col("schema_id").startswith("sch_profile"))
    schemas = fields.groupBy("path").agg(F.array_sort(F.collect_set("schema_id")).alias("schemas"))
    filled = cat.observed_fields(t.profile_fragments, inner=True).filter(F.col("filled") > 0)
    datasets = filled.groupBy("path").agg(F.array_sort(F.collect_set("dataset_id")).alias("datasets"))
    flows_of = t.dataflows.filter(F.col("target_dataset_id").isNotNull()).select(
        F.col("target_dataset_id").alias("dataset_id"), "flow_id"
    )
    flows = filled.select("path", "dataset_id").join(flows_of, "dataset_id").groupBy("path").agg(
        F.array_sort(F.collect_set("flow_id")).alias("flows")
    )
    auds = t.audience_definitions.select("audience_id", F.explode("conditions").alias("c")).groupBy(F.col("c.path").alias("path")).agg(
        F.array_sort(F.collect_set("audience_id")).alias("audiences")
    )
    empty = F.array().cast("array<string>")
    out = schemas.join(datasets, "path", "left").join(flows, "path", "left").join(auds, "path", "left")
    return out.select(
        "path", "schemas", F.coalesce("datasets", empty).alias("datasets"), F.coalesce("flows", empty).alias("flows"),
        F.coalesce("audiences", empty).alias("audiences"),
    )


FIELD_LINEAGE_SQL = """
WITH f AS (SELECT * FROM schema_fields WHERE starts_with(schema_id, 'sch_profile')),
obs AS (""" + "\nUNION ALL ".join(
    f"SELECT dataset_id, '{p}' AS path, {_duck_filled(p)} AS filled FROM profile_fragments GROUP BY dataset_id"
    for p in FRAGMENT_LEAVES + ("person", "contact", "home", "loyalty", "consents", "identities[]{}")
) + """),
ds AS (SELECT path, list_sort(list_distinct(list(dataset_id))) AS datasets FROM obs WHERE filled > 0 GROUP BY path),
fl AS (SELECT o.path, list_sort(list_distinct(list(d.flow_id))) AS flows FROM obs o JOIN dataflows d ON d.target_dataset_id = o.dataset_id
       WHERE o.filled > 0 GROUP BY o.path),
au AS (SELECT c.path AS path, list_sort(list_distinct(list(audience_id))) AS audiences
       FROM (SELECT audience_id, unnest(conditions) AS c FROM audience_definitions) GROUP BY c.path),
sc AS (SELECT path, list_sort(list_distinct(list(schema_id))) AS schemas FROM f GROUP BY path)
SELECT sc.path, sc.schemas, coalesce(ds.datasets, []) AS datasets, coalesce(fl.flows, []) AS flows, coalesce(au.audiences, []) AS audiences
FROM sc LEFT JOIN ds USING (path) LEFT JOIN fl USING (path) LEFT JOIN au USING (path)
"""

SEARCH_FIELDS_SQL = """
SELECT schema_id, path, min(title) AS title FROM schema_fields
WHERE contains(lower(string_split(path, '.')[-1]), 'name') OR contains(lower(path), 'name') OR contains(lower(title), 'name')
GROUP BY schema_id, path
"""


def search_fields(spark: SparkSession, base_dir: str, text: str = "name", partial: bool = True, case_sensitive: bool = False) -> DataFrame:
    c = Tables(spark, base_dir).schema_fields
    return cat.search_fields(c, text, partial, case_sensitive).groupBy("schema_id", "path").agg(F.min("title").alias("title"))


SEARCH_ATTRIBUTES_SQL = "SELECT DISTINCT schema_id, path FROM schema_fields WHERE type = 'string' AND field_group = 'contact'"


def search_attributes(spark: SparkSession, base_dir: str, attrs: dict | None = None, regex: bool = False,
                      join: str = "inner") -> DataFrame:
    attrs = attrs or {"type": "string", "field_group": "contact"}
    c = Tables(spark, base_dir).schema_fields
    return cat.search_attributes(c, attrs, regex, join).select("schema_id", "path").distinct()


UNION_SCHEMA_SQL = """
SELECT path, arg_min(schema_id, r) AS schema_id, arg_min(type, r) AS type, arg_min(title, r) AS title FROM (
  SELECT *, CASE schema_id WHEN 'sch_profile' THEN 1 ELSE 2 END AS r FROM schema_fields
  WHERE schema_id IN ('sch_profile', 'sch_profile_v2')) GROUP BY path
"""


def union_schema(spark: SparkSession, base_dir: str, members: list[str] | None = None) -> DataFrame:
    members = members or ["sch_profile", "sch_profile_v2"]
    return cat.union_schema(Tables(spark, base_dir).schema_fields, members)


SCHEMA_DIFF_SQL = """
WITH a AS (SELECT path, type, title FROM schema_fields WHERE schema_id = 'sch_profile'),
b AS (SELECT path, type, title FROM schema_fields WHERE schema_id = 'sch_profile_v2'),
j AS (SELECT coalesce(a.path, b.path) AS path, a.type AS type_a, b.type AS type_b, a.title AS title_a, b.title AS title_b
      FROM a FULL JOIN b ON a.path = b.path)
SELECT path, CASE WHEN type_b IS NULL THEN 'only_a' WHEN type_a IS NULL THEN 'only_b' WHEN type_a <> type_b THEN 'type'
                  WHEN title_a IS DISTINCT FROM title_b THEN 'title' END AS change, type_a, type_b, title_a, title_b
FROM j WHERE type_a IS NULL OR type_b IS NULL OR type_a <> type_b OR title_a IS DISTINCT FROM title_b
"""


def schema_diff(spark: SparkSession, base_dir: str, a: str = "sch_profile", b: str = "sch_profile_v2") -> DataFrame:
    return cat.schema_diff(Tables(spark, base_dir).schema_fields, a, b)


QUERY_PATH_SQL = """
SELECT DISTINCT schema_id, path, replace(replace(replace(path, '[]{}', ''), '[]', ''), '/', '.') AS query_path,
       CAST(length(replace(replace(replace(path, '[]{}', ''), '[]', ''), '/', '.'))
          - length(replace(replace(replace(replace(path, '[]{}', ''), '[]', ''), '/', '.'), '.', '')) AS INTEGER) AS depth
FROM schema_fields
"""


def query_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog paths as data paths: '[]{}' and '[]' removed, '/' as '.', with depth = dots."""
    c = Tables(spark, base_dir).schema_fields.select("schema_id", "path").distinct()
    q = F.regexp_replace(F.regexp_replace(F.col("path"), r"\[\]\{\}|\[\]", ""), "/", ".")
    return c.select("schema_id", "path", q.alias("query_path")).withColumn(
        "depth", (F.length("query_path") - F.length(F.regexp_replace("query_path", r"\.", ""))).cast("int")
    )


def _leaf_keys(value: object, prefix: str = "") -> set[str]:
    """Key paths of a JSON value's leaves; the records of a list share their keys."""
    if isinstance(value, dict):
        return set().union(*(_leaf_keys(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(_leaf_keys(v, prefix) for v in value))
    return {prefix}


def message_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct leaf key paths of the decoded message entities; a key may be a record in one message and text in another."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set().union(*(_leaf_keys(json.loads(e)) for e in batch["entity"].dropna()))
            yield pd.DataFrame({"source_field": sorted(found - {""})}, dtype=object)

    m = decode_messages(Tables(spark, base_dir).stream_messages).filter("usable")
    return m.select(F.to_json("entity").alias("entity")).mapInPandas(keys, "source_field string").distinct()


def suggest_mapping(spark: SparkSession, base_dir: str, schema_id: str = "sch_event") -> DataFrame:
    """Best event-schema destination for each incoming message field by name similarity (null below 0.5)."""
    t = Tables(spark, base_dir)
    dest = t.schema_fields.filter(F.col("schema_id") == schema_id).select("path")
    return cat.name_similarity(message_fields(spark, base_dir), dest)


def retarget_mapping(spark: SparkSession, base_dir: str, tenant: str = "acme") -> DataFrame:
    """Mapping rules seen in mapper errors, copied to another tenant: the leading '_tenant.' of each destination replaced."""
    errs = mapper_errors(Tables(spark, base_dir).ingest_batches).filter(F.col("destination_field").isNotNull())
    return errs.select(
        F.lit("ATTRIBUTE").alias("source_type"),
        F.col("source_field").alias("source"),
        F.regexp_replace("destination_field", r"^_\w+\.", f"_{tenant}.").alias("destination"),
    ).distinct()


def artifact_diff(spark: SparkSession, base_dir: str, base: str = "dev", targets: list[str] | None = None) -> DataFrame:
    """Artifacts that differ between a base environment and each target (default: all others), for syncing them.

    'missing' stands in the base only, 'added' in the target only, 'changed' in both with another
    description or other properties; ``differing_paths`` are the paths of properties found on one side only.
    """
    return cat.diff_environments(Tables(spark, base_dir).environment_artifacts, base, targets)


NAME_CONTAINS_SQL = """
SELECT 'flow' AS kind, flow_id AS id, name FROM dataflows WHERE contains(lower(name), 'audience') OR contains(lower(name), 'stream')
UNION ALL SELECT 'audience', audience_id, name FROM audience_definitions WHERE contains(lower(name), 'audience') OR contains(lower(name), 'stream')
"""


def name_contains(spark: SparkSession, base_dir: str, texts: list[str] | None = None) -> DataFrame:
    """Flows and audiences whose name contains any of the texts, ignoring case."""
    texts = [x.lower() for x in (texts or ["audience", "stream"])]
    t = Tables(spark, base_dir)

    def match(df: DataFrame, kind: str, key: str) -> DataFrame:
        cond = None
        for x in texts:
            c = F.coalesce(F.lower("name").contains(x), F.lit(False))
            cond = c if cond is None else cond | c
        return df.filter(cond).select(F.lit(kind).alias("kind"), F.col(key).alias("id"), "name")

    return match(t.dataflows, "flow", "flow_id").unionByName(match(t.audience_definitions, "audience", "audience_id"))
