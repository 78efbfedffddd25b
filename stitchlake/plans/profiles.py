"""Profile jobs: unified profiles, fragment reports and nested-record reshaping."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.functions import paths
from stitchlake.functions.identity import first_id, normalize_email
from stitchlake.operators import profiles as prof
from stitchlake.plans.common import DEFAULT_AS_OF
from stitchlake.plans.identity import CLUSTERS_CTE, clusters as stitched_clusters
from stitchlake.session import new_run_dir
from stitchlake.sources.storage import list_dir, path_exists, write_and_read, write_keyed
from stitchlake.sources.tables import Tables

_MERGED_COLUMNS = """
    arg_max(person.first_name, (ts, dataset_id, fragment_id)) FILTER (WHERE person.first_name IS NOT NULL) AS first_name,
    arg_max(person.last_name, (ts, dataset_id, fragment_id)) FILTER (WHERE person.last_name IS NOT NULL) AS last_name,
    arg_max(person.birth_date, (ts, dataset_id, fragment_id)) FILTER (WHERE person.birth_date IS NOT NULL) AS birth_date,
    arg_max(person.gender, (ts, dataset_id, fragment_id)) FILTER (WHERE person.gender IS NOT NULL) AS gender,
    arg_max(contact.email, (ts, dataset_id, fragment_id)) FILTER (WHERE contact.email IS NOT NULL) AS email,
    arg_max(contact.phone, (ts, dataset_id, fragment_id)) FILTER (WHERE contact.phone IS NOT NULL) AS phone,
    arg_max(home.city, (ts, dataset_id, fragment_id)) FILTER (WHERE home.city IS NOT NULL) AS city,
    arg_max(home.country_code, (ts, dataset_id, fragment_id)) FILTER (WHERE home.country_code IS NOT NULL) AS country_code,
    arg_max(home.postal_code, (ts, dataset_id, fragment_id)) FILTER (WHERE home.postal_code IS NOT NULL) AS postal_code,
    arg_max(loyalty.tier, (ts, dataset_id, fragment_id)) FILTER (WHERE loyalty.tier IS NOT NULL) AS loyalty_tier,
    arg_max(loyalty.points, (ts, dataset_id, fragment_id)) FILTER (WHERE loyalty.points IS NOT NULL) AS loyalty_points,
    arg_max(consents.email_marketing, (ts, dataset_id, fragment_id)) FILTER (WHERE consents.email_marketing IS NOT NULL) AS email_consent,
"""

MERGE_PROFILES_TIMESTAMP_SQL = f"""
SELECT crm_id, {_MERGED_COLUMNS}
    count(*) AS n_fragments, max(ts) AS last_updated
FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id
"""


def merge_profiles_timestamp(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unified profile per crm_id, each attribute the newest non-null value; stored keyed by crm_id."""
    t = Tables(spark, base_dir)
    merged = prof.merge_timestamp(t.profile_fragments)
    return write_and_read(spark, merged, out_dir or new_run_dir(spark, "unified_profiles"), key="crm_id")


MERGE_PROFILES_PRECEDENCE_SQL = """
WITH f AS (
  SELECT p.*, -coalesce(CAST(r.precedence AS BIGINT), 2147483648) AS nr
  FROM profile_fragments p LEFT JOIN dataset_registry r USING (dataset_id) WHERE p.crm_id IS NOT NULL)
SELECT crm_id,
""" + "\n".join(
    f"    arg_max({path}, (nr, ts, dataset_id, fragment_id)) FILTER (WHERE {path} IS NOT NULL) AS {name},"
    for name, path in prof.PROFILE_ATTRIBUTES
) + """
    count(*) AS n_fragments, max(ts) AS last_updated
FROM f GROUP BY crm_id
"""


def merge_profiles_precedence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unified profile where each attribute comes from the highest-precedence dataset that has it."""
    t = Tables(spark, base_dir)
    return prof.merge_precedence(t.profile_fragments, t.dataset_registry.select("dataset_id", "precedence"))


DEDUPE_FIRST_SQL = """
SELECT crm_id, dataset_id, arg_min(fragment_id, (ts, fragment_id)) AS fragment_id, min(ts) AS ts
FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id, dataset_id
"""


def dedupe_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First fragment of each (crm_id, dataset_id) by (ts, fragment_id)."""
    f = Tables(spark, base_dir).profile_fragments
    f = f.filter(F.col("crm_id").isNotNull()).select("crm_id", "dataset_id", "fragment_id", "ts")
    return prof.earliest_per_key(f, ["crm_id", "dataset_id"], ["ts", "fragment_id"])


APPLY_VERSIONS_SQL = """
SELECT arg_max(fragment_id, (ts, fragment_id)) AS fragment_id, dataset_id, crm_id, max(ts) AS ts
FROM profile_fragments
WHERE crm_id IS NOT NULL AND dataset_id IN (
  SELECT dataset_id FROM dataset_registry WHERE primary_key = 'crm_id' AND version_column = 'ts')
GROUP BY dataset_id, crm_id
"""


def apply_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest version per primary key, for datasets keyed by crm_id and versioned by ts."""
    t = Tables(spark, base_dir)
    cdc = t.dataset_registry.filter((F.col("primary_key") == "crm_id") & (F.col("version_column") == "ts"))
    f = t.profile_fragments.filter(F.col("crm_id").isNotNull()).join(
        cdc.select("dataset_id"), "dataset_id", "left_semi"
    )
    latest = prof.latest_per_key(f.select("fragment_id", "dataset_id", "crm_id", "ts"), ["dataset_id", "crm_id"], ["ts", "fragment_id"])
    return latest.select("fragment_id", "dataset_id", "crm_id", "ts")


REQUIRE_VERSION_KEYS_SQL = """
WITH reg AS (SELECT dataset_id FROM dataset_registry
             WHERE primary_key = 'crm_id' AND version_column = 'ts'),
f AS (SELECT p.* FROM profile_fragments p JOIN reg USING (dataset_id)),
pairs AS (SELECT dataset_id, crm_id, ts, count(*) AS n FROM f WHERE crm_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT dataset_id, count(*) AS rows,
       count(*) FILTER (WHERE crm_id IS NULL OR ts IS NULL) AS null_keys,
       coalesce((SELECT count(*) FROM pairs q WHERE q.dataset_id = f.dataset_id AND q.n > 1), 0) AS duplicate_pairs,
       count(*) FILTER (WHERE crm_id IS NULL OR ts IS NULL) = 0
         AND coalesce((SELECT count(*) FROM pairs q WHERE q.dataset_id = f.dataset_id AND q.n > 1), 0) = 0 AS ok
FROM f GROUP BY dataset_id
"""


def require_version_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets declaring a primary key and version column: null keys and repeated (key, version) pairs."""
    t = Tables(spark, base_dir)
    reg = t.dataset_registry.filter(F.col("primary_key").isNotNull() & F.col("version_column").isNotNull())
    combos = reg.select("primary_key", "version_column").distinct().collect()  # a handful of column pairs
    frags = t.profile_fragments
    parts = []
    for c in combos:
        pk, vc = c["primary_key"], c["version_column"]
        if pk not in frags.columns or vc not in frags.columns:
            continue
        ids = reg.filter((F.col("primary_key") == pk) & (F.col("version_column") == vc)).select("dataset_id")
        f = frags.join(ids, "dataset_id", "left_semi").select("dataset_id", F.col(pk).alias("k"), F.col(vc).alias("v"))
        pairs = f.groupBy("dataset_id", "k", "v").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            pairs.groupBy("dataset_id").agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(F.col("k").isNull() | F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
                F.count_if(F.col("k").isNotNull() & F.col("v").isNotNull() & (F.col("n") > 1)).alias("duplicate_pairs"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "dataset_id string, rows bigint, null_keys bigint, duplicate_pairs bigint, ok boolean")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "dataset_id", F.col("rows").cast("bigint"), F.col("null_keys").cast("bigint"), F.col("duplicate_pairs").cast("bigint"),
        ((F.col("null_keys") == 0) & (F.col("duplicate_pairs") == 0)).alias("ok"),
    )


UPSERT_ATTRIBUTES = (
    ("first_name", "person.first_name"),
    ("last_name", "person.last_name"),
    ("email", "contact.email"),
    ("phone", "contact.phone"),
    ("country_code", "home.country_code"),
    ("loyalty_tier", "loyalty.tier"),
    ("loyalty_points", "loyalty.points"),
)

UPSERT_PROFILES_SQL = """
SELECT crm_id,
""" + "\n".join(
    f"    arg_max({path}, (ts, dataset_id, fragment_id)) FILTER (WHERE {path} IS NOT NULL) AS {name},"
    for name, path in UPSERT_ATTRIBUTES
) + """
    max(ts) AS last_updated
FROM profile_fragments
WHERE crm_id IS NOT NULL AND dataset_id IN (SELECT dataset_id FROM dataset_registry WHERE upsert_enabled)
GROUP BY crm_id
"""


def upsert_profiles(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the fragments of upsert-enabled datasets into a stored profile table, batch by batch.

    Each version of the table stands in a folder of its own beside the ids of the batches it holds, which
    are written last and so complete it. A run merges the batches that the newest complete version
    lacks, also ones older than those applied; the merge doesn't depend on batch order or
    repeats, so they are merged in one pass. A stopped run leaves the version before it in force.
    """
    t = Tables(spark, base_dir)
    state_dir = state_dir or new_run_dir(spark, "upsert_profiles")
    enabled = t.dataset_registry.filter("upsert_enabled").select("dataset_id")
    frags = t.profile_fragments.join(enabled, "dataset_id", "left_semi").filter(F.col("crm_id").isNotNull())
    versions = sorted(v for v in list_dir(spark, state_dir) if v.startswith("version-") and path_exists(spark, f"{state_dir}/{v}/batches/_SUCCESS"))
    stored, number = None, 0
    if versions:
        stored, number = spark.read.parquet(f"{state_dir}/{versions[-1]}/profiles"), int(versions[-1].split("-")[1]) + 1
        applied = spark.read.parquet(f"{state_dir}/{versions[-1]}/batches")
        new = frags.select("batch_id").distinct().join(applied, F.col("batch_id").eqNullSafe(F.col("applied_id")), "left_anti")
        frags = frags.join(new.select(F.col("batch_id").alias("_new")), F.col("batch_id").eqNullSafe(F.col("_new")), "left_semi")
    if stored is None or frags.limit(1).count():
        version = f"{state_dir}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
        stored = write_and_read(spark, prof.upsert(stored, frags, UPSERT_ATTRIBUTES), f"{version}/profiles", key="crm_id")
        batches = frags.select(F.col("batch_id").alias("applied_id")).distinct()
        (batches.unionByName(applied) if versions else batches).write.parquet(f"{version}/batches")
    return prof.upsert_values(stored, UPSERT_ATTRIBUTES)


IDENTITY_MAP_BUILD_SQL = """
WITH e AS (SELECT crm_id, ts, fragment_id, unnest(identities) AS e FROM profile_fragments WHERE crm_id IS NOT NULL)
SELECT crm_id, e.namespace AS namespace, list_sort(list_distinct(list(e.id))) AS ids,
       arg_max(e.id, (ts, fragment_id)) FILTER (WHERE e.is_primary) AS primary_id
FROM e GROUP BY crm_id, e.namespace
"""


def identity_map_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and namespace: sorted distinct ids and the newest primary id."""
    return prof.identity_map(Tables(spark, base_dir).profile_fragments)


GROUP_MODE_SQL = """
WITH c AS (SELECT crm_id, home.country_code AS v, count(*) AS n FROM profile_fragments
           WHERE crm_id IS NOT NULL AND home.country_code IS NOT NULL GROUP BY ALL)
SELECT crm_id, v AS country_mode FROM (
  SELECT crm_id, v, row_number() OVER (PARTITION BY crm_id ORDER BY n DESC, v) AS rn FROM c) WHERE rn = 1
"""


def group_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent home.country_code per customer, ties to the smallest text."""
    f = Tables(spark, base_dir).profile_fragments
    counts = (
        f.filter(F.col("crm_id").isNotNull() & F.col("home.country_code").isNotNull())
        .groupBy("crm_id", F.col("home.country_code").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # largest count, then smallest text: order by (n, reversed text) via min_by on (-n, v)
    return counts.groupBy("crm_id").agg(F.min_by("v", F.struct((-F.col("n")).alias("nn"), F.col("v"))).alias("country_mode"))


PROFILES_BY_DATASET_SQL = """
SELECT dataset_id, count(DISTINCT crm_id) AS profiles, count(*) AS fragments FROM profile_fragments GROUP BY dataset_id
"""


def profiles_by_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Tables(spark, base_dir).profile_fragments
    return f.groupBy("dataset_id").agg(F.count_distinct("crm_id").alias("profiles"), F.count(F.lit(1)).alias("fragments"))


PROFILES_BY_NAMESPACE_SQL = """
WITH e AS (SELECT crm_id, unnest(identities) AS e FROM profile_fragments WHERE crm_id IS NOT NULL)
SELECT e.namespace AS namespace, count(DISTINCT crm_id) AS profiles, count(DISTINCT e.id) AS identities FROM e GROUP BY 1
"""


def profiles_by_namespace(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Tables(spark, base_dir).profile_fragments.filter(F.col("crm_id").isNotNull())
    e = f.select("crm_id", F.explode("identities").alias("e"))
    return e.groupBy(F.col("e.namespace").alias("namespace")).agg(
        F.count_distinct("crm_id").alias("profiles"), F.count_distinct("e.id").alias("identities")
    )


DATASET_OVERLAP_SQL = """
WITH c AS (SELECT crm_id, array_to_string(list_sort(list_distinct(list(dataset_id))), ',') AS combo
           FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id)
SELECT combo, count(*) AS profiles FROM c GROUP BY combo
"""


def dataset_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per exact combination of datasets (distinct pairs first, so hot customers shrink map-side)."""
    f = Tables(spark, base_dir).profile_fragments.filter(F.col("crm_id").isNotNull())
    pairs = f.select("crm_id", "dataset_id").distinct()
    combos = pairs.groupBy("crm_id").agg(F.array_join(F.array_sort(F.collect_list("dataset_id")), ",").alias("combo"))
    return combos.groupBy("combo").agg(F.count(F.lit(1)).alias("profiles"))


PROFILE_COUNT_SQL = "SELECT count(DISTINCT crm_id) AS profiles FROM profile_fragments"


def profile_count(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Tables(spark, base_dir).profile_fragments
    return f.agg(F.count_distinct("crm_id").alias("profiles"))


def approx_profile_count(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates (deterministic for the same input): profiles and devices."""
    t = Tables(spark, base_dir)
    p = t.profile_fragments.agg(F.approx_count_distinct("crm_id", rsd).alias("profiles"))
    d = t.experience_events.agg(F.approx_count_distinct("device_id", rsd).alias("devices"))
    return p.select(F.col("profiles").cast("bigint"), d.select(F.col("devices").cast("bigint")).scalar().alias("devices"))


DATASET_PREVIEW_SQL = "SELECT fragment_id, crm_id, dataset_id, batch_id, ts FROM profile_fragments ORDER BY fragment_id LIMIT 9"


def dataset_preview(spark: SparkSession, base_dir: str, n: int = 9) -> DataFrame:
    """The n (at most 9) fragments with the smallest fragment_id."""
    n = max(0, min(int(n), 9))
    f = Tables(spark, base_dir).profile_fragments
    return f.select("fragment_id", "crm_id", "dataset_id", "batch_id", "ts").orderBy("fragment_id").limit(n)


EXPLODE_IDENTITIES_SQL = """
SELECT fragment_id, CAST(g.pos - 1 AS INTEGER) AS pos, identities[g.pos].namespace AS namespace, identities[g.pos].id AS id,
       identities[g.pos].is_primary AS is_primary, identities[g.pos].auth_state AS auth_state
FROM profile_fragments, (SELECT unnest(range(1, 10000)) AS pos) g WHERE g.pos <= len(identities)
"""


def explode_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Tables(spark, base_dir).profile_fragments
    e = f.select("fragment_id", F.posexplode("identities").alias("pos", "e"))
    return e.select("fragment_id", F.col("pos").cast("int"), "e.namespace", "e.id", "e.is_primary", "e.auth_state")


LOOKUP_IDENTITY_SQL = """
SELECT fragment_id, crm_id, dataset_id, ts FROM profile_fragments
WHERE list_filter(identities, lambda x: x.namespace = 'CRMID')[1].id = '70000000001'
"""


def lookup_identity(spark: SparkSession, base_dir: str, namespace: str = "CRMID", ident: str = "70000000001",
                    fields: list[str] | None = None) -> DataFrame:
    """Fragments whose first identity entry of ``namespace`` has exactly ``ident``; no row cap."""
    f = Tables(spark, base_dir).profile_fragments
    fields = fields or ["fragment_id", "crm_id", "dataset_id", "ts"]
    return f.filter(first_id("identities", namespace) == F.lit(ident)).select(*fields)


SEARCH_TEXT_SQL = """
WITH m AS (SELECT fragment_id, crm_id FROM profile_fragments
           WHERE contains(lower(person.first_name), 'an') OR contains(lower(person.last_name), 'an')
              OR contains(lower(contact.email), 'an'))
SELECT fragment_id, crm_id, (SELECT count(*) FROM m) AS total FROM m ORDER BY fragment_id LIMIT 50 OFFSET 0
"""

_SEARCH_FIELDS = {"first_name": "person.first_name", "last_name": "person.last_name", "email": "contact.email"}


def search_text(spark: SparkSession, base_dir: str, query: str = "an", limit: int = 50, page: int = 0) -> DataFrame:
    """Keyword search over names and emails, one page ordered by fragment_id, with the total match count."""
    f = Tables(spark, base_dir).profile_fragments
    fields = list(_SEARCH_FIELDS.values())
    term = query
    if ":" in query:
        name, term = query.split(":", 1)
        fields = [_SEARCH_FIELDS.get(name, name)]
    term = term.lower()
    cond = None
    for p in fields:
        c = F.coalesce(F.lower(F.col(p)).contains(term), F.lit(False))
        cond = c if cond is None else cond | c
    matches = f.filter(cond).select("fragment_id", "crm_id")
    total = matches.select(F.count(F.lit(1))).scalar()
    return matches.orderBy("fragment_id").offset(page * limit).limit(limit).select("fragment_id", "crm_id", total.alias("total"))


def sample_profiles(spark: SparkSession, base_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    """n distinct customers chosen by a seeded hash of crm_id: reruns agree, other seeds differ."""
    n = max(1, min(int(n), 1000))
    f = Tables(spark, base_dir).profile_fragments
    ids = f.filter(F.col("crm_id").isNotNull()).select("crm_id").distinct()
    return ids.orderBy(F.xxhash64(F.lit(seed), "crm_id"), "crm_id").limit(n)


def _newest_of(f: DataFrame, dataset: str) -> DataFrame:
    side = f.filter((F.col("dataset_id") == dataset) & F.col("crm_id").isNotNull()).select(
        "crm_id", "ts", "fragment_id", "person", "contact", "loyalty", "identities"
    )
    return prof.latest_per_key(side, ["crm_id"], ["ts", "fragment_id"])


def deep_merge_fragments(spark: SparkSession, base_dir: str, left_dataset: str = "ds_crm_profiles",
                         right_dataset: str = "ds_loyalty_profiles") -> DataFrame:
    """Recursive merge of each customer's newest left and right fragments (right wins on non-null values)."""
    f = Tables(spark, base_dir).profile_fragments
    left = _newest_of(f, left_dataset).alias("l")
    right = _newest_of(f, right_dataset).alias("r")
    both = left.join(right, "crm_id")
    cols = []
    for name in ("person", "contact", "loyalty", "identities"):
        dtype = f.schema[name].dataType
        cols.append(paths.deep_merge(F.col(f"l.{name}"), F.col(f"r.{name}"), dtype).alias(name))
    return both.select("crm_id", *cols)


_FLAT_FIELDS = [
    ("person", ("first_name", "last_name", "birth_date", "gender")),
    ("contact", ("email", "phone")),
    ("home", ("city", "country_code", "postal_code")),
    ("loyalty", ("tier", "points", "joined")),
    ("consents", ("email_marketing", "data_sharing")),
]

FLATTEN_PROFILES_SQL = (
    "SELECT fragment_id, crm_id, dataset_id, batch_id, ts, "
    + ", ".join(f"{s}.{c} AS {s}_{c}" for s, cs in _FLAT_FIELDS for c in cs)
    + ", "
    + ", ".join(
        f"identities[{i + 1}].{c} AS identities_{i}_{c}" for i in range(3) for c in ("namespace", "id", "is_primary", "auth_state")
    )
    + " FROM profile_fragments"
)


def flatten_profiles(spark: SparkSession, base_dir: str, max_items: int = 3) -> DataFrame:
    """One flat row per fragment: leaves as ``a_b`` columns, identity entries as ``identities_I_field``."""
    return paths.flatten_row(Tables(spark, base_dir).profile_fragments, max_items=max_items, sep="_")


def profile_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON document of each fragment (dates as YYYY-MM-DD, timestamps ISO-8601)."""
    f = Tables(spark, base_dir).profile_fragments
    return f.select("fragment_id", F.to_json(F.struct(*[F.col(c) for c in f.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("doc"))


SELECT_PATHS_SQL = "SELECT crm_id, person.first_name AS first_name, contact.email AS email, home.country_code AS country_code FROM profile_fragments"


def select_paths(spark: SparkSession, base_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Keep the listed dot paths, each named by its last part."""
    fields = fields or ["crm_id", "person.first_name", "contact.email", "home.country_code"]
    f = Tables(spark, base_dir).profile_fragments
    return f.select(*[paths.resolve(f.schema, p)[0].alias(p.split(".")[-1]) for p in fields])


SET_PATH_SQL = """
SELECT fragment_id,
  struct_pack(email := contact.email, phone := contact.phone, email_normalized := lower(trim(contact.email))) AS contact,
  CASE WHEN contact.email IS NULL OR len(list_filter(identities, lambda x: x.namespace = 'Email' AND x.id = lower(trim(contact.email)))) > 0
       THEN identities
       ELSE list_append(identities, struct_pack(namespace := 'Email', id := lower(trim(contact.email)), is_primary := false, auth_state := 'authenticated'))
  END AS identities
FROM profile_fragments
"""


def set_path(spark: SparkSession, base_dir: str, override: bool = False) -> DataFrame:
    """Add contact.email_normalized and an Email identity entry for it (unless already present)."""
    f = Tables(spark, base_dir).profile_fragments
    norm = normalize_email("contact.email")
    out = paths.set_path(f, "contact.email_normalized", norm, override=override)
    entry = F.when(
        norm.isNotNull(),
        F.struct(F.lit("Email").alias("namespace"), norm.alias("id"), F.lit(False).alias("is_primary"),
                 F.lit("authenticated").alias("auth_state")),
    )
    def same(x, e):
        return (x["namespace"] == e["namespace"]) & (x["id"] == e["id"])

    out = out.withColumn("identities", paths.append_unique("identities", entry, same))
    return out.select("fragment_id", "contact", "identities")


DROP_PATH_SQL = """
SELECT fragment_id, struct_pack(first_name := person.first_name, last_name := person.last_name, gender := person.gender) AS person,
       list_filter(identities, lambda x: x.namespace IS DISTINCT FROM 'Phone') AS identities
FROM profile_fragments
"""


def drop_path(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove person.birth_date and every Phone entry of identities."""
    f = Tables(spark, base_dir).profile_fragments
    out = paths.drop_field(f, "person.birth_date")
    out = out.withColumn("identities", paths.drop_list_values("identities", lambda x: x["namespace"] == "Phone"))
    return out.select("fragment_id", "person", "identities")


CONSENT_REPORT_SQL = """
WITH m AS (SELECT crm_id,
             arg_max(consents.email_marketing, (ts, dataset_id, fragment_id)) FILTER (WHERE consents.email_marketing IS NOT NULL) AS email_marketing,
             arg_max(consents.data_sharing, (ts, dataset_id, fragment_id)) FILTER (WHERE consents.data_sharing IS NOT NULL) AS data_sharing
           FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id),
d AS (SELECT DISTINCT crm_id, dataset_id FROM profile_fragments WHERE crm_id IS NOT NULL),
c AS (SELECT crm_id, 'email_marketing' AS consent, email_marketing AS value FROM m
      UNION ALL SELECT crm_id, 'data_sharing', data_sharing FROM m)
SELECT d.dataset_id, c.consent, c.value, count(*) AS profiles FROM d JOIN c USING (crm_id) GROUP BY ALL
"""


def consent_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unified profiles per consent, consent value and contributing dataset.

    Consents are taken from the timestamp merge (newest non-null value per
    customer), so the report shows the consent each profile carries now; a
    profile counts once for every dataset holding one of its fragments. A null
    value means no fragment of the customer states that consent.
    """
    f = Tables(spark, base_dir).profile_fragments
    merged = prof.merge_timestamp(f, attributes=(("email_marketing", "consents.email_marketing"),
                                                 ("data_sharing", "consents.data_sharing")))
    consents = merged.select("crm_id", F.explode(F.array(
        F.struct(F.lit("email_marketing").alias("consent"), F.col("email_marketing").alias("value")),
        F.struct(F.lit("data_sharing").alias("consent"), F.col("data_sharing").alias("value")),
    )).alias("c")).select("crm_id", "c.consent", "c.value")
    sources = f.filter(F.col("crm_id").isNotNull()).select("crm_id", "dataset_id").distinct()
    return sources.join(consents, "crm_id").groupBy("dataset_id", "consent", "value").agg(
        F.count(F.lit(1)).alias("profiles"))


def _profile_changes_sql() -> str:
    cut = "TIMESTAMPTZ '2025-06-01 00:00:00+00'"
    end = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
    aggs = ",\n".join(
        f"  CAST(arg_max({path}, (ts, dataset_id, fragment_id)) FILTER (WHERE {path} IS NOT NULL AND ts < {cut}) AS VARCHAR) AS b_{name},\n"
        f"  CAST(arg_max({path}, (ts, dataset_id, fragment_id)) FILTER (WHERE {path} IS NOT NULL AND ts < {end}) AS VARCHAR) AS a_{name}"
        for name, path in prof.PROFILE_ATTRIBUTES
    )
    unpivot = "\nUNION ALL ".join(
        f"SELECT crm_id, '{name}' AS attribute, b_{name} AS before, a_{name} AS after FROM m" for name, _ in prof.PROFILE_ATTRIBUTES
    )
    return (f"WITH m AS (SELECT crm_id,\n{aggs}\nFROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id),\n"
            f"u AS ({unpivot})\nSELECT crm_id, attribute, before, after FROM u WHERE before IS DISTINCT FROM after")


PROFILE_CHANGES_SQL = _profile_changes_sql()


def profile_changes(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days_back: int = 30) -> DataFrame:
    """Merged profile attributes that changed over ``days_back`` days before ``as_of``, for profile audit.

    One row per (crm_id, attribute) whose timestamp-merged value from fragments
    before ``as_of - days_back`` differs from the value from fragments before
    ``as_of`` (values as text; null before means the attribute is new). Both
    snapshots come from one aggregate over the fragments, so the table is read
    and shuffled once.
    """
    f = Tables(spark, base_dir).profile_fragments.filter(F.col("crm_id").isNotNull())
    end = F.lit(as_of).cast("timestamp")
    cut = end - F.make_interval(days=F.lit(days_back))
    order = F.struct("ts", "dataset_id", "fragment_id")
    aggs = []
    for name, path in prof.PROFILE_ATTRIBUTES:
        value = paths.resolve(f.schema, path)[0].cast("string")
        aggs.append(prof.newest_non_null(F.when(F.col("ts") < cut, value), order).alias(f"b_{name}"))
        aggs.append(prof.newest_non_null(F.when(F.col("ts") < end, value), order).alias(f"a_{name}"))
    snapshots = f.groupBy("crm_id").agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(f"b_{name}").alias("before"),
                               F.col(f"a_{name}").alias("after")) for name, _ in prof.PROFILE_ATTRIBUTES])
    return snapshots.select("crm_id", F.explode(pairs).alias("c")).select("crm_id", "c.*").filter(
        ~F.col("before").eqNullSafe(F.col("after")))


ASSIGN_LIST_ITEMS_SQL = """
WITH a AS (SELECT fragment_id, dataset_id, CASE WHEN coalesce(len(identities), 0) = 0
    THEN [struct_pack(namespace := NULL::VARCHAR, id := NULL::VARCHAR, is_primary := NULL::BOOLEAN, auth_state := 'authenticated')]
    ELSE list_transform(range(1, len(identities) + 1), lambda i: CASE WHEN i = 1
      THEN struct_pack(namespace := identities[1].namespace, id := identities[1].id, is_primary := identities[1].is_primary, auth_state := 'authenticated')
      ELSE identities[i] END) END AS ids FROM profile_fragments),
b AS (SELECT *, struct_pack(namespace := 'Source', id := dataset_id, is_primary := false, auth_state := NULL::VARCHAR) AS src FROM a)
SELECT fragment_id, CASE WHEN len(ids) > 9 THEN list_transform(range(1, len(ids) + 1), lambda i: CASE WHEN i = 10 THEN src ELSE ids[i] END)
                         ELSE list_append(ids, src) END AS identities FROM b
"""


def assign_list_items(spark: SparkSession, base_dir: str, assignments: list[tuple[str, Column | dict[str, Column]]] | None = None) -> DataFrame:
    """Identity lists of all fragments after assignments to list positions, applied in order.

    By default the first entry is marked as authenticated, and the fragment's dataset is added as an entry of its own.
    """
    f = Tables(spark, base_dir).profile_fragments
    source = paths.record(namespace=F.lit("Source"), id=F.col("dataset_id"), is_primary=F.lit(False))
    for path, value in assignments or [("identities.[0].auth_state", F.lit("authenticated")), ("identities.[9]", source)]:
        f = paths.assign_path(f, path, value)
    return f.select("fragment_id", "identities")


SWITCH_PRIMARY_IDENTITY_SQL = """
WITH c AS (SELECT fragment_id, identities, contact.email AS email,
  CAST(len(list_filter(identities, lambda x: coalesce(x.id = contact.email, false))) AS INTEGER) AS chosen FROM profile_fragments)
SELECT fragment_id, CASE WHEN chosen = 0 THEN identities ELSE list_transform(identities, lambda x: struct_pack(namespace := x.namespace, id := x.id,
   is_primary := coalesce(x.id = email, false), auth_state := x.auth_state)) END AS identities, chosen FROM c
"""


def switch_primary_identity(spark: SparkSession, base_dir: str, namespace: str | None = None, identity: str | Column | None = None) -> DataFrame:
    """Move each fragment's primary flag to the identity chosen by id, by namespace (its first entry), or by both.

    ``identity`` is a text or a column; without either argument it is the fragment's email. Lists without a chosen
    entry stay as they are.
    """
    if namespace is None and identity is None:
        identity = F.col("contact.email")
    f = Tables(spark, base_dir).profile_fragments
    if identity is None:
        first = F.array_position(F.transform("identities", lambda x: x["namespace"]), namespace)
        hits = F.transform("identities", lambda x, i: F.coalesce(i + 1 == first, F.lit(False)))
    else:
        ident = F.lit(identity) if isinstance(identity, str) else identity
        same = lambda x: (x["id"] == ident) & (F.lit(True) if namespace is None else x["namespace"] == namespace)
        hits = F.transform("identities", lambda x: F.coalesce(same(x), F.lit(False)))
    out = f.select("fragment_id", "identities", hits.alias("hits")).withColumn("chosen", F.size(F.filter("hits", lambda h: h)))
    moved = F.transform("identities", lambda x, i: x.withField("is_primary", F.get(F.col("hits"), i)))
    return out.select("fragment_id", F.when(F.col("chosen") > 0, moved).otherwise(F.col("identities")).alias("identities"), "chosen")


_SNAPSHOT_ATTRIBUTES = (("first_name", "person.first_name"), ("last_name", "person.last_name"), ("email", "contact.email"),
                        ("country_code", "home.country_code"), ("loyalty_tier", "loyalty.tier"))
PROFILE_SNAPSHOTS_SQL = "WITH RECURSIVE " + CLUSTERS_CTE + """,
x AS (SELECT p.policy_id, p.name AS policy_name, f.*,
    CASE WHEN p.identity_graph = 'pdg' THEN coalesce(cl.cluster_id, 'CRMID:' || crm_id) ELSE 'CRMID:' || crm_id END AS person_id,
    CASE WHEN p.merge_type = 'dataSetPrecedence' THEN -coalesce(nullif(list_position(p.dataset_order, f.dataset_id), 0), 1000000) ELSE 0 END AS r
  FROM profile_fragments f CROSS JOIN merge_policies p LEFT JOIN cl ON cl.node = 'CRMID:' || f.crm_id WHERE crm_id IS NOT NULL)
SELECT policy_id, any_value(policy_name) AS policy_name, person_id,
""" + "".join(f"arg_max({path}, (r, ts, dataset_id, fragment_id)) FILTER (WHERE {path} IS NOT NULL) AS {name},\n" for name, path in _SNAPSHOT_ATTRIBUTES) + """
  count(DISTINCT crm_id) AS customers, count(*) AS fragments FROM x GROUP BY policy_id, person_id
"""


def profile_snapshots(spark: SparkSession, base_dir: str, state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Unified profiles under every merge policy at once, one stored dataset per policy.

    The fragments are read once: every customer gets each policy's best value per attribute, and only these
    rows are then brought together by policy, for policies over the identity graph also by cluster.
    """
    t = Tables(spark, base_dir)
    fragments = t.profile_fragments.filter(F.col("crm_id").isNotNull())
    aggs, rows = [F.count("*").alias("fragments")], []
    for n, p in enumerate(t.merge_policies.orderBy("policy_id").collect()):  # policies are configuration
        listed = {d: i for i, d in reversed(list(enumerate(p.dataset_order)))} if p.merge_type == "dataSetPrecedence" else {}
        rank = F.lit(-len(p.dataset_order))
        for dataset, place in listed.items():
            rank = F.when(F.col("dataset_id") == dataset, -place).otherwise(rank)
        order = F.struct(rank.alias("r"), "ts", "dataset_id", "fragment_id")
        for name, path in _SNAPSHOT_ATTRIBUTES:
            value = F.col(path)
            aggs.append(F.max(F.when(value.isNotNull(), F.struct(order.alias("o"), value.alias("v")))).alias(f"{name}_{n}"))
        rows.append(F.struct(F.lit(p.policy_id).alias("policy_id"), F.lit(p.name).alias("policy_name"), F.lit(p.identity_graph == "pdg").alias("stitched"),
                             *[F.col(f"{name}_{n}").alias(name) for name, _ in _SNAPSHOT_ATTRIBUTES]))
    path = out_dir or new_run_dir(spark, "profile_snapshots")
    if not rows:
        return spark.createDataFrame([], "policy_id string, policy_name string, person_id string, first_name string, last_name string, email string, "
                                         "country_code string, loyalty_tier string, customers bigint, fragments bigint")
    customer = F.concat(F.lit("CRMID:"), F.col("crm_id"))
    each = fragments.groupBy("crm_id").agg(*aggs).select(customer.alias("node"), "fragments", F.explode(F.array(*rows)).alias("p")).select("node", "fragments", "p.*")
    clusters = stitched_clusters(spark, base_dir, state_dir)
    people = each.join(clusters, "node", "left").withColumn("person_id", F.when(F.col("stitched"), F.coalesce("cluster_id", "node")).otherwise(F.col("node")))
    out = people.groupBy("policy_id", "policy_name", "person_id").agg(
        *[F.max(name)["v"].alias(name) for name, _ in _SNAPSHOT_ATTRIBUTES], F.count("*").alias("customers"), F.sum("fragments").alias("fragments"))
    write_keyed(out, path, partition_by=["policy_id"])
    return spark.read.schema(out.schema).parquet(path).select(out.columns)  # folder names stay text


EXPORT_PROFILE_EVENTS_SQL = """
WITH p AS (SELECT crm_id, arg_max(contact.email, (ts, dataset_id, fragment_id)) FILTER (WHERE contact.email IS NOT NULL) AS email,
    arg_max(home.country_code, (ts, dataset_id, fragment_id)) FILTER (WHERE home.country_code IS NOT NULL) AS country_code,
    arg_max(loyalty.tier, (ts, dataset_id, fragment_id)) FILTER (WHERE loyalty.tier IS NOT NULL) AS loyalty_tier
  FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id),
e AS (SELECT i.id AS crm_id, event_id, ts, event_type, received_at FROM (SELECT *, unnest(identities) AS i FROM experience_events)
      WHERE i.namespace = 'CRMID' AND received_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'),
o AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY crm_id, event_id ORDER BY received_at, ts, event_type NULLS LAST) = 1),
l AS (SELECT crm_id, list(struct_pack(event_id := event_id, ts := ts, event_type := event_type) ORDER BY ts, event_id) AS events, count(*) AS n FROM o GROUP BY crm_id)
SELECT crm_id, email, country_code, loyalty_tier, coalesce(events, []) AS events, coalesce(n, 0) AS event_count FROM p LEFT JOIN l USING (crm_id)
"""


def export_profile_events(spark: SparkSession, base_dir: str, events_after: str = "2025-06-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Each customer's profile with the events received since a time, as one nested document; stored.

    Repeated deliveries are reduced to the earliest before the lists are built, so a list holds each event once,
    and only three short fields of it.
    """
    t = Tables(spark, base_dir)
    profile = prof.merge_timestamp(t.profile_fragments, attributes=(("email", "contact.email"), ("country_code", "home.country_code"), ("loyalty_tier", "loyalty.tier")))
    known = F.filter("identities", lambda x: x["namespace"] == "CRMID")
    events = t.experience_events.filter(F.col("received_at") >= F.lit(events_after).cast("timestamp")).select(
        F.explode(F.array_distinct(F.transform(known, lambda x: x["id"]))).alias("crm_id"), "event_id",
        F.struct("received_at", "ts", F.col("event_type").isNull().alias("unknown"), "event_type").alias("row"))
    once = events.groupBy("crm_id", "event_id").agg(F.min("row").alias("row"))
    entry = F.struct(F.col("row.ts").alias("ts"), "event_id", F.col("row.event_type").alias("event_type"))
    lists = once.groupBy("crm_id").agg(F.array_sort(F.collect_list(entry)).alias("found"))
    found = F.transform(F.coalesce("found", F.array()), lambda x: F.struct(x["event_id"].alias("event_id"), x["ts"].alias("ts"), x["event_type"].alias("event_type")))
    out = profile.join(lists, "crm_id", "left").select("crm_id", "email", "country_code", "loyalty_tier", found.alias("events"))
    return write_and_read(spark, out.withColumn("event_count", F.size("events").cast("long")), out_dir or new_run_dir(spark, "profile_documents"))
