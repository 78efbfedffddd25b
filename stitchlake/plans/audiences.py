"""Audience jobs: batch evaluation, membership transitions, populations, activation and exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.functions.identity import normalize_email
from stitchlake.operators import audiences as aud
from stitchlake.operators import graph
from stitchlake.operators.profiles import merge_timestamp
from stitchlake.plans.common import DEFAULT_AS_OF
from stitchlake.session import new_run_dir
from stitchlake.sources.storage import list_dir, path_exists, write_and_read, write_keyed
from stitchlake.sources.tables import Tables

_CONDITION_PATHS = ("loyalty.tier", "consents.email_marketing", "home.country_code", "loyalty.points")


def evaluation_sql(as_of: str = DEFAULT_AS_OF, prefix: str = "", fragments: str = "profile_fragments") -> str:
    """Reference SQL of batch evaluation (references one level deep), as CTEs ending in ``<prefix>members``."""
    attrs = ",\n    ".join(
        f"CAST(arg_max({p}, (ts, dataset_id, fragment_id)) FILTER (WHERE {p} IS NOT NULL) AS VARCHAR) AS \"{p}\""
        for p in _CONDITION_PATHS
    )
    t = f"TIMESTAMPTZ '{as_of}+00'"
    x = prefix
    return f"""
{x}prof AS (SELECT crm_id,
    {attrs}
  FROM {fragments} WHERE crm_id IS NOT NULL GROUP BY crm_id),
{x}attrs AS (UNPIVOT {x}prof ON COLUMNS(* EXCLUDE crm_id) INTO NAME path VALUE value),
{x}defs AS (SELECT * FROM audience_definitions),
{x}conds AS (SELECT audience_id, unnest(conditions) AS c FROM {x}defs),
{x}incs AS (SELECT audience_id, unnest(include_audiences) AS ref FROM {x}defs),
{x}excs AS (SELECT audience_id, unnest(exclude_audiences) AS ref FROM {x}defs),
{x}ev AS (SELECT DISTINCT e.id AS crm_id, event_id, event_type, ts FROM (
         SELECT event_id, event_type, ts, unnest(list_filter(identities, lambda x: x.namespace = 'CRMID')) AS e FROM experience_events)),
{x}cust AS (SELECT crm_id FROM {x}prof),
{x}cnt AS (SELECT d.audience_id, cu.crm_id, count(DISTINCT ev.event_id) AS n
        FROM {x}defs d CROSS JOIN {x}cust cu
        LEFT JOIN {x}ev ev ON ev.crm_id = cu.crm_id AND ev.event_type = d.event_type
             AND ev.ts >= {t} - to_days(CAST(d.lookback_days AS INTEGER)) AND ev.ts < {t}
        WHERE d.event_type IS NOT NULL GROUP BY ALL),
{x}base AS (
  SELECT d.audience_id, cu.crm_id FROM {x}defs d CROSS JOIN {x}cust cu
  WHERE NOT EXISTS (
      SELECT 1 FROM {x}conds k LEFT JOIN {x}attrs a ON a.crm_id = cu.crm_id AND a.path = k.c.path
      WHERE k.audience_id = d.audience_id AND NOT coalesce(CASE k.c.op
          WHEN '=' THEN a.value = k.c.value
          WHEN 'in' THEN list_contains(string_split(k.c.value, ','), a.value)
          WHEN '>=' THEN TRY_CAST(a.value AS DOUBLE) >= TRY_CAST(k.c.value AS DOUBLE) END, false))
    AND (d.event_type IS NULL OR EXISTS (
      SELECT 1 FROM {x}cnt cnt WHERE cnt.audience_id = d.audience_id AND cnt.crm_id = cu.crm_id
        AND CASE WHEN d.min_events = 0 THEN cnt.n = 0 ELSE cnt.n >= d.min_events END))),
{x}members AS (
  SELECT b.audience_id, b.crm_id FROM {x}base b JOIN {x}defs d USING (audience_id)
  WHERE d.status = 'active'
    AND NOT EXISTS (SELECT 1 FROM {x}incs i WHERE i.audience_id = b.audience_id
                    AND NOT EXISTS (SELECT 1 FROM {x}base b2 WHERE b2.audience_id = i.ref AND b2.crm_id = b.crm_id))
    AND NOT EXISTS (SELECT 1 FROM {x}excs x JOIN {x}base b3 ON b3.audience_id = x.ref AND b3.crm_id = b.crm_id
                    WHERE x.audience_id = b.audience_id))
"""


def _members(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, chosen: list[str] | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    defs = aud.load_audiences(t.audience_definitions)
    return aud.evaluate(t.profile_fragments, t.experience_events, defs, as_of, chosen)


EVALUATE_AUDIENCES_SQL = "WITH " + evaluation_sql() + "SELECT audience_id, crm_id, 'realized' AS status FROM members"


def evaluate_audiences(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Realized members of every active audience at ``as_of``; one pass, stored by audience."""
    members = _members(spark, base_dir, as_of)
    return write_and_read(spark, members, out_dir or new_run_dir(spark, "audience_membership"), key="crm_id")


SEGMENT_COUNTS_SQL = "WITH " + evaluation_sql() + """
SELECT d.audience_id, count(m.crm_id) AS members FROM audience_definitions d LEFT JOIN members m USING (audience_id)
WHERE d.status = 'active' GROUP BY d.audience_id
"""


def segment_counts(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Population of each active audience, zero included."""
    t = Tables(spark, base_dir)
    active = t.audience_definitions.filter(F.col("status") == "active").select("audience_id")
    counts = _members(spark, base_dir, as_of).groupBy("audience_id").agg(F.count_distinct("crm_id").alias("members"))
    return active.join(counts, "audience_id", "left").select("audience_id", F.coalesce("members", F.lit(0)).alias("members"))


SEGMENT_POPULATION_SQL = "WITH " + evaluation_sql() + """,
ids AS (SELECT DISTINCT crm_id, e.namespace AS namespace, e.id AS id FROM (
          SELECT crm_id, unnest(identities) AS e FROM profile_fragments WHERE crm_id IS NOT NULL))
SELECT m.audience_id, m.crm_id, i.namespace, i.id FROM members m JOIN ids i USING (crm_id)
"""


def segment_population(spark: SparkSession, base_dir: str, audiences: list[str] | None = None,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every distinct identity of the realized members of the chosen audiences; no row cap."""
    t = Tables(spark, base_dir)
    members = _members(spark, base_dir, as_of, audiences)
    ids = (
        t.profile_fragments.filter(F.col("crm_id").isNotNull())
        .select("crm_id", F.explode("identities").alias("e"))
        .select("crm_id", F.col("e.namespace").alias("namespace"), F.col("e.id").alias("id"))
        .distinct()
    )
    return members.select("audience_id", "crm_id").join(ids, "crm_id").select("audience_id", "crm_id", "namespace", "id")


UPDATE_MEMBERSHIP_SQL = (
    "WITH " + evaluation_sql("2025-06-01 00:00:00", "p_") + ", " + evaluation_sql(DEFAULT_AS_OF) + """,
bth AS (SELECT coalesce(n.audience_id, p.audience_id) AS audience_id, coalesce(n.crm_id, p.crm_id) AS crm_id,
                n.crm_id IS NOT NULL AS is_now, p.crm_id IS NOT NULL AS was
         FROM members n FULL JOIN p_members p ON n.audience_id = p.audience_id AND n.crm_id = p.crm_id)
SELECT b.audience_id, b.crm_id, CASE WHEN is_now THEN 'realized' ELSE 'exited' END AS status,
       CASE WHEN NOT was THEN 'entered' WHEN NOT is_now THEN 'exited' ELSE 'stayed' END AS change
FROM bth b JOIN audience_definitions d USING (audience_id)
WHERE NOT (NOT is_now AND d.ttl_days IS NOT NULL AND 30 > d.ttl_days)
"""
)


def update_membership(spark: SparkSession, base_dir: str, as_of_prev: str = "2025-06-01 00:00:00",
                      as_of_now: str = DEFAULT_AS_OF, table_dir: str | None = None) -> DataFrame:
    """Transitions between two evaluations, merged into the stored membership table.

    Every merge writes a new version of the table beside those before it; a stopped one leaves the
    newest complete version in force (``stored_membership``). Transitions replace the stored rows of
    their member. Other stored rows stay if they tell of an exit, until the audience's ttl has passed since; a stored
    member that was in the audience at neither time has left it, and the exit has expired.
    """
    t = Tables(spark, base_dir)
    defs = aud.load_audiences(t.audience_definitions)
    prev = aud.evaluate(t.profile_fragments, t.experience_events, defs, as_of_prev)
    now = aud.evaluate(t.profile_fragments, t.experience_events, defs, as_of_now)
    days = (aud.as_timestamp(as_of_now) - aud.as_timestamp(as_of_prev)) / dt.timedelta(days=1)
    changes = aud.transitions(prev, now, defs, days)
    table_dir = table_dir or new_run_dir(spark, "membership")
    versions = _membership_versions(spark, table_dir)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 0
    at = F.lit(as_of_now).cast("timestamp")
    table = changes.withColumn("version", F.lit(number)).withColumn("exited_at", F.when(F.col("status") == "exited", at))
    if versions:
        exits = spark.read.parquet(f"{table_dir}/{versions[-1]}").filter("status = 'exited'")
        for a in defs:
            if a.ttl_days is not None:
                exits = exits.filter((F.col("audience_id") != a.audience_id) | (F.col("exited_at") + F.make_interval(days=F.lit(a.ttl_days)) >= at))
        table = table.unionByName(exits.join(changes, ["audience_id", "crm_id"], "left_anti"))
    table = write_and_read(spark, table, f"{table_dir}/version-{number:08d}-{uuid.uuid4().hex[:8]}", key="crm_id")
    return table.filter(F.col("version") == number).drop("version", "exited_at")


def _membership_versions(spark: SparkSession, table_dir: str) -> list[str]:
    return sorted(v for v in list_dir(spark, table_dir) if v.startswith("version-") and path_exists(spark, f"{table_dir}/{v}/_SUCCESS"))


def stored_membership(spark: SparkSession, table_dir: str) -> DataFrame:
    """The membership table as of its last merge: audience_id, crm_id, status, the last change, and when an exit was found."""
    return spark.read.parquet(f"{table_dir}/{_membership_versions(spark, table_dir)[-1]}").drop("version")


def audience_estimate(spark: SparkSession, base_dir: str, audience_id: str = "aud_newsletter", fraction: float = 0.1,
                      salt: str = "s1", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members found in a deterministic customer sample, scaled up, with a 95% normal bound."""
    t = Tables(spark, base_dir)
    defs = aud.load_audiences(t.audience_definitions)
    threshold = int(round(fraction * 10000))
    frags = t.profile_fragments.filter(aud.stable_bucket(F.col("crm_id"), salt) < threshold)
    sampled_crm = F.exists("identities", lambda x: (x["namespace"] == "CRMID") & (aud.stable_bucket(x["id"], salt) < threshold))
    events = t.experience_events.filter(sampled_crm)
    members = aud.evaluate(frags, events, defs, as_of, [audience_id])
    n = members.agg(F.count(F.lit(1)).alias("sampled"))
    f = float(fraction)
    return n.select(
        F.lit(audience_id).alias("audience_id"),
        F.col("sampled").cast("bigint"),
        (F.col("sampled") / F.lit(f)).alias("estimate"),
        (F.lit(1.96) * F.sqrt(F.col("sampled") * F.lit(1 - f)) / F.lit(f)).alias("bound"),
    )


AUDIENCE_FIELDS_SQL = """
SELECT DISTINCT audience_id, path FROM (
  SELECT audience_id, unnest(conditions).path AS path FROM audience_definitions
  UNION ALL SELECT audience_id, 'event_type' FROM audience_definitions WHERE event_type IS NOT NULL
  UNION ALL SELECT audience_id, 'ts' FROM audience_definitions WHERE event_type IS NOT NULL)
"""


def audience_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile and event paths each definition depends on."""
    d = Tables(spark, base_dir).audience_definitions
    paths = F.array_union(
        F.transform("conditions", lambda c: c["path"]),
        F.when(F.col("event_type").isNotNull(), F.array(F.lit("event_type"), F.lit("ts"))).otherwise(F.array().cast("array<string>")),
    )
    return d.select("audience_id", F.explode(F.array_distinct(paths)).alias("path"))


def _audience_edges(d: DataFrame) -> DataFrame:
    return d.select("audience_id", F.explode(F.concat("include_audiences", "exclude_audiences")).alias("ref")).select(
        F.col("audience_id").alias("src"), F.col("ref").alias("dst")
    )


AUDIENCE_DEPENDENCIES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT audience_id AS src, unnest(list_concat(include_audiences, exclude_audiences)) AS dst
                     FROM audience_definitions),
walk(root, node, depth) AS (
  SELECT src, dst, 1 FROM e
  UNION ALL SELECT w.root, e.dst, w.depth + 1 FROM walk w JOIN e ON e.src = w.node WHERE w.depth < 20)
SELECT root AS audience_id, node AS depends_on, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL
"""


def audience_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audiences reachable through include/exclude references, with shortest depth."""
    d = Tables(spark, base_dir).audience_definitions
    roots = d.select(F.col("audience_id").alias("root"))
    reach = graph.reachable(_audience_edges(d), roots)
    return reach.select(F.col("root").alias("audience_id"), F.col("node").alias("depends_on"), F.col("depth").cast("int"))


def artifact_dependencies(spark: SparkSession, base_dir: str, roots: list[str] | None = None) -> DataFrame:
    """Artifacts depending on each root (flows, audiences, datasets) and those the root needs."""
    t = Tables(spark, base_dir)
    roots = roots or ["ds_crm_profiles", "sch_profile", "aud_vip"]
    ds = t.dataset_registry.select(F.col("dataset_id").alias("src"), F.col("schema_id").alias("dst"))
    fl = t.dataflows.select(
        F.col("flow_id").alias("src"),
        F.explode(F.array_compact(F.concat(F.array("source_dataset_id", "target_dataset_id"), F.col("audiences")))).alias("dst"),
    )
    au = _audience_edges(t.audience_definitions)
    edges = ds.unionByName(fl).unionByName(au).filter(F.col("dst").isNotNull())
    r = spark.createDataFrame([(x,) for x in roots], "root string")
    needed = graph.reachable(edges, r, 50).select("root", F.col("node").alias("artifact"), F.lit("needed_by_root").alias("direction"))
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    depends = graph.reachable(reverse, r, 50).select("root", F.col("node").alias("artifact"), F.lit("depends_on_root").alias("direction"))
    return depends.unionByName(needed)


ARTIFACT_DEPENDENCIES_SQL = """
WITH RECURSIVE e AS (
  SELECT dataset_id AS src, schema_id AS dst FROM dataset_registry
  UNION ALL SELECT flow_id, source_dataset_id FROM dataflows WHERE source_dataset_id IS NOT NULL
  UNION ALL SELECT flow_id, target_dataset_id FROM dataflows WHERE target_dataset_id IS NOT NULL
  UNION ALL SELECT flow_id, unnest(audiences) FROM dataflows
  UNION ALL SELECT audience_id, unnest(list_concat(include_audiences, exclude_audiences)) FROM audience_definitions),
roots AS (SELECT unnest(['ds_crm_profiles', 'sch_profile', 'aud_vip']) AS root),
fwd(root, node, depth) AS (SELECT r.root, e.dst, 1 FROM roots r JOIN e ON e.src = r.root
  UNION ALL SELECT f.root, e.dst, f.depth + 1 FROM fwd f JOIN e ON e.src = f.node WHERE f.depth < 20),
bwd(root, node, depth) AS (SELECT r.root, e.src, 1 FROM roots r JOIN e ON e.dst = r.root
  UNION ALL SELECT b.root, e.src, b.depth + 1 FROM bwd b JOIN e ON e.dst = b.node WHERE b.depth < 20)
SELECT DISTINCT root, node AS artifact, 'needed_by_root' AS direction FROM fwd
UNION SELECT DISTINCT root, node, 'depends_on_root' FROM bwd
"""


COMPOSE_AUDIENCE_SQL = "WITH " + evaluation_sql() + """
SELECT DISTINCT crm_id FROM members WHERE audience_id IN ('aud_vip', 'aud_newsletter')
INTERSECT SELECT crm_id FROM members WHERE audience_id = 'aud_de_fr'
EXCEPT SELECT crm_id FROM members WHERE audience_id IN ('aud_lapsed')
"""


def compose_audience(spark: SparkSession, base_dir: str, include: list[str] | None = None, intersect: list[str] | None = None,
                     exclude: list[str] | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members of any include audience, in every intersect audience, in no exclude audience."""
    include = include if include is not None else ["aud_vip", "aud_newsletter"]
    intersect = intersect if intersect is not None else ["aud_de_fr"]
    exclude = exclude if exclude is not None else ["aud_lapsed"]
    members = _members(spark, base_dir, as_of, sorted(set(include) | set(intersect) | set(exclude)))
    return aud.compose(members, include, intersect, exclude)


def split_audience(spark: SparkSession, base_dir: str, audience_id: str = "aud_newsletter", weights: dict | None = None,
                   salt: str = "split-1", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stable random groups of one audience's members by percentage weights."""
    weights = weights or {"control": 50, "variant_a": 30, "variant_b": 20}
    members = _members(spark, base_dir, as_of, [audience_id])
    return aud.split(members, weights, salt)


REALTIME_AUDIENCES_SQL = """
SELECT audience_id, name, event_type, lookback_days FROM audience_definitions WHERE evaluation = 'streaming' AND status = 'active'
"""


def realtime_audiences(spark: SparkSession, base_dir: str) -> DataFrame:
    d = Tables(spark, base_dir).audience_definitions
    return d.filter((F.col("evaluation") == "streaming") & (F.col("status") == "active")).select(
        "audience_id", "name", "event_type", "lookback_days"
    )


AUDIENCE_USAGE_SQL = """
WITH f AS (SELECT flow_id, schedule_hours, unnest(audiences) AS audience_id FROM dataflows
           WHERE target_kind = 'destination' AND state = 'enabled'),
g AS (SELECT audience_id, list_sort(list_distinct(list(flow_id))) AS flows, max(flow_id) AS last_flow,
             arg_max({'v': schedule_hours}, flow_id).v AS schedule_hours FROM f GROUP BY audience_id)
SELECT d.audience_id, coalesce(len(g.flows), 0) > 0 AS activated, coalesce(g.flows, []) AS flows, g.last_flow, g.schedule_hours
FROM audience_definitions d LEFT JOIN g USING (audience_id)
"""


def audience_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether and through which enabled destination flows each audience is sent; last flow wins."""
    t = Tables(spark, base_dir)
    f = t.dataflows.filter((F.col("target_kind") == "destination") & (F.col("state") == "enabled")).select(
        "flow_id", "schedule_hours", F.explode("audiences").alias("audience_id")
    )
    g = f.groupBy("audience_id").agg(
        F.array_sort(F.collect_set("flow_id")).alias("flows"), F.max("flow_id").alias("last_flow"),
        F.max_by("schedule_hours", "flow_id").alias("schedule_hours"),
    )
    d = t.audience_definitions.select("audience_id")
    flows = F.coalesce(F.col("flows"), F.array().cast("array<string>"))
    return d.join(g, "audience_id", "left").select(
        "audience_id", (F.size(flows) > 0).alias("activated"), flows.alias("flows"), "last_flow", "schedule_hours"
    )


ACTIVATE_AUDIENCES_SQL = "WITH " + evaluation_sql() + """,
fl AS (SELECT DISTINCT flow_id, unnest(audiences) AS audience_id FROM dataflows WHERE target_kind = 'destination' AND state = 'enabled'),
em AS (SELECT crm_id, lower(trim(arg_max(contact.email, (ts, dataset_id, fragment_id)) FILTER (WHERE contact.email IS NOT NULL))) AS email
       FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id)
SELECT fl.flow_id, m.audience_id, m.crm_id,
       CASE WHEN em.email IS NOT NULL AND contains(em.email, '@') THEN sha256(em.email) END AS email_sha256
FROM fl JOIN members m USING (audience_id) LEFT JOIN em USING (crm_id)
"""


def _destination_content(t: Tables, fragments: DataFrame, as_of: str) -> DataFrame:
    """(flow_id, audience_id, crm_id, email_sha256) that the enabled destination flows hold at ``as_of``."""
    flows = t.dataflows.filter((F.col("target_kind") == "destination") & (F.col("state") == "enabled")).select(
        "flow_id", F.explode("audiences").alias("audience_id")
    ).distinct()
    chosen = sorted({r["audience_id"] for r in flows.collect()})  # a few audience ids from the flow configuration
    members = aud.evaluate(fragments, t.experience_events, aud.load_audiences(t.audience_definitions), as_of, chosen)
    email = merge_timestamp(fragments, attributes=(("email", "contact.email"),)).select(
        "crm_id", normalize_email("email").alias("email")
    )
    return flows.join(members, "audience_id").join(email, "crm_id", "left").select(
        "flow_id", "audience_id", "crm_id",
        F.when(F.col("email").contains("@"), F.sha2("email", 256)).alias("email_sha256"),
    )


def activate_audiences(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Destination payload per enabled destination flow: its audiences' members with hashed email, one folder per flow."""
    t = Tables(spark, base_dir)
    out = _destination_content(t, t.profile_fragments, as_of)
    path = out_dir or new_run_dir(spark, "activations")
    write_keyed(out, path, partition_by=["flow_id"])
    return spark.read.schema(out.schema).parquet(path).select("flow_id", "audience_id", "crm_id", "email_sha256")  # folder names stay text


def _content_sql(name: str, at: str) -> str:
    """CTEs ending in ``<name>``: what the destinations hold at a time, from the fragments before it."""
    before = f"(SELECT * FROM profile_fragments WHERE ts < TIMESTAMPTZ '{at}+00')"
    return evaluation_sql(at, f"{name}_", before) + f""",
{name}_em AS (SELECT crm_id, lower(trim(arg_max(contact.email, (ts, dataset_id, fragment_id)) FILTER (WHERE contact.email IS NOT NULL))) AS email
       FROM {before} WHERE crm_id IS NOT NULL GROUP BY crm_id),
{name} AS (SELECT fl.flow_id, m.audience_id, m.crm_id, CASE WHEN contains(em.email, '@') THEN sha256(em.email) END AS email_sha256
  FROM fl JOIN {name}_members m USING (audience_id) LEFT JOIN {name}_em em USING (crm_id))"""


DESTINATION_SYNC_SQL = """WITH
fl AS (SELECT DISTINCT flow_id, unnest(audiences) AS audience_id FROM dataflows WHERE target_kind = 'destination' AND state = 'enabled'),
""" + _content_sql("was", "2025-06-01 00:00:00") + "," + _content_sql("cur", DEFAULT_AS_OF) + """
SELECT flow_id, audience_id, crm_id, CASE WHEN w.k IS NULL THEN 'add' WHEN c.k IS NULL THEN 'remove' ELSE 'update' END AS action,
       CASE WHEN c.k IS NULL THEN w.email_sha256 ELSE c.email_sha256 END AS email_sha256
FROM (SELECT *, 1 AS k FROM was) w FULL JOIN (SELECT *, 1 AS k FROM cur) c USING (flow_id, audience_id, crm_id)
WHERE w.k IS NULL OR c.k IS NULL OR w.email_sha256 IS DISTINCT FROM c.email_sha256
"""
_SYNC_SCHEMA = "flow_id string, audience_id string, crm_id string, action string, email_sha256 string"


def _syncs(spark: SparkSession, sync_dir: str) -> list[str]:
    return sorted(n for n in list_dir(spark, sync_dir) if n.startswith("sync=") and path_exists(spark, f"{sync_dir}/{n}/_SUCCESS"))


def sent_content(spark: SparkSession, sync_dir: str) -> DataFrame:
    """(flow_id, audience_id, crm_id, email_sha256) that the destinations hold after all changes sent so far."""
    key = ["flow_id", "audience_id", "crm_id"]
    done = [f"{sync_dir}/{n}" for n in _syncs(spark, sync_dir)]
    if not done:
        return spark.createDataFrame([], "flow_id string, audience_id string, crm_id string, email_sha256 string")
    log = spark.read.schema(f"{_SYNC_SCHEMA}, sync string").option("basePath", sync_dir).parquet(*done)
    last = log.groupBy(*key).agg(F.max_by(F.struct("action", "email_sha256"), "sync").alias("last"))
    return last.filter("last.action <> 'remove'").select(*key, "last.email_sha256")


def send_changes(spark: SparkSession, content: DataFrame, sync_dir: str) -> DataFrame:
    """Bring the destinations to ``content``: the changes against what was sent before, one folder per flow.

    The changes are the only record of what a destination holds, and they count once they are complete. So a run that was stopped
    has sent nothing, and one that repeats a finished run finds nothing to send.
    """
    key = ["flow_id", "audience_id", "crm_id"]
    now = content.select(*key, F.struct("email_sha256").alias("now"))
    both = now.join(sent_content(spark, sync_dir).select(*key, F.struct("email_sha256").alias("sent")), key, "full")
    action = F.when(F.col("sent").isNull(), "add").when(F.col("now").isNull(), "remove").when(~F.col("now").eqNullSafe(F.col("sent")), "update")
    changes = both.select(*key, action.alias("action"), F.coalesce("now", "sent")["email_sha256"].alias("email_sha256")).filter("action IS NOT NULL")
    done = _syncs(spark, sync_dir)
    number = int(done[-1].split("=s")[1].split("-")[0]) + 1 if done else 0
    path = f"{sync_dir}/sync=s{number:08d}-{uuid.uuid4().hex[:8]}"
    write_keyed(changes, path, partition_by=["flow_id"])
    return spark.read.schema(_SYNC_SCHEMA).parquet(path).select(*key, "action", "email_sha256")


def destination_sync(spark: SparkSession, base_dir: str, previous: str | None = "2025-06-01 00:00:00", now: str = DEFAULT_AS_OF,
                     sync_dir: str | None = None) -> DataFrame:
    """What each destination is sent at ``now``: new members, those who left, and changed addresses.

    ``sync_dir`` records what was sent. While it is empty, the content of ``previous`` is sent in full first; without
    ``previous`` all content of ``now`` is new. A time's content comes from the fragments before it.
    """
    t = Tables(spark, base_dir)
    sync_dir = sync_dir or new_run_dir(spark, "destination_sync")
    content = lambda at: _destination_content(t, t.profile_fragments.filter(F.col("ts") < F.lit(at).cast("timestamp")), at)
    if previous is not None and not _syncs(spark, sync_dir):
        send_changes(spark, content(previous), sync_dir)
    return send_changes(spark, content(now), sync_dir)


EXPORT_PROFILES_SQL = "WITH " + evaluation_sql() + """,
p AS (SELECT crm_id,
        arg_max(contact.email, (ts, dataset_id, fragment_id)) FILTER (WHERE contact.email IS NOT NULL) AS email,
        arg_max(home.country_code, (ts, dataset_id, fragment_id)) FILTER (WHERE home.country_code IS NOT NULL) AS country_code,
        arg_max(loyalty.tier, (ts, dataset_id, fragment_id)) FILTER (WHERE loyalty.tier IS NOT NULL) AS loyalty_tier
      FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id)
SELECT m.audience_id, m.crm_id, p.email, p.country_code, p.loyalty_tier
FROM members m JOIN p USING (crm_id) WHERE m.audience_id IN ('aud_vip', 'aud_newsletter')
"""

_EXPORT_FIELDS = {"email": "contact.email", "country_code": "home.country_code", "loyalty_tier": "loyalty.tier",
                  "first_name": "person.first_name", "last_name": "person.last_name", "phone": "contact.phone"}


def export_profiles(spark: SparkSession, base_dir: str, audiences: list[str] | None = None, fields: list[str] | None = None,
                    as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Chosen merged-profile attributes of the members of chosen audiences, one folder per audience."""
    audiences = audiences or ["aud_vip", "aud_newsletter"]
    fields = fields or ["email", "country_code", "loyalty_tier"]
    t = Tables(spark, base_dir)
    members = _members(spark, base_dir, as_of, audiences).select("audience_id", "crm_id")
    profiles = merge_timestamp(t.profile_fragments, attributes=tuple((f, _EXPORT_FIELDS[f]) for f in fields))
    out = members.join(profiles.select("crm_id", *fields), "crm_id").select("audience_id", "crm_id", *fields)
    path = out_dir or new_run_dir(spark, "profile_exports")
    write_keyed(out, path, partition_by=["audience_id"])
    return spark.read.schema(out.schema).parquet(path).select("audience_id", "crm_id", *fields)  # folder names stay text


CAMPAIGN_SEND_LIST_SQL = "WITH " + evaluation_sql() + """,
fl AS (SELECT DISTINCT unnest(audiences) AS audience_id FROM dataflows WHERE flow_id = 'flw-audience-email'),
ad AS (SELECT crm_id, lower(trim(arg_max(contact.email, (ts, dataset_id, fragment_id)) FILTER (WHERE contact.email IS NOT NULL))) AS email,
         arg_max(consents.email_marketing, (ts, dataset_id, fragment_id)) FILTER (WHERE consents.email_marketing IS NOT NULL) AS consent
       FROM profile_fragments WHERE crm_id IS NOT NULL GROUP BY crm_id),
rq AS (SELECT kind, namespace, lower(trim(value)) AS v FROM consumer_requests WHERE kind IN ('suppress', 'allow')),
hit AS (SELECT DISTINCT rq.kind, ad.email FROM ad JOIN rq ON (rq.namespace = 'Email' AND rq.v = ad.email) OR (rq.namespace = 'Domain' AND rq.v = split_part(ad.email, '@', 2))),
d AS (SELECT m.audience_id, m.crm_id, ad.email, CASE
    WHEN ad.email IS NULL OR length(ad.email) - length(replace(ad.email, '@', '')) <> 1 OR contains(ad.email, ' ') THEN 'no_address'
    WHEN ad.consent IS DISTINCT FROM 'y' THEN 'no_consent'
    WHEN ad.email IN (SELECT email FROM hit WHERE kind = 'suppress') AND ad.email NOT IN (SELECT email FROM hit WHERE kind = 'allow') THEN 'suppressed' END AS why
  FROM fl JOIN members m USING (audience_id) LEFT JOIN ad USING (crm_id)),
w AS (SELECT *, min(crm_id) FILTER (WHERE why IS NULL) OVER (PARTITION BY audience_id, email) AS first_id FROM d)
SELECT audience_id, crm_id, coalesce(why, CASE WHEN crm_id = first_id THEN 'send' ELSE 'duplicate' END) AS decision,
       CASE WHEN why IS NULL AND crm_id = first_id THEN email END AS email FROM w
"""


def send_decisions(members: DataFrame, contacts: DataFrame, requests: DataFrame) -> DataFrame:
    """(audience_id, crm_id, decision, email) for members of audiences, by the first rule that holds.

    ``contacts(crm_id, email, consent)`` has normalised addresses; ``requests(kind, namespace, value)`` suppress or allow
    addresses and domains. Of members with one address who pass all other rules, only the smallest crm_id is sent to.
    """
    email = F.col("email")
    usable = email.isNotNull() & (F.size(F.split("email", "@", -1)) == 2) & ~email.contains(" ")
    listed = requests.groupBy("namespace", F.lower(F.trim("value")).alias("value")).agg(
        F.max(F.col("kind") == "suppress").alias("stop"), F.max(F.col("kind") == "allow").alias("go"))
    rules = lambda namespace, key: listed.filter(F.col("namespace") == namespace).select(F.col("value").alias(key), F.col("stop").alias(f"stop_{key}"), F.col("go").alias(f"go_{key}"))
    either = lambda word: F.coalesce(f"{word}_email", F.lit(False)) | F.coalesce(f"{word}_domain", F.lit(False))
    people = (contacts.withColumn("domain", F.when(usable, F.split("email", "@")[1])).join(rules("Email", "email"), "email", "left")
              .join(rules("Domain", "domain"), "domain", "left"))
    why = (F.when(~usable, "no_address").when(~F.col("consent").eqNullSafe("y"), "no_consent").when(either("stop") & ~either("go"), "suppressed"))
    checked = members.select("audience_id", "crm_id").join(people.select("crm_id", "email", why.alias("why")), "crm_id", "left").withColumn(
        "why", F.when(email.isNull(), "no_address").otherwise(F.col("why")))  # members without any contact included
    # an aggregate, not a window: an address that a third of the members share is reduced before the shuffle
    first = checked.filter("why IS NULL").groupBy("audience_id", "email").agg(F.min("crm_id").alias("first_id"))
    out = checked.join(first, ["audience_id", "email"], "left")
    sent = F.col("why").isNull() & (F.col("crm_id") == F.col("first_id"))
    return out.select("audience_id", "crm_id", F.coalesce("why", F.when(sent, "send").otherwise("duplicate")).alias("decision"), F.when(sent, email).alias("email"))


def campaign_send_list(spark: SparkSession, base_dir: str, flow_id: str = "flw-audience-email", as_of: str = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Who of a destination flow's audiences gets the campaign's email, and why the others don't.

    The rows to send are stored, one folder per audience.
    """
    t = Tables(spark, base_dir)
    chosen = sorted({a for r in t.dataflows.filter(F.col("flow_id") == flow_id).select("audiences").collect() for a in r.audiences})
    contacts = merge_timestamp(t.profile_fragments, attributes=(("email", "contact.email"), ("consent", "consents.email_marketing"))).select(
        "crm_id", normalize_email("email").alias("email"), "consent")
    requests = t.consumer_requests.filter(F.col("kind").isin("suppress", "allow"))
    run = new_run_dir(spark, "campaign_send_list")
    out = write_and_read(spark, send_decisions(_members(spark, base_dir, as_of, chosen), contacts, requests), f"{run}/decisions")
    write_keyed(out.filter("decision = 'send'"), out_dir or f"{run}/send", partition_by=["audience_id"])
    return out


MEMBERSHIP_TIMES = tuple(f"2025-{month:02d}-01 00:00:00" for month in range(2, 8))
UPDATE_MEMBERSHIP_STATE_SQL = "WITH " + ", ".join(evaluation_sql(t, f"t{k}_") for k, t in enumerate(MEMBERSHIP_TIMES)) + """,
every AS (""" + " UNION ALL ".join(f"SELECT {k} AS k, TIMESTAMPTZ '{t}+00' AS seen, * FROM t{k}_members" for k, t in enumerate(MEMBERSHIP_TIMES)) + """),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY audience_id, crm_id ORDER BY k) AS run FROM every),
per AS (SELECT audience_id, crm_id, max(k) AS k, min(seen) AS entered_at, max(seen) AS last_member_at FROM runs GROUP BY audience_id, crm_id, run),
latest AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY audience_id, crm_id ORDER BY k DESC) = 1)
SELECT audience_id, crm_id, CASE WHEN k = 5 THEN 'realized' ELSE 'exited' END AS status, entered_at, last_member_at
FROM latest JOIN audience_definitions USING (audience_id)
WHERE k = 5 OR ttl_days IS NULL OR epoch(TIMESTAMPTZ '2025-07-01 00:00:00+00' - last_member_at) <= ttl_days * 86400
"""


def merge_evaluation(stored: DataFrame | None, members: DataFrame, at: str, ttl_days: dict[str, int]) -> DataFrame:
    """(audience_id, crm_id, status, entered_at, last_member_at) after one more evaluation.

    A member keeps the time it entered while it was one at the last evaluation too. Those no longer members have exited, and
    the row goes once more than the audience's ttl has passed since they were last seen; without a ttl it stays.
    """
    now = F.lit(at).cast("timestamp")
    seen = members.select("audience_id", "crm_id", F.lit(True).alias("member"))
    if stored is None:
        return seen.select("audience_id", "crm_id", F.lit("realized").alias("status"), now.alias("entered_at"), now.alias("last_member_at"))
    both = stored.join(seen, ["audience_id", "crm_id"], "full").withColumn("member", F.coalesce("member", F.lit(False)))
    out = both.select(
        "audience_id", "crm_id", F.when(F.col("member"), "realized").otherwise("exited").alias("status"),
        F.when(F.col("member") & ~F.col("status").eqNullSafe("realized"), now).otherwise(F.col("entered_at")).alias("entered_at"),
        F.when(F.col("member"), now).otherwise(F.col("last_member_at")).alias("last_member_at"))
    age = F.unix_micros(now) - F.unix_micros("last_member_at")
    for audience_id, days in ttl_days.items():
        out = out.filter((F.col("audience_id") != audience_id) | (age <= days * 86_400_000_000))
    return out


def update_membership_state(spark: SparkSession, base_dir: str, times: tuple[str, ...] = MEMBERSHIP_TIMES, table_dir: str | None = None) -> DataFrame:
    """The stored membership table after evaluations at several times, merged in turn; every merge is a version of its own."""
    table_dir = table_dir or new_run_dir(spark, "membership_state")
    ttl_days = {a.audience_id: a.ttl_days for a in aud.load_audiences(Tables(spark, base_dir).audience_definitions) if a.ttl_days is not None}
    versions = _membership_versions(spark, table_dir)
    table = spark.read.parquet(f"{table_dir}/{versions[-1]}") if versions else None
    for n, at in enumerate(times, len(versions)):
        merged = merge_evaluation(table, _members(spark, base_dir, at), at, ttl_days)
        table = write_and_read(spark, merged, f"{table_dir}/version-{n:08d}-{uuid.uuid4().hex[:8]}", key="crm_id")
    return table
