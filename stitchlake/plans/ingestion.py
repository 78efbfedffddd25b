"""Ingestion and dataflow jobs: batch health, replacement chains, replays, deletes, flow runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.operators import batches as bops
from stitchlake.operators.profiles import latest_per_key
from stitchlake.plans.common import DEFAULT_AS_OF
from stitchlake.session import new_run_dir
from stitchlake.sources.storage import write_and_read
from stitchlake.sources.tables import Tables

FAILED_BATCHES_SQL = """
SELECT batch_id, dataset_id, flow_id, created_at, coalesce(records_in, 0) AS records_in,
       coalesce(records_failed, 0) AS records_failed,
       list_transform(errors, lambda e: e.code) AS codes, list_transform(errors, lambda e: e.description) AS messages,
       CAST(len(errors) AS INTEGER) AS n_errors
FROM ingest_batches WHERE lower(trim(status)) = 'failed'
"""


def failed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per failed batch with counters (null as 0) and its error codes and messages in list order."""
    b = Tables(spark, base_dir).ingest_batches
    return b.filter(bops.normalized_status() == "failed").select(
        "batch_id", "dataset_id", "flow_id", "created_at",
        F.coalesce("records_in", F.lit(0)).alias("records_in"),
        F.coalesce("records_failed", F.lit(0)).alias("records_failed"),
        F.transform("errors", lambda e: e["code"]).alias("codes"),
        F.transform("errors", lambda e: e["description"]).alias("messages"),
        F.size("errors").cast("int").alias("n_errors"),
    )


MAPPER_ERRORS_SQL = """
WITH b AS (SELECT * FROM ingest_batches WHERE len(list_filter(errors, lambda e: contains(e.code, 'DPMAP'))) > 0),
e AS (SELECT batch_id, dataset_id, unnest(errors) AS e, generate_subscripts(errors, 1) AS pos FROM b),
m AS (SELECT * FROM e WHERE contains(e.code, 'MAPPER')),
l AS (SELECT batch_id, e.code AS code, arg_max(dataset_id, pos) AS dataset_id, arg_max(e, pos) AS e FROM m GROUP BY ALL)
SELECT batch_id, code, dataset_id, e.record_count AS record_count,
  CASE WHEN regexp_matches(e.description, 'destination path (.*?)\\. ') THEN regexp_extract(e.description, 'destination path (.*?)\\. ', 1) END AS destination_path,
  CASE WHEN regexp_matches(e.description, 'expected data type was: ([A-Z]+), ') THEN regexp_extract(e.description, 'expected data type was: ([A-Z]+), ', 1) END AS expected_type,
  CASE WHEN regexp_matches(e.description, 'actual data type was: ([A-Z]+)\\. ') THEN regexp_extract(e.description, 'actual data type was: ([A-Z]+)\\. ', 1) END AS actual_type,
  CASE WHEN regexp_matches(e.description, 'sourceField: (.*?) destinationField') THEN regexp_extract(e.description, 'sourceField: (.*?) destinationField', 1) END AS source_field,
  CASE WHEN regexp_matches(e.description, 'destinationField: (.*)$') THEN regexp_extract(e.description, 'destinationField: (.*)$', 1) END AS destination_field
FROM l
"""


def mapper_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return bops.mapper_errors(Tables(spark, base_dir).ingest_batches)


def active_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live batch at the end of each batch's replacement chain, and the links followed."""
    return bops.follow_successors(Tables(spark, base_dir).ingest_batches)


REPLACE_BATCHES_SQL = """
SELECT fragment_id, batch_id FROM profile_fragments
WHERE batch_id NOT IN (SELECT batch_id FROM ingest_batches WHERE successor_id IS NOT NULL)
"""


def replace_batches(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay: rewrite the fragments without rows of replaced batches (successor set)."""
    t = Tables(spark, base_dir)
    replaced = t.ingest_batches.filter(F.col("successor_id").isNotNull()).select("batch_id")
    kept = t.profile_fragments.join(replaced, "batch_id", "left_anti")
    stored = write_and_read(spark, kept, out_dir or new_run_dir(spark, "fragments_replayed"))
    return stored.select("fragment_id", "batch_id")


DELETE_BATCH_SQL = """
WITH d AS (SELECT batch_id FROM ingest_batches WHERE lower(trim(status)) = 'aborted')
SELECT batch_id, count(*) AS rows_before,
       CASE WHEN batch_id IN (SELECT batch_id FROM d) THEN 0 ELSE count(*) END AS rows_after
FROM experience_events GROUP BY batch_id
"""


def delete_batch(spark: SparkSession, base_dir: str, batch_ids: list[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """Rewrite the events without the given batches (default: aborted ones); row counts per batch."""
    t = Tables(spark, base_dir)
    events = t.experience_events
    if batch_ids is None:
        gone = t.ingest_batches.filter(bops.normalized_status() == "aborted").select("batch_id")
    else:
        gone = spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id bigint")
    kept = write_and_read(spark, events.join(gone, "batch_id", "left_anti"),
                          out_dir or new_run_dir(spark, "events_without_batches"))
    before = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_before"))
    after = kept.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, "batch_id", "left").select(
        "batch_id", "rows_before", F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after")
    )


LAST_BATCHES_SQL = """
SELECT dataset_id, arg_max(batch_id, (created_at, batch_id)) AS batch_id, arg_max({'v': status}, (created_at, batch_id)).v AS status,
       max(created_at) AS created_at
FROM ingest_batches GROUP BY dataset_id
"""


def last_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Tables(spark, base_dir).ingest_batches.select("dataset_id", "batch_id", "status", "created_at")
    return latest_per_key(b, ["dataset_id"], ["created_at", "batch_id"]).select("dataset_id", "batch_id", "status", "created_at")


BATCH_STATUS_REPORT_SQL = """
SELECT dataset_id, flow_id, coalesce(lower(trim(status)), 'unknown') AS status_norm, count(*) AS batches,
       coalesce(sum(records_in), 0) AS records_in, coalesce(sum(records_failed), 0) AS records_failed
FROM ingest_batches GROUP BY ALL
"""


def batch_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    b = Tables(spark, base_dir).ingest_batches
    return b.groupBy("dataset_id", "flow_id", bops.normalized_status().alias("status_norm")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("records_in"), F.lit(0)).cast("bigint").alias("records_in"),
        F.coalesce(F.sum("records_failed"), F.lit(0)).cast("bigint").alias("records_failed"),
    )


MISSING_BATCH_REFERENCES_SQL = """
WITH r AS (
  SELECT 'experience_events' AS table_name, batch_id FROM experience_events
  UNION ALL SELECT 'profile_fragments', batch_id FROM profile_fragments
  UNION ALL SELECT 'identity_links', batch_id FROM identity_links)
SELECT table_name, batch_id, count(*) AS rows FROM r
WHERE batch_id NOT IN (SELECT batch_id FROM ingest_batches) GROUP BY ALL
"""


def missing_batch_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """batch_id values of events, fragments and links absent from the batch table, with row counts.

    Each table is counted per batch_id first (map-side), so only one row per
    (table, batch) reaches the anti join.
    """
    t = Tables(spark, base_dir)
    parts = [
        getattr(t, name).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(name))
        for name in ("experience_events", "profile_fragments", "identity_links")
    ]
    refs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    known = t.ingest_batches.select("batch_id")
    return refs.join(known, "batch_id", "left_anti").select("table_name", "batch_id", "rows")


DATASET_INVENTORY_SQL = """
WITH b AS (SELECT dataset_id, count(*) AS batches,
                  coalesce(sum(records_in) FILTER (WHERE lower(trim(status)) = 'success'), 0) AS rows
           FROM ingest_batches GROUP BY dataset_id)
SELECT r.dataset_id, r.name, coalesce(b.batches, 0) AS batches, coalesce(b.rows, 0) AS rows,
       len(list_filter(r.tags, lambda t: contains(lower(t), 'enabled:true'))) > 0 AS profile,
       CAST(len(list_distinct(list_concat(r.labels, flatten(list_transform(r.field_labels, lambda f: f.labels))))) AS INTEGER) AS n_labels
FROM dataset_registry r LEFT JOIN b USING (dataset_id)
ORDER BY rows DESC, dataset_id
"""


def dataset_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered dataset: batches, ingested rows of successful batches, profile flag, label count; largest first."""
    t = Tables(spark, base_dir)
    b = t.ingest_batches.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(F.when(bops.normalized_status() == "success", F.col("records_in"))).alias("rows"),
    )
    r = t.dataset_registry
    labels = F.array_distinct(F.concat("labels", F.flatten(F.transform("field_labels", lambda f: f["labels"]))))
    out = r.join(b, "dataset_id", "left").select(
        "dataset_id", "name",
        F.coalesce("batches", F.lit(0)).cast("bigint").alias("batches"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.exists("tags", lambda x: F.lower(x).contains("enabled:true")).alias("profile"),
        F.size(labels).cast("int").alias("n_labels"),
    )
    return out.orderBy(F.col("rows").desc(), "dataset_id")


def dataset_statistics(spark: SparkSession, base_dir: str, table: str = "ingest_batches", skip: tuple = ("errors",)) -> DataFrame:
    """Per top-level column: rows, nulls, distinct non-null values, min and max as text.

    Each column is counted per value on its own, so its pass reads that column alone and repeats are combined before the shuffle.
    """
    df = Tables(spark, base_dir).__getattr__(table)

    def statistics(name: str) -> DataFrame:
        value = F.col("value")
        values = df.select(F.col(name).alias("value")).groupBy("value").agg(F.count("*").alias("n"))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                          F.count("value").alias("distinct"), F.min("value").cast("string").alias("min"), F.max("value").cast("string").alias("max")).select(
            F.lit(name).alias("column"), "rows", "nulls", "distinct", "min", "max")

    return reduce(DataFrame.unionByName, [statistics(c) for c in df.columns if c not in skip])


PAGE_RESULTS_SQL = """
SELECT batch_id, created_at, CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, batch_id) - 1 + 5 AS BIGINT) AS position
FROM (SELECT * FROM ingest_batches ORDER BY created_at DESC NULLS LAST, batch_id LIMIT 10 OFFSET 5)
"""


def page_results(spark: SparkSession, base_dir: str, spec: str = "desc:created_at", start: int = 5, limit: int = 10) -> DataFrame:
    """One page of batches sorted by an order spec, batch_id as final tiebreak."""
    b = Tables(spark, base_dir).ingest_batches
    return bops.page(b, spec, start, limit, "batch_id").select("batch_id", "created_at", "position")


WHERE_PROPS_SQL = """
SELECT batch_id, dataset_id, status FROM ingest_batches
WHERE status = 'failed' AND created_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""


def where_props(spark: SparkSession, base_dir: str, conditions: list | None = None) -> DataFrame:
    """Batches meeting every (field, op, value) condition."""
    conditions = conditions or [("status", "==", "failed"), ("created_at", ">=", "2025-03-01 00:00:00")]
    b = Tables(spark, base_dir).ingest_batches
    return bops.where_props(b, conditions).select("batch_id", "dataset_id", "status")


REPORT_FOR_DATE_SQL = """
SELECT batch_id, created_at, records_in FROM ingest_batches
WHERE dataset_id = 'ds_crm_profiles' AND lower(trim(status)) = 'success'
ORDER BY created_at DESC, batch_id DESC LIMIT 1
"""


def report_for_date(spark: SparkSession, base_dir: str, date: str | None = None, dataset_id: str = "ds_crm_profiles") -> DataFrame:
    """Newest successful snapshot batch of a UTC day (or overall)."""
    b = Tables(spark, base_dir).ingest_batches
    snaps = b.filter((F.col("dataset_id") == dataset_id) & (bops.normalized_status() == "success"))
    if date is not None:
        snaps = snaps.filter(F.to_date("created_at") == F.lit(date).cast("date"))
    return snaps.orderBy(F.col("created_at").desc(), F.col("batch_id").desc()).limit(1).select("batch_id", "created_at", "records_in")


FLOW_RUN_STATS_SQL = """
SELECT flow_id, count(*) AS total, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'success') AS success, count(*) FILTER (WHERE status = 'partialSuccess') AS partial,
       100.0 * count(*) FILTER (WHERE status = 'success') / count(*) AS success_rate,
       100.0 * count(*) FILTER (WHERE status = 'failed') / count(*) AS failure_rate
FROM flow_runs GROUP BY flow_id
"""


def flow_run_stats(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Per flow: runs by outcome and success / failure rates in %, over runs started in [start, end)."""
    r = Tables(spark, base_dir).flow_runs
    if start is not None:
        r = r.filter(F.col("started_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        r = r.filter(F.col("started_at") < F.lit(end).cast("timestamp"))
    s = F.col("status")
    out = r.groupBy("flow_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "success").alias("success"),
        F.count_if(s == "partialSuccess").alias("partial"),
    )
    return out.select(
        "flow_id", "total", "failed", "success", "partial",
        (F.lit(100.0) * F.col("success") / F.col("total")).alias("success_rate"),
        (F.lit(100.0) * F.col("failed") / F.col("total")).alias("failure_rate"),
    )


ACTIVE_FLOWS_SQL = """
SELECT f.flow_id, f.name, count(*) AS runs FROM dataflows f JOIN flow_runs r USING (flow_id)
WHERE r.started_at > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 7 DAY AND r.started_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY ALL
"""


def lookback_minutes(minutes: int = 0, hours: int = 0, days: int = 0) -> int:
    total = int(minutes) + 60 * int(hours) + 1440 * int(days)
    return total if total > 0 else 1440


def active_flows(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, minutes: int = 0, hours: int = 0,
                 days: int = 7) -> DataFrame:
    """Flows with at least one run started in (as_of - lookback, as_of]."""
    t = Tables(spark, base_dir)
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_interval(mins=F.lit(lookback_minutes(minutes, hours, days)))
    runs = t.flow_runs.filter((F.col("started_at") > start) & (F.col("started_at") <= end))
    counts = runs.groupBy("flow_id").agg(F.count(F.lit(1)).alias("runs"))
    return t.dataflows.join(counts, "flow_id").select("flow_id", "name", "runs")


FILTER_FLOWS_SQL = """
SELECT flow_id, name, state FROM dataflows
WHERE source_dataset_id IN ('ds_crm_profiles') OR target_dataset_id IN ('ds_crm_profiles') OR mapping_id IN ('map-web')
"""


def filter_flows(spark: SparkSession, base_dir: str, dataset_ids: list[str] | None = None,
                 mapping_ids: list[str] | None = None) -> DataFrame:
    """Each flow reading or writing one of the datasets, or using one of the mappings, once."""
    dataset_ids = dataset_ids if dataset_ids is not None else ["ds_crm_profiles"]
    mapping_ids = mapping_ids if mapping_ids is not None else ["map-web"]
    f = Tables(spark, base_dir).dataflows
    cond = (
        F.coalesce(F.col("source_dataset_id").isin(dataset_ids), F.lit(False))
        | F.coalesce(F.col("target_dataset_id").isin(dataset_ids), F.lit(False))
        | F.coalesce(F.col("mapping_id").isin(mapping_ids), F.lit(False))
    )
    return f.filter(cond).select("flow_id", "name", "state")


RESOLVE_FLOW_DATASET_SQL = """
WITH r AS (SELECT flow_id, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed_runs, max(started_at) AS last_run
           FROM flow_runs GROUP BY flow_id)
SELECT f.flow_id, f.target_dataset_id AS dataset_id, coalesce(d.name, 'unknown') AS dataset_name,
       coalesce(r.runs, 0) AS runs, coalesce(r.failed_runs, 0) AS failed_runs, r.last_run
FROM dataflows f LEFT JOIN dataset_registry d ON d.dataset_id = f.target_dataset_id LEFT JOIN r ON r.flow_id = f.flow_id
WHERE f.target_kind = 'profile'
"""


def resolve_flow_dataset(spark: SparkSession, base_dir: str, target_kind: str = "profile") -> DataFrame:
    """Flows into one target kind with their dataset name ('unknown' if absent) and run health."""
    t = Tables(spark, base_dir)
    flows = t.dataflows.filter(F.col("target_kind") == target_kind)
    runs = t.flow_runs.groupBy("flow_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "failed").alias("failed_runs"),
        F.max("started_at").alias("last_run"),
    )
    names = t.dataset_registry.select(F.col("dataset_id").alias("_ds"), F.col("name").alias("_name"))
    out = flows.join(names, flows["target_dataset_id"] == names["_ds"], "left").join(runs, "flow_id", "left")
    return out.select(
        "flow_id", F.col("target_dataset_id").alias("dataset_id"), F.coalesce("_name", F.lit("unknown")).alias("dataset_name"),
        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
        F.coalesce("failed_runs", F.lit(0)).cast("bigint").alias("failed_runs"), "last_run",
    )


DATASET_MERGE_POLICIES_SQL = """
WITH t AS (SELECT dataset_id, list_transform(list_filter(tags, lambda x: starts_with(x, 'mergePolicyId:')),
                                             lambda x: substr(x, strpos(x, ':') + 1)) AS ids FROM dataset_registry)
SELECT dataset_id, unnest(CASE WHEN len(ids) = 0 THEN [NULL] ELSE ids END) AS merge_policy_id FROM t
"""


def dataset_merge_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge policy ids from 'mergePolicyId:x' tags; a dataset without one gives a null row."""
    r = Tables(spark, base_dir).dataset_registry
    ids = F.transform(F.filter("tags", lambda x: x.startswith("mergePolicyId:")),
                      lambda x: F.regexp_extract(x, "^[^:]*:(.*)$", 1))
    return r.select("dataset_id", F.explode_outer(ids).alias("merge_policy_id"))


ENABLED_MEMBERS_SQL = """
SELECT schema_id, list_sort(list_distinct(list(dataset_id))) AS datasets FROM dataset_registry WHERE profile_enabled GROUP BY schema_id
"""


def enabled_members(spark: SparkSession, base_dir: str) -> DataFrame:
    r = Tables(spark, base_dir).dataset_registry
    return r.filter("profile_enabled").groupBy("schema_id").agg(F.array_sort(F.collect_set("dataset_id")).alias("datasets"))


DATASET_FRESHNESS_SQL = """
WITH s AS (SELECT dataset_id, max(coalesce(completed_at, created_at)) AS last_success_at FROM ingest_batches
           WHERE coalesce(lower(trim(status)), 'unknown') = 'success'
             AND coalesce(completed_at, created_at) <= TIMESTAMPTZ '2025-07-01 00:00:00+00' GROUP BY dataset_id),
f AS (SELECT target_dataset_id AS dataset_id, min(schedule_hours) AS schedule_hours FROM dataflows
      WHERE state = 'enabled' AND target_dataset_id IS NOT NULL GROUP BY target_dataset_id),
r AS (SELECT DISTINCT dataset_id FROM dataset_registry)
SELECT r.dataset_id, s.last_success_at,
       (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(s.last_success_at)) / 3600000000.0 AS hours_since,
       f.schedule_hours,
       CASE WHEN s.last_success_at IS NULL THEN 'never'
            WHEN f.schedule_hours IS NULL THEN 'unscheduled'
            WHEN (epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(s.last_success_at)) / 3600000000.0 > f.schedule_hours THEN 'stale'
            ELSE 'fresh' END AS status
FROM r LEFT JOIN s USING (dataset_id) LEFT JOIN f USING (dataset_id)
"""


def dataset_freshness(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per registered dataset: its last successful batch before ``as_of``, the hours since, the
    shortest schedule of the enabled flows feeding it, and whether it is fresh, stale, never
    loaded or unscheduled."""
    t = Tables(spark, base_dir)
    end = F.lit(as_of).cast("timestamp")
    done_at = F.coalesce("completed_at", "created_at")
    last = (t.ingest_batches.filter((bops.normalized_status() == "success") & (done_at <= end))
            .groupBy("dataset_id").agg(F.max(done_at).alias("last_success_at")))
    schedule = (t.dataflows.filter((F.col("state") == "enabled") & F.col("target_dataset_id").isNotNull())
                .groupBy(F.col("target_dataset_id").alias("dataset_id")).agg(F.min("schedule_hours").alias("schedule_hours")))
    hours = (F.unix_micros(end) - F.unix_micros("last_success_at")) / F.lit(3_600_000_000.0)
    out = (t.dataset_registry.select("dataset_id").distinct()
           .join(last, "dataset_id", "left").join(schedule, "dataset_id", "left")
           .withColumn("hours_since", hours))
    status = (F.when(F.col("last_success_at").isNull(), "never").when(F.col("schedule_hours").isNull(), "unscheduled")
              .when(F.col("hours_since") > F.col("schedule_hours"), "stale").otherwise("fresh"))
    return out.select("dataset_id", "last_success_at", "hours_since", "schedule_hours", status.alias("status"))


BATCH_RECONCILIATION_SQL = """
WITH l AS (SELECT batch_id, sum(n) AS n FROM (
    SELECT batch_id, count(DISTINCT event_id) AS n FROM experience_events GROUP BY batch_id UNION ALL
    SELECT batch_id, count(*) FROM profile_fragments GROUP BY batch_id UNION ALL SELECT batch_id, count(*) FROM identity_links GROUP BY batch_id) GROUP BY batch_id),
b AS (SELECT batch_id, dataset_id, coalesce(lower(trim(status)), 'unknown') AS status_norm, records_in - records_failed AS expected,
        CAST(coalesce(n, 0) AS BIGINT) AS landed FROM ingest_batches LEFT JOIN l USING (batch_id))
SELECT *, CASE WHEN expected IS NULL THEN 'unreported' WHEN landed = expected THEN 'complete' WHEN landed < expected THEN 'short' ELSE 'surplus' END AS result FROM b
"""


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that each ingestion batch reports against the rows that arrived with its id, repeated deliveries counted once."""
    t = Tables(spark, base_dir)
    # per event first, so that a batch with a third of all events is counted map-side
    events = t.experience_events.select("batch_id", "event_id").distinct().groupBy("batch_id").agg(F.count("*").alias("n"))
    counted = events.unionByName(t.profile_fragments.groupBy("batch_id").agg(F.count("*").alias("n"))).unionByName(
        t.identity_links.groupBy("batch_id").agg(F.count("*").alias("n")))
    landed = counted.groupBy("batch_id").agg(F.sum("n").alias("landed"))
    out = t.ingest_batches.join(landed, "batch_id", "left").select(
        "batch_id", "dataset_id", F.coalesce(F.lower(F.trim("status")), F.lit("unknown")).alias("status_norm"),
        (F.col("records_in") - F.col("records_failed")).alias("expected"), F.coalesce("landed", F.lit(0)).alias("landed"))
    gap = F.col("landed") - F.col("expected")
    return out.withColumn("result", F.when(gap.isNull(), "unreported").when(gap == 0, "complete").when(gap < 0, "short").otherwise("surplus"))


CONVERSION_REPORT_SQL = """
SELECT batch_id, dataset_id, lower(trim(status)) AS status_norm, created_at, records_in - records_failed AS records_converted,
       list_sort(list_distinct(list_filter(list_transform(errors, lambda x: x.code), lambda c: c IS NOT NULL))) AS error_codes
FROM ingest_batches WHERE dataset_id = 'ds_crm_profiles' AND lower(trim(status)) = 'success'
"""


def conversion_report(spark: SparkSession, base_dir: str, dataset_id: str | None = "ds_crm_profiles", batch_id: int | None = None,
                      status: str | None = "success") -> DataFrame:
    """Conversions of incoming batches that meet all given filters, with converted records and distinct error codes."""
    b = Tables(spark, base_dir).ingest_batches
    known = F.lower(F.trim("status"))
    for value, column in ((dataset_id, F.col("dataset_id")), (batch_id, F.col("batch_id")), (status and status.strip().lower(), known)):
        if value is not None:
            b = b.filter(column == value)
    codes = F.filter(F.transform("errors", lambda x: x["code"]), lambda c: c.isNotNull())
    return b.select("batch_id", "dataset_id", F.coalesce(known, F.lit("unknown")).alias("status_norm"), "created_at",
                    (F.col("records_in") - F.col("records_failed")).alias("records_converted"), F.array_sort(F.array_distinct(codes)).alias("error_codes"))


DATASET_POLICY_NAMES_SQL = """
WITH t AS (SELECT dataset_id, list_filter(tags, lambda x: starts_with(x, 'mergePolicyId:')) AS p FROM dataset_registry),
d AS (SELECT DISTINCT dataset_id, substr(tag, 15) AS merge_policy_id FROM (SELECT dataset_id, unnest(CASE WHEN len(p) = 0 THEN [NULL] ELSE p END) AS tag FROM t))
SELECT dataset_id, merge_policy_id, m.name AS policy_name,
       CASE WHEN merge_policy_id IS NULL THEN 'none' WHEN m.policy_id IS NULL THEN 'missing' ELSE 'found' END AS state
FROM d LEFT JOIN merge_policies m ON m.policy_id = d.merge_policy_id
"""


def dataset_policy_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merge policy that each dataset is tagged with, by name; tags without a policy and datasets without a tag are marked."""
    t = Tables(spark, base_dir)
    tags = F.filter("tags", lambda x: x.startswith("mergePolicyId:"))
    named = t.dataset_registry.select("dataset_id", F.explode_outer(F.transform(tags, lambda x: F.substring(x, 15, 1 << 30))).alias("merge_policy_id")).distinct()
    policies = t.merge_policies.select(F.col("policy_id").alias("merge_policy_id"), F.col("name").alias("policy_name"), F.lit("found").alias("state"))
    state = F.when(F.col("merge_policy_id").isNull(), "none").otherwise(F.coalesce("state", F.lit("missing")))
    return named.join(policies, "merge_policy_id", "left").select("dataset_id", "merge_policy_id", "policy_name", state.alias("state"))
