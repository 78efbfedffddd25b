"""Experience-event jobs: summaries, time-series reports, filters, per-customer attributes, exports."""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from stitchlake.functions import paths
from stitchlake.functions.identity import first_id
from stitchlake.functions.messages import decode_messages, entity_fields
from stitchlake.plans.messages import MESSAGES_CTE
from stitchlake.operators.audiences import crm_events
from stitchlake.plans.common import DEFAULT_AS_OF
from stitchlake.plans.ingestion import lookback_minutes
from stitchlake.session import new_run_dir
from stitchlake.sources.files import DELIMITED_OPTIONS
from stitchlake.sources.storage import create_dataset, dir_size, insert_into_dataset, list_dir, path_exists, write_and_read
from stitchlake.sources.tables import Tables

EVENT_SUMMARY_SQL = """
SELECT 'event_type' AS dimension, coalesce(event_type, 'unknown') AS value, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM experience_events GROUP BY 2
UNION ALL
SELECT 'namespace', coalesce(list_filter(identities, lambda x: x.is_primary)[1].namespace, 'unknown'), count(*), min(ts), max(ts)
FROM experience_events GROUP BY 2
UNION ALL SELECT 'total', 'all', count(*), min(ts), max(ts) FROM experience_events
"""


def event_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per event type and per primary namespace, plus an overall row, in one grouping-sets pass."""
    ev = Tables(spark, base_dir).experience_events
    primary = F.get(F.filter("identities", lambda x: F.coalesce(x["is_primary"], F.lit(False))), 0)["namespace"]
    base = ev.select(
        F.coalesce("event_type", F.lit("unknown")).alias("et"), F.coalesce(primary, F.lit("unknown")).alias("ns"), "ts"
    )
    grouped = base.groupingSets([["et"], ["ns"], []], "et", "ns").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.grouping_id().alias("_g"),
    )
    dim = F.when(F.col("_g") == 1, "event_type").when(F.col("_g") == 2, "namespace").otherwise("total")
    value = F.when(F.col("_g") == 1, F.col("et")).when(F.col("_g") == 2, F.col("ns")).otherwise("all")
    return grouped.select(dim.alias("dimension"), value.alias("value"), "events", "first_ts", "last_ts")


METRICS_REPORT_SQL = """
WITH s AS (SELECT date_trunc('day', ts AT TIME ZONE 'UTC') AS bucket, channel, device_id, count(*) AS events, sum(commerce.revenue) AS revenue
           FROM experience_events WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'
           GROUP BY ALL)
SELECT bucket, channel, sum(events) AS events, sum(revenue) AS revenue, count(*) AS devices FROM s GROUP BY bucket, channel
"""


def metrics_report(spark: SparkSession, base_dir: str, start: str = "2025-01-01 00:00:00", end: str = DEFAULT_AS_OF,
                   granularity: str = "day") -> DataFrame:
    """Per bucket and channel: events and revenue downsampled per device series, then aggregated."""
    ev = Tables(spark, base_dir).experience_events
    ev = ev.filter((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
    series = ev.groupBy(F.date_trunc(granularity, "ts").alias("bucket"), "channel", "device_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("commerce.revenue").alias("revenue")
    )
    return series.groupBy("bucket", "channel").agg(
        F.sum("events").alias("events"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("devices")
    )


COMPUTED_ATTRIBUTES_SQL = """
WITH w AS (SELECT DISTINCT * FROM experience_events
           WHERE ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 30 DAY AND ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
c AS (SELECT list_filter(identities, lambda x: x.namespace = 'CRMID')[1].id AS crm_id, * FROM w)
SELECT crm_id, count(*) AS events, count(*) FILTER (WHERE event_type = 'commerce.purchases') AS purchases,
       sum(commerce.revenue) FILTER (WHERE event_type = 'commerce.purchases') AS revenue_sum,
       max(commerce.revenue) FILTER (WHERE event_type = 'commerce.purchases') AS revenue_max,
       min(ts) AS first_ts, max(ts) AS last_ts, arg_max({'v': event_type}, (ts, event_id)).v AS last_event_type
FROM c WHERE crm_id IS NOT NULL GROUP BY crm_id
"""


def computed_attributes(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30,
                        out_dir: str | None = None) -> DataFrame:
    """Per-customer event attributes over [as_of - days, as_of), stored keyed by crm_id."""
    ev = Tables(spark, base_dir).experience_events
    end = F.lit(as_of).cast("timestamp")
    w = ev.filter((F.col("ts") >= end - F.make_interval(days=F.lit(days))) & (F.col("ts") < end))
    # exact copies count once: a key of the whole row is shuffled in place of its lists
    row = F.xxhash64(F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}))
    c = w.select(first_id("identities", "CRMID").alias("crm_id"), "event_id", "event_type", "ts", F.col("commerce.revenue").alias("revenue"), row.alias("_row"))
    c = c.filter(F.col("crm_id").isNotNull()).distinct()
    purchase = F.col("event_type") == "commerce.purchases"
    out = c.groupBy("crm_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("revenue"))).alias("revenue_sum"),
        F.max(F.when(purchase, F.col("revenue"))).alias("revenue_max"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("event_type", F.struct("ts", "event_id")).alias("last_event_type"),
    )
    return write_and_read(spark, out, out_dir or new_run_dir(spark, "computed_attributes"), key="crm_id")


PROFILE_EVENTS_SQL = """
WITH cust AS (SELECT DISTINCT crm_id FROM profile_fragments WHERE crm_id IS NOT NULL),
ev AS (SELECT DISTINCT * FROM experience_events WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
ce AS (SELECT c.id AS crm_id, event_id, ts, event_type FROM (
        SELECT unnest(list_filter(identities, lambda x: x.namespace = 'CRMID')) AS c, event_id, ts, event_type FROM ev)
       QUALIFY row_number() OVER (PARTITION BY c.id, event_id ORDER BY ts DESC, event_type DESC NULLS LAST) = 1),
r AS (SELECT ce.*, row_number() OVER (PARTITION BY crm_id ORDER BY ts DESC, event_id) AS rank FROM ce JOIN cust USING (crm_id))
SELECT crm_id, event_id, ts, event_type, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 1000
"""


def profile_events(spark: SparkSession, base_dir: str, start: str = "2025-01-01 00:00:00", end: str = DEFAULT_AS_OF,
                   n: int = 1000) -> DataFrame:
    """Each customer's newest n events in [start, end), rank 1 newest.

    ``row_number() <= n`` lets Spark keep only the top n per customer on the map
    side (window group limit), so a hot customer never sorts all its events in one task.
    """
    t = Tables(spark, base_dir)
    cust = t.profile_fragments.filter(F.col("crm_id").isNotNull()).select("crm_id").distinct()
    ev = t.experience_events.filter((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp")))
    # copies of an event count once, with the newest time
    ce = (crm_events(ev).groupBy("crm_id", "event_id").agg(F.max(F.struct("ts", "event_type")).alias("e"))
          .select("crm_id", "event_id", "e.*").join(cust, "crm_id"))
    w = Window.partitionBy("crm_id").orderBy(F.col("ts").desc(), F.col("event_id").asc())
    ranked = ce.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("crm_id", "event_id", "ts", "event_type", F.col("rank").cast("int"))


ALIGN_TIME_SQL = """
SELECT date_trunc('day', timezone('Europe/Berlin', ts)) AS aligned, count(*) AS events FROM experience_events GROUP BY 1
"""


def align_time(spark: SparkSession, base_dir: str, granularity: str = "day", tz: str = "Europe/Berlin") -> DataFrame:
    """Event counts per local hour or day of a time zone (local wall-clock time)."""
    ev = Tables(spark, base_dir).experience_events
    aligned = F.date_trunc(granularity, F.from_utc_timestamp("ts", tz))
    return ev.groupBy(aligned.alias("aligned")).agg(F.count(F.lit(1)).alias("events"))


FILTER_EVENTS_SQL = """
SELECT event_id, ts, event_type, channel FROM experience_events WHERE event_type = 'commerce.purchases' AND channel = 'web'
"""


def filter_events(spark: SparkSession, base_dir: str, conditions: dict | None = None, operator: str = "and") -> DataFrame:
    """Events matching equality conditions joined by AND, or OR (any other operator word)."""
    conditions = conditions or {"event_type": "commerce.purchases", "channel": "web"}
    ev = Tables(spark, base_dir).experience_events
    terms = [F.coalesce(paths.resolve(ev.schema, k)[0].cast("string") == F.lit(str(v)), F.lit(False)) for k, v in conditions.items()]
    cond = terms[0]
    for term in terms[1:]:
        cond = (cond & term) if operator.lower() == "and" else (cond | term)
    return ev.filter(cond).select("event_id", "ts", "event_type", "channel")


TIME_RANGE_SQL = """
SELECT event_id, ts, device_id FROM experience_events
WHERE ts >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-03-08 00:00:00+00'
"""


def time_range(spark: SparkSession, base_dir: str, start: str = "2025-03-01 00:00:00", end: str = "2025-03-08 00:00:00") -> DataFrame:
    ev = Tables(spark, base_dir).experience_events
    return ev.filter((F.col("ts") >= F.lit(start).cast("timestamp")) & (F.col("ts") < F.lit(end).cast("timestamp"))).select(
        "event_id", "ts", "device_id"
    )


LOOKBACK_EVENTS_SQL = """
SELECT event_id, ts FROM experience_events
WHERE ts > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 1440 MINUTE AND ts <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""


def lookback_events(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, minutes: int = 0, hours: int = 0,
                    days: int = 0) -> DataFrame:
    """Events in (as_of - window, as_of]; window = minutes + hours + days, all zero meaning one day."""
    ev = Tables(spark, base_dir).experience_events
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_interval(mins=F.lit(lookback_minutes(minutes, hours, days)))
    return ev.filter((F.col("ts") > start) & (F.col("ts") <= end)).select("event_id", "ts")


TOP_K_SQL = """
WITH d AS (SELECT DISTINCT event_id, commerce.revenue AS revenue, ts FROM experience_events
           WHERE event_type = 'commerce.purchases' AND commerce.revenue IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, event_id) AS INTEGER) AS rank, event_id, revenue, ts
FROM d ORDER BY revenue DESC, event_id LIMIT 10
"""


def top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k largest purchases by revenue (ties to smaller event_id); a top-k report, the limit is the feature."""
    ev = Tables(spark, base_dir).experience_events
    d = ev.filter((F.col("event_type") == "commerce.purchases") & F.col("commerce.revenue").isNotNull()).select(
        "event_id", F.col("commerce.revenue").alias("revenue"), "ts"
    ).distinct()
    order = [F.col("revenue").desc(), F.col("event_id").asc()]
    top = d.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "event_id", "revenue", "ts")


GET_PATH_SQL = """
SELECT event_id, coalesce(commerce.order_id, products[1].sku) AS value FROM experience_events
"""


def get_path(spark: SparkSession, base_dir: str, path_list: list[str] | None = None, fallback=None) -> DataFrame:
    """First non-null value among dot paths (numeric parts index lists from 0), as text."""
    path_list = path_list or ["commerce.order_id", "products.0.sku"]
    ev = Tables(spark, base_dir).experience_events
    return ev.select("event_id", paths.get_path(ev, path_list, fallback).alias("value"))


CONTAINS_PATH_SQL = """
SELECT event_id, coalesce(list_contains(list_transform(products, lambda p: p.sku), 'SKU-12483'), false) AS found FROM experience_events
"""


def contains_path(spark: SparkSession, base_dir: str, path: str = "products.sku", value: str = "SKU-12483") -> DataFrame:
    ev = Tables(spark, base_dir).experience_events
    return ev.select("event_id", paths.contains_path(ev, path, value).alias("found"))


EXPLODE_EVENT_PRODUCTS_SQL = """
SELECT event_id, event_type, CAST(NULL AS INTEGER) AS products, NULL AS products_sku, CAST(NULL AS INTEGER) AS products_quantity,
       CAST(NULL AS DOUBLE) AS products_price FROM experience_events WHERE len(products) = 0
UNION ALL
SELECT event_id, event_type, CAST(g - 1 AS INTEGER), products[g].sku, products[g].quantity, products[g].price
FROM (SELECT event_id, event_type, products, unnest(generate_series(1, len(products))) AS g FROM experience_events WHERE len(products) > 0)
"""


def explode_event_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per product line (index and fields); events without products keep one row."""
    ev = Tables(spark, base_dir).experience_events
    out = paths.explode_list(ev, "products", ["event_id", "event_type"])
    return out.select("event_id", "event_type", F.col("products").cast("int"), "products_sku", "products_quantity", "products_price")


EXPLODE_EVENT_LISTS_SQL = """
WITH x AS (SELECT event_id, identities, products,
                  unnest(CASE WHEN coalesce(len(identities), 0) = 0 THEN [NULL] ELSE range(len(identities)) END) AS ii
           FROM experience_events),
y AS (SELECT *, unnest(CASE WHEN coalesce(len(products), 0) = 0 THEN [NULL] ELSE range(len(products)) END) AS pi FROM x)
SELECT event_id, CAST(ii AS INT) AS identities, identities[ii + 1].namespace AS identities_namespace,
       identities[ii + 1].id AS identities_id, identities[ii + 1].is_primary AS identities_is_primary,
       identities[ii + 1].auth_state AS identities_auth_state,
       CAST(pi AS INT) AS products, products[pi + 1].sku AS products_sku, products[pi + 1].quantity AS products_quantity,
       products[pi + 1].price AS products_price
FROM y
"""


def explode_event_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event expanded over both its identity and product lists (one row per pair of
    elements; an empty list keeps the row with null fields), for flat exports of nested events."""
    ev = Tables(spark, base_dir).experience_events.select("event_id", "identities", "products")
    return paths.explode_rows(ev)


RELATE_EVENTS_DATASET_SQL = """
SELECT e.event_id, e.dataset_id, r.name AS dataset_name, r.ttl_days FROM experience_events e LEFT JOIN dataset_registry r USING (dataset_id)
"""


def relate_events_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Many-to-one lookup of dataset attributes; the registry side is unique on dataset_id."""
    t = Tables(spark, base_dir)
    reg = t.dataset_registry.select("dataset_id", F.col("name").alias("dataset_name"), "ttl_days")
    return t.experience_events.select("event_id", "dataset_id").join(reg, "dataset_id", "left").select(
        "event_id", "dataset_id", "dataset_name", "ttl_days"
    )


EVENTS_PER_TYPE_TEMPLATE = """
SELECT event_type, count(*) AS events FROM {events}
WHERE ts >= CAST(:start AS TIMESTAMP) AND ts < CAST(:end AS TIMESTAMP)
GROUP BY event_type
"""

SQL_TEMPLATE_SQL = """
SELECT event_type, count(*) AS events FROM experience_events
WHERE ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-04-01 00:00:00+00' GROUP BY event_type
"""


def run_template(spark: SparkSession, text: str, params: dict, tables: dict[str, DataFrame], target: str,
                 mode: str = "append") -> DataFrame:
    """Run SQL text with named parameters; ``tables`` bind names in the text; the result is
    created as a table at ``target`` or appended to it."""
    result = spark.sql(text, args=params, **tables)
    result.write.mode(mode).parquet(target)
    return spark.read.parquet(target)


def sql_template(spark: SparkSession, base_dir: str, start: str = "2025-01-01 00:00:00", end: str = "2025-04-01 00:00:00",
                 target: str | None = None) -> DataFrame:
    """Saved query: events per type in [start, end), stored as a new table."""
    ev = Tables(spark, base_dir).experience_events
    return run_template(spark, EVENTS_PER_TYPE_TEMPLATE, {"start": start, "end": end}, {"events": ev},
                        target or new_run_dir(spark, "saved_query"))


DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS day, event_type, count(*) AS events FROM experience_events GROUP BY ALL
"""


def daily_event_counts(spark: SparkSession, base_dir: str, split: str = "2025-04-01 00:00:00",
                       target: str | None = None) -> DataFrame:
    """Events per day and type kept as a dataset: created from the days before ``split`` (a day start), then the
    later days (and rows without a time) appended to it by column name."""
    ev = Tables(spark, base_dir).experience_events
    path = target or new_run_dir(spark, "daily_event_counts")
    cut = F.lit(split).cast("timestamp")

    def counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.to_date("ts").alias("day"), "event_type").agg(F.count(F.lit(1)).alias("events"))

    create_dataset(counts(ev.filter(F.col("ts") < cut)), path)
    later = counts(ev.filter(~(F.col("ts") < cut) | F.col("ts").isNull()))
    insert_into_dataset(spark, later.select("events", "event_type", "day"), path)
    return spark.read.parquet(path)


def save_csv(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Save a query result (daily purchases per channel) as delimited files with a header; return the saved rows."""
    ev = Tables(spark, base_dir).experience_events
    result = ev.filter(F.col("event_type") == "commerce.purchases").groupBy(F.to_date("ts").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("commerce.revenue").alias("revenue")
    )
    path = target or new_run_dir(spark, "saved_csv")
    result.write.option("header", True).csv(path)
    return spark.read.option("header", True).schema(result.schema).csv(path)


def export_incremental(spark: SparkSession, df: DataFrame, target: str, file_type: str = "parquet",
                       compression: str | None = None, watermark=None, watermark_col: str = "received_at") -> DataFrame:
    """Export rows newer than the watermark into a new dated folder, then record the new watermark.

    Each export first notes its folder and the newest arrival it will hold in ``<target>/_watermarks``; the
    note counts once that folder is committed. So a run that stopped at any point is redone from the
    watermark before it, and committed rows are never exported twice. Watermarks are microseconds
    since 1970 in UTC, whatever the time zone of the machine; text files keep microseconds and quoted line breaks.
    Returns one row: rows_exported, new_watermark, files_written, bytes_written, seconds.
    """
    started = time.time()
    marks = f"{target}/_watermarks"
    mark = None
    if watermark is not None:
        mark = spark.range(1).select(F.unix_micros(F.lit(watermark).cast("timestamp"))).first()[0]
    elif path_exists(spark, marks):
        notes = spark.read.schema("folder string, micros long").json(marks).orderBy(F.desc("micros")).toLocalIterator()
        mark = next((n.micros for n in notes if path_exists(spark, f"{target}/{n.folder}/_SUCCESS")), None)
    arrived = F.unix_micros(watermark_col)
    rows = df if mark is None else df.filter(F.col(watermark_col) > F.timestamp_micros(F.lit(mark)))
    newest = rows.agg(F.max(arrived)).first()[0]
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    name = f"{stamp}-{uuid.uuid4().hex[:8]}"
    folder = f"{target}/{name}"
    if newest is not None:
        spark.createDataFrame([(name, newest)], "folder string, micros long").write.mode("append").json(marks)
        rows = rows.filter(F.col(watermark_col).isNull() | (F.col(watermark_col) <= F.timestamp_micros(F.lit(newest))))
        mark = newest
    obs = Observation("export")
    rows = rows.observe(obs, F.count(F.lit(1)).alias("n"))
    fmt = {"delimited": "csv"}.get(file_type, file_type)
    # default codecs: zstd for parquet, gzip for text formats
    compression = compression or {"parquet": "zstd"}.get(fmt, "gzip")
    out = rows
    if fmt == "csv":
        # delimited text has no nested types: lists and structs travel as JSON text
        for f in rows.schema.fields:
            if f.dataType.typeName() in ("array", "struct", "map"):
                out = out.withColumn(f.name, F.to_json(f.name))
    writer = out.write.format(fmt)
    if fmt == "csv":
        writer = writer.options(**DELIMITED_OPTIONS)
    if fmt in ("csv", "json"):
        writer = writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    if compression:
        writer = writer.option("compression", compression)
    writer.save(folder)
    files, size = dir_size(spark, folder)
    result = spark.createDataFrame(
        [(int(obs.get.get("n", 0)), mark, files, size, float(time.time() - started))],
        "rows_exported bigint, micros bigint, files_written bigint, bytes_written bigint, seconds double",
    )
    return result.select("rows_exported", F.timestamp_micros("micros").alias("new_watermark"), "files_written", "bytes_written", "seconds")


def export_events_incremental(spark: SparkSession, base_dir: str, file_type: str = "parquet", compression: str | None = None,
                              watermark=None, target: str | None = None) -> DataFrame:
    """First run exports every event; later runs on the same target only rows that arrived after the last watermark."""
    ev = Tables(spark, base_dir).experience_events
    return export_incremental(spark, ev, target or new_run_dir(spark, "event_exports"), file_type, compression, watermark)


UNION_TABLES_SQL = "WITH " + MESSAGES_CTE + """
SELECT 'batch' AS source, event_id, ts, event_type, device_id, NULL AS inlet_id FROM experience_events
UNION ALL SELECT 'stream', event_id, ts, event_type, NULL, inlet_id FROM msg WHERE valid
"""


def union_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch events and parsed inlet messages in one table by column name; absent columns null."""
    t = Tables(spark, base_dir)
    batch = t.experience_events.select(F.lit("batch").alias("source"), "event_id", "ts", "event_type", "device_id")
    msgs = entity_fields(decode_messages(t.stream_messages)).filter("valid")
    stream = msgs.select(F.lit("stream").alias("source"), "event_id", "ts", "event_type", "inlet_id")
    return batch.unionByName(stream, allowMissingColumns=True).select("source", "event_id", "ts", "event_type", "device_id", "inlet_id")


AUDIT_REPORT_SQL = """
SELECT event_type AS action, json_keys(props)[1] AS asset_type, count(*) AS entries FROM events
WHERE event_type IN ('signup', 'purchase', 'error') GROUP BY ALL
"""


def audit_report(spark: SparkSession, base_dir: str, actions: list[str] | None = None,
                 asset_types: list[str] | None = None, log_table: str = "events") -> DataFrame:
    """Change-log entries filtered by action and asset type, counted per pair.

    The log is read as action = event_type and asset type = the first key of the
    JSON ``props`` document.
    """
    actions = actions if actions is not None else ["signup", "purchase", "error"]
    log = Tables(spark, base_dir).__getattr__(log_table)
    entries = log.select(F.col("event_type").alias("action"), F.get(F.json_object_keys("props"), 0).alias("asset_type"))
    if actions:
        entries = entries.filter(F.col("action").isin(actions))
    if asset_types:
        entries = entries.filter(F.col("asset_type").isin(asset_types))
    return entries.groupBy("action", "asset_type").agg(F.count(F.lit(1)).alias("entries"))


QUERY_REPORT_SQL = """
SELECT event_id AS query_id, user_id AS client, ts, event_type, props FROM events
WHERE user_id IN (1, 2, 3, 5, 8, 13, 21, 34, 55, 89) AND ts > TIMESTAMP '2024-01-15 00:00:00'
ORDER BY ts DESC, event_id LIMIT 10
"""


def query_report(spark: SparkSession, base_dir: str, clients: list[int] | None = None, since: str = "2024-01-15 00:00:00",
                 top: int = 10, log_table: str = "events") -> DataFrame:
    """The newest ``top`` entries of chosen clients after ``since`` from a query log (a top-n report)."""
    clients = clients or [1, 2, 3, 5, 8, 13, 21, 34, 55, 89]
    log = Tables(spark, base_dir).__getattr__(log_table)
    recent = log.filter(F.col("user_id").isin(clients) & (F.col("ts") > F.lit(since).cast("timestamp_ntz")))
    return recent.orderBy(F.col("ts").desc(), "event_id").limit(top).select(
        F.col("event_id").alias("query_id"), F.col("user_id").alias("client"), "ts", "event_type", "props"
    )
