"""Structured Streaming jobs over arriving events and inlet messages.

Every job reads its input with ``readStream``, keeps state and progress in a
checkpoint under its run folder, and writes to idempotent sinks: file sinks, or
``foreachBatch`` writers that put micro-batch N into ``epoch=N`` so a replayed
batch overwrites itself. Each job runs with an available-now trigger and returns
the sink's current content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stitchlake.functions.identity import first_id
from stitchlake.functions.messages import decode_messages, entity_fields
from stitchlake.functions.rules import broken_rules, rules_from_catalog
from stitchlake.operators.audiences import load_audiences
from stitchlake.plans.common import DEFAULT_AS_OF
from stitchlake.session import new_run_dir
from stitchlake.sources.files import DELIMITED_OPTIONS
from stitchlake.sources.storage import dir_size, list_dir, path_exists
from stitchlake.sources.tables import Tables
from stitchlake.streaming.common import epoch_writer, latest_by_epoch, newest_rows, run_available_now, stream_table


def stream_event_metrics(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Events and revenue per event type in hourly tumbling windows of event time.

    Every micro-batch stores the counts of its own rows, and they are added up when the table is read, so a row
    counts however late it arrives and no state has to be kept for it.
    """
    run = run_dir or new_run_dir(spark, "stream_event_metrics")
    write = epoch_writer(f"{run}/counts")

    def count(batch: DataFrame, epoch: int) -> None:
        found = batch.groupBy(F.date_trunc("hour", "ts").alias("window_start"), F.coalesce("event_type", F.lit("unknown")).alias("event_type"))
        write(found.agg(F.count("*").alias("events"), F.sum("commerce.revenue").alias("revenue")), epoch)

    run_available_now(stream_table(spark, base_dir, "experience_events"), f"{run}/counts-checkpoint", batch_fn=count)
    if not path_exists(spark, f"{run}/counts"):
        return spark.createDataFrame([], "window_start timestamp, event_type string, events bigint, revenue double")
    return spark.read.parquet(f"{run}/counts").groupBy("window_start", "event_type").agg(F.sum("events").alias("events"), F.sum("revenue").alias("revenue"))


SESSION_SCHEMA = "device_id string, session_start timestamp, session_end timestamp, events bigint, purchases bigint"


def _runs(parts: DataFrame, *keys: str) -> DataFrame:
    """``parts`` with the number of the session each belongs to: a part joins those before it while it starts before they end."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    return (parts.withColumn("_reach", F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_run", F.sum(F.when(F.col("session_start") < F.col("_reach"), 0).otherwise(1))
                        .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_reach"))


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy(*keys).agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                    F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))


def stream_sessions(spark: SparkSession, base_dir: str, gap: str = "30 minutes", run_dir: str | None = None,
                    max_files: int | None = 1000) -> DataFrame:
    """Sessions per device: a session ends after ``gap`` without events.

    Each micro-batch of at most ``max_files`` files is reduced to sessions, first per device and day, so that a
    device with a large share of the events is spread over tasks. They are merged with the stored
    sessions of the same devices in the span of the batch, and the sessions that changed are upserted by
    device and start; one absorbed by an earlier session is stored again with no events. So rows
    may arrive at any time and in any order, also between runs. Rows without a time belong to no session.
    """
    run = run_dir or new_run_dir(spark, "stream_sessions")
    ev = stream_table(spark, base_dir, "experience_events", max_files).select("device_id", "ts", "event_type")
    sink, key = f"{run}/sessions", ["device_id", "session_start"]

    def upsert(batch: DataFrame, epoch: int) -> None:
        low, high = batch.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros(F.col("ts") + F.expr(f"INTERVAL {gap}")))).first()
        if low is None:
            return
        single = batch.filter("ts IS NOT NULL").select(
            "device_id", F.to_date("ts").alias("_day"), F.col("ts").alias("session_start"), (F.col("ts") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
            F.lit(1).alias("events"), F.when(F.col("event_type") == "commerce.purchases", 1).otherwise(0).alias("purchases"))
        parts = _merged(_runs(single, "device_id", "_day"), "device_id", "_day", "_run").drop("_day", "_run").withColumn("_new", F.lit(True))
        if path_exists(spark, sink):
            # a session only grows, so the newest state of each one that reaches into the span is among these rows
            log = spark.read.parquet(sink).filter((F.col("epoch") < epoch) & (F.col("session_end") > F.timestamp_micros(F.lit(low)))
                                                  & (F.col("session_start") < F.timestamp_micros(F.lit(high))))
            touched = batch.select(F.col("device_id").alias("_device")).distinct()
            stored = newest_rows(log.join(touched, F.col("device_id").eqNullSafe(F.col("_device")), "left_semi"), key).filter("events > 0")
            parts = parts.unionByName(stored.withColumn("_new", F.lit(False)))
        whole = Window.partitionBy("device_id", "_run")
        changed = (_runs(parts, "device_id").withColumn("_changed", F.max("_new").over(whole))
                   .withColumn("_first", F.min("session_start").over(whole)).filter("_changed"))
        absorbed = changed.filter("NOT _new AND session_start > _first").select(
            *key, "session_end", F.lit(0).cast("long").alias("events"), F.lit(0).cast("long").alias("purchases"))
        _merged(changed, "device_id", "_run").drop("_run").unionByName(absorbed).write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    run_available_now(ev, f"{run}/checkpoint", "append", upsert)
    return latest_by_epoch(spark, sink, key, SESSION_SCHEMA).filter("events > 0")


def stream_session_updates(spark: SparkSession, base_dir: str, run_dir: str, gap: str = "30 minutes", max_files: int | None = 1000) -> DataFrame:
    """Bring the sessions stored under ``run_dir`` up to date with the files that arrived since, and tell what became of them.

    Every session now stored, with ``new_events`` = its events from this run and ``earlier_sessions`` = the sessions stored before that it
    contains: none if it is new, several if new events joined them.
    """
    sink, key = f"{run_dir}/sessions", ["device_id", "session_start"]
    last = max((int(n.split("=")[1]) for n in list_dir(spark, sink) if n.startswith("epoch=")), default=-1)
    now = stream_sessions(spark, base_dir, gap, run_dir, max_files)
    log = spark.read.schema(f"{SESSION_SCHEMA}, epoch int").parquet(sink) if path_exists(spark, sink) else spark.createDataFrame([], f"{SESSION_SCHEMA}, epoch int")
    before = newest_rows(log.filter(F.col("epoch") <= last), key).filter("events > 0")
    none = F.lit(None)
    both = now.select(*key, F.struct("session_start", "session_end", "events", "purchases").alias("session"), none.cast("long").alias("earlier")).unionByName(
        before.select(*key, none.cast("struct<session_start:timestamp,session_end:timestamp,events:bigint,purchases:bigint>").alias("session"), F.col("events").alias("earlier")))
    # a stored session only grows, so an earlier one belongs to the last session that starts no later
    w = Window.partitionBy("device_id").orderBy("session_start", F.col("session").isNull())
    owner = both.withColumn("session", F.last("session", ignorenulls=True).over(w))
    return owner.groupBy("device_id", "session").agg(F.coalesce(F.sum("earlier"), F.lit(0)).alias("known"), F.count("earlier").alias("earlier_sessions")).select(
        "device_id", "session.*", (F.col("session.events") - F.col("known")).alias("new_events"), "earlier_sessions")


def _first_arrivals(rows: DataFrame) -> DataFrame:
    """Per event id the row that arrived first; among rows of the same arrival, known fields first, then the smallest values."""
    cols = ["ts", "received_at", "device_id", "event_type"]
    arrival = F.struct(*[x for c in ("received_at", "event_type", "device_id", "ts") for x in (F.col(c).isNull(), F.col(c))])
    return rows.groupBy("event_id").agg(F.min_by(F.struct(*cols), arrival).alias("_r")).select("event_id", "_r.*")


def stream_dedupe_events(spark: SparkSession, base_dir: str, run_dir: str | None = None, max_files: int | None = 1000) -> DataFrame:
    """One row per event_id: of repeated deliveries the first to arrive (smallest received_at) is kept;
    rows tied on arrival are decided by known fields first, then the smallest values, so reruns agree.

    Each micro-batch of at most ``max_files`` files is reduced to the first arrival of every event id it holds
    (a partial aggregate, so a hot id is combined map-side) and written to ``epoch=N``; a replayed
    batch overwrites itself. Reading the event table keeps the first arrival over all epochs, so
    a row that arrived earlier counts even when its file comes later, however long the delay. A
    micro-batch costs in proportion to its own rows, not to what was written before.
    """
    run = run_dir or new_run_dir(spark, "stream_dedupe_events")
    ev = stream_table(spark, base_dir, "experience_events", max_files).select("event_id", "ts", "received_at", "device_id", "event_type")
    write = epoch_writer(f"{run}/events")
    run_available_now(ev, f"{run}/checkpoint", "append", lambda batch, epoch: write(_first_arrivals(batch), epoch))
    if not path_exists(spark, f"{run}/events"):
        return spark.createDataFrame([], "event_id string, ts timestamp, received_at timestamp, device_id string, "
                                         "event_type string")
    return _first_arrivals(spark.read.parquet(f"{run}/events"))


PROFILE_STATE_SCHEMA = ("crm_id string, events bigint, purchases bigint, revenue double, last_event_ts timestamp, "
                        "last_event_type string")


def _event_facts(rows: DataFrame) -> DataFrame:
    """Per customer and event id: whether it is a purchase, the revenue that arrived first, the newest time and its type."""
    purchase = F.coalesce(F.col("event_type") == "commerce.purchases", F.lit(False))
    arrival = (F.col("received_at").isNull().alias("unknown"), F.col("received_at").alias("at"))
    paid = F.struct(*arrival, (-F.col("revenue")).alias("minus"))
    newest = F.struct(F.col("ts").isNull().alias("no_ts"), (-F.unix_micros("ts")).alias("minus_ts"), *arrival,
                      F.col("event_type").isNull().alias("no_type"), "event_type")
    return rows.groupBy("crm_id", "event_id").agg(
        F.max(purchase).alias("purchase"), F.min(F.when(purchase & F.col("revenue").isNotNull(), paid)).alias("paid"),
        F.max("ts").alias("ts"), F.min(newest).alias("newest"))


def _customer_state(facts: DataFrame) -> DataFrame:
    """Attributes per customer from the facts of all micro-batches, in which an event id may come several times."""
    events = facts.groupBy("crm_id", "event_id").agg(
        F.max("purchase").alias("purchase"), F.min("paid").alias("paid"), F.max("ts").alias("ts"), F.min("newest").alias("newest"))
    # of events at the same time the one with the largest id is the last
    return events.groupBy("crm_id").agg(
        F.count("event_id").alias("events"), F.count(F.when(F.col("purchase"), F.col("event_id"))).alias("purchases"),
        F.sum(-F.col("paid.minus")).alias("revenue"), F.max("ts").alias("last_event_ts"),
        F.max_by("newest.event_type", F.struct("ts", "event_id")).alias("last_event_type"))


def stream_profile_state(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running per-customer attributes, upserted by crm_id.

    Each micro-batch is reduced to facts per customer and event id and written to ``epoch=N``; then the
    customers it touched are computed anew from their facts of all epochs. So repeated event ids
    count once and a row counts however late it arrives, also between runs.
    """
    run = run_dir or new_run_dir(spark, "stream_profile_state")
    facts, state = f"{run}/facts", f"{run}/customers"
    rows = stream_table(spark, base_dir, "experience_events").select(
        first_id("identities", "CRMID").alias("crm_id"), "event_id", "event_type", "ts", "received_at",
        F.col("commerce.revenue").alias("revenue"),
    ).filter(F.col("crm_id").isNotNull())

    def upsert(batch: DataFrame, epoch: int) -> None:
        _event_facts(batch).write.mode("overwrite").parquet(f"{facts}/epoch={epoch}")
        log = spark.read.parquet(facts).filter(F.col("epoch") <= epoch)
        touched = log.filter(F.col("epoch") == epoch).select("crm_id").distinct()
        _customer_state(log.join(touched, "crm_id", "left_semi")).write.mode("overwrite").parquet(f"{state}/epoch={epoch}")

    run_available_now(rows, f"{run}/progress", "append", upsert)
    return latest_by_epoch(spark, state, ["crm_id"], PROFILE_STATE_SCHEMA)


MEMBERSHIP_SCHEMA = "audience_id string, crm_id string, qualified_at timestamp"


def stream_audience_evaluation(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                               run_dir: str | None = None) -> DataFrame:
    """Streaming audiences: qualifying events are collected from the stream; after each micro-batch the
    memberships of the customers that batch touched are recomputed from their collected events and
    upserted by customer (a touched customer's rows replace its earlier ones), so a micro-batch costs
    in proportion to the customers it carries, not to everything seen so far. An event counts however
    late it arrives, also between runs."""
    run = run_dir or new_run_dir(spark, "stream_audience_evaluation")
    t = Tables(spark, base_dir)
    auds = [a for a in load_audiences(t.audience_definitions)
            if a.evaluation == "streaming" and a.status == "active" and a.event_type is not None]
    if not auds:
        return spark.createDataFrame([], MEMBERSHIP_SCHEMA)
    end = F.lit(as_of).cast("timestamp")
    rules = spark.createDataFrame(
        [(a.audience_id, a.event_type, int(a.lookback_days or 0), int(a.min_events or 0)) for a in auds],
        "audience_id string, event_type string, lookback_days int, min_events int",
    )
    excludes = spark.createDataFrame([(a.audience_id, x) for a in auds for x in a.exclude] or [("", "")],
                                     "audience_id string, excluded string").filter(F.col("audience_id") != "")
    longest = max(int(a.lookback_days or 0) for a in auds)
    types = sorted({a.event_type for a in auds})
    ev = stream_table(spark, base_dir, "experience_events")
    qualifying = (
        ev.filter(F.col("event_type").isin(types) & (F.col("ts") < end)
                  & (F.col("ts") >= end - F.make_interval(days=F.lit(longest))))
        .select("event_id", "event_type", "ts",
                F.explode(F.filter("identities", lambda x: x["namespace"] == "CRMID")).alias("_c"))
        .select(F.col("_c.id").alias("crm_id"), "event_id", "event_type", "ts")
    )
    events_log = f"{run}/events"
    membership = f"{run}/members"

    needed = sorted({max(int(a.min_events or 0), 1) for a in auds})

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{events_log}/epoch={epoch}")
        log = spark.read.parquet(events_log).filter(F.col("epoch") <= epoch)
        touched = log.filter(F.col("epoch") == epoch).select("crm_id").distinct()
        seen = log.drop("epoch").join(touched, "crm_id", "left_semi")
        members = _stream_members(seen, rules, excludes, end, needed)
        # a row for every touched customer, so one left without memberships replaces its earlier rows
        cleared = touched.select(F.lit(None).cast("string").alias("audience_id"), "crm_id",
                                 F.lit(None).cast("timestamp").alias("qualified_at"))
        members.unionByName(cleared).write.mode("overwrite").parquet(f"{membership}/epoch={epoch}")

    run_available_now(qualifying, f"{run}/progress", "append", upsert)
    if not path_exists(spark, membership):
        return spark.createDataFrame([], MEMBERSHIP_SCHEMA)
    log = spark.read.parquet(membership)
    newest = log.groupBy("crm_id").agg(F.max("epoch").alias("epoch"))
    return log.join(newest, ["crm_id", "epoch"]).filter(F.col("audience_id").isNotNull()).select(
        "audience_id", "crm_id", "qualified_at")


def _stream_members(seen: DataFrame, rules: DataFrame, excludes: DataFrame, end, needed: list[int]) -> DataFrame:
    # per audience: distinct qualifying events inside its own lookback
    # rules hold one row per streaming audience definition (built on the driver): a proven size bound,
    # so they are broadcast instead of shuffling events on their few event types
    # an event id that came with several times counts once, from its first time inside the lookback
    q = seen.join(F.broadcast(rules), "event_type").filter(
        F.col("ts") >= end - F.make_interval(days=F.col("lookback_days"))
    ).groupBy("audience_id", "crm_id", "event_id", F.greatest(F.col("min_events"), F.lit(1)).alias("_k")).agg(F.min("ts").alias("ts"))
    # the k-th event in time order, one window per distinct k: with a literal rank bound Spark
    # keeps at most k rows per (audience, customer) before the shuffle, so a hot customer stays small
    w = Window.partitionBy("audience_id", "crm_id").orderBy("ts", "event_id")
    base = None
    for k in needed:
        ranked = q.filter(F.col("_k") == k).withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= k)
        kth = ranked.filter(F.col("_n") == k).select("audience_id", "crm_id", F.col("ts").alias("qualified_at"))
        base = kth if base is None else base.unionByName(kth)
    blocked = excludes.join(base.select(F.col("audience_id").alias("excluded"), "crm_id"), "excluded").select("audience_id", "crm_id")
    return base.join(blocked, ["audience_id", "crm_id"], "left_anti")


def stream_export_events(spark: SparkSession, base_dir: str, file_type: str = "parquet", run_dir: str | None = None) -> DataFrame:
    """Continuous export to files with a file sink; its commit log makes the output exactly once.

    Text files keep microseconds and quoted line breaks.
    """
    run = run_dir or new_run_dir(spark, "stream_export_events")
    ev = stream_table(spark, base_dir, "experience_events")
    fmt = {"delimited": "csv"}.get(file_type, file_type)
    out = ev
    options = {}
    if fmt == "csv":
        for f in ev.schema.fields:
            if f.dataType.typeName() in ("array", "struct", "map"):
                out = out.withColumn(f.name, F.to_json(f.name))
        options = dict(DELIMITED_OPTIONS)
    if fmt in ("csv", "json"):
        options["timestampFormat"] = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    run_available_now(out, f"{run}/checkpoint", "append", sink=f"{run}/files", fmt=fmt, options=options)
    rows = spark.read.format(fmt).options(**options).schema(out.schema).load(f"{run}/files").count()
    files, _ = dir_size(spark, f"{run}/files")
    return spark.createDataFrame([(rows, files)], "rows_exported bigint, files_written bigint")


INLET_EVENT_SCHEMA = ("message_id bigint, inlet_id string, received_at timestamp, event_id string, ts timestamp, "
                      "event_type string, device_id string, crm_id string, revenue double")


def stream_ingest_messages(spark: SparkSession, base_dir: str, run_dir: str | None = None, max_files: int | None = 1000) -> DataFrame:
    """Decode arriving inlet messages; usable ones become event rows, the rest go to a quarantine with their payload."""
    run = run_dir or new_run_dir(spark, "stream_ingest_messages")
    msgs = entity_fields(decode_messages(stream_table(spark, base_dir, "stream_messages", max_files)))
    rows = msgs.select(
        "message_id", "inlet_id", "received_at", "usable", "payload", "event_id", "ts", "event_type", "device_id", "crm_id",
        F.col("price_total_text").try_cast("double").alias("revenue"),
    )

    def route(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        batch.filter("usable").drop("usable", "payload").write.mode("overwrite").parquet(f"{run}/events/epoch={epoch}")
        batch.filter(~F.col("usable")).select("message_id", "payload").write.mode("overwrite").parquet(
            f"{run}/quarantine/epoch={epoch}")
        batch.unpersist()

    run_available_now(rows, f"{run}/checkpoint", "append", route)
    if not path_exists(spark, f"{run}/events"):
        return spark.createDataFrame([], INLET_EVENT_SCHEMA)
    return spark.read.parquet(f"{run}/events").drop("epoch")


def stream_validate_events(spark: SparkSession, base_dir: str, schema_id: str = "sch_event", run_dir: str | None = None,
                           max_files: int | None = 1000) -> DataFrame:
    """Validate arriving events against the schema rules; good rows to one sink, bad rows with broken rules to another."""
    run = run_dir or new_run_dir(spark, "stream_validate_events")
    t = Tables(spark, base_dir)
    rules = rules_from_catalog(t.schema_fields, schema_id)
    ev = stream_table(spark, base_dir, "experience_events", max_files)
    checked = ev.withColumn("broken", broken_rules(ev, rules))

    def route(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        batch.filter(F.size("broken") == 0).drop("broken").write.mode("overwrite").parquet(f"{run}/good/epoch={epoch}")
        batch.filter(F.size("broken") > 0).write.mode("overwrite").parquet(f"{run}/bad/epoch={epoch}")
        batch.unpersist()

    run_available_now(checked, f"{run}/checkpoint", "append", route)
    empty = F.array().cast("array<string>")
    parts = []
    if path_exists(spark, f"{run}/good"):
        parts.append(spark.read.parquet(f"{run}/good").select("event_id", "batch_id", empty.alias("broken")))
    if path_exists(spark, f"{run}/bad"):
        parts.append(spark.read.parquet(f"{run}/bad").select("event_id", "batch_id", "broken"))
    if not parts:
        return spark.createDataFrame([], "event_id string, batch_id bigint, broken array<string>")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


# Reference SQL of the final results (the stream's output once every row has arrived).

STREAM_EVENT_METRICS_SQL = """
SELECT CAST(date_trunc('hour', ts AT TIME ZONE 'UTC') AS TIMESTAMP) AS window_start, coalesce(event_type, 'unknown') AS event_type,
       count(*) AS events, sum(commerce.revenue) AS revenue FROM experience_events GROUP BY ALL
"""

STREAM_SESSIONS_SQL = """
WITH o AS (SELECT device_id, ts, event_type, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS prev FROM experience_events),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
          OVER (PARTITION BY device_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT device_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'commerce.purchases') AS purchases FROM s GROUP BY device_id, sid
"""

STREAM_DEDUPE_EVENTS_SQL = """
SELECT event_id, r.ts, r.received_at, r.device_id, r.event_type FROM (
  SELECT event_id, arg_min({'ts': ts, 'received_at': received_at, 'device_id': device_id, 'event_type': event_type},
                           (received_at, event_type IS NULL, coalesce(event_type, ''), device_id IS NULL,
                            coalesce(device_id, ''), ts IS NULL, coalesce(ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'))) AS r
  FROM experience_events GROUP BY event_id)
"""

STREAM_PROFILE_STATE_SQL = """
WITH r AS (SELECT DISTINCT list_filter(identities, lambda x: x.namespace = 'CRMID')[1].id AS crm_id, event_id, event_type, ts,
                  received_at, commerce.revenue AS revenue FROM experience_events),
p AS (SELECT crm_id, sum(revenue) AS revenue FROM (
        SELECT crm_id, event_id, arg_min(revenue, (received_at, -revenue)) AS revenue FROM r
        WHERE event_type = 'commerce.purchases' AND revenue IS NOT NULL GROUP BY crm_id, event_id) GROUP BY crm_id)
SELECT crm_id, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'commerce.purchases') AS purchases,
       any_value(p.revenue) AS revenue, max(ts) AS last_event_ts,
       arg_max({'v': event_type}, (ts, event_id)).v AS last_event_type
FROM r LEFT JOIN p USING (crm_id) WHERE crm_id IS NOT NULL GROUP BY crm_id
"""

STREAM_AUDIENCE_EVALUATION_SQL = """
WITH a AS (SELECT * FROM audience_definitions WHERE evaluation = 'streaming' AND status = 'active' AND event_type IS NOT NULL),
e AS (SELECT DISTINCT c.id AS crm_id, event_id, event_type, ts FROM (
        SELECT unnest(list_filter(identities, lambda x: x.namespace = 'CRMID')) AS c, event_id, event_type, ts FROM experience_events)),
q AS (SELECT a.audience_id, a.min_events, e.crm_id, e.ts, row_number() OVER (PARTITION BY a.audience_id, e.crm_id ORDER BY e.ts, e.event_id) AS n
      FROM a JOIN e ON e.event_type = a.event_type
      WHERE e.ts >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - to_days(CAST(a.lookback_days AS INTEGER)) AND e.ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
base AS (SELECT audience_id, crm_id, ts AS qualified_at FROM q WHERE n = greatest(min_events, 1)),
x AS (SELECT audience_id, unnest(exclude_audiences) AS excluded FROM a)
SELECT b.audience_id, b.crm_id, b.qualified_at FROM base b
WHERE NOT EXISTS (SELECT 1 FROM x JOIN base o ON o.audience_id = x.excluded AND o.crm_id = b.crm_id WHERE x.audience_id = b.audience_id)
"""
