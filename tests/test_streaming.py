"""Streaming jobs on an event folder that grows between runs (files split from the stored events)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stitchlake.streaming import jobs as streaming

from .compare import duck, rows_of, sql_rows


def split_events(spark, sf001, base, months):
    ev = spark.read.parquet(f"{sf001}/experience_events.parquet")
    for m in months:
        ev.filter(F.month("ts") == m).coalesce(1).write.mode("append").parquet(f"{base}/experience_events.parquet")
    return ev.filter(F.month("ts").isin(months))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_keeps_one_earliest_arrival_per_event(spark, data_root, folder, scratch):
    base = f"{data_root}/{folder}"
    got = rows_of(streaming.stream_dedupe_events(spark, base, run_dir=f"{scratch}/run"))
    # rows tied on the earliest arrival are all acceptable, so the check is membership, not equality
    earliest = set(sql_rows(duck(base), """
        SELECT event_id, ts, received_at, device_id, event_type FROM experience_events
        QUALIFY received_at = min(received_at) OVER (PARTITION BY event_id)"""))
    ids = sql_rows(duck(base), "SELECT DISTINCT event_id FROM experience_events")
    assert sorted(r[0] for r in got) == [r[0] for r in ids]
    assert all(r in earliest for r in got)


def test_dedupe_restart_adds_only_new_events(spark, sf001, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    split_events(spark, sf001, base, [1, 2])
    first = streaming.stream_dedupe_events(spark, base, run_dir=run)
    assert first.count() == first.select("event_id").distinct().count()
    part = split_events(spark, sf001, base, [3])
    # a repeated delivery of already processed months arrives again with the new month
    spark.read.parquet(f"{sf001}/experience_events.parquet").filter(F.month("ts") == 1).limit(20).coalesce(1).write.mode(
        "append").parquet(f"{base}/experience_events.parquet")
    second = streaming.stream_dedupe_events(spark, base, run_dir=run)
    ids = spark.read.parquet(f"{sf001}/experience_events.parquet").filter(F.month("ts").isin(1, 2, 3)).select("event_id").distinct()
    assert second.count() == ids.count() == second.select("event_id").distinct().count()
    assert part.count() > 0


def test_metrics_over_growing_folder_equal_batch_result(spark, sf001, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    split_events(spark, sf001, base, [1, 2])
    streaming.stream_event_metrics(spark, base, run_dir=run)
    split_events(spark, sf001, base, [3, 4, 5, 6])
    got = streaming.stream_event_metrics(spark, base, run_dir=run)
    con = duck(base)
    con.execute(f"CREATE OR REPLACE VIEW experience_events AS SELECT * FROM read_parquet('{base}/experience_events.parquet/*.parquet')")
    assert rows_of(got) == sql_rows(con, streaming.STREAM_EVENT_METRICS_SQL)


def test_sessions_over_growing_folder_equal_batch_result(spark, sf001, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    split_events(spark, sf001, base, [1, 2, 3, 4, 5, 6])
    got = streaming.stream_sessions(spark, base, run_dir=run)
    con = duck(base)
    con.execute(f"CREATE OR REPLACE VIEW experience_events AS SELECT * FROM read_parquet('{base}/experience_events.parquet/*.parquet')")
    assert rows_of(got) == sql_rows(con, streaming.STREAM_SESSIONS_SQL)


def test_audiences_over_growing_folder_equal_batch_result(spark, sf001, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    for name in ("audience_definitions", "profile_fragments"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    split_events(spark, sf001, base, [1, 2, 3, 4])
    first = streaming.stream_audience_evaluation(spark, base, run_dir=run)
    assert first.count() >= 0
    split_events(spark, sf001, base, [5, 6])
    got = streaming.stream_audience_evaluation(spark, base, run_dir=run)
    con = duck(base)
    con.execute(f"CREATE OR REPLACE VIEW experience_events AS SELECT * FROM read_parquet('{base}/experience_events.parquet/*.parquet')")
    assert rows_of(got) == sql_rows(con, streaming.STREAM_AUDIENCE_EVALUATION_SQL)


def add_events(spark, base, rows):
    """One more file of events made up for the test: (event_id, minute of the day, minute of arrival, device, type)."""
    at = lambda m: dt.datetime(2025, 3, 1) + dt.timedelta(minutes=m)
    data = [(e, at(m), at(r), d, t) for e, m, r, d, t in rows]
    spark.createDataFrame(data, "event_id string, ts timestamp, received_at timestamp, device_id string, event_type string").coalesce(1).write.mode(
        "append").parquet(f"{base}/experience_events.parquet")
    return at


def test_sessions_grow_and_join_when_rows_come_later(spark, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    buy = "commerce.purchases"
    at = add_events(spark, base, [("1", 0, 0, "a", buy), ("2", 20, 0, "a", "x"), ("3", 70, 0, "a", None), ("4", 0, 0, None, "x"), ("5", 1430, 0, "b", "x")])
    sessions = lambda: sorted(((r.device_id or "", r.session_start, r.session_end, r.events, r.purchases)
                               for r in streaming.stream_sessions(spark, base, run_dir=run, max_files=1).collect()))
    assert sessions() == [("", at(0), at(30), 1, 0), ("a", at(0), at(50), 2, 1), ("a", at(70), at(100), 1, 0), ("b", at(1430), at(1460), 1, 0)]
    # a late row joins two sessions, one starts earlier, one goes on after midnight, one keeps its distance of 30 minutes
    add_events(spark, base, [("6", 45, 0, "a", buy), ("7", 1450, 0, "b", "x"), ("8", 30, 0, None, "x")])
    add_events(spark, base, [("9", -10, 0, "a", "x"), ("9", -10, 0, "a", "x")])
    want = [("", at(0), at(30), 1, 0), ("", at(30), at(60), 1, 0), ("a", at(-10), at(100), 6, 2), ("b", at(1430), at(1480), 2, 0)]
    assert sessions() == want
    assert sessions() == want


def test_dedupe_takes_an_earlier_arrival_from_a_later_file(spark, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    at = add_events(spark, base, [("1", 5, 9, "late", "x"), ("2", 5, 1, "first", "x")])
    streaming.stream_dedupe_events(spark, base, run_dir=run)
    add_events(spark, base, [("1", 5, 3, "early", "x"), ("2", 5, 2, "second", "x")])
    got = streaming.stream_dedupe_events(spark, base, run_dir=run).collect()
    assert sorted((r.event_id, r.device_id, r.received_at) for r in got) == [("1", "early", at(3)), ("2", "first", at(1))]


@pytest.mark.parametrize("file_type", ["json", "delimited"])
def test_text_export_counts_rows_and_data_files(spark, scratch, file_type):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    add_events(spark, base, [("1", 0, 0, "two\nlines", "x"), ("2", 0, 0, "b", "x")])
    assert tuple(streaming.stream_export_events(spark, base, file_type, run_dir=run).first()) == (2, 1)


def add_customer_events(spark, base, rows):
    """One more file of events made up for the test: (event_id, day of the event, day of arrival, type, revenue), all of customer c."""
    day = lambda n: dt.datetime(2025, 3, 1) + dt.timedelta(days=n)
    data = [(e, day(t), day(r), kind, [("CRMID", "c")], (paid,)) for e, t, r, kind, paid in rows]
    spark.createDataFrame(data, "event_id string, ts timestamp, received_at timestamp, event_type string, "
                                "identities array<struct<namespace: string, id: string>>, commerce struct<revenue: double>").coalesce(1).write.mode(
        "append").parquet(f"{base}/experience_events.parquet")
    return day


BUY = "commerce.purchases"


def test_profile_state_counts_rows_that_arrive_months_late(spark, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    state = lambda: [tuple(r) for r in streaming.stream_profile_state(spark, base, run_dir=run).collect()]
    day = add_customer_events(spark, base, [("1", 90, 90, BUY, 5.0), ("2", 91, 91, "x", None)])
    assert state() == [("c", 2, 1, 5.0, day(91), "x")]
    # far behind the newest arrival: a new purchase, and an earlier delivery of a known one with another revenue
    add_customer_events(spark, base, [("3", 1, 1, BUY, 7.0), ("1", 90, 2, BUY, 4.0)])
    assert state() == [("c", 3, 2, 11.0, day(91), "x")]
    assert state() == [("c", 3, 2, 11.0, day(91), "x")]


def test_audiences_count_events_that_arrive_months_late(spark, scratch):
    base, run = f"{scratch}/tables", f"{scratch}/run"
    row = ("buyers", "streaming", "active", None, None, BUY, 2, 365, None, None)
    spark.createDataFrame([row], "audience_id string, evaluation string, status string, ttl_days int, conditions array<struct<path: string, op: string, "
                                 "value: string>>, event_type string, min_events int, lookback_days int, include_audiences array<string>, "
                                 "exclude_audiences array<string>").write.parquet(f"{base}/audience_definitions.parquet")
    members = lambda: [tuple(r) for r in streaming.stream_audience_evaluation(spark, base, run_dir=run).collect()]
    day = add_customer_events(spark, base, [("1", 90, 90, BUY, 5.0), ("1", 91, 91, BUY, 5.0)])
    assert members() == []  # one event, delivered with two times
    add_customer_events(spark, base, [("2", 1, 1, BUY, 7.0)])
    assert members() == [("buyers", "c", day(90))]
    assert members() == [("buyers", "c", day(90))]
