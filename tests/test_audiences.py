"""Audience evaluation rules on small profile and event frames (made-up customers for the tests)."""

import datetime as dt

from stitchlake.operators import audiences as aud
from stitchlake.plans import audiences as plans

FRAG = ("fragment_id bigint, crm_id string, dataset_id string, ts timestamp, "
        "home struct<country_code: string>, loyalty struct<tier: string, points: bigint>")
EV = "event_id string, event_type string, ts timestamp, identities array<struct<namespace: string, id: string>>"
T0 = dt.datetime(2025, 6, 1)


def frames(spark):
    frags = spark.createDataFrame([
        (1, "c1", "d1", T0, ("DE",), ("gold", 10)),
        (2, "c1", "d2", T0 + dt.timedelta(days=1), (None,), ("silver", None)),  # newer, null country keeps DE
        (3, "c2", "d1", T0, ("FR",), None),
        (4, "c3", "d1", T0, (None,), ("gold", 200)),
        (5, None, "d1", T0, ("DE",), ("gold", 1)),  # no customer key: ignored
    ], FRAG)
    def crm(c):
        return [("ECID", "e"), ("CRMID", c)]

    events = spark.createDataFrame([
        ("e1", "buy", T0 + dt.timedelta(days=5), crm("c1")),
        ("e1", "buy", T0 + dt.timedelta(days=5), crm("c1")),  # repeated delivery counts once
        ("e2", "buy", T0 + dt.timedelta(days=6), crm("c2")),
        ("e3", "buy", T0 - dt.timedelta(days=60), crm("c3")),  # outside the lookback
    ], EV)
    return frags, events


def test_conditions_events_include_exclude(spark):
    frags, events = frames(spark)
    defs = [
        aud.Audience("de", conditions=[("home.country_code", "=", "DE")]),
        aud.Audience("tier", conditions=[("loyalty.tier", "in", "silver,platinum")]),
        aud.Audience("points", conditions=[("loyalty.points", ">=", "100")]),
        aud.Audience("buyers", event_type="buy", min_events=1, lookback_days=30),
        aud.Audience("idle", event_type="buy", min_events=0, lookback_days=30),
        aud.Audience("de_buyers", include=["de", "buyers"]),
        aud.Audience("not_buyers", conditions=[], exclude=["buyers"]),
        aud.Audience("loop", include=["loop2"], status="active"),
        aud.Audience("loop2", include=["loop"], status="inactive"),
    ]
    got = {(r.audience_id, r.crm_id) for r in aud.evaluate(frags, events, defs, dt.datetime(2025, 6, 20)).collect()}
    def members(a):
        return {c for x, c in got if x == a}

    assert members("de") == {"c1"}
    assert members("tier") == {"c1"}
    assert members("points") == {"c3"}
    assert members("buyers") == {"c1", "c2"}
    assert members("idle") == {"c3"}
    assert members("de_buyers") == {"c1"}
    assert members("not_buyers") == {"c3"}
    assert members("loop") == set() and members("loop2") == set()


def test_compose_laws(spark):
    m = spark.createDataFrame([("a", "c1"), ("a", "c2"), ("b", "c2"), ("b", "c3"), ("x", "c3")], "audience_id string, crm_id string")
    one = {r.crm_id for r in aud.compose(m, ["a", "b"], ["b"], ["x"]).collect()}
    two = {r.crm_id for r in aud.compose(m, ["b", "a", "a"], ["b", "b"], ["x", "x"]).collect()}
    assert one == two == {"c2"}


def test_split_shares_follow_weights(spark):
    m = spark.createDataFrame([(f"c{i}",) for i in range(5000)], "crm_id string")
    got = aud.split(m, {"a": 50, "b": 30, "c": 20}, "salt").groupBy("split").count().collect()
    share = {r.split: r["count"] / 5000 for r in got}
    assert abs(share["a"] - 0.5) < 0.03 and abs(share["b"] - 0.3) < 0.03 and abs(share["c"] - 0.2) < 0.03


def test_a_destination_is_sent_changes_once(spark, scratch):
    content = lambda rows: spark.createDataFrame([("f", "a", *r) for r in rows], "flow_id string, audience_id string, crm_id string, email_sha256 string")
    sent = lambda rows: sorted((r.crm_id, r.action, r.email_sha256) for r in plans.send_changes(spark, content(rows), scratch).collect())
    assert sent([("1", "x"), ("2", None), ("3", "z")]) == [("1", "add", "x"), ("2", "add", None), ("3", "add", "z")]
    assert sent([("1", "y"), ("2", None), ("4", None)]) == [("1", "update", "y"), ("3", "remove", "z"), ("4", "add", None)]
    assert sent([("1", "y"), ("2", None), ("4", None)]) == []
    assert sent([("1", None), ("3", "z")]) == [("1", "update", None), ("2", "remove", None), ("3", "add", "z"), ("4", "remove", None)]
    assert sorted((r.crm_id, r.email_sha256) for r in plans.sent_content(spark, scratch).collect()) == [("1", None), ("3", "z")]
