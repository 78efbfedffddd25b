"""Jobs whose result is checked by a brute-force computation, a law or a round trip."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stitchlake.plans import audiences, catalog, events, ingestion, profiles
from stitchlake.streaming import jobs as streaming


@pytest.fixture(scope="module")
def fragments(sf001):
    return pq.read_table(f"{sf001}/profile_fragments.parquet").to_pylist()


def test_active_batch_matches_walk(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        rows = pq.read_table(f"{base}/ingest_batches.parquet").to_pylist()
        succ = {r["batch_id"]: r["successor_id"] for r in rows}
        reason = {r["batch_id"]: r["replay_reason"] for r in rows}
        want = {}
        for b in succ:
            path = [b]
            while True:
                s = succ.get(path[-1])
                if s is None or s not in succ:
                    break
                path.append(s)
                if s in path[:-1]:
                    break
            if reason.get(path[-1]) == "consolidation" and len(path) > 1:
                want[b] = (path[-2], len(path) - 2)
            else:
                want[b] = (path[-1], len(path) - 1)
        got = {r.batch_id: (r.active_batch_id, r.hops) for r in ingestion.active_batch(spark, base).collect()}
        assert got == want


def test_approx_profile_count_within_five_percent(spark, sf001, fragments):
    exact_profiles = len({r["crm_id"] for r in fragments if r["crm_id"] is not None})
    devices = len(set(pq.read_table(f"{sf001}/experience_events.parquet", columns=["device_id"]).column(0).to_pylist()))
    a = profiles.approx_profile_count(spark, sf001).first()
    b = profiles.approx_profile_count(spark, sf001).first()
    assert a == b
    assert abs(a.profiles - exact_profiles) <= 0.05 * exact_profiles
    assert abs(a.devices - devices) <= 0.05 * devices


def test_sample_profiles_is_reproducible(spark, sf001, fragments):
    ids = {r["crm_id"] for r in fragments if r["crm_id"] is not None}
    one = [r.crm_id for r in profiles.sample_profiles(spark, sf001, n=50, seed=1).collect()]
    again = [r.crm_id for r in profiles.sample_profiles(spark, sf001, n=50, seed=1).collect()]
    other = [r.crm_id for r in profiles.sample_profiles(spark, sf001, n=50, seed=2).collect()]
    assert len(one) == len(set(one)) == 50 and set(one) <= ids
    assert set(one) == set(again) and set(one) != set(other)


def test_profile_json_parses_back(spark, sf001, fragments):
    docs = {r.fragment_id: json.loads(r.doc) for r in profiles.profile_json(spark, sf001).collect()}
    assert len(docs) == len(fragments)
    for f in fragments:
        d = docs[f["fragment_id"]]
        assert d.get("crm_id") == f["crm_id"]
        assert (d.get("contact") or {}).get("email") == f["contact"]["email"]
        bd = f["person"]["birth_date"]
        assert (d.get("person") or {}).get("birth_date") == (bd.isoformat() if bd else None)
        assert [e["id"] for e in d.get("identities", [])] == [e["id"] for e in f["identities"]]
        assert dt.datetime.fromisoformat(d["ts"]) == f["ts"]


def test_deep_merge_fragments_brute_force(spark, sf001, fragments):
    def newest(ds):
        out = {}
        for f in fragments:
            if f["dataset_id"] == ds and f["crm_id"] is not None:
                k = (f["ts"], f["fragment_id"])
                if f["crm_id"] not in out or k > out[f["crm_id"]][0]:
                    out[f["crm_id"]] = (k, f)
        return {c: v[1] for c, v in out.items()}

    left, right = newest("ds_crm_profiles"), newest("ds_loyalty_profiles")

    def merge(a, b):
        if a is None and b is None:
            return None
        a, b = a or {}, b or {}
        return {k: (b.get(k) if b.get(k) is not None else a.get(k)) for k in (a.keys() | b.keys())}

    got = {r.crm_id: r for r in profiles.deep_merge_fragments(spark, sf001).collect()}
    assert set(got) == set(left) & set(right)
    for c, r in got.items():
        l, rr = left[c], right[c]
        assert (r.person.asDict() if r.person else None) == merge(l["person"], rr["person"])
        assert (r.loyalty.asDict() if r.loyalty else None) == merge(l["loyalty"], rr["loyalty"])
        assert [e.id for e in r.identities] == [e["id"] for e in l["identities"] + rr["identities"]]


def test_dataset_statistics_against_pandas(spark, sf001):
    pdf = pq.read_table(f"{sf001}/ingest_batches.parquet").to_pandas()
    got = {r.column: r for r in ingestion.dataset_statistics(spark, sf001).collect()}
    assert set(got) == set(pdf.columns) - {"errors"}
    for c, r in got.items():
        assert r.rows == len(pdf)
        assert r.nulls == int(pdf[c].isna().sum())
        assert r.distinct == int(pdf[c].dropna().nunique())


def test_split_audience_groups_are_stable_and_cover_members(spark, sf001):
    members = {r.crm_id for r in audiences._members(spark, sf001, chosen=["aud_newsletter"]).collect()}
    a = {r.crm_id: r.split for r in audiences.split_audience(spark, sf001).collect()}
    b = {r.crm_id: r.split for r in audiences.split_audience(spark, sf001).collect()}
    assert a == b and set(a) == members
    assert set(a.values()) <= {"control", "variant_a", "variant_b"}


def test_audience_estimate_bound_holds_for_most_salts(spark, sf001):
    exact = audiences._members(spark, sf001, chosen=["aud_newsletter"]).count()
    ok = 0
    salts = [f"s{i}" for i in range(20)]
    for salt in salts:
        r = audiences.audience_estimate(spark, sf001, "aud_newsletter", 0.1, salt).first()
        ok += abs(r.estimate - exact) <= r.bound + 1
    assert ok >= 19


def test_incremental_export_exports_each_row_once(spark, sf001, scratch):
    target = f"{scratch}/exports"
    total = spark.read.parquet(f"{sf001}/experience_events.parquet").count()
    first = events.export_events_incremental(spark, sf001, target=target).first()
    second = events.export_events_incremental(spark, sf001, target=target).first()
    assert first.rows_exported == total and second.rows_exported == 0
    assert second.new_watermark == first.new_watermark
    back = spark.read.parquet(f"{target}/2*").count()
    assert back == total
    mid = "2025-04-01 00:00:00"
    later = events.export_events_incremental(spark, sf001, file_type="json", watermark=mid, target=f"{scratch}/j").first()
    want = spark.read.parquet(f"{sf001}/experience_events.parquet").filter(F.col("received_at") > F.lit(mid).cast("timestamp")).count()
    assert later.rows_exported == want


def test_stream_export_writes_every_row(spark, sf001, scratch):
    r = streaming.stream_export_events(spark, sf001, run_dir=scratch).first()
    assert r.rows_exported == spark.read.parquet(f"{sf001}/experience_events.parquet").count()
    assert r.files_written >= 1


def test_save_csv_round_trip(spark, sf001):
    saved = events.save_csv(spark, sf001)
    assert saved.count() > 0 and saved.filter(F.col("purchases").isNull()).count() == 0


def test_retarget_mapping_replaces_tenant(spark, sf001):
    rows = catalog.retarget_mapping(spark, sf001, tenant="acme").collect()
    assert rows and all(r.destination.startswith("_acme.") for r in rows)


def test_suggest_mapping_brute_force(spark, sf001):
    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    dests = [r["path"] for r in pq.read_table(f"{sf001}/schema_fields.parquet").to_pylist() if r["schema_id"] == "sch_event"]
    got = {r.source_field: (r.destination, r.score) for r in catalog.suggest_mapping(spark, sf001).collect()}
    assert "eventType" in got and "_id" in got
    for src, (dest, score) in got.items():
        s = src.split(".")[-1].lower()
        scored = sorted(((1 - lev(s, d.split(".")[-1].lower()) / max(len(s), len(d.split(".")[-1]), 1), d) for d in dests),
                        key=lambda x: (-x[0], x[1]))
        best_score, best = scored[0]
        assert score == pytest.approx(best_score)
        assert dest == (best if best_score >= 0.5 else None)


def test_insert_into_dataset_matches_names_and_refuses_other_columns(spark, scratch):
    import pytest as _pytest

    from stitchlake.sources.storage import create_dataset, insert_into_dataset

    path = f"{scratch}/ds"
    create_dataset(spark.createDataFrame([(1, "a")], "n long, s string"), path)
    insert_into_dataset(spark, spark.createDataFrame([("b", 2)], "s string, n int"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]
    with _pytest.raises(ValueError):
        insert_into_dataset(spark, spark.createDataFrame([(3, "c", 1.0)], "n long, s string, x double"), path)
    with _pytest.raises(Exception):
        create_dataset(spark.createDataFrame([(1, "a")], "n long, s string"), path)


def test_message_fields_keep_a_key_of_two_types(spark, scratch):
    # made-up messages: ``page`` is a record in one and text in the other
    entities = ['{"page": {"url": "u", "tags": [{"t": 1}, {"k": null}]}, "n": []}', '{"page": "home", "empty": {}}']
    rows = [(i, "in", f'{{"header": {{"datasetId": "d"}}, "body": {{"xdmMeta": {{}}, "xdmEntity": {e}}}}}') for i, e in enumerate(entities)]
    spark.createDataFrame(rows, "message_id long, inlet_id string, payload string").withColumn("received_at", F.current_timestamp()).write.parquet(f"{scratch}/stream_messages.parquet")
    assert {r.source_field for r in catalog.message_fields(spark, scratch).collect()} == {"page", "page.url", "page.tags.t", "page.tags.k", "n"}
