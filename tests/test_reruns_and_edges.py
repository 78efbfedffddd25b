"""Jobs on small tables made up for the tests, with the expected rows written by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stitchlake.functions.messages import is_single_json, parse_ts
from stitchlake.operators import audiences as aud
from stitchlake.operators.batches import follow_successors
from stitchlake.operators.catalog import diff_environments
from stitchlake.operators.graph import reachable
from stitchlake.plans import audiences, events, profiles
from stitchlake.sources.files import read_landing

from .compare import duck, rows_of, sql_rows


def test_upsert_merges_batches_that_arrive_between_runs(spark, data_root, scratch):
    """Older batches that turn up later are merged too, and a third run has nothing left to do."""
    part = f"{scratch}/part"
    os.makedirs(part)
    for table in ("dataset_registry", "ingest_batches"):
        os.symlink(f"{data_root}/sf0.01/{table}.parquet", f"{part}/{table}.parquet")
    whole = spark.read.parquet(f"{data_root}/sf0.01/profile_fragments.parquet")
    whole.filter("batch_id % 3 <> 1").write.parquet(f"{part}/profile_fragments.parquet")
    state = f"{scratch}/state"
    profiles.upsert_profiles(spark, part, state_dir=state).count()
    want = sql_rows(duck(f"{data_root}/sf0.01"), profiles.UPSERT_PROFILES_SQL)
    assert rows_of(profiles.upsert_profiles(spark, f"{data_root}/sf0.01", state_dir=state)) == want
    versions = os.listdir(state)
    assert rows_of(profiles.upsert_profiles(spark, f"{data_root}/sf0.01", state_dir=state)) == want
    assert os.listdir(state) == versions and len(versions) == 2


def test_long_chain_and_cycle_with_a_tail(spark):
    rows = [(i, i + 1 if i < 1500 else None, None) for i in range(1, 1501)]
    rows += [(2001, 2002, None), (2002, 2003, "consolidation"), (2003, 2004, None), (2004, 2002, None), (3000, 3000, None)]
    got = {r.batch_id: (r.active_batch_id, r.hops) for r in follow_successors(spark.createDataFrame(rows, "batch_id long, successor_id long, replay_reason string")).collect()}
    assert all(got[i] == (1500, 1500 - i) for i in range(1, 1501))
    # 2001, 2002, 2003, 2004, 2002: the repeated batch is a consolidation, so the one before it is active
    assert got[2001] == (2004, 3) and got[2002] == (2004, 2)
    assert got[2003] == (2003, 3) and got[2004] == (2004, 3) and got[3000] == (3000, 1)


def test_reachable_has_no_depth_limit(spark):
    edges = spark.createDataFrame([(f"n{i:02}", f"n{i + 1:02}") for i in range(60)], "src string, dst string")
    assert reachable(edges, spark.createDataFrame([("n00",)], "root string")).agg(F.max("depth")).first()[0] == 60


@pytest.mark.parametrize(("text", "single"), [
    ('{"a": 1}', True), (' \n\t{"a": 1}\r\n', True), ('{"a": 1} {"b": 2}', False), ('{"a": 1},{"b": 2}', False), ('[1, 2]', True), ('1', True),
    ('"x"', True), ('1]', False), ('', False), ('{"a": 1', False), ('null', True), ('1,"end-mark"', False), ('<html>', False), (None, False)])
def test_exactly_one_json_value(spark, text, single):
    assert spark.createDataFrame([(text,)], "t string").select(is_single_json(F.col("t"))).first()[0] is single


def test_time_without_a_date_is_null(spark):
    df = spark.createDataFrame([("12:30",), ("2025-01-02T03:04:05Z",), ("1735787045000",), ("soon",)], "t string")
    time = dt.datetime.fromtimestamp(1735787045)
    assert [r[0] for r in df.select(parse_ts(F.col("t"))).collect()] == [None, time, time, None]


def test_audience_chain_status_and_text_where_a_number_is_due(spark):
    fragments = spark.createDataFrame([(1, "c1", "d", dt.datetime(2025, 1, 1), ("7",)), (2, "c2", "d", dt.datetime(2025, 1, 1), ("AB1",))],
                                      "fragment_id long, crm_id string, dataset_id string, ts timestamp, home struct<postal_code: string>")
    log = spark.createDataFrame([], "event_id string, event_type string, ts timestamp, identities array<struct<namespace: string, id: string>>")
    defs = [aud.Audience("a0", conditions=[("home.postal_code", ">=", "5")])]
    defs += [aud.Audience(f"a{i}", include=[f"a{i - 1}", f"a{max(0, i - 2)}"]) for i in range(1, 30)]
    defs += [aud.Audience("off", status="inactive"), aud.Audience("rest", exclude=["a29"])]
    got = {(r.audience_id, r.crm_id) for r in aud.evaluate(fragments, log, defs, "2025-06-01", ["a0", "a29", "off", "rest", "unknown"]).collect()}
    assert got == {("a0", "c1"), ("a29", "c1"), ("rest", "c2")}
    assert aud.evaluate(fragments, log, defs, "2025-06-01", ["unknown"]).count() == 0


def test_environment_differences(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "dev", "schema", "same", "d", [("a", "1"), ("b", None)], t), (2, "live", "schema", "same", "d", [("b", None), ("a", "1"), ("a", "1")], t),
            (3, "dev", "schema", "gone", None, [], t), (4, "live", "dataset", "new", None, None, t),
            (5, "dev", "audience", "x", "d", [("a", "1"), ("c", "2")], t), (6, "live", "audience", "x", "d", [("a", "9"), (None, "z")], t),
            (7, "dev", "audience", "text", "one", [], t), (8, "live", "audience", "text", "old", [("q", "1")], t),
            (9, "live", "audience", "text", "two", [], t + dt.timedelta(days=1))]
    df = spark.createDataFrame(rows, "artifact_id long, environment string, kind string, name string, description string, "
                               "properties array<struct<path: string, value: string>>, modified_at timestamp")
    got = sorted(tuple(r) for r in diff_environments(df, "dev").collect())
    assert got == [("live", "audience", "text", "changed", []), ("live", "audience", "x", "changed", ["a", "c"]),
                   ("live", "dataset", "new", "added", None), ("live", "schema", "gone", "missing", None)]


def test_incremental_export_after_a_stop_keeps_text_and_time(spark, scratch):
    rows = [(1, dt.datetime(2025, 1, 1, 0, 0, 0, 123456), "two\nlines, \"quoted\""), (2, dt.datetime(2025, 1, 2), "x")]
    df = spark.createDataFrame(rows, "n long, received_at timestamp, s string")
    target = f"{scratch}/out"
    first = events.export_incremental(spark, df.filter("n = 1"), target, "csv").first()
    assert first.rows_exported == 1 and first.new_watermark == rows[0][1]
    # a run that noted its watermark and stopped before its files were committed
    spark.createDataFrame([("never-written", 1735776000000000)], "folder string, micros long").write.mode("append").json(f"{target}/_watermarks")
    assert events.export_incremental(spark, df, target, "csv").first().rows_exported == 1
    assert events.export_incremental(spark, df, target, "csv").first().rows_exported == 0
    stored = spark.read.schema(df.schema).options(header=True, multiLine=True, quote='"', escape='"').csv([f"{target}/{d}" for d in os.listdir(target) if d[0] != "_"])
    assert sorted(tuple(r) for r in stored.collect()) == rows


def test_membership_table_after_two_merges(spark, data_root, scratch):
    base, table = f"{data_root}/sf0.01", f"{scratch}/membership"
    pairs = lambda df, what="true": {(r.audience_id, r.crm_id) for r in df.filter(what).collect()}
    first = audiences.update_membership(spark, base, "2025-03-01 00:00:00", "2025-05-01 00:00:00", table)
    exits = pairs(first, "status = 'exited'")
    second = audiences.update_membership(spark, base, "2025-05-01 00:00:00", "2025-07-01 00:00:00", table)
    stored = audiences.stored_membership(spark, table)
    assert stored.count() == len(pairs(stored)) == len(pairs(second) | exits)
    assert pairs(stored, "status = 'realized'") == pairs(second, "status = 'realized'")
    assert exits - pairs(second) <= pairs(stored, "status = 'exited'")


def test_landing_folder_without_subfolders(spark, scratch):
    for name, value in (("no_ending", "a"), ("part 1.csv", "b"), ("_hidden", "c"), ("deep.er/x.csv", "d")):
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(f"v\n{value}\n")
    assert sorted(r.v for r in read_landing(spark, f"{scratch}/in", recursive=False).collect()) == ["a", "b"]
    assert sorted(r.v for r in read_landing(spark, f"{scratch}/in").collect()) == ["a", "b", "d"]


def test_landing_files_may_order_their_columns_differently(spark, scratch):
    import pathlib
    folder = pathlib.Path(scratch, "in 50%")
    (folder / "more").mkdir(parents=True)
    (folder / "one 1%.csv").write_text("a,b\n1,2\n")
    (folder / "two.csv").write_text("b,a\n20,10\n")
    (folder / "more" / "three.csv").write_text('a,c\n"x\ny",3\n')
    got = {(r.a, r.b, r.c) for r in read_landing(spark, str(folder)).collect()}
    assert got == {("1", "2", None), ("10", "20", None), ("x\ny", None, "3")}
    assert {(r.a, r.b) for r in read_landing(spark, str(folder), recursive=False).collect()} == {("1", "2"), ("10", "20")}
