"""Batch operators on small batch tables built here."""

from stitchlake.operators import batches as bops


def test_follow_successors_chain_consolidation_missing_and_cycle(spark):
    rows = [
        (1, 2, None), (2, 3, None), (3, None, "consolidation"),  # chain ending in a consolidation
        (4, 99, None),  # successor not in the table
        (5, 6, None), (6, 5, None),  # cycle
        (7, None, "consolidation"),  # a single consolidation batch stays itself
    ]
    df = spark.createDataFrame(rows, "batch_id bigint, successor_id bigint, replay_reason string")
    got = {r.batch_id: (r.active_batch_id, r.hops) for r in bops.follow_successors(df).collect()}
    assert got[1] == (2, 1) and got[2] == (2, 0) and got[3] == (3, 0)
    assert got[4] == (4, 0)
    assert got[5] == (5, 2) and got[6] == (6, 2)
    assert got[7] == (7, 0)


def test_mapper_errors_last_occurrence_wins(spark):
    desc = ("Unable to map the value to destination path {p}. expected data type was: STRING, actual data type was: "
            "INTEGER. sourceField: src_{p} destinationField: _tenant.{p}")
    errors = [("DPMAP-MAPPER-1", desc.format(p="a.b"), 1), ("OTHER", "x", 2), ("DPMAP-MAPPER-1", desc.format(p="c.d"), 3)]
    df = spark.createDataFrame([(1, "ds", errors)], "batch_id bigint, dataset_id string, "
                               "errors array<struct<code: string, description: string, record_count: bigint>>")
    out = bops.mapper_errors(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.destination_path, r.expected_type, r.actual_type, r.source_field, r.destination_field, r.record_count) == (
        "c.d", "STRING", "INTEGER", "src_c.d", "_tenant.c.d", 3)


def test_order_spec_forms():
    assert bops.parse_order("desc:created") == [("created", False)]
    assert bops.parse_order("-created") == [("created", False)]
    assert bops.parse_order("+created") == [("created", True)]
    assert bops.parse_order("asc:a,b") == [("a", True), ("b", True)]


def test_where_props_all_conditions_and_any_of_list(spark):
    df = spark.createDataFrame([(1, "failed", 5), (2, "success", 7), (3, None, 9)], "batch_id int, status string, n int")
    got = bops.where_props(df, [("status", "==", ["failed", "success"]), ("n", ">", 5)]).collect()
    assert [r.batch_id for r in got] == [2]
