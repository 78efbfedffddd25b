"""Batch ingestion writes: good rows of passing batches, quarantine with rule names, reruns replace a batch."""

import pytest
from pyspark.sql import functions as F

from stitchlake.plans import quality
from stitchlake.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rerun_with_stricter_tolerance_replaces_batches(spark, data_root, folder, scratch):
    t = Tables(spark, f"{data_root}/{folder}")
    table_dir = f"{scratch}/ingest"
    lenient = quality.ingest_batches(spark, t.experience_events, t.schema_fields, table_dir, max_bad_pct=100.0)
    assert lenient.filter(F.col("status") == "failed").count() == 0
    rows_in = t.experience_events.count()
    bad = lenient.agg(F.sum("rows_bad")).first()[0]
    assert quality.event_table(spark, table_dir).count() == rows_in - bad
    assert quality.quarantine_table(spark, table_dir).count() == bad

    strict = quality.ingest_batches(spark, t.experience_events, t.schema_fields, table_dir, max_bad_pct=0.0)
    failed = strict.filter(F.col("status") == "failed").select("batch_id")
    passed = strict.filter(F.col("status") == "success")
    events = quality.event_table(spark, table_dir)
    # a batch that failed on the rerun keeps none of the rows it stored when it passed
    assert events.join(failed, "batch_id", "left_semi").count() == 0
    assert events.count() == (passed.agg(F.sum(F.col("rows_in") - F.col("rows_bad"))).first()[0] or 0)
    q = quality.quarantine_table(spark, table_dir)
    assert q.count() == bad
    assert q.filter(F.size("broken") == 0).count() == 0
    assert q.select(F.explode("broken").alias("r")).filter(~F.col("r").contains(":")).count() == 0
