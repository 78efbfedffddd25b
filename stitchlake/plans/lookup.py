"""Which batches hold an identity, and removals that read and rewrite only those batches.

A store folder holds ``lookup`` (the identities of every batch), ``batches`` (what each revision covers) and, for tables kept in the
store, their rows by batch. A change is one more revision: the newest one that covers a batch counts. A revision counts once its part of
``batches`` is complete, which is written last, so a stopped run changes nothing. Earlier revisions of a batch stay
until the owner of the folder deletes them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.functions.identity import match_value
from stitchlake.operators import governance as gov
from stitchlake.session import new_run_dir
from stitchlake.sources.storage import list_dir, path_exists, write_and_read, write_keyed
from stitchlake.sources.tables import Tables

LOOKUP_COLUMNS = ["table_name", "dataset_id", "batch_id", "namespace", "id", "rows"]
_LOOKUP_SCHEMA = "table_name string, dataset_id string, batch_id bigint, namespace string, id string, rows bigint, revision string"


def held_identities(rows: DataFrame, table_name: str) -> DataFrame:
    """Rows per dataset, batch and identity; a row that repeats an entry counts once, entries without namespace or id don't count."""
    known = F.filter("identities", lambda x: x["namespace"].isNotNull() & x["id"].isNotNull())
    entries = F.array_distinct(F.transform(known, lambda x: F.struct(x["namespace"].alias("namespace"), x["id"].alias("id"))))
    found = rows.select(F.lit(table_name).alias("table_name"), "dataset_id", F.col("batch_id").cast("long").alias("batch_id"), F.explode(entries).alias("e"))
    return found.groupBy("table_name", "dataset_id", "batch_id", "e.namespace", "e.id").agg(F.count("*").alias("rows")).select(*LOOKUP_COLUMNS)


def _revisions(spark: SparkSession, store_dir: str) -> list[str]:
    return sorted(n for n in list_dir(spark, f"{store_dir}/batches") if n.startswith("revision=") and path_exists(spark, f"{store_dir}/batches/{n}/_SUCCESS"))


def _newest(spark: SparkSession, store_dir: str) -> DataFrame:
    """(table_name, batch_id, revision): the revision in force of every batch."""
    done = [f"{store_dir}/batches/{n}" for n in _revisions(spark, store_dir)]
    listed = spark.read.schema("table_name string, batch_id bigint, revision string").option("basePath", f"{store_dir}/batches").parquet(*done)
    return listed.groupBy("table_name", "batch_id").agg(F.max("revision").alias("revision"))


def update_lookup(spark: SparkSession, store_dir: str, table_name: str, rows: DataFrame, batches: DataFrame | None = None, keep_rows: bool = False) -> None:
    """Record the identities of new or rewritten batches; with ``keep_rows`` the store keeps their rows too.

    ``rows`` are all rows of those batches. ``batches(batch_id)`` names the batches that the change covers, where some of them have no rows left or
    were deleted; by default it is those found in ``rows``.
    """
    number = int(_revisions(spark, store_dir)[-1].split("=r")[1].split("-")[0]) + 1 if _revisions(spark, store_dir) else 0
    revision = f"revision=r{number:08d}-{uuid.uuid4().hex[:8]}"
    if keep_rows:
        if batches is None:
            # the lookup needs three columns of all rows: read from one table, not from the files of every batch
            rows = rows.persist(StorageLevel.DISK_ONLY)
        write_keyed(rows, f"{store_dir}/{table_name}/{revision}", partition_by=["batch_id"])
    write_keyed(held_identities(rows, table_name), f"{store_dir}/lookup/{revision}", key=["namespace", "id"], hot_keys=True)
    covered = (rows if batches is None else batches).select(F.lit(table_name).alias("table_name"), F.col("batch_id").cast("long").alias("batch_id")).distinct()
    covered.write.parquet(f"{store_dir}/batches/{revision}")
    if keep_rows and batches is None:
        rows.unpersist()


def identity_lookup(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored lookup as it stands: LOOKUP_COLUMNS and the revision that holds the batch."""
    return spark.read.schema(_LOOKUP_SCHEMA).parquet(f"{store_dir}/lookup").join(_newest(spark, store_dir), ["table_name", "batch_id", "revision"]).select(
        *LOOKUP_COLUMNS, "revision")


def stored_rows(spark: SparkSession, store_dir: str, table_name: str) -> DataFrame:
    """The rows of a table kept in the store, as they stand."""
    current = _newest(spark, store_dir).filter(F.col("table_name") == table_name).drop("table_name")
    return spark.read.parquet(f"{store_dir}/{table_name}").join(current, ["revision", "batch_id"]).drop("revision")


def remove_identities(spark: SparkSession, store_dir: str, table_name: str, ids: DataFrame, ignore_email_case: bool = True) -> DataFrame:
    """Remove the rows that carry one of ``ids(namespace, key, scope)``, where scope is a dataset or '*' for all.

    The lookup names the batches; only their files are read, and only they are written again. Returns
    (batch_id, rows_before, rows_removed) of each.
    """
    work = new_run_dir(spark, "remove_identities")
    ids = ids.select("namespace", "key", "scope").distinct()
    key = match_value(F.col("namespace"), F.col("id")) if ignore_email_case else F.col("id")
    in_scope = (F.col("scope") == "*") | (F.col("scope") == F.col("dataset_id"))
    held = identity_lookup(spark, store_dir).filter(F.col("table_name") == table_name).withColumn("key", key).join(ids, ["namespace", "key"]).filter(in_scope)
    named = write_and_read(spark, held.groupBy("revision", "batch_id").agg(F.sum("rows").alias("held")), f"{work}/batches")
    found = named.filter("held > 0").select("revision", "batch_id").collect()
    if not found:
        return spark.createDataFrame([], "batch_id int, rows_before long, rows_removed long")
    # the folders of the named batches alone: listing those of all others takes longer than reading a few
    base = f"{store_dir}/{table_name}"
    rows = spark.read.option("basePath", base).parquet(*[f"{base}/revision={r.revision}/batch_id={r.batch_id}" for r in found]).drop("revision")
    # whether a row goes depends on its dataset and identities alone
    carriers = gov.record_identities(rows, ["dataset_id", "identities"], ignore_email_case).join(ids, ["namespace", "key"]).filter(in_scope)
    carriers = carriers.select("dataset_id", "identities", F.lit(True).alias("_gone")).distinct()
    marked = write_and_read(spark, rows.join(carriers, ["dataset_id", "identities"], "left"), f"{work}/rows")
    if named.limit(1).count():
        update_lookup(spark, store_dir, table_name, marked.filter("_gone IS NULL").drop("_gone"), named, keep_rows=True)
    return marked.groupBy("batch_id").agg(F.count("*").alias("rows_before"), F.count("_gone").alias("rows_removed"))


IDENTITY_LOOKUP_TABLE_SQL = """
WITH r AS (SELECT 'profile_fragments' AS table_name, dataset_id, batch_id, identities FROM profile_fragments
           UNION ALL SELECT 'experience_events', dataset_id, batch_id, identities FROM experience_events),
n AS (SELECT row_number() OVER () AS k, * FROM r),
e AS (SELECT DISTINCT k, table_name, dataset_id, batch_id, i.namespace AS namespace, i.id AS id FROM (SELECT * EXCLUDE identities, unnest(identities) AS i FROM n)
      WHERE i.namespace IS NOT NULL AND i.id IS NOT NULL)
SELECT table_name, dataset_id, batch_id, namespace, id, count(*) AS rows FROM e GROUP BY ALL
"""


def identity_lookup_table(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Which batches of fragments and events hold each identity, stored so that requests can go to those batches alone."""
    t = Tables(spark, base_dir)
    store_dir = store_dir or new_run_dir(spark, "identity_lookup")
    update_lookup(spark, store_dir, "profile_fragments", t.profile_fragments)
    update_lookup(spark, store_dir, "experience_events", t.experience_events)
    return identity_lookup(spark, store_dir).select(*LOOKUP_COLUMNS)


PURGE_BATCHES_SQL = """
WITH r AS (SELECT namespace, trim(value) AS v, dataset_id FROM consumer_requests WHERE kind = 'purge' AND status = 'completed'),
n AS (SELECT row_number() OVER () AS k, batch_id, dataset_id, identities FROM profile_fragments),
gone AS (SELECT DISTINCT k FROM (SELECT k, dataset_id, unnest(identities) AS i FROM n) e
         JOIN r ON r.namespace = e.i.namespace AND r.v = e.i.id AND (r.dataset_id = '*' OR r.dataset_id = e.dataset_id))
SELECT batch_id, count(*) AS rows_before, count(gone.k) AS rows_removed FROM n LEFT JOIN gone USING (k) GROUP BY batch_id HAVING count(gone.k) > 0
"""


def purge_batches(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Completed purge requests carried out on fragments stored by batch: the batches rewritten, and the rows each lost.

    Without a store yet, the fragments are stored by batch first. Batches without any of the named identities
    are neither read nor written.
    """
    t = Tables(spark, base_dir)
    store_dir = store_dir or new_run_dir(spark, "fragments_by_batch")
    if not _revisions(spark, store_dir):
        update_lookup(spark, store_dir, "profile_fragments", t.profile_fragments, keep_rows=True)
    ids = gov.request_identities(t.consumer_requests.filter("status = 'completed'"), "purge", case_insensitive_email=False)
    return remove_identities(spark, store_dir, "profile_fragments", ids.withColumnRenamed("dataset_id", "scope"), ignore_email_case=False)
