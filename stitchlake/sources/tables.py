"""Readers for the platform tables stored as parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stitchlake.session import ensure_utc

PLATFORM_TABLES = (
    "experience_events",
    "profile_fragments",
    "identity_links",
    "ingest_batches",
    "flow_runs",
    "stream_messages",
    "consumer_requests",
    "dataset_registry",
    "dataflows",
    "schema_fields",
    "audience_definitions",
    "usage_policies",
    "link_removals",
    "merge_policies",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the parquet scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def read_dataset(spark: SparkSession, paths: str | list[str], merge_schema: bool = False) -> DataFrame:
    """Many parquet files or folders read as one table.

    With ``merge_schema`` the schemas of all files are merged, so a column that
    only some files carry is null in the rows of the others.
    """
    ensure_utc(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("mergeSchema", "true" if merge_schema else "false").parquet(*paths)


class Tables:
    """Lazy access to the tables of one base folder: ``Tables(spark, d).profile_fragments``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
