"""Shared pieces of the streaming jobs: sources, available-now runs, idempotent per-epoch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.sources.storage import is_dir, path_exists
from stitchlake.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a stream of arriving files (schema taken from the stored files)."""
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_dir(spark, path):
        # the file source watches folders; a table kept as one file is matched by an exact one-file pattern
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_available_now(stream: DataFrame, checkpoint: str, mode: str = "append",
                      batch_fn: Callable[[DataFrame, int], None] | None = None, sink: str | None = None,
                      fmt: str = "parquet", options: dict | None = None) -> None:
    """Process everything available, then stop. The checkpoint makes a rerun continue where the last run ended."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format(fmt).options(**(options or {})).option("path", sink)
    writer.start().awaitTermination()


def epoch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each micro-batch to ``epoch=N``; a replayed epoch overwrites itself."""
    def write(df: DataFrame, epoch: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/epoch={epoch}")

    return write


def latest_by_epoch(spark: SparkSession, path: str, keys: list[str], empty_schema: str) -> DataFrame:
    """Current rows of an upsert log written by ``epoch_writer``: per key, the row of the newest epoch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], empty_schema)
    return newest_rows(spark.read.parquet(path), keys)


def newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the newest epoch of an upsert log."""
    cols = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "epoch").alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])


def last_epoch(spark: SparkSession, path: str, empty_schema: str) -> DataFrame:
    """Rows of the newest epoch of a snapshot log (each epoch holds a full snapshot)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], empty_schema)
    log = spark.read.parquet(path)
    newest = log.agg(F.max("epoch")).first()[0]
    return log.filter(F.col("epoch") == newest).drop("epoch")

