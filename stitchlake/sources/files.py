"""File sources and sinks: uploaded delimited and JSON files, landing folders of delimited, JSON or parquet files."""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.sources.storage import is_dir, list_dir

# Options of the delimited files the platform exchanges: header line, comma, double quotes doubled inside values.
DELIMITED_OPTIONS = {"header": "true", "sep": ",", "quote": "\"", "escape": "\"", "multiLine": "true", "encoding": "UTF-8",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_landing(spark: SparkSession, path: str, file_type: str = "delimited", recursive: bool = True,
                 options: dict | None = None) -> DataFrame:
    """Read every file of a landing folder into one table, with ``source_file`` for each row.

    Delimited files are read with every column as text. Their columns go by the names in each file's own header, so files may
    order them differently; a column that a file lacks is null in its rows. Without ``recursive``
    only the files directly in the folder are read.
    """
    fmt = {"delimited": "csv"}.get(file_type, file_type)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**DELIMITED_OPTIONS)
    if fmt == "json":
        reader = reader.option("multiLine", (options or {}).get("multiLine", "false"))
    reader = reader.options(**(options or {}))
    if recursive:
        reader, found = reader.option("recursiveFileLookup", "true"), path
    else:
        files = [f"{path.rstrip('/')}/{name}" for name in list_dir(spark, path) if name[0] not in "._"]
        found = _exact([f for f in files if not is_dir(spark, f)])
    groups = [found]
    if fmt == "csv" and str((options or {}).get("header", "true")).lower() == "true":
        groups = _by_header(spark, found, recursive) or groups
    parts = [reader.load(group).withColumn("source_file", F.col("_metadata.file_path")) for group in groups]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _exact(files: list[str]) -> list[str]:
    """Paths in which no character counts as a pattern."""
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in files]


def _by_header(spark: SparkSession, path: str | list[str], recursive: bool) -> list[list[str]]:
    """Files grouped by their first line; empty when all share one, so that they can be read together."""
    lines = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path).filter("_metadata.file_block_start = 0")
    first = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("n")).groupBy("file").agg(
        F.min_by("value", "n").alias("header"))
    first = first.persist()
    try:
        if first.select("header").distinct().limit(2).count() < 2:
            return []
        return [_exact(sorted(unquote(f) for f in r.files)) for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()]
    finally:
        first.unpersist()


def read_delimited(spark: SparkSession, path: str | list[str], delimiter: str = ",", quote: str = "\"",
                   escape: str = "\"", charset: str = "UTF-8", header: bool = True, schema=None) -> DataFrame:
    """Uploaded delimited files as a table; without ``schema`` every column is text.

    Values may span lines inside quotes; blanks around values are kept.
    """
    reader = spark.read.options(**{**DELIMITED_OPTIONS, "sep": delimiter, "quote": quote, "escape": escape,
                                   "encoding": charset, "header": "true" if header else "false"})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str | list[str], multi_line: bool = False, schema=None,
              charset: str = "UTF-8") -> DataFrame:
    """JSON files as a table: one record per line, or with ``multi_line`` one document per file
    (a record or an array of records)."""
    reader = spark.read.option("multiLine", "true" if multi_line else "false").option("encoding", charset)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write delimited text with a header line (lists and structs as JSON text)."""
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() in ("array", "struct", "map"):
            out = out.withColumn(f.name, F.to_json(f.name))
    out.write.mode(mode).options(**DELIMITED_OPTIONS).csv(path)
