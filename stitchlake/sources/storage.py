"""Writing tables to shared storage and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def dir_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """(data files, bytes) under a folder, hidden and marker files and folders left out."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = 0
    size = 0
    root = fs.makeQualified(hpath).toUri().getPath()
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        below = st.getPath().toUri().getPath()[len(root):].split("/")
        if any(part.startswith(("_", ".")) for part in below):
            continue
        files += 1
        size += st.getLen()
    return files, size


def write_keyed(df: DataFrame, path: str, key: str | list[str] | None = None, partition_by: list[str] | None = None,
                mode: str = "errorifexists", hot_keys: bool = False) -> None:
    """Write parquet, clustered by ``key`` so later joins and lookups on it read few files.

    With ``hot_keys`` (one key may hold a large share of the rows, such as a
    cluster holding a third of all nodes) rows are placed with the ``rebalance``
    hint: rows of a key stay together, but adaptive execution splits a partition
    a hot key makes too large. Otherwise ``repartition`` is used, which Spark
    drops when the rows already arrive partitioned by the key (after an
    aggregate on it), so a result with one row per key is not shuffled twice.
    """
    keys = [key] if isinstance(key, str) else (key or [])
    out = df
    if keys:
        placed = out.hint("rebalance", *keys) if hot_keys else out.repartition(*keys)
        out = placed.sortWithinPartitions(*keys)
    elif partition_by:
        # one task per partition value where it fits; adaptive execution splits hot values
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, key: str | list[str] | None = None,
                   partition_by: list[str] | None = None, hot_keys: bool = False) -> DataFrame:
    """Materialise a result as a stored table and return the stored rows (lineage cut)."""
    write_keyed(df, path, key, partition_by, hot_keys=hot_keys)
    return spark.read.parquet(path)


def create_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save a query result as a new dataset; fails when ``path`` already holds one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def insert_into_dataset(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a stored dataset, columns matched by name and cast to the stored types.

    A column missing on either side is an error rather than a silent null.
    """
    stored = spark.read.parquet(path).schema
    missing = [f.name for f in stored.fields if f.name not in df.columns]
    extra = [c for c in df.columns if c not in stored.fieldNames()]
    if missing or extra:
        raise ValueError(f"columns differ from the dataset at {path}: missing {missing}, extra {extra}")
    aligned = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in stored.fields])
    writer = aligned.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
