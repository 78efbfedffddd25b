"""Training of a classifier in one task, on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, limits: dict[int, int],
                  fit: Callable[[dict[str, list]], Any]) -> Any:
    """What ``fit`` makes of at most ``limits[value]`` documents of each label value; None without any.

    ``fit`` gets lists by column, ``label`` and ``text``. It runs in a task, so the driver receives the model alone. The ids are drawn by hash and the rows come in that order, so
    the sample doesn't depend on the order of the tables. An id with several labels counts with
    the largest. The sample is bounded by ``limits``, so its ids can be broadcast and its texts fit one
    task.
    """
    known = (labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
             .filter("_id IS NOT NULL AND _label IS NOT NULL").groupBy("_id").agg(F.max("_label").alias("_label")))
    parts = [known.filter(F.col("_label") == value).orderBy(F.xxhash64("_id"), "_id").limit(most)
             for value, most in limits.items()]
    drawn = parts[0]
    for part in parts[1:]:
        drawn = drawn.unionByName(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[str, list] = {c: [] for c in ("label", "text")}
        for batch in batches:
            for c, values in rows.items():
                values.extend(batch.column(c).to_pylist())
        if rows["label"]:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows))], pa.binary())], ["model"])

    model = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .join(F.broadcast(drawn), "_id").groupBy("_id").agg(F.first("_label").alias("label"), F.min_by("_text", F.xxhash64("_text")).alias("text"))
             .repartition(1).sortWithinPartitions(F.xxhash64("_id"), "_id").drop("_id")
             .mapInArrow(run, "model binary").collect())
    return pickle.loads(model[0].model) if model else None
