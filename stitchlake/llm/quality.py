"""Document quality from two views of a page, trained by co-training.

One classifier sees the text's content (how its characters, words and lines are made up),
the other the page's metadata (language, source, length). In every round each scores all
unlabelled documents, and the ones it is most confident about, of each class and group of sources,
join the other's training rows under the label it gave them. Both views are then calibrated on labelled documents neither
was trained on, and a last regression over the two calibrated log-odds scores every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

# Byte classes: control, space, line feed, digit, lower case, upper case, beyond ASCII, then each mark of its own.
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASS = np.zeros(256, dtype=np.int64)
for _b in range(256):
    _c = chr(_b)
    _CLASS[_b] = (6 if _b >= 128 else 1 if _c in " \t\r" else 2 if _c == "\n" else 3 if _c.isdigit() else 4 if _c.islower()
                  else 5 if _c.isupper() else 7 + _MARKS.index(_c) if _c in _MARKS else 0)
_KINDS = 7 + len(_MARKS)
_COARSE = np.minimum(np.arange(_KINDS), 7)
_SLOTS = 64  # hashed values of language and source
ROUNDS = 3
PER_GROUP = 8  # documents that a view passes on per round, class and hashed source
SURE = float(np.log(0.98 / 0.02))  # log-odds from which a view is confident
_VIEWS = ("text", "page")


def text_features(text: str | None) -> np.ndarray:
    """Content view: shares of characters and of their neighbours, word lengths, repeated words and lines."""
    text = text or ""
    kinds = _CLASS[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)]
    shares = np.bincount(kinds, minlength=_KINDS) / max(1, len(kinds))
    coarse = _COARSE[kinds]
    steps = np.bincount(coarse[:-1] * 8 + coarse[1:], minlength=64) / max(1, len(kinds)) if len(kinds) else np.zeros(64)
    words, lines = text.split(), text.split("\n")
    distinct = len(set(words)) / max(1, len(words))
    repeated = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words))
    rest = [distinct, distinct * np.log1p(len(words)), repeated, len(set(lines)) / len(lines),
            len(words) / max(1, len(text)), np.log1p(len(words)) / 10, float(not words)]
    return np.concatenate((np.sqrt(shares), np.sqrt(steps), rest))


def page_features(lang: str | None, source: str | None, length: float | None) -> np.ndarray:
    """Metadata view: hashed language and source, and the stated length on a log scale; nulls are values of their own."""
    out = np.zeros(2 * _SLOTS + 4)
    out[zlib.crc32(repr(lang).encode()) % _SLOTS] = 1
    out[_SLOTS + zlib.crc32(repr(source).encode()) % _SLOTS] = 1
    known = length is not None and length == length
    size = np.log1p(max(0.0, float(length))) / 10 if known else 0.0
    out[-4:] = size, size * size, size ** 3, float(not known)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last weight is the bias."""
    x = np.hstack((x, np.ones((len(x), 1))))
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def fit_views(rows: dict[str, tuple[np.ndarray, np.ndarray]], held: dict[str, np.ndarray], held_labels: np.ndarray) -> dict[str, np.ndarray]:
    """Weights of each view and their calibration (slope and offset) on labelled rows it was not trained on."""
    model = {}
    for v in _VIEWS:
        model[v] = fit_logistic(*rows[v])
        model[f"{v}_scale"] = fit_logistic(log_odds(held[v], model[v])[:, None], held_labels, 0.01)
    return model


def calibrated(model: dict[str, np.ndarray], text: np.ndarray, page: np.ndarray) -> np.ndarray:
    """The two views' calibrated log-odds, side by side."""
    return np.column_stack([np.clip(log_odds(log_odds(x, model[v])[:, None], model[f"{v}_scale"]), -8, 8)
                            for v, x in (("text", text), ("page", page))])


def document_views(docs: DataFrame, id_col: str, text_col: str, page_cols: tuple[str, str, str]) -> DataFrame:
    """(row, id, text, page): every document's number, its id, and its features in both views, packed."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pack = lambda rows: pa.array([f.astype(np.float32).tobytes() for f in rows], pa.binary())
            pages = zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "length")), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pack(text_features(t.as_py()) for t in batch.column("text")),
                                              pack(page_features(*p) for p in pages)], ["row", "id", "text", "page"])

    lang, source, length = page_cols
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"), F.col(length).cast("double").alias("length"))
            .mapInArrow(features, f"row long, id {docs.schema[id_col].dataType.simpleString()}, text binary, page binary"))


def drawn_labels(views: DataFrame, labels: DataFrame, id_col: str, label_col: str, most: int) -> pd.DataFrame:
    """(row, label, text, page) of at most ``most`` labelled documents of either class, drawn by the hash of their ids."""
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("id IS NOT NULL AND label IS NOT NULL")
             .groupBy("id").agg(F.max("label").alias("label")))
    by_hash = [F.xxhash64("id"), F.col("id")]
    drawn = known.filter("label = 0").orderBy(*by_hash).limit(most).unionByName(known.filter("label = 1").orderBy(*by_hash).limit(most))
    return (views.join(F.broadcast(drawn), "id").groupBy("id").agg(F.min(F.struct("row", "label", "text", "page")).alias("d"))
            .orderBy(*by_hash).select("d.*").toPandas())


def confident(views: DataFrame, model: dict[str, np.ndarray], taken: np.ndarray) -> pd.DataFrame:
    """(view, good, row, text, page): the documents that each view is surest about, all of them scored.

    At most PER_GROUP for each view, class and hashed source; rows in ``taken`` are passed over.
    """
    best = lambda found: found.sort_values(["sure", "row"], ascending=[False, True], kind="stable").groupby(["view", "good", "slot"]).head(PER_GROUP)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            text, page = (_matrix(batch.column(v)) for v in _VIEWS)
            odds = calibrated(model, text, page)
            for i, view in enumerate(_VIEWS):
                sure = np.flatnonzero((np.abs(odds[:, i]) >= SURE) & ~np.isin(batch.column("row").to_numpy(), taken))
                found = batch.take(pa.array(sure)).to_pandas().assign(
                    view=view, good=odds[sure, i] > 0, slot=page[sure, _SLOTS:2 * _SLOTS].argmax(axis=1).astype(np.int32), sure=np.abs(odds[sure, i]))
                kept = best(found if kept is None else pd.concat((kept, found)))
        if kept is not None and len(kept):
            yield pa.RecordBatch.from_pandas(kept[["view", "good", "slot", "sure", "row", "text", "page"]], preserve_index=False)

    found = views.select("row", "text", "page").mapInArrow(
        choose, "view string, good boolean, slot int, sure double, row long, text binary, page binary")
    ranked = found.withColumn("n", F.row_number().over(Window.partitionBy("view", "good", "slot").orderBy(F.desc("sure"), "row")))
    return ranked.filter(F.col("n") <= PER_GROUP).select("view", "good", "row", "text", "page").toPandas()


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    values = column.to_pylist() if isinstance(column, pa.Array) else column.tolist()
    return np.frombuffer(b"".join(values), dtype=np.float32).reshape(len(values), -1).astype(np.float64) if values else np.zeros((0, 2 * _SLOTS + 4))


def quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", length_col: str = "n_chars", label_col: str = "quality",
                  max_labelled: int = 4000) -> dict[str, np.ndarray] | None:
    """Co-train on at most ``max_labelled`` labelled documents of either class; the views label all others for one another.

    An id with several labels counts with the largest. None when the labels hold fewer than two classes, as with an
    empty table: every document then scores 1.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "document-views")
    document_views(docs, id_col, text_col, (lang_col, source_col, length_col)).write.parquet(folder)
    views = spark.read.parquet(folder)
    drawn = drawn_labels(views, labels, id_col, label_col, max_labelled)
    labelled, y = {v: _matrix(drawn[v]) for v in _VIEWS}, drawn["label"].to_numpy(dtype=float)
    held = np.arange(len(y)) % 4 == 0
    if min(len(set(y[held])), len(set(y[~held]))) < 2:
        return None
    rows = {v: (labelled[v][~held], y[~held]) for v in _VIEWS}
    aside = {v: labelled[v][held] for v in _VIEWS}
    model = fit_views(rows, aside, y[held])
    taken = drawn["row"].to_numpy(dtype=np.int64)
    for _ in range(ROUNDS):
        found = confident(views, model, taken)
        if found.empty:
            break
        taken = np.union1d(taken, found["row"].to_numpy())
        for v, other in (_VIEWS, _VIEWS[::-1]):
            new = found[found["view"] == v]
            if len(new):
                rows[other] = (np.vstack((rows[other][0], _matrix(new[other]))), np.concatenate((rows[other][1], new["good"])))
        model = fit_views(rows, aside, y[held])
    model["both"] = fit_logistic(calibrated(model, aside["text"], aside["page"]), y[held], 0.1)
    return model


def quality_score(model: dict[str, np.ndarray] | None, text: Column, lang: Column, source: Column, length: Column) -> Column:
    """Column of scores from 0 to 1 (good) from a document's text and metadata; any of them may be null."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for texts, langs, sources, lengths in batches:
            if not len(texts):
                yield pd.Series([], dtype=float)
                continue
            content = np.array([text_features(t) for t in texts])
            known = [(a if isinstance(a, str) else None, b if isinstance(b, str) else None, c)
                     for a, b, c in zip(langs, sources, lengths, strict=True)]
            odds = log_odds(calibrated(model, content, np.array([page_features(*k) for k in known])), model["both"])
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return score(text, lang.cast("string"), source.cast("string"), length.cast("double"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep (score of 0.5 or more)."""
    docs = read_table(spark, base_dir, "documents")
    model = quality_model(docs, read_table(spark, base_dir, "labels"))
    score = quality_score(model, F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars"))
    return docs.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
