"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word is the mean of the vectors of its character n-grams (3 to 5 bytes of UTF-8, word ends
marked), a document the mean of its distinct words and a few neutral ones, and a linear
softmax over that mean gives the score. Vectors and softmax are trained jointly in numpy. A
misspelling that training never saw shares most n-grams with the word it disguises, and so
its vector. The neutral words keep a text of two or three words from extreme scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.llm.labels import fit_on_sample
from stitchlake.llm.shingles import grouped, hash_words
from stitchlake.sources.tables import read_table

BUCKETS = 1 << 15
GRAMS = (3, 4, 5)
NEUTRAL = 20  # words of zero weight added to every document's mean
TOGETHER = 1 << 18  # bytes of text whose n-grams are held at once; they take about a hundred times their text

# What separates words: every ASCII byte that is neither a letter nor a digit.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_grams(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For texts ``a`` to ``b``: (a, b, document of each n-gram, its bucket, its share in the document's mean)."""
    encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    for a, b in grouped(encoded, TOGETHER):
        part = encoded[a:b]
        data = np.frombuffer(b" " + b" ".join(part) + b"  ", dtype=np.uint8)
        apart = _APART[data]
        value = np.where(apart, 32, data).astype(np.uint32)
        begins = ~apart & np.concatenate(([True], apart[:-1]))
        word_of = np.cumsum(begins) - 1
        starts, names = hash_words(value.astype(np.uint8).tobytes())
        words = len(starts)
        if not words:
            yield a, b, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
            continue
        ends = np.cumsum([1] + [len(t) + 1 for t in part])
        doc_of = np.searchsorted(ends, starts, side="right") - 1
        _, first = np.unique(names + doc_of.astype(np.uint64), return_index=True)
        owners, buckets = [], []
        for n in GRAMS:
            last = len(data) - n + 1
            inside = ~apart[1:last + 1]
            for j in range(2, n - 1):
                inside = inside & ~apart[j:last + j]
            at = np.flatnonzero(inside)
            code = np.full(len(at), n, dtype=np.uint32)
            for j in range(n):
                code = (code ^ value[at + j]) * np.array(16777619, dtype=np.uint32)
            code ^= code >> np.array(15, dtype=np.uint32)
            code *= np.array(0x85EBCA6B, dtype=np.uint32)
            buckets.append((code >> np.array(17, dtype=np.uint32)).astype(np.int32))
            owners.append(word_of[at + 1].astype(np.int32))
        owner, bucket = np.concatenate(owners), np.concatenate(buckets)
        distinct = np.zeros(words, dtype=bool)
        distinct[first] = True
        owner, bucket = owner[distinct[owner]], bucket[distinct[owner]]
        in_doc = np.bincount(doc_of[first], minlength=b - a) + NEUTRAL
        weight = (1.0 / np.maximum(np.bincount(owner, minlength=words), 1) / in_doc[doc_of]).astype(np.float32)
        yield a, b, doc_of[owner], bucket, weight[owner]


def train(texts: list[str], labels: np.ndarray, dims: int = 4, steps: int = 250, batch: int = 256, rate: float = 0.05,
          seed: int = 7) -> tuple[np.ndarray, float]:
    """Train vectors and softmax together; return each n-gram's part in the log-odds, and the bias.

    At scoring time softmax(W . mean of vectors) needs only W . vector of every n-gram.
    """
    rows = []
    for a, b, doc, bucket, weight in word_grams(texts):
        order = np.argsort(doc, kind="stable")
        cuts = np.searchsorted(doc[order], np.arange(b - a + 1))
        for i in range(b - a):
            mine = order[cuts[i]:cuts[i + 1]]
            ids, inverse = np.unique(bucket[mine], return_inverse=True)
            rows.append((ids.astype(np.uint16), np.bincount(inverse, weights=weight[mine], minlength=len(ids)).astype(np.float32)))
    r = np.random.default_rng(seed)
    params = [r.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32), r.normal(0, 0.5, (dims, 2)).astype(np.float32),
              np.zeros(2, np.float32)]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    target = np.eye(2, dtype=np.float32)[labels]
    scale, order = 30.0, np.zeros(0, dtype=np.int64)
    for step in range(1, steps + 1):
        if not len(order):
            order = r.permutation(len(rows))
        chosen, order = order[:batch], order[batch:]
        x = np.zeros((len(chosen), BUCKETS), np.float32)
        for i, k in enumerate(chosen):
            x[i, rows[k][0]] = rows[k][1]
        mean = x @ params[0] * scale
        logits = mean @ params[1] + params[2]
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        off = (p / p.sum(axis=1, keepdims=True) - target[chosen]) / len(chosen)
        grads = [x.T @ (off @ params[1].T) * scale, mean.T @ off, off.sum(axis=0)]
        now = rate * (1 - step / (steps + 1))
        for q, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            q -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    odds = params[1][:, 1] - params[1][:, 0]
    return (params[0] @ odds * scale).astype(np.float32), float(params[2][1] - params[2][0])


def score_texts(texts: list[str | None], parts: np.ndarray, bias: float) -> np.ndarray:
    """Probability of the toxic class for each text; a text without words gets the bias alone."""
    out = np.full(len(texts), bias, dtype=np.float64)
    for a, b, doc, bucket, weight in word_grams(texts):
        out[a:b] += np.bincount(doc, weights=parts[bucket] * weight, minlength=b - a)
    return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_toxic: int = 1500, max_clean: int = 4500) -> tuple[np.ndarray, float] | None:
    """Train on the labelled documents, at most ``max_toxic`` and ``max_clean`` of either class.

    Rows without a usable label are passed over. None when the labelled documents are not of both
    classes: nothing then tells toxic texts from clean ones.
    """
    return fit_on_sample(docs, labels, id_col, text_col, label_col, {1: max_toxic, 0: max_clean},
                         lambda rows: train(rows["text"], np.array(rows["label"])) if len(set(rows["label"])) == 2 else None)


def toxicity_score(text: Column, model: tuple[np.ndarray, float] | None) -> Column:
    """Column of scores from 0 to 1 for a text column; null, empty and wordless texts get the model's prior.

    Without a model every score is 0: nothing says that a text is toxic.
    """
    if model is None:
        return F.lit(0.0)
    parts, bias = model

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(score_texts(texts.tolist(), parts, bias))

    return score(text)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids, chosen by checksum, is held out from training.

    Without labels of both classes no document is predicted to be toxic.
    """
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity_model(docs, labels.filter(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
