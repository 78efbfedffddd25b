"""Resampling against a plain computation over whole texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from stitchlake.llm import resampling
from stitchlake.llm.resampling import benchmark_like_documents, ngram_buckets, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def buckets(text):
    return [zlib.crc32(g.encode()) % 10_000 for g in grams(text)]


def expected(docs, target):
    found = [buckets(t) for _, t in docs]
    s, t = Counter(b for f in found for b in f), Counter(b for x in target for b in buckets(x))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for (name, _), f in zip(docs, found, strict=True):
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[:8], 16)
        rows.append([name, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0] is None, r[0]))
    for n, row in enumerate(able[:25 * len(able) // 100]):
        row[4] = n + 1
    return sorted(map(tuple, rows), key=str)


def texts(n):
    r = random.Random(8)
    words = ["Alpha", "beta", "ÄRGER", "x1", "don't", "漢字", "a-b", "\x1ftab", "Σίγμα", "--", "the"]
    return [r.choice([" ", "\n", ", "]).join(r.choice(words[i % 4:]) for _ in range(r.randint(0, 60))) for i in range(n)]


def test_spans_are_words_and_pairs(monkeypatch):
    monkeypatch.setattr(resampling, "SPANS", 7)
    for text in [None, "", "...", "one", " One,two ", *texts(60)]:
        assert sorted(ngram_buckets(None if text is None else text.encode()).tolist()) == sorted(buckets(text))


def test_equals_plain_computation(spark, scratch):
    docs = [*enumerate(texts(200)), (500, None), (501, ""), (502, "?!"), (503, "word " * 100_000)]
    target = ["alpha beta alpha beta x1", None, "", "the the"]
    spark.createDataFrame([(*d, 1, 2.0) for d in docs], "doc_id long, text string, rank int, score double").repartition(6).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_like_documents(spark, scratch).collect()), key=str) == expected(docs, target)


@pytest.mark.parametrize("empty", ["docs", "target", "both"])
def test_empty_tables_and_repeated_or_missing_ids(spark, empty):
    long = "some words about nothing " * 10
    rows = [(i, f"{long}{i}") for i in range(8)] + [(3, f"{long}3"), (None, long), (None, None)]
    docs = spark.createDataFrame([] if empty != "target" else rows, "doc_id long, text string")
    target = spark.createDataFrame([] if empty != "docs" else [("a b",)], "text string")
    got = resample(docs, target).collect()
    assert len(got) == (len(rows) if empty == "target" else 0)
    assert sorted(r.rank for r in got if r.rank) == ([1, 2] if empty == "target" else [])
