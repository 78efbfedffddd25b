"""Licence wording against a direct search for the phrases, and templates with their regions filled or left out."""

import random
import re

from pyspark.sql import functions as F

from stitchlake.llm.licenses import PHRASES, Automaton, license_wording

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(text):
    words = WORD.findall((text or "").translate(LOWER))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_phrases_equal_direct_search(spark):
    r = random.Random(5)
    parts = ["cc", "by", "BY", "general", "public", "License", "all", "rights", "reserved", "é", "K", "-", "2"]
    texts = [" ".join(r.choice(parts) for _ in range(r.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "CC-BY", "cc_by", "ccby", "all all rights reserved", "cc by " * 3000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "i int, text string, labels int")
    for row in df.select("i", license_wording(F.col("text")).alias("f")).collect():
        f = row.f
        assert (f.n_words, f.n_base, f.first_word, f.last_word, f.base_labels) == expected(texts[row.i])
        assert set(filter(None, f.base_labels.split(","))) <= set(f.labels.split(","))
        assert 0 <= f.score <= 1
    assert df.limit(0).select(license_wording(F.col("text"))).count() == 0


def test_templates_accept_their_regions_only():
    a = Automaton({"made under<<optional>> the old<<end>> terms of <<any 1-2>> inc": "x"})
    found = lambda text: list(a.matches(text.encode().split()))
    assert found("so made under terms of acme inc now") == [(1, 7, "x")]
    assert found("made under the old terms of acme tools inc") == [(0, 9, "x")]
    assert not found("made under the terms of acme inc")
    assert not found("made under terms of inc")
    assert not found("made under terms of a b c inc")
