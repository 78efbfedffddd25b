"""Classifiers and language-model scores: held-out accuracy, odd rows, a direct computation of token counts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stitchlake.llm import lm_score, quality, toxicity
from stitchlake.llm.token_counts import WORD_MARK, count_pieces, token_count

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int"


def corpus(n=600):
    """Made-up prose; every third text holds invented insults with changed letters, every fourth is a list of marks."""
    r = random.Random(2)
    word = lambda: "".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 8)))
    rows, labels = [], []
    for i in range(n):
        words = [word() for _ in range(r.randint(30, 90))]
        if toxic := i % 3 == 0:
            for _ in range(5):
                bad = list(r.choice(["zwackhead", "dumbquark", "vixgrub"]))
                bad[r.randrange(len(bad))] = r.choice("xz*")
                words[r.randrange(len(words))] = "".join(bad)
        if poor := i % 4 == 0:
            words = [w + " |##" for w in words]
        text = " ".join(words)
        rows.append((i, text, r.choice(["en", "de"]), f"s{i % 5}", len(text), 1))
        labels.append((i, int(not poor), int(toxic)))
    odd = [(None, None, None, None, None, None), (9001, "", "en", None, 0, 1), (9002, "word " * 50_000, None, "s1", None, 1), (3, rows[3][1], "en", "s", 5, 1)]
    return rows + odd, labels + [(None, 1, 1), (9001, None, None), (5, 1, 0)]


def test_classifiers_on_held_out_rows(spark):
    rows, labels = corpus(1500)
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    seen = marks.filter("doc_id % 5 <> 0 OR doc_id IS NULL")
    bad = toxicity.toxicity_score(F.col("text"), toxicity.toxicity_model(docs, seen))
    good = quality.quality_score(quality.quality_model(docs, seen), F.col("text"), F.col("lang"), F.col("source"), F.col("n_chars"))
    out = docs.select("doc_id", bad.alias("bad"), good.alias("good")).collect()
    assert len(out) == len(rows) and all(0 <= x.bad <= 1 and 0 <= x.good <= 1 for x in out)
    held = [x for x in out if x.doc_id is not None and x.doc_id < 9000 and x.doc_id % 5 == 0]
    assert np.mean([(x.bad >= 0.5) == (x.doc_id % 3 == 0) for x in held]) > 0.9
    assert np.mean([(x.good >= 0.5) == (x.doc_id % 4 != 0) for x in held]) > 0.95


def test_every_view_passes_on_unlabelled_documents_of_each_source(spark, monkeypatch):
    monkeypatch.setattr(quality, "PER_GROUP", 3)
    rows, labels = corpus(900)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    marks = spark.createDataFrame([x for x in labels if x[0] is None or x[0] < 300], "doc_id long, quality int, toxic int")
    stored = quality.document_views(docs, "doc_id", "text", ("lang", "source", "n_chars")).persist()
    drawn = quality.drawn_labels(stored, marks, "doc_id", "quality", 4000)
    assert stored.count() == len(rows) and len(drawn) == 300
    assert len(quality.drawn_labels(stored, marks, "doc_id", "quality", 20)) == 40
    model, taken = quality.quality_model(docs, marks), drawn["row"].to_numpy()
    first = quality.confident(stored, model, taken)
    assert len(first[first["view"] == "text"]) >= 2 * 5 * 3  # both classes and all five sources
    again = quality.confident(stored, model, np.union1d(taken, first["row"]))
    assert not set(again["row"]) & set(first["row"]) and not set(taken) & set(first["row"])


def test_classifiers_without_labels_and_documents(spark):
    docs = spark.createDataFrame(corpus(10)[0], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.toxicity_model(docs, none)
    assert {r[0] for r in docs.select(toxicity.toxicity_score(F.col("text"), model)).collect()} == {0.0}
    assert quality.quality_model(docs, none) is None
    assert quality.quality_model(docs.limit(0), none) is None
    assert docs.limit(0).select(toxicity.toxicity_score(F.col("text"), model)).count() == 0


def test_loss_difference_prefers_the_target(spark):
    rows, _ = corpus(200)
    docs = spark.createDataFrame(rows, SCHEMA)
    target = docs.filter("doc_id % 4 <> 0")
    losses = lm_score.loss_table(spark, lm_score.ngram_counts(target), lm_score.ngram_counts(docs))
    scored = lm_score.loss_difference(docs, losses).collect()
    out = {r.doc_id: r for r in scored}
    assert len(scored) == len(rows)
    assert out[None][1:] == out[9001][1:] == (0.0, 0)
    assert out[5].n_tokens == len(rows[5][1])
    assert max(out[i].score for i in range(200) if i % 4) < min(out[i].score for i in range(200) if i % 4 == 0)
    assert lm_score.ngram_counts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [0, 5000, lm_score.FREQUENT])
def test_loss_difference_equals_a_direct_computation_with_exact_counts(spark, frequent):
    r = random.Random(5)  # characters drawn at random for the test
    texts = ["".join(chr(r.randrange(0x4E00, 0x9FA0)) for _ in range(4000)) for _ in range(40)] + ["aé漢" * 9, "b", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    padded = [b"\0" * 4 + (t or "").encode() for t in texts]

    def count(chosen):
        # every n-gram that ends at a token or at the last pad; the empty one counts them all
        return Counter(t[i - n:i] for t in chosen for i in range(4, len(t) + 1) for n in range(5))

    def loss(counts, gram):
        p = 1 / 256
        for n in range(1, 5):
            seen = counts[gram[-n:]]
            p = (seen + lm_score.PRIOR * p) / (max(counts[gram[-n:-1]], seen) + lm_score.PRIOR)
        return -np.log2(p)

    models = count(padded[::2]), count(padded)
    assert sum(len(g) == 4 for g in models[1]) > 200_000
    losses = lm_score.loss_table(spark, lm_score.ngram_counts(docs.filter("doc_id % 2 = 0")), lm_score.ngram_counts(docs))
    got = {x.doc_id: x.score for x in lm_score.loss_difference(docs, losses, frequent=frequent).collect()}
    for i in (0, 1, 40, 41, 42, 43):
        grams = [padded[i][e - 4:e] for e in range(5, len(padded[i]) + 1)]
        want = np.mean([loss(models[0], g) - loss(models[1], g) for g in grams]) if grams else 0
        assert abs(got[i] - want) < 1e-9


def test_token_counts_equal_a_direct_forward_pass(spark):
    r = random.Random(4)
    pieces = {WORD_MARK: -3.0} | {"".join(r.choice("abc") for _ in range(r.randint(1, 4))): -r.uniform(1, 9) for _ in range(40)}
    pieces |= {WORD_MARK + p: s - 0.5 for p, s in list(pieces.items())[1:20]}
    unknown = min(pieces.values()) - 10

    def direct(word):
        text, best = WORD_MARK + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            width = len(text[end - 1].encode())
            options = [(best[end - 1][0] + unknown * width, best[end - 1][1] + width)]
            options += [(best[s][0] + pieces[text[s:end]], best[s][1] + 1) for s in range(end) if text[s:end] in pieces]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    words = ["".join(r.choice("abcdé漢") for _ in range(r.randint(1, 12))) for _ in range(500)]
    assert count_pieces(words, pieces) == {w: direct(w) for w in words}
    texts = [None, "", " \n", " ".join(words), "abc abc"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {x.i: tuple(x.c) for x in df.select("i", token_count(spark, F.col("text"), pieces).alias("c")).collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (0, 0), 3: (500, sum(map(direct, words))), 4: (2, 2 * direct("abc"))}
