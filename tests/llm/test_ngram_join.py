"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from stitchlake.llm.ngram_join import linked_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)}


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 80 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, (key, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(key)
    smallest = {g: min((k for k in keys if k is not None), default=None) for g, keys in groups.items()}
    return [(key, len(sets[i]), smallest[root(i)]) for i, (key, _) in enumerate(rows)]


def corpus(seed, copies, edits):
    """Made-up word lists: groups of edited copies, a passage shared by unlike texts, and odd texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    texts = []
    for _ in range(4):
        base = [word() for _ in range(r.randint(20, 120))]
        for _ in range(copies):
            t = list(base)
            for _ in range(r.randint(0, edits)):
                t[r.randrange(len(t))] = word()
            texts.append(" ".join(t))
    passage = " ".join(word() for _ in range(30))
    texts += [f"{' '.join(word() for _ in range(r.randint(2, 40)))} {passage}" for _ in range(15)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "one two", "É é", "é é", "a b c d e", "A b\tc\nd E", "word " * 400]
    r.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def found(spark, rows, columns="doc_id long, text string"):
    out = linked_documents(spark.createDataFrame(rows, columns)).collect()
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in out), key=str)


@pytest.mark.parametrize(("seed", "copies", "edits"), [(1, 12, 3), (2, 25, 8)])
def test_groups_equal_brute_force(spark, seed, copies, edits):
    rows = corpus(seed, copies, edits)
    assert found(spark, rows) == sorted(expected(rows), key=str)


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "A B C D E F"), (7, "other words here"),
            (None, "alone"), (8, None)]
    assert found(spark, rows) == sorted(expected(rows), key=str)
    wide = spark.createDataFrame([(r[0], r[1], 1, "x", 2) for r in rows],
                                 "doc_id long, text string, set_id int, token string, n int")
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in linked_documents(wide).collect()), key=str) == sorted(expected(rows), key=str)


def test_empty_table(spark):
    assert found(spark, []) == []
