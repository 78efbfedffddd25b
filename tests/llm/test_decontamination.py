"""Benchmark passages planted in made-up documents, against exact shingle counts."""

import random
import re
from collections import Counter

from stitchlake.llm.decontamination import leaked_passages


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def similarity(a, b):
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


def best(text, item):
    words, wanted = (re.findall(r"[^\W_]+", t.lower()) for t in (text, item))
    return max((similarity(bag(words[i:i + len(wanted)]), bag(wanted)) for i in range(max(1, len(words) - len(wanted) + 1))), default=0)


def test_planted_passages_are_found_and_clean_documents_left(spark):
    r = random.Random(11)
    word = lambda: "".join(r.choice("abcdefghik") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(r.randint(12, 60)))) for i in range(20)] + [(20, "too short"), (21, None), (None, " ".join(word() for _ in range(30)))]
    docs = []
    for i in range(120):
        body = [word() for _ in range(r.randint(0, 80))]
        if i % 3 == 0:
            passage = r.choice([t for _, t in items if t and len(t) > 20]).split()
            for _ in range(r.choice([0, 0, 1, 2])):
                passage[r.randrange(len(passage))] = word()
            body[len(body) // 2:len(body) // 2] = [w.upper() + r.choice(["", ",", " -"]) for w in passage]
        docs.append((i, " ".join(body)))
    docs += [(500, None), (501, ""), (502, items[3][1]), (502, items[3][1]), (502, "another text with this id"), (None, items[4][1])]
    got = leaked_passages(spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, start int, item string"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(x.doc_id, x.item_id): x.similarity for x in got}
    assert len(found) == len(got)
    want = {(d, i): s for d, t in docs for i, item in items if t and item and len(item) > 20 and (s := best(t, item)) >= 0.8}
    assert {k: round(v, 6) for k, v in found.items()} == {k: round(v, 6) for k, v in want.items()}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert leaked_passages(docs, items).count() == 1
    assert leaked_passages(docs.limit(0), items).count() == 0
    assert leaked_passages(docs, items.limit(0)).count() == 0
