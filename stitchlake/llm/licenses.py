"""Licence wording in texts, by templates with optional and replaceable regions.

A template is written in licence-template markup: ``<<optional>>...<<end>>`` encloses wording that
may be left out, ``<<any 1-6>>`` stands for one to six words of any kind. It compiles to an
automaton over words, which accepts exactly the texts whose remaining, mandatory wording
stands there word for word. All templates are followed together from each place where one can start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.sources.tables import read_table

# Phrases whose places are counted: wording and label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further wording that names a licence: template and label.
TEMPLATES = {
    "licensed under the apache license<<optional>> version 2 0<<end>>": "apache",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "permission to use copy modify and<<optional>> or<<end>> distribute this software<<optional>> and its documentation<<end>> for any purpose": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "mozilla public license<<optional>> version<<end>><<optional>> v<<end>> 2 0": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc<<optional>> <<any 1-1>> 0<<end>>": "cc-by-nc",
    "cc by sa<<optional>> <<any 1-1>> 0<<end>>": "cc-by-sa",
    "cc by nd<<optional>> <<any 1-1>> 0<<end>>": "cc-by-nd",
    "free and unencumbered software released into the public domain": "public-domain",
    "copyright<<optional>> c<<end>> <<any 1-8>> all rights reserved": "copyright-notice",
}

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")  # of UTF-8 with A-Z lower-cased: every character beyond ASCII is part of a word
_MARKUP = re.compile(r"<<(optional|end|any (\d+)-(\d+))>>|([^\s<]+)")
ANY = b""


class Automaton:
    """Steps over words for a set of templates: ``steps[state]`` maps a word (or ANY) to the next states."""

    def __init__(self, templates: dict[str, str]):
        self.steps: list[dict[bytes, set[int]]] = [{}]
        self.skips: list[set[int]] = [set()]
        self.labels: dict[int, str] = {}
        for template, label in templates.items():
            self.labels[self._compile(template)] = label
        self.closed = [self._reach(s) for s in range(len(self.steps))]
        self.first = frozenset(w for s in self.closed[0] for w in self.steps[s])

    def _state(self) -> int:
        self.steps.append({})
        self.skips.append(set())
        return len(self.steps) - 1

    def _step(self, state: int, word: bytes) -> int:
        to = self._state()
        self.steps[state].setdefault(word, set()).add(to)
        return to

    def _compile(self, template: str) -> int:
        at, opened = self._state(), []
        self.skips[0].add(at)
        for mark, least, most, word in _MARKUP.findall(template):
            if word:
                at = self._step(at, word.encode())
            elif mark == "optional":
                opened.append(at)
            elif mark == "end":
                after = self._state()
                self.skips[at].add(after)
                self.skips[opened.pop()].add(after)
                at = after
            else:
                after = self._state()
                for n in range(1, int(most) + 1):
                    at = self._step(at, ANY)
                    if n >= int(least):
                        self.skips[at].add(after)
                at = after
        return at

    def _reach(self, state: int) -> frozenset[int]:
        seen, stack = {state}, [state]
        while stack:
            for s in self.skips[stack.pop()] - seen:
                seen.add(s)
                stack.append(s)
        return frozenset(seen)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, str]]:
        """(first word, word after the last, label) of each template at each place; the longest wording counts."""
        if self.first.isdisjoint(words):
            return
        for start, word in enumerate(words):
            if word not in self.first:
                continue
            states, at, found = self.closed[0], start, {}
            while states and at < len(words):
                ahead: set[int] = set()
                for s in states:
                    for key in (words[at], ANY):
                        for to in self.steps[s].get(key, ()):
                            ahead |= self.closed[to]
                states, at = ahead, at + 1
                found.update((self.labels[s], at) for s in states if s in self.labels)
            yield from ((start, end, label) for label, end in found.items())


def license_wording(text: Column, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> Column:
    """Struct column of the licence wording in a text column.

    n_words; n_base: places of the phrases; first_word and last_word: smallest and largest word
    at which one starts, from 0, or null; base_labels and labels: distinct labels of the phrases,
    and of phrases and templates, sorted and joined by commas; score: share of the words that belong to
    licence wording. A null or empty text has no words, empty labels and score 0.
    """
    base = Automaton(PHRASES if phrases is None else phrases)
    more = Automaton(TEMPLATES if templates is None else templates)

    def scan(text: str | None) -> tuple:
        words = _WORDS.findall(text.encode("utf-8", "replace").lower()) if isinstance(text, str) else []
        places = list(base.matches(words))
        others = list(more.matches(words))
        covered: set[int] = set()
        for start, end, _ in places + others:
            covered.update(range(start, end))
        starts = [p[0] for p in places]
        known = {p[2] for p in places}
        return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(known)),
                ",".join(sorted(known | {p[2] for p in others})), len(covered) / max(1, len(words)))

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame([scan(t) for t in texts], columns=names)
            yield out.astype({c: "Int64" for c in names[:4]} | {"score": "float64"})

    return find(text)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence wording of every document."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", license_wording(F.col("text")).alias("found")).select("doc_id", "found.*")
