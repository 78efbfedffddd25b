"""Byte-pair encoding and decoding of documents with a published vocabulary file.

A word's adjacent pairs stand in a segment tree of merge ranks: the root names the leftmost
pair of the lowest rank, and a merge changes three leaves, each in logarithmic time. So a
run of a million letters costs little more per letter than a short word. Words recur, so a
worker keeps the ids of those it has seen, up to a bounded number.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stitchlake.sources.tables import read_table

KEPT = 800_000  # words whose ids a worker keeps
ROWS = 256  # documents sent back to Spark at once
# White space of the vocabulary's patterns; Python's own also holds the separators \x1c to \x1f.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NONE = 1 << 62


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where it has one, else the next above 255."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class WordBpe:
    """Vocabulary of a BPE with word ends: lower-cased NFC text, white space dropped."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.ids.update({t["content"]: t["id"] for t in parts["added_tokens"]})
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {self.ids[a] << 20 | self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.pattern: str = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.marks: list[str] = [t["content"] for t in parts["added_tokens"]]
        letters = _byte_letters()
        self.inner = [self.ids[c] for c in letters]
        self.last = [self.ids[c + self.suffix] for c in letters]
        self._prepare()

    def _prepare(self) -> None:
        self.words = regex.compile(self.pattern.replace(r"\s", _SPACE))
        self.special = re.compile("(" + "|".join(map(re.escape, self.marks)) + ")")
        self.tokens = np.full(max(self.ids.values()) + 1, "", dtype=object)
        for token, i in self.ids.items():
            self.tokens[i] = token
        self.known: dict[str, bytes] = {}  # by white-space separated word
        self.pieces: dict[str, bytes] = {}  # by run of letters, digit or run of marks in it

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "special", "tokens", "known", "pieces")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges, lowest rank first and leftmost among equals, until no pair can merge."""
        n, rank = len(symbols), self.ranks.get
        if n < 2:
            return symbols
        width = 1
        while width < n - 1:
            width *= 2
        tree = [_NONE] * (2 * width)  # leaf i: rank of the pair that starts at symbol i, then i to break ties
        for i in range(n - 1):
            found = rank(symbols[i] << 20 | symbols[i + 1])
            if found is not None:
                tree[width + i] = found << 32 | i
        for k in range(width - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != _NONE:
            i = tree[1] & 0xFFFFFFFF
            j = after[i]
            symbols[i] = new = self.merged[tree[1] >> 32]
            symbols[j] = -1
            after[i] = k = after[j]
            here = left = None
            if k < n:
                before[k] = i
                here = rank(new << 20 | symbols[k])
            changes = [(i, _NONE if here is None else here << 32 | i)]
            if j < n - 1:
                changes.append((j, _NONE))
            h = before[i]
            if h >= 0:
                left = rank(symbols[h] << 20 | new)
                changes.append((h, _NONE if left is None else left << 32 | h))
            for leaf, value in changes:
                k = width + leaf
                tree[k] = value
                while k > 1:
                    other = tree[k ^ 1]
                    if other < value:
                        value = other
                    k >>= 1
                    if tree[k] == value:
                        break
                    tree[k] = value
        return [x for x in symbols if x >= 0]

    def encode_word(self, word: str) -> bytes:
        """Ids of a run without white space, as little-endian 32-bit integers."""
        text = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
        out = []
        for piece in self.words.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                data = piece.encode("utf-8", "replace")
                merged = self.merge([self.inner[b] for b in data[:-1]] + [self.last[data[-1]]])
                ids = self.pieces[piece] = struct.pack(f"<{len(merged)}I", *merged)
            out.append(ids)
        return b"".join(out)

    def _encode_plain(self, text: str) -> bytes:
        split = regex.split(f"[{_SPACE}]+", text) if re.search("[\x1c-\x1f]", text) else text.split()
        known = self.known
        new = set(split).difference(known)
        if len(known) + len(new) > KEPT:
            known.clear()
            self.pieces.clear()
            new = set(split)
        for word in new:
            known[word] = self.encode_word(word)
        return b"".join(map(known.__getitem__, split))

    def encode(self, text: str) -> bytes:
        """Ids of a text; the vocabulary's special tokens are found as they stand."""
        if not any(m in text for m in self.marks):
            return self._encode_plain(text)
        return b"".join(np.array([self.ids[p]], dtype="<u4").tobytes() if p in self.marks else self._encode_plain(p)
                        for p in self.special.split(text))

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, separated by blanks."""
        return " ".join(self.tokens[np.frombuffer(ids, dtype="<u4")].tolist())


def load_vocabulary(path: str) -> WordBpe:
    with open(path, encoding="utf-8") as f:
        return WordBpe(f.read())


def encode_documents(docs: DataFrame, vocabulary: WordBpe, text_col: str = "text", ids_col: str = "token_ids",
                     decoded_col: str | None = "decoded") -> DataFrame:
    """``docs`` with its texts replaced by packed token ids and, unless None, the text decoded from them.

    Ids are little-endian unsigned 32-bit integers in one binary value. Null and empty texts have
    no ids and decode to an empty text. A column of ``docs`` that has the name of a new one is replaced.
    """
    new = [T.StructField(ids_col, T.BinaryType())] + ([T.StructField(decoded_col, T.StringType())] if decoded_col else [])
    kept = [f for f in docs.schema.fields if f.name not in (text_col, ids_col, decoded_col)]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                ids: list[bytes] = []
                size, first = 0, at
                while at < batch.num_rows and len(ids) < ROWS and size < 8 << 20:
                    ids.append(bpe.encode(batch.column(text_name)[at].as_py() or ""))
                    size += len(ids[-1])
                    at += 1
                columns = [batch.column(f.name).slice(first, at - first) for f in kept] + [pa.array(ids, pa.binary())]
                if decoded_col:
                    columns.append(pa.array([bpe.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept + new])

    text_name = "_text_to_encode"
    return (docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(text_col).cast("string").alias(text_name))
            .mapInArrow(encode, T.StructType(kept + new)))


def encoded_digests(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    ``vocabulary_file`` defaults to the 49k word vocabulary in TOKENIZER_DIR.
    """
    vocabulary = load_vocabulary(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
