"""Token counts under a unigram vocabulary, computed once per shared prefix of the distinct pre-tokens.

A text's pre-tokens are its white-space separated words, each led by the vocabulary's word mark.
A pre-token takes the segmentation into vocabulary pieces with the best total score, found by a
forward pass over its characters. The distinct pre-tokens form a trie: each of its nodes
keeps the best score and number of pieces up to there, so a prefix that many words share is
scored once, and the node where a pre-token ends holds its count. The trie is walked in
sorted order with one path in memory at a time, whatever the number of words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.sources.tables import read_table

WORD_MARK = "▁"
KEPT = 200_000  # counts a task keeps between batches


def load_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with log probabilities.

    The file ranks its pieces by frequency; Zipf's law turns a rank into a probability.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    usable = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 10) for r in range(len(usable))))
    return {piece: -math.log(r + 10) - total for r, piece in enumerate(usable)}


def count_pieces(words: Iterable[str], pieces: dict[str, float]) -> dict[str, int]:
    """Number of pieces of every distinct word; a character outside the vocabulary counts its UTF-8 bytes."""
    longest = max(map(len, pieces), default=1)
    unknown = min(pieces.values(), default=0.0) - 10
    counts: dict[str, int] = {}
    path, scores, sizes = "", [0.0], [0]  # scores[i], sizes[i]: best segmentation of the first i characters of the path
    for word in sorted(set(words)):
        text = WORD_MARK + word
        shared = len(os.path.commonprefix((path, text)))
        del scores[shared + 1:], sizes[shared + 1:]
        for end in range(shared + 1, len(text) + 1):
            width = len(text[end - 1].encode("utf-8", "replace"))
            best, size = scores[end - 1] + unknown * width, sizes[end - 1] + width
            for start in range(max(0, end - longest), end):
                score = pieces.get(text[start:end])
                if score is not None and scores[start] + score > best:
                    best, size = scores[start] + score, sizes[start] + 1
            scores.append(best)
            sizes.append(size)
        path = text
        counts[word] = sizes[-1]
    return counts


def token_count(spark: SparkSession, text: Column, pieces: dict[str, float]) -> Column:
    """Struct column (n_words, n_tokens) for a text column; null and blank texts have none of either."""
    vocabulary = spark.sparkContext.broadcast(pieces)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        for texts in batches:
            words, tokens = [], []
            for at in range(0, len(texts), 500):
                split = [t.split() if isinstance(t, str) else [] for t in texts.iloc[at:at + 500]]
                new = set().union(*split).difference(known)
                if len(known) > KEPT:
                    known, new = {}, set().union(*split)
                known.update(count_pieces(new, vocabulary.value))
                words += map(len, split)
                tokens += [sum(map(known.__getitem__, s)) for s in split]
            yield pd.DataFrame({"n_words": words, "n_tokens": tokens}, dtype="int64")

    return count(text)


def document_token_counts(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of every document; ``model_file`` defaults to the 32k vocabulary in TOKENIZER_DIR."""
    pieces = load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", token_count(spark, F.col("text"), pieces).alias("c")).select("doc_id", "c.*")
