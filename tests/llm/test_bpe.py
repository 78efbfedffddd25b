"""BPE ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stitchlake.llm.bpe import encode_documents, load_vocabulary

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def pair():
    return load_vocabulary(VOCABULARY), Tokenizer.from_file(VOCABULARY)


# Made-up texts: odd characters, special tokens, long runs.
TEXTS = ["", " ", "Hello, World! It's 2024 we'll see", "naïve Éèê Straße ΣΑΣ İstanbul 漢字 🙂🙂", "a\x1cb\x1fc d\x85e f",
         "x<|endoftext|>Y <|startoftext|><|endoftext|>", "<|endofte", "é ́a", "aaaa" * 3000, "'s't're", "\x00\x07", "1234567 ½ ²",
         "the " * 500, "ſt ﬁ Å"]


def check(ids, decoded, text, library):
    want = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == want
    assert decoded == library.decode(want, skip_special_tokens=False)


def test_equals_library(pair):
    own, library = pair
    r = random.Random(3)
    mixed = ["".join(r.choice("abcdeéßñ TH'!.,12\n") for _ in range(r.randint(1, 200))) for _ in range(300)]
    for text in TEXTS + mixed:
        ids = own.encode(text)
        check(ids, own.decode(ids), text, library)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, pair):
    own, library = pair
    rows = [(1, t, b"x", "y") for t in TEXTS] + [(None, None, None, None), (1, TEXTS[2], None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary, other string")
    out = encode_documents(df, own).collect()
    assert out[0].__fields__ == ["doc_id", "other", "token_ids", "decoded"]
    for (key, text, _, _), row in zip(rows, out, strict=True):
        assert row.doc_id == key
        check(bytes(row.token_ids), row.decoded, text or "", library)
    assert encode_documents(df.limit(0), own).count() == 0
