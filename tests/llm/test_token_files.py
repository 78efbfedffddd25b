"""Token files against the tokenizer library, written and read back."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stitchlake.llm import token_files
from stitchlake.llm.token_files import TokenFile, WordwiseTokenizer, open_token_file, pack_documents, read_token_files, write_token_files


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_wordwise_ids_equal_those_of_whole_texts(definition, monkeypatch):
    monkeypatch.setattr(token_files, "KEPT", 500)
    library, ours = Tokenizer.from_str(definition), WordwiseTokenizer(definition)
    r = random.Random(3)
    letters = " " * 6 + "\n\n\t\r\x0b\x1c\x85\xa0　" + "ab1'st!.,;é漢αΩ🙂​"
    for i in range(20_000):
        text = "".join(r.choice(letters) for _ in range(r.randint(0, 14))) + ("<|endoftext|> b" if i % 50 == 0 else "")
        assert ours.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes(), repr(text)


def test_any_token_and_stretch_of_a_file():
    r = np.random.default_rng(2)
    documents = [r.integers(0, 1 << int(r.integers(1, 32)), int(n)).astype("<u4") for n in r.integers(0, 900, 60)]
    file = TokenFile(pa.BufferReader(pack_documents([None, None, *range(58)], [d.tobytes() for d in documents])))
    ids = np.concatenate(documents)
    assert file.tokens == len(ids) and file.names() == [None, None, *range(58)]
    assert [file.token(i) for i in range(0, len(ids), 7)] == ids[::7].tolist()
    assert all((file.document(k) == d).all() for k, d in enumerate(documents))
    for a, b in np.sort(r.integers(0, len(ids) + 1, (50, 2))).tolist():
        assert (file.stretch(a, b) == ids[a:b]).all()
    with pytest.raises(IndexError):
        file.token(len(ids))
    empty = TokenFile(pa.BufferReader(pack_documents([], [])))
    assert empty.tokens == 0 and empty.names() == [] and len(empty.stretch(0, 0)) == 0


@pytest.mark.parametrize("file_tokens", [50, 4 << 20])
def test_round_trip_in_order_of_ids(spark, scratch, monkeypatch, definition, file_tokens):
    monkeypatch.setattr(token_files, "FILE_TOKENS", file_tokens)
    texts = {i: f"Document {i} says: naïve cafés,\n\nand  more " * (i % 4) for i in range(60)} | {70: "long words " * 30_000, 71: "", 72: None}
    rows = [*texts.items(), (None, "b"), (None, "a"), (5, "again")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(*x, 1, "clash") for x in rows], "doc_id long, text string, start int, id string").repartition(5)
    files = write_token_files(df, WordwiseTokenizer(definition), f"{scratch}/t", end_id=0)
    got = sorted(read_token_files(files).collect(), key=lambda x: x.start)
    library, at = Tokenizer.from_str(definition), 0
    for found, (name, text) in zip(got, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found.doc_id, found.start, found.n_tokens) == (name, at, len(want))
        assert np.frombuffer(found.ids, dtype="<u4").tolist() == want
        at += len(want)
    last = files.orderBy("start", "file").collect()[-1]
    assert open_token_file(last.file).token(last.tokens - 1) == 0


def test_empty_table_and_registered_columns(spark, scratch, definition):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(write_token_files(empty, WordwiseTokenizer(definition), f"{scratch}/e")).count() == 0
    rows = [(3, "b c"), (1, None), (2, "a")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library, at, want = Tokenizer.from_str(definition), 0, []
    for name, text in sorted(rows):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((name, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_files.stored_token_ids(spark, scratch).collect())) == want
