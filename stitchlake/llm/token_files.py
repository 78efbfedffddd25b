"""Token ids of a corpus in files that give any token without decoding its neighbours.

A file holds the documents of one stretch of ids in order. Its token ids are directly addressable
codes: an id is cut into chunks of eight bits, lowest first, and every level keeps one chunk of
each id that reaches it, with a bit that says whether the id goes on. The number of such bits
before a place is the id's place on the next level, and a directory of these numbers for every
512 bits makes it a matter of reading a few bytes. Frequent tokens have small ids, so they take one chunk.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stitchlake.llm.bpe import _byte_letters as byte_letters
from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

FILE_TOKENS = 4 << 20  # a file is closed when it holds this many tokens
BLOCK = 512  # bits between two entries of a rank directory
KEPT = 1_000_000  # words whose ids a worker keeps
KEPT_LETTERS = 40  # longer ones seldom recur
MAGIC = b"DAC1"
_HEAD = struct.Struct("<4sIQQQ")  # magic number, levels, documents, documents without an id, tokens
# Pieces that byte-level vocabularies always split a text into: words of Latin letters, marks after them, and what lies between
# two blanks that start a word.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]+"
_PIECE = re.compile(rf" ?{_LETTERS}(?=[\s.,;:!?]|\Z)|[.,;:!?]+\n?(?={_LETTERS}| \S|\Z)|[\s\S](?:(?! \S)[\s\S])*")
_WORD = re.compile(" ?" + _LETTERS)
FILES = "part int, number int, file string, documents long, tokens long"


class WordwiseTokenizer(dict):
    """Ids by piece of text: a byte-level tokenizer of the ``tokenizers`` library, asked once for each distinct piece.

    For vocabularies that split texts into words with the blank before them. Ids are packed as little-endian
    unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.letters = dict(enumerate(byte_letters()))

    def __reduce__(self) -> tuple:
        return type(self), (self.definition,)

    def __missing__(self, piece: str) -> bytes:
        if _WORD.fullmatch(piece):  # no need to split it again
            found = [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        else:
            found = self.library.encode(piece, add_special_tokens=False).ids
        ids = array("I", found).tobytes()
        if len(piece) <= KEPT_LETTERS:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(t in text for t in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) > KEPT:
            self.clear()
        return b"".join(map(self.__getitem__, _PIECE.findall(text)))


def pack_documents(names: list[int | None], documents: list[bytes]) -> bytes:
    """A file of packed token ids, in the order given; documents without a name come first."""
    ids = np.frombuffer(b"".join(documents), dtype="<u4")
    starts = np.cumsum([0] + [len(d) // 4 for d in documents]).astype("<u8")
    unnamed = sum(n is None for n in names)
    levels = []
    while not levels or len(ids):
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype="<u8") if len(more) else np.zeros(0, "<u8")
        levels.append((ids.astype(np.uint8), bits, np.concatenate((np.zeros(1, "<u8"), np.cumsum(ones, dtype="<u8")))))
        ids = ids[more] >> 8
    head = _HEAD.pack(MAGIC, len(levels), len(documents), unnamed, int(starts[-1]))
    sizes = np.array([len(chunks) for chunks, _, _ in levels], dtype="<u8")
    named = np.array(names[unnamed:], dtype="<i8")
    return b"".join([head, sizes.tobytes(), named.tobytes(), starts.tobytes()] + [a.tobytes() for level in levels for a in level])


class TokenFile:
    """Reads tokens and documents of an open file by their places."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        magic, levels, self.documents, self.unnamed, self.tokens = _HEAD.unpack(file.read_at(_HEAD.size, 0))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        sizes = self._array("<u8", levels, _HEAD.size)
        self._names = _HEAD.size + 8 * levels
        self._starts = self._names + 8 * (self.documents - self.unnamed)
        at = self._starts + 8 * (self.documents + 1)
        self.levels = []  # where chunks, bits and rank directory of each level begin
        for n in map(int, sizes):
            self.levels.append((at, at + n, at + n + (n + 7) // 8))
            at += n + (n + 7) // 8 + 8 * ((n + BLOCK - 1) // BLOCK + 1)

    def _array(self, kind: str, count: int, at: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(count * np.dtype(kind).itemsize, at), dtype=kind)

    def _rank(self, level: int, place: int) -> int:
        """How many ids before ``place`` go on to the next level."""
        _, bits, directory = self.levels[level]
        block = place // BLOCK
        before = int(self._array("<u8", 1, directory + 8 * block)[0])
        rest = place - block * BLOCK
        part = np.unpackbits(self._array("u1", (rest + 7) // 8, bits + block * BLOCK // 8), bitorder="little")
        return before + int(part[:rest].sum())

    def token(self, place: int) -> int:
        """The token at a place counted from the file's first."""
        if not 0 <= place < self.tokens:
            raise IndexError(place)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(self._array("u1", 1, chunks + place)[0]) << 8 * level
            if not self._array("u1", 1, bits + place // 8)[0] >> place % 8 & 1:
                break
            place = self._rank(level, place)
        return value

    def stretch(self, begin: int, end: int) -> np.ndarray:
        """The tokens from ``begin`` to before ``end``; on every level they lie side by side."""
        value, place = np.zeros(end - begin, dtype="<u4"), np.arange(end - begin)
        for level, (chunks, bits, _) in enumerate(self.levels):
            if begin == end:
                break
            value[place] |= self._array("u1", end - begin, chunks + begin).astype("<u4") << np.uint32(8 * level)
            first = begin // 8
            more = np.unpackbits(self._array("u1", (end + 7) // 8 - first, bits + first), bitorder="little")
            more = more[begin - 8 * first:end - 8 * first].astype(bool)
            place = place[more]
            begin = self._rank(level, begin)
            end = begin + len(place)
        return value

    def names(self) -> list[int | None]:
        return [None] * self.unnamed + self._array("<i8", self.documents - self.unnamed, self._names).tolist()

    def starts(self) -> np.ndarray:
        """Where each document starts, and where the last one ends."""
        return self._array("<u8", self.documents + 1, self._starts).astype(np.int64)

    def document(self, number: int) -> np.ndarray:
        begin, end = map(int, self._array("<u8", 2, self._starts + 8 * number))
        return self.stretch(begin, end)


def open_token_file(path: str) -> TokenFile:
    """A token file in shared storage."""
    storage, name = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))
    return TokenFile(storage.open_input_file(name))


def write_token_files(docs: DataFrame, tokenizer: WordwiseTokenizer, folder: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the documents' tokens to files in ``folder``, in ascending order of their ids, and return the list of files.

    Ids are whole numbers; rows without one come first, and rows that repeat one stand in the order of
    their texts. Every document ends with ``end_id``, which is all that a null or empty text has. The list
    has the tokens before each file in ``start``; an empty table gives an empty list.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), shared.value.encode
        part, number, names, held, size = task.partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            # a repeated task writes files of its own
            file = f"{folder}/tokens-{part:05d}-{task.taskAttemptId()}-{number:05d}.dac"
            storage, path = pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", file))
            with storage.open_output_stream(path, compression=None) as out:
                out.write(pack_documents(names, held))
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "file": file, "documents": len(held), "tokens": size}], schema)

        for batch in batches:
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                names.append(name)
                held.append(encode(text.as_py() or "") + end)
                size += len(held[-1]) // 4
                if size >= FILE_TOKENS:
                    yield close()
                    number, names, held, size = number + 1, [], [], 0
        if held:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])
    spark.createDataFrame([], FILES).write.parquet(f"{folder}/none")  # makes the folder
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, FILES).write.parquet(f"{folder}/files"))
    files = spark.read.parquet(f"{folder}/files")
    # one row for each task that wrote files
    parts = files.groupBy("part").agg(F.sum("tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("tokens").over(Window.partitionBy("part").orderBy("number")) - F.col("tokens")
    return files.withColumn("within", within).join(parts, "part").select("file", "documents", "tokens", (F.col("before") + F.col("within")).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a list of files; ``ids`` are packed as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = open_token_file(row["file"])
                names, starts = tokens.names(), tokens.starts()
                at = 0
                while at < len(names):  # about a million tokens at once, but whole documents
                    to = max(at + 1, int(np.searchsorted(starts, starts[at] + (1 << 20), side="right")) - 1)
                    ids = tokens.stretch(int(starts[at]), int(starts[to]))
                    cuts = ((starts[at:to + 1] - starts[at]) * 4).astype(np.int32)
                    packed = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays([pa.array(names[at:to], pa.int64()), pa.array(row["start"] + starts[at:to]),
                                                      pa.array(np.diff(starts[at:to + 1])), packed], ["doc_id", "start", "n_tokens", "ids"])
                    at = to

    tasks = files.count() // 2 + 1
    return files.select("file", "start").repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, base_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write the tokens of all documents to files, read them back, and list each document's place and checksum.

    ``vocabulary_file`` defaults to the 50k byte-level vocabulary in TOKENIZER_DIR.
    """
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = WordwiseTokenizer(f.read())
    files = write_token_files(read_table(spark, base_dir, "documents"), tokenizer, new_run_dir(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
