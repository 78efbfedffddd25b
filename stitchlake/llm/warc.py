"""Web pages in WARC archives that can be read from the middle.

Each task writes one bundle: records are grouped into frames of about a megabyte, every frame is
a Zstandard frame of its own, and a seek table with the frames' sizes ends the file (the public
seekable format: ordinary tools decompress the bundle whole and skip the table). The index
maps a record id to its bundle, its frame and its place in the frame, so one record costs
one frame to read. A page whose payload another page holds too is a revisit of that page.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stitchlake.session import new_run_dir
from stitchlake.sources.tables import read_table

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table's frame and of its end
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _storage(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder or file in shared storage."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record that keeps the HTTP header without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{quote(record_id, '')}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', ':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{quote(refers_to, '')}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a decompressed frame; a response's length and digest come from its payload."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(head["Content-Length"])
        http, payload = data[end + 4:at].split(b"\r\n\r\n", 1)
        at += 4
        name = lambda field: unquote(head[field][len("<urn:page:"):-1]) if field in head else None
        revisit = head["WARC-Type"] == "revisit"
        yield {"record_id": name("WARC-Record-ID"), "url": unquote(head["WARC-Target-URI"]), "record_type": head["WARC-Type"],
               "refers_to": name("WARC-Refers-To"),
               "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
               "payload": None if revisit else payload}


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and plain size of every frame, their number, and the magic number."""
    body = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def frame_starts(file: pa.NativeFile) -> list[int]:
    """Where each frame of a bundle starts, and where the last one ends, from the seek table alone."""
    size = file.size()
    count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    table = file.read_at(8 * count, size - 9 - 8 * count)
    starts = [0]
    for compressed, _ in struct.iter_unpack("<II", table):
        starts.append(starts[-1] + compressed)
    return starts


def read_frame(file: pa.NativeFile, starts: list[int], frame: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(file.read_at(starts[frame + 1] - starts[frame], starts[frame]))


def fetch_record(bundle: str, frame: int, offset: int, length: int) -> dict:
    """One record by its index entry."""
    storage, path = _storage(bundle)
    with storage.open_input_file(path) as file:
        return next(parse_records(read_frame(file, frame_starts(file), frame)[offset:offset + length]))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write every page as a record to bundles in ``folder`` and return the index, stored there too.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id is the response
    and the others are revisits of it; rows that repeat this id and payload are responses too. A null
    payload is an empty one, a null url an empty url; a null id ranks below all others and is
    written as an empty name. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    (rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n"))
     .filter("n > 1").select("digest", "original").write.parquet(f"{folder}/shared-payloads"))
    shared = spark.read.parquet(f"{folder}/shared-payloads")
    refers = F.when(F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("id")), F.col("original").cast("string"))
    records = rows.join(shared, "digest", "left").select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload",
                                                         refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        bundle = f"{folder}/bundle-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"  # a repeated task writes a file of its own
        storage, path = _storage(bundle)
        out, sizes, held, size = None, [], [], 0
        packer = zstandard.ZstdCompressor(level=3)

        def close_frame() -> pa.RecordBatch:
            data = b"".join(r for _, r in held)
            packed = packer.compress(data)
            out.write(packed)
            at, offsets = 0, []
            for _, r in held:
                offsets.append(at)
                at += len(r)
            sizes.append((len(packed), len(data)))
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in held], pa.string()), pa.array([bundle] * len(held)), pa.array([len(sizes) - 1] * len(held), pa.int32()),
                 pa.array(offsets, pa.int64()), pa.array([len(r) for _, r in held], pa.int64())], ["record_id", "bundle", "frame", "offset", "length"])

        for batch in batches:
            for i in range(batch.num_rows):
                key, url, payload, refers_to = (batch.column(c)[i].as_py() for c in range(4))
                if out is None:
                    out = storage.open_output_stream(path, compression=None)
                held.append((key, warc_record(key, url, payload, refers_to, date)))
                size += len(held[-1][1])
                if size >= FRAME_BYTES:
                    yield close_frame()
                    held, size = [], 0
        if held:
            yield close_frame()
        if out is not None:
            out.write(seek_table(sizes))
            out.close()

    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the bundles in an index; frames are dealt over the tasks, each read by its place in the seek table."""
    frames = index.select("bundle", "frame").distinct()
    tasks = frames.count() // 8 + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_bundle: dict[str, list[int]] = {}
            for row in batch.to_pylist():
                by_bundle.setdefault(row["bundle"], []).append(row["frame"])
            for bundle, numbers in by_bundle.items():
                storage, path = _storage(bundle)
                with storage.open_input_file(path) as file:
                    starts = frame_starts(file)
                    for n in numbers:
                        rows = list(parse_records(read_frame(file, starts, n)))
                        if not with_payload:
                            rows = [r | {"payload": None} for r in rows]
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(c, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for c, t in (f.split() for f in RECORDS.split(", "))])
    return frames.repartition(tasks, "bundle", "frame").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold for each page."""
    index = write_archives(read_table(spark, base_dir, "pages"), new_run_dir(spark, "warc"))
    page = lambda c: F.expr(f"try_cast({c} AS long)")
    return read_archives(index, with_payload=False).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                                           "record_type", page("refers_to").alias("refers_to"))
