"""Archives written and read back, against digests computed here."""

import base64
import glob
import hashlib

import zstandard

from stitchlake.llm.warc import fetch_record, read_archives, write_archives


def test_round_trip(spark, scratch):
    rows = [(1, "http://a/é b\r\nX: y", "same"), (5, None, "same"), (3, "u", "same"), (5, "v", "same"), (7, "u", None), (8, "u", ""),
            (9, "u", "x\r\n\r\ny" * 300_000), (10, "u", "Zürich 漢"), (None, "u", "same"), (None, "u", "lone"), (11, "u", "a"), (12, "u", "b")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, html string, digest string, n int")
    index = write_archives(df, f"{scratch}/a")
    got = sorted((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_archives(index).collect())
    want = []
    for key, _, html in rows:
        data = (html or "").encode()
        ids = [k for k, _, h in rows if (h or "") == (html or "")]
        original = max(k for k in ids if k is not None) if any(k is not None for k in ids) else None
        first = key == original
        want.append((str(key) if key is not None else "", len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if first else "revisit", None if first else str(original)))
    assert got == sorted(want, key=lambda r: (r[0], *r[1:3]))
    payloads = {r.record_id: r.payload for r in read_archives(index).filter("record_type = 'response'").collect()}
    assert bytes(payloads["9"]) == rows[6][2].encode() and bytes(payloads["10"]) == "Zürich 漢".encode()


def test_one_record_by_its_index_entry_and_whole_file_by_ordinary_tools(spark, scratch):
    df = spark.createDataFrame([(i, f"http://p/{i}", f"page {i} " * 20_000) for i in range(40)], "page_id long, url string, html string").coalesce(1)
    index = write_archives(df, f"{scratch}/b")
    entry = index.filter("record_id = '23'").first()
    assert entry.frame > 0
    record = fetch_record(entry.bundle, entry.frame, entry.offset, entry.length)
    assert record["url"] == "http://p/23" and record["payload"] == ("page 23 " * 20_000).encode()
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read()
                     for f in glob.glob(f"{scratch}/b/*.warc.zst"))
    assert plain.count(b"WARC/1.1\r\n") == 40


def test_small_payloads_stay_responses_and_empty_table(spark, scratch):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    kinds = {r.record_id: r.record_type for r in read_archives(write_archives(df, f"{scratch}/c", least_bytes=3)).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}
    assert read_archives(write_archives(df.limit(0), f"{scratch}/d")).count() == 0
