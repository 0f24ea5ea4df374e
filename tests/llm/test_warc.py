import gzip
import hashlib
from base64 import b32encode

import pytest

from signalworks.llm import warc
from signalworks.session import scratch_path

PAGES = [
    (1, "http://a.example/x", "<p>one</p>"),
    (2, "http://b.example/ y", "<p>one</p>"),
    (3, None, "line\r\n\r\nWARC/1.1\r\n\r\nmade to look like a record\r\n\r\n"),
    (4, "u", None),
    (5, "u", ""),
    (6, "u", "é😀\n" * 5000),
    (6, "u", "é😀\n" * 5000),
    (7, "u", "é😀\n" * 5000 + "end"),
    (None, "u", "no id"),
]


def expected(rows, smallest=0):
    latest = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= smallest:
            latest[html or ""] = max((x for x in (latest.get(html or ""), i) if x is not None), default=None)
    result = []
    for i, _, html in rows:
        raw = (html or "").encode()
        again = len(raw) >= smallest and i != latest[html or ""]
        digest = b32encode(hashlib.sha1(raw).digest()).decode()
        result.append((i, len(raw), digest, "revisit" if again else "response", latest[html or ""] if again else None))
    return sorted(result, key=str)


@pytest.mark.parametrize("smallest", [0, 12])
def test_round_trip(spark, smallest):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = scratch_path(spark, "warc-test")
    warc.write_warc(warc.warc_records(pages, "2024-03-01T00:00:00Z", min_revisit_bytes=smallest, chunk_chars=1000), path)
    chunks = warc.read_warc(spark, path).collect()
    number = lambda x: None if x is None else int(x)
    got = [(number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in chunks if r.complete]
    assert sorted(got, key=str) == expected(PAGES, smallest)
    long = [r for r in chunks if r.record_id == "7"]
    assert [r.chunk_no for r in long] == list(range(1, len(long) + 1)) and len(long) > 10
    assert b"".join(r.payload for r in long).decode() == PAGES[7][2]
    so_far = hashlib.sha1()
    for r in long:
        so_far.update(r.payload)
        assert r.payload_digest == b32encode(so_far.digest()).decode() and len(r.payload) <= 4000


def test_files_follow_the_format(spark, tmp_path):
    pages = spark.createDataFrame(PAGES[:1], "page_id long, url string, html string")
    warc.write_warc(warc.warc_records(pages, "2024-03-01T00:00:00Z").coalesce(1), str(tmp_path / "one"))
    (file,) = (tmp_path / "one").glob("part-*")
    content = gzip.decompress(file.read_bytes())
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    length = int(fields[b"Content-Length"])
    assert head.startswith(b"WARC/1.1\r\n") and fields[b"WARC-Type"] == b"response"
    assert rest[length:] == b"\r\n\r\n" and rest[:length].endswith(b"<p>one</p>")


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_all_pages_come_back(spark, data_root, where):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{where}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, warc.run_archive_pages(spark, f"{data_root}/{where}").collect()), key=str) == expected(rows)


def test_empty_table(spark):
    path = scratch_path(spark, "warc-test")
    warc.write_warc(warc.warc_records(spark.createDataFrame([], "page_id long, url string, html string"), "2024-03-01T00:00:00Z"), path)
    assert warc.read_warc(spark, path).count() == 0


def test_records_from_elsewhere(spark, tmp_path):
    # Made up for the test: an opening record, a page without a payload digest, and a revisit without a length.
    def record(kind, block, **more):
        head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", **more, "Content-Length": len(block)}
        return "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n" + block + "\r\n\r\n"

    http = "HTTP/1.1 200 OK\r\n\r\n"
    text = record("warcinfo", "software: x\r\n") + record("response", http + "<p>\n</p>") + record("revisit", http, **{"WARC-Refers-To": "<urn:uuid:response>"})
    (tmp_path / "a.warc").write_bytes(text.encode())
    page, again = warc.read_warc(spark, str(tmp_path)).orderBy("record_id").collect()
    assert (page.record_id, page.payload_bytes, page.payload, page.record_type) == ("<urn:uuid:response>", 8, b"<p>\n</p>", "response")
    assert page.payload_digest == b32encode(hashlib.sha1(b"<p>\n</p>").digest()).decode()
    assert (again.record_id, again.payload_bytes, again.payload_digest, again.refers_to) == ("<urn:uuid:revisit>", 0, None, "<urn:uuid:response>")


def test_a_long_record_from_elsewhere_is_cut(spark, tmp_path):
    # Made up for the test: one record with many lines and one very long line, followed by a short record.
    payload = b"".join(b"line %d\r\n" % i for i in range(9000)) + b"x" * 50_000 + b"\r\n\r\nend"
    text = b""
    for name, body in (("a", payload), ("b", b""), ("c", b"short")):
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
        text += f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(text)
    rows = warc.read_warc(spark, str(tmp_path), most_bytes=10_000).collect()
    long = [r for r in rows if r.record_id == "<urn:uuid:a>"]
    assert b"".join(r.payload for r in long) == payload and max(len(r.payload) for r in long) == 10_000
    assert [r.chunk_no for r in long] == list(range(1, len(long) + 1)) and [r.complete for r in long] == [False] * (len(long) - 1) + [True]
    assert (long[-1].payload_bytes, long[-1].payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
    assert [(r.payload, r.complete) for r in rows[len(long) :]] == [(b"", True), (b"short", True)]
