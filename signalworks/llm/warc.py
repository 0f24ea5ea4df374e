"""Web pages as WARC archives, and archives as tables of chunks.

A page becomes one record; of pages with equal content, one is a ``response`` and the others
are ``revisit`` records that refer to it.  A long payload is cut into segments, each a record
of its own as the format provides, so neither writing nor reading needs a whole payload at
once.  Reading gives one row for each segment, with its number and the size and SHA-1 digest of
the payload so far; a record's last row thus has those of the whole payload.  Long payloads that
other programs wrote in one record are cut while they are read; only a line has to fit in memory.

Archives are compressed text files written and read through Spark, so they may lie in any store
that Spark reaches.  A file is read by one task, in order.

Defined cases: a NULL payload counts as empty; a NULL url is left out; pages that repeat the
largest id of their content are all responses, and a NULL id comes back as NULL; an empty table
gives an archive without records.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalworks.session import scratch_path
from signalworks.sources.tables import read_table

CHUNK_CHARS = 1 << 16
CHUNK_BYTES = 1 << 20  # more than any segment written here has
LINE = "\r\n"
CHUNK_COLUMNS = (
    "record_id string, chunk_no int, record_type string, refers_to string, payload binary,"
    " payload_bytes long, payload_digest string, complete boolean"
)


def sha1_base32(value: Column) -> Column:
    """SHA-1 in the upper-case base 32 of WARC digests: five hexadecimal digits give four of base 32."""

    def encoded(digest: Column) -> Column:
        parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
        return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    # As the element of an array, the digest is made once and not for every part.
    return F.transform(F.array(F.sha1(value)), encoded)[0]


def _uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(record_id.cast("string")), F.lit("")), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line; none for NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit(""))


def warc_records(
    pages: DataFrame,
    date: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """One row ``record`` for each WARC record; a payload's segments follow each other."""
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", sha1_base32(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    latest = pages.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("latest"))
    pages = pages.join(latest, "digest", "left")
    revisit = (F.col("size") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("latest"))

    chunks = F.when(revisit | (F.col("size") == 0), F.array(F.lit(""))).otherwise(F.regexp_extract_all("payload", F.lit(f"(?s).{{1,{chunk_chars}}}"), 0))
    parts = pages.withColumn("revisit", revisit).withColumn("chunks", chunks).withColumn("last", F.size("chunks") - 1)
    parts = parts.select("id", "url", "digest", "size", "latest", "revisit", "last", F.posexplode("chunks").alias("at", "chunk"))

    first, segmented = F.col("at") == 0, F.col("last") > 0
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=UTF-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2))
    block = F.when(first, F.concat(http, F.col("chunk"))).otherwise(F.col("chunk"))
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    own = F.when(first, _uri(F.col("id"))).otherwise(F.concat(F.lit("<urn:segment:"), F.coalesce(F.url_encode(F.col("id").cast("string")), F.lit("")), F.lit(":"), (F.col("at") + 1).cast("string"), F.lit(">")))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", own),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _header("WARC-Refers-To", F.when(F.col("revisit"), _uri(F.col("latest")))),
        _header("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Segment-Number", F.when(segmented, F.col("at") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~first, _uri(F.col("id")))),
        _header("WARC-Segment-Total-Length", F.when(segmented & (F.col("at") == F.col("last")), F.col("size") + F.octet_length(http))),
        _header("Content-Type", F.when(first, "application/http;msgtype=response")),
        _header("Content-Length", F.octet_length(block)),
    )
    return parts.select(F.concat(head, F.lit(LINE), block).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed archive files; each ends with the two line ends that the format asks for."""
    records.write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def _heads(lines: Iterator[bytes]) -> Iterator[dict[bytes, bytes]]:
    """Header fields of each record, from the lines of archive files; the caller reads the record's block."""
    for line in lines:
        if not line.strip():
            continue  # between records
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin where the one before it ends")
        head = {}
        for field in iter(lambda: next(lines).rstrip(b"\r"), b""):
            name, _, value = field.partition(b":")
            head[name.lower()] = value.strip()
        yield head


def _block(lines: Iterator[bytes], length: int) -> Iterator[bytes]:
    """The lines of a block of ``length`` bytes, with their ends."""
    while length > 0:
        line = (next(lines) + b"\n")[:length]
        length -= len(line)
        yield line


def _pieces(lines: Iterator[bytes], most: int) -> Iterator[tuple[bytes, bool]]:
    """Lines joined to pieces of ``most`` bytes, each with whether it is the last, which may be shorter."""
    held = bytearray()
    for line in lines:
        held += line
        while len(held) > most:
            yield bytes(held[:most]), False
            del held[:most]
    yield bytes(held), True


def _name(uri: bytes | None) -> str | None:
    """The id in a record's name, or the whole name if it comes from elsewhere."""
    if not uri or not uri.startswith(b"<urn:page:"):
        return uri.decode() if uri else None
    return unquote_plus(uri.decode()[len("<urn:page:") : -1]) or None


def _chunks(lines: Iterator[bytes], with_payload: bool, most: int) -> Iterator[tuple]:
    """A row for each segment, or piece of a longer one, with the digest carried from one to the next.

    Records of other types, such as the usual opening one about the archive, hold no page and give no row.
    """
    for head in _heads(lines):
        kind, number = head[b"warc-type"], int(head.get(b"warc-segment-number", 1))
        block = _block(lines, int(head[b"content-length"]))
        if kind not in (b"response", b"revisit", b"continuation"):
            for _ in block:
                pass
            continue
        ends = b"warc-segment-number" not in head or b"warc-segment-total-length" in head
        if kind != b"continuation":
            http = list(iter(lambda: next(block, b"\r\n"), b"\r\n"))
            record = (_name(head[b"warc-record-id"]), kind.decode(), _name(head.get(b"warc-refers-to")))
            # Without a SHA-1 digest, there is nothing to hold the payload against.
            given = head.get(b"warc-payload-digest", b"").decode()
            expected, sha, size, before, chunk = given[5:] if given.startswith("sha1:") else None, hashlib.sha1(), 0, 0, 0
        elif number != before + 1 or _name(head[b"warc-segment-origin-id"]) != record[0]:
            raise ValueError(f"segment {number} of {head[b'warc-segment-origin-id'].decode()} is out of order")
        before = number
        for piece, last in _pieces(block, most):
            chunk, complete = chunk + 1, ends and last
            if kind == b"revisit":  # has no payload of its own
                size = int(next((x for x in map(bytes.lower, http) if x.startswith(b"content-length:")), b"content-length:0")[15:])
                digest = expected
            else:
                sha.update(piece)
                size, digest = size + len(piece), b32encode(sha.digest()).decode()
                if complete and expected is not None and digest != expected:
                    raise ValueError(f"the payload of record {record[0]} does not match its digest")
            yield (record[0], chunk, *record[1:], piece if with_payload else None, size, digest, complete)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True, most_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The archives in ``path`` as chunks: record, chunk number, payload, and its size and digest so far.

    A chunk has ``most_bytes`` bytes at most, also where the archive holds a long payload in one record.
    """
    names = [c.split()[0] for c in CHUNK_COLUMNS.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for row in _chunks((line for batch in batches for line in batch["value"]), with_payload, most_bytes):
            rows.append(row)
            held += len(row[4] or b"")
            if len(rows) == 5000 or held > 16 << 20:
                yield pd.DataFrame(rows, columns=names)
                rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)

    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInPandas(run, CHUNK_COLUMNS)


# ---- jobs over a folder of tables -------------------------------------------------


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and report each record's payload and kind."""
    path = scratch_path(spark, "warc")
    write_warc(warc_records(read_table(spark, tables_dir, "pages"), "2024-03-01T00:00:00Z"), path)
    found = read_warc(spark, path, with_payload=False).filter("complete")
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )
