"""Web archives in WARC format, compressed with a shared Zstandard dictionary.

Records of one site resemble each other but must stay readable one by one, so each is a Zstandard
frame of its own.  What they have in common is kept in a dictionary built from a sample of the
records; every archive starts with it, in a skippable frame, and so can be read alone.  A payload
that another record already holds is written as a revisit, which only names that record.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointframe.llm.storage import run_folder, settle, table

DICTIONARY_FRAME = 0x184D2A5D  # skippable frame that holds an archive's dictionary
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SMALLEST_REVISIT = 100  # bytes; smaller payloads are always stored
SAMPLE_RECORDS, SAMPLE_BYTES = 1000, 65_536
DICTIONARY_BYTES = 112_640
ARCHIVE_BYTES = 1 << 28


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, date: str,
                 first_id: int | None = None) -> bytes:
    """One WARC record: a response, or a revisit of page ``first_id`` without the payload."""
    revisit = first_id is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(body)}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{first_id}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers of a record by lower-case name, with its ``payload`` and the length it names."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    fields["payload"] = payload
    fields["payload_bytes"] = int(http.rpartition(b"Content-Length: ")[2])
    return fields


def train_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary, or no bytes where the samples are too few to build one."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 8)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if size >= 1024 else b""
    except zstandard.ZstdError:
        return b""


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


def _writer(folder: str, dictionary: bytes, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True).compress
        store, root = _open(folder)
        out = path = None
        size = records = 0
        for batch in batches:
            for page_id, url, html, digest, first in zip(
                    batch["page_id"], batch["url"], batch["html"], batch["digest"], batch["first_id"]):
                if out is None:
                    path, size, records = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                frame = compress(record_bytes(
                    None if pd.isna(page_id) else int(page_id), url, (html or "").encode("utf-8", "surrogatepass"),
                    digest, date, None if pd.isna(first) else int(first)))
                out.write(frame)
                size, records = size + len(frame), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [path.rpartition("/")[2]], "records": [records], "bytes": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [path.rpartition("/")[2]], "records": [records], "bytes": [size]})

    return write


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write every page (page_id, url, html) as a WARC record to archives in ``folder``.

    Returns one row per finished archive: archive (file name), records and bytes.  A task that is
    repeated writes new files; those it left behind are in no returned row.  A null html is an
    empty payload, a null url the target ``about:blank``.  Of equal payloads of at least 100 bytes,
    records of the smallest page_id hold it and the others revisit it.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html"))
    digests = settle(rows.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size")),
                     "payload-digests")
    groups = (digests.filter(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    revisits = (digests.join(groups, "digest").filter("page_id > first_id")
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first_id").distinct())
    ready = rows.withColumn("digest", F.sha2(html, 256))
    ready = ready.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")

    few = min(1.0, 4 * SAMPLE_RECORDS / max(digests.count(), 1))
    picked = (rows.filter(F.octet_length("html").between(1, SAMPLE_BYTES)
                          & (F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) <= int(few * (1 << 30))))
              .limit(SAMPLE_RECORDS).collect())
    dictionary = train_dictionary([
        record_bytes(r.page_id, r.url, p := r.html.encode("utf-8"), hashlib.sha256(p).hexdigest(), date) for r in picked])
    return settle(ready.select("page_id", "url", "html", "digest", "first_id")
                  .mapInPandas(_writer(folder, dictionary, date), "archive string, records long, bytes long"),
                  "archive-list")


def read_records(stream: io.RawIOBase) -> Iterator[dict]:
    """The records of one archive, one at a time, with the dictionary it starts with."""
    _, size = struct.unpack("<II", stream.read(8))
    dictionary = stream.read(size)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    unpack = zstandard.ZstdDecompressor(dict_data=shared)
    frame, data = unpack.decompressobj(), []
    while chunk := stream.read(1 << 20):
        while chunk:
            data.append(frame.decompress(chunk))
            chunk = frame.unused_data
            if frame.eof:
                yield parse_record(b"".join(data))
                frame, data = unpack.decompressobj(), []


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest (computed anew for stored payloads) and payload (null for a revisit)."""
    def page(value: str | None) -> int | None:
        number = value.removeprefix("<urn:page:").removesuffix(">") if value else "none"
        return None if number == "none" else int(number)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _open(folder)
        for batch in batches:
            for name in batch["archive"]:
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for r in read_records(stream):
                        stored = r["warc-type"] == "response"
                        digest = hashlib.sha256(r["payload"]).hexdigest() if stored else r["warc-payload-digest"][7:]
                        rows.append((page(r["warc-record-id"]), r["warc-target-uri"], r["warc-type"],
                                     page(r.get("warc-refers-to")), r["payload_bytes"], digest,
                                     r["payload"] if stored else None))
                        size += len(r["payload"])
                        if size > 1 << 24 or len(rows) == 10_000:
                            yield frame_of(rows)
                            rows, size = [], 0
                    yield frame_of(rows)

    def frame_of(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes",
                                          "payload_digest", "payload"])
        return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    count = archives.count()
    return (archives.repartition(max(count, 1), "archive")
            .mapInPandas(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
                               " payload_digest string, payload binary"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list what they hold."""
    folder = run_folder(spark, "archives")
    archives = write_archives(table(spark, root, "pages"), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
