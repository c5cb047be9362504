"""Web pages as WARC archives: written in page order, with repeated payloads stored once.

Pages are sorted by id over all tasks. Each task writes gzip files with one member per record
and starts a new file when the compressed size passes a limit. Headers and digests follow
from the page alone, so a repeated run writes the same records. A file gets its final name when it
is complete, and only files in the manifest, which lists those of successful attempts, are read.

Of pages with the same payload, that with the largest id is stored whole; the others point to it.
Payloads below ``min_bytes`` are always stored.

Defined cases: a null html is an empty payload; a null url leaves out the address; repeated rows
are written as often as they occur; a null page_id sorts first, is always stored whole and comes
back as null; an empty table gives no files; other columns are ignored.
"""

from __future__ import annotations

import gzip
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.files import open_folder, task_file
from creditpit.llm.storage import Scratch
from creditpit.sources import read_source

MIN_BYTES = 1000
FILE_BYTES = 256 << 20
DATE = "1970-01-01T00:00:00Z"
SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAME = "<urn:page:{}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One WARC record: a response, or a revisit of the page ``refers_to`` with its HTTP headers only."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": NAME.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        "WARC-Block-Digest": "sha1:" + b32encode(sha1(block).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else NAME.format(refers_to),
        "WARC-Profile": None if refers_to is None else SAME,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def repeated_payloads(pages: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(page_id, digest, refers_to)`` for every page whose payload a page with a larger id has too."""
    keyed = pages.where(F.octet_length("html") >= min_bytes).where("page_id IS NOT NULL").select(
        "page_id", F.sha1("html").alias("digest"))
    last = keyed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes all pages and returns the manifest, one row per file; run it once and store it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, out, noted, refers = [], None, None, {}

        def finish():
            store.move(f"{path}.open", path)
            made.append({"file": name, "records": records, "bytes": size})

        for batch in batches:
            for page_id, url, html, target in zip(*(c.to_pylist() for c in batch.columns)):
                if target is not None:
                    if page_id != noted:
                        noted, refers = page_id, {}
                    refers[html] = target
                    continue
                if out is None:
                    name = task_file(folder, f"-{len(made):04d}.warc.gz")
                    store, path = open_folder(name)
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out, records, size = store.open_output_stream(f"{path}.open", compression=None), 0, 0
                payload = (html or "").encode()
                target = refers.get(sha1(payload).hexdigest()) if refers and page_id == noted else None
                member = gzip.compress(record(page_id, url, payload, target), 6, mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= file_bytes:
                    out.close()
                    finish()
                    out = None
        if out is not None:
            out.close()
            finish()
        if made:
            yield pa.RecordBatch.from_pylist(made)

    own = pages.select(F.col("page_id").cast("long"), "url", "html", F.lit(None).cast("long").alias("refers_to"))
    # A pointer travels as a row of its own, with the payload's digest as its html, and sorts before the pages of its page_id.
    notes = repeated_payloads(own, min_bytes).select("page_id", F.lit(None).alias("url"), F.col("digest").alias("html"), "refers_to")
    return (own.union(notes).repartitionByRange("page_id").sortWithinPartitions("page_id", F.col("refers_to").desc_nulls_last())
            .mapInArrow(run, "file string, records long, bytes long"))


def read_records(name: str) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Headers, HTTP headers and payload of each record of an archive; stored payloads are verified."""
    store, path = open_folder(name)
    with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as f:
        while f.readline():
            headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(f.readline, b"\r\n"))
            block = f.read(int(headers["Content-Length"]))
            f.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if headers["WARC-Type"] == "response" and b32encode(sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{name}: {headers['WARC-Record-ID']} is damaged")
            yield headers, http, payload


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the manifest's files; ``payload`` is null for a revisit."""
    def number(name):
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                held, size = [], 0
                for headers, http, payload in read_records(name):
                    whole = headers["WARC-Type"] == "response"
                    held.append({
                        "page_id": number(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
                        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                        "payload_digest": b32decode(headers["WARC-Payload-Digest"][5:]).hex(),
                        "record_type": headers["WARC-Type"], "refers_to": number(headers.get("WARC-Refers-To")),
                        "payload": payload if whole else None})
                    size += len(payload)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    files = manifest.select("file")
    # Without a number, Spark would gather the few rows of the manifest, and with them all reading, in one task.
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def page_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every page to archives and reports what the archives hold."""
    scratch = Scratch(spark, "warc")
    manifest = scratch.store(write_archives(read_source(spark, sf_dir, "pages"), scratch.folder()))
    return read_archives(manifest).drop("url", "payload")
