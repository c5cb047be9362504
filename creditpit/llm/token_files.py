"""Token-id files in which any document can be read without decompressing the others.

A file holds one zstandard frame per document (its ids as little-endian unsigned 32-bit
integers), a frame with the documents' ids, and a skippable frame with the seek table of the
zstandard seekable format: compressed size, plain size and checksum of every frame. Files
follow each other in ascending doc_id order. Each task writes a file under a name of its own,
and the manifest lists the files of the attempts that succeeded, so leftovers of lost tasks
are never read.

Defined cases: a null text is an empty one; every document has an end id, so no frame is empty;
rows without a doc_id come first; repeated rows are written as often as they occur; an
empty table gives no files; other columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.files import open_folder, task_file
from creditpit.llm.packing import tokenizer_file
from creditpit.llm.storage import Scratch
from creditpit.llm.tokens import encoder
from creditpit.sources import read_source

END_ID = 0
#: Numbers of the seekable format: its skippable frame, its footer, and the flag for checksums.
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
MANIFEST = "file string, first_doc long, last_doc long, docs long, tokens long, bytes long"
NO_ID = -(1 << 63)


def checksum(plain: bytes) -> int:
    """The low half of the data's XXH64, as the seekable format has it."""
    import xxhash

    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Writes all documents and returns the manifest, one row per file; run it once and store it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        out, table, ids, tokens = None, [], [], 0

        def frame(plain):
            packed = compress(plain)
            table.append(struct.pack("<III", len(packed), len(plain), checksum(plain)))
            out.write(packed)

        for batch in batches:
            if out is None and batch.num_rows:
                name = task_file(folder, ".tokens")
                store, path = open_folder(name)
                store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                out = store.open_output_stream(path)
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
                frame(np.append(found, np.uint32(END_ID)).astype("<u4").tobytes())
                ids.append(NO_ID if doc_id is None else doc_id)
                tokens += len(found) + 1
        if out is None:
            return
        frame(np.array(ids, "<i8").tobytes())
        entries = b"".join(table)
        out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE))
        size = out.tell()
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": name, "first_doc": ids[0], "last_doc": ids[-1], "docs": len(ids),
                                           "tokens": tokens, "bytes": size}])

    return (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id").mapInArrow(run, MANIFEST))


def read_file(name: str, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes]]:
    """(doc_id, ids before it in the file, its ids) of the wanted documents; only their frames are read."""
    import zstandard

    store, path = open_folder(name)
    with store.open_input_file(path) as f:
        size = f.size()
        frames, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{name} has no seek table")
        table = np.frombuffer(f.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        at = np.cumsum(table[:, 0]) - table[:, 0]
        before = (np.cumsum(table[:, 1]) - table[:, 1]) // 4
        plain_of = zstandard.ZstdDecompressor().decompress

        def frame(k):
            plain = plain_of(f.read_at(int(table[k, 0]), int(at[k])))
            if checksum(plain) != table[k, 2]:
                raise ValueError(f"{name}: frame {k} is damaged")
            return plain

        for k, doc_id in enumerate(np.frombuffer(frame(frames - 1), "<i8").tolist()):
            if wanted is None or doc_id in wanted:
                yield doc_id, int(before[k]), frame(k)


def read_token_files(manifest: DataFrame, wanted: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` from the files of a manifest, ids as bytes; of all documents or the wanted ones.

    ``start`` counts the ids of all documents before. The manifest has a row per file, so the
    driver adds up the files' totals.
    """
    files = manifest.orderBy("first_doc", "last_doc", "file").collect()
    before = np.cumsum([0] + [r["tokens"] for r in files]).tolist()
    keep = None if wanted is None else set(wanted)
    rows = [(r["file"], n) for r, n in zip(files, before)
            if keep is None or any(r["first_doc"] <= d <= r["last_doc"] for d in keep)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(held):
            ids, starts, data = zip(*held)
            return pa.record_batch([pa.array([None if i == NO_ID else i for i in ids], pa.int64()),
                                    pa.array(starts, pa.int64()), pa.array(data, pa.binary())], ["doc_id", "start", "ids"])

        for batch in batches:
            for name, total in zip(*(c.to_pylist() for c in batch.columns)):
                held, size = [], 0
                for doc_id, start, ids in read_file(name, keep):
                    held.append((doc_id, total + start, ids))
                    size += len(ids)
                    if size > 8 << 20:
                        yield batch_of(held)
                        held, size = [], 0
                if held:
                    yield batch_of(held)

    spark = manifest.sparkSession
    listed = spark.createDataFrame(rows, "file string, before long")
    return listed.repartition(max(1, len(rows)), "file").mapInArrow(run, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes every document's ids to files and reports what the files hold."""
    scratch = Scratch(spark, "token-files")
    documents = read_source(spark, sf_dir, "documents")
    manifest = scratch.store(write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), scratch.folder()))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
