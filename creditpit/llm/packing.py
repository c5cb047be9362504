"""Packs tokenized documents into as few fixed-length training sequences as it can.

Each task encodes its documents, cuts those longer than a sequence, and packs the pieces by best
fit, the longest first. Sequences that are nearly full are final. The others become items of
the next round, where fewer tasks, each with a bounded number of items, pack them again. The
rounds end when one task has seen every open sequence or when a round saves none.

Defined cases: a null text is an empty one and packs as its end token alone; repeated rows are
packed as often as they occur; a null doc_id is carried along; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.storage import Scratch
from creditpit.llm.tokens import encoder
from creditpit.sources import read_source

CAPACITY = 2048
END_ID = 0
#: A sequence with this many tokens free or fewer is final.
SLACK = 4
#: Open sequences that one task packs again.
ITEMS_PER_TASK = 100_000

PIECE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                   ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
SEQUENCES = "filled int, pieces array<struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long,offset:long>>"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, made = 0, 0  # bit r of free: some bin has r left
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            target = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, target, made = capacity, made, made + 1
        bins[item] = target
        left = room - length
        if left:
            open_bins[left].append(target)
            free |= 1 << left
    return bins


def _merge(pieces: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Best-fit packing of lists of pieces; each result is one list with offsets set anew."""
    sizes = np.diff(pieces.offsets.to_numpy())
    flat = pieces.flatten()
    owner = np.repeat(np.arange(len(sizes)), sizes)
    lengths = flat.field("length").to_numpy()
    bins = best_fit(np.bincount(owner, lengths, len(sizes)).astype(np.int64), capacity)[owner]
    order = np.argsort(bins, kind="stable")
    flat, lengths = flat.take(pa.array(order)), lengths[order]
    counts = np.bincount(bins)
    starts = np.concatenate(([0], np.cumsum(counts)))
    before = np.cumsum(lengths) - lengths
    fields = [flat.field(f.name) for f in PIECE][:-1] + [pa.array(before - np.repeat(before[starts[:-1]], counts))]
    lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(PIECE)))
    return pa.record_batch([pa.array(np.bincount(bins, lengths).astype(np.int32)), lists], ["filled", "pieces"])


def _singles(rows: list[tuple]) -> pa.ListArray:
    columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1), pa.int32()),
                                    pa.StructArray.from_arrays(columns, fields=list(PIECE)))


def encode_and_pack(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """The first round: sequences packed from the documents of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1))):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), crc32(part.tobytes()), 0))
            if len(rows) >= ITEMS_PER_TASK:
                yield _merge(_singles(rows), capacity)
                rows = []
        if rows:
            yield _merge(_singles(rows), capacity)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SEQUENCES)


def pack_again(sequences: DataFrame, capacity: int, tasks: int) -> DataFrame:
    """Packs open sequences as items, dealt out over ``tasks`` tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b.column(1) for b in batches if b.num_rows]
        if held:
            yield _merge(pa.concat_arrays(held), capacity)

    first = F.col("pieces")[0]
    return sequences.repartition(tasks, F.xxhash64(first["doc_id"], first["piece"], first["ids_crc32"])).mapInArrow(run, SEQUENCES)


def pack(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can read.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    current = scratch.store(encode_and_pack(documents, tokenizer, capacity))
    done = []
    is_open = F.col("filled") < capacity - SLACK
    left = current.where(is_open).count()
    while left > 1:
        tasks = -(-left // ITEMS_PER_TASK)
        done.append(current.where(~is_open))
        packed = scratch.store(pack_again(current.where(is_open), capacity, tasks))
        now, before = packed.count(), left
        current, left = packed, packed.where(is_open).count()
        if tasks == 1 or now == before:
            break
    for part in done:
        current = current.union(part)
    numbered = current.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return numbered.select("sequence_id", F.explode("pieces").alias("p")).select(
        "p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the given documents with the word-level tokenizer."""
    return pack(documents, tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(spark, read_source(spark, sf_dir, "documents"), sf_dir)
