"""Near-duplicate documents by SimHash fingerprints, found through deletion-variant signatures.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles. Two fingerprints within ``max_bits`` of each other, cut into few enough segments,
have a segment in which they differ by one bit at most. So every segment is indexed once per
bit with that bit left out, fingerprints meet on equal variants, and each meeting is verified on
all 64 bits. Equal fingerprints are merged first.

Where many fingerprints meet on one variant, they are not paired up: a search from each linked
fingerprint through those not reached yet gives enough links to connect them. Very large
meetings are cut into blocks, and the pairs of blocks are searched by separate tasks.

Defined cases: a null, empty or blank text has fingerprint zero and is linked like any other; a
null doc_id belongs to its group but never names it; repeated rows each get a row; other columns
are ignored by ``near_duplicates`` and kept by ``keep_one_per_group``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.components import connected_components
from creditpit.llm.storage import Scratch
from creditpit.sources import read_source

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints on one variant that one search may hold.
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text, as a signed 64-bit integer."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[: len(words) - size] + 1)).tolist()
    ends = ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[k:k + (1 << 16)], ends[k:k + (1 << 16)])], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one always differs by a bit at most."""
    n = max_bits // 2 + 1
    edges = [64 * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def variants(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(key, bits)``: 64 rows a fingerprint, one per bit that is left out of its segment."""
    def signed(x):
        return x - (1 << 64) if x >> 63 else x

    masks = [signed((((1 << width) - 1) << first) & ~(1 << bit))
             for first, width in _segments(max_bits) for bit in range(first, first + width)]
    each = F.posexplode(F.array(*map(F.lit, masks))).alias("bit", "mask")
    return distinct.select("bits", each).select(F.xxhash64("bit", F.col("bits").bitwiseAND(F.col("mask"))).alias("key"), "bits")


def links(found: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs within ``max_bits`` that connect whatever is connected among ``found``."""
    rest = found
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        while len(reached) and len(rest):
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                new, rest = rest[near], rest[~near]
                yield np.full(len(new), at), new
                reached = np.concatenate((reached, new))


def _meet(rows: DataFrame, max_bits: int, block: int) -> DataFrame:
    """Links among fingerprints with equal keys; those beyond one block come back with its number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, number = None, np.empty(0, np.uint64), 0

        def out(a, b, key=None, number=None):
            n = len(a)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                                    pa.array([key] * n, pa.int64()), pa.array([number] * n, pa.int32())], ["a", "b", "key", "block"])

        def close(last):
            nonlocal held, number
            pairs = list(links(held, max_bits)) if len(held) > 1 else []
            if pairs:
                yield out(*map(np.concatenate, zip(*pairs)))
            if number or not last:
                yield out(held, held, key, number)
            held, number = np.empty(0, np.uint64), 0 if last else number + 1

        for batch in batches:
            keys, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
            # Meetings of two, by far the most, are compared all at once.
            two = cuts[1:-2][np.diff(cuts)[1:-1] == 2] if len(cuts) > 3 else cuts[:0]
            near = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits]
            if len(near):
                yield out(bits[near], bits[near + 1])
            sizes = np.diff(cuts)
            for k in np.flatnonzero((sizes > 2) | (np.arange(len(sizes)) == 0) | (np.arange(len(sizes)) == len(sizes) - 1)):
                a, b = cuts[k], cuts[k + 1]
                if keys[a] != key:
                    yield from close(True)
                    key = int(keys[a])
                while a < b:
                    taken = bits[a:min(b, a + block - len(held))]
                    held, a = np.concatenate((held, taken)), a + len(taken)
                    if len(held) == block:
                        yield from close(False)
        yield from close(True)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long, key long, block int")


def similar_pairs(distinct: DataFrame, scratch: Scratch, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``(a, b)``: fingerprints within ``max_bits``, enough of them to connect every group."""
    met = scratch.store(_meet(variants(distinct, max_bits), max_bits, block))
    over = met.where("key IS NOT NULL").select("key", "block", F.col("a").alias("bits"))
    # Two blocks of one key meet in a task of their own.
    blocks = over.groupBy("key").agg((F.max("block") + 1).alias("n"))
    apart = over.join(blocks, "key").select("key", "block", "bits", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other")) \
        .where("other <> block").select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("key"), "bits")
    return met.where("key IS NULL").select("a", "b").union(_meet(apart, max_bits, 2 * block + 1).select("a", "b"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its fingerprint (16 hex digits) and ``component_id``, the least doc_id among
    the documents that links of ``max_bits`` or fewer differing bits reach from it."""
    scratch = Scratch(documents.sparkSession, "simhash")
    prints = scratch.store(fingerprints(documents, shingle))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    groups = connected_components(similar_pairs(distinct.select("bits"), scratch, max_bits), scratch)
    rooted = distinct.join(groups, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_source(spark, sf_dir, "documents"))


def keep_one_per_group(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least doc_id of each group, all its columns unchanged."""
    copies = near_duplicates(documents).where("doc_id <> component_id")
    return documents.join(copies.select("doc_id"), "doc_id", "left_anti")
