"""Removes passages that an earlier document already has.

Every run of ``window`` words is judged, level by level. The first level looks at short runs: of those
inside each run of the next length, the one with the least hash stands for it, which picks the same
one wherever the text occurs. Only runs found in two documents or more are extended, to twice their
length, until none is left or the window is reached. Text that occurs once, most of a corpus, is
never looked at again.

At each level rows meet by the hash of the whole run, sorted by document, and are read as a stream in
constant memory. What a task can settle among its own documents doesn't go there: of a passage
that a third of all documents share, each batch sends a few rows.

Defined cases: a null text has no words; a document without an id is left as it is and removes
nothing elsewhere; rows with the same id never remove each other's words; a document's own
repeats stay; texts shorter than the window stay; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.storage import Scratch
from creditpit.sources import read_source

WINDOW = 13
SHORTEST = 7
#: Runs that a task compares among themselves at once (about 100 bytes each).
BATCH = 1 << 19
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word, computed over the whole text at once."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    gap = SPACES[raw]
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    if not len(starts):
        return np.empty(0, np.uint64)
    # Each byte is mixed with its place in its word; a word's hash is the sum over its bytes.
    place = np.arange(len(raw)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(raw)]))))
    coded = _mix((raw.astype(np.uint64) + np.uint64(1)) * ODD + (place.astype(np.uint64) << np.uint64(32)))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(coded)))
    return _mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words."""
    n = len(words) - length + 1
    total = np.full(max(n, 0), length, np.uint64)
    for k in range(length if n > 0 else 0):
        total = _mix(total * ODD + words[k:k + n])
    return total


def anchors(words: np.ndarray, window: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """The short runs' hashes, and for each window the place of the run that stands for it."""
    runs = run_hashes(words, short)
    n = len(words) - window + 1
    if n <= 0:
        return runs, np.empty(0, np.int64)
    least, place = runs[:n].copy(), np.arange(n)
    for k in range(1, window - short + 1):
        lower = runs[k:k + n] < least
        least[lower] = runs[k:k + n][lower]
        place[lower] = np.flatnonzero(lower) + k
    return runs, place


def fold(doc: np.ndarray, tag: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring places of a text as one span: the first place in the upper 32 bits, how many in the lower."""
    if not len(doc):
        return doc, tag, place
    cuts = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (place[1:] != place[:-1] + 1))))
    return doc[cuts], tag[cuts], place[cuts] << 32 | np.diff(np.concatenate((cuts, [len(doc)])))


def unfold(spans: np.ndarray) -> np.ndarray:
    """Every place in the spans, once and in order."""
    count = spans & 0xFFFFFFFF
    return np.unique(np.repeat((spans >> 32) - np.cumsum(count) + count, count) + np.arange(count.sum()))


def _settled(runs: np.ndarray, doc: np.ndarray, later: bool) -> np.ndarray:
    """Which rows of one batch are known to be repeats without looking at other batches.

    With ``later`` these are all but the rows of a run's first document. Otherwise they are all rows of a
    run that two documents have, but for two that tell other batches so.
    """
    order = np.lexsort((doc, runs))
    h, d = runs[order], doc[order]
    cuts = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    ends = np.concatenate((cuts[1:], [len(h)]))
    if later:
        known = d != np.repeat(d[cuts], ends - cuts)
    else:
        shared = d[cuts] != d[ends - 1]
        known = np.repeat(shared, ends - cuts)
        known[cuts[shared]] = known[ends[shared] - 1] = False
    out = np.empty(len(h), bool)
    out[order] = known
    return out


def _candidates(documents: DataFrame, pick: Callable, later: bool, size: int) -> DataFrame:
    """``(key, known, doc_id, tag, span)`` of the runs that ``pick(words, places)`` chooses from each text.

    Undecided runs are keyed by their hash and settled ones by their document.
    """
    schema = pa.schema([("key", pa.int64()), ("known", pa.bool_()), ("doc_id", pa.int64()), ("tag", pa.int64()), ("span", pa.int64())])

    def batch_of(held):
        runs, doc, tag, place = map(np.concatenate, zip(*held))
        known = _settled(runs, doc, later)
        done = fold(doc[known], tag[known], place[known])
        rest = ~known
        columns = [(runs[rest], _mix(done[0].view(np.uint64) * ODD)), (np.zeros(rest.sum(), bool), np.ones(len(done[0]), bool)),
                   (doc[rest], done[0]), (tag[rest], done[1]), (place[rest] << 32 | 1, done[2])]
        arrays = [np.concatenate([part.view(np.int64) if part.dtype == np.uint64 else part for part in c]) for c in columns]
        return pa.record_batch([pa.array(x) for x in arrays], schema=schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            texts, spans = batch.column("text").cast(pa.binary()), batch.column("spans")
            for k, (doc, tag) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("tag").to_pylist())):
                places = unfold(spans[k].values.to_numpy()) if spans[k].is_valid else None
                runs, place = pick(word_hashes(texts[k].as_py() or b""), places)
                if len(place):
                    held.append((runs, np.full(len(place), doc), np.full(len(place), tag), place))
                    n += len(place)
                if n >= size:
                    yield batch_of(held)
                    held, n = [], 0
        if held:
            yield batch_of(held)

    return documents.select("doc_id", "tag", "text", "spans").mapInArrow(rows, "key long, known boolean, doc_id long, tag long, span long")


def _repeated(candidates: DataFrame, later: bool) -> DataFrame:
    """``(doc_id, tag, spans)``: the runs found in two documents or more; with ``later``, only those
    that a document with a smaller id has too."""
    schema = pa.schema([("doc_id", pa.int64()), ("tag", pa.int64()), ("span", pa.int64())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first, waiting = None, None, []  # rows of a run's first document wait for a second one
        for batch in batches:
            known = batch.column(1)
            yield pa.record_batch(batch.filter(known).columns[2:], schema=schema)
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            h, doc = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            rows = pa.record_batch(batch.columns[2:], schema=schema)
            cuts = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
            ends = np.concatenate((cuts[1:], [len(h)]))
            owner = doc[cuts]
            if h[0] == last:
                owner = np.concatenate(([first], owner[1:]))
            repeated = doc != np.repeat(owner, ends - cuts)
            if not later:
                shared = repeated[ends - 1]
                if h[0] == last and shared[0]:
                    yield from waiting
                if h[0] != last or shared[0] or len(cuts) > 1:
                    waiting = []
                repeated = np.repeat(shared, ends - cuts)
                if not shared[-1]:
                    waiting.append(rows.slice(cuts[-1]))
            last, first = h[-1], owner[-1]
            yield rows.filter(pa.array(repeated))

    met = candidates.repartition("key").sortWithinPartitions("key", "doc_id")
    return met.mapInArrow(found, "doc_id long, tag long, span long").groupBy("doc_id", "tag").agg(F.collect_list("span").alias("spans"))


def run_lengths(window: int, shortest: int) -> list[int]:
    """The lengths of the levels: each twice the one before, or one less, up to ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * shortest - 1 and lengths[0] > 1:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _picker(lengths: list[int], level: int) -> Callable:
    """Which runs of a text to compare at a level, given the places that the level before left."""
    length = lengths[level]

    def stand_ins(words, _):
        runs, place = anchors(words, lengths[1], length)
        place = np.unique(place)
        return runs[place], place

    def extended(words, places):
        runs = run_hashes(words, length)
        if level == 0:
            return runs, np.arange(len(runs))
        if level == 1:
            place = np.flatnonzero(np.isin(anchors(words, length, lengths[0])[1], places))
        else:
            place = places[np.isin(places + length - lengths[level - 1], places)]
        return runs[place], place

    return stand_ins if level == 0 and len(lengths) > 1 else extended


def remove_repeats(documents: DataFrame, window: int = WINDOW, shortest: int = SHORTEST, size: int = BATCH) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: each text without the words of repeated windows.

    Words that stay are joined by single spaces. ``shortest`` is the least length to start from, and
    ``size`` how many runs a task compares among themselves before it sends them on.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    tagged = documents.select(F.col("doc_id").cast("long"), F.hash("text").cast("long").alias("tag"), "text")
    named = tagged.where("doc_id IS NOT NULL")
    lengths = run_lengths(window, shortest)
    left = None
    for level in range(len(lengths)):
        texts = named.withColumn("spans", F.lit(None).cast("array<long>")) if left is None else named.join(left, ["doc_id", "tag"])
        later = level == len(lengths) - 1
        left = scratch.store(_repeated(_candidates(texts, _picker(lengths, level), later, size), later))
        if left.isEmpty():
            break

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans")):
                words = (text or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid:
                    first = unfold(spans.values.to_numpy())
                    gone[first] += 1
                    np.subtract.at(gone, np.minimum(first + window, len(words)), 1)
                stays = np.cumsum(gone)[:-1] == 0
                kept = words if stays.all() else [w for w, s in zip(words, stays.tolist()) if s]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n, removed_words, kept_text = zip(*out) if out else ((), (), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed_words, pa.int64()),
                                   pa.array(kept_text, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    return tagged.join(left, ["doc_id", "tag"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, those removed, and a digest of the rest."""
    return remove_repeats(read_source(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
