"""Alignment of two tokenizers: which token ids cover the same bytes of a text, and how often.

Each text is encoded whole by both tokenizers. Where both have a token that starts with a space at
the same byte, the text is cut into windows. Words recur, so the alignment of a window is remembered
under its two tuples of token ids and done once for all its repeats.

Within a window, tokens up to an end that both share form a group, and two tokens whose bytes
overlap are linked. A corpus-wide count of the linked id pairs then tells how usual each link is.

Defined cases: a null or empty text, and one that either tokenizer doesn't reproduce byte for byte,
has no tokens; repeated rows each get a row and count each time; other columns are ignored.
"""

from __future__ import annotations

import gc
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.storage import Scratch
from creditpit.llm.tokens import MARK, encoder, gathered, spelled
from creditpit.sources import read_source

#: A linked pair of ids is one number: the first tokenizer's id times this, plus the second's.
SHIFT = 1 << 32
#: Windows remembered by a worker; beyond it the memory is emptied (about 600 bytes each). Windows of
#: more tokens than LONG rarely recur and aren't remembered.
REMEMBERED = 250_000
LONG = 64
#: Texts are aligned in groups of about so many bytes.
GROUP_BYTES = 4 << 20
#: Pair counts of at most so many rows (about 50 MB) are broadcast; larger ones are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

#: Tokens of each kind, the groups as text, and the linked pairs as 64-bit integers.
Window = tuple[int, int, str, bytes]
NOTHING: Window = (0, 0, "", b"")
#: Stands for a part whose bytes a tokenizer doesn't reproduce.
UNLIKE: Window = (-1, -1, "", b"")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<struct<pair: long, times: long>>")


class _Vocabulary:
    """The bytes of every token id, their lengths, and whether they start with a space."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = tokens
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t[:1] == b" " for t in tokens])

    def spell(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes.__getitem__, memoryview(ids).cast("I")))


def _byte_level(path: str) -> _Vocabulary:
    """Byte-level vocabularies spell a visible byte as itself and the n-th other one as U+0100 + n."""
    from tokenizers import Tokenizer

    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in token)
    return _Vocabulary(tokens)


def _pieces(model) -> _Vocabulary:
    """Pieces spell a space as U+2581, and bytes without a piece of their own as <0xHH>."""
    return _Vocabulary([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))])


class Aligner:
    """Aligns a byte-level tokenizer file with a sentencepiece model, which puts a space before a text."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self._a = encoder(byte_level, plain=True)
        self._b = SentencePieceProcessor(model_file=pieces)
        self._tokens_a, self._tokens_b = _byte_level(byte_level), _pieces(self._b)
        # Every id as text with what can follow it: first tokenizer's, then second's.
        sizes = (len(self._tokens_a.bytes),) * 2 + (len(self._tokens_b.bytes),) * 3
        self._spelled = [f"{i}{mark}" for mark, size in zip(",|,;\n", sizes) for i in range(size)]
        self._parts: dict[str, Window] = {}
        self._windows: dict[tuple[bytes, bytes], Window] = {}

    def align(self, texts: pa.Array) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text: tokens of each kind, its groups as text, and the id pairs of its links."""
        spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
        parts = self._a.parts(spaced)
        windows = self._part_windows(parts.distinct)
        n_a, n_b, groups, links = zip(*windows)
        n_a, n_b = np.array(n_a), np.array(n_b)
        n_links = np.fromiter(map(len, links), np.int64, len(links)) // 8
        starts, links = np.cumsum(n_links) - n_links, np.frombuffer(b"".join(links), "<i8")
        unlike = bool((n_a < 0).any())
        for k, own in enumerate(parts.each()):
            if own is None or unlike and (n_a[own] < 0).any():
                yield self._whole(texts[k].as_py() or "")
                continue
            own = own[1:]  # what is before the first space is empty
            yield int(n_a[own].sum()), int(n_b[own].sum()), ";".join(map(groups.__getitem__, own.tolist())), gathered(links, starts, n_links, own)

    def _part_windows(self, parts: list[str]) -> list[Window]:
        """The window of each part: both tokenizers have a shared end before its space or line end."""
        found = list(map(self._parts.get, parts))
        new = [part for part, window in zip(parts, found) if window is None]
        if new:
            a = list(map(self._a.new_part_ids, new))
            # The second tokenizer puts a space before each text, which a part that starts a line doesn't have.
            b = [array("I", ids[1:] if part[:1] == "\n" else ids).tobytes() for part, ids in
                 zip(new, self._b.encode([part.replace(MARK, "") for part in new], num_threads=1))]
            keys = list(zip(a, b))
            text, whole_a, whole_b = "".join(map(spelled, new)).encode(), b"".join(a), b"".join(b)
            alike = keys
            if not self._tokens_a.spell(whole_a) == self._tokens_b.spell(whole_b) == text:
                alike = [key for part, key in zip(new, keys) if self._tokens_a.spell(key[0]) == self._tokens_b.spell(key[1]) == spelled(part).encode()]
            aligned = {(b"", b""): NOTHING} | self._remembered({key for key in alike if key[0]})
            windows = {part: aligned.get(key, UNLIKE) for part, key in zip(new, keys)}
            found = [window or windows[part] for part, window in zip(parts, found)]
            if len(self._parts) + len(new) > REMEMBERED:
                self._parts.clear()
            self._parts |= windows
        return found

    def _remembered(self, keys: set[tuple[bytes, bytes]]) -> dict[tuple[bytes, bytes], Window]:
        """The window of each pair of id tuples, from memory if it is there."""
        known = self._windows
        found = {key: known[key] for key in keys if key in known}
        new = self._align([key for key in keys if key not in found])
        if len(known) + len(new) > REMEMBERED:
            known.clear()
        known.update((key, w) for key, w in new.items() if len(key[0]) + len(key[1]) <= 4 * LONG)
        return found | new

    def _whole(self, text: str) -> tuple[int, int, str, np.ndarray]:
        """A text that isn't cut before it is encoded."""
        keys = self._cut(text, self._a.whole_ids(" " + text), np.array(self._b.encode(text), "<u4"))
        found = self._remembered(set(keys))
        n_a, n_b, groups, links = zip(*[found[key] for key in keys]) if keys else ((), (), (), ())
        return sum(n_a), sum(n_b), ";".join(groups), np.frombuffer(b"".join(links), "<i8")

    def _cut(self, text: str, a: np.ndarray, b: np.ndarray) -> list[tuple[bytes, bytes]]:
        """The id tuples of each window. A window starts where the tokens before it end together and both
        next tokens start with a space. None if the text isn't reproduced."""
        expected = b" " + text.encode()
        if not text or self._tokens_a.spell(a.tobytes()) != expected or self._tokens_b.spell(b.tobytes()) != expected:
            return []
        starts = []
        for ids, tokens in ((a, self._tokens_a), (b, self._tokens_b)):
            length = tokens.length[ids]
            at = np.flatnonzero(tokens.spaced[ids])
            starts.append((at, (np.cumsum(length) - length)[at]))
        (at_a, byte_a), (at_b, byte_b) = starts
        _, i, j = np.intersect1d(byte_a, byte_b, assume_unique=True, return_indices=True)
        raw = []
        for ids, cuts in ((a, at_a[i]), (b, at_b[j])):
            data, cuts = ids.tobytes(), [*(4 * cuts).tolist(), 4 * len(ids)]
            raw.append([data[x:y] for x, y in zip(cuts, cuts[1:])])
        return list(zip(*raw))

    def _align(self, windows: list[tuple[bytes, bytes]]) -> dict[tuple[bytes, bytes], Window]:
        """The alignment of each window. The windows are laid end to end, as both
        tokenizers' ids of a window cover the same bytes."""
        if not windows:
            return {}
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in zip(*windows))
        end_a, end_b = np.cumsum(self._tokens_a.length[a]), np.cumsum(self._tokens_b.length[b])
        # Between two neighbouring ends lie the bytes that exactly one pair of tokens shares.
        ends = np.union1d(end_a, end_b)
        links = (a[np.searchsorted(end_a, ends)] * SHIFT + b[np.searchsorted(end_b, ends)]).tobytes()
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        last = end_b[np.cumsum([len(ids) // 4 for _, ids in windows]) - 1]
        # Ids in the order in which the groups spell them, each with the mark that follows it.
        size_a, size_b = len(self._tokens_a.bytes), len(self._tokens_b.bytes)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + size_a * (end_a == shared[group_a])
        closes = (end_b == shared[group_b]).astype(np.int64)
        closes[np.searchsorted(end_b, last)] = 2
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * size_a + b + size_b * closes
        texts = "".join(map(self._spelled.__getitem__, order.tolist())).split("\n")
        cuts = [0, *(8 * np.searchsorted(ends, last, "right")).tolist()]
        return {key: (len(key[0]) // 4, len(key[1]) // 4, text, links[x:y]) for key, text, x, y in zip(windows, texts, cuts, cuts[1:])}


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per document: its tokens of each kind, groups, links, and how often each pair is linked.

    ``groups`` spells the groups in order, as in ``12,7|40;9|8,15``: the first tokenizer's ids before
    the bar, the second's after it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        gc.disable()  # nothing here refers to itself, and the search for such garbage scans all remembered windows
        try:
            for batch in batches:
                ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
                start = 0
                while start < len(batch):
                    before = ends[start - 1] if start else 0
                    stop = max(start + 1, int(np.searchsorted(ends, before + GROUP_BYTES, "right")))
                    yield _rows(aligner, batch.slice(start, stop - start))
                    start = stop
        finally:
            gc.enable()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def _rows(aligner: Aligner, batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, groups, pairs, times = [], [], [], []
    for n_a, n_b, text, links in aligner.align(batch.column(1)):
        pair, n = np.unique(links, return_counts=True)
        counts.append((n_a, n_b, text.count(";") + 1 if text else 0, len(links)))
        groups.append(text)
        pairs.append(pair)
        times.append(n)
    offsets = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
    linked = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (pairs, times)], ["pair", "times"])
    return pa.record_batch(
        [batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets), linked)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: links of each id pair in all documents, and whether no other id of the
    first tokenizer is linked more often with the pair's second id."""
    counts = aligned.selectExpr("inline(links)").groupBy("pair").agg(F.sum("times").alias("count"))
    counts = counts.withColumn("second", F.col("pair") % SHIFT)
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    return counts.join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def document_alignment(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How two public tokenizers' ids match in every document, and how usual its links are corpus-wide.

    ``folder`` holds the tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    scratch = Scratch(spark, "alignment")
    documents = read_source(spark, sf_dir, "documents")
    aligned = align_tokens(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    own = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    aligned = scratch.store(aligned.select(F.monotonically_increasing_id().alias("row"), *own[:-1], digest, "links"))
    return with_link_counts(aligned, scratch.store(pair_counts(aligned)), own)


def with_link_counts(aligned: DataFrame, counts: DataFrame, keep: list[str], most: int = BROADCAST_PAIRS) -> DataFrame:
    """The columns ``keep`` of each aligned document, with ``n_best`` (links that are the most usual ones
    of their second id) and ``count_sum`` (the sum of its links' counts). ``row`` tells rows apart."""
    if counts.count() <= most:
        counts = F.broadcast(counts)
    links = aligned.selectExpr("row", "inline(links)").join(counts, "pair")
    # Links of a document lie together, so they are summed before the shuffle.
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        *keep, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])
