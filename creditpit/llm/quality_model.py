"""Quality classifier: a document is the mean of learned word and character n-gram vectors.

Words, pairs of neighbouring words and runs of characters are hashed into a fixed number of
vectors. Their mean over the whole text goes through a softmax. Vectors and output weights are
trained by stochastic gradient descent in numpy on a bounded sample of labelled documents.
Since the output is linear in the mean, scoring needs one number per vector.

Defined cases: a null or empty text has no n-grams and scores the share of good documents in
the sample; without labels of both kinds every document scores that share, or one half if there
are none; repeated rows each get a row; only the text is read, whatever other columns say.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.sources import read_source

VECTORS = 1 << 16
WIDTH = 8
CHARACTERS = (3, 4)
#: Labelled documents that training uses at most, the first by a hash of their id.
SAMPLE = 3000
EPOCHS = 12
RATE = 2.0
GOOD = 0.3
#: Bytes of text hashed at once.
BLOCK = 1 << 20


def ngrams(text: bytes) -> Iterator[np.ndarray]:
    """The vector numbers of a text's n-grams, in parts of bounded size."""
    words = np.array([crc32(w) for w in text.split()], np.uint64)
    if len(words):
        yield _slots(words, 1)
        # Pairs are hashed by their difference, so that all repeats of a word share one vector.
        yield _slots(words[1:] - words[:-1], 2)
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    for size in CHARACTERS:
        for start in range(0, len(raw) - size + 1, BLOCK):
            part = raw[start:start + BLOCK + size - 1]
            code = np.zeros(len(part) - size + 1, np.uint64)
            for k in range(size):
                code = (code << np.uint64(8)) | part[k:k + len(code)]
            yield _slots(code, size + 1)


def _slots(codes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (codes + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(48)).astype(np.int64) % VECTORS


def train(texts: list[bytes], good: list[int]) -> tuple[np.ndarray, float]:
    """One weight per vector and an offset; their mean over a text, plus the offset, is the log-odds."""
    y = np.array(good)
    share = min(max(y.mean(), 0.01), 0.99) if len(y) else 0.5
    offset = float(np.log(share / (1 - share)))
    if len(set(good)) < 2:
        return np.zeros(VECTORS), offset
    bags = []
    for text in texts:
        counts = sum((np.bincount(part, minlength=VECTORS) for part in ngrams(text)), np.zeros(VECTORS, np.int64))
        used = np.flatnonzero(counts)
        bags.append((used, (counts[used] / max(1, counts.sum())).astype(np.float32)))
    random = np.random.default_rng(0)
    vectors = random.normal(0, 1 / WIDTH, (VECTORS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, 2), np.float32), np.array([0, offset], np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(bags)):
            used, weight = bags[i]
            mean = weight @ vectors[used]
            scores = mean @ output + bias
            odds = np.exp(scores - scores.max())
            error = odds / odds.sum()
            error[y[i]] -= 1
            back = output @ error
            output -= rate * np.outer(mean, error)
            # Sparse rows get steps in proportion to their share, as the mean is over the whole text.
            vectors[used] -= rate * len(used) ** 0.5 * weight[:, None] * back
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float64), float(bias[1] - bias[0])


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> tuple[list[bytes], list[int]]:
    """Texts and labels of at most ``rows`` labelled documents."""
    chosen = (labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id").select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), "quality"))
    pairs = [(bytes(r["text"]), r["quality"]) for r in found.toLocalIterator()]
    return [t for t, _ in pairs], [q for _, q in pairs]


def score(documents: DataFrame, weights: np.ndarray, offset: float) -> DataFrame:
    """``(doc_id, score)``: how likely each document is a good one."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for batch in batches:
            out = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                total, n = 0.0, 0
                for part in ngrams(text or b""):
                    total, n = total + weight[part].sum(), n + len(part)
                out.append(1 / (1 + np.exp(-np.clip(total / max(1, n) + offset, -30, 30))))
            yield pa.record_batch([batch.column(0), pa.array(out, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is never learned from."""
    documents = read_source(spark, sf_dir, "documents")

    def held_out():
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0

    labels = read_source(spark, sf_dir, "labels").where(~held_out())
    return score(documents, *train(*labelled_sample(documents, labels))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
