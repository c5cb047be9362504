"""Language identification: multinomial logistic regression on TF-IDF weights of character n-grams.

Letters are put in lower case and all else between them becomes one space. Runs of one to four
characters are hashed into a fixed number of features, weighted by how often a text has them and in how
few texts they occur, and scaled to length one. The document frequencies come from every text that may be
learned from, the weights from a bounded sample of each language.

Training follows the regularised leader: each weight keeps a running sum of its gradients and takes the
value that an absolute and a squared penalty leave of it, which is zero for most features. A temperature
fitted on part of the sample, apart from training, then makes the probabilities honest.

Defined cases: a text that is null or has no letter is ``und`` with score 0, as is every text when no
labelled one is given; with one language all texts with letters get it; repeated rows each get a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.sources import read_source

FEATURES = 1 << 16
SIZES = (1, 2, 3, 4)
UNKNOWN = "und"
#: Labelled documents of each language that training uses, about; a fifth of them only sets the temperature.
SAMPLE = 600
EPOCHS = 4
#: The leader's step size and its offset, then the absolute and the squared penalty.
ALPHA, BETA, ABSOLUTE, SQUARED = 0.5, 0.1, 0.02, 0.01
#: Characters hashed at once.
BLOCK = 1 << 20
#: No letter has a code point beyond this.
LAST_LETTER = 0x3FFFF


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case form of each letter by code point, and 0 for all other characters."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(LAST_LETTER + 1))], np.uint64)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each feature occurs in the whole text; None if it has no letter."""
    counts, found = np.zeros(FEATURES, np.int64), False
    carry = np.zeros(1, np.uint64)
    for start in range(0, len(text or ""), BLOCK):
        raw = np.frombuffer(text[start:start + BLOCK].encode("utf-32-le", "surrogatepass"), "<u4")
        codes = _letters()[np.minimum(raw, LAST_LETTER)]
        found = found or bool(codes.any())
        # The last characters of the block before are carried on, so that no n-gram is cut.
        codes = np.concatenate([carry, codes])
        codes = codes[np.concatenate([np.ones(len(carry), bool), (codes[len(carry):] > 0) | (codes[len(carry) - 1:-1] > 0)])]
        slots = []
        for size in SIZES:
            first = max(0, len(carry) - size + 1)
            code = np.zeros(max(0, len(codes) - first - size + 1), np.uint64)
            for k in range(size):
                code = code * np.uint64(0x100000001B3) + codes[first + k:first + k + len(code)] + np.uint64(size)
            slots.append((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48))
        counts += np.bincount(np.concatenate(slots).astype(np.int64), minlength=FEATURES)
        carry = codes[-max(SIZES) + 1:]
    return counts if found else None


@dataclass
class Model:
    """Languages, the inverse document frequencies, one weight per feature and language, and offsets."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        used = np.flatnonzero(counts)
        odds = _softmax((weigh(used, counts[used], self.rarity) @ self.weights[used] + self.offsets) / self.temperature)
        best = int(odds.argmax())
        return self.languages[best], float(odds[best])


def weigh(used: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF weights of a text's features, scaled to length one."""
    weight = np.log1p(counts) * rarity[used]
    return weight / max(float(np.sqrt(weight @ weight)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit(sample: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], rarity: np.ndarray) -> Model:
    """Train on ``(features, weights, language number)`` of each sampled document."""
    held = [x for i, x in enumerate(sample) if i % 5 == 4]
    learned = [x for i, x in enumerate(sample) if i % 5 != 4]
    shape = (FEATURES + 1, len(languages))  # the last row holds the offsets, which have no penalty
    gradients, squares, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(len(learned)):
            used, value, language = learned[i]
            used, value = np.append(used, FEATURES), np.append(value, 1.0)
            error = _softmax(value @ weights[used])
            error[language] -= 1
            slope = np.outer(value, error)
            before = squares[used]
            after = before + slope * slope
            total = gradients[used] + slope - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights[used]
            gradients[used], squares[used] = total, after
            penalty = np.full((len(used), 1), ABSOLUTE)
            penalty[-1] = 0
            rate = (BETA + np.sqrt(after)) / ALPHA + SQUARED
            weights[used] = -np.sign(total) * np.maximum(np.abs(total) - penalty, 0) / rate
    model = Model(languages, rarity, weights[:-1], weights[-1])
    if held and len(languages) > 1:
        scores = np.array([value @ model.weights[used] + model.offsets for used, value, _ in held])
        model.temperature = _temperature(scores, np.array([x[2] for x in held]))
    return model


def _temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature, from 1/20 to 20, at which the true languages of held-back documents are likeliest."""
    steps = np.geomspace(0.05, 20, 121)
    # One mistaken half document keeps the probabilities below 1 where all held-back ones are right.
    loss = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).sum()
            - 0.5 * np.log(_softmax(scores / t).min(axis=1) + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def document_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts with a letter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    seen[:-1] += counts > 0
                    seen[-1] += 1
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], ["feature", "texts"])

    rows = documents.select("text").mapInArrow(run, "feature long, texts long").groupBy("feature").agg(F.sum("texts").alias("texts"))
    found = rows.toArrow()  # one row per feature at most
    texts = np.zeros(FEATURES + 1, np.int64)
    texts[found["feature"].to_numpy()] = found["texts"].to_numpy()
    return texts[:-1], int(texts[-1])


def labelled_sample(documents: DataFrame, languages: dict[str, int], rows: int) -> list[tuple[np.ndarray, np.ndarray, str]]:
    """Features, their counts and the language of about ``rows`` documents of each language, chosen by a
    hash of their id. Features are counted where the texts are; ``languages`` has the size of each language."""
    share = F.create_map(*[x for name, n in languages.items() for x in (F.lit(name), F.lit(min(1.0, rows / n)))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = documents.where(place < share[F.col("lang")]).select("doc_id", "lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                counts = ngram_counts(text.as_py())
                if counts is not None:
                    used = np.flatnonzero(counts)
                    yield pa.record_batch([*(batch.column(k).slice(i, 1) for k in (0, 1)), pa.array([used.astype(np.int32)]),
                                           pa.array([counts[used].astype(np.int32)])], ["doc_id", "lang", "used", "counts"])

    found = (chosen.select(F.col("doc_id").cast("long"), "lang", "text")
             .mapInArrow(run, "doc_id long, lang string, used array<int>, counts array<int>")
             .orderBy(F.xxhash64("doc_id", "lang"), "doc_id", "lang").toArrow())
    return [(used.values.to_numpy(), counts.values.to_numpy(), lang.as_py())
            for lang, used, counts in zip(found["lang"], found["used"], found["counts"])]


def train(documents: DataFrame, rows: int = SAMPLE) -> Model:
    """A model from ``documents(doc_id, text, lang)``; rows without a language aren't used."""
    documents = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    languages = {r["lang"]: r["count"] for r in documents.groupBy("lang").count().orderBy("lang").collect()}
    if not languages:
        return Model([], np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    texts, total = document_frequencies(documents)
    rarity = np.log((1 + total) / (1 + texts)) + 1
    sample = labelled_sample(documents, languages, rows)
    names = sorted({lang for _, _, lang in sample})
    return fit([(used, weigh(used, counts, rarity), names.index(lang)) for used, counts, lang in sample], names, rarity)


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is never learned from."""
    documents = read_source(spark, sf_dir, "documents")

    def held_out():
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2

    return identify(documents, train(documents.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
