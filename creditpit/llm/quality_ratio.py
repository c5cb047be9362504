"""Quality filter: fixed text rules, then a likelihood ratio of trusted text against the raw corpus.

Word n-grams (single words unless ``order`` says otherwise) are hashed into a fixed number of
buckets. Multinomials over the buckets are counted over every document, over the trusted ones and
over those that people rejected. A document's score is the mean over its n-grams of the log ratio
of trusted text to all text plus that of trusted to rejected text, so it
does not depend on the document's length, and every document meets the same threshold. The second
ratio tells junk apart where little trusted text is known; the first one also finds junk unlike any rejected
document. All steps are built-in Spark expressions; only a few numbers per bucket reach the driver.

Defined cases: a null text counts as an empty one; an empty text fails the word-count rule;
repeated rows are separate documents and each gets its own row; without trusted documents the
ratio is zero everywhere, so that only the fixed rules decide; without rejected ones only the ratio
to all text counts; a document marked both ways is trusted; other columns are ignored by
``score_quality`` and kept by ``keep_good``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.expressions import bind, constant_array
from creditpit.sources import read_source

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_SCORE = -0.1
EVIDENCE = 20.0
CONTRAST_EVIDENCE = 100.0
#: Marked rows up to this many are sent to every task (about 60 bytes each); more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def split_words(text: Column) -> Column:
    """The text cut at every white-space character, so that a run of them leaves empty strings."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.split(text, " ")


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(split_words(F.coalesce(text, F.lit(""))), "")


def _grams(words: Column, order: int) -> Column:
    """Every run of ``order`` neighbouring words."""
    if order == 1:
        return words
    starts = F.slice(words, 1, F.greatest(F.size(words) - (order - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.concat_ws(" ", F.slice(words, i + 1, order)))


def _bucket(gram_hash: Column, buckets: int) -> Column:
    return F.pmod(gram_hash, F.lit(buckets)).cast("int")


def _repeated_words(hashes: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice in the text.

    Most texts have no such window, which a count of distinct ones shows. In the others a sort
    on half of each window's hash, packed with its position into one long, leaves few
    candidates, and a sort of those on the full hash decides.
    """
    def places_alike(items, key):
        same = F.filter(F.sequence(F.lit(0), F.size(items) - 2), lambda i: key(F.get(items, i)) == key(F.get(items, i + 1)))
        return F.array_distinct(F.flatten(F.transform(same, lambda i: F.array(i, i + 1))))

    def alike(items, key):
        return F.when(F.size(items) < 2, F.slice(items, 1, 0)).otherwise(
            F.transform(places_alike(items, key), lambda i: F.get(items, i)))

    def covered(starts):
        widths = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(widths, F.lit(0), lambda total, n: total + n)

    def repeats(windows):
        packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(i.cast("long"))))
        candidates = bind(packed, lambda s: alike(s, lambda x: F.shiftright(x, 32)))
        places = F.transform(candidates, lambda x: x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
        exact = F.sort_array(F.transform(places, lambda at: F.struct(F.get(windows, at).alias("hash"), at.alias("at"))))
        starts = bind(exact, lambda s: alike(s, lambda x: x["hash"]))
        return bind(F.sort_array(F.transform(starts, lambda x: x["at"])), covered)

    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                          lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeats(w)))


def log_ratios(documents: DataFrame, trusted: DataFrame, rejected: DataFrame | None = None,
               buckets: int = BUCKETS, order: int = 1) -> list[int]:
    """Per bucket, in hundredths, the log of its count in trusted text over the count that its share of all text
    would give there, plus the log of its frequency in trusted over that in rejected text.

    ``trusted`` and ``rejected`` hold the doc_id of marked documents. ``EVIDENCE`` is added to both counts of the
    first ratio, so that a bucket seen a few times says little, in small and large corpora alike. In
    the second ratio both counts are first scaled up to the size of the corpus, so that it keeps its
    weight when few documents are marked, and a bucket that neither side has seen says nothing.
    """
    ids = trusted.select("doc_id", F.lit(True).alias("_trusted"))
    if rejected is not None:
        ids = ids.union(rejected.select("doc_id", F.lit(False)))
    ids = ids.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("_trusted").alias("_trusted"))
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    counts = (
        documents.select("doc_id", "text").join(ids, "doc_id", "left")
        .select("_trusted", F.explode(_grams(words_of(F.col("text")), order)).alias("gram"))
        .groupBy(_bucket(F.xxhash64("gram"), buckets).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("raw"), F.count_if("_trusted").alias("target"), F.count_if(~F.col("_trusted")).alias("junk"))
        .collect()
    )
    total = max(1, sum(r["raw"] for r in counts))
    trusted_share, junk_share = (sum(r[side] for r in counts) / total for side in ("target", "junk"))
    ratios = [0] * buckets
    if trusted_share:
        for r in counts:
            expected = r["raw"] * trusted_share
            ratio = math.log((r["target"] + EVIDENCE) / (expected + EVIDENCE))
            if junk_share:
                ratio += math.log((r["target"] / trusted_share + CONTRAST_EVIDENCE) / (r["junk"] / junk_share + CONTRAST_EVIDENCE))
            ratios[r["bucket"]] = round(100 * ratio)
    return ratios


def score_quality(documents: DataFrame, trusted: DataFrame, rejected: DataFrame | None = None, *, buckets: int = BUCKETS, order: int = 1,
                  min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
                  min_score: float = MIN_SCORE) -> DataFrame:
    """Rule counts, likelihood-ratio score and verdict for every document."""
    ratios = log_ratios(documents, trusted, rejected, buckets, order)
    table = constant_array(ratios, "int")
    text = F.coalesce(F.col("text"), F.lit(""))

    def measures(pieces):
        words = F.array_remove(pieces, "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.size(pieces) + 1).cast("long").alias("word_chars"),
            bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            bind(F.transform(_grams(words, order), lambda g: F.xxhash64(g)), lambda hashes: F.struct(
                F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + F.get(table, _bucket(h, buckets))).alias("total"),
                F.size(hashes).alias("grams"),
                _repeated_words(hashes if order == 1 else F.transform(words, lambda w: F.xxhash64(w))).alias("repeated"),
            )).alias("hashed"),
        )

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return documents.select(
        "doc_id", F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        bind(split_words(text), measures).alias("m"),
    ).select(
        "doc_id", "m.n_words", "m.word_chars", "n_symbols", "m.n_dup_lines",
        F.col("m.hashed.repeated").cast("long").alias("n_repeat_words"),
        (F.col("m.hashed.total") / (100 * F.greatest(F.col("m.hashed.grams"), F.lit(1)))).alias("score"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("score") >= min_score)).alias("kept"), "score",
    )


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that people marked as good."""
    return read_source(spark, sf_dir, "labels").where("quality = 1").select("doc_id")


def rejected_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that people marked as bad."""
    return read_source(spark, sf_dir, "labels").where("quality = 0").select("doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts, score and verdict of every document."""
    return score_quality(read_source(spark, sf_dir, "documents"), trusted_documents(spark, sf_dir),
                         rejected_documents(spark, sf_dir))


def keep_good(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the filter keeps, all their columns unchanged."""
    verdict = score_quality(documents, trusted_documents(spark, sf_dir), rejected_documents(spark, sf_dir))
    return documents.join(verdict.where("kept").select("doc_id"), "doc_id", "left_semi")
