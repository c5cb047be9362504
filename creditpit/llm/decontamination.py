"""Finds benchmark passages in documents, to keep test questions out of training text.

Texts are normalised to lower-case ASCII letters, digits and non-ASCII characters. Every run of
ten item words (or a shorter item as a whole) is a test n-gram. A hash set of the n-grams'
first words goes to every task and is looked up at each word of each document; the few places
it finds are compared with the n-grams themselves, word for word.

Defined cases: a null or wordless text has no n-grams and is clean; an item's repeats count
once; document rows that repeat both doc_id and text give one row; an empty benchmark finds
nothing; other columns are ignored by ``find_benchmark_text`` and kept by ``keep_clean``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.expressions import bind, constant_array
from creditpit.sources import read_source

WINDOW = 10
#: An n-gram is first looked up by so many of its words.
HEAD = 3
#: The hash set has one slot per hash value up to this; more n-grams only make it less selective.
SLOTS = 1 << 18
#: Up to so many n-grams are sent to every task (about 100 bytes each); more are joined by shuffle.
BROADCAST_NGRAMS = 500_000
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """Words of a text, A-Z in lower case and other letters unchanged."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def _lower(text: Column) -> Column:
    """Lower case with one form of sigma, whose lower case otherwise depends on the letters around it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _loose_hashes(text: Column) -> Column:
    """A hash per word that ignores the case of every letter: cheap, and never misses a match."""
    words = F.array_remove(F.split(_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _slot(hashes: Column, at: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(*[F.get(hashes, at + k) for k in range(n_words)]), F.lit(SLOTS)).cast("int")


def benchmark_ngrams(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct test n-gram with its length, its slot in the hash set and the items that hold it."""
    def starts(words):
        return F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0))))

    items = benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
    ngrams = items.select("item_id", "words", F.explode(starts(F.col("words"))).alias("at")).select(
        "item_id", F.slice("words", F.col("at") + 1, window).alias("gram"))
    loose = F.transform("gram", lambda w: F.xxhash64(_lower(w)))
    slot = bind(loose, lambda h: F.coalesce(*[
        F.when(F.size(h) == n, _slot(h, F.lit(0), min(n, HEAD))) for n in range(1, window + 1)]))
    return (ngrams.select(F.array_join("gram", " ").alias("gram"), F.size("gram").alias("length"),
                          slot.alias("slot"), "item_id")
            .groupBy("gram", "length", "slot").agg(F.collect_set("item_id").alias("items")))


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its word count, the places where test n-grams occur, and the items they are from.

    ``hits`` lists (start, length, items) in words.
    """
    ngrams = benchmark_ngrams(benchmark, window)
    known = ngrams.select("length", "slot").distinct().collect()
    if ngrams.count() <= BROADCAST_NGRAMS:
        ngrams = F.broadcast(ngrams)

    def places(hashes, length):
        taken = {r["slot"] for r in known if r["length"] == length}
        # 32 slots a number, one bit each.
        members = constant_array([sum(1 << b for b in range(32) if i + b in taken) for i in range(0, SLOTS, 32)], "long")
        heads = F.slice(hashes, 1, F.greatest(F.size(hashes) - (length - 1), F.lit(0)))

        def is_member(slot):
            return F.getbit(F.get(members, F.shiftright(slot, 5)), slot.bitwiseAND(F.lit(31))) == 1

        found = F.transform(heads, lambda _, i: F.when(bind(_slot(hashes, i, min(length, HEAD)), is_member), i))
        return F.transform(F.array_compact(found), lambda i: F.struct(i.alias("start"), F.lit(length).alias("length")))

    def candidates(hashes):
        found = [places(hashes, n) for n in sorted({r["length"] for r in known})]
        none = F.array().cast("array<struct<start:int,length:int>>")
        return F.struct(F.size(hashes).cast("long").alias("n_words"), F.concat(none, *found).alias("found"))

    def with_text(found):
        return F.when(F.size(found) > 0, bind(normalised_words(F.col("text")), lambda words: F.transform(
            found, lambda c: F.struct(c["start"].alias("start"),
                                      F.array_join(F.slice(words, c["start"] + 1, c["length"]), " ").alias("gram")))))

    scanned = documents.select("doc_id", "text", bind(_loose_hashes(F.col("text")), candidates).alias("scan")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.col("scan.n_words").alias("n_words"),
        bind(F.col("scan.found"), with_text).alias("found"))
    hit = F.when(F.col("items").isNotNull(), F.struct(F.col("place.start").alias("start"), "length", "items"))
    return (
        scanned.select("doc_id", "text_key", "n_words", F.explode_outer("found").alias("place"))
        .join(ngrams.drop("slot"), F.col("place.gram") == F.col("gram"), "left")
        .groupBy("doc_id", "text_key", "n_words").agg(F.collect_set(hit).alias("hits"))
        .drop("text_key")
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items found."""
    words = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    items = F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))
    return find_benchmark_text(documents, benchmark).select(
        "doc_id", "n_words", F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
        F.array_sort(F.transform(items, lambda i: i.cast("string"))).alias("item_ids"),
    ).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(read_source(spark, sf_dir, "documents"), read_source(spark, sf_dir, "benchmark"))


def keep_clean(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without any benchmark passage, all their columns unchanged."""
    hits = find_benchmark_text(documents, read_source(spark, sf_dir, "benchmark")).where(F.size("hits") > 0)
    return documents.join(hits.select("doc_id"), "doc_id", "left_anti")
