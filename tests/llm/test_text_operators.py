"""The operators that read texts, each against a brute-force version of its rule."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from creditpit.llm import decontamination, quality_ratio, repeats, simhash
from creditpit.llm.storage import Scratch
from creditpit.sources import read_source

from ..conftest import data_dir
from .data import documents, odd_texts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def small_batches(spark):
    """Few rows per Arrow batch, so that groups span batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_quality_counts(spark):
    texts = odd_texts(1) + ["a | b #\nsame\n \nsame\nsame", "a b c a b c a b"]
    got = {r["doc_id"]: r for r in quality_ratio.score_quality(documents(spark, texts), documents(spark, texts).where("doc_id > 60")).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_ratio_tells_noise_from_trusted_text(spark):
    good, noise = "the tree and the red house in " * 3, "| # tree | # house | #"
    texts = [f"{good} w{i} x{i} y{i} " + " ".join(f"u{i}v{k}" for k in range(60)) for i in range(60)] + \
            [" ".join(f"{noise} u{i}v{k}" for k in range(20)) for i in range(30)]
    table = documents(spark, texts)
    scored = quality_ratio.score_quality(table, table.where("doc_id < 40"), max_repeated_percent=100).collect()
    assert {r["doc_id"] for r in scored if r["kept"]} == set(range(60))


def test_benchmark_words_with_a_final_sigma_are_found(spark):
    # Made-up Greek words; the first sigma before the full stop is lower-cased by what follows it.
    text = "ΟΔΟΣ.ΑΒ ΓΔ"
    table = documents(spark, [text, "other words"])
    found = decontamination.contamination_report(table, table.where("doc_id = 0").selectExpr("doc_id AS item_id", "text"))
    assert {r["doc_id"]: r["n_hit"] for r in found.collect()} == {0: 3, 1: 0}


def test_quality_filter_finds_junk_with_few_trusted_documents(spark):
    source = read_source(spark, data_dir("sf0.01"), "documents")
    labels = read_source(spark, data_dir("sf0.01"), "labels")
    good, bad = labels.where("quality = 1"), labels.where("quality = 0")
    few = good.where("pmod(xxhash64(doc_id), 10) = 0")
    scored = quality_ratio.score_quality(source, few, bad).where("NOT base_failed").select("doc_id", "kept")
    assert scored.join(bad, "doc_id").where("kept").count() == 0
    assert scored.join(good, "doc_id").where("NOT kept").count() == 0


@pytest.mark.parametrize("block", [4, simhash.BLOCK])
def test_near_duplicates(spark, small_batches, block):
    base = " ".join(f"w{i % 97}" for i in range(900))
    texts = odd_texts(2) + [base.replace("w13", "z", i % 4) + f" end{i}" for i in range(60)]
    table = documents(spark, texts, first=5)
    prints = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i + 5] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    got = simhash.near_duplicates(table).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    # The links found with small blocks connect the same fingerprints.
    distinct = table.sparkSession.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in set(prints.values())], "bits long")
    pairs = simhash.similar_pairs(distinct, Scratch(spark, "test"), block=block).collect()
    root = {p: p for p in prints.values()}
    for _ in prints:
        for a, b in pairs:
            a, b = a % (1 << 64), b % (1 << 64)
            assert (a ^ b).bit_count() <= 4
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root.values())) == len(set(group.values()))


def test_segments_always_have_one_with_a_bit_at_most():
    rng = np.random.default_rng(0)
    for max_bits in range(1, 8):
        segments = simhash._segments(max_bits)
        assert sum(width for _, width in segments) == 64
        for _ in range(200):
            bits = rng.choice(64, max_bits, replace=False)
            assert min(sum(a <= b < a + w for b in bits) for a, w in segments) <= 1


@pytest.mark.parametrize(("window", "size"), [(13, 1 << 19), (13, 50), (4, 1), (30, 2000), (90, 1)])
def test_remove_repeats(spark, small_batches, window, size):
    texts = odd_texts(3)
    words = {i: (t or "").encode().split() for i, t in enumerate(texts)}
    first: dict = {}
    for i, own in words.items():
        for k in range(len(own) - window + 1):
            first.setdefault(tuple(own[k:k + window]), i)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts), window, size=size).collect()}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for j in range(window)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_text"]) == (len(own), len(gone), kept)


def test_a_passage_in_every_document_sends_few_rows_to_its_task(spark):
    texts = [f"w{i} " * 3 + " ".join(f"common{k}" for k in range(20)) + f" x{i}" * 3 for i in range(2000)]
    named = documents(spark, texts).selectExpr("doc_id", "0L AS tag", "text", "CAST(NULL AS array<long>) AS spans")
    lengths = repeats.run_lengths(13, 7)
    for level, later in ((0, False), (0, True)):
        pick = repeats._picker(lengths if not later else [13], level)
        rows = repeats._candidates(named, pick, later, repeats.BATCH)
        assert rows.where("NOT known").groupBy("key").count().agg({"count": "max"}).first()[0] <= 2 * 4  # four partitions
        assert repeats._repeated(rows, later).count() == 2000 - later


def test_benchmark_text(spark):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    texts = odd_texts(4) + ["THE CAT; sat", "été Été ÉTÉ"]
    items = [(1, " ".join(texts[20].split()[:25])), (2, texts[20].upper()), (3, "the-cat"), (4, None), (5, "..."), (6, "été été"), (10, "the cat")]
    grams = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            grams[tuple(words[k:k + 10])].add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.contamination_report(documents(spark, texts), benchmark).collect()}
    assert len(got) == len(texts) and any(r["contaminated"] for r in got.values())
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(words) - n + 1):
                if own := grams.get(tuple(words[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= own
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["n_items"], got[i]["items_sha256"]) == (len(words), len(hit), len(found), digest)
