"""Tokens, packing, shards, archives and the classifier: round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditpit.llm import packing, quality_model, resharding, token_files, warc
from creditpit.llm.storage import Scratch
from creditpit.llm.tokens import Encoder
from creditpit.sources import read_source

from ..conftest import data_dir
from .data import documents, odd_texts

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rnd = random.Random(5)
    texts = odd_texts(5) + ["a<|endoftext|>b", "it's ΣΑΣ Σ", "a ", " a", "é́ a"] + [
        "".join(rnd.choice("ab '\n\t1é.!Σ<s") for _ in range(rnd.randrange(30))) for _ in range(3000)]
    whole = Tokenizer.from_file(path)
    want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in Encoder(path).encode(pa.array(texts))] == want


@pytest.mark.parametrize("per_task", [packing.ITEMS_PER_TASK, 10])
def test_packing(spark, monkeypatch, per_task):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", per_task)
    texts, path = odd_texts(6), packing.tokenizer_file(FILES[0])
    rows = packing.pack(documents(spark, texts), path, 256).collect()
    encode = Tokenizer.from_file(path).encode
    want = {}
    for i, text in enumerate(texts):
        ids = np.array(encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want |= {(i, k // 256): (k, len(ids[k:k + 256]), crc32(ids[k:k + 256].tobytes())) for k in range(0, len(ids), 256)}
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == want and len(rows) == len(want)
    filled: dict = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.1 * sum(r["length"] for r in rows) / 256 + 1


def test_token_files(spark):
    texts, path = odd_texts(7), packing.tokenizer_file(FILES[1])
    scratch = Scratch(spark, "test")
    manifest = scratch.store(token_files.write_token_files(documents(spark, texts), path, scratch.folder()))
    encode, start = Tokenizer.from_file(path).encode, 0
    rows = {r["doc_id"]: r for r in token_files.read_token_files(manifest).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = encode(text or "", add_special_tokens=False).ids + [0]
        assert (rows[i]["start"], np.frombuffer(rows[i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = token_files.read_token_files(manifest, [3, 90]).collect()
    assert {r["doc_id"]: bytes(r["ids"]) for r in some} == {i: bytes(rows[i]["ids"]) for i in (3, 90)}


def test_cheapest_flow_against_all_orders():
    rnd = random.Random(1)
    for _ in range(30):
        cost = [[rnd.randrange(9) for _ in range(4)] for _ in range(4)]
        flow = resharding.cheapest_flow([1] * 4, [1] * 4, cost)
        assert sum(cost[i][j] * n for (i, j), n in flow.items()) == min(sum(cost[i][p[i]] for i in range(4)) for p in permutations(range(4)))
    assert resharding.cheapest_flow([5, 1], [3, 3], [[0, 1], [1, 0]]) == {(0, 0): 3, (0, 1): 2, (1, 1): 1}


@pytest.mark.parametrize("capacities", [None, [3, 1, 1, 1]])
def test_shards(spark, capacities):
    texts = [t if t is None else t[:3000] for t in odd_texts(8, 600)]
    placed = resharding.with_slots(resharding.shard(documents(spark, texts), Scratch(spark, "test"), 4, capacities).selectExpr(
        "*", "crc32(text) AS text_crc32")).collect()
    assert {r["doc_id"]: (r["text"], r["size"]) for r in placed} == {i: (t, len((t or "").encode()) + 1) for i, t in enumerate(texts)}
    total = sum(r["size"] for r in placed)
    for shard in range(4):
        own = [r for r in placed if r["shard"] == shard]
        share = 1 / 4 if capacities is None else capacities[shard] / 6
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - share * total) < 0.02 * total


@pytest.mark.parametrize("section_bytes", [resharding.SECTION_BYTES, 2000])
def test_every_file_holds_one_shard(spark, section_bytes):
    table = documents(spark, [t if t is None else t[:3000] for t in odd_texts(8, 600)])
    placed = resharding.shard(table, Scratch(spark, "test"), 4, [1, 1, 1, 3], section_bytes)
    files = placed.select("*", F.input_file_name().alias("file")).groupBy("file").agg(
        F.count_distinct("shard").alias("shards"), F.count_distinct("old", "section").alias("sections"),
        F.max((F.col("old") != F.col("shard")).cast("int")).alias("moved"))
    rows = files.collect()
    assert all(r["shards"] == r["sections"] == 1 for r in rows)
    assert {r["moved"] for r in rows} == {0, 1}
    assert resharding.shard(table.limit(0), Scratch(spark, "test"), 4).collect() == []


def test_document_shards_of_a_whole_table(spark):
    source = {r["doc_id"]: (r["text"] or "").encode() for r in read_source(spark, data_dir("sf0.001"), "documents").collect()}
    got = resharding.document_shards(spark, data_dir("sf0.001")).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {i: (len(t) + 1, crc32(t)) for i, t in source.items()}
    assert len(got) == len(source) and {(r["law"], r["grown_shard"]) for r in got} == {("bytes", None)}
    slots = sorted((r["shard"], r["slot"]) for r in got)
    assert slots == [(s, k) for s in range(16) for k in range(sum(r["shard"] == s for r in got))]


def test_archives(spark):
    big = "<p>été</p>" * 120
    rows = [(i, f"http://e.example/{i} x", h, "x") for i, h in enumerate([None, "", "small", "small", big, big, big + "!", big])]
    pages = spark.createDataFrame([*rows, (None, None, big, None)], "page_id long, url string, html string, refers_to string")
    scratch = Scratch(spark, "test")
    manifest = scratch.store(warc.write_archives(pages, scratch.folder(), file_bytes=600))
    assert manifest.count() > 1
    assert warc.read_archives(manifest).rdd.getNumPartitions() >= min(manifest.count(), 3)  # not all in one task
    got = {r["page_id"]: r for r in warc.read_archives(manifest).collect()}
    assert len(got) == 9 and got[None]["record_type"] == "response"
    for i, _, html, _ in rows:
        payload, target = (html or "").encode(), 7 if i in (4, 5) else None
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(payload), hashlib.sha1(payload).hexdigest(), target)
        assert (r["record_type"], r["payload"]) == (("revisit", None) if target else ("response", payload))
    assert warc.read_archives(scratch.store(warc.write_archives(pages.limit(0), scratch.folder()))).collect() == []


def test_archives_keep_both_payloads_of_a_repeated_page_id(spark):
    # Made-up pages; page 1 occurs twice, and only one of its payloads occurs again.
    rows = [(1, "u", "a" * 500), (1, "u", "b" * 500), (2, "u", "a" * 500)]
    scratch = Scratch(spark, "test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(scratch.store(warc.write_archives(pages, scratch.folder(), min_bytes=1))).collect()
    assert sorted((r["page_id"], r["refers_to"] or 0, bytes(r["payload"] or b"")[:1]) for r in got) == [
        (1, 0, b"b"), (1, 2, b""), (2, 0, b"a")]


def test_classifier_on_held_out_texts(spark):
    good = [f"{t or ''} the tree and house number {i}" for i, t in enumerate(odd_texts(9)[9:])]
    noise = [" | ".join(t.split()[:80]) + " |" for t in good[::2]]
    texts = good + noise
    labels = spark.createDataFrame([(i, int(i < len(good)), 0) for i in range(len(texts)) if i % 4], "doc_id long, quality int, toxic int")
    table = documents(spark, texts)
    scored = quality_model.score(table, *quality_model.train(*quality_model.labelled_sample(table, labels))).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] < len(good)) for r in scored if r["doc_id"] % 4 == 0]
    assert sum(right) > 0.95 * len(right)


def test_classifier_without_labels(spark):
    table = documents(spark, odd_texts(10))
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality_model.score(table, *quality_model.train(*quality_model.labelled_sample(table, none))).collect()
    assert {r["score"] for r in scores} == {0.5}
