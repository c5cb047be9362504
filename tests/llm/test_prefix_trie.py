"""The prefix trie against a brute-force version over made-up conversations."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest

from creditpit.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, node string, keys long"


def brute_force(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes from every prefix of every conversation, with the sums taken over all pairs of nodes."""
    members: dict[tuple, list[int]] = {}
    for conv_id, path in turns.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(turns[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                  len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def made_up(n: int = 150) -> dict[int, list[tuple[str, str]]]:
    rnd = random.Random(5)
    texts = ["", "yes", "no", "été", "a longer turn"]
    return {i * 7: [(rnd.choice(["user", "assistant"]), rnd.choice(texts[:2 + i % 4])) for _ in range(rnd.randrange(12))]
            for i in range(n)} | {5: [("user", "yes")] * 300, 11: [("user", "yes")] * 300}


def test_nodes_against_brute_force(spark):
    conversations = made_up()
    rows = [(c, t, role, text, "x", 1) for c, path in conversations.items() for t, (role, text) in enumerate(path)]
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5),
                             spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == brute_force(conversations)


def test_odd_turns(spark):
    """Null turns come first, ties go by role and text, null texts are empty, repeats are turns."""
    rows = [(1, None, "user", "b", "", 0), (1, 0, None, None, "", 0), (1, 0, None, None, "", 0), (1, 0, "", "a", "", 0), (None, 1, "user", "x", "", 0)]
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert set(map(tuple, found)) == brute_force({1: [("user", "b"), ("", ""), ("", ""), ("", "a")]})


def test_parts_of_a_list_digest_like_the_whole(monkeypatch):
    """A node's ids, joined in parts by several tasks, give the digest of the whole list."""
    monkeypatch.setattr(trie, "PART_CHARACTERS", 30)
    ids = [*range(0, 700, 7)]
    rows = [pa.record_batch([pa.array([b"a"] * len(x) + [b"b"]), pa.array([*x, 5])], ["node", "conv_id"]) for x in (ids[:40], ids[40:])]
    parts = sorted((r for task in rows for batch in trie._joined_ids(iter([task])) for r in batch.to_pylist()), key=lambda r: (r["node"], r["first"]))
    assert len(parts) > 10
    batch = pa.RecordBatch.from_pylist([{"node": r["node"], "ids": r["ids"]} for r in parts])
    found = [r for done in trie._digests(iter([batch.slice(0, 7), batch.slice(7)])) for r in done.to_pylist()]
    assert found == [{"node": b"a", "ends_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest()},
                     {"node": b"b", "ends_sha256": sha256(b"5,5").hexdigest()}]


def test_batches_give_the_same_members(monkeypatch):
    """Conversations of a node add up to the same number, however many tries they are spread over."""
    paths = [(c, [b"", *[bytes([x]) for x in range(1, 1 + c % 9)]], [0] * (1 + c % 9)) for c in range(60)]
    batch = pa.record_batch([pa.array(c) for c in zip(*paths)], ["conv_id", "keys", "chars"])
    totals = []
    for turns in (10, 10_000):
        monkeypatch.setattr(trie, "BATCH_TURNS", turns)
        n = Counter()
        for nodes in trie._local_nodes(iter([batch])):
            n.update({r["node"]: r["n_convs"] for r in nodes.to_pylist()})
        totals.append(n)
    assert totals[0] == totals[1] == {b"": 60} | {bytes([x]): sum(c % 9 >= x for c in range(60)) for x in range(1, 9)}


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


@pytest.mark.parametrize("low,high,expected", [(0, 8, 8), (4, 7, 6), (5, 7, 6), (6, 7, 7), (0, 1, 1), (8, 15, 12)])
def test_fattest_depth(low, high, expected):
    assert trie._fattest(low, high) == expected
