"""Shared openings of conversations: a trie with one node for every distinct sequence of first turns.

A conversation is a path of prefix keys, each a digest of all turns so far. Every task inserts its
conversations in batches into a z-fast trie: nodes without a branch are merged into edges, and each edge is
found in a hash table under its handle, the key at the depth in it that the largest power of two divides. A
fat binary search over a conversation's depths then finds where it leaves the trie, in as many steps as its
length has binary digits. The edges are expanded again into single nodes, which merge across tasks by key.

Sums over subtrees need no walk over the trie. Each node belongs to its smallest conversation, so a
conversation owns the end of its own path, and adds what it owns to every node on that path.

Defined cases: turns of a conversation are ordered by turn (null first), role and text; a null role or text is
empty; repeated rows are turns of their own; turns without a conversation id are left out; a conversation
without turns is a member of the root alone; without conversations there are no nodes; further columns are
ignored. A conversation is one record: its keys (16 bytes a turn), not its texts, are held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpit.llm.storage import Scratch

ROOT = b""
#: Turns that a task holds in its trie before it hands on the nodes and starts a new one.
BATCH_TURNS = 200_000
#: Characters of joined ids handed on as one part of a node's list.
PART_CHARACTERS = 1 << 16

PATHS = "conv_id long, keys array<binary>, chars array<long>"
NODES = "node binary, parent binary, depth long, n_convs long, conv_id long, longest long, chars long"
OWNED = "node binary, n_children long, n_leaves long, saved_tokens long"


def _fattest(low: int, high: int) -> int:
    """The number in (low, high] that the largest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Paths of prefix keys, with the number and the smallest id of the conversations at each node.

    Node i covers the depths after ``top[i]`` up to ``depth[i]`` of ``path[i]``, which is any conversation
    that runs through it. Node 0 is the root.
    """

    def __init__(self):
        self.top, self.depth, self.parent = [0], [0], [0]
        self.path, self.chars = [[ROOT]], [[0]]
        self.n, self.least = [0], [None]
        self.turns = 0
        self._handles: dict[bytes, int] = {}
        self._children: dict[bytes, int] = {}  # by the key one turn below the parent

    def _exit(self, keys: list[bytes]) -> int:
        """The last node that shares a turn with the path, or the root."""
        low, high, node = 0, len(keys) - 1, 0
        while low < high:
            middle = _fattest(low, high)
            found = self._handles.get(keys[middle])
            if found is None:
                high = middle - 1
                continue
            node, low = found, self.depth[found]
            if low >= len(keys) or self.path[node][low] != keys[low]:
                return node
        below = self.depth[node] + 1
        return self._children.get(keys[below], node) if below < len(keys) else node

    def _place(self, node: int) -> None:
        path, top = self.path[node], self.top[node]
        self._handles[path[_fattest(top, self.depth[node])]] = node
        self._children[path[top + 1]] = node

    def _add(self, top: int, depth: int, parent: int, path: list[bytes], chars: list[int]) -> int:
        for values, value in ((self.top, top), (self.depth, depth), (self.parent, parent), (self.path, path),
                              (self.chars, chars), (self.n, 0), (self.least, None)):
            values.append(value)
        self._place(len(self.top) - 1)
        return len(self.top) - 1

    def insert(self, conv_id: int, keys: list[bytes], chars: list[int]) -> None:
        """Add a conversation; ``keys`` and ``chars`` start with the root's."""
        node, length = self._exit(keys), len(keys) - 1
        shared, high = self.top[node], min(self.depth[node], length)
        while shared < high:
            middle = (shared + high + 1) // 2
            if self.path[node][middle] == keys[middle]:
                shared = middle
            else:
                high = middle - 1
        if shared < self.depth[node]:
            upper = self._add(self.top[node], shared, self.parent[node], self.path[node], self.chars[node])
            self.top[node], self.parent[node] = shared, upper
            self._place(node)
            node = upper
        if shared < length:
            node = self._add(shared, length, node, keys, chars)
        self.n[node] += 1
        self.least[node] = conv_id if self.least[node] is None else min(conv_id, self.least[node])
        self.turns += len(keys)

    def expanded(self) -> pa.RecordBatch:
        """One row for each depth of each edge, as NODES names them; ``longest`` is the depth of the
        longest conversation through the node."""
        n, least, longest = list(self.n), list(self.least), list(self.depth)
        rows = []
        for i in sorted(range(len(n)), key=self.depth.__getitem__, reverse=True):
            up = self.parent[i]
            if i:
                n[up] += n[i]
                longest[up] = max(longest[up], longest[i])
                least[up] = least[i] if least[up] is None else min(least[up], least[i])
            path, chars = self.path[i], self.chars[i]
            rows += [(path[d], path[d - 1] if d else None, d, n[i], least[i], longest[i], chars[d])
                     for d in range(self.top[i] + 1 if i else 0, self.depth[i] + 1)]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary()] * 2 + [pa.int64()] * 5)],
                               [c.split()[0] for c in NODES.split(", ")])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's prefix keys and the code points of each turn, both starting with the root's.

    ``conversations(conv_id)`` names further ones that have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    ranked = (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
              .withColumn("place", F.row_number().over(order))
              .select("conv_id", F.struct("place", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256)).alias("digest"),
                                          F.length("text").cast("long").alias("chars")).alias("turn")))
    grouped = ranked.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        grouped = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(grouped, "conv_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column(1).to_pylist():
                keys = [ROOT]
                for digest in digests or ():
                    keys.append(blake2b(keys[-1] + digest, digest_size=16).digest())
                paths.append(keys)
            chars = [[0, *(c or ())] for c in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))],
                                  ["conv_id", "keys", "chars"])

    return grouped.select("conv_id", "turns.digest", "turns.chars").mapInArrow(run, PATHS)


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        for conv_id, keys, chars in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(conv_id, keys, chars)
            if trie.turns >= BATCH_TURNS:
                yield trie.expanded()
                trie = ZFastTrie()
    if trie.turns:
        yield trie.expanded()


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation adds to the nodes of its path: children, leaves and saved characters among
    the nodes it owns below or at each of them."""
    for batch in batches:
        keys, parts = [], []
        for path, saved, leaf in zip(*(c.to_pylist() for c in batch.columns)):
            first = len(path) - len(saved)
            part = np.zeros((3, len(path)), np.int64)
            part[0, max(0, first - 1):-1] = 1
            part[1] = leaf
            part[2, first:] = saved
            part[2] = part[2, ::-1].cumsum()[::-1]
            keys += path
            parts.append(part)
        yield pa.record_batch([pa.array(keys, pa.binary()), *map(pa.array, np.concatenate(parts, axis=1))],
                              ["node", "n_children", "n_leaves", "saved_tokens"])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-joined ids of neighbouring rows of one node, in parts of bounded size."""
    node, ids, size = None, [], 0
    for batch in batches:
        done = []
        for key, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if ids and (key != node or size > PART_CHARACTERS):
                done.append((node, ids[0], ",".join(map(str, ids))))
                ids, size = [], 0
            node = key
            ids.append(conv_id)
            size += 20
        if done:
            yield _columns(done, [pa.binary(), pa.int64(), pa.string()], ["node", "first", "ids"])
    if ids:
        yield _columns([(node, ids[0], ",".join(map(str, ids)))], [pa.binary(), pa.int64(), pa.string()], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's whole list of ids, from its parts in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is not None and key == node:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = key, sha256(ids.encode())
        if done:
            yield _columns(done, [pa.binary(), pa.string()], ["node", "ends_sha256"])
    if digest is not None:
        yield _columns([(node, digest.hexdigest())], [pa.binary(), pa.string()], ["node", "ends_sha256"])


def _columns(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids, ascending, of the conversations that end at each node.

    Ids of a node that many conversations end at are sorted and joined by several tasks; only the digest
    itself, which has to read them in order, is left to one, in constant memory.
    """
    ends = paths.select(F.element_at("keys", -1).alias("node"), "conv_id")
    parts = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(_joined_ids, "node binary, first long, ids string"))
    return (parts.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its smallest conversation, its depth, the parent's conversation, and how many
    conversations, children and leaves it has. ``saved_tokens`` is what storing each shared turn once saves in its subtree,
    in code points; ``ends_sha256`` digests the ids of the conversations that end at it."""
    scratch = Scratch(turns.sparkSession, "trie")
    paths = scratch.store(conversation_paths(turns, conversations))
    nodes = scratch.store(paths.mapInArrow(_local_nodes, NODES).groupBy("node", "parent", "depth", "chars").agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("longest").alias("longest")))
    # Owned nodes are the last ones of a path, so their savings in order of depth line up with its end.
    saved = F.struct("depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    owners = nodes.groupBy("conv_id").agg(F.array_sort(F.collect_list(saved)).alias("owned"),
                                          F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    sums = (paths.join(owners, "conv_id").select("keys", "owned.saved", "leaf").mapInArrow(_owned, OWNED)
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(parents, "parent", "left").join(_end_digests(paths), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
