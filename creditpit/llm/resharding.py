"""Evens out shards by moving as few bytes as possible.

Documents are first placed by a hash of their id and stored in files of one shard and section.
Each section is made of blocks. From the shards' sizes and the capacities wanted, a
minimum-cost flow says how many bytes go from which shard to which. Blocks are picked to carry
it, whole sections before single blocks, and only the sections touched are rewritten, into files
of their new shard. So every file holds documents of one shard.

One task writes one section, so there are more sections where there is more text. One row per block
reaches the driver: at most 4,096 a shard, whatever the data size.

Defined cases: a null text has no bytes but still counts one for its end; repeated rows are
placed as often as they occur; rows with a null doc_id share a block; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.llm.storage import Scratch
from creditpit.sources import read_source

SHARDS = 16
SECTION_BYTES = 128 << 20
MIN_SECTIONS, MAX_SECTIONS = 8, 4096
BLOCKS = 512


def cheapest_flow(supply: list[int], room: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Bytes to send from each source to each target so that the total cost is least.

    ``supply`` and ``room`` must add up to the same total. Augments along the shortest path in
    the residual network until everything is placed.
    """
    n, m = len(supply), len(room)
    supply, room, sent = list(supply), list(room), defaultdict(int)
    while any(supply):
        far = [0 if s else None for s in supply] + [None] * m
        came: list[int | None] = [None] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    for a, b, c, usable in ((i, n + j, cost[i][j], True), (n + j, i, -cost[i][j], sent[i, j] > 0)):
                        if usable and far[a] is not None and (far[b] is None or far[a] + c < far[b]):
                            far[b], came[b], changed = far[a] + c, a, True
        end = min((j for j in range(m) if room[j]), key=lambda j: far[n + j])
        path, at = [], n + end
        while came[at] is not None:
            path.append((came[at], at))
            at = came[at]
        amount = min([supply[at], room[end]] + [sent[b, a - n] for a, b in path if a >= n])
        for a, b in path:
            if a < n:
                sent[a, b - n] += amount
            else:
                sent[b, a - n] -= amount
        supply[at] -= amount
        room[end] -= amount
    return {k: v for k, v in sent.items() if v}


def choose_blocks(blocks: dict[tuple[int, int, int], int], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int, int], int]:
    """The new shard of each (shard, section, block) that moves, to carry ``flow`` as nearly as blocks allow."""
    sections: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for key, size in sorted(blocks.items()):
        sections[key[0]][key[1]].append((size, key))
    moves = {}
    for (source, target), left in sorted(flow.items()):
        if source == target:
            continue
        for section, held in sorted(sections[source].items(), key=lambda s: -sum(size for size, _ in s[1])):
            if sum(size for size, _ in held) <= left:
                left -= sum(size for size, _ in held)
                moves |= {key: target for _, key in held}
                del sections[source][section]
        for held in sections[source].values():
            for size, key in sorted(held, reverse=True):
                if size <= left:
                    left -= size
                    moves[key] = target
                    held.remove((size, key))
    return moves


def section_count(total: int, shards: int, section_bytes: int = SECTION_BYTES) -> int:
    """Sections per shard, so that one holds about ``section_bytes`` of ``total``."""
    return min(MAX_SECTIONS, max(MIN_SECTIONS, -(-total // (shards * section_bytes))))


def shard(documents: DataFrame, scratch: Scratch, shards: int = SHARDS, capacities: list[float] | None = None,
          section_bytes: int = SECTION_BYTES) -> DataFrame:
    """The stored documents, with their ``shard`` after evening out.

    ``capacities`` are the shares that shards shall hold; equal if left out. ``base`` is how many
    documents of the shard come before those of the same ``old`` shard, ``section`` and ``block``.
    """
    spark = documents.sparkSession
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sections = section_count(text_bytes, shards, section_bytes)
    blocks = max(1, BLOCKS // sections)
    key = F.pmod(F.xxhash64("doc_id"), F.lit(shards * sections * blocks))
    first = scratch.folder()
    (documents.select(F.col("doc_id").cast("long"), "text",
                      (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                      (key % shards).cast("int").alias("old"), (F.floor(key / shards) % sections).cast("int").alias("section"),
                      F.floor(key / (shards * sections)).cast("int").alias("block"))
     .repartition("old", "section").write.partitionBy("old", "section").parquet(first))
    layout = "doc_id long, text string, size long, block int, old int, section int"
    stored = spark.read.schema(layout).parquet(first)

    counted = stored.groupBy("old", "section", "block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("docs")).collect()
    held = {(r["old"], r["section"], r["block"]): r["bytes"] for r in counted}
    total = sum(held.values())
    supply = [sum(v for k, v in held.items() if k[0] == s) for s in range(shards)]
    share = [1 / shards] * shards if capacities is None else [c / sum(capacities) for c in capacities]
    ends = [round(total * sum(share[:k])) for k in range(shards)] + [total]
    cost = [[int(i != j) for j in range(shards)] for i in range(shards)]
    moves = choose_blocks(held, cheapest_flow(supply, [b - a for a, b in zip(ends, ends[1:])], cost))

    # Where each block goes, and how many documents come before it in its new shard.
    before: dict[int, int] = defaultdict(int)
    places = []
    for r in sorted(counted, key=lambda r: (r["old"], r["section"], r["block"])):
        place = (r["old"], r["section"], r["block"])
        target = moves.get(place, r["old"])
        places.append((*place, target, before[target]))
        before[target] += r["docs"]
    plan = F.broadcast(spark.createDataFrame(places, "old int, section int, block int, shard int, base long"))
    touched = sorted({k[:2] for k in moves})
    is_touched = F.concat_ws("-", "old", "section").isin([f"{a}-{b}" for a, b in touched])
    columns = ["doc_id", "text", "size", "block", "old", "section", "shard", "base"]
    placed = stored.where(~is_touched).join(plan, ["old", "section", "block"]).select(columns)
    if touched:
        second = scratch.folder()
        (stored.where(is_touched).join(plan, ["old", "section", "block"]).repartition("shard", "old", "section")
         .write.partitionBy("shard", "old", "section").parquet(second))
        placed = placed.union(spark.read.schema(placed.schema).parquet(second).select(columns))
    return placed


def with_slots(placed: DataFrame) -> DataFrame:
    """Adds ``slot``, each document's number in its shard, counted from 0 without gaps."""
    from pyspark.sql import Window

    order = Window.partitionBy("old", "section", "block").orderBy("doc_id", "text_crc32")
    return placed.withColumn("slot", F.col("base") + F.row_number().over(order) - 1)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in shards of nearly equal size, as read back from the stored layout."""
    placed = shard(read_source(spark, sf_dir, "documents"), Scratch(spark, "shards"))
    digest = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return with_slots(placed.withColumn("text_crc32", digest).drop("text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
