"""Deterministic deduplication by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpit.functions.util import nulls_last_key


def dedupe(df: DataFrame, keys, order_by=None, within=None) -> DataFrame:
    """Keep one row per key: the smallest by ``order_by`` (default: every other column in
    order, ascending, nulls last).

    Planned as ``row_number() = 1`` over the key, which Spark turns into a partial
    per-group limit before the shuffle, so exact copies and restatements of one key
    collapse on the map side and no key can pile up in one task.

    ``within`` names one of the keys whose rows a later step needs together. They are then gathered
    by it at once, which saves shuffling the rows a second time; copies travel along.
    """
    keys = list(keys)
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    order = nulls_last_key(order_by) if order_by else [F.lit(1)]
    w = Window.partitionBy(*keys).orderBy(*order)
    if within is not None:
        df = df.repartition(within)
    return (
        df.withColumn("_dedupe_rank", F.row_number().over(w))
        .where(F.col("_dedupe_rank") == 1)
        .drop("_dedupe_rank")
    )
