"""Stored tables that grow by one folder per micro-batch and are merged when read.

A batch only ever writes its own folder, so a stop at any moment leaves the rows of earlier
batches untouched, and a replayed batch replaces what its first attempt left. Which of several
rows with one key survives is decided on reading. ``compact`` writes the merged rows to a new
table from time to time, which keeps the number of folders small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit.operators.dedupe import dedupe

BATCH = "batch_id"
#: Batch number of compacted rows: before every streamed batch, so that no replay replaces them.
COMPACTED = -1


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch, in place of an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches as written, with their ``batch_id``."""
    return spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("long"))


def smallest_rows(spark: SparkSession, path: str, keys, order_by, within=None) -> DataFrame:
    """One row per key: the smallest by ``order_by``, in whichever batch it came. ``within`` is that of ``dedupe``."""
    return dedupe(read_batches(spark, path).drop(BATCH), keys, order_by, within)


def newest_rows(spark: SparkSession, path: str, keys, within=None) -> DataFrame:
    """One row per key: that of the latest batch that wrote the key. ``within`` is that of ``dedupe``; it saves
    a sort before the shuffle, which finds nothing to drop where each batch has a key only once."""
    aged = read_batches(spark, path).withColumn(BATCH, -F.col(BATCH))
    return dedupe(aged, keys, [BATCH], within).drop(BATCH)


def compact(merged: DataFrame, new_path: str) -> None:
    """Start a table at ``new_path`` from merged rows; a stopped stream can then continue there."""
    write_batch(merged, new_path, COMPACTED)
