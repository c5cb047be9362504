"""Session settings this library's plans are designed for.

The library never changes a session it is given; a caller building one for the jobs
can start from these. They turn on adaptive execution (partition coalescing and
skew-join splitting, which the ledger-to-feature join relies on for very large
customers), size shuffle partitions by bytes rather than by count, and keep the
behaviour of the ANSI and time-zone settings irrelevant to results.
"""

from __future__ import annotations


def recommended_conf(target_partition_mb: int = 256) -> dict[str, str]:
    """Spark settings for large runs of the feature and label jobs."""
    size = f"{target_partition_mb}m"
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
    }


def apply(builder, conf: dict[str, str] | None = None):
    """Apply settings to a ``SparkSession.Builder`` and return it."""
    for k, v in (conf or recommended_conf()).items():
        builder = builder.config(k, v)
    return builder
