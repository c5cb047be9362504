"""Where jobs write their outputs when the caller does not name a folder.

Outputs go under the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage, so every executor and a restarted driver see them.
Each run takes a fresh sub-folder and never touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or a folder in its warehouse when none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/creditpit/{name}-{uuid.uuid4().hex[:12]}"
