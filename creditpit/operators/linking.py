"""Groups of identifiers that belong together because they share a value, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(shared: DataFrame, store) -> DataFrame:
    """``(id, least)``: for each id the smallest one it is linked to, itself included.

    ``shared(id, value)`` names the values of each id; ids with a value in common are linked, and links
    carry on. ``store(df, name)`` writes a table and reads it back. Each pass gives every value the smallest
    label of its ids, every id the smallest label of its values, and then the label of its label, so that
    long chains need few passes. No pair of ids is ever formed, and the minima combine before the shuffle.
    """
    shared = store(shared.where("id IS NOT NULL AND value IS NOT NULL").distinct(), "shared_values")
    labels = shared.select("id").distinct().withColumn("least", F.col("id"))
    changed = True
    while changed:
        values = shared.join(labels, "id").groupBy("value").agg(F.min("least").alias("least"))
        near = shared.join(values, "value").groupBy("id").agg(F.min("least").alias("near"))
        further = near.select(F.col("id").alias("near"), F.col("near").alias("further"))
        found = store(near.join(further, "near").join(labels, "id")
                      .select("id", F.least("near", "further").alias("least"), F.col("least").alias("before")), "linked_ids")
        changed = not found.where("least <> before").isEmpty()
        labels = found.select("id", "least")
    return labels
