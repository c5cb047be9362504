"""Quantiles: approximate at a chosen rank error, and exact without one big group.

Exact quantiles are order statistics (the value at a given rank). Spark's exact
``percentile`` aggregates keep every distinct value of a column in one task's
memory. Here a ``percentile_approx`` sketch first brackets each wanted rank between
two values whose ranks are known to lie below and above it; only the distinct values
inside that narrow bracket are then counted and ordered. With accuracy ``A`` the
bracket spans about ``8 n / A`` ranks (the whole column when it has fewer than ``A``
values), so no task holds more than ``max(A, 8 n / A)`` distinct values, and skewed
values collapse through map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditpit.operators.columns import unpivot_values

_P = "decimal(20,18)"


def long_values(df: DataFrame, columns) -> DataFrame:
    """Non-null ``(column_name, value)`` pairs of the named columns, as doubles."""
    return unpivot_values(df.select(*columns), columns).where(F.col("value").isNotNull())


def _grid(spark, columns, items) -> DataFrame:
    rows = [(c, i, float(p)) for c in columns for i, p in enumerate(items)]
    return spark.createDataFrame(rows, "column_name string, item int, probability double")


def order_statistics(long: DataFrame, columns, probabilities, rank_of, accuracy: int = 10000,
                     margin: float = 4.0) -> DataFrame:
    """Value at a data-dependent rank, per column and requested item.

    ``long`` holds non-null ``(column_name, value)`` rows. ``probabilities[i]`` is where
    the ``i``-th requested rank lies as a share of ``n``; ``rank_of(p, n)`` gives that
    1-based rank as a column. Returns ``(column_name, item, probability, n, rank, value)``;
    ``value`` is null when ``n`` is 0.
    """
    spark = long.sparkSession
    probabilities = [float(p) for p in probabilities]
    eps = margin / accuracy
    lows = [max(0.0, p - eps) for p in probabilities]
    highs = [min(1.0, p + eps) for p in probabilities]
    k = len(probabilities)

    sketch = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(*[F.lit(x) for x in lows + highs]), accuracy).alias("b"),
    )
    grid = _grid(spark, columns, probabilities).join(F.broadcast(sketch), "column_name", "left")
    # Below ``accuracy`` values the sketch's rank slack is under one rank, so the whole
    # column is the bracket; it then holds fewer than ``accuracy`` values anyway.
    bracketed = F.col("n") >= accuracy
    brackets = grid.select(
        "column_name", "item", "probability",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.when(bracketed, F.expr("b[item]")).otherwise(F.lit(float("-inf"))).alias("lo"),
        F.when(bracketed, F.expr(f"b[item + {k}]")).otherwise(F.lit(float("inf"))).alias("hi"),
    ).withColumn("rank", rank_of(F.col("probability"), F.col("n")))

    # The bracket table has one row per column and item, so broadcasting it is bounded
    # by the request, not by the data. Values below the bracket are only counted (their
    # group key is null); values inside it are counted per distinct value.
    tagged = long.join(F.broadcast(brackets.where(F.col("n") > 0)), "column_name")
    slot = F.when(F.col("value") >= F.col("lo"), F.col("value"))
    counted = (
        tagged.where(F.col("value") <= F.col("hi"))
        .groupBy("column_name", "item", "n", "rank", slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = (Window.partitionBy("column_name", "item").orderBy(F.col("slot").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    picked = (
        counted.withColumn("cum", F.sum("c").over(w))
        .where(F.col("slot").isNotNull() & (F.col("cum") >= F.col("rank")))
        .groupBy("column_name", "item", "n", "rank").agg(F.min("slot").alias("value"))
    )
    grid = _grid(spark, columns, probabilities)
    return grid.join(picked, ["column_name", "item"], "left").select(
        "column_name", "item", "probability", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "rank", "value")


def nearest_rank(p: Column, n: Column) -> Column:
    """Rank of the smallest value with at least share ``p`` of the values at or below it."""
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(p.cast(_P) * n).cast("bigint"))


def exact_quantiles(df: DataFrame, columns, probabilities, accuracy: int = 10000) -> DataFrame:
    """Nearest-rank quantiles: ``(column_name, probability, n, value)`` per column and probability.

    The value is an element of the column, never an interpolation (for 1…10000, 0.99
    gives 9900). Nulls are ignored; ``value`` is null when a column has no values.
    """
    out = order_statistics(long_values(df, columns), columns, probabilities, nearest_rank, accuracy)
    return out.select("column_name", "probability", "n", "value")


def approx_quantiles(df: DataFrame, requests, accuracy: int = 100) -> DataFrame:
    """``percentile_approx`` at relative rank error ``1/accuracy`` (100 means 1%).

    ``requests`` is a list of ``(column, probability)``. Returns
    ``(column_name, probability, n, value)``.
    """
    aggs = []
    for i, (c, p) in enumerate(requests):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.percentile_approx(F.col(c).cast("double"), float(p), accuracy).alias(f"v{i}"),
        ]
    one = df.agg(*aggs)
    parts = [
        one.select(F.lit(c).alias("column_name"), F.lit(float(p)).alias("probability"),
                   F.col(f"n{i}").alias("n"), F.col(f"v{i}").cast("double").alias("value"))
        for i, (c, p) in enumerate(requests)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def interpolated_quantiles(df: DataFrame, columns, probabilities, accuracy: int = 10000) -> DataFrame:
    """Linear interpolation between sorted values at position ``(n - 1) p``.

    Returns ``(column_name, probability, n, value)``.
    """
    items = [float(p) for p in probabilities]
    long = long_values(df, columns)

    def lower(p, n):
        return (F.floor(p.cast(_P) * (n - 1)) + 1).cast("bigint")

    def upper(p, n):
        return (F.ceil(p.cast(_P) * (n - 1)) + 1).cast("bigint")

    lo = order_statistics(long, columns, items, lower, accuracy).select(
        "column_name", "item", "probability", "n", F.col("value").alias("v_lo"))
    hi = order_statistics(long, columns, items, upper, accuracy).select(
        "column_name", "item", F.col("value").alias("v_hi"))
    pos = F.col("probability").cast(_P) * (F.col("n") - 1)
    frac = (pos - F.floor(pos)).cast("double")
    return lo.join(hi, ["column_name", "item"]).select(
        "column_name", "probability", "n",
        (F.col("v_lo") + frac * (F.col("v_hi") - F.col("v_lo"))).alias("value"),
    )
