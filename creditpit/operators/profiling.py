"""Table profiling: counts, nulls, summary statistics, cardinality and distributions.

Each report is a typed long table. Wide per-column statistics are computed in one
aggregate per table; distinct counts go through a long form and two aggregations, so
no single task holds a column's distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpit.operators.columns import columns_of_kind, unpivot_values
from creditpit.operators.quantiles import interpolated_quantiles, long_values

PROFILE_MEASURES = {"mean": "double", "stddev": "double", "min": "double", "max": "double"}


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _is_float(t) -> bool:
    return isinstance(t, (T.FloatType, T.DoubleType))


def row_counts(tables: dict) -> DataFrame:
    """``(table_name, rows)`` for each table, repeats and null keys included."""
    return _union([
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ])


def null_counts(tables: dict) -> DataFrame:
    """``(table_name, column_name, nulls, rows)``; NaN counts as null in float columns.

    One aggregate per table; an empty table gives 0.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f"`{f.name}`")
            miss = c.isNull() | F.isnan(c) if _is_float(f.dataType) else c.isNull()
            aggs.append(F.count_if(miss).alias(f"_n{i}"))
        one = df.agg(*aggs)
        stack = ", ".join(f"'{f.name}', _n{i}" for i, f in enumerate(fields))
        parts.append(one.selectExpr(
            f"'{name}' as table_name", f"stack({len(fields)}, {stack}) as (column_name, nulls)",
            "_rows as rows",
        ).select("table_name", "column_name", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint")))
    return _union(parts)


def numeric_summary(tables: dict, kind: str = "double") -> DataFrame:
    """``(table_name, column_name, n, mean, stddev, min, max)`` over non-null, non-NaN values.

    ``stddev`` is the sample deviation (null for one value).
    """
    parts = []
    for name, df in tables.items():
        cols = columns_of_kind(df, kind)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                     F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        one = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
        parts.append(one.selectExpr(
            f"'{name}' as table_name",
            f"stack({len(cols)}, {stack}) as (column_name, n, mean, stddev, min, max)",
        ).select("table_name", "column_name", F.col("n").cast("bigint"), "mean", "stddev",
                 F.col("min").cast("double"), F.col("max").cast("double")))
    return _union(parts)


def cardinality(tables: dict, kind: str = "string") -> DataFrame:
    """``(table_name, column_name, distinct_values)``: exact distinct non-null count per column.

    Values compare exactly as stored. A table with no such column contributes nothing.
    """
    parts = []
    for name, df in tables.items():
        cols = columns_of_kind(df, kind) if kind else list(df.columns)
        if not cols:
            continue
        long = unpivot_values(df.select(*cols), cols, "string").where(F.col("value").isNotNull())
        per = long.distinct().groupBy("column_name").agg(
            F.count(F.lit(1)).cast("bigint").alias("distinct_values"))
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        parts.append(names.join(per, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))
    return _union(parts)


def approx_cardinality(tables_and_columns, rsd: float = 0.01) -> DataFrame:
    """``(table_name, column_name, distinct_estimate)`` from HyperLogLog++ sketches.

    ``tables_and_columns`` is a list of ``(name, df, columns)``; one pass per table.
    """
    parts = []
    for name, df, cols in tables_and_columns:
        one = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"d{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', d{i}" for i, c in enumerate(cols))
        parts.append(one.selectExpr(
            f"'{name}' as table_name", f"stack({len(cols)}, {stack}) as (column_name, distinct_estimate)"
        ).select("table_name", "column_name", F.col("distinct_estimate").cast("double")))
    return _union(parts)


def box_stats(df: DataFrame, cols, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Quartiles (interpolated), IQR, whiskers and outlier count per column.

    Whiskers are the smallest and largest values inside ``[q1 - k iqr, q3 + k iqr]``;
    outliers are the values outside. All null when a column has no values.
    """
    q = interpolated_quantiles(df, cols, [0.25, 0.5, 0.75], accuracy)
    wide = q.groupBy("column_name").agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("probability") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("probability") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("probability") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = wide.select(
        "column_name", (F.col("q1") - k * F.col("iqr")).alias("lo_fence"),
        (F.col("q3") + k * F.col("iqr")).alias("hi_fence"))
    # One row per profiled column: a broadcast bounded by the request.
    long = long_values(df, cols).join(F.broadcast(fences), "column_name")
    inside = (F.col("value") >= F.col("lo_fence")) & (F.col("value") <= F.col("hi_fence"))
    tails = long.groupBy("column_name").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    )
    return wide.join(tails, "column_name", "left").select(
        "column_name", F.col("n").cast("bigint"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker",
        F.when(F.col("n") > 0, F.coalesce("outliers", F.lit(0))).cast("bigint").alias("outliers"),
    )


def category_counts(df: DataFrame, cols) -> DataFrame:
    """``(column_name, value, rows)``: rows per non-null value of each column, as text."""
    long = unpivot_values(df.select(*cols), cols, "string").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls (NaN too for doubles), distinct count for
    text columns, and mean, sample deviation, min and max for double columns.

    Nulls and statistics come from one aggregate. Distinct values are counted in a second scan, of the
    text columns only: in the same aggregate, every row would be copied once per text column.
    """
    aggs, rows = [F.count(F.lit(1)).alias("_rows")], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull() | F.isnan(c) if _is_float(f.dataType) else c.isNull()).alias(f"_nulls{i}"))
        measured = {}
        if isinstance(f.dataType, T.DoubleType):
            v = F.when(~F.isnan(c), c)
            measured = {"mean": F.avg(v), "stddev": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
        aggs += [value.alias(f"_{key}{i}") for key, value in measured.items()]
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("rows"), F.col(f"_nulls{i}").alias("nulls"),
            *[(F.col(f"_{key}{i}") if key in measured else F.lit(None)).cast(kind).alias(key) for key, kind in PROFILE_MEASURES.items()]))
    out = df.agg(*aggs).select(F.inline(F.array(*rows)))
    if columns_of_kind(df, "string"):
        out = out.join(cardinality({name: df}).drop("table_name"), "column_name", "left")
    else:
        out = out.withColumn("distinct_values", F.lit(None).cast("bigint"))
    return out.select(F.lit(name).alias("table_name"), "column_name", "data_type", "rows", "nulls", "distinct_values", *PROFILE_MEASURES)


def preview(df: DataFrame, n: int, order_by=None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` by ``order_by`` when the preview must repeat."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
