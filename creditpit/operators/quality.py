"""Validity rules, anomaly reports and statistical repairs.

Rules are reported, never enforced: a report is a DataFrame of counts and a severity.
Repairs take their statistics from the same table as lazy scalar subqueries, so a
repair is one plan and the statistics are computed once, on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.functions.util import as_column
from creditpit.operators.quantiles import exact_quantiles


def is_invalid(c, lo=None, hi=None) -> Column:
    """True when the value is null or outside the inclusive bounds."""
    c = as_column(c)
    bad = c.isNull()
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return bad


def severity(rate, warn: float = D.WARNING_RATE, critical: float = D.CRITICAL_RATE) -> Column:
    """``CRITICAL`` above ``critical``, ``WARNING`` above ``warn``, ``INFO`` above 0, else ``OK``."""
    rate = as_column(rate)
    return (
        F.when(rate > critical, "CRITICAL")
        .when(rate > warn, "WARNING")
        .when(rate > 0, "INFO")
        .otherwise("OK")
    )


@dataclass(frozen=True)
class Rule:
    """A named row-level check: ``bad`` is a boolean column over ``table``'s rows."""

    name: str
    table: str
    bad: Column


def rule_counts(df: DataFrame, rules) -> DataFrame:
    """``(rule, table_name, bad_rows, total_rows)`` for rules over one table, in one pass."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(r.bad).alias(f"bad_{i}") for i, r in enumerate(rules)]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{r.name}', '{r.table}', bad_{i}" for i, r in enumerate(rules))
    return one.selectExpr(
        f"stack({len(rules)}, {stack}) as (rule, table_name, bad_rows)", "total_rows"
    ).select("rule", "table_name", F.col("bad_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


def with_rates(counts: DataFrame, warn: float = D.WARNING_RATE,
               critical: float = D.CRITICAL_RATE) -> DataFrame:
    """Add ``bad_rate`` (0 for an empty table) and ``severity`` to rule counts."""
    rate = F.when(F.col("total_rows") > 0, F.col("bad_rows") / F.col("total_rows")).otherwise(0.0)
    return counts.withColumn("bad_rate", rate.cast("double")).withColumn(
        "severity", severity("bad_rate", warn, critical)
    )


def anomaly_report(tables_and_rules, warn: float = D.WARNING_RATE,
                   critical: float = D.CRITICAL_RATE) -> DataFrame:
    """Bad rows, total rows, rate and severity per rule.

    ``tables_and_rules`` is a list of ``(df, [Rule, ...])``; each table is scanned once.
    """
    parts = [rule_counts(df, rules) for df, rules in tables_and_rules]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_rates(out, warn, critical).select(
        "rule", "table_name", "bad_rows", "total_rows", "bad_rate", "severity"
    )


def quantile_struct(df: DataFrame, requests, accuracy: int = 10000) -> Column:
    """Exact nearest-rank quantiles packed in one struct-valued scalar subquery.

    ``requests`` maps an output field name to ``(column, probability)``. Nulls are
    ignored; a column with no values gives a null field.
    """
    items = list(requests.items())
    cols = sorted({c for _, (c, _) in items})
    probs = sorted({float(p) for _, (_, p) in items})
    q = exact_quantiles(df, cols, probs, accuracy)
    one = q.agg(*[
        F.max(F.when((F.col("column_name") == c) & (F.col("probability") == float(p)),
                     F.col("value"))).alias(name)
        for name, (c, p) in items
    ])
    return one.select(F.struct(*[name for name, _ in items]).alias("s")).scalar()


def with_quantiles(df: DataFrame, requests, fit_on: DataFrame | None = None, accuracy: int = 10000,
                   column: str = "_quantiles"):
    """``df`` with the requested quantiles of ``fit_on`` (default ``df``) attached once.

    Returns the widened DataFrame and a field column per request name. The subquery is
    projected once, so it runs once however often the fields are used; drop ``column``
    when done.
    """
    packed = quantile_struct(df if fit_on is None else fit_on, requests, accuracy)
    return df.withColumn(column, packed), {name: F.col(column).getField(name) for name in requests}


def impute_median(df: DataFrame, rules: dict, fit_on: DataFrame | None = None,
                  accuracy: int = 10000) -> DataFrame:
    """Replace invalid values by the column's nearest-rank median.

    ``rules`` maps a column to its inclusive ``(lo, hi)`` valid range. The median is taken
    over all non-null values of ``fit_on`` (default ``df``), invalid ones included; the
    result is a double. A column with no values stays null.
    """
    out, med = with_quantiles(df, {c: (c, 0.5) for c in rules}, fit_on, accuracy)
    return out.withColumns({
        c: F.when(is_invalid(c, lo, hi), med[c]).otherwise(F.col(c)).cast("double")
        for c, (lo, hi) in rules.items()
    }).drop("_quantiles")


def impute_constant(df: DataFrame, column: str, value, lo=None, hi=None) -> DataFrame:
    """Replace null or out-of-range values of one column by a constant."""
    return df.withColumn(column, F.when(is_invalid(column, lo, hi), F.lit(value)).otherwise(F.col(column)))


def winsorize(df: DataFrame, column: str, upper: float = D.INCOME_CAP_PROBABILITY,
              cap: Column | None = None, accuracy: int = 10000) -> DataFrame:
    """Cap a column at its nearest-rank ``upper`` quantile; no lower cap."""
    if cap is not None:
        return df.withColumn(column, F.when(F.col(column) > cap, cap).otherwise(F.col(column)))
    out, q = with_quantiles(df, {"cap": (column, upper)}, accuracy=accuracy)
    return out.withColumn(column, F.when(F.col(column) > q["cap"], q["cap"]).otherwise(F.col(column))).drop(
        "_quantiles")
