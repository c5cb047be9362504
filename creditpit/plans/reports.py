"""Profiling reports over the raw sources and the typed silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.functions import parse_date
from creditpit.operators import profiling as P
from creditpit.operators.quantiles import approx_quantiles, exact_quantiles
from creditpit.plans.silver import (
    scrubbed_attributes,
    scrubbed_financials,
    silver_clickstream_table,
    silver_loans_table,
    silver_profile_table,
)
from creditpit.sources.tables import read_source, read_sources

QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _raw(spark, sf_dir) -> dict:
    return read_sources(spark, sf_dir, D.SOURCES)


def _silver_tables(spark, sf_dir) -> dict:
    """The three silver tables, each built once and stored, so every statistic scans files."""
    from creditpit.plans.layers import write_and_read

    return {
        "loans": write_and_read(spark, silver_loans_table(read_source(spark, sf_dir, D.LEDGER)), "silver_loan_ledger"),
        "profile": write_and_read(spark, silver_profile_table(read_source(spark, sf_dir, D.ATTRIBUTES),
                                                              read_source(spark, sf_dir, D.FINANCIALS)),
                                  "silver_customer_profile"),
        "clickstream": write_and_read(spark, silver_clickstream_table(read_source(spark, sf_dir, D.CLICKSTREAM)),
                                      "silver_clickstream"),
    }


def _quantile_inputs(spark, sf_dir):
    """Scrubbed Age, Num_of_Loan and Annual_Income over all raw rows."""
    a = scrubbed_attributes(read_source(spark, sf_dir, D.ATTRIBUTES)).select(F.col("Age").cast("double"))
    f = scrubbed_financials(read_source(spark, sf_dir, D.FINANCIALS)).select("Num_of_Loan", "Annual_Income")
    return a, f


def exact_quantiles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest-rank percentiles of age, loan count and income over all raw rows."""
    a, f = _quantile_inputs(spark, sf_dir)
    return exact_quantiles(a, ["Age"], QUANTILE_PROBABILITIES).unionByName(
        exact_quantiles(f, ["Num_of_Loan", "Annual_Income"], QUANTILE_PROBABILITIES))


def approx_quantiles_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Medians of age and loan count and p99 of income at a 1% rank error."""
    a, f = _quantile_inputs(spark, sf_dir)
    return approx_quantiles(a, [("Age", 0.5)]).unionByName(
        approx_quantiles(f, [("Num_of_Loan", 0.5), ("Annual_Income", 0.99)]))


def row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of each raw source, repeats and null keys included."""
    return P.row_counts(_raw(spark, sf_dir))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null count of every column of every raw source."""
    return P.null_counts(_raw(spark, sf_dir))


def string_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct non-null values of each raw column."""
    return P.cardinality(_raw(spark, sf_dir))


def approx_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sketch-based distinct counts of the identifier and date columns of each raw source."""
    raw = _raw(spark, sf_dir)
    specs = []
    for name, df in raw.items():
        cols = [D.CUSTOMER, D.DATE] + ([D.LOAN] if name == D.LEDGER else [])
        specs.append((name, df, cols))
    return P.approx_cardinality(specs)


def numeric_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every double column of the silver tables."""
    return P.numeric_summary(_silver_tables(spark, sf_dir))


def box_plot_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of raw scrubbed age and income."""
    a, f = _quantile_inputs(spark, sf_dir)
    return P.box_stats(a, ["Age"]).unionByName(P.box_stats(f.select("Annual_Income"), ["Annual_Income"]))


def category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per occupation and per credit mix over all raw rows."""
    return P.category_counts(read_source(spark, sf_dir, D.ATTRIBUTES), ["Occupation"]).unionByName(
        P.category_counts(read_source(spark, sf_dir, D.FINANCIALS), ["Credit_Mix"]))


def profile_silver_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type, counts, nulls, statistics and cardinality of every silver column."""
    parts = [P.profile_table(n, df) for n, df in _silver_tables(spark, sf_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def side_coverage(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Distinct keyed customer-dates on the attributes side only, the financials side only, or both."""
    def keys(df, flag):
        k = df.select(F.col(D.CUSTOMER), parse_date(D.DATE).alias(D.DATE)).dropna()
        return k.select(*D.KEY, F.lit(flag).alias("a"), F.lit(not flag).alias("f"))

    per = keys(attributes, True).unionByName(keys(financials, False)).groupBy(*D.KEY).agg(
        F.bool_or("a").alias("a"), F.bool_or("f").alias("f"))
    side = F.when(F.col("a") & F.col("f"), "both").when(F.col("a"), "attributes_only").otherwise("financials_only")
    counts = per.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("keys"))
    sides = attributes.sparkSession.createDataFrame(
        [("attributes_only",), ("financials_only",), ("both",)], "side string")
    return sides.join(counts, "side", "left").select("side", F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"))


def profile_side_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many customer-dates have attributes only, financials only, or both."""
    return side_coverage(read_source(spark, sf_dir, D.ATTRIBUTES), read_source(spark, sf_dir, D.FINANCIALS))
