"""Silver layer: typed, cleaned, repaired and deduplicated tables.

Three jobs, each over one or two raw (or bronze) tables:

* clickstream – twenty activity scores read as numbers, one row per customer-date;
* customer profile – attributes and financials scrubbed, audited against the quality
  rules, repaired with whole-history statistics, deduplicated and inner-joined;
* loan ledger – seven numerics scrubbed, dates parsed, one row per customer, date, loan.

Rows without a customer or a parseable date are dropped; among rows sharing a key the
smallest by the other columns (ascending, nulls last) survives, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.functions import (
    clean_identifier,
    clean_int,
    clean_numbers,
    parse_date,
    to_doubles,
)
from creditpit.operators.columns import drop_null_keys
from creditpit.operators.dedupe import dedupe
from creditpit.operators.quality import Rule, anomaly_report, impute_median, is_invalid, with_quantiles
from creditpit.sources.tables import read_source


def further_columns(raw: DataFrame, known) -> list[str]:
    """Columns that a delivery has beyond the known ones; they are carried along as they are."""
    names = {c.lower() for c in (*D.KEY, *known)}
    return [c for c in raw.columns if c.lower() not in names]


# ---------------------------------------------------------------- clickstream

def typed_clickstream(raw: DataFrame) -> DataFrame:
    """Every raw clickstream row with its scores as doubles (no scrubbing) and a parsed date."""
    return raw.select(
        F.col(D.CUSTOMER), parse_date(D.DATE).alias(D.DATE),
        *to_doubles(D.ACTIVITY_COLUMNS),
    )


def silver_clickstream_table(raw: DataFrame, within=None) -> DataFrame:
    """One typed activity row per customer-date; ``within`` is that of ``dedupe``."""
    typed = drop_null_keys(typed_clickstream(raw), D.KEY)
    return dedupe(typed, D.KEY, D.ACTIVITY_COLUMNS, within)


# ---------------------------------------------------------------- profile

def scrubbed_attributes(raw: DataFrame) -> DataFrame:
    """Raw attribute rows with ``Age`` scrubbed to an integer and ``SSN`` to digits and dashes."""
    return raw.select(
        F.col(D.CUSTOMER), F.col(D.DATE), F.col("Name"), clean_int("Age").alias("Age"),
        clean_identifier("SSN").alias("SSN"), F.col("Occupation"), *further_columns(raw, D.ATTRIBUTE_COLUMNS),
    )


def scrubbed_financials(raw: DataFrame) -> DataFrame:
    """Raw financial rows with the fifteen numeric fields scrubbed to doubles, no repairs."""
    return raw.select(
        F.col(D.CUSTOMER), F.col(D.DATE),
        *clean_numbers(D.FINANCIAL_NUMERIC),
        *[F.col(c) for c in D.FINANCIAL_TEXT], *further_columns(raw, D.FINANCIAL_NUMERIC + D.FINANCIAL_TEXT),
    )


def age_rule(column: str = "Age") -> Rule:
    """Age missing or outside 18–100."""
    lo, hi = D.AGE_RANGE
    return Rule("age_out_of_range", D.ATTRIBUTES, is_invalid(column, lo, hi))


def loan_count_rule(column: str = "Num_of_Loan") -> Rule:
    """Loan count missing or outside 0–50."""
    lo, hi = D.NUM_OF_LOAN_RANGE
    return Rule("num_of_loan_out_of_range", D.FINANCIALS, is_invalid(column, lo, hi))


def income_rule(column: str = "Annual_Income") -> Rule:
    """Income missing or negative."""
    lo, _ = D.INCOME_RANGE
    return Rule("income_missing_or_negative", D.FINANCIALS, is_invalid(column, lo))


def profile_anomalies(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """The three profile rules over all raw rows; one scan per table."""
    return anomaly_report([
        (scrubbed_attributes(attributes), [age_rule()]),
        (scrubbed_financials(financials), [loan_count_rule(), income_rule()]),
    ])


def repaired_attributes(raw: DataFrame) -> DataFrame:
    """Scrubbed attributes with invalid ages replaced by the median of all raw ages."""
    return impute_median(scrubbed_attributes(raw), {"Age": D.AGE_RANGE})


def repaired_financials(raw: DataFrame) -> DataFrame:
    """Scrubbed financials with loan counts median-imputed and incomes repaired and capped.

    Both statistics come from one pass over all raw rows.
    """
    s, stats = with_quantiles(scrubbed_financials(raw), {
        "median": ("Num_of_Loan", 0.5), "cap": ("Annual_Income", D.INCOME_CAP_PROBABILITY)})
    return s.withColumns(financial_repairs(stats["median"], stats["cap"])).drop("_quantiles")


def financial_repairs(median: Column, cap: Column) -> dict[str, Column]:
    """Invalid loan counts become the median; missing or negative incomes 0, and the others at most the cap."""
    lo, hi = D.NUM_OF_LOAN_RANGE
    inc = F.col("Annual_Income")
    return {
        "Num_of_Loan": F.when(is_invalid("Num_of_Loan", lo, hi), median).otherwise(F.col("Num_of_Loan")),
        "Annual_Income": F.when(is_invalid(inc, 0), F.lit(0.0)).when(inc > cap, cap).otherwise(inc),
    }


def _keyed(df: DataFrame) -> DataFrame:
    return drop_null_keys(df.withColumn(D.DATE, parse_date(D.DATE)), D.KEY)


def silver_profile_table(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """One cleaned profile per customer-date present on both sides."""
    return merged_profile(repaired_attributes(attributes), repaired_financials(financials))


def merged_profile(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Repaired attributes and financials, deduplicated and joined."""
    attr, fin = _keyed(attributes), _keyed(financials)
    # A further column that both sides have is taken from the attributes.
    more = further_columns(attr, D.PROFILE_COLUMNS)
    fin_more = further_columns(fin, (*D.PROFILE_COLUMNS, *more))
    attr = dedupe(attr.select(*D.KEY, *D.ATTRIBUTE_COLUMNS, *more), D.KEY)
    fin = dedupe(fin.select(*D.KEY, *D.FINANCIAL_NUMERIC, *D.FINANCIAL_TEXT, *fin_more), D.KEY)
    return attr.join(fin, list(D.KEY), "inner").select(*D.KEY, *D.PROFILE_COLUMNS, *more, *fin_more)


# ---------------------------------------------------------------- ledger

def scrubbed_ledger(raw: DataFrame) -> DataFrame:
    """Raw ledger rows with the seven numerics scrubbed to doubles and both dates parsed."""
    return raw.select(
        F.col("loan_id"), F.col(D.CUSTOMER), parse_date("loan_start_date").alias("loan_start_date"),
        *clean_numbers(D.LEDGER_NUMERIC),
        parse_date(D.DATE).alias(D.DATE), *further_columns(raw, D.LEDGER_COLUMNS),
    )


def silver_loans_table(raw: DataFrame) -> DataFrame:
    """One typed ledger row per customer, date and loan (a null loan id is one key value)."""
    typed = drop_null_keys(scrubbed_ledger(raw), D.KEY)
    more = further_columns(typed, D.LEDGER_COLUMNS)
    rest = ["loan_start_date", *D.LEDGER_NUMERIC, *more]
    return dedupe(typed, D.LEDGER_KEY, rest).select(*D.LEDGER_COLUMNS, *more)


def opened_loans_table(raw: DataFrame) -> DataFrame:
    """The silver ledger's rows at origination (instalment 0).

    A later instalment may still be the row that survives for its key. The columns up to the instalment
    settle that, so such rows are shuffled without their amounts.
    """
    typed = drop_null_keys(scrubbed_ledger(raw), D.KEY)
    more = further_columns(typed, D.LEDGER_COLUMNS)
    opened = F.col("installment_num") == 0
    typed = typed.withColumns({c: F.when(opened, F.col(c)) for c in (*D.LEDGER_MONEY, *more)})
    rest = ["loan_start_date", *D.LEDGER_NUMERIC, *more]
    return dedupe(typed, D.LEDGER_KEY, rest).where(opened).select(*D.LEDGER_COLUMNS, *more)


# ---------------------------------------------------------------- queries

def silver_clickstream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, one-row-per-customer-date clickstream, written as the silver table and read back."""
    from creditpit.plans.layers import write_and_read

    return write_and_read(spark, silver_clickstream_table(read_source(spark, sf_dir, D.CLICKSTREAM)),
                          "silver_clickstream")


def silver_customer_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned, repaired profile per customer-date, written as the silver table and read back.

    The anomaly rates of the three rules are logged with the run and never block it.
    """
    from creditpit.plans.layers import log_anomalies, write_and_read

    attributes = read_source(spark, sf_dir, D.ATTRIBUTES)
    financials = read_source(spark, sf_dir, D.FINANCIALS)
    log_anomalies(profile_anomalies(attributes, financials))
    return write_and_read(spark, silver_profile_table(attributes, financials), "silver_customer_profile")


def silver_loan_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed, deduplicated ledger, written as the silver table and read back."""
    from creditpit.plans.layers import write_and_read

    return write_and_read(spark, silver_loans_table(read_source(spark, sf_dir, D.LEDGER)), "silver_loan_ledger")


def typed_clickstream_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every raw clickstream row read as numbers, with null keys and repeats kept."""
    return typed_clickstream(read_source(spark, sf_dir, D.CLICKSTREAM))


def scrub_financials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifteen financial fields of every raw row as numbers, without repairs."""
    return scrubbed_financials(read_source(spark, sf_dir, D.FINANCIALS))


def clean_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw ages read as whole numbers after scrubbing, one row per raw row."""
    raw = read_source(spark, sf_dir, D.ATTRIBUTES)
    return raw.select(D.CUSTOMER, D.DATE, F.col("Age").alias("Age_raw"), clean_int("Age").alias("age"))


def clean_ssn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identifier numbers stripped to digits and dashes; flags the ones left empty."""
    raw = read_source(spark, sf_dir, D.ATTRIBUTES)
    ssn = clean_identifier("SSN")
    return raw.select(D.CUSTOMER, D.DATE, F.col("SSN").alias("SSN_raw"), ssn.alias("SSN"),
                      (ssn == "").alias("is_empty"))


def median_impute_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invalid ages replaced by the nearest-rank median of all raw ages."""
    s, q = with_quantiles(scrubbed_attributes(read_source(spark, sf_dir, D.ATTRIBUTES)), {"m": ("Age", 0.5)})
    med = q["m"]
    lo, hi = D.AGE_RANGE
    return s.select(
        D.CUSTOMER, D.DATE, F.col("Age").alias("age_clean"), med.cast("double").alias("median_age"),
        F.when(is_invalid("Age", lo, hi), med).otherwise(F.col("Age")).cast("double").alias("Age"),
    )


def median_impute_num_of_loan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Invalid loan counts replaced by the nearest-rank median of all raw counts."""
    s, q = with_quantiles(scrubbed_financials(read_source(spark, sf_dir, D.FINANCIALS)), {"m": ("Num_of_Loan", 0.5)})
    med = q["m"]
    lo, hi = D.NUM_OF_LOAN_RANGE
    return s.select(
        D.CUSTOMER, D.DATE, F.col("Num_of_Loan").alias("num_raw"), med.alias("median_loans"),
        F.when(is_invalid("Num_of_Loan", lo, hi), med).otherwise(F.col("Num_of_Loan")).alias("Num_of_Loan"),
    )


def income_repair_and_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Missing or negative incomes zeroed and the rest capped at the nearest-rank p99."""
    s, q = with_quantiles(scrubbed_financials(read_source(spark, sf_dir, D.FINANCIALS)),
                          {"cap": ("Annual_Income", D.INCOME_CAP_PROBABILITY)})
    cap = q["cap"]
    inc = F.col("Annual_Income")
    return s.select(
        D.CUSTOMER, D.DATE, inc.alias("income_raw"), cap.alias("income_cap"),
        F.when(is_invalid(inc, 0), F.lit(0.0)).when(inc > cap, cap).otherwise(inc).alias("Annual_Income"),
    )


def validity_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per raw profile row, which of the age, loan-count and income rules it breaks."""
    a = scrubbed_attributes(read_source(spark, sf_dir, D.ATTRIBUTES))
    f = scrubbed_financials(read_source(spark, sf_dir, D.FINANCIALS))
    null = F.lit(None).cast("boolean")
    return a.select(
        F.lit("attributes").alias("source"), D.CUSTOMER, D.DATE,
        is_invalid("Age", *D.AGE_RANGE).alias("age_invalid"), null.alias("loans_invalid"),
        null.alias("income_invalid"),
    ).unionByName(f.select(
        F.lit("financials").alias("source"), D.CUSTOMER, D.DATE, null.alias("age_invalid"),
        is_invalid("Num_of_Loan", *D.NUM_OF_LOAN_RANGE).alias("loans_invalid"),
        is_invalid("Annual_Income", 0).alias("income_invalid"),
    ))


def anomaly_report_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bad rows, rate and severity for the three profile rules over all raw rows."""
    return profile_anomalies(read_source(spark, sf_dir, D.ATTRIBUTES), read_source(spark, sf_dir, D.FINANCIALS))
