"""Gold layer: one point-in-time feature row per ledger row, and the model's training table.

The feature store attaches to every silver ledger row (a) each profile column's last
known value at or before the snapshot, (b) ``Debt_to_Income`` from those values, (c) the
latest trailing 90-day activity aggregates, and (d) the out-of-time split tag. Nothing
dated after a snapshot can reach its row.

Plan: the ledger's distinct customer-dates, the profile and the activity rows are
shuffled by customer once; the rolling frame, the timeline flag and the as-of fill run
as windows over that one partitioning. The per-date result meets the ledger in a single
equi-join on ``(Customer_ID, snapshot_date)``; rolling means and ratios are worked out
behind it, so that only their parts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.functions import clean_number, debt_to_income, parse_date
from creditpit.operators.columns import drop_null_keys
from creditpit.operators.temporal import (
    asof_keys,
    asof_rolling_join,
    build_spine,
    point_in_time_features,
    rolling_aggregates,
    rolling_columns,
    rolling_means,
    split_tag,
)
from creditpit.sources.tables import read_source


def feature_store(loans: DataFrame, profile: DataFrame, clicks: DataFrame, cutoff=D.OOT_CUTOFF,
                  anchor_on_timeline: bool = True, days: int = D.ROLLING_DAYS, keys: DataFrame | None = None,
                  timeline: DataFrame | None = None) -> DataFrame:
    """Gold features for every silver ledger row.

    With ``anchor_on_timeline`` (the stored table's behaviour) activity aggregates are
    picked up only from activity dates that are also ledger or profile dates, and a value
    can be stale; rolling columns without history are 0 (null and NaN alike). ``keys`` are
    the ledger's distinct customer-dates, where a cheaper source than ``loans`` has them.
    If ``loans`` are only a part of the ledger, ``timeline`` has the customer-dates of all of it. Further
    columns of the ledger and the profile are kept; a name that both have is the ledger's.
    """
    taken = {c.lower() for c in loans.columns if c not in D.KEY}
    profile = profile.drop(*[c for c in profile.columns if c.lower() in taken])
    pcols = [c for c in profile.columns if c not in D.KEY]
    names = rolling_columns(D.ACTIVITY_COLUMNS, days)
    keys = build_spine(loans, D.KEY) if keys is None else keys
    feats = point_in_time_features(keys, profile, clicks, days=days, anchor_on_timeline=anchor_on_timeline,
                                   timeline=timeline, counts=True)
    ledger_cols = [c for c in loans.columns if c not in D.KEY]
    # Sums are filled before the join and means behind it, so that neither step outgrows what the JVM compiles.
    sums, means = names[::2], names[1::2]
    gold = rolling_means(loans.join(feats.fillna(0.0, subset=sums), list(D.KEY), "inner"), days=days)
    gold = gold.withColumns({m: F.coalesce(m, F.lit(0.0)) for m in means})
    if "Outstanding_Debt" in pcols and "Annual_Income" in pcols:
        gold = gold.withColumn("Debt_to_Income", debt_to_income("Outstanding_Debt", "Annual_Income"))
        pcols = pcols + ["Debt_to_Income"]
    return (
        gold.withColumn("dataset_split", split_tag(D.DATE, cutoff))
        .select(*D.KEY, *ledger_cols, *pcols, *names, "dataset_split")
    )


def training_table(gold: DataFrame, labels: DataFrame, feature_mob: int = 0) -> DataFrame:
    """Origination-time features of each labelled loan, with its label.

    Features come from the loan's row at ``installment_num = feature_mob``, so nothing
    observed after origination (such as later arrears) can leak into the inputs.
    """
    lab = labels.select(D.CUSTOMER, D.LOAN, "label")
    at_origin = gold.where(F.col("installment_num") == feature_mob)
    return at_origin.join(lab, [D.CUSTOMER, D.LOAN], "inner").select(*gold.columns, "label")


def dti_asof(loans: DataFrame, financials_raw: DataFrame) -> DataFrame:
    """Each ledger row's last known debt, income and debt-to-income ratio."""
    from creditpit.operators.dedupe import dedupe
    from creditpit.operators.quality import is_invalid

    inc = clean_number("Annual_Income")
    fin = financials_raw.select(
        F.col(D.CUSTOMER), parse_date(D.DATE).alias(D.DATE),
        F.when(is_invalid(inc, 0), F.lit(0.0)).otherwise(inc).alias("Annual_Income"),
        clean_number("Outstanding_Debt").alias("Outstanding_Debt"),
    )
    fin = dedupe(drop_null_keys(fin, D.KEY), D.KEY, ["Annual_Income", "Outstanding_Debt"])
    looked = asof_keys(build_spine(loans, D.KEY), [fin.select(*D.KEY, "Outstanding_Debt", "Annual_Income")])
    return loans.select(*D.KEY, D.LOAN).join(looked, list(D.KEY), "left").select(
        *D.KEY, D.LOAN, "Outstanding_Debt", "Annual_Income",
        debt_to_income("Outstanding_Debt", "Annual_Income").alias("Debt_to_Income"),
    )


# ---------------------------------------------------------------- queries

def silver_tables(spark, sf_dir):
    """The silver ledger, profile and clickstream built lazily from the raw tables."""
    from creditpit.plans.silver import silver_clickstream_table, silver_loans_table, silver_profile_table

    loans = silver_loans_table(read_source(spark, sf_dir, D.LEDGER))
    profile = silver_profile_table(read_source(spark, sf_dir, D.ATTRIBUTES), read_source(spark, sf_dir, D.FINANCIALS))
    clicks = silver_clickstream_table(read_source(spark, sf_dir, D.CLICKSTREAM))
    return loans, profile, clicks


def distinct_keys(raw: DataFrame, *more: str) -> DataFrame:
    """Customer-dates of a raw table (with further key columns, if named) that its silver table
    holds; only those columns are read."""
    keys = raw.select(D.CUSTOMER, parse_date(D.DATE).alias(D.DATE), *more)
    return drop_null_keys(keys, D.KEY).distinct()


def ledger_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The customer and date of every ledger row that the silver ledger can hold; they repeat."""
    return drop_null_keys(read_source(spark, sf_dir, D.LEDGER).select(D.CUSTOMER, parse_date(D.DATE).alias(D.DATE)), D.KEY)


def _ledger_keys(spark, sf_dir, *more):
    return distinct_keys(read_source(spark, sf_dir, D.LEDGER), *more)


def _timeline(spark, sf_dir):
    attributes, financials = (distinct_keys(read_source(spark, sf_dir, n)) for n in (D.ATTRIBUTES, D.FINANCIALS))
    return timeline_table(_ledger_keys(spark, sf_dir), attributes.join(financials, list(D.KEY), "left_semi"))


def _profile(spark, sf_dir):
    from creditpit.plans.silver import silver_profile_table

    return silver_profile_table(read_source(spark, sf_dir, D.ATTRIBUTES), read_source(spark, sf_dir, D.FINANCIALS))


def _clicks(spark, sf_dir):
    from creditpit.plans.silver import silver_clickstream_table

    return silver_clickstream_table(read_source(spark, sf_dir, D.CLICKSTREAM))


def gold_feature_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The gold feature store built from the raw tables, persisted through silver."""
    from creditpit.plans.layers import write_and_read

    loans, profile, clicks = silver_tables(spark, sf_dir)
    loans = write_and_read(spark, loans, "silver_loan_ledger")
    profile = write_and_read(spark, profile, "silver_customer_profile")
    clicks = write_and_read(spark, clicks, "silver_clickstream")
    return write_and_read(spark, feature_store(loans, profile, clicks), "gold_feature_store")


def customer_date_spine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct customer-dates of the silver ledger."""
    return _ledger_keys(spark, sf_dir)


def timeline_table(loans: DataFrame, profile: DataFrame) -> DataFrame:
    """Distinct ledger and profile customer-dates, flagged by where they occur."""
    u = loans.select(*D.KEY, F.lit(True).alias("l"), F.lit(False).alias("p")).unionByName(
        profile.select(*D.KEY, F.lit(False).alias("l"), F.lit(True).alias("p")))
    return u.groupBy(*D.KEY).agg(F.bool_or("l").alias("in_ledger"), F.bool_or("p").alias("in_profile"))


def customer_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct union of ledger and profile customer-dates, with where each occurs."""
    return _timeline(spark, sf_dir)


def forward_fill_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each profile column's last known value at every timeline customer-date."""
    return asof_keys(_timeline(spark, sf_dir), [_profile(spark, sf_dir)]).select(*D.KEY, *D.PROFILE_COLUMNS)


def asof_profile_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every silver ledger row with each profile column's last known value."""
    loans, profile = _ledger_keys(spark, sf_dir, D.LOAN), _profile(spark, sf_dir)
    looked = asof_keys(build_spine(loans, D.KEY), [profile])
    return loans.select(*D.KEY, D.LOAN).join(looked, list(D.KEY), "left").select(
        *D.KEY, D.LOAN, *D.PROFILE_COLUMNS)


def click_rolling_90d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailing 90-day sums and means of the activity scores at each activity date."""
    return rolling_aggregates(_clicks(spark, sf_dir))


def asof_rolling_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every ledger row with the latest 90-day activity aggregates from any activity date."""
    loans, clicks = _ledger_keys(spark, sf_dir, D.LOAN), _clicks(spark, sf_dir)
    names = rolling_columns(D.ACTIVITY_COLUMNS)
    return asof_rolling_join(loans.select(*D.KEY, D.LOAN), clicks, anchors=None, fill=0.0).select(
        *D.KEY, D.LOAN, *names)


def out_of_time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver ledger rows tagged ``Train`` or ``OOT`` by snapshot date."""
    return _ledger_keys(spark, sf_dir, D.LOAN).select(*D.KEY, D.LOAN, split_tag(D.DATE).alias("dataset_split"))


def debt_to_income_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every loan snapshot, the customer's last known debt-to-income ratio."""
    return dti_asof(_ledger_keys(spark, sf_dir, D.LOAN), read_source(spark, sf_dir, D.FINANCIALS))


def dti_trend(dti: DataFrame) -> DataFrame:
    """Per customer and loan: debt-to-income at the first and at the last snapshot."""
    d = F.col("Debt_to_Income")
    # Earliest date first, then a non-null ratio, then the largest one.
    first = F.min(F.struct(F.col(D.DATE).alias("d"), d.isNull().alias("n"), (-d).alias("v"))).alias("f")
    # Latest date first, then a non-null ratio, then the largest one.
    last = F.max(F.struct(F.col(D.DATE).alias("d"), d.isNotNull().alias("n"), d.alias("v"))).alias("l")
    return dti.where(F.col(D.LOAN).isNotNull()).groupBy(D.CUSTOMER, D.LOAN).agg(first, last).select(
        D.CUSTOMER, D.LOAN, F.col("f.d").alias("first_date"), F.col("l.d").alias("last_date"),
        (-F.col("f.v")).alias("dti_first"), F.col("l.v").alias("dti_last"),
    )


def debt_to_income_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer and loan, the as-of debt-to-income ratio at origination and latest snapshot."""
    return dti_trend(debt_to_income_asof(spark, sf_dir))
