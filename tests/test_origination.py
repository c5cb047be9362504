"""Features at origination are gathered alone and equal those of the full feature store."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.operators.temporal import point_in_time_features, rolling_aggregates, rolling_columns
from creditpit.plans import layers
from creditpit.plans.gold import feature_store
from creditpit.plans.model_check import origination_features, training_table_query
from creditpit.plans.silver import opened_loans_table, silver_clickstream_table, silver_loans_table
from creditpit.sources.tables import table_path


def _tables(spark):
    """Two customers over five months, with gaps in the scores; made up for the test."""
    days = [f"2024-0{m}-01" for m in range(1, 6)]
    loans = spark.createDataFrame([(f"L{c}{s}", f"C{c}", days[i], float(i - s)) for c in (1, 2) for s in (0, 2) for i in range(s, 5)],
                                  "loan_id string, Customer_ID string, day string, installment_num double")
    profile = spark.createDataFrame([("C1", days[0], 100.0, 50.0), ("C1", days[2], None, 70.0), ("C2", days[1], 10.0, 5.0)],
                                    "Customer_ID string, day string, Annual_Income double, Outstanding_Debt double")
    clicks = spark.createDataFrame([(f"C{c}", day, None if (c + i) % 3 == 0 else float(c * i)) for c in (1, 2)
                                    for i, day in enumerate([*days, "2024-01-15", "2024-02-20"])],
                                   "Customer_ID string, day string, score double")
    clicks = clicks.select("*", *[(F.col("score") + i).alias(c) for i, c in enumerate(D.ACTIVITY_COLUMNS)]).drop("score")
    return [df.withColumn(D.DATE, F.to_date("day")).drop("day") for df in (loans, profile, clicks)]


def test_origination_rows_equal_those_of_the_full_store(spark):
    tables = _tables(spark)
    full = feature_store(*tables).where("installment_num = 0")
    alone = origination_features(*tables)
    assert alone.columns == full.columns and alone.count() == 4
    assert sorted(map(str, alone.collect())) == sorted(map(str, full.collect()))


def test_means_are_worked_out_behind_the_join(spark):
    """The rows shuffled to the ledger hold counts, not means, and the means are right."""
    loans, profile, clicks = _tables(spark)
    feats = point_in_time_features(loans.select(*D.KEY).distinct(), profile, clicks, counts=True)
    assert not [c for c in feats.columns if "_avg_" in c]
    got = feature_store(loans, profile, clicks).where("loan_id = 'L10' AND snapshot_date = '2024-02-01'").first()
    # Scores of customer 1 up to that date: 0 on 1 January and 1 on 1 February; that of 15 January is missing.
    assert (got.fe_1_sum_90d, got.fe_1_avg_90d) == (1.0, 0.5)
    assert set(rolling_columns(D.ACTIVITY_COLUMNS)) <= set(got.asDict())


def test_training_table_deduplicates_the_ledger_once(spark, tmp_path, monkeypatch):
    """Raw tables of one loan, made up for the test."""
    loan = [{**dict.fromkeys(D.LEDGER_COLUMNS, "10"), D.LOAN: "L1", D.CUSTOMER: "C1", "loan_start_date": "2024-01-01",
             D.DATE: f"2024-0{m + 1}-01", "installment_num": str(m), "overdue_amt": "0"} for m in (0, 6)]
    key = {D.CUSTOMER: "C1", D.DATE: "2024-01-01"}
    raw = {D.LEDGER: loan, D.ATTRIBUTES: [key | dict.fromkeys(D.ATTRIBUTE_COLUMNS, "30")],
           D.FINANCIALS: [key | dict.fromkeys(D.FINANCIAL_NUMERIC + D.FINANCIAL_TEXT, "5")],
           D.CLICKSTREAM: [key | dict.fromkeys(D.ACTIVITY_COLUMNS, "2")]}
    for name, rows in raw.items():
        schema = ", ".join(f"{c} string" for c in rows[0])
        spark.createDataFrame([tuple(r.values()) for r in rows], schema).write.parquet(table_path(str(tmp_path), name))
    plans, write = [], layers.write_and_read

    def noted(spark, df, name, folder=None):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(spark, df, name, folder)

    monkeypatch.setattr(layers, "write_and_read", noted)
    row = training_table_query(spark, str(tmp_path)).first()
    assert (row.loan_id, row.Age, row.fe_1_sum_90d, row.label) == ("L1", 30.0, 2.0, 0)
    by_loan = re.findall(r"Window \[row_number[^\n]*\], \[Customer_ID#\d+, snapshot_date#\d+, loan_id#\d+\]", "\n".join(plans))
    assert len(by_loan) == 1


def test_opened_loans_are_those_of_the_silver_ledger(spark):
    """Rows that share a key and differ in one column, made up for the test: a later instalment may be the one kept."""
    base = dict.fromkeys(D.LEDGER_COLUMNS, "10") | {D.CUSTOMER: "C1", D.DATE: "2024-01-01", "loan_start_date": "2024-01-01"}
    changes = [{"installment_num": x, "loan_amt": amount, "tenure": tenure, "loan_start_date": start}
               for x in ("0", "-0", "1", "-1", None) for amount in ("5", None) for tenure in ("9", "10") for start in ("2024-01-01", None)]
    rows = [base | {D.LOAN: f"L{i}-{j}"} | c for i, a in enumerate(changes) for j, b in enumerate(changes) for c in (a, b)]
    raw = spark.createDataFrame([tuple(r[c] for c in D.LEDGER_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in D.LEDGER_COLUMNS))
    want = silver_loans_table(raw).where("installment_num = 0")
    got = opened_loans_table(raw)
    assert got.columns == want.columns and 0 < want.count() < len(changes) ** 2
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_clickstream_is_shuffled_once_for_its_trailing_sums(spark):
    """Two readings of one date, made up for the test."""
    days = ["2024-01-01", "2024-01-01", "2024-03-31", "2024-04-01"]
    raw = spark.createDataFrame([("C1", day, *[str(i + 1)] * 20) for i, day in enumerate(days)],
                                ", ".join(f"{c} string" for c in (*D.KEY, *D.ACTIVITY_COLUMNS)))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rolled = rolling_aggregates(silver_clickstream_table(raw, within=D.CUSTOMER))
        plan = rolled._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    assert sorted((str(r[D.DATE]), r.fe_1_sum_90d, r.fe_1_avg_90d) for r in rolled.collect()) == [
        ("2024-01-01", 1.0, 1.0), ("2024-03-31", 4.0, 2.0), ("2024-04-01", 7.0, 3.5)]


def test_repeated_timeline_dates_change_nothing(spark):
    loans, profile, clicks = _tables(spark)
    dates = loans.select(*D.KEY)
    keys = loans.where("installment_num = 0").select(*D.KEY).distinct()
    once, often = (point_in_time_features(keys, profile, clicks, timeline=t) for t in (dates.distinct(), dates.union(dates)))
    assert sorted(map(str, once.collect())) == sorted(map(str, often.collect()))
