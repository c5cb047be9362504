"""Each query against the DuckDB SQL that states its result, on small and odd tables."""

from __future__ import annotations

import pytest

from creditpit.plans import checks, gold, labels, layers, model_check, reports, silver
from creditpit.plans.sql import oracle_queries

from .compare import diff, duck
from .conftest import data_dir

QUERIES = {
    "clean_age": silver.clean_age,
    "clean_ssn": silver.clean_ssn,
    "scrub_financials": silver.scrub_financials,
    "typed_clickstream_rows": silver.typed_clickstream_rows,
    "validity_flags": silver.validity_flags,
    "median_impute_age": silver.median_impute_age,
    "median_impute_num_of_loan": silver.median_impute_num_of_loan,
    "income_repair_and_cap": silver.income_repair_and_cap,
    "anomaly_report": silver.anomaly_report_query,
    "silver_clickstream": silver.silver_clickstream,
    "silver_customer_profile": silver.silver_customer_profile,
    "silver_loan_ledger": silver.silver_loan_ledger,
    "enforce_ledger_types": labels.enforce_ledger_types,
    "snapshot_slice": labels.snapshot_slice,
    "bronze_ledger_snapshots": labels.bronze_ledger_snapshots,
    "silver_loan_delinquency": labels.silver_loan_delinquency,
    "loans_at_mob": labels.loans_at_mob,
    "gold_label_store": labels.gold_label_store,
    "label_store_backfill": labels.label_store_backfill,
    "label_date_rerun": labels.label_date_rerun,
    "portfolio_arrears_summary": labels.portfolio_arrears_summary,
    "vintage_default_curve": labels.vintage_default_curve,
    "arrears_roll_rates": labels.arrears_roll_rates,
    "link_customer_ids": checks.link_customer_ids,
    "null_key_quarantine": checks.null_key_quarantine,
    "unparseable_value_report": checks.unparseable_value_report,
    "duplicate_key_report": checks.duplicate_key_report,
    "dq_scorecard": checks.dq_scorecard,
    "source_schema_check": checks.source_schema_check,
    "row_counts": reports.row_counts,
    "null_counts": reports.null_counts,
    "string_cardinality": reports.string_cardinality,
    "category_counts": reports.category_counts,
    "exact_quantiles": reports.exact_quantiles_query,
    "numeric_summary": reports.numeric_summary,
    "box_plot_stats": reports.box_plot_stats,
    "profile_side_coverage": reports.profile_side_coverage,
    "customer_date_spine": gold.customer_date_spine,
    "customer_timeline": gold.customer_timeline,
    "out_of_time_split": gold.out_of_time_split,
    "asof_profile_join": gold.asof_profile_join,
    "forward_fill_profile": gold.forward_fill_profile,
    "click_rolling_90d": gold.click_rolling_90d,
    "asof_rolling_features": gold.asof_rolling_features,
    "debt_to_income_asof": gold.debt_to_income_asof,
    "debt_to_income_trend": gold.debt_to_income_trend,
    "gold_feature_store": gold.gold_feature_store,
    "training_table": model_check.training_table_query,
    "label_balance_by_split": model_check.label_balance_by_split,
    "roc_auc_of_score": model_check.roc_auc_of_score,
    "auc_verdict": model_check.auc_verdict_query,
    "split_drift_report": model_check.split_drift_report,
    "feature_run_status": layers.feature_run_status,
    "profile_silver_tables": reports.profile_silver_tables,
}

SQL = oracle_queries()


def test_every_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = QUERIES[name](spark, path)
    con = duck(path)
    expected = con.execute(SQL[name])
    names = [d[0] for d in expected.description]
    assert df.columns == names, (df.columns, names)
    problems = diff([tuple(r) for r in df.collect()], expected.fetchall())
    assert not problems, "\n".join(problems)
