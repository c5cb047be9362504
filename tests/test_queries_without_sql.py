"""Queries whose result SQL cannot state exactly: brute force, round trips and held-out checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.operators.model import feature_columns, roc_auc
from creditpit.plans import labels, layers, model_check, reports
from creditpit.sources.tables import read_source

from .conftest import data_dir


def test_approx_quantiles_rank_within_one_percent(spark):
    folder = data_dir("odd")
    exact_inputs = reports._quantile_inputs(spark, folder)
    values = {"Age": [r[0] for r in exact_inputs[0].collect() if r[0] is not None]}
    fin = exact_inputs[1].collect()
    values["Num_of_Loan"] = [r.Num_of_Loan for r in fin if r.Num_of_Loan is not None]
    values["Annual_Income"] = [r.Annual_Income for r in fin if r.Annual_Income is not None]
    for r in reports.approx_quantiles_query(spark, folder).collect():
        xs = sorted(values[r.column_name])
        assert r.n == len(xs)
        # Some rank holding the value lies within 1% of n from p n.
        lo = xs.index(r.value) + 1
        hi = len(xs) - xs[::-1].index(r.value)
        target = r.probability * len(xs)
        assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_approx_cardinality_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {(r.table_name, r.column_name): r.distinct_values for r in reports.string_cardinality(spark, folder).collect()}
    for r in reports.approx_cardinality(spark, folder).collect():
        want = exact[(r.table_name, r.column_name)]
        assert abs(r.distinct_estimate - want) <= 0.05 * want


def test_bronze_landing_round_trips_every_row(spark):
    folder = data_dir("odd")
    landed = layers.land_bronze_sources(spark, folder)
    for name in D.SOURCES:
        raw = read_source(spark, folder, name)
        others = [c for c in raw.columns if c not in D.KEY]
        back = landed.where(F.col("source") == name).select(
            *[F.col("fields").getItem(c).alias(c) if c not in D.KEY else F.col(c) for c in raw.columns])
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0, name
        assert others
    assert landed.select(F.countDistinct("source", "ingestion_timestamp")).first()[0] == len(D.SOURCES)


def test_inferred_scan_keeps_rows_and_infers_text_for_dirty_numbers(spark):
    folder = data_dir("sf0.001")
    df = labels.inferred_schema_scan(spark, folder)
    assert df.count() == read_source(spark, folder, D.LEDGER).count()
    types = dict(df.dtypes)
    # Trailing underscores keep these columns text, as an inferring reader sees them.
    assert types["tenure"] == "string" and types["loan_id"] == "string"


@pytest.fixture(scope="module")
def model_inputs(spark):
    folder = data_dir("sf0.01")
    training = model_check._training(spark, folder)
    return folder, training


def test_feature_columns_follow_the_rules(spark, model_inputs):
    _, training = model_inputs
    cols = feature_columns(training)
    banned = {c.lower() for c in D.MODEL_EXCLUDE}
    types = dict(training.dtypes)
    assert cols and all(types[c] in ("double", "int") and c.lower() not in banned for c in cols)
    assert [c for c in training.columns if c in cols] == cols


def test_assembled_rows_are_exactly_the_complete_ones(spark, model_inputs):
    _, training = model_inputs
    cols = feature_columns(training)
    got = model_check.assembled(training)
    complete = training
    for c in cols:
        complete = complete.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    assert got.count() == complete.count()
    first = got.first()
    assert len(first.features) == len(cols)


def test_customer_split_is_by_customer_and_near_twenty_percent(spark, model_inputs):
    _, training = model_inputs
    sides = model_check.split_sides(model_check.assembled(training))
    per = sides.groupBy(D.CUSTOMER).agg(F.countDistinct("side").alias("k"), F.max("side").alias("side"))
    assert per.where("k > 1").count() == 0
    customers = per.count()
    test = per.where("side = 'test'").count()
    if customers >= 1000:
        assert 0.17 <= test / customers <= 0.23
    again = model_check.split_sides(model_check.assembled(training).repartition(3))
    assert sides.select(D.CUSTOMER, "side").distinct().exceptAll(again.select(D.CUSTOMER, "side").distinct()).count() == 0


def test_scores_are_probabilities_and_sizes_add_up(spark, model_inputs):
    folder, training = model_inputs
    rows = model_check.split_sides(model_check.assembled(training))
    model = model_check.fitted(rows)
    scored = model_check.scored_test(rows, model).collect()
    assert scored and all(0.0 <= r.probability <= 1.0 for r in scored)
    assert all(r.prediction == int(r.probability > 0.5) for r in scored)
    check = model_check.model_sanity_check(spark, folder).first()
    assert check.train_rows + check.test_rows == rows.count()
    assert check.verdict in ("normal", "possible_leakage", "worse_than_random")


def test_model_beats_chance_on_held_out_customers(spark):
    # At sf0.1 the held-out side has enough defaults for a stable AUC.
    check = model_check.model_sanity_check(spark, data_dir("sf0.1")).first()
    assert 0.55 < check.auc < 0.99 and check.verdict == "normal"


def test_leakage_screen_matches_single_column_auc(spark, model_inputs):
    folder, training = model_inputs
    screen = {r.column_name: r for r in model_check.single_feature_leakage_screen(spark, folder).collect()}
    for c in ["Debt_to_Income", "Num_of_Delayed_Payment", "fe_1_sum_90d"]:
        one = roc_auc(training, c).first()
        assert math.isclose(screen[c].auc, one.auc, rel_tol=1e-12)
        assert screen[c].separation == max(one.auc, 1 - one.auc)
