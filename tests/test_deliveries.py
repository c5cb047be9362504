"""Deliveries in other shapes: CSV files, further columns, and keys read from key columns only."""

from __future__ import annotations

import datetime as dt
import glob
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.plans import gold, model_check
from creditpit.plans.labels import vintage_curve
from creditpit.plans.layers import run_feature_layers
from creditpit.sources import read_source, write_snapshots
from tests.conftest import data_dir


def _gold_rows(spark, root):
    return spark.read.parquet(f"{root}/gold/gold_feature_store.parquet")


def test_csv_sources_and_further_columns_reach_gold(spark):
    source, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="creditpit-csv-")
    for name in D.SOURCES:
        raw = read_source(spark, source, name)
        if name == D.LEDGER:
            raw = raw.withColumn("branch", F.concat(F.lit("b"), F.col("tenure")))
        if name == D.ATTRIBUTES:
            raw = raw.withColumn("region", F.lit("north")).withColumn("branch", F.lit("unused"))
        raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(f"{root}/csv/{name}.csv")
    run_feature_layers(spark, source, f"{root}/plain")
    status = run_feature_layers(spark, f"{root}/csv", f"{root}/from_csv")
    assert {s for _, _, s, _ in status} == {"written"}
    plain, landed = _gold_rows(spark, f"{root}/plain"), _gold_rows(spark, f"{root}/from_csv")
    assert set(landed.columns) - set(plain.columns) == {"branch", "region"}
    same = landed.select(*plain.columns)
    assert same.exceptAll(plain).isEmpty() and plain.exceptAll(same).isEmpty()
    assert {r[0] for r in landed.select("region").distinct().collect()} <= {"north", None}
    assert landed.where("branch = 'unused'").isEmpty()


@pytest.mark.parametrize("query", [gold.customer_date_spine, gold.customer_timeline, gold.out_of_time_split])
def test_key_queries_read_key_columns_only(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all({c.split(":")[0] for c in r.split(",")} <= set(D.LEDGER_KEY) for r in read)


def test_files_of_a_date_do_not_follow_the_number_of_tasks(spark):
    path = tempfile.mkdtemp(prefix="creditpit-dates-") + "/t"
    dates = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int"))
    write_snapshots(spark.range(0, 3000, 1, 30).withColumn(D.DATE, dates), path)
    assert len(glob.glob(f"{path}/{D.DATE}=*/*.parquet")) == 3
    assert spark.read.parquet(path).count() == 3000


def _assembled(spark, rows):
    # Invented feature rows made up for the test.
    return spark.createDataFrame(
        [("C", str(i), dt.date(*day), [float(x)], y) for i, (day, x, y) in enumerate(rows)],
        "Customer_ID string, loan_id string, snapshot_date date, features array<double>, label int")


def test_out_of_time_validation_learns_from_earlier_loans_only(spark):
    early = [((2024, 1, 1), x, int(x > 5)) for x in (1, 2, 3, 4, 6, 7, 8, 5.5, 4.5, 9)] + [((2025, 4, 30), 2, 1)]
    late = [((2025, 5, 1), 1, 1), ((2025, 6, 1), 9, 0)]

    def report(rows):
        return {r.dataset_split: r for r in model_check.validate_out_of_time(_assembled(spark, rows)).collect()}

    both, alone = report(early + late), report(early)
    # The order of a sum may change the last digit of a mean.
    assert both["Train"].mean_probability == pytest.approx(alone["Train"].mean_probability)
    assert both["Train"].auc == alone["Train"].auc > 0.5 and both["Train"].rows == alone["Train"].rows == 11
    assert (both["OOT"].rows, both["OOT"].positives, both["OOT"].auc, both["OOT"].verdict) == (2, 1, 0.0, "worse_than_random")
    assert alone["OOT"][1:] == (0, 0, None, None, None, None)
    assert report(late)["OOT"][1:] == (2, 1, 0.5, None, None, None)


def test_unlabelled_loans_are_those_without_a_label(spark):
    folder = data_dir("sf0.01")
    got = model_check.predict_unlabelled_loans(spark, folder).cache()
    ids = [D.CUSTOMER, D.LOAN]
    assert got.count() == got.select(*ids, D.DATE).distinct().count() > 0
    assert got.where("probability NOT BETWEEN 0 AND 1").isEmpty()
    assert got.select("probability").distinct().count() > 10
    labelled = model_check.training_table_query(spark, folder).select(*ids)
    assert got.join(labelled, ids, "left_semi").isEmpty()


def test_vintage_curve_counts_distinct_loans_and_keeps_cells_without_ids(spark):
    day = dt.date(2024, 1, 1)
    # Invented delinquency rows made up for the test.
    rows = [(day, 6, "A", 30), (day, 6, "A", 0), (day, 6, "B", None), (day, 6, None, 90), (day, 7, None, 90), (None, 6, "C", 90)]
    got = vintage_curve(spark.createDataFrame(rows, "loan_start_date date, mob int, loan_id string, dpd int")).collect()
    assert sorted(tuple(r) for r in got) == [(day, 6, 2, 1, 0.5), (day, 7, 0, 0, None)]
