"""Jobs: delinquency cases, date-partitioned reruns, feature-store properties and plans."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.plans import gold, labels
from creditpit.plans.gold import feature_store
from creditpit.plans.labels import label_store, loan_delinquency, read_label_store, run_label_dates
from creditpit.plans.silver import silver_clickstream_table, silver_loans_table, silver_profile_table
from creditpit.sources.sinks import write_snapshots
from creditpit.sources.tables import read_source

from .conftest import data_dir

LEDGER_SCHEMA = ", ".join(f"{c} string" for c in D.LEDGER_COLUMNS)


def _ledger_row(date, due, overdue, loan="L1", inst="6"):
    # An invented raw ledger row, all fields as text, made up for the test.
    return (loan, "C1", "2024-01-01", "10", inst, "10000", due, "0", overdue, "5000", date)


def test_delinquency_cases(spark):
    cases = [
        ("2024-07-01", "1000", "0", 0, None, 0, 0),
        ("2024-07-01", "1000", "1000", 1, "2024-06-01", 30, 1),
        ("2024-03-01", "1000", "1000", 1, "2024-02-01", 29, 0),
        ("2024-07-01", "1000", "1500", 2, "2024-05-01", 61, 1),
        ("2024-03-31", "1000", "1000", 1, "2024-02-29", 31, 1),
        ("2024-07-01", "0", "500", 0, None, None, 0),
        ("2024-07-01", "1000", None, 0, None, 0, 0),
        ("2024-07-01", "1000", "-1000", -1, None, 0, 0),
        ("2024-07-01", "0.7", "2.1", 3, "2024-04-01", 91, 1),
    ]
    raw = spark.createDataFrame([_ledger_row(c[0], c[1], c[2], loan=f"L{i}") for i, c in enumerate(cases)],
                                LEDGER_SCHEMA)
    rows = {r.loan_id: r for r in loan_delinquency(raw).collect()}
    labs = {r.loan_id: r.label for r in label_store(loan_delinquency(raw)).collect()}
    for i, (_, _, _, missed, first, dpd, label) in enumerate(cases):
        r = rows[f"L{i}"]
        assert r.installments_missed == missed, i
        assert (r.first_missed_date.isoformat() if r.first_missed_date else None) == first, i
        assert r.dpd == dpd, i
        assert labs[f"L{i}"] == label, i


def test_mob_zero_fill(spark):
    raw = spark.createDataFrame([_ledger_row("2024-07-01", "100", "0", inst="6_")], LEDGER_SCHEMA)
    r = loan_delinquency(raw).first()
    assert r.mob == 0 and r.installment_num == 0


def test_snapshot_rerun_replaces_only_its_date(spark):
    root = tempfile.mkdtemp(prefix="creditpit-rerun-")
    raw = spark.createDataFrame(
        [_ledger_row("2024-07-01", "100", "0", loan="A"), _ledger_row("2024-08-01", "100", "100", loan="B")],
        LEDGER_SCHEMA)
    paths = run_label_dates(spark, raw, root)
    before = sorted(tuple(r) for r in read_label_store(spark, paths["gold"]).where("snapshot_date = '2024-08-01'").collect())
    files_before = sorted(os.listdir(os.path.join(paths["gold"], "snapshot_date=2024-08-01")))
    # The July row changes; the rerun of July must not touch August.
    fixed = spark.createDataFrame([_ledger_row("2024-07-01", "100", "300", loan="A")], LEDGER_SCHEMA)
    run_label_dates(spark, fixed, root, ["2024-07-01"])
    run_label_dates(spark, fixed, root, ["2024-07-01"])
    store = read_label_store(spark, paths["gold"])
    assert [tuple(r) for r in store.where("snapshot_date = '2024-07-01'").collect()] == [
        ("A", "C1", 1, "30dpd_6mob", dt.date(2024, 7, 1))]
    assert sorted(tuple(r) for r in store.where("snapshot_date = '2024-08-01'").collect()) == before
    assert sorted(os.listdir(os.path.join(paths["gold"], "snapshot_date=2024-08-01"))) == files_before
    # A date that now has no rows is emptied.
    run_label_dates(spark, fixed.limit(0), root, ["2024-07-01"])
    assert read_label_store(spark, paths["gold"]).where("snapshot_date = '2024-07-01'").count() == 0


def test_write_snapshots_round_trip(spark):
    root = tempfile.mkdtemp(prefix="creditpit-snap-")
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 2, 1), 2)], "snapshot_date date, v int")
    write_snapshots(df, root)
    back = spark.read.parquet(root).select("snapshot_date", "v")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def _gold(spark, folder):
    loans = silver_loans_table(read_source(spark, folder, D.LEDGER))
    profile = silver_profile_table(read_source(spark, folder, D.ATTRIBUTES), read_source(spark, folder, D.FINANCIALS))
    clicks = silver_clickstream_table(read_source(spark, folder, D.CLICKSTREAM))
    return loans, feature_store(loans, profile, clicks)


def test_gold_has_exactly_the_silver_ledger_rows(spark):
    loans, g = _gold(spark, data_dir("odd"))
    key = list(D.LEDGER_KEY)
    assert g.count() == loans.count()
    assert g.select(*key).exceptAll(loans.select(*key)).count() == 0


def test_gold_survives_repartitioning(spark):
    folder = data_dir("sf0.001")
    _, g = _gold(spark, folder)
    a = sorted(tuple(r) for r in g.collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        _, g2 = _gold(spark, folder)
        b = sorted(tuple(r) for r in g2.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_later_rows_never_change_earlier_rolling_features(spark):
    folder = data_dir("sf0.001")
    loans, g = _gold(spark, folder)
    cut = dt.date(2024, 7, 1)
    raw = {n: read_source(spark, folder, n) for n in D.SOURCES}
    clicks_cut = silver_clickstream_table(raw[D.CLICKSTREAM]).where(F.col(D.DATE) <= F.lit(cut))
    profile = silver_profile_table(raw[D.ATTRIBUTES], raw[D.FINANCIALS])
    g_cut = feature_store(loans.where(F.col(D.DATE) <= F.lit(cut)), profile.where(F.col(D.DATE) <= F.lit(cut)),
                          clicks_cut)
    cols = list(D.LEDGER_KEY) + [c for c in g.columns if c.endswith("_90d")] + ["Age", "Debt_to_Income"]
    early = g.where(F.col(D.DATE) <= F.lit(cut)).select(*cols)
    assert early.exceptAll(g_cut.select(*cols)).count() == 0


def test_gold_plan_has_no_python_and_partitioned_windows(spark):
    _, g = _gold(spark, data_dir("sf0.001"))
    plan = g._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = [ln.lstrip(" :+-") for ln in plan.split("\n")]
    # A single-partition exchange may only gather a global aggregate of a few rows
    # (the repair statistics); no window or join runs in one task.
    for i, ln in enumerate(lines):
        if ln.startswith("Exchange SinglePartition"):
            assert "Aggregate" in lines[i + 1], lines[i + 1]


def test_label_queries_agree(spark):
    folder = data_dir("sf0.001")
    a = sorted(tuple(r) for r in labels.gold_label_store(spark, folder).collect())
    b = sorted(tuple(r) for r in labels.label_store_backfill(spark, folder).collect())
    assert a == b


def test_timeline_covers_spine(spark):
    folder = data_dir("odd")
    t = gold.customer_timeline(spark, folder)
    s = gold.customer_date_spine(spark, folder)
    assert s.exceptAll(t.where("in_ledger").select(*D.KEY)).count() == 0


def test_feature_run_skips_a_missing_source(spark):
    from creditpit.plans.layers import run_feature_layers

    src = tempfile.mkdtemp(prefix="creditpit-src-")
    for name in (D.LEDGER, D.ATTRIBUTES, D.FINANCIALS):
        read_source(spark, data_dir("sf0.001"), name).write.parquet(os.path.join(src, f"{name}.parquet"))
    status = {(layer, t): (s, r) for layer, t, s, r in run_feature_layers(spark, src, tempfile.mkdtemp())}
    assert status[("bronze", D.CLICKSTREAM)] == ("skipped", None)
    assert status[("silver", "clickstream")] == ("skipped", None)
    assert status[("gold", "features")] == ("skipped", None)
    assert status[("bronze", D.LEDGER)] == ("written", read_source(spark, src, D.LEDGER).count())
    assert status[("silver", "loans")][0] == "written"


def test_feature_run_counts_match_the_tables(spark):
    from creditpit.plans.layers import run_feature_layers

    folder = data_dir("sf0.001")
    status = {(layer, t): r for layer, t, s, r in run_feature_layers(spark, folder, tempfile.mkdtemp())}
    loans, g = _gold(spark, folder)
    assert status[("silver", "loans")] == loans.count()
    assert status[("gold", "features")] == g.count()


def test_hot_customer_date_is_split_and_kept_whole(spark):
    loans = silver_loans_table(read_source(spark, data_dir("sf0.001"), D.LEDGER))
    profile = silver_profile_table(read_source(spark, data_dir("sf0.001"), D.ATTRIBUTES),
                                   read_source(spark, data_dir("sf0.001"), D.FINANCIALS))
    clicks = silver_clickstream_table(read_source(spark, data_dir("sf0.001"), D.CLICKSTREAM))
    n = loans.count()
    # Invented loans of one made-up customer on one date, three times the rest of the ledger.
    hot = spark.range(n * 3).select(
        F.concat(F.lit("LH"), F.col("id").cast("string")).alias("loan_id"), F.lit("CHOT").alias("Customer_ID"),
        F.lit(dt.date(2024, 1, 1)).alias("loan_start_date"), *[F.lit(1.0).alias(c) for c in D.LEDGER_NUMERIC],
        F.lit(dt.date(2024, 7, 1)).alias("snapshot_date"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        g = feature_store(loans.unionByName(hot), profile, clicks)
        rows = g.collect()
        plan = g._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == n * 4
    assert sum(1 for r in rows if r.Customer_ID == "CHOT") == n * 3
    assert "SortMergeJoin(skew=true)" in plan
