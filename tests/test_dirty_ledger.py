"""The label jobs on odd ledger rows: every row survives as text, and no value stops a run."""

from __future__ import annotations

import datetime as dt

from creditpit import defaults as D
from creditpit.plans import labels

# Made-up values that break naive storage or arithmetic.
ODD_TEXTS = ["line\nbreak", "carriage\rreturn", 'a "quote"', "back\\slash", "", " padded ", "comma,", None]


def _ledger(spark, rows):
    base = {"loan_id": "L", "Customer_ID": "C", "loan_start_date": "2023-01-01", "tenure": "10", "installment_num": "6",
            "loan_amt": "100", "due_amt": "10", "paid_amt": "0", "overdue_amt": "0", "balance": "50", "snapshot_date": "2024-07-01"}
    return spark.createDataFrame([tuple({**base, **r}[c] for c in D.LEDGER_COLUMNS) for r in rows],
                                 ", ".join(f"{c} string" for c in D.LEDGER_COLUMNS))


def _stored(spark, tmp_path, raw):
    folder = f"{tmp_path}/ledger"
    raw.write.parquet(f"{folder}/{D.LEDGER}.parquet")
    return folder


def test_bronze_keeps_every_field_as_it_is(spark, tmp_path):
    raw = _ledger(spark, [{"loan_id": t, "Customer_ID": f"C{i}"} for i, t in enumerate(ODD_TEXTS)])
    folder = _stored(spark, tmp_path, raw)
    got = labels.bronze_ledger_snapshots(spark, folder).select(*D.LEDGER_COLUMNS).collect()
    assert sorted(map(str, got)) == sorted(map(str, raw.collect()))
    backfill = labels.label_store_backfill(spark, folder).collect()
    assert len(backfill) == len(ODD_TEXTS)
    assert sorted(map(str, backfill)) == sorted(map(str, labels.gold_label_store(spark, folder).collect()))


def test_no_loan_old_enough_gives_no_labels(spark, tmp_path):
    folder = _stored(spark, tmp_path, _ledger(spark, [{"installment_num": "2"}]))
    for job in (labels.gold_label_store, labels.label_store_backfill, labels.label_date_rerun):
        assert job(spark, folder).collect() == []


def test_extreme_arrears(spark, tmp_path):
    cases = [  # overdue, due, instalments missed, first missed date
        ("0.0000003", "0.0000001", 3, dt.date(2024, 4, 1)),
        ("20", "10.00", 2, dt.date(2024, 5, 1)),
        ("20.01", "10", 3, dt.date(2024, 4, 1)),
        ("30000", "1", 30000, dt.date(1, 1, 1)),
        ("1000000", "0.01", 100_000_000, dt.date(1, 1, 1)),
        ("99999999999", "0.01", 2**31 - 1, dt.date(1, 1, 1)),
        ("5", "0", 0, None),
        ("5_", "1", 0, None),
    ]
    raw = _ledger(spark, [{"loan_id": str(i), "overdue_amt": o, "due_amt": d} for i, (o, d, _, _) in enumerate(cases)])
    rows = {int(r["loan_id"]): r for r in labels.silver_loan_delinquency(spark, _stored(spark, tmp_path, raw)).collect()}
    assert {i: (r["installments_missed"], r["first_missed_date"]) for i, r in rows.items()} == {
        i: (n, day) for i, (_, _, n, day) in enumerate(cases)}


def test_other_columns_pass_through_typing(spark, tmp_path):
    raw = _ledger(spark, [{}]).selectExpr("'x' AS channel", "*")
    assert labels.enforce_ledger_types(spark, _stored(spark, tmp_path, raw)).first()["channel"] == "x"
