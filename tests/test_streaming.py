"""Streaming jobs fed file by file with a restart between batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from creditpit import defaults as D
from creditpit.streaming import jobs
from creditpit.streaming.batches import compact, newest_rows, smallest_rows, write_batch

LEDGER_SCHEMA = ", ".join(f"{c} string" for c in D.LEDGER_COLUMNS)


def _row(loan, date, overdue="0", balance="900", inst="6"):
    # An invented raw ledger row, all fields as text, made up for the test.
    return (loan, "C1", "2024-01-01", "10", inst, "1000", "100", "100", overdue, balance, date)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ledger_stream_upserts_restatements_and_late_rows(spark):
    root = tempfile.mkdtemp(prefix="creditpit-stream-")
    schema = spark.createDataFrame([], LEDGER_SCHEMA).schema
    batches = [
        [_row("A", "2024-07-01", balance="900"), _row("B", "2024-08-01")],
        # A restatement of A with a smaller balance, a late row for an old date, a repeat of B.
        [_row("A", "2024-07-01", balance="850"), _row("C", "2024-02-01"), _row("B", "2024-08-01")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        _run(jobs.silver_ledger_stream(jobs.raw_stream(spark, f"{root}/landing", schema),
                                       f"{root}/silver", f"{root}/checkpoint"))
    got = {(r.loan_id, r.snapshot_date.isoformat()): r.balance for r in jobs.streamed_ledger(spark, f"{root}/silver").collect()}
    assert got == {("A", "2024-07-01"): 850.0, ("B", "2024-08-01"): 900.0, ("C", "2024-02-01"): 900.0}


def test_a_batch_stopped_halfway_loses_no_stored_row(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="creditpit-stream-")
    schema = spark.createDataFrame([], LEDGER_SCHEMA).schema

    def deliver(*rows):
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(f"{root}/landing")

    def start(silver="silver"):
        return jobs.silver_ledger_stream(jobs.raw_stream(spark, f"{root}/landing", schema), f"{root}/{silver}", f"{root}/ck")

    def stored(silver="silver"):
        return sorted((r.loan_id, r.balance) for r in jobs.streamed_ledger(spark, f"{root}/{silver}").collect())

    deliver(_row("A", "2024-07-01"), _row("B", "2024-07-01"))
    _run(start())
    deliver(_row("B", "2024-07-01", balance="700"), _row("C", "2024-07-01"))

    def stop_halfway(rows, path, batch_id):
        write_batch(rows.limit(1), path, batch_id)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(jobs, "write_batch", stop_halfway)
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    assert {loan for loan, _ in stored()} >= {"A", "B"}
    _run(start())
    assert stored() == [("A", 900.0), ("B", 700.0), ("C", 900.0)]

    # The stream goes on in a compacted table.
    compact(jobs.streamed_ledger(spark, f"{root}/silver"), f"{root}/compacted")
    deliver(_row("D", "2023-01-01"))
    _run(start("compacted"))
    assert stored("compacted") == [("A", 900.0), ("B", 700.0), ("C", 900.0), ("D", 900.0)]


def test_label_stream_resumes_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="creditpit-stream-")
    schema = spark.createDataFrame([], LEDGER_SCHEMA).schema
    spark.createDataFrame([_row("A", "2024-07-01", overdue="100"), _row("B", "2024-07-01", inst="5")],
                          LEDGER_SCHEMA).write.mode("append").parquet(f"{root}/landing")
    for _ in range(2):  # the second start finds no new files
        _run(jobs.label_stream(jobs.raw_stream(spark, f"{root}/landing", schema), f"{root}/labels", f"{root}/ck"))
    got = [(r.loan_id, r.label) for r in spark.read.parquet(f"{root}/labels").collect()]
    assert got == [("A", 1)]


def test_quality_counts_accumulate_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="creditpit-stream-")
    # Invented profile rows made up for the test.
    attrs = "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date string"
    fins = ", ".join(["Customer_ID string"] + [f"{c} string" for c in D.FINANCIAL_NUMERIC + D.FINANCIAL_TEXT]
                     + ["snapshot_date string"])
    nfin = len(D.FINANCIAL_NUMERIC) + len(D.FINANCIAL_TEXT)
    a_schema = spark.createDataFrame([], attrs).schema
    f_schema = spark.createDataFrame([], fins).schema
    for ages in (["30", "999"], ["17_", "40"]):
        spark.createDataFrame([("C1", "N", a, "1", "x", "2024-01-01") for a in ages], attrs).write.mode(
            "append").parquet(f"{root}/a")
        spark.createDataFrame([("C1",) + ("5",) * nfin + ("2024-01-01",)], fins).write.mode("append").parquet(f"{root}/f")
        _run(jobs.quality_count_stream(jobs.raw_stream(spark, f"{root}/a", a_schema),
                                       jobs.raw_stream(spark, f"{root}/f", f_schema), f"{root}/report", f"{root}/ck"))
    got = {r.rule: (r.bad_rows, r.total_rows, r.severity) for r in spark.read.parquet(f"{root}/report").collect()}
    assert got["age_out_of_range"] == (2, 4, "CRITICAL")
    assert got["num_of_loan_out_of_range"] == (0, 2, "OK")


def test_quality_counts_list_the_rules_of_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="creditpit-stream-")
    attrs = "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date string"
    fins = ", ".join(f"{c} string" for c in ("Customer_ID", *D.FINANCIAL_NUMERIC, *D.FINANCIAL_TEXT, "snapshot_date"))
    nfin = len(D.FINANCIAL_NUMERIC) + len(D.FINANCIAL_TEXT)
    streams = []
    # Invented profile rows made up for the test.
    for name, schema, rows in (("a", attrs, []), ("f", fins, [("C1",) + ("5",) * nfin + ("2024-01-01",)])):
        df = spark.createDataFrame(rows, schema)
        df.write.parquet(f"{root}/{name}")
        streams.append(jobs.raw_stream(spark, f"{root}/{name}", df.schema))
    _run(jobs.quality_count_stream(*streams, f"{root}/report", f"{root}/ck"))
    got = {r.rule: (r.bad_rows, r.total_rows, r.severity) for r in spark.read.parquet(f"{root}/report").collect()}
    assert got["age_out_of_range"] == (0, 0, "OK") and len(got) == 3


def test_quality_counts_are_stored_when_the_batch_is_too_large_to_broadcast(spark):
    root = tempfile.mkdtemp(prefix="creditpit-stream-")
    attrs = "Customer_ID string, Name string, Age string, SSN string, Occupation string, snapshot_date string"
    fins = ", ".join(f"{c} string" for c in ("Customer_ID", *D.FINANCIAL_NUMERIC, *D.FINANCIAL_TEXT, "snapshot_date"))
    nfin = len(D.FINANCIAL_NUMERIC) + len(D.FINANCIAL_TEXT)
    streams = []
    # Invented profile rows made up for the test.
    for name, schema, row in (("a", attrs, ("C1", "N", "17", "1", "x", "2024-01-01")),
                              ("f", fins, ("C1",) + ("5",) * nfin + ("2024-01-01",))):
        df = spark.createDataFrame([row], schema)
        df.write.parquet(f"{root}/{name}")
        streams.append(jobs.raw_stream(spark, f"{root}/{name}", df.schema))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        _run(jobs.quality_count_stream(*streams, f"{root}/report", f"{root}/ck"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    got = {r.rule: (r.bad_rows, r.total_rows) for r in spark.read.parquet(f"{root}/report").collect()}
    assert got == {"age_out_of_range": (1, 1), "num_of_loan_out_of_range": (0, 1), "income_missing_or_negative": (0, 1)}


def test_batches_are_merged_and_grouped_by_customer_in_one_shuffle(spark):
    root = tempfile.mkdtemp(prefix="creditpit-batches-")
    for batch, value in enumerate((1, 2)):
        write_batch(spark.createDataFrame([("C1", "a", value), ("C1", f"only{batch}", value)], "Customer_ID string, day string, v int"), root, batch)
    keys = [D.CUSTOMER, "day"]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for merged, kept in ((newest_rows(spark, root, keys, within=D.CUSTOMER), 2), (smallest_rows(spark, root, keys, ["v"], within=D.CUSTOMER), 1)):
            total = merged.groupBy(D.CUSTOMER).sum("v")
            assert total._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
            assert sorted((r.day, r.v) for r in merged.collect()) == [("a", kept), ("only0", 1), ("only1", 2)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
