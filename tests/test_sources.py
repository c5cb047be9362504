"""Sources, sinks and small operators: round trips and partition pruning."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.operators.columns import columns_of_kind, filter_snapshot, project
from creditpit.operators.profiling import preview
from creditpit.operators.temporal import build_spine, build_timeline
from creditpit.sources import read_csv_raw, read_snapshot, read_source, stamp_ingestion, write_snapshots
from creditpit.sources.sinks import write_snapshots_csv

from .conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_raw_csv_round_trip_keeps_text_exactly(spark):
    raw = read_source(spark, data_dir("odd"), D.ATTRIBUTES)
    path = os.path.join(tempfile.mkdtemp(prefix="creditpit-csv-"), "attributes")
    (raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_csv_raw(spark, path)
    assert back.columns == raw.columns
    assert _rows(back) == _rows(raw)


def test_read_snapshot_prunes_to_the_named_dates(spark):
    path = tempfile.mkdtemp(prefix="creditpit-snap-")
    df = spark.createDataFrame([(dt.date(2024, m, 1), m) for m in range(1, 7)], "snapshot_date date, v int")
    write_snapshots(df, path)
    got = read_snapshot(spark, path, ["2024-02-01", dt.date(2024, 5, 1)])
    assert sorted(r.v for r in got.collect()) == [2, 5]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2024-02-01" in plan


def test_csv_snapshots_replace_only_named_dates(spark):
    path = tempfile.mkdtemp(prefix="creditpit-csvsnap-")
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "a"), (dt.date(2024, 2, 1), "b ")], "snapshot_date date, v string")
    write_snapshots_csv(df, path)
    write_snapshots_csv(spark.createDataFrame([(dt.date(2024, 1, 1), "c")], "snapshot_date date, v string"), path,
                        dates=["2024-01-01"])
    got = read_snapshot(spark, path, ["2024-01-01", "2024-02-01"], fmt="csv")
    assert sorted((r.snapshot_date.isoformat(), r.v) for r in got.collect()) == [("2024-01-01", "c"), ("2024-02-01", "b ")]


def test_filter_snapshot_uses_date_literals(spark):
    df = spark.createDataFrame([(dt.date(2024, 7, 1),), (dt.date(2024, 8, 1),)], "snapshot_date date")
    assert filter_snapshot(df, ["2024-07-01"]).count() == 1


def test_stamp_ingestion_is_one_value_per_load(spark):
    df = spark.range(100)
    fixed = stamp_ingestion(df, at="2025-01-02 03:04:05")
    assert fixed.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1
    assert stamp_ingestion(df).select(F.countDistinct("ingestion_timestamp")).first()[0] == 1


def test_timeline_and_spine_are_distinct(spark):
    a = spark.createDataFrame([("C", dt.date(2024, 1, 1)), ("C", dt.date(2024, 1, 1)), ("D", dt.date(2024, 2, 1))],
                              "Customer_ID string, snapshot_date date")
    b = spark.createDataFrame([("C", dt.date(2024, 1, 1)), ("C", dt.date(2024, 3, 1))], "Customer_ID string, snapshot_date date")
    assert build_spine(a).count() == 2
    assert build_timeline([a, b]).count() == 3


def test_columns_of_kind_project_and_preview(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "i int, d double, s string")
    assert columns_of_kind(df, "numeric") == ["i", "d"]
    assert columns_of_kind(df, "string") == ["s"]
    assert project(df, keep=["s", "i"]).columns == ["s", "i"]
    assert project(df, drop=["d"]).columns == ["i", "s"]
    big = spark.range(50)
    assert [r.id for r in preview(big, 3, order_by=["id"]).collect()] == [0, 1, 2]
