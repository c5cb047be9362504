"""Tables with versions, and the gold table after late deliveries against a full build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.plans.gold import feature_store, silver_tables
from creditpit.plans.incremental import GOLD, refresh_gold
from creditpit.sources import read_source
from creditpit.sources.versions import latest_version, manifest, read_version, write_version

from .conftest import data_dir


def test_a_stopped_job_leaves_the_table_readable(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_version(spark.range(5), path)
    with pytest.raises(Exception, match="stopped"):
        write_version(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("long")).alias("id")), path)
    assert latest_version(spark, path) == 1 and read_version(spark, path).count() == 5
    assert write_version(spark.range(7), path) == 2
    assert read_version(spark, path).count() == 7 and read_version(spark, path, 1).count() == 5


def test_only_named_dates_are_replaced(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "day date, x int"
    days = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    write_version(spark.createDataFrame([(d, 1) for d in days], schema), path, by="day")
    first = manifest(spark, path)["folders"]
    write_version(spark.createDataFrame([(days[1], 2), (days[1], 3)], schema), path, by="day", values=days[1:])
    assert {tuple(r) for r in read_version(spark, path).collect()} == {(days[0], 1), (days[1], 2), (days[1], 3)}
    assert manifest(spark, path)["folders"]["2024-01-01"] == first["2024-01-01"]
    assert {r.x for r in read_version(spark, path, values=days[:1]).collect()} == {1}
    write_version(spark.createDataFrame([], schema), path, by="day", values=days)
    assert read_version(spark, path).count() == 0


def test_late_delivery_equals_a_full_build(spark, tmp_path):
    """The second delivery brings the last two months, late activity of one customer and a restated loan."""
    folder, root = data_dir("sf0.001"), f"{tmp_path}/mart"
    raw = {n: read_source(spark, folder, n) for n in D.SOURCES}
    customer = raw[D.CLICKSTREAM].where("snapshot_date = '2025-03-01' AND Customer_ID <> 'C0000000001'").agg(F.min(D.CUSTOMER)).first()[0]
    late = (F.col(D.DATE) >= "2025-10-01") | ((F.col(D.CUSTOMER) == customer) & (F.col(D.DATE) >= "2025-03-01"))
    first = {n: df.where(~F.coalesce(late, F.lit(False))) for n, df in raw.items()}
    # The repair statistics are held still, so that late rows can't move them for everyone.
    first |= {n: raw[n] for n in (D.ATTRIBUTES, D.FINANCIALS)}
    written = refresh_gold(spark, first, root)
    before = manifest(spark, f"{root}/{GOLD}")["folders"]
    again = refresh_gold(spark, raw, root)
    after = manifest(spark, f"{root}/{GOLD}")["folders"]
    assert again and set(before) == set(written) and min(again) >= "2025-03-01"
    assert {d for d in after if after[d] != before.get(d)} == set(again)
    full, found = feature_store(*silver_tables(spark, folder)), read_version(spark, f"{root}/{GOLD}")
    assert found.columns == full.columns
    full.write.parquet(f"{tmp_path}/full")
    full = spark.read.parquet(f"{tmp_path}/full")
    digest = [F.xxhash64(*[F.round(c, 6) if t == "double" else F.col(c) for c, t in full.dtypes]).alias("h")]
    assert found.select(digest).exceptAll(full.select(digest)).isEmpty() and found.count() == full.count()
    assert refresh_gold(spark, raw, root) == []
