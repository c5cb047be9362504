"""Wide tables are read in code that the JVM compiles, and long forms of them are worked out once."""

from __future__ import annotations

import re

import pytest

from creditpit import defaults as D
from creditpit.functions import clean_number, clean_numbers, to_double, to_doubles
from creditpit.operators.model import assemble_features
from creditpit.plans.gold import feature_store
from creditpit.plans.model_check import drift_report
from creditpit.plans.silver import silver_clickstream_table, silver_loans_table

# The JVM interprets methods of this size instead of compiling them.
TOO_LONG = 8000


@pytest.fixture
def fixed_plan(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", before)


def longest_method(df, capsys) -> int:
    df.explain("codegen")
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def table(spark, columns, kind="string"):
    return spark.createDataFrame([], ", ".join(f"`{c}` {kind}" for c in columns))


def stored(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def test_clickstream_and_ledger_are_read_in_compiled_code(fixed_plan, tmp_path, capsys):
    raw = stored(table(fixed_plan, [*D.KEY, *D.ACTIVITY_COLUMNS]), tmp_path / "clicks")
    assert longest_method(silver_clickstream_table(raw), capsys) < TOO_LONG
    raw = stored(table(fixed_plan, D.LEDGER_COLUMNS), tmp_path / "ledger")
    assert longest_method(silver_loans_table(raw), capsys) < TOO_LONG


def test_features_are_joined_in_compiled_code(fixed_plan, tmp_path, capsys):
    def silver(name, text, numbers):
        return stored(fixed_plan.createDataFrame([], ", ".join(
            ["Customer_ID string", "snapshot_date date", *[f"{c} string" for c in text], *[f"{c} double" for c in numbers]])), tmp_path / name)

    loans = silver("loans", ["loan_id", "loan_start_date"], D.LEDGER_NUMERIC)
    profile = silver("profile", ["Name", "SSN", "Occupation", *D.FINANCIAL_TEXT], ["Age", *D.FINANCIAL_NUMERIC])
    gold = feature_store(loans, profile, silver("clicks", [], D.ACTIVITY_COLUMNS))
    assert longest_method(gold, capsys) < TOO_LONG
    wide = stored(table(fixed_plan, [f"c{i}" for i in range(63)], "double"), tmp_path / "wide")
    assert longest_method(assemble_features(wide, wide.columns), capsys) < TOO_LONG


def test_columns_read_together_equal_columns_read_alone(spark):
    texts = ["12", "-3.5", "+7", "1e5", "23_", "__10000__", "NaN", "+NaN", "1NaN", "", "_", ".", "1.2.3", " 4", "4\n", "5d", "Infinity", "1,234.5", "\u0663", None]
    df = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    for one, many in ((clean_number, clean_numbers), (to_double, to_doubles)):
        alone = df.select("a", "b", one("a").cast("string").alias("x"), one("b").cast("string").alias("y"))
        both = df.select(df.a, df.b, *[c.cast("string") for c in many(["a", "b"])])
        assert sorted(map(str, map(tuple, alone.collect()))) == sorted(map(str, map(tuple, both.collect())))
    plain = spark.createDataFrame([(x,) for x in texts], "a string").where(to_double("a").isNotNull()).collect()
    assert [r.a for r in plain] == ["12", "-3.5", "+7", "NaN"]


def test_drift_report_reads_the_features_once(fixed_plan, capsys):
    gold = fixed_plan.createDataFrame([("Train", 1.0), ("Train", 3.0), ("OOT", 4.0)], "dataset_split string, x double")
    report = drift_report(gold)
    report.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
    assert {r.dataset_split: r.mean_shift for r in report.collect()} == {"Train": None, "OOT": pytest.approx(2 / 2 ** 0.5)}
