"""Operators on hand-worked cases and against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from creditpit.operators.dedupe import dedupe
from creditpit.operators.model import auc_verdict, roc_auc
from creditpit.operators.quality import Rule, anomaly_report, impute_median, is_invalid, winsorize
from creditpit.operators.quantiles import exact_quantiles, interpolated_quantiles
from creditpit.operators.temporal import asof_join, asof_rolling_join, forward_fill, rolling_aggregates


def d(s):
    return dt.date.fromisoformat(s)


def nearest_rank(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    k = max(1, -(-int(round(p * 10**6)) * len(xs) // 10**6))
    return xs[k - 1]


def test_median_impute_ages(spark):
    df = spark.createDataFrame([(x,) for x in (-500, 20, 30, 40, 999, None)], "Age int")
    got = [r.Age for r in impute_median(df, {"Age": (18, 100)}).collect()]
    assert got == [30.0, 20.0, 30.0, 40.0, 30.0, 30.0]


def test_median_of_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "Age int")
    assert [r.Age for r in impute_median(df, {"Age": (18, 100)}).collect()] == [None, None]


def test_income_cap_is_a_real_p99(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 10001)], "x double")
    capped = winsorize(df, "x", 0.99)
    assert capped.agg(F.max("x")).first()[0] == 9900.0
    assert capped.where("x = 9900").count() == 101  # 9900 itself plus the 100 capped rows


@pytest.mark.parametrize("accuracy", [100, 1000])
def test_bracketed_quantiles_match_brute_force(spark, accuracy):
    rng = random.Random(7)
    # A third of the values share one number, the rest spread widely, some repeat.
    values = [42.0] * 4000 + [float(rng.randint(-10**6, 10**6)) for _ in range(7000)] + [None] * 50
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.probability: (r.n, r.value) for r in exact_quantiles(df, ["x"], probs, accuracy).collect()}
    for p in probs:
        assert got[p] == (11000, nearest_rank(values, p)), p


def test_interpolated_quartiles(spark):
    values = [1.0, 2.0, 3.0, 4.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r.probability: r.value for r in interpolated_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 2.0, 0.5: 3.0, 0.75: 4.0}


def test_anomaly_severity_bounds(spark):
    rows = []
    for bad in (0, 5, 6, 20, 21):
        df = spark.createDataFrame([(i < bad,) for i in range(100)], "b boolean")
        rows.append((df, [Rule(f"r{bad}", "t", F.col("b"))]))
    got = {r.rule: r.severity for r in anomaly_report(rows).collect()}
    assert got == {"r0": "OK", "r5": "INFO", "r6": "WARNING", "r20": "WARNING", "r21": "CRITICAL"}


def test_age_anomaly_rate(spark):
    df = spark.createDataFrame([(x,) for x in (-500, 20, 30, 40, 999, None)], "Age int")
    r = anomaly_report([(df, [Rule("age", "a", is_invalid("Age", 18, 100))])]).first()
    assert (r.bad_rows, r.total_rows, r.bad_rate, r.severity) == (3, 6, 0.5, "CRITICAL")


def test_auc_verdict_bounds(spark):
    df = spark.createDataFrame([(0.5,), (0.99,), (0.991,), (0.49,), (None,)], "auc double")
    assert [r[0] for r in df.select(auc_verdict("auc")).collect()] == [
        "normal", "normal", "possible_leakage", "worse_than_random", None]


def test_auc_matches_rank_sum_with_ties(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 20)), int(rng.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "s double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    got = roc_auc(df, "s").first()
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_auc_table_matches_brute_force_and_evaluator(spark):
    from creditpit.operators.model import roc_auc_evaluated, roc_auc_table

    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        y = int(rng.random() < 0.2)
        rows.append((float(rng.randint(0, 500)) + y * 40, float(rng.randint(0, 3)), None if rng.random() < 0.1 else rng.gauss(y, 1), y))
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    got = {r.column_name: r for r in roc_auc_table(df, ["a", "b", "c"], buckets=8).collect()}
    for i, c in enumerate("abc"):
        pairs = [(r[i], r[3]) for r in rows if r[i] is not None]
        pos = [s for s, y in pairs if y == 1]
        neg = sorted(s for s, y in pairs if y == 0)
        import bisect
        wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
        assert got[c].n == len(pairs) and got[c].positives == len(pos)
        assert got[c].auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert got[c].auc == pytest.approx(roc_auc_evaluated(df, c).first().auc, abs=1e-9)


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, label int")
    assert roc_auc(df, "s").first().auc is None


def test_dedupe_keeps_smallest_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 1, 5.0), ("a", 2, 1.0), ("b", None, 3.0), ("b", None, 2.0)], "k string, x int, y double")
    got = sorted(tuple(r) for r in dedupe(df, ["k"]).collect())
    assert got == [("a", 1, 5.0), ("b", None, 2.0)]


def test_rolling_window_example(spark):
    dates = ["2023-01-01", "2023-02-01", "2023-03-01", "2023-04-01", "2023-05-01", "2023-06-01"]
    df = spark.createDataFrame([("C", d(x), float(2 ** i)) for i, x in enumerate(dates)],
                               "Customer_ID string, snapshot_date date, fe_1 double")
    got = rolling_aggregates(df, cols=["fe_1"]).orderBy("snapshot_date").collect()
    assert [r.fe_1_sum_90d for r in got] == [1, 3, 7, 15, 30, 56]
    assert [r.fe_1_avg_90d for r in got] == pytest.approx([1, 1.5, 7 / 3, 3.75, 7.5, 56 / 3])


def test_asof_is_per_column_with_same_day_visible(spark):
    profile = spark.createDataFrame([("C", d("2023-01-01"), 30.0, 100.0), ("C", d("2023-03-01"), 31.0, None)],
                                    "Customer_ID string, snapshot_date date, Age double, Outstanding_Debt double")
    spine = spark.createDataFrame([("C", d(x), "L1") for x in ("2022-12-01", "2023-02-01", "2023-03-01", "2024-01-01")]
                                  + [("C", d("2023-03-01"), "L2")], "Customer_ID string, snapshot_date date, loan_id string")
    got = sorted((r.snapshot_date.isoformat(), r.loan_id, r.Age, r.Outstanding_Debt)
                 for r in asof_join(spine, profile).collect())
    assert got == [("2022-12-01", "L1", None, None), ("2023-02-01", "L1", 30.0, 100.0),
                   ("2023-03-01", "L1", 31.0, 100.0), ("2023-03-01", "L2", 31.0, 100.0),
                   ("2024-01-01", "L1", 31.0, 100.0)]


def test_asof_rolling_anchor_modes(spark):
    clicks = spark.createDataFrame([("C", d("2023-01-01"), 1.0), ("C", d("2023-02-15"), 10.0)],
                                   "Customer_ID string, snapshot_date date, fe_1 double")
    spine = spark.createDataFrame([("C", d(x)) for x in ("2022-12-01", "2023-02-01", "2023-03-01", "2024-01-01")],
                                  "Customer_ID string, snapshot_date date")
    anchors = spine.unionByName(spark.createDataFrame([("C", d("2023-01-01"))], "Customer_ID string, snapshot_date date"))

    def sums(**kw):
        out = asof_rolling_join(spine, clicks, cols=["fe_1"], **kw)
        return [r.fe_1_sum_90d for r in out.orderBy("snapshot_date").collect()]

    assert sums(anchors=anchors) == [0.0, 1.0, 1.0, 1.0]
    assert sums(anchors=None) == [0.0, 1.0, 11.0, 11.0]


def test_forward_fill_carries_last_value(spark):
    df = spark.createDataFrame([("C", d("2023-01-01"), 1.0), ("C", d("2023-02-01"), None), ("C", d("2023-03-01"), 3.0)],
                               "Customer_ID string, snapshot_date date, x double")
    assert [r.x for r in forward_fill(df).orderBy("snapshot_date").collect()] == [1.0, 1.0, 3.0]
