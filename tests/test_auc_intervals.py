"""Confidence intervals of the AUC against a brute-force version over all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from creditpit.operators.model import auc_intervals, roc_auc_table


def _brute(rows):
    """(auc, standard error) of (score, label, cluster) rows, from every pair."""
    pos = [(s, k) for s, y, k in rows if y == 1]
    neg = [(s, k) for s, y, k in rows if y == 0]

    def wins(a, b):
        return 1.0 if a > b else 0.5 if a == b else 0.0

    auc = sum(wins(a, b) for a, _ in pos for b, _ in neg) / (len(pos) * len(neg))
    p, q = defaultdict(float), defaultdict(float)
    for a, k in pos:
        p[k] += sum(wins(a, b) for b, _ in neg) / len(neg) - auc
    for b, k in neg:
        q[k] += sum(wins(a, b) for a, _ in pos) / len(pos) - auc
    every = set(p) | set(q)
    m, n = len(pos), len(neg)
    variance = (len(p) / (len(p) - 1) * sum(x * x for x in p.values()) / m**2
                + len(q) / (len(q) - 1) * sum(x * x for x in q.values()) / n**2
                + 2 * len(every) / (len(every) - 1) * sum(p[k] * q[k] for k in every) / (m * n))
    return auc, max(variance, 0.0) ** 0.5


@pytest.mark.parametrize("customers", [None, 25])
def test_matches_all_pairs(spark, customers):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        label = int(rnd.random() < 0.3)
        rows.append((rnd.randrange(40) + 8 * label, rnd.randrange(40), label, i if customers is None else rnd.randrange(customers)))
    df = spark.createDataFrame(rows, "good int, noise int, label int, customer int")
    got = {r["column_name"]: r for r in auc_intervals(df, ["good", "noise"], "customer", buckets=8).collect()}
    for k, name in enumerate(["good", "noise"]):
        auc, error = _brute([(r[k], r[2], r[3]) for r in rows])
        assert got[name]["auc"] == pytest.approx(auc)
        assert got[name]["std_error"] == pytest.approx(error)
        assert got[name]["lower"] == pytest.approx(auc - 1.959964 * error, abs=1e-6)
    assert got["good"]["signal"] == "higher" and got["good"]["clusters"] == (customers or 400)


def test_repeating_one_account_does_not_narrow_the_interval(spark):
    rows = [(float(i % 7), int(i % 3 == 0), i) for i in range(60)]
    once = spark.createDataFrame(rows, "score double, label int, customer int")
    often = once.unionByName(spark.createDataFrame([(3.0, 1, 0)] * 500, once.schema))
    few, many = (auc_intervals(d, ["score"], "customer").first() for d in (once, often))
    assert many["std_error"] > 0.5 * few["std_error"]


def test_missing_class_nulls_and_empty_table(spark):
    rows = [(1.0, None, 1, 1), (2.0, None, 1, 2), (float("nan"), 3.0, 0, None), (None, 1.0, 0, 3), (4.0, 2.0, None, 4)]
    df = spark.createDataFrame(rows, "a double, b double, label int, customer int")
    for table, counts in ((df, {"a": 2, "b": 2}), (df.limit(0), {"a": 0, "b": 0})):
        got = {r["column_name"]: r for r in auc_intervals(table, ["a", "b"], "customer").collect()}
        assert {c: r["n"] for c, r in got.items()} == counts
        assert all(r["auc"] is r["std_error"] is r["lower"] is r["upper"] is r["signal"] is None for r in got.values())


def test_auc_keeps_counts_and_ranks_once(spark):
    rows = [(f"c{i % 7}", float(i * i % 11), float(i % 3), int(i * 5 % 13 > 6)) for i in range(60)]
    df = spark.createDataFrame(rows, "who string, a double, b double, label int")
    kept = []

    def store(part, name):
        kept.append(name)
        return spark.createDataFrame(part.collect(), part.schema)

    def rounded(out):
        return sorted([tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in out.collect()])

    assert rounded(roc_auc_table(df, ["a", "b"], store=store)) == rounded(roc_auc_table(df, ["a", "b"]))
    assert kept == ["label_counts"]
    assert rounded(auc_intervals(df, ["a", "b"], "who", store=store)) == rounded(auc_intervals(df, ["a", "b"], "who"))
    assert kept == ["label_counts", "label_counts", "label_ranks"]
