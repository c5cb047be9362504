"""Roll rates, linked identifiers, dropouts and risk bands on hand-worked and random rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from creditpit import defaults as D
from creditpit.operators.linking import linked_groups
from creditpit.operators.model import fit_logistic, score
from creditpit.plans import model_check
from creditpit.plans.labels import roll_rates
from creditpit.sources import read_source

from .conftest import data_dir


def day(text):
    return dt.date.fromisoformat(text)


def test_roll_rates(spark):
    """A skipped month makes no move, repeats count once, and month ends follow each other."""
    rows = [("a", day(f"2024-0{m}-01"), n) for m, n in ((1, 0), (2, 0), (3, 1), (4, 2), (6, 0))]
    rows += [("a", day("2024-03-01"), 0), ("b", day("2024-01-31"), -1), ("b", day("2024-02-29"), 3), (None, day("2024-01-01"), 0)]
    found = roll_rates(spark.createDataFrame(rows, "loan_id string, snapshot_date date, installments_missed int")).collect()
    assert {tuple(r) for r in found} == {(0, 0, 1, 0.5), (0, 1, 1, 0.5), (1, 2, 1, 1.0), (-1, 3, 1, 1.0)}


def test_links_carry_on(spark, tmp_path):
    """A chain of 60 ids, each sharing a value with the next, is one group; others stay apart."""
    names = [f"c{i:02d}" for i in range(60)]
    random.Random(2).shuffle(names)
    rows = [(n, f"v{i + k}") for i, n in enumerate(names) for k in (0, 1)] + [("x", "w"), ("x", "w"), ("y", None), (None, "v1")]
    passes = []

    def store(df, name):
        passes.append(name)
        df.write.parquet(f"{tmp_path}/{len(passes)}")
        return spark.read.parquet(f"{tmp_path}/{len(passes)}")

    found = dict(map(tuple, linked_groups(spark.createDataFrame(rows, "id string, value string"), store).collect()))
    assert found == {n: "c00" for n in names} | {"x": "x"}
    assert len(passes) < 20  # far fewer passes than links in the chain


def test_dropouts(spark):
    loans = [("c", x, n) for x, ns in {"young": [0, 1], "late": [2, 6], "gap": [0, 6], "good": [0, 6, 0], None: [0]}.items() for n in ns]
    labels = [("c", "late", 1), ("c", "gap", 0), ("c", "good", 1), ("c", "good", 0), ("d", "young", 1)]
    pair = "Customer_ID string, loan_id string"
    found = model_check.dropout_report(
        spark.createDataFrame(loans, f"{pair}, installment_num int"), spark.createDataFrame(labels, f"{pair}, label int"),
        spark.createDataFrame([("c", "good")], pair)).collect()
    assert {tuple(r) for r in found} == {("no_label", 1, 0.25, 0, None), ("no_origination", 1, 0.25, 1, 1.0),
                                         ("incomplete_features", 1, 0.25, 0, 0.0), ("usable", 1, 0.25, 1, 1.0)}
    none = model_check.dropout_report(*[spark.createDataFrame([], f"{pair}, {c} int") for c in ("installment_num", "label", "x")]).collect()
    assert {tuple(r)[1:] for r in none} == {(0, None, 0, None)} and len(none) == 4


@pytest.mark.parametrize("n", [0, 3, 10, 47, 600])
def test_risk_bands(spark, n):
    """Bands of rows in order, with ties that cross their limits."""
    rnd = random.Random(n)
    rows = [(rnd.choice([0.5, 0.25, rnd.random()]), int(rnd.random() < 0.3)) for _ in range(n)]
    found = sorted(model_check.risk_bands(spark.createDataFrame(rows, "probability double, label int"), ranges=8).collect())
    ordered, start, captured = sorted(rows, key=lambda r: (-r[0], -r[1])), 0, 0
    assert len(found) == min(n, 10)
    for i, band in enumerate(found):
        own = ordered[start:start + n // 10 + (i < n % 10)]
        start += len(own)
        good = sum(x for _, x in own)
        captured += good
        every = sum(x for _, x in rows)
        assert tuple(band)[:3] == (i + 1, len(own), good) and (band.min_probability, band.max_probability) == (own[-1][0], own[0][0])
        assert band.captured_share == (pytest.approx(captured / every) if every else None)


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [1, 1]])
def test_models_without_both_classes(spark, labels):
    rows = spark.createDataFrame([([float(i), 1.0], y) for i, y in enumerate(labels)], "features array<double>, label int")
    model = fit_logistic(rows)
    scored = score(model, spark.createDataFrame([([3.0, 1.0],)], "features array<double>")).first()
    assert scored.probability == (pytest.approx(labels[0]) if labels else None)
    assert scored.prediction == (1 if labels and labels[0] else 0)


def test_model_queries_without_labels(spark, tmp_path):
    """Loans younger than six months have no label: every model query still returns its rows."""
    for name in D.SOURCES:
        rows = read_source(spark, data_dir("sf0.001"), name)
        if name == D.LEDGER:
            rows = rows.where("installment_num IN ('0', '1')")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    assert tuple(model_check.model_sanity_check(spark, folder).first()) == (0, 0, None, None)
    assert model_check.score_loans(spark, folder).count() == 0 and model_check.default_risk_bands(spark, folder).count() == 0
    assert {r.coefficient for r in model_check.fit_default_logistic(spark, folder).collect()} == {None}
    outcomes = {r.outcome: r.loans for r in model_check.training_dropouts(spark, folder).collect()}
    assert outcomes.pop("no_label") > 0 and set(outcomes.values()) == {0}
