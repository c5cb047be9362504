"""Language identification: held-out accuracy, whole texts, and tables without languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from creditpit.llm import language
from tests.conftest import data_dir

DOCUMENTS = "doc_id long, text string, lang string, score string, used long"


def made_up(n: int = 240):
    """Documents in three made-up languages, which differ in their syllables."""
    rnd = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "er"], "cc": ["ção", "lhe", "os", "em"]}
    for i in range(n):
        lang = rnd.choice(list(syllables))
        words = ["".join(rnd.choices(syllables[lang], k=rnd.randrange(1, 4))) for _ in range(rnd.randrange(3, 60))]
        yield i, " ".join(words), lang, "x", 1


def test_held_out_documents_of_the_table(spark):
    found = language.document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == truth.count() and 0 < len(held) < len(rows) / 2
    assert np.mean([r["lang"] == r["lang_pred"] for r in held]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts_and_rows(spark):
    rows = list(made_up())
    model = language.train(spark.createDataFrame(rows + [(500, "zz zz", None, "x", 1), (None, "qq", "dd", "x", 1)], DOCUMENTS))
    odd = [(1, None), (2, ""), (3, "123 !? \n"), (4, "KATO MIRU TOKA"), (4, "KATO MIRU TOKA"), (5, "kato miru. " * 200_000), (None, "einung schung")]
    found = language.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert sorted((str(r[0]), r[1]) for r in found) == sorted(
        [("1", "und"), ("2", "und"), ("3", "und"), ("4", "aa"), ("4", "aa"), ("5", "aa"), ("None", "bb")])


@pytest.mark.parametrize("rows,expected", [([], "und"), ([(1, "kato", None, "", 0)], "und"), ([(1, "kato", "aa", "", 0)], "aa")])
def test_few_languages(spark, rows, expected):
    model = language.train(spark.createDataFrame(rows, DOCUMENTS))
    assert language.identify(spark.createDataFrame([(1, "miru")], "doc_id long, text string"), model).first()["lang_pred"] == expected
    assert language.identify(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []


def test_parts_of_a_text_count_like_the_whole(monkeypatch):
    text = "Où est-ce ... que  l'été,\n 42 ça?! " * 30
    whole = language.ngram_counts(text)
    for block in (1, 2, 3, 7, 100):
        monkeypatch.setattr(language, "BLOCK", block)
        assert (language.ngram_counts(text) == whole).all()


def test_temperature_reflects_mistakes():
    """Sure scores that are often wrong are softened; careful ones that are always right are sharpened."""
    rnd = np.random.default_rng(0)
    truth = rnd.integers(0, 2, 200)
    seen = np.where(rnd.random(200) < 0.7, truth, 1 - truth)
    assert language._temperature(np.eye(2)[seen] * 9, truth) > 3
    assert language._temperature(np.eye(2)[truth], truth) < 0.5
