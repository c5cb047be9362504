"""Model operators: feature selection, vectors, customer-level split, logistic fit, AUC.

Fitting uses MLlib; scoring applies the fitted coefficients as a built-in expression.
AUC is exact (ties count one half) and computed as DataFrame aggregates with bounded
windows, for any number of score columns in one pass; MLlib's evaluator with
``numBins=0`` gives the same number and is kept as ``roc_auc_evaluated``.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpit import defaults as D


def feature_columns(df: DataFrame, exclude=D.MODEL_EXCLUDE) -> list[str]:
    """Numeric (double or int) columns whose names, case-insensitively, are not excluded."""
    banned = {e.lower() for e in exclude}
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.IntegerType)) and f.name.lower() not in banned
    ]


def assemble_features(df: DataFrame, cols, output: str = "features", keep=()) -> DataFrame:
    """Pack the columns into an ``array<double>``, dropping rows with a null or NaN feature."""
    return df.dropna(subset=list(cols)).select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias(output))


def hash_side(key, test_share: float = D.TEST_SHARE, buckets: int = 10000) -> Column:
    """``'test'`` or ``'train'`` from a hash of the key alone, so reruns never move a row."""
    b = F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key), F.lit(buckets))
    return F.when(b < int(round(test_share * buckets)), "test").otherwise("train")


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None):
    """Split rows; with ``key`` every row of one key value falls on the same side."""
    if key is None:
        return df.randomSplit(list(weights), seed)
    tagged = df.withColumn("_side", hash_side(key, weights[1] / sum(weights)))
    return (tagged.where(F.col("_side") == "train").drop("_side"),
            tagged.where(F.col("_side") == "test").drop("_side"))


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label",
                 max_iter: int = D.MAX_ITER):
    """Binary logistic regression on MLlib defaults: intercept, standardisation, no penalty.

    None when there are no rows. Rows of one class give a model that always predicts it.
    """
    if train.isEmpty():
        return None
    data = train.select(array_to_vector(features).alias("features"), F.col(label).cast("double").alias("label"))
    return LogisticRegression(maxIter=max_iter, featuresCol="features", labelCol="label").fit(data)


def linear_score(features, coefficients, intercept: float) -> Column:
    """``intercept + w · x`` over an ``array<double>`` column, as a built-in expression."""
    w = F.array(*[F.lit(float(x)) for x in coefficients])
    terms = F.zip_with(F.col(features) if isinstance(features, str) else features, w, lambda x, y: x * y)
    return F.aggregate(terms, F.lit(float(intercept)), lambda acc, t: acc + t)


def score(model, df: DataFrame, features: str = "features", keep=()) -> DataFrame:
    """Add ``probability`` (of label 1) and ``prediction`` (1 above 0.5) to each row.

    The fitted coefficients are applied as a built-in expression, the same logistic
    function the model's own transform computes, without a per-row model object. Without a model
    (None) the probability is null and the prediction 0.
    """
    if model is None:
        return df.select(*keep, F.lit(None).cast("double").alias("probability"), F.lit(0).alias("prediction"))
    margin = linear_score(features, model.coefficients.toArray(), model.intercept)
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return df.select(*keep, p1.alias("probability"),
                     F.when(p1 > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def _scored_labels(df: DataFrame, cols, label: str, keep=()) -> DataFrame:
    """``(column_name, value, label)`` of every usable score, as rows."""
    long = df.unpivot([label, *keep], [F.col(c).cast("double").alias(c) for c in cols], "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value") & F.col(label).isin(0, 1))


def _ranked_values(counts: DataFrame, buckets: int, accuracy: int) -> DataFrame:
    """Adds ``pos_below`` and ``neg_below``, the labels ranked below each value, to rows of
    ``(column_name, value, pos, neg)``.

    A two-level prefix sum: a sketch cuts each column's distinct values into ``buckets`` ranges of
    similar size, a window over the bucket totals gives what lies before each range, and a window
    within a range gives the rest. No window partition holds more than one range of one column.
    """
    cuts = [i / buckets for i in range(1, buckets)]
    # One row per column with its range bounds: a broadcast bounded by the request.
    bounds = counts.groupBy("column_name").agg(
        F.percentile_approx("value", F.array(*[F.lit(x) for x in cuts]), accuracy).alias("bounds"))
    tagged = counts.join(F.broadcast(bounds), "column_name").withColumn(
        "range", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds")
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    sides = ("pos", "neg")
    ranges = tagged.groupBy("column_name", "range").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "column_name", "range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides])
    fine = tagged.select("*", *[F.coalesce(F.sum(s).over(within), F.lit(0)).alias(f"{s}_within") for s in sides])
    return fine.join(ranges, ["column_name", "range"]).select(
        "column_name", "value", *sides, *[(F.col(f"{s}_before") + F.col(f"{s}_within")).alias(f"{s}_below") for s in sides])


def _counted_labels(long: DataFrame, label: str) -> DataFrame:
    return long.groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def _as_is(rows: DataFrame, name: str) -> DataFrame:
    return rows


def roc_auc_table(df: DataFrame, score_cols, label: str = "label", buckets: int = 128,
                  accuracy: int = 10000, store=_as_is) -> DataFrame:
    """Exact AUC of each score column against a 0/1 label, all columns in one pass.

    Returns ``(column_name, n, positives, negatives, auc)``. Rows with a null or NaN score
    (or label) are left out per column; ``auc`` is null when a class is missing. AUC is the
    chance that a positive scores above a negative, ties counting one half.

    The label counts of each value are read three times. ``store(rows, name)`` may keep them as a
    table and return that; otherwise they are worked out each time.
    """
    cols = list(score_cols)
    counts = store(_counted_labels(_scored_labels(df, cols, label), label), "label_counts")
    return _auc_of_ranks(_ranked_values(counts, buckets, accuracy), cols)


def _auc_of_ranks(ranked: DataFrame, cols) -> DataFrame:
    wins = F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))
    per = ranked.groupBy("column_name").agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("w"))
    names = ranked.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    pos, neg = F.coalesce("positives", F.lit(0)), F.coalesce("negatives", F.lit(0))
    return names.join(per, "column_name", "left").select(
        "column_name", (pos + neg).cast("bigint").alias("n"), pos.cast("bigint").alias("positives"),
        neg.cast("bigint").alias("negatives"),
        F.when((pos > 0) & (neg > 0), F.col("w") / (pos.cast("double") * neg)).alias("auc"))


def auc_intervals(df: DataFrame, score_cols, cluster: str, label: str = "label", confidence: float = 0.95,
                  buckets: int = 128, accuracy: int = 10000, store=_as_is) -> DataFrame:
    """AUC of each score column with its confidence interval, and whether it can be chance.

    Adds ``(clusters, std_error, lower, upper, signal)`` to the columns of ``roc_auc_table``. The
    error is DeLong's, from how each row ranks among those of the other class, summed per
    ``cluster`` first: the rows of one customer resemble each other, so a large account counts as one
    observation and not as thousands. With a key of its own for each row it is the plain DeLong error.
    ``signal`` is ``higher`` or ``lower`` when the interval lies above or below 0.5, else ``chance``.
    With one class or fewer than two clusters a class, the error and all that follows from it is null.
    Rows with a null cluster form one cluster. ``store`` is that of ``roc_auc_table`` and also keeps the
    ranks, which the AUC and its error both need.
    """
    cols = list(score_cols)
    counts = store(_counted_labels(_scored_labels(df, cols, label), label), "label_counts")
    ranked = store(_ranked_values(counts, buckets, accuracy), "label_ranks")
    auc = _auc_of_ranks(ranked, cols)

    # How far each row's share of won comparisons lies from the AUC, added up per cluster.
    below = ranked.select("column_name", "value", (F.col("neg_below") + 0.5 * F.col("neg")).alias("lost_to"),
                          (F.col("pos_below") + 0.5 * F.col("pos")).alias("won_by"))
    rows = _scored_labels(df.withColumn("_cluster", F.col(cluster)), cols, label, ["_cluster"]).select(
        "column_name", "value", "_cluster", *[(F.col(label) == side).cast("int").alias(name) for name, side in (("pos", 1), ("neg", 0))])
    placed = rows.join(below, ["column_name", "value"]).join(F.broadcast(auc.where("auc IS NOT NULL")), "column_name")
    shift_pos = F.col("pos") * (F.col("lost_to") / F.col("negatives") - F.col("auc"))
    shift_neg = F.col("neg") * (1 - F.col("won_by") / F.col("positives") - F.col("auc"))
    per = placed.groupBy("column_name", "_cluster").agg(
        F.sum(shift_pos).alias("p"), F.sum(shift_neg).alias("q"), F.max("pos").alias("pos"), F.max("neg").alias("neg"))
    sums = per.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("clusters"), F.count_if(F.col("pos") > 0).alias("kp"), F.count_if(F.col("neg") > 0).alias("kn"),
        F.sum(F.col("p") * F.col("p")).alias("pp"), F.sum(F.col("q") * F.col("q")).alias("qq"), F.sum(F.col("p") * F.col("q")).alias("pq"))
    m, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    variance = (F.col("pp") * F.col("kp") / (F.col("kp") - 1) / (m * m) + F.col("qq") * F.col("kn") / (F.col("kn") - 1) / (n * n)
                + 2 * F.col("pq") * F.col("clusters") / (F.col("clusters") - 1) / (m * n))
    error = F.when((F.col("kp") > 1) & (F.col("kn") > 1), F.sqrt(F.greatest(variance, F.lit(0.0))))
    z, known = NormalDist().inv_cdf(0.5 + confidence / 2), F.col("std_error").isNotNull()
    return auc.join(sums, "column_name", "left").select(
        "column_name", "n", "positives", "negatives", "auc", F.coalesce("clusters", F.lit(0)).alias("clusters"),
        error.alias("std_error"),
    ).select(
        "*", F.when(known, F.greatest(F.lit(0.0), F.col("auc") - z * F.col("std_error"))).alias("lower"),
        F.when(known, F.least(F.lit(1.0), F.col("auc") + z * F.col("std_error"))).alias("upper"),
    ).select(
        "*", F.when(F.col("lower") > 0.5, "higher").when(F.col("upper") < 0.5, "lower").when(known, "chance").alias("signal"))


def roc_auc_evaluated(df: DataFrame, score_col: str, label: str = "label") -> DataFrame:
    """One row ``(auc, positives, negatives)``; AUC of the score against the label.

    Rows with a null or NaN score are left out; ``auc`` is null when a class is missing.
    """
    s = F.col(score_col).cast("double")
    rows = df.where(s.isNotNull() & ~F.isnan(s) & F.col(label).isNotNull()).select(
        s.alias("score"), F.col(label).cast("double").alias("label"))
    counts = rows.agg(F.count_if(F.col("label") == 1).alias("positives"),
                      F.count_if(F.col("label") == 0).alias("negatives")).first()
    pos, neg = int(counts["positives"]), int(counts["negatives"])
    auc = None
    if pos > 0 and neg > 0:
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                           metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(rows))
    spark = df.sparkSession
    return spark.createDataFrame([(auc, pos, neg)], "auc double, positives bigint, negatives bigint")


def roc_auc(df: DataFrame, score_col: str, label: str = "label") -> DataFrame:
    """One row ``(auc, positives, negatives)``: the exact AUC of one score, computed lazily."""
    return roc_auc_table(df, [score_col], label).select("auc", "positives", "negatives")


def auc_verdict(auc, leakage: float = D.AUC_LEAKAGE, random: float = D.AUC_RANDOM) -> Column:
    """``possible_leakage`` above ``leakage``, ``worse_than_random`` below ``random``, else
    ``normal``; a null AUC gives null."""
    a = F.col(auc) if isinstance(auc, str) else auc
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a > leakage, "possible_leakage")
            .when(a < random, "worse_than_random")
            .otherwise("normal"))
