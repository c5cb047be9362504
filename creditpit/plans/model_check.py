"""Model check: a baseline default classifier on origination-time features.

The training table joins each loan's gold row at origination to its label at six
months on book. Rows are split by a hash of the customer, so a customer's loans never
sit on both sides; the fit is MLlib logistic regression and the AUC is exact. The
verdict flags an implausibly perfect AUC (possible leakage) or one below chance.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.operators.model import (
    assemble_features,
    auc_intervals,
    auc_verdict,
    feature_columns,
    fit_logistic,
    hash_side,
    roc_auc,
    roc_auc_table,
    score,
)
from creditpit.operators.temporal import split_tag
from creditpit.plans.gold import (
    customer_date_spine,
    feature_store,
    gold_feature_store,
    ledger_dates,
    silver_tables,
    training_table,
)
from creditpit.plans.labels import delinquency_rows, label_store
from creditpit.plans.silver import (
    opened_loans_table,
    silver_clickstream_table,
    silver_loans_table,
    silver_profile_table,
)
from creditpit.sources.tables import read_source

CARRY = [D.CUSTOMER, D.LOAN, D.DATE]


def _training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training table built from the raw tables and persisted once per call."""
    from creditpit.plans.layers import write_and_read

    gold = _stored_origination(spark, sf_dir, label_store(delinquency_rows(spark, sf_dir)))
    return write_and_read(spark, gold, "training_table")


def origination_features(loans: DataFrame, profile: DataFrame, clicks: DataFrame, timeline: DataFrame | None = None) -> DataFrame:
    """The gold rows of loans at origination. The ledger's other dates take part in the customer's history, but
    no features are gathered for them; ``timeline`` has these dates, where a cheaper source than ``loans`` does."""
    return feature_store(loans.where(F.col("installment_num") == 0), profile, clicks,
                         timeline=loans.select(*D.KEY) if timeline is None else timeline)


def _stored_origination(spark: SparkSession, sf_dir: str, labels: DataFrame | None = None,
                        loans: DataFrame | None = None) -> DataFrame:
    """Origination features from the raw tables. The loans at origination are stored first, since both the
    customer-dates and the rows are taken from them; the ledger would be scrubbed and deduplicated for each.

    With ``labels`` this is the training table: only labelled loans, with their label as the last column. The
    labels join the narrow ledger rows, so that finished features aren't shuffled once more for them.
    ``loans`` is the silver ledger, where it is stored already."""
    from creditpit.plans.layers import write_and_read

    opened = opened_loans_table(read_source(spark, sf_dir, D.LEDGER)) if loans is None else loans.where("installment_num = 0")
    if labels is not None:
        opened = training_table(opened, labels)
    opened = write_and_read(spark, opened, "origination_loans")
    profile = silver_profile_table(read_source(spark, sf_dir, D.ATTRIBUTES), read_source(spark, sf_dir, D.FINANCIALS))
    clicks = silver_clickstream_table(read_source(spark, sf_dir, D.CLICKSTREAM), within=D.CUSTOMER)
    gold = origination_features(opened, profile, clicks, ledger_dates(spark, sf_dir))
    return gold if labels is None else gold.select(*[c for c in gold.columns if c != "label"], "label")


def _lazy_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    loans, profile, clicks = silver_tables(spark, sf_dir)
    gold = origination_features(loans, profile, clicks, customer_date_spine(spark, sf_dir))
    return training_table(gold, label_store(delinquency_rows(spark, sf_dir)))


def assembled(training: DataFrame) -> DataFrame:
    """Training rows with complete features packed into ``features``."""
    cols = feature_columns(training)
    return assemble_features(training, cols, keep=CARRY + ["label"]).select(*CARRY, "features", "label")


def split_sides(rows: DataFrame, test_share: float = D.TEST_SHARE) -> DataFrame:
    """Add ``side``: 'train' or 'test' from a hash of the customer alone."""
    return rows.withColumn("side", hash_side(D.CUSTOMER, test_share))


def fitted(rows_with_side: DataFrame):
    """Logistic regression fitted on the 'train' side."""
    return fit_logistic(rows_with_side.where(F.col("side") == "train"))


def scored_test(rows_with_side: DataFrame, model) -> DataFrame:
    """The 'test' side scored by ``model``."""
    test = rows_with_side.where(F.col("side") == "test")
    return score(model, test, keep=CARRY + ["label"])


# ---------------------------------------------------------------- queries

def model_feature_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The columns a default model may use, in table order."""
    cols = feature_columns(_lazy_training(spark, sf_dir))
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(cols)], "column_name string, position int")


def assemble_feature_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each complete training row's features as one vector with its label."""
    return assembled(_training(spark, sf_dir))


def customer_hash_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assembled training rows tagged 'train' or 'test' by customer."""
    return split_sides(assemble_feature_vectors(spark, sf_dir)).select(*CARRY, "side")


def fit_default_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted coefficients of the default model: the intercept, then one per feature. They are null
    when there are no training rows."""
    training = _training(spark, sf_dir)
    terms = ["intercept", *feature_columns(training)]
    model = fitted(split_sides(assembled(training)))
    fit = [None] * len(terms) if model is None else [model.intercept, *model.coefficients.toArray()]
    rows = [(term, i, None if x is None else float(x)) for i, (term, x) in enumerate(zip(terms, fit))]
    return spark.createDataFrame(rows, "term string, position int, coefficient double")


def score_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out loans scored by the model fitted on the training customers."""
    rows = split_sides(assembled(_training(spark, sf_dir)))
    return scored_test(rows, fitted(rows)).select(*CARRY, "label", "probability", "prediction")


def roc_auc_of_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC of origination debt-to-income against the default label."""
    return roc_auc(_training(spark, sf_dir), "Debt_to_Income")


def auc_verdict_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The debt-to-income AUC with its leakage verdict."""
    return roc_auc_of_score(spark, sf_dir).select("auc", auc_verdict("auc").alias("verdict"))


def model_sanity_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and test sizes, test AUC and verdict of the baseline classifier; never fails."""
    rows = split_sides(assembled(_training(spark, sf_dir)))
    sizes = rows.groupBy().agg(F.count_if(F.col("side") == "train").alias("train_rows"),
                               F.count_if(F.col("side") == "test").alias("test_rows")).first()
    model = fitted(rows)
    auc = roc_auc(scored_test(rows, model), "probability").first()["auc"]
    return spark.createDataFrame(
        [(int(sizes["train_rows"]), int(sizes["test_rows"]), auc)],
        "train_rows bigint, test_rows bigint, auc double",
    ).withColumn("verdict", auc_verdict("auc"))


def validate_out_of_time(rows: DataFrame, cutoff=D.OOT_CUTOFF) -> DataFrame:
    """Fit on assembled rows before ``cutoff`` and measure the model on both sides of it.

    Always one row for 'Train' and one for 'OOT'. Without training rows there is no model, so
    the probabilities and the AUC are null.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("dataset_split", split_tag(D.DATE, cutoff))
    scored = score(fit_logistic(rows.where(F.col("dataset_split") == "Train")), rows, keep=["dataset_split", "label"])
    sides = ["Train", "OOT"]
    auc = roc_auc_table(
        scored.select("label", *[F.when(F.col("dataset_split") == s, F.col("probability")).alias(s) for s in sides]), sides)
    stats = scored.groupBy("dataset_split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"),
        F.avg("probability").alias("mean_probability"))
    every = spark.createDataFrame([(s,) for s in sides], "dataset_split string")
    return (every.join(stats, "dataset_split", "left").fillna(0, ["rows", "positives"])
            .join(auc.select(F.col("column_name").alias("dataset_split"), "auc"), "dataset_split", "left")
            .select("dataset_split", "rows", "positives", F.try_divide("positives", "rows").alias("default_rate"),
                    "mean_probability", "auc", auc_verdict("auc").alias("verdict")))


def out_of_time_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether a default model fitted on loans before the cutoff date holds on later ones."""
    return validate_out_of_time(assembled(_training(spark, sf_dir)))


def predict_unlabelled_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated default risk of every loan without a six-month label, from its features at origination.

    A loan with a missing feature stays in the result with a null probability.
    """
    from creditpit.plans.layers import write_and_read

    gold = write_and_read(spark, _stored_origination(spark, sf_dir), "origination_features")
    labels = write_and_read(spark, label_store(delinquency_rows(spark, sf_dir)), "gold_label_store")
    training = write_and_read(spark, training_table(gold, labels), "training_table")
    cols = feature_columns(training)
    rows = assembled(training)
    young = gold.where((F.col("installment_num") == 0) & F.col(D.LOAN).isNotNull()).join(
        labels.select(D.CUSTOMER, D.LOAN), [D.CUSTOMER, D.LOAN], "left_anti")
    complete = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    scored = score(fit_logistic(rows), young.select(*CARRY, F.array(*[F.col(c).cast("double") for c in cols]).alias("features")),
                   keep=[*CARRY, "features"])
    return scored.select(*CARRY, F.when(complete, F.col("probability")).alias("probability"))


def dropout_report(loans: DataFrame, labels: DataFrame, usable: DataFrame) -> DataFrame:
    """How many loans of the silver ledger reach the model, and where the others are lost.

    ``usable`` are the rows that a model can train on. The three tables are grouped by loan at once.
    """
    pair, no = [D.CUSTOMER, D.LOAN], F.lit(False)
    marks = ["known", "opened", "labelled", "defaulted", "complete"]

    def marked(df, **given):
        return df.select(*pair, *[given.get(m, no).alias(m) for m in marks])

    yes = F.lit(True)
    rows = (marked(loans, known=yes, opened=F.coalesce(F.col("installment_num") == 0, no))
            .union(marked(labels, labelled=yes, defaulted=F.coalesce(F.col("label") == 1, no)))
            .union(marked(usable, complete=yes)))
    each = (rows.where(F.col(D.LOAN).isNotNull()).groupBy(*pair).agg(*[F.bool_or(m).alias(m) for m in marks]).where("known")
            .select("defaulted", F.when(~F.col("labelled"), "no_label").when(~F.col("opened"), "no_origination")
                    .when(~F.col("complete"), "incomplete_features").otherwise("usable").alias("outcome")))
    found = each.groupBy("outcome").agg(F.count(F.lit(1)).alias("loans"), F.count_if("defaulted").alias("defaults"))
    outcomes = loans.sparkSession.createDataFrame(
        [(o,) for o in ("no_label", "no_origination", "incomplete_features", "usable")], "outcome string")
    out = outcomes.join(found, "outcome", "left").fillna(0)
    every = F.sum("loans").over(Window.partitionBy())  # four rows
    rate = F.when(F.col("outcome") != "no_label", F.try_divide("defaults", "loans"))
    return out.select("outcome", "loans", F.try_divide("loans", every).alias("share"), "defaults", rate.alias("default_rate"))


def training_dropouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where loans are lost between the ledger and the model's training rows, with their default rates."""
    from creditpit.plans.layers import write_and_read

    loans = write_and_read(spark, silver_loans_table(read_source(spark, sf_dir, D.LEDGER)), "silver_loan_ledger")
    labels = write_and_read(spark, label_store(delinquency_rows(spark, sf_dir)), "gold_label_store")
    return dropout_report(loans, labels, assembled(_stored_origination(spark, sf_dir, labels, loans)))


def risk_bands(scored: DataFrame, bands: int = 10, ranges: int = 128) -> DataFrame:
    """Rows ranked by ``probability``, riskiest first, in bands whose sizes differ by one at most.

    Rows of equal probability are counted together, those with label 1 first, so ties never gather in one
    task. Ranks are a prefix sum over ranges of similar size, then within each range.
    """
    counts = scored.groupBy("probability").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("good"))
    cuts = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = counts.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.percentile_approx("probability", cuts).alias("cuts")).first()
    total, positives = found["n"] or 0, found["good"] or 0
    limits = F.array(*[F.lit(x) for x in found["cuts"] or [0.0]])
    place = F.coalesce(F.size(F.filter(limits, lambda x: x > F.col("probability"))), F.lit(ranges))
    counts = counts.withColumn("range", place)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = counts.groupBy("range").agg(F.sum("n").alias("size")).select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    higher = Window.partitionBy("range").orderBy(F.desc_nulls_last("probability")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("above", F.coalesce(F.sum("n").over(higher), F.lit(0))).join(F.broadcast(starts), "range")
              .withColumn("first", F.col("start") + F.col("above")))
    # The band that a rank falls into: the first ``total % bands`` bands hold one row more than the others.
    size, larger = divmod(total, bands)

    def band_of(rank):
        return F.when(rank < larger * (size + 1), F.floor(rank / (size + 1))).otherwise(
            larger + F.floor((rank - larger * (size + 1)) / max(size, 1))).cast("int")

    def start_of(band):
        return band * size + F.least(band, F.lit(larger))

    parts = ranked.withColumn("band", F.explode(F.sequence(band_of(F.col("first")), band_of(F.col("first") + F.col("n") - 1))))
    low, high = F.greatest("first", start_of(F.col("band"))), start_of(F.col("band") + 1)
    parts = parts.withColumns({"rows": F.least(F.col("first") + F.col("n"), high) - low,
                               "positives": F.greatest(F.lit(0), F.least(F.col("first") + F.col("good"), high) - low)})
    out = parts.groupBy("band").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"),
                                    F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"))
    captured = F.sum("positives").over(Window.orderBy("band"))  # one row per band
    return out.select((F.col("band") + 1).alias("band"), "rows", "positives", (F.col("positives") / F.col("rows")).alias("default_rate"),
                      "min_probability", "max_probability", F.try_divide(captured, F.lit(positives)).alias("captured_share"))


def default_risk_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Held-out loans in ten bands of falling default risk, to choose where to stop lending."""
    from creditpit.plans.layers import write_and_read

    return risk_bands(write_and_read(spark, score_loans(spark, sf_dir), "scored_loans"))


def single_feature_leakage_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feature, its AUC alone against the label, flagging suspiciously perfect separation."""
    from creditpit.plans.layers import write_and_read

    training = _training(spark, sf_dir)
    out = roc_auc_table(training, feature_columns(training), store=partial(write_and_read, spark)).select("column_name", "n", "auc")
    sep = F.greatest(F.col("auc"), 1 - F.col("auc"))
    return out.withColumn("separation", sep).withColumn(
        "flag", F.when(F.col("auc").isNull(), F.lit(None).cast("string"))
        .when(F.col("separation") > D.AUC_LEAKAGE, "possible_leakage").otherwise("ok"))


def auc_confidence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How sure the AUC of each feature, and of the default model on held-out customers, is.

    One row per feature and one named ``probability``. Customers, not loans, count as observations.
    """
    from creditpit.plans.layers import write_and_read

    training, store = _training(spark, sf_dir), partial(write_and_read, spark)
    rows = split_sides(assembled(training))
    return auc_intervals(training, feature_columns(training), D.CUSTOMER, store=store).unionByName(
        auc_intervals(scored_test(rows, fitted(rows)), ["probability"], D.CUSTOMER, store=store))


def label_balance_by_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Default rate of the training table by dataset split."""
    return _training(spark, sf_dir).groupBy("dataset_split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"),
    ).withColumn("default_rate", F.col("positives") / F.col("rows"))


def drift_report(gold: DataFrame) -> DataFrame:
    """Per double column and split: n, mean, stddev, nulls, and the OOT mean shift in Train sd."""
    from creditpit.operators.columns import columns_of_kind, unpivot_values

    cols = columns_of_kind(gold, "double")
    long = unpivot_values(gold.select("dataset_split", *cols), cols, ids=["dataset_split"])
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    v = F.when(ok, F.col("value"))
    stats = long.groupBy("column_name", "dataset_split").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
        F.count_if(~ok).alias("nulls"),
    )
    both = Window.partitionBy("column_name")  # one row per split

    def of_train(name):
        return F.max(F.when(F.col("dataset_split") == "Train", F.col(name))).over(both)

    shift = F.when(F.col("dataset_split") == "OOT", F.try_divide(F.col("mean") - of_train("mean"), of_train("stddev")))
    return stats.select(
        "column_name", "dataset_split", F.col("n").cast("bigint"), "mean", "stddev",
        F.col("nulls").cast("bigint"), shift.alias("mean_shift"))


def split_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each gold feature's distribution on training and out-of-time rows."""
    return drift_report(gold_feature_store(spark, sf_dir))


def training_table_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Origination-time gold features of every loan labelled at six months on book."""
    return _training(spark, sf_dir)
