"""Label jobs: per-date ledger extracts, delinquency and default labels.

Three layers, each stored partitioned by snapshot date:

* bronze – the raw ledger rows of each date, every field as its delivered text;
* silver – rows typed to the declared schema with loan age, instalments missed, first
  missed date and days past due;
* gold – a default label for each loan at a chosen month on book.

One run covers any list of dates, or every date present, reading the ledger once;
each named date's output is replaced whole (emptied when it has no rows) and every
other date is left untouched.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpit import defaults as D
from creditpit.functions import (
    days_past_due,
    default_label,
    first_missed_date,
    installments_missed,
    label_definition,
    months_on_book,
    parse_date,
    whole_units,
)
from creditpit.operators.columns import LEDGER_TYPES, enforce_schema, fill_numeric, filter_mob
from creditpit.sources.sinks import write_snapshots
from creditpit.sources.tables import read_csv_inferred, read_source
from creditpit.workspace import run_folder

DAY = "snapshot_day"
DELINQUENCY_COLUMNS = list(D.LEDGER_COLUMNS) + ["mob", "installments_missed", "first_missed_date", "dpd"]
LABEL_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]
LABEL_SCHEMA = "loan_id string, Customer_ID string, label int, label_def string, snapshot_date date"
BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in D.LEDGER_COLUMNS] + [T.StructField(DAY, T.DateType())]
)


def _dates(dates):
    if dates is None:
        return None
    items = dates if isinstance(dates, (list, tuple, set)) else [dates]
    return sorted(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d) for d in items)


def snapshot_rows(raw: DataFrame, dates=None) -> DataFrame:
    """Raw ledger rows whose snapshot date parses, with the parsed date as ``snapshot_day``.

    Only exact ``yyyy-MM-dd`` text parses, so selecting dates is an equality on the raw
    text and reaches the Parquet scan as a pushed filter.
    """
    df = raw.select(*[F.col(c) for c in D.LEDGER_COLUMNS])
    wanted = _dates(dates)
    if wanted is not None:
        df = df.where(F.col(D.DATE).isin([d.isoformat() for d in wanted]))
    return df.withColumn(DAY, parse_date(D.DATE)).where(F.col(DAY).isNotNull())


def loan_delinquency(df: DataFrame) -> DataFrame:
    """Typed ledger rows with ``mob``, ``installments_missed``, ``first_missed_date`` and ``dpd``.

    Fields are not scrubbed (a value that is not a plain number is null). The instalment
    ratio is computed exactly on whole numbers read from the text. Then every numeric null is
    zero-filled, ``mob`` included, before the first-miss date and days past due.
    """
    overdue, due = whole_units(F.col("overdue_amt").cast("string"), F.col("due_amt").cast("string"))
    typed = enforce_schema(df.withColumns({"_overdue": overdue, "_due": due}), LEDGER_TYPES)
    typed = typed.withColumns({
        "mob": months_on_book("installment_num"),
        "installments_missed": installments_missed("_overdue", "_due"),
    }).drop("_overdue", "_due")
    typed = fill_numeric(typed.select(*D.LEDGER_COLUMNS, "mob", "installments_missed"), 0)
    first = first_missed_date(D.DATE, "installments_missed")
    return typed.withColumn("first_missed_date", first).withColumn(
        "dpd", days_past_due(D.DATE, "first_missed_date", "overdue_amt")
    ).select(*DELINQUENCY_COLUMNS)


def label_store(df: DataFrame, dpd: int = D.LABEL_DPD, mob: int = D.LABEL_MOB) -> DataFrame:
    """Label each loan by its state at exactly ``mob`` months on book; younger loans get no row."""
    return filter_mob(df, mob).select(
        "loan_id", "Customer_ID", default_label("dpd", dpd).alias("label"),
        label_definition(dpd, mob).alias("label_def"), "snapshot_date",
    )


def bronze_snapshots(raw: DataFrame, root: str, dates=None) -> str:
    """Write the raw ledger as one output per snapshot date, every field as text."""
    path = f"{root}/bronze_loan_daily"
    write_snapshots(snapshot_rows(raw, dates), path, column=DAY, dates=_dates(dates))
    return path


def read_bronze_snapshots(spark: SparkSession, path: str, dates=None) -> DataFrame:
    """Bronze extracts as text (partition pruning on the date folders when ``dates`` is given)."""
    df = spark.read.schema(BRONZE_SCHEMA).parquet(path)
    wanted = _dates(dates)
    if wanted is not None:
        df = df.where(F.col(DAY).isin(wanted))
    return df


def run_label_dates(spark: SparkSession, raw: DataFrame, root: str, dates=None,
                    dpd: int = D.LABEL_DPD, mob: int = D.LABEL_MOB) -> dict[str, str]:
    """Bronze, silver and gold label outputs for the named dates (default: every date).

    One pass over the ledger serves every date. Returns the three output paths.
    """
    wanted = _dates(dates)
    bronze = bronze_snapshots(raw, root, wanted)
    silver_path = f"{root}/silver_loan_daily"
    gold_path = f"{root}/gold_label_store"
    silver = loan_delinquency(read_bronze_snapshots(spark, bronze, wanted).drop(DAY))
    write_snapshots(silver, silver_path, dates=wanted)
    # A stored schema is given, not inferred: a run without rows leaves no file to infer it from.
    silver_rows = spark.read.schema(silver.schema).parquet(silver_path)
    if wanted is not None:
        silver_rows = silver_rows.where(F.col(D.DATE).isin(wanted))
    write_snapshots(label_store(silver_rows, dpd, mob), gold_path, dates=wanted)
    return {"bronze": bronze, "silver": silver_path, "gold": gold_path}


def read_label_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored label rows in their column order."""
    return spark.read.schema(LABEL_SCHEMA).parquet(path).select(*LABEL_COLUMNS)


# ---------------------------------------------------------------- queries

def _ledger(spark, sf_dir):
    return read_source(spark, sf_dir, D.LEDGER)


def delinquency_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delinquency rows of every raw ledger row whose snapshot date parses."""
    return loan_delinquency(snapshot_rows(_ledger(spark, sf_dir)).drop(DAY))


def bronze_ledger_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the raw ledger into one text output per snapshot date and read all back."""
    path = bronze_snapshots(_ledger(spark, sf_dir), run_folder(spark, "ledger_snapshots"))
    return read_bronze_snapshots(spark, path)


def silver_loan_delinquency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delinquency rows stored one output per snapshot date, read back whole."""
    root = run_folder(spark, "loan_delinquency")
    path = f"{root}/silver_loan_daily"
    rows = delinquency_rows(spark, sf_dir)
    write_snapshots(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*DELINQUENCY_COLUMNS)


def gold_label_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels at 6 months on book and 30 days past due, stored one output per date."""
    root = run_folder(spark, "label_store")
    path = f"{root}/gold_label_store"
    write_snapshots(label_store(delinquency_rows(spark, sf_dir)), path)
    return read_label_store(spark, path)


def label_store_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze, silver and gold label outputs for every date in one job; returns the labels."""
    paths = run_label_dates(spark, _ledger(spark, sf_dir), run_folder(spark, "label_backfill"))
    return read_label_store(spark, paths["gold"])


RERUN_DATE = _dt.date(2024, 7, 1)


def label_date_rerun(spark: SparkSession, sf_dir: str, date=RERUN_DATE) -> DataFrame:
    """Backfill every date, then rerun one date twice; returns the whole label store."""
    raw = _ledger(spark, sf_dir)
    root = run_folder(spark, "label_rerun")
    run_label_dates(spark, raw, root)
    run_label_dates(spark, raw, root, [date])
    paths = run_label_dates(spark, raw, root, [date])
    return read_label_store(spark, paths["gold"])


def loans_at_mob(spark: SparkSession, sf_dir: str, mob: int = D.LABEL_MOB) -> DataFrame:
    """Delinquency rows of loans at exactly ``mob`` months on book."""
    return filter_mob(delinquency_rows(spark, sf_dir), mob)


SLICE_DATES = (_dt.date(2024, 7, 1),)


def snapshot_slice(spark: SparkSession, sf_dir: str, dates=SLICE_DATES) -> DataFrame:
    """Raw ledger rows of the chosen snapshot dates, fields as delivered."""
    return snapshot_rows(_ledger(spark, sf_dir), dates).drop(DAY)


def enforce_ledger_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw ledger with its eleven columns read as their declared types; others pass through."""
    raw = _ledger(spark, sf_dir)
    others = [c for c in raw.columns if c not in D.LEDGER_COLUMNS]
    return enforce_schema(raw.select(*D.LEDGER_COLUMNS, *others), LEDGER_TYPES)


def inferred_schema_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The raw ledger written as header CSV and read back with types inferred from values.

    Dirty numbers keep a column as text, as the label extract sees it.
    """
    path = f"{run_folder(spark, 'inferred_scan')}/loan_daily_csv"
    _ledger(spark, sf_dir).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(path)
    return read_csv_inferred(spark, path)


def arrears_summary(rows: DataFrame) -> DataFrame:
    """Per snapshot date: rows, rows in arrears, rows without a dpd, overdue and balance totals."""
    return rows.groupBy(D.DATE).agg(
        F.count(F.lit(1)).alias("loan_rows"),
        F.count_if(F.col("dpd") > 0).alias("arrears_rows"),
        F.count_if(F.col("dpd").isNull()).alias("null_dpd_rows"),
        F.sum("overdue_amt").alias("overdue_total"),
        F.sum("balance").alias("balance_total"),
    ).withColumn("arrears_share", F.col("arrears_rows") / F.col("loan_rows"))


def portfolio_arrears_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per snapshot date: loans observed, loans in arrears, total overdue and total balance."""
    return arrears_summary(delinquency_rows(spark, sf_dir))


def vintage_curve(rows: DataFrame, dpd: int = D.LABEL_DPD) -> DataFrame:
    """Default rate by origination month and months on book, over distinct loan ids."""
    r = rows.where(F.col("loan_start_date").isNotNull()).select(
        F.trunc("loan_start_date", "month").alias("vintage"), "mob", "loan_id",
        (F.col("dpd") >= dpd).alias("bad"))
    # One row per distinct loan at each vintage and age before counting. Rows without a loan id stay
    # as one uncounted group, so that cells holding nothing else still get a row.
    per_loan = r.groupBy("vintage", "mob", "loan_id").agg(F.bool_or(F.coalesce("bad", F.lit(False))).alias("bad"))
    return per_loan.groupBy("vintage", "mob").agg(
        F.count("loan_id").alias("loans"), F.count_if(F.col("bad") & F.col("loan_id").isNotNull()).alias("defaulted"),
    ).withColumn(
        "default_rate", F.when(F.col("loans") > 0, F.col("defaulted") / F.col("loans"))
    )


def vintage_default_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Default rate by origination month and months on book."""
    return vintage_curve(delinquency_rows(spark, sf_dir))


def roll_rates(rows: DataFrame) -> DataFrame:
    """How often loans move from one number of missed instalments to another within a calendar month.

    A loan's state on a date is the largest number among its rows, so repeated rows count once. Dates at a month's end
    move to the next month's last day.
    """
    states = rows.where(F.col(D.LOAN).isNotNull()).groupBy(D.LOAN, D.DATE).agg(F.max("installments_missed").alias("missed_to"))
    before = states.select(D.LOAN, F.add_months(D.DATE, 1).alias(D.DATE), F.col("missed_to").alias("missed_from"))
    moves = before.join(states, [D.LOAN, D.DATE]).groupBy("missed_from", "missed_to").agg(F.count(F.lit(1)).alias("moves"))
    every = F.sum("moves").over(Window.partitionBy("missed_from"))  # one row per pair of states
    return moves.select("missed_from", "missed_to", "moves", (F.col("moves") / every).alias("share"))


def arrears_roll_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly moves of loans between numbers of missed instalments, to choose a default definition."""
    return roll_rates(delinquency_rows(spark, sf_dir))
