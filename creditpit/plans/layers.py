"""Bronze landing and the full feature run: bronze → silver → gold, persisted per layer.

Layers talk to each other only through stored Parquet tables, so every layer is a
separate, restartable job whose lineage starts at the previous layer's files.
Row counts are gathered with ``observe`` while writing instead of recounting.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from creditpit import defaults as D
from creditpit.sources.sinks import stamp_ingestion, write_table
from creditpit.sources.tables import read_sources, read_table, table_path
from creditpit.workspace import run_folder

log = logging.getLogger(__name__)

SILVER_TABLES = ("silver_clickstream", "silver_customer_profile", "silver_loan_ledger")
GOLD_TABLE = "gold_feature_store"
# Names the run status reports for each stored table.
STATUS_NAMES = {
    "silver_clickstream": "clickstream",
    "silver_customer_profile": "profile",
    "silver_loan_ledger": "loans",
    GOLD_TABLE: "features",
}


def write_counted(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` and return the number of rows written."""
    obs = Observation()
    write_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return int(obs.get["rows"])


def write_and_read(spark: SparkSession, df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Persist ``df`` as table ``name`` (in a fresh run folder by default) and scan it back."""
    folder = folder or run_folder(spark, name)
    path = table_path(folder, name)
    write_table(df, path)
    return read_table(spark, path)


def log_anomalies(report: DataFrame) -> list:
    """Log each rule's rate and severity; the rows are returned, nothing is raised."""
    rows = report.collect()
    for r in rows:
        log.info("quality %s on %s: %d/%d bad (%.4f) %s", r.rule, r.table_name, r.bad_rows,
                 r.total_rows, r.bad_rate, r.severity)
    return rows


def bronze_rows(name: str, df: DataFrame) -> DataFrame:
    """A bronze table in the common shape: key text plus every other field in a map."""
    others = [c for c in df.columns if c not in (D.CUSTOMER, D.DATE, "ingestion_timestamp")]
    pairs = [x for c in others for x in (F.lit(c), F.col(c).cast("string"))]
    return df.select(
        F.lit(name).alias("source"), F.col(D.CUSTOMER).cast("string").alias(D.CUSTOMER),
        F.col(D.DATE).cast("string").alias(D.DATE),
        F.create_map(*pairs).alias("fields"), F.col("ingestion_timestamp"),
    )


def land_sources(spark: SparkSession, source_dir: str, bronze_dir: str, names=D.SOURCES, at=None):
    """Land each raw source unchanged as a bronze Parquet table stamped with its load time.

    A missing source is skipped and reported. Returns ``[(name, status, rows)]``.
    """
    present = read_sources(spark, source_dir, names)
    status = []
    for name in names:
        if name not in present:
            log.warning("bronze: source %s is missing, skipped", name)
            status.append((name, "skipped", None))
            continue
        raw = present[name]
        stamped = stamp_ingestion(raw.select(*[F.col(c).cast("string") for c in raw.columns]), at)
        rows = write_counted(stamped, table_path(bronze_dir, f"bronze_{name}"))
        status.append((name, "written", rows))
    return status


def read_bronze(spark: SparkSession, bronze_dir: str, names=D.SOURCES) -> dict[str, DataFrame]:
    """The bronze tables present, without their ingestion time, by source name."""
    out = {}
    found = read_sources(spark, bronze_dir, [f"bronze_{n}" for n in names])
    for n in names:
        df = found.get(f"bronze_{n}")
        if df is not None:
            out[n] = df.drop("ingestion_timestamp")
    return out


def run_feature_layers(spark: SparkSession, source_dir: str, root: str, cutoff=D.OOT_CUTOFF, at=None):
    """Bronze, then silver, then gold, each persisted under ``root``.

    Returns ``[(layer, table_name, status, rows)]``. Silver skips a table whose inputs are
    missing; gold needs all three silver tables.
    """
    from creditpit.plans.gold import feature_store
    from creditpit.plans.silver import (
        profile_anomalies,
        silver_clickstream_table,
        silver_loans_table,
        silver_profile_table,
    )

    bronze_dir, silver_dir, gold_dir = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    out = [("bronze", n, s, r) for n, s, r in land_sources(spark, source_dir, bronze_dir, at=at)]
    bronze = read_bronze(spark, bronze_dir)

    jobs = {
        "silver_clickstream": ((D.CLICKSTREAM,), lambda b: silver_clickstream_table(b[D.CLICKSTREAM])),
        "silver_customer_profile": ((D.ATTRIBUTES, D.FINANCIALS),
                                    lambda b: silver_profile_table(b[D.ATTRIBUTES], b[D.FINANCIALS])),
        "silver_loan_ledger": ((D.LEDGER,), lambda b: silver_loans_table(b[D.LEDGER])),
    }
    written = {}
    for name, (needs, build) in jobs.items():
        if not all(n in bronze for n in needs):
            out.append(("silver", STATUS_NAMES[name], "skipped", None))
            continue
        if name == "silver_customer_profile":
            log_anomalies(profile_anomalies(bronze[D.ATTRIBUTES], bronze[D.FINANCIALS]))
        path = table_path(silver_dir, name)
        out.append(("silver", STATUS_NAMES[name], "written", write_counted(build(bronze), path)))
        written[name] = path

    if all(n in written for n in SILVER_TABLES):
        gold = feature_store(
            read_table(spark, written["silver_loan_ledger"]),
            read_table(spark, written["silver_customer_profile"]),
            read_table(spark, written["silver_clickstream"]),
            cutoff=cutoff,
        )
        out.append(("gold", STATUS_NAMES[GOLD_TABLE], "written",
                    write_counted(gold, table_path(gold_dir, GOLD_TABLE))))
    else:
        out.append(("gold", STATUS_NAMES[GOLD_TABLE], "skipped", None))
    return out


# ---------------------------------------------------------------- queries

def land_bronze_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the four sources as bronze tables and return every landed row in one shape."""
    bronze_dir = f"{run_folder(spark, 'bronze')}/bronze"
    status = land_sources(spark, sf_dir, bronze_dir)
    for name, st, rows in status:
        log.info("bronze %s: %s, %s rows", name, st, rows)
    found = read_sources(spark, bronze_dir, [f"bronze_{n}" for n, s, _ in status if s == "written"])
    parts = [bronze_rows(n[len("bronze_"):], df) for n, df in found.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_run_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all feature layers on the raw tables and report each table's status and rows."""
    rows = run_feature_layers(spark, sf_dir, run_folder(spark, "feature_run"))
    return spark.createDataFrame(rows, "layer string, table_name string, status string, rows bigint")
