"""Readers for raw sources and stored layers."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from creditpit import defaults as D


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan; filters and projections reach the scan through Catalyst."""
    return spark.read.parquet(path)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw source delivered as a Parquet table of text columns."""
    return read_table(spark, table_path(folder, name))


def try_read_source(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One raw source delivered as ``<name>.parquet`` or else ``<name>.csv``; None when both are missing."""
    for read in (lambda: read_source(spark, folder, name),
                 lambda: read_csv_raw(spark, os.path.join(folder, f"{name}.csv"))):
        try:
            return read()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    return None


def read_sources(spark: SparkSession, folder: str, names=D.SOURCES) -> dict[str, DataFrame]:
    """The raw sources present under ``folder``, by name; missing ones are left out."""
    out = {}
    for name in names:
        df = try_read_source(spark, folder, name)
        if df is not None:
            out[name] = df
    return out


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as nullable text, as delivered."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the values (one extra pass over the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_snapshot(spark: SparkSession, path: str, dates, fmt: str = "parquet",
                  column: str = D.DATE) -> DataFrame:
    """Rows of the named dates from a table partitioned by ``column``.

    The filter is on the partition column, so only those dates' folders are listed and read.
    """
    reader = spark.read.option("basePath", path)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.format(fmt).load(path)
    return df.where(F.col(column).isin([_as_date(d) for d in _as_list(dates)]))


def _as_list(dates):
    return list(dates) if isinstance(dates, (list, tuple, set)) else [dates]


def _as_date(d):
    if isinstance(d, str):
        return _dt.date.fromisoformat(d)
    return d
