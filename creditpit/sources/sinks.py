"""Writers for stored layers.

Whole tables are replaced with an overwrite; date-partitioned outputs replace only
the dates they are given, through Spark's dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from creditpit import defaults as D


def stamp_ingestion(df: DataFrame, at=None, column: str = "ingestion_timestamp") -> DataFrame:
    """Add the load time, one value for the whole load; ``at`` fixes it for repeatable runs."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_snapshots(df: DataFrame, path: str, column: str = D.DATE, dates=None,
                    fmt: str = "parquet") -> None:
    """Replace the date partitions present in ``df``, leaving other dates as they are.

    When ``dates`` is given, those partitions are replaced even if ``df`` has no rows for
    them: a date that now has no rows is emptied, as a rerun of that date must do. Rows are
    gathered by date first, large dates over several tasks, so that the number of files
    follows the size of the dates and not the number of tasks.
    """
    df = df.hint("rebalance", column)
    written = None
    if dates is not None:
        # The dates actually written are gathered during the write (a set bounded by the
        # calendar), so finding the empty ones costs no second pass.
        written = Observation()
        df = df.observe(written, F.collect_set(column).alias("dates"))
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )
    if fmt == "csv":
        writer = _csv_text_exact(writer)
    writer.format(fmt).save(path)
    if dates is not None:
        _empty_missing_dates(df, path, column, dates, fmt, set(written.get["dates"] or []))


def write_snapshots_csv(df: DataFrame, path: str, column: str = D.DATE, dates=None) -> None:
    """One header CSV folder per date, written by the executors."""
    write_snapshots(df, path, column=column, dates=dates, fmt="csv")


def _empty_missing_dates(df: DataFrame, path: str, column: str, dates, fmt: str, present: set) -> None:
    """Overwrite each named date that had no rows with an empty output of the same schema."""
    wanted = [_as_date(d) for d in (dates if isinstance(dates, (list, tuple, set)) else [dates])]
    empty = df.limit(0).drop(column)
    for d in wanted:
        if d in present:
            continue
        writer = empty.write.mode("overwrite")
        if fmt == "csv":
            writer = _csv_text_exact(writer)
        writer.format(fmt).save(f"{path.rstrip('/')}/{column}={d.isoformat()}")


def _csv_text_exact(io):
    """Header CSV that keeps every field's text as given: no trimming, nulls apart from ''."""
    return (io.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def _as_date(d):
    if isinstance(d, str):
        return _dt.date.fromisoformat(d)
    return d
