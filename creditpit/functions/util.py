"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    """Accept a column name or a ``Column``."""
    return F.col(c) if isinstance(c, str) else c


def nulls_last_key(cols) -> list[Column]:
    """Ascending, nulls-last sort keys for the named columns."""
    return [F.col(c).asc_nulls_last() for c in cols]
