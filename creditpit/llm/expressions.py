"""Column helpers for expressions over arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def constant_array(values, kind: str) -> Column:
    """A fixed list of numbers as an array that is built once, when the query is planned."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")
