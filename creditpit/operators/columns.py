"""Projections, filters, schema enforcement and fills."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditpit import defaults as D
from creditpit.functions import parse_date, plain_int, plain_number

_NUMERIC = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.ShortType, T.ByteType,
            T.DecimalType)


def project(df: DataFrame, keep=None, drop=None) -> DataFrame:
    """Keep the named columns in the given order, or drop the named ones."""
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the numeric (``'numeric'``), double (``'double'``) or text (``'string'``) columns."""
    out = []
    for f in df.schema.fields:
        t = f.dataType
        if kind == "numeric" and isinstance(t, _NUMERIC):
            out.append(f.name)
        elif kind == "double" and isinstance(t, T.DoubleType):
            out.append(f.name)
        elif kind == "string" and isinstance(t, T.StringType):
            out.append(f.name)
    return out


def filter_snapshot(df: DataFrame, dates, column: str = D.DATE) -> DataFrame:
    """Rows whose date column is one of ``dates``; a date is compared with date literals."""
    values = [d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)
              for d in (dates if isinstance(dates, (list, tuple, set)) else [dates])]
    return df.where(F.col(column).isin(values))


def filter_mob(df: DataFrame, mob: int, column: str = "mob") -> DataFrame:
    """Rows at exactly ``mob`` months on book."""
    return df.where(F.col(column) == mob)


def drop_null_keys(df: DataFrame, keys=D.KEY) -> DataFrame:
    """Drop rows where any key part is null."""
    return df.dropna(subset=list(keys))


# Declared ledger types: text kept, exact dates, 32-bit integers, money as doubles.
LEDGER_TYPES = {
    "loan_id": "string",
    "Customer_ID": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "double",
    "due_amt": "double",
    "paid_amt": "double",
    "overdue_amt": "double",
    "balance": "double",
    "snapshot_date": "date",
}

_READERS = {
    "string": lambda c: F.col(c),
    "date": parse_date,
    "int": plain_int,
    "double": plain_number,
}


def enforce_schema(df: DataFrame, schema: dict = LEDGER_TYPES) -> DataFrame:
    """Read each declared column as its type without scrubbing; other columns pass through.

    A value that is not a plain number or an exact date becomes null; nothing is dropped.
    """
    return df.withColumns(
        {name: _READERS[kind](name).cast(kind) for name, kind in schema.items() if name in df.columns}
    )


def fill_numeric(df: DataFrame, value=0) -> DataFrame:
    """Zero-fill every numeric column (for doubles, NaN as well as null)."""
    return df.fillna(value, subset=columns_of_kind(df, "numeric"))


def fill_columns(df: DataFrame, values: dict) -> DataFrame:
    """Fill only the named columns (for doubles, NaN as well as null)."""
    return df.fillna(values)


def unpivot_values(df: DataFrame, columns, value_type: str = "double",
                   ids=(), name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form ``(*ids, column_name, value)`` of the named columns, one row per cell."""
    return df.unpivot(
        list(ids), [F.col(c).cast(value_type).alias(c) for c in columns], name, value
    )
