"""Column functions for loan age, arrears and default labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditpit.functions.util import as_column


def months_on_book(installment_num) -> Column:
    """Months on book is the instalment number, not a date difference."""
    return as_column(installment_num).cast("int")


def installments_missed(overdue, due) -> Column:
    """Ceiling of overdue / due, computed exactly on decimals; null when undefined.

    Both inputs are decimals. The quotient is rounded by Spark's decimal division,
    so the ceiling is corrected with an exact multiplication: the result is the
    smallest whole n with n * due >= overdue (or <= when due is negative).
    Counts beyond 32 bits are held at the largest one. Callers zero-fill the null.
    """
    a = as_column(overdue)
    b = as_column(due)
    q = F.ceil(F.try_divide(a, b))
    qb = F.try_multiply(q, b)
    short = ((b > 0) & (qb < a)) | ((b < 0) & (qb > a))
    n = F.when(short, q + 1).otherwise(q)
    most = (1 << 31) - 1
    held = F.when(n > most, most).when(n < -most, -most).otherwise(n)
    return F.when(b != 0, held.try_cast("int"))


def first_missed_date(snapshot_date, missed) -> Column:
    """The snapshot date minus ``missed`` calendar months when positive, else null.

    Dates stop at the first month of year 1, the earliest that every reader can hold.
    """
    m, day = as_column(missed), as_column(snapshot_date)
    earliest = 12 * (F.year(day) - 1) + F.month(day) - 1
    return F.when(m > 0, F.add_months(day, -F.least(m, earliest)))


def days_past_due(snapshot_date, first_missed, overdue) -> Column:
    """Days since the first missed instalment when money is overdue, else 0.

    Overdue money with no first-miss date (nothing was due) gives null.
    """
    return (
        F.when(as_column(overdue) > 0, F.datediff(as_column(snapshot_date), as_column(first_missed)))
        .otherwise(0)
        .cast("int")
    )


def default_label(dpd_col, dpd: int) -> Column:
    """1 when days past due reach the threshold, else 0; a null gives 0."""
    return F.when(as_column(dpd_col) >= dpd, 1).otherwise(0).cast("int")


def label_definition(dpd: int, mob: int) -> Column:
    """Constant tag naming the label, such as ``30dpd_6mob``."""
    return F.lit(f"{dpd}dpd_{mob}mob")


def debt_to_income(debt, income) -> Column:
    """``debt / (income + 1)``; null when either side is null."""
    return F.try_divide(as_column(debt), as_column(income) + 1)
