"""Column functions that read dirty source text as typed values.

All of them are built from Spark's own expressions and ``try_*`` casts, so they
stay inside whole-stage code generation and give the same result whether or not
the session runs in ANSI mode.

Most delivered values are already clean, so each reader first checks whether the text
holds only the characters a number may hold, and only then casts. For such text Spark's
cast accepts exactly the decimal forms ``-?(d+.?d*|.d+)`` (with ``+`` too where allowed).
``clean_numbers`` and ``to_doubles`` read many columns of a row and check them all at once.

The expressions are kept short on purpose: the JVM does not compile a generated method of
8,000 bytes or more, and a table with twenty such columns then takes twice the time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditpit.functions.util import as_column

# What scrubbing deletes, and text that holds only the characters of a plain number.
_JUNK = r"[^0-9.\-]"
_PLAIN = r"^[0-9.+\-]*\z"
_PLAIN_OR_NAN = r"^([0-9.+\-]*|NaN)\z"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _only(c: Column, chars: str) -> Column:
    """True when every character of the text is one of ``chars`` (the empty text included)."""
    return F.translate(c, chars, "") == ""


def scrub(c) -> Column:
    """Delete every character but ASCII digits, ``.`` and ``-``."""
    c = as_column(c)
    return F.when(c.rlike(_JUNK), F.regexp_replace(c, _JUNK, "")).otherwise(c)


def clean_number(c) -> Column:
    """Scrub, then read as a double; null when what is left is not a number.

    ``'23_'`` gives 23, ``'__10000__'`` 10000, ``'1,234.5'`` 1234.5 and ``'1e5'`` 15;
    ``'_'``, ``'.'``, ``'1.2.3'`` and ``'1-2'`` give null.
    """
    return scrub(c).try_cast("double")


def clean_numbers(columns) -> list[Column]:
    """``clean_number`` of each column; a row without junk in any of them is checked only once."""
    dirty = F.concat_ws("", *columns).rlike(_JUNK)
    return [F.when(dirty, F.regexp_replace(c, _JUNK, "")).otherwise(as_column(c)).try_cast("double").alias(c) for c in columns]


def to_int(d) -> Column:
    """Truncate a double toward zero; null outside the 32-bit range."""
    d = as_column(d)
    return F.when((d > _INT_MIN - 1) & (d < _INT_MAX + 1), d.cast("int"))


def clean_int(c) -> Column:
    """``clean_number`` truncated toward zero to a 32-bit integer (``'-0.9'`` gives 0)."""
    return to_int(clean_number(c))


def clean_identifier(c) -> Column:
    """Keep only ASCII digits and ``-``; junk may leave an empty string, which is not null."""
    c = as_column(c)
    return F.when(_only(c, "0123456789-"), c).otherwise(F.regexp_replace(c, r"[^0-9\-]", ""))


def plain_number(c) -> Column:
    """Read text as a double only when it is a plain decimal number, else null.

    No scrubbing: ``'1200_'`` is null.
    """
    c = as_column(c)
    return F.when(c.rlike(_PLAIN), c.try_cast("double"))


def plain_int(c) -> Column:
    """A plain decimal number truncated toward zero to a 32-bit integer."""
    return to_int(plain_number(c))


def whole_units(*columns) -> list[Column]:
    """Plain decimal numbers as whole numbers of one common unit, so that their ratio is exact.

    The unit is the last decimal place that any of the row's values has: 1.5 and 0.25 are 150
    and 25. Text that is no plain number, or has more than 38 digits then, is null.
    """
    texts = [as_column(c) for c in columns]
    places = [F.when(F.contains(c, F.lit(".")), F.length(F.substring_index(c, ".", -1))).otherwise(0) for c in texts]
    most = F.greatest(*places, F.lit(0))
    return [F.when(plain_number(c).isNotNull(),
                   F.concat(F.replace(c, F.lit("."), F.lit("")), F.repeat(F.lit("0"), most - n)).try_cast("decimal(38,0)"))
            for c, n in zip(texts, places)]


def to_double(c) -> Column:
    """Read activity scores: a plain number, or ``'NaN'`` as NaN; anything else is null."""
    c = as_column(c)
    return F.when(c.rlike(_PLAIN_OR_NAN), c.try_cast("double"))


def to_doubles(columns) -> list[Column]:
    """``to_double`` of each column; a row of plain numbers is checked only once."""
    plain = F.concat_ws("", *columns).rlike(_PLAIN)
    return [F.when(plain | F.col(c).rlike(_PLAIN_OR_NAN), F.col(c).try_cast("double")).alias(c) for c in columns]


def parse_date(c) -> Column:
    """Parse an exact ``yyyy-MM-dd`` calendar date; any other form or a bad day gives null.

    The date must read back as the text it came from, so ``2024-7-1``, ``2024/07/01``, surrounding
    blanks and five-digit years are null.
    """
    c = as_column(c).cast("string")
    date = c.try_cast("date")
    return F.when((F.length(c) == 10) & (date.cast("string") == c), date)


def time_index(c) -> Column:
    """Days since the epoch, for range frames; independent of the session time zone."""
    return F.unix_date(as_column(c))
