"""Column → Column functions: parsing dirty text and credit arithmetic."""

from creditpit.functions.credit import (
    days_past_due,
    debt_to_income,
    default_label,
    first_missed_date,
    installments_missed,
    label_definition,
    months_on_book,
)
from creditpit.functions.parsing import (
    clean_identifier,
    clean_int,
    clean_number,
    clean_numbers,
    parse_date,
    plain_int,
    plain_number,
    scrub,
    time_index,
    to_double,
    to_doubles,
    whole_units,
    to_int,
)

__all__ = [
    "clean_identifier", "clean_int", "clean_number", "clean_numbers", "days_past_due", "debt_to_income",
    "default_label", "first_missed_date", "installments_missed", "label_definition",
    "months_on_book", "parse_date", "plain_int", "plain_number", "scrub",
    "time_index", "to_double", "to_doubles", "to_int", "whole_units",
]
