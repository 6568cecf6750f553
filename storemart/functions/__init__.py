"""Column expressions shared by the operators. All are built-in Spark functions."""

from storemart.functions.columns import (
    clean_code,
    clean_upper,
    excl_vat,
    fiscal_half,
    fiscal_month_no,
    fiscal_year_label,
    fiscal_year_no,
    fiscal_year_start,
    iso_weekday,
    money,
    parse_till_time,
    ratio,
    shift_year,
    to_int,
)

__all__ = [
    "clean_code",
    "clean_upper",
    "excl_vat",
    "fiscal_half",
    "fiscal_month_no",
    "fiscal_year_label",
    "fiscal_year_no",
    "fiscal_year_start",
    "iso_weekday",
    "money",
    "parse_till_time",
    "ratio",
    "shift_year",
    "to_int",
]
