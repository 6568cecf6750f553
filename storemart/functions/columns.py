"""Reusable `Column` builders: code cleaning, till-time parsing, fiscal calendar
arithmetic and safe ratios.

Everything here is a composition of `pyspark.sql.functions`, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemart.config import DEFAULT, Settings

MONEY = "decimal(18,2)"

# Till time formats, tried in this order: day-first without seconds, then ISO with seconds.
DAY_FIRST = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
ISO_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: str | Column) -> Column:
    """Store code as the master writes it: trimmed, dashes removed, upper case."""
    return F.upper(F.replace(F.trim(_col(c)), F.lit("-"), F.lit("")))


def clean_upper(c: str | Column) -> Column:
    """Trimmed and upper-cased; used for item codes and transaction types."""
    return F.upper(F.trim(_col(c)))


def money(c: str | Column) -> Column:
    """Strict cast to decimal(18,2): malformed text raises instead of becoming NULL."""
    return _col(c).cast(MONEY)


def to_int(c: str | Column) -> Column:
    """Strict cast to int: malformed text raises instead of becoming NULL."""
    return _col(c).cast("int")


def _digits(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).cast("int")


def parse_till_time(c: str | Column) -> Column:
    """Wall-clock till time as TIMESTAMP_NTZ, or NULL when no known format fits.

    Tries `dd/MM/yyyy HH:mm` (day first) and then `yyyy-MM-dd HH:mm:ss`. Each
    format is recognised by its exact shape, its digits are read from fixed
    positions and assembled with `try_make_timestamp_ntz`. So the session time
    zone and daylight-saving gaps can never move a till time, an impossible
    date such as 31 February gives NULL, and no row ever reaches a parser for
    the other format (which would cost an exception per row).
    """
    c = _col(c)
    day_first = F.try_make_timestamp_ntz(
        _digits(c, 7, 4), _digits(c, 4, 2), _digits(c, 1, 2), _digits(c, 12, 2), _digits(c, 15, 2), F.lit(0)
    )
    iso = F.try_make_timestamp_ntz(
        _digits(c, 1, 4), _digits(c, 6, 2), _digits(c, 9, 2), _digits(c, 12, 2), _digits(c, 15, 2), _digits(c, 18, 2)
    )
    return F.when(c.rlike(DAY_FIRST), day_first).when(c.rlike(ISO_SECONDS), iso)


def fiscal_year_no(d: str | Column, s: Settings = DEFAULT) -> Column:
    """Fiscal year a date falls in, named for the calendar year it ends in."""
    d = _col(d)
    if s.first_fiscal_month == 1:
        return F.year(d)
    return F.year(d) + F.when(F.month(d) >= s.first_fiscal_month, 1).otherwise(0)


def fiscal_month_no(d: str | Column, s: Settings = DEFAULT) -> Column:
    """1 for the first month of the fiscal year through 12."""
    return F.pmod(F.month(_col(d)) - s.first_fiscal_month, F.lit(12)) + 1


def fiscal_half(d: str | Column, s: Settings = DEFAULT) -> Column:
    return F.when(fiscal_month_no(d, s) <= 6, F.lit("H1")).otherwise(F.lit("H2"))


def fiscal_year_label(fy: str | Column) -> Column:
    """'FY' and the last two digits of the fiscal year number, e.g. FY24."""
    return F.concat(F.lit("FY"), F.lpad(F.pmod(_col(fy), F.lit(100)).cast("string"), 2, "0"))


def fiscal_year_start(fy: str | Column, s: Settings = DEFAULT) -> Column:
    """First day of a fiscal year given its number."""
    fy = _col(fy)
    start_year = fy if s.first_fiscal_month == 1 else fy - 1
    return F.make_date(start_year, F.lit(s.first_fiscal_month), F.lit(1))


def iso_weekday(d: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_col(d)) + 1


def shift_year(d: str | Column) -> Column:
    """The same date one year later; 29 February becomes 28 February."""
    return F.add_months(_col(d), 12)


def excl_vat(incl_sum: str | Column, s: Settings = DEFAULT) -> Column:
    """Remove VAT from an exact incl-VAT sum, once, after summing."""
    return _col(incl_sum).cast("double") / F.lit(s.vat_divisor)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
