"""Column functions that turn source text into typed values.

Every function here is a plain Spark expression (no UDF), safe under ANSI
mode: text that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that the source files use for "no value".
MISSING_TOKENS = ("", "NaN", "NA", "N/A", "null", "NULL")

# Patterns end in \z: Java's $ would also match before a final newline.
# Integer text, optionally written with a trailing ".0" (as exported floats are).
INTEGER_TEXT = r"^[0-9]+(\.0)?\z"
# Plain decimal: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Day/month/4-digit-year with one- or two-digit day and month.
DMY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """True when the cell holds a value (the negation of :func:`is_missing`)."""
    return ~is_missing(c)


def blank_to_null(c: Column | str) -> Column:
    """The cell, or NULL when it is a missing-value token."""
    c = _col(c)
    return F.when(present(c), c)


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def parse_int(c: Column | str) -> Column:
    """Integer text with an optional '.0' as int; anything else NULL ('3.0' gives 3)."""
    c = _col(c)
    digits = F.regexp_replace(c, r"\.0\z", "")
    return F.when(is_integer_text(c), digits.try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text as a decimal(38,10); anything else NULL.

    Text that is too long for the type keeps its order and rounding: nonzero
    digits after the ninth decimal count as a one in the tenth, and numbers of
    over 20 digits as 10 ** 20.
    """
    c = _col(c)
    most = F.when(c.startswith("-"), F.lit(f"-{10**20}")).otherwise(F.lit(f"{10**20}")).cast("decimal(38,10)")
    short = F.regexp_replace(c, r"(\.[0-9]{9})[0-9]*[1-9][0-9]*\z", "$11")
    return F.when(c.rlike(r"^-?0*[1-9][0-9]{20,}(\.[0-9]+)?\z"), most).when(is_plain_decimal(c), short.try_cast("decimal(38,10)"))


def parse_double(c: Column | str) -> Column:
    """Plain decimal text as a double; anything else NULL."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def within(value: Column, lo, hi) -> Column:
    """The value when it lies in [lo, hi], else NULL (the row is kept)."""
    return F.when(value.between(F.lit(lo), F.lit(hi)), value)


def parse_price(c: Column | str, lo: int = 0, hi: int = 10000) -> Column:
    """Nightly price in cents precision.

    The range test runs on the exact parsed value, before rounding half up to
    cents, so '10000.004' is out of range rather than rounded into it.
    """
    exact = parse_decimal(c)
    return F.round(within(exact, lo, hi), 2).cast("decimal(18,2)")


def parse_score(c: Column | str, hi: int) -> Column:
    """Review score as a double, NULL outside 0..hi."""
    return within(parse_double(c), 0, hi)


def parse_ymd(c: Column | str) -> Column:
    """Year-month-day date ('yyyy-M-d'); NULL when the text is not a valid date."""
    return F.try_to_date(_col(c), "yyyy-M-d")


def parse_dmy(c: Column | str) -> Column:
    """Day/month/4-digit-year date; NULL for other layouts and impossible days."""
    c = _col(c)
    return F.when(c.rlike(DMY_TEXT), F.try_to_date(c, "d/M/yyyy"))


def parse_flag_nullable(c: Column | str) -> Column:
    """'t' true, 'f' false, anything else NULL."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def parse_flag(c: Column | str) -> Column:
    """'t' true; anything else, NULL included, false."""
    return _col(c).eqNullSafe("t")


def is_flag_text(c: Column | str) -> Column:
    return _col(c).isin("t", "f")


def extract_code(c: Column | str) -> Column:
    """All non-digits removed, then read as an integer: 'LGA10050' gives 10050."""
    return F.regexp_replace(_col(c), r"[^0-9]", "").try_cast("int")


def file_month(source_file: Column | str) -> Column:
    """First day of the month named by a 'MM_YYYY.csv' file name."""
    c = _col(source_file)
    mm = F.regexp_extract(c, r"^([0-9]{2})_([0-9]{4})\.csv$", 1)
    yyyy = F.regexp_extract(c, r"^([0-9]{2})_([0-9]{4})\.csv$", 2)
    return F.try_to_date(F.concat_ws("-", yyyy, mm, F.lit("01")), "yyyy-MM-dd")


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")
