"""Lenient parsing of the raw text columns of the sales extracts.

Every parser returns NULL for text it does not accept instead of raising,
so a malformed extract row never fails a job, whatever the session's ANSI
setting. All of them are built-in expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain signed decimal: optional sign, digits, optional fraction. Currency
# symbols, thousands separators, blanks and empty text are rejected.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
PLAIN_DIGITS = r"^[0-9]+$"
MONTH_END_FORMAT = "MM/dd/yyyy"
MONTH_END_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
MISSING_KEY = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to decimal(precision, scale), rounding half up; NULL unless plain."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def parse_amount(c: Column | str) -> Column:
    """A money amount as decimal(20,2)."""
    return parse_decimal(c, 20, 2)


def parse_price(c: Column | str) -> Column:
    """A ticket price as decimal(10,2)."""
    return parse_decimal(c, 10, 2)


def parse_count(c: Column | str) -> Column:
    """Plain digits as bigint, anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DIGITS), c.try_cast("bigint"))


def parse_month_end(c: Column | str, fmt: str = MONTH_END_FORMAT) -> Column:
    """Exact MM/dd/yyyy text to a date; other shapes and impossible dates give NULL.

    The round trip through date_format rejects dates a lenient parser would
    roll over (02/30) and single-digit months or days.
    """
    c = _col(c)
    d = F.try_to_date(c, fmt)
    return F.when(c.rlike(MONTH_END_SHAPE) & (F.date_format(d, fmt) == c), d)


def normalize_key(c: Column | str, missing: str = MISSING_KEY) -> Column:
    """A join key as text; NULL or empty becomes a sentinel so missing keys match."""
    c = _col(c).cast("string")
    return F.when(c.isNull() | (c == ""), F.lit(missing)).otherwise(c)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a calendar month; NULL for a month outside 1-12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))


def fiscal_year_of(year: Column | str, month: Column | str, first_month: int = 9) -> Column:
    """Fiscal year named by the calendar year it ends in (September start by default)."""
    y, m = _col(year), _col(month)
    return (y + F.when(m >= first_month, 1).otherwise(0)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def zip5(c: Column | str) -> Column:
    """First five characters of a trimmed ZIP; NULL for NULL or empty text."""
    t = F.trim(_col(c))
    return F.when(t != "", F.substring(t, 1, 5))


def clean_zip(c: Column | str) -> Column:
    """Trimmed ZIP with a trailing '.0' removed (a float-formatted export); NULL if empty."""
    t = F.regexp_replace(F.trim(_col(c)), r"\.0$", "")
    return F.when(t != "", t)


def parse_grouped_count(c: Column | str) -> Column:
    """Digits with optional thousands commas (12,345) as bigint, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+(,[0-9]+)*$"), F.regexp_replace(c, ",", "").try_cast("bigint"))


def county_key(c: Column | str) -> Column:
    """County text for matching: trimmed, lower-cased, trailing ' county' removed."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), " county$", "")
