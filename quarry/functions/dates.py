"""Date parsing and bucketing expressions.

Parsing is strict: the whole text must have the expected shape (no outer
spaces), and impossible dates (31/02/21, month 13) give null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported layouts. ISO with one- or two-digit month and day, and day-first
# with a two-digit year. Two-digit years 69-99 are 1969-1999, 00-68 are
# 2000-2068 (the POSIX %y convention).
ISO_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
TWO_DIGIT_YEAR_PIVOT = 69


def _from_parts(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("timestamp_ntz")


def parse_iso_date(text: Column) -> Column:
    """``yyyy-m-d`` text to a midnight TIMESTAMP_NTZ, or null."""
    ok = text.rlike(ISO_PATTERN)
    parsed = _from_parts(F.regexp_extract(text, ISO_PATTERN, 1),
                         F.regexp_extract(text, ISO_PATTERN, 2),
                         F.regexp_extract(text, ISO_PATTERN, 3))
    return F.when(ok, parsed)


def parse_day_first_date(text: Column) -> Column:
    """``d/m/yy`` text to a midnight TIMESTAMP_NTZ, or null (yy 69-99 is 19yy)."""
    ok = text.rlike(DAY_FIRST_PATTERN)
    yy = F.regexp_extract(text, DAY_FIRST_PATTERN, 3).cast("int")
    year = F.when(yy >= TWO_DIGIT_YEAR_PIVOT, yy + 1900).otherwise(yy + 2000)
    parsed = _from_parts(year,
                         F.regexp_extract(text, DAY_FIRST_PATTERN, 2),
                         F.regexp_extract(text, DAY_FIRST_PATTERN, 1))
    return F.when(ok, parsed)


DATE_PARSERS = {
    "yyyy-M-d": parse_iso_date,
    "d/M/yy": parse_day_first_date,
}


def parse_date(text: Column, date_format: str) -> Column:
    """Parse text by one of the supported layouts (``yyyy-M-d`` or ``d/M/yy``)."""
    try:
        return DATE_PARSERS[date_format](text)
    except KeyError:
        raise ValueError(f"unsupported date format {date_format!r}") from None


def parse_date_by(text: Column, format_col: Column) -> Column:
    """Parse text with a per-row layout name held in ``format_col``."""
    expr = F.lit(None).cast("timestamp_ntz")
    for name, parser in DATE_PARSERS.items():
        expr = F.when(format_col == name, parser(text)).otherwise(expr)
    return expr


def month_bucket(ts: Column) -> Column:
    """First day of the value's month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")
