"""Parsing of the text fields found in landed order lines.

Landed values are dirty: padded and unpadded dates, surrounding spaces,
thousands separators, currency signs and spreadsheet error text. Each rule
here is a Spark expression that turns bad text into NULL instead of raising,
whatever the session's ANSI setting, so one bad line never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year with one- or two-digit month and day.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Year-month-day with a four-digit year, optionally followed by a time part.
ISO_DATE_PATTERN = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Integer text: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove surrounding space characters (not other whitespace)."""
    return F.trim(_col(c))


def repair_date(c: Column | str) -> Column:
    """Parse month/day/year text, padded or not, into a date.

    Surrounding spaces are ignored. Two-digit years, impossible dates such as
    2/30/2024, a time part, ISO text and NULL all give NULL.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def padded_date_text(d: Column | str) -> Column:
    """Fixed-width MM/dd/yyyy text of a date; NULL stays NULL."""
    return F.date_format(_col(d), "MM/dd/yyyy")


def iso_date(c: Column | str) -> Column:
    """What a pattern-free ISO parse gives: year-month-day, optional time part."""
    t = trim_spaces(c)
    head = F.regexp_extract(t, ISO_DATE_PATTERN, 1)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(head, "yyyy-M-d"))


def to_float32(c: Column | str) -> Column:
    """Text to a 32-bit float.

    Only plain decimal text after trimming is read; 'NaN' gives NaN and
    anything else (thousands separators, '$', '%', 'n/a', '#VALUE!', '-')
    gives NULL.
    """
    t = trim_spaces(c)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))
        .when(t == F.lit("NaN"), F.lit(float("nan")).cast("float"))
    )


def to_int_truncated(c: Column | str) -> Column:
    """Number text truncated toward zero to a 32-bit integer, else NULL.

    '2.5' gives 2 and '-2.5' gives -2; text out of the integer range gives NULL.
    """
    t = trim_spaces(c)
    # Cutting the fraction off the text truncates at any number of decimals.
    whole = F.regexp_replace(t, "[.].*", "")
    return F.when(t.rlike("^[+-]?[.][0-9]+$"), F.lit(0)).when(t.rlike(DECIMAL_PATTERN), whole.try_cast("int"))


def is_integer_text(c: Column | str) -> Column:
    """True when the trimmed text is an integer that fits 32 bits."""
    t = trim_spaces(c)
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))
