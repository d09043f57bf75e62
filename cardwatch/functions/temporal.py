"""Parsing and printing of event times.

Inputs carry times as text in several shapes.  Only ISO-8601 date-times are
accepted: a date, 'T' or a space, a time with seconds, an optional fraction
and an optional zone ('Z' or an offset).  Text without a zone is UTC, which
holds because jobs pin the session zone to UTC.  Anything else -- day-first
dates, bare dates, impossible calendar dates -- becomes NULL instead of
failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 date-time text to a timestamp; NULL for any other text."""
    return F.when(text.rlike(ISO_DATETIME_PATTERN), text.try_cast("timestamp"))


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; NULL for other shapes and impossible dates."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when nonzero.

    This is Spark's own timestamp-to-text rendering; it strips trailing zeros
    of the fraction.  The session zone must be UTC (see ``pin_utc``).
    """
    return ts.cast("string")


def event_date(ts: Column) -> Column:
    """The UTC calendar day of an event time."""
    return F.to_date(ts)
