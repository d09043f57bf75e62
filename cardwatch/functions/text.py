"""Text helpers: trimming, names, HTML escaping and money formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing space characters; tabs and other whitespace stay."""
    return F.trim(text)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, skipping NULLs; '' when both are NULL."""
    return F.concat_ws(" ", first, last)


# Characters replaced when a value is placed into HTML, with their entities.
# '&' must be replaced first so that the other entities are not re-escaped.
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def html_escape(text: Column) -> Column:
    """Escape a value for HTML text and attribute positions."""
    out = text
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def format_money(amount: Column) -> Column:
    """Thousands separators and two decimals: 12345.5 -> '12,345.50'."""
    return F.format_number(amount, 2)


def format_percent(percent: Column) -> Column:
    """One decimal and no separators: 1500 -> '1500.0'."""
    return F.regexp_replace(F.format_number(percent, 1), ",", "")


def or_na(text: Column) -> Column:
    """Print NULL as 'n/a'."""
    return F.coalesce(text, F.lit("n/a"))
