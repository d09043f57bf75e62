"""Column-level helpers built from Spark's built-in functions (JVM side, codegen-friendly)."""

from cardwatch.functions.temporal import event_date, parse_iso_date, parse_iso_timestamp, utc_text
from cardwatch.functions.text import (format_money, format_percent, full_name, html_escape,
                                      trim_spaces)
from cardwatch.functions.ids import alert_id

__all__ = [
    "alert_id", "event_date", "format_money", "format_percent", "full_name", "html_escape",
    "parse_iso_date", "parse_iso_timestamp", "trim_spaces", "utc_text",
]
