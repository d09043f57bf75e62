"""Strict parsing of texts that should hold exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_object(text: Column, kind: str) -> Column:
    """``text`` read as ``kind`` (a struct or map type); NULL unless it is exactly one JSON object.

    The text is read as the only element of an array, so that anything before or after the
    object spoils the parse.  Single quotes are no JSON.
    """
    whole = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})
    return F.get(F.filter(F.array(whole), lambda found: F.size(found) == 1), F.lit(0)).getItem(0)


def object_fields(text: Column) -> Column:
    """The fields of one JSON object as a map of VARIANT values; of a name given twice, the last value counts."""
    def last_values(fields: Column) -> Column:
        entries = F.map_entries(fields)
        last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
        return F.map_from_entries(last)

    fields = F.array(one_object(text, "map<string, variant>"))
    return F.get(F.transform(fields, lambda m: F.when(F.size(F.array_distinct(F.map_keys(m))) < F.size(m), last_values(m)).otherwise(m)), F.lit(0))
