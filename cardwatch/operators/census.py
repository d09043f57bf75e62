"""Schema-drift checks over semi-structured inputs.

Both operators parse each record once into a map of VARIANT values (keeping
JSON types), explode it into (field, value) pairs and aggregate per field
name; partial aggregation leaves a handful of rows per task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.json_text import object_fields
from cardwatch.schemas import PAYLOAD_FIELDS

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_KINDS = ["FLOAT", "DOUBLE"]


def _fields(text: Column) -> Column:
    """One row per field name of the text's JSON object; other texts give none."""
    return F.explode(object_fields(text))


def _is_number(kind: Column) -> Column:
    return kind.isin(_INTEGER_KINDS + _FLOAT_KINDS) | kind.startswith("DECIMAL")


def _is_integer(kind: Column) -> Column:
    return kind.isin(_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\(\d+,0\)$")


def payload_field_census(raw_messages: DataFrame) -> DataFrame:
    """Per top-level field of the payload objects: occurrences, JSON nulls and wrong-type values."""
    pairs = raw_messages.select(_fields(F.col("value")).alias("field_name", "v"))
    kind = F.schema_of_variant(F.col("v"))
    is_null = F.is_variant_null(F.col("v"))
    expected = F.lit(None).cast("boolean")
    for name, ptype in PAYLOAD_FIELDS:
        ok = {"string": kind == "STRING", "timestamp": kind == "STRING",
              "number": _is_number(kind), "boolean": kind == "BOOLEAN"}[ptype]
        expected = F.when(F.col("field_name") == name, ok).otherwise(expected)
    in_schema = F.col("field_name").isin([n for n, _ in PAYLOAD_FIELDS])
    wrong = in_schema & ~is_null & ~F.coalesce(expected, F.lit(False))
    return pairs.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_null).alias("null_records"),
        F.count_if(wrong).alias("wrong_type_records"),
    ).withColumn("in_schema", F.col("field_name").isin([n for n, _ in PAYLOAD_FIELDS]))


# Fields whose inferred type is pinned regardless of the values seen.
PINNED_TYPES = {"entity_id": "string"}


def infer_json_schema(drops: DataFrame, text_column: str = "content") -> DataFrame:
    """Per top-level field of the JSON-object files: inferred type and number of files holding it.

    bigint when every non-null value is a JSON integer, double when all are
    numbers and some are not integers, boolean when all are booleans, string
    otherwise (also for mixed kinds and fields that are only null).
    """
    pairs = drops.select(_fields(F.col(text_column)).alias("field_name", "v"))
    kind = F.schema_of_variant(F.col("v"))
    present = ~F.is_variant_null(F.col("v"))
    agg = pairs.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("files_with_field"),
        F.count_if(present).alias("_present"),
        F.count_if(present & _is_integer(kind)).alias("_ints"),
        F.count_if(present & _is_number(kind)).alias("_numbers"),
        F.count_if(present & (kind == "BOOLEAN")).alias("_bools"),
    )
    inferred = (F.when(F.col("_present") == 0, "string")
                .when(F.col("_ints") == F.col("_present"), "bigint")
                .when(F.col("_numbers") == F.col("_present"), "double")
                .when(F.col("_bools") == F.col("_present"), "boolean")
                .otherwise("string"))
    for name, typ in PINNED_TYPES.items():
        inferred = F.when(F.col("field_name") == name, F.lit(typ)).otherwise(inferred)
    return agg.select("field_name", inferred.alias("inferred_type"), "files_with_field")
