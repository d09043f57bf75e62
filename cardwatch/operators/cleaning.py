"""Cleaning of the three raw inputs into typed, conformed tables.

* Transactions: the JSON payload of each landed topic record is parsed into
  the 16 payload fields.  Values keep their exact text (no trimming); a field
  of the wrong JSON type is NULL rather than coerced, so the string "12.5" is
  not taken as an amount.  Records lacking an id, customer or time are dropped.
* Watchlist: landed entries are trimmed, ``action`` and ``country``
  upper-cased, and ``effective_from`` parsed.
* Customers: text is trimmed, ``country`` upper-cased and the opening date
  parsed; records without id or a positive age are dropped.

All operators are narrow projections and filters: they never shuffle and run
unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.temporal import parse_iso_date, parse_iso_timestamp
from cardwatch.operators.quality import (CUSTOMER_RULES, TRANSACTION_RULES, WATCHLIST_RULES,
                                         keep_valid)
from cardwatch.schemas import CUSTOMER_COLUMNS, CUSTOMER_STRING_COLUMNS, PAYLOAD_FIELDS, WATCHLIST_FIELDS

CLEAN_TRANSACTION_COLUMNS = (["kafka_key"] + [n for n, _ in PAYLOAD_FIELDS] + ["ingestion_timestamp"])

# Variant type names that are JSON numbers.
_NUMBER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _payload_struct() -> str:
    return "struct<" + ", ".join(f"`{name}`: variant" for name, _ in PAYLOAD_FIELDS) + ">"


def _typed_field(value: Column, kind: str) -> Column:
    """Convert one payload field from its VARIANT value, NULL unless the JSON type matches."""
    json_kind = F.schema_of_variant(value)
    if kind == "number":
        is_number = json_kind.isin(_NUMBER_KINDS) | json_kind.startswith("DECIMAL")
        return F.when(is_number, F.variant_get(value, "$", "double"))
    if kind == "boolean":
        return F.when(json_kind == "BOOLEAN", F.variant_get(value, "$", "boolean"))
    text = F.when(json_kind == "STRING", F.variant_get(value, "$", "string"))
    if kind == "timestamp":
        return parse_iso_timestamp(text)
    return text


def payload_objects(value_text: Column) -> Column:
    """The JSON objects in the text of one record: structs of the 16 payload fields as VARIANT values.

    The text is parsed once (other keys are skipped), and the VARIANT type keeps
    each field's JSON type for the checks above.  The text is read as the only
    element of an array, so anything before or after the object spoils the parse.
    """
    return F.from_json(F.concat(F.lit("["), value_text, F.lit("]")), f"array<{_payload_struct()}>",
                       {"allowSingleQuotes": "false"})


def payload_fields(objects: Column) -> Column:
    """Generator of the 16 payload fields from the parsed ``payload_objects``, a column of its own.

    A NULL value and text that is not exactly one JSON object give NULL in every field.
    A generator yields one row for each record, and filters on the parsed
    fields stay above it instead of parsing again.
    """
    return F.inline(F.array(F.when(F.size(objects) == 1, objects[0])))


def parse_transactions(raw: DataFrame, keep_record: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse landed topic records into transactions without dropping any row.

    ``raw`` has the landed layout (key and value as text).  With
    ``keep_record`` the record coordinates (``partition``, ``offset``) and the
    broker time (``broker_timestamp``) are kept for deduplication and
    arrival-time logic.  ``keep`` names further columns of ``raw`` to keep.
    """
    extra = list(keep)
    if keep_record:
        extra += [F.col("partition"), F.col("offset"), F.col("timestamp").alias("broker_timestamp")]
    ingest = (F.col("ingestion_timestamp") if "ingestion_timestamp" in raw.columns
              else F.current_timestamp())
    # Spark takes a generator's output to be as large as its input, however wide its columns are.  VARIANT columns
    # count as very wide, so they must be in the input too: else transactions seem small enough to broadcast.
    parsed = raw.select(F.col("key").alias("kafka_key"), ingest.alias("ingestion_timestamp"), *extra,
                        payload_objects(F.col("value")).alias("_objects"))
    others = parsed.select(*parsed.columns[:-1], payload_fields(F.col("_objects")))
    typed = [_typed_field(F.col(name), kind).alias(name) for name, kind in PAYLOAD_FIELDS]
    return others.select("kafka_key", *typed, "ingestion_timestamp",
                         *others.columns[2:len(others.columns) - len(PAYLOAD_FIELDS)])


def clean_transactions(raw: DataFrame, keep_record: bool = False) -> DataFrame:
    """Parsed transactions without the records that fail a drop rule."""
    return keep_valid(parse_transactions(raw, keep_record), TRANSACTION_RULES)


def conform_customers(raw: DataFrame, load_time: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim text, upper-case country, parse the opening date; no row is dropped."""
    stamp = load_time if load_time is not None else F.current_timestamp()
    cols = []
    for name in CUSTOMER_COLUMNS:
        col = F.col(name)
        if name in CUSTOMER_STRING_COLUMNS:
            col = F.trim(col)
        if name == "country":
            col = F.upper(col)
        if name == "account_open_date":
            col = parse_iso_date(col)
        if name == "update_timestamp":
            cols.append(col.alias("bronze_update_timestamp"))
            continue
        cols.append(col.alias(name))
    return raw.select(*cols, stamp.alias("silver_load_timestamp"), *keep)


def clean_customers(raw: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Conformed customer records without those failing a drop rule; all versions stay."""
    return keep_valid(conform_customers(raw, load_time), CUSTOMER_RULES)


CLEAN_WATCHLIST_COLUMNS = WATCHLIST_FIELDS + [
    "source_file_path", "source_file_modified_time", "ingestion_timestamp", "processing_timestamp",
]


def conform_watchlist(landed: DataFrame, processing_time: Column | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim the text columns, upper-case action and country, parse effective_from."""
    stamp = processing_time if processing_time is not None else F.current_timestamp()
    cols = []
    for name in WATCHLIST_FIELDS:
        col = F.trim(F.col(name))
        if name in ("action", "country"):
            col = F.upper(col)
        if name == "effective_from":
            col = parse_iso_timestamp(F.col(name))
        cols.append(col.alias(name))
    return landed.select(*cols, "source_file_path", "source_file_modified_time",
                         "ingestion_timestamp", stamp.alias("processing_timestamp"), *keep)


def clean_watchlist(landed: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Conformed watchlist entries without those lacking an id; every landed version stays."""
    return keep_valid(conform_watchlist(landed, processing_time), WATCHLIST_RULES)
