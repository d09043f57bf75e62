"""Encoding transactions as topic records.

The key is the transaction id; the value is one JSON object with exactly
the 16 payload fields (NULLs written as JSON null).  The amount is rounded to
2 decimals (exact binary value, ties to even) and the event time is written
as ``yyyy-MM-ddTHH:mm:ssZ`` with any fraction dropped, so reading the record
back through transaction cleaning gives the same transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import PAYLOAD_FIELDS

WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def encode_payloads(txns: DataFrame) -> DataFrame:
    """(key, value) text records for the transaction topic; scores and reasons are left out."""
    fields = []
    for name, kind in PAYLOAD_FIELDS:
        col = F.col(name)
        if kind == "number":
            # Rounds the exact binary value, ties to even, as round() does on the text's side.
            col = F.replace(F.format_number(col, 2), F.lit(","), F.lit("")).cast("double")
        elif kind == "timestamp":
            col = F.date_format(col, WIRE_TIME_FORMAT)
        fields.append(col.alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return txns.select(F.col("transaction_id").alias("key"), value.alias("value"))


def as_topic_records(encoded: DataFrame, topic: str) -> DataFrame:
    """Shape encoded records for a Kafka writer (binary key and value, topic)."""
    return encoded.select(F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))
